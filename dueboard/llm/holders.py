"""Look up the occurrence count and earliest document for each token in a table of excerpts.

One Spark row per token would cost more than the text itself, so excerpts are grouped into blocks of
bounded size. Each block sends its distinct tokens to their shards as arrays and receives arrays in
response.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dueboard.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    run_offsets,
    iter_text_chunks,
    rebatch_by_group,
)
from dueboard.llm.cogroups import cogroup_streamed
from dueboard.llm.tallies import estimate_shard_count, assign_shards
from dueboard.llm.words import HashedTexts

DescribeFn = Callable[
    [pa.RecordBatch, HashedTexts, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]
]

_REQUEST_COLUMNS = ("tokens", "counts", "earliest", "latest")
_RESPONSE_COLUMNS = _REQUEST_COLUMNS[:-1]


def unpack_tokens(packed: pa.Array) -> HashedTexts:
    """Decode binary excerpts into their 64-bit tokens."""
    buffers = packed.to_pylist()
    tokens = np.frombuffer(b"".join(buffers), np.int64)
    return HashedTexts(
        tokens, sizes_to_offsets([len(buffer) // tokens.itemsize for buffer in buffers])
    )


def map_with_token_counts(
    excerpts: DataFrame, describe_fn: DescribeFn, schema: str
) -> DataFrame:
    """Apply ``describe_fn`` to chunks of materialized excerpts (``block``, ``doc_id``, ``text``).

    The function also receives the chunk's tokens, each token's occurrence count across all excerpts,
    and the minimum ID of the documents that contain it. The count is 0 for tokens unique to one
    document, and blocks without shared tokens are skipped.
    """
    shards = estimate_shard_count(excerpts, keys_per_word=1)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, ["block"]):
            for start, end in pairwise(offsets):
                yield _build_requests(batch.slice(start, end - start), shards)

    def apply_responses(
        response_batches: list[pa.RecordBatch], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        combined = pa.concat_batches(response_batches)
        shared_tokens, counts, min_doc_ids = (
            combined[name].flatten().to_numpy() for name in _RESPONSE_COLUMNS
        )
        order = np.argsort(shared_tokens)
        shared_tokens = shared_tokens[order]
        for chunk in iter_text_chunks(batches) if len(shared_tokens) else ():
            tokens = unpack_tokens(chunk["text"])
            indices = shared_tokens.searchsorted(tokens.values).clip(
                max=len(shared_tokens) - 1
            )
            token_counts = np.where(
                shared_tokens[indices] == tokens.values, counts[order[indices]], 0
            )
            yield from describe_fn(
                chunk, tokens, token_counts, min_doc_ids[order[indices]]
            )

    responses = (
        excerpts.select("block", "doc_id", "text")
        .mapInArrow(emit_requests, f"shard bigint, {_block_schema(_REQUEST_COLUMNS)}")
        .repartition(shards, "shard")
        .groupBy("shard")
        .applyInArrow(_build_responses, _block_schema(_RESPONSE_COLUMNS))
    )
    return cogroup_streamed(responses, excerpts, "block", apply_responses, schema)


def _block_schema(array_columns: tuple[str, ...]) -> str:
    return ", ".join(
        ["block bigint", *(f"{name} array<bigint>" for name in array_columns)]
    )


def _merged(
    tokens: np.ndarray,
    counts: np.ndarray,
    min_doc_ids: np.ndarray,
    max_doc_ids: np.ndarray,
) -> list[np.ndarray]:
    """Aggregate the counts and document ID bounds by token, returning the tokens in shard order."""
    order = np.argsort(tokens.view(np.uint64))
    starts = run_offsets(tokens[order])[:-1]
    aggregations = (
        (np.add, counts),
        (np.minimum, min_doc_ids),
        (np.maximum, max_doc_ids),
    )
    return [
        tokens[order[starts]],
        *(ufunc.reduceat(values[order], starts) for ufunc, values in aggregations),
    ]


def _build_requests(block: pa.RecordBatch, shards: int) -> pa.RecordBatch:
    tokens = unpack_tokens(block["text"])
    doc_ids = np.repeat(block["doc_id"].to_numpy(), tokens.sizes())
    columns = _merged(tokens.values, np.ones_like(doc_ids), doc_ids, doc_ids)
    shard_ids = assign_shards(columns[0], shards)
    offsets = run_offsets(shard_ids)
    block_ids = np.full(len(offsets) - 1, block["block"][0].as_py())
    list_arrays = (to_list_array(column, offsets) for column in columns)
    return pa.record_batch(
        [shard_ids[offsets[:-1]], block_ids, *list_arrays],
        ["shard", "block", *_REQUEST_COLUMNS],
    )


def _build_responses(requests: pa.Table) -> pa.Table:
    list_arrays = [requests[name].combine_chunks() for name in _REQUEST_COLUMNS]
    flat_columns = [column.flatten().to_numpy() for column in list_arrays]
    tokens, counts, min_doc_ids, max_doc_ids = _merged(*flat_columns)
    indices = tokens.view(np.uint64).searchsorted(flat_columns[0].view(np.uint64))
    is_shared = min_doc_ids[indices] < max_doc_ids[indices]
    offsets = sizes_to_offsets(is_shared)[
        sizes_to_offsets(list_arrays[0].value_lengths().to_numpy())
    ]
    response_arrays = (
        to_list_array(column[indices[is_shared]], offsets)
        for column in (tokens, counts, min_doc_ids)
    )
    return pa.table(
        [requests["block"], *response_arrays], ["block", *_RESPONSE_COLUMNS]
    )
