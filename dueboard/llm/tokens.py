"""Tokenise documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from dueboard.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
    run_offsets,
    iter_text_chunks,
)
from dueboard.llm.words import read_padded_uint64, mix64

TOKEN_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)
_CHUNK_BYTES = 2**20
_BYTES_PER_CALL = 2**11
_CACHE_SLOT_BITS = 20
_CACHE_SLOT_WORD_BYTES = 16
_CACHE_SLOT_TOKENS = 8

# The last byte of each whitespace character's UTF-8 encoding.
_WHITESPACE_LAST_BYTES = [
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
]


def tokenise_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split sequences longer than ``capacity``.

    When a document is split, every piece except the first has exactly ``capacity`` tokens. A null
    or empty text yields only ``end_id``. Rows are processed independently, even if their ids are
    null or duplicated. Other columns are ignored, and empty input returns an empty result.

    Args:
        tokenizer_file: Path to a ``tokenizers`` definition file. It is read on the driver and
            broadcast, so executors do not need a copy.

    Returns:
        ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
        ``token_ids`` (little-endian unsigned 32-bit integers).
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    tokenise = partial(
        _tokenise_batches, shared=shared, capacity=capacity, end_id=end_id
    )
    return texts.mapInArrow(tokenise, _PIECES_SCHEMA)


class CachingWordEncoder:
    """Tokenizer wrapper that caches token ids per word when doing so cannot change the output.

    A byte-level tokenizer always starts a new token at whitespace that follows a non-whitespace
    character. Texts are split into *words* at those boundaries, and a text's ids are the
    concatenation of its words' ids. Short words are stored in a fixed-size, direct-mapped cache
    indexed by hash. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_spaces(self._tokenizer)
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._is_visible = ~np.isin(np.arange(256), _WHITESPACE_LAST_BYTES)
        id_type = np.min_scalar_type(len(self._token_bytes))
        self._slot_words = np.zeros(
            (2**_CACHE_SLOT_BITS, _CACHE_SLOT_WORD_BYTES // 8), np.uint64
        )
        self._slot_ids = np.zeros((2**_CACHE_SLOT_BITS, _CACHE_SLOT_TOKENS), id_type)
        self._slot_sizes = np.zeros((2**_CACHE_SLOT_BITS, 2), np.uint8)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, without adding special tokens."""
        if not self._by_word:
            ids, counts = self._encode_singly(texts)
            return ids, sizes_to_offsets(counts)
        encoded = texts.cast(pa.binary()).to_pylist()
        joined = b"".join([*encoded, bytes(_CACHE_SLOT_WORD_BYTES)])
        data = np.frombuffer(joined, np.uint8)[:-_CACHE_SLOT_WORD_BYTES]
        text_offsets = sizes_to_offsets([len(text) for text in encoded])
        is_space = (data == ord(" ")) | (data == ord("\n"))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & self._is_visible[data[:-1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)

        # Other words, at the start or end of a text, would merge with their neighbours if joined.
        is_joinable = (
            is_space[word_offsets[:-1]] & self._is_visible[data[word_offsets[1:] - 1]]
        )
        ids, sizes = self._encode_words(
            words, _leading_bytes(joined, word_offsets), is_joinable
        )
        return ids, sizes_to_offsets(sizes)[word_offsets.searchsorted(text_offsets)]

    def _encode_words(
        self, words: pa.Array, keys: np.ndarray, is_joinable: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word token counts, calling the tokenizer only on cache misses."""
        lengths = pc.binary_length(words).to_numpy()
        slots = (
            mix64(mix64(keys[:, 0]) + keys[:, 1]) >> np.uint64(64 - _CACHE_SLOT_BITS)
        ).view(np.int64)
        cached_lengths, sizes = self._slot_sizes.take(slots, axis=0).astype(np.int64).T
        is_hit = (cached_lengths == lengths) & (
            self._slot_words.take(slots, 0) == keys
        ).all(1)
        id_buffer = self._slot_ids.take(slots, axis=0).ravel()
        starts = np.arange(len(words)) * _CACHE_SLOT_TOKENS
        for mask, encode in (
            (is_joinable, self._encode_joined),
            (~is_joinable, self._encode_singly),
        ):
            is_miss = mask & ~is_hit
            distinct_words = words.filter(is_miss).dictionary_encode()
            (ids, counts), indices = (
                encode(distinct_words.dictionary),
                distinct_words.indices.to_numpy(),
            )
            starts[is_miss], sizes[is_miss] = (
                len(id_buffer) + sizes_to_offsets(counts)[indices],
                counts[indices],
            )
            id_buffer = np.append(id_buffer, ids)

        to_cache = np.flatnonzero(
            ~is_hit
            & (lengths <= _CACHE_SLOT_WORD_BYTES)
            & (sizes <= _CACHE_SLOT_TOKENS)
        )
        target_slots, first_indices = np.unique(slots[to_cache], return_index=True)
        to_cache = to_cache[first_indices]
        self._slot_words[target_slots] = keys[to_cache]
        self._slot_sizes[target_slots] = np.stack(
            [lengths[to_cache], sizes[to_cache]], axis=1
        )
        self._slot_ids[target_slots] = id_buffer.take(
            starts[to_cache, None] + np.arange(_CACHE_SLOT_TOKENS), mode="clip"
        )
        return id_buffer[concat_ranges(starts, sizes)], sizes

    def _encode_singly(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text separately and return the token ids and per-text token counts."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [
            np.array(encode([text])[0].ids, TOKEN_TYPE) for text in texts.to_pylist()
        ]
        return np.concatenate([np.empty(0, TOKEN_TYPE), *ids]), np.array(
            [*map(len, ids)], np.int64
        )

    def _encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words per tokenizer call, recovering word boundaries from token byte lengths."""
        word_offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
        word_batches = to_list_array(
            words.cast(pa.string()), run_offsets(word_offsets[:-1] // _BYTES_PER_CALL)
        )
        ids, _ = self._encode_singly(pc.binary_join(word_batches, ""))
        token_offsets = sizes_to_offsets(self._token_bytes[ids])
        if token_offsets[-1] != word_offsets[-1]:
            return self._encode_singly(words)
        return ids, np.diff(token_offsets.searchsorted(word_offsets))


def _leading_bytes(data: bytes, word_offsets: np.ndarray) -> np.ndarray:
    """Return one row per word with its bytes, truncated or zero-padded to the cache slot width."""
    offsets = np.arange(0, _CACHE_SLOT_WORD_BYTES, 8)
    return read_padded_uint64(
        data,
        word_offsets[:-1, None] + offsets,
        np.diff(word_offsets)[:, None] - offsets,
    )


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.content.isascii() and token.content.split() == [token.content]
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        and not any(
            token.rstrip for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, chunk_bytes=_CHUNK_BYTES):
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
        if "encoder" not in shared.value:
            shared.value["encoder"] = CachingWordEncoder(shared.value["definition"])
        ids, offsets = shared.value["encoder"].encode(chunk["text"].fill_null(""))
        ids, doc_lengths = np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        rows = np.repeat(np.arange(len(chunk)), piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        ends = doc_lengths[rows] - (piece_counts[rows] - 1 - piece_indices) * capacity
        starts = np.maximum(ends - capacity, 0)
        spans = pairwise(sizes_to_offsets(ends - starts).tolist())
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "token_ids": [ids[start:end].tobytes() for start, end in spans],
            }
        )
