"""Tests for the hashing, batching and Bloom filter helpers."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dueboard.llm.batches import sizes_to_offsets, iter_text_chunks, rebatch_by_group
from dueboard.llm.bloom import BloomFilter, build_filter_shard
from dueboard.llm.words import hash_shingles, hash_words
from tests.llm.support import plain_words

TEXTS = st.lists(
    st.none() | st.text("aAbÉé \t\n\x0b\x00\xa0", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, width):
    hashed = hash_shingles(hash_words(pa.array(texts, pa.string())), width)
    pairs = set()
    for row, words in enumerate(map(plain_words, texts)):
        assert len(hashed.of(row)) == max(len(words) - width + 1, bool(words))
        pairs |= {
            (tuple(words[pos : pos + width]), value)
            for pos, value in enumerate(hashed.of(row))
        }
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


@settings(deadline=None)
@given(TEXTS)
def test_chunking_preserves_rows_and_order(texts):
    chunks = iter_text_chunks(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], chunk_bytes=16
    )
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 8), max_size=30), st.integers(1, 9))
def test_rebatching_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, offsets in rebatch_by_group(batches, ["key"])
        for start, end in pairwise(offsets)
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    members, non_members = np.random.default_rng(1).integers(
        -(2**63), 2**63, (2, 50_000)
    )
    words = np.frombuffer(build_filter_shard(members), np.uint64)
    bloom = BloomFilter(words, sizes_to_offsets([len(words)]))
    assert bloom.contains(members).all()
    assert bloom.contains(non_members).mean() < 0.025
