"""Tests for the array helpers used by the corpus operators."""

import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from tests.support import make_df
from tracewright.llm.arrays import SortedHashArray, find_representative_indices
from tracewright.llm.batches import slice_batches
from tracewright.llm.counts import find_count_cutoff
from tracewright.llm.text import TextBatch

KEYS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 20)


@settings(max_examples=100)
@given(st.dictionaries(KEYS, st.integers(0, 99)), st.lists(KEYS))
def test_sorted_hash_array_matches_dict_lookup(mapping, extra_keys):
    table = SortedHashArray(
        np.array(list(mapping), np.int64),
        np.array(list(mapping.values()), np.int64),
        -1,
    )
    lookup_keys = [*mapping, *extra_keys]
    assert table[np.array(lookup_keys, np.int64)].tolist() == [
        mapping.get(key, -1) for key in lookup_keys
    ]


def test_large_map_slots_use_less_memory_than_keys():
    keys = np.arange(1_000_000)
    table = SortedHashArray(keys, keys, -1)
    tracemalloc.start()
    try:
        assert (
            np.array_equal(table[keys], keys) and (table[keys + len(keys)] == -1).all()
        )
        assert tracemalloc.get_traced_memory()[0] < keys.nbytes
    finally:
        tracemalloc.stop()


def test_lookup_finds_all_keys_despite_slot_collisions(monkeypatch):
    monkeypatch.setattr(
        SortedHashArray,
        "_hash",
        staticmethod(lambda keys: keys.astype(np.uint64) << np.uint64(48)),
    )
    monkeypatch.setattr("tracewright.llm.arrays._MAX_UNPAGED_BITS", 0)
    keys = np.arange(1000)
    assert SortedHashArray(keys, keys, -1)[np.arange(1002)].tolist() == [*keys, -1, -1]


@settings(max_examples=100)
@given(st.lists(KEYS))
def test_equal_keys_share_one_representative(keys):
    indices = find_representative_indices(np.array(keys, np.int64))
    assert [keys[index] for index in indices] == keys and len(set(indices)) == len(
        set(keys)
    )


@settings(max_examples=100)
@given(st.lists(st.none() | st.text("ab\x00é \n\x0b", max_size=40), min_size=2))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TextBatch(pa.array(texts, pa.string())[1:]).words()
    words = [word for text in texts[1:] for word in split_words(text)]
    assert np.diff(tokenized.offsets).tolist() == [
        len(split_words(text)) for text in texts[1:]
    ]
    assert (
        len(set(zip(words, tokenized.hashes)))
        == len(set(words))
        == len(set(tokenized.hashes))
    )


def test_slice_batches_preserves_rows():
    texts = ["a" * 5000, None, "b" * 300, "c" * 300, "d" * 900]
    batches = list(
        slice_batches(iter([pa.record_batch({"text": texts})]), max_bytes=1000)
    )
    assert (
        len(batches) > 1
        and [text for batch in batches for text in batch["text"].to_pylist()] == texts
    )


def test_count_cutoff_respects_limit_without_splitting_ties(spark):
    counts_df = make_df(
        spark, "count long", [(count,) for count in (900, 50, 7, 7, 7, 1)]
    )
    assert [find_count_cutoff(counts_df, limit) for limit in (0, 4, 5, 6)] == [
        901,
        8,
        2,
        1,
    ]
