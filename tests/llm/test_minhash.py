"""Tests for near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, concat_ws, count, lit, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    split_lowercase_words,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, find_connected_components
from tracewright.llm.arrays import mix
from tracewright.llm.minhash import drop_near_duplicates, near_duplicate_groups
from tracewright.llm.signatures import SimilarityConfig, superminhash


def get_shingles(text: str | None) -> set[tuple]:
    words = split_lowercase_words(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_groups(
    texts_by_id: dict[int, str | None], min_percent: int
) -> list[tuple]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts_by_id.items()}
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= min_percent * len(shingles[a] | shingles[b])
    ]
    components = find_connected_components(edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min_id := min(components.get(doc_id, {doc_id})),
            min_id == doc_id,
        )
        for doc_id in shingles
    ]


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def signature_without_early_stopping(elements: np.ndarray, size: int) -> list[int]:
    signature = [2**64] * size
    for element in elements:
        slots = list(range(size))
        for rank, hash_value in enumerate(mix(element ^ mix(np.arange(size))).tolist()):
            swap_index = rank + ((hash_value >> 32) * (size - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], rank << 32 | hash_value & 0xFFFFFFFF
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    sets = [
        mix(np.arange(n_elements) + 1000 * n_elements)
        for n_elements in (1, 2, 9, 40, 400)
    ]
    assert superminhash(sets, 32).tolist() == [
        signature_without_early_stopping(elements, 32) for elements in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    sets = [
        mix(np.arange(start, start + 30) + 100 * trial)
        for trial in range(400)
        for start in (0, 10)
    ]
    signatures = superminhash(sets, 128)
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


@pytest.mark.parametrize("block_documents", [512, 4])
def test_groups_match_brute_force(spark, block_documents):
    rng, passage = random.Random(0), prose(1, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two THREE",
        "one\ttwo three",
        "three two one",
        "É a",
        "é a",
    ]
    texts += [
        apply_random_edits(prose(2, 150), rng, rng.randrange(5)) for _ in range(60)
    ]
    texts += [
        f"{passage} {prose(seed, rng.randrange(1, 25))}" for seed in range(10, 50)
    ]
    texts += [
        prose(3, 40_000),
        apply_random_edits(prose(3, 40_000), rng, 50),
        prose(3, 20_000),
        prose(4, 100),
    ]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], rng, 1))
    # Jaccard similarity boundary cases: 17/20 shared shingles is exactly at the threshold, and 16/19 is just below.
    texts += [
        " ".join(f"{prefix}{index}" for index in range(n))
        for prefix, n in zip("xxyy", (21, 24, 20, 23))
    ]
    texts_by_id = dict(zip(rng.sample(range(-50, 2**40), len(texts)), texts))

    docs = with_conflicting_columns(
        make_documents(
            spark, [(doc_id, text, None) for doc_id, text in texts_by_id.items()]
        ),
        "id",
        "kept",
        "row",
    )
    groups_df = near_duplicate_groups(
        docs, SimilarityConfig(min_percent=85), block_documents
    )
    assert_rows_equal(groups_df, brute_force_groups(texts_by_id, 85))


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = prose(1)
    rows = [
        (3, text, "aa"),
        (3, text, "aa"),
        (5, f"{text} more", "aa"),
        (6, None, None),
        (7, None, None),
    ]
    rows += [(8, "short", "aa"), (8, prose(2), "bb"), (None, text, "aa")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows), "version")
    )
    assert_rows_equal(
        deduplicated_df,
        [(*rows[index], "mine", "mine", "mine") for index in (0, 3, 4, 6, 7)],
    )


def test_large_buckets_avoid_all_pairs_comparison_for_near_duplicates_and_templated_texts(
    spark,
):
    """Each half of the input contains 50 million candidate pairs."""
    unique_words = concat_ws(
        " ", *(concat(lit(letter), "id") for letter in "abcdefghij")
    )
    near_duplicate = concat(lit(prose(1, 60)), "id")
    templated_text = concat_ws(" ", lit(prose(2, 60)), unique_words)
    text = when(col("id") % 2 == 0, near_duplicate).otherwise(templated_text)
    groups_df = near_duplicate_groups(
        spark.range(20_000).select(col("id").alias("doc_id"), text.alias("text"))
    )
    assert_rows_equal(
        groups_df.groupBy("component_id").count().groupBy("count").agg(count("*")),
        [(10_000, 1), (1, 10_000)],
    )


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
