"""Tests for language ID: code lengths against a reference PPM coder with exclusion, and held-out predictions."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from corpus_pipeline import filter_language
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_gibberish,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, settings
from tracewright.llm.counts import count_keys
from tracewright.llm.language import (
    _build_count_table,
    fit_context_trees,
    fit_held_out_trees,
    identify_language,
)
from tracewright.llm.queries import document_languages

TRAINING_ROWS = [
    (seed, prose(seed, lang=lang), lang) for seed in range(8) for lang in ("aa", "bb")
]


@pytest.fixture(scope="module")
def trees(spark):
    return fit_context_trees(
        make_documents(
            spark,
            [*TRAINING_ROWS, (None, None, "cc"), (None, "", "cc"), (None, "zzz", None)],
        )
    )


def brute_force_code_length(train_texts: list[str], text: str, order: int) -> float:
    def get_context_byte_pairs(text: str) -> list[tuple[bytes, int]]:
        padded = b" " * order + text.encode()
        return [
            (padded[index - order : index], padded[index])
            for index in range(order, len(padded))
        ]

    tree = defaultdict(Counter)
    for context, byte in (
        pair
        for train_text in train_texts
        for pair in get_context_byte_pairs(train_text)
    ):
        for start in range(order + 1):
            tree[context[start:]][byte] += 1

    def compute_probability(context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for node in filter(None, (tree[context[start:]] for start in range(order + 1))):
            total = sum(
                count for symbol, count in node.items() if symbol not in excluded
            ) + len(node)
            if byte in node:
                return escape_prob * node[byte] / total
            escape_prob, excluded = escape_prob * len(node) / total, set(node)
        return escape_prob / (256 - len(excluded))

    return -sum(
        math.log2(compute_probability(*pair)) for pair in get_context_byte_pairs(text)
    )


def test_code_lengths_match_brute_force(trees):
    texts = [prose(50), prose(51, lang="bb"), "", "x\x00\U0001f600 th"]
    corpora = [
        [text for _, text, lang in TRAINING_ROWS if lang == target_lang]
        for target_lang in trees.languages
    ]
    expected = [
        [brute_force_code_length(corpus, text, trees.order) for corpus in corpora]
        for text in texts
    ]
    assert trees.languages == ["aa", "bb"] and np.allclose(
        trees.code_lengths(pa.array(texts)), expected
    )


def test_pruned_trees_respect_max_entries_and_probabilities_sum_to_one(spark):
    pruned = fit_context_trees(make_documents(spark, TRAINING_ROWS), max_entries=300)
    assert 0 < len(pruned.followers) <= 300
    for context in (b" the", b"zzzz", b"zz a"):
        ngrams = int.from_bytes(context) << 8 | np.arange(256)
        assert np.exp2(-pruned.byte_costs(ngrams, 0)).sum() == pytest.approx(1)


def test_identifies_held_out_and_edge_case_documents_from_full_text_only(spark, trees):
    cases = [
        (prose(seed, 8, lang), lang, True)
        for seed in range(100, 130)
        for lang in ("aa", "bb")
    ]
    cases += [(text, "und", False) for text in (None, None, "", " \n", "12 + 34")]
    cases += [(prose(1, 2000) + prose(2, 200_000, "bb"), "bb", True)]
    docs = with_conflicting_columns(
        make_documents(spark, [(None, text, "wrong") for text, _, _ in cases]),
        "score",
        "lang_pred",
    )
    predictions = identify_language(docs, trees).collect()
    assert_rows_equal(
        [(row.text, row.lang_pred, row.accepted) for row in predictions], cases
    )
    assert all(0 <= row.score <= 1 and row["a.b"] == "mine" for row in predictions)


def test_rejects_ties_and_unknown_scripts(spark, trees):
    identical_trees = fit_context_trees(
        make_documents(spark, [(1, "the same", "yy"), (2, "the same", "xx")])
    )
    tied_df = identify_language(
        make_documents(spark, [(3, "the same", None)]), identical_trees
    )
    assert_rows_equal(
        tied_df.select("lang_pred", "score", "accepted"), [("xx", 0.5, False)]
    )
    assert (
        not identify_language(
            make_documents(spark, [(4, "совсем другой язык", None)]), trees
        )
        .first()
        .accepted
    )


def test_held_out_trees_match_trees_fitted_without_the_fold(spark):
    train_df = make_documents(spark, TRAINING_ROWS)
    texts = pa.array([text for _, text, _ in TRAINING_ROWS])
    for fold, held_out in enumerate(fit_held_out_trees(train_df, folds=2)):
        reference_trees = fit_context_trees(
            train_df.filter(f"pmod(xxhash64(text), 2) != {fold}")
        )
        assert np.allclose(
            held_out.code_lengths(texts), reference_trees.code_lengths(texts)
        )


def test_entry_counts_are_colocated_and_include_duplicate_and_edge_case_rows(
    spark, monkeypatch
):
    captured_dfs = []

    def count_keys_spy(*args, **kwargs):
        captured_dfs.append(count_keys(*args, **kwargs))
        return captured_dfs[-1]

    monkeypatch.setattr("tracewright.llm.language.count_keys", count_keys_spy)
    rows = [
        (1, text, "aa") for text in [*EDGE_CASE_TEXTS, *map(prose, range(8))]
    ] * 2 + [(None, "zzz", None)]
    train_df = make_documents(spark, rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        held_out = fit_held_out_trees(train_df, folds=2)[0]
        key_partitions = set(
            captured_dfs[0]
            .select(col("key").bitwiseAND(2**32 - 1), spark_partition_id())
            .collect()
        )
    assert (
        len(key_partitions) == len(dict(key_partitions))
        and len({partition for _, partition in key_partitions}) > 1
    )
    train_texts = [
        row.text
        for row in train_df.filter("pmod(xxhash64(text), 2) = 1").dropna().collect()
    ]
    expected = brute_force_code_length(train_texts, prose(50), held_out.order)
    assert held_out.code_lengths(pa.array([prose(50)])).item() == pytest.approx(
        expected
    )


def test_rejects_mixed_and_unknown_language_texts_despite_labels(spark, tmp_path):
    valid_rows = [
        (doc_id, prose(doc_id, lang=lang), lang)
        for doc_id in range(200)
        for lang in ["aa" if doc_id % 2 else "bb"]
    ]
    # Synthetic texts that match no single language: an even mix of two, duplicated gibberish, and an unknown script.
    invalid_texts = [
        f"{prose(seed, 70)} {prose(seed, 50, 'bb')}" for seed in range(300, 305)
    ]
    invalid_texts += [make_gibberish(seed) for seed in range(5)] * 4
    invalid_texts += [
        make_gibberish(seed, letters="абвгдежзийклмнопрстуфхцчшщыэюя")
        for seed in range(5)
    ]
    docs = make_documents(
        spark,
        valid_rows
        + [(1000 + index, text, "aa") for index, text in enumerate(invalid_texts)],
    )
    assert_rows_equal(filter_language(spark, docs, ""), valid_rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row.doc_id
        for row in document_languages(spark, str(tmp_path)).collect()
        if row.accepted
    } == set(range(200))


def test_fit_and_predict_handle_empty_input(spark):
    untrained = fit_context_trees(make_documents(spark, []))
    assert identify_language(make_documents(spark, []), untrained).collect() == []
    assert (
        identify_language(make_documents(spark, [(1, "text", None)]), untrained)
        .first()
        .lang_pred
        == "und"
    )


def test_count_table_uses_smallest_dtype_that_fits():
    for max_count, itemsize in [(255, 1), (256, 2), (2**32, 8)]:
        actual = _build_count_table(np.array([5, 6]), np.array([1, max_count]), 0)[
            np.array([6, 7])
        ]
        assert actual.tolist() == [max_count, 0] and actual.itemsize == itemsize
