"""Tests for lattice likelihoods, checked against brute-force enumeration of all segmentations."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    split_lowercase_words,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tracewright.llm.lattice import (
    END_TOKEN,
    Lattice,
    PieceTrie,
    score_documents,
    vocabulary_log_probabilities,
)
from tracewright.llm.vocabulary import Vocabulary


@pytest.fixture(scope="module")
def trie(vocabulary):
    return PieceTrie(vocabulary)


def enumerate_segmentations(
    text_bytes: bytes, piece_ids: dict[bytes, int]
) -> list[list[int]]:
    prefix_ends = (
        end for end in range(1, len(text_bytes) + 1) if text_bytes[:end] in piece_ids
    )
    return [
        [piece_ids[text_bytes[:end]], *rest]
        for end in prefix_ends
        for rest in enumerate_segmentations(text_bytes[end:], piece_ids)
    ] or [[]]


def test_marginals_and_expected_counts_sum_over_all_segmentations(vocabulary, trie):
    strings = [" the", " thereon", " ción", "", END_TOKEN, " \U0001f9ff"]
    log_probs = vocabulary_log_probabilities(vocabulary)
    log_marginals = []
    expected_counts = np.zeros(len(log_probs))
    for frequency, string in enumerate(strings):
        paths = enumerate_segmentations(string.encode(), trie.ids)
        log_marginals.append(
            np.logaddexp.reduce([log_probs[path].sum() for path in paths])
        )
        for path in paths:
            np.add.at(
                expected_counts,
                path,
                frequency * math.exp(log_probs[path].sum() - log_marginals[-1]),
            )
    lattice = Lattice(pa.array(strings), trie)
    assert lattice.log_marginals(log_probs) == pytest.approx(log_marginals)
    assert np.allclose(
        lattice.expected_counts(log_probs, np.arange(len(strings))), expected_counts
    )


def test_very_long_word_does_not_underflow(vocabulary, trie):
    short_score, long_score = Lattice(
        pa.array(["ab" * 10_000, "ab" * 40_000]), trie
    ).log_marginals(vocabulary_log_probabilities(vocabulary))
    assert long_score == pytest.approx(4 * short_score, rel=1e-3)


def test_log_probabilities_use_unigram_scores_directly_and_zipfs_law_for_merge_ranks():
    def compute_probability_ratio(*scores: float) -> float:
        synthetic_vocabulary = Vocabulary(
            {"x": 256, "y": 257}, np.arange(256), np.array([0.0] * 256 + list(scores))
        )
        log_probs = vocabulary_log_probabilities(synthetic_vocabulary)
        assert np.exp(log_probs).sum() == pytest.approx(1)
        return math.exp(log_probs[256] - log_probs[257])

    assert (
        compute_probability_ratio(-0.5, -3.5),
        compute_probability_ratio(-7, -90),
    ) == pytest.approx((math.e**3, 2))


def test_document_scores_sum_broadcast_and_joined_word_scores(spark, vocabulary, trie):
    texts = [
        *EDGE_CASE_TEXTS,
        "The THE the",
        prose(1, 20_000),
        *(prose(seed) for seed in range(20)),
    ]
    rows = [*enumerate(texts), (7, texts[7]), (7, "another text"), (None, "no id")]
    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 3]
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_lowercase_words(text), END_TOKEN]
    )

    expected = []
    for doc_id, text in set(rows):
        tokens = [*split_lowercase_words(text), END_TOKEN]
        baseline = sum(
            math.log10(
                (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            )
            for token in tokens
        )
        lattice = Lattice(
            pa.array(["".join(f" {word}" for word in tokens[:-1]) + END_TOKEN]), trie
        )
        score = lattice.log_marginals(vocabulary_log_probabilities(vocabulary))[
            0
        ] / math.log(10)
        held_out = doc_id is not None and doc_id % 3 == 0
        n_known = sum(token in counts for token in tokens)
        expected.append(
            (doc_id, held_out, len(tokens), n_known, counts.total(), baseline, score)
        )

    docs = with_conflicting_columns(
        make_documents(spark, [(*row, None) for row in rows]), "word", "score", "id"
    )
    scored_df = score_documents(
        docs, vocabulary, col("doc_id") % 3 == 0, refinements=0, broadcast_words=50
    )
    assert_rows_equal(scored_df, expected)


def test_refinement_improves_held_out_likelihood_only_for_training_language(
    spark, vocabulary
):
    docs = make_documents(
        spark,
        [
            (doc_id, prose(doc_id, lang="bb" if doc_id else "aa"), None)
            for doc_id in range(60)
        ],
    )

    def score_held_out(refinements: int) -> dict[int, float]:
        scored_df = score_documents(docs, vocabulary, col("doc_id") < 2, refinements)
        return dict(scored_df.filter("held_out").select("doc_id", "score").collect())

    before = score_held_out(0)
    after = score_held_out(2)
    assert after[1] > 0.7 * before[1] and after[0] < before[0]


def test_empty_input_produces_no_scores(spark, vocabulary):
    assert score_documents(make_documents(spark, []), vocabulary).collect() == []
