"""Test quality metrics and the n-gram model against reference implementations, and filtering on synthetic text."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_gibberish,
    prose,
    with_conflicting_columns,
    split_words,
)
from tracewright.llm.kneser_ney import (
    UNSEEN_WORDS,
    fit_kneser_ney,
    modified_discounts,
    text_key,
)
from tracewright.llm.quality import evaluate_quality, measure
from tracewright.llm.queries import document_quality, read_table
from tracewright.llm.text import TextBatch


def brute_force_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=200)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS)
        | st.lists(st.sampled_from("aaAé#  \n\n\r")).map("".join),
        min_size=1,
    )
)
def test_metrics_match_brute_force(texts):
    batch = TextBatch(pa.array(texts, pa.string()))
    assert list(zip(*measure(batch, batch.words()))) == [
        brute_force_metrics(text) for text in texts
    ]


def test_discounts_are_derived_from_counts_of_counts():
    assert modified_discounts(np.array([100, 50, 20, 10])) == pytest.approx(
        [0.5, 1.4, 2.0]
    )
    assert modified_discounts(np.array([3, 0, 0, 0])) == pytest.approx([0.5, 1.0, 1.5])


@pytest.mark.parametrize(
    ("n_words", "text_length", "sizes"),
    [
        (12, 40, {}),
        (3000, 400, {}),
        (3000, 400, {"broadcast_words": 150, "broadcast_grams": 60}),
        (
            3000,
            400,
            {"broadcast_words": 150, "broadcast_grams": 60, "shard_tokens": 14},
        ),
    ],
    ids=["few_words", "many_words", "mostly_joined", "split_words"],
)
def test_perplexities_match_interpolated_kneser_ney_formula(
    spark, n_words, text_length, sizes
):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(n_words)]
    texts = [
        " ".join(rng.choices(words, range(3, n_words + 3), k=text_length))
        for _ in range(31)
    ]
    vocab = {
        word
        for word, count in Counter(" ".join(texts[1:]).split()).items()
        if count > 1
    }

    def get_trigrams(text: str) -> list[tuple]:
        tokens = [
            "<s>",
            "<s>",
            *(word if word in vocab else "<unk>" for word in text.split()),
            "</s>",
        ]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    counts_by_order = {
        3: Counter(ngram for text in texts[1:] for ngram in get_trigrams(text))
    }
    for order in (2, 1):
        counts_by_order[order] = Counter(
            ngram[1:] for ngram in counts_by_order[order + 1]
        )

    def compute_probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(vocab) + 2)
        counts = counts_by_order[len(ngram)]
        discounts = [
            0,
            *modified_discounts(
                np.array([list(counts.values()).count(n) for n in range(1, 5)])
            ),
        ]
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return compute_probability(ngram[1:])
        backoff_mass = sum(discounts[min(count, 3)] for count in context_counts)
        return (
            counts[ngram]
            - discounts[min(counts[ngram], 3)]
            + backoff_mass * compute_probability(ngram[1:])
        ) / sum(context_counts)

    training_rows = [(0, text, "aa") for text in texts[1:]] + [(0, "a a a a x x", "bb")]
    model = fit_kneser_ney(make_documents(spark, training_rows), ["bb", "aa"], **sizes)
    for table, broadcast_limit in zip((model.lexicon, model.weights), sizes.values()):
        assert 0 < len(table.frequent.value) <= broadcast_limit < table.rest.count()

    def compute_perplexity(text: str) -> float:
        probabilities = [
            compute_probability(ngram) / (UNSEEN_WORDS if ngram[-1] == "<unk>" else 1)
            for ngram in get_trigrams(text)
        ]
        return math.exp(-np.mean(np.log(probabilities)))

    cases = [*texts[:3], "", "w11 never seen", "w11 never seen"]
    docs_df = make_documents(
        spark, [(doc_id, text, "aa") for doc_id, text in enumerate(cases)]
    )
    scored_rows = (
        docs_df.select("doc_id", text_key())
        .join(model.perplexities(docs_df), "text_key")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.perplexity for row in scored_rows] == pytest.approx(
        list(map(compute_perplexity, cases)), rel=1e-5
    )


def test_rejects_low_quality_text_and_keeps_prose_including_duplicates(spark):
    rng = random.Random(0)
    clean_rows = [
        (prose(seed, lang=lang), lang) for seed in range(60) for lang in ("aa", "bb")
    ]
    clean_rows += [(prose(99), "aa")] * 40 + [(prose(98), None), (prose(97), "cc")]
    clean_rows.append((" ".join(prose(seed) for seed in range(100, 300)), "aa"))
    # Synthetic low-quality cases: random letters, markup, wrong language, repetition and too few words.
    low_quality_rows = [
        (" ".join("".join(rng.choices("qwxzkv", k=7)) for _ in range(80)), "aa"),
        (prose(1).replace(" ", "### "), "aa"),
        (prose(2).replace(" ", " | "), "aa"),
        (prose(3, lang="bb"), "aa"),
        ("one two three four " * 30, "aa"),
        (prose(4, 49), "aa"),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    rows = [(1, *row) for row in clean_rows] + [
        (None, *row) for row in low_quality_rows
    ]
    quality_df = evaluate_quality(
        with_conflicting_columns(
            make_documents(spark, rows), "KEPT", "perplexity", "key"
        )
    )
    assert Counter(quality_df.select("doc_id", "kept", "key").collect()) == {
        (1, True, "mine"): len(clean_rows),
        (None, False, "mine"): len(low_quality_rows),
    }


def test_rejects_text_below_min_perplexity(spark):
    # A synthetic template that is frequent in training. Its symbols keep it from influencing the perplexity bounds.
    template = " ".join(f"<field{i}>" for i in range(60))
    rows = [(doc_id, prose(doc_id), "aa") for doc_id in range(40)]
    training_rows = [(doc_id, prose(doc_id), "aa") for doc_id in range(100, 140)] + [
        (0, template, "aa")
    ] * 20
    model = fit_kneser_ney(make_documents(spark, training_rows), ["aa"])
    rejected_rows = (
        evaluate_quality(make_documents(spark, [*rows, (99, template, "aa")]), model)
        .filter("not kept")
        .collect()
    )
    assert [(row.doc_id, row.base_failed) for row in rejected_rows] == [(99, False)]
    assert rejected_rows[0].perplexity < rejected_rows[0].min_perplexity


def test_perplexity_bounds_are_robust_when_a_third_of_rows_are_gibberish(
    spark, tmp_path
):
    rows = [
        (doc_id, prose(doc_id) if doc_id < 100 else make_gibberish(doc_id), "aa")
        for doc_id in range(150)
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row.doc_id
        for row in document_quality(spark, str(tmp_path)).collect()
        if row.kept
    } == set(range(100))


def test_rejects_predictable_filler_and_keeps_near_duplicate_prose(
    spark, data_dir, tmp_path
):
    sample_df = read_table(spark, str(data_dir / "sf0.01"), "documents")
    texts = [
        row.text for row in sample_df.filter("lang = 'en'").orderBy("doc_id").collect()
    ]
    original = next(
        text
        for text in texts
        if 200 < len(split_words(text)) < 400 and not set(text) & set("#*$%&|<>")
    )
    common_words = [
        word
        for word, _ in Counter(
            filter(str.isalpha, split_words(" ".join(texts)))
        ).most_common(12)
    ]
    # Synthetic cases: near duplicates of one text, and filler containing only the most frequent words.
    rows = [(1, f"{original} {word}", "en") for word in common_words]
    rows += [
        (2, " ".join(random.Random(seed).choices(common_words, k=60)), "en")
        for seed in range(30)
    ]
    make_documents(spark, rows + [(0, text, "en") for text in texts]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    quality_df = (
        document_quality(spark, str(tmp_path))
        .filter("doc_id > 0")
        .select("doc_id", "base_failed", "kept")
    )
    assert Counter(quality_df.collect()) == {
        (1, False, True): 12,
        (2, False, False): 30,
    }


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents(spark, [])).collect() == []
