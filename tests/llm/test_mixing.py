"""Test sampling rates against the mix targets and the least-squares optimality conditions."""

from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan
from tracewright.llm.mixing import (
    MixTargets,
    fit_domain_classifier,
    fit_sampling_rates,
    mix_documents,
    plan_mix,
)
from tracewright.llm.queries import document_mix


@pytest.fixture(scope="module")
def classifier(spark):
    labelled_rows = [
        (seed, prose(seed, lang=lang), lang)
        for seed in range(1000, 1010)
        for lang in ("aa", "bb")
    ]
    return fit_domain_classifier(
        make_documents(
            spark, [*labelled_rows, (None, None, "aa"), (None, "text", None)]
        ),
        "lang",
    )


def get_fitted_rates(
    spark,
    token_counts: np.ndarray,
    posteriors: np.ndarray,
    shares: list[float],
    targets: MixTargets,
) -> np.ndarray:
    rows = zip(
        range(len(token_counts)),
        [1] * len(token_counts),
        token_counts.tolist(),
        posteriors.tolist(),
    )
    df = make_df(
        spark, "id long, n_rows long, n_tokens long, posterior array<double>", rows
    )
    return np.array(
        [row.rate for row in sorted(fit_sampling_rates(df, shares, targets).collect())]
    )


def test_rates_meet_targets_with_soft_domain_assignments(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 500, size=300)
    posteriors = rng.dirichlet([3, 1, 1], size=300)
    rates = get_fitted_rates(
        spark, token_counts, posteriors, [0.4, 0.35, 0.25], MixTargets(budget=0.8)
    )
    assert (rates * token_counts) @ posteriors / token_counts.sum() == pytest.approx(
        [0.32, 0.28, 0.2], abs=1e-4
    )
    assert rates.min() == 0 and rates.max() <= 4


def test_unreachable_target_warns_and_returns_closest_mix(spark, caplog):
    rates = get_fitted_rates(
        spark, np.array([90, 10]), np.eye(2), [0.45, 0.55], MixTargets(max_rate=2.0)
    )
    assert rates == pytest.approx([0.5, 2.0]) and "not reached" in caplog.text


def test_rare_domain_is_upsampled_to_target_share(spark, tmp_path):
    rows = [
        (doc_id, prose(doc_id, lang=lang), lang)
        for doc_id in range(200)
        for lang in ["bb" if doc_id < 2 else "aa"]
    ]
    make_documents(spark, rows).selectExpr("*", "lang AS source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    plan_rows = document_mix(spark, str(tmp_path)).collect()
    assert np.mean(
        [row.rate * row.posterior["bb"] for row in plan_rows]
    ) == pytest.approx(0.5, abs=1e-4)
    assert mix(spark, make_documents(spark, rows), "").where(
        "lang = 'bb'"
    ).count() == pytest.approx(100, abs=2)


def test_empty_domain_does_not_inflate_token_count(spark, caplog):
    token_counts = np.array([10_000, 100])
    posteriors = np.array([[1.0, 0.0], [0.99, 0.01]])
    assert (
        get_fitted_rates(spark, token_counts, posteriors, [0.5, 0.5], MixTargets())
        @ token_counts
        <= token_counts.sum()
    )
    assert "not reached" in caplog.text


def test_plan_mix_classifies_held_out_rows_and_samples_by_weight(spark, classifier):
    rows = [
        (doc_id, prose(doc_id, 40, lang), lang)
        for doc_id in range(800)
        for lang in ["bb" if doc_id % 4 == 0 else "aa"]
    ]
    rows += (
        [(None, text, None) for text in EDGE_CASE_TEXTS * 2]
        + rows[:20]
        + [(900, prose(1, 3000, "bb"), "bb")]
    )
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "rate", "document", "row"
    )
    plan_df = plan_mix(docs_df, classifier, MixTargets({"aa": 1, "bb": 3, "unseen": 9}))
    plan_rows = plan_df.collect()
    total_tokens = sum(len(split_words(text)) for _, text, _ in rows)

    assert Counter((row.doc_id, row.text, row.lang) for row in plan_rows) == Counter(
        rows
    )
    assert all(row.posterior[row.lang] > 0.99 for row in plan_rows if row.lang)
    assert all(
        row.n_tokens == len(split_words(row.text))
        and (row.rate > 0) == (row.n_tokens > 0)
        for row in plan_rows
    )
    for domain, target_share in (("aa", 0.25), ("bb", 0.75)):
        token_shares = (
            np.array([row.n_tokens * row.posterior[domain] for row in plan_rows])
            / total_tokens
        )
        assert token_shares @ [row.rate for row in plan_rows] == pytest.approx(
            target_share, abs=1e-4
        )
        assert token_shares @ [row.n_copies for row in plan_rows] == pytest.approx(
            target_share, abs=0.08
        )
    assert not any(
        node in get_physical_plan(plan_df) for node in ("Python", "Arrow", "Pandas")
    )


def test_mix_documents_replicates_full_rows_as_planned(spark, classifier):
    rows = [(1, prose(1, 300), "aa"), (2, prose(2, 100, "bb"), "bb"), (3, None, None)]
    mixed_df = mix_documents(
        with_conflicting_columns(make_documents(spark, rows), "n_copies"),
        classifier,
        MixTargets({"bb": 1}, budget=0.75),
    )
    assert_rows_equal(mixed_df, [(*rows[1], "mine", "mine", "mine")] * 3)


def test_handles_empty_corpus_and_empty_training_set(spark, classifier):
    empty_df = make_documents(spark, [])
    assert mix_documents(empty_df, classifier).collect() == []
    unclassified_df = plan_mix(
        make_documents(spark, [(1, "a b", None)]),
        fit_domain_classifier(empty_df, "lang"),
        keep=[],
    )
    assert_rows_equal(unclassified_df, [(2, {}, 1.0, 1)])


def test_shares_require_positive_weight_for_a_known_domain():
    with pytest.raises(ValueError, match="positive"):
        MixTargets({"cc": 1}).shares(["aa", "bb"])
