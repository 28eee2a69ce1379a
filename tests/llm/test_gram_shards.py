"""Tests for the sharded n-gram model: disk usage and consistent results across shard layouts."""

from unittest.mock import Mock

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose
from tracewright.llm import gram_shards, kneser_ney
from tracewright.llm.arrays import GOLDEN_GAMMA
from tracewright.llm.counts import pack_rows
from tracewright.llm.kneser_ney import fit_kneser_ney
from tracewright.llm.token_blocks import END, START, Block
from tracewright.sources import scratch


def test_model_uses_less_disk_than_training_text(spark, tmp_path, monkeypatch):
    rows = [(doc_id, prose(doc_id, 1000), "aa") for doc_id in range(200)]
    monkeypatch.setattr(scratch, "shared_folder", lambda _: tmp_path.as_uri())
    fit_kneser_ney(make_documents(spark, rows), ["aa"], broadcast_words=500)
    stored_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert 0 < stored_bytes < sum(len(text) for _, text, _ in rows) / 2
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING) == "false"
    assert spark.catalog.listTables(pattern="tracewright*") == []


@pytest.mark.parametrize("order", [2, 4])
def test_sharded_perplexities_match_single_shard(spark, order):
    rows = [
        (doc_id, prose(doc_id, lang=lang), lang)
        for doc_id in range(8)
        for lang in ("aa", "bb")
    ]
    train_df = make_documents(
        spark, rows + [(0, text, "aa") for text in EDGE_CASE_TEXTS]
    )
    unsharded, sharded = (
        fit_kneser_ney(train_df, ["aa", "bb"], order=order, shard_tokens=size)
        for size in (10_000, 20)
    )
    assert (
        unsharded.layout.value.n_shards == 1
        and sharded.layout.value.is_split(np.arange(100)).sum() > 5
    )
    expected = dict(unsharded.perplexities_of().collect())
    assert dict(sharded.perplexities_of().collect()) == pytest.approx(
        expected, rel=1e-5
    )


def test_small_model_scores_larger_corpus_with_replicated_shards(spark):
    rows = [
        (doc_id, prose(doc_id), "aa" if doc_id < 50 else "unknown")
        for doc_id in range(60)
    ]
    model = fit_kneser_ney(make_documents(spark, rows[:5]), ["aa"], shard_tokens=1000)
    expected = dict(model.perplexities_of().collect())
    actual = dict(model.perplexities(make_documents(spark, rows)).collect())
    assert len(actual) == len(rows) and {
        key: actual[key] for key in expected
    } == pytest.approx(expected, rel=1e-6)


def test_waves_emit_each_ngram_once_without_redundant_hashing(monkeypatch):
    texts = np.random.default_rng(0).integers(3, 7, (20, 50), np.int32)
    texts[:, 0], texts[:, -1] = START, END
    block = Block(
        0,
        texts.ravel(),
        np.arange(0, texts.size + 1, 50),
        np.zeros(20, int),
        np.ones(20, int),
    )
    layout = gram_shards.Layout(
        np.array([11, 11, 11, 0, 3, 6, 9, 11]), np.array([1, 1, 1, 3, 3, 3, 2, 1])
    )
    monkeypatch.setattr(gram_shards, "mix", Mock(wraps=gram_shards.mix))

    def partition_ngrams(n_waves: int) -> list[list[int]]:
        waves = [
            np.vstack(layout.deal(block, 2, wave, n_waves)) for wave in range(n_waves)
        ]
        return sorted(np.hstack(waves).T.tolist())

    ngrams = partition_ngrams(4)
    assert sum(len(call.args[0]) for call in gram_shards.mix.call_args_list) <= len(
        ngrams
    )
    bigrams = [
        [index, word, prev_word]
        for index, text in enumerate(texts)
        for prev_word, word in zip(text, text[1:])
    ]
    assert sorted(ngram[1:] for ngram in ngrams) == sorted(bigrams)
    assert ngrams == partition_ngrams(1) == partition_ngrams(3)


def test_rare_ngram_weights_are_looked_up_once_for_all_waves(spark, monkeypatch):
    train_df = make_documents(
        spark, [(doc_id, prose(doc_id), "aa") for doc_id in range(16)]
    )
    expected = dict(fit_kneser_ney(train_df, ["aa"]).perplexities_of().collect())
    model = fit_kneser_ney(train_df, ["aa"], broadcast_grams=10, shard_tokens=5)
    assert model.layout.value.n_shards > spark.sparkContext.defaultParallelism
    monkeypatch.setattr(kneser_ney, "map_batches", Mock(wraps=kneser_ney.map_batches))
    assert dict(model.perplexities_of().collect()) == pytest.approx(expected, rel=1e-5)
    assert kneser_ney.map_batches.call_count == 1


@pytest.mark.parametrize(
    "order, shard_tokens, share",
    [(1, 1_000_000, 0.8), (3, 3000, 0.8), (3, 1_000_000, 1)],
)
def test_fitting_shuffles_less_than_scoring_for_the_same_counts(
    spark, monkeypatch, order, shard_tokens, share
):
    def is_within_word_limit(_, words) -> np.ndarray:
        return np.diff(words.offsets) <= 1000

    def count_ngrams(runs: list[bytes]) -> dict[tuple, int]:
        ngrams, _ = gram_shards.count_shard_ngrams(runs, order)
        return dict(zip(zip(ngrams.languages, *ngrams.history), ngrams.counts))

    rows = [
        (doc_id, prose(doc_id % 20, 1000 + (doc_id == 0)), "aa") for doc_id in range(22)
    ]
    rows += [(None, text, lang) for text in EDGE_CASE_TEXTS for lang in ("aa", None)]
    monkeypatch.setattr(kneser_ney, "map_groups", Mock(wraps=kneser_ney.map_groups))
    model = fit_kneser_ney(
        make_documents(spark, rows),
        [None, "aa"],
        is_within_word_limit,
        order,
        shard_tokens=shard_tokens,
    )
    fitting_runs = [
        row.run
        for call in kneser_ney.map_groups.call_args_list
        for row in call.args[0].collect()
    ]
    scoring_runs = [
        row.run
        for row in gram_shards.runs_of(
            model.training, model.layout, order, 0, 1
        ).collect()
    ]
    assert count_ngrams(fitting_runs) == {
        ngram: count for ngram, count in count_ngrams(scoring_runs).items() if count
    }
    assert sum(map(len, fitting_runs)) < share * sum(map(len, scoring_runs))


def test_model_scores_all_texts_when_all_are_excluded_from_training(spark):
    rows = [(1, text, None) for text in [prose(1), *EDGE_CASE_TEXTS]]
    model = fit_kneser_ney(
        make_documents(spark, rows), [None], lambda texts, _: np.zeros(len(texts), bool)
    )
    uniform_df = fit_kneser_ney(make_documents(spark, []), [None]).perplexities(
        make_documents(spark, rows)
    )
    assert dict(model.perplexities_of().collect()) == pytest.approx(
        dict(uniform_df.collect())
    )


def test_factorize_keys_handles_truncated_hash_collisions():
    colliding_key = pow(int(GOLDEN_GAMMA), -1, 2**64)
    keys = np.array([0, colliding_key, 0, colliding_key, 7], np.uint64).view(np.int64)
    unique_indices, group_ids = gram_shards.factorize_keys(keys)
    assert len(unique_indices) == 3 and (keys[unique_indices][group_ids] == keys).all()


def test_runs_are_counted_across_chunks(monkeypatch):
    monkeypatch.setattr(gram_shards, "_GRAMS_PER_CHUNK", 2)
    runs = [
        pack_rows([[3, 0, 1], [1, 1, 0], words]) for words in ([7, 8, 9], [8, 8, 7])
    ]
    ngrams, occurrences = gram_shards.count_shard_ngrams(runs, order=1)
    assert dict(zip(ngrams.history[0], ngrams.counts)) == {7: 1, 8: 3, 9: 0}
    actual = [
        (text_ids.tolist(), ngrams.history[0, indices].tolist())
        for text_ids, indices in occurrences
    ]
    assert actual == [([3, 3, 4], [7, 8, 9]), ([3, 3, 4], [8, 8, 7])]
