"""Test the corpus pipeline stages on synthetic data and the built-in queries on the sample tables."""

import html
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, size, split

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tracewright.llm import queries
from tracewright.llm.merge_dropout import decode_texts
from tracewright.sources.scratch import materialize


def test_each_stage_returns_expected_rows_with_values_unchanged(spark, vocabulary):
    clean_rows = [
        (doc_id, prose(doc_id, lang=lang), lang)
        for doc_id in range(80)
        for lang in ["aa" if doc_id % 4 else "bb"]
    ]
    clean_rows += [
        (80, prose(80), None),
        (None, prose(81), "aa"),
        (82, " ".join(map(prose, range(200, 240))), "aa"),
    ]
    # Synthetic cases: low-quality text, text without letters, exact and near duplicates, and a repeated row.
    low_quality_rows = [
        (100 + i, text, "aa")
        for i, text in enumerate([*EDGE_CASE_TEXTS, prose(1).replace(" ", "### ")])
    ]
    numeric_row = (200, " ".join(map(str, range(70))), "cc")
    duplicate_rows = [
        (300, clean_rows[1][1], "aa"),
        (301, clean_rows[2][1] + " more", "aa"),
        clean_rows[3],
    ]
    docs_df = make_documents(
        spark, [*clean_rows, *low_quality_rows, numeric_row, *duplicate_rows]
    ).withColumn("source", lit(None).cast("string"))
    docs_df = with_conflicting_columns(
        docs_df, "kept", "score", "original", "rate", "id"
    )

    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(
            materialize(stage(spark, outputs[-1] if outputs else docs_df, ""))
        )
    assert all(
        df.columns == docs_df.columns and df.subtract(docs_df).isEmpty()
        for df in outputs[:-1]
    )

    quality_filtered_df, lang_filtered_df, deduplicated_df, mixed_df = (
        df.select("doc_id", "text", "lang") for df in outputs[:-1]
    )
    assert_rows_equal(quality_filtered_df, [*clean_rows, numeric_row, *duplicate_rows])
    assert_rows_equal(lang_filtered_df, [*clean_rows, *duplicate_rows])
    assert_rows_equal(deduplicated_df, clean_rows)
    word_counts = dict(
        mixed_df.groupBy("lang").agg(F.sum(size(split("text", r"\s")))).collect()
    )
    assert 0.65 < word_counts["bb"] / word_counts["aa"] < 1.5
    assert_rows_equal(
        decode_texts(outputs[-1], vocabulary).select(mixed_df.columns),
        mixed_df.collect(),
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    make_documents(spark, []).withColumn("source", lit("web")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.fixture
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


def test_sample_language_predictions_match_held_out_labels(spark, sample):
    predictions_df = queries.document_languages(spark, sample).join(
        queries.read_table(spark, sample, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(avg((col("lang") == col("lang_pred")).cast("int")))
        .first()[0]
        > 0.98
    )


def test_sample_quality_filter_matches_labels(spark, sample):
    quality_df = queries.document_quality(spark, sample).join(
        queries.read_table(spark, sample, "labels"), "doc_id"
    )
    pass_rates = dict(
        quality_df.filter("not base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_sample_page_extraction_matches_article_text(spark, sample):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = queries.read_table(spark, sample, "pages").collect()
    extracted_df = queries.page_texts(spark, sample).select("page_id", "text")
    assert_rows_equal(
        extracted_df,
        [(page.page_id, extract_article_text(page.html)) for page in pages],
    )
