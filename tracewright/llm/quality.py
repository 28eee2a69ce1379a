"""Quality filtering with heuristic rules, followed by per-language bounds on n-gram perplexity."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, when

from tracewright.llm.arrays import (
    mix,
    offsets_to_row_indices,
    find_representative_indices,
    row_sums,
)
from tracewright.llm.bands import compute_inlier_ranges
from tracewright.llm.batches import Columns, add_computed_columns
from tracewright.llm.columns import (
    get_passthrough_columns,
    collect_categories,
    category_index,
    named,
    deduplicate_by_key,
    as_text,
)
from tracewright.llm.counts import MAX_LANGUAGES
from tracewright.llm.kneser_ney import KneserNeyModel, fit_kneser_ney, text_key
from tracewright.llm.text import TextBatch, Words
from tracewright.sources.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    short_lived_shuffles,
)

# Characters that are common in markup, tables and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"

_PERPLEXITY_COLUMNS = ("perplexity", "word_perplexity")


class TextMetrics(NamedTuple):
    """Per-text counts. Words and lines are compared case-sensitively using 64-bit hashes of all their bytes.

    `word_chars` counts the code points in words, `n_dup_lines` the lines that contain a word and duplicate
    an earlier line, and `n_repeat_words` the words covered by a repeated trigram.
    """

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    Each language's accepted range is centred on the median perplexity of its distinct reference texts. Its
    width is based on their median deviation and spans at least a factor of `margin` on either side, so a
    minority of low-quality texts cannot determine the bounds. Exact duplicates count once; removing them
    is left to deduplication.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_reference_symbol_percent: int = 10
    margin: float = 6.0
    min_reference_documents: int = 5

    def fails(self, metrics: TextMetrics) -> np.ndarray:
        """Return a mask of the texts that are too short or too repetitive."""
        is_repetitive = (
            100 * metrics.n_repeat_words > self.max_repeat_percent * metrics.n_words
        )
        return (metrics.n_words < self.min_words) | is_repetitive

    def is_reference(self, metrics: TextMetrics) -> np.ndarray:
        """Return a mask of the texts that resemble prose closely enough to train the model on."""
        has_few_symbols = (
            100 * metrics.n_symbols
            <= self.max_reference_symbol_percent * metrics.n_words
        )
        return has_few_symbols & ~self.fails(metrics)


def evaluate_quality(
    documents: DataFrame,
    model: KneserNeyModel | None = None,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
    language_column: str = "lang",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the `TextMetrics`, `base_failed`, `is_reference`, `model_number`, `perplexity` and its bounds, and `kept`.

    A row is kept if it passes the rules and is within its language's perplexity bounds, inclusive. If no
    `model` is given, one is fitted on all reference documents. Null is treated as a separate language.
    Languages with too few reference documents get null bounds, which reject nothing. A null text has no
    words and fails. Rows with the same text and language share a `text_key` and count once, but are all
    returned. `keep` lists the passthrough columns (all by default); output columns overwrite input columns
    of the same name.

    The model memorises reference texts, so good prose with near-duplicates gets very low perplexity. For
    reference texts, the lower bound is therefore `min_word_perplexity`, applied to the unigram `word_perplexity`.
    """
    languages, perplexities_df = _materialize_perplexities(
        documents, model, rules, text_column, language_column
    )

    def score_batch(
        texts: pa.Array, language_indices: pa.Array, text_keys: pa.Array
    ) -> Columns:
        batch = TextBatch(texts)
        metrics = measure(batch, batch.words())
        return (
            *metrics,
            rules.fails(metrics),
            rules.is_reference(metrics),
            language_indices,
            text_keys,
        )

    output_schema = ", ".join(f"{name} long" for name in TextMetrics._fields)
    output_schema += (
        ", base_failed boolean, is_reference boolean, model_number long, text_key long"
    )
    inputs = [as_text(text_column), category_index(as_text(language_column), languages)]
    inputs.append(text_key(text_column, language_column))
    metrics_df = materialize(
        add_computed_columns(
            documents,
            inputs,
            score_batch,
            output_schema,
            get_passthrough_columns(documents, keep, _PERPLEXITY_COLUMNS),
        )
    )
    scored_df = metrics_df.join(perplexities_df, "text_key").select(
        *map(named, metrics_df.columns), *_PERPLEXITY_COLUMNS
    )
    meets_lower_bound = when(
        col("is_reference"), col("word_perplexity") >= col("min_word_perplexity")
    )
    meets_lower_bound = meets_lower_bound.otherwise(
        col("perplexity") >= col("min_perplexity")
    )
    in_bounds = meets_lower_bound & (col("perplexity") <= col("max_perplexity"))
    reference_df = (
        metrics_df.filter("is_reference")
        .select("text_key", "model_number")
        .dropDuplicates(["text_key"])
    )
    reference_df = reference_df.join(perplexities_df, "text_key")
    (low, high), (word_low, _) = (
        _compute_perplexity_bounds(reference_df, name, len(languages), rules)
        for name in _PERPLEXITY_COLUMNS
    )
    with_bounds_df = scored_df.withColumns(
        {"min_perplexity": low, "max_perplexity": high, "min_word_perplexity": word_low}
    )
    return with_bounds_df.withColumn(
        "kept", ~col("base_failed") & coalesce(in_bounds, lit(True))
    )


def fit_reference_model(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
    language_column: str = "lang",
) -> KneserNeyModel:
    """Fit the n-gram model on all distinct texts that qualify as reference texts under `rules`."""

    def is_reference(texts: TextBatch, words: Words) -> np.ndarray:
        return rules.is_reference(_compute_rule_metrics(texts, words))

    languages = collect_categories(documents, as_text(language_column), MAX_LANGUAGES)
    texts_df = documents.select(
        as_text(text_column).alias("text"), as_text(language_column).alias("lang")
    )
    distinct_df = deduplicate_by_key(
        texts_df.withColumn("text_key", text_key()), "text_key"
    )
    return fit_kneser_ney(distinct_df, languages, is_reference)


def measure(texts: TextBatch, words: Words) -> TextMetrics:
    """Compute all metrics for a batch of complete texts."""
    is_char_start = (texts.bytes & 0xC0) != 0x80
    return _compute_rule_metrics(texts, words)._replace(
        word_chars=row_sums(texts.in_word() & is_char_start, texts.offsets),
        n_dup_lines=_count_duplicate_lines(texts, words),
    )


def _compute_rule_metrics(texts: TextBatch, words: Words) -> TextMetrics:
    """Compute only the metrics that `QualityRules` uses."""
    return TextMetrics(
        n_words=np.diff(words.offsets),
        word_chars=None,
        n_symbols=_count_symbols(texts),
        n_dup_lines=None,
        n_repeat_words=_count_repeated_words(words),
    )


def _materialize_perplexities(
    documents: DataFrame,
    model: KneserNeyModel | None,
    rules: QualityRules,
    text_column: str,
    language_column: str,
) -> tuple[Sequence[str | None], DataFrame]:
    """Return the model's languages and a table of both perplexities by `text_key`, cleaning up intermediate files."""
    spark = documents.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    with scratch_scope(), short_lived_shuffles(spark):
        blocks = (
            model.tokenize(documents, text_column, language_column) if model else None
        )
        model = model or fit_reference_model(
            documents, rules, text_column, language_column
        )
        word_perplexities_df = (
            model.without_context()
            .perplexities_of(blocks)
            .toDF("text_key", "word_perplexity")
        )
        perplexities_df = model.perplexities_of(blocks).join(
            word_perplexities_df, "text_key"
        )
        perplexities_df.write.parquet(path)
    return model.languages, spark.read.schema(perplexities_df.schema).parquet(path)


def _count_symbols(texts: TextBatch) -> np.ndarray:
    is_symbol = np.zeros(len(texts.bytes), bool)
    for symbol in SYMBOLS:
        is_symbol |= texts.bytes == symbol
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol), texts.offsets))


def _count_duplicate_lines(texts: TextBatch, words: Words) -> np.ndarray:
    ends = np.flatnonzero(texts.bytes == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_words = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_words], ends[has_words]
    row_indices = np.searchsorted(texts.offsets, starts, side="right") - 1
    _, first_occurrences = np.unique(
        texts.hash_spans(starts, ends) ^ mix(row_indices), return_index=True
    )
    return np.bincount(np.delete(row_indices, first_occurrences), minlength=len(texts))


def _count_repeated_words(words: Words, ngram_size: int = 3) -> np.ndarray:
    hashes, ngram_starts, offsets = words.windows(ngram_size)
    representatives = find_representative_indices(
        hashes + offsets_to_row_indices(offsets).view(np.uint64)
    )
    duplicates = np.flatnonzero(representatives != np.arange(len(representatives)))
    repeated_starts = ngram_starts[
        np.concatenate([duplicates, representatives[duplicates]])
    ]
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(ngram_size)] = True
    return row_sums(is_repeated, words.offsets)


def _compute_perplexity_bounds(
    reference_df: DataFrame,
    perplexity_column: str,
    n_languages: int,
    rules: QualityRules,
) -> list[Column]:
    ranges = compute_inlier_ranges(
        reference_df,
        "model_number",
        perplexity_column,
        rules.margin,
        rules.min_reference_documents,
    )
    lower_bounds = [ranges[i].low if i in ranges else None for i in range(n_languages)]
    upper_bounds = [ranges[i].high if i in ranges else None for i in range(n_languages)]
    language_index = col("model_number").cast("int")
    return [
        get(lit(bounds).cast("array<double>"), language_index)
        for bounds in (lower_bounds, upper_bounds)
    ]
