"""Language identification with prediction by partial matching (PPM; Cleary and Witten 1984; Moffat 1990).

Each language is modelled by a byte-level context tree. A text is scored under every tree with frozen
counts, using escape method C with exclusion, and assigned the language with the shortest code length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from tracewright.llm.arrays import (
    SortedHashArray,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from tracewright.llm.bands import compute_inlier_ranges
from tracewright.llm.batches import Columns, add_computed_columns
from tracewright.llm.columns import (
    get_passthrough_columns,
    collect_categories,
    category_index,
    named,
    as_text,
)
from tracewright.llm.counts import (
    LANGUAGE_BITS,
    LANGUAGE_SHIFT,
    MAX_LANGUAGES,
    find_count_cutoff,
    count_keys,
    collect_arrays,
)
from tracewright.llm.text import TextBatch
from tracewright.sources.scratch import materialize

UNDETERMINED = "und"

# Key layout, from high to low bits: language, context length, context bytes, next byte.
_DEPTH_SHIFT = 48
_MAX_ORDER = 5

# While the highest-order contexts are counted, the context length bits store the fold index instead.
_MAX_FOLDS = 1 << LANGUAGE_SHIFT - _DEPTH_SHIFT

_MIN_TEXTS_FOR_LIMIT = 5
_RESULT_COLUMNS = ("lang_pred", "score", "bits_per_byte", "margin", "accepted")


@dataclass(frozen=True)
class ContextTrees:
    """Frozen PPM statistics for all languages.

    `followers` maps (context, next byte) to a count. `nodes` maps a context to its total count, its number of
    distinct next bytes, and the count of those bytes in the parent context, which is excluded after an escape.
    """

    languages: Sequence[str]
    order: int
    followers: SortedHashArray
    nodes: SortedHashArray

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length of each text in bits, with one column per language."""
        ngrams, offsets = _byte_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.int64)
        lengths = np.zeros((len(texts), len(self.languages)))
        for language_id in range(len(self.languages)):
            lengths[:, language_id] = row_sums(
                self.byte_costs(unique_ngrams, language_id).take(indices),
                offsets,
                np.float64,
            )
        return lengths

    def byte_costs(self, ngrams: np.ndarray, language_id: int) -> np.ndarray:
        """Return the cost in bits of each n-gram's last byte, given the preceding `order` bytes."""
        probability = np.ones(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_count = excluded_bytes = np.zeros(len(ngrams))
        for depth in range(self.order, -1, -1):
            keys = _truncate_to_depth(
                ngrams[pending] | language_id << LANGUAGE_SHIFT, depth
            )
            count = self.followers[keys]
            total, n_distinct, parent_counts = (
                self.nodes[keys >> 8].astype(np.float64).T
            )
            escaped = count == 0
            numerator = np.where(escaped, n_distinct, count)
            denominator = total - excluded_count + n_distinct
            probability[pending] *= np.divide(
                numerator, denominator, out=np.ones(len(keys)), where=n_distinct > 0
            )
            pending = pending[escaped]
            excluded_count = parent_counts[escaped]
            excluded_bytes = n_distinct[escaped]
        probability[pending] /= 256 - excluded_bytes
        return -np.log2(probability)


def fit_context_trees(
    labelled_df: DataFrame,
    order: int = 4,
    max_entries: int = 1_000_000,
    text_column: str = "text",
    language_column: str = "lang",
) -> ContextTrees:
    """Fit trees with contexts of up to `order` bytes on all rows that have both a text and a language.

    To bound the broadcast size, at most `max_entries` of the most frequent (context, byte) entries are kept.
    Pruned entries are scored by escaping to a shorter context. Duplicate rows are counted each time.
    """
    languages, entries_df = _count_entries(
        labelled_df, order, 1, text_column, language_column
    )
    return _build_trees(
        entries_df.select("key", "count"), languages, order, max_entries
    )


def fit_held_out_trees(
    labelled_df: DataFrame,
    folds: int = 4,
    order: int = 4,
    max_entries: int = 1_000_000,
    text_column: str = "text",
    language_column: str = "lang",
) -> list[ContextTrees]:
    """Fit one model per fold on all other folds, as in `fit_context_trees`. Identical texts share a fold."""
    if not 2 <= folds <= _MAX_FOLDS:
        raise ValueError(f"folds must be between 2 and {_MAX_FOLDS}")
    languages, entries_df = _count_entries(
        labelled_df, order, folds, text_column, language_column
    )
    train_counts = (
        (col("count") - col("by_fold")[fold]).alias("count") for fold in range(folds)
    )
    return [
        _build_trees(entries_df.select("key", count), languages, order, max_entries)
        for count in train_counts
    ]


def _count_entries(
    labelled_df: DataFrame,
    order: int,
    folds: int,
    text_column: str,
    language_column: str,
) -> tuple[list[str], DataFrame]:
    """Return the languages and a (key, count, by_fold) DataFrame covering every context length."""
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 0 and {_MAX_ORDER}")
    text = as_text(text_column)
    language = as_text(language_column)
    labelled_df = labelled_df.filter(language.isNotNull() & (text != ""))
    languages = collect_categories(labelled_df, language, MAX_LANGUAGES)

    def build_keys(
        texts: pa.Array, language_ids: pa.Array, fold_ids: pa.Array
    ) -> np.ndarray:
        ngrams, offsets = _byte_ngrams(texts, order)
        key_prefixes = (
            language_ids.to_numpy() << LANGUAGE_SHIFT
            | fold_ids.to_numpy() << _DEPTH_SHIFT
        )
        return ngrams | np.repeat(key_prefixes, np.diff(offsets))

    # N-grams differing only in fold or first byte roll up to the same entries, so pre-aggregate them in one task before the shuffle.
    fold_and_first_byte_mask = (_MAX_FOLDS - 1) << _DEPTH_SHIFT | 0xFF << 8 * order
    input_df = labelled_df.select(
        text, category_index(language, languages), _assign_text_fold(text, folds)
    )
    ngram_counts_df = count_keys(
        input_df, build_keys, minor_bits=fold_and_first_byte_mask
    )
    suffixes = [
        col("key").bitwiseAND(_context_mask(depth)).bitwiseOR(depth << _DEPTH_SHIFT)
        for depth in range(order + 1)
    ]
    fold_id = shiftright("key", _DEPTH_SHIFT).bitwiseAND(_MAX_FOLDS - 1).alias("fold")
    entries_df = ngram_counts_df.select(
        fold_id, explode(array(*suffixes)).alias("key"), "count"
    )
    fold_counts = array(
        *(
            F.sum(when(col("fold") == fold, col("count")).otherwise(0))
            for fold in range(folds)
        )
    )
    return languages, materialize(
        entries_df.groupBy("key").agg(
            F.sum("count").alias("count"), fold_counts.alias("by_fold")
        )
    )


def _build_trees(
    entries_df: DataFrame, languages: Sequence[str], order: int, max_entries: int
) -> ContextTrees:
    entries_df = entries_df.filter(col("count") > 0)
    keys, counts = collect_arrays(
        entries_df.filter(col("count") >= find_count_cutoff(entries_df, max_entries))
    )

    followers = _build_count_table(keys, counts, 0)
    depths = (keys & ~LANGUAGE_BITS) >> _DEPTH_SHIFT
    parent_counts = followers[_truncate_to_depth(keys, np.maximum(depths - 1, 0))]
    contexts, context_indices = np.unique(keys >> 8, return_inverse=True)
    statistics = np.stack(
        [
            np.bincount(context_indices, weights)
            for weights in (counts, None, parent_counts)
        ],
        axis=1,
    )
    return ContextTrees(
        languages, order, followers, _build_count_table(contexts, statistics, (0, 0, 0))
    )


def _build_count_table(
    keys: np.ndarray, counts: np.ndarray, default: int | tuple
) -> SortedHashArray:
    """Store counts in the smallest integer dtype that fits, since every task holds the trees of all folds."""
    downcast_counts = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
    return SortedHashArray(keys, downcast_counts, default, spare_bits=1)


def identify_language_adaptive(
    documents: DataFrame,
    trees: ContextTrees | Sequence[ContextTrees],
    min_margin_ratio: float = 0.5,
    rate_tolerance: float = 1.3,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Run `identify_language` and reject outliers, using per-language thresholds computed over distinct texts.

    `margin` must be at least `min_margin_ratio` times the language's median. A fixed threshold would not work,
    as all margins shrink when larger trees learn other languages from mixed-language texts. Bits per byte must
    not exceed the language's inlier range, whose upper bound is at least `rate_tolerance` times the median.
    Neither threshold applies to a language with fewer than five texts.

    Trees memorise their training data, so use `fit_held_out_trees` when scoring training documents.
    """
    passthrough = {
        f"column_{i}": name
        for i, name in enumerate(
            get_passthrough_columns(documents, keep, _RESULT_COLUMNS)
        )
    }
    text = as_text(text_column)
    input_df = documents.select(
        *map(named, passthrough.values()), xxhash64(text), text
    ).toDF(*passthrough, "text_key", "text")
    predictions_df = materialize(
        identify_language(input_df, trees, keep=[*passthrough, "text_key"])
    )

    accepted_df = (
        predictions_df.filter("accepted")
        .select("text_key", "lang_pred", "bits_per_byte", "margin")
        .distinct()
    )
    margin_ranges = compute_inlier_ranges(
        accepted_df, "lang_pred", "margin", 1.0, _MIN_TEXTS_FOR_LIMIT
    )
    rate_ranges = compute_inlier_ranges(
        accepted_df, "lang_pred", "bits_per_byte", rate_tolerance, _MIN_TEXTS_FOR_LIMIT
    )
    is_low_margin = col("margin") < _lookup_language_threshold(
        {lang: min_margin_ratio * stats.median for lang, stats in margin_ranges.items()}
    )
    is_high_rate = col("bits_per_byte") > _lookup_language_threshold(
        {lang: stats.high for lang, stats in rate_ranges.items()}
    )
    result_df = predictions_df.withColumn(
        "accepted", col("accepted") & ~(is_low_margin | is_high_rate).eqNullSafe(True)
    )
    return result_df.drop("text_key").toDF(*passthrough.values(), *_RESULT_COLUMNS)


def identify_language(
    documents: DataFrame,
    trees: ContextTrees | Sequence[ContextTrees],
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `lang_pred`, `score`, `bits_per_byte`, `margin` and `accepted`, based only on each row's full text.

    With trees from `fit_held_out_trees`, each text is scored by the model that excludes its fold. `margin` is
    the gap in bits per byte between the best and second-best language, or null if there is only one.
    `score` is the best language's posterior under a uniform prior, with ties broken alphabetically.
    A row is accepted if its score is at least `min_score` and its code length is at most
    `max_bits_per_byte`, which rejects unknown scripts. Texts that are null or contain no letters, and all
    texts when the trees were fitted on no data, are labelled `und` with score 0 and rejected.
    `keep` lists the passthrough columns (default: all); added columns replace those with the same name.
    """
    models = [trees] if isinstance(trees, ContextTrees) else list(trees)
    broadcast_models = documents.sparkSession.sparkContext.broadcast(models)

    def identify_batch(
        texts: pa.Array, has_letter: pa.Array, folds: pa.Array
    ) -> Columns:
        is_scorable = has_letter.fill_null(False).to_numpy(zero_copy_only=False) & bool(
            broadcast_models.value[0].languages
        )
        predictions = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        margin = np.full(len(texts), np.nan)
        for fold in np.unique(folds.to_numpy()[is_scorable]):
            model = broadcast_models.value[fold]
            fold_mask = is_scorable & (folds.to_numpy() == fold)
            fold_texts = texts.filter(fold_mask)
            bits = model.code_lengths(fold_texts)
            n_bytes = pc.binary_length(fold_texts).to_numpy()
            min_bits = bits.min(axis=1)
            predictions[fold_mask] = np.array(model.languages, object)[
                bits.argmin(axis=1)
            ]
            score[fold_mask] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[fold_mask] = min_bits / n_bytes
            if len(model.languages) > 1:
                margin[fold_mask] = (np.sort(bits)[:, 1] - min_bits) / n_bytes
        accepted = (
            is_scorable & (score >= min_score) & (bits_per_byte <= max_bits_per_byte)
        )
        return (
            predictions,
            score,
            pa.array(bits_per_byte, mask=~is_scorable),
            pa.array(margin, mask=np.isnan(margin)),
            accepted,
        )

    text = as_text(text_column)
    output_schema = "lang_pred string, score double, bits_per_byte double, margin double, accepted boolean"
    return add_computed_columns(
        documents,
        [text, text.rlike(r"\p{L}"), _assign_text_fold(text, len(models))],
        identify_batch,
        output_schema,
        keep,
    )


def _lookup_language_threshold(thresholds: dict[str, float]) -> Column:
    index = category_index(col("lang_pred"), list(thresholds)).cast("int")
    return get(lit(list(thresholds.values())).cast("array<double>"), index)


def _assign_text_fold(text: Column, folds: int) -> Column:
    return pmod(xxhash64(text), lit(folds))


def _byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return packed n-grams of `order` + 1 bytes and their per-text offsets. Texts are left-padded with spaces."""
    padded = TextBatch(texts, prefix=" " * order, suffix="")
    lengths = np.diff(padded.offsets) - order
    return padded.leading_bytes(
        concat_ranges(padded.offsets[:-1], lengths), order + 1
    ).view(np.int64), lengths_to_offsets(lengths)


def _context_mask(depth: int | np.ndarray) -> int | np.ndarray:
    return LANGUAGE_BITS | (1 << 8 * (depth + 1)) - 1


def _truncate_to_depth(keys: np.ndarray, depth: int | np.ndarray) -> np.ndarray:
    return keys & _context_mask(depth) | depth << _DEPTH_SHIFT
