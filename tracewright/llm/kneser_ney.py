"""Per-language n-gram models with interpolated modified Kneser-Ney smoothing (Chen and Goodman 1998).

Spark counts every n-gram in the training texts, without pruning. Every word seen at least twice gets
its own token; words seen once are used to model out-of-vocabulary (OOV) words.

Most n-grams occur once, so a full n-gram table would be several times the size of the corpus. The model stores
the training texts as token blocks instead. To score texts, their n-grams and the training n-grams are
partitioned by context; each shard counts its own n-grams and returns one partial sum per text.

Only n-grams shared across shards are stored in a table, each with a weight: the log ratio of its probability
to its back-off probability. Frequent entries are broadcast and the rest are joined. Broadcast sizes do not
affect the results, and shard size affects only rounding.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    explode,
    get,
    least,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    xxhash64,
)

from tracewright.llm.arrays import SortedHashArray, mix, row_sums
from tracewright.llm.batches import Batches, Columns, map_batches, map_groups
from tracewright.llm.columns import category_index, deduplicate_by_key, as_text
from tracewright.llm.counts import (
    FrequencySplitTable,
    find_count_cutoff,
    pack_rows,
    collect_arrays,
    unpack_rows,
)
from tracewright.llm.gram_shards import (
    TOKEN_MASK,
    Grams,
    Layout,
    count_shard_ngrams,
    ngram_keys,
    factorize_keys,
    runs_of,
)
from tracewright.llm.token_blocks import (
    END,
    UNSEEN,
    TextFilter,
    Block,
    Lexicon,
    fit_lexicon,
    special_token_ids,
    read_blocks,
    materialize_blocks,
    explode_block_texts,
)
from tracewright.operators.frames import union_by_name
from tracewright.sources.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    short_lived_shuffles,
    materialize_in_batches,
)

# Assumed number of OOV words per language. The OOV probability mass is divided evenly among them.
UNSEEN_WORDS = 10_000_000

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
_FALLBACK_DISCOUNTS = np.array([0.5, 1.0, 1.5])

# Discounts are estimated from the counts of counts for n-grams seen up to this many times.
_RARE_THRESHOLD = 4


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model. A language's ID is its index in `languages`; one extra ID covers all other languages.

    `weights` is keyed by `ngram_keys`; a bigram ending in token 0 holds the log back-off weight of its context.
    `log_floors` holds each language's base log probability for a token, before any weight is added.
    `discounts` is indexed by context length, language and count (0, 1, 2 or 3+).
    """

    languages: Sequence[str | None]
    order: int
    lexicon: Lexicon
    training: DataFrame
    layout: Broadcast
    shard_tokens: int
    weights: FrequencySplitTable
    log_floors: np.ndarray
    discounts: np.ndarray
    unseen_words: int = UNSEEN_WORDS

    def without_context(self) -> "KneserNeyModel":
        """Return the unigram level of the model, where duplicates do not make a text more predictable.

        A word counts once per distinct predecessor, and all OOV words are treated as a single word.
        """
        return replace(self, order=1, unseen_words=1)

    def perplexities(
        self,
        documents: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
    ) -> DataFrame:
        """Return (text_key, perplexity) per distinct text and language. Perplexity is per word, including the end token."""
        return self.perplexities_of(
            self.tokenize(documents, text_column, language_column)
        )

    def tokenize(
        self,
        documents: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
    ) -> DataFrame:
        """Deduplicate the texts and materialize them as token blocks for `perplexities_of`."""
        keyed_texts = deduplicate_by_key(
            _select_keyed_texts(
                documents, self.languages, text_column, language_column
            ),
            "text_key",
        )
        return materialize_blocks(
            keyed_texts, self.lexicon, lambda texts, _: np.zeros(len(texts), bool)
        )

    def perplexities_of(self, blocks: DataFrame | None = None) -> DataFrame:
        """Return `perplexities` for tokenized texts. Defaults to all training input, including filtered-out texts."""
        input_blocks = self.training if blocks is None else blocks
        partial_scores = (
            self._terms_of_words(input_blocks)
            if self.order == 1
            else self._terms_in_context(input_blocks)
        )
        log_probs = partial_scores.groupBy("block", "place").agg(
            F.sum("value").alias("value")
        )
        perplexity = exp(-F.sum("value") / F.sum("n_tokens")).alias("perplexity")
        return (
            explode_block_texts(input_blocks)
            .join(log_probs, ["block", "place"])
            .groupBy("text_key")
            .agg(perplexity)
        )

    def _scorer(self) -> "_Scorer":
        broadcasts = self.layout, self.weights.frequent
        return _Scorer(
            self.order,
            *broadcasts,
            self.log_floors,
            self.discounts,
            math.log(self.unseen_words),
        )

    def _terms_of_words(self, blocks: DataFrame) -> DataFrame:
        scorer = self._scorer()
        partial_scores = map_batches(
            blocks, scorer.weigh_words, "block long, place long, value double"
        )
        if self.weights.rest is None:
            return partial_scores
        lookup_keys = map_batches(
            blocks, scorer.ask_for_words, "block long, place long, key long"
        )
        return union_by_name(
            partial_scores, lookup_keys.join(self.weights.rest, "key").drop("key")
        )

    def _terms_in_context(self, blocks: DataFrame) -> DataFrame:
        scorer, n_shards, n_replicas = self._scorer(), self.layout.value.n_shards, 1
        if blocks is not self.training:
            # Replicate a small model's shards so that a large corpus is not bottlenecked on a few tasks.
            n_tokens = (
                explode_block_texts(blocks).agg(F.sum("n_tokens")).first()[0] or 1
            )
            n_replicas = math.ceil(n_tokens / (n_shards * self.shard_tokens))
        replica_id = pmod(xxhash64("block"), lit(n_replicas)).alias("copy")
        joined_weights = None
        if self.weights.rest is not None:
            lookup_keys = map_batches(
                blocks, scorer.ask_for_shards, "shard long, block long, key long"
            )
            with short_lived_shuffles(blocks.sparkSession):
                joined_weights = materialize(
                    lookup_keys.select("shard", "key", replica_id).join(
                        self.weights.rest, "key"
                    )
                )

        def score_wave(wave: int, n_waves: int) -> DataFrame:
            build_runs = partial(
                runs_of,
                layout=self.layout,
                order=self.order,
                wave=wave,
                n_waves=n_waves,
            )
            shard_inputs = [build_runs(blocks).select("*", replica_id)]
            if blocks is not self.training:
                all_replica_ids = explode(sequence(lit(0), lit(n_replicas - 1))).alias(
                    "copy"
                )
                shard_inputs.append(
                    build_runs(self.training).select("shard", "run", all_replica_ids)
                )
            if joined_weights is not None:
                shard_inputs.append(
                    joined_weights.filter(
                        col("shard").between(
                            *self.layout.value.shards_in(wave, n_waves)
                        )
                    )
                )
            partial_scores = map_groups(
                union_by_name(*shard_inputs),
                ["shard", "copy"],
                scorer.score_shard,
                "block long, sums binary",
            )
            return map_groups(
                partial_scores,
                ["block"],
                _sum_partial_scores,
                "block long, place long, value double",
            )

        return materialize_in_batches(blocks.sparkSession, score_wave, n_shards)


@dataclass(frozen=True)
class _Scorer:
    """The model state and scoring steps used on executors."""

    order: int
    layout: Broadcast
    weights: Broadcast
    log_floors: np.ndarray
    discounts: np.ndarray
    unseen_cost: float

    def weigh_words(self, batches: Batches) -> Iterator[Columns]:
        """Yield each text's unigram log probability, excluding weights that are not broadcast."""
        for block in read_blocks(batches):
            lengths = np.diff(block.offsets)
            weights = np.nan_to_num(self._broadcast_weights(block.tokens))
            is_oov = block.tokens == np.repeat(
                special_token_ids(block.languages, UNSEEN), lengths
            )
            log_probs = row_sums(
                weights, block.offsets, np.float64
            ) - self.unseen_cost * row_sums(is_oov, block.offsets)
            log_probs += (lengths - 1) * self.log_floors[block.languages]
            yield np.full(len(log_probs), block.number), np.arange(
                len(log_probs)
            ), log_probs

    def ask_for_words(self, batches: Batches) -> Iterator[Columns]:
        """Yield each text's join keys for the weights that `weigh_words` excludes."""
        for block in read_blocks(batches):
            missing = self._missed_words(block)
            yield np.full(len(missing), block.number), np.searchsorted(
                block.offsets, missing
            ) - 1, block.tokens[missing]

    def ask_for_shards(self, batches: Batches) -> Iterator[Columns]:
        """Yield each shard's join keys for the weights it needs that are missing from the broadcast."""
        layout = self.layout.value
        for block in read_blocks(batches):
            tokens = block.tokens
            missing = self._missed_words(block)
            positions, keys = [missing], [tokens[missing]]
            bigram_ends = np.flatnonzero(layout.is_split(tokens[:-1])) + 1
            bigram_ends = bigram_ends[
                ~np.isin(bigram_ends, block.offsets, kind="table")
            ]
            bigram_keys = ngram_keys(
                np.stack([tokens[bigram_ends], tokens[bigram_ends - 1]])
            )
            for lookup_keys in (bigram_keys, bigram_keys & ~TOKEN_MASK):
                missing = np.isnan(self.weights.value[lookup_keys])
                positions.append(bigram_ends[missing])
                keys.append(lookup_keys[missing])
            keys = np.concatenate(keys)
            shards = layout.shards_at(tokens, np.concatenate(positions))
            unique_indices, _ = factorize_keys(mix(keys).view(np.int64) ^ shards)
            yield shards[unique_indices], np.full(
                len(unique_indices), block.number
            ), keys[unique_indices]

    def score_shard(self, batches: Batches) -> Iterator[Columns]:
        """Yield packed per-text sums of n-gram log probabilities for each run with a non-null block ID."""
        runs, block_ids, keys, values = (
            [],
            [],
            [np.zeros(0, np.int64)],
            [np.zeros(0, np.float32)],
        )
        for batch in batches:
            run_rows = batch.filter(batch["run"].is_valid())
            runs += run_rows["run"].to_pylist()
            block_ids += run_rows["block"].to_pylist()
            if len(run_rows) < len(batch):
                keys.append(batch["key"].drop_null().to_numpy())
                values.append(batch["value"].drop_null().to_numpy())
        keys, unique_indices = np.unique(np.concatenate(keys), return_index=True)
        joined_weights = SortedHashArray(
            keys, np.concatenate(values)[unique_indices], 0
        )
        ngrams, occurrences = count_shard_ngrams(runs, self.order)
        del runs
        log_probs = np.log(self._probabilities(ngrams, joined_weights))
        log_probs[
            ngrams.history[0] == special_token_ids(ngrams.languages, UNSEEN)
        ] -= self.unseen_cost
        runs_to_score = [
            (block_id, text_indices, ngram_indices)
            for block_id, (text_indices, ngram_indices) in zip(block_ids, occurrences)
            if block_id is not None
        ]
        yield [block_id for block_id, _, _ in runs_to_score], [
            _pack_partial_scores(text_indices, log_probs[ngram_indices])
            for _, text_indices, ngram_indices in runs_to_score
        ]

    def _probabilities(
        self, ngrams: Grams, joined_weights: SortedHashArray
    ) -> np.ndarray:
        history, languages, counts = ngrams
        if len(history) == 1:
            return np.exp(
                self.log_floors[languages] + self._weights(history[0], joined_weights)
            )
        lower_order_ngrams, suffix_indices = ngrams.shortened()
        lower_order_probs = self._probabilities(lower_order_ngrams, joined_weights)[
            suffix_indices
        ]
        del lower_order_ngrams, suffix_indices
        context_ids = factorize_keys(ngram_keys(history[1:]))[1]
        discounts = self.discounts[len(history) - 1].take(
            self.discounts.shape[2] * languages + np.minimum(counts, 3)
        )
        context_totals = np.bincount(context_ids, counts)
        discount_mass = np.bincount(context_ids, discounts)
        # An unseen context backs off to the lower-order probability unchanged.
        is_unseen = context_totals == 0
        context_totals[is_unseen] = discount_mass[is_unseen] = 1
        probabilities = np.subtract(counts, discounts, out=discounts)
        probabilities += discount_mass[context_ids] * lower_order_probs
        probabilities /= context_totals[context_ids]
        if len(history) == 2:
            is_shared = self.layout.value.is_split(history[1])
            bigram_keys = ngram_keys(history)[is_shared]
            weights = self._weights(bigram_keys, joined_weights) + self._weights(
                bigram_keys & ~TOKEN_MASK, joined_weights
            )
            probabilities[is_shared] = lower_order_probs[is_shared] * np.exp(weights)
        return probabilities

    @cached_property
    def _frequent_weights(self) -> np.ndarray:
        """Weights of frequent tokens, cached so they are looked up once per task rather than per occurrence."""
        tokens = np.arange(len(self.layout.value.widths), dtype=np.int32)
        return np.concatenate(
            [self.weights.value[chunk] for chunk in np.array_split(tokens, 16)]
        )

    def _broadcast_weights(self, tokens: np.ndarray) -> np.ndarray:
        weights = self._frequent_weights.take(tokens, mode="clip")
        uncached_indices = np.flatnonzero(tokens >= len(self._frequent_weights))
        weights[uncached_indices] = self.weights.value[tokens[uncached_indices]]
        return weights

    def _missed_words(self, block: Block) -> np.ndarray:
        is_missing = np.isnan(self._broadcast_weights(block.tokens))
        is_missing[block.offsets[:-1]] = False
        return np.flatnonzero(is_missing)

    def _weights(self, keys: np.ndarray, joined_weights: SortedHashArray) -> np.ndarray:
        weights = self.weights.value[keys].astype(np.float64)
        is_missing = np.isnan(weights)
        weights[is_missing] = joined_weights[keys[is_missing]]
        return weights


def text_key(text_column: str = "text", language_column: str = "lang") -> Column:
    """Return a 64-bit hash key for a text and its language."""
    language = as_text(language_column)
    return xxhash64(as_text(text_column), language, language.isNull()).alias("text_key")


def fit_kneser_ney(
    training: DataFrame,
    languages: Sequence[str | None],
    text_filter: TextFilter | None = None,
    order: int = 3,
    broadcast_words: int = 1_000_000,
    broadcast_grams: int = 1_000_000,
    text_column: str = "text",
    language_column: str = "lang",
    shard_tokens: int = 1_000_000,
) -> KneserNeyModel:
    """Fit a model for each of `languages` on the texts that pass `text_filter` (all texts by default).

    At most `broadcast_words` words and `broadcast_grams` n-grams are collected. The rest stay in scratch
    tables, so the model is valid only while those exist. A task counts about `shard_tokens` n-grams at a time.
    A language with no training text gets a uniform model.
    """
    if not 1 <= order <= 32:
        raise ValueError("order must be between 1 and 32")
    spark = training.sparkSession
    text_filter = text_filter or (lambda texts, _: np.ones(len(texts), bool))
    keyed_texts = _select_keyed_texts(training, languages, text_column, language_column)
    weights_path = f"{scratch_folder(spark)}/weights"
    with short_lived_shuffles(spark):
        lexicon = fit_lexicon(
            keyed_texts, len(languages) + 1, text_filter, broadcast_words
        )
        blocks = materialize_blocks(keyed_texts, lexicon, text_filter)
        layout = spark.sparkContext.broadcast(
            Layout.of(blocks, lexicon.n_frequent, shard_tokens)
        )
        with scratch_scope():
            shared_counts, discounts = _count_shared_ngrams(
                blocks, layout, order, len(languages) + 1
            )
            weights_df, log_floors = _fit_weights(
                shared_counts, discounts, lexicon.n_words + len((END, UNSEEN))
            )
            weights_df.write.parquet(weights_path)
    weights = _split_weights(
        spark.read.schema(weights_df.schema).parquet(weights_path), broadcast_grams
    )
    return KneserNeyModel(
        languages,
        order,
        lexicon,
        blocks,
        layout,
        shard_tokens,
        weights,
        log_floors,
        discounts,
    )


def _select_keyed_texts(
    documents: DataFrame,
    languages: Sequence[str | None],
    text_column: str,
    language_column: str,
) -> DataFrame:
    language_id = category_index(as_text(language_column), languages).alias("language")
    return documents.select(
        as_text(text_column).alias("text"),
        language_id,
        text_key(text_column, language_column),
    )


def _count_shared_ngrams(
    blocks: DataFrame, layout: Broadcast, order: int, n_languages: int
) -> tuple[DataFrame, np.ndarray]:
    """Return (language, length, key, count) for n-grams shared across shards, and the discounts for every order."""

    def count_shard(batches: Batches) -> Iterator[Columns]:
        """Yield shared n-gram counts by key, and counts of counts for the rest: key -c counts those seen c times."""
        ngrams = count_shard_ngrams(
            (run for batch in batches for run in batch["run"].to_pylist()), order
        )[0]
        for length in range(order, 0, -1):
            history, languages, counts = ngrams
            is_shared = (
                layout.value.is_split(history[1])
                if length == 2
                else np.full(len(counts), length == 1)
            )
            emit_mask = is_shared & (counts > 0)
            local_counts = np.where(is_shared, 0, counts)
            yield languages[emit_mask], np.full(emit_mask.sum(), length), ngram_keys(
                history[:, emit_mask]
            ), counts[emit_mask]
            histogram = np.bincount(
                (languages * _RARE_THRESHOLD + local_counts - 1)[
                    (local_counts > 0) & (local_counts <= _RARE_THRESHOLD)
                ]
            )
            bins = np.flatnonzero(histogram)
            yield bins // _RARE_THRESHOLD, np.full(
                len(bins), length
            ), -1 - bins % _RARE_THRESHOLD, histogram[bins]
            if length > 1:
                ngrams, _ = Grams(history, languages, local_counts).shortened()

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("language", "length", "key").agg(
            F.sum("count").alias("count")
        )

    def count_wave(wave: int, n_waves: int) -> DataFrame:
        runs = runs_of(blocks, layout, order, wave, n_waves, for_scoring=False)
        return sum_counts(
            map_groups(
                runs,
                ["shard"],
                count_shard,
                "language long, length long, key long, count long",
            )
        )

    key, count = col("key"), col("count")
    counts = materialize(
        sum_counts(
            materialize_in_batches(
                blocks.sparkSession, count_wave, layout.value.n_shards
            )
        )
    )
    continuations = counts.filter((col("length") == 2) & (key > 0))
    continuations = continuations.select(
        "language", lit(1), key.bitwiseAND(TOKEN_MASK), lit(1)
    )
    shared_counts = materialize(sum_counts(counts.filter(key > 0).union(continuations)))

    counts_of_counts = np.zeros((order, n_languages, _RARE_THRESHOLD))
    rare_ngrams = shared_counts.filter(count <= _RARE_THRESHOLD).select(
        "language", "length", -count, lit(1)
    )
    for language, length, negated_count, n_ngrams in sum_counts(
        counts.filter(key < 0).union(rare_ngrams)
    ).collect():
        counts_of_counts[length - 1, language, -negated_count - 1] = n_ngrams
    return shared_counts, np.array(
        [[[0, *modified_discounts(row)] for row in level] for level in counts_of_counts]
    )


def _fit_weights(
    shared_counts: DataFrame, discounts: np.ndarray, vocab_sizes: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Return (key, value, count) weights for shared n-grams and contexts, and each language's base log probability."""
    key = col("key")
    language = col("language")
    count = col("count")
    discounted_count = count - col("discount")
    backoff_mass = col("freed") * col("lower")
    log_ratio = log1p(discounted_count / backoff_mass)
    log_backoff = log(col("freed") / col("total"))

    def compute_order_stats(
        length: int, context: Column
    ) -> tuple[DataFrame, DataFrame]:
        discount = _lookup_by_index(
            discounts[length - 1].ravel(),
            discounts.shape[2] * language + least(count, lit(3)),
        )
        ngrams = shared_counts.filter(col("length") == length).withColumns(
            {"context": context, "discount": discount}
        )
        context_stats = ngrams.groupBy("context").agg(
            F.sum(count).alias("total"), F.sum("discount").alias("freed")
        )
        return ngrams.join(broadcast(context_stats), "context"), context_stats

    unigrams, context_stats = compute_order_stats(1, language)
    unigrams = unigrams.withColumn("lower", _lookup_by_index(1 / vocab_sizes, language))
    log_floors = -np.log(vocab_sizes)
    for language_id, value in context_stats.select("context", log_backoff).collect():
        log_floors[language_id] += value

    weights = unigrams.select(key, log_ratio.alias("value"), count)
    if len(discounts) > 1:
        unigram_probs = unigrams.select(
            key.alias("word"),
            ((discounted_count + backoff_mass) / col("total")).alias("lower"),
        )
        bigrams, context_stats = compute_order_stats(2, key.bitwiseAND(~TOKEN_MASK))
        bigrams = bigrams.withColumn("word", key.bitwiseAND(TOKEN_MASK)).join(
            unigram_probs, "word"
        )
        weights = weights.union(bigrams.select(key, log_ratio, count)).union(
            context_stats.select("context", log_backoff, "total")
        )
    return weights.withColumn("value", col("value").cast("float")), log_floors


def _lookup_by_index(values: np.ndarray, index: Column) -> Column:
    return get(lit(values.tolist()), index.cast("int"))


def _split_weights(weights_df: DataFrame, broadcast_size: int) -> FrequencySplitTable:
    """Split stored (key, value, count) rows by frequency. The broadcast lookup returns NaN for missing keys."""
    cutoff = find_count_cutoff(weights_df, broadcast_size)
    frequent = SortedHashArray(
        *collect_arrays(
            weights_df.filter(col("count") >= cutoff).select("key", "value")
        ),
        np.nan,
    )
    infrequent = (
        weights_df.filter(col("count") < cutoff).select("key", "value").hint("merge")
        if cutoff > 1
        else None
    )
    return FrequencySplitTable(
        weights_df.sparkSession.sparkContext.broadcast(frequent), infrequent
    )


def _pack_partial_scores(text_indices: np.ndarray, logs: np.ndarray) -> bytes:
    deltas = np.diff(text_indices, prepend=-1)
    text_starts = np.flatnonzero(deltas)
    return pack_rows(
        [
            deltas[text_starts],
            np.add.reduceat(logs, text_starts).astype(np.float32).view(np.int32),
        ]
    )


def _sum_partial_scores(batches: Batches) -> Iterator[Columns]:
    partial_scores = []
    for batch in batches:
        block_id = batch["block"][0].as_py()
        partial_scores += (
            unpack_rows(packed, 2) for packed in batch["sums"].to_pylist()
        )
    text_indices = np.concatenate(
        [np.cumsum(deltas) - 1 for deltas, _ in partial_scores]
    )
    sums = np.bincount(
        text_indices,
        np.concatenate([values for _, values in partial_scores]).view(np.float32),
    )
    yield np.full(len(sums), block_id), np.arange(len(sums)), sums


def modified_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams seen one to four times."""
    if not counts_of_counts.all():
        return _FALLBACK_DISCOUNTS
    counts = np.arange(1, 4)
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = (
        counts - (counts + 1) * scale * counts_of_counts[1:] / counts_of_counts[:-1]
    )
    return discounts if (discounts > 0).all() else _FALLBACK_DISCOUNTS
