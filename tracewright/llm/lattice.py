"""Document scoring by marginal probability under a subword unigram model (Kudo 2018).

Each word is prefixed with a space, and a line feed marks the end of a text. A word's probability is the
product of its piece probabilities, summed over all segmentations. Pieces never cross word boundaries,
so a document's lattice is a chain of word lattices, and each distinct word is scored once.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    log10,
    struct,
    when,
    xxhash64,
)

from tracewright.llm.arrays import SortedHashArray, offsets_to_row_indices
from tracewright.llm.batches import (
    Batches,
    Columns,
    add_computed_columns,
    map_batches,
    slice_batches,
)
from tracewright.llm.columns import ascii_lower, named, split_words, as_text
from tracewright.llm.counts import find_count_cutoff, collect_arrays
from tracewright.llm.text import TextBatch
from tracewright.llm.vocabulary import Vocabulary
from tracewright.sources.scratch import materialize

END_TOKEN = "\n"

# The pseudo-count of a word in the baseline, and the mean pseudo-count of a piece in the lattice model.
SMOOTHING = 0.1

_NONE = -1


class PieceTrie:
    """Byte-level trie of vocabulary pieces. A text piece takes precedence over an identical fallback byte."""

    def __init__(self, vocabulary: Vocabulary):
        self.ids = {
            bytes([value]): int(piece_id)
            for value, piece_id in enumerate(vocabulary.byte_ids)
        }
        self.ids.update(
            (piece.encode(), piece_id) for piece, piece_id in vocabulary.pieces.items()
        )
        prefixes = sorted(
            {
                piece_bytes[:length]
                for piece_bytes in self.ids
                for length in range(len(piece_bytes) + 1)
            }
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        transitions = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self.children = SortedHashArray(transitions, np.arange(1, len(prefixes)), _NONE)
        self.piece_at = np.array(
            [self.ids.get(prefix, _NONE) for prefix in prefixes], np.int32
        )


class Lattice:
    """Segmentation lattice for a batch of strings, with byte boundaries as nodes and piece matches as arcs."""

    def __init__(self, strings: pa.Array, trie: PieceTrie):
        batch = TextBatch(strings, suffix="")
        row_indices = offsets_to_row_indices(batch.offsets)
        row_ends = batch.offsets[1:][row_indices]
        starts = np.arange(len(row_indices))
        nodes = np.zeros(len(row_indices), np.int64)
        length = 0
        arcs = [np.zeros((3, 0), np.int32)]
        while len(starts):
            nodes = trie.children[nodes << 8 | batch.bytes[starts + length]]
            length += 1
            starts = starts[nodes != _NONE]
            nodes = nodes[nodes != _NONE]
            pieces = trie.piece_at[nodes]
            match_starts = starts[pieces != _NONE]
            arcs.append(
                np.array(
                    [match_starts, match_starts + length, pieces[pieces != _NONE]],
                    np.int32,
                )
            )
            has_next_byte = starts + length < row_ends[starts]
            starts = starts[has_next_byte]
            nodes = nodes[has_next_byte]

        starts, ends, pieces = np.concatenate(arcs, axis=1)
        depths = ends - batch.offsets[row_indices[starts]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        # A string of n bytes has n + 1 boundaries, so a node id is the byte offset plus the row index.
        self._strings = row_indices[starts[order]].astype(np.int32)
        self._tails, self._heads = (
            starts[order] + self._strings,
            ends[order] + self._strings,
        )
        self._pieces = pieces[order]
        self._layers = [
            slice(*bounds) for bounds in pairwise(np.cumsum(np.bincount(depths)))
        ]
        self._firsts = batch.offsets[:-1] + np.arange(len(strings))
        self._lasts = batch.offsets[1:] + np.arange(len(strings))
        self._size = len(row_indices) + len(strings)

    def log_marginals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the natural log of each string's probability, summed over all segmentations."""
        return self._forward(log_probabilities[self._pieces])[self._lasts]

    def expected_counts(
        self, log_probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighted by string frequency."""
        weights = log_probabilities[self._pieces]
        forward = self._forward(weights)
        backward = self._sweep(
            weights, self._lasts, self._heads, self._tails, self._layers[::-1]
        )
        posteriors = np.exp(
            forward[self._tails]
            + weights
            + backward[self._heads]
            - forward[self._lasts][self._strings]
        )
        return np.bincount(
            self._pieces,
            posteriors * frequencies[self._strings],
            minlength=len(log_probabilities),
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            weights, self._firsts, self._tails, self._heads, self._layers
        )

    def _sweep(
        self,
        weights: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        layers: list[slice],
    ) -> np.ndarray:
        node_log_probs = np.full(self._size, -np.inf)
        node_log_probs[start_nodes] = 0
        for layer in layers:
            np.logaddexp.at(
                node_log_probs,
                targets[layer],
                node_log_probs[sources[layer]] + weights[layer],
            )
        return node_log_probs


def vocabulary_log_probabilities(vocabulary: Vocabulary) -> np.ndarray:
    """Convert vocabulary scores to normalised natural-log probabilities, indexed by piece id.

    Unigram scores are already log probabilities. BPE scores are negated merge ranks; they are detected
    by being all integers and converted using Zipf's law. Fallback bytes get the lowest score.
    """
    text_piece_ids = np.array(list(vocabulary.pieces.values()))
    scores = vocabulary.scores[text_piece_ids]
    if (scores == np.round(scores)).all():
        scores = -np.log(np.searchsorted(np.sort(-scores), -scores, side="right"))
    weights = np.full(len(vocabulary.scores), -np.inf)
    weights[vocabulary.byte_ids] = scores.min()
    weights[text_piece_ids] = scores
    return weights - np.logaddexp.reduce(weights)


def score_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column | None = None,
    refinements: int = 2,
    broadcast_words: int = 500_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, `held_out`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

    Tokens are the ASCII-lowercased words plus one end token. `score` is the log10 marginal probability
    of the full text. The set of pieces is fixed; their probabilities are initialised from the vocabulary
    scores and updated by `refinements` expectation-maximisation (EM) steps over all rows not `held_out`.
    `base_score` is the log10 probability under a smoothed word unigram model of the same training rows.
    `train_tokens` is their total token count, and `n_known` counts the document's tokens seen in training.

    Scores for up to `broadcast_words` of the most frequent words are broadcast so hot keys are never shuffled;
    the rest use a regular join. Null text is treated as empty, and null `held_out` as false. Rows with the
    same id and text each count in training but produce one output row. Other columns are ignored.
    """
    text = as_text(text_column)
    tokenized_df = documents.select(
        named(id_column).alias("id"),
        xxhash64(text).alias("version"),
        lit(held_out).eqNullSafe(True).alias("held_out"),
        array_append(split_words(ascii_lower(text)), END_TOKEN).alias("words"),
    )
    tokens_df = tokenized_df.select(
        "id", "version", "held_out", explode("words").alias("word")
    ).filter(col("word") != "")
    count_exprs = count("*").alias("count"), count_if(~col("held_out")).alias("trained")
    word_counts_df = materialize(tokens_df.groupBy("word").agg(*count_exprs))
    n_train_tokens, n_distinct_words = word_counts_df.agg(
        coalesce(F.sum("trained"), lit(0)), count_if(col("trained") > 0)
    ).first()

    base_score = log10(
        (col("trained") + SMOOTHING)
        / (n_train_tokens + SMOOTHING * (n_distinct_words + 1))
    )
    metrics = {"n_known": (col("trained") > 0).cast("long"), "base_score": base_score}
    word_scores_df = (
        materialize(_score_words(word_counts_df, vocabulary, refinements))
        .withColumns(metrics)
        .drop("trained")
    )
    totals_df = _sum_by_document(tokens_df, word_scores_df, broadcast_words).withColumn(
        "train_tokens", lit(n_train_tokens).cast("long")
    )
    result_columns = (
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    return totals_df.select(col("id").alias(id_column), *result_columns)


def _score_words(
    word_counts_df: DataFrame, vocabulary: Vocabulary, refinements: int
) -> DataFrame:
    broadcast_trie = word_counts_df.sparkSession.sparkContext.broadcast(
        PieceTrie(vocabulary)
    )
    prefixed_word = when(col("word") == END_TOKEN, END_TOKEN).otherwise(
        concat(lit(" "), "word")
    )
    train_df = word_counts_df.filter(col("trained") > 0).select(
        prefixed_word, "trained"
    )
    prior = vocabulary_log_probabilities(vocabulary)

    def run_em_step(log_probs: np.ndarray) -> np.ndarray:
        def compute_expected_counts(batches: Batches) -> Iterator[Columns]:
            counts = np.zeros(len(log_probs))
            for batch in slice_batches(batches):
                counts += Lattice(
                    batch.column(0), broadcast_trie.value
                ).expected_counts(log_probs, batch.column(1).to_numpy())
            yield np.flatnonzero(counts), counts[counts > 0]

        piece_ids, counts = collect_arrays(
            map_batches(train_df, compute_expected_counts, "piece long, used double")
            .groupBy("piece")
            .sum("used")
        )
        weights = prior + np.log(SMOOTHING * len(prior))
        weights[piece_ids] = np.logaddexp(weights[piece_ids], np.log(counts))
        return weights - np.logaddexp.reduce(weights)

    fitted_log_probs = prior
    for _ in range(refinements):
        fitted_log_probs = run_em_step(fitted_log_probs)

    def score_batch(strings: pa.Array) -> Columns:
        return [
            Lattice(strings, broadcast_trie.value).log_marginals(fitted_log_probs)
            / np.log(10)
        ]

    return add_computed_columns(
        word_counts_df, [prefixed_word], score_batch, "score double", keep=None
    )


def _sum_by_document(
    tokens_df: DataFrame, word_scores_df: DataFrame, broadcast_words: int
) -> DataFrame:
    document_keys = ("id", "version", "held_out")
    metrics = ("n_known", "base_score", "score")
    is_frequent = col("count") >= find_count_cutoff(word_scores_df, broadcast_words)
    partial_sums_df = (
        tokens_df.join(
            broadcast(word_scores_df.filter(is_frequent).drop("count")), "word", "left"
        )
        .groupBy(
            *document_keys, when(col("score").isNull(), col("word")).alias("rare_word")
        )
        .agg(
            count("*").alias("n"),
            count_if(col("word") == END_TOKEN).alias("copies"),
            *(F.sum(name).alias(name) for name in metrics),
        )
    )
    # Avoid null-key skew: give each document's frequent-word row its own join key that cannot match a word.
    join_key = coalesce("rare_word", concat_ws(" ", lit(""), "id", "version"))
    rare_words_df = word_scores_df.filter(~is_frequent).select(
        "word", struct(*metrics).alias("rare")
    )
    n_copies = F.sum("copies")
    totals = {
        name: F.sum(coalesce(name, col("n") * col("rare")[name])) / n_copies
        for name in metrics
    }
    return (
        partial_sums_df.withColumn("word", join_key)
        .join(rare_words_df, "word", "left")
        .groupBy(*document_keys)
        .agg(
            (F.sum("n") / n_copies).cast("long").alias("n_tokens"),
            totals["n_known"].cast("long").alias("n_known"),
            totals["base_score"].alias("base_score"),
            totals["score"].alias("score"),
        )
    )
