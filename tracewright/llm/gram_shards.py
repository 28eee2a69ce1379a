"""Partition the n-grams of stored blocks so that all occurrences of a context land in the same shard.

The partition key is the last word of the context, so a shard can also count the lower-order n-grams down to
bigrams. A hot word that would exceed one shard is salted with the preceding word. Unigrams, and bigrams
that start with a salted word, are therefore shared across shards; every other n-gram belongs to exactly one.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tracewright.llm.arrays import (
    mix,
    lengths_to_offsets,
    offsets_to_row_indices,
    find_representative_indices,
)
from tracewright.llm.batches import Batches, Columns, chunk_by_size, map_batches
from tracewright.llm.counts import count_keys, pack_rows, collect_arrays, unpack_rows
from tracewright.llm.token_blocks import START, Block, special_token_ids, read_blocks

TOKEN_BITS = 32
TOKEN_MASK = (1 << TOKEN_BITS) - 1

_GRAMS_PER_CHUNK = 1_500_000


class Grams(NamedTuple):
    """N-grams with their languages and counts. Row k of `history` holds the tokens k positions before the last."""

    history: np.ndarray
    languages: np.ndarray
    counts: np.ndarray

    def merged(self) -> tuple["Grams", np.ndarray]:
        """Return the deduplicated n-grams with summed counts, and each input n-gram's index in the result."""
        unique_indices, inverse = factorize_keys(ngram_keys(self.history))
        counts = np.bincount(inverse, self.counts).astype(np.int32)
        return (
            Grams(
                self.history.take(unique_indices, axis=1),
                self.languages[unique_indices],
                counts,
            ),
            inverse,
        )

    def shortened(self) -> tuple["Grams", np.ndarray]:
        """Drop the first token and apply `merged`, giving continuation counts (distinct preceding tokens)."""
        return Grams(self.history[:-1], self.languages, self.counts > 0).merged()


@dataclass(frozen=True)
class Layout:
    """The first shard and shard count for each frequent token, followed by one entry for all other tokens."""

    firsts: np.ndarray
    widths: np.ndarray

    @classmethod
    def of(cls, blocks: DataFrame, n_frequent: int, shard_tokens: int) -> "Layout":
        """Build a layout with about `shard_tokens` occurrences per shard, assigning tokens in language order."""

        def extract_token_keys(
            packed: pa.Array, languages: pa.Array, lengths: pa.Array
        ) -> np.ndarray:
            tokens = np.concatenate(
                [unpack_rows(block.as_py(), 1)[0] for block in packed]
            )
            keys = np.repeat(
                languages.flatten().to_numpy() << TOKEN_BITS,
                lengths.flatten().to_numpy(),
            )
            keys |= tokens
            keys[tokens >= n_frequent] = n_frequent
            return keys

        keys, counts = collect_arrays(
            count_keys(
                blocks.select("tokens", "languages", "lengths"), extract_token_keys
            )
        )
        order = np.argsort(keys)
        tokens = keys[order] & TOKEN_MASK
        languages = keys[order] >> TOKEN_BITS
        counts = counts[order]
        first_shards = np.zeros(n_frequent + 1, np.int32)
        shard_counts = np.ones(n_frequent + 1, np.int32)
        # The start token cannot be salted because it has no preceding token.
        shard_counts[tokens] = np.where(
            tokens == special_token_ids(languages, START), 1, -(-counts // shard_tokens)
        )
        # Hot tokens get dedicated shards, so the remaining shards exceed the target size by at most 50%.
        is_hot = counts > shard_tokens // 2
        hot_offsets = lengths_to_offsets(shard_counts[tokens[is_hot]])
        first_shards[tokens[is_hot]] = hot_offsets[:-1]
        first_shards[tokens[~is_hot]] = (
            hot_offsets[-1] + lengths_to_offsets(counts[~is_hot])[:-1] // shard_tokens
        )
        return cls(first_shards, shard_counts)

    @cached_property
    def n_shards(self) -> int:
        return int((self.firsts + self.widths).max())

    def is_split(self, tokens: np.ndarray) -> np.ndarray:
        """Return whether each token is salted, meaning its continuations span multiple shards."""
        return (self.widths.take(tokens, mode="clip") > 1) & (
            tokens < len(self.widths) - 1
        )

    def shards_in(self, wave: int, n_waves: int) -> tuple[int, int]:
        """Return a wave's first and last shard. The range is contiguous so most salted words stay in one wave."""
        return (
            self.n_shards * wave // n_waves,
            self.n_shards * (wave + 1) // n_waves - 1,
        )

    def shards_at(self, tokens: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the shard of the n-gram ending at each position. A position must not be the start of a text."""
        previous = np.minimum(
            tokens[positions - 1], len(self.widths) - 1, dtype=np.int64
        )
        shards = self.firsts[previous]
        shard_counts = self.widths[previous]
        salted_indices = np.flatnonzero(shard_counts > 1)
        lookback = 1 + (previous[salted_indices] < len(self.widths) - 1)
        salts = mix(tokens[positions[salted_indices] - lookback]) >> np.uint64(33)
        shards[salted_indices] += salts.astype(np.int32) % shard_counts[salted_indices]
        return shards

    def deal(
        self, block: Block, order: int, wave: int, n_waves: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shard, text index and history of each n-gram in the block that belongs to the wave."""
        tokens, (first_shard, last_shard) = block.tokens, self.shards_in(wave, n_waves)
        is_candidate = (
            (self.firsts <= last_shard) & (self.firsts + self.widths > first_shard)
        ).take(tokens, mode="clip")
        is_candidate[block.offsets[1:] - 1] = False
        positions = np.flatnonzero(is_candidate) + 1
        shards = self.shards_at(tokens, positions)
        in_wave = (shards >= first_shard) & (shards <= last_shard)
        shards, positions = shards[in_wave], positions[in_wave]
        text_indices = offsets_to_row_indices(np.searchsorted(positions, block.offsets))
        starts = block.offsets[text_indices]
        return (
            shards,
            text_indices,
            np.stack(
                [tokens[np.maximum(positions - lag, starts)] for lag in range(order)]
            ),
        )


def ngram_keys(history: np.ndarray) -> np.ndarray:
    """Return a 64-bit key per n-gram: bit-packed tokens for unigrams and bigrams, a hash for higher orders."""
    keys = history[0].astype(np.int64)
    for i, tokens in enumerate(history[1:]):
        if i:
            keys = mix(keys).view(np.int64)
        keys ^= np.left_shift(tokens, TOKEN_BITS, dtype=np.int64)
    return keys


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one representative per distinct key, and the group ID of every key."""
    representatives = find_representative_indices(keys)
    unique_indices = np.flatnonzero(
        representatives == np.arange(len(keys), dtype=np.int32)
    )
    group_ids = np.empty(len(keys), np.int32)
    group_ids[unique_indices] = np.arange(len(unique_indices), dtype=np.int32)
    return unique_indices, group_ids[representatives]


def runs_of(
    blocks: DataFrame,
    layout: Broadcast,
    order: int,
    wave: int,
    n_waves: int,
    for_scoring: bool = True,
) -> DataFrame:
    """Return (shard, block, run) rows for the wave. A run holds one block's compressed n-grams for one shard.

    Scoring needs all n-grams, in text order. Counting needs only those from counted texts, in any order.
    """

    def partition_blocks(batches: Batches) -> Iterator[Columns]:
        for block in read_blocks(batches):
            block = block if for_scoring else block.only_counted()
            shards, text_indices, history = layout.value.deal(
                block, order, wave, n_waves
            )
            text_metadata = 2 * block.languages + block.counted
            shard_order = np.argsort(
                shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
            )
            rows = np.vstack(
                [text_indices, text_metadata[text_indices], history], dtype=np.int32
            ).take(shard_order, axis=1)
            shard_sizes = np.bincount(shards)
            nonempty_shards = np.flatnonzero(shard_sizes)
            runs = []
            for run in np.split(rows, np.cumsum(shard_sizes[nonempty_shards]), axis=1)[
                :-1
            ]:
                if for_scoring:
                    run[0, 1:] = np.diff(run[0])
                else:
                    run = _prepare_run_for_counting(run)
                runs.append(pack_rows(run))
            yield nonempty_shards, np.full(len(nonempty_shards), block.number), runs

    return map_batches(
        blocks.drop("text_keys"), partition_blocks, "shard long, block long, run binary"
    )


def count_shard_ngrams(
    runs: Iterable[bytes], order: int
) -> tuple[Grams, list[tuple[np.ndarray, np.ndarray]]]:
    """Return a shard's distinct n-grams and, per run, the text index and n-gram index of each occurrence.

    N-grams that appear only in uncounted texts have a count of 0. Runs are unpacked and merged
    in bounded chunks, so a heavily skewed context uses eight bytes per occurrence.
    """
    partial_counts = []
    ngram_indices = []
    text_indices = []
    for chunk in chunk_by_size(
        (unpack_rows(run, order + 2) for run in runs),
        lambda rows: rows.shape[1],
        _GRAMS_PER_CHUNK,
    ):
        text_indices += (np.cumsum(run[0], dtype=np.int32) for run in chunk)
        rows = np.concatenate([run[1:] for run in chunk], axis=1)
        chunk.clear()
        ngrams, chunk_inverse = Grams(rows[1:], rows[0] >> 1, rows[0] & 1).merged()
        ngram_indices.append(
            chunk_inverse + sum(len(part.counts) for part in partial_counts)
        )
        partial_counts.append(ngrams)
    ngram_indices = np.concatenate(ngram_indices)
    if len(partial_counts) > 1:
        ngrams, merged_inverse = Grams(
            *(np.concatenate(columns, axis=-1) for columns in zip(*partial_counts))
        ).merged()
        ngram_indices = merged_inverse[ngram_indices]
    return ngrams, list(
        zip(
            text_indices,
            np.split(ngram_indices, np.cumsum(list(map(len, text_indices)))),
        )
    )


def _prepare_run_for_counting(run: np.ndarray) -> np.ndarray:
    """Zero the run's text indices and sort its n-grams by their last two tokens to improve compression.

    When a shard holds most of a language, most n-grams overlap the previous one. Such runs compress better unsorted.
    """
    run[0], history = 0, run[2:]
    n_overlapping = (
        np.count_nonzero(history[0, :-1] == history[1, 1:]) if len(history) > 1 else 0
    )
    return (
        run
        if 2 * n_overlapping > run.shape[1]
        else run.take(np.argsort(ngram_keys(history[:2])), axis=1)
    )
