"""Store a corpus as token ids in compressed blocks that are compact on disk and cheap to scan repeatedly.

Each word that occurs at least twice in a language gets an id, and frequent words get the lowest ids.
They are preceded by three special tokens per language: start of text, end of text and out-of-vocabulary word.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_agg,
    arrays_zip,
    col,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    size,
    struct,
)

from tracewright.llm.arrays import (
    SortedHashArray,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tracewright.llm.batches import (
    Batches,
    Columns,
    chunk_by_size,
    map_batches,
    slice_batches,
)
from tracewright.llm.counts import (
    LANGUAGE_SHIFT,
    FrequencySplitTable,
    find_count_cutoff,
    count_keys,
    pack_rows,
    collect_arrays,
    unpack_rows,
)
from tracewright.llm.text import TextBatch, Words
from tracewright.operators.groups import hot_group_partition_count
from tracewright.sources.scratch import bucketed, materialize, scratch_folder

START, END, UNSEEN = _MARKS = range(3)

TextFilter = Callable[[TextBatch, Words], np.ndarray]

_BLOCK_TOKENS, _BLOCKS_PER_TASK = 2_000_000, 16
_BLOCK_SCHEMA = "tokens binary, text_keys array<long>, languages array<long>, counted array<long>, lengths array<long>"

# Token values are precompressed and megabytes each. Parquet's codec, dictionary and statistics would only copy them.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary#tokens": "false",
    "parquet.column.statistics.enabled#tokens": "false",
}

# Non-broadcast words get their ids from this many interleaved sequences to avoid a single-partition window.
_SERIES = 1024


class Block(NamedTuple):
    """Complete texts as a ragged token array, each from START to END. `counted` flags the training texts."""

    number: int
    tokens: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    counted: np.ndarray

    def only_counted(self) -> "Block":
        """Return a block containing only the training texts."""
        mask = self.counted > 0
        lengths = np.diff(self.offsets)
        tokens = self.tokens[np.repeat(mask, lengths)]
        return Block(
            self.number,
            tokens,
            lengths_to_offsets(lengths[mask]),
            self.languages[mask],
            self.counted[mask],
        )


@dataclass(frozen=True)
class Lexicon(FrequencySplitTable):
    """Mapping from word key to token id. Special tokens and frequent words have ids below `n_frequent`.

    `n_words` holds the vocabulary size of each language.
    """

    n_frequent: int
    n_words: np.ndarray


def special_token_ids(languages: np.ndarray, token_type: int) -> np.ndarray:
    """Return the id of the START, END or UNSEEN token for each language."""
    return len(_MARKS) * languages + token_type


def fit_lexicon(
    df: DataFrame, n_languages: int, text_filter: TextFilter, broadcast_size: int
) -> Lexicon:
    """Assign ids to words occurring at least twice in the (text, language) rows that pass `text_filter`."""

    def extract_word_keys(texts: pa.Array, languages: pa.Array) -> np.ndarray:
        text_batch = TextBatch(texts)
        words = text_batch.words()
        mask = text_filter(text_batch, words)
        return _word_keys(words.of_texts(mask), languages.to_numpy()[mask])

    word_counts = materialize(
        count_keys(df.select("text", "language"), extract_word_keys).filter(
            col("count") >= 2
        )
    )
    n_words = np.zeros(n_languages, np.int64)
    for language, vocab_size in (
        word_counts.groupBy(shiftright("key", LANGUAGE_SHIFT)).count().collect()
    ):
        n_words[language] = vocab_size
    if n_words.sum() > 2_000_000_000:
        raise ValueError(
            "a lexicon of more than two billion words cannot be numbered in 31 bits"
        )

    cutoff = find_count_cutoff(word_counts, broadcast_size)
    n_special = len(_MARKS) * n_languages
    keys, counts = collect_arrays(word_counts.filter(col("count") >= cutoff))
    n_frequent = n_special + len(keys)
    frequent = SortedHashArray(
        keys[np.lexsort([keys, -counts])],
        np.arange(n_special, n_frequent, dtype=np.int32),
        -1,
    )
    bucket = col("key") % _SERIES
    token_id = (
        n_frequent
        + bucket
        + _SERIES * (row_number().over(Window.partitionBy(bucket).orderBy("key")) - 1)
    )
    rare_words = word_counts.filter(col("count") < cutoff).select(
        "key", token_id.alias("value")
    )
    rare_words = materialize(rare_words).hint("merge") if cutoff > 1 else None
    return Lexicon(
        df.sparkSession.sparkContext.broadcast(frequent),
        rare_words,
        n_frequent,
        n_words,
    )


def materialize_blocks(
    df: DataFrame, lexicon: Lexicon, text_filter: TextFilter
) -> DataFrame:
    """Write all (text, language, text_key) rows as blocks, flagging those that pass `text_filter` as `counted`.

    Words outside the broadcast part of the lexicon are resolved by a join that shuffles only their keys.
    """
    unresolved = _build_unresolved_blocks(df, lexicon, text_filter).withColumn(
        "block", monotonically_increasing_id()
    )
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/blocks"
    if lexicon.rest is None:
        unresolved.drop("rare").write.options(**_BLOCK_WRITE_OPTIONS).parquet(path)
    else:
        with bucketed(
            unresolved,
            "block",
            hot_group_partition_count(spark),
            **_BLOCK_WRITE_OPTIONS,
        ) as bucketed_blocks:
            _resolve_rare_tokens(bucketed_blocks, lexicon).write.options(
                **_BLOCK_WRITE_OPTIONS
            ).parquet(path)
    blocks = spark.read.schema(f"{_BLOCK_SCHEMA}, block long").parquet(path)
    # Coalesce to amortize Python task startup, which costs about as much as reading a block.
    return blocks.coalesce(
        max(blocks.count() // _BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism)
    )


def read_blocks(batches: Batches) -> Iterator[Block]:
    """Decompress and yield stored blocks one at a time."""
    for batch in batches:
        metadata_columns = batch["languages"], batch["counted"], batch["lengths"]
        for block_id, packed, *text_metadata in zip(
            batch["block"], batch["tokens"], *metadata_columns
        ):
            languages, counted, lengths = (
                values.values.to_numpy() for values in text_metadata
            )
            yield Block(
                block_id.as_py(),
                unpack_rows(packed.as_py(), 1)[0],
                lengths_to_offsets(lengths),
                languages,
                counted,
            )


def explode_block_texts(blocks: DataFrame) -> DataFrame:
    """Return one (block, place, text_key, n_tokens) row per text. `n_tokens` includes END but not START."""
    texts = blocks.select(
        "block", posexplode(arrays_zip("text_keys", "lengths")).alias("place", "text")
    )
    n_tokens = (col("text.lengths") - 1).alias("n_tokens")
    return texts.select(
        "block", "place", col("text.text_keys").alias("text_key"), n_tokens
    )


def _build_unresolved_blocks(
    df: DataFrame, lexicon: Lexicon, text_filter: TextFilter
) -> DataFrame:
    """Build blocks in which token ids >= `n_frequent` are placeholders for the unresolved word keys in `rare`."""
    frequent = lexicon.frequent
    n_frequent = lexicon.n_frequent
    has_rare_words = lexicon.rest is not None

    def tokenize(batch: pa.RecordBatch) -> Columns:
        text_batch = TextBatch(batch["text"])
        languages = batch["language"].to_numpy().copy()
        words = text_batch.words()
        lengths = np.diff(words.offsets) + 2
        tokens = np.repeat(special_token_ids(languages, END).astype(np.int32), lengths)
        tokens[lengths_to_offsets(lengths)[:-1]] = special_token_ids(languages, START)
        keys = _word_keys(words, languages)
        token_ids = frequent.value[keys]
        tokens[np.arange(len(keys)) + 2 * offsets_to_row_indices(words.offsets) + 1] = (
            token_ids
        )
        counted = text_filter(text_batch, words).astype(np.int64)
        return (
            tokens,
            keys[token_ids < 0],
            batch["text_key"].to_numpy().copy(),
            languages,
            counted,
            lengths,
        )

    def build_blocks(batches: Batches) -> Iterator[Columns]:
        for parts in chunk_by_size(
            map(tokenize, slice_batches(batches)),
            lambda part: len(part[0]),
            _BLOCK_TOKENS,
        ):
            tokens, unmatched_keys, text_keys, languages, counted, lengths = map(
                np.concatenate, zip(*parts)
            )
            rare_keys = unmatched_keys[:0]
            if has_rare_words:
                rare_keys, rare_indices = np.unique(unmatched_keys, return_inverse=True)
                tokens[tokens < 0] = n_frequent + rare_indices
            yield [_pack_tokens(tokens, languages, lengths)], [text_keys], [
                languages
            ], [counted], [lengths], [rare_keys]

    return map_batches(df, build_blocks, f"{_BLOCK_SCHEMA}, rare array<long>")


def _resolve_rare_tokens(unresolved: DataFrame, lexicon: Lexicon) -> DataFrame:
    n_frequent = lexicon.n_frequent

    def replace_placeholders(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            packed = []
            for block, n_rare, matches in zip(
                read_blocks([batch]), batch["n_rare"], batch["found"]
            ):
                token_ids = np.full(n_rare.as_py(), -1)
                if matches.is_valid:
                    token_ids[matches.values.field("place").to_numpy()] = (
                        matches.values.field("value").to_numpy()
                    )
                is_rare = block.tokens >= n_frequent
                block.tokens[is_rare] = token_ids[block.tokens[is_rare] - n_frequent]
                packed.append(
                    _pack_tokens(block.tokens, block.languages, np.diff(block.offsets))
                )
            yield packed, *(
                batch[name]
                for name in ("text_keys", "languages", "counted", "lengths", "block")
            )

    matches = unresolved.select("block", posexplode("rare").alias("place", "key")).join(
        lexicon.rest, "key"
    )
    matches = (
        matches.repartition("block")
        .groupBy("block")
        .agg(array_agg(struct("place", "value")).alias("found"))
    )
    blocks = (
        unresolved.withColumn("n_rare", size("rare"))
        .drop("rare")
        .join(matches.hint("merge"), "block", "left")
    )
    return map_batches(blocks, replace_placeholders, f"{_BLOCK_SCHEMA}, block long")


def _word_keys(words: Words, languages: np.ndarray) -> np.ndarray:
    hashes = (words.hashes >> np.uint64(64 - LANGUAGE_SHIFT)).view(np.int64)
    return hashes | np.repeat(languages << LANGUAGE_SHIFT, np.diff(words.offsets))


def _pack_tokens(
    tokens: np.ndarray, languages: np.ndarray, lengths: np.ndarray
) -> bytes:
    """Compress the tokens, replacing out-of-vocabulary words with UNSEEN."""
    return pack_rows(
        [
            np.where(
                tokens < 0,
                np.repeat(
                    special_token_ids(languages, UNSEEN).astype(np.int32), lengths
                ),
                tokens,
            )
        ]
    )
