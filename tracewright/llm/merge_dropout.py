"""SentencePiece BPE encoding with seeded merge dropout (Provilkov et al. 2020), and lossless decoding.

Adjacent symbols that form a piece are merge candidates, applied highest score first and leftmost
first on ties. A candidate is dropped if a hash of the seed, the row key, its position and the merged
piece falls below the dropout rate. Segmentation is therefore deterministic per row: it is stable
across task retries and repartitioning, and varies with the seed.
"""

import heapq
import sys
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from tracewright.llm.arrays import (
    SortedHashArray,
    mix,
    mix_scalar,
    lengths_to_offsets,
    concat_ranges,
)
from tracewright.llm.batches import Columns, add_computed_columns
from tracewright.llm.columns import named, as_text
from tracewright.llm.text import TextBatch
from tracewright.llm.vocabulary import Vocabulary

_NONE = -1

# Bits dropped from a 64-bit hash to match the 53-bit precision of the dropout rate.
_UNUSED_BITS = 11

# Spans of up to this many characters are merged in vectorised steps; longer spans each use a heap.
_LOCKSTEP_LENGTH = 256
_NO_MERGE = np.iinfo(np.int32).max


class MergeCodec:
    """BPE encoder and decoder. The size of its lookup tables depends only on the vocabulary.

    Text is not normalised. One space is prepended, as in SentencePiece. A literal U+2581 is encoded
    with byte fallback, because as a piece it would decode to a space.
    """

    def __init__(self, vocabulary: Vocabulary):
        pieces = vocabulary.pieces
        self.byte_ids = vocabulary.byte_ids
        self.spellings = pa.array(vocabulary.spellings(), pa.binary())
        self.ranks = np.unique(-vocabulary.scores, return_inverse=True)[1].astype(
            np.int32
        )
        self.character_ids = np.full(sys.maxunicode + 1, _NONE, np.int32)
        merges, adjacent_pairs = {}, set()
        for piece, piece_id in pieces.items():
            if len(piece) == 1:
                self.character_ids[ord(piece)] = piece_id
            splits = (
                (pieces.get(piece[:i]), pieces.get(piece[i:]))
                for i in range(1, len(piece))
            )
            merges.update(
                (_pack_pair(*pair), piece_id) for pair in splits if None not in pair
            )
            adjacent_pairs.update(
                _pack_pair(*pair)
                for pair in pairwise(map(pieces.get, piece))
                if None not in pair
            )
        self.merge_of = merges
        self.merges = SortedHashArray(
            np.array(list(merges)), np.array(list(merges.values()), np.int64), _NONE
        )
        self.adjoins = SortedHashArray(
            np.array(list(adjacent_pairs)), np.ones(len(adjacent_pairs), bool), False
        )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text to piece ids, seeded by its 64-bit key. Empty text yields no ids; null stays null."""
        texts = texts.cast(pa.string())
        batch = TextBatch(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
            ),
            suffix="",
        )
        byte_starts = np.append(
            np.flatnonzero((batch.bytes & 0xC0) != 0x80), len(batch.bytes)
        )
        offsets = np.searchsorted(byte_starts, batch.offsets)
        code_points = np.frombuffer(
            batch.bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_ids = self.character_ids.take(code_points).astype(np.int64)

        candidates = _MergeCandidates(self, char_ids, offsets, keys, dropout)
        candidates.work_off()

        oov_indices = np.flatnonzero(char_ids == _NONE)
        token_counts = (candidates.symbols != _NONE).astype(np.int64)
        token_counts[oov_indices] = n_bytes = (
            byte_starts[oov_indices + 1] - byte_starts[oov_indices]
        )
        token_offsets = lengths_to_offsets(token_counts)
        ids = np.repeat(candidates.symbols.astype(np.int32), token_counts)
        ids[concat_ranges(token_offsets[oov_indices], n_bytes)] = self.byte_ids[
            batch.bytes[concat_ranges(byte_starts[oov_indices], n_bytes)]
        ]
        return pa.ListArray.from_arrays(
            token_offsets[offsets].astype(np.int32), ids, mask=texts.is_null()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null or unknown ids and invalid UTF-8 become U+FFFD."""
        flat_ids = ids.flatten()
        is_valid = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.spellings))
        )
        piece_bytes = self.spellings.take(
            pc.if_else(is_valid, flat_ids, None)
        ).fill_null("\N{REPLACEMENT CHARACTER}".encode())
        offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        ).astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, piece_bytes, mask=ids.is_null()), b""
        ).to_pylist()
        texts = [
            None if text is None else text.removeprefix(b" ").decode(errors="replace")
            for text in joined
        ]
        return pa.array(texts, pa.string())


class _MergeCandidates:
    """Linked list of symbols, indexed by start position, tracking each one's candidate merge with the next.

    Two characters that are never adjacent in any piece cannot be merged. The spans between such
    boundaries, mostly words, are therefore independent, and one vectorised step applies the next merge in each.
    """

    def __init__(
        self,
        codec: MergeCodec,
        char_ids: np.ndarray,
        offsets: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ):
        self._codec = codec
        self._threshold = int(dropout * 2 ** (64 - _UNUSED_BITS))
        self._salts = mix(concat_ranges(keys, np.diff(offsets)))
        self.symbols = char_ids.copy()

        is_boundary = np.ones(len(char_ids) + 1, bool)
        is_boundary[1:-1] = ~codec.adjoins[_pack_pair(char_ids[:-1], char_ids[1:])]
        is_boundary[offsets] = True
        self._bounds = np.flatnonzero(is_boundary)
        positions = np.arange(len(char_ids))
        self._left = np.where(is_boundary[:-1], _NONE, positions - 1)
        self._right = np.where(is_boundary[1:], _NONE, positions + 1)
        self._column = (
            concat_ranges(0, np.diff(self._bounds)) % _LOCKSTEP_LENGTH
        ).astype(np.int32)
        self._offered = np.full(len(char_ids), _NONE)
        self._priority = np.full(len(char_ids) + 1, _NO_MERGE, np.int32)
        self._offer(positions)

    def work_off(self) -> None:
        """Apply merges until no candidates remain."""
        spans = np.stack([self._bounds[:-1], self._bounds[1:]], axis=1)
        is_long = np.diff(self._bounds) > _LOCKSTEP_LENGTH
        for start, end in spans[is_long]:
            self._work_off_with_heap(slice(start, end))
        spans = spans[~is_long]
        while len(spans):
            best_priorities = np.minimum.reduceat(self._priority, spans.ravel())[::2]
            active = np.flatnonzero(best_priorities != _NO_MERGE)
            spans = spans.take(active, axis=0)
            self._merge(spans[:, 0] + best_priorities[active] % _LOCKSTEP_LENGTH)

    def _work_off_with_heap(self, span: slice) -> None:
        """Merge one long span in the same order using a heap, as a vectorised step per merge would be quadratic."""
        symbols = self.symbols[span].tolist()
        salts = self._salts[span]
        heap = []
        left = list(range(_NONE, len(symbols) - 1))
        right = [*range(1, len(symbols)), _NONE]

        def lookup_merge(pos: int) -> int | None:
            if pos == _NONE or right[pos] == _NONE:
                return None
            return self._codec.merge_of.get(
                _pack_pair(symbols[pos], symbols[right[pos]])
            )

        def push_candidate(pos: int) -> None:
            merged_id = lookup_merge(pos)
            if (
                merged_id is not None
                and mix_scalar(salts.item(pos) + merged_id) >> _UNUSED_BITS
                >= self._threshold
            ):
                heapq.heappush(
                    heap, (self._codec.ranks.item(merged_id), pos, merged_id)
                )

        for pos in range(len(symbols)):
            push_candidate(pos)
        while heap:
            _, pos, merged_id = heapq.heappop(heap)
            if lookup_merge(pos) == merged_id:
                right_pos = right[pos]
                symbols[pos], symbols[right_pos], right[pos] = (
                    merged_id,
                    _NONE,
                    right[right_pos],
                )
                if right[pos] != _NONE:
                    left[right[pos]] = pos
                push_candidate(left[pos])
                push_candidate(pos)
        self.symbols[span] = symbols

    def _merge(self, positions: np.ndarray) -> None:
        """Merge the symbols at `positions`, one per span, with their right neighbours."""
        right_positions = self._right[positions]
        self.symbols[positions], self.symbols[right_positions] = (
            self._offered[positions],
            _NONE,
        )
        self._priority[positions] = self._priority[right_positions] = _NO_MERGE
        self._right[positions] = next_positions = self._right[right_positions]
        self._left[next_positions[next_positions != _NONE]] = positions[
            next_positions != _NONE
        ]
        prev_positions = self._left[positions]
        self._offer(
            np.concatenate([positions, prev_positions[prev_positions != _NONE]])
        )

    def _offer(self, positions: np.ndarray) -> None:
        positions = positions[self._right[positions] != _NONE]
        merged_ids = self._codec.merges[
            _pack_pair(self.symbols[positions], self.symbols[self._right[positions]])
        ]
        is_dropped = (
            mix(self._salts[positions] + merged_ids.view(np.uint64)) >> _UNUSED_BITS
            < self._threshold
        )
        priority = (
            self._codec.ranks[merged_ids] * _LOCKSTEP_LENGTH + self._column[positions]
        )
        self._offered[positions] = merged_ids
        self._priority[positions] = np.where(
            is_dropped | (merged_ids == _NONE), _NO_MERGE, priority
        )


def _pack_pair(left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
    return left << 32 | right


def encode_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    dropout: float = 0.1,
    seed: int = 0,
    key_column: str = "doc_id",
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `lossless`, which is true if the ids round-trip to the original text.

    Dropout 0 matches SentencePiece's segmentation and 1 splits into characters. Rows with the same key and
    text get the same ids; null is a valid key. Empty text yields no ids, and null text yields null ids
    and 0 tokens. Texts are never truncated, and no shuffle is needed. `keep` lists the passthrough
    columns (default: all); added columns replace those with the same name.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")
    broadcast_codec = documents.sparkSession.sparkContext.broadcast(
        MergeCodec(vocabulary)
    )

    def encode_batch(texts: pa.Array, keys: pa.Array) -> Columns:
        ids = broadcast_codec.value.encode(texts, keys.to_numpy(), dropout)
        n_tokens = pc.list_value_length(ids).fill_null(0).cast(pa.int64())
        return (
            ids,
            n_tokens,
            pc.equal(broadcast_codec.value.decode(ids), texts).fill_null(True),
        )

    inputs = [as_text(text_column), xxhash64(lit(seed), named(key_column))]
    return add_computed_columns(
        documents,
        inputs,
        encode_batch,
        "token_ids array<int>, n_tokens long, lossless boolean",
        keep,
    )


def decode_texts(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the `text` decoded from each row's ids. A null list yields null; invalid ids or bytes become U+FFFD."""
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(
        MergeCodec(vocabulary)
    )
    ids = named(ids_column).cast("array<int>")
    return add_computed_columns(
        encoded_df,
        [ids],
        lambda token_ids: [broadcast_codec.value.decode(token_ids)],
        "text string",
        keep,
    )
