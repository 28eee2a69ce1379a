"""Vectorized word splitting and hashing in NumPy. Words are delimited by space, tab, LF, VT, FF and CR."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracewright.llm.arrays import (
    GOLDEN_GAMMA,
    mix,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts: each word's start byte and 64-bit hash, with per-text offsets into both arrays."""

    starts: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def of_texts(self, text_mask: np.ndarray) -> "Words":
        """Return the words of the texts selected by `text_mask`."""
        counts = np.diff(self.offsets)
        word_mask = np.repeat(text_mask, counts)
        return Words(
            self.starts[word_mask],
            self.hashes[word_mask],
            lengths_to_offsets(counts[text_mask]),
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (hashes, first word indices, per-text offsets) for the `width`-word n-grams within each text."""
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        start_indices = concat_ranges(self.offsets[:-1], counts)
        rolling_hashes = self.hashes.copy()
        for step in range(1, width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes[:-step] += self.hashes[step:]
        return (
            mix(rolling_hashes[start_indices]),
            start_indices,
            lengths_to_offsets(counts),
        )


class TextBatch:
    """Texts as a ragged array of UTF-8 bytes, each wrapped in `prefix` and `suffix`. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array, prefix: str = "", suffix: str = "\n"):
        wrapped = pc.binary_join_element_wise(
            prefix, texts.cast(pa.string()).fill_null(""), suffix, ""
        )
        self.offsets = lengths_to_offsets(pc.binary_length(wrapped).to_numpy())
        size = self.offsets[-1]
        self._padded = np.zeros(size + 8, np.uint8)
        self._padded[:size] = np.frombuffer(wrapped.buffers()[2] or b"", np.uint8, size)
        self.bytes = self._padded[:size]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def in_word(self) -> np.ndarray:
        """Return a boolean mask of the non-whitespace bytes."""
        return (self.bytes != ord(" ")) & (
            (self.bytes < ord("\t")) | (self.bytes > ord("\r"))
        )

    def words(self) -> Words:
        """Split the texts into words. The suffix must be whitespace."""
        boundaries = np.flatnonzero(np.diff(self.in_word(), prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        return Words(
            starts, self.hash_spans(starts, ends), np.searchsorted(starts, self.offsets)
        )

    def leading_bytes(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """Read `widths` bytes (1 to 8) at each start offset as a big-endian integer."""
        uint64_view = np.ndarray(len(self.bytes), ">u8", self._padded, strides=1)
        return uint64_view[starts].astype(np.uint64) >> np.asarray(
            64 - 8 * widths, np.uint64
        )

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each non-empty span to 64 bits by summing its 8-byte chunk hashes. Most words fit in one chunk."""
        lengths = ends - starts
        hashes = self._hash_limbs(starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_spans] - 1) >> 3
        remaining = np.repeat(lengths[long_spans], n_extra_chunks) - 8 * concat_ranges(
            1, n_extra_chunks
        )
        extra_hashes = self._hash_limbs(
            np.repeat(ends[long_spans], n_extra_chunks) - remaining, remaining
        )
        hashes[long_spans] += row_sums(
            extra_hashes, lengths_to_offsets(n_extra_chunks), np.uint64
        )
        return hashes

    def _hash_limbs(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix(
            self.leading_bytes(starts, np.minimum(remaining, 8)) ^ mix(remaining)
        )
