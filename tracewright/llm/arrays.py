"""NumPy utilities for hashing, lookups and ragged arrays, which are stored as flat values plus row offsets."""

from functools import cached_property

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Large maps split their slots into pages small enough that an offset within a page fits in one byte.
_PAGE_BITS, _MAX_UNPAGED_BITS = 6, 19


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def mix_scalar(value: int) -> int:
    """Compute `mix` for a single integer, without the overhead of an array."""
    value = (value + int(GOLDEN_GAMMA)) % 2**64
    value = (value ^ value >> 30) * int(_MULTIPLIERS[0]) % 2**64
    value = (value ^ value >> 27) * int(_MULTIPLIERS[1]) % 2**64
    return value ^ value >> 31


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def find_representative_indices(keys: np.ndarray) -> np.ndarray:
    """Map each 64-bit key to the index of one representative occurrence of that key, without sorting.

    Each hash table slot retains one key. Keys that collide with a different key are rehashed and resolved recursively.
    """
    slot_bits = len(keys).bit_length() + 1
    slots = keys.view(np.uint64) * GOLDEN_GAMMA
    slots >>= np.uint64(64 - slot_bits)
    indices = slots.view(np.int64)
    table = np.empty(1 << slot_bits, np.int32)
    table[indices] = np.arange(len(keys), dtype=np.int32)
    indices[:] = table[indices]
    del table
    collisions = np.flatnonzero(keys[indices] != keys)
    if len(collisions):
        indices[collisions] = collisions[
            find_representative_indices(mix(keys[collisions]))
        ]
    return indices


class SortedHashArray:
    """A read-only map from distinct 64-bit keys to values, stored as two arrays sorted by key hash.

    Hashes are uniform, so an index on their leading bits locates a key to within one or two probes.
    Each of the `spare_bits` doubles the size of that index and halves the number of extra probes.
    """

    def __init__(
        self,
        keys: np.ndarray,
        values: np.ndarray,
        default: float | tuple,
        spare_bits: int = 2,
    ):
        hashes = self._hash(keys)
        order = np.argsort(hashes)
        self._hashes = np.append(hashes[order], ~np.uint64(0))
        self._values = np.concatenate(
            [values[order], np.array([default], values.dtype)]
        )
        self._slot_bits = len(keys).bit_length() + spare_bits

    def __getstate__(self) -> dict:
        """Exclude the cached slot index from pickling, since it is cheap to rebuild."""
        return {
            name: value
            for name, value in vars(self).items()
            if name != "_first_in_slot"
        }

    def __len__(self) -> int:
        return len(self._hashes) - 1

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        hashes = self._hash(keys)
        page_offsets, slot_offsets = self._first_in_slot
        indices = slot_offsets.take(self._slots(hashes)).astype(np.int64)
        if len(page_offsets) > 1:
            indices += page_offsets.take(self._slots(hashes) >> _PAGE_BITS)
        probed_hashes = self._hashes.take(indices)
        pending = np.flatnonzero(probed_hashes < hashes)
        while len(pending):
            indices[pending] += 1
            probed_hashes[pending] = self._hashes.take(indices[pending])
            pending = pending[probed_hashes[pending] < hashes[pending]]
        # Missing keys get an index past the last entry, which clips to the default value.
        return self._values.take(
            indices + (probed_hashes != hashes) * len(self), axis=0, mode="clip"
        )

    @cached_property
    def _first_in_slot(self) -> tuple[np.ndarray, np.ndarray]:
        """The start offset of each page, and the start offset of each slot relative to its page."""
        page_size = 1 << (
            _PAGE_BITS if self._slot_bits > _MAX_UNPAGED_BITS else self._slot_bits
        )
        pages = np.arange(0, 1 << self._slot_bits, page_size, np.uint64)
        page_offsets = np.searchsorted(
            self._hashes, pages << np.uint64(64 - self._slot_bits)
        )
        offset_dtype = np.min_scalar_type(
            np.diff(page_offsets, append=len(self._hashes)).max()
        )
        slot_sizes = np.zeros((len(pages), page_size), offset_dtype)
        np.add.at(slot_sizes.ravel(), self._slots(self._hashes), offset_dtype.type(1))
        return (
            page_offsets,
            (np.cumsum(slot_sizes, axis=1, dtype=offset_dtype) - slot_sizes).ravel(),
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)

    @staticmethod
    def _hash(keys: np.ndarray) -> np.ndarray:
        hashes = keys.astype(np.uint64) * _MULTIPLIERS[0]
        hashes ^= hashes >> np.uint64(32)
        hashes *= GOLDEN_GAMMA
        return hashes
