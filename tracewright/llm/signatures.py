"""Shingle sets and their SuperMinHash signatures (Ertl 2017)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracewright.llm.arrays import mix, lengths_to_offsets, offsets_to_row_indices
from tracewright.llm.text import TextBatch

_EMPTY_SLOT = ~np.uint64(0)
_HALF_WORD_BITS = np.uint64(32)


@dataclass(frozen=True)
class SimilarityConfig:
    """When two documents are linked, and how candidates are sought.

    A pair of Jaccard similarity s shares no bucket with probability about (1 - s ** band_size) ** bands:
    by default 2e-4 at 0.8 and 1e-6 at 0.85.
    """

    min_percent: int = 80
    shingle_words: int = 5
    bands: int = 36
    band_size: int = 7
    seed: int = 0

    def holds(self, common, union):
        """Whether intersections and unions of these sizes, as arrays or as columns, reach the threshold."""
        return 100 * common >= self.min_percent * union


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct runs of `width` words, A to Z lower-cased, as sorted 64-bit hashes.

    A text with fewer words has its whole sequence as the only element, and one without words has none.
    """
    words = TextBatch(pc.ascii_lower(texts)).words()
    hashes, _, offsets = words.windows(width)
    sets = []
    for row, n_words in enumerate(np.diff(words.offsets)):
        if 0 < n_words < width:
            sequence = words.hashes[words.offsets[row] : words.offsets[row + 1]]
            sets.append(
                mix(sequence + np.arange(n_words, dtype=np.uint64)).sum(keepdims=True)
            )
        else:
            ordered = np.sort(hashes[offsets[row] : offsets[row + 1]])
            sets.append(
                np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
            )
    return sets


def superminhash(sets: list[np.ndarray], size: int, seed: int = 0) -> np.ndarray:
    """One signature of `size` slots per set.

    Every element shuffles the slots in its own way and offers the j-th of them the value j plus a
    random fraction; a slot keeps its lowest offer. All elements take step j of their shuffles together,
    and a set stops as soon as all its slots are taken, since later offers can only be higher.
    """
    lengths = np.array([len(members) for members in sets])
    elements = np.concatenate(sets)
    owners = offsets_to_row_indices(lengths_to_offsets(lengths))
    signatures = np.full((len(sets), size), _EMPTY_SLOT)
    unfinished = lengths > 0
    shuffles = rows = None
    for rank, salt in enumerate(mix(np.arange(size) + seed * size)):
        draws = mix(elements ^ salt)
        slots = picks = rank + (
            (draws >> _HALF_WORD_BITS) * np.uint64(size - rank) >> _HALF_WORD_BITS
        ).view(np.int64)
        if rank:
            slots = shuffles[rows + picks]
            shuffles[rows + picks] = shuffles[rows + rank]
        offers = draws & np.uint64(0xFFFFFFFF) | np.uint64(rank) << _HALF_WORD_BITS
        np.minimum.at(signatures.reshape(-1), owners * size + slots, offers)

        unfinished[unfinished] = (signatures[unfinished] == _EMPTY_SLOT).any(axis=1)
        going = unfinished[owners]
        elements, owners = elements[going], owners[going]
        if not len(elements):
            break
        if rank:
            rows = rows[going]
        else:
            # Large sets are done after one step, so shuffles are only ever written out for small ones.
            shuffles = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size)), len(elements)
            )
            rows = np.arange(len(elements)) * size
            shuffles[rows + picks[going]] = 0
    return signatures
