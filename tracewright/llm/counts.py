"""Count keys across a corpus and collect a bounded subset of the counts for use in a model."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, log2

from tracewright.llm.arrays import mix
from tracewright.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    slice_batches,
)
from tracewright.operators.groups import hot_group_partition_count

# Per-language models share one table: the language index is stored in a key's high bits, starting at this bit.
LANGUAGE_SHIFT = 52
MAX_LANGUAGES = 2047
LANGUAGE_BITS = MAX_LANGUAGES << LANGUAGE_SHIFT

_KEYS_PER_SORT = 400_000
_KEYS_PER_FLUSH = 2_000_000
_BINS_PER_DOUBLING = 16

# Enough shards for each to fit in memory with billions of distinct keys, but few enough to keep sorted runs long.
_SHARDS_PER_PARTITION, _MAX_SHARDS = 8, 8192

# Keys that differ only in these low bits go to the same shard, which keeps their deltas small.
_NEIGHBOUR_BITS = 10

# Distinct keys in ascending order, and their counts.
_KeyCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FrequencySplitTable:
    """A lookup table whose `frequent` keys are broadcast. The `rest`, if any, is a (key, value) DataFrame."""

    frequent: Broadcast
    rest: DataFrame | None


def count_keys(
    rows: DataFrame, extract_keys: Callable[..., np.ndarray], minor_bits: int = 0
) -> DataFrame:
    """Return (key, count) for the 64-bit keys that `extract_keys` produces from the columns.

    Counts are combined map-side and shuffled by shard as compressed sorted runs, at about two bytes per n-gram,
    a quarter of the cost of a row. A hot key takes one entry per run, and reducers sum one shard at a time.
    Partial counts are buffered until the buffer fills, so shuffle size scales with distinct keys, not input size.

    Keys that differ only in `minor_bits` share an output partition, so aggregating over those bits shuffles few rows.
    """
    n_shards = min(
        _SHARDS_PER_PARTITION * hot_group_partition_count(rows.sparkSession),
        _MAX_SHARDS,
    )

    def pack_by_shard(keys: np.ndarray, counts: np.ndarray) -> Columns:
        shards = mix((keys & ~minor_bits) >> _NEIGHBOUR_BITS) % np.uint64(n_shards)
        shards = shards.astype(np.min_scalar_type(n_shards))
        order = np.argsort(shards, kind="stable")
        shard_ids, first_indices = np.unique(shards[order], return_index=True)
        return shard_ids, [
            _pack_counts(keys[run], counts[run])
            for run in np.split(order, first_indices)[1:]
        ]

    def count_partition(batches: Batches) -> Iterator[Columns]:
        key_buffer, totals = [], None
        for batch in slice_batches(batches):
            key_buffer.append(extract_keys(*batch.columns))
            if (n_buffered := sum(map(len, key_buffer))) >= _KEYS_PER_SORT:
                totals = _merge_counts(totals, *_flush_key_counts(key_buffer))
                # The flush threshold covers both the totals (two numbers per key) and the next batch of keys.
                if 2 * len(totals[0]) + n_buffered >= _KEYS_PER_FLUSH:
                    yield pack_by_shard(*totals)
                    totals = None
        if key_buffer:
            totals = _merge_counts(totals, *_flush_key_counts(key_buffer))
        if totals:
            yield pack_by_shard(*totals)

    def reduce_shard(shard: Batches) -> Iterator[Columns]:
        runs, n_unmerged = [], 0
        for packed in chain.from_iterable(batch["run"] for batch in shard):
            runs.append(_unpack_counts(packed.as_py()))
            n_unmerged += runs[-1].shape[1]
            if n_unmerged >= _KEYS_PER_FLUSH:
                runs, n_unmerged = [_merge(runs)], 0
        yield _merge(runs)

    return map_groups(
        map_batches(rows, count_partition, "shard long, run binary"),
        ["shard"],
        reduce_shard,
        "key long, count long",
    )


def find_count_cutoff(counts: DataFrame, limit: int) -> int:
    """Find a low `count` threshold met by at most `limit` rows, without splitting ties or sorting the DataFrame."""
    bins = counts.groupBy(floor(log2("count") * _BINS_PER_DOUBLING)).agg(
        F.max("count"), count("*")
    )
    cumulative_rows = 0
    for _, max_count, n_rows in sorted(bins.collect(), reverse=True):
        cumulative_rows += n_rows
        if cumulative_rows > limit:
            return max_count + 1
    return 1


def collect_arrays(rows: DataFrame) -> list[np.ndarray]:
    """Collect a small DataFrame to the driver as one NumPy array per column."""
    return [column.to_numpy() for column in rows.toArrow().columns]


def pack_rows(rows: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length rows of 32-bit integers after splitting them into byte planes."""
    return _compress_byte_planes(np.ascontiguousarray(rows, "<i4"))


def unpack_rows(packed: bytes, n_rows: int) -> np.ndarray:
    """Decompress rows encoded by `pack_rows`."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.stack(planes, axis=1).view("<i4").reshape(n_rows, -1)


def _flush_key_counts(found: list[np.ndarray]) -> _KeyCounts:
    """Return the sorted distinct keys and their counts. Clears `found` before sorting to avoid holding two copies."""
    keys = np.concatenate(found)
    found.clear()
    keys.sort()
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    first_indices = np.flatnonzero(is_first)
    return keys[first_indices], np.diff(first_indices, append=len(keys))


def _merge_counts(
    totals: _KeyCounts | None, keys: np.ndarray, counts: np.ndarray
) -> _KeyCounts:
    """Return `totals` merged with the counts of sorted, distinct `keys`. Mutates `totals`, so do not reuse it."""
    if totals is None:
        return keys, counts
    existing_keys, existing_counts = totals
    indices = np.searchsorted(existing_keys, keys)
    is_new = existing_keys.take(indices, mode="clip") != keys
    existing_counts[indices[~is_new]] += counts[~is_new]
    indices = indices[is_new]
    return np.insert(existing_keys, indices, keys[is_new]), np.insert(
        existing_counts, indices, counts[is_new]
    )


def _pack_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode sorted keys and compress them with their counts as byte planes, since most bytes are zero."""
    return _compress_byte_planes(
        np.concatenate([np.diff(keys, prepend=0), counts]).astype("<i8")
    )


def _compress_byte_planes(values: np.ndarray) -> bytes:
    # On a transposed array, `copy` is several times as fast as `tobytes`.
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.copy(), 1
    )


def _unpack_counts(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    deltas, counts = planes.T.copy().view("<i8").reshape(2, -1)
    return np.stack([np.cumsum(deltas), counts])


def _merge(runs: list[np.ndarray]) -> np.ndarray:
    keys, counts = np.concatenate(runs, axis=1)
    order = np.argsort(keys, kind="stable")
    distinct_keys, first_indices = np.unique(keys[order], return_index=True)
    return np.stack([distinct_keys, np.add.reduceat(counts[order], first_indices)])
