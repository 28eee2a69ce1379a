"""Cluster similar documents in LSH buckets of any size, without generating all candidate pairs.

1. Documents that share a bucket are partitioned into bounded-size blocks by anchor, the smallest document id
   in any of their buckets. Each task links the documents within a block, and the anchor links its blocks.
2. If a bucket still spans several components, members outside its largest component probe the bucket's
   other blocks, unless the exclusive shingle counts on the two sides rule out a match.

Every pair in a bucket is therefore connected, proven dissimilar, or compared on its full shingle sets.
Groups of duplicates take linear time, as do documents that only share a passage. The worst case is n
documents just below the similarity threshold with no exclusive shingles: n * n / BLOCK_DOCUMENTS probes,
distributed across all their blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tracewright.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from tracewright.llm.batches import (
    Batches,
    Columns,
    map_groups,
    slice_batches,
    compare_within_blocks,
)
from tracewright.llm.signatures import SimilarityConfig, shingle_sets
from tracewright.operators.frames import union_by_name
from tracewright.operators.graphs import connected_components
from tracewright.sources.scratch import materialize

# Soft limits on the number of documents and shingles per block.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 2_000_000

_BLOCK_KEYS = ["anchor", "chunk"]


def assign_blocks(signatures: DataFrame, block_documents: int) -> DataFrame:
    """Assign a block to each shingle set that shares a bucket with another.

    Returns (id, version, n_shingles, buckets, anchor, chunk), where `buckets` lists only the shared buckets.
    """
    members = signatures.select("id", explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("id").alias("leader"), count("*").alias("n")
    )
    shared = members.join(
        materialize(bucket_stats.filter(col("n") > 1).drop("n")), "bucket"
    )
    candidates = shared.groupBy("id").agg(
        F.min("leader").alias("anchor"), collect_list("bucket").alias("buckets")
    )
    candidates = materialize(
        candidates.join(signatures.select("id", "version", "n_shingles"), "id")
    )
    n_chunks = ceil(
        greatest(count("*") / block_documents, F.sum("n_shingles") / BLOCK_SHINGLES)
    )
    with_n_chunks = candidates.join(
        materialize(candidates.groupBy("anchor").agg(n_chunks.alias("n_chunks"))),
        "anchor",
    )
    return with_n_chunks.withColumn("chunk", pmod(xxhash64("id"), "n_chunks")).drop(
        "n_chunks"
    )


def link_bucket_candidates(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (node, component) for candidates that match another. Expects `assign_blocks` output with text added."""
    anchors = candidates.select(col("anchor").alias("id"), *_BLOCK_KEYS).distinct()
    edges = _verify_candidates(
        candidates.withColumn("component", col("id")),
        anchors,
        similarity,
        among_residents=True,
    )
    components = materialize(connected_components(edges))

    labelled = candidates.join(components.withColumnRenamed("node", "id"), "id", "left")
    labelled = labelled.withColumn("component", coalesce("component", "id"))
    probes = materialize(_find_cross_block_probes(labelled, similarity))
    if probes.isEmpty():
        return components
    edges = _verify_candidates(labelled, probes, similarity, among_residents=False)
    return (
        components if edges.isEmpty() else connected_components(edges.union(components))
    )


def _find_cross_block_probes(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (id, anchor, chunk) for other blocks where a document may match a bucket member of another component."""
    unresolved = materialize(_find_unresolved_bucket_members(candidates))
    if unresolved.isEmpty():
        return unresolved.select("id", "home.*")
    exclusive_counts = _count_exclusive_shingles(
        candidates.join(unresolved, "id", "semi"), similarity.shingle_words
    )
    members = materialize(
        unresolved.join(exclusive_counts, "id", "left").fillna({"n_private": 0})
    )

    def can_match(min_exclusive_column: str) -> Column:
        return similarity.holds(
            col("n_shingles") - col("n_private"),
            col("n_shingles") + col(min_exclusive_column),
        )

    in_main = col("component") == col("main")
    bucket_minimums = materialize(
        members.groupBy("bucket").agg(F.min("n_private").alias("fewest_in_bucket"))
    )
    target_blocks = members.groupBy("bucket", col("home").alias("host"))
    target_blocks = target_blocks.agg(
        bool_or(in_main).alias("holds_main"), F.min("n_private").alias("fewest_in_host")
    )
    eligible = (
        members.filter(~in_main)
        .join(bucket_minimums, "bucket")
        .filter(can_match("fewest_in_bucket"))
    )
    # When both documents are outside the main component, only the one in the later block needs to probe.
    should_probe = (col("host") < col("home")) | (
        col("holds_main") & (col("host") != col("home"))
    )
    probes = (
        materialize(eligible)
        .join(target_blocks, "bucket")
        .filter(should_probe & can_match("fewest_in_host"))
    )
    return probes.select("id", "host.*").distinct()


def _find_unresolved_bucket_members(candidates: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple blocks and components. `main` is the largest component."""
    home_block = struct(*_BLOCK_KEYS).alias("home")
    members = candidates.select(
        "id", "n_shingles", "component", home_block, explode("buckets").alias("bucket")
    )
    block_hash = xxhash64("home")
    stats = members.groupBy("bucket", "component")
    stats = stats.agg(
        count("*").alias("n"),
        F.min(block_hash).alias("lowest"),
        F.max(block_hash).alias("highest"),
    )
    is_unresolved = (count("*") > 1) & (F.min("lowest") < F.max("highest"))
    main_component = F.max(struct("n", "component"))["component"]
    buckets = (
        stats.groupBy("bucket")
        .agg(main_component.alias("main"), is_unresolved.alias("is_open"))
        .filter("is_open")
    )
    return members.join(materialize(buckets.drop("is_open")), "bucket")


def _count_exclusive_shingles(candidates: DataFrame, shingle_words: int) -> DataFrame:
    """Return (id, n_private), counting the shingles that occur in no other candidate.

    Shingles are pre-aggregated, so each is shuffled only once per block.
    """

    def count_block_shingles(block: Batches) -> Iterator[Columns]:
        batches = list(slice_batches(block))
        sets = [
            shingle_set
            for batch in batches
            for shingle_set in shingle_sets(batch["text"], shingle_words)
        ]
        ids = np.repeat(
            np.concatenate([batch["id"].to_numpy() for batch in batches]),
            list(map(len, sets)),
        )
        shingles, first_indices, counts = np.unique(
            np.concatenate(sets), return_index=True, return_counts=True
        )
        yield shingles.view(np.int64), ids[first_indices], counts

    block_counts = map_groups(
        candidates.select("text", "id", *_BLOCK_KEYS),
        _BLOCK_KEYS,
        count_block_shingles,
        "shingle long, id long, n long",
    )
    exclusive = (
        block_counts.groupBy("shingle")
        .agg(F.min("id").alias("id"), F.sum("n").alias("n"))
        .filter(col("n") == 1)
    )
    return exclusive.groupBy("id").agg(count("*").alias("n_private"))


def _verify_candidates(
    candidates: DataFrame,
    probes: DataFrame,
    similarity: SimilarityConfig,
    among_residents: bool,
) -> DataFrame:
    """Return enough edges (a, b) between components to connect all matches found in the probed blocks."""

    def compare(
        build_batch: pa.RecordBatch, probe_batches: Batches
    ) -> Iterator[Columns]:
        block = _Block(build_batch, similarity)
        if among_residents:
            yield np.array(block.link_residents(), np.int64).reshape(-1, 2).T
        for batch in slice_batches(probe_batches):
            yield np.array(block.link_visitors(batch), np.int64).reshape(-1, 2).T

    build_df = (
        candidates
        if among_residents
        else candidates.join(
            probes.select(*_BLOCK_KEYS).distinct(), _BLOCK_KEYS, "semi"
        )
    )
    probe_df = probes.join(candidates.drop(*_BLOCK_KEYS), "id")
    df = union_by_name(
        build_df.withColumn("visiting", lit(False)),
        probe_df.withColumn("visiting", lit(True)),
    )
    df = df.select("text", "component", "buckets", "visiting", *_BLOCK_KEYS)
    return materialize(
        compare_within_blocks(df, _BLOCK_KEYS, compare, "a long, b long")
    )


class _Block:
    """An index of a block's build-side documents, with a flat union-find to skip pairs that are already connected."""

    def __init__(self, build_batch: pa.RecordBatch, similarity: SimilarityConfig):
        self._similarity = similarity
        batches = slice_batches(iter([build_batch]))
        self._sets = [
            shingles
            for batch in batches
            for shingles in shingle_sets(batch["text"], similarity.shingle_words)
        ]
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        self._shingles, doc_frequencies = np.unique(
            np.concatenate(self._sets), return_counts=True
        )
        self._recurring = self._shingles[doc_frequencies > 1]
        self._roots = build_batch["component"].to_numpy().copy()
        self._buckets = build_batch["buckets"]
        flat_buckets = self._buckets.flatten().to_numpy()
        order = np.argsort(flat_buckets)
        self._sorted_buckets = flat_buckets[order]
        self._bucket_members = offsets_to_row_indices(
            lengths_to_offsets(self._buckets.value_lengths().to_numpy())
        )[order]

    def link_residents(self) -> list[tuple[int, int]]:
        edges = []
        n_shared = np.array(
            [_isin_sorted(shingles, self._recurring).sum() for shingles in self._sets]
        )
        for i, shingles in enumerate(self._sets):
            candidates = self._mates(self._buckets[i])
            candidates = candidates[candidates < i]
            edges += self._link(
                shingles,
                self._roots[i],
                candidates,
                np.minimum(n_shared[i], n_shared[candidates]),
            )
        return edges

    def link_visitors(self, probe_batch: pa.RecordBatch) -> list[tuple[int, int]]:
        edges = []
        sets = shingle_sets(probe_batch["text"], self._similarity.shingle_words)
        for shingles, root, buckets in zip(
            sets, probe_batch["component"].to_numpy(), probe_batch["buckets"]
        ):
            candidates = self._mates(buckets)
            max_overlap = np.minimum(
                _isin_sorted(shingles, self._shingles).sum(), self._sizes[candidates]
            )
            edges += self._link(shingles, root, candidates, max_overlap)
        return edges

    def _mates(self, buckets: pa.ListScalar) -> np.ndarray:
        """Return the indices of build-side documents in any of `buckets`, by descending number of shared buckets."""
        bucket_ids = buckets.values.to_numpy()
        starts, ends = (
            np.searchsorted(self._sorted_buckets, bucket_ids, side)
            for side in ("left", "right")
        )
        shared_counts = np.bincount(
            self._bucket_members[concat_ranges(starts, ends - starts)]
        )
        return np.argsort(-shared_counts, kind="stable")[
            : np.count_nonzero(shared_counts)
        ]

    def _link(
        self,
        shingles: np.ndarray,
        root: int,
        candidates: np.ndarray,
        max_overlap: np.ndarray,
    ) -> list[tuple]:
        """Merge `root` with every component containing a match, checking candidates in exponentially growing batches.

        `max_overlap` is an upper bound on the intersection with each candidate, which prunes many without a comparison.
        """
        edges, batch_size = [], 1
        candidates = candidates[
            self._similarity.holds(
                max_overlap, len(shingles) + self._sizes[candidates] - max_overlap
            )
        ]
        while len(candidates := candidates[self._roots[candidates] != root]):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = batch_size * 4
            for other_root in set(self._roots[batch[self._similar(shingles, batch)]]):
                edges.append((root, other_root))
                root, old_root = sorted((root, other_root))
                self._roots[self._roots == old_root] = root
        return edges

    def _similar(self, shingles: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        candidate_shingles = np.concatenate([self._sets[i] for i in candidates])
        sizes = self._sizes[candidates]
        overlap = row_sums(
            _isin_sorted(candidate_shingles, shingles), lengths_to_offsets(sizes)
        )
        return self._similarity.holds(overlap, len(shingles) + sizes - overlap)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
