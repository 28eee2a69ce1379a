"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

Documents with identical shingle sets are deduplicated first. Those that match in any signature band
share a bucket, and only these candidates' texts are re-read to compare their full shingle sets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, min_by, struct, xxhash64
from xxhash import xxh3_128_digest

from tracewright.llm.arrays import mix
from tracewright.llm.batches import Columns, add_computed_columns
from tracewright.llm.buckets import (
    BLOCK_DOCUMENTS,
    assign_blocks,
    link_bucket_candidates,
)
from tracewright.llm.columns import named, as_text
from tracewright.llm.signatures import SimilarityConfig, shingle_sets, superminhash
from tracewright.sources.scratch import materialize


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, `n_shingles`, `component_id` (the smallest id in its connected component) and `kept`.

    Texts are compared in full, and the similarity threshold is inclusive. Texts that are null or have no
    words never match. Ids must be integers. Rows with the same id count as one document, represented by the
    text with the most shingles. Rows with a null id are omitted. Other columns are ignored.
    """
    groups_df = _compute_duplicate_groups(
        _versions(documents, id_column, text_column), similarity, block_documents
    )
    is_representative = col("id") == col("component_id")
    return groups_df.select(
        col("id").alias(id_column),
        "n_shingles",
        "component_id",
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per `near_duplicate_groups` group, plus all rows with a null id, preserving all columns."""
    groups_df = _compute_duplicate_groups(
        _versions(documents, id_column, text_column), similarity, BLOCK_DOCUMENTS
    )
    versions_df = _versions(documents, id_column, text_column).drop("text")
    representatives_df = versions_df.join(
        groups_df.filter(col("id") == col("component_id")), ["id", "version"], "semi"
    )
    null_id_df = documents.filter(named(id_column).isNull())
    return (
        representatives_df.dropDuplicates(["id", "version"])
        .select("row.*")
        .union(null_id_df)
    )


def _versions(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = as_text(text_column)
    versions_df = documents.select(
        named(id_column).cast("long"), xxhash64(text), text, struct("*")
    )
    return versions_df.toDF("id", "version", "text", "row").filter(
        col("id").isNotNull()
    )


def _compute_duplicate_groups(
    versions_df: DataFrame, similarity: SimilarityConfig, block_documents: int
) -> DataFrame:
    """Return (id, version, n_shingles, component_id) for each document.

    Aggregates are materialised before being joined back, because adaptive query execution (AQE) only
    splits skewed partitions when both sides of the join are plain shuffles.
    """
    sketches_df = materialize(_compute_sketches(versions_df, similarity))
    first_exprs = (first(name).alias(name) for name in ("n_shingles", "buckets"))
    unique_sets = sketches_df.filter(col("n_shingles") > 0).groupBy("fingerprint")
    unique_sets = materialize(
        unique_sets.agg(
            F.min("id").alias("id"),
            min_by("version", "id").alias("version"),
            *first_exprs
        )
    )

    block_assignments_df = assign_blocks(unique_sets, block_documents)
    candidates_df = materialize(
        versions_df.drop("row")
        .join(block_assignments_df, ["id", "version"])
        .dropDuplicates(["id", "version"])
    )
    components_df = link_bucket_candidates(candidates_df, similarity).toDF(
        "first_copy", "component"
    )

    joined_df = sketches_df.join(
        unique_sets.select("fingerprint", col("id").alias("first_copy")),
        "fingerprint",
        "left",
    )
    joined_df = joined_df.withColumn("first_copy", coalesce("first_copy", "id")).join(
        components_df, "first_copy", "left"
    )
    return joined_df.select(
        "id",
        "version",
        "n_shingles",
        coalesce("component", "first_copy").alias("component_id"),
    )


def _compute_sketches(
    versions_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each id's text version, shingle count, 128-bit shingle set fingerprint and one LSH bucket per band."""

    def sketch_batch(texts: pa.Array) -> Columns:
        sets = shingle_sets(texts, similarity.shingle_words)
        signature_size = similarity.bands * similarity.band_size
        slot_hashes = mix(
            superminhash(sets, signature_size, similarity.seed)
            ^ mix(np.arange(signature_size))
        )
        buckets = (
            slot_hashes.reshape(len(sets), similarity.bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )
        return (
            [len(shingles) for shingles in sets],
            [xxh3_128_digest(shingles) for shingles in sets],
            list(buckets),
        )

    output_schema = "n_shingles long, fingerprint binary, buckets array<long>"
    sketches_df = add_computed_columns(
        versions_df, [col("text")], sketch_batch, output_schema, keep=["id", "version"]
    )
    largest_sketch = F.max(struct("n_shingles", "version", "fingerprint", "buckets"))
    return (
        sketches_df.groupBy("id")
        .agg(largest_sketch.alias("sketch"))
        .select("id", "sketch.*")
    )
