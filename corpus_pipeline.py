"""Turn raw documents into training tokens: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, sf_dir) and fits any models it needs on its input documents. All stages
except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tracewright.llm.language import fit_held_out_trees, identify_language_adaptive
from tracewright.llm.merge_dropout import encode_texts
from tracewright.llm.minhash import drop_near_duplicates
from tracewright.llm.mixing import fit_domain_classifier, mix_documents
from tracewright.llm.quality import evaluate_quality
from tracewright.llm.queries import read_table
from tracewright.llm.vocabulary import load_vocabulary
from tracewright.sources.scratch import scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and fall within their language's perplexity band. Drop null texts."""
    return (
        evaluate_quality(_with_original_row(docs), keep=["original"])
        .filter("kept")
        .select("original.*")
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the corpus languages, regardless of their existing label."""
    identified = identify_language_adaptive(
        _with_original_row(docs), fit_held_out_trees(docs), keep=["original"]
    )
    return identified.filter("accepted").select("original.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, plus documents with a null id."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to balance tokens across languages, preserving the total token count."""
    return mix_documents(docs, fit_domain_classifier(docs, "lang"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, using merge dropout. Null texts produce null ids."""
    return encode_texts(docs, load_vocabulary(), keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_dedup", deduplicate),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output as Parquet to the shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select the filter input columns plus the full row as a struct, so operator columns cannot overwrite it."""
    return docs.select("text", "lang", struct("*").alias("original"))
