"""Predefined corpus queries. Each takes a SparkSession and a corpus directory and runs one operator on a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracewright.llm.columns import assign_fold
from tracewright.llm.language import fit_held_out_trees, identify_language_adaptive
from tracewright.llm.lattice import score_documents
from tracewright.llm.main_text import extract_main_text
from tracewright.llm.merge_dropout import encode_texts
from tracewright.llm.minhash import near_duplicate_groups
from tracewright.llm.mixing import fit_domain_classifier, plan_mix
from tracewright.llm.multi_index import near_duplicate_vectors
from tracewright.llm.quality import TextMetrics, evaluate_quality
from tracewright.llm.signatures import SimilarityConfig
from tracewright.llm.vocabulary import load_vocabulary


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on five-word shingles."""
    return near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), SimilarityConfig(min_percent=85)
    )


def document_likelihoods(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's log probability under the subword lattice model, holding out 10% from training."""
    return score_documents(
        read_table(spark, corpus_dir, "documents"),
        load_vocabulary(),
        assign_fold("doc_id", 10) == 0,
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text metrics, perplexity, per-language perplexity bounds and quality filter result."""
    evaluated = evaluate_quality(
        read_table(spark, corpus_dir, "documents"), keep=["doc_id"]
    )
    result_columns = (
        "base_failed",
        "kept",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    )
    return evaluated.select(
        "doc_id",
        *TextMetrics._fields,
        *result_columns,
        "word_perplexity",
        "min_word_perplexity",
    )


def document_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode each document as piece ids with BPE merge dropout and report whether they decode to the original text."""
    return encode_texts(
        read_table(spark, corpus_dir, "documents"), load_vocabulary(), keep=["doc_id"]
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language using trees not trained on it, holding out 25% from all training."""
    documents = read_table(spark, corpus_dir, "documents").withColumn(
        "held_out", assign_fold("doc_id", 4).eqNullSafe(2)
    )
    trees = fit_held_out_trees(documents.filter(~col("held_out")))
    return identify_language_adaptive(documents, trees, keep=["doc_id", "held_out"])


def document_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute soft language membership per document, with sampling rates and copies that equalize language tokens."""
    documents = read_table(spark, corpus_dir, "documents")
    return plan_mix(
        documents, fit_domain_classifier(documents, "lang"), keep=["doc_id", "source"]
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(
        read_table(spark, corpus_dir, "pages"), keep=["page_id", "url"]
    )


def near_duplicate_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Link and group near-duplicate embeddings within each label using a cosine similarity threshold of 0.98."""
    return near_duplicate_vectors(read_table(spark, corpus_dir, "embeddings"))
