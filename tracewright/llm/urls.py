"""Classify URLs with allow and block rules, falling back to logistic regression on character n-grams."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from tracewright.llm.columns import (
    ascii_lower,
    bounded_sample,
    get_passthrough_columns,
    named,
    as_text,
)
from tracewright.operators.frames import make_struct, union_by_name
from tracewright.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "block_probability")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlClassifier:
    """A fitted logistic regression, or the constant blocked fraction if the training data lacks either class."""

    regression: LogisticRegressionModel | None
    blocked_share: float

    def score(self, df: DataFrame) -> DataFrame:
        """Add `block_probability` to a DataFrame with `host` and `path` columns."""
        if self.regression is None:
            return df.withColumn("block_probability", lit(self.blocked_share))
        scored = self.regression.transform(
            _with_features(df, self.regression.numFeatures)
        )
        return scored.select(
            *df.columns,
            vector_to_array(col("probability"))[1].alias("block_probability"),
        )


def url_parts(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased `host` and the `path` after the first `://`. Both are empty if there is no `://`."""
    url = coalesce(url, lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return {"host": ascii_lower(host), "path": path}


def fit_url_classifier(
    labelled: DataFrame,
    max_per_class: int = 5_000,
    n_features: int = 1 << 17,
    l2_penalty: float = 1e-3,
) -> UrlClassifier:
    """Fit on (url, blocked) rows, using a deterministic sample of at most `max_per_class` distinct URLs per class.

    Rows with a null URL or label are ignored. With no training examples, the classifier blocks nothing.
    """
    examples = labelled.select(
        as_text("url").alias("url"), col("blocked").cast("boolean")
    ).dropna()
    class_dfs = (examples.filter(col("blocked") == label) for label in (False, True))
    sample = union_by_name(
        *(bounded_sample(class_df, max_per_class) for class_df in class_dfs)
    )
    sample = materialize(
        sample.withColumns(
            {**url_parts(col("url")), "label": col("blocked").cast("double")}
        )
    )
    blocked_share = sample.agg(avg("label")).first()[0] or 0.0
    if blocked_share in (0, 1):
        return UrlClassifier(None, blocked_share)
    regression = LogisticRegression(
        regParam=l2_penalty, standardization=False, tol=1e-4
    )
    return UrlClassifier(
        regression.fit(_with_features(sample, n_features)), blocked_share
    )


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url_column: str = "url",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `host`, `path`, the matched `rule` (or null), `verdict` and `block_probability` without a shuffle.

    The longest matching rule takes precedence, with ties broken by longer host, then block over allow.
    If no rule matches, a URL is blocked when its probability exceeds `threshold`. Null or malformed URLs
    are classified with an empty host and path. Duplicate rows are preserved. `keep` lists the passthrough
    columns (all by default); output columns overwrite input columns of the same name.
    """
    passthrough = struct(
        *map(named, get_passthrough_columns(pages, keep, _OUTPUT_COLUMNS))
    ).alias("row")
    parts = (
        column.alias(name) for name, column in url_parts(as_text(url_column)).items()
    )
    scored = classifier.score(pages.select(passthrough, *parts)).withColumn(
        "match", _best_matching_rule(rules)
    )
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    verdict_columns = {
        "rule": col("match.rule"),
        "verdict": coalesce("match.verdict", model_verdict),
    }
    return scored.withColumns(verdict_columns).select("row.*", *_OUTPUT_COLUMNS)


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host = concat(lit("."), "host")
    path = col("path")
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    matches = (
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            make_struct(rule=rule.host + rule.path, verdict=rule.verdict),
        )
        for rule in ranked
    )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _with_features(df: DataFrame, n_features: int) -> DataFrame:
    ngrams = concat(
        *(
            _char_ngrams(part, length)
            for part in ("host", "path")
            for length in NGRAM_LENGTHS
        )
    )
    hashing_tf = HashingTF(
        numFeatures=n_features, binary=True, inputCol="grams", outputCol="features"
    )
    return hashing_tf.transform(df.withColumn("grams", ngrams))


def _char_ngrams(part: str, length: int) -> Column:
    """Extract a URL part's n-grams with boundary markers, prefixed so that host and path get separate weights."""
    padded = concat(lit("^"), part, lit("$"))
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."), 1)
    return transform(ngrams, lambda ngram: concat(lit(part[0]), ngram))
