"""Resample a corpus to target domain proportions using soft domain assignments. Implemented in Spark SQL.

A naive Bayes classifier trained on a labelled table assigns each document a posterior over domains. A
document with t tokens, posterior p and sampling rate r contributes an expected r * t * p tokens to the
domains. Projected gradient descent fits the rates by least squares against the target token counts.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    pmod,
    posexplode,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tracewright.llm.columns import (
    get_passthrough_columns,
    collect_categories,
    category_index,
    named,
    split_words,
    as_text,
    deterministic_uniform,
)
from tracewright.sources.scratch import materialize

_log = logging.getLogger(__name__)

# Together, these limit the size of the classifier's weights table, which is broadcast.
MAX_DOMAINS = 64
WORD_BUCKETS = 1 << 16

_DOCUMENT_KEY = "document"
_RESULT_COLUMNS = ("n_tokens", "posterior", "rate", "n_copies")
_STEPS_PER_TABLE = 8
_MAX_STEP_SIZE = 1e4


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words, stored as log priors and a (bucket, log_likelihoods) table."""

    domains: Sequence[str]
    log_priors: Sequence[float]
    weights: DataFrame


@dataclass(frozen=True)
class MixTargets:
    """Target size and domain proportions of the mixed corpus.

    The token budget is `budget` times the corpus's token count, split by `weights` (equally by default).
    Domains missing from `weights` get a target of zero. Sampling rates are uncapped unless `max_rate` is
    set. Fitting stops when every domain's error is at most `tolerance` times the token budget, or when
    the loss stops improving.
    """

    weights: Mapping[str, float] | None = None
    budget: float = 1.0
    max_rate: float = math.inf
    tolerance: float = 1e-4
    max_steps: int = 200

    def shares(self, domains: Sequence[str]) -> list[float]:
        """Return the weights normalized over `domains`, ignoring domains unknown to the classifier."""
        weights = [
            1.0 if self.weights is None else self.weights.get(domain, 0.0)
            for domain in domains
        ]
        if weights and (min(weights) < 0 or sum(weights) == 0):
            raise ValueError(
                f"weights must not be negative, and one of {', '.join(domains)} must be positive"
            )
        return [weight / sum(weights) for weight in weights]


def fit_domain_classifier(
    labelled_df: DataFrame,
    domain_column: str,
    text_column: str = "text",
    smoothing: float = 0.1,
) -> DomainClassifier:
    """Fit the classifier on word counts, aggregated per hash bucket before the shuffle. Null labels are ignored."""
    domain = as_text(domain_column)
    labelled_df = labelled_df.filter(domain.isNotNull())
    domains = collect_categories(labelled_df, domain, MAX_DOMAINS)
    domain_indices = range(len(domains))
    training_df = labelled_df.select(
        category_index(domain, domains).alias("domain"),
        as_text(text_column).alias("text"),
    )

    words_df = training_df.select(
        "domain", explode(split_words(col("text"))).alias("word")
    ).filter(col("word") != "")
    counts_df = materialize(
        words_df.groupBy(_word_bucket().alias("bucket"), "domain").count()
    )
    n_words = dict(counts_df.groupBy("domain").sum("count").collect())
    n_rows = dict(training_df.groupBy("domain").count().collect())

    def log_likelihood(domain_index: int) -> Column:
        count = F.sum(when(col("domain") == domain_index, col("count")).otherwise(0))
        return log(
            (count + smoothing)
            / (n_words.get(domain_index, 0) + smoothing * WORD_BUCKETS)
        )

    log_likelihoods = (
        array(*map(log_likelihood, domain_indices))
        .cast("array<double>")
        .alias("log_likelihoods")
    )
    log_priors = [math.log(n_rows[i] / sum(n_rows.values())) for i in domain_indices]
    return DomainClassifier(
        domains,
        log_priors,
        materialize(counts_df.groupBy("bucket").agg(log_likelihoods)),
    )


def plan_mix(
    documents: DataFrame,
    classifier: DomainClassifier,
    targets: MixTargets = MixTargets(),
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `n_tokens` (word count), the domain `posterior`, the fitted sampling `rate` and the sampled `n_copies`.

    The rate is stochastically rounded using a hash of the seed, id and text, so retries are deterministic.
    Rows with the same id and text, including null ids, are all counted and get the same result. Null texts
    and texts without words get the prior as their posterior and rate 0. If the classifier has no domains,
    all other rows get the budget as their rate. `keep` lists the passthrough columns (all by default);
    output columns overwrite input columns of the same name.
    """
    text = as_text(text_column)
    join_key = struct(
        named(id_column).alias("id"), xxhash64(text).alias("version")
    ).alias(_DOCUMENT_KEY)
    posteriors_df = materialize(
        _compute_domain_posteriors(
            documents.select(join_key, text.alias("text")), classifier
        )
    )
    rates_df = fit_sampling_rates(
        posteriors_df, targets.shares(classifier.domains), targets
    )

    uniform_draw = deterministic_uniform(lit(seed), _DOCUMENT_KEY)
    domain_names = lit(list(classifier.domains)).cast("array<string>")
    rates_df = rates_df.withColumn(
        "posterior", map_from_arrays(domain_names, "posterior")
    )
    rates_df = rates_df.withColumn("n_copies", floor(uniform_draw + col("rate")))
    passthrough = struct(
        *map(named, get_passthrough_columns(documents, keep, _RESULT_COLUMNS))
    ).alias("row")
    return (
        documents.select(passthrough, join_key)
        .join(rates_df, _DOCUMENT_KEY)
        .select("row.*", *_RESULT_COLUMNS)
    )


def mix_documents(
    documents: DataFrame,
    classifier: DomainClassifier,
    targets: MixTargets = MixTargets(),
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the resampled corpus, emitting each row unchanged `n_copies` times as computed by `plan_mix`."""
    input_df = documents.select(struct("*"), named(id_column), named(text_column)).toDF(
        "original", "doc_id", "text"
    )
    plan_df = plan_mix(input_df, classifier, targets, seed, keep=["original"])
    resampled_df = plan_df.select(
        "original", explode(array_repeat(lit(0), col("n_copies").cast("int")))
    )
    return resampled_df.select("original.*")


def fit_sampling_rates(
    posteriors_df: DataFrame, shares: Sequence[float], targets: MixTargets
) -> DataFrame:
    """Add a sampling `rate` between 0 and `targets.max_rate` to materialized (n_rows, n_tokens, posterior) rows.

    Each domain's squared error is divided by the larger of its corpus and target token counts, so a
    domain with negligible posterior mass cannot inflate the mix. Each document's gradient is divided by
    its own token count. With this scaling a step size of 1 always descends, and Barzilai-Borwein step
    sizes speed up convergence. Each step runs one aggregation that collects one value per domain. If the
    targets are unreachable, log a warning and return the closest mix.
    """
    tokens = col("n_rows") * col("n_tokens")
    rate = col("rate")
    posterior = [col("posterior")[i] for i in range(len(shares))]
    n_tokens, *corpus_totals = posteriors_df.agg(
        F.sum(tokens), *(F.sum(tokens * prob) for prob in posterior)
    ).first()
    initial_rate = float(min(targets.budget, targets.max_rate))
    rates_df = posteriors_df.withColumn(
        "rate", when(tokens > 0, initial_rate).otherwise(0.0)
    )
    if not n_tokens or not shares:
        return rates_df

    target_totals = [share * targets.budget * n_tokens for share in shares]
    scales = [
        1 / max(total, target, 1) for total, target in zip(corpus_totals, target_totals)
    ]
    max_error = targets.tolerance * targets.budget * n_tokens

    def squared_distance(left: Sequence[float], right: Sequence[float]) -> float:
        return sum(scale * (x - y) ** 2 for scale, x, y in zip(scales, left, right))

    totals, step_size = [initial_rate * total for total in corpus_totals], 1.0
    for step in range(1, targets.max_steps + 1):
        if all(
            abs(total - target) <= max_error
            for total, target in zip(totals, target_totals)
        ):
            return rates_df
        errors = (
            scale * (total - target)
            for scale, total, target in zip(scales, totals, target_totals)
        )
        gradient_terms = (prob * error for prob, error in zip(posterior, errors))
        projected = least(
            greatest(rate - step_size * reduce(add, gradient_terms), lit(0.0)),
            lit(targets.max_rate),
        )
        new_rate = when(tokens > 0, projected).otherwise(0.0)
        domain_sums = (F.sum(new_rate * tokens * prob) for prob in posterior)
        squared_step_norm, *new_totals = rates_df.agg(
            F.sum(tokens * (new_rate - rate) ** 2), *domain_sums
        ).first()

        if squared_distance(new_totals, target_totals) < (
            1 - targets.tolerance**1.5
        ) * squared_distance(totals, target_totals):
            rates_df = rates_df.withColumn("rate", new_rate)
            step_size, totals = (
                min(
                    max(squared_step_norm / squared_distance(new_totals, totals), 1.0),
                    _MAX_STEP_SIZE,
                ),
                new_totals,
            )
        elif step_size > 1:
            step_size = max(step_size / 4, 1.0)
        else:
            break
        if step % _STEPS_PER_TABLE == 0:
            rates_df = materialize(rates_df)
    _log.warning(
        "the targets %s were not reached; the mix is expected to hold %s tokens",
        target_totals,
        totals,
    )
    return rates_df


def _word_bucket() -> Column:
    return pmod(F.hash("word"), lit(WORD_BUCKETS))


def _compute_domain_posteriors(
    df: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return (document, n_rows, n_tokens, posterior) for each distinct document key.

    Words are not independent, so the log-likelihood of n words is divided by a temperature of sqrt(n).
    This avoids overconfident posteriors for short and mixed-domain texts.
    """
    words_df = df.select(
        _DOCUMENT_KEY, posexplode(split_words(col("text"))).alias("place", "word")
    )
    words_df = words_df.select(
        f"{_DOCUMENT_KEY}.*",
        "place",
        when(col("word") != "", _word_bucket()).alias("bucket"),
    )
    domain_indices = range(len(classifier.domains))
    n_rows = count_if(col("place") == 0)
    log_likelihoods = array(
        *(zeroifnull(F.sum(col("log_likelihoods")[i])) / n_rows for i in domain_indices)
    )
    aggregated_df = (
        words_df.join(broadcast(classifier.weights), "bucket", "left")
        .groupBy("id", "version")
        .agg(
            n_rows.alias("n_rows"),
            (F.count("bucket") / n_rows).cast("long").alias("n_tokens"),
            log_likelihoods.cast("array<double>").alias("evidence"),
        )
    )
    log_priors = lit(list(classifier.log_priors)).cast("array<double>")
    temperature = sqrt(greatest("n_tokens", lit(1)))
    total_odds = aggregate("odds", lit(0.0), lambda acc, odds: acc + odds)
    return (
        aggregated_df.withColumn(
            "scores",
            zip_with(
                "evidence",
                log_priors,
                lambda log_lik, log_prior: log_lik / temperature + log_prior,
            ),
        )
        .withColumn(
            "odds", transform("scores", lambda score: exp(score - array_max("scores")))
        )
        .withColumn("posterior", transform("odds", lambda odds: odds / total_odds))
        .select(
            struct("id", "version").alias(_DOCUMENT_KEY),
            "n_rows",
            "n_tokens",
            "posterior",
        )
    )
