"""Estimate a metric's inlier range using robust statistics that tolerate a large minority of outliers."""

from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

# The usual outlier threshold of 3.5 standard deviations (Iglewicz and Hoaglin 1993), in median absolute deviations.
_OUTLIER_LIMIT = 3.5
_MAD_MULTIPLIER = _OUTLIER_LIMIT * 1.4826

# The relative standard error of the median absolute deviation (MAD), multiplied by sqrt(sample size).
_STANDARD_ERROR = 1.166


class InlierRange(NamedTuple):
    """The lower bound, median and upper bound of an inlier range."""

    low: float
    median: float
    high: float


def compute_inlier_ranges(
    df: DataFrame, group_column: str, value_column: str, margin: float, min_rows: int
) -> dict[int | str, InlierRange]:
    """Compute the inlier range of each group with at least `min_rows` positive values.

    On a log scale, a range extends 3.5 standard deviations to either side of the median, and at least
    a factor of `margin`. The standard deviation is estimated from the MAD plus its sampling error,
    so that a small group does not get a narrow range by chance.
    """
    # With 1% bins, exact medians over all rows need only a few thousand counters per group.
    bin_counts = (
        df.filter(col(value_column) > 0)
        .groupBy(group_column, F.round(log(value_column), 2))
        .count()
    )
    histograms, ranges = defaultdict(list), {}
    for group_key, *histogram_bin in bin_counts.collect():
        histograms[group_key].append(histogram_bin)
    for group_key, bins in histograms.items():
        log_values, counts = np.array(bins).T
        if counts.sum() >= min_rows:
            median = _weighted_median(log_values, counts)
            mad = _weighted_median(
                np.abs(log_values - median), counts
            ) * _small_sample_correction(counts.sum())
            half_width = max(_MAD_MULTIPLIER * mad, np.log(margin))
            ranges[group_key] = InlierRange(
                *np.exp([median - half_width, median, median + half_width]).tolist()
            )
    return ranges


def _small_sample_correction(n_values: float) -> float:
    """Return the factor that inflates the MAD by its standard error or a Student's t correction, whichever is larger.

    An estimate with relative error e has v = 1 / (2 e^2) degrees of freedom, and the t quantile exceeds the
    normal quantile z by a fraction of about (z^2 + 1) / (4 v). This term dominates below 60 values.
    """
    relative_error = _STANDARD_ERROR / np.sqrt(n_values)
    return 1 + max(relative_error, (_OUTLIER_LIMIT**2 + 1) * relative_error**2 / 2)


def _weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    order = np.argsort(values)
    return values[order][np.searchsorted(np.cumsum(counts[order]), counts.sum() / 2)]
