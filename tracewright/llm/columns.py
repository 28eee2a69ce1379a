"""Column expressions and DataFrame helpers shared by the operators. Words are delimited by WHITE_SPACE characters."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    replace,
    shiftrightunsigned,
    split,
    translate,
    when,
    xxhash64,
)

from tracewright.sources.scratch import materialize

WHITE_SPACE = " \t\n\v\f\r"

_OVERSAMPLING = 2
_MAX_BROADCAST_KEYS = 1_000_000


def get_passthrough_columns(
    df: DataFrame, keep: Sequence[str] | None, added_columns: Sequence[str]
) -> list[str]:
    """Return the columns in `keep` (default: all), excluding those replaced by `added_columns`."""
    return [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in added_columns
    ]


def named(name: str) -> Column:
    """Reference a column by its literal name, quoted so that dots are not parsed as field access."""
    return col("`" + name.replace("`", "``") + "`")


def as_text(column: str) -> Column:
    """Cast a column to string."""
    return named(column).cast("string")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split text on whitespace, treating null as empty. The caller must filter out empty strings."""
    text = coalesce(text, lit(""))
    # Literal replacements and a single-character split are several times faster than a regular expression.
    for space in WHITE_SPACE[1:]:
        text = replace(text, lit(space), lit(" "))
    return split(text, " ")


def assign_fold(id_column: str, n_folds: int) -> Column:
    """Assign each row a fold for held-out evaluation: the CRC-32 of its id as a string, modulo `n_folds`."""
    return crc32(as_text(id_column).cast("binary")) % n_folds


def deterministic_uniform(*values: Column | str) -> Column:
    """Hash the values to a pseudo-random number in [0, 1) that is stable across retries."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` distinct rows.

    Rows are downsampled first, since a limit alone would fetch `max_rows` from every partition.
    Duplicates are kept or dropped together, so the sampling rate is based on the distinct count.
    """
    sample_key = deterministic_uniform(*df.columns)
    n_distinct = df.agg(approx_count_distinct(sample_key)).first()[0]
    sampled_df = df.filter(sample_key < _OVERSAMPLING * max_rows / max(n_distinct, 1))
    return sampled_df.distinct().orderBy(sample_key).limit(max_rows)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null key.

    Keys are counted separately, so few full rows are shuffled when duplicates are rare.
    """
    duplicate_keys = materialize(
        df.groupBy(key).count().filter(col("count") > 1).select(key)
    )
    if duplicate_keys.count() <= _MAX_BROADCAST_KEYS:
        duplicate_keys = broadcast(duplicate_keys)
    deduplicated_df = df.join(duplicate_keys, key, "semi").dropDuplicates([key])
    return (
        df.join(duplicate_keys, key, "anti")
        .union(deduplicated_df)
        .select(*map(named, df.columns))
    )


def collect_categories(df: DataFrame, label: Column, limit: int) -> list[str | None]:
    """Collect the distinct labels, sorted with null first. Raise ValueError if there are more than `limit`."""
    distinct_rows = (
        df.select(label.alias("value"))
        .distinct()
        .orderBy("value")
        .limit(limit + 1)
        .collect()
    )
    if len(distinct_rows) > limit:
        raise ValueError(f"{label} has more than {limit} distinct values")
    return [row.value for row in distinct_rows]


def category_index(label: Column, categories: Sequence[str | None]) -> Column:
    """Return the zero-based index of a label in `categories`, or `len(categories)` for an unknown label."""
    position = array_position(lit(list(categories)).cast("array<string>"), label)
    null_index = categories.index(None) if None in categories else len(categories)
    return (
        when(label.isNull(), null_index)
        .when(position > 0, position - 1)
        .otherwise(len(categories))
        .cast("long")
    )
