"""Validate CSV lines and parse the valid ones into typed rows.

Shards have no header and no quoting, and an empty field is null. A line is valid if it has one field
per column, every number is well-formed, finite and in range for its type, and no required field is empty.
Empty lines are ignored. Spark's CSV reader is not used because it accepts padding, NaN
and suffixes such as `1d`, and does not report why a line is malformed.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    element_at,
    expr,
    format_string,
    inline,
    lit,
    raise_error,
    size,
    split,
    struct,
    when,
    zip_with,
)

from tracewright.sources.logs import LOGS, LogSpec

BAD_LINE = "bad_line"

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_FLOAT_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Per-type patterns that match only values with too few digits to overflow.
_FAST_PATH_PATTERNS = {
    "int": r"-?+[0-9]{1,9}+",
    "bigint": r"-?+[0-9]{1,18}+",
    "double": r"-?+[0-9]{1,18}+(?:\.[0-9]++)?+(?:[eE]-[0-9]{1,2}+)?+",
    "string": r"[^,]++",
}


def parse_valid_rows(
    lines: DataFrame, log: LogSpec, *passthrough_columns: str, strict: bool = False
) -> DataFrame:
    """Parse the log's valid lines into typed columns, followed by `passthrough_columns` from `lines`.

    Invalid lines are dropped or, if `strict`, fail the Spark action that reads them.
    """
    error = _validation_error(log)
    is_valid = error.isNull()
    if strict:
        is_valid = when(is_valid, True).otherwise(
            raise_error(format_error_message(error["reason"]))
        )
    fields_df = (
        lines.filter((col("log_name") == log.name) & (col("raw_text") != ""))
        .filter(is_valid)
        .select(_fields().alias("fields"), *passthrough_columns)
    )
    typed_columns = (
        expr(
            f"try_cast(nullif(get(fields, {index}), '') AS {data_type.simpleString()}) AS {name}"
        )
        for index, (name, data_type) in enumerate(log.columns.items())
    )
    return fields_df.select(*typed_columns, *passthrough_columns)


def find_invalid_lines(
    lines: DataFrame, logs: Iterable[LogSpec] = LOGS.values()
) -> DataFrame:
    """Return the lines that fail validation, with n_fields, reason and column_name added.

    The reason is the first failing check among unknown_log (not in `logs`), field_count, bad_number
    and missing_required. For the last two, column_name is the leftmost column that failed the check.
    """
    error = _error_struct("unknown_log")
    for log in logs:
        error = when(col("log_name") == log.name, _validation_error(log)).otherwise(
            error
        )
    # A generator, unlike a projection, keeps the filter from evaluating the checks a second time.
    validated_df = lines.filter(col("raw_text") != "").select("*", inline(array(error)))
    return validated_df.filter(col("reason").isNotNull()).select(
        *lines.columns, size(_fields()).alias("n_fields"), "reason", "column_name"
    )


def parse_lines_permissive(lines: DataFrame, log: LogSpec) -> DataFrame:
    """Parse each non-empty line into a typed row. Invalid lines are null except for the BAD_LINE struct."""
    invalid_df = find_invalid_lines(lines, [log]).select(struct("*").alias(BAD_LINE))
    return parse_valid_rows(lines, log).unionByName(
        invalid_df, allowMissingColumns=True
    )


def format_error_message(reason: Column) -> Column:
    """Build the error message for an invalid line."""
    return format_string(
        "bad %s line (%s) in %s: %s", "log_name", reason, "file_path", "raw_text"
    )


def _fields() -> Column:
    return split("raw_text", ",")


def _error_struct(reason: str, column_name: Column | None = None) -> Column:
    return struct(
        lit(reason).alias("reason"),
        lit(column_name).cast("string").alias("column_name"),
    )


def _validation_error(log: LogSpec) -> Column:
    """Return a (reason, column_name) struct for an invalid line, or null for a valid one.

    A single fast-path regex accepts nearly all lines. Only the rest are validated field by field.
    """
    types = {name: data_type.simpleString() for name, data_type in log.columns.items()}
    fast_path_pattern = ",".join(
        (
            _FAST_PATH_PATTERNS[type_name]
            if name in log.required
            else f"(?:{_FAST_PATH_PATTERNS[type_name]})?+"
        )
        for name, type_name in types.items()
    )
    fields = _fields()
    names = _string_array_literal(types)
    required = _string_array_literal(log.required)
    missing_flags = zip_with(
        fields,
        names,
        lambda field, name: (field == "") & array_contains(required, name),
    )
    first_missing = array_position(missing_flags, True).cast("int")
    first_invalid = array_position(
        zip_with(fields, _string_array_literal(types.values()), _matches_type), False
    ).cast("int")
    return (
        when(col("raw_text").rlike(rf"\A{fast_path_pattern}\z"), None)
        .when(size(fields) != len(types), _error_struct("field_count"))
        .when(
            first_invalid > 0,
            _error_struct("bad_number", element_at(names, first_invalid)),
        )
        .when(
            first_missing > 0,
            _error_struct("missing_required", element_at(names, first_missing)),
        )
    )


def _string_array_literal(values: Iterable[str]) -> Column:
    return split(lit(",".join(values)), ",")


def _matches_type(field: Column, kind: Column) -> Column:
    return (
        when((field == "") | (kind == "string"), True)
        .when(
            kind == "int",
            field.rlike(_INTEGER_PATTERN) & field.try_cast("int").isNotNull(),
        )
        .when(
            kind == "bigint",
            field.rlike(_INTEGER_PATTERN) & field.try_cast("bigint").isNotNull(),
        )
        .otherwise(
            field.rlike(_FLOAT_PATTERN)
            & (F.abs(field.try_cast("double")) < float("inf"))
        )
    )
