"""Data quality checks on the logs, to run before relying on any metric derived from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from tracewright.functions.aggregates import sum_if
from tracewright.functions.events import is_event, life_cycle_rank
from tracewright.functions.time import before_trace_end
from tracewright.operators.frames import make_struct, union_by_name
from tracewright.operators.groups import groups_of
from tracewright.operators.ordered import with_window_columns, previous_non_null
from tracewright.trace import (
    ADD,
    TERMINAL_EVENTS,
    FAIL,
    KILL,
    LIFE_CYCLE_ORDER,
    LOST,
    PENDING_EVENTS,
    REMOVE,
    RUNNING_EVENTS,
    SCHEDULE,
    SUBMIT,
    TASK_KEY_COLUMNS,
    UPDATE,
    UPDATE_PENDING,
    UPDATE_RUNNING,
)


def trace_quality_audit(
    machine_events: DataFrame,
    job_events: DataFrame,
    task_events: DataFrame,
    task_usage: DataFrame,
    machine_meta: DataFrame,
) -> DataFrame:
    """Return (log_name, rule, n_rows, n_failed) for duplicate rows, unknown codes, invalid values and unknown ids."""
    event_rules = {
        "unknown_event_type": ~is_event(*LIFE_CYCLE_ORDER),
        "after_trace": ~before_trace_end(),
    }
    machine_rules = {
        **event_rules,
        "unknown_event_type": ~is_event(ADD, REMOVE, UPDATE),
        "bad_capacity": col("cpu_capacity").isNull()
        | ~col("cpu_capacity").between(0, 1),
    }
    task_logs = {"task_events": task_events, "task_usage": task_usage}
    return union_by_name(
        _check_row_rules("machine_events", machine_events, machine_rules),
        _check_row_rules("job_events", job_events, event_rules),
        _check_row_rules("task_events", task_events, event_rules),
        _check_row_rules(
            "task_usage", task_usage, {"bad_window": col("end_us") <= col("start_us")}
        ),
        _check_row_rules("machine_meta", machine_meta, {}),
        _check_referential_integrity(
            "unknown_machine", ["machine_id"], machine_events, task_logs
        ),
        _check_referential_integrity(
            "unknown_job", ["job_id"], job_events, {"task_events": task_events}
        ),
        _check_referential_integrity(
            "unknown_task", TASK_KEY_COLUMNS, task_events, {"task_usage": task_usage}
        ),
    )


def task_transition_audit(task_events: DataFrame) -> DataFrame:
    """Count transitions between task event types and flag whether the life cycle allows each one."""
    task_groups = groups_of(task_events, *TASK_KEY_COLUMNS)
    events = task_events.filter(is_event(*LIFE_CYCLE_ORDER)).select(
        *TASK_KEY_COLUMNS, "ts_us", "event_type"
    )
    transitions = with_window_columns(
        task_groups.gather(events).distinct(),
        task_groups,
        ["ts_us", life_cycle_rank()],
        from_type=previous_non_null("event_type"),
    )
    from_type = col("from_type")
    to_type = col("to_type")
    is_legal = (
        when(
            from_type.isin(*PENDING_EVENTS),
            to_type.isin(SCHEDULE, FAIL, KILL, LOST, UPDATE_PENDING),
        )
        .when(
            from_type.isin(*RUNNING_EVENTS),
            to_type.isin(*TERMINAL_EVENTS, UPDATE_RUNNING),
        )
        .otherwise(to_type == SUBMIT)
    )
    return (
        transitions.groupBy("from_type", col("event_type").alias("to_type"))
        .agg(count("*").alias("n"))
        .withColumn(
            "share", col("n") / F.sum("n").over(Window.partitionBy("from_type"))
        )
        .withColumn("legal", is_legal)
    )


def _check_row_rules(
    log_name: str, df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Count duplicate rows and violations of each rule in a single pass.

    Rows are compared by a 128-bit fingerprint, a tenth of the shuffle size of a usage row. The
    probability of a collision among a trillion rows is below 1e-14.
    """
    # Spark's hash functions skip nulls, so also hash a null indicator for each column.
    hash_inputs = [*df.columns, *(col(name).isNull() for name in df.columns)]
    fingerprint = (
        xxhash64(lit(salt), *hash_inputs).alias(f"half_{salt}") for salt in (1, 2)
    )
    row_counts = df.groupBy(
        *fingerprint, *(is_invalid.alias(rule) for rule, is_invalid in rules.items())
    ).count()
    n_rows = zeroifnull(F.sum("count"))
    failures = {"repeated_row": n_rows - count("*")} | {
        rule: sum_if("count", col(rule)) for rule in rules
    }
    findings = (
        make_struct(log_name=log_name, rule=rule, n_rows=n_rows, n_failed=n)
        for rule, n in failures.items()
    )
    return row_counts.agg(array(*findings).alias("findings")).select(inline("findings"))


def _check_referential_integrity(
    rule: str,
    keys: Sequence[str],
    parent_log: DataFrame,
    child_logs: Mapping[str, DataFrame],
) -> DataFrame:
    """Count each child log's rows whose key is missing from the parent log, aggregating before the shuffle."""
    all_keys = union_by_name(
        parent_log.select(*keys, lit(True).alias("known")),
        *(df.select(*keys, lit(True).alias(name)) for name, df in child_logs.items()),
    )
    key_counts = all_keys.groupBy(*keys).agg(
        *(count(name).alias(name) for name in ("known", *child_logs))
    )
    is_orphan = (col("known") == 0) & col(keys[0]).isNotNull()
    findings = (
        make_struct(
            log_name=name,
            rule=rule,
            n_rows=zeroifnull(F.sum(name)),
            n_failed=sum_if(name, is_orphan),
        )
        for name in child_logs
    )
    return key_counts.agg(array(*findings).alias("findings")).select(inline("findings"))
