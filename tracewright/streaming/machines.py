"""Streaming jobs that track machine outages, interruption bursts, evictions and CPU overload."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    nvl,
    sequence,
    try_divide,
    when,
)

from tracewright.functions.events import is_event
from tracewright.functions.statistics import TOLERANCE
from tracewright.functions.time import before_trace_end, add_duration, period_index
from tracewright.operators.frames import union_by_name
from tracewright.operators.groups import groups_of
from tracewright.operators.intervals import intervals_to_deltas, running_totals_at
from tracewright.plans.capacity import max_cpu_capacity
from tracewright.plans.downtime import machine_outages
from tracewright.plans.incidents import (
    eviction_context,
    interruption_bursts,
    machine_interruptions,
)
from tracewright.plans.usage import resource_seconds, deduplicate_usage_windows
from tracewright.sources.scratch import materialize
from tracewright.streaming.base import ROW, RevisionJob, Revision
from tracewright.trace import (
    ADD,
    AFTER_TRACE_US,
    DAY_US,
    EVICT,
    HOUR_US,
    REMOVE,
    SECOND_US,
    SLOT_US,
    TASK_KEY_COLUMNS,
)

_SLOTS_PER_PERIOD = 3


class MachineOutages(RevisionJob):
    """Tracks machine outages. up_us and downtime_us are null while an outage is ongoing."""

    keys = ("machine_id", "down_us")
    history_period_us = DAY_US

    def prepare(self, machine_events: DataFrame) -> DataFrame:
        events = machine_events.filter(before_trace_end() & is_event(ADD, REMOVE))
        return events.select("machine_id", "ts_us", "event_type")

    def derive(self, df: DataFrame) -> DataFrame:
        return machine_outages(df)

    def revise(self, new_rows: DataFrame) -> Revision:
        """Replay each machine from the outage overlapping its first new event to the next known ADD after its last."""
        since = col("since")
        until = col("until")
        outage_end = nvl("up_us", lit(AFTER_TRACE_US))
        new_event_ranges = new_rows.groupBy("machine_id").agg(
            F.min("ts_us").alias("since"), F.max("ts_us").alias("last")
        )
        stored_outages = materialize(
            self.table.read_matching(new_event_ranges.select("machine_id"))
        )
        machine_groups = groups_of(stored_outages, "machine_id")
        bounds = machine_groups.lookup(stored_outages, new_event_ranges).filter(
            outage_end >= since
        )
        bounds = bounds.withColumns(
            {
                "since": col("down_us"),
                "until": when(outage_end >= col("last"), outage_end),
            }
        )
        replay_ranges = union_by_name(
            new_event_ranges.withColumn("until", lit(AFTER_TRACE_US)), bounds
        ).groupBy("machine_id")
        replay_ranges = materialize(
            replay_ranges.agg(F.min(since).alias("since"), F.min(until).alias("until"))
        )

        events = self.history.read_around(replay_ranges, ROW, since, until)
        replay_events = (
            groups_of(events, "machine_id")
            .lookup(events, replay_ranges)
            .filter(col("ts_us").between(since, until))
        )
        affected_outages = machine_groups.lookup(stored_outages, replay_ranges).filter(
            col("down_us").between(since, until)
        )
        return Revision(
            self.derive(materialize(replay_events)), withdrawn=affected_outages
        )


class InterruptionBursts(RevisionJob):
    """Tracks bursts of interruptions per machine. A late event can create a burst or merge two."""

    keys = ("machine_id", "first_us")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_us: int = SLOT_US,
        min_interruptions: int = 3,
    ):
        super().__init__(spark, folder)
        self.gap_us = gap_us
        self.min_interruptions = min_interruptions

    def prepare(self, task_events: DataFrame) -> DataFrame:
        return machine_interruptions(task_events).filter(before_trace_end())

    def derive(self, df: DataFrame) -> DataFrame:
        return interruption_bursts(df, self.gap_us, self.min_interruptions)

    def revise(self, new_rows: DataFrame) -> Revision:
        """Recompute the bursts that overlap a new event's slot or an adjacent slot."""
        # Size slots so that a sequence too short to be stored as a burst is within one slot of the event completing it.
        slot_us = max(self.min_interruptions - 1, 1) * self.gap_us + 1
        slots = new_rows.select(
            "machine_id", period_index("ts_us", slot_us).alias("slot")
        )
        affected_slots = materialize(
            _explode_slot_offsets(slots, -1, 1)
            .filter(col("slot") <= AFTER_TRACE_US // slot_us)
            .distinct()
        )

        def explode_slots(bursts: DataFrame) -> DataFrame:
            covered_slots = sequence(
                period_index("first_us", slot_us), period_index("last_us", slot_us)
            )
            return bursts.withColumn("slot", explode(covered_slots))

        def filter_affected(bursts: DataFrame) -> DataFrame:
            return (
                explode_slots(bursts)
                .join(affected_slots, affected_slots.columns, "left_semi")
                .select(bursts.columns)
                .distinct()
            )

        affected_bursts = materialize(
            filter_affected(
                self.table.read_matching(affected_slots.select("machine_id"))
            )
        )
        required_slots = union_by_name(
            affected_slots,
            explode_slots(affected_bursts).select(affected_slots.columns),
        )
        return Revision(
            filter_affected(self.derive(self.history_in(required_slots, slot_us))),
            withdrawn=affected_bursts,
        )


class EvictionContext(RevisionJob):
    """Enriches evictions with concurrent machine usage. Both streams share one history, so either may arrive first."""

    keys = (*TASK_KEY_COLUMNS, "machine_id", "ts_us")

    def prepare(self, task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
        windows = task_usage.filter(col("end_us") > col("start_us"))
        return union_by_name(
            machine_interruptions(task_events).filter(is_event(EVICT)),
            windows.select(
                *TASK_KEY_COLUMNS,
                "machine_id",
                "start_us",
                "end_us",
                "max_cpu",
                "max_mem"
            ),
        )

    def filed_as(self) -> tuple[Column, Column]:
        # Windows are partitioned by end time. All but the few long ones end within an hour of any eviction they cover.
        record_type = when(isnotnull("ts_us"), "eviction").when(
            col("end_us") - col("start_us") > HOUR_US, "long"
        )
        return record_type.otherwise("short"), coalesce("ts_us", "end_us")

    def derive(self, df: DataFrame) -> DataFrame:
        return eviction_context(*self._evictions_and_windows(df))

    def revise(self, new_rows: DataFrame) -> Revision:
        """Compute context for new evictions and stored ones covered by a new window. Matches are never retracted."""
        new_evictions, new_windows = self._evictions_and_windows(new_rows)
        evictions = self.history.read_around(
            new_windows, "eviction", col("start_us"), col("end_us")
        )
        window_deltas = intervals_to_deltas(new_windows, ["machine_id"], n_new=lit(1))
        evictions_with_counts = running_totals_at(
            evictions,
            window_deltas,
            groups_of([evictions, new_windows], "machine_id"),
            "n_new",
        )
        affected_evictions = materialize(
            union_by_name(new_evictions, evictions_with_counts.filter(col("n_new") > 0))
        )
        eviction_time = col("ts_us")
        until_by_type = {
            "short": add_duration(eviction_time, HOUR_US),
            "long": lit(AFTER_TRACE_US),
        }
        windows = union_by_name(
            *(
                self.history.read_around(
                    affected_evictions, record_type, eviction_time, until
                )
                for record_type, until in until_by_type.items()
            )
        )
        return Revision(eviction_context(affected_evictions, windows))

    @staticmethod
    def _evictions_and_windows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return df.filter(col("ts_us").isNotNull()), df.filter(col("ts_us").isNull())


class OverloadAlerts(RevisionJob):
    """Flags 15-minute periods, sliding by 5 minutes, in which a machine's CPU utilization exceeds `threshold`.

    Usage windows are deduplicated, and each counts in full toward every period that contains its start.
    Capacity is the machine's maximum in the static `machine_events` DataFrame.
    """

    keys = ("machine_id", "from_us")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        machine_events: DataFrame,
        threshold: float = 0.5,
    ):
        super().__init__(spark, folder)
        self.capacities = max_cpu_capacity(machine_events).filter(
            col("cpu_capacity") > 0
        )
        self.threshold = threshold

    def prepare(self, task_usage: DataFrame) -> DataFrame:
        windows = task_usage.filter(col("end_us") > col("start_us"))
        return windows.select(
            *TASK_KEY_COLUMNS, "machine_id", "start_us", "end_us", "mean_cpu"
        )

    def filed_as(self) -> tuple[Column, Column]:
        return lit(ROW), col("start_us")

    def derive(self, df: DataFrame) -> DataFrame:
        slot_usage = (
            deduplicate_usage_windows(
                groups_of(df, "machine_id").gather(df), "mean_cpu"
            )
            .groupBy("machine_id", _slot())
            .agg(
                count("*").alias("n_windows"),
                resource_seconds("mean_cpu").alias("cpu_seconds"),
            )
        )
        period_usage = (
            _explode_slot_offsets(slot_usage, 1 - _SLOTS_PER_PERIOD, 0)
            .groupBy("machine_id", (col("slot") * SLOT_US).alias("from_us"))
            .agg(
                F.sum("n_windows").alias("n_windows"),
                F.sum("cpu_seconds").alias("cpu_seconds"),
            )
        )
        cpu_load = try_divide(
            col("cpu_seconds") / (_SLOTS_PER_PERIOD * SLOT_US / SECOND_US),
            "cpu_capacity",
        )
        return (
            period_usage.join(self.capacities, "machine_id")
            .select("machine_id", "from_us", "n_windows", cpu_load.alias("cpu_load"))
            .filter(col("cpu_load") - self.threshold > TOLERANCE)
        )

    def revise(self, new_rows: DataFrame) -> Revision:
        """Re-aggregate the periods that contain a new window's start, using the surrounding slots."""
        affected_slots = materialize(new_rows.select("machine_id", _slot()).distinct())
        required_slots = _explode_slot_offsets(
            affected_slots, 1 - _SLOTS_PER_PERIOD, _SLOTS_PER_PERIOD - 1
        )
        alerts = self.derive(self.history_in(required_slots, SLOT_US))

        periods = _explode_slot_offsets(affected_slots, 1 - _SLOTS_PER_PERIOD, 0)
        periods = periods.select("machine_id", (col("slot") * SLOT_US).alias("from_us"))
        return Revision(
            alerts.join(periods, periods.columns, "left_semi"),
            self.table.read_matching(periods),
        )


def _slot() -> Column:
    return period_index("start_us", SLOT_US).alias("slot")


def _explode_slot_offsets(df: DataFrame, min_offset: int, max_offset: int) -> DataFrame:
    """Explode each row over the slot offsets `min_offset` to `max_offset` inclusive, omitting slots before the trace."""
    slot = col("slot")
    return df.withColumn(
        "slot",
        explode(sequence(greatest(slot + min_offset, lit(0)), slot + max_offset)),
    )
