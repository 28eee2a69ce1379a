"""Generate small synthetic traces with many ties, boundary values, nulls, duplicates and hot keys."""

import random

import pyarrow as pa

from tests.support import make_arrow_log
from tracewright.sources.logs import (
    JOB_EVENTS,
    LOGS,
    MACHINE_EVENTS,
    MACHINE_META,
    TASK_EVENTS,
    TASK_USAGE,
    LogSpec,
)
from tracewright.trace import (
    AFTER_TRACE_US,
    DAY_US,
    HOUR_US,
    MINUTE_US,
    SECOND_US,
    SLOT_US,
)

LINES_SCHEMA = pa.schema(
    {
        "file_path": "string",
        "line_no": "int64",
        "log_name": "string",
        "raw_text": "string",
    }
)

# Synthetic field values that are either malformed or borderline valid.
EDGE_CASE_FIELDS = [
    *(
        "",
        " 1",
        "1 ",
        "+3",
        "-0",
        "007",
        "1.5",
        ".5",
        "5.",
        "1e3",
        "1E+2",
        "1e999",
        "1e-999",
        "1d",
        "0x1F",
        "1_0",
    ),
    *(
        "NaN",
        "Infinity",
        "-inf",
        "n/a",
        '"3"',
        "-",
        ".",
        "1.2.3",
        "\N{ARABIC-INDIC DIGIT THREE}",
        "a\rb",
        "\\",
    ),
    *(
        "2147483647",
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "\N{ZERO WIDTH NO-BREAK SPACE}1",
    ),
]


class _TraceRandom(random.Random):
    def time(self) -> int:
        if self.random() < 0.04:
            return self.choice([0, AFTER_TRACE_US])
        base_time_us = (
            self.choice([0, HOUR_US, DAY_US - HOUR_US // 2, 2 * DAY_US])
            + self.randrange(12) * SLOT_US
        )
        return base_time_us + self.choice(
            [0, 0, 1, SECOND_US - 1, SECOND_US, SECOND_US + 1, MINUTE_US, MINUTE_US + 1]
        )

    def key(self, cardinality: int) -> int:
        """Sample one of `cardinality` IDs of varying length, forcing the same hot key a third of the time."""
        return 7 if self.random() < 1 / 3 else 7 + self.randrange(cardinality) ** 3

    def maybe(self, *values):
        return None if self.random() < 0.15 else self.choice(values)

    def amount(self) -> float | None:
        return self.maybe(0.0, 0.125, self.randrange(1, 40) / 64)

    def size(self) -> float | None:
        return self.maybe(0.0, 0.2, 0.25, 0.5, 0.6, 1.0, 1.25)

    def code(self) -> int:
        return self.choice([0, 0, 1, 1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 5, 6, 7, 8, 9, -1])

    def name(self) -> str | None:
        return self.maybe(
            "ann", "Ann", "bo", ' "q" ', "é", "\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}"
        )

    def row(self, log_spec: LogSpec) -> tuple:
        machine_id = self.key(9)
        job_id = self.key(25)
        task_index = self.key(8) - 7
        if log_spec is MACHINE_EVENTS:
            return (
                self.time(),
                self.key(30),
                self.choice([0, 0, 1, 1, 2, 3]),
                self.name(),
                self.size(),
                self.size(),
            )
        if log_spec is JOB_EVENTS:
            job_attrs = self.name(), self.maybe(0, 1, 2), self.name(), self.name()
            return self.time(), self.maybe(0), self.key(60), self.code(), *job_attrs
        if log_spec is TASK_EVENTS:
            event_type = (
                self.choice([3, 3, 3, 1, self.code()])
                if job_id % 4 == 0
                else self.code()
            )
            task_attrs = (
                self.maybe(0, 1, 2),
                self.randrange(5),
                self.amount(),
                self.amount(),
                None,
                self.maybe(0, 1),
            )
            return (
                self.time(),
                None,
                job_id,
                task_index,
                self.maybe(*[machine_id] * 9, 5),
                event_type,
                self.name(),
                *task_attrs,
            )
        if log_spec is TASK_USAGE:
            start_us = self.time() % AFTER_TRACE_US
            duration_us = self.choice(
                [SLOT_US] * 5
                + [-SLOT_US, 0, 1, 2, SECOND_US, MINUTE_US, 2 * HOUR_US, DAY_US]
            )
            metrics = [self.amount() for _ in range(13)]
            return (
                start_us,
                max(start_us + duration_us, 0),
                job_id,
                task_index,
                self.choice([machine_id] * 9 + [5]),
                *metrics,
                0,
                None,
            )
        assert log_spec is MACHINE_META
        status = self.maybe("USING", "using", "USING ", "REPAIR", " ", "")
        return (
            f"m_{machine_id}",
            self.randrange(30),
            self.name(),
            self.name(),
            self.maybe(16, 64, 96),
            self.size(),
            status,
        )

    def line(self, row: tuple) -> str:
        fields = ["" if value is None else str(value) for value in row]
        for _ in range(self.choice([0, 0, 1, 2])):
            fields[self.randrange(len(fields))] = self.choice(EDGE_CASE_FIELDS)
        return ",".join(
            self.choice([fields] * 20 + [fields[:-1], [*fields, ""], [], [" "]])
        )


def make_messy_trace(seed: int) -> dict[str, pa.Table]:
    """Generate all five log tables and a table of archived raw lines, keyed by table name."""
    rng = _TraceRandom(seed)
    row_counts = {
        MACHINE_EVENTS: 350,
        JOB_EVENTS: 500,
        TASK_EVENTS: 2500,
        TASK_USAGE: 1200,
        MACHINE_META: 200,
    }
    tables, lines = {}, []
    for log_spec, n_rows in row_counts.items():
        rows = [rng.row(log_spec) for _ in range(n_rows)]
        rows += rng.choices(rows, k=n_rows // 10) + [rows[0]] * (n_rows // 4)
        rng.shuffle(rows)
        tables[log_spec.name] = make_arrow_log(log_spec, list(log_spec.columns), rows)
        for row in rng.sample(rows, 40) + [rng.row(log_spec) for _ in range(160)]:
            shard = rng.choice(
                [
                    "shard-00000-of-00003.csv",
                    "shard-00002-of-00003.csv",
                    "shard-00003-of-00003.csv",
                ]
            )
            shard = rng.choice(
                [shard] * 9
                + [
                    "shard-00000-of-00000.csv",
                    "Shard-00001-of-00003.csv",
                    "ü +%20=.csv",
                ]
            )
            lines.append(
                (
                    f"d/{log_spec.name}/{shard}",
                    rng.choice([log_spec.name] * 60 + ["other", ""]),
                    rng.line(row),
                )
            )
    tables["shard_lines"] = make_archived_lines(lines)
    return tables


def make_null_trace() -> dict[str, pa.Table]:
    """Generate a messy trace with every nullable log column set to null."""
    tables = make_messy_trace(seed=3)
    for name, log_spec in LOGS.items():
        rows = (
            row.values() for row in tables[name].select(log_spec.required).to_pylist()
        )
        tables[name] = make_arrow_log(log_spec, log_spec.required, rows)
    return tables


def make_empty_trace() -> dict[str, pa.Table]:
    """Generate a trace in which every table is empty."""
    return {
        name: make_arrow_log(log_spec, "", []) for name, log_spec in LOGS.items()
    } | {"shard_lines": make_archived_lines([])}


def make_archived_lines(lines: list[tuple[str, str, str]]) -> pa.Table:
    """Build a table of numbered lines from (file_path, log_name, raw_text) tuples."""
    rows = [
        (path, line_no, log_name, text)
        for line_no, (path, log_name, text) in enumerate(lines, start=1)
    ]
    return pa.Table.from_pylist(
        [dict(zip(LINES_SCHEMA.names, row)) for row in rows], LINES_SCHEMA
    )
