"""Cluster trace constants: time units, event codes and entity keys."""

# Timestamps are microseconds since the start of the trace, not calendar times.
SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
SLOT_US = 5 * MINUTE_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

# Sentinel timestamps for events that occurred before logging started or after the trace ended.
BEFORE_TRACE_US = 0
AFTER_TRACE_US = 2**63 - 1

# Machine event codes.
ADD = 0
REMOVE = 1
UPDATE = 2

# Job and task event codes.
SUBMIT = 0
SCHEDULE = 1
EVICT = 2
FAIL = 3
FINISH = 4
KILL = 5
LOST = 6
UPDATE_PENDING = 7
UPDATE_RUNNING = 8

# Events grouped by the resulting task state.
PENDING_EVENTS = (SUBMIT, UPDATE_PENDING)
RUNNING_EVENTS = (SCHEDULE, UPDATE_RUNNING)
TERMINAL_EVENTS = (EVICT, FAIL, FINISH, KILL, LOST)
INTERRUPTION_EVENTS = (EVICT, FAIL, KILL, LOST)

# Tie-break order for events with the same timestamp: the previous attempt ends, the task is queued, then it runs.
LIFE_CYCLE_ORDER = TERMINAL_EVENTS + PENDING_EVENTS + RUNNING_EVENTS

# Tasks need a composite key because task_index is only unique within a job.
TASK_KEY_COLUMNS = ("job_id", "task_index")
