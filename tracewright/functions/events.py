"""Column expressions on the event type of machine, job and task events."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, lit

from tracewright.trace import LIFE_CYCLE_ORDER


def is_event(*codes: int) -> Column:
    """Return true for rows whose event_type is one of the given codes."""
    return col("event_type").isin(*codes)


def life_cycle_rank() -> Column:
    """Return the 1-based lifecycle rank used to order events with the same task and timestamp."""
    return array_position(lit(list(LIFE_CYCLE_ORDER)), col("event_type"))
