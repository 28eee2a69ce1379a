"""Bitwise operations on 64-bit integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, length, lit

WORD_BITS = 64


def bit_mask(position: Column) -> Column:
    """Return a mask with only bit `position % WORD_BITS` set. The position must be non-negative."""
    return call_function(
        "shiftleft", lit(1).cast("long"), (position % WORD_BITS).cast("int")
    )


def highest_set_bit(value: Column | str) -> Column:
    """Return the index of the highest set bit of a non-zero value, without the rounding error of a logarithm."""
    return length(F.bin(value)) - 1
