"""Numeric conversions with the rounding rules of the averages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_long(c: Column) -> Column:
    """Truncate a double toward zero (10.9 -> 10, -2.9 -> -2); NULL on overflow."""
    return c.try_cast("long")


def round_half_away(c: Column) -> Column:
    """Round to the nearest integer, halves away from zero (-2.5 -> -3)."""
    return F.round(c, 0).try_cast("long")


def double_text(c: Column) -> Column:
    """A double as decimal text that reads back as the same double."""
    return c.cast("string")
