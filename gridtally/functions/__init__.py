"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it stays inside whole-stage code generation and never calls
Python per row. None of the expressions depends on the session time zone.
"""

from gridtally.functions.fields import (
    DECIMAL_PATTERN,
    DIGITS_PATTERN,
    FIELD_BLANKS,
    bind,
    finite,
    is_decimal,
    parse_decimal,
    parse_iso_offset_time,
    parse_message_time,
    trim_field,
    utf8_text,
)
from gridtally.functions.time import (
    epoch_slot,
    floor_time,
    seconds_between,
    utc_date,
    utc_label,
    utc_micro_text,
    window_label,
)
from gridtally.functions.numbers import double_text, round_half_away, truncate_to_long

__all__ = [
    "DECIMAL_PATTERN",
    "DIGITS_PATTERN",
    "FIELD_BLANKS",
    "bind",
    "double_text",
    "epoch_slot",
    "finite",
    "floor_time",
    "is_decimal",
    "parse_decimal",
    "parse_iso_offset_time",
    "parse_message_time",
    "round_half_away",
    "seconds_between",
    "trim_field",
    "truncate_to_long",
    "utc_date",
    "utc_label",
    "utc_micro_text",
    "utf8_text",
    "window_label",
]
