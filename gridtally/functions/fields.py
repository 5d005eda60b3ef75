"""Parsing of message and export fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a message field: space, no-break space, tab, CR, LF.
FIELD_BLANKS = " \u00a0\t\r\n"

# A building id: digits only, leading zeros allowed.
DIGITS_PATTERN = r"^[0-9]+\z"

# A decimal reading: optional sign, digits with an optional fraction or a bare
# fraction, optional exponent; or NaN / Inf / Infinity in any letter case.
DECIMAL_PATTERN = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))\z|^(?i:nan)\z"

# Wire time in UTC without an offset: YYYY-MM-DD HH:MM:SS[.ffffff].
NAIVE_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# ISO 8601 local time with its UTC offset, as in the vendor exports.
ISO_OFFSET_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"([+-][0-9]{2}:[0-9]{2}|Z)\z"
)


def utf8_text(value: Column) -> Column:
    """Payload bytes as text, or NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def trim_field(c: Column) -> Column:
    """Strip spaces, no-break spaces, tabs, CR and LF from both ends of a field."""
    return F.trim(c, F.lit(FIELD_BLANKS))


def is_decimal(c: Column) -> Column:
    """True when a trimmed field is a decimal number (NaN and infinities included)."""
    return c.rlike(DECIMAL_PATTERN)


def parse_decimal(c: Column) -> Column:
    """A trimmed field as a double, NULL when blank or not a decimal number."""
    return F.when(is_decimal(c), c.try_cast("double"))


def finite(c: Column) -> Column:
    """True for a double that is neither NULL, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def parse_iso_offset_time(c: Column) -> Column:
    """ISO 8601 text with a UTC offset as an instant, else NULL."""
    return F.when(c.rlike(ISO_OFFSET_PATTERN), c.try_cast("timestamp"))


def parse_message_time(c: Column) -> Column:
    """A message's time field as an instant.

    Accepts ``YYYY-MM-DD HH:MM:SS[.ffffff]`` read as UTC, or ISO 8601 with an
    offset. Anything else, including impossible dates, gives NULL. The naive
    form gets an explicit ``Z`` so the result does not depend on the session
    time zone.
    """
    return (
        F.when(c.rlike(NAIVE_UTC_PATTERN), F.concat(c, F.lit("Z")).try_cast("timestamp"))
        .when(c.rlike(ISO_OFFSET_PATTERN), c.try_cast("timestamp"))
    )


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda variable.

    Returns a one-element array holding ``body(value)``; feed it to
    ``F.inline`` (for a struct) or ``F.get(..., 0)``. Catalyst copies an
    aliased expression into every expression that uses it (and into pushed
    filters, which get no common-subexpression elimination); a lambda
    variable is evaluated once, so parsing a message many ways costs one
    split instead of one per use.
    """
    return F.transform(F.array(value), body)
