"""Time arithmetic and UTC formatting that ignore the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def _utc_wall(ts: Column) -> Column:
    """The instant as a zone-free UTC wall-clock value (timestamp_ntz)."""
    return F.convert_timezone(None, F.lit("UTC"), ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(_utc_wall(ts))


def utc_micro_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS.ffffff`` in UTC, the wire format of messages."""
    return F.date_format(_utc_wall(ts), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def utc_label(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` in UTC, with ``.ffffff`` only for fractional seconds."""
    wall = _utc_wall(ts)
    return F.when(
        F.unix_micros(ts) % _MICROS == 0, F.date_format(wall, "yyyy-MM-dd HH:mm:ss")
    ).otherwise(F.date_format(wall, "yyyy-MM-dd HH:mm:ss.SSSSSS"))


window_label = utc_label


def floor_time(ts: Column, seconds: float) -> Column:
    """Floor an instant to a multiple of ``seconds`` since the epoch, in UTC."""
    step = int(round(seconds * _MICROS))
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step))


def epoch_slot(ts: Column, seconds: float) -> Column:
    """Index of the ``seconds``-long slot since the epoch that holds an instant."""
    step = int(round(seconds * _MICROS))
    return F.floor(F.unix_micros(ts) / F.lit(step)).cast("long")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, microsecond exact."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(float(_MICROS))
