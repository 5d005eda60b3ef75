"""Decoding reading messages against the layout catalog.

A message is the UTF-8 line ``timestamp,building_id,v1,...,vk``. Its values
bind by position to the meters of the building's registered layout. Each
delivered row is either a typed reading or a reject with the first reason
that applies, in this order:

``bad_encoding``     payload is not valid UTF-8
``bad_timestamp``    field 1 is neither UTC ``YYYY-MM-DD HH:MM:SS[.ffffff]`` nor ISO 8601 with offset
``bad_building_id``  field 2 is not digits
``unknown_building`` the building has no layout row
``bad_layout``       the layout repeats a meter name
``too_many_fields``  more values than layout meters
``bad_value``        a value is neither blank nor a decimal number
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import (
    DIGITS_PATTERN,
    bind,
    double_text,
    is_decimal,
    parse_message_time,
    trim_field,
    utc_micro_text,
    utf8_text,
)
from gridtally.operators.joins import join_dimension

REJECT_REASONS = (
    "bad_encoding",
    "bad_timestamp",
    "bad_building_id",
    "unknown_building",
    "bad_layout",
    "too_many_fields",
    "bad_value",
)


def layout_meters(layouts: DataFrame) -> DataFrame:
    """Per building: its ordered meter names and whether they can bind values.

    ``meters`` are the field names after ``timestamp`` and ``building_id``;
    ``layout_ok`` is false when a name repeats.
    """
    names = F.transform(F.slice(F.col("fields"), 3, F.greatest(F.size("fields") - 2, F.lit(0))), lambda f: f["name"])
    return layouts.select(
        "building_id",
        names.alias("meters"),
    ).withColumn("layout_ok", F.size(F.array_distinct("meters")) == F.size("meters"))


def _split_fields(messages: DataFrame) -> DataFrame:
    """Message rows with trimmed fields, time and building id, parsed once.

    Adds ``_fields`` (NULL when the payload is not UTF-8), ``_time`` and
    ``_building``.
    """
    fields = F.transform(F.split(utf8_text(F.col("value")), ",", -1), trim_field)
    parsed = bind(
        fields,
        lambda f: F.struct(
            f.alias("_fields"),
            parse_message_time(F.get(f, 0)).alias("_time"),
            F.when(F.get(f, 1).rlike(DIGITS_PATTERN), F.get(f, 1).try_cast("long")).alias("_building"),
        ),
    )
    return messages.select("message_id", "publish_time", "value", F.inline(parsed))


def readable_messages(messages: DataFrame) -> DataFrame:
    """Messages with a readable time and building id, whether or not it is registered."""
    split = _split_fields(messages).where(F.col("_time").isNotNull() & F.col("_building").isNotNull())
    return split.select("message_id", "publish_time", F.col("_building").alias("building_id"), "value")


def _reason(r) -> Column:
    """The first failing check of a message joined to its layout, else NULL."""
    fields, meters = r["_fields"], r["meters"]
    bound = F.slice(fields, 3, F.greatest(F.size(meters), F.lit(0)))
    return (
        F.when(fields.isNull(), F.lit("bad_encoding"))
        .when(r["_time"].isNull(), F.lit("bad_timestamp"))
        .when(r["_building"].isNull(), F.lit("bad_building_id"))
        .when(meters.isNull(), F.lit("unknown_building"))
        .when(~r["layout_ok"], F.lit("bad_layout"))
        .when(F.size(fields) - 2 > F.size(meters), F.lit("too_many_fields"))
        .when(F.exists(bound, lambda x: (x != F.lit("")) & ~is_decimal(x)), F.lit("bad_value"))
    )


def _decoded_row(x) -> Column:
    r, reason = x["r"], x["reason"]
    ok = reason.isNull()
    time_ok = ok | ~reason.isin("bad_encoding", "bad_timestamp")
    building_ok = time_ok & (ok | (reason != F.lit("bad_building_id")))
    fields = r["_fields"]
    values = F.transform(r["meters"], lambda _name, i: F.get(fields, i + 2).try_cast("double"))
    return F.struct(
        r["message_id"].alias("message_id"),
        r["publish_time"].alias("publish_time"),
        r["value"].alias("value"),
        F.when(time_ok, r["_time"]).alias("timestamp"),
        F.when(building_ok, r["_building"]).alias("building_id"),
        F.when(ok, r["meters"]).alias("meters"),
        F.when(ok, values).alias("values"),
        reason.alias("reason"),
    )


def decode_with_layout(messages: DataFrame, layouts: DataFrame) -> DataFrame:
    """Decode every delivered row; keeps ``meters`` for the history operators.

    Columns: message_id, publish_time, value, timestamp, building_id, meters,
    values, reason. Columns after the failing check are NULL. The layout join
    broadcasts the catalog when its size allows (checked), so the feed is
    never shuffled for it. Each row is parsed and checked once; the result is
    generated, so filters on ``reason`` never re-run the checks.
    """
    joined = join_dimension(
        _split_fields(messages).withColumn("building_id", F.col("_building")),
        layout_meters(layouts),
        "building_id",
        "left",
    )
    inputs = F.struct("message_id", "publish_time", "value", "_fields", "_time", "_building", "meters", "layout_ok")
    with_reason = bind(inputs, lambda r: F.struct(r.alias("r"), _reason(r).alias("reason")))
    return joined.select(F.inline(F.transform(with_reason, _decoded_row)))


def decode_readings(messages: DataFrame, layouts: DataFrame) -> DataFrame:
    """One row per delivered message: time, building, bound values and reason."""
    return decode_with_layout(messages, layouts).select(
        "message_id", "publish_time", "timestamp", "building_id", "values", "reason"
    )


def conform_readings(decoded: DataFrame) -> DataFrame:
    """Decoded rows without a reason: typed history rows, duplicates kept."""
    return decoded.where(F.col("reason").isNull()).select(
        "message_id", "publish_time", "timestamp", "building_id", "values"
    )


def reject_readings(decoded: DataFrame) -> DataFrame:
    """Decoded rows with a reason, carrying their original bytes."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "message_id", "publish_time", "value", "reason"
    )


def lookup_layout(messages: DataFrame, layouts: DataFrame) -> DataFrame:
    """Attach each message's registered meter list (NULL when unregistered).

    Only rows with a UTF-8 payload and a digit building id are kept; the time
    field is not checked.
    """
    split = _split_fields(messages).where(F.col("_fields").isNotNull() & F.col("_building").isNotNull())
    return join_dimension(
        split.select("message_id", F.col("_building").alias("building_id")),
        layout_meters(layouts).select("building_id", "meters"),
        "building_id",
        "left",
    ).select("message_id", "building_id", "meters")


def encode_lines(readings: DataFrame) -> DataFrame:
    """Message text ``T,id,v1,...,vk`` with T in UTC and blanks kept in place."""
    values_text = F.array_join(F.transform("values", double_text), ",", "")
    return readings.withColumn(
        "line",
        F.concat_ws(
            ",",
            utc_micro_text(F.col("timestamp")),
            F.col("building_id").cast("string"),
            values_text,
        ),
    )
