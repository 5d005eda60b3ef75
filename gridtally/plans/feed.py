"""Batch jobs over the decoded message feed: readings, rejects and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators import messages as msg
from gridtally.operators import quality
from gridtally.sources.tables import read_layouts, read_messages


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    """The feed decoded against the layouts, keeping meters and raw bytes."""
    return msg.decode_with_layout(read_messages(spark, folder), read_layouts(spark, folder))


def conformed(spark: SparkSession, folder: str) -> DataFrame:
    return msg.conform_readings(decoded(spark, folder))


def decode_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every message parsed and bound to its building's layout, with a reject reason."""
    return msg.decode_readings(read_messages(spark, folder), read_layouts(spark, folder))


def conform_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that decode cleanly, as typed history rows."""
    return conformed(spark, folder)


def reject_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that fail decoding or validation, with their reason."""
    return msg.reject_readings(decoded(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per reason and building."""
    return quality.reject_summary(decoded(spark, folder))


def lookup_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Each message with its building's registered meter list."""
    return msg.lookup_layout(read_messages(spark, folder), read_layouts(spark, folder))


def dedup_redeliveries_batch(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct message_id (batch form)."""
    return quality.drop_redeliveries(read_messages(spark, folder))


def message_rate_by_building(spark: SparkSession, folder: str) -> DataFrame:
    """Messages received per building per UTC hour of arrival."""
    return quality.message_rates(read_messages(spark, folder))


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Reading slots delivered more than once and their number of versions."""
    return quality.duplicate_slots(conformed(spark, folder))


def late_arrivals(spark: SparkSession, folder: str, max_lag_seconds: float = 900) -> DataFrame:
    """Readings that arrived more than 15 minutes after the time they carry."""
    return quality.late_arrivals(conformed(spark, folder), max_lag_seconds)


def clock_skew_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Buildings whose gateways stamp readings after the transport received them."""
    return quality.clock_skew(conformed(spark, folder))


def approx_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate arrival-lag percentiles per building, to size the watermark delay."""
    return quality.lag_percentiles(conformed(spark, folder))


# DuckDB statement of decode_readings over meter_messages and meter_layouts,
# plus the layout meter list as ``meters``.
_BLANKS = "' ' || chr(160) || chr(9) || chr(13) || chr(10)"
PARSED_MESSAGES_SQL = rf"""
WITH parts AS (
    SELECT message_id, publish_time, value, TRY(decode(value)) AS line,
           list_transform(string_split(TRY(decode(value)), ','), lambda x: trim(x, {_BLANKS})) AS f
    FROM meter_messages
)
SELECT *,
      CASE
        WHEN regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?')
          THEN TRY_CAST(f[1] AS TIMESTAMP)
        WHEN regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]{{1,9}})?)?([+-][0-9]{{2}}:[0-9]{{2}}|Z)')
          THEN TRY_CAST(f[1] AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
      END AS ts,
      CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS bid
FROM parts
"""

DECODED_WITH_LAYOUT_SQL = rf"""
WITH layouts AS (
    SELECT building_id, list_transform(fields[3:], lambda x: x.name) AS meters FROM meter_layouts
), parsed AS ({PARSED_MESSAGES_SQL}), reasoned AS (
    SELECT p.*, l.meters,
      CASE
        WHEN line IS NULL THEN 'bad_encoding'
        WHEN ts IS NULL THEN 'bad_timestamp'
        WHEN bid IS NULL THEN 'bad_building_id'
        WHEN l.meters IS NULL THEN 'unknown_building'
        WHEN len(list_distinct(l.meters)) <> len(l.meters) THEN 'bad_layout'
        WHEN len(f) - 2 > len(l.meters) THEN 'too_many_fields'
        WHEN len(list_filter(f[3:], lambda x: x <> '' AND NOT regexp_full_match(x,
             '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))|(?i:nan)'))) > 0
          THEN 'bad_value'
      END AS reason
    FROM parsed p LEFT JOIN layouts l ON l.building_id = p.bid
)
SELECT message_id,
       CAST(publish_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS publish_time,
       value,
       CASE WHEN reason IS NULL OR reason NOT IN ('bad_encoding', 'bad_timestamp') THEN ts END AS "timestamp",
       CASE WHEN reason IS NULL OR reason NOT IN ('bad_encoding', 'bad_timestamp', 'bad_building_id') THEN bid END
         AS building_id,
       CASE WHEN reason IS NULL THEN meters END AS meters,
       CASE WHEN reason IS NULL THEN list_transform(range(len(meters)), lambda i: TRY_CAST(f[i + 3] AS DOUBLE)) END
         AS "values",
       reason
FROM reasoned
"""

DECODE_READINGS_SQL = f"""
SELECT message_id, publish_time, "timestamp", building_id, "values", reason FROM ({DECODED_WITH_LAYOUT_SQL}) d
"""

CONFORM_READINGS_SQL = f"""
SELECT message_id, publish_time, "timestamp", building_id, "values" FROM ({DECODED_WITH_LAYOUT_SQL}) d
WHERE reason IS NULL
"""

REJECT_READINGS_SQL = f"""
SELECT message_id, publish_time, value, reason FROM ({DECODED_WITH_LAYOUT_SQL}) d WHERE reason IS NOT NULL
"""

REJECT_SUMMARY_SQL = f"""
SELECT reason, building_id, count(*) AS rejected, min(publish_time) AS first_publish, max(publish_time) AS last_publish
FROM ({DECODED_WITH_LAYOUT_SQL}) d WHERE reason IS NOT NULL
GROUP BY reason, building_id
"""

LOOKUP_LAYOUT_SQL = rf"""
WITH layouts AS (
    SELECT building_id, list_transform(fields[3:], lambda x: x.name) AS meters FROM meter_layouts
), keyed AS (
    SELECT message_id, trim(string_split(TRY(decode(value)), ',')[2], {_BLANKS}) AS b
    FROM meter_messages WHERE TRY(decode(value)) IS NOT NULL
)
SELECT k.message_id, TRY_CAST(k.b AS BIGINT) AS building_id, l.meters
FROM keyed k LEFT JOIN layouts l ON l.building_id = TRY_CAST(k.b AS BIGINT)
WHERE regexp_full_match(k.b, '[0-9]+') AND TRY_CAST(k.b AS BIGINT) IS NOT NULL
"""

MESSAGE_RATE_BY_BUILDING_SQL = rf"""
WITH keyed AS (
    SELECT publish_time, trim(string_split(TRY(decode(value)), ',')[2], {_BLANKS}) AS b
    FROM meter_messages WHERE TRY(decode(value)) IS NOT NULL
)
SELECT TRY_CAST(b AS BIGINT) AS building_id,
       date_trunc('hour', CAST(publish_time AT TIME ZONE 'UTC' AS TIMESTAMP)) AS hour,
       count(*) AS messages
FROM keyed WHERE regexp_full_match(b, '[0-9]+') AND TRY_CAST(b AS BIGINT) IS NOT NULL
GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = f"""
SELECT message_id, building_id, "timestamp", publish_time,
       (epoch_us(publish_time) - epoch_us("timestamp")) / 1e6 AS lag_seconds
FROM ({CONFORM_READINGS_SQL}) c
WHERE (epoch_us(publish_time) - epoch_us("timestamp")) / 1e6 > 900
"""

CLOCK_SKEW_BUILDINGS_SQL = f"""
SELECT building_id,
       count(*) FILTER (WHERE (epoch_us("timestamp") - epoch_us(publish_time)) / 1e6 > 60) AS ahead,
       count(*) AS messages,
       max((epoch_us("timestamp") - epoch_us(publish_time)) / 1e6) AS max_ahead_seconds
FROM ({CONFORM_READINGS_SQL}) c
GROUP BY building_id
HAVING count(*) FILTER (WHERE (epoch_us("timestamp") - epoch_us(publish_time)) / 1e6 > 60) > 0
"""

DEDUP_REDELIVERIES_SQL = """
SELECT DISTINCT message_id, CAST(publish_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS publish_time, value
FROM meter_messages
"""

DUPLICATE_READINGS_SQL = f"""
SELECT building_id, "timestamp", count(*) AS copies, count(DISTINCT message_id) AS messages,
       count(DISTINCT list_transform("values", lambda x: coalesce(CAST(x AS VARCHAR), '<null>'))) AS versions
FROM ({CONFORM_READINGS_SQL}) c GROUP BY 1, 2 HAVING count(*) > 1
"""
