"""Batch jobs of the averages branch over the message feed.

Each job takes the folder of input tables and returns a DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators import averages as avg
from gridtally.operators import quality
from gridtally.sources.tables import read_messages

HOUR = 3600


def _values(spark: SparkSession, folder: str) -> DataFrame:
    return avg.main_meter_values(read_messages(spark, folder))


def main_meter_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each message keyed by building with its main-meter reading truncated to an integer."""
    return _values(spark, folder)


def sliding_windows(spark: SparkSession, folder: str, size_seconds: float = avg.DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Each main-meter value in its two half-overlapping windows."""
    return avg.sliding_windows(_values(spark, folder), size_seconds)


def _means(spark: SparkSession, folder: str, size: float = HOUR, slide: float | None = None, time_col: str = "timestamp"):
    return avg.window_means(_values(spark, folder), size, slide, time_col)


def mean_by_building(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean of main-meter integers per building and hourly window."""
    return _means(spark, folder).select("window_start", "building_id", "mean")


def label_window_start(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly window means labelled with their UTC start as text."""
    return avg.label_window_start(_means(spark, folder).select("window_start", "building_id", "mean"))


def average_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Averages-table rows: hourly means rounded half away from zero."""
    return avg.average_rows(_means(spark, folder))


def average_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Output-topic lines of the hourly means, unrounded."""
    return avg.average_lines(_means(spark, folder))


def hourly_main_meter_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: hourly main-meter average per building every half hour."""
    return avg.average_rows(_means(spark, folder, HOUR, HOUR / 2))


def demo_window_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute averages sliding every 150 seconds."""
    return avg.average_rows(_means(spark, folder, 300, 150))


def quarter_slide_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly averages sliding every quarter hour: each value in four windows."""
    return avg.average_rows(_means(spark, folder, HOUR, 900))


def arrival_time_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly averages with windows placed by publish time."""
    return avg.average_rows(_means(spark, folder, HOUR, HOUR / 2, "publish_time"))


def window_reading_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of main-meter values behind each hourly window average."""
    return _means(spark, folder).select("window_start", "building_id", "readings")


def approx_active_buildings_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Values and an approximate distinct-building count per hourly window.

    HyperLogLog sketches merge map-side, so the count never gathers building
    ids in one place.
    """
    windows = avg.sliding_windows(_values(spark, folder), HOUR)
    return windows.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("building_id", 0.01).alias("buildings"),
    )


def approx_gen_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of each building's main meter."""
    return quality.gen_quantiles(_values(spark, folder))


def read_average_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic lines of the hourly means parsed back into typed rows."""
    return avg.parse_average_lines(avg.average_lines(_means(spark, folder)))


# DuckDB statement of main_meter_values over the view meter_messages.
MAIN_METER_VALUES_SQL = r"""
WITH decoded AS (
    SELECT message_id, publish_time, string_split(TRY(decode(value)), ',') AS parts
    FROM meter_messages
), fields AS (
    SELECT message_id, publish_time,
           trim(parts[1], ' ' || chr(160) || chr(9) || chr(13) || chr(10)) AS t,
           trim(parts[2], ' ' || chr(160) || chr(9) || chr(13) || chr(10)) AS b,
           trim(parts[3], ' ' || chr(160) || chr(9) || chr(13) || chr(10)) AS g
    FROM decoded WHERE parts IS NOT NULL
)
SELECT message_id,
       CAST(publish_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS publish_time,
       CASE
         WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
           THEN TRY_CAST(t AS TIMESTAMP)
         WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?([+-][0-9]{2}:[0-9]{2}|Z)')
           THEN TRY_CAST(t AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
       END AS "timestamp",
       TRY_CAST(b AS BIGINT) AS building_id,
       CAST(trunc(TRY_CAST(g AS DOUBLE)) AS BIGINT) AS gen
FROM fields
WHERE regexp_full_match(b, '[0-9]+')
  AND regexp_full_match(g, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(g AS DOUBLE))
  AND TRY_CAST(b AS BIGINT) IS NOT NULL
"""


def window_sql(size_seconds: int, slide_seconds: int, time_col: str = '"timestamp"') -> str:
    """DuckDB: main-meter values expanded into their sliding windows."""
    per = size_seconds // slide_seconds
    slide_us = slide_seconds * 1_000_000
    hops = ", ".join(f"({k})" for k in range(per))
    return f"""
SELECT message_id, building_id, gen,
       make_timestamp((epoch_us({time_col}) // {slide_us} - k) * {slide_us}) AS window_start,
       make_timestamp((epoch_us({time_col}) // {slide_us} - k) * {slide_us} + {size_seconds * 1_000_000}) AS window_end
FROM ({MAIN_METER_VALUES_SQL}) v, (VALUES {hops}) AS hop(k)
WHERE {time_col} IS NOT NULL
"""


def averages_sql(size_seconds: int, slide_seconds: int, time_col: str = '"timestamp"') -> str:
    """DuckDB: rounded mean per building and window."""
    return f"""
SELECT window_start, building_id, CAST(round(avg(gen)) AS BIGINT) AS Gen_Avg
FROM ({window_sql(size_seconds, slide_seconds, time_col)}) w
GROUP BY window_start, building_id
"""


SLIDING_WINDOWS_SQL = window_sql(300, 150)

MEAN_BY_BUILDING_SQL = f"""
SELECT window_start, building_id, avg(gen) AS mean
FROM ({window_sql(3600, 1800)}) w
GROUP BY window_start, building_id
"""

AVERAGE_ROWS_SQL = averages_sql(3600, 1800)
HOURLY_MAIN_METER_AVERAGES_SQL = averages_sql(3600, 1800)
DEMO_WINDOW_AVERAGES_SQL = averages_sql(300, 150)
QUARTER_SLIDE_AVERAGES_SQL = averages_sql(3600, 900)
ARRIVAL_TIME_AVERAGES_SQL = averages_sql(3600, 1800, "publish_time")

WINDOW_READING_COUNTS_SQL = f"""
SELECT window_start, building_id, count(*) AS readings
FROM ({window_sql(3600, 1800)}) w
GROUP BY window_start, building_id
"""

READ_AVERAGE_MESSAGES_SQL = MEAN_BY_BUILDING_SQL

LABEL_WINDOW_START_SQL = f"""
SELECT window_start, building_id, mean,
       CASE WHEN epoch_us(window_start) % 1000000 = 0 THEN strftime(window_start, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(window_start, '%Y-%m-%d %H:%M:%S.%f') END AS label
FROM ({MEAN_BY_BUILDING_SQL}) m
"""
