"""Jobs that load, read and analyse the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators import forecast
from gridtally.operators import history as hist
from gridtally.operators import messages as msg
from gridtally.operators.merge import merge_latest, read_merged
from gridtally.plans.feed import CONFORM_READINGS_SQL, DECODED_WITH_LAYOUT_SQL, conformed, decoded
from gridtally.session import work_path
from gridtally.sources.tables import read_layouts, stored

DEFAULT_SLICE = ("2017-11-25", "2017-11-27")


def load_history(
    spark: SparkSession,
    folder: str,
    history_path: str,
    max_records_per_file: int | None = None,
    partition_by: tuple[str, ...] = hist.HISTORY_PARTITIONS,
) -> str:
    """Append the conformed feed to a history table at ``history_path``."""
    hist.write_history(conformed(spark, folder), history_path, partition_by, max_records_per_file)
    return history_path


def _fresh_history(spark: SparkSession, folder: str) -> str:
    return load_history(spark, folder, work_path(spark, "history"))


def write_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the conformed feed into a partitioned history table and read it back."""
    return hist.read_history(spark, _fresh_history(spark, folder))


def history_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per building and date partition of a freshly loaded history."""
    return hist.partition_counts(hist.read_history(spark, _fresh_history(spark, folder)))


def history_time_slice(
    spark: SparkSession,
    folder: str,
    buildings=None,
    first_date: str = DEFAULT_SLICE[0],
    last_date: str = DEFAULT_SLICE[1],
) -> DataFrame:
    """History rows of some buildings over an inclusive UTC date range, read by partition."""
    history = hist.read_history(spark, _fresh_history(spark, folder))
    return hist.history_slice(history, buildings, first_date, last_date)


def route_by_building(spark: SparkSession, folder: str, building_id: int = 7) -> DataFrame:
    """One building's readings with a typed column per meter of its layout."""
    layout = (
        msg.layout_meters(read_layouts(spark, folder)).where(F.col("building_id") == building_id).select("meters").collect()
    )
    meters = layout[0]["meters"] if layout else []
    readings = conformed(spark, folder).where(F.col("building_id") == building_id)
    return hist.building_view(readings, meters)


def unpivot_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Long form of history: one row per reading and non-NULL meter value."""
    return hist.unpivot_readings(decoded(spark, folder))


def history_wide_union(spark: SparkSession, folder: str) -> DataFrame:
    """All buildings in one table with a column per distinct meter name.

    Only the distinct meter names of the buildings present reach the driver;
    they come from the layout table and are bounded by the naming scheme
    (``Gen`` and ``Sub_<n>``), not by the data volume. The readings are stored first,
    so that finding the names does not decode the feed a second time.
    """
    readings = conformed(spark, folder).select("timestamp", "building_id", "values")
    readings = stored(readings, work_path(spark, "wide_union"))
    layouts = read_layouts(spark, folder)
    present = readings.select("building_id").distinct()
    names = [
        r["meter"]
        for r in msg.layout_meters(layouts)
        .join(present, "building_id", "left_semi")
        .select(F.explode("meters").alias("meter"))
        .distinct()
        .collect()
    ]
    ordered = (["Gen"] if "Gen" in names else []) + sorted(n for n in names if n != "Gen")
    return hist.wide_union(readings, layouts, ordered)


def history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the conformed feed into a keyed history where the latest message wins."""
    table = work_path(spark, "history_upsert")
    merge_latest(spark, conformed(spark, folder), table)
    return read_merged(spark, table)


def sub_meter_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly main-meter energy against the sum of sub-meters, one reading per slot."""
    from gridtally.operators.quality import sub_meter_balance as balance

    return balance(hist.latest_per_slot(conformed(spark, folder)))


def daily_main_meter_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Main-meter energy per building and UTC day, one reading per slot."""
    from gridtally.operators.quality import daily_main_meter_energy as daily

    return daily(hist.latest_per_slot(conformed(spark, folder)))


def forecast_main_meter(spark: SparkSession, folder: str, start: str = "2017-12-03 00:00:00") -> DataFrame:
    """Forecast of the main meter for every quarter hour of the day from ``start`` (UTC)."""
    return forecast.forecast_main_meter(hist.latest_per_slot(conformed(spark, folder)), start)


def observation_span_by_building(spark: SparkSession, folder: str) -> DataFrame:
    """First and last reading time and reading count per building."""
    return hist.observation_span(conformed(spark, folder))


def meter_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter-hour slots with a usable main-meter reading, per building and UTC day."""
    return hist.daily_coverage(conformed(spark, folder))


def missing_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter-hour slots without any message between a building's first and last reading."""
    return hist.missing_slots(hist.slot_gaps(conformed(spark, folder)))


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Outages: runs of consecutive empty quarter hours per building."""
    return hist.slot_gaps(conformed(spark, folder))


# DuckDB statements over the conformed feed.
WRITE_HISTORY_SQL = f"""
SELECT "timestamp", building_id, CAST("timestamp" AS DATE) AS reading_date, "values" FROM ({CONFORM_READINGS_SQL}) c
"""

HISTORY_PARTITION_COUNTS_SQL = f"""
SELECT building_id, CAST("timestamp" AS DATE) AS reading_date, count(*) AS rows
FROM ({CONFORM_READINGS_SQL}) c GROUP BY 1, 2
"""

HISTORY_TIME_SLICE_SQL = f"""
SELECT * FROM ({WRITE_HISTORY_SQL}) h WHERE reading_date BETWEEN DATE '2017-11-25' AND DATE '2017-11-27'
"""

UNPIVOT_READINGS_SQL = f"""
WITH d AS ({DECODED_WITH_LAYOUT_SQL}),
u AS (SELECT "timestamp", building_id, unnest(meters) AS meter, unnest("values") AS value FROM d WHERE reason IS NULL)
SELECT * FROM u WHERE value IS NOT NULL
"""

HISTORY_UPSERT_SQL = f"""
SELECT building_id, "timestamp", arg_max("values", (publish_time, message_id)) AS "values",
       arg_max(message_id, (publish_time, message_id)) AS message_id, max(publish_time) AS publish_time
FROM ({CONFORM_READINGS_SQL}) c GROUP BY building_id, "timestamp"
"""

OBSERVATION_SPAN_BY_BUILDING_SQL = f"""
SELECT building_id, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp, count(*) AS readings
FROM ({CONFORM_READINGS_SQL}) c GROUP BY building_id
"""

METER_COVERAGE_DAILY_SQL = f"""
SELECT building_id, CAST("timestamp" AS DATE) AS reading_date,
       count(DISTINCT CASE WHEN isfinite("values"[1]) THEN epoch_us("timestamp") // 900000000 END) AS slots,
       count(DISTINCT CASE WHEN isfinite("values"[1]) THEN epoch_us("timestamp") // 900000000 END) / 96.0 AS coverage
FROM ({CONFORM_READINGS_SQL}) c GROUP BY 1, 2
"""

_SLOTS_SQL = f"""
SELECT DISTINCT building_id, epoch_us("timestamp") // 900000000 AS slot FROM ({CONFORM_READINGS_SQL}) c
"""

MISSING_SLOTS_SQL = f"""
WITH s AS ({_SLOTS_SQL}),
b AS (SELECT building_id, min(slot) AS lo, max(slot) AS hi FROM s GROUP BY building_id),
g AS (SELECT building_id, unnest(range(lo, hi + 1)) AS slot FROM b)
SELECT g.building_id, make_timestamp(g.slot * 900000000) AS slot_start
FROM g ANTI JOIN s ON g.building_id = s.building_id AND g.slot = s.slot
"""

REPORTING_GAPS_SQL = f"""
WITH s AS ({_SLOTS_SQL}),
p AS (SELECT building_id, slot, lag(slot) OVER (PARTITION BY building_id ORDER BY slot) AS prev FROM s)
SELECT building_id, make_timestamp((prev + 1) * 900000000) AS gap_start, make_timestamp(slot * 900000000) AS gap_end,
       slot - prev - 1 AS missing
FROM p WHERE slot - prev > 1
"""

SUB_METER_BALANCE_SQL = f"""
WITH l AS ({HISTORY_UPSERT_SQL}),
r AS (
    SELECT building_id, date_trunc('hour', "timestamp") AS hour,
           CASE WHEN isfinite("values"[1]) THEN "values"[1] END AS g,
           CASE WHEN isfinite("values"[1])
                THEN coalesce(list_sum(list_filter("values"[2:], lambda x: isfinite(x))), 0.0) END AS s
    FROM l
)
SELECT building_id, hour, count(*) AS readings, sum(g) AS gen_wh, sum(s) AS sub_wh,
       CASE WHEN sum(g) <> 0 THEN sum(s) / sum(g) END AS sub_share,
       coalesce(sum(s) > sum(g), false) AS exceeds
FROM r GROUP BY building_id, hour
"""

DAILY_MAIN_METER_ENERGY_SQL = f"""
WITH s AS (
    SELECT building_id, CAST("timestamp" AS DATE) AS reading_date,
           arg_max("values"[1], (publish_time, message_id)) AS wh
    FROM ({HISTORY_UPSERT_SQL}) l WHERE isfinite("values"[1])
    GROUP BY building_id, reading_date, epoch_us("timestamp") // 900000000
)
SELECT building_id, reading_date, sum(wh) AS energy_wh, count(*) AS readings, count(*) AS slots,
       min(wh) AS min_wh, max(wh) AS max_wh
FROM s GROUP BY building_id, reading_date
"""
