"""Jobs that analyse readings over time, across buildings and across sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators import exports as ex
from gridtally.operators import regression, reports, series
from gridtally.operators.averages import main_meter_values
from gridtally.operators.history import BY_DATE, latest_per_slot, read_history
from gridtally.operators.messages import layout_meters
from gridtally.plans.archives import BACKFILL_HISTORY_FROM_EXPORT_SQL, backfill_from_exports
from gridtally.plans.exports import ACCEPTED_METERS_SQL, SPLIT_BY_BUILDING_SQL
from gridtally.plans.feed import CONFORM_READINGS_SQL, conformed
from gridtally.plans.history import HISTORY_UPSERT_SQL, load_history
from gridtally.session import work_path
from gridtally.sources.tables import read_export_lines, read_layouts, read_messages, stored


def _meter_values(spark: SparkSession, folder: str) -> DataFrame:
    return series.meter_values(latest_per_slot(conformed(spark, folder)), read_layouts(spark, folder))


def asof_neighbour_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each main-meter reading beside the latest reading of every other building on its site."""
    root = work_path(spark, "neighbours")
    latest = reports.gen_readings(latest_per_slot(conformed(spark, folder)))
    readings = stored(latest.select("building_id", "timestamp", "gen"), f"{root}/readings")
    neighbours = series.header_neighbours(ex.file_headers(read_export_lines(spark, folder)))
    return series.latest_of_neighbours(readings, stored(neighbours, f"{root}/neighbours"))


def filled_series(spark: SparkSession, folder: str) -> DataFrame:
    """An unbroken quarter-hour series of every meter, with missing readings interpolated and marked."""
    return series.filled_series(_meter_values(spark, folder))


def load_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """When each meter's usual level changed most, and by how much."""
    off = series.deviations(_meter_values(spark, folder))
    return series.level_shifts(stored(off, work_path(spark, "level_shifts")))


def main_from_sub_meters(spark: SparkSession, folder: str) -> DataFrame:
    """The weights with which each building's sub-meters best explain its main meter."""
    readings = latest_per_slot(conformed(spark, folder))
    return regression.meter_weights(readings, layout_meters(read_layouts(spark, folder)))


def energy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Exported main-meter energy per building and day, per building, per site and overall."""
    return reports.energy_rollup(ex.split_by_building(read_export_lines(spark, folder)))


def _both_histories(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """History tables of the feed and of the exports.

    Both are read whole, so they have a folder per date and none per building.
    """
    root = work_path(spark, name)
    load_history(spark, folder, f"{root}/live", partition_by=BY_DATE)
    lines, layouts = read_export_lines(spark, folder), read_layouts(spark, folder)
    backfill_from_exports(spark, lines, layouts, f"{root}/exported", BY_DATE)
    return f"{root}/live", f"{root}/exported"


def peak_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest main-meter readings of each building and month, live and exported."""
    live, exported = (read_history(spark, path) for path in _both_histories(spark, folder, "peaks"))
    return reports.peak_readings(live.unionByName(exported))


def history_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that the live history and the exports do not hold equally often."""
    return reports.history_difference(*(read_history(spark, path) for path in _both_histories(spark, folder, "difference")))


def stored_daily_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of each building's last seven days, answered from stored daily summaries."""
    summaries = reports.daily_sketches(main_meter_values(read_messages(spark, folder)))
    return reports.range_quantiles(stored(summaries, work_path(spark, "daily_sketches")))


ASOF_NEIGHBOUR_READINGS_SQL = f"""
WITH r AS MATERIALIZED (
    SELECT building_id, "timestamp", "values"[1] AS gen FROM ({HISTORY_UPSERT_SQL}) h WHERE isfinite("values"[1])
),
m AS (SELECT DISTINCT path, building_id FROM ({ACCEPTED_METERS_SQL}) a),
n AS (SELECT DISTINCT a.building_id, b.building_id AS neighbour_id FROM m a JOIN m b USING (path)
      WHERE a.building_id <> b.building_id),
q AS (SELECT r.*, n.neighbour_id FROM r JOIN n USING (building_id))
SELECT q.building_id, q."timestamp", q.gen, q.neighbour_id, r."timestamp" AS neighbour_time, r.gen AS neighbour_gen
FROM q ASOF LEFT JOIN r ON q.neighbour_id = r.building_id AND q."timestamp" >= r."timestamp"
"""

METER_VALUES_SQL = f"""
SELECT * FROM (
    SELECT h.building_id, h."timestamp", unnest(list_transform(l.fields[3:], lambda x: x.name)) AS meter,
           unnest(h."values") AS value
    FROM ({HISTORY_UPSERT_SQL}) h JOIN meter_layouts l USING (building_id)
) u WHERE isfinite(value)
"""

FILLED_SERIES_SQL = f"""
WITH s AS MATERIALIZED (
    SELECT building_id, meter, epoch_us("timestamp") // 900000000 AS slot, avg(value) AS value
    FROM ({METER_VALUES_SQL}) v GROUP BY ALL
),
ends AS (SELECT building_id, meter, min(slot) AS a, max(slot) AS b FROM s GROUP BY ALL),
g AS (SELECT building_id, meter, unnest(range(a, b + 1)) AS slot FROM ends)
SELECT g.building_id, g.meter, make_timestamp(g.slot * 900000000) AS slot_start,
       CASE WHEN p.slot = g.slot THEN p.value
            ELSE p.value + (n.value - p.value) * (g.slot - p.slot) / (n.slot - p.slot) END AS value,
       p.slot <> g.slot AS filled
FROM g
ASOF JOIN s p ON p.building_id = g.building_id AND p.meter = g.meter AND g.slot >= p.slot
ASOF JOIN s n ON n.building_id = g.building_id AND n.meter = g.meter AND g.slot <= n.slot
"""

LOAD_LEVEL_SHIFTS_SQL = f"""
WITH v AS MATERIALIZED ({METER_VALUES_SQL}),
d AS (
    SELECT *, value - avg(value) OVER (PARTITION BY building_id, meter, (epoch_us("timestamp") // 900000000) % 96) AS off
    FROM v
),
s AS (
    SELECT *, sum(off) OVER w AS total, count(*) OVER w AS n, sum(off) OVER a AS whole, count(*) OVER a AS readings,
           sum(abs(value)) OVER a AS size
    FROM d WINDOW w AS (PARTITION BY building_id, meter ORDER BY "timestamp"), a AS (PARTITION BY building_id, meter)
),
l AS (SELECT *, max(abs(total)) OVER (PARTITION BY building_id, meter) AS largest FROM s)
SELECT building_id, meter, "timestamp" AS shift_time, (whole - total) / (readings - n) - total / n AS change
FROM l WHERE largest > 1e-6 * size AND abs(total) >= largest * (1 - 1e-6)
QUALIFY row_number() OVER (PARTITION BY building_id, meter ORDER BY "timestamp") = 1
"""

ENERGY_ROLLUP_SQL = f"""
WITH r AS (
    SELECT regexp_replace(path, '/[^/]*$', '') AS site, building_id, "timestamp", arg_max("values"[1], (path, line_no)) AS gen
    FROM ({SPLIT_BY_BUILDING_SQL}) s WHERE isfinite("values"[1]) GROUP BY ALL
)
SELECT CASE grouping_id(site, building_id, reading_date) WHEN 0 THEN 'day' WHEN 1 THEN 'building' WHEN 3 THEN 'site'
            ELSE 'all' END AS level,
       site, building_id, reading_date, sum(gen) AS energy_wh, count(*) AS readings
FROM (SELECT *, CAST("timestamp" AS DATE) AS reading_date FROM r) d GROUP BY ROLLUP (site, building_id, reading_date)
"""

_LIVE_SQL = f'SELECT building_id, "timestamp", "values" FROM ({CONFORM_READINGS_SQL}) c'
_EXPORTED_SQL = f'SELECT building_id, "timestamp", "values" FROM ({BACKFILL_HISTORY_FROM_EXPORT_SQL}) b'

PEAK_READINGS_SQL = f"""
WITH r AS (
    SELECT DISTINCT building_id, CAST(date_trunc('month', "timestamp") AS DATE) AS month, "timestamp", "values"[1] AS gen
    FROM ({_LIVE_SQL} UNION ALL {_EXPORTED_SQL}) a WHERE isfinite("values"[1])
)
SELECT building_id, month, row_number() OVER (PARTITION BY building_id, month ORDER BY gen DESC, "timestamp") AS rank,
       "timestamp", gen
FROM r QUALIFY rank <= 10
"""

HISTORY_DIFFERENCE_SQL = f"""
SELECT building_id, "timestamp", "values", CAST(sum(l) AS BIGINT) AS live_copies, CAST(sum(e) AS BIGINT) AS export_copies
FROM (SELECT *, 1 AS l, 0 AS e FROM ({_LIVE_SQL}) x UNION ALL SELECT *, 0, 1 FROM ({_EXPORTED_SQL}) y) b
GROUP BY ALL HAVING sum(l) <> sum(e)
"""
