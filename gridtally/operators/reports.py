"""Reports over stored and exported readings: totals, peaks, differences and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions import finite, utc_date

SKETCH_SIZE = 800  # values a summary keeps at each level; ranks are then within about half a percent


def gen_readings(readings: DataFrame) -> DataFrame:
    """``readings`` with a finite main-meter value, as ``gen``."""
    return readings.withColumn("gen", F.get("values", F.lit(0))).where(finite(F.col("gen")))


def energy_rollup(split: DataFrame) -> DataFrame:
    """Main-meter energy of each site, building and day, with totals of every level.

    ``split`` has a row per export row and building. Of rows for one site, building and
    time, the last line of the last file counts. Days are added up once, and all higher
    totals come from them.
    """
    site = F.regexp_replace("path", r"/[^/]*\z", "")
    latest = (
        gen_readings(split)
        .groupBy(site.alias("site"), "building_id", "timestamp")
        .agg(F.max(F.struct("path", "line_no", "gen")).alias("row"))
    )
    days = latest.groupBy("site", "building_id", utc_date(F.col("timestamp")).alias("reading_date")).agg(
        F.sum("row.gen").alias("wh"), F.count("row.gen").alias("n")
    )
    totals = days.rollup("site", "building_id", "reading_date").agg(
        F.grouping_id().alias("left_out"), F.sum("wh").alias("energy_wh"), F.sum("n").alias("readings")
    )
    level = F.element_at(F.create_map(*[F.lit(x) for x in (0, "day", 1, "building", 3, "site", 7, "all")]), F.col("left_out").cast("int"))
    return totals.select(level.alias("level"), "site", "building_id", "reading_date", "energy_wh", "readings")


def peak_readings(history: DataFrame, largest: int = 10) -> DataFrame:
    """The largest main-meter readings of each building and UTC month, ties by the earlier time.

    Copies of a reading have the same rank, so each task can drop all but its own
    largest readings before any are sent on.
    """
    month = F.trunc(utc_date(F.col("timestamp")), "month")
    rows = gen_readings(history).select("building_id", month.alias("month"), "timestamp", "gen")
    order = Window.partitionBy("building_id", "month").orderBy(F.desc("gen"), "timestamp")
    top = rows.withColumn("rank", F.dense_rank().over(order).cast("bigint")).where(F.col("rank") <= largest)
    return top.select("building_id", "month", "rank", "timestamp", "gen").distinct()


def history_difference(live: DataFrame, exported: DataFrame) -> DataFrame:
    """Readings that two tables do not hold equally often, with the copies in each.

    Equal NULLs, NaNs and zeros of either sign count as equal. One aggregation over both
    tables combines copies in every task first.
    """
    key = ["building_id", "timestamp", "values"]
    both = live.select(*key, F.lit(1).alias("l"), F.lit(0).alias("e")).unionByName(
        exported.select(*key, F.lit(0).alias("l"), F.lit(1).alias("e"))
    )
    counts = both.groupBy(*key).agg(F.sum("l").alias("live_copies"), F.sum("e").alias("export_copies"))
    return counts.where("live_copies <> export_copies")


def daily_sketches(values: DataFrame) -> DataFrame:
    """A summary of fixed size of each building's main-meter values per UTC date of their time."""
    dated = values.where(F.col("timestamp").isNotNull()).withColumn("reading_date", utc_date(F.col("timestamp")))
    return dated.groupBy("building_id", "reading_date").agg(
        F.count("gen").alias("readings"), F.kll_sketch_agg_bigint("gen", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def range_quantiles(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Median and 95th percentile over the ``days`` dates that end with each date, from stored summaries.

    Columns: building_id, last_date, readings, p50, p95. Dates without values have no row.
    """
    last = sketches.select("building_id", F.col("reading_date").alias("last_date"))
    ends = F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda k: F.date_add("reading_date", k)))
    merged = (
        sketches.select("building_id", ends.alias("last_date"), "readings", "sketch")
        .join(last, ["building_id", "last_date"], "left_semi")
        .groupBy("building_id", "last_date")
        .agg(F.sum("readings").alias("readings"), F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    )
    quantiles = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p95", 0.95))]
    return merged.select("building_id", "last_date", "readings", *quantiles)
