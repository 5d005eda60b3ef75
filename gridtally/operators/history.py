"""The history table: one Parquet table of readings for all buildings.

Rows are ``timestamp, building_id, reading_date, values`` and folders are
partitioned by building and UTC date, so a building or date range reads only
its own folders. For fleets of millions of buildings pass
``partition_by=("reading_date",)``; the rows are the same.

Batch loads and the live service write to folders of their own under the table.
A streaming sink keeps a log of its files, and readers of its folder see only
those, so rows that anything else added there would be hidden. Each live service
therefore has a folder of its own, listed in a small table beside them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridtally.functions import epoch_slot, finite, utc_date
from gridtally.operators.joins import join_dimension
from gridtally.sources.tables import read_or_empty

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("values", T.ArrayType(T.DoubleType())),
        T.StructField("building_id", T.LongType()),
        T.StructField("reading_date", T.DateType()),
    ]
)

HISTORY_PARTITIONS = ("building_id", "reading_date")
BY_DATE = ("reading_date",)  # for tables that are only read whole or by date

LOADED, LIVE = "loaded", "live"  # folders of batch and streaming writes

SLOT_SECONDS = 900


def history_rows(readings: DataFrame) -> DataFrame:
    """Conformed readings in the history shape, with their UTC date."""
    return readings.select(
        "timestamp", "values", "building_id", utc_date(F.col("timestamp")).alias("reading_date")
    )


def spread_by_folder(rows: DataFrame) -> DataFrame:
    """History rows with each building's week in one task.

    A folder then gets a single file from each load or micro-batch, however large the
    load is, and few tasks create the folders of one building. A busy building is still
    shared out by week. The number of tasks is fixed, since their time goes by folders
    and adaptive execution would merge them by size.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, "building_id", F.date_trunc("week", "reading_date"))


def write_history(
    readings: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = HISTORY_PARTITIONS,
    max_records_per_file: int | None = None,
) -> None:
    """Append readings to the history table.

    Small folders are what a load costs most, so none gets more files than it needs.
    ``max_records_per_file`` caps file sizes and never changes the rows.
    """
    rows = history_rows(readings)
    # A date's folder takes few files of a good size, and a very large date is shared out.
    rows = spread_by_folder(rows) if "building_id" in partition_by else rows.hint("rebalance", *partition_by)
    writer = rows.write.mode("append").partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(f"{path}/{LOADED}")


def _services(spark: SparkSession, table: str) -> list[str]:
    """Ids of the live services that have written to a table; a few, however large the table."""
    return sorted(row["id"] for row in read_or_empty(spark, "id string", f"{table}/services").distinct().collect())


def live_folder(spark: SparkSession, table: str, service: str) -> str:
    """The folder of ``table`` that only the live service with this id writes to."""
    if service not in _services(spark, table):
        spark.createDataFrame([(service,)], "id string").coalesce(1).write.mode("append").parquet(f"{table}/services")
    return f"{table}/{service}"


def read_live(spark: SparkSession, schema: T.StructType, table: str) -> DataFrame:
    """Rows that all live services have written to a table."""
    parts = [read_or_empty(spark, schema, f"{table}/{service}") for service in _services(spark, table)]
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the history table, loaded in batch or written by live services."""
    loaded = read_or_empty(spark, HISTORY_SCHEMA, f"{path}/{LOADED}")
    live = read_live(spark, HISTORY_SCHEMA, f"{path}/{LIVE}")
    return loaded.unionAll(live).select("timestamp", "building_id", "reading_date", "values")


def history_slice(history: DataFrame, buildings=None, first_date=None, last_date=None) -> DataFrame:
    """Rows of some buildings and an inclusive UTC date range.

    The predicates are on partition columns, so the scan lists only the
    folders in range.
    """
    out = history
    if buildings is not None:
        out = out.where(F.col("building_id").isin([int(b) for b in buildings]))
    if first_date is not None:
        out = out.where(F.col("reading_date") >= F.lit(first_date).cast("date"))
    if last_date is not None:
        out = out.where(F.col("reading_date") <= F.lit(last_date).cast("date"))
    return out


def partition_counts(history: DataFrame) -> DataFrame:
    """Rows per building and date partition."""
    return history.groupBy("building_id", "reading_date").agg(F.count(F.lit(1)).alias("rows"))


def building_view(readings: DataFrame, meters: list[str]) -> DataFrame:
    """One building's readings with a typed column per meter of its layout."""
    return readings.select(
        "timestamp",
        "building_id",
        *[F.get(F.col("values"), i).alias(name) for i, name in enumerate(meters)],
    )


def unpivot_readings(decoded: DataFrame) -> DataFrame:
    """Long form: one row per reading and non-NULL meter value (NaN kept)."""
    pairs = F.arrays_zip(F.col("meters").alias("meter"), F.col("values").alias("value"))
    return (
        decoded.where(F.col("reason").isNull())
        .select("timestamp", "building_id", F.inline(pairs))
        .where(F.col("value").isNotNull())
    )


def meter_positions(layouts: DataFrame, meter_names: list[str]) -> DataFrame:
    """Per building: the 1-based position of each given meter name in its layout (0 if absent).

    Computed once per building on the layout table, so wide rows only index
    arrays instead of searching names.
    """
    from gridtally.operators.messages import layout_meters

    names = F.array(*[F.lit(n) for n in meter_names]) if meter_names else F.array().cast("array<string>")
    return layout_meters(layouts).select(
        "building_id", F.transform(names, lambda n: F.array_position(F.col("meters"), n).cast("int")).alias("_pos")
    )


def wide_union(readings: DataFrame, layouts: DataFrame, meter_names: list[str]) -> DataFrame:
    """All buildings in one table, one nullable column per distinct meter name."""
    joined = join_dimension(readings, meter_positions(layouts, meter_names), "building_id", "inner")
    return joined.select(
        "timestamp",
        "building_id",
        *[F.get(F.col("values"), F.get(F.col("_pos"), j) - 1).alias(name) for j, name in enumerate(meter_names)],
    )


def observation_span(readings: DataFrame) -> DataFrame:
    """First and last reading time and reading count per building."""
    return readings.groupBy("building_id").agg(
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count(F.lit(1)).alias("readings"),
    )


def daily_coverage(readings: DataFrame) -> DataFrame:
    """Distinct quarter-hour slots with a finite main-meter reading, per building and UTC date."""
    gen = F.get(F.col("values"), 0)
    slotted = readings.select(
        "building_id",
        utc_date(F.col("timestamp")).alias("reading_date"),
        F.when(finite(gen), epoch_slot(F.col("timestamp"), SLOT_SECONDS)).alias("_slot"),
    )
    return slotted.groupBy("building_id", "reading_date").agg(
        F.count_distinct("_slot").alias("slots")
    ).withColumn("coverage", F.col("slots") / F.lit(96.0))


def slot_gaps(readings: DataFrame) -> DataFrame:
    """Runs of empty quarter-hour slots between a building's first and last slot.

    Rows are first reduced to distinct (building, slot) pairs, so the window
    that compares each slot with the previous one sees at most one row per
    slot whatever the message volume. Columns: building_id, gap_start,
    gap_end, missing.
    """
    slots = readings.select("building_id", epoch_slot(F.col("timestamp"), SLOT_SECONDS).alias("slot")).distinct()
    previous = F.lag("slot").over(Window.partitionBy("building_id").orderBy("slot"))
    gaps = slots.withColumn("_prev", previous).where(F.col("slot") - F.col("_prev") > 1)
    step = SLOT_SECONDS * 1_000_000
    return gaps.select(
        "building_id",
        F.timestamp_micros((F.col("_prev") + 1) * F.lit(step)).alias("gap_start"),
        F.timestamp_micros(F.col("slot") * F.lit(step)).alias("gap_end"),
        (F.col("slot") - F.col("_prev") - 1).alias("missing"),
    )


def missing_slots(gaps: DataFrame) -> DataFrame:
    """Each empty slot of each gap."""
    return gaps.select(
        "building_id",
        F.explode(
            F.sequence(
                F.col("gap_start"),
                F.col("gap_end") - F.expr(f"INTERVAL {SLOT_SECONDS} SECONDS"),
                F.expr(f"INTERVAL {SLOT_SECONDS} SECONDS"),
            )
        ).alias("slot_start"),
    )


def latest_per_slot(readings: DataFrame) -> DataFrame:
    """One row per building and time: the latest published message wins.

    Ties on publish_time go to the larger message_id. ``max_by`` over a struct
    is a plain aggregate, so it combines map-side: a slot delivered a million
    times shuffles one partial row per task.
    """
    return readings.groupBy("building_id", "timestamp").agg(
        F.max(F.struct("publish_time", "message_id", "values")).alias("_w")
    ).select(
        "building_id",
        "timestamp",
        F.col("_w.values").alias("values"),
        F.col("_w.message_id").alias("message_id"),
        F.col("_w.publish_time").alias("publish_time"),
    )
