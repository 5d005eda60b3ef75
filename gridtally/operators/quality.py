"""Feed health: rejects, duplicates, lateness, clock skew and input rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions import DIGITS_PATTERN, finite, floor_time, seconds_between, trim_field, utf8_text


def reject_summary(decoded: DataFrame) -> DataFrame:
    """Rejected rows per reason and building with their publish-time range."""
    return decoded.where(F.col("reason").isNotNull()).groupBy("reason", "building_id").agg(
        F.count(F.lit(1)).alias("rejected"),
        F.min("publish_time").alias("first_publish"),
        F.max("publish_time").alias("last_publish"),
    )


def reject_counts(decoded: DataFrame) -> DataFrame:
    """Rejected rows per reason."""
    return decoded.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rejected"))


def drop_redeliveries(messages: DataFrame) -> DataFrame:
    """One row per message_id. Copies are identical, so any one is kept.

    The distinct is a hash aggregate that combines map-side, so a message
    redelivered many times costs one row per task before the shuffle.
    """
    return messages.dropDuplicates(["message_id"])


def message_rates(messages: DataFrame) -> DataFrame:
    """Messages per building and UTC hour of arrival, redeliveries counted."""
    fields = F.split(utf8_text(F.col("value")), ",", 3)
    building = trim_field(F.get(fields, 1))
    keyed = messages.select(
        F.when(building.rlike(DIGITS_PATTERN), building.try_cast("long")).alias("building_id"),
        floor_time(F.col("publish_time"), 3600).alias("hour"),
        F.get(fields, 0).isNotNull().alias("_utf8"),
    ).where(F.col("_utf8") & F.col("building_id").isNotNull())
    return keyed.groupBy("building_id", "hour").agg(F.count(F.lit(1)).alias("messages"))


def duplicate_slots(readings: DataFrame) -> DataFrame:
    """Building and time slots delivered more than once, and how many versions they have."""
    return (
        readings.groupBy("building_id", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("message_id").alias("messages"),
            F.count_distinct("values").alias("versions"),
        )
        .where(F.col("copies") > 1)
    )


def arrival_lag(readings: DataFrame) -> DataFrame:
    """Readings with ``lag_seconds = publish_time - timestamp``."""
    return readings.withColumn("lag_seconds", seconds_between(F.col("publish_time"), F.col("timestamp")))


def late_arrivals(readings: DataFrame, max_lag_seconds: float = 900) -> DataFrame:
    """Readings that arrived more than ``max_lag_seconds`` after their time."""
    return arrival_lag(readings).where(F.col("lag_seconds") > F.lit(float(max_lag_seconds))).select(
        "message_id", "building_id", "timestamp", "publish_time", "lag_seconds"
    )


def clock_skew(readings: DataFrame, tolerance_seconds: float = 60) -> DataFrame:
    """Buildings stamping readings more than ``tolerance_seconds`` after arrival."""
    ahead = seconds_between(F.col("timestamp"), F.col("publish_time"))
    return (
        readings.groupBy("building_id")
        .agg(
            F.count(F.when(ahead > F.lit(float(tolerance_seconds)), 1)).alias("ahead"),
            F.count(F.lit(1)).alias("messages"),
            F.max(ahead).alias("max_ahead_seconds"),
        )
        .where(F.col("ahead") > 0)
    )


def lag_percentiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 99th percentile and maximum arrival lag per building.

    ``percentile_approx`` keeps a bounded sketch per building and task, so a
    hot building costs memory in the sketch size, not in its row count.
    """
    lag = seconds_between(F.col("publish_time"), F.col("timestamp"))
    return readings.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx(lag, [0.5, 0.99], accuracy).alias("_p"),
        F.max(lag).alias("max_lag"),
    ).select("building_id", "messages", F.get("_p", 0).alias("p50"), F.get("_p", 1).alias("p99"), "max_lag")


def gen_quantiles(values: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of each building's main meter."""
    return values.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("gen", [0.5, 0.95], accuracy).alias("_p"),
    ).select("building_id", "readings", F.get("_p", 0).alias("p50"), F.get("_p", 1).alias("p95"))


def sub_meter_balance(latest: DataFrame) -> DataFrame:
    """Per building and UTC hour: main-meter energy against the sum of its sub-meters.

    ``latest`` holds one reading per building and time (redeliveries and
    re-sends already collapsed). Only finite values count, and sub-meters only
    where the main meter has a reading too. ``exceeds`` flags
    hours where the sub-meters add up to more than the main meter, which
    points at a miswired or mislabelled meter.
    """
    gen = F.get(F.col("values"), 0)
    subs = F.filter(F.slice("values", 2, F.greatest(F.size("values") - 1, F.lit(0))), lambda x: finite(x))
    rows = latest.select(
        "building_id",
        floor_time(F.col("timestamp"), 3600).alias("hour"),
        F.when(finite(gen), gen).alias("_gen"),
        F.when(finite(gen), F.aggregate(subs, F.lit(0.0), lambda acc, x: acc + x)).alias("_sub"),
    )
    hourly = rows.groupBy("building_id", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("_gen").alias("gen_wh"),
        F.sum("_sub").alias("sub_wh"),
    )
    return hourly.withColumn(
        "sub_share", F.when(F.col("gen_wh") != 0, F.col("sub_wh") / F.col("gen_wh"))
    ).withColumn("exceeds", F.coalesce(F.col("sub_wh") > F.col("gen_wh"), F.lit(False)))


def daily_main_meter_energy(latest: DataFrame) -> DataFrame:
    """Per building and UTC date: main-meter energy (Wh) and the readings behind it.

    A reading is the energy of a quarter hour, so each slot counts once: of
    several readings in it, on or off the grid, the latest message with a
    finite main-meter value. ``latest`` holds one reading per building and time.
    """
    from gridtally.functions import epoch_slot, utc_date

    gen = F.get(F.col("values"), 0)
    usable = latest.where(finite(gen)).select(
        "building_id",
        utc_date(F.col("timestamp")).alias("reading_date"),
        gen.alias("_gen"),
        epoch_slot(F.col("timestamp"), 900).alias("_slot"),
        F.struct("publish_time", "message_id").alias("_sent"),
    )
    slots = usable.groupBy("building_id", "reading_date", "_slot").agg(F.max_by("_gen", "_sent").alias("_gen"))
    return slots.groupBy("building_id", "reading_date").agg(
        F.sum("_gen").alias("energy_wh"),
        F.count(F.lit(1)).alias("readings"),
        F.count(F.lit(1)).alias("slots"),
        F.min("_gen").alias("min_wh"),
        F.max("_gen").alias("max_wh"),
    )
