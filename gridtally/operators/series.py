"""Operators over the readings of a meter in order of time.

Each works on blocks of time and carries a small state from block to block, so a
busy building is shared out over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions import epoch_slot, finite
from gridtally.operators.history import SLOT_SECONDS
from gridtally.operators.joins import join_dimension
from gridtally.operators.messages import layout_meters

DAY_SECONDS = 86_400
METER = ["building_id", "meter"]


def meter_values(latest: DataFrame, layouts: DataFrame) -> DataFrame:
    """Finite values of the layout's meters: building_id, meter, timestamp, value."""
    named = join_dimension(latest, layout_meters(layouts).select("building_id", "meters"), "building_id", "inner")
    pairs = F.arrays_zip(F.col("meters").alias("meter"), F.col("values").alias("value"))
    return named.select("building_id", "timestamp", F.inline(pairs)).where(finite(F.col("value")))


def header_neighbours(headers: DataFrame) -> DataFrame:
    """Pairs of different buildings in the header of one accepted file: building_id, neighbour_id."""
    ids = headers.where("accepted").select(F.array_distinct("building_ids").alias("ids"))
    pairs = ids.select(F.explode("ids").alias("building_id"), "ids").select("building_id", F.explode("ids").alias("neighbour_id"))
    return pairs.where("building_id <> neighbour_id").distinct()


def latest_of_neighbours(readings: DataFrame, neighbours: DataFrame, block_seconds: int = DAY_SECONDS // 4) -> DataFrame:
    """Each reading with the latest reading of every neighbour at or before its time.

    ``readings`` is a stored table of building_id, timestamp and gen, with one row per
    building and time. A neighbour without an earlier reading gives NULLs. A building's
    readings are put on one time line with the questions about them. A question is
    answered in its block of time, or by the last reading of an earlier block.
    """
    asked = readings.join(neighbours, "building_id").select(
        F.col("neighbour_id").alias("of"), "timestamp", F.struct("building_id", "gen").alias("asks"), F.lit(None).alias("reading")
    )
    given = readings.select(
        F.col("building_id").alias("of"), "timestamp", F.lit(None).alias("asks"), F.struct("timestamp", "gen").alias("reading")
    )
    line = given.unionByName(asked).withColumn("block", epoch_slot(F.col("timestamp"), block_seconds))
    in_order = Window.partitionBy("of", "block").orderBy("timestamp", F.col("asks").isNotNull())
    found = F.last("reading", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))

    blocks = line.groupBy("of", "block").agg(F.max("reading").alias("last"))
    earlier = Window.partitionBy("of").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # a row per block
    carried = blocks.select("of", "block", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    answered = line.withColumn("found", found).where(F.col("asks").isNotNull()).join(carried, ["of", "block"])
    latest = F.coalesce("found", "carried")
    return answered.select(
        "asks.building_id",
        "timestamp",
        "asks.gen",
        F.col("of").alias("neighbour_id"),
        latest["timestamp"].alias("neighbour_time"),
        latest["gen"].alias("neighbour_gen"),
    )


def filled_series(values: DataFrame) -> DataFrame:
    """A value for every quarter hour of each meter, from its first to its last.

    A slot has the mean of its values. Empty slots lie on the straight line between the
    slots around them and are marked as filled. Values are reduced to slots before they
    are put in order, so a meter has at most 96 rows a day there, however often it reports.
    """
    slot = epoch_slot(F.col("timestamp"), SLOT_SECONDS)
    slots = values.groupBy(*METER, slot.alias("slot")).agg(F.avg("value").alias("value"))
    following = F.lead(F.struct("slot", "value")).over(Window.partitionBy(*METER).orderBy("slot"))
    runs = slots.withColumn("next", following)
    last = F.coalesce(F.col("next.slot") - 1, F.col("slot"))
    points = runs.select("*", F.explode(F.sequence("slot", last)).alias("at"))
    rise = (F.col("next.value") - F.col("value")) * (F.col("at") - F.col("slot")) / (F.col("next.slot") - F.col("slot"))
    filled = F.col("at") > F.col("slot")
    return points.select(
        *METER,
        F.timestamp_micros(F.col("at") * F.lit(SLOT_SECONDS * 1_000_000)).alias("slot_start"),
        F.when(filled, F.col("value") + rise).otherwise(F.col("value")).alias("value"),
        filled.alias("filled"),
    )


def deviations(values: DataFrame) -> DataFrame:
    """Each value with its difference from the meter's mean in the same quarter hour of the UTC day."""
    of_day = F.pmod(epoch_slot(F.col("timestamp"), SLOT_SECONDS), F.lit(DAY_SECONDS // SLOT_SECONDS))
    usual = F.avg("value").over(Window.partitionBy(*METER, "of_day"))
    return values.withColumn("of_day", of_day).select(*METER, "timestamp", "value", (F.col("value") - usual).alias("off"))


def level_shifts(off: DataFrame, same: float = 1e-6) -> DataFrame:
    """When each meter's level changed most, and by how much: building_id, meter, shift_time, change.

    ``off`` is a stored table of ``deviations``. Their running sum turns where the level
    changes, so the change is where it is farthest from zero. Sums within the share ``same``
    of the largest count as equal, and the earliest wins; meters whose sum never exceeds
    that share of their values are absent. Running sums are taken by day and start from
    those of all earlier days. The highest and lowest sums of each day tell which day has the
    change, and only that day is searched for its time.
    """
    by_day = [*METER, "day"]
    rows = off.select(*METER, "timestamp", "off", epoch_slot(F.col("timestamp"), DAY_SECONDS).alias("day"))
    # Both uses of the running sums need just these rows, so Spark shuffles them once. The join below
    # would otherwise add these conditions to one of the two.
    rows = rows.where("building_id IS NOT NULL AND meter IS NOT NULL AND day IS NOT NULL")
    so_far = Window.partitionBy(*by_day).orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    running = rows.withColumn("off_today", F.sum("off").over(so_far)).withColumn("n_today", F.count("off").over(so_far))

    days = running.groupBy(*by_day).agg(
        F.max("off_today").alias("high"), F.min("off_today").alias("low"), F.sum("off").alias("off"), F.count("off").alias("n")
    )
    meter = Window.partitionBy(*METER)
    earlier = meter.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    placed = days.select(
        *by_day,
        "high",
        "low",
        F.coalesce(F.sum("off").over(earlier), F.lit(0.0)).alias("off_before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.sum("off").over(meter).alias("off_all"),
        F.sum("n").over(meter).alias("n_all"),
    )
    farthest = F.greatest(F.abs(F.col("off_before") + F.col("high")), F.abs(F.col("off_before") + F.col("low")))
    reached = placed.withColumn("farthest", farthest).withColumn("largest", F.max("farthest").over(meter))
    sizes = off.groupBy(*METER).agg(F.sum(F.abs("value")).alias("size"))
    day = (
        reached.where(F.col("farthest") >= F.col("largest") * (1 - same))
        .groupBy(*METER)
        .agg(F.min(F.struct("day", "off_before", "n_before", "off_all", "n_all", "largest")).alias("d"))
        .join(sizes, METER)
        .where(F.col("d.largest") > F.col("size") * same)
        .select(*METER, "d.*")
    )
    sums = running.join(day, by_day).select(
        *METER,
        "timestamp",
        (F.col("off_before") + F.col("off_today")).alias("total"),
        (F.col("n_before") + F.col("n_today")).alias("n"),
        "off_all",
        "n_all",
        "largest",
    )
    turns = sums.where(F.abs("total") >= F.col("largest") * (1 - same))
    first = turns.groupBy(*METER).agg(F.min(F.struct("timestamp", "n", "total", "off_all", "n_all")).alias("t"))
    after = (F.col("t.off_all") - F.col("t.total")) / (F.col("t.n_all") - F.col("t.n"))
    return first.select(*METER, F.col("t.timestamp").alias("shift_time"), (after - F.col("t.total") / F.col("t.n")).alias("change"))
