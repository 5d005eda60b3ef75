"""Day-ahead forecasts of the main meter from a building's own past.

Buildings repeat their load from day to day, so the forecast of a quarter hour
is the median of earlier readings around the same time of day. Medians ignore
spikes and outages of single days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions import epoch_slot, finite
from gridtally.operators.history import SLOT_SECONDS

SLOTS_PER_DAY = 86_400 // SLOT_SECONDS


def forecast_main_meter(readings: DataFrame, start: str) -> DataFrame:
    """Expected main-meter energy for each quarter hour of the 24 hours from ``start`` (UTC text).

    ``readings`` has one row per building and timestamp. Only readings before
    ``start`` count, and of several in one quarter hour the latest. A forecast is
    the median over all days of the same quarter hour and its two neighbours, or
    of all the building's readings if there are none. Medians run over at most
    one value per quarter hour, however often a building reports. Columns:
    building_id, slot_start, forecast.
    """
    first = F.to_timestamp(F.lit(f"{start}Z"))
    gen = F.get("values", 0)
    slots = (
        readings.where((F.col("timestamp") < first) & finite(gen))
        .groupBy("building_id", epoch_slot(F.col("timestamp"), SLOT_SECONDS).alias("slot"))
        .agg(F.max(F.struct("timestamp", gen.alias("gen"))).getField("gen").alias("gen"))
    )
    nearby = F.explode(F.array(*[F.pmod(F.col("slot") + k, F.lit(SLOTS_PER_DAY)) for k in (-1, 0, 1)]))
    usual = slots.select("building_id", nearby.alias("time_of_day"), "gen").groupBy("building_id", "time_of_day").agg(
        F.median("gen").alias("usual")
    )
    ahead = F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1)))
    wanted = (
        slots.groupBy("building_id")
        .agg(F.median("gen").alias("overall"))
        .select("building_id", "overall", ahead.alias("ahead"))
        .withColumn("slot_start", F.timestamp_micros(F.unix_micros(first) + F.col("ahead").cast("long") * F.lit(SLOT_SECONDS * 1_000_000)))
        .withColumn("time_of_day", F.pmod(epoch_slot(F.col("slot_start"), SLOT_SECONDS), F.lit(SLOTS_PER_DAY)))
    )
    return wanted.join(usual, ["building_id", "time_of_day"], "left").select(
        "building_id", "slot_start", F.coalesce("usual", "overall").alias("forecast")
    )
