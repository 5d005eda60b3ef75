"""Live averages beside what is usual for the building at that time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.operators.averages import average_rows
from gridtally.streaming.service import WindowSpec, closed_window_means

MONITOR_SCHEMA = (
    "window_start timestamp, building_id long, Gen_Avg long, days long, typical double, ratio double"
)


def _time_of_day(start):
    return F.pmod(F.unix_micros(start), F.lit(86_400_000_000))


def daily_profiles(averages: DataFrame) -> DataFrame:
    """Per building and time of day, its window averages of all days (one each): building_id, time_of_day, past."""
    return averages.groupBy("building_id", _time_of_day(F.col("window_start")).alias("time_of_day")).agg(
        F.collect_list(F.struct("window_start", "Gen_Avg")).alias("past")
    )


def live_against_profiles(messages: DataFrame, profiles: DataFrame, spec: WindowSpec) -> DataFrame:
    """Each closed window of a message stream with the median of earlier days at the same time.

    A past window counts if it ended by the start of the live one. ``days`` is how
    many count, ``typical`` their median and ``ratio`` the live average over it
    (NULL without history or when the median is 0).
    """
    live = average_rows(closed_window_means(messages, spec)).withColumn("time_of_day", _time_of_day(F.col("window_start")))
    size = F.lit(round(spec.size_seconds * 1_000_000))
    ended = F.filter("past", lambda p: F.unix_micros(p["window_start"]) + size <= F.unix_micros("window_start"))
    ordered = F.array_sort(F.transform(ended, lambda p: p["Gen_Avg"].cast("double")))
    joined = live.join(profiles, ["building_id", "time_of_day"], "left").withColumn(
        "ordered", F.coalesce(ordered, F.array().cast("array<double>"))
    )
    days = F.size("ordered")
    middle = (F.get("ordered", F.floor((days - 1) / 2).cast("int")) + F.get("ordered", F.floor(days / 2).cast("int"))) / 2
    return joined.withColumn("typical", F.when(days > 0, middle)).select(
        "window_start",
        "building_id",
        "Gen_Avg",
        days.cast("long").alias("days"),
        "typical",
        F.when(F.col("typical") != 0, F.col("Gen_Avg") / F.col("typical")).alias("ratio"),
    )
