"""Day-ahead forecasts, replay of rejected messages, and the broker topic of the service.

All readings and messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridtally.functions import finite
from gridtally.operators.forecast import forecast_main_meter
from gridtally.operators.history import latest_per_slot, read_history
from gridtally.plans.archives import read_quarantine, replay
from gridtally.plans.feed import conformed

START = dt.datetime(2017, 12, 3)
READINGS = "building_id long, timestamp timestamp, values array<double>"


def test_forecast_is_the_median_of_the_time_of_day(spark):
    days = [(1, START - dt.timedelta(days=d, hours=-9), [v]) for d, v in ((1, 10.0), (2, 12.0), (3, 900.0))]
    other = [(1, START - dt.timedelta(days=1, hours=-15), [2.0]), (2, START - dt.timedelta(hours=1), [None])]
    later = [(1, START + dt.timedelta(hours=9), [5000.0]), (3, START, [1.0])]
    rows = forecast_main_meter(spark.createDataFrame(days + other + later, READINGS), "2017-12-03 00:00:00").collect()
    found = {r.slot_start: r.forecast for r in rows}
    assert {r.building_id for r in rows} == {1} and len(rows) == len(found) == 96
    assert min(found) == START and max(found) == START + dt.timedelta(hours=23, minutes=45)
    near_nine = [found[START + dt.timedelta(hours=9, minutes=m)] for m in (-15, 0, 15)]
    assert near_nine == [12.0] * 3
    assert found[START + dt.timedelta(hours=15)] == 2.0
    assert found[START] == 11.0  # no reading at that time: the median of all


def test_forecast_halves_the_error_of_a_flat_one(spark, small_tables):
    readings = latest_per_slot(conformed(spark, small_tables))
    slots = forecast_main_meter(readings, "2017-12-03 00:00:00")
    gen = F.get("values", 0)
    values = readings.where(finite(gen)).select("building_id", "timestamp", gen.alias("gen"))
    flat = values.where(F.col("timestamp") < F.lit("2017-12-03")).groupBy("building_id").agg(F.median("gen").alias("flat"))
    slot = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 900) * 900)
    errors = (
        values.withColumn("slot_start", slot)
        .join(slots, ["building_id", "slot_start"])
        .join(flat, "building_id")
        .agg(F.median(F.abs(F.col("gen") - F.col("forecast"))), F.median(F.abs(F.col("gen") - F.col("flat"))))
        .first()
    )
    assert errors[0] <= errors[1] / 2


def test_a_second_replay_adds_nothing(spark, scratch):
    lines = ["2017-11-20 12:00:00,5,1.5,2.5", "2017-11-20 12:00:00,6,1", "no time,5,1"]
    rejects = spark.createDataFrame(
        [(str(i), START, line.encode()) for i, line in enumerate(lines)], "message_id string, publish_time timestamp, value binary"
    )
    fields = [(n, "", "") for n in ("timestamp", "building_id", "Gen", "Sub_1")]
    layouts = spark.createDataFrame([(5, fields)], "building_id long, fields array<struct<name:string,type:string,mode:string>>")
    recovered = replay(spark, rejects, layouts, f"{scratch}/history", f"{scratch}/first").collect()
    assert [(r.message_id, r["values"]) for r in recovered] == [("0", [1.5, 2.5])]
    left = read_quarantine(spark, f"{scratch}/first")
    assert {(r.message_id, r.reason) for r in left.collect()} == {("1", "unknown_building"), ("2", "bad_timestamp")}
    assert replay(spark, left, layouts, f"{scratch}/history", f"{scratch}/second").count() == 0
    assert read_history(spark, f"{scratch}/history").count() == 1
