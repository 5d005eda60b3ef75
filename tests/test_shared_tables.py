"""One history table for live and batch rows, exact field matching, and energy over slots.

All readings, headers and messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridtally.functions import is_decimal
from gridtally.operators import quality
from gridtally.operators.exports import MAIN_METER_PATTERN
from gridtally.operators.history import history_slice, read_history, write_history
from gridtally.sources.tables import read_layouts, read_or_empty, stream_messages
from gridtally.streaming.service import ServicePaths, run_meter_service

NOON = dt.datetime(2017, 11, 20, 12)


def test_history_keeps_live_and_loaded_rows(spark, small_tables, scratch):
    def serve(name):
        run_meter_service(spark, stream_messages(spark, small_tables), read_layouts(spark, small_tables), name, averages=False)

    table = ServicePaths(scratch).history
    loaded = spark.createDataFrame([(NOON, 1, [1.0]), (NOON, 2, [2.0])], "timestamp timestamp, building_id long, values array<double>")
    write_history(loaded, table)
    assert read_history(spark, table).count() == 2
    serve(scratch)
    live = read_history(spark, table).count() - 2
    assert live > 0
    write_history(loaded, table)
    serve(scratch)
    assert read_history(spark, table).count() == live + 4
    plan = history_slice(read_history(spark, table), [1])._jdf.queryExecution().toString()
    assert plan.count("PartitionFilters: [isnotnull(building_id") == 2 or plan.count("PartitionFilters: [(building_id") == 2


def test_only_a_missing_table_reads_as_empty(spark, scratch):
    assert read_or_empty(spark, "a int", f"{scratch}/none").count() == 0
    with open(f"{scratch}/broken.parquet", "w") as f:
        f.write("not parquet")
    with pytest.raises(Exception):
        read_or_empty(spark, "a int", f"{scratch}/broken.parquet").count()


@pytest.mark.parametrize("end", ["\u0085", " ", "\r", "\n"])
def test_patterns_match_to_the_very_end(spark, end):
    row = spark.createDataFrame([("5.0" + end, "1_Main Meter_Active energy" + end)], "n string, h string")
    assert row.select(is_decimal(F.col("n")), F.col("h").rlike(MAIN_METER_PATTERN)).first() == (False, False)


def test_energy_and_balance_count_the_same_readings(spark):
    minutes = [(0, [10.0, 4.0]), (3, [20.0, 5.0]), (16, [None, 50.0])]
    rows = [(7, NOON + dt.timedelta(minutes=m), v, str(m), NOON + dt.timedelta(minutes=m)) for m, v in minutes]
    latest = spark.createDataFrame(
        rows, "building_id long, timestamp timestamp, values array<double>, message_id string, publish_time timestamp"
    )
    day = quality.daily_main_meter_energy(latest).first()
    assert (day["energy_wh"], day["readings"], day["slots"]) == (20.0, 1, 1)  # the later reading of the first slot
    hour = quality.sub_meter_balance(latest).first()
    assert (hour["gen_wh"], hour["sub_wh"], hour["exceeds"]) == (30.0, 9.0, False)
