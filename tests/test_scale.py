"""Behaviour that keeps the jobs whole and parallel on large or skewed inputs."""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

from pyspark.sql import functions as F

from gridtally.operators import averages as avg
from gridtally.operators import messages as msg
from gridtally.operators.exports import file_headers
from gridtally.operators.history import BY_DATE, write_history
from gridtally.operators.joins import join_dimension
from gridtally.operators.series import header_neighbours
from gridtally.plans import analysis, history
from gridtally.plans.feed import conformed
from gridtally.sources.tables import MESSAGE_SCHEMA, read_export_lines, read_layouts, read_messages, spread_scan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_over_bound_is_joined_without_broadcast(spark, small_tables):
    messages = read_messages(spark, small_tables)
    layouts = read_layouts(spark, small_tables)
    small = msg.decode_with_layout(messages, layouts)
    meters = msg.layout_meters(layouts)
    big = join_dimension(messages.withColumn("building_id", F.lit(1).cast("long")), meters, "building_id", "left", max_rows=0)
    def hinted(df):
        return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert hinted(small) and not hinted(big)
    assert big.count() == messages.count()


def test_spread_scan_only_touches_under_partitioned_inputs(spark, scratch):
    cores = spark.sparkContext.defaultParallelism
    many = spark.range(0, 10_000, numPartitions=cores * 2)
    assert spread_scan(many) is many
    one = spark.range(0, 10_000, numPartitions=1)
    assert spread_scan(one).rdd.getNumPartitions() == cores


def test_hot_building_keeps_every_reading(spark):
    # Made-up feed where building 7 sends two thirds of all messages.
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(6000):
        building = 7 if i % 3 else 1 + i % 5
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=13 * i)
        rows.append((f"m{i}", t0, bytearray(f"{ts:%Y-%m-%d %H:%M:%S}.000000,{building},{i % 97}.5".encode())))
    feed = spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(8)
    means = avg.window_means(avg.main_meter_values(feed), 3600).collect()
    total = sum(r["readings"] for r in means)
    assert total == 2 * len(rows)
    hot = sum(r["readings"] for r in means if r["building_id"] == 7)
    assert hot == 2 * sum(1 for i in range(6000) if i % 3)


def test_a_large_load_writes_one_file_per_building_and_date(spark, scratch):
    minutes = F.timestamp_seconds(F.lit(1_704_067_200) + F.col("id") * 60)
    values = F.array(F.rand(1), F.rand(2)).alias("values")
    readings = spark.range(0, 40_000, numPartitions=8).select(minutes.alias("timestamp"), values, (F.col("id") % 3).alias("building_id"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "16k")  # makes this load a large one
    try:
        write_history(readings, f"{scratch}/history")
    finally:
        spark.conf.set(size, before)
    folders = [path.parent for path in Path(scratch).rglob("*.parquet")]
    assert len(folders) == len(set(folders)) == 3 * 28
    assert spark.read.parquet(f"{scratch}/history/loaded").count() == 40_000


def test_histories_that_are_read_whole_have_no_folder_per_building(spark, small_tables):
    paths = analysis._both_histories(spark, small_tables, "whole")
    for path in paths:
        folders = {part.parent.name for part in Path(path.removeprefix("file:"), "loaded").rglob("*.parquet")}
        assert folders and all(name.startswith("reading_date=") for name in folders)
        assert not list(Path(path.removeprefix("file:")).rglob("building_id=*"))


def test_a_history_by_date_has_few_files_whatever_the_fleet(spark, scratch):
    hours = F.timestamp_seconds(F.lit(1_704_067_200) + (F.col("id") % 240) * 3600)
    building = F.floor(F.col("id") / 240).cast("long").alias("building_id")
    readings = spark.range(0, 24_000, numPartitions=8).select(hours.alias("timestamp"), F.array(F.rand(1)).alias("values"), building)
    write_history(readings, f"{scratch}/history", BY_DATE)
    assert len(list(Path(scratch).rglob("*.parquet"))) == 10
    assert spark.read.parquet(f"{scratch}/history/loaded").count() == 24_000


def test_data_lines_are_not_parsed_as_headers(spark, small_tables):
    pairs = header_neighbours(file_headers(read_export_lines(spark, small_tables)))
    filters = [step for step in pairs._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in step]
    of_lines = [step for step in filters if "line_no" in step]
    assert of_lines and not any("split" in step for step in of_lines)


def test_the_wide_table_decodes_the_feed_once(spark, small_tables):
    wide = history.history_wide_union(spark, small_tables)
    assert "split(" not in _plan(wide)
    assert wide.count() == conformed(spark, small_tables).count()
