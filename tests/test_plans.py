"""Plan shape, merges and history layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridtally.operators import history as hist
from gridtally.operators.merge import merge_latest, read_merged
from gridtally.plans import averages, history


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_is_jvm_only_with_one_shuffle(spark, small_tables):
    plan = _plan(averages.hourly_main_meter_averages(spark, small_tables))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<message_id:string,publish_time:timestamp,value:binary>" in plan or "FileScan parquet" in plan


def test_history_slice_reads_only_partitions_in_range(spark, small_tables, scratch):
    path = history.load_history(spark, small_tables, f"{scratch}/history")
    sliced = hist.history_slice(hist.read_history(spark, path), [1, 7], "2017-11-25", "2017-11-26")
    plan = _plan(sliced)
    assert "PartitionFilters" in plan and "building_id" in plan.split("PartitionFilters")[1]
    rows = sliced.collect()
    assert rows and all(r["building_id"] in (1, 7) for r in rows)
    assert all(dt.date(2017, 11, 25) <= r["reading_date"] <= dt.date(2017, 11, 26) for r in rows)
    full = hist.read_history(spark, path)
    assert full.where(F.col("building_id").isin(1, 7) & F.col("reading_date").between("2017-11-25", "2017-11-26")).count() == len(rows)


def _readings(spark, rows):
    return spark.createDataFrame(
        rows, "message_id string, publish_time timestamp, timestamp timestamp, building_id long, values array<double>"
    )


def test_upsert_keeps_latest_in_any_order(spark, scratch):
    t0 = dt.datetime(2024, 1, 1)
    a = [("a", t0, t0, 1, [1.0]), ("b", t0 + dt.timedelta(minutes=5), t0, 1, [2.0]), ("c", t0, t0, 2, [3.0])]
    b = [("d", t0 + dt.timedelta(minutes=1), t0, 1, [4.0]), ("e", t0 + dt.timedelta(minutes=5), t0, 1, [5.0])]
    results = []
    for n, order in enumerate([(a, b), (b, a), (a + b,)]):
        table = f"{scratch}/t{n}"
        for batch in order:
            merge_latest(spark, _readings(spark, batch), table)
        merge_latest(spark, _readings(spark, order[-1]), table)
        results.append(sorted(tuple(r) for r in read_merged(spark, table).collect()))
    assert results[0] == results[1] == results[2]
    winners = {(r[0], r[1]): r[3] for r in results[0]}
    assert winners == {(1, t0): "e", (2, t0): "c"}
