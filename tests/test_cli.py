"""The commands run jobs, the live service and the preparation of export files."""

from __future__ import annotations

import os

import pytest

from gridtally import prepare, serve
from gridtally.__main__ import job_names, main
from gridtally.operators.history import read_history
from gridtally.plans import averages


def test_lists_jobs():
    names = job_names()
    assert "hourly_main_meter_averages" in names and "meter_service" in names
    assert "load_history" not in names


def test_runs_a_job(spark, small_tables, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    main(["hourly_main_meter_averages", small_tables, f"{scratch}/out"])
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert spark.read.parquet(f"{scratch}/out").count() == averages.hourly_main_meter_averages(spark, small_tables).count()


def test_rejects_unknown_jobs(small_tables, scratch):
    with pytest.raises(SystemExit):
        main(["no_such_job", small_tables, f"{scratch}/out"])


def test_serves_a_topic_to_named_places(spark, small_tables, scratch):
    places = ["--history", f"{scratch}/h", "--averages", f"{scratch}/a", "--output-topic", f"{scratch}/t"]
    command = [f"{small_tables}/meter_messages.parquet*", f"{small_tables}/meter_layouts.parquet", f"{scratch}/root"]
    serve.main([*command, *places, "--window", "3600", "--once"])
    stored = read_history(spark, f"{scratch}/h").count()
    assert stored > 0
    assert spark.read.parquet(f"{scratch}/a").count() == spark.read.parquet(f"{scratch}/t").count() > 0
    serve.main([*command, *places, "--window", "3600", "--once"])
    assert read_history(spark, f"{scratch}/h").count() == stored


def test_prepares_export_files(spark, scratch):
    # Made-up exports: one good file with lines out of order, one without lines, and one with
    # a column that is no meter.
    os.mkdir(f"{scratch}/in")
    with open(f"{scratch}/in/good.csv", "w") as f:
        f.write("Timestamp;3_Main Meter_Active energy\n2017-11-01T01:15:00+00:00;5\n2017-11-01T01:00:00+00:00;4\n")
    with open(f"{scratch}/in/empty.csv", "w") as f:
        f.write("Timestamp;4_Main Meter_Active energy\n")
    with open(f"{scratch}/in/bad.csv", "w") as f:
        f.write("Timestamp;3_Water_Volume\n2017-11-01T01:00:00+00:00;4\n")
    prepare.main([f"{scratch}/in", f"{scratch}/out", "--base", f"file:{scratch}/in"])
    lines = [r.value for r in spark.read.text(f"{scratch}/out/archives/archive=good.csv").collect()]
    assert lines[0] == "timestamp,3_Gen" and [line.split(",")[0][11:16] for line in lines[1:]] == ["01:00", "01:15"]
    assert [r.value for r in spark.read.text(f"{scratch}/out/archives/archive=empty.csv").collect()] == ["timestamp,4_Gen"]
    assert {r.path for r in spark.read.parquet(f"{scratch}/out/rejected_files").collect()} == {"bad.csv"}
    report = {r.path: tuple(r)[1:] for r in spark.read.parquet(f"{scratch}/out/report").collect()}
    assert report == {
        "good.csv": (True, [], 1, 2),
        "empty.csv": (True, [], 1, 0),
        "bad.csv": (False, ["3_Water_Volume"], 0, 0),
    }
    assert [r.building_id for r in spark.read.parquet(f"{scratch}/out/catalog").orderBy("building_id").collect()] == [3, 4]
