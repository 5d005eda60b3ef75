"""Golden cases on small inputs built by the tests.

The payloads, exports and readings below are made up for the tests; some are
deliberately malformed.
"""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from gridtally.operators import averages as avg
from gridtally.operators import exports as ex
from gridtally.operators import messages as msg
from gridtally.sources.tables import EXPORT_LINE_SCHEMA, LAYOUT_SCHEMA, MESSAGE_SCHEMA

UTC = dt.timezone.utc
T = "2017-03-31T20:00:00-04:00"
T_UTC = dt.datetime(2017, 4, 1, 0, 0)

# Registered layouts of eight buildings (meters after timestamp and building_id).
LAYOUTS = {
    1: ["Gen", "Sub_1", "Sub_14"],
    2: ["Gen", "Sub_1", "Sub_3"],
    3: ["Gen", "Sub_1", "Sub_3"],
    4: ["Gen", "Sub_1", "Sub_3"],
    5: ["Gen", "Sub_1", "Sub_3"],
    6: ["Gen", "Sub_1", "Sub_3"],
    7: ["Gen", "Sub_1", "Sub_10", "Sub_11", "Sub_12", "Sub_13", "Sub_4", "Sub_5", "Sub_6", "Sub_7", "Sub_8", "Sub_9"],
    8: ["Gen", "Sub_1", "Sub_10", "Sub_11", "Sub_9"],
}


def layout_rows(layouts):
    head = [("timestamp", "TIMESTAMP", "REQUIRED"), ("building_id", "INTEGER", "REQUIRED")]
    return [(b, head + [(m, "FLOAT", "NULLABLE") for m in meters]) for b, meters in layouts.items()]


@pytest.fixture()
def layouts(spark):
    return spark.createDataFrame(layout_rows(LAYOUTS), LAYOUT_SCHEMA)


def messages(spark, payloads, start=dt.datetime(2024, 1, 1, tzinfo=UTC)):
    rows = [
        (f"m{i}", start + dt.timedelta(seconds=i), p if isinstance(p, (bytes, bytearray)) else p.encode("utf-8"))
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame([(a, b, bytearray(c)) for a, b, c in rows], MESSAGE_SCHEMA)


PAYLOADS = [
    (f"{T},1,6443.0,1941.0,40.0", None, 1, [6443.0, 1941.0, 40.0], 6443),
    (f"{T},2,5397.0,2590.0", None, 2, [5397.0, 2590.0, None], 5397),
    (f"{T},1,10.9,1.0,2.0\r\n", None, 1, [10.9, 1.0, 2.0], 10),
    (f"{T},1,,1.0,2.0", None, 1, [None, 1.0, 2.0], None),
    (f"{T},01,5.0", None, 1, [5.0, None, None], 5),
    (f"{T},9,5.0", "unknown_building", 9, None, 5),
    (f"{T},0,5.0", "unknown_building", 0, None, 5),
    (f"{T},1,1.0,2.0,3.0,4.0", "too_many_fields", 1, None, 1),
    (f"{T},1,abc", "bad_value", 1, None, None),
    (f"{T},x,5.0", "bad_building_id", None, None, None),
    ("nope,1,5.0", "bad_timestamp", None, None, 5),
    (b"\xff", "bad_encoding", None, None, None),
    (b"", "bad_timestamp", None, None, None),
    (f"{T},1,NaN,-Infinity,1e3", None, 1, ["nan", float("-inf"), 1000.0], None),
]


def _norm(v):
    if isinstance(v, float) and v != v:
        return "nan"
    return v


def test_decode_reasons_and_values(spark, layouts):
    df = messages(spark, [p[0] for p in PAYLOADS])
    got = {r["message_id"]: r for r in msg.decode_readings(df, layouts).collect()}
    for i, (_, reason, building, values, _) in enumerate(PAYLOADS):
        row = got[f"m{i}"]
        assert row["reason"] == reason, (i, row)
        assert row["building_id"] == building, (i, row)
        assert (None if row["values"] is None else [_norm(v) for v in row["values"]]) == values, (i, row)
        if reason not in ("bad_encoding", "bad_timestamp"):
            assert row["timestamp"] == T_UTC


def test_main_meter_values_ignore_layouts(spark):
    df = messages(spark, [p[0] for p in PAYLOADS])
    got = {r["message_id"]: r for r in avg.main_meter_values(df).collect()}
    for i, (payload, _, _, _, gen) in enumerate(PAYLOADS):
        if gen is None:
            assert f"m{i}" not in got, payload
        else:
            assert got[f"m{i}"]["gen"] == gen, payload
    assert got["m10"]["timestamp"] is None and got["m10"]["building_id"] == 1


def test_valid_plus_rejected_is_everything(spark, layouts):
    df = messages(spark, [p[0] for p in PAYLOADS] * 3)
    decoded = msg.decode_with_layout(df, layouts)
    assert msg.conform_readings(decoded).count() + msg.reject_readings(decoded).count() == df.count()


WINDOW_INPUT = [
    ("2024-01-01 00:00:00.000000,1,10.9"),
    ("2024-01-01 00:15:00.000000,1,11.9"),
    ("2024-01-01 00:30:00.000000,1,20.0"),
    ("2024-01-01 00:45:00.000000,1,23.0"),
    ("2024-01-01 00:00:00.000000,2,-2.9"),
    ("2024-01-01 00:15:00.000000,2,-3.2"),
    ("2024-01-01 00:30:00.000000,2,"),
]


def test_window_averages_truncate_then_round_half_away(spark):
    means = avg.window_means(avg.main_meter_values(messages(spark, WINDOW_INPUT)), 3600)
    rows = {(r["window_start"], r["building_id"]): r for r in avg.average_lines(means).join(avg.average_rows(means), ["window_start", "building_id"]).collect()}
    expect = {
        (dt.datetime(2023, 12, 31, 23, 30), 1): (10.5, 11),
        (dt.datetime(2024, 1, 1, 0, 0), 1): (16.0, 16),
        (dt.datetime(2024, 1, 1, 0, 30), 1): (21.5, 22),
        (dt.datetime(2023, 12, 31, 23, 30), 2): (-2.5, -3),
        (dt.datetime(2024, 1, 1, 0, 0), 2): (-2.5, -3),
    }
    assert {k: (r["mean"], r["Gen_Avg"]) for k, r in rows.items()} == expect
    assert rows[(dt.datetime(2023, 12, 31, 23, 30), 1)]["line"] == "2023-12-31 23:30:00,1,10.5"


def test_each_value_in_two_windows_and_boundary_belongs_to_next(spark):
    windows = avg.sliding_windows(avg.main_meter_values(messages(spark, WINDOW_INPUT)), 3600).collect()
    per = {}
    for r in windows:
        per.setdefault(r["message_id"], []).append(r["window_start"])
    assert all(len(v) == 2 for v in per.values())
    assert sorted(per["m0"]) == [dt.datetime(2023, 12, 31, 23, 30), dt.datetime(2024, 1, 1, 0, 0)]


def test_odd_window_size_labels_fraction(spark):
    means = avg.window_means(avg.main_meter_values(messages(spark, ["2024-01-01 00:00:01.000000,1,4.0"])), 5)
    labels = sorted(r["label"] for r in avg.label_window_start(means).collect())
    assert labels == ["2023-12-31 23:59:57.500000", "2024-01-01 00:00:00"]


# A made-up export across the November clock change, rows out of order.
EXPORT = [
    "Timestamp;1_Main Meter_Active energy;1_Sub Meter Id1_Active energy;1_Sub Meter Id14_Active energy;"
    "2_Main Meter_Active energy;2_Sub Meter Id1_Active energy",
    "2017-11-05T01:00:00-05:00;3.0;;1.0;30.0;5.0",
    "2017-11-05T01:15:00-04:00;2.0;1.0;1.0;20.0;",
    "2017-11-05T00:45:00-04:00;1.0;1.0;1.0;10.0;5.0",
]


def export_lines(spark, files):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, EXPORT_LINE_SCHEMA)


def test_export_sorted_by_instant_and_encoded(spark):
    lines = export_lines(spark, {"a.csv": EXPORT})
    typed = ex.normalize_export(lines)
    ordered = [r["values"][0] for r in typed.orderBy("timestamp").collect()]
    assert ordered == [1.0, 2.0, 3.0]
    positions = {r["line_no"]: r["position"] for r in ex.chronological_positions(typed).collect()}
    assert positions == {4: 1, 3: 2, 2: 3}
    encoded = sorted(r["line"] for r in msg.encode_lines(ex.split_by_building(lines)).collect())
    assert encoded == [
        "2017-11-05 04:45:00.000000,1,1.0,1.0,1.0",
        "2017-11-05 04:45:00.000000,2,10.0,5.0",
        "2017-11-05 05:15:00.000000,1,2.0,1.0,1.0",
        "2017-11-05 05:15:00.000000,2,20.0,",
        "2017-11-05 06:00:00.000000,1,3.0,,1.0",
        "2017-11-05 06:00:00.000000,2,30.0,5.0",
    ]


def test_encode_then_decode_gives_values_back(spark):
    import random

    rng = random.Random(7)
    readings = []
    for i in range(200):
        values = [rng.choice([None, round(rng.uniform(-1e7, 1e7), rng.randint(0, 4)), float(rng.randint(-5, 5))]) for _ in range(3)]
        readings.append((dt.datetime(2024, 1, 1) + dt.timedelta(seconds=37 * i), 1 + i % 8, values))
    df = spark.createDataFrame(readings, "timestamp timestamp, building_id long, values array<double>")
    three = {b: ["Gen", "Sub_1", "Sub_2"] for b in range(1, 9)}
    lines = msg.encode_lines(df).select(F.lit("x").alias("message_id"), F.current_timestamp().alias("publish_time"), F.encode("line", "UTF-8").alias("value"))
    decoded = msg.decode_readings(lines, spark.createDataFrame(layout_rows(three), LAYOUT_SCHEMA))
    got = sorted((r["timestamp"], r["building_id"], tuple(r["values"]), r["reason"]) for r in decoded.collect())
    assert got == sorted((t, b, tuple(v), None) for t, b, v in readings)


def test_first_observation_compares_instants(spark):
    typed = ex.normalize_export(export_lines(spark, {"a.csv": EXPORT}))
    first = typed.agg(F.min("timestamp")).first()[0]
    assert first == dt.datetime(2017, 11, 5, 4, 45)
