"""Sessions, repeated messages, as-of neighbours, level shifts, summaries and meter weights on small made-up readings."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtally.operators import reports, series
from gridtally.operators.regression import meter_weights

START = dt.datetime(2017, 11, 20)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def test_latest_reading_is_carried_over_empty_blocks(spark):
    rnd = random.Random(3)
    times = sorted({(b, rnd.randrange(0, 20_000)) for b in (1, 2, 3, 7) for _ in range(60 if b != 3 else 2)})
    rows = [(b, at(m), float(k)) for k, (b, m) in enumerate(times)]
    pairs = [(a, b) for a in (1, 2, 3, 7, 9) for b in (1, 2, 3, 7, 9) if a != b]
    readings = spark.createDataFrame(rows, "building_id long, timestamp timestamp, gen double")
    neighbours = spark.createDataFrame(pairs, "building_id long, neighbour_id long")
    found = {(r[0], r[1], r[3]): r[4:] for r in series.latest_of_neighbours(readings, neighbours, 3_600).collect()}
    assert len(found) == len(rows) * 4
    for (building, time, neighbour), latest in found.items():
        earlier = [(t, gen) for b, t, gen in rows if b == neighbour and t <= time]
        assert tuple(latest) == (max(earlier) if earlier else (None, None))


def test_deviations_shuffle_the_values_once(spark):
    values = spark.createDataFrame([(1, "Gen", START, 1.0)], "building_id long, meter string, timestamp timestamp, value double")
    plan = series.deviations(values)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_a_new_load_shows_as_a_level_shift(spark):
    rows = [(1, "Gen", at(15 * k), 100.0 + k % 96 + (50 if k >= 700 else 0)) for k in range(960)]
    rows += [(2, "Gen", at(15 * k), 100.0 + k % 96) for k in range(960)]
    values = spark.createDataFrame(rows, "building_id long, meter string, timestamp timestamp, value double")
    (shift,) = series.level_shifts(series.deviations(values)).collect()
    assert (shift["building_id"], shift["shift_time"]) == (1, at(15 * 699)) and 40 < shift["change"] < 55


@pytest.mark.parametrize("days", [1, 7])
def test_quantiles_of_stored_summaries_are_close(spark, days):
    rnd = random.Random(days)
    rows = [(b, at(rnd.randrange(0, 1440 * 12)), int(rnd.lognormvariate(5, 2))) for b in (1, 2) for _ in range(9_000)]
    rows += [(3, at(0), 5), (3, at(1440 * 9), 7), (3, None, 9)]
    values = spark.createDataFrame(rows, "building_id long, timestamp timestamp, gen long")
    found = reports.range_quantiles(reports.daily_sketches(values), days).collect()
    assert len(found) == 12 * 2 + 2
    for r in found:
        first = r["last_date"] - dt.timedelta(days=days - 1)
        own = sorted(g for b, t, g in rows if b == r["building_id"] and t and first <= t.date() <= r["last_date"])
        assert r["readings"] == len(own)
        for value, q in ((r["p50"], 0.5), (r["p95"], 0.95)):
            low, high = np.searchsorted(own, value, "left") + 1, np.searchsorted(own, value, "right")
            slack = 0.01 * len(own) + 1
            assert value in own and low - slack <= q * len(own) <= high + slack


def test_weights_explain_the_main_meter(spark):
    rnd = np.random.default_rng(1)
    subs = rnd.normal(100, 30, (500, 3))
    noisy = subs @ [1, 0, 2] + rnd.normal(0, 5, 500)
    rows = [(1, [float(s[0] + 2 * s[2]), *map(float, s)]) for s in subs]
    rows += [(2, [float(y), *map(float, s)]) for y, s in zip(noisy, subs)]
    rows += [(3, [float(s[0]), float(s[0]), float(s[0]), 1.0]) for s in subs]  # two equal meters
    rows += [(4, [1.0]), (5, [1.0, None, 2.0, 3.0]), (6, [0.0, 1.0, 0.0, 0.0]), (6, [0.0, 0.0, 1.0, 0.0]), (6, [0.0, 0.0, 0.0, 1.0])]
    names = ["Gen", "Sub_1", "Sub_2", "Sub_3"]
    readings = spark.createDataFrame(rows, "building_id long, values array<double>").repartition(5)
    layouts = spark.createDataFrame([(b, names[:1] if b == 4 else names) for b in range(1, 7)], "building_id long, meters array<string>")
    found = {}
    for r in meter_weights(readings, layouts).collect():
        found.setdefault(r["building_id"], {})[r["meter"]] = r
    assert set(found) == {1, 2, 3, 6} and all(set(f) == set(names[1:]) for f in found.values())
    assert np.allclose([found[1][m]["weight"] for m in names[1:]], [1, 0, 2]) and found[1]["Sub_1"]["explained"] > 1 - 1e-9
    best, rest, _, _ = np.linalg.lstsq(subs, noisy)
    assert np.allclose([found[2][m]["weight"] for m in names[1:]], best)
    assert np.isclose(found[2]["Sub_1"]["explained"], 1 - rest[0] / (noisy**2).sum()) and found[2]["Sub_1"]["readings"] == 500
    assert {r["weight"] for r in found[3].values()} == {None} and found[3]["Sub_1"]["explained"] > 1 - 1e-9
    assert [r["weight"] for r in found[6].values()] == [0, 0, 0] and found[6]["Sub_1"]["explained"] is None


def test_a_day_of_both_histories_is_compared_by_value(spark):
    schema = "building_id long, timestamp timestamp, values array<double>"
    nan = float("nan")
    live = spark.createDataFrame([(1, at(0), [0.0, nan, None])] * 2 + [(1, at(1), [1.0])], schema)
    exported = spark.createDataFrame([(1, at(0), [-0.0, nan, None])] * 2 + [(1, at(1), [1.0])] * 3 + [(2, at(0), [1.0])], schema)
    found = reports.history_difference(live, exported).select("building_id", "live_copies", "export_copies").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 3), (2, 0, 1)]
    assert reports.peak_readings(live.unionByName(exported), 1).select("building_id", F.col("gen")).count() == 2
