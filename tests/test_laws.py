"""Jobs without a SQL statement, checked against brute-force versions and their laws."""

from __future__ import annotations

import datetime as dt
import math
import time
from collections import Counter, defaultdict

from compare import duckdb_over, normalized
from gridtally.operators import averages as avg
from gridtally.operators import messages as msg
from gridtally.plans import archives, averages, feed, history, streams
from gridtally.sources.tables import read_layouts


def _rank_ok(values, got, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < got)
    hi = sum(1 for v in values if v <= got)
    target = q * n
    return got in values and lo - tol * n <= target <= hi + tol * n


def test_gen_quantiles_within_rank_tolerance(spark, small_tables):
    values = defaultdict(list)
    for r in averages.main_meter_values(spark, small_tables).collect():
        values[r["building_id"]].append(r["gen"])
    for r in averages.approx_gen_quantiles(spark, small_tables).collect():
        vs = values[r["building_id"]]
        assert r["readings"] == len(vs)
        assert _rank_ok(vs, r["p50"], 0.5) and _rank_ok(vs, r["p95"], 0.95)


def test_lag_percentiles_within_rank_tolerance(spark, small_tables):
    lags = defaultdict(list)
    for r in feed.conform_readings(spark, small_tables).collect():
        lags[r["building_id"]].append((r["publish_time"] - r["timestamp"]).total_seconds())
    for r in feed.approx_lag_percentiles(spark, small_tables).collect():
        ls = lags[r["building_id"]]
        assert r["messages"] == len(ls) and math.isclose(r["max_lag"], max(ls))
        assert _rank_ok(ls, r["p50"], 0.5) and _rank_ok(ls, r["p99"], 0.99)


def test_active_buildings_within_five_percent(spark, small_tables):
    exact = defaultdict(set)
    rows = Counter()
    for r in avg.sliding_windows(avg.main_meter_values(spark.read.parquet(f"{small_tables}/meter_messages.parquet")), 3600).collect():
        exact[r["window_start"]].add(r["building_id"])
        rows[r["window_start"]] += 1
    got = averages.approx_active_buildings_per_window(spark, small_tables).collect()
    assert len(got) == len(exact)
    for r in got:
        assert r["rows"] == rows[r["window_start"]]
        assert abs(r["buildings"] - len(exact[r["window_start"]])) <= 0.05 * len(exact[r["window_start"]])


def test_wide_union_and_building_view_follow_layouts(spark, small_tables):
    layouts = {r["building_id"]: r["meters"] for r in msg.layout_meters(read_layouts(spark, small_tables)).collect()}
    readings = feed.conform_readings(spark, small_tables).collect()
    wide = history.history_wide_union(spark, small_tables)
    assert wide.columns[:3] == ["timestamp", "building_id", "Gen"]
    want = Counter()
    for r in readings:
        named = dict(zip(layouts[r["building_id"]], r["values"]))
        want[(r["timestamp"], r["building_id"]) + tuple(named.get(c) for c in wide.columns[2:])] += 1
    assert normalized(wide.collect()) == normalized([k for k, n in want.items() for _ in range(n)])
    view = history.route_by_building(spark, small_tables, 7)
    assert view.columns == ["timestamp", "building_id"] + list(layouts[7])
    assert view.count() == sum(1 for r in readings if r["building_id"] == 7)


def test_stream_text_and_reject_counts_match_batch(spark, small_tables):
    con = duckdb_over(small_tables)
    text = streams.read_message_stream(spark, small_tables)
    want = con.execute("SELECT message_id, CAST(publish_time AT TIME ZONE 'UTC' AS TIMESTAMP), TRY(decode(value)) FROM meter_messages").fetchall()
    assert normalized(text.collect()) == normalized(want)
    batch = Counter(r["reason"] for r in feed.reject_readings(spark, small_tables).collect())
    assert dict((r["reason"], r["rejected"]) for r in streams.stream_reject_counts(spark, small_tables).collect()) == dict(batch)


def test_published_feeds_decode_back(spark, small_tables):
    published = archives.publish_readings(spark, small_tables)
    lines = Counter(r["line"] for r in msg.encode_lines(archives.ex.split_by_building(archives.read_export_lines(spark, small_tables))).collect())
    assert Counter(bytes(r["value"]).decode() for r in published.collect()) == lines
    backfill = archives.publish_backfill(spark, small_tables).collect()
    assert Counter(bytes(r["value"]).decode() for r in backfill) == lines
    assert all(r["building_id"] is not None and r["timestamp"] is not None for r in backfill)


def test_averages_published_and_parsed_back(spark, small_tables):
    got = normalized(streams.publish_averages(spark, small_tables).collect())
    assert got == normalized(averages.mean_by_building(spark, small_tables).collect())


def test_processing_time_windows_cover_every_building(spark, small_tables):
    got = streams.processing_time_averages(spark, small_tables)
    assert got.columns == ["window_start", "building_id", "Gen_Avg"]
    buildings = {r["building_id"] for r in averages.main_meter_values(spark, small_tables).select("building_id").distinct().collect()}
    assert {r["building_id"] for r in got.collect()} == buildings
