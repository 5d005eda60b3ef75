"""Tumbling-window averages with early and late results, accumulating.

Spark's built-in window aggregation emits a window either once (append) or
on every change (update). This operator emits panes like a triggered window:

* ``EARLY``   every ``early_count`` new readings before the window closes,
* ``ON_TIME`` once, when event time passes the window end,
* ``LATE``    every ``late_count`` further readings that arrive while the
  window is still within its allowed lateness, and once more for the rest when
  the window closes.

Each pane carries the accumulated mean of all readings so far. State is kept
with ``applyInPandasWithState`` for each building and week: one call takes all
new readings of a building's windows and one state lists those still open, so
the Python calls grow with the buildings and not with their windows.

The stream's watermark is set with a delay equal to the allowed lateness.
"Event time passes the end" is then the watermark passing ``end -
lateness``: a timer fires the on-time pane then, or, if readings of the window
arrive first, they trigger it before being counted as late. Once the
watermark passes ``end`` the window is closed for good: a second timer drops
its state and later readings are ignored. The timer of a state is the earliest
of its windows.
"""

from __future__ import annotations

import sys
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

PANE_SCHEMA = T.StructType(
    [
        T.StructField("building_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("pane", T.StringType()),
        T.StructField("pane_index", T.LongType()),
        T.StructField("readings", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("Gen_Avg", T.LongType()),
    ]
)

# The open windows of a building and week, one entry of each list per window.
STATE_SCHEMA = T.StructType(
    [
        T.StructField("start_ms", T.ArrayType(T.LongType())),
        T.StructField("total", T.ArrayType(T.DoubleType())),
        T.StructField("readings", T.ArrayType(T.LongType())),
        T.StructField("pending", T.ArrayType(T.LongType())),
        T.StructField("on_time_fired", T.ArrayType(T.BooleanType())),
        T.StructField("panes", T.ArrayType(T.LongType())),
        T.StructField("timer_ms", T.ArrayType(T.LongType())),
    ]
)

EMITTED_COLUMNS = ["building_id", "start_ms", "pane", "pane_index", "readings", "mean", "Gen_Avg"]
EMITTED = "building_id long, start_ms long, pane string, pane_index long, readings long, mean double, Gen_Avg long"

WEEK_MS = 7 * 86_400_000


def _half_away(x: float) -> int:
    """Round half away from zero, like the averages table."""
    return int(x + 0.5) if x >= 0 else -int(-x + 0.5)


def _new_readings(batches: Iterator[pd.DataFrame]) -> dict[int, tuple[float, int]]:
    """Sum and count of the new values of each window, by its start."""
    new: dict[int, tuple[float, int]] = {}
    for pdf in batches:
        starts, window = np.unique(pdf["start_ms"].to_numpy("int64"), return_inverse=True)
        gen = pdf["gen"].to_numpy("float64", na_value=np.nan)
        known = ~np.isnan(gen)
        sums = np.bincount(window[known], gen[known], len(starts)).tolist()
        counts = np.bincount(window[known], minlength=len(starts)).tolist()
        for start, total, count in zip(starts.tolist(), sums, counts):
            before = new.get(start, (0.0, 0))
            new[start] = before[0] + total, before[1] + count
    return new


def pane_function(size_seconds: int, lateness_seconds: int, early_count: int, late_count: int):
    """The group function for ``applyInPandasWithState``."""
    size_ms, late_ms = size_seconds * 1000, lateness_seconds * 1000

    def on_timer(start, window, watermark, emit):
        """The window after its timer, None once it is closed."""
        total, readings, pending, fired, panes, _ = window
        if not fired and readings > 0:
            emit(start, "ON_TIME", total, readings, panes)
            return total, readings, 0, True, panes + 1, max(start + size_ms, watermark + 1)
        if pending > 0:
            emit(start, "LATE", total, readings, panes)
        return None

    def on_readings(start, window, new, watermark, emit):
        """The window with new readings, None once it is closed."""
        end_ms = start + size_ms
        total, readings, pending, fired, panes, _ = window or (0.0, 0, 0, False, 0, 0)
        if watermark >= end_ms:
            # Past the allowed lateness: the new readings are dropped, and
            # those counted since the last pane give a last one.
            if pending > 0 or (readings > 0 and not fired):
                emit(start, "LATE" if fired else "ON_TIME", total, readings, panes)
            return None
        first_seen_late = False
        if not fired and watermark >= end_ms - late_ms:
            # Event time passed the end before these readings arrived: the
            # on-time pane fires first and the new readings are late.
            if readings > 0:
                emit(start, "ON_TIME", total, readings, panes)
                panes += 1
                fired, pending = True, 0
            else:
                first_seen_late = True
        total, readings, pending = total + new[0], readings + new[1], pending + new[1]
        if first_seen_late and readings > 0:
            emit(start, "ON_TIME", total, readings, panes)
            fired, pending, panes = True, 0, panes + 1
        elif readings > 0 and pending >= (late_count if fired else early_count):
            emit(start, "LATE" if fired else "EARLY", total, readings, panes)
            pending, panes = 0, panes + 1
        return total, readings, pending, fired, panes, max(end_ms if fired else end_ms - late_ms, watermark + 1)

    def run(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        watermark = state.getCurrentWatermarkMs()
        windows = {start: rest for start, *rest in zip(*state.get)} if state.exists else {}
        new = {} if state.hasTimedOut else _new_readings(batches)
        rows = []

        def emit(start, kind, total, readings, panes):
            mean = total / readings
            rows.append((key[0], start, kind, panes, readings, mean, _half_away(mean)))

        kept = {}
        for start in windows.keys() | new.keys():
            window = windows.get(start)
            if start in new:
                window = on_readings(start, window, new[start], watermark, emit)
            elif window[-1] < watermark:
                window = on_timer(start, window, watermark, emit)
            if window is not None:
                kept[start] = window
        if kept:
            state.update(tuple(list(column) for column in zip(*((start, *window) for start, window in kept.items()))))
            state.setTimeoutTimestamp(max(min(window[-1] for window in kept.values()), watermark + 1))
        elif state.exists:
            state.remove()
        if rows:
            yield pd.DataFrame(rows, columns=EMITTED_COLUMNS)

    return run


def tumbling_panes(
    values: DataFrame,
    size_seconds: int = 3600,
    lateness_seconds: int = 3600,
    early_count: int = 2,
    late_count: int = 4,
    time_col: str = "timestamp",
) -> DataFrame:
    """Panes of hourly tumbling main-meter averages from a stream of values.

    The group function is shipped to the Python workers by value, so the
    workers need pandas and PyArrow but not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    keyed = (
        values.where(F.col(time_col).isNotNull())
        .withWatermark(time_col, f"{lateness_seconds} seconds")
        .select(
            "building_id",
            F.window(time_col, f"{size_seconds} seconds").start.alias("window_start"),
            "gen",
            time_col,
        )
        .withColumn("start_ms", F.unix_millis("window_start"))
        .withColumn("week", F.floor(F.col("start_ms") / F.lit(WEEK_MS)))
    )
    panes = keyed.groupBy("building_id", "week").applyInPandasWithState(
        pane_function(size_seconds, lateness_seconds, early_count, late_count),
        EMITTED,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return panes.withColumn("window_start", F.timestamp_millis("start_ms")).select(*PANE_SCHEMA.names)
