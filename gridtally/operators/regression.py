"""Least squares over many readings: which weights of the sub-meters explain the main meter.

Readings are reduced by QR decomposition. The triangular factor of a block has one row
per meter and the same least-squares solutions as the block, and factors can be stacked
and reduced again. So each task sends a small matrix per building, however many readings
it has. Unlike sums of products, factors keep the full precision.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions import finite
from gridtally.operators.joins import join_dimension

MOST_NUMBERS = 4_000_000  # held by a task before it sends its factors


def reduced(rows: np.ndarray) -> np.ndarray:
    """A matrix of at most as many rows as columns with the same least-squares solutions."""
    return np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows


def solve(factor: np.ndarray, readings: int) -> tuple[np.ndarray | None, float | None]:
    """Weights of all columns but the first that come closest to it, and the explained share of its squares.

    The weights are None if several sets are equally good.
    """
    target, meters = factor[:, 0], factor[:, 1:]
    scale = np.linalg.norm(meters, axis=0)
    scale[scale == 0] = 1
    weights, _, rank, _ = np.linalg.lstsq(meters / scale, target, rcond=np.finfo(float).eps * max(readings, meters.shape[1]))
    whole = target @ target
    rest = target - meters @ (weights / scale)
    return (weights / scale if rank == meters.shape[1] else None), (1 - rest @ rest / whole if whole else None)


def _factors(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: dict[int, tuple[int, np.ndarray]] = {}

    def send() -> pd.DataFrame:
        rows = [(building, n, factor.shape[1], factor.ravel()) for building, (n, factor) in held.items()]
        held.clear()
        return pd.DataFrame(rows, columns=["building_id", "n", "columns", "factor"])

    for batch in batches:
        for building, values in batch.groupby("building_id")["values"]:
            rows = np.stack(values.to_list())
            n, factor = held.get(building, (0, rows[:0]))
            held[building] = n + len(rows), reduced(np.vstack([factor, rows]))
        if sum(factor.size for _, factor in held.values()) > MOST_NUMBERS:
            yield send()
    yield send()


def _weights(group: pd.DataFrame) -> pd.DataFrame:
    columns = int(group["columns"].iloc[0])
    factor = np.zeros((0, columns))
    for part in group["factor"]:
        factor = reduced(np.vstack([factor, np.reshape(part, (-1, columns))]))
    weights, explained = solve(factor, n := int(group["n"].sum()))
    found = [None] * (columns - 1) if weights is None else weights.tolist()
    return pd.DataFrame([(group["building_id"].iloc[0], found, n, explained)], columns=["building_id", "weights", "readings", "explained"])


def meter_weights(readings: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per building and sub-meter, the weight with which the sub-meters best add up to the main meter.

    ``layouts`` has building_id and meters, the main meter first. Readings with a value that is
    missing or not finite are left out, as are buildings without sub-meters. Columns:
    building_id, meter, weight, readings, explained.
    """
    usable = readings.where((F.size("values") > 1) & F.forall("values", finite)).select("building_id", "values")
    factors = usable.mapInPandas(_factors, "building_id long, n long, columns int, factor array<double>")
    solved = factors.groupBy("building_id").applyInPandas(
        _weights, "building_id long, weights array<double>, readings long, explained double"
    )
    subs = F.slice("meters", 2, F.greatest(F.size("meters") - 1, F.lit(0)))
    named = join_dimension(solved, layouts.select("building_id", subs.alias("subs")), "building_id", "inner")
    pairs = F.arrays_zip(F.col("subs").alias("meter"), F.col("weights").alias("weight"))
    return named.select("building_id", F.inline(pairs), "readings", "explained")


# Workers need numpy and pandas, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
