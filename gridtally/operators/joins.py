"""Joins against dimension tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) shipped whole to every task. Layout and
# file-header rows are at most a few kilobytes, so this bounds a broadcast to
# a few hundred megabytes at worst; larger dimensions take a shuffle join,
# where adaptive execution splits skewed keys.
BROADCAST_MAX_ROWS = 200_000


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    on: str | list[str],
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``facts`` to a dimension table, broadcasting it only when it is small.

    For a dimension read from storage (such as the layout catalog): it is
    counted first, a cheap scan. Under the bound it is broadcast, so the fact
    side never shuffles and a hot key costs nothing extra; over the bound
    Spark plans a shuffle join and adaptive execution handles skew. Streaming
    plans get no adaptive execution, so the explicit check is what keeps a
    stream-static join from shuffling the stream.

    Dimensions derived from the facts themselves use a plain join instead:
    counting them would recompute their lineage, and adaptive execution turns
    the join into a broadcast once the shuffled side's measured size is under
    ``spark.sql.autoBroadcastJoinThreshold``.
    """
    if dim.isStreaming:
        return facts.join(dim, on, how)
    if dim.count() <= max_rows:
        return facts.join(F.broadcast(dim), on, how)
    return facts.join(dim, on, how)
