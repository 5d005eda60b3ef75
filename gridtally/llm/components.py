"""Connected components of a link table, by rounds of star contraction.

Each round points every node at the smallest node among its neighbours, first
from the side of the larger ones, then from the side of the smaller ones. Long
chains shorten by a constant factor a round, and when nothing changes every
node points at the smallest node of its component. Rounds are written to the
session's shared work folder, so a lost executor costs no earlier round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.session import work_path


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links`` (columns ``a, b``) but the smallest of each component.

    ``component`` is the smallest node that can be reached. Links may repeat
    and have either direction; links of a node to itself, and links with a
    null end, are ignored.
    """
    spark = links.sparkSession
    root = work_path(spark, "components")
    schema = links.select("a", "b").schema
    links, before, turn = links.select("a", "b").where("a <> b"), None, 0
    while True:
        path = f"{root}/{turn}"
        (_small_star(_large_star(links)) if turn else links.distinct()).write.parquet(path)
        links = spark.read.schema(schema).parquet(path)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if turn and now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, turn = now, turn + 1


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionAll(smallest.select("a", F.col("low").alias("b"))).distinct()
