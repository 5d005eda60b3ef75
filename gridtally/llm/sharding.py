"""Training shards that all have the mixture of the whole corpus.

Rows are put in a seeded random order within each source. The row of rank r
among n gets the fraction (r - 1/2) / n, so sorting all rows by fraction
interleaves the sources in proportion to their sizes. Cutting that order into
equal runs gives every shard the same mixture, and row counts that differ by
at most one.

No source or shard is ever sorted in one task: ranks are counted inside
blocks of bounded size, and block offsets come from small count tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 50_000


def _offsets(counts: DataFrame, block: str, within: list[str]) -> DataFrame:
    """Adds ``before``, the rows in earlier blocks, and ``total`` to block counts."""
    group = Window.partitionBy(*within)
    earlier = group.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        *within,
        block,
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"),
        F.sum("count").over(group).alias("total"),
    )


def interleaved_shards(
    docs: DataFrame,
    shards: int,
    source_col: str = "source",
    seed: int = 17,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Every row of ``docs`` with its ``shard`` (from 0) and ``slot`` in it (gapless from 0).

    All columns are kept; existing columns named ``shard`` or ``slot`` are
    replaced. Only the columns given travel through the shuffles, so pass the
    text along only if the shards are to be written.

    The order within a source is by a seeded hash of the whole row (columns that
    hold maps aside), so rows without an id, or with one that others have too,
    are spread like all others and keep their place when a lost task is
    repeated. Which of two fully equal rows comes first does not matter. Rows
    without a source form one source. Fewer
    rows than shards leave some shards empty, and an empty table gives an
    empty result.
    """
    docs = docs.drop("shard", "slot")
    rows = docs.count()
    blocks = max(1, -(-rows // block_rows))
    whole_row = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind]
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *whole_row), 1)
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("\0")).alias("stratum"),
        order.alias("order"),
        F.xxhash64(F.lit(seed + 1), *whole_row).alias("tie"),
    ).withColumn("block", F.least(F.floor(F.col("order") / F.lit(float(2**63)) * blocks), F.lit(blocks - 1)))

    counts = _offsets(keyed.groupBy("stratum", "block").count(), "block", ["stratum"])
    in_block = Window.partitionBy("stratum", "block").orderBy("order", "tie")
    ranked = (
        keyed.join(counts, ["stratum", "block"])
        .withColumn("rank", F.row_number().over(in_block) + F.col("before"))
        .withColumn("fraction", (F.col("rank") - 0.5) / F.col("total"))
        .select("row", "stratum", "rank", "fraction")
        .withColumn("stretch", F.floor(F.col("fraction") * blocks))
    )

    stretches = _offsets(ranked.groupBy("stretch").count().withColumn("all", F.lit(1)), "stretch", ["all"])
    in_stretch = Window.partitionBy("stretch").orderBy("fraction", "stratum", "rank")
    place = ranked.join(stretches.select("stretch", "before"), "stretch").withColumn(
        "place", F.row_number().over(in_stretch) + F.col("before") - 1
    )
    return (
        place.withColumn("shard", F.expr(f"cast(place * {shards} div {max(rows, 1)} as int)"))
        .withColumn("slot", F.expr(f"place - (cast(shard as bigint) * {rows} + {shards - 1}) div {shards}"))
        .select("row.*", "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as its own folder ``shard=N``, one file in slot order."""
    files = sharded.select("shard").distinct().count()
    (
        sharded.repartition(max(1, files), "shard")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
