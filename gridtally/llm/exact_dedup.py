"""Exact deduplication of texts that stays balanced under huge groups of copies.

Copies are combined in three steps, and each one groups by the digest and the
full normalised text, so a digest collision never merges different texts:

1. within each map task (Spark's partial aggregation),
2. within each (digest, salt) group, which spreads a hot text over ``salts``
   tasks,
3. over the one winner per salt that is left.

Everything is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 32


def normalised_text(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """One row per distinct normalised text: ``text_sha256, keep_id, group_size``."""
    text = normalised_text(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", "text", F.xxhash64("text").alias("digest"), F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt")
    )
    salted = rows.groupBy("digest", "salt", "text").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    winners = salted.groupBy("digest", "text").agg(F.min("id").alias("keep_id"), F.sum("n").alias("group_size"))
    return winners.select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """Every row of ``docs`` with the row that stays in its place.

    Adds ``keep_id`` (smallest id with the same normalised text),
    ``group_size`` (rows with that text), ``kept`` and ``text_sha256``, and
    drops the text column. Other columns are kept; columns of ``docs`` with
    one of the added names are replaced.

    Null and empty texts are equal. Rows that repeat an id are one document:
    all of them are kept or dropped together. A row without an id is kept only
    if none of its copies has an id. An empty table gives an empty result.
    """
    added = ["text_sha256", "keep_id", "group_size", "kept"]
    rows = docs.withColumn("text_sha256", F.sha2(normalised_text(F.col(text_col)), 256))
    rows = rows.drop(text_col, *added[1:])
    joined = rows.join(text_groups(docs, id_col, text_col, salts), "text_sha256", "left")
    return joined.withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))
