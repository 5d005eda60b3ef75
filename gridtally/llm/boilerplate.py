"""Removal of lines that a site repeats on many of its pages.

A line's ratio is the share of its site's pages that have it. Lines over the
ratio are boilerplate of that site (menus, notices, footers) and are dropped
there; the same line stays on sites where it is rare. A few pages tell little
about a ratio, so the lower end of its confidence interval is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 64
CONFIDENCE = 1.96  # standard deviations of a 95 % interval


def line_key(line: Column) -> Column:
    """128-bit digest of a line without the white space around it."""
    line = F.trim(F.regexp_replace(line, r"[\x09-\x0D]", " "))
    return F.struct(F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2"))


def lowest_ratio(count: Column, pages: Column) -> Column:
    """Lower end of the Wilson interval for the share of pages that have a line."""
    share, square = count / pages, F.lit(CONFIDENCE**2)
    spread = F.sqrt(share * (1 - share) / pages + square / (4 * pages * pages))
    return (share + square / (2 * pages) - CONFIDENCE * spread) / (1 + square / pages)


def site_boilerplate(pages: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """Per site, the keys of its boilerplate lines: ``site, boilerplate``.

    ``pages`` has the columns ``site`` and ``text``. A list has at most (lines
    per page of the site) / ``max_ratio`` keys.
    """
    keys = F.array_distinct(F.transform(F.split("text", "\n"), line_key))
    counts = pages.select("site", F.explode(keys).alias("key")).groupBy("site", "key").count()
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    return (
        counts.where((F.col("count") >= min_pages) & (F.col("key") != line_key(F.lit(""))))
        .join(totals, "site")
        .where(lowest_ratio(F.col("count"), F.col("pages").cast("double")) > max_ratio)
        .groupBy("site")
        .agg(F.collect_list("key").alias("boilerplate"))
    )


def drop_boilerplate(
    docs: DataFrame,
    max_ratio: float = 0.05,
    min_pages: int = 2,
    site_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with boilerplate lines removed from ``text_col``, and ``dropped_lines`` with their number.

    A line is boilerplate of a site if it is on at least ``min_pages`` pages and
    surely on more than ``max_ratio`` of them; copies within a page count once. Blank
    lines always stay. Every row is kept, also when all its lines go; a null
    text stays null. Rows without a site form one site. Other columns are kept,
    and an existing ``dropped_lines`` is replaced.
    """
    docs = docs.drop("dropped_lines")
    site = F.coalesce(F.col(site_col).cast("string"), F.lit("\0")).alias("site")
    found = site_boilerplate(docs.select(site, F.col(text_col).alias("text")), max_ratio, min_pages)
    # A busy site's pages are spread over tasks, each with a copy of its short list.
    found = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    whole_row = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind]
    salt = F.pmod(F.hash(*whole_row), F.lit(SALTS)).alias("salt")
    rows = docs.select(site, salt, F.struct("*").alias("row")).join(found, ["site", "salt"], "left")
    text = F.col("row")[text_col]
    lines = F.split(text, "\n")
    left = F.filter(lines, lambda line: ~F.array_contains("boilerplate", line_key(line)))
    rows = rows.withColumn("left", F.when(F.col("boilerplate").isNotNull(), left))
    columns = {c: F.col("row")[c] for c in docs.columns} | {text_col: F.coalesce(F.array_join("left", "\n"), text)}
    dropped = F.coalesce(F.size(lines) - F.size("left"), F.lit(0))
    return rows.select(*[v.alias(c) for c, v in columns.items()], dropped.alias("dropped_lines"))
