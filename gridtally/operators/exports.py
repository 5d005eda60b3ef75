"""Vendor exports: semicolon files with their own headers.

An export arrives as rows of ``path, line_no, line``. Line 1 of each path is
its header: ``Timestamp`` and then, per building, ``<id>_Main Meter_Active
energy`` followed by its ``<id>_Sub Meter Id<n>_Active energy`` columns.

All header work happens once per file on the header arrays (higher-order
functions, no explode), and data lines are joined to that per-file metadata.
The metadata is one row per file, so the join broadcasts it when its size
allows and otherwise shuffles with adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions import epoch_slot, parse_decimal, parse_iso_offset_time

# Header column of a building's main meter and of one of its sub-meters.
MAIN_METER_PATTERN = r"^[0-9]+_Main Meter_Active energy\z"
SUB_METER_PATTERN = r"^[0-9]+_Sub Meter Id[0-9]+_Active energy\z"

# Characters counted as white space around an export cell.
CELL_BLANKS = " \t\r\n\u000b\u000c\u00a0"


def strip_cr(c: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(c, "\r\\z", "")


def strip_bom(c: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(c, "^\ufeff", "")


def _is_meter_column(c: Column) -> Column:
    return c.rlike(MAIN_METER_PATTERN) | c.rlike(SUB_METER_PATTERN)


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: header text, fields and the meter metadata derived from them.

    Columns: path, header_text, header_fields, accepted (no unknown column),
    error_columns (array of struct<column_index, header>), building_ids,
    meters (Gen / Sub_<n> per column but Timestamp), names (<id>_Gen,
    <id>_Sub_<n>), spans (per building in header order: its id and the
    1-based column indexes of its meters).
    """
    # Spark does not move filters past explode, so it parses no data line as a header.
    header = lines.where(F.col("line_no") == 1).select(
        "path", F.explode(F.array(strip_bom(strip_cr(F.col("line"))))).alias("header_text")
    )
    fields = F.split(F.col("header_text"), ";", -1)
    cols = F.when(F.get("header_fields", F.lit(0)) != "Timestamp", F.col("header_fields")).otherwise(
        F.slice("header_fields", 2, F.greatest(F.size("header_fields") - 1, F.lit(0)))
    )
    indexed = F.transform(F.col("header_fields"), lambda c, i: F.struct((i + 1).alias("column_index"), c.alias("header")))
    errors = F.filter(
        indexed,
        lambda s: ~_is_meter_column(s["header"]) & ((s["column_index"] > 1) | (s["header"] != F.lit("Timestamp"))),
    )
    ids = F.transform(F.col("meter_columns"), lambda c: F.regexp_extract(c, r"^([0-9]+)_", 1).try_cast("long"))
    meters = F.transform(
        F.col("meter_columns"),
        lambda c: F.when(c.rlike(MAIN_METER_PATTERN), F.lit("Gen")).when(
            c.rlike(SUB_METER_PATTERN), F.concat(F.lit("Sub_"), F.regexp_extract(c, r"Sub Meter Id([0-9]+)_", 1))
        ),
    )
    names = F.transform(
        F.arrays_zip(F.col("building_ids").alias("b"), F.col("meters").alias("m")),
        lambda z: F.concat(z["b"].cast("string"), F.lit("_"), z["m"]),
    )
    spans = F.transform(
        F.array_distinct(F.col("building_ids")),
        lambda b: F.struct(
            b.alias("building_id"),
            F.filter(F.sequence(F.lit(1), F.size("building_ids")), lambda i: F.get(F.col("building_ids"), i - 1) == b).alias(
                "columns"
            ),
        ),
    )
    return (
        header.withColumn("header_fields", fields)
        .withColumn("meter_columns", cols)
        .withColumn("error_columns", errors)
        .withColumn("accepted", F.size("error_columns") == 0)
        .withColumn("building_ids", ids)
        .withColumn("meters", meters)
        .withColumn("names", names)
        .withColumn("spans", spans)
    )


def header_errors(headers: DataFrame) -> DataFrame:
    """One row per header column that names no known meter: path, column_index, header."""
    return headers.select("path", F.inline("error_columns")).select(
        "path", F.col("column_index").cast("int").alias("column_index"), "header"
    )


def scan_wide_export(lines: DataFrame) -> DataFrame:
    """Data lines of every export as text, with their file's header.

    Drops line 1, empty lines and copies of the header; keeps cells exactly as
    written (after one trailing CR is dropped). Files with unknown columns are
    read too.
    """
    headers = file_headers(lines).select(
        "path", "header_text", F.slice("header_fields", 2, F.greatest(F.size("header_fields") - 1, F.lit(0))).alias("header")
    )
    body = lines.where(F.col("line_no") > 1).withColumn("_text", strip_cr(F.col("line")))
    joined = body.join(headers, "path", "inner")
    kept = joined.where((F.col("_text") != F.lit("")) & (F.col("_text") != F.col("header_text")))
    cells = F.split(F.col("_text"), ";", -1)
    return kept.select(
        "path",
        "line_no",
        F.get(cells, 0).alias("time"),
        F.slice(cells, 2, F.greatest(F.size(cells) - 1, F.lit(0))).alias("cells"),
        "header",
    )


def _data_lines(lines: DataFrame) -> DataFrame:
    """Lines whose first field is an ISO 8601 time with offset, split into cells."""
    text = strip_cr(F.col("line"))
    cells = F.split(text, ";", -1)
    return lines.select(
        "path",
        "line_no",
        parse_iso_offset_time(F.trim(F.get(cells, 0))).alias("timestamp"),
        cells.alias("_cells"),
    ).where(F.col("timestamp").isNotNull())


def typed_export(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data lines of accepted files as instants and doubles, with file metadata.

    Columns: path, line_no, timestamp, names, values, spans. A cell is read as
    a decimal after trimming white space, else NULL (blank, ``n/a``, ``-``,
    or missing on a cut-short line); cells beyond the header are ignored.
    """
    if headers is None:
        headers = file_headers(lines)
    before = (F.size("header_fields") - F.size("meter_columns")).alias("_before")
    meta = headers.where("accepted").select("path", "names", "spans", before)
    joined = _data_lines(lines).join(meta, "path", "inner")
    values = F.transform(
        F.sequence(F.lit(1), F.size("names")),
        lambda i: parse_decimal(F.trim(F.get(F.col("_cells"), i - 1 + F.col("_before")), F.lit(CELL_BLANKS))),
    )
    return joined.select(
        "path",
        "line_no",
        "timestamp",
        "names",
        F.when(F.size("names") > 0, values).otherwise(F.array().cast("array<double>")).alias("values"),
        "spans",
    )


def normalize_export(lines: DataFrame) -> DataFrame:
    """The typed export: path, line_no, timestamp, names, values."""
    return typed_export(lines).drop("spans")


def split_typed(typed: DataFrame) -> DataFrame:
    """One row per typed export row and header building: path, line_no, timestamp, building_id, values."""
    per_building = F.transform(
        F.col("spans"),
        lambda s: F.struct(
            s["building_id"].alias("building_id"),
            F.transform(s["columns"], lambda i: F.get(F.col("values"), i - 1)).alias("values"),
        ),
    )
    return typed.select("path", "line_no", "timestamp", F.inline(per_building))


def split_by_building(lines: DataFrame) -> DataFrame:
    """Split every wide export row into one row per building of its header."""
    return split_typed(typed_export(lines))


def file_profile(lines: DataFrame) -> DataFrame:
    """Per file: line counts, header copies, blanks, CRLF, time range, repeated times."""
    headers = file_headers(lines).select("path", "header_text")
    text = strip_cr(F.col("line"))
    cells = F.split(text, ";", -1)
    marked = lines.join(headers, "path", "left").select(
        "path",
        F.col("line").endswith("\r").alias("_crlf"),
        (text == F.lit("")).alias("_empty"),
        ((F.col("line_no") > 1) & (strip_bom(text) == F.col("header_text"))).alias("_header_copy"),
        parse_iso_offset_time(F.trim(F.get(cells, 0))).alias("_time"),
    )
    profile = marked.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("_time").alias("data_lines"),
        F.count(F.when(F.col("_header_copy"), 1)).alias("header_copies"),
        F.count(F.when(F.col("_empty"), 1)).alias("empty_lines"),
        F.max(F.col("_crlf").cast("int")).cast("boolean").alias("crlf"),
        F.min("_time").alias("first_time"),
        F.max("_time").alias("last_time"),
        F.count_distinct("_time").alias("_distinct_times"),
    )
    return profile.select(
        "path",
        "lines",
        "data_lines",
        "header_copies",
        "empty_lines",
        "crlf",
        "first_time",
        "last_time",
        (F.col("data_lines") - F.col("_distinct_times")).alias("repeated_times"),
    )


def chronological_positions(typed: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """1-based rank of each row by (timestamp, line_no) within its path.

    A plain window over the whole path would put every row of a file in one
    task. Instead rows are bucketed by time, and each row's position is its rank
    inside the bucket plus the rows of earlier buckets. Bucket sizes and ranks come
    from the same shuffled rows, so the exports are parsed once.
    """
    rows = typed.select("path", "line_no", "timestamp", epoch_slot(F.col("timestamp"), bucket_seconds).alias("_bucket"))
    rows = rows.repartition("path", "_bucket")
    # Both sides read the same columns, and the left join adds no filter to one of them,
    # so Spark shuffles the rows once.
    sizes = rows.groupBy("path", "_bucket").agg(F.count("line_no").alias("_n"), F.min("timestamp").alias("_first"))
    earlier = Window.partitionBy("path").orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("path", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy("path", "_bucket").orderBy("timestamp", "line_no"))
    ranked = rows.withColumn("_rank", rank).join(offsets, ["path", "_bucket"], "left")
    return ranked.select(
        "path", "line_no", "timestamp", (F.col("_offset") + F.col("_rank")).cast("long").alias("position")
    )
