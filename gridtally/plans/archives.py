"""Jobs that prepare exports into archives and a catalog, and replay or backfill them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridtally.functions import parse_message_time, trim_field
from gridtally.operators import catalog as cat
from gridtally.operators import exports as ex
from gridtally.operators import history as hist
from gridtally.operators import messages as msg
from gridtally.operators.joins import join_dimension
from gridtally.plans.exports import METER_CATALOG_SQL, NORMALIZE_EXPORT_SQL, TYPED_EXPORT_SQL
from gridtally.plans.feed import CONFORM_READINGS_SQL, REJECT_READINGS_SQL, reject_readings
from gridtally.session import work_path
from gridtally.sources import archive, transport
from gridtally.sources.tables import read_export_lines, read_layouts, read_or_empty

log = logging.getLogger(__name__)

REPLAYED = "replayed"  # beside the readings of a history table: ids of messages recovered from quarantine


def prepare(spark: SparkSession, lines: DataFrame, out: str) -> dict[str, str]:
    """Archives, rejected-file report and catalog (table and JSON) under the new folder ``out``."""
    headers = ex.file_headers(lines)
    ex.header_errors(headers).write.parquet(f"{out}/rejected_files")
    archive.write_archives(ex.typed_export(lines, headers), f"{out}/archives", names=headers.where("accepted"))
    catalog = cat.meter_catalog(headers)
    archive.write_catalog(catalog, cat.catalog_to_layouts(catalog), f"{out}/catalog", f"{out}/catalog_json")
    return {
        "archives": f"{out}/archives",
        "rejected_files": f"{out}/rejected_files",
        "catalog": f"{out}/catalog",
        "catalog_json": f"{out}/catalog_json",
    }


def import_files(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Prepare export files under the new folder ``out`` and report what became of each.

    One row per file: path, accepted, bad_columns (header columns that name no
    meter), buildings in its header, and archived_rows, counted in the written
    archives. The last two are 0 for rejected files.
    """
    places = prepare(spark, lines, out)
    written = archive.read_archive_text(spark, places["archives"])
    archived = written.groupBy(F.col("archive").alias("path")).agg(
        F.count_if(~F.col("value").startswith("timestamp,") & (F.col("value") != "timestamp")).alias("archived_rows")
    )
    return (
        ex.file_headers(lines)
        .join(archived, "path", "left")
        .select(
            "path",
            "accepted",
            F.transform("error_columns", lambda e: e["header"]).alias("bad_columns"),
            F.when(F.col("accepted"), F.size(F.array_distinct("building_ids"))).otherwise(0).cast("long").alias("buildings"),
            F.coalesce("archived_rows", F.lit(0)).cast("long").alias("archived_rows"),
        )
    )


def _archive_content(spark: SparkSession, folder: str) -> DataFrame:
    rows = archive.read_archive_rows(archive.read_archive_text(spark, folder))
    return rows.select(F.col("archive").alias("path"), "timestamp", "values")


def prepare_export(spark: SparkSession, folder: str) -> DataFrame:
    """Raw exports into sorted gzip archives and a catalog; returns the archive content."""
    out = prepare(spark, read_export_lines(spark, folder), work_path(spark, "prepared"))
    return _archive_content(spark, out["archives"])


def write_csv_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write each file's typed export as a gzip comma archive and read it back."""
    out = work_path(spark, "archives")
    lines = read_export_lines(spark, folder)
    headers = ex.file_headers(lines)
    archive.write_archives(ex.typed_export(lines, headers), out, names=headers.where("accepted"))
    return _archive_content(spark, out)


def scan_csv_archive_rows(spark: SparkSession, archives: str) -> DataFrame:
    """Per-building readings from archives with prefixed or unprefixed headers."""
    rows = archive.read_archive_rows(archive.read_archive_text(spark, archives))
    return archive.split_archive_rows(rows).select("timestamp", "building_id", "values")


def catalog_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Store the export-derived catalog as a table and as JSON layouts; load the JSON back."""
    out = work_path(spark, "catalog")
    catalog = cat.meter_catalog(ex.file_headers(read_export_lines(spark, folder)))
    archive.write_catalog(catalog, cat.catalog_to_layouts(catalog), f"{out}/table", f"{out}/json")
    return cat.layouts_to_catalog(archive.read_layout_json(spark, f"{out}/json"))


def publish_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-publish the export's per-building message lines and read the topic back."""
    topic = work_path(spark, "readings_topic")
    lines = msg.encode_lines(ex.split_by_building(read_export_lines(spark, folder)))
    transport.publish(transport.as_messages(lines), topic)
    return transport.read_topic(spark, topic).select("value", "publish_time")


def publish_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Replay prepared archives onto the input topic, one message per building and time."""
    out = prepare(spark, read_export_lines(spark, folder), work_path(spark, "backfill"))
    readings = scan_csv_archive_rows(spark, out["archives"])
    topic = f"{out['archives']}_topic"
    transport.publish(transport.as_messages(msg.encode_lines(readings)), topic)
    sent = transport.read_topic(spark, topic)
    fields = F.split(F.col("value").cast("string"), ",", 3)
    return sent.select(
        trim_field(F.get(fields, 1)).try_cast("long").alias("building_id"),
        parse_message_time(F.get(fields, 0)).alias("timestamp"),
        "value",
    )


def conform_export_to_layouts(split: DataFrame, layouts: DataFrame) -> DataFrame:
    """Export rows re-bound to the registered layouts.

    Each layout meter takes the export column with the same meter name, NULL
    when the export lacks it. Rows of buildings without a usable layout
    (absent, or repeating a name) get ``usable = false``.
    """
    meters = msg.layout_meters(layouts)
    joined = join_dimension(split, meters, "building_id", "left")
    bound = F.transform(
        F.col("meters"),
        lambda m: F.get(F.col("values"), F.array_position(F.col("export_meters"), m).cast("int") - 1),
    )
    return joined.select(
        "timestamp",
        "building_id",
        F.when(F.col("layout_ok"), bound).alias("values"),
        F.coalesce(F.col("layout_ok"), F.lit(False)).alias("usable"),
    )


def backfill_from_exports(
    spark: SparkSession,
    lines: DataFrame,
    layouts: DataFrame,
    history_path: str,
    partition_by: tuple[str, ...] = hist.HISTORY_PARTITIONS,
) -> int:
    """Append exports to the history table under the registered layouts; returns rows skipped."""
    typed = ex.typed_export(lines)
    split = ex.split_typed(typed.withColumn("values", F.arrays_zip("values", "names"))).select(
        "timestamp",
        "building_id",
        F.transform("values", lambda z: z["values"]).alias("values"),
        F.transform("values", lambda z: F.regexp_replace(z["names"], r"^[0-9]+_", "")).alias("export_meters"),
    )
    counts = Observation()
    bound = conform_export_to_layouts(split, layouts).observe(counts, F.count_if(~F.col("usable")).alias("skipped"))
    hist.write_history(bound.where("usable"), history_path, partition_by)
    skipped = counts.get.get("skipped", 0)
    log.info("backfill skipped %d rows without a usable layout", skipped)
    return skipped


def backfill_history_from_export(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exports straight into a history table under the registered layouts."""
    path = work_path(spark, "backfill_history")
    backfill_from_exports(spark, read_export_lines(spark, folder), read_layouts(spark, folder), path)
    return hist.read_history(spark, path).select("timestamp", "building_id", "values")


def corrected_layouts(catalog: DataFrame, layouts: DataFrame) -> DataFrame:
    """Layouts by the export headers, and the registered ones of buildings without exports."""
    exported = cat.catalog_to_layouts(catalog).drop("source_columns")
    return exported.unionByName(layouts.select("building_id", "fields").join(exported, "building_id", "left_anti"))


def replay(spark: SparkSession, rejects: DataFrame, layouts: DataFrame, history_path: str, out: str) -> DataFrame:
    """Decode quarantined messages again and append those that are now valid to the history table.

    ``rejects`` has message_id, publish_time and value. The new folder ``out`` gets
    every message as decoded now; ``read_quarantine`` returns those still
    rejected, which are the input of the next replay. The history table remembers the
    ids of recovered messages, so those that are replayed again are left out. Returns the
    recovered readings.
    """
    replayed = f"{history_path}/{REPLAYED}"
    earlier = read_or_empty(spark, "message_id string", replayed)
    waiting = rejects.select("message_id", "publish_time", "value").join(earlier.distinct(), "message_id", "left_anti")
    msg.decode_with_layout(waiting, layouts).write.parquet(f"{out}/decoded")
    recovered = msg.conform_readings(spark.read.parquet(f"{out}/decoded"))
    hist.write_history(recovered, history_path)
    recovered.select("message_id").distinct().write.mode("append").parquet(replayed)
    return recovered


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Messages that a replay left rejected, with their present reason."""
    return msg.reject_readings(spark.read.parquet(f"{out}/decoded"))


def replay_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages that decode once the layouts follow the export headers."""
    root = work_path(spark, "replay")
    catalog = cat.meter_catalog(ex.file_headers(read_export_lines(spark, folder)))
    corrected_layouts(catalog, read_layouts(spark, folder)).write.parquet(f"{root}/layouts")
    layouts = spark.read.parquet(f"{root}/layouts")
    return replay(spark, reject_readings(spark, folder), layouts, f"{root}/history", f"{root}/quarantine")


# DuckDB statements of the archive and backfill results over meter_exports and meter_layouts.

WRITE_CSV_ARCHIVE_SQL = f"""
SELECT path, "timestamp", "values" FROM ({NORMALIZE_EXPORT_SQL}) n
"""

PREPARE_EXPORT_SQL = WRITE_CSV_ARCHIVE_SQL

CATALOG_ROUNDTRIP_SQL = METER_CATALOG_SQL

BACKFILL_HISTORY_FROM_EXPORT_SQL = f"""
WITH n AS ({TYPED_EXPORT_SQL}),
b AS (SELECT *, unnest(list_distinct(ids)) AS building_id FROM n),
s AS (
    SELECT "timestamp", building_id,
           list_transform(list_filter(range(len(ids)), lambda i: ids[i + 1] = building_id), lambda i: "values"[i + 1])
             AS v,
           list_transform(list_filter(range(len(ids)), lambda i: ids[i + 1] = building_id),
                          lambda i: regexp_replace(names[i + 1], '^[0-9]+_', '')) AS export_meters
    FROM b
),
l AS (SELECT building_id, list_transform(fields[3:], lambda x: x.name) AS meters FROM meter_layouts)
SELECT s."timestamp", s.building_id,
       list_transform(l.meters, lambda m: s.v[list_position(s.export_meters, m)]) AS "values"
FROM s JOIN l USING (building_id)
WHERE len(list_distinct(l.meters)) = len(l.meters)
"""

# The corrected layouts and the quarantine stand in for the tables of the same names.
REPLAY_REJECTS_SQL = f"""
WITH catalog AS ({METER_CATALOG_SQL}),
corrected AS MATERIALIZED (
    SELECT building_id,
           [{{'name': 'timestamp', 'type': 'TIMESTAMP', 'mode': 'REQUIRED'}},
            {{'name': 'building_id', 'type': 'INTEGER', 'mode': 'REQUIRED'}}]
           || list({{'name': meter, 'type': 'FLOAT', 'mode': 'NULLABLE'}} ORDER BY position) AS fields
    FROM catalog GROUP BY building_id
    UNION ALL
    SELECT building_id, fields FROM meter_layouts WHERE building_id NOT IN (SELECT building_id FROM catalog)
),
quarantine AS MATERIALIZED ({REJECT_READINGS_SQL})
SELECT * FROM (
    WITH meter_layouts AS (SELECT * FROM corrected), meter_messages AS (SELECT * FROM quarantine)
    {CONFORM_READINGS_SQL}
) r
"""
