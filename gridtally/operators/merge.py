"""Keyed upserts into a Parquet history without a table format.

The merged table is partitioned by UTC date and keeps one row
per ``(building_id, timestamp)``: the one with the largest
``(publish_time, message_id)``. A merge touches only the partitions that the
incoming rows fall in:

A first load writes the reduced rows straight into the table. Later loads:

1. the incoming rows are reduced to the winner per key (map-side combine);
2. each affected partition is rebuilt from its old rows and the incoming
   winners, reduced again, and written to a staging folder of this merge;
3. the staged partitions replace the table's partitions with dynamic
   partition overwrite.

Taking the maximum is associative and commutative, so merging in any order
or in several batches gives the same rows, and replaying a merge changes
nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridtally.functions import utc_date
from gridtally.operators.history import latest_per_slot

MERGED_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("values", T.ArrayType(T.DoubleType())),
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("building_id", T.LongType()),
        T.StructField("reading_date", T.DateType()),
    ]
)

_PARTS = ["reading_date"]


def _existing(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.schema(MERGED_SCHEMA).parquet(f"{table}/current")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_latest(spark: SparkSession, readings: DataFrame, table: str) -> None:
    """Upsert readings (message_id, publish_time, timestamp, building_id, values)."""
    incoming = latest_per_slot(readings).withColumn("reading_date", utc_date(F.col("timestamp")))
    existing = _existing(spark, table)
    if existing is None:
        incoming.write.partitionBy(*_PARTS).parquet(f"{table}/current")
        return
    staged_path = f"{table}/_staging/{uuid.uuid4().hex}"
    incoming.write.parquet(f"{staged_path}/incoming")
    staged_in = spark.read.schema(MERGED_SCHEMA).parquet(f"{staged_path}/incoming")
    touched = staged_in.select(*_PARTS).distinct()
    old = existing.join(touched, _PARTS, "left_semi")
    cols = ["message_id", "publish_time", "timestamp", "building_id", "values"]
    rebuilt = latest_per_slot(old.select(*cols).unionByName(staged_in.select(*cols))).withColumn(
        "reading_date", utc_date(F.col("timestamp"))
    )
    rebuilt.write.partitionBy(*_PARTS).parquet(f"{staged_path}/rebuilt")
    (
        spark.read.schema(MERGED_SCHEMA)
        .parquet(f"{staged_path}/rebuilt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*_PARTS)
        .parquet(f"{table}/current")
    )


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The merged history: building_id, timestamp, values, message_id, publish_time."""
    existing = _existing(spark, table)
    if existing is None:
        existing = spark.createDataFrame([], MERGED_SCHEMA)
    return existing.select("building_id", "timestamp", "values", "message_id", "publish_time")
