"""Readers of the three input tables.

``meter_messages``  message_id string, publish_time timestamp, value binary
``meter_layouts``   building_id bigint, fields array<struct<name,type,mode>>
``meter_exports``   path string, line_no bigint, line string

Each reader takes the folder that holds ``<name>.parquet``. Parquet scans
push filters and prune columns, so callers select only what they need.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

FIELD_TYPE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("mode", T.StringType()),
    ]
)

LAYOUT_SCHEMA = T.StructType(
    [
        T.StructField("building_id", T.LongType()),
        T.StructField("fields", T.ArrayType(FIELD_TYPE)),
    ]
)

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_or_empty(spark: SparkSession, schema: T.StructType | str, path: str) -> DataFrame:
    """A Parquet table, without rows if nothing has been written to ``path`` yet; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def spread_scan(df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer partitions than the session has cores.

    A table stored as one large row group scans as one or two tasks; spreading
    it lets parsing use every core. Inputs of many files already have more
    partitions than cores and are returned unchanged, so on a cluster this
    adds nothing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered message feed as a batch table."""
    return spread_scan(spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(folder, "meter_messages")))


def read_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """The registered layout of each building."""
    return spark.read.schema(LAYOUT_SCHEMA).parquet(table_path(folder, "meter_layouts"))


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export files, one row per text line."""
    return spread_scan(spark.read.schema(EXPORT_LINE_SCHEMA).parquet(table_path(folder, "meter_exports")))


def stream_messages(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message table of a folder read as a file stream.

    A file stream needs a folder or a glob, so the table is named by a glob
    that matches both a single Parquet file and a folder of part files.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(folder, "meter_messages") + "*")


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once and read back, for jobs that go over it several times."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
