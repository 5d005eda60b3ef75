"""The live meter service on Structured Streaming.

Two branches read one message stream:

* history: decode against the layout catalog (a stream-static join), append
  valid readings to the history table partitioned by building and UTC date,
  and quarantine rejects with their reason. Both are native file sinks,
  whose commit log makes every micro-batch land exactly once.
* averages: main-meter values, a watermark, sliding windows and a mean per
  building, in append mode, so each closed window is emitted once. A
  ``foreachBatch`` writes the averages table and the output topic; each is
  written under its micro-batch id with dynamic partition overwrite, so a
  batch replayed after a failure replaces its own output instead of adding
  to it.

Each branch has its own checkpoint, so a restart resumes where it stopped. Several
services can share the history table, the averages table and the topic. A service
has an id, kept with its checkpoints, and writes under that id only.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridtally.operators.averages import (
    DEFAULT_WINDOW_SECONDS,
    average_lines,
    average_rows,
    main_meter_values,
    window_means,
)
from gridtally.operators.history import HISTORY_PARTITIONS, LIVE, history_rows, live_folder, read_live, spread_by_folder
from gridtally.operators.messages import conform_readings, decode_with_layout, reject_readings
from gridtally.sources import transport
from gridtally.sources.tables import read_or_empty

AVERAGES_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("building_id", T.LongType()),
        T.StructField("Gen_Avg", T.LongType()),
        T.StructField("service", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("service", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


@dataclass(frozen=True)
class ServicePaths:
    """Where the service keeps its outputs and checkpoints: under ``root`` unless a place is named."""

    root: str
    history_table: str | None = None
    averages_table: str | None = None
    output_topic: str | None = None
    broker: str | None = None  # Kafka servers that hold the output topic

    @property
    def history(self) -> str:
        return self.history_table or f"{self.root}/history"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def averages(self) -> str:
        return self.averages_table or f"{self.root}/averages"

    @property
    def topic(self) -> str:
        return self.output_topic or f"{self.root}/averages_topic"

    def checkpoint(self, branch: str) -> str:
        return f"{self.root}/_checkpoints/{branch}"


@dataclass(frozen=True)
class WindowSpec:
    """Window size, slide, time column and watermark delay of the averages."""

    size_seconds: float = DEFAULT_WINDOW_SECONDS
    slide_seconds: float | None = None
    time_column: str = "timestamp"
    delay: str = "0 seconds"


def service_id(spark: SparkSession, paths: ServicePaths) -> str:
    """The id of the service whose checkpoints lie under the root; a new one gets its id here."""
    place = paths.checkpoint("service")
    found = read_or_empty(spark, "id string", place).first()
    if found is None:
        spark.createDataFrame([(uuid.uuid4().hex,)], "id string").coalesce(1).write.parquet(place)
        found = spark.read.parquet(place).first()
    return found["id"]


def watermarked_values(messages: DataFrame, spec: WindowSpec) -> DataFrame:
    """Main-meter values with a time, under the event-time watermark."""
    values = main_meter_values(messages).where(F.col(spec.time_column).isNotNull())
    return values.withWatermark(spec.time_column, spec.delay)


def closed_window_means(messages: DataFrame, spec: WindowSpec) -> DataFrame:
    """Per building and window, the mean of main-meter values once the window closes."""
    return window_means(
        watermarked_values(messages, spec), spec.size_seconds, spec.slide_seconds, spec.time_column
    )


def _write_batch_partition(df: DataFrame, path: str, service: str, batch_id: int) -> None:
    (
        df.withColumn("service", F.lit(service))
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("service", "batch_id")
        .parquet(path)
    )


def averages_sink(averages_path: str, topic: str, broker: str | None = None, service: str = "batch"):
    """``foreachBatch`` function writing the averages table and the topic under a service's id.

    Without a ``broker`` the topic is a folder. A broker may get the lines of a
    micro-batch again if the service failed while it sent them.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rows = average_rows(batch).where(
                F.col("window_start").isNotNull() & F.col("building_id").isNotNull() & F.col("Gen_Avg").isNotNull()
            )
            _write_batch_partition(rows, averages_path, service, batch_id)
            lines = average_lines(batch).select(
                F.concat_ws("/", F.col("building_id").cast("string"), F.col("window_start").cast("string")).alias(
                    "message_id"
                ),
                F.current_timestamp().alias("publish_time"),
                F.encode(F.col("line"), "UTF-8").alias("value"),
            )
            if broker:
                transport.publish(lines, topic, fmt="kafka", **{"kafka.bootstrap.servers": broker})
            else:
                _write_batch_partition(lines, topic, service, batch_id)
        finally:
            batch.unpersist()

    return write


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_history_branch(messages: DataFrame, layouts: DataFrame, paths: ServicePaths, available_now: bool = True):
    """Start the history and rejects sinks; returns the two streaming queries."""
    spark = messages.sparkSession
    service = service_id(spark, paths)
    decoded = decode_with_layout(messages, layouts)
    history = (
        spread_by_folder(history_rows(conform_readings(decoded)))
        .writeStream.format("parquet")
        .partitionBy(*HISTORY_PARTITIONS)
        .option("path", live_folder(spark, f"{paths.history}/{LIVE}", service))
        .option("checkpointLocation", paths.checkpoint("history"))
        .outputMode("append")
    )
    rejects = (
        reject_readings(decoded)
        .writeStream.format("parquet")
        .option("path", live_folder(spark, paths.rejects, service))
        .option("checkpointLocation", paths.checkpoint("rejects"))
        .outputMode("append")
    )
    return [_trigger(history, available_now).start(), _trigger(rejects, available_now).start()]


def start_averages_branch(messages: DataFrame, spec: WindowSpec, paths: ServicePaths, available_now: bool = True):
    """Start the averages branch; returns its streaming query."""
    means = closed_window_means(messages, spec)
    service = service_id(messages.sparkSession, paths)
    writer = (
        means.writeStream.outputMode("append")
        .foreachBatch(averages_sink(paths.averages, paths.topic, paths.broker, service))
        .option("checkpointLocation", paths.checkpoint("averages"))
    )
    return _trigger(writer, available_now).start()


def run_to_end(queries) -> None:
    """Wait for available-now queries and surface the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def read_averages(spark: SparkSession, path: str) -> DataFrame:
    """The averages table (empty when no window has closed yet)."""
    return read_or_empty(spark, AVERAGES_SCHEMA, path).drop("service", "batch_id")


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return read_live(spark, REJECT_SCHEMA, path)


def read_topic_lines(spark: SparkSession, path: str) -> DataFrame:
    """The output topic as text lines."""
    topic = read_or_empty(spark, TOPIC_SCHEMA, path)
    return topic.select("message_id", "publish_time", F.col("value").cast("string").alias("line"))


def start_meter_service(
    messages: DataFrame,
    layouts: DataFrame,
    paths: ServicePaths,
    spec: WindowSpec = WindowSpec(),
    history: bool = True,
    averages: bool = True,
    available_now: bool = True,
) -> list:
    """Start the service over a message stream; returns its streaming queries.

    With ``available_now`` they end when caught up, otherwise they run until stopped.
    """
    queries = []
    if history:
        queries += start_history_branch(messages, layouts, paths, available_now)
    if averages:
        queries.append(start_averages_branch(messages, spec, paths, available_now))
    return queries


def run_meter_service(
    spark: SparkSession,
    messages: DataFrame,
    layouts: DataFrame,
    root: str,
    spec: WindowSpec = WindowSpec(),
    history: bool = True,
    averages: bool = True,
) -> ServicePaths:
    """Run the service over a message stream until it has caught up."""
    paths = ServicePaths(root)
    run_to_end(start_meter_service(messages, layouts, paths, spec, history, averages))
    return paths
