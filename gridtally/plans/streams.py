"""Jobs that run the feed as a stream, and analyses of what a watermark keeps.

Streaming jobs read the message table with a file stream, run until they
have caught up (``availableNow``), and return what their sinks hold. Their
outputs and checkpoints live in a fresh folder under the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions import parse_message_time
from gridtally.operators import averages as avg
from gridtally.operators.history import read_history
from gridtally.operators.lateness import arrival_watermarks, final_watermark
from gridtally.plans.averages import MAIN_METER_VALUES_SQL, averages_sql, window_sql
from gridtally.plans.feed import CONFORM_READINGS_SQL, PARSED_MESSAGES_SQL
from gridtally.plans.exports import EXPORT_WINDOW_AVERAGES_SQL, export_window_averages
from gridtally.session import work_path
from gridtally.sources import transport
from gridtally.sources.tables import read_layouts, read_messages, stream_messages
from gridtally.streaming import jobs, monitor
from gridtally.streaming.panes import PANE_SCHEMA, tumbling_panes
from gridtally.streaming.service import (
    ServicePaths,
    WindowSpec,
    averages_sink,
    read_averages,
    read_topic_lines,
    run_meter_service,
    run_to_end,
    start_meter_service,
)


def read_message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The feed read as a stream, payloads decoded to text (NULL when not UTF-8)."""
    root = work_path(spark, "message_text")
    q = jobs.start_text_stream(stream_messages(spark, folder), f"{root}/out", f"{root}/_checkpoint")
    q.awaitTermination()
    return spark.read.schema("message_id string, publish_time timestamp, line string").parquet(f"{root}/out")


def _service(spark: SparkSession, folder: str, spec: WindowSpec, history: bool, averages: bool, name: str):
    return run_meter_service(
        spark,
        stream_messages(spark, folder),
        read_layouts(spark, folder),
        work_path(spark, name),
        spec,
        history=history,
        averages=averages,
    )


def finalized_averages(
    spark: SparkSession,
    folder: str,
    size_seconds: float = 300,
    time_column: str = "timestamp",
    delay: str = "0 seconds",
) -> DataFrame:
    """Averages emitted once per window when event time passes its end (append mode)."""
    paths = _service(spark, folder, WindowSpec(size_seconds, None, time_column, delay), False, True, "finalized")
    return read_averages(spark, paths.averages)


def averages_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The averages branch alone: closed-window averages in the table and lines on the topic."""
    paths = _service(spark, folder, WindowSpec(), False, True, "averages_stream")
    table = read_averages(spark, paths.averages)
    fields = F.split(F.col("line"), ",", -1)
    keyed = (
        read_topic_lines(spark, paths.topic)
        .select(
            "line",
            parse_message_time(F.get(fields, 0)).alias("window_start"),
            F.get(fields, 1).try_cast("long").alias("building_id"),
        )
        .dropDuplicates(["window_start", "building_id"])
    )
    return table.join(keyed, ["window_start", "building_id"], "left").select(
        "window_start", "building_id", "Gen_Avg", "line"
    )


def meter_service(spark: SparkSession, folder: str) -> DataFrame:
    """The live service: history, rejects, averages table and topic; returns the averages table."""
    paths = _service(spark, folder, WindowSpec(), True, True, "meter_service")
    return read_averages(spark, paths.averages)


def run_live_service(spark: SparkSession, folder: str, size_seconds: float = 300) -> DataFrame:
    """What a subscriber of the output topic has received when the live service has used up the feed.

    The history table, the averages table and the topic each have a place of their own.
    """
    places = ServicePaths(
        work_path(spark, "live_service"),
        history_table=work_path(spark, "live_history"),
        averages_table=work_path(spark, "live_averages"),
        output_topic=work_path(spark, "live_topic"),
    )
    messages = stream_messages(spark, folder)
    run_to_end(start_meter_service(messages, read_layouts(spark, folder), places, WindowSpec(size_seconds)))
    return avg.parse_average_lines(read_topic_lines(spark, places.topic))


def services_sharing_outputs(spark: SparkSession, folder: str, divide_at: str = "2017-11-27 00:00:00") -> DataFrame:
    """Two live services on one history table, averages table and topic; returns the averages table.

    The first has the messages published before ``divide_at`` (UTC), the second all others.
    The first is started again at the end and must find nothing left to do.
    """
    root = work_path(spark, "shared_outputs")
    layouts = read_layouts(spark, folder)
    first = F.col("publish_time") < F.lit(f"{divide_at}Z").cast("timestamp")

    def serve(name: str, share: Column) -> ServicePaths:
        places = ServicePaths(f"{root}/{name}", f"{root}/history", f"{root}/averages", f"{root}/topic")
        run_to_end(start_meter_service(stream_messages(spark, folder).where(share), layouts, places, WindowSpec(3600)))
        return places

    serve("first", first)
    serve("second", ~first)
    return read_averages(spark, serve("first", first).averages)


def live_against_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each live hourly average beside the building's exported averages at that time of day.

    The profiles of the exports are stored first, so a micro-batch only looks them up.
    """
    root = work_path(spark, "live_against_history")
    monitor.daily_profiles(export_window_averages(spark, folder)).write.parquet(f"{root}/profiles")
    live = monitor.live_against_profiles(
        stream_messages(spark, folder), spark.read.parquet(f"{root}/profiles"), WindowSpec(3600)
    )
    q = (
        live.writeStream.format("parquet")
        .option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(monitor.MONITOR_SCHEMA).parquet(f"{root}/out")


def history_load_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The history branch alone; returns the history table read back."""
    paths = _service(spark, folder, WindowSpec(), True, False, "history_stream")
    return read_history(spark, paths.history).select("timestamp", "building_id", "values")


def current_average_per_building(spark: SparkSession, folder: str) -> DataFrame:
    """Latest closed hourly average of each building, for a live display."""
    closed = finalized_averages(spark, folder, 3600)
    latest = closed.groupBy("building_id").agg(F.max(F.struct("window_start", "Gen_Avg")).alias("_l"))
    return latest.select("building_id", F.col("_l.window_start").alias("window_start"), F.col("_l.Gen_Avg").alias("Gen_Avg"))


def stream_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of rejected messages by reason over the streamed feed."""
    root = work_path(spark, "reject_counts")
    q = jobs.start_reject_counter(stream_messages(spark, folder), read_layouts(spark, folder), f"{root}/out", f"{root}/_checkpoint")
    q.awaitTermination()
    return jobs.latest_epoch(spark, f"{root}/out").select("reason", "rejected")


def reporting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of each building's readings, with half an hour of silence between them."""
    root = work_path(spark, "sessions")
    q = jobs.start_sessions(stream_messages(spark, folder), read_layouts(spark, folder), f"{root}/out", f"{root}/_checkpoint")
    q.awaitTermination()
    return jobs.latest_epoch(spark, f"{root}/out", jobs.SESSIONS)


def resent_message_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each re-sent message with the latest one that it repeats, found while the feed streams."""
    root = work_path(spark, "resent")
    q = jobs.start_repeated_messages(stream_messages(spark, folder), f"{root}/out", f"{root}/_checkpoint")
    q.awaitTermination()
    return jobs.read_repeated(spark, f"{root}/out")


def dedup_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Redeliveries dropped from the streamed feed: one row per message_id."""
    root = work_path(spark, "dedup")
    q = jobs.start_dedup(stream_messages(spark, folder), f"{root}/out", f"{root}/_checkpoint")
    q.awaitTermination()
    return spark.read.schema("message_id string, publish_time timestamp, value binary").parquet(f"{root}/out")


def processing_time_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute sliding averages keyed on the time the service processes each message."""
    root = work_path(spark, "processing_time")
    q = jobs.start_processing_time_averages(stream_messages(spark, folder), WindowSpec(), f"{root}/out", f"{root}/_checkpoint")
    q.awaitTermination()
    return jobs.latest_updates(spark, f"{root}/out")


def tumbling_averages_early_late(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly tumbling averages with early panes every two readings and late panes every four."""
    root = work_path(spark, "panes")
    panes = tumbling_panes(avg.main_meter_values(stream_messages(spark, folder)))
    q = (
        panes.writeStream.format("parquet")
        .option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(PANE_SCHEMA).parquet(f"{root}/out")


def _counted_windows(
    spark: SparkSession, folder: str, size: float, slide: float, delay_seconds: float
) -> tuple[DataFrame, DataFrame]:
    """Each main-meter value in each of its windows, marked with whether it counts, and the values."""
    values = avg.main_meter_values(read_messages(spark, folder)).where(F.col("timestamp").isNotNull())
    marked = arrival_watermarks(values, delay_seconds)
    windows = marked.select(
        "message_id",
        "building_id",
        "timestamp",
        "publish_time",
        "gen",
        "watermark",
        avg.window_of("timestamp", size, slide).alias("window"),
    )
    return windows.withColumn(
        "counts", F.col("watermark").isNull() | (F.col("window.end") > F.col("watermark"))
    ), values


def event_time_watermarked_averages(spark: SparkSession, folder: str, delay_seconds: float = 600) -> DataFrame:
    """Payload-time hourly averages as a publish-ordered stream with a watermark would emit them."""
    windows, values = _counted_windows(spark, folder, 3600, 1800, delay_seconds)
    means = (
        windows.where("counts")
        .groupBy(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "building_id")
        .agg(F.avg("gen").alias("mean"))
    )
    last = final_watermark(values, delay_seconds).first()["final_watermark"]
    closed = means.where(F.col("window_end") <= F.lit(last))
    return avg.average_rows(closed)


def dropped_late_readings(spark: SparkSession, folder: str, delay_seconds: float = 600) -> DataFrame:
    """Main-meter values that a publish-ordered watermarked stream drops from both windows.

    A value is dropped entirely when even its later window (the one starting
    at its time floored to the slide) ends at or before the watermark.
    """
    size_us, slide_us = 3600 * 1_000_000, 1800 * 1_000_000
    values = avg.main_meter_values(read_messages(spark, folder)).where(F.col("timestamp").isNotNull())
    marked = arrival_watermarks(values, delay_seconds)
    later_end = F.timestamp_micros(
        F.floor(F.unix_micros("timestamp") / F.lit(slide_us)).cast("long") * F.lit(slide_us) + F.lit(size_us)
    )
    return marked.where(F.col("watermark").isNotNull() & (later_end <= F.col("watermark"))).select(
        "message_id", "building_id", "timestamp", "publish_time", "gen"
    )


_WATERMARKED_VALUES_SQL = f"""
SELECT *, max("timestamp") OVER (ORDER BY publish_time
          RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) - INTERVAL 600 SECOND AS wm
FROM ({MAIN_METER_VALUES_SQL}) v WHERE "timestamp" IS NOT NULL
"""

EVENT_TIME_WATERMARKED_AVERAGES_SQL = f"""
WITH v AS ({_WATERMARKED_VALUES_SQL}),
w AS (
    SELECT building_id, gen, wm,
           make_timestamp((epoch_us("timestamp") // 1800000000 - k) * 1800000000) AS window_start
    FROM v, (VALUES (0), (1)) AS hop(k)
),
f AS (SELECT max("timestamp") - INTERVAL 600 SECOND AS final_wm FROM v)
SELECT window_start, building_id, CAST(round(avg(gen)) AS BIGINT) AS Gen_Avg
FROM w, f
WHERE (wm IS NULL OR window_start + INTERVAL 3600 SECOND > wm) AND window_start + INTERVAL 3600 SECOND <= final_wm
GROUP BY window_start, building_id
"""

DROPPED_LATE_READINGS_SQL = f"""
SELECT message_id, building_id, "timestamp", publish_time, gen FROM ({_WATERMARKED_VALUES_SQL}) v
WHERE wm IS NOT NULL AND make_timestamp((epoch_us("timestamp") // 1800000000) * 1800000000 + 3600000000) <= wm
"""


def write_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Append hourly averages to the averages table, replay the write, read the table back."""
    root = work_path(spark, "averages_table")
    means = avg.window_means(avg.main_meter_values(read_messages(spark, folder)), 3600, 1800)
    sink = averages_sink(f"{root}/averages", f"{root}/topic")
    sink(means, 0)
    sink(means, 0)
    return read_averages(spark, f"{root}/averages")


def publish_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish hourly average lines as UTF-8 messages and parse the topic back."""
    topic = work_path(spark, "averages_topic")
    lines = avg.average_lines(avg.window_means(avg.main_meter_values(read_messages(spark, folder)), 3600, 1800))
    transport.publish(transport.as_messages(lines), topic)
    text = transport.read_topic(spark, topic).select(F.col("value").cast("string").alias("line"))
    return avg.parse_average_lines(text)


# DuckDB statements of the closed-window results: windows whose end is at or
# before the largest payload time among main-meter values (delay 0).
def closed_averages_sql(size_seconds: int, slide_seconds: int) -> str:
    return f"""
WITH a AS ({averages_sql(size_seconds, slide_seconds)}),
x AS (SELECT max("timestamp") AS top FROM ({MAIN_METER_VALUES_SQL}) v)
SELECT window_start, building_id, Gen_Avg FROM a, x
WHERE window_start + INTERVAL {size_seconds} SECOND <= top
"""


FINALIZED_AVERAGES_SQL = closed_averages_sql(300, 150)
METER_SERVICE_SQL = FINALIZED_AVERAGES_SQL

CURRENT_AVERAGE_PER_BUILDING_SQL = f"""
SELECT building_id, max(window_start) AS window_start, arg_max(Gen_Avg, window_start) AS Gen_Avg
FROM ({closed_averages_sql(3600, 1800)}) c GROUP BY building_id
"""

WRITE_AVERAGES_SQL = averages_sql(3600, 1800)

RUN_LIVE_SERVICE_SQL = f"""
WITH x AS (SELECT max("timestamp") AS top FROM ({MAIN_METER_VALUES_SQL}) v)
SELECT window_start, building_id, avg(gen) AS mean FROM ({window_sql(300, 150)}) w, x
WHERE window_start + INTERVAL 300 SECOND <= top
GROUP BY window_start, building_id
"""

SERVICES_SHARING_OUTPUTS_SQL = " UNION ALL ".join(
    f"""
SELECT * FROM (
    WITH feed AS MATERIALIZED (SELECT * FROM meter_messages WHERE publish_time {side} TIMESTAMPTZ '2017-11-27 00:00:00+00')
    SELECT * FROM (WITH meter_messages AS (SELECT * FROM feed) SELECT * FROM ({closed_averages_sql(3600, 1800)}) a) b
) {name}"""
    for name, side in (("f", "<"), ("s", ">="))
)

REPORTING_SESSIONS_SQL = f"""
WITH r AS (
    SELECT building_id, "timestamp",
           epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER (PARTITION BY building_id ORDER BY "timestamp") < 1800000000
             AS joined
    FROM ({CONFORM_READINGS_SQL}) c
),
s AS (
    SELECT *, count(*) FILTER (WHERE joined IS NOT TRUE)
              OVER (PARTITION BY building_id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS session
    FROM r
)
SELECT building_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS readings
FROM s GROUP BY building_id, session
"""

RESENT_MESSAGE_PAIRS_SQL = f"""
WITH m AS (
    SELECT DISTINCT message_id, publish_time, value, bid FROM ({PARSED_MESSAGES_SQL}) p WHERE ts IS NOT NULL AND bid IS NOT NULL
)
SELECT l.message_id, CAST(l.publish_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS publish_time, l.bid AS building_id,
       arg_max(e.message_id, (e.publish_time, e.message_id)) AS earlier_id,
       CAST(max(e.publish_time) AT TIME ZONE 'UTC' AS TIMESTAMP) AS earlier_time
FROM m l JOIN m e ON l.value = e.value AND l.publish_time > e.publish_time
     AND l.publish_time <= e.publish_time + INTERVAL 86400 SECOND
GROUP BY ALL
"""

LIVE_AGAINST_HISTORY_SQL = f"""
WITH live AS ({closed_averages_sql(3600, 1800)}),
past AS ({EXPORT_WINDOW_AVERAGES_SQL}),
j AS (
    SELECT l.window_start, l.building_id, l.Gen_Avg, count(p.Gen_Avg) AS days, median(p.Gen_Avg) AS typical
    FROM live l LEFT JOIN past p
      ON p.building_id = l.building_id AND CAST(p.window_start AS TIME) = CAST(l.window_start AS TIME)
     AND p.window_start + INTERVAL 3600 SECOND <= l.window_start
    GROUP BY ALL
)
SELECT *, CASE WHEN typical <> 0 THEN Gen_Avg / typical END AS ratio FROM j
"""
