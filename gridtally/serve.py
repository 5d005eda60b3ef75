"""Run the live meter service on a topic.

    python -m gridtally.serve TOPIC LAYOUTS ROOT [--window 3600] [--slide 1800]

TOPIC is a folder of messages (with --broker, a Kafka topic) and LAYOUTS the Parquet table of registered
layouts. Checkpoints go under ROOT, and so do the outputs that are not given a
place of their own. The service runs until it is stopped or one of its queries
fails; a new start with the same ROOT goes on where it ended.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from gridtally.operators.averages import DEFAULT_WINDOW_SECONDS
from gridtally.session import configure
from gridtally.sources.tables import LAYOUT_SCHEMA
from gridtally.sources.transport import stream_topic
from gridtally.streaming.service import ServicePaths, WindowSpec, run_to_end, start_meter_service


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m gridtally.serve", description=__doc__.splitlines()[0])
    parser.add_argument("topic", help="folder of incoming messages")
    parser.add_argument("layouts", help="Parquet table of registered layouts")
    parser.add_argument("root", help="folder for checkpoints and outputs")
    parser.add_argument("--history", help="history table")
    parser.add_argument("--averages", help="averages table")
    parser.add_argument("--output-topic", help="topic of average messages")
    parser.add_argument("--broker", help="Kafka servers of both topics; without it topics are folders")
    parser.add_argument("--window", type=float, default=DEFAULT_WINDOW_SECONDS, help="window size in seconds")
    parser.add_argument("--slide", type=float, help="seconds between windows (default half the window)")
    parser.add_argument("--delay", default="0 seconds", help="how long a window waits for late readings")
    parser.add_argument("--once", action="store_true", help="stop when all messages are read")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName("gridtally serve").getOrCreate())
    kafka = {"fmt": "kafka", "kafka.bootstrap.servers": args.broker, "startingOffsets": "earliest"}
    queries = start_meter_service(
        stream_topic(spark, args.topic, **(kafka if args.broker else {})),
        spark.read.schema(LAYOUT_SCHEMA).parquet(args.layouts),
        ServicePaths(args.root, args.history, args.averages, args.output_topic, args.broker),
        WindowSpec(args.window, args.slide, delay=args.delay),
        available_now=args.once,
    )
    try:
        if not args.once:
            spark.streams.awaitAnyTermination()
        run_to_end(queries)
    finally:
        for query in queries:
            query.stop()


if __name__ == "__main__":
    main()
