"""Prepare a folder of raw export files.

    python -m gridtally.prepare FILES OUTPUT

FILES is a folder or glob of semicolon exports. The new folder OUTPUT gets a
sorted gzip archive per accepted file (``archives``), the rejected files with
their reasons (``rejected_files``), the meter catalog as a table and as
JSON layouts (``catalog``, ``catalog_json``), and what became of each file
(``report``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from gridtally.plans.archives import import_files
from gridtally.session import configure
from gridtally.sources.exports import read_export_files


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m gridtally.prepare", description=__doc__.splitlines()[0])
    parser.add_argument("files", help="folder or glob of export files")
    parser.add_argument("output", help="new folder for the results")
    parser.add_argument("--base", help="leading part of the file paths to leave out of archive names")
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName("gridtally prepare").getOrCreate())
    report = import_files(spark, read_export_files(spark, args.files, args.base), args.output)
    report.write.parquet(f"{args.output}/report")


if __name__ == "__main__":
    main()
