"""Allow and block rules for URLs, matched by a sorted sweep over key intervals.

A rule names a host and the start of a path. It fits a URL if the URL's host
is that host or one of its subdomains, and the URL's path starts with the
rule's path. The longest fitting rule decides.

Hosts are turned around label by label (``www.example.net`` becomes
``net.example.www``) and followed by ``/`` and the path, so everything under
a rule is one interval of the sorted keys. A URL has one key for each of its
parent domains. The sorted keys of rules and URLs are cut into ranges; a rule
is copied into each range that its interval meets. In each range, one pass in
key order keeps the rules around the current key on a stack: a rule leaves it
as soon as a key no longer starts with the rule's key.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sampled keys for each cut between ranges. The sample only balances the
# ranges; results do not depend on it.
SAMPLES_PER_RANGE = 50

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEYED = "range int, key string, is_url int, host string, path string, verdict string"


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_key(host: str, path: str) -> str:
    return ".".join(reversed(host.split("."))) + "/" + path


def url_keys(host: str, path: str) -> Iterator[str]:
    """The URL's key under its host and under each parent domain."""
    labels = host.split(".")
    for k in range(len(labels)):
        yield rule_key(".".join(labels[k:]), path)


def _key_rules(cuts: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for host, path, verdict in zip(*(c.to_pylist() for c in batch.columns)):
                key = rule_key(host, path)
                # No character sorts after U+10FFFF, so this bounds all keys that start with the rule's.
                for part in range(bisect_right(cuts, key), bisect_right(cuts, key + "\U0010ffff") + 1):
                    out.append((part, key, 0, host, path, verdict))
            yield _batch(out, KEYED_ARROW)

    return run


def _key_urls(cuts: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(*(c.to_pylist() for c in batch.columns))
            yield _batch(
                [(bisect_right(cuts, key), key, 1, h, p, None) for h, p in pairs for key in url_keys(h, p)],
                KEYED_ARROW,
            )

    return run


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


KEYED_ARROW = pa.schema(
    [("range", pa.int32()), ("key", pa.string()), ("is_url", pa.int32())]
    + [(c, pa.string()) for c in ("host", "path", "verdict")]
)
MATCH_ARROW = pa.schema(
    [(c, pa.string()) for c in ("host", "path", "rule_host", "rule_path", "verdict")]
)


def _sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each URL key, the innermost rule around it. Expects rows sorted by range, key, is_url."""
    stack: list[tuple[str, str, str, str]] = []
    at = None
    for batch in batches:
        out = []
        for part, key, is_url, host, path, verdict in zip(*(c.to_pylist() for c in batch.columns)):
            if part != at:
                at, stack = part, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_url:
                stack.append((key, host, path, verdict))
            elif stack:
                out.append((host, path, *stack[-1][1:]))
        yield _batch(out, MATCH_ARROW)


def range_cuts(urls: DataFrame, ranges: int) -> list[str]:
    """Keys that cut the URLs into about equal ranges, from a bounded sample of URLs."""
    sample = urls.orderBy(F.xxhash64("host", "path")).limit(ranges * SAMPLES_PER_RANGE).collect()
    keys = sorted(key for host, path in sample for key in url_keys(host, path))
    return sorted({keys[len(keys) * k // ranges] for k in range(1, ranges)}) if keys else []


def judge_urls(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow", ranges: int | None = None
) -> DataFrame:
    """Every row of ``pages`` with the rule that decides on its URL.

    ``rules`` has the columns ``host, path, verdict``. Adds ``host``, ``path``,
    ``rule`` (host and path of the deciding rule, else null) and ``verdict``
    (the rule's, else ``default``); columns of ``pages`` with these names are
    replaced. Of two fitting rules of equal length the one with the longer
    host wins, and of equal rules with different verdicts ``block`` does.

    URLs that are null or have no ``://`` get an empty host and path and the
    default verdict. Rules without a host are ignored; a null path is empty.
    Repeated rows are each judged; an empty table gives an empty result.
    """
    spark = pages.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    url = F.col(url_col)
    added = ["host", "path", "rule", "verdict"]
    kept = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in added]).alias("row")
    pages = pages.select(url_host(url).alias("host"), url_path(url).alias("path"), kept)
    urls = pages.select("host", "path").distinct().where("host <> ''")
    cuts = range_cuts(urls, ranges)
    clean = (
        rules.where("host <> ''")
        .select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )
    keyed = clean.mapInArrow(_key_rules(cuts), KEYED).unionAll(urls.mapInArrow(_key_urls(cuts), KEYED))
    hits = (
        keyed.repartition(ranges, "range")
        .sortWithinPartitions("range", "key", "is_url")
        .mapInArrow(_sweep, "host string, path string, rule_host string, rule_path string, verdict string")
    )
    length = F.struct(F.length(F.concat("rule_host", "rule_path")), F.length("rule_host"))
    best = hits.groupBy("host", "path").agg(
        F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), length).alias("best")
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return pages.join(best, ["host", "path"], "left").select("row.*", "host", "path", "best.rule", verdict)
