"""Near-duplicate groups from 64-bit SimHash fingerprints.

A fingerprint has a bit set if over half of the text's word shingles have it
set in their hash. Two texts are linked if their fingerprints differ in at
most ``max_bits`` bits.

Fingerprints are cut into ``max_bits + 3`` blocks of bits. A linked pair agrees
on at least three whole blocks, so it meets in the bucket of those three blocks.
Copies collapse to one fingerprint first, and large buckets are cut further by
the bits in which they still differ. In each bucket a search from
fingerprint to fingerprint verifies the bit distance and returns only the
links that join a group together, never all pairs of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.components import components
from gridtally.session import work_path

SHARED_BLOCKS = 3
SHINGLES_AT_ONCE = 100_000
SEARCHED_AT_ONCE = 2_000


def fingerprint(text: bytes | None, words: int) -> int:
    """SimHash of a UTF-8 text over shingles of ``words`` words; 0 without words.

    Words are runs without ASCII white space, with A-Z in lower case. A text
    with fewer words is one shingle.
    """
    import xxhash

    found = (text or b"").lower().split()
    if not found:
        return 0
    whole = b" ".join(found)
    starts = np.cumsum([0] + [len(w) + 1 for w in found]).tolist()
    ends = starts[words:] or starts[-1:]
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(ends), SHINGLES_AT_ONCE):
        part = ends[k : k + SHINGLES_AT_ONCE]
        hashes = np.array(
            [xxhash.xxh64_intdigest(whole[a : b - 1], 42) for a, b in zip(starts[k:], part)], dtype="<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, words: int, text_col: str = "text", out_col: str = "simhash") -> DataFrame:
    """``docs`` with the fingerprint of ``text_col``, as a signed 64-bit integer, in place of the text."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, out_col)]
    docs = docs.select(*kept, F.col(text_col).cast("string").cast("binary").alias(out_col))
    schema = docs.withColumn(out_col, F.lit(0).cast("bigint")).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch.column(out_col)], dtype=np.uint64)
            yield batch.set_column(batch.num_columns - 1, out_col, pa.array(prints.view(np.int64)))

    return docs.mapInArrow(run, schema)


def block_masks(max_bits: int) -> list[int]:
    """Bit masks, as signed integers, of each choice of three blocks."""
    blocks = max_bits + SHARED_BLOCKS
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def bit_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of signed numbers it would count the absolute value


def group_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of a bucket that can be reached from one another."""
    links = []
    left = prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = bit_distance(left, at) <= max_bits
            links += [(int(at), int(x)) for x in left[near]]
            reached += list(left[near])
            left = left[~near]
    return links


def bucket_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Like ``group_links``, for buckets of any size.

    The bits in which a large bucket differs are cut into one block more than
    ``max_bits``, so a linked pair agrees on a whole block and meets again in a
    smaller bucket.
    """
    if len(prints) <= SEARCHED_AT_ONCE:
        return group_links(prints, max_bits)
    differing = int(np.bitwise_or.reduce(prints ^ prints[0])) % 2**64
    bits = [1 << k for k in range(64) if differing >> k & 1]
    links = []
    for block in range(max_bits + 1):
        mask = np.array([sum(bits[block :: max_bits + 1])], dtype=np.uint64).view(np.int64)[0]
        keys = prints & mask
        order = np.argsort(keys, kind="stable")
        for part in np.split(prints[order], np.flatnonzero(np.diff(keys[order])) + 1):
            if len(part) > 1:
                links += bucket_links(part, max_bits)
    return links


def _links_of_sorted(max_bits: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Expects rows sorted by mask and key; a bucket may continue in the next batch."""
        rest = np.empty((3, 0), dtype=np.int64)
        for batch in batches:
            rows = np.concatenate([rest, [c.to_numpy(zero_copy_only=False) for c in batch.columns]], axis=1)
            last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
            cut = last[-1] + 1 if len(last) else 0
            rest = rows[:, cut:]
            yield links_of(rows[:, :cut])
        yield links_of(rest)

    def links_of(rows: np.ndarray) -> pa.RecordBatch:
        new = np.flatnonzero((np.diff(rows[:2], axis=1) != 0).any(axis=0)) + 1
        starts = np.concatenate([[0], new, [rows.shape[1]]]).astype(np.int64)
        sizes = np.diff(starts)
        prints = rows[2]
        two = starts[:-1][sizes == 2]
        two = two[bit_distance(prints[two], prints[two + 1]) <= max_bits]
        links = list(zip(prints[two].tolist(), prints[two + 1].tolist()))
        for k in np.flatnonzero(sizes > 2):
            links += bucket_links(prints[starts[k] : starts[k + 1]], max_bits)
        a, b = zip(*links) if links else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def simhash_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between the distinct fingerprints in column ``simhash``.

    Fingerprints are connected by these links exactly if they are connected by
    steps of at most ``max_bits`` bits.
    """
    buckets = prints.select(
        "simhash", F.posexplode(F.array(*[F.lit(m).cast("bigint") for m in block_masks(max_bits)])).alias("mask", "bits")
    ).select(F.col("mask").cast("bigint").alias("mask"), F.col("simhash").bitwiseAND(F.col("bits")).alias("key"), "simhash")
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        buckets.repartition(partitions, "mask", "key")
        .sortWithinPartitions("mask", "key")
        .mapInArrow(_links_of_sorted(max_bits), "a bigint, b bigint")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row of ``docs`` with ``simhash`` and ``component_id`` in place of the text.

    ``component_id`` is the smallest id among all texts that can be reached by
    links, the row's own included. Texts without words have fingerprint 0 and
    are linked like any other. Repeated rows share a component, a row without
    an id gets the component of its fingerprint (null if no text in it has an
    id), and an empty table gives an empty result. Other columns are kept;
    columns of ``docs`` with the added names are replaced.
    """
    spark = docs.sparkSession
    path = work_path(spark, "simhash")
    with_fingerprints(docs.drop("component_id"), words, text_col).write.parquet(path)
    rows = spark.read.parquet(path)
    first = rows.groupBy("simhash").agg(F.min(id_col).alias("first_id"))
    links = simhash_links(first.select("simhash"), max_bits)
    # Fingerprints are never null, so texts without an id link others too.
    groups = first.join(components(links).withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component")
    )
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(groups.join(smallest, "component").select("simhash", "component_id"), "simhash")


def first_of_groups(
    docs: DataFrame, words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of each near-duplicate group of ``docs``, with all its columns.

    The row with the smallest id stays, one without an id only if no row of its
    group has any. Rows are told apart by a number of their own: of repeated
    rows one stays, and different texts that share an id are judged one by one.
    Texts without words are copies of one another.
    """
    path = work_path(docs.sparkSession, "numbered")
    docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")).write.parquet(path)
    numbered = docs.sparkSession.read.parquet(path)
    texts = numbered.select("number", F.col("row")[id_col].alias("id"), F.col("row")[text_col].alias("text"))
    groups = near_duplicates(texts, words, max_bits, id_col="number")
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "number")
    first = groups.groupBy("component_id").agg(F.min(order).alias("first"))
    return numbered.join(first.select("first.number"), "number", "left_semi").select("row.*")
