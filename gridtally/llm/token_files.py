"""Token ids of a corpus in Parquet files made for selective reads.

Documents are written in ascending id order, as one list of 32-bit ids each,
ended by an end id. Lists are dictionary encoded and the plain numbers delta
encoded, in row groups and pages of set sizes with page indexes, so a reader
that wants a few documents or only the counts skips the rest. Each row also
has the number of its file and the count of ids before it in that file, so the
position of a document in the whole id sequence follows from the files' totals.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.llm.bpe import id_lists
from gridtally.llm.words import SPLIT_PATTERN, text_slices

CHARS_PER_FILE = 64_000_000
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
}


def byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, and the other bytes, in
    order, are the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + k) for k, b in enumerate(others)}


def library_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """Encodes a text with a tokenizer file, as little-endian unsigned 32-bit ids.

    The merges of the file run in tiktoken, which gives the same ids as the tokenizers
    library in a third of the time. It refuses texts with very long runs of white
    space, which the tokenizers library then encodes.
    """
    import tiktoken
    from tokenizers import Tokenizer

    @cache
    def library() -> Tokenizer:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        return tokenizer

    model = json.loads(tokenizer_json)["model"]
    alphabet = byte_alphabet()
    tokens = [*alphabet.values(), *("".join(pair).replace(" ", "") for pair in model["merges"])]
    tokens = list(dict.fromkeys(tokens))
    ids = np.array([model["vocab"][token] for token in tokens], dtype="<u4")
    value = {character: byte for byte, character in alphabet.items()}
    ranks = {bytes(map(value.__getitem__, token)): rank for rank, token in enumerate(tokens)}
    fast = tiktoken.Encoding("merges", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> bytes:
        try:
            return ids[fast.encode_to_numpy(text, disallowed_special=())].tobytes()
        except ValueError:
            return np.array(library().encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    return encode


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    chars_per_file: int = CHARS_PER_FILE,
) -> None:
    """Encode whole texts with a byte-level BPE tokenizer file and write them to the new folder ``path``.

    Strings of special tokens in a text are ordinary text.

    Columns: ``doc_id, file_no, file_offset, n_tokens, ids``. Null and empty
    texts become the end id alone. Rows that repeat an id stay next to each
    other; a null id comes first. An empty table gives files without rows.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(tokenizer_json.value)
        offset = 0
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column("text")):
                encoded = [encode(text) + end for text in texts]
                counts = np.array([len(ids) // 4 for ids in encoded])
                before = offset + np.cumsum(counts) - counts
                offset += int(counts.sum())
                part = batch.slice(at, len(texts))
                at += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("file_no"), pa.array(before), pa.array(counts), id_lists(encoded)],
                    names=["doc_id", "file_no", "file_offset", "n_tokens", "ids"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    (
        docs.repartitionByRange(max(1, -(-chars // chars_per_file)), "doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("file_no", F.spark_partition_id())
        .mapInArrow(run, f"doc_id {id_type}, file_no int, file_offset bigint, n_tokens bigint, ids array<int>")
        .write.options(**PARQUET_OPTIONS)
        .parquet(path)
    )


def read_token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files with ``start``, the number of ids of all documents before theirs."""
    rows = spark.read.parquet(path)
    files = rows.groupBy("file_no").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    bases = files.select("file_no", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "file_no").withColumn("start", F.col("base") + F.col("file_offset"))


def with_id_checksums(rows: DataFrame, ids_col: str = "ids", crc_col: str = "ids_crc32") -> DataFrame:
    """Replaces the id lists by the CRC-32 of their little-endian unsigned 32-bit integers."""
    kept = [c for c in rows.columns if c not in (ids_col, crc_col)]
    rows = rows.select(*kept, F.col(ids_col).alias(crc_col))
    schema = rows.withColumn(crc_col, F.lit(0).cast("bigint")).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(crc_col)
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
            bounds = lists.offsets.to_pylist()
            crcs = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(bounds, bounds[1:])]
            yield batch.set_column(batch.num_columns - 1, crc_col, pa.array(crcs, pa.int64()))

    return rows.mapInArrow(run, schema)
