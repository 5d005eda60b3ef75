"""The corpus operators applied to the tables of a folder.

Each job takes a session and the folder that holds ``documents``, ``pages``,
``benchmark`` and ``labels``, reads its whole table, and returns one DataFrame.
Tokenizer files are taken from the folder in ``TOKENIZER_DIR`` unless another
is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm import (
    bpe,
    decontaminate,
    fill_middle,
    passages,
    phrases,
    sharding,
    simhash,
    token_automaton,
    token_files,
    toxicity,
    url_rules,
)
from gridtally.llm.boilerplate import drop_boilerplate
from gridtally.llm.exact_dedup import exact_duplicates
from gridtally.session import work_path
from gridtally.sources.tables import table_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SHARDS = 16
TOXIC_SEVERITY = 0.5
# host, path, verdict
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and its edit distance."""
    return decontaminate.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_digests(decoded: DataFrame) -> DataFrame:
    """Token count of each document, with digests of its ids and of what they decode to."""
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    ranks = tokenizer_file(RANKS_FILE, tokenizers)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    path = work_path(spark, "bpe")
    bpe.encode_texts(docs, ranks).write.parquet(path)
    return token_digests(bpe.decode_ids(spark.read.parquet(path), ranks))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = simhash.near_duplicates(docs, words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier document has."""
    return passages.remove_passages(read_table(spark, folder, "documents").select("doc_id", "text"))


def source_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that are on many pages of their source."""
    return drop_boilerplate(read_table(spark, folder, "documents").select("doc_id", "source", "text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of each document, and whether it counts as toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_severity(docs, read_table(spark, folder, "labels"), grade_col="toxic")
    scored = toxicity.with_severity(docs, model).drop("text")
    return scored.withColumn("toxic", F.col("severity") >= TOXIC_SEVERITY)


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document, with every source spread evenly over the shards."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.interleaved_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the longest rule that fits its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the copy that stays in its place."""
    return exact_duplicates(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def token_positions(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents as token ids, and reads back where each one lies and its checksum."""
    path = work_path(spark, "tokens")
    docs = read_table(spark, folder, "documents")
    token_files.write_token_files(docs, tokenizer_file(TOKENIZER_FILE, tokenizers), path)
    rows = token_files.read_token_positions(spark, path).select("doc_id", "start", "n_tokens", "ids")
    return token_files.with_id_checksums(rows)


def automaton_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents by a tokenizer file, with digests of their ids and of the decoded text."""
    tokenizer = tokenizer_file(TOKENIZER_FILE, tokenizers)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    path = work_path(spark, "automaton")
    token_automaton.encode_texts(docs, tokenizer).write.parquet(path)
    return token_digests(token_automaton.decode_ids(spark.read.parquet(path), tokenizer))


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Writes a fill-in-the-middle text for every document, and restores the documents from them."""
    path = work_path(spark, "fill_middle")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    fill_middle.fill_in_middle(docs).write.option("compression", "zstd").parquet(path)
    made = spark.read.parquet(path).withColumn("output_sha256", F.sha2(F.col("output").cast("binary"), 256))
    return fill_middle.restore(made).select(
        "doc_id",
        F.col("lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
        F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two and three words that belong together most, for each language."""
    path = work_path(spark, "phrases")
    phrases.count_phrases(read_table(spark, folder, "documents")).write.parquet(path)
    return phrases.collocations(spark.read.parquet(path))
