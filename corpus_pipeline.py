"""Prepares a text corpus for training: filter, clean, deduplicate, decontaminate, encode.

``STAGES`` lists the stages in order. Each takes a session, the documents left
by the stage before, and the folder with the tables; all but the last return
the columns of ``documents``. ``run`` writes each stage's result to the shared
work folder and passes on what it reads back.

Every stage judges rows, not ids: rows without an id, or with an id that other
rows have too, are kept or dropped by their own text. Empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm import bpe, decontaminate, jobs, simhash, toxicity
from gridtally.llm.boilerplate import drop_boilerplate
from gridtally.session import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected severity is under the limit.

    Null and empty texts have no toxic words and stay; repeated rows share one fate.
    """
    model = toxicity.fit_severity(docs, jobs.read_table(spark, sf_dir, "labels"), grade_col="toxic")
    scored = toxicity.with_severity(docs, model)
    return scored.where(F.col("severity") < jobs.TOXIC_SEVERITY).select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the boilerplate lines of their source.

    Documents without a source form one source. A null text stays null, and a
    document that loses all its lines stays with an empty text. Repeated rows
    count as pages of their own.
    """
    cleaned = drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Of repeated rows, and of all texts without words, one stays. Documents
    without an id stay if no other document of their group has one.
    """
    return simhash.first_of_groups(docs, words=4, max_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item. Null texts contain none; repeated rows share one fate."""
    return decontaminate.clean_documents(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, one row for each row of ``docs``; a null text has no ids."""
    return bpe.encode_texts(docs, jobs.tokenizer_file(jobs.RANKS_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash", drop_near_duplicates),
    ("decontaminate", drop_contaminated),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the encoded corpus."""
    root = work_path(spark, "pipeline")
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
