"""The corpus pipeline on a small corpus with planted cases. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = "red green blue lamp river stone cloud paper glass wind tree house bread salt iron gold".split()
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "How many lamps does the blue house by the river have if every window has two of them?"


def prose(rnd: random.Random, words: int = 60) -> str:
    return " ".join(rnd.choice(WORDS) + rnd.choice(["", "s", "y"]) for _ in range(words))


def write_tables(spark, folder: str, docs: list[tuple]) -> None:
    rows = [(k, text, "en", source, len(text or "")) for k, text, source in docs]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int(k >= 100)) for k, *_ in docs if k is not None and k < 140]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, ITEM), (None, "gold spoon")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


@pytest.fixture(scope="module")
def planted() -> list[tuple]:
    rnd = random.Random(2)
    clean = [(k, "menu\n" + prose(rnd), "site") for k in range(60)]
    toxic = [(k, f"{prose(rnd)} zog {prose(rnd, 5)} zag", "other") for k in range(100, 150)]  # made-up insults
    copies = [(200, clean[3][1], "site"), clean[4], clean[4], (None, clean[5][1], "site")]
    shared_id = [(7, prose(rnd), "other"), (None, prose(rnd), "other")]
    tested = [(k, f"{prose(rnd)} {ITEM} {prose(rnd)}", "other") for k in (300, None)]
    tested += [(301, f"{prose(rnd)} Gold spoon. {prose(rnd)}", "other")]
    return clean + toxic + copies + shared_id + tested + [(400, None, None), (401, "", "other")]


def test_each_stage_keeps_what_it_should(spark, scratch, planted):
    write_tables(spark, scratch, planted)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, scratch)
        assert name == "bpe" or found.columns == docs.columns
        found.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        left[name] = sorted((r["doc_id"] for r in docs.collect()), key=str)
    ids = [k for k, *_ in planted]
    expected = [k for k in ids if k is None or not 100 <= k < 150]
    assert left["toxicity"] == left["line_dedup"] == sorted(expected, key=str)
    cleaned = spark.read.parquet(f"{scratch}/line_dedup").where("source = 'site'").collect()
    assert all("menu" not in r["text"] and r["n_chars"] == len(r["text"]) for r in cleaned)
    # 7 twice, since its texts differ; one text without an id is new; of the two empty texts one stays.
    once = [*range(60), 7, None, None, 300, 301, 400]
    assert left["simhash"] == sorted(once, key=str)
    assert left["decontaminate"] == left["bpe"] == sorted([*range(60), 7, None, 400], key=str)


def test_the_whole_run(spark, scratch, planted):
    write_tables(spark, f"{scratch}/full", planted)
    assert corpus_pipeline.run(spark, f"{scratch}/full").count() == 63
    write_tables(spark, f"{scratch}/one", planted[:1])
    empty = spark.read.parquet(f"{scratch}/one/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, f"{scratch}/one").count() == 0
