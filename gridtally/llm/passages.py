"""Removal of passages that repeat across documents.

A passage repeats if ``min_words`` words or more follow each other as they do
in an earlier place (smaller document id, then position), wherever it starts
and ends. So each window of ``min_words`` words is compared with all others.

To bring equal windows together in few rows, each window is filed under its
anchor, the short word sequence in it with the smallest hash. Equal windows have
equal anchors, and neighbouring windows mostly share one, so they travel as one
row. Only hashes are moved and compared, and the earliest occurrence of each
window stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 25
WORD = re.compile(r"\S+")
HASH_BYTES = 6
ROWS_AT_ONCE = 1 << 15  # with the hash bytes, a row's group still fits in 64 bits


class WordHashes(dict):
    """Hashes of words, each computed once."""

    def __missing__(self, word: str) -> int:
        import xxhash

        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each ``length`` words in a row, from the hashes of the words."""
    count = len(words) - length + 1
    found = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        found *= np.uint64(0x9E3779B97F4A7C15)
        found += words[k : k + count]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def anchored_windows(docs: DataFrame, min_words: int) -> DataFrame:
    """The windows of all texts by anchor: ``anchor, id, version, start, windows``.

    ``start`` is the first word of the first window, and ``windows`` has
    ``HASH_BYTES`` bytes for it and for each one that follows. Case and white
    space are ignored.
    """
    short = max(1, min_words // 3)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = WordHashes()
            rows, anchors, starts, sizes, windows = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                words = text.lower().split()
                if len(words) < min_words:
                    continue
                hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
                parts = sequence_hashes(hashes, short)
                around = np.lib.stride_tricks.sliding_window_view(parts, min_words - short + 1)
                at = around.argmin(axis=1) + np.arange(len(around))
                first = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
                rows.append(np.full(len(first), row))
                anchors.append(parts[at[first]])
                starts.append(first)
                sizes.append(np.diff(first, append=len(at)))
                whole = sequence_hashes(hashes, min_words).astype("<u8", copy=False)
                windows.append(whole.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].ravel())
            if rows:
                ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes)) * HASH_BYTES]).astype(np.int32)
                buffers = [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(windows))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(anchors).view(np.int64)),
                        *[batch.column(c).take(pa.array(np.concatenate(rows))) for c in ("id", "version")],
                        pa.array(np.concatenate(starts).astype(np.int32)),
                        pa.Array.from_buffers(pa.binary(), len(ends) - 1, buffers),
                    ],
                    names=["anchor", "id", "version", "start", "windows"],
                )

    ids = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"anchor bigint, id {ids}, version int, start int, windows binary")


def later_windows(rows: pa.RecordBatch, held: int, min_words: int) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Word spans in ``rows`` that an earlier row has, and the rows that the next ones must be compared with.

    ``rows`` are sorted by anchor and place. The first ``held`` were searched before.
    """
    anchors = rows.column("anchor").to_numpy()
    new = np.concatenate([[True], anchors[1:] != anchors[:-1]])
    group = np.cumsum(new) - 1
    # An anchor that occurs once has no equal windows, but the last one may go on.
    picked = np.flatnonzero((np.bincount(group)[group] > 1) | (group == group[-1]))
    rows, group = rows.take(pa.array(picked)), group[picked]
    column = rows.column("windows").cast(pa.binary())
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    hashes = np.zeros(((ends[-1] - ends[0]) // HASH_BYTES, 8), np.uint8)
    hashes[:, :HASH_BYTES] = np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]].reshape(-1, HASH_BYTES)
    sizes = np.diff(ends) // HASH_BYTES
    row = np.repeat(np.arange(len(sizes)), sizes)
    each = np.arange(len(row))
    start = rows.column("start").to_numpy()[row] + each - (np.cumsum(sizes) - sizes)[row]

    keys = hashes.view("<u8").ravel() | (group[row].astype(np.uint64) << np.uint64(8 * HASH_BYTES))
    _, first, same = np.unique(keys, return_index=True, return_inverse=True)
    first = first[same]
    ids = rows.column("id").dictionary_encode().indices.to_numpy()
    versions = rows.column("version").to_numpy()
    own = (ids[row] == ids[row[first]]) & (versions[row] == versions[row[first]])
    # A repeated row has each window again in the same place, which is no later one.
    later = np.flatnonzero((first != each) & (picked[row] >= held) & ~(own & (start == start[first])))
    # A text that repeats itself at once keeps the whole first window.
    begin = np.where(own, np.maximum(start, start[first] + min_words), start)
    cut = np.ones(len(later), dtype=bool)
    cut[1:] = (np.diff(later) > 1) | (np.diff(row[later]) > 0) | (np.diff(row[first[later]]) != 0)
    heads = np.flatnonzero(cut)
    tails = np.append(heads[1:], len(later))[: len(heads)] - 1
    spans = pa.RecordBatch.from_arrays(
        [
            *[rows.column(c).take(pa.array(row[later[heads]])) for c in ("id", "version")],
            pa.array((np.minimum.reduceat(begin[later], heads) if len(heads) else heads).astype(np.int32)),
            pa.array((start[later[tails]] + min_words).astype(np.int32)),
            rows.column("id").take(pa.array(row[first[later[heads]]])),
        ],
        names=["id", "version", "start", "end", "first_id"],
    )
    return spans, rows.take(pa.array(np.unique(row[(first == each) & (group[row] == group[-1])])))


def repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Spans of words that an earlier place has: ``id, version, start, end, first_id``.

    ``first_id`` is the earliest document with these words. Spans count words
    from 0 and may overlap. Repeats within one document count like any other.
    Documents without an id are left alone. Rows with the same id and text are
    one document; other texts with that id are told apart by ``version``, a
    hash of the text.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.hash(text_col).alias("version"), F.col(text_col).alias("text"))
    texts = texts.where("id is not null and text is not null")
    windows = anchored_windows(texts, min_words)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(k, ROWS_AT_ONCE)
                rows = pa.concat_batches([held, part]) if held else part
                spans, held = later_windows(rows, held.num_rows if held else 0, min_words)
                yield spans

    ids = texts.schema["id"].dataType.simpleString()
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        windows.repartition(partitions, "anchor")
        .sortWithinPartitions("anchor", "id", "version", "start")
        .mapInArrow(run, f"id {ids}, version int, start int, end int, first_id {ids}")
    )


def without_spans(text: str, spans: list[dict]) -> tuple[str, list[dict]]:
    """``text`` without the given spans of words, and the passages cut, with character offsets."""
    merged: list[dict] = []
    for span in sorted(spans, key=lambda s: (s["start"], s["end"])):
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            merged[-1]["first_id"] = min(merged[-1]["first_id"], span["first_id"])
        else:
            merged.append(dict(span))
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    kept, removed, at = [], [], 0
    for span in merged:
        start, end = starts[span["start"]], starts[span["end"]]
        kept.append(text[at:start])
        removed.append({"start": start, "end": end, "words": span["end"] - span["start"], "first_id": span["first_id"]})
        at = end
    return "".join(kept) + text[at:], removed


def remove_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row of ``docs``, with the rest of ``text_col`` and the ``removed`` passages.

    ``removed`` lists ``start, end, words, first_id`` in text order, with
    character offsets in the original text; ``first_id`` is the smallest id of
    a document that had some of the passage first. The list is empty where the
    whole text stays. Other columns are kept, and an existing ``removed`` is
    replaced. An empty table gives an empty result.
    """
    docs = docs.drop("removed").withColumn(text_col, F.col(text_col).cast("string"))
    spans = repeated_passages(docs, min_words, id_col, text_col)
    removed = spans.groupBy("id", "version").agg(F.collect_list(F.struct("start", "end", "first_id")).alias("removed"))
    rows = docs.select(F.col(id_col).alias("id"), F.hash(text_col).alias("version"), F.struct("*").alias("row"))
    joined = rows.join(removed, ["id", "version"], "left")
    place = docs.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_id = batch.schema.field("removed").type.value_type.field("first_id").type
            passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("words", pa.int64()), ("first_id", first_id)])
            texts, spans = batch.column(place).to_pylist(), batch.column("removed").to_pylist()
            rest = [without_spans(t, s) if t and s else (t, []) for t, s in zip(texts, spans)]
            columns = batch.columns
            columns[place] = pa.array([r[0] for r in rest], columns[place].type)
            columns[-1] = pa.array([r[1] for r in rest], pa.list_(passage))
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    ids = docs.schema[id_col].dataType.simpleString()
    passages = F.lit(None).cast(f"array<struct<start:int,end:int,words:bigint,first_id:{ids}>>")
    return joined.select("row.*", "removed").mapInArrow(run, docs.withColumn("removed", passages).schema)
