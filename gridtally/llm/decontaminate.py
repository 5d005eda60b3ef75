"""Search of benchmark texts in a corpus, with a budget of edits.

An item of m characters may differ in up to ``edit_rate`` * m edits. Cut into
one piece more than that, an item within the budget leaves at least one piece
unchanged. One automaton finds all pieces in a single pass over each document,
and a bit-parallel edit distance verifies the text around each hit. Short items
would match by chance with an edit, so they must occur as whole words, unchanged.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDIT_RATE = 0.05
MIN_CHARS = 40
CHARS_PER_PASS = 2_000_000
PUNCTUATION = re.compile(r"[^\w\s]+")


def normalised(text: str | None) -> str:
    """Words in lower case with one space between them, without punctuation."""
    return " ".join(PUNCTUATION.sub(" ", (text or "").lower()).split())


def best_match(item: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any part of ``text``, and where the first such part ends.

    Myers' bit-vector algorithm: bit i of the vectors tells how the distance
    changes from the first i to the first i + 1 characters of ``item``.
    """
    where: dict[str, int] = defaultdict(int)
    for k, char in enumerate(item):
        where[char] |= 1 << k
    full = (1 << len(item)) - 1
    top = 1 << (len(item) - 1)
    up, down = full, 0
    distance = best = len(item)
    end = 0
    for k, char in enumerate(text, 1):
        same = where.get(char, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up = down | (full & ~(diagonal | up))
        right_down = up & diagonal
        if right_up & top:
            distance += 1
        elif right_down & top:
            distance -= 1
            if distance < best:
                best, end = distance, k
        right_up = (right_up << 1) & full
        right_down = (right_down << 1) & full
        vertical = same | down
        up = right_down | (full & ~(vertical | right_up))
        down = right_up & vertical
    return best, end


def item_pieces(item: str, edits: int) -> list[tuple[str, int]]:
    """``item`` in ``edits + 1`` pieces of about equal length, with their offsets."""
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    return [(item[a:b], a) for a, b in zip(cuts, cuts[1:])]


class BenchmarkSearch:
    """Finds normalised items in normalised texts."""

    def __init__(self, items: list[tuple[int | None, str]], edit_rate: float, min_chars: int):
        import ahocorasick

        self.items = items
        self.min_chars = min_chars
        self.edits = [int(edit_rate * len(text)) if len(text) >= min_chars else 0 for _, text in items]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for k, (_, text) in enumerate(items):
            for piece, offset in item_pieces(text, self.edits[k]):
                pieces[piece].append((k, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int | None, int, int]]:
        """Item id, edits and end of the best match of each item that ``text`` has within its budget."""
        windows: dict[int, list[list[int]]] = defaultdict(list)
        short: dict[int, int] = {}
        for last, (size, places) in self.automaton.iter(text):
            for k, offset in places:
                if len(self.items[k][1]) < self.min_chars:
                    around = text[last - size : last - size + 1] if last >= size else "", text[last + 1 : last + 2]
                    if not "".join(around).strip():
                        short.setdefault(k, last + 1)
                    continue
                start = last + 1 - size - offset - self.edits[k]
                end = start + len(self.items[k][1]) + 2 * self.edits[k]
                known = windows[k]
                if known and start <= known[-1][1] and start >= known[-1][0]:
                    known[-1][1] = max(end, known[-1][1])
                else:
                    known.append([start, end])
        found = [(self.items[k][0], 0, end) for k, end in short.items()]
        for k, spans in windows.items():
            item_id, item = self.items[k]
            best = min(
                ((d, max(a, 0) + e) for a, b in spans for d, e in [best_match(item, text[max(a, 0) : b])]),
            )
            if best[0] <= self.edits[k]:
                found.append((item_id, *best))
        return found


def benchmark_parts(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The distinct items with a text, normalised, in parts of about ``CHARS_PER_PASS`` characters."""
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-total // CHARS_PER_PASS))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        texts = {(r["item_id"], normalised(r["text"])) for r in rows}
        yield sorted((x for x in texts if x[1]), key=lambda x: x[1])


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = EDIT_RATE,
    min_chars: int = MIN_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains: ``doc_id, item_id, edits, end``.

    Texts are compared in lower case, without punctuation and with single
    spaces; ``end`` is where the best match ends in that form. ``benchmark`` has ``item_id`` and
    ``text``. Items shorter than ``min_chars`` must occur unchanged, as whole
    words. Items without a word are in no document; a repeated item is searched
    once, and an item without an id is found with a null ``item_id``. Null texts
    contain nothing, repeated rows of ``docs`` give repeated pairs, and an empty
    table on either side gives an empty result.

    The benchmark is sent to the tasks in parts of about ``CHARS_PER_PASS``
    characters, with one pass over ``docs`` for each part, so its size is not
    limited by a task's memory.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ids = docs.schema["doc_id"].dataType.simpleString()
    item_ids = benchmark.schema["item_id"].dataType.simpleString()
    item_type = pa.string() if item_ids == "string" else pa.int32() if item_ids == "int" else pa.int64()

    def one_pass(part: list[tuple[int | None, str]]) -> DataFrame:
        searched = spark.sparkContext.broadcast(part)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = BenchmarkSearch(searched.value, edit_rate, min_chars) if searched.value else None
            for batch in batches:
                found = [
                    (row, *match)
                    for row, text in enumerate(batch.column("text").to_pylist() if search else [])
                    if text
                    for match in search.find(normalised(text))
                ]
                rows, items, edits, ends = zip(*found) if found else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(rows, pa.int64())),
                        pa.array(items, item_type),
                        pa.array(edits, pa.int32()),
                        pa.array(ends, pa.int64()),
                    ],
                    names=["doc_id", "item_id", "edits", "end"],
                )

        return docs.mapInArrow(run, f"doc_id {ids}, item_id {item_ids}, edits int, end bigint")

    return reduce(DataFrame.unionAll, map(one_pass, benchmark_parts(benchmark)))


def clean_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = EDIT_RATE,
    min_chars: int = MIN_CHARS,
    text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns.

    Items are found as in ``contaminated``. Each row is judged by its own text,
    whatever its id, so rows without an id or with a repeated one are safe.
    Null texts stay.
    """
    place = docs.columns.index(text_col)
    for part in benchmark_parts(benchmark):
        searched = docs.sparkSession.sparkContext.broadcast(part)

        def run(batches: Iterable[pa.RecordBatch], searched=searched) -> Iterator[pa.RecordBatch]:
            search = BenchmarkSearch(searched.value, edit_rate, min_chars) if searched.value else None
            for batch in batches:
                texts = batch.column(place).to_pylist() if search else [None] * batch.num_rows
                yield batch.filter(pa.array([not (t and search.find(normalised(t))) for t in texts], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
