"""Fill-in-the-middle training texts, by rotating blocks in place.

A text is cut at two line ends into prefix, middle and suffix. The sentinels that
mark the parts are inserted in a bytearray, and neighbouring blocks are then
exchanged by three reversals. The same steps backwards give back the exact text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.words import text_slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
LINE = re.compile(rb"[^\n]*\n|[^\n]+")


def exchange(text: bytearray, start: int, middle: int, end: int) -> None:
    """Swap the neighbouring blocks ``start:middle`` and ``middle:end`` by three reversals."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        part = text[a:b]
        part.reverse()
        text[a:b] = part


def to_form(text: bytes, first: int, second: int, form: str) -> bytes:
    """``text``, cut at two byte positions, in the order of ``form``.

    ``psm`` is prefix, suffix, middle; ``spm`` is suffix, prefix, middle. Each part
    follows its sentinel.
    """
    out = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        out[at:at] = sentinel
    middle = len(PREFIX) + first
    suffix = middle + len(MIDDLE) + second - first
    exchange(out, middle if form == "psm" else 0, suffix, len(out))
    return bytes(out)


def from_form(output: bytes, form: str) -> bytes:
    """The text that ``to_form`` was given. Output of the form ``plain`` is the text itself.

    No sentinel occurs in a text that was cut, nor where a text and a sentinel
    meet, so each is found by its string.
    """
    if form not in ("psm", "spm"):
        return output
    text = bytearray(output)
    start = text.index(SUFFIX)
    end = text.index(MIDDLE if form == "psm" else PREFIX)
    exchange(text, start, end, len(text))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = text.index(sentinel)
        del text[at : at + len(sentinel)]
    return bytes(text)


def cut_document(text: bytes, draws: str, rate: int, suffix_first: int) -> tuple:
    """Lines, form, length of prefix and of middle in characters, and output of one text.

    ``draws`` is a hex string whose first four groups of eight digits are the random
    numbers for the two cuts, the choice to transform at all, and the form.
    """
    ends = [0, *(line.end() for line in LINE.finditer(text))]
    cut_a, cut_b, chosen, order = (int(draws[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or chosen % 100 >= rate or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
        return len(ends) - 1, "plain", None, None, text
    first, second = sorted((ends[cut_a % len(ends)], ends[cut_b % len(ends)]))
    form = "spm" if order % 100 < suffix_first else "psm"
    prefix, middle = len(text[:first].decode()), len(text[first:second].decode())
    return len(ends) - 1, form, prefix, middle, to_form(text, first, second, form)


def _replace_text(docs: DataFrame, text_col: str, added: str, inputs: list, make: Callable[[list], list[tuple]]) -> DataFrame:
    """``docs`` with the columns ``added`` in place of the text, which ``make`` computes from rows of text and ``inputs``."""
    spark = docs.sparkSession
    new = spark.createDataFrame([], added).schema
    kept = [c for c in docs.columns if c != text_col and c not in new.names]
    given = [f"_in{k}" for k in range(len(inputs) + 1)]
    columns = [F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")), *inputs]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], *[c.alias(name) for c, name in zip(columns, given)])
    schema = rows.drop(*given).schema
    for field in new:
        schema = schema.add(field)
    types = {"string": pa.string(), "bigint": pa.int64()}
    fields = [(field.name, types[field.dataType.simpleString()]) for field in new]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(given[0])):
                part = batch.slice(at, len(texts))
                at += len(texts)
                others = [part.column(name).to_pylist() for name in given[1:]]
                made = list(zip(*make(list(zip(texts, *others)))))
                arrays = [pa.array(values, type_) for values, (_, type_) in zip(made, fields)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(k) for k in range(len(kept))), *arrays], names=[*kept, *(name for name, _ in fields)]
                )

    return rows.mapInArrow(run, schema)


def fill_in_middle(
    docs: DataFrame,
    seed: int = 7,
    rate: int = 100,
    suffix_first: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with a training text in place of ``text_col``.

    Added columns: ``lines``, ``form`` (psm, spm or plain), ``prefix_chars`` and
    ``middle_chars`` (null if plain), and ``output``; columns of these names are
    replaced. ``rate`` percent of the texts are transformed, ``suffix_first`` percent of
    those to spm. The choices follow from ``seed`` and the id alone, so rows that repeat
    an id get the same ones, as do all rows without an id. Null and empty texts, and
    texts that contain a sentinel, stay plain. Whole texts are used, however long.
    """
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("")))

    def make(rows: list[tuple[str, str]]) -> list[tuple]:
        cut = (cut_document(text.encode(), draws, rate, suffix_first) for text, draws in rows)
        return [(*facts, output.decode()) for *facts, output in cut]

    added = "lines bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return _replace_text(docs, text_col, added, [F.sha2(named.cast("binary"), 256)], make)


def restore(docs: DataFrame, output_col: str = "output", form_col: str = "form", text_col: str = "restored") -> DataFrame:
    """``docs`` with the exact original text in ``text_col``, in place of the output."""

    def make(rows: list[tuple[str, str]]) -> list[tuple]:
        return [(from_form(output.encode(), form).decode(),) for output, form in rows]

    return _replace_text(docs, output_col, f"`{text_col}` string", [F.col(f"`{form_col}`")], make)
