"""Phrase collocations: word sequences that occur together more often than their parts suggest.

Each task counts word sequences in a trie over word numbers. Texts enter it as sorted
arrays of paths. Frequent words have branches of their own; each branch keeps all other
paths in a container, and when that grows too large, the words with many paths burst out
of it into new branches. When the trie is full, whole subtrees leave it as runs, sorted
and compact. A task merges its own runs, and Spark
merges those of all tasks by the first two words of the phrase, which spreads even the
phrases of a very frequent word. Only whole paths travel; shorter phrases are the sums of
the paths that start with them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.llm.words import text_slices

BREAKS = ".,;:!?\n\v\f\r"
TOKEN = re.compile(r"[^\x20\x09-\x0D.,;:!?]+|[.,;:!?\x0A-\x0D]")
MOST_PATHS = 150_000  # in the trie of a task
MOST_SORTED = 1_000_000  # paths in the runs of a task
MOST_WORDS = 200_000  # numbered in a task at once
ROWS_AT_ONCE = 200_000
BURST_SIZE = 4_096


Run = tuple[np.ndarray, np.ndarray]  # paths and their counts


def merge_runs(runs: list[Run]) -> Run:
    """One run of distinct paths in order, with the counts of equal paths added up."""
    paths, counts = (np.concatenate(parts) for parts in zip(*runs))
    if not len(counts):
        return paths, counts
    base = int(paths.max()) + 1
    keys = paths[:, 0].astype(np.int64)  # one number for each path, in the order of the paths
    for column in paths.T[1:]:
        if (int(keys.max()) + 1) * base >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + column
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return paths[order[starts]], np.add.reduceat(counts[order], starts)


def by_word(paths: np.ndarray, at: int) -> Iterator[tuple[int, slice]]:
    """Each word at a position of sorted paths, with the rows that have it there."""
    starts = np.flatnonzero(np.diff(paths[:, at], prepend=-1))
    ends = np.append(starts[1:], len(paths))
    return zip(paths[starts, at].tolist(), map(slice, starts.tolist(), ends.tolist()))


class Branch(dict):
    """A trie level: the branch below each word with many paths, and a container of all other paths."""

    def __init__(self, limit: int):
        super().__init__()
        self.others: list[Run] = []
        self.limit = limit  # paths in the container before it is searched for words with many

    def held(self) -> int:
        return sum(len(counts) for _, counts in self.others)

    def size(self) -> int:
        return self.held() + sum(below.size() for below in self.values())

    def runs(self) -> Iterator[Run]:
        yield from self.others
        for below in self.values():
            yield from below.runs()


class PhraseTrie:
    """Counts of paths of ``depth`` word numbers; a path that ends early is filled up with zeros."""

    def __init__(self, depth: int, burst_size: int = BURST_SIZE):
        self.depth = depth
        self.burst_size = burst_size
        self.root = Branch(burst_size)

    def add(self, path: tuple[int, ...], count: int) -> None:
        self.add_run(np.array([path], np.int32), np.array([count], np.int64))

    def add_run(self, paths: np.ndarray, counts: np.ndarray) -> None:
        """Add sorted paths."""
        self._put(self.root, paths, counts, 0)

    def _put(self, branch: Branch, paths: np.ndarray, counts: np.ndarray, at: int) -> None:
        if branch:
            deeper = np.isin(paths[:, at], list(branch))
            down, numbers = paths[deeper], counts[deeper]
            for word, rows in by_word(down, at):
                self._put(branch[word], down[rows], numbers[rows], at + 1)
            paths, counts = paths[~deeper], counts[~deeper]
        branch.others.append((paths.copy(), counts.copy()))  # a view would keep the whole run in memory
        if at + 1 < self.depth and branch.held() > branch.limit:
            self._burst(branch, at)

    def _burst(self, branch: Branch, at: int) -> None:
        """Give words with many paths in a container branches of their own."""
        paths, counts = merge_runs(branch.others)
        branch.others = []
        branch.limit = max(self.burst_size, 2 * len(counts))
        for word, rows in by_word(paths, at):
            if rows.stop - rows.start > self.burst_size:
                branch[word] = Branch(self.burst_size)
        self._put(branch, paths, counts, at)

    def take(self, share: float) -> Run:
        """Remove the largest subtrees, about ``share`` of all paths; returns them as one run."""
        sizes = Counter({word: below.size() for word, below in self.root.items()})
        wanted = share * (sizes.total() + self.root.held())
        found = [(np.zeros((0, self.depth), np.int32), np.zeros(0, np.int64))]
        for word, size in sizes.most_common():
            if wanted <= 0:
                break
            wanted -= size
            found.extend(self.root.pop(word).runs())
        if wanted > 0:
            found.extend(self.root.others)
            self.root.others, self.root.limit = [], self.burst_size
        return merge_runs(found)


class WordNumbers(dict):
    """Numbers words in the order of their first use, from 1; characters that end a piece are 0."""

    def __init__(self):
        super().__init__(dict.fromkeys(BREAKS, 0))
        self.words = [""]

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self.words)
        self.words.append(word)
        return number


class PhraseCounter:
    """Counts phrases by language in bounded memory, and returns batches of partial counts.

    A batch has the columns ``lang, start, rest, count``. Rows with a rest, which may be
    empty, count a whole path: its first two words and the others. Rows without a
    rest count a word, or all words if there is no start either.
    """

    def __init__(
        self, longest: int, most_paths: int = MOST_PATHS, most_sorted: int = MOST_SORTED, most_words: int = MOST_WORDS
    ):
        self.longest = longest
        self.most_paths = most_paths
        self.most_sorted = most_sorted
        self.most_words = most_words
        self.numbers = WordNumbers()
        self.tries: dict[str, PhraseTrie] = {}
        self.runs: dict[str, list[Run]] = {}

    def add(self, langs: list[str], texts: list[str]) -> Iterator[pa.RecordBatch]:
        by_lang: dict[str, list[int]] = {}
        number = self.numbers.__getitem__
        for lang, text in zip(langs, texts):
            words = by_lang.setdefault(lang, [])
            words.extend(map(number, TOKEN.findall(text)))
            words.append(0)
        for lang, words in by_lang.items():
            trie = self.tries.setdefault(lang, PhraseTrie(self.longest))
            trie.add_run(*merge_runs([self._paths(words)]))
            if sum(t.root.size() for t in self.tries.values()) > self.most_paths:
                self._spill(0.5)
        full = len(self.numbers) > self.most_words
        if self._sorted() > self.most_sorted:
            self.runs = {lang: [merge_runs(runs)] for lang, runs in self.runs.items()}
            full |= self._sorted() > self.most_sorted / 2
        if full:
            yield from self.finish()

    def _paths(self, words: list[int]) -> Run:
        """The path that starts at each word, once for each occurrence."""
        numbers = np.array(words + [0] * self.longest, np.int32)
        paths = np.lib.stride_tricks.sliding_window_view(numbers, self.longest)
        paths = paths[paths[:, 0] > 0]
        for k in range(1, self.longest):
            paths[:, k] *= paths[:, k - 1] > 0  # nothing follows the end of a piece
        return paths, np.ones(len(paths), np.int64)

    def _sorted(self) -> int:
        return sum(len(counts) for runs in self.runs.values() for _, counts in runs)

    def _spill(self, share: float) -> None:
        """Move the largest subtrees to the sorted runs."""
        for lang, trie in self.tries.items():
            self.runs.setdefault(lang, []).append(trie.take(share))

    def finish(self) -> Iterator[pa.RecordBatch]:
        """All counts so far; nothing is kept."""
        self._spill(1)
        words = pa.array(self.numbers.words)
        for lang in list(self.runs):
            paths, counts = merge_runs(self.runs.pop(lang))
            if len(counts):
                yield from self._batches(lang, words, paths, counts)
        self.tries.clear()
        self.numbers = WordNumbers()

    def _batches(self, lang: str, words: pa.Array, paths: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield self._batch(lang, None, None, counts.sum(keepdims=True))
        starts = np.flatnonzero(np.diff(paths[:, 0], prepend=0))
        yield self._batch(lang, words.take(pa.array(paths[starts, 0])), None, np.add.reduceat(counts, starts))
        if self.longest == 1:
            return
        longer = paths[:, 1] > 0
        paths, counts = paths[longer], counts[longer]
        for at in range(0, len(counts), ROWS_AT_ONCE):
            columns = [words.take(pa.array(column)) for column in paths[at : at + ROWS_AT_ONCE].T]
            start = pc.binary_join_element_wise(*columns[:2], " ")
            rest = pc.binary_join_element_wise(*columns[2:], " ") if columns[2:] else pa.array([""] * len(start))
            yield self._batch(lang, start, pc.utf8_rtrim(rest, " "), counts[at : at + ROWS_AT_ONCE])

    @staticmethod
    def _batch(lang: str, start: pa.Array | None, rest: pa.Array | None, counts: np.ndarray) -> pa.RecordBatch:
        none = pa.nulls(len(counts), pa.string())
        langs = pa.array([lang] * len(counts), pa.string())
        return pa.RecordBatch.from_arrays(
            [langs, none if start is None else start, none if rest is None else rest, pa.array(counts)],
            names=["lang", "start", "rest", "count"],
        )


def count_phrases(
    docs: DataFrame, longest: int = 3, min_count: int = 10, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """Phrases of up to ``longest`` words that occur at least ``min_count`` times in a language.

    Columns: ``lang, phrase, count``. A-Z are lower-cased, and no phrase reaches past
    one of ``.,;:!?`` or a line end. Overlapping occurrences all count, and so do
    repeated rows. The row of the empty phrase has the number of all words. A null
    language is ``und``; null and empty texts have no phrases.
    """
    rows = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(longest)
        for batch in batches:
            at = 0
            langs = batch.column("lang").to_pylist()
            for texts in text_slices(pc.ascii_lower(batch.column("text")), 300_000):
                yield from counter.add(langs[at : at + len(texts)], texts)
                at += len(texts)
        yield from counter.finish()

    runs = rows.mapInArrow(run, "lang string, start string, rest string, count bigint")
    # The phrases that a path starts with are its first two words and these with more of the rest.
    begins = F.array_distinct(F.array(*[F.substring_index("rest", " ", k) for k in range(max(1, longest - 1))]))
    phrases = runs.repartition("lang", "start").select("lang", "start", F.explode(begins).alias("rest"), "count")
    merged = phrases.groupBy("lang", "start", "rest").agg(F.sum("count").alias("count"))
    return merged.where((F.col("count") >= min_count) | F.col("start").isNull()).select(
        "lang", F.rtrim(F.concat_ws(" ", "start", "rest")).alias("phrase"), "count"
    )


def collocations(
    counts: DataFrame, min_count: int = 10, covered_percent: int = 50, first: int = 2000, blocks: int = 256
) -> DataFrame:
    """The ``first`` best phrases of each language, from a stored table of ``count_phrases``.

    Columns: ``lang, rank, phrase, a, l, r, n, score``. A phrase that occurs ``a`` times
    is cut into two parts that occur ``l`` and ``r`` times; its score is a million times
    a * a / (l * r), rounded down, at the cut where that is lowest. ``n`` is the number of
    words in the language. A phrase is left out if a longer one contains it and has at
    least ``covered_percent`` of its occurrences. Ties go to the more frequent phrase,
    then to the first in byte order. Counts may have up to 15 digits.
    """
    words = F.size(F.split("phrase", " "))
    table = counts.withColumn("words", F.when(F.col("phrase") != "", words).otherwise(0))
    phrases = table.where((F.col("words") > 1) & (F.col("count") >= min_count)).withColumnRenamed("count", "a")
    parts = table.where("words > 0").select("lang", F.col("phrase").alias("part"), "count")

    cuts = (
        phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
        .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
        .withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
        .join(parts.select("lang", F.col("part").alias("left"), F.col("count").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("part").alias("right"), F.col("count").alias("r")), ["lang", "right"])
    )
    exact = "CAST({} AS DECIMAL(15, 0))"
    score = F.expr(f"({exact.format('a')} * {exact.format('a')} * 1000000) div ({exact.format('l')} * {exact.format('r')})")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    split = F.split("phrase", " ")
    inner = (
        phrases.where("words > 2")
        .select("lang", "a", split.alias("w"), F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
        .select("lang", "a", "w", "size", F.explode(F.expr("sequence(1, size(w) - size + 1)")).alias("at"))
        .groupBy("lang", F.expr("array_join(slice(w, at, size), ' ')").alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    kept = lowest.join(inner, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * covered_percent, F.lit(True))
    )
    scored = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # The best of each block first, so that no task sorts a whole language.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    block = F.pmod(F.xxhash64("phrase"), F.lit(blocks))
    for group in (["lang", block], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(*best))
        scored = scored.withColumn("rank", rank).where(F.col("rank") <= first)
    totals = table.where("words = 0").select("lang", F.col("count").alias("n"))
    return scored.join(totals, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")
