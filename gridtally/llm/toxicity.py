"""Severity grades of toxic text from a cumulative-link ordinal regression.

For grades 0 to K the model has one weight per word and K ordered thresholds:
P(grade >= k) = sigmoid(sum of the weights of the text's words - threshold k).
The thresholds share the weights, so every grade helps to find the words that
matter. The expected severity is the sum of these probabilities over k.
With two grades this is a logistic regression with one threshold.

The model is fitted on a bounded sample of graded texts; a penalty on the
absolute weights leaves a short word list, which is sent to every task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 10_000
MIN_TEXTS = 5
PENALTY = 3e-4
STEPS = 400
WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def severity(self, text: str | None) -> float:
        """Expected grade of a text, from its distinct words."""
        score = sum(map(self.weights.__getitem__, self.weights.keys() & set(WORD.findall((text or "").lower()))))
        return float(sum(1 / (1 + np.exp(t - score)) for t in self.thresholds))


def fit_ordinal(
    rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, width: int, penalty: float = PENALTY, steps: int = STEPS
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds for texts whose words are the pairs ``rows, columns``.

    Minimises the mean over texts of the summed logistic losses of "grade >= k"
    plus ``penalty`` times the absolute weights, by accelerated proximal steps.
    """
    levels = np.arange(1, grades.max() + 1)
    above = grades[:, None] >= levels
    share = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    thresholds = np.log((1 - share) / share)
    n = len(grades)
    weights = np.zeros(width)
    # Frequent words get smaller steps, by the curvature bound of their column.
    curvature = np.bincount(columns, np.bincount(rows, minlength=n)[rows], width) * len(levels) / (4 * n) + 1e-3
    ahead, ahead_t, momentum = weights, thresholds, 1.0
    for _ in range(steps):
        score = np.bincount(rows, ahead[columns], n)
        error = 1 / (1 + np.exp(np.clip(ahead_t - score[:, None], -30, 30))) - above
        gradient = np.bincount(columns, error.sum(axis=1)[rows], width) / n
        moved = ahead - gradient / curvature
        new = np.sign(moved) * np.maximum(np.abs(moved) - penalty / curvature, 0)
        new_t = np.sort(ahead_t + error.mean(axis=0))
        grown = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / grown * (new - weights)
        ahead_t = new_t + (momentum - 1) / grown * (new_t - thresholds)
        weights, thresholds, momentum = new, new_t, grown
    return weights, np.sort(thresholds)


def text_words(docs: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """``docs`` with the list of distinct lower-case words of ``text_col`` in its place."""
    kept = [c for c in docs.columns if c not in (text_col, out_col)]
    docs = docs.select(*kept, F.col(text_col).cast("string").alias(out_col))
    schema = docs.select(*kept, F.array(F.lit("")).alias(out_col)).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sorted(set(WORD.findall((t.as_py() or "").lower()))) for t in batch.column(out_col)]
            yield batch.set_column(batch.num_columns - 1, out_col, pa.array(words, pa.list_(pa.string())))

    return docs.mapInArrow(run, schema)


def fit_severity(
    docs: DataFrame,
    grades: DataFrame,
    grade_col: str = "grade",
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
    min_texts: int = MIN_TEXTS,
) -> SeverityModel:
    """Model fitted on the texts of at most ``sample_rows`` graded documents.

    ``grades`` has ``id_col`` and whole-number grades from 0. The sample is the
    rows with the smallest hash of their id, so it is the same in every run.
    Only words in ``min_texts`` sampled texts or more count. Rows without an id
    or grade are ignored. Without any graded text, or if all grades are 0, the
    model gives every text severity 0.
    """
    sample = (
        grades.select(F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade"))
        .where("id is not null and grade >= 0")
        .groupBy("id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    words = text_words(texts, "text", "words").select("id", "grade", F.explode("words").alias("word")).persist()
    frequent = words.groupBy("word").count().where(F.col("count") >= min_texts).select("word")
    pairs = words.join(frequent, "word").toArrow()
    words.unpersist()
    if not len(pairs):
        return SeverityModel({}, ())
    ids = pairs["id"].combine_chunks().dictionary_encode()
    vocabulary = pairs["word"].combine_chunks().dictionary_encode()
    rows = ids.indices.to_numpy()
    grade = np.zeros(len(ids.dictionary), dtype=np.int64)
    grade[rows] = pairs["grade"].to_numpy()
    if not grade.any():
        return SeverityModel({}, ())
    weights, thresholds = fit_ordinal(rows, vocabulary.indices.to_numpy(), grade, len(vocabulary.dictionary))
    used = np.flatnonzero(weights)
    return SeverityModel(
        dict(zip(vocabulary.dictionary.take(pa.array(used)).to_pylist(), weights[used].tolist())),
        tuple(thresholds.tolist()),
    )


def with_severity(
    docs: DataFrame, model: SeverityModel, text_col: str = "text", out_col: str = "severity"
) -> DataFrame:
    """``docs`` with the expected severity of each whole text; null and empty texts are scored without words.

    Every row and column is kept, but an existing ``out_col`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(out_col)
    schema = docs.withColumn(out_col, F.lit(0.0)).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.severity(text.as_py()) for text in batch.column(text_col)]
            yield batch.append_column(out_col, pa.array(found, pa.float64()))

    return docs.mapInArrow(run, schema)
