"""Toxicity grades by cumulative-link ordinal regression on word features."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIT_DOCUMENTS = 30_000
VOCABULARY = 4096
LEAST_DOCUMENTS = 5
LEAST_CHI2 = 30.0


class OrdinalModel:
    """Severity grades from 0 up: one weight per word, shared by all thresholds between grades.

    P(grade >= k) = sigmoid(sum of the weights of the words present - threshold k).
    """

    def __init__(self, weights: dict[str, float], thresholds: np.ndarray):
        self.weights = weights
        self.thresholds = thresholds

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Probability of reaching each grade from 1 up, one row per score."""
        return _sigmoid(scores[:, None] - self.thresholds)

    def score(self, text: str | None) -> float:
        return sum(self.weights[w] for w in self.weights.keys() & words(text))


def words(text: str | None) -> set[str]:
    return {w.strip(".,;:!?\"'()[]") for w in (text or "").lower().split()}


def fit_toxicity(
    docs: DataFrame, grades: DataFrame, fit_documents: int = FIT_DOCUMENTS, id_column: str = "doc_id", text_column: str = "text"
) -> OrdinalModel:
    """Fit on the ``fit_documents`` graded documents with the smallest hashes of their ids.

    ``grades`` holds ``(id, grade)`` with whole grades from 0; null ids, null and
    negative grades are left out. The words used are at most ``VOCABULARY``,
    those that depend most on the grade over the fitted documents. Without
    graded documents, or with one grade only, every document gets grade 0.
    """
    graded = grades.where("id is not null and grade >= 0").select(F.col("id").alias("graded_id"), F.col("grade").cast("int").alias("grade"))
    graded = graded.dropDuplicates(["graded_id"]).orderBy(F.xxhash64("graded_id"), "graded_id").limit(fit_documents)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    sample = texts.join(F.broadcast(graded), F.col("id") == F.col("graded_id")).select("grade", "text").persist()
    counts = sample.mapInArrow(_count_words, "word string, grade int, docs long").groupBy("word", "grade").agg(F.sum("docs").alias("docs"))
    per_word = counts.groupBy("word").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("grade", "docs")).alias("by_grade"))
    sizes = {r["grade"]: r["count"] for r in sample.groupBy("grade").count().collect()}
    if len(sizes) < 2:
        sample.unpersist()
        return OrdinalModel({}, np.array([30.0]))
    total = sum(sizes.values())
    chi2 = F.lit(0.0)
    shares = F.map_from_entries("by_grade")
    for grade, size in sizes.items():
        expected = F.col("docs") * F.lit(size / total)
        chi2 += (F.coalesce(shares[grade], F.lit(0)) - expected) ** 2 / expected
    useful = per_word.where((F.col("docs") >= LEAST_DOCUMENTS) & (F.col("word") != "")).select("word", chi2.alias("chi2"))
    useful = useful.where(F.col("chi2") >= LEAST_CHI2).orderBy(F.desc("chi2"), "word").limit(VOCABULARY)
    vocabulary = [r["word"] for r in useful.collect()]
    rows = sample.mapInArrow(partial(_present, vocabulary=vocabulary), "grade int, words array<int>")
    patterns = rows.groupBy("grade", "words").count().collect()
    sample.unpersist()
    return _fit(vocabulary, [(r["grade"], r["words"], r["count"]) for r in patterns])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[int, Counter[str]] = {}
        for grade, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts.setdefault(grade, Counter()).update(words(text))
        rows = [(w, grade, n) for grade, c in counts.items() for w, n in c.items()]
        if rows:
            names, grades, docs = zip(*rows)
            yield pa.record_batch([pa.array(names), pa.array(grades, pa.int32()), pa.array(docs, pa.int64())], ["word", "grade", "docs"])


def _present(batches: Iterator[pa.RecordBatch], vocabulary: list[str]) -> Iterator[pa.RecordBatch]:
    numbers = {w: i for i, w in enumerate(vocabulary)}
    for batch in batches:
        found = [sorted(numbers[w] for w in numbers.keys() & words(text)) for text in batch.column(1).to_pylist()]
        yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["grade", "words"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _fit(vocabulary: list[str], patterns: list[tuple[int, list[int], int]], penalty: float = 1.0, steps: int = 2000) -> OrdinalModel:
    """Maximum likelihood with a quadratic penalty on the weights, by accelerated gradient steps.

    Thresholds are kept ascending by learning the first and the logarithms of
    the gaps between them.
    """
    patterns = sorted(patterns)
    grade = np.array([g for g, _, _ in patterns])
    times = np.array([n for _, _, n in patterns], float)
    owner = np.repeat(np.arange(len(patterns)), [len(w) for _, w, _ in patterns])
    word = np.array([i for _, w, _ in patterns for i in w], np.int64)
    top = int(grade.max())
    total = times.sum()
    reached = np.array([times[grade >= k].sum() / total for k in range(1, top + 1)])
    start = -np.log(np.clip(reached, 1e-6, 1 - 1e-6) / (1 - np.clip(reached, 1e-6, 1 - 1e-6)))
    gaps = np.log(np.maximum(np.diff(start), 1e-3))
    x = np.concatenate([np.zeros(len(vocabulary)), start[:1], gaps])
    split = len(vocabulary)
    mean, spread = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        weights, thresholds = x[:split], _thresholds(x[split:])
        scores = np.bincount(owner, weights[word], len(patterns))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        above, below = _sigmoid(scores - edges[grade]), _sigmoid(scores - edges[grade + 1])
        likely = np.maximum(above - below, 1e-12)
        from_above, from_below = above * (1 - above) / likely * times, below * (1 - below) / likely * times
        slope = np.zeros_like(x)
        slope[:split] = np.bincount(word, (from_below - from_above)[owner], split) + penalty * weights
        by_edge = np.bincount(grade, from_above, top + 2) - np.bincount(grade + 1, from_below, top + 2)
        by_edge = by_edge[1 : top + 1]
        slope[split] = by_edge.sum()
        for k in range(1, top):
            slope[split + k] = by_edge[k:].sum() * np.exp(x[split + k])
        mean += 0.1 * (slope - mean)
        spread += 0.01 * (slope**2 - spread)
        rate = 0.1 / (1 + step / 200)
        x -= rate * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return OrdinalModel(dict(zip(vocabulary, x[:split].tolist())), _thresholds(x[split:]))


def _thresholds(x: np.ndarray) -> np.ndarray:
    return x[0] + np.concatenate([[0.0], np.cumsum(np.exp(x[1:]))])


def toxicity_severity(docs: DataFrame, model: OrdinalModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, severity, grade, toxic)`` for every row of ``docs``.

    ``severity`` is the expected grade, ``grade`` the median one, and ``toxic``
    says that grade 1 or more is likelier than not. Null and empty texts have
    no words and get the severity of such a text.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([known.value.score(t) for t in batch.column(1).to_pylist()], float)
            reached = known.value.at_least(scores)
            median = (reached >= 0.5).sum(1).astype(np.int32)
            yield pa.record_batch([batch.column(0), pa.array(reached.sum(1)), pa.array(median), pa.array(median > 0)], ["id", "severity", "grade", "toxic"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(grade, f"id {kind}, severity double, grade int, toxic boolean")
