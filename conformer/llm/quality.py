"""Graded text quality by ordinal regression on hashed text features.

One weight vector gives a document's quality on a continuous scale, and ordered
thresholds cut that scale into grades (a cumulative-link model with a logistic
link), so grades keep their order and share what they teach.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conformer.llm.text_hash import text_bytes, word_hashes

FEATURES = 2048
#: Graded rows that the model is fitted on, at most.
SAMPLE_ROWS = 6_000
#: Distinct grades up to which each has a threshold of its own.
MOST_GRADES = 100
_SLICE = 1 << 20


def text_features(data: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed byte triples; feature 0 is the share of repeated words."""
    counts = np.zeros(FEATURES)
    for at in range(0, len(data), _SLICE):
        part = data[at:at + _SLICE + 2].astype(np.uint32)
        if len(part) > 2:
            triple = (part[:-2] << np.uint32(16)) | (part[1:-1] << np.uint32(8)) | part[2:]
            counts += np.bincount((triple * np.uint32(0x9E3779B1)) >> np.uint32(21), minlength=FEATURES)
    features = np.sqrt(counts / max(counts.sum(), 1))
    _, words = word_hashes(data)
    features[0] = np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0
    return features.astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Grades in order, the shared weights, and one threshold between neighbouring grades."""

    grades: list[float]
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray) -> np.ndarray:
        """Probability of each grade but the lowest, or a higher one."""
        return _sigmoid(features @ self.weights[:, None] - self.thresholds)

    def predict(self, text: Column | str, at_least: float | None = None) -> Column:
        """Struct of expected_grade and tail_probability, that of grade ``at_least`` (default: the highest) or more."""
        model, grades = self, np.array(self.grades)
        tail = len(grades) - 2 if at_least is None else int(np.searchsorted(grades, at_least)) - 1

        @F.arrow_udf(T.StructType().add("expected_grade", "double").add("tail_probability", "double"))
        def quality(texts: pa.Array) -> pa.Array:
            found = np.array([model.tails(text_features(data)[None])[0] for data in text_bytes(texts)])
            found = found.reshape(-1, len(grades) - 1)
            expected = grades[0] + found @ np.diff(grades)
            chosen = found[:, min(tail, len(grades) - 2)] if tail >= 0 and len(grades) > 1 else np.ones(len(found))
            return pa.StructArray.from_arrays([pa.array(expected), pa.array(chosen)], ["expected_grade", "tail_probability"])

        return quality(text)


def fit_ordinal(features: np.ndarray, grade: np.ndarray, levels: int, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the cumulative-link likelihood.

    ``grade`` holds the places 0 to levels - 1.  Thresholds are a first value and
    positive gaps, so they cannot cross.
    """
    n, width = features.shape
    above = (grade[:, None] > np.arange(levels - 1)).astype(np.float32)
    shares = np.clip(above.mean(axis=0), 0.01, 0.99)
    start = -np.log(shares / (1 - shares))
    gaps = np.log(np.maximum(np.diff(start), 0.05))
    value = np.concatenate([np.zeros(width), start[:1], gaps])
    first, second = np.zeros_like(value), np.zeros_like(value)
    rows = np.arange(n)
    for step in range(1, steps + 1):
        weights, spread = value[:width].astype(np.float32), np.exp(value[width + 1:])
        cuts = value[width] + np.concatenate([[0], np.cumsum(spread)])
        tails = np.column_stack([np.ones(n), _sigmoid((features @ weights)[:, None] - cuts), np.zeros(n)])
        slope = tails * (1 - tails)
        chance = np.maximum(tails[rows, grade] - tails[rows, grade + 1], 1e-9)
        by_score = (slope[rows, grade] - slope[rows, grade + 1]) / chance
        by_cut = np.zeros((n, levels + 1))
        by_cut[rows, grade] -= slope[rows, grade] / chance
        by_cut[rows, grade + 1] += slope[rows, grade + 1] / chance
        of_cuts = by_cut[:, 1:-1].mean(axis=0)
        of_gaps = spread * np.cumsum(of_cuts[::-1])[::-1][1:]
        gradient = np.concatenate([features.T @ by_score.astype(np.float32) / n - 1e-5 * weights, [of_cuts.sum()], of_gaps])
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        value += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return value[:width].astype(np.float32), value[width] + np.concatenate([[0], np.cumsum(np.exp(value[width + 1:]))])


def _binned(known: DataFrame) -> DataFrame:
    """``known`` with each grade replaced by the mean of its bin; the bins hold about equally many rows and cover all grades."""
    shares = [k / MOST_GRADES for k in range(MOST_GRADES)]
    edges = sorted(set(known.agg(F.percentile_approx("grade", shares)).first()[0]))
    place = F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge < F.col("grade")))
    means = known.groupBy(place.alias("bin")).agg(F.avg("grade").alias("grade")).collect()
    return known.withColumn("grade", F.create_map(*[F.lit(x) for r in means for x in (r["bin"], r["grade"])])[place])


def train_quality(docs: DataFrame, ratings: DataFrame, grade: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the model on the documents that ``ratings`` grades in column ``grade``.

    ``sample_rows`` bounds the graded documents read, picked by a hash of doc_id so
    that each grade gets an equal part where it has enough.  Rows without a grade are
    ignored.  With fewer than two grades every document gets that grade, or 0.  More than
    ``MOST_GRADES`` distinct grades are binned over their whole range.
    """
    known = ratings.where(F.col(grade).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(grade).cast("double").alias("grade"))
    if known.select("grade").distinct().limit(MOST_GRADES + 1).count() > MOST_GRADES:
        known = _binned(known)
    rows = {r["grade"]: r["count"] for r in known.groupBy("grade").count().orderBy("grade").collect()}
    grades = list(rows)
    if len(grades) < 2:
        return QualityModel(grades or [0.0], np.zeros(FEATURES, dtype=np.float32), np.zeros(0))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) / 1e6
    share = F.create_map(*[F.lit(x) for g, n in rows.items() for x in (g, min(1.0, sample_rows / len(grades) / n))])
    sample = known.where(draw < share[F.col("grade")])

    @F.arrow_udf(T.BinaryType())
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(data).tobytes() for data in text_bytes(texts)], pa.binary())

    read = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("grade", features("text").alias("features")).toPandas()
    if read.empty:
        return QualityModel(grades[:1], np.zeros(FEATURES, dtype=np.float32), np.zeros(0))
    matrix = np.frombuffer(b"".join(read["features"]), dtype=np.float32).reshape(len(read), FEATURES)
    weights, thresholds = fit_ordinal(matrix, np.searchsorted(grades, read["grade"].to_numpy()), len(grades))
    return QualityModel(grades, weights, thresholds)


def grade_quality(docs: DataFrame, model: QualityModel, at_least: float | None = None) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``tail_probability``; columns of those names are replaced."""
    found = docs.withColumn("_quality", model.predict("text", at_least))
    for name in ("expected_grade", "tail_probability"):
        found = found.withColumn(name, F.col(f"_quality.{name}"))
    return found.drop("_quality")
