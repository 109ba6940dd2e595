"""Toxicity scores from two Kneser-Ney models of letter sequences, one for each class.

A word's log-likelihood is the sum over its letters, each predicted from the
letters before it.  The toxic and the ordinary model discount their own counts and
give the freed mass to continuation counts that they share, so an expression that
is rare in both says little.  A document is compared by length-normalised
log-likelihoods: the mean difference for a letter, and the shares of words that the
toxic model finds much likelier, which show a few insults in an otherwise plain text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conformer.llm.storage import discard, stored
from conformer.llm.text_hash import mix, text_bytes
from conformer.session import DEFAULT_BROADCAST_ROWS

ORDER = 4
TABLE_BITS = 20
DISCOUNT = 0.75
#: How much likelier the toxic model must find a word before it counts, as natural logarithms.
#: The higher levels are all but certain, and need many labelled documents to be reached.
LEVELS = np.array([2.0, 3.0, 4.5, 6.0, 9.0])
REJECT_AT = 0.3
#: Labelled texts are measured in so many parts, each with models that have counted the others.
FOLDS = 5

_SPACE = 32
_FOLD = np.full(256, _SPACE, dtype=np.uint8)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)
_SLICE = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _letters(data: np.ndarray) -> np.ndarray:
    """Lower-case letters of a text, with one blank around every word."""
    folded = _FOLD[data]
    kept = folded != _SPACE
    kept[1:] |= folded[:-1] != _SPACE
    return np.concatenate(([_SPACE], folded[kept], [_SPACE])).astype(np.uint8)


def _buckets(letters: np.ndarray, start: int, length: int, count: int) -> np.ndarray:
    total = np.zeros(count, dtype=np.uint64)
    for k in range(start, start + length):
        total = total * _STEP + letters[k:k + count] + np.uint64(1)
    return (mix(total) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def _slices(data: np.ndarray) -> Iterator[np.ndarray]:
    """Letters of a text, in slices that overlap by one context, so memory stays bounded."""
    for at in range(0, max(len(data), 1), _SLICE):
        yield _letters(data[max(0, at - ORDER + 1):at + _SLICE])


_TIMES = [f"{label}_{fold}" for fold in range(FOLDS) for label in ("ordinary", "toxic")]
_COUNTS = "gram int, context int, suffix int, suffix_context int, " + ", ".join(f"{c} long" for c in _TIMES)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter sequences of one task's labelled texts, with how often each class has them in each ``fold``."""
    size = 1 << TABLE_BITS
    counts, parts = np.zeros((FOLDS, 2, size), dtype=np.int64), np.zeros((3, size), dtype=np.int32)
    for batch in batches:
        for data, toxic, fold in zip(text_bytes(batch.column("text")), batch.column("toxic").to_pylist(), batch.column("fold").to_pylist(), strict=True):
            for letters in _slices(data):
                n = max(0, len(letters) - ORDER + 1)
                grams, first, times = np.unique(_buckets(letters, 0, ORDER, n), return_index=True, return_counts=True)
                counts[fold, int(toxic), grams] += times
                for k, (start, length) in enumerate(((0, ORDER - 1), (1, ORDER - 1), (1, ORDER - 2))):
                    parts[k, grams] = _buckets(letters, start, length, n)[first]
    counts = counts.reshape(2 * FOLDS, size)
    seen = np.flatnonzero(counts.any(axis=0))
    columns = [seen.astype(np.int32), *parts[:, seen], *counts[:, seen]]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in _COUNTS.split(", ")])


@dataclass
class ToxicityModel:
    """Log-likelihood ratios by letter sequence and, where a sequence is new, by its context."""

    gram_ratio: np.ndarray
    context_ratio: np.ndarray
    weights: np.ndarray

    def evidence(self, data: np.ndarray) -> np.ndarray:
        """Mean log-likelihood difference of a letter, and the share of words above each level."""
        total = letters_seen = words = 0.0
        above = np.zeros(len(LEVELS))
        for letters in _slices(data):
            n = len(letters) - ORDER + 1
            if n <= 0:
                continue
            ratio = self.gram_ratio[_buckets(letters, 0, ORDER, n)]
            new = np.flatnonzero(np.isnan(ratio))
            ratio[new] = self.context_ratio[_buckets(letters, 0, ORDER - 1, n)[new]]
            ends = letters[ORDER - 1:] == _SPACE
            word = np.cumsum(ends) - ends  # the blank after a word belongs to it
            by_word = np.bincount(word, ratio)
            total, letters_seen = total + float(ratio.sum()), letters_seen + n
            above += (by_word[:, None] > LEVELS).sum(axis=0)
            words += len(by_word)
        return np.concatenate(([total / max(letters_seen, 1)], above / max(words, 1)))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_features(evidence) @ self.weights, -30, 30)))

    def score(self, text: Column | str) -> Column:
        """Probability that each text is toxic; NULL reads as an empty text."""
        model = self

        @F.arrow_udf(T.DoubleType())
        def toxicity(texts: pa.Array) -> pa.Array:
            found = np.array([model.evidence(data) for data in text_bytes(texts)]).reshape(-1, 1 + len(LEVELS))
            return pa.array(model.probability(found))

        return toxicity(text)


def _features(evidence: np.ndarray) -> np.ndarray:
    """Intercept, mean difference, and the shares of words on a scale where 1% is already a lot."""
    return np.column_stack([np.ones(len(evidence)), evidence[:, 0] * 10, np.minimum(evidence[:, 1:] * 100, 3)])


def _log_ratios(counts: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Kneser-Ney log-likelihood ratios from aggregated counts of letter sequences."""
    size = 1 << TABLE_BITS
    gram, context, suffix, suffix_context = (counts[k] for k in ("gram", "context", "suffix", "suffix_context"))

    def total(at: np.ndarray, weight: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(at, weight, minlength=size)

    # Shared backoff: in how many contexts has this continuation been seen, in either class?
    continued, contexts = total(suffix)[suffix], total(suffix_context)[suffix_context]
    _, first = np.unique(suffix, return_index=True)
    kinds = total(suffix_context[first])[suffix_context]
    shared = (np.maximum(continued - DISCOUNT, 0) + DISCOUNT * kinds / 64) / contexts
    chance, freed = {}, {}
    for label in ("toxic", "ordinary"):
        own = counts[label].astype(float)
        of_context, types = total(context, own), total(context, (own > 0).astype(float))
        freed[label] = np.where(of_context > 0, DISCOUNT * types / np.maximum(of_context, 1), 1.0)
        chance[label] = np.maximum(own - DISCOUNT, 0) / np.maximum(of_context, 1)[context] + freed[label][context] * shared
    grams = np.full(size, np.nan, dtype=np.float32)
    grams[gram] = np.log(chance["toxic"] / chance["ordinary"])
    return grams, np.log(freed["toxic"] / freed["ordinary"]).astype(np.float32)


def _logistic(measured: DataFrame) -> np.ndarray:
    """Logistic regression of ``toxic`` on ``evidence`` with a small ridge, by Newton steps that the tasks add up."""
    size = 2 + len(LEVELS)
    found = np.zeros(size)
    for _ in range(50):

        def add_up(batches: Iterator[pa.RecordBatch], weights: np.ndarray = found) -> Iterator[pa.RecordBatch]:
            gradient, curvature = np.zeros(size), np.zeros((size, size))
            for batch in batches:
                features = _features(batch.column("evidence").flatten().to_numpy().reshape(-1, size - 1))
                p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
                gradient += features.T @ (batch.column("toxic").to_numpy() - p)
                curvature += (features * (p * (1 - p))[:, None]).T @ features
            yield pa.RecordBatch.from_arrays([pa.array([[*gradient, *curvature.ravel()]], pa.list_(pa.float64()))], ["sums"])

        sums = np.sum([r.sums for r in measured.mapInArrow(add_up, "sums array<double>").collect()], axis=0)
        step = np.linalg.solve(sums[size:].reshape(size, size) + 0.05 * np.eye(size), sums[:size] - 0.05 * found)
        found = found + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return found.round(6)  # the order in which tasks add up does not show


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from all documents whose ``toxic`` label is 0 or 1.

    The models count the letter sequences of every labelled text.  The score's scale comes from
    all of them too: each fifth, by a hash of doc_id, is measured with models that have counted only the
    others.  Rows without a label or doc_id are ignored.  With no toxic or no ordinary rows, every score is near 0.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    rows = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(rows) < 2:
        size = 1 << TABLE_BITS
        zeros = np.zeros(size, dtype=np.float32)
        return ToxicityModel(zeros, zeros, np.array([-30.0, *np.zeros(1 + len(LEVELS))]))
    known = known.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(FOLDS)))
    small = sum(rows.values()) <= DEFAULT_BROADCAST_ROWS
    read = docs.select("doc_id", "text").join(F.broadcast(known) if small else known, "doc_id")
    counted = (
        read.select("text", "toxic", "fold").mapInArrow(_count_grams, _COUNTS)
        .groupBy("gram").agg(*[F.max(c).alias(c) for c in ("context", "suffix", "suffix_context")],
                             *[F.sum(c).alias(c) for c in _TIMES])
        .toPandas()  # at most 2^TABLE_BITS rows
    )

    def learn(folds: list[int]) -> ToxicityModel:
        times = {label: sum(counted[f"{label}_{fold}"].to_numpy() for fold in folds) for label in ("toxic", "ordinary")}
        seen = times["toxic"] + times["ordinary"] > 0
        counts = {c: counted[c].to_numpy()[seen] for c in ("gram", "context", "suffix", "suffix_context")}
        counts |= {label: found[seen] for label, found in times.items()}
        return ToxicityModel(*_log_ratios(counts), np.array([-4.0, 1.0, *np.ones(len(LEVELS))]))

    model = learn([*range(FOLDS)])
    others = [learn([k for k in range(FOLDS) if k != fold]) for fold in range(FOLDS)]

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def evidence(texts: pa.Array, folds: pa.Array) -> pa.Array:
        found = [others[fold].evidence(data).tolist() for data, fold in zip(text_bytes(texts), folds.to_pylist(), strict=True)]
        return pa.array(found, pa.list_(pa.float64()))

    measured = stored(read.select("toxic", evidence("text", "fold").alias("evidence")), "toxicity-evidence")
    if measured.select("toxic").distinct().count() == 2:
        model.weights = _logistic(measured)
    discard(measured)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a ``toxicity`` column (0 to 1); any column of that name is replaced."""
    return docs.withColumn("toxicity", model.score("text"))
