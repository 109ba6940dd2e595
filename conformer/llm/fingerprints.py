"""Document fingerprints by one-permutation MinHash.

Every shingle of a text is hashed once.  The hash picks a bin and each bin keeps its
smallest value; empty bins borrow from the bins that a fixed random walk names (optimal
densification).  Only a few low bits of every bin are stored, and the likeness of two
fingerprints is corrected for bits that agree by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conformer.llm.text_hash import mix, shingle_hashes, word_hashes

BINS = 512
BITS = 4  # two bins to a byte
SHINGLE_WORDS = 5
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


@cache
def _donors(walk: int) -> np.ndarray:
    """For each bin the bins that it asks in turn: steps 16 * ``walk`` to 16 * ``walk`` + 15 of its random walk."""
    steps = np.arange(16 * walk + 1, 16 * walk + 17, dtype=np.uint64) * np.uint64(BINS)
    return (mix(np.arange(BINS, dtype=np.uint64)[:, None] + steps) % np.uint64(BINS)).astype(np.int64)


def fingerprint(data: np.ndarray) -> bytes:
    """Packed fingerprint of a text's UTF-8 bytes; a text without words gives no bytes."""
    hashes = shingle_hashes(word_hashes(data)[1], SHINGLE_WORDS)
    if not len(hashes):
        return b""
    smallest = np.full(BINS, _EMPTY)
    np.minimum.at(smallest, (hashes % np.uint64(BINS)).astype(np.int64), hashes >> np.uint64(9))
    filled, walk = smallest != _EMPTY, 0
    dense, empty = smallest.copy(), np.flatnonzero(~filled)
    while len(empty):
        donors = _donors(walk)[empty]
        full = filled[donors]
        first = full.argmax(axis=1)
        found = full[np.arange(len(empty)), first]
        dense[empty[found]] = smallest[donors[found, first[found]]]
        empty, walk = empty[~found], walk + 1
    low = (mix(dense) & np.uint64(15)).astype(np.uint8)
    return (low[::2] << 4 | low[1::2]).tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """Estimated Jaccard similarity of two texts' shingles; two texts without words are alike."""
    if not one or not other:
        return float(one == other)
    differing = np.frombuffer(one, np.uint8) ^ np.frombuffer(other, np.uint8)
    same = (np.count_nonzero(differing & 15 == 0) + np.count_nonzero(differing >> 4 == 0)) / BINS
    chance = 2.0**-BITS
    return max(0.0, (same - chance) / (1 - chance))


_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each text of a partition in order, against its edited text and the next one."""
    names = [c.split()[0] for c in _RESULT.split(", ")]
    last = None
    for batch in batches:
        rows = []
        for range_no, ahead, doc_id, text in zip(*(batch.column(k) for k in range(4)), strict=True):
            text = text.as_py() or ""
            sketch = fingerprint(np.frombuffer(text.encode(), dtype=np.uint8))
            if last and last[0] == range_no.as_py():
                _, last_id, last_text, last_sketch = last
                moved = len(last_text) // 4
                edited = (last_text[:len(last_text) - moved] + text[:moved]).encode()
                edited_sketch = fingerprint(np.frombuffer(edited, dtype=np.uint8))
                rows.append((last_id, len(last_text), hashlib.sha256(edited).hexdigest(), last_sketch.hex(), edited_sketch.hex(),
                             likeness(last_sketch, edited_sketch), likeness(last_sketch, sketch)))
            last = None if ahead.as_py() else (range_no.as_py(), doc_id.as_py(), text, sketch)
        types = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a version of it whose last quarter comes from the next document.

    The next document is the one that follows by doc_id (after the last, the first); rows
    with equal doc_id follow each other in text order.  A NULL text is empty, and so is its
    fingerprint.  doc_id must not be NULL; such rows have no place in the order and are left out.

    Texts are shuffled once, into ranges of doc_id.  The first document of each range also
    goes to the end of the range before it, so that every document meets its successor.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)] or [0.5], 100 * ranges)).first()[0] or []
    ends = [float("-inf"), *sorted({float(cut) for cut in cuts if ranges > 1}), float("inf")]
    placed = docs.withColumn("range", F.lit(0))
    if len(ends) > 2:
        numbered = Bucketizer(splits=ends, inputCol="key", outputCol="range").transform(docs.withColumn("key", F.col("doc_id").cast("double")))
        placed = numbered.withColumn("range", F.col("range").cast("int"))
    firsts = sorted(placed.groupBy("range").agg(F.min("doc_id")).collect())  # one row for each range
    before = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}
    here = F.struct("range", F.lit(False).alias("ahead"))
    if before:
        previous = spark.createDataFrame([(k, int(v)) for k, v in before.items()], "doc_id long, previous int")
        placed = placed.join(F.broadcast(previous), "doc_id", "left")
        ahead = F.struct(F.col("previous").alias("range"), F.lit(True).alias("ahead"))
        placed = placed.withColumn("place", F.explode(F.when(F.col("previous").isNull(), F.array(here)).otherwise(F.array(here, ahead))))
    else:
        placed = placed.withColumn("place", here)
    return (
        placed.select("place.range", "place.ahead", "doc_id", "text")
        .repartitionById(ranges, F.col("range"))
        .sortWithinPartitions("range", "ahead", "doc_id", "text")
        .mapInArrow(_compare_neighbours, _RESULT)
    )
