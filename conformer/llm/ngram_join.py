"""Exact self-join of documents by the Jaccard similarity of their word n-grams.

Every n-gram is hashed into one block of a parity sketch, where XOR folds it in.  Two
sketches differ in no more blocks than their sets differ in n-grams.  Similar sets of a
size band differ in so few that at least one filled block must be equal (pigeonhole), so
documents are joined on single blocks and then verified on their whole n-gram sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conformer.llm.links import connected, link_groups
from conformer.llm.storage import discard, stored
from conformer.llm.text_hash import mix, shingle_hashes, text_bytes, word_hashes
from conformer.session import DEFAULT_BROADCAST_ROWS

BAND_GROWTH = 1.25
#: Sets and bytes of sets that one task compares with as many others.
BLOCK_SETS, BLOCK_BYTES = 700, 8 << 20
#: Sketch blocks are matched in so many parts, one after the other, so that only one part's shuffle is on disk.
KEY_PARTS = 4


def ngram_set(data: np.ndarray, words: int) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams of a text's UTF-8 bytes."""
    return np.unique(shingle_hashes(word_hashes(data)[1], words))


@cache
def size_bands(percent: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """First set size of each band, and the blocks and spare blocks of its sketches.

    In a band of sets up to h n-grams, sets that are ``percent`` similar differ in at most
    2h(100-p)/(100+p) of them.  The sketch has one block more than that, and spare blocks
    so that the equal ones are hardly ever all empty.
    """
    starts, sketches, low = [], [], 1
    while low < 1 << 40:
        high = max(low + 1, int(low * BAND_GROWTH))
        differing = 2 * (high - 1) * (100 - percent) // (100 + percent)
        spare = 0
        for _ in range(4 if differing else 0):
            blocks = differing + 1 + spare
            empty = blocks * math.exp(-low * percent / 100 / blocks)
            spare = max(1, math.ceil(empty + 4 * math.sqrt(empty)))
        starts.append(low)
        sketches.append((differing + 1 + spare, spare))
        low = high
    return np.array(starts), sketches


def sketch_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """One key for each block of the parity sketches of an n-gram set.

    A set is sketched for its own size band and for the larger ones in which it may have
    a similar partner.  Empty blocks give a key only when a set has more of them than
    spare ones, as then they might be all that two similar sets have in common.
    """
    starts, sketches = size_bands(percent)
    keys, band = [], int(np.searchsorted(starts, len(grams), side="right")) - 1
    while starts[band] * percent <= 100 * len(grams):
        blocks, spare = sketches[band]
        parity = np.zeros(blocks, dtype=np.uint64)
        np.bitwise_xor.at(parity, (grams % np.uint64(blocks)).astype(np.int64), mix(grams))
        chosen = np.flatnonzero(parity)
        if blocks - len(chosen) > spare:
            chosen = np.arange(blocks)
        keys.append(mix(mix(parity[chosen]) + chosen.astype(np.uint64) + np.uint64(band << 44)))
        band += 1
    return np.concatenate(keys)


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: size and digest of its n-gram set, and its sketch keys.

    A task gives the keys of equal sets once, so that copies do not pile up on a key.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sizes, digests, keys = [], [], []
                for data in text_bytes(part.column("text")):
                    grams = ngram_set(data, words)
                    digest = int(mix(mix(grams ^ np.uint64(len(grams))).sum(keepdims=True)).view(np.int64)[0]) if len(grams) else None
                    sizes.append(len(grams))
                    keys.append(sketch_keys(grams, percent).view(np.int64) if len(grams) and digest not in seen else np.zeros(0, np.int64))
                    digests.append(digest)
                    seen.add(digest)
                edges = np.cumsum([0, *map(len, keys)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate(keys)))],
                    ["doc_id", "n_shingles", "node", "keys"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, n_shingles long, node long, keys array<long>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """(node, grams): the n-gram set of each text as packed 64-bit hashes."""

    @F.arrow_udf("binary")
    def grams(texts: pa.Array) -> pa.Array:
        return pa.array([ngram_set(data, words).tobytes() for data in text_bytes(texts)], pa.binary())

    return docs.select("node", grams("text").alias("grams"))


def _similar(percent: int):
    @F.arrow_udf("boolean")
    def similar(ones: pa.Array, others: pa.Array) -> pa.Array:
        found = []
        for one, other in zip(ones, others, strict=True):
            a, b = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (one, other))
            shared = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pa.array(found, pa.bool_())

    return similar


def _parts_of(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links (a, b) that hold the similar sets of ``rows`` together, at most one for each set."""
    grams = [np.frombuffer(g, dtype=np.uint64) for g in rows["grams"]]
    sizes = np.array([len(g) for g in grams])
    owner = np.repeat(np.arange(len(grams)), sizes)
    _, gram, times = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times > 1)
    place = np.full(len(times), -1)
    place[shared] = np.arange(len(shared))
    owner, gram = owner[place[gram] >= 0], place[gram][place[gram] >= 0]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    common = np.zeros((len(grams), len(grams)), dtype=np.float32)
    for first in range(0, len(shared), 4096):  # which set has which n-gram, a slice at a time
        part = slice(*np.searchsorted(gram, (first, first + 4096)))
        has = np.zeros((len(grams), 4096), dtype=np.float32)
        has[owner[part], gram[part] - first] = 1
        common += has @ has.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    label, before = np.arange(len(grams)), None
    while before is None or (label != before).any():
        before = label
        label = np.where(linked, label, len(grams)).min(axis=1)
    node = rows["node"].to_numpy()
    tied = label != np.arange(len(grams))
    return pd.DataFrame({"a": node[tied], "b": node[label[tied]]})


def _compare_families(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links among sets that share blocks through others, though most are not similar.

    Versions of one text may all share blocks and yet differ too much.  Each such family is
    cut into blocks of bounded size, and every two blocks are compared within a task.
    """
    first = members.groupBy("key").agg(F.min("node").alias("b"))
    families = connected(members.join(first, "key").select(F.col("node").alias("a"), "b"))
    named = families.unionByName(families.select(F.col("root").alias("node"), "root").distinct())
    rows = stored(named.join(sets, "node"), "set-families")
    blocks = rows.groupBy("root").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum(F.octet_length("grams")) / BLOCK_BYTES)).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = rows.join(blocks, "root").select("root", "node", "grams", own.alias("own"), other.alias("other"))
    dealt = dealt.select("root", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "node", "grams")
    # Else Spark would keep a whole family together, as its rows already are.
    dealt = dealt.repartition("root", "one", "two")
    return dealt.groupBy("root", "one", "two").applyInPandas(lambda rows: _parts_of(rows, percent), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document with the group of near duplicates that it belongs to.

    Documents are linked when the Jaccard similarity of their sets of ``words``-grams is at
    least ``percent`` per cent; a shorter text counts as one n-gram.  Words end at ASCII
    white space, and A-Z equals a-z.  Returns doc_id, n_shingles (set size) and component_id,
    the smallest doc_id reachable by links.  Texts that are NULL or have no words are linked
    with nothing.  doc_id should be unique; rows that repeat one are treated alike.
    """
    sketches = stored(_sketches(docs, words, percent), "parity-sketches")
    key = Window.partitionBy("key")
    matches = []
    for part in range(KEY_PARTS):
        keys = F.filter("keys", lambda k: F.pmod(k, F.lit(KEY_PARTS)) == part)
        matches.append(stored(
            sketches.select("node", F.explode(keys).alias("key"))
            .withColumn("low", F.min("node").over(key)).withColumn("high", F.max("node").over(key))
            .where("low < high").select("key", "node").distinct(), "sketch-matches"))
    members = reduce(DataFrame.unionAll, matches)
    whole, sketches = sketches, stored(sketches.drop("keys"), "set-sizes")
    discard(whole)
    # Read again only one text of each set that shares a block with another one.
    first = sketches.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    wanted = stored(first.join(members.select("node").distinct(), "node", "left_semi"), "sketch-texts")
    small = wanted.count() <= DEFAULT_BROADCAST_ROWS
    texts = docs.select("doc_id", "text").join(F.broadcast(wanted) if small else wanted, "doc_id")
    sets = stored(_sets(texts, words), "ngram-sets")
    similar = _similar(percent)

    def verify(pairs: DataFrame) -> DataFrame:
        one, other = (sets.select(F.col("node").alias(n), F.col("grams").alias(f"grams_{n}")) for n in ("a", "b"))
        return pairs.join(one, "a").join(other, "b").where(similar("grams_a", "grams_b")).select("a", "b")

    roots = link_groups(members, verify, lambda rest: _compare_families(rest, sets, percent))
    discard(sets, wanted, *matches)
    parts = first.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = parts.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    by_node = parts.join(named, "root").select("node", "component_id")
    return sketches.select("doc_id", "n_shingles", "node").join(by_node, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that of the smallest doc_id."""
    dropped = near_duplicates(docs, words, percent).where("doc_id <> component_id").select("doc_id")
    small = stored(dropped, "near-duplicates")
    return docs.join(F.broadcast(small) if small.count() <= DEFAULT_BROADCAST_ROWS else small, "doc_id", "left_anti")
