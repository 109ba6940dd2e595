"""Ranked search of a corpus for the documents that share the weightiest terms with each item.

A document's score for an item sums, over the item's terms, the term's rarity times its
saturated frequency in the document (integer BM25).  The corpus is read once: each document
is reduced to the counts of the terms that any item asks for.  Scoring then works on blocks
of such documents.  For each item, the block's documents are grouped by their presence mask,
a bitmap of the item's terms that they hold.  A mask tells the most that its documents can
score, so masks are taken in descending order of that bound, and an item is finished in the
block as soon as no further mask can reach its ten best so far.  Only those few survivors
of each task are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from conformer.llm.storage import stored
from conformer.llm.text_hash import text_bytes, word_hashes

#: Items that are searched for in one pass over the documents; more take further passes.
ITEMS_PER_PASS = 2_000
_BLOCK = 4_096
_SCALE = 1_000_000_000

#: Every byte that is neither an ASCII letter or digit nor part of a non-ASCII character ends a term.
SEPARATORS = np.ones(256, dtype=bool)
SEPARATORS[128:] = False
for _first, _last in ("09", "AZ", "az"):
    SEPARATORS[ord(_first):ord(_last) + 1] = False


def term_hashes(data: np.ndarray) -> np.ndarray:
    """64-bit hashes of the terms in a text's UTF-8 bytes, A-Z read as a-z."""
    return word_hashes(data, SEPARATORS)[1]


def term_counts(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """(doc_id, length, terms, counts): each document's number of terms, and how often it holds each of ``terms``.

    ``terms`` are sorted hashes; the column ``terms`` has their places in that order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, places, counts = [], [], []
            for data in text_bytes(batch.column("text")):
                found = term_hashes(data)
                at = np.minimum(np.searchsorted(terms, found), max(len(terms) - 1, 0))
                place, count = np.unique(at[terms[at] == found] if len(terms) else at[:0], return_counts=True)
                lengths.append(len(found))
                places.append(place.astype(np.int32))
                counts.append(count)
            ends = pa.array(np.concatenate([[0], np.cumsum([len(p) for p in places])]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*v, np.zeros(0, t)]).astype(t)))
                     for v, t in ((places, np.int32), (counts, np.int64))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists],
                                             ["doc_id", "length", "terms", "counts"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, length long, terms array<int>, counts array<long>")


def rarity(documents: int, holding: np.ndarray) -> np.ndarray:
    """The integer weight of terms that ``holding`` of all ``documents`` hold."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(h) + 1))) for h in holding], dtype=np.int64)


class Block:
    """Some documents' term counts as arrays, with what each term adds to a score before repeats."""

    def __init__(self, lengths: np.ndarray, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray, weights: np.ndarray,
                 documents: int, total_length: int):
        damping = 25 + (75 * lengths * documents) // max(total_length, 1)
        self.ends, self.terms = ends, terms
        rows = np.repeat(np.arange(len(lengths)), np.diff(ends))
        self.gains = weights[terms] * ((_SCALE * counts) // (1000 * counts + 8 * damping[rows]))
        self.present = np.zeros((len(weights), len(lengths)), dtype=bool)
        self.present[terms, rows] = True
        self.most = np.zeros(len(weights), dtype=np.int64)
        np.maximum.at(self.most, terms, self.gains)

    def scores(self, rows: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """The exact scores of the documents ``rows`` for an item that has each term ``repeats`` times."""
        sizes = self.ends[rows + 1] - self.ends[rows]
        first = np.cumsum(sizes) - sizes
        cells = np.arange(sizes.sum()) + np.repeat(self.ends[rows] - first, sizes)
        sums = np.concatenate([[0], np.cumsum(self.gains[cells] * repeats[self.terms[cells]])])
        return sums[first + sizes] - sums[first]

    def best(self, terms: np.ndarray, repeats: np.ndarray, least: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of all documents that may be among the ``wanted`` best and score ``least`` or more."""
        present = self.present[terms]
        packed = np.packbits(present, axis=0)
        masks = np.zeros((present.shape[1], -(-len(packed) // 8) * 8), dtype=np.uint8)
        masks[:, :len(packed)] = packed.T
        masks = masks.view(np.uint64)
        members = np.argsort(masks[:, 0]) if masks.shape[1] == 1 else np.lexsort(masks.T)
        starts = np.flatnonzero(np.r_[True, (masks[members[1:]] != masks[members[:-1]]).any(axis=1)])
        sizes = np.diff(np.r_[starts, len(members)])
        bound = (self.most[terms] * repeats[terms]) @ present[:, members[starts]]
        order = np.argsort(-bound)
        rows, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        at, found = 0, 0
        while at < len(order) and bound[order[at]] >= least:
            # As many masks as hold the wanted number of documents; then twice as many, and so on.
            end = at + 1 + int(np.searchsorted(np.cumsum(sizes[order[at:]]), max(wanted, found)))
            chosen = [members[starts[m]:starts[m] + sizes[m]] for m in order[at:end] if bound[m] >= least]
            rows.append(np.concatenate(chosen))
            scores.append(self.scores(rows[-1], repeats))
            found += len(rows[-1])
            if found >= wanted:
                least = max(least, int(np.partition(np.concatenate(scores), -wanted)[-wanted]))
            at = end
        rows, scores = np.concatenate(rows), np.concatenate(scores)
        return rows[scores >= least], scores[scores >= least]


def _rank_key(entry: tuple) -> tuple:
    score, doc = entry
    return -score, doc is None, doc if doc is not None else 0


def _search_pass(docs: DataFrame, items: list, wanted: int) -> DataFrame:
    """(place of the item, doc_id, score) of each task's best documents for ``items`` (item_id, text)."""
    asked = [np.unique(term_hashes(np.frombuffer((i.text or "").encode(), dtype=np.uint8)), return_counts=True) for i in items]
    terms = np.unique(np.concatenate([a[0] for a in asked])) if asked else np.zeros(0, np.uint64)
    counted = stored(term_counts(docs, terms), "term-counts")
    documents, length = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(terms), dtype=np.int64)
    for place, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each term asked for
        holding[place] = n
    weights = rarity(documents, holding)
    queries = []
    for hashes, times in asked:
        repeats = np.zeros(len(terms), dtype=np.int64)
        repeats[at := np.searchsorted(terms, hashes)] = times
        queries.append((at, times))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries]
        repeats = np.zeros(len(terms), dtype=np.int64)
        for whole in batches:
            for start in range(0, whole.num_rows, _BLOCK):
                batch = whole.slice(start, _BLOCK)
                lists, counts = batch.column("terms"), batch.column("counts")
                ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
                block = Block(batch.column("length").to_numpy(), ends, lists.flatten().to_numpy(), counts.flatten().to_numpy(),
                              weights, documents, length)
                for k, (asked_terms, times) in enumerate(queries):
                    if not len(asked_terms):
                        continue
                    repeats[asked_terms] = times
                    least = best[k][-1][0] if len(best[k]) == wanted else 1
                    rows, scores = block.best(asked_terms, repeats, least, wanted)
                    repeats[asked_terms] = 0
                    if len(rows):
                        ids = batch.column("doc_id").take(pa.array(rows)).to_pylist()
                        best[k] = sorted([*best[k], *zip(scores.tolist(), ids, strict=True)], key=_rank_key)[:wanted]
        found = [(k, doc, score) for k, entries in enumerate(best) for score, doc in entries]
        columns = list(zip(*found, strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], key_type),
                                          pa.array(columns[2], pa.int64())], ["item", "doc_id", "score"])

    key, key_type = docs.schema["doc_id"].dataType.simpleString(), to_arrow_type(docs.schema["doc_id"].dataType)
    return counted.mapInArrow(run, f"item int, doc_id {key}, score long")


def search(docs: DataFrame, items: DataFrame, wanted: int = 10) -> DataFrame:
    """The ``wanted`` highest-scoring documents for each item: item_id, rank (from 1), doc_id, score.

    Terms are runs of ASCII letters, digits and non-ASCII characters, told apart by 64-bit
    hashes, with A-Z read as a-z; a term that an item repeats counts as often.  Documents score above 0
    or are left out, so an item without a known term has no row, and a NULL or empty text
    is never found.  Equal scores rank by doc_id, NULL last.  Rows that repeat a document are
    ranked one by one, and so are rows that repeat an item_id, which then has several rows of a rank.
    """
    spark = docs.sparkSession
    items = stored(items.select("item_id", "text"), "search-items")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    kind = items.schema["item_id"]
    result = None
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()  # about ITEMS_PER_PASS rows
        best = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        ranked = _search_pass(docs, block, wanted).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted)
        names = spark.createDataFrame([(n, i.item_id) for n, i in enumerate(block)], f"item int, item_id {kind.dataType.simpleString()}")
        found = ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        result = found if result is None else result.unionAll(found)
    return result
