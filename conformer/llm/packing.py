"""Packing of tokenised documents into training sequences of a fixed length.

Best-fit decreasing: documents go in from the longest to the shortest, each into the
open sequence with the least room that still holds it.  A segment tree over the
possible remaining capacities finds that sequence in logarithmic time.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conformer.llm.bpe import word_tokenizer

SEQUENCE_TOKENS = 2048
#: Closes every document.
END_ID = 0
#: Documents that are packed together, on average.  Each such group may leave one sequence part full.
GROUP_DOCS = 20_000
#: Bytes of text that are packed together at most, on average, when the token ids travel with their pieces.
GROUP_BYTES = 16 << 20


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree that counts them."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, sequence: int, room: int) -> None:
        self._open[room].append(sequence)
        self._change(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (sequence, room) with the least room of at least ``need``, if any."""
        at = need + self._leaves
        while not self._count[at]:
            while at & 1:  # no later sibling below this parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self._leaves:
            at = 2 * at if self._count[2 * at] else 2 * at + 1
        room = at - self._leaves
        self._change(room, -1)
        return self._open[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        at = room + self._leaves
        while at:
            self._count[at] += by
            at >>= 1


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length (1 to ``capacity``), packed best-fit decreasing."""
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    open_, used = OpenSequences(capacity), 0
    for k in np.argsort(-lengths, kind="stable"):
        need = int(lengths[k])
        found = open_.take_tightest(need)
        if found is None:
            found, used = (used, capacity), used + 1
        sequence[k], offset[k] = found[0], capacity - found[1]
        if found[1] > need:
            open_.put(found[0], found[1] - need)
    return sequence, offset


def token_pieces(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = True) -> DataFrame:
    """The token ids of every document, closed by END_ID, in pieces of at most ``capacity`` tokens.

    A NULL text is an empty one.  Columns: doc_id, piece (from 0), start (the document's
    tokens before it), length, ids_crc32 and, with ``keep_ids``, ids as little-endian
    unsigned 32-bit integers.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, step = word_tokenizer(path, guess=False), 4 * capacity
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                row, piece, ids = [], [], []
                for k, found in enumerate(tokenizer.encode(texts)):
                    found += np.uint32(END_ID).tobytes()
                    for number, start in enumerate(range(0, len(found), step)):
                        row.append(k)
                        piece.append(number)
                        ids.append(found[start:start + step])
                columns = [part.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                           pa.array([capacity * p for p in piece], pa.int64()), pa.array([len(i) // 4 for i in ids], pa.int64()),
                           pa.array([zlib.crc32(i) for i in ids], pa.int64()), *[pa.array(ids, pa.binary())] * keep_ids]
                yield pa.RecordBatch.from_arrays(columns, names)

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pack(pieces: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that each one gets.

    Rows are dealt by hash into ``groups`` that are packed side by side, so a group's size
    is set by their number and no document or source can swell one.  Within a sequence
    the pieces follow each other without gaps from offset 0.
    """
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).alias("_group")

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        found = rows.drop(columns="_group")
        return found.assign(sequence_id=(int(rows["_group"].iloc[0]) << 40) + sequence, offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return pieces.select("*", group).groupBy("_group").applyInPandas(run, schema)


def pack_documents(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Tokenise all documents with the vocabulary at ``path`` and pack them (see :func:`token_pieces`, :func:`pack`)."""
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, round(rows / GROUP_DOCS), math.ceil(size / GROUP_BYTES) if keep_ids else 1)
    return pack(token_pieces(docs, path, capacity, keep_ids), groups, capacity)
