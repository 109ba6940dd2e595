"""Exact deduplication that stays even when a few texts make up much of the corpus.

A Misra-Gries style sketch names the digests that may be frequent.  Their exact
counts and winners fit in a bounded table that is broadcast, so the rows of those
groups never travel; all other digests are grouped by an ordinary shuffle, in which
no group can hold more than a small share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conformer.llm.storage import stored

#: A digest with more than one in so many rows is frequent.
FREQUENT_SHARE = 2_000
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def _winner(rows: DataFrame) -> DataFrame:
    """Per digest, the row that stays (most code points, then smallest doc_id) and the group's size."""
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    return rows.groupBy("digest").agg(best["doc_id"].alias("keep_id"), F.count("*").alias("group_size"))


def text_digest() -> Column:
    """SHA-256 of a row's text without its ASCII white space."""
    return F.sha2(F.translate(F.coalesce("text", F.lit("")), _WHITE_SPACE, ""), 256)


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row for each document: the copy group it is in and the document of that group to keep.

    Texts are equal when they match after all ASCII white space is deleted; a NULL text
    is an empty one, and all empty texts form one group.  The longest original text
    stays, then the one with the smallest doc_id (NULL last).  Rows that repeat the kept
    doc_id and text are flagged as kept too.  Columns: doc_id, keep_id, group_size, kept,
    digest (SHA-256 of the normalised text).
    """
    n_chars = F.char_length(F.coalesce("text", F.lit(""))).cast("long")
    rows = stored(docs.select("doc_id", n_chars.alias("n_chars"), text_digest().alias("digest")), "text-digests")
    # The sketch tracks eight times as many digests as can be frequent, so it misses none.
    top = rows.agg(F.expr(f"approx_top_k(digest, {FREQUENT_SHARE}, {8 * FREQUENT_SHARE})").alias("top"), F.count("*").alias("n"))
    frequent = (
        top.select("n", F.explode("top").alias("top"))
        .where(F.col("top.count") * FREQUENT_SHARE > F.col("n")).select(F.col("top.item").alias("digest"))
    )
    winners = stored(_winner(rows.join(F.broadcast(frequent), "digest", "left_semi")), "frequent-texts")
    # At most FREQUENT_SHARE rows, so both joins happen where the rows are.
    of_frequent = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    order = group.orderBy(F.desc("n_chars"), F.col("doc_id").asc_nulls_last())
    others = rows.join(F.broadcast(winners), "digest", "left_anti").select(
        "*", F.first("doc_id").over(order).alias("keep_id"), F.count("*").over(group).alias("group_size"))
    columns = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"]
    return of_frequent.select(columns).unionAll(others.select(columns))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`exact_copies` does not keep; rows are told apart by text and doc_id."""
    kept = exact_copies(docs).where("kept").select(F.col("digest").alias("_kept_digest"), F.col("doc_id").alias("_kept_id")).distinct()
    same = (text_digest() == F.col("_kept_digest")) & F.col("doc_id").eqNullSafe(F.col("_kept_id"))
    return docs.join(kept, same, "left_semi")
