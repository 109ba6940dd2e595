"""Removal of near-identical lines, keeping one occurrence of each group.

An edit of one word changes two of a line's pairs of neighbouring words at most, so similar
lines differ in few pairs.  With the pairs of all lines in one order, two similar lines
share one among the first pairs of each, as many as edits may change and one more.  Lines
that share such a pair are verified by edit distance, so no similar lines are missed.  All
of it runs as DataFrame functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conformer.llm.links import link_groups
from conformer.llm.storage import discard, stored

SIMILARITY = 0.8
#: Lines up to which a list of them is sent to every task.
BROADCAST_LINES = 500_000
#: Words are told apart by so many codes, each of which is also a character.
CODES = 0xD800
#: Word pairs are matched in so many parts, one after the other, so that only one part's shuffle is on disk.
KEY_PARTS = 4


def _lines(docs: DataFrame) -> DataFrame:
    """Every line: its document, its number from 0, and its normalised text with a hash of it."""
    lines = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.select("doc_id", "line_no", F.trim(F.lower("line")).alias("line")).withColumn("node", F.xxhash64("line"))


def _codes(line: str) -> Column:
    """A number below ``CODES`` for each word of a line, less 0x8000 so that it takes two bytes."""
    words = F.array_remove(F.split(line, " "), "")
    return F.transform(words, lambda w: (F.pmod(F.xxhash64(w), F.lit(CODES)) - 0x8000).cast("short"))


def _spelling(codes: str) -> Column:
    """The bytes of a text with one character for each word's code, so that its edit distance counts words."""
    return F.unhex(F.array_join(F.transform(codes, lambda c: F.lpad(F.hex(c.cast("int") + 0x8000), 4, "0")), ""))


def _grades(distinct: DataFrame) -> Column:
    """An array that tells for each of the ``CODES`` codes how common it is, on a logarithmic scale."""
    uses = dict(distinct.select(F.explode("codes").alias("code")).groupBy("code").count().collect())
    grades = (int(8 * math.log2(1 + uses.get(code, 0))) for code in range(-0x8000, CODES - 0x8000))
    return F.split(F.lit(",".join(map(str, grades))), ",").cast("array<int>")


def _traits(codes: str) -> Column:
    """Number of words of a line, and a bit for each of 64 classes that its words fall into."""
    bits = F.aggregate(codes, F.lit(0).cast("long"), lambda found, c: found.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(c, F.lit(64)).cast("int"))))
    return F.struct(F.size(codes).alias("words"), bits.alias("classes"))


def _most_edits(words: Column, others: Column) -> Column:
    """Words that may be edited between two similar lines of so many words."""
    return F.floor(F.greatest(words, others) * (1 - SIMILARITY) + 1e-9).cast("int")


def _leading_pairs(codes: str, grades: Column) -> Column:
    """Hashes of the pairs of neighbouring words of a line that come first in an order common to all lines.

    Pairs of rare words come first.  A similar line of as many words lacks two pairs for
    each edit at most; one that is a word longer may have one more edit, which takes one pair more.
    Lines of fewer than four words have none, as only their copies are similar to them.
    """
    def ranked(word: Column, following: Column) -> Column:
        one, other = (F.get(grades, c.cast("int") + 0x8000) for c in (word, following))
        rank = F.shiftleft((one + other).cast("long"), 53)
        return rank.bitwiseOR(F.shiftrightunsigned(F.xxhash64(word, following), 11))

    pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes)), ranked)
    edits = _most_edits(F.size(codes), F.size(codes))
    most = _most_edits(F.size(codes) + 1, F.size(codes))
    return F.slice(F.sort_array(F.array_distinct(pairs)), F.lit(1), F.when(most > 0, 2 * edits + 2).otherwise(0))


def _may_be_similar(one: Column, other: Column) -> Column:
    """Whether two lines' traits allow them to be similar: each edit changes the length and either side's classes by one at most."""
    most = _most_edits(one["words"], other["words"])
    shared = one["classes"].bitwiseAND(other["classes"])
    only = [F.bit_count(side["classes"].bitwiseXOR(shared)) for side in (one, other)]
    return (F.abs(one["words"] - other["words"]) <= most) & (F.greatest(*only) <= most)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no) of every line to drop, as another of its group stands earlier.

    Lines are compared in lower case and without outer blanks.  Candidates are linked when
    at most a fifth of the longer one's words must be edited to get the other; groups are
    what links connect, and the occurrence with the smallest doc_id and line number stays.
    Blank lines are left alone.
    """
    lines = _lines(docs).where(F.col("line").rlike(r"\S"))
    place = F.struct("doc_id", "line_no")
    coded = lines.select("node", place.alias("place"), _codes("line").alias("codes"))
    distinct = stored(coded.groupBy("node").agg(F.min("place").alias("place"), F.count("*").alias("times"), F.first("codes").alias("codes")), "distinct-lines")
    leading = stored(distinct.select("node", F.size("codes").alias("words"), _leading_pairs("codes", _grades(distinct)).alias("keys")), "line-pairs")
    # A line whose neighbours in length are too long or short to be similar has no similar line under that key.
    by_length = Window.partitionBy("key").orderBy("words")
    near = [F.abs(F.col("words") - other) <= _most_edits(F.col("words"), other) for other in (F.lag("words").over(by_length), F.lead("words").over(by_length))]
    matches = []
    for part in range(KEY_PARTS):
        keys = F.filter("keys", lambda k: F.pmod(k, F.lit(KEY_PARTS)) == part)
        matches.append(stored(
            leading.select("node", "words", F.explode(keys).alias("key"))
            .withColumn("near", F.coalesce(near[0], F.lit(False)) | F.coalesce(near[1], F.lit(False)))
            .where("near").select("key", "node"), "line-matches"))
    members = reduce(DataFrame.unionAll, matches)
    discard(leading)
    texts = stored(distinct.join(members.select("node").distinct(), "node", "left_semi")
                   .select("node", _spelling("codes").alias("line"), _traits("codes").alias("traits")), "line-texts")
    nodes = stored(distinct.select("node", "place", "times"), "line-places")
    discard(distinct)

    def verify(pairs: DataFrame) -> DataFrame:
        one, other = (texts.select(F.col("node").alias(n), F.col("line").alias(f"line_{n}")) for n in ("a", "b"))
        line_a, line_b = (F.decode(line, "UTF-16BE") for line in ("line_a", "line_b"))
        # With a bound, only the cells near the diagonal are computed; beyond it the distance is -1.
        near = F.call_function("levenshtein", line_a, line_b, _most_edits(F.length(line_a), F.length(line_b))) >= 0
        return pairs.join(one, "a").join(other, "b").where(near).select("a", "b")

    roots = link_groups(members.join(texts.select("node", "traits"), "node"), verify, may_link=_may_be_similar)
    discard(texts, *matches)
    roots = roots.unionAll(roots.select(F.col("root").alias("node"), "root").distinct())  # a root belongs to its group
    grouped = nodes.select("node", "place", "times").join(roots, "node", "left").where("times > 1 or root is not null")
    grouped = stored(grouped.select("node", "place", F.coalesce("root", "node").alias("root")), "line-groups")
    kept = grouped.groupBy("root").agg(F.min("place").alias("kept"))
    repeated = grouped.join(kept, "root").select("node", "kept")
    return lines.select("doc_id", "line_no", "node").join(repeated, "node").where(place != F.col("kept")).select("doc_id", "line_no")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` names, with the number of ``dropped_lines``.

    Every document stays, if need be with an empty text.  NULL and empty texts, and rows
    without doc_id, are returned as they are.  doc_id should be unique.
    """
    dropped = stored(repeated_lines(docs), "dropped-lines")
    by_doc = dropped.groupBy("doc_id").agg(F.collect_set("line_no").alias("_dropped"))
    if dropped.count() <= BROADCAST_LINES:
        by_doc = F.broadcast(by_doc)
    left = F.filter(F.split("text", "\n"), lambda _, k: ~F.array_contains("_dropped", k))
    return (
        docs.join(by_doc, "doc_id", "left")
        .withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
        .withColumn("dropped_lines", F.greatest(F.size("_dropped"), F.lit(0))).drop("_dropped")
    )
