"""Groups of linked items, found without comparing all pairs of a group.

Candidates come as members of keys: items that share a key may be linked.  Each round
compares the members of a key with a few centres, or each item with one of its keys' centres.  Where traits tell most
pairs apart, keys of few members are compared whole at the start.  Members that are linked by then, by
whatever way, need no further comparison; only keys that still hold separate parts go
on, with several times as many centres.  Every pair that might join two parts is compared in
the end, so the groups are exact, while a key of many copies costs one comparison each.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conformer.llm.storage import discard, stored


#: Rounds in which each item meets one centre only, where traits do not rule pairs out.
FIRST_TURNS = 2
#: Members of a key up to which all its pairs are formed at once, where traits rule most of them out.
SMALL_KEY = 128
#: Pairs from which on they are compared in ``PAIR_PARTS`` parts, one after the other, so that only one part's items are on disk twice.
MANY_PAIRS, PAIR_PARTS = 50_000, 4


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node that ``links`` (a, b) join to another; the root is the smallest node.

    Alternates between tying the larger neighbours of each node, then the smaller ones, to
    the smallest neighbour, until every node hangs on its root.  The smallest neighbour is
    an aggregate that combines before the shuffle.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = both.groupBy("node").agg(F.min("root").alias("nearest")).withColumn("nearest", F.least("node", "nearest"))
        larger = both.join(nearest, "node").where("root > node").select(F.col("root").alias("node"), F.col("nearest").alias("root"))
        nearest = larger.groupBy("node").agg(F.min("root").alias("nearest"))
        smaller = larger.join(nearest, "node").where("root <> nearest").select(F.col("root").alias("node"), F.col("nearest").alias("root"))
        last, edges = edges, stored(smaller.unionAll(nearest.withColumnRenamed("nearest", "root")).distinct(), "group-roots")
        discard(last)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if state == before:
            return edges
        before = state


def link_groups(members: DataFrame, verify: Callable[[DataFrame], DataFrame],
                compare_rest: Callable[[DataFrame], DataFrame] | None = None, rounds: int = 2,
                may_link: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """(node, root) of the groups that verified links form among ``members`` (key, node).

    ``verify`` gets pairs (a, b) and returns those that are linked.  ``compare_rest``, where
    given, takes over after ``rounds``: it gets the members of the keys that are still open
    and returns all links among them.  ``may_link``, where given, tells from the ``traits``
    of two members, a further column, whether they can be linked at all; other pairs are
    never formed.  Items without a link have no row.
    """
    traits = ["traits"] if may_link else []
    growth = 16 if may_link else 4  # pairs that are ruled out by their traits cost little, a further round costs more
    members = members.select("key", "node", F.col("node").alias("root"), *traits)
    found = []
    if may_link:
        sized = stored(members.withColumn("size", F.count("*").over(Window.partitionBy("key"))), "group-members")
        links = _linked(_pairs_of_small_keys(sized, may_link), verify)
        found.append(links)
        moved = connected(links)
        members = stored(_unsettled(_moved(sized.where(F.col("size") > SMALL_KEY).drop("size"), moved)), "group-members")
        discard(sized, moved)
    else:
        members = stored(members, "group-members")
    centres, turn = 1, 0
    while not members.isEmpty():
        if centres == growth**rounds and compare_rest:
            found.append(stored(compare_rest(members), "group-links"))
            break
        # At first one partner for each item is enough: copies hang together after that and need no further pairs.
        one_each = turn < FIRST_TURNS and not may_link
        part = F.pmod(F.xxhash64("node", F.lit(centres)), F.lit(centres))
        first = F.min(F.struct(F.xxhash64("node", F.lit(turn)).alias("drawn"), "node", "root", *traits))
        chosen = stored(members.groupBy("key", part.alias("part")).agg(first.alias("centre")).select("key", "centre"), "group-centres")
        candidates = members.join(chosen, "key").where("root <> centre.root")
        if may_link:
            candidates = candidates.where(may_link(F.col("traits"), F.col("centre.traits")))
        if one_each:
            candidates = candidates.groupBy("node").agg(F.min("centre").alias("centre"))
        pairs = candidates.select(F.greatest("node", "centre.node").alias("a"), F.least("node", "centre.node").alias("b")).distinct()
        links = _linked(pairs, verify)
        rest, moved = members, None
        if not one_each:
            # The centres have met every other member, so only the others may have more to compare.
            rest = members.join(chosen.select("key", F.col("centre.node").alias("node")), ["key", "node"], "left_anti")
        if not links.isEmpty():
            found.append(links)
            moved = connected(_by_root(links, members))
            rest = _moved(rest, moved)
        following = stored(_unsettled(rest), "group-members")
        discard(members, chosen, *([moved] if moved else []))
        members = following
        centres, turn = centres if one_each else centres * growth, turn + 1
    if not found:
        return members.select("node", "root")
    links = found[0]
    for more in found[1:]:
        links = links.unionAll(more)
    roots = connected(links)
    discard(members, *found)
    return roots


def _linked(pairs: DataFrame, verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The linked ones of ``pairs``, which are stored first so that the shuffles that form them are gone before items are compared."""
    pairs = stored(pairs, "group-pairs")
    if pairs.count() < MANY_PAIRS:
        links = stored(verify(pairs), "group-links")
    else:
        parts = [stored(verify(pairs.where(F.pmod("a", F.lit(PAIR_PARTS)) == part)), "group-links") for part in range(PAIR_PARTS)]
        links = stored(reduce(DataFrame.unionAll, parts), "group-links")
        discard(*parts)
    discard(pairs)
    return links


def _pairs_of_small_keys(members: DataFrame, may_link: Callable[[Column, Column], Column]) -> DataFrame:
    """All pairs (a, b) that share a key of at most ``SMALL_KEY`` members and may be linked by their traits."""
    small = members.where(F.col("size") <= SMALL_KEY)
    one, other = (small.select("key", F.col("node").alias(n), F.col("traits").alias(f"traits_{n}")) for n in ("a", "b"))
    return one.join(other, "key").where((F.col("a") > F.col("b")) & may_link(F.col("traits_a"), F.col("traits_b"))).select("a", "b").distinct()


def _unsettled(members: DataFrame) -> DataFrame:
    """The members of keys that hold more than one part."""
    open_ = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return members.join(open_.select("key"), "key", "left_semi")


def _by_root(links: DataFrame, members: DataFrame) -> DataFrame:
    """The links between the parts that their ends are in."""
    part = members.select("node", "root").distinct()
    return (
        links.join(part.select(F.col("node").alias("a"), F.col("root").alias("root_a")), "a")
        .join(part.select(F.col("node").alias("b"), F.col("root").alias("root_b")), "b")
        .select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
    )


def _moved(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``members`` under the roots that their parts have joined."""
    joined = roots.select(F.col("node").alias("root"), F.col("root").alias("joined"))
    return members.join(joined, "root", "left").withColumn("root", F.coalesce("joined", "root")).drop("joined")
