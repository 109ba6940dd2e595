"""A reproducible shuffle of a corpus into shards whose row counts differ by at most one.

Rows get global numbers 0 to N-1.  A Feistel permutation of that range, with cycle
walking for the few values outside it, gives every number a new place; the place alone
tells the shard and the slot, so any row can be located again without the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one numbering bucket holds on average, at most; small tables still use LEAST_BUCKETS.
BUCKET_ROWS = 500_000
LEAST_BUCKETS = 64
_ROUNDS = 3


def _domain(rows: int) -> tuple[int, int]:
    """Two factors near the square root of ``rows`` whose product exceeds it least."""
    root = max(1, math.isqrt(rows))
    return min(((a, -(-rows // a)) for a in range(root, root + 2_000)), key=lambda d: (d[0] * d[1], d[0]))


def permuted(number: Column, rows: int, seed: int) -> Column:
    """The place of each number in 0..rows-1 under the seeded permutation of that range.

    The Feistel network permutes the slightly larger range of a * b values.  A value that
    leaves 0..rows-1 is sent through it again; as no such value recurs on a walk, there
    are at most a * b - rows further steps, which is 0 or a handful.
    """
    a, b = _domain(rows)

    def network(x: Column) -> Column:
        # Each half is a lambda variable, so it is computed once and then reused.
        right = F.pmod(x, F.lit(b))
        halves = F.struct(((x - right) / b).cast("long").alias("left"), right.alias("right"))
        rounds = F.sequence(F.lit(1), F.lit(_ROUNDS))

        def turn(h: Column, k: Column) -> Column:
            left = F.pmod(h["left"] + F.pmod(F.xxhash64(h["right"], k, F.lit(seed)), F.lit(a)), F.lit(a))
            moved = F.pmod(F.xxhash64(left, -k, F.lit(seed)), F.lit(b))
            return F.struct(left.alias("left"), F.pmod(h["right"] + moved, F.lit(b)).alias("right"))

        return F.aggregate(rounds, halves, turn, lambda h: h["left"] * b + h["right"])

    place = network(number.cast("long"))
    if a * b > rows:
        again = F.sequence(F.lit(1), F.lit(a * b - rows))
        place = F.aggregate(again, place, lambda p, _: F.when(p < rows, p).otherwise(network(p)))
    return place


def row_numbers(docs: DataFrame, key: str = "doc_id") -> tuple[DataFrame, int]:
    """``docs`` with ``_row_number`` from 0, and the number of rows.

    Rows are numbered by buckets of a hash of all columns, then by a hash of ``key`` and the columns,
    so the numbers depend on the data alone and rows that share a key are spread.  Buckets of the hash are numbered side by side;
    only their sizes are gathered.  Rows equal in all columns are interchangeable.
    """
    total = docs.count()
    buckets = max(LEAST_BUCKETS, -(-total // BUCKET_ROWS))
    bucket = F.pmod(F.xxhash64(*docs.columns), F.lit(buckets))
    sizes = docs.groupBy(bucket.alias("_bucket")).count()
    before = sizes.select("_bucket", (F.sum("count").over(Window.orderBy("_bucket")) - F.col("count")).alias("_before"))
    order = Window.partitionBy("_bucket").orderBy(F.xxhash64(key), *[c for c in docs.columns])
    numbered = (
        docs.withColumn("_bucket", bucket).withColumn("_place", F.row_number().over(order))
        .join(F.broadcast(before), "_bucket")
        .withColumn("_row_number", F.col("_before") + F.col("_place") - 1)
    )
    return numbered.drop("_bucket", "_place", "_before"), total


def assign_shards(docs: DataFrame, shards: int, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (0 to shards-1) and ``slot`` (gapless from 0 within the shard).

    Shard sizes differ by at most one row.  Equal data and seed give equal places.  Pass
    only the columns that are needed: all of them travel in one shuffle.  NULL keys are
    numbered like any other value.  An empty table gives an empty result.  A column that is
    called shard or slot already is refused, as the result would hide it.
    """
    if taken := {"shard", "slot"}.intersection(map(str.lower, docs.columns)):
        raise ValueError(f"rename the columns {sorted(taken)} first")
    numbered, rows = row_numbers(docs, key)
    place = permuted(F.col("_row_number"), max(rows, 1), seed)
    return (
        numbered.withColumn("_place", place)
        .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / shards))
        .drop("_place", "_row_number")
    )


def write_shards(docs: DataFrame, shards: int, path: str, seed: int = 0) -> None:
    """Write ``docs`` in shuffled order, one folder ``shard=N`` for each shard."""
    placed = assign_shards(docs, shards, seed)
    placed.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
