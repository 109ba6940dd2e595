"""As-of join: give each row the values that applied to its key at its time.

Both sides are laid into one timeline for each key and the last values seen are carried
forward, so the work is one shuffle and one sort, whatever the number of versions; no
row is compared with every version of its key.

A key can carry a large share of the left rows.  Such keys get several timelines: their left
rows are dealt over them by content, and their versions, of which there is one for each
distinct time at most, are repeated in each.  How many follows from the counted rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conformer.session import DEFAULT_HOT_KEY_ROWS

#: A key with fewer than one in so many left rows needs no further timelines; so at most this many keys are broadcast.
HOT_SHARE = 10_000
_FIRST = -(1 << 63)


def versions(right: DataFrame, keys: Sequence[str], time: Column, order: Sequence[Column], values: Sequence[Column]) -> DataFrame:
    """One row per key and time: the ``values`` of the greatest row by ``order`` (NULLs least).

    Copies and restatements of one instant are reduced before the shuffle.  A NULL time counts
    as before all others; rows with a NULL key are left out.
    """
    known = right
    for key in keys:
        known = known.where(F.col(key).isNotNull())
    ranked = F.struct(*[o.alias(f"o{k}") for k, o in enumerate(order)], F.struct(*values).alias("values"))
    at = F.coalesce(F.unix_micros(time), F.lit(_FIRST)).alias("__at")
    return known.groupBy(*[F.col(k).alias(f"__k{n}") for n, k in enumerate(keys)], at).agg(F.max(ranked)["values"].alias("__values"))


def as_of_join(left: DataFrame, right_versions: DataFrame, keys: Sequence[str], time: Column,
               timeline_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Every left row once, with the values of its key's latest version at or before ``time``.

    ``right_versions`` comes from :func:`versions`.  Rows without a key, a time or a version so early
    get NULLs.  No timeline holds many more than ``timeline_rows`` left rows, or one in HOT_SHARE of them.
    """
    names = [f"__k{n}" for n in range(len(keys))]
    at = F.unix_micros(time)
    content = F.xxhash64(*[F.col(f"`{c}`") for c in left.columns])
    rows = left.select(*[F.col(k).alias(n) for k, n in zip(keys, names, strict=True)], at.alias("__at"),
                       content.alias("__content"), F.struct(*[F.col(f"`{c}`") for c in left.columns]).alias("__row"))
    counts = rows.groupBy(*names).agg(F.count("*").alias("__n"))
    hot = counts.where((F.col("__n") > timeline_rows) & (F.col("__n") > left.count() // HOT_SHARE))
    lines = F.broadcast(hot.select(*names, F.ceil(F.col("__n") / timeline_rows).alias("__lines")))
    matchable = F.col("__at").isNotNull()
    for n in names:
        matchable = matchable & F.col(n).isNotNull()
    # Rows that cannot match have no timeline; their own hash spreads them.
    line = F.when(~matchable, F.col("__content")).otherwise(F.pmod("__content", F.coalesce("__lines", F.lit(1))))
    rows = rows.join(lines, names, "left").select(*names, line.alias("__line"), "__at", F.lit(1).alias("__side"), "__row",
                                                  F.lit(None).cast(right_versions.schema["__values"].dataType).alias("__values"))
    repeated = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("__lines", F.lit(1)) - 1))
    terms = right_versions.join(lines, names, "left").select(*names, repeated.alias("__line"), "__at", F.lit(0).alias("__side"),
                                                             F.lit(None).cast(rows.schema["__row"].dataType).alias("__row"), "__values")
    timeline = Window.partitionBy(*names, "__line").orderBy("__at", "__side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = terms.unionByName(rows).withColumn("__values", F.last("__values", ignorenulls=True).over(timeline))
    return carried.where(F.col("__side") == 1).select("__row.*", "__values.*")
