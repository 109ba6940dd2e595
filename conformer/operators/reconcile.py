"""Multiset comparison of two frames with the same columns.

Both sides are tagged (+1 expected, -1 actual), unioned and grouped on every
column, so NULL equals NULL, row order never matters and no join is needed:
one shuffle with map-side partial sums, whatever the number of copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_difference(expected: DataFrame, actual: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(SIDE, columns..., N) for every distinct row whose number of copies differs.

    SIDE is 'missing' when ``expected`` holds more copies, 'unexpected' when
    ``actual`` does; N is the difference.  Swapping the inputs swaps the sides.
    """
    columns = list(columns or expected.columns)
    cols = [F.col(f"`{c}`") for c in columns]
    tagged = expected.select(*cols, F.lit(1).cast("bigint").alias("__d")).unionByName(
        actual.select(*cols, F.lit(-1).cast("bigint").alias("__d"))
    )
    diff = tagged.groupBy(*cols).agg(F.sum("__d").alias("__n")).where(F.col("__n") != 0)
    side = F.when(F.col("__n") > 0, F.lit("missing")).otherwise(F.lit("unexpected"))
    return diff.select(side.alias("SIDE"), *cols, F.abs(F.col("__n")).alias("N"))
