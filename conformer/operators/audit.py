"""Data-quality audits over whole tables, returned as DataFrames.

Each audit is one scan and, where it groups, one aggregation with map-side
partial aggregation, so a value held by a large share of all rows is
combined inside each task before any shuffle.  Nothing is collected to the
driver.
"""

from __future__ import annotations

from math import ceil
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(TABLE_NAME, ROW_COUNT) per table, every row counted."""
    return _union_all(
        [df.agg(F.count(F.lit(1)).alias("ROW_COUNT")).select(F.lit(name).alias("TABLE_NAME"), "ROW_COUNT")
         for name, df in tables.items()]
    )


def _as_text(df: DataFrame, column: str) -> Column:
    return F.col(column).cast("string")


def distinct_values(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(TABLE_NAME, COLUMN_NAME, VALUE, ROW_COUNT) per audited column and distinct value, NULL included.

    All columns are audited in one scan: each row contributes one (column,
    value) pair per audited column, combined map-side.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("COLUMN_NAME"), _as_text(df, c).alias("VALUE")) for c in columns])
    ).alias("p")
    return (
        df.select(pairs)
        .groupBy(F.col("p.COLUMN_NAME").alias("COLUMN_NAME"), F.col("p.VALUE").alias("VALUE"))
        .agg(F.count(F.lit(1)).alias("ROW_COUNT"))
        .select(F.lit(table).alias("TABLE_NAME"), "COLUMN_NAME", "VALUE", "ROW_COUNT")
    )


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """(TABLE_NAME, COLUMN_NAME, ROW_COUNT, NULL_COUNT) for every column, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)]
    totals = df.agg(*aggs)
    per_column = F.explode(
        F.array(*[F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(f"__n{i}").alias("NULL_COUNT"))
                  for i, c in enumerate(df.columns)])
    ).alias("p")
    return totals.select(F.col("__rows").alias("ROW_COUNT"), per_column).select(
        F.lit(table).alias("TABLE_NAME"), F.col("p.COLUMN_NAME").alias("COLUMN_NAME"), "ROW_COUNT",
        F.col("p.NULL_COUNT").alias("NULL_COUNT"),
    )


def rule_checks(df: DataFrame, rules: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """(RULE, CHECKED, VIOLATIONS): rows meeting each condition, and those whose check fails.

    Each rule is (name, condition, expectation); a NULL expectation counts as a
    violation.  All rules are evaluated in one aggregate.
    """
    aggs = []
    for i, (_, cond, ok) in enumerate(rules):
        aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"__c{i}"))
        aggs.append(F.count_if(F.coalesce(cond, F.lit(False)) & ~F.coalesce(ok, F.lit(False))).alias(f"__v{i}"))
    totals = df.agg(*aggs)
    per_rule = F.explode(
        F.array(*[F.struct(F.lit(name).alias("RULE"), F.col(f"__c{i}").alias("CHECKED"),
                           F.col(f"__v{i}").alias("VIOLATIONS")) for i, (name, _, _) in enumerate(rules)])
    ).alias("r")
    return totals.select(per_rule).select("r.RULE", "r.CHECKED", "r.VIOLATIONS")


def key_violations(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """(TABLE_NAME, KEY_VALUE, ROW_COUNT, HAS_NULL) per key value repeated or with a NULL part."""
    has_null = None
    for k in key:
        c = F.col(k).isNull()
        has_null = c if has_null is None else has_null | c
    grouped = df.groupBy(*key).agg(F.count(F.lit(1)).alias("ROW_COUNT"))
    return grouped.select(
        F.lit(table).alias("TABLE_NAME"),
        F.array(*[F.col(k).cast("string") for k in key]).alias("KEY_VALUE"),
        "ROW_COUNT",
        has_null.alias("HAS_NULL"),
    ).where((F.col("ROW_COUNT") > 1) | F.col("HAS_NULL"))


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values repeated or incomplete, with ROW_COUNT and DISTINCT_ROWS (distinct full rows).

    Distinct rows are counted by first grouping on every column (NULL equal to
    NULL), then per key, so a key with many copies never lands whole in one task.
    """
    has_null = None
    for k in key:
        c = F.col(k).isNull()
        has_null = c if has_null is None else has_null | c
    cols = [F.col(f"`{c}`") for c in df.columns]
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = per_row.groupBy(*key).agg(
        F.sum("__copies").alias("ROW_COUNT"), F.count(F.lit(1)).alias("DISTINCT_ROWS")
    )
    return per_key.where((F.col("ROW_COUNT") > 1) | has_null).select(*key, "ROW_COUNT", "DISTINCT_ROWS")


def approx_distinct(df: DataFrame, columns: Sequence[str] | None = None, lg_config_k: int = 14) -> DataFrame:
    """(COLUMN_NAME, APPROX_DISTINCT): HyperLogLog estimate of distinct non-NULL values per column.

    One pass; each task builds a DataSketches HLL sketch per column
    (``2**lg_config_k`` buckets, relative standard error about 0.8% at 14) and
    the sketches are merged, so the estimate is within 5% of the exact count
    with overwhelming probability.  Values are hashed by their text, so NaN is
    one value; a prefix makes the sketch count '' too, which it would skip.
    """
    columns = list(columns or df.columns)
    sketches = df.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), F.col(f"`{c}`").cast("string")), lg_config_k)).alias(f"__d{i}")
          for i, c in enumerate(columns)]
    )
    per_column = F.explode(
        F.array(*[F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(f"__d{i}").cast("bigint").alias("APPROX_DISTINCT"))
                  for i, c in enumerate(columns)])
    ).alias("p")
    return sketches.select(per_column).select("p.COLUMN_NAME", "p.APPROX_DISTINCT")


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01, report_share: float | None = None,
                  tracked: int | None = None) -> DataFrame:
    """(value, APPROX_SHARE) of values holding at least ``min_share`` of all rows, in one pass.

    A frequent-items sketch (``approx_top_k``) with ``tracked`` counters is
    built per task and merged; its count error is at most about 3.5/tracked of
    all rows.  Unless given, ``tracked`` grows with 1/``min_share``, so that reporting at ``report_share`` (midway
    between ``min_share`` and 0.9 * ``min_share`` by default) finds every value
    at ``min_share`` and none below 0.9 * ``min_share``.  NULL values count in the
    denominator but are never reported.
    """
    report_share = report_share if report_share is not None else 0.95 * min_share
    k = int(2 / min_share) + 1
    tracked = tracked or max(10_000, ceil(100 / min_share))
    sketch = df.agg(
        F.count(F.lit(1)).alias("__n"),
        F.expr(f"approx_top_k(`{column}`, {k}, {tracked})").alias("__top"),
    )
    items = sketch.select("__n", F.explode("__top").alias("t")).select(
        F.col("t.item").alias(column), (F.col("t.count") / F.col("__n")).alias("APPROX_SHARE")
    )
    return items.where(F.col(column).isNotNull() & (F.col("APPROX_SHARE") >= report_share))
