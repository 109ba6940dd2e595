"""The states that each transaction has had, with their periods of validity.

The rows of the retrying daily load say what was known from which midnight on.  A transaction's state at a
midnight comes from its greatest row known by then; a version opens where that state changes.  Only openings are stored:
a version ends where the next one opens, so later runs add rows and never touch closed versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conformer.functions.timeutil import utc_day
from conformer.operators.joins import exists_join
from conformer.plans.retry_runs import written_rows
from conformer.schemas import TRANSACTION_SCHEMA
from conformer.sources import runs

#: Which of two rows of a transaction is the later version; NULLs are least.
VERSION_ORDER = ["CREATION_DATE", "ARRIVED_AT", "CONFORMED_VALUE", "CONTRACT_SOURCE_SYSTEM_ID", "BUSINESS_DATE", "TRANSACTION_TYPE"]
_STATE = [T.StructField(f.name, f.dataType) for f in TRANSACTION_SCHEMA.fields if f.name != "SYSTEM_TIMESTAMP"]
OPENINGS = T.StructType([*_STATE, T.StructField("VERSION", T.IntegerType()), T.StructField("VALID_FROM", T.TimestampType())])


def version_openings(rows: DataFrame) -> DataFrame:
    """(nine state columns, VERSION, VALID_FROM) for each change of state among written rows.

    A transaction has one row for each midnight after the first aggregation, which combines before the
    shuffle, so a claim that was sent a million times is no heavier than others.  Each column is carried once.
    """
    others = [f.name for f in _STATE if f.name not in ("NSE_ID", *VERSION_ORDER)]
    ranked = F.struct(*VERSION_ORDER, *others)
    nightly = rows.groupBy("NSE_ID", F.col("SYSTEM_TIMESTAMP").alias("VALID_FROM")).agg(F.max(ranked).alias("greatest"))
    in_time = Window.partitionBy("NSE_ID").orderBy("VALID_FROM")
    state = F.struct(*[F.col("NSE_ID") if f.name == "NSE_ID" else F.col(f"known.{f.name}") for f in _STATE])
    known = nightly.select("NSE_ID", "VALID_FROM", F.max("greatest").over(in_time).alias("known")).select("NSE_ID", "VALID_FROM", state.alias("state"))
    changed = known.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.withColumn("VERSION", F.row_number().over(in_time)).select("state.*", "VERSION", "VALID_FROM")


def with_ends(openings: DataFrame) -> DataFrame:
    """The versions with VALID_TO, NULL for the current ones."""
    following = F.lead("VALID_FROM").over(Window.partitionBy("NSE_ID").orderBy("VERSION"))
    return openings.withColumn("VALID_TO", following)


def extend_history(spark: SparkSession, load_path: str, path: str) -> None:
    """Add the versions that the load's runs at ``load_path`` have opened since the history at ``path`` was extended."""
    loaded, last = runs.last_run(spark, load_path), runs.last_run(spark, path)
    if loaded is None or loaded == last:
        return
    rows = written_rows(spark, load_path)
    if last is not None:
        # Batch ids are run times, and every row of a later run has a later one.
        touched = rows.where(F.col("BATCH_ID") > last).select("NSE_ID").distinct()
        rows = exists_join(rows, touched, [("NSE_ID", "NSE_ID")])
    opened = version_openings(rows)
    if last is not None:
        opened = opened.where(F.col("VALID_FROM") > F.lit(runs.run_time(last)))
    runs.write_part(opened, path, "versions", loaded)
    runs.finish_run(spark, path, loaded)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The nine state columns, VERSION (from 1), VALID_FROM and VALID_TO; periods neither overlap nor leave gaps."""
    return with_ends(runs.read_table(spark, path, "versions", OPENINGS))


def development_triangle(history: DataFrame, last_year: int) -> DataFrame:
    """How the claims of each loss year stood at each year's end, up to ``last_year``.

    Columns: LOSS_YEAR, DEV_YEAR (years since), CLAIMS, INCURRED and DEV_FACTOR, the growth since the year before
    (NULL where that is missing or 0).  A version counts at every year's end within its period.
    """
    # The midnight that ends a year belongs to it, so a version valid from then on counts too.
    first, ended = (F.year(F.date_from_unix_date((utc_day(c) - 1).cast("int"))) for c in ("VALID_FROM", "VALID_TO"))
    last = F.least(F.coalesce(ended - 1, F.lit(last_year)), F.lit(last_year))
    lost = F.year("BUSINESS_DATE")
    first = F.greatest(first, lost)
    standing = history.where(F.col("BUSINESS_DATE").isNotNull() & (first <= last)).select(
        lost.alias("LOSS_YEAR"), F.explode(F.sequence(first, last)).alias("__year"), "CONFORMED_VALUE")
    cells = standing.groupBy("LOSS_YEAR", (F.col("__year") - F.col("LOSS_YEAR")).alias("DEV_YEAR")).agg(
        F.count("*").alias("CLAIMS"), F.coalesce(F.sum("CONFORMED_VALUE"), F.lit(0)).cast("decimal(26,5)").alias("INCURRED"))
    before = cells.select("LOSS_YEAR", (F.col("DEV_YEAR") + 1).alias("DEV_YEAR"), F.col("INCURRED").alias("__before"))
    factor = F.when(F.col("__before") != 0, F.col("INCURRED").cast("double") / F.col("__before").cast("double"))
    return cells.join(before, ["LOSS_YEAR", "DEV_YEAR"], "left").select("LOSS_YEAR", "DEV_YEAR", "CLAIMS", "INCURRED", factor.alias("DEV_FACTOR"))
