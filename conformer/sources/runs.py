"""Tables that the runs of a job add to together.

Each run writes its share of every table into folders named after the run, then a marker.  Readers
look only at runs up to the last marker, so a run that stopped half-way does not
show, and repeating it replaces what it had written.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKERS = "runs"
_RUN = T.StructField("RUN", T.StringType())


def run_name(until: datetime) -> str:
    """A run's name, its time in UTC as yyyyMMddHHmmssSSS; text order is time order."""
    utc = until.astimezone(timezone.utc)
    return f"{utc:%Y%m%d%H%M%S}{utc.microsecond // 1000:03d}"


def run_time(run: str) -> datetime:
    """The time that a run is named after."""
    return datetime.strptime(f"{run}000", "%Y%m%d%H%M%S%f").replace(tzinfo=timezone.utc)


def came_between(last: str | None, until: datetime) -> Callable[[str], Column]:
    """Filter on a time column: at or after the run ``last``, if there was one, and before ``until``."""
    since = run_time(last) if last else None

    def came(column: str) -> Column:
        in_time = F.col(column) < F.lit(until)
        return in_time & (F.col(column) >= F.lit(since)) if since else in_time

    return came


def last_run(spark: SparkSession, path: str) -> str | None:
    """The latest finished run at ``path``, or None before the first."""
    try:
        return spark.read.schema(T.StructType([_RUN])).parquet(f"{path}/{_MARKERS}").agg(F.max("RUN")).first()[0]
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_part(frame: DataFrame, path: str, table: str, run: str) -> DataFrame:
    """Write one run's rows of a table and read them back; rows of an unfinished attempt are replaced."""
    part = f"{path}/{table}/RUN={run}"
    frame.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(part)
    return frame.sparkSession.read.schema(frame.schema).parquet(part)


def finish_run(spark: SparkSession, path: str, run: str) -> None:
    """Make everything that ``run`` has written count."""
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{path}/{_MARKERS}/RUN={run}")


def read_table(spark: SparkSession, path: str, table: str, schema: T.StructType, only: str | None = None) -> DataFrame:
    """A table's rows from all finished runs, or from the run ``only``; empty before the first run."""
    last = last_run(spark, path)
    if last is None:
        return spark.createDataFrame([], schema)
    wanted = F.col("RUN") == only if only else F.col("RUN") <= last
    return spark.read.schema(T.StructType([*schema.fields, _RUN])).parquet(f"{path}/{table}").where(wanted).select(*schema.fieldNames())
