"""Jobs of the daily batch loads: history, lineage, point-in-time views, upserts, retries."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conformer.functions.timeutil import batch_id, next_utc_midnight
from conformer.plans import batches, loss_reports, retry_runs, upserts, version_history
from conformer.session import new_work_dir
from conformer.sources import runs
from conformer.sources.tables import read_claims, read_contracts

# Batch shown by history_as_of_batch when none is given: the run at 2022-01-01 00:00 UTC.
DEFAULT_AS_OF_BATCH = "20220101000000000"


def stamp_batch_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each claim row with the id of the daily batch that loads it."""
    claims = read_claims(spark, folder)
    return claims.select("CLAIM_ID", "ARRIVED_AT", batch_id(next_utc_midnight("ARRIVED_AT")).alias("BATCH_ID"))


def write_batch_history(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Load every daily batch into a history table partitioned by BATCH_ID; returns the table."""
    claims, contracts = read_claims(spark, folder), read_contracts(spark, folder)
    path = path or new_work_dir(spark, "history")
    batches.write_history(batches.history_rows(claims, contracts), path)
    return batches.read_history(spark, path)


def batch_lineage(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Per batch and delivery file: rows read and written; stored as a lookup table."""
    claims, contracts = read_claims(spark, folder), read_contracts(spark, folder)
    path = path or new_work_dir(spark, "batch-files")
    batches.batch_file_map(claims, contracts).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def transaction_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Every history row traced to its batch, claim id, delivery file and arrival time."""
    return batches.trace_rows(read_claims(spark, folder), read_contracts(spark, folder))


def history_as_of_batch(spark: SparkSession, folder: str, as_of_batch: str = DEFAULT_AS_OF_BATCH,
                        path: str | None = None) -> DataFrame:
    """The history table as it stood right after batch ``as_of_batch`` was loaded.

    ``path`` names an existing history table, which is only read; without it one is loaded first.
    """
    history = batches.read_history(spark, path) if path else write_batch_history(spark, folder)
    return batches.history_as_of(history, as_of_batch)


def after_last_arrival(claims: DataFrame, contracts: DataFrame) -> datetime:
    """The first UTC midnight after everything in both feeds had arrived."""
    latest = claims.select("ARRIVED_AT").unionAll(contracts.select("ARRIVED_AT")).agg(F.max("ARRIVED_AT").alias("AT"))
    micros = latest.select(F.unix_micros(next_utc_midnight("AT"))).first()[0] or 0
    return datetime.fromtimestamp(micros / 1_000_000, timezone.utc)


def transactions_upsert(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Merge all claims into the stored table of current transactions, one for each NSE_ID, and return it."""
    claims, contracts = read_claims(spark, folder), read_contracts(spark, folder)
    path = path or new_work_dir(spark, "current-transactions")
    upserts.merge_claims(claims, contracts, path, runs.run_name(after_last_arrival(claims, contracts)))
    return upserts.current_transactions(spark, path)


def dropped_claims_retry(spark: SparkSession, folder: str, path: str | None = None, until: datetime | None = None) -> DataFrame:
    """Daily load that holds claims until their contract arrives; returns all rows written so far.

    The tables at ``path`` are brought up to ``until``, by default the midnight after the last arrival.
    Claims that never match stay pending there.
    """
    claims, contracts = read_claims(spark, folder), read_contracts(spark, folder)
    path = path or new_work_dir(spark, "retry-runs")
    retry_runs.load_arrivals(claims, contracts, path, until or after_last_arrival(claims, contracts))
    return retry_runs.written_rows(spark, path).drop("ARRIVED_AT")


def transactions_version_history(spark: SparkSession, folder: str, path: str | None = None, until: datetime | None = None) -> DataFrame:
    """Every state that each transaction has had, with its period of validity, as known at ``until``."""
    path = path or new_work_dir(spark, "version-history")
    dropped_claims_retry(spark, folder, f"{path}/load", until)
    version_history.extend_history(spark, f"{path}/load", f"{path}/history")
    return version_history.read_history(spark, f"{path}/history")


def loss_development_triangle(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Claims and incurred value of each loss year at each later year's end, with the growth from year to year."""
    last = after_last_arrival(read_claims(spark, folder), read_contracts(spark, folder)) - timedelta(days=1)
    return version_history.development_triangle(transactions_version_history(spark, folder, path), last.year)


def claims_roll_forward(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Month by month, how new claims and corrections moved the total value from opening to closing balance."""
    return loss_reports.monthly_movements(transactions_version_history(spark, folder, path))


def loss_event_accumulation(spark: SparkSession, folder: str, path: str | None = None, days: int = 3) -> DataFrame:
    """Each contract's current losses in events of at most ``days`` days."""
    return loss_reports.loss_events(transactions_version_history(spark, folder, path), days)


def claim_frequency(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Claims for each insured year, by calendar year and contract type, up to the last day that anything arrived."""
    contracts = read_contracts(spark, folder)
    last = after_last_arrival(read_claims(spark, folder), contracts) - timedelta(days=1)
    return loss_reports.claim_frequency(transactions_version_history(spark, folder, path), contracts, last.date())
