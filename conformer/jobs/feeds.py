"""Jobs that decode and describe the delivered CSV files (the ``feed_lines`` table)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conformer.functions.timeutil import next_utc_midnight
from conformer.plans import file_runs
from conformer.session import new_work_dir
from conformer.sources import csv_files, feeds
from conformer.sources.tables import read_contracts, read_feed_lines

# Default cutoff of ingest_changed_files when no earlier run recorded one.
DEFAULT_CUTOFF = "2022-01-01T00:00:00Z"


def csv_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Claim files read with their header and types inferred from the data."""
    return csv_files.infer_claim_frame(spark, read_feed_lines(spark, folder))


def csv_scan_wrapped(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Double-encoded contract files decoded into typed contract rows; rejected lines quarantined."""
    lines = read_feed_lines(spark, folder)
    quarantine_path = quarantine_path or new_work_dir(spark, "contract-quarantine")
    feeds.malformed_lines(lines.where(F.col("FILE_NAME").startswith(feeds.CONTRACT_FILE_PREFIX))).write.mode(
        "overwrite").parquet(quarantine_path)
    return feeds.decode_contract_lines(lines)


def csv_scan_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Claim files under the declared schema; undecodable lines as corrupt records."""
    return feeds.decode_claim_lines(read_feed_lines(spark, folder))


def malformed_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every undecodable data line of the delivered files, with its reason."""
    return feeds.malformed_lines(read_feed_lines(spark, folder))


def feed_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered file version describing its form and contents."""
    return feeds.file_inventory(read_feed_lines(spark, folder))


def ingest_changed_files(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF,
                         state_path: str | None = None) -> DataFrame:
    """Valid claim lines of files changed after ``cutoff``, stored under ``state_path``/lines with what follows from them.

    The next cutoff (the greatest MODIFIED_AT loaded, or the old cutoff when
    nothing changed) is written as a one-row table to ``state_path``/cutoff, which
    :func:`read_cutoff` returns for the next run; rejected lines go to
    ``state_path``/quarantine.
    """
    state_path = state_path or new_work_dir(spark, "changed-files")
    changed = feeds.changed_claim_lines(read_feed_lines(spark, folder), cutoff)
    loaded = feeds.valid_claim_lines(changed)
    loaded.write.mode("overwrite").parquet(f"{state_path}/lines")
    feeds.malformed_lines(changed).write.mode("overwrite").parquet(f"{state_path}/quarantine")
    # Last, so that a run that stops earlier is repeated with the old cutoff.
    changed.agg(
        F.coalesce(F.max("MODIFIED_AT"), F.lit(cutoff).cast("timestamp")).alias("CUTOFF")
    ).write.mode("overwrite").parquet(f"{state_path}/cutoff")
    return spark.read.schema(loaded.schema).parquet(f"{state_path}/lines")


def read_cutoff(spark: SparkSession, state_path: str):
    """The cutoff recorded by the last :func:`ingest_changed_files` run at ``state_path``."""
    return spark.read.parquet(f"{state_path}/cutoff").first().CUTOFF


def incremental_file_load(spark: SparkSession, folder: str, path: str | None = None, until: datetime | None = None) -> DataFrame:
    """Bring the stored transactions in step with the delivered files, reading only new and changed ones.

    ``until`` is the time of this run, by default the first UTC midnight after the latest delivery.
    """
    lines, contracts = read_feed_lines(spark, folder), read_contracts(spark, folder)
    path = path or new_work_dir(spark, "file-runs")
    if until is None:
        latest = lines.select(F.col("MODIFIED_AT").alias("AT")).unionAll(contracts.select("ARRIVED_AT")).agg(F.max("AT").alias("AT"))
        micros = latest.select(F.unix_micros(next_utc_midnight("AT"))).first()[0] or 0
        until = datetime.fromtimestamp(micros / 1_000_000, timezone.utc)
    file_runs.load_changed_files(lines, contracts, path, until)
    return file_runs.current_rows(spark, path)
