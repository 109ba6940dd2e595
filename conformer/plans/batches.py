"""Daily batch loads: a history table partitioned by batch, lineage, upserts and retries.

Batch d holds the claim rows that arrived on UTC day d; it runs at the next
UTC midnight R and is identified by BATCH_ID = R as yyyyMMddHHmmssSSS.

Each load is written two ways that give the same table:

* a backfill computes every batch in one distributed job.  Whether a claim
  could be written in its batch depends only on the earliest arrival of a
  contract with its id, so the contracts are reduced to that one timestamp
  per id (a map-side aggregate) and joined once;
* a single batch run computes one day and replaces only its own BATCH_ID
  partition (dynamic partition overwrite), so reruns never touch other batches.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conformer.functions.mapping import utc_timestamp
from conformer.functions.timeutil import batch_id, next_utc_midnight
from conformer.operators import joins
from conformer.operators.versions import latest_by
from conformer.plans.transactions import map_claims
from conformer.schemas import HISTORY_SCHEMA, TRANSACTION_COLUMNS

LINEAGE_COLUMNS = ["CLAIM_ID", "FEED_FILE", "ARRIVED_AT"]


def stamp_batches(claims: DataFrame) -> DataFrame:
    """Claims with RUN_TIME (next UTC midnight after arrival) and BATCH_ID."""
    run = next_utc_midnight("ARRIVED_AT")
    return claims.withColumn("RUN_TIME", run).withColumn("BATCH_ID", batch_id(run))


def first_contract_arrivals(contracts: DataFrame) -> DataFrame:
    """(CONTRACT_ID, FIRST_ARRIVED_AT): when a contract with each id was first delivered."""
    return (
        contracts.where(F.col("CONTRACT_ID").isNotNull())
        .groupBy("CONTRACT_ID")
        .agg(F.min("ARRIVED_AT").alias("FIRST_ARRIVED_AT"))
    )


def with_contract_arrival(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Claims with FIRST_ARRIVED_AT of their contract id (NULL when no contract has it)."""
    return joins.lookup_join(
        claims, first_contract_arrivals(contracts), [("CONTRAT_ID", "CONTRACT_ID")], ["FIRST_ARRIVED_AT"], "left"
    )


def history_rows(claims: DataFrame, contracts: DataFrame, lineage: bool = False) -> DataFrame:
    """Rows every batch writes: claims whose contract had arrived before the batch ran.

    Columns: the ten transaction columns with SYSTEM_TIMESTAMP = run time, and
    BATCH_ID; with ``lineage`` also CLAIM_ID, FEED_FILE and ARRIVED_AT of the claim.
    """
    stamped = with_contract_arrival(stamp_batches(claims), contracts)
    written = stamped.where(F.col("FIRST_ARRIVED_AT") < F.col("RUN_TIME"))
    keep = ["BATCH_ID"] + ([f"__{c}" for c in LINEAGE_COLUMNS] if lineage else [])
    for c in LINEAGE_COLUMNS:
        written = written.withColumn(f"__{c}", F.col(c))
    mapped = map_claims(written, F.col("RUN_TIME"), keep=keep)
    return mapped.select(
        *TRANSACTION_COLUMNS, "BATCH_ID", *[F.col(f"__{c}").alias(c) for c in LINEAGE_COLUMNS if lineage]
    )


def write_history(rows: DataFrame, path: str) -> str:
    """Write history rows partitioned by BATCH_ID, replacing only the batches present in ``rows``."""
    (
        rows.select(*HISTORY_SCHEMA.fieldNames())
        .hint("rebalance", "BATCH_ID")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 5_000_000)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("BATCH_ID")
        .parquet(path)
    )
    return f"Successfully wrote batch history to {path}"


def run_batch(claims: DataFrame, contracts: DataFrame, path: str, day: str) -> str:
    """Load the single batch of claims that arrived on UTC ``day`` (yyyy-MM-dd); a rerun replaces it."""
    start = datetime.fromisoformat(day).replace(tzinfo=timezone.utc)
    # Compared as instants, so that the scan skips other days.
    arrived = (F.col("ARRIVED_AT") >= F.lit(start)) & (F.col("ARRIVED_AT") < F.lit(start + timedelta(days=1)))
    rows = history_rows(claims.where(arrived), contracts)
    batch = f"{start + timedelta(days=1):%Y%m%d}000000000"
    # The batch's own directory is replaced, also when a rerun has no rows.
    columns = [c for c in HISTORY_SCHEMA.fieldNames() if c != "BATCH_ID"]
    writer = rows.select(*columns).write.mode("overwrite").option("maxRecordsPerFile", 5_000_000)
    writer.parquet(f"{path.rstrip('/')}/BATCH_ID={batch}")
    return f"Successfully wrote batch {batch} to {path}"


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history table with its declared column order and types (BATCH_ID kept as text)."""
    raw = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in HISTORY_SCHEMA.fields])


def history_as_of(history: DataFrame, as_of_batch: str) -> DataFrame:
    """The history as it stood right after ``as_of_batch`` loaded (a partition filter on BATCH_ID)."""
    return history.where(F.col("BATCH_ID") <= F.lit(as_of_batch))


def batch_file_map(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """(BATCH_ID, FEED_FILE, ROWS_READ, ROWS_WRITTEN, FIRST_ARRIVED_AT, LAST_ARRIVED_AT) per batch and file."""
    stamped = with_contract_arrival(stamp_batches(claims), contracts)
    written = F.coalesce(F.col("FIRST_ARRIVED_AT") < F.col("RUN_TIME"), F.lit(False))
    return stamped.groupBy("BATCH_ID", "FEED_FILE").agg(
        F.count(F.lit(1)).alias("ROWS_READ"),
        F.count_if(written).alias("ROWS_WRITTEN"),
        F.min("ARRIVED_AT").alias("FIRST_ARRIVED_AT"),
        F.max("ARRIVED_AT").alias("LAST_ARRIVED_AT"),
    )


def trace_rows(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """(NSE_ID, BATCH_ID, CLAIM_ID, FEED_FILE, ARRIVED_AT): one per history row."""
    return history_rows(claims, contracts, lineage=True).select("NSE_ID", "BATCH_ID", *LINEAGE_COLUMNS)


def creation_order(creation_text: str = "CREATION_DATE") -> list[Column]:
    parsed = utc_timestamp(creation_text)
    return [parsed.isNotNull(), F.coalesce(parsed, F.lit(0).cast("timestamp")), F.col("ARRIVED_AT")]


def current_state(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """The upserted transactions table after every batch: one row per NSE_ID.

    Merging batches in day order keeps, per key, the claim row with the latest
    parsed creation time (NULL earliest), then the latest arrival - the maximum
    of that order over all kept rows, so the final state is one ``max_by``
    aggregate (combined map-side).  NSE_ID is a function of CLAIM_ID, so rows
    are reduced per claim id before any key is hashed; SYSTEM_TIMESTAMP is the
    run time of the winning row's batch.
    """
    kept = joins.keep_known_contracts(claims, contracts)
    winners = latest_by(kept, ["CLAIM_ID"], creation_order())
    return map_claims(winners, next_utc_midnight("ARRIVED_AT"))


def upsert_batch(state: DataFrame, batch_claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Merge one batch into a state table that keeps the claim rows behind it (claim columns).

    ``state`` holds the winning claim rows so far; the result is the new
    winning rows.  Rerunning a batch changes nothing, since a row only replaces
    a strictly older version.
    """
    kept = joins.keep_known_contracts(batch_claims, contracts)
    both = state.unionByName(kept.select(*state.columns))
    return latest_by(both, ["CLAIM_ID"], creation_order())


def retry_rows(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Rows the daily retrying load writes: each claim in the first run after it and its contract arrived.

    Columns: the ten transaction columns with SYSTEM_TIMESTAMP = that run time, and BATCH_ID.
    """
    with_arrival = with_contract_arrival(claims, contracts).where(F.col("FIRST_ARRIVED_AT").isNotNull())
    ready = F.greatest(F.col("ARRIVED_AT"), F.col("FIRST_ARRIVED_AT"))
    run = next_utc_midnight(ready)
    staged = with_arrival.withColumn("__run", run).withColumn("BATCH_ID", batch_id(run))
    return map_claims(staged, F.col("__run"), keep=["BATCH_ID"])


def never_matched(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Claim rows that stay pending: no contract with their id ever arrives."""
    return joins.drop_known_contracts(claims, contracts)


def retry_run(pending: DataFrame, new_claims: DataFrame, contracts: DataFrame, run_time: str):
    """One daily run of the retrying load.

    ``pending`` (claim columns) holds claims not yet written; ``new_claims`` those
    arrived since the last run; ``contracts`` all contract rows so far.  Returns
    (written transactions with BATCH_ID, still pending claims).
    """
    run = F.lit(run_time).cast("timestamp")
    arrived = contracts.where(F.col("ARRIVED_AT") < run)
    candidates = pending.unionByName(new_claims.where(F.col("ARRIVED_AT") < run))
    ready = joins.keep_known_contracts(candidates, arrived)
    still = joins.drop_known_contracts(candidates, arrived)
    written = map_claims(ready.withColumn("BATCH_ID", batch_id(run)), run, keep=["BATCH_ID"])
    return written, still
