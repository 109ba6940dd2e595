"""Streaming loads of claim files as they land in a folder.

Claims arrive as Parquet files in a landing folder and are read with the file
stream source; contracts are a static table.  Progress lives in a checkpoint
folder, so a stopped stream resumes where it left off.  Sinks are written
per micro-batch through ``foreachBatch`` into a table partitioned by the
micro-batch id with dynamic partition overwrite: a micro-batch replayed after
a failure rewrites its own partition instead of appending again, which makes
every sink exactly-once.

``trigger="availableNow"`` drains the backlog and stops (a scheduled run);
``trigger="processing:<interval>"`` keeps running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from conformer.operators import joins
from conformer.plans.transactions import map_claims
from conformer.schemas import CLAIM_RECORD_SCHEMA, HISTORY_SCHEMA
from conformer.session import work_root

BATCH_COLUMN = "BATCH_ID"


def claim_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Claim rows of the Parquet files landing in ``landing``, oldest files first."""
    reader = spark.readStream.schema(CLAIM_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def micro_batch_id(epoch_id: int) -> str:
    """Sortable text id of a micro-batch."""
    return f"{epoch_id:017d}"


def write_micro_batch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Replace the micro-batch's own partition of the table at ``path`` (idempotent on replay)."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(micro_batch_id(epoch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def static_contract_keys(contracts: DataFrame) -> DataFrame:
    """Distinct contract ids of the static contracts, checkpointed once for all micro-batches.

    The checkpoint is written to the session's reliable checkpoint folder, so
    every micro-batch joins against a small stored table instead of
    re-reducing the contract feed.
    """
    work_root(contracts.sparkSession)
    keys = contracts.select("CONTRACT_ID").where(F.col("CONTRACT_ID").isNotNull()).distinct()
    return keys.checkpoint(eager=True)


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, trigger: str,
           name: str | None, output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    elif trigger.startswith("processing:"):
        writer = writer.trigger(processingTime=trigger.split(":", 1)[1])
    else:
        raise ValueError(f"unknown trigger {trigger!r}")
    return writer.start()


def ingest_on_arrival(spark: SparkSession, landing: str, contracts: DataFrame, table: str, checkpoint: str,
                      trigger: str = "availableNow", max_files_per_trigger: int | None = None,
                      name: str | None = None) -> StreamingQuery:
    """Stream landing claims into the transactions table against the static contracts.

    Each micro-batch keeps the claims whose contract id exists, derives the
    transaction columns with SYSTEM_TIMESTAMP = the micro-batch's start time
    and writes them under its BATCH_ID.
    """
    keys = static_contract_keys(contracts)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        kept = joins.keep_known_contracts(batch, keys)
        tx = map_claims(kept, F.current_timestamp())
        write_micro_batch(tx, table, epoch_id)

    return _start(claim_stream(spark, landing, max_files_per_trigger), handle, checkpoint, trigger, name)


def stream_dropped_claims(spark: SparkSession, landing: str, contracts: DataFrame, table: str, checkpoint: str,
                          trigger: str = "availableNow", max_files_per_trigger: int | None = None,
                          name: str | None = None) -> StreamingQuery:
    """Divert streaming claims without a known contract into a dropped-claims side table."""
    keys = static_contract_keys(contracts)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_micro_batch(joins.drop_known_contracts(batch, keys), table, epoch_id)

    return _start(claim_stream(spark, landing, max_files_per_trigger), handle, checkpoint, trigger, name)


def feed_file_counts(stream: DataFrame) -> DataFrame:
    """Running counts per delivery file (state kept per FEED_FILE, so late rows update it)."""
    return stream.groupBy("FEED_FILE").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count_if(F.col("CONTRAT_ID").isNull()).alias("NULL_CONTRACT_ROWS"),
        F.min("ARRIVED_AT").alias("FIRST_ARRIVED_AT"),
        F.max("ARRIVED_AT").alias("LAST_ARRIVED_AT"),
    )


def stream_row_counts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                      trigger: str = "availableNow", max_files_per_trigger: int | None = None,
                      name: str | None = None) -> StreamingQuery:
    """Keep per-file counts of streaming claims; every micro-batch replaces the table with the totals.

    The aggregation state is in the checkpoint, so a restart neither loses nor
    double-counts rows.  The state holds one row per delivery file.
    """
    counts = feed_file_counts(claim_stream(spark, landing, max_files_per_trigger))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return _start(counts, handle, checkpoint, trigger, name, output_mode="complete")


def read_stream_table(spark: SparkSession, table: str) -> DataFrame:
    """A transactions table written by :func:`ingest_on_arrival`, in target column order."""
    raw = spark.read.schema(HISTORY_SCHEMA).parquet(table)
    return raw.select(*HISTORY_SCHEMA.fieldNames())


def run_to_completion(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its backlog; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()
