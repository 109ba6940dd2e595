"""A stored table of current transactions into which batches of claims are merged.

The table is dealt into buckets by claim id.  A merge reads and replaces only the buckets that its batch
touches.  Replacing folders is not atomic, so the merged buckets are stored apart and marked first, and then put in
place; after a stop between the two, the next merge starts by putting them in place again.  The first merge has nothing
to replace and writes the table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conformer.functions.timeutil import next_utc_midnight
from conformer.operators.joins import keep_known_contracts
from conformer.operators.versions import latest_by
from conformer.plans.batches import creation_order
from conformer.plans.transactions import map_claims
from conformer.schemas import CLAIM_RECORD_SCHEMA, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from conformer.sources import runs

BUCKETS = 64
_BUCKET = T.StructField("BUCKET", T.IntegerType())
#: Each transaction with the claim row that it comes from, which decides between versions.
CURRENT = T.StructType([*[T.StructField(f.name, f.dataType) for f in TRANSACTION_SCHEMA.fields],
                        T.StructField("CLAIM", CLAIM_RECORD_SCHEMA), _BUCKET])


def _write_buckets(rows: DataFrame, path: str, replace: str) -> None:
    """Write the current table; ``replace`` is ``dynamic`` for the buckets of ``rows`` only, or ``static`` for all."""
    writer = rows.hint("rebalance", "BUCKET").write.mode("overwrite").option("partitionOverwriteMode", replace)
    writer.partitionBy("BUCKET").parquet(f"{path}/current")


def _put_in_place(spark: SparkSession, path: str) -> None:
    _write_buckets(spark.read.schema(CURRENT).parquet(f"{path}/merged"), path, "dynamic")
    runs.finish_run(spark, f"{path}/placed", runs.last_run(spark, f"{path}/prepared"))


def merge_claims(claims: DataFrame, contracts: DataFrame, path: str, run: str, buckets: int = BUCKETS) -> None:
    """Merge a batch of claim rows into the transactions at ``path``, one for each NSE_ID.

    A claim row replaces a stored one that was created earlier, or at the same time but arrived earlier; full ties go
    to the greater row, so merging a batch again changes nothing, in whatever order batches come.
    ``run`` names the batch and must sort after the names of earlier merges, or equal the last.
    ``buckets`` must stay the same for a table.
    """
    spark = claims.sparkSession
    prepared = runs.last_run(spark, f"{path}/prepared")
    if prepared is not None and prepared != runs.last_run(spark, f"{path}/placed"):
        _put_in_place(spark, path)
    kept = keep_known_contracts(claims, contracts)
    newest = latest_by(kept, ["CLAIM_ID"], creation_order()).withColumn("BUCKET", F.pmod(F.xxhash64("CLAIM_ID"), F.lit(buckets)).cast("int"))
    claim = F.struct(*CLAIM_RECORD_SCHEMA.fieldNames()).alias("CLAIM")
    batch = map_claims(newest.select("*", claim), next_utc_midnight("ARRIVED_AT"), keep=["CLAIM", "BUCKET"])
    if prepared is None:
        _write_buckets(batch.select(*CURRENT.fieldNames()), path, "static")
        runs.finish_run(spark, f"{path}/placed", run)
        runs.finish_run(spark, f"{path}/prepared", run)  # last, so that a merge that stops before starts afresh
        return
    batch = runs.write_part(batch, path, "batch", run)
    touched = [r.BUCKET for r in batch.select("BUCKET").distinct().collect()]  # at most ``buckets``
    stored = spark.read.schema(CURRENT).parquet(f"{path}/current").where(F.col("BUCKET").isin(touched))
    order = [F.col("CREATION_DATE"), F.col("CLAIM.ARRIVED_AT"), F.col("CLAIM")]
    batch = latest_by(stored.unionByName(batch), ["NSE_ID"], order)
    batch.select(*CURRENT.fieldNames()).write.mode("overwrite").parquet(f"{path}/merged")
    runs.finish_run(spark, f"{path}/prepared", run)
    _put_in_place(spark, path)


def current_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The merged table: the ten transaction columns, one row for each NSE_ID."""
    return spark.read.schema(CURRENT).parquet(f"{path}/current").select(*TRANSACTION_COLUMNS)
