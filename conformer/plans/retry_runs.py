"""A daily load that keeps claims until their contract arrives.

Each run reads the claims and contracts that arrived since the one before.  Claims with a known contract are
written; the others join a waiting table, from which a later run writes them when their contract comes.  A
waiting claim is pending as long as no contract with its id is known, so nothing is rewritten when it leaves.
One run over several days writes the same rows as a run for each day.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conformer.functions.timeutil import batch_id, next_utc_midnight
from conformer.operators.joins import exists_join, lookup_join
from conformer.plans.batches import first_contract_arrivals
from conformer.plans.transactions import map_claims
from conformer.schemas import CLAIM_RECORD_SCHEMA, HISTORY_SCHEMA
from conformer.sources import runs

_PAIR = [("CONTRAT_ID", "CONTRACT_ID")]
_CONTRACTS = T.StructType([T.StructField("CONTRACT_ID", T.LongType()), T.StructField("FIRST_ARRIVED_AT", T.TimestampType())])
#: The history rows, with the arrival of the claim row behind each.
WRITTEN = T.StructType([*[T.StructField(f.name, f.dataType) for f in HISTORY_SCHEMA.fields], T.StructField("ARRIVED_AT", T.TimestampType())])


def load_arrivals(claims: DataFrame, contracts: DataFrame, path: str, until: datetime) -> bool:
    """Bring the tables at ``path`` up to ``until``; returns False, changing nothing, if they already are.

    Each claim row is written once, under the BATCH_ID of the first UTC midnight after both it and a contract
    with its id arrived.
    """
    spark, run, last = claims.sparkSession, runs.run_name(until), runs.last_run(claims.sparkSession, path)
    if last is not None and run <= last:
        return False
    arrived = runs.came_between(last, until)
    known = runs.read_table(spark, path, "contracts", _CONTRACTS)
    came = first_contract_arrivals(contracts.where(arrived("ARRIVED_AT")))
    added = runs.write_part(exists_join(came, known, [("CONTRACT_ID", "CONTRACT_ID")], "left_anti"), path, "contracts", run)
    new = lookup_join(claims.where(arrived("ARRIVED_AT")), known.unionByName(added), _PAIR, ["FIRST_ARRIVED_AT"])
    released = lookup_join(runs.read_table(spark, path, "waiting", CLAIM_RECORD_SCHEMA), added, _PAIR, ["FIRST_ARRIVED_AT"], "inner")
    ready = new.where(F.col("FIRST_ARRIVED_AT").isNotNull()).unionByName(released)
    written = next_utc_midnight(F.greatest("ARRIVED_AT", "FIRST_ARRIVED_AT"))
    ready = ready.withColumn("__run", written).withColumn("BATCH_ID", batch_id("__run"))
    runs.write_part(map_claims(ready, F.col("__run"), keep=["BATCH_ID", "ARRIVED_AT"]), path, "transactions", run)
    runs.write_part(new.where(F.col("FIRST_ARRIVED_AT").isNull()).drop("FIRST_ARRIVED_AT"), path, "waiting", run)
    runs.finish_run(spark, path, run)
    return True


def written_rows(spark: SparkSession, path: str) -> DataFrame:
    """Everything written so far: the ten transaction columns, BATCH_ID and ARRIVED_AT."""
    return runs.read_table(spark, path, "transactions", WRITTEN)


def pending_claims(spark: SparkSession, path: str) -> DataFrame:
    """The claim rows that still wait for a contract."""
    return exists_join(runs.read_table(spark, path, "waiting", CLAIM_RECORD_SCHEMA), runs.read_table(spark, path, "contracts", _CONTRACTS), _PAIR, "left_anti")
