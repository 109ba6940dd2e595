"""Keeping the transactions in step with delivered files that are replaced now and then.

Each run reads only the claim files that are new or changed since the one before.  It keeps four
tables: the file versions read, the transactions they gave, the claims that still wait for their
contract, and the lines that could not be used.  The current transactions are those of each file's newest
version, so a changed file replaces all that it gave before, without a rewrite of other files.
One run over several days gives the same tables' contents as a run for each day.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conformer.functions.timeutil import next_utc_midnight
from conformer.operators.joins import exists_join, lookup_join
from conformer.plans.transactions import map_claims
from conformer.schemas import CLAIM_COLUMNS, FEED_LINE_SCHEMA, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from conformer.session import new_work_dir
from conformer.sources import feeds, runs

_LINE = [f for f in FEED_LINE_SCHEMA.fields if f.name != "LINE"]
_CLAIMS = [T.StructField(n, t) for n, t in CLAIM_COLUMNS]
VERSIONS = T.StructType(_LINE[:2])
ROWS = T.StructType([*_LINE, *[T.StructField(f.name, f.dataType) for f in TRANSACTION_SCHEMA.fields]])
PENDING = T.StructType([*_LINE, *_CLAIMS])
KNOWN_CONTRACTS = T.StructType([T.StructField("CONTRACT_ID", T.LongType()), T.StructField("DELIVERED_AT", T.TimestampType())])
QUARANTINE = T.StructType([*_LINE, T.StructField("REASON", T.StringType()), T.StructField("LINE", T.StringType())])


def contract_deliveries(lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """(CONTRACT_ID, DELIVERED_AT): when each contract id first came, in a contract file or the contract feed."""
    both = contracts.select("CONTRACT_ID", F.col("ARRIVED_AT").alias("DELIVERED_AT")).unionAll(
        feeds.decode_contract_lines(lines).select("CONTRACT_ID", "MODIFIED_AT"))
    return both.where(F.col("CONTRACT_ID").isNotNull()).groupBy("CONTRACT_ID").agg(F.min("DELIVERED_AT").alias("DELIVERED_AT"))


def load_changed_files(lines: DataFrame, contracts: DataFrame, path: str, until: datetime) -> bool:
    """Bring the tables at ``path`` up to ``until``; returns False, changing nothing, if they already are.

    ``lines`` are the delivered file lines and ``contracts`` the contract feed, both whole; only what
    came since the last run is read.  Claims are written once a contract with their id has been delivered, and
    stamped with the first UTC midnight after both.  Undecodable lines and lines without a
    claim id go to the quarantine.
    """
    spark, run, last = lines.sparkSession, runs.run_name(until), runs.last_run(lines.sparkSession, path)
    if last is not None and run <= last:
        return False
    came_since = runs.came_between(last, until)
    new_lines = lines.where(came_since("MODIFIED_AT"))
    known = runs.read_table(spark, path, "contracts", KNOWN_CONTRACTS)
    delivered = contract_deliveries(new_lines, contracts.where(came_since("ARRIVED_AT")))
    added = runs.write_part(exists_join(delivered, known, [("CONTRACT_ID", "CONTRACT_ID")], "left_anti"), path, "contracts", run)
    known = known.unionByName(added)

    claim_lines = new_lines.where(F.col("FILE_NAME").startswith(feeds.CLAIM_FILE_PREFIX))
    changed = runs.write_part(feeds.latest_versions(claim_lines), path, "versions", run)
    decoded_path = new_work_dir(spark, "decoded-lines")
    feeds.decode_claim_lines(exists_join(claim_lines, changed, [(c, c) for c in feeds.VERSION_KEY])).write.parquet(decoded_path)
    decoded = spark.read.parquet(decoded_path)
    usable = F.col("CORRUPT_LINE").isNull() & F.col("CLAIM_ID").isNotNull()
    reason = F.when(F.col("CORRUPT_LINE").isNull(), "no claim id").otherwise("undecodable")
    runs.write_part(decoded.where(~usable).select(*feeds.LINE_KEY, reason.alias("REASON"), F.col("CORRUPT_LINE").alias("LINE")), path, "quarantine", run)

    waiting = exists_join(runs.read_table(spark, path, "pending", PENDING, only=last), changed, [("FILE_NAME", "FILE_NAME")], "left_anti")
    claims = decoded.where(usable).select(*PENDING.fieldNames()).unionByName(waiting)
    claims = lookup_join(claims, known, [("CONTRAT_ID", "CONTRACT_ID")], ["DELIVERED_AT"])
    ready = claims.where(F.col("DELIVERED_AT").isNotNull())
    written = next_utc_midnight(F.greatest("MODIFIED_AT", "DELIVERED_AT"))
    rows = map_claims(ready.withColumn("__run", written), F.col("__run"), keep=feeds.LINE_KEY)
    runs.write_part(rows.select(*ROWS.fieldNames()), path, "transactions", run)
    runs.write_part(claims.where(F.col("DELIVERED_AT").isNull()).drop("DELIVERED_AT"), path, "pending", run)
    runs.finish_run(spark, path, run)
    return True


def current_rows(spark: SparkSession, path: str) -> DataFrame:
    """(FILE_NAME, LINE_NO and the ten transaction columns) of the newest version of every file."""
    newest = feeds.latest_versions(runs.read_table(spark, path, "versions", VERSIONS))
    rows = runs.read_table(spark, path, "transactions", ROWS)
    return exists_join(rows, newest, [(c, c) for c in feeds.VERSION_KEY]).select("FILE_NAME", "LINE_NO", *TRANSACTION_COLUMNS)
