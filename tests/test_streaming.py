"""Streaming loads over a landing folder: restarts and replays add nothing twice."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from conformer.operators import joins
from conformer.plans.transactions import build_transactions
from conformer.schemas import CLAIM_RECORD_SCHEMA, CONTRACT_RECORD_SCHEMA, TRANSACTION_COLUMNS
from conformer.streaming import ingest


def _claims(spark, first, last):
    # Made-up claims for the test, every fifth without a contract id.
    rows = [("S", f"CL_{i}", "C", i % 4 if i % 5 else None, i % 3, "01.01.2021", float(i), "01.01.2021 10:00",
             f"f{i % 3}", dt.datetime(2021, 1, 1) + dt.timedelta(hours=i)) for i in range(first, last)]
    return spark.createDataFrame(rows, CLAIM_RECORD_SCHEMA)


def _contracts(spark):
    rows = [("K", i, None, None, None, None, "c", dt.datetime(2020, 1, 1)) for i in (1, 2, 2)]
    return spark.createDataFrame(rows, CONTRACT_RECORD_SCHEMA)


def _land(df, landing, files):
    df.repartition(files).write.mode("append").parquet(landing)


def test_ingest_survives_a_restart_and_equals_the_batch_load(spark, scratch):
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint"
    contracts = _contracts(spark)
    _land(_claims(spark, 0, 40), landing, 4)
    ingest.run_to_completion(ingest.ingest_on_arrival(spark, landing, contracts, table, checkpoint, max_files_per_trigger=1), 300)
    _land(_claims(spark, 40, 70), landing, 3)
    ingest.run_to_completion(ingest.ingest_on_arrival(spark, landing, contracts, table, checkpoint, max_files_per_trigger=2), 300)
    streamed = ingest.read_stream_table(spark, table)
    cols = [c for c in TRANSACTION_COLUMNS if c != "SYSTEM_TIMESTAMP"]
    batch = build_transactions(_claims(spark, 0, 70), contracts, "2024-01-01T00:00:00Z")
    assert Counter(map(tuple, streamed.select(*cols).collect())) == Counter(map(tuple, batch.select(*cols).collect()))
    per_batch = streamed.groupBy("BATCH_ID").agg(F.count_distinct("SYSTEM_TIMESTAMP").alias("n")).collect()
    assert len(per_batch) >= 2 and all(r.n == 1 for r in per_batch)


def test_replayed_micro_batch_replaces_its_own_partition(spark, scratch):
    df = _claims(spark, 0, 10)
    ingest.write_micro_batch(df, f"{scratch}/t", 0)
    ingest.write_micro_batch(df, f"{scratch}/t", 1)
    ingest.write_micro_batch(df, f"{scratch}/t", 1)
    assert spark.read.parquet(f"{scratch}/t").count() == 20


def test_row_counts_and_dropped_claims_streams(spark, scratch):
    landing = f"{scratch}/landing"
    contracts = _contracts(spark)
    _land(_claims(spark, 0, 30), landing, 3)
    counts, dropped = f"{scratch}/counts", f"{scratch}/dropped"
    ingest.run_to_completion(ingest.stream_row_counts(spark, landing, counts, f"{scratch}/c1", max_files_per_trigger=1), 300)
    ingest.run_to_completion(ingest.stream_dropped_claims(spark, landing, contracts, dropped, f"{scratch}/c2", max_files_per_trigger=1), 300)
    _land(_claims(spark, 30, 45), landing, 2)
    ingest.run_to_completion(ingest.stream_row_counts(spark, landing, counts, f"{scratch}/c1", max_files_per_trigger=1), 300)
    ingest.run_to_completion(ingest.stream_dropped_claims(spark, landing, contracts, dropped, f"{scratch}/c2", max_files_per_trigger=1), 300)
    claims = _claims(spark, 0, 45)
    want = {r.FEED_FILE: (r.n, r.nulls) for r in claims.groupBy("FEED_FILE").agg(
        F.count("*").alias("n"), F.count_if(F.col("CONTRAT_ID").isNull()).alias("nulls")).collect()}
    got = {r.FEED_FILE: (r.ROWS, r.NULL_CONTRACT_ROWS) for r in spark.read.parquet(counts).collect()}
    assert got == want
    got_dropped = Counter(map(tuple, spark.read.parquet(dropped).drop(ingest.BATCH_COLUMN).collect()))
    assert got_dropped == Counter(map(tuple, joins.drop_known_contracts(claims, contracts).collect()))
