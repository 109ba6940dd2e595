"""Daily batch loads: single runs in any order equal the backfill, retries and upserts agree."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from conformer.functions.timeutil import next_utc_midnight
from conformer.plans import batches
from conformer.plans.transactions import map_claims
from conformer.schemas import CLAIM_RECORD_SCHEMA, CONTRACT_RECORD_SCHEMA

D = dt.datetime


def _claims(spark):
    # Made-up claims for the test: copies, a correction, late and never-matched contracts.
    rows = [
        ("S", "CL_1", "C", 1, 1, "01.01.2021", 10.0, "01.01.2021 10:00", "f1", D(2021, 3, 1, 8)),
        ("S", "CL_1", "C", 1, 1, "01.01.2021", 10.0, "01.01.2021 10:00", "f1", D(2021, 3, 1, 8)),  # exact copy
        ("S", "CL_1", "C", 1, 2, "01.01.2021", 12.0, "02.01.2021 10:00", "f2", D(2021, 3, 2, 23, 59)),  # correction
        ("S", "CL_2", "C", 2, 1, "01.01.2021", 20.0, "01.01.2021 10:00", "f1", D(2021, 3, 1, 9)),  # contract later
        ("S", "CL_3", "C", 3, None, None, None, None, "f2", D(2021, 3, 2, 1)),  # contract never arrives
        ("S", "RX_4", "C", None, 1, "x", 1.0, "bad", "f3", D(2021, 3, 3, 0, 0)),
        ("S", "CL_5", "C", 1, 1, "01.01.2021", 5.0, None, "f3", D(2021, 3, 3, 12)),
        ("S", "CL_5", "C", 1, 1, "01.01.2021", 6.0, None, "f1", D(2021, 3, 1, 12)),  # older arrival, both NULL creation
    ]
    return spark.createDataFrame(rows, CLAIM_RECORD_SCHEMA)


def _contracts(spark):
    rows = [
        ("K", 1, "Direct", None, None, None, "c1", D(2021, 2, 1)),
        ("K", 1, "Direct", None, None, None, "c1", D(2021, 2, 1)),
        ("K", 2, None, None, None, None, "c2", D(2021, 3, 2, 5)),
        ("K5", 2, None, None, None, None, "c3", D(2021, 3, 3, 5)),
    ]
    return spark.createDataFrame(rows, CONTRACT_RECORD_SCHEMA)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_single_batches_in_any_order_with_reruns_equal_the_backfill(spark, scratch):
    claims, contracts = _claims(spark), _contracts(spark)
    backfill = f"{scratch}/backfill"
    batches.write_history(batches.history_rows(claims, contracts), backfill)
    days = ["2021-03-01", "2021-03-02", "2021-03-03"]
    random.Random(7).shuffle(days)
    daily = f"{scratch}/daily"
    for day in days + days[:2]:
        batches.run_batch(claims, contracts, daily, day)
    assert _rows(batches.read_history(spark, daily)) == _rows(batches.read_history(spark, backfill))
    ids = {r.BATCH_ID for r in batches.read_history(spark, daily).collect()}
    assert ids == {"20210302000000000", "20210303000000000", "20210304000000000"}
    # CL_2 arrived on 1 March, before its contract (2 March): that batch cannot write it.
    assert batches.read_history(spark, daily).count() == 5


def test_history_as_of_keeps_earlier_batches_only(spark, scratch):
    claims, contracts = _claims(spark), _contracts(spark)
    batches.write_history(batches.history_rows(claims, contracts), f"{scratch}/h")
    history = batches.read_history(spark, f"{scratch}/h")
    early = batches.history_as_of(history, "20210302000000000")
    assert {r.BATCH_ID for r in early.collect()} == {"20210302000000000"}
    assert "PartitionFilters: [isnotnull(BATCH_ID" in early._jdf.queryExecution().executedPlan().toString()


def test_daily_retry_runs_equal_the_declarative_result(spark):
    claims, contracts = _claims(spark), _contracts(spark)
    pending = claims.limit(0)
    written = []
    for run in ["2021-02-02", "2021-03-01", "2021-03-02", "2021-03-03", "2021-03-04"]:
        run_time = f"{run}T00:00:00Z"
        start = F.lit(run_time).cast("timestamp") - F.expr("INTERVAL 1 DAY")
        new = claims.where((F.col("ARRIVED_AT") < F.lit(run_time).cast("timestamp")) & (F.col("ARRIVED_AT") >= start))
        out, pending = batches.retry_run(pending, new, contracts, run_time)
        written.append(out)
        pending = spark.createDataFrame(pending.collect(), claims.schema)
    total = Counter()
    for w in written:
        total += _rows(w)
    assert total == _rows(batches.retry_rows(claims, contracts))
    assert _rows(pending) == _rows(batches.never_matched(claims, contracts))


def test_upserting_day_by_day_equals_the_current_state(spark):
    claims, contracts = _claims(spark), _contracts(spark)
    state = claims.limit(0)
    for day in ["2021-03-01", "2021-03-02", "2021-03-03", "2021-03-02"]:
        batch = claims.where(F.to_date(F.col("ARRIVED_AT")) == F.lit(day).cast("date"))
        state = spark.createDataFrame(batches.upsert_batch(state, batch, contracts).collect(), claims.schema)
    merged = map_claims(state, next_utc_midnight("ARRIVED_AT"))
    assert _rows(merged) == _rows(batches.current_state(claims, contracts))
    winners = {r.CLAIM_ID: r.AMOUNT for r in state.collect()}
    assert winners["CL_1"] == 12.0 and winners["CL_5"] == 5.0
