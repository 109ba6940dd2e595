"""Stored daily loads: waiting claims, version history, the loss triangle and merged transactions."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest

from conformer.plans import retry_runs, upserts, version_history
from conformer.schemas import CLAIM_RECORD_SCHEMA, CONTRACT_RECORD_SCHEMA
from conformer.sources import runs

UTC = dt.timezone.utc


def _at(year, month, day, hour=0):
    return dt.datetime(year, month, day, hour, tzinfo=UTC)


def _claim(claim, contract, amount, created, arrived, loss="05.06.2020"):
    return ("S", claim, "K", contract, 1, loss, amount, created, "f", arrived)


@pytest.fixture()
def claims(spark):
    # Made-up deliveries of three claims.
    return spark.createDataFrame([
        _claim("CL_1", 1, 100.0, "01.07.2020 10:00", _at(2020, 7, 1, 12)),
        _claim("CL_1", 1, 100.0, "01.07.2020 10:00", _at(2020, 7, 3, 12)),  # sent again unchanged
        _claim("CL_1", 1, 150.0, "01.02.2021 10:00", _at(2021, 2, 1, 12)),  # corrected the year after
        _claim("CL_1", 1, 120.0, "01.01.2021 10:00", _at(2021, 3, 1, 12)),  # an older correction, arriving late
        _claim("CL_2", 2, 40.0, "01.07.2020 10:00", _at(2020, 7, 1, 12)),  # its contract comes at the end of 2021
        _claim("CL_3", 9, 70.0, "01.07.2020 10:00", _at(2020, 7, 1, 12)),  # its contract never comes
        _claim("CL_4", 1, None, None, _at(2020, 12, 31, 23), "31.12.2020"),  # known from the midnight that ends 2020
    ], CLAIM_RECORD_SCHEMA)


@pytest.fixture()
def contracts(spark):
    return spark.createDataFrame([("K", 1, None, None, None, None, "f", _at(2020, 1, 1)), ("K", 2, None, None, None, None, "f", _at(2021, 12, 30, 5))],
                                 CONTRACT_RECORD_SCHEMA)


RUNS = [_at(2020, 7, 2), _at(2020, 7, 3), _at(2020, 7, 4), _at(2021, 1, 1), _at(2021, 2, 2), _at(2021, 3, 2), _at(2021, 12, 31), _at(2022, 1, 1)]


def _written(spark, path):
    return Counter((r.SOURCE_SYSTEM_ID, r.CONFORMED_VALUE, r.BATCH_ID[:8]) for r in retry_runs.written_rows(spark, path).collect())


def _periods(spark, path):
    return sorted((r.SOURCE_SYSTEM_ID, r.VERSION, r.CONFORMED_VALUE and int(r.CONFORMED_VALUE), r.VALID_FROM.date().isoformat(),
                   r.VALID_TO and r.VALID_TO.date().isoformat()) for r in version_history.read_history(spark, path).collect())


def test_runs_write_each_claim_once_and_extend_its_history(spark, claims, contracts, scratch):
    for run in RUNS:
        assert retry_runs.load_arrivals(claims, contracts, f"{scratch}/daily", run)
        assert not retry_runs.load_arrivals(claims, contracts, f"{scratch}/daily", run)
        version_history.extend_history(spark, f"{scratch}/daily", f"{scratch}/daily-history")
    retry_runs.load_arrivals(claims, contracts, f"{scratch}/once", RUNS[-1])
    version_history.extend_history(spark, f"{scratch}/once", f"{scratch}/history")
    assert _written(spark, f"{scratch}/daily") == _written(spark, f"{scratch}/once") == Counter([
        (1, Decimal(100), "20200702"), (1, Decimal(100), "20200704"), (1, Decimal(150), "20210202"), (1, Decimal(120), "20210302"),
        (2, Decimal(40), "20211231"), (4, None, "20210101")])
    assert [r.CLAIM_ID for r in retry_runs.pending_claims(spark, f"{scratch}/daily").collect()] == ["CL_3"]
    assert _periods(spark, f"{scratch}/daily-history") == _periods(spark, f"{scratch}/history") == [
        (1, 1, 100, "2020-07-02", "2021-02-02"), (1, 2, 150, "2021-02-02", None), (2, 1, 40, "2021-12-31", None), (4, 1, None, "2021-01-01", None)]
    cells = version_history.development_triangle(version_history.read_history(spark, f"{scratch}/history"), 2021).collect()
    assert sorted((r.LOSS_YEAR, r.DEV_YEAR, r.CLAIMS, int(r.INCURRED), r.DEV_FACTOR) for r in cells) == [(2020, 0, 2, 100, None), (2020, 1, 3, 190, 1.9)]


def test_a_run_stopped_between_its_tables_writes_no_claim_twice(spark, claims, contracts, scratch, monkeypatch):
    retry_runs.load_arrivals(claims, contracts, scratch, RUNS[3])
    before = _written(spark, scratch)
    with monkeypatch.context() as stopped:
        stopped.setattr(runs, "finish_run", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            retry_runs.load_arrivals(claims, contracts, scratch, RUNS[-1])
    assert _written(spark, scratch) == before
    retry_runs.load_arrivals(claims, contracts, scratch, RUNS[-1])
    assert sum(_written(spark, scratch).values()) == 6 and retry_runs.pending_claims(spark, scratch).count() == 1


def _current(spark, path):
    return sorted((r.SOURCE_SYSTEM_ID, r.CONFORMED_VALUE and int(r.CONFORMED_VALUE), r.SYSTEM_TIMESTAMP.date().isoformat())
                  for r in upserts.current_transactions(spark, path).collect())


def test_merged_batches_keep_the_latest_version(spark, claims, contracts, scratch, monkeypatch):
    days = sorted({r.ARRIVED_AT.date() for r in claims.collect()})
    batches = [(f"{day:%Y%m%d}000000000", claims.where(f"to_date(ARRIVED_AT) = '{day}'")) for day in days]
    for name, batch in [*batches, batches[-1]]:
        upserts.merge_claims(batch, contracts, f"{scratch}/daily", name, buckets=4)
    expected = [(1, 150, "2021-02-02"), (2, 40, "2020-07-02"), (4, None, "2021-01-01")]
    assert _current(spark, f"{scratch}/daily") == expected
    upserts.merge_claims(claims, contracts, f"{scratch}/once", "1")
    assert _current(spark, f"{scratch}/once") == expected
    assert sorted(os.listdir(f"{scratch}/once")) == ["current", "placed", "prepared"]  # the first merge stores its rows once
    # A merge that stops before its buckets are in place is completed by the next one.
    upserts.merge_claims(batches[0][1], contracts, f"{scratch}/stopped", "1")
    with monkeypatch.context() as stopped:
        stopped.setattr(upserts, "_put_in_place", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upserts.merge_claims(claims, contracts, f"{scratch}/stopped", "2")
    upserts.merge_claims(claims.limit(0), contracts, f"{scratch}/stopped", "3")
    assert _current(spark, f"{scratch}/stopped") == expected
