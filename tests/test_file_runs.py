"""Loading changed files only: replacement, waiting claims, quarantine, repeated and broken-off runs."""

from __future__ import annotations

import datetime as dt

import pytest

from conformer.plans import file_runs
from conformer.schemas import CONTRACT_RECORD_SCHEMA, FEED_LINE_SCHEMA
from conformer.sources import runs

UTC = dt.timezone.utc


def _day(day, hour=0):
    return dt.datetime(2021, 3, day, hour, tzinfo=UTC)


def _file(name, day, *lines):
    return [(name, _day(day, 6), n, line) for n, line in enumerate(["header", *lines], 1)]


def _claim(claim, contract, amount):
    return f"S,{claim},K,{contract},1,01.01.2021,{amount},01.01.2021 10:00"


@pytest.fixture()
def lines(spark):
    # Made-up deliveries: b is replaced on the 3rd, when one of its claims is gone and one has a new amount.
    rows = [
        *_file("claim_a.csv", 1, _claim("CL_1", 1, 10), _claim("CL_2", 2, 20), "a,broken line", _claim("", 1, 5)),
        *_file("claim_b.csv", 1, _claim("CL_3", 1, 30), _claim("CL_4", 2, 40), _claim("CL_5", 9, 50)),
        *_file("claim_b.csv", 3, _claim("CL_3", 1, 33), _claim("CL_6", 3, 60)),
        *_file("contract_c.csv", 4, '"K,2,""Direct"",01.01.2020,01.01.2030,01.01.2020 08:00"'),
    ]
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


@pytest.fixture()
def contracts(spark):
    return spark.createDataFrame([("K", 1, None, None, None, None, "f", _day(1, 1)), ("K", 3, None, None, None, None, "f", _day(6, 0))],
                                 CONTRACT_RECORD_SCHEMA)


def _found(spark, path):
    return sorted((r.FILE_NAME, r.LINE_NO, r.SOURCE_SYSTEM_ID, int(r.CONFORMED_VALUE), r.SYSTEM_TIMESTAMP.day)
                  for r in file_runs.current_rows(spark, path).collect())


EXPECTED = [("claim_a.csv", 2, 1, 10, 2), ("claim_a.csv", 3, 2, 20, 5), ("claim_b.csv", 2, 3, 33, 4), ("claim_b.csv", 3, 6, 60, 7)]


def test_daily_runs_replace_changed_files_and_equal_one_late_run(spark, lines, contracts, scratch):
    states = []
    for day in range(2, 8):
        assert file_runs.load_changed_files(lines, contracts, f"{scratch}/daily", _day(day))
        states.append(_found(spark, f"{scratch}/daily"))
    assert states[0] == [("claim_a.csv", 2, 1, 10, 2), ("claim_b.csv", 2, 3, 30, 2)]
    assert states[2] == [("claim_a.csv", 2, 1, 10, 2), ("claim_b.csv", 2, 3, 33, 4)]
    assert states[-1] == EXPECTED
    file_runs.load_changed_files(lines, contracts, f"{scratch}/late", _day(7))
    assert _found(spark, f"{scratch}/late") == EXPECTED
    refused = runs.read_table(spark, f"{scratch}/daily", "quarantine", file_runs.QUARANTINE).collect()
    assert sorted((r.FILE_NAME, r.LINE_NO, r.REASON) for r in refused) == [("claim_a.csv", 4, "undecodable"), ("claim_a.csv", 5, "no claim id")]


def test_repeated_and_broken_off_runs_change_nothing(spark, lines, contracts, scratch):
    file_runs.load_changed_files(lines, contracts, scratch, _day(4))
    before = _found(spark, scratch)
    assert not file_runs.load_changed_files(lines, contracts, scratch, _day(4))
    assert not file_runs.load_changed_files(lines, contracts, scratch, _day(3))
    # A run that stopped before its marker leaves rows that do not count and are replaced by the next attempt.
    stray = runs.read_table(spark, scratch, "transactions", file_runs.ROWS)
    runs.write_part(stray, scratch, "transactions", runs.run_name(_day(7)))
    assert _found(spark, scratch) == before
    assert file_runs.load_changed_files(lines, contracts, scratch, _day(7))
    assert _found(spark, scratch) == EXPECTED


def test_empty_feeds_give_an_empty_table(spark, lines, contracts, scratch):
    assert file_runs.load_changed_files(lines.limit(0), contracts.limit(0), scratch, _day(2))
    assert _found(spark, scratch) == []
