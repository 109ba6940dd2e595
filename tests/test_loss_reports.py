"""Reports on the version history, worked out by hand for a few made-up versions and contracts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from conformer.plans import loss_reports
from conformer.schemas import CONTRACT_RECORD_SCHEMA

UTC = dt.timezone.utc
HISTORY = ("NSE_ID string, VERSION int, CONTRACT_SOURCE_SYSTEM_ID long, TRANSACTION_DIRECTION string, CONFORMED_VALUE decimal(16,5), "
           "BUSINESS_DATE date, VALID_FROM timestamp, VALID_TO timestamp")


def _version(key, version, value, lost, since, until=None, contract=1, direction="COINSURANCE"):
    at = [d and dt.datetime(*d, tzinfo=UTC) for d in (since, until)]
    return key, version, contract, direction, None if value is None else Decimal(value), lost and dt.date(*lost), *at


@pytest.fixture()
def history(spark):
    return spark.createDataFrame([
        _version("a", 1, 100, (2020, 5, 1), (2020, 2, 1), (2020, 4, 2)),  # known from the midnight that ends January
        _version("a", 2, 70, (2020, 5, 1), (2020, 4, 2), (2020, 4, 3)),
        _version("a", 3, None, (2020, 5, 1), (2020, 4, 3)),
        _version("b", 1, 10, (2020, 5, 2), (2020, 4, 2), (2020, 4, 9)),
        _version("b", 2, 25, (2020, 5, 3), (2020, 4, 9)),
        _version("c", 1, 5, (2020, 5, 4), (2020, 2, 2), direction=""),
        _version("d", 1, 7, (2020, 5, 6), (2020, 2, 2), direction=""),
        _version("e", 1, 9, (2020, 5, 5), (2020, 2, 2), contract=2, direction=""),
        _version("f", 1, 1, None, (2020, 2, 2), contract=2, direction=""),
    ], HISTORY)


def test_movements_lead_from_opening_to_closing_in_every_month(history):
    rows = loss_reports.monthly_movements(history).orderBy("TRANSACTION_DIRECTION", "MONTH").collect()
    assert [(r[1], r.MONTH.month, *map(int, r[2:])) for r in rows] == [
        ("", 1, 0, 0, 0, 0, 0, 0, 0), ("", 2, 0, 4, 22, 0, 0, 0, 22), ("", 3, 22, 0, 0, 0, 0, 0, 22), ("", 4, 22, 0, 0, 0, 0, 0, 22),
        ("COINSURANCE", 1, 0, 1, 100, 0, 0, 0, 100), ("COINSURANCE", 2, 100, 0, 0, 0, 0, 0, 100), ("COINSURANCE", 3, 100, 0, 0, 0, 0, 0, 100),
        ("COINSURANCE", 4, 100, 1, 10, 3, 15, -100, 25)]
    assert loss_reports.monthly_movements(history.limit(0)).count() == 0


def test_an_event_never_grows_beyond_its_days(history):
    def events(days):
        found = loss_reports.loss_events(history, days).orderBy("CONTRACT_SOURCE_SYSTEM_ID", "EVENT_NO").collect()
        return [(r[0], r.EVENT_NO, r.FIRST_LOSS.day, r.LAST_LOSS.day, r.CLAIMS, int(r.INCURRED)) for r in found]

    assert events(3) == [(1, 1, 1, 3, 2, 25), (1, 2, 4, 6, 2, 12), (2, 1, 5, 5, 1, 9)]
    assert events(1) == [(1, 1, 1, 1, 1, 0), (1, 2, 3, 3, 1, 25), (1, 3, 4, 4, 1, 5), (1, 4, 6, 6, 1, 7), (2, 1, 5, 5, 1, 9)]


def test_frequency_counts_only_losses_on_insured_days(spark, history):
    def contract(number, kind, start, end, created="01.01.2019 00:00"):
        return "K", number, kind, start, end, created, "f", dt.datetime(2019, 1, 1, tzinfo=UTC)

    contracts = spark.createDataFrame([
        contract(1, "Direct", "01.01.2000", "31.12.9999"),  # restated below
        contract(1, " DIRECT", "03.05.2020", "31.12.9999", "02.01.2019 00:00"),
        contract(2, None, "31.12.2019", "05.05.2020"),
        contract(3, " ", "01.06.2020", "01.07.2020"),  # begins after the last day
        contract(4, "Direct", "31.02.2020", "01.07.2020"),
    ], CONTRACT_RECORD_SCHEMA)
    rows = loss_reports.claim_frequency(history, contracts, dt.date(2020, 5, 12)).orderBy("YEAR", "CONTRACT_TYPE").collect()
    assert [(*r[:4], int(r.INCURRED), r.FREQUENCY) for r in rows] == [
        (2019, "unknown", 1, 0, 0, 0.0), (2020, "direct", 10, 3, 37, 109.5), (2020, "unknown", 126, 1, 9, 365 / 126)]


def test_loss_events_read_the_history_once(spark, capsys):
    history = spark.range(9).selectExpr("id % 2 AS CONTRACT_SOURCE_SYSTEM_ID", "date_add(DATE'2020-01-01', int(id)) AS BUSINESS_DATE",
                                        "CAST(1 AS decimal(16,5)) AS CONFORMED_VALUE", "CAST(NULL AS timestamp) AS VALID_TO")
    events = loss_reports.loss_events(history)
    events.explain()
    assert capsys.readouterr().out.count("Range (") == 1
    assert sum(r.CLAIMS for r in events.collect()) == 9
