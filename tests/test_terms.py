"""Contract terms as of a claim's creation, on a hand-worked set of versions."""

from __future__ import annotations

import datetime as dt

import pytest

from conformer.plans.terms import TERM_COLUMNS, transactions_with_terms
from conformer.schemas import CLAIM_RECORD_SCHEMA, CONTRACT_RECORD_SCHEMA

EARLY, LATE = dt.datetime(2020, 5, 1), dt.datetime(2022, 5, 1)
# Made-up versions of contract 1 in system K, and the same id in another system.
CONTRACTS = [
    ("K", 1, "undated", "01.01.2000", None, "unknown", "f1", EARLY),
    ("K", 1, "first", "01.01.2020", "31.12.2020", "10.01.2020 08:00", "f1", EARLY),
    ("K", 1, "first", "01.01.2020", "31.12.2020", "10.01.2020 08:00", "f1", EARLY),
    ("K", 1, "second", "01.01.2021", "31.02.2021", "10.01.2021 08:00", "f1", LATE),  # delivered long after it was created
    ("K", 1, "tie, earlier delivery", None, None, "10.01.2021 08:00", "f9", EARLY),
    ("K", 1, None, "01.01.2022", "31.12.9999", "10.01.2022 08:00", "f2", LATE),
    ("K5", 1, "other system", None, None, "01.01.2019 00:00", "f1", EARLY),
    ("K5", 2, "only elsewhere", None, None, "01.01.2019 00:00", "f1", EARLY),
]
# Creation text of a claim on contract 1, and the terms that it must get.
EXPECTED = {
    "09.01.2020 23:59": ("undated", dt.date(2000, 1, 1), None, None),
    "10.01.2020 08:00": ("first", dt.date(2020, 1, 1), dt.date(2020, 12, 31), dt.datetime(2020, 1, 10, 8)),
    "10.01.2021 07:59": ("first", dt.date(2020, 1, 1), dt.date(2020, 12, 31), dt.datetime(2020, 1, 10, 8)),
    "10.01.2021 08:00": ("second", dt.date(2021, 1, 1), None, dt.datetime(2021, 1, 10, 8)),
    "01.01.2030 00:00": (None, dt.date(2022, 1, 1), dt.date(9999, 12, 31), dt.datetime(2022, 1, 10, 8)),
    "10.1.2021": (None, None, None, None),
    None: (None, None, None, None),
}


@pytest.mark.parametrize("timeline_rows", [1, 4, 1_000_000])
def test_each_claim_gets_the_version_of_its_time(spark, timeline_rows):
    rows = [("S", f"CL_{k}", "K", 1, 1, None, 1.0, text, "f", EARLY) for k, text in enumerate(EXPECTED)] * 3
    rows += [("S", "CL_50", "K", 2, 1, None, 1.0, "01.01.2030 00:00", "f", EARLY), ("S", "CL_51", "K", None, 1, None, 1.0, "01.01.2030 00:00", "f", EARLY)]
    found = transactions_with_terms(spark.createDataFrame(rows, CLAIM_RECORD_SCHEMA), spark.createDataFrame(CONTRACTS, CONTRACT_RECORD_SCHEMA),
                                    timeline_rows=timeline_rows).collect()
    terms = sorted([(r.SOURCE_SYSTEM_ID, tuple(r[c] for c in TERM_COLUMNS)) for r in found], key=lambda r: r[0])
    assert terms == [(k, t) for k, t in enumerate(EXPECTED.values()) for _ in range(3)] + [(50, (None,) * 4)]


def test_no_claims_or_no_contracts(spark):
    claims, contracts = spark.createDataFrame([], CLAIM_RECORD_SCHEMA), spark.createDataFrame(CONTRACTS, CONTRACT_RECORD_SCHEMA)
    assert transactions_with_terms(claims, contracts).count() == transactions_with_terms(claims, contracts.limit(0)).count() == 0
