"""Audit jobs on a few made-up deliveries with planted defects; the expected results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from conformer.jobs import audits, batches
from conformer.operators.audit import rule_checks
from conformer.operators.periods import period_violations
from conformer.operators.source_ids import source_id_anomalies
from conformer.schemas import CLAIM_RECORD_SCHEMA, CONTRACT_RECORD_SCHEMA

FIRST, SECOND = dt.datetime(2021, 3, 1, 8), dt.datetime(2021, 3, 2, 8)
CLAIMS = [
    ("S", "CL_1", "K", 1, 1, "01.01.2021", 10.0, "01.01.2021 10:00", "f1", FIRST),
    ("S", "CL_1", "K", 1, 1, "01.01.2021", 10.0, "01.01.2021 10:00", "f1", FIRST),  # a copy
    ("S", "CL_1", "K", 1, 2, "01.01.2021", 12.0, "02.01.2021 10:00", "f2", SECOND),  # a correction
    ("S", "RX_1", "K", 1, None, "31.02.2021", None, "01.01.2021 10:00", "f1", FIRST),  # no such day, no amount
    ("S", "CL_4", "K", None, 1, "01.01.2021", 5.0, "01.01.2021 10:00", "f1", FIRST),  # no contract
]
CONTRACTS = [
    ("K", 1, "Direct", None, None, "01.01.2020 10:00", "g1", FIRST),
    ("K", 1, "Reinsurance", None, None, "01.01.2021 10:00", "g1", FIRST),
    ("K5", 1, "Direct", None, None, "01.01.2022 10:00", "g1", FIRST),
]


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame(CLAIMS, CLAIM_RECORD_SCHEMA).write.parquet(f"{scratch}/claim_records.parquet")
    spark.createDataFrame(CONTRACTS, CONTRACT_RECORD_SCHEMA).write.parquet(f"{scratch}/contract_records.parquet")
    return scratch


def test_mapping_rules_count_wrong_labels(spark):
    rows = [("CL_1", 2, "Corporate", "COINSURANCE", "Europe 3"), ("CL_2", 2, "Private", "COINSURANCE", "Europe 3"),
            ("RX_3", 1, "Private", "COINSURANCE", "Europe 3"), ("cl_4", None, None, "COINSURANCE", "Europe 4"), ("U_5", 3, "Unknown", "", None)]
    frame = spark.createDataFrame(rows, "CLAIM_ID string, CLAIM_TYPE int, TRANSACTION_TYPE string, TRANSACTION_DIRECTION string, CONTRACT_SOURCE_SYSTEM string")
    assert {r.RULE: (r.CHECKED, r.VIOLATIONS) for r in rule_checks(frame, audits.mapping_rules()).collect()} == {
        "type_2_corporate": (2, 1), "type_1_private": (1, 0), "type_other_unknown": (2, 1), "prefix_cl_coinsurance": (2, 0),
        "prefix_rx_reinsurance": (1, 1), "prefix_other_empty": (2, 1), "source_europe_3": (5, 2)}


def test_counts_and_keys_show_the_planted_defects(spark, folder):
    nulls = {(r.TABLE_NAME, r.COLUMN_NAME): (r.ROW_COUNT, r.NULL_COUNT) for r in audits.audit_null_counts(spark, folder).collect()}
    assert [nulls["claim_records", c] for c in ("CLAIM_ID", "CONTRAT_ID", "CLAIM_TYPE", "AMOUNT")] == [(5, 0), (5, 1), (5, 1), (5, 1)]
    assert nulls["contract_records", "INSURED_PERIOD_TO"] == (3, 3)
    keys = {tuple(r.KEY_VALUE): (r.ROW_COUNT, r.HAS_NULL) for r in audits.audit_primary_key(spark, folder).collect()}
    assert keys == {("S", "CL_1", "K", "1"): (3, False), ("S", "CL_4", "K", None): (1, True), ("K", "1"): (2, False)}
    assert [tuple(r) for r in audits.partition_row_counts(spark, folder).collect()] == [("Europe 3", 1, 4)]
    assert [tuple(r) for r in audits.top_contracts_by_claims(spark, folder).collect()] == [(1, 1, 4, 2, 1.0)]


def test_latest_versions_and_duplicates(spark, folder):
    assert {r.CLAIM_ID: r.AMOUNT for r in audits.claims_latest_version(spark, folder).collect()} == {"CL_1": 12.0, "RX_1": None, "CL_4": 5.0}
    latest = {(r.SOURCE_SYSTEM, r.CONTRACT_ID): r.CONTRACT_TYPE for r in audits.contracts_latest_version(spark, folder).collect()}
    assert latest == {("K", 1): "Reinsurance", ("K5", 1): "Direct"}
    assert [tuple(r) for r in audits.contract_duplicates(spark, folder).collect()] == [("K", 1, 2, 2, True)]


def test_totals_and_quarantine_account_for_every_claim(spark, folder):
    totals = {r.FEED_FILE: (r.ROWS_IN, r.AMOUNT_IN, r.ROWS_KEPT, r.ROWS_DROPPED, int(r.VALUE_KEPT)) for r in audits.control_totals(spark, folder).collect()}
    assert totals == {"f1": (4, 25.0, 3, 1, 20), "f2": (1, 12.0, 1, 0, 12)}
    assert {r.CLAIM_ID: r.REASONS for r in audits.claims_quarantine(spark, folder).collect()} == {
        "RX_1": ["bad_loss_date", "bad_amount"], "CL_4": ["no_contract"]}


def test_ids_that_lose_digits_or_collide_are_named(spark, folder):
    assert [tuple(r) for r in audits.claim_id_collisions(spark, folder).collect()] == [(1, ["CL_1", "RX_1"], 2)]
    ids = spark.createDataFrame([("CL_1",), ("CL_12345678901",), ("CL_9999999999",), ("cl_5",), (None,)], "CLAIM_ID string")
    assert {r.CLAIM_ID: (r.REASON, r.SOURCE_SYSTEM_ID) for r in source_id_anomalies(ids).collect()} == {
        "CL_12345678901": ("truncated", 1234567890), "CL_9999999999": ("overflow", None), "cl_5": ("not_numeric", None)}


def test_losses_outside_the_insured_span_are_reported(spark):
    contracts = spark.createDataFrame([("K", 1, "Direct", "01.01.2021", "31.01.2021", "01.01.2020 10:00", "g", FIRST)], CONTRACT_RECORD_SCHEMA)
    losses = {"CL_1": "31.12.2020", "CL_2": "01.01.2021", "CL_3": "31.01.2021", "CL_4": "01.02.2021", "CL_5": None}
    claims = spark.createDataFrame([("S", c, "K", 1, 1, lost, 1.0, None, "f", FIRST) for c, lost in losses.items()], CLAIM_RECORD_SCHEMA)
    assert {r.CLAIM_ID: r.REASON for r in period_violations(claims, contracts).collect()} == {"CL_1": "before_period", "CL_4": "after_period"}


def test_batches_are_traced_to_their_files(spark, folder):
    lineage = {(r.BATCH_ID[:8], r.FEED_FILE): (r.ROWS_READ, r.ROWS_WRITTEN) for r in batches.batch_lineage(spark, folder).collect()}
    assert lineage == {("20210302", "f1"): (4, 3), ("20210303", "f2"): (1, 1)}
    traced = sorted((r.BATCH_ID[:8], r.CLAIM_ID, r.FEED_FILE) for r in batches.transaction_trace(spark, folder).collect())
    assert traced == [("20210302", "CL_1", "f1"), ("20210302", "CL_1", "f1"), ("20210302", "RX_1", "f1"), ("20210303", "CL_1", "f2")]
