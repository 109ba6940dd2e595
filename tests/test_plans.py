"""Physical plans: one Arrow boundary for the key, pushed filters, pruned scans, checked broadcasts."""

from __future__ import annotations

import contextlib
import io
import re

from conformer.plans.transactions import build_transactions
from conformer.sources.tables import read_claims, read_contracts


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_load_hashes_once_and_broadcasts_the_checked_contract_keys(spark, sf001):
    tx = build_transactions(read_claims(spark, sf001), read_contracts(spark, sf001), "2024-01-01T00:00:00Z")
    plan = _plan(tx)
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.M)) == 1
    assert "BatchEvalPython" not in plan and "ExistingRDD" not in plan
    assert "BroadcastHashJoin LeftSemi" in plan
    assert "PushedFilters: [IsNotNull(CONTRAT_ID)]" in plan
    # FEED_FILE, ARRIVED_AT, SOURCE_SYSTEM and CONTRACT_SOURCE_SYSTEM are never read.
    assert "ReadSchema: struct<CLAIM_ID:string,CONTRAT_ID:bigint,CLAIM_TYPE:int,DATE_OF_LOSS:string,AMOUNT:double,CREATION_DATE:string>" in plan


def test_large_contract_side_is_shuffled_not_broadcast(spark, sf001):
    from conformer.operators.joins import keep_known_contracts

    kept = keep_known_contracts(read_claims(spark, sf001), read_contracts(spark, sf001), broadcast_rows=10,
                                hot_key_rows=10**9)
    plan = _plan(kept)
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
