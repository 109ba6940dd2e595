"""Existence and lookup joins: NULL keys, repeated rows, and the skew-salted strategy."""

from __future__ import annotations

from collections import Counter

import pytest

from conformer.operators import joins

CLAIMS = [
    ("A", "CL_1", "S2", 10), ("A", "CL_1", "S2", 10),  # an exact repeat
    ("A", "CL_2", "S5", 10), ("A", "CL_3", "S2", 20), ("A", "CL_4", "S2", None),
    ("A", "CL_5", "S2", 30), ("A", "CL_6", "s2", 20),
] + [("A", f"CL_H{i}", "S2", 99) for i in range(12)]  # a hot contract
CONTRACTS = [("S2", 10), ("S2", 10), ("S2", 20), ("S5", 99), ("S2", None)]


@pytest.fixture()
def frames(spark):
    claims = spark.createDataFrame(CLAIMS, "SOURCE_SYSTEM string, CLAIM_ID string, CONTRACT_SOURCE_SYSTEM string, CONTRAT_ID long")
    contracts = spark.createDataFrame(CONTRACTS, "SOURCE_SYSTEM string, CONTRACT_ID long")
    return claims, contracts


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def brute_semi(claims, contracts):
    ids = {c[1] for c in contracts if c[1] is not None}
    return Counter(c for c in claims if c[3] is not None and c[3] in ids)


STRATEGIES = [dict(), dict(broadcast_rows=0, hot_key_rows=5, salt_buckets=4), dict(broadcast_rows=0, hot_key_rows=10**9)]


@pytest.mark.parametrize("options", STRATEGIES, ids=["broadcast", "salted", "shuffled"])
def test_semi_and_anti_partition_the_claims(frames, options):
    claims, contracts = frames
    kept = _rows(joins.keep_known_contracts(claims, contracts, **options))
    dropped = _rows(joins.drop_known_contracts(claims, contracts, **options))
    assert kept == brute_semi(CLAIMS, CONTRACTS)
    assert kept + dropped == Counter(CLAIMS)
    assert ("A", "CL_4", "S2", None) in dropped


@pytest.mark.parametrize("options", STRATEGIES, ids=["broadcast", "salted", "shuffled"])
def test_mark_flags_every_claim_once(frames, options):
    claims, contracts = frames
    marked = joins.mark_known_contracts(claims, contracts, "KEPT", **options)
    got = Counter(tuple(r) for r in marked.collect())
    kept = brute_semi(CLAIMS, CONTRACTS)
    want = Counter({c + (c in kept,): n for c, n in Counter(CLAIMS).items()})
    assert got == want


def test_composite_key_compares_system_exactly(frames):
    claims, contracts = frames
    got = _rows(joins.keep_known_contracts_composite(claims, contracts, broadcast_rows=0, hot_key_rows=5))
    want = Counter(c for c in CLAIMS if (c[2], c[3]) in {(s, i) for s, i in CONTRACTS if i is not None})
    assert got == want
    assert not any(c[1] == "CL_6" for c in got)


@pytest.mark.parametrize("options", STRATEGIES, ids=["broadcast", "salted", "shuffled"])
def test_lookup_join_attaches_values_without_multiplying(spark, frames, options):
    claims, _ = frames
    values = spark.createDataFrame([(10, "ten"), (99, "hot"), (30, None)], "ID long, LABEL string")
    got = _rows(joins.lookup_join(claims, values, [("CONTRAT_ID", "ID")], ["LABEL"], "left", **options))
    labels = {10: "ten", 99: "hot", 30: None}
    assert got == Counter(c + (labels.get(c[3]),) for c in CLAIMS)


def test_salted_plan_spreads_the_hot_key(spark, frames):
    claims, contracts = frames
    plan = joins.keep_known_contracts(claims, contracts, broadcast_rows=0, hot_key_rows=5, salt_buckets=4)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "__salt" in text


def test_salted_path_on_the_feed_tables_equals_the_broadcast_path(spark, sf01):
    from conformer.sources.tables import read_claims, read_contracts

    claims, contracts = read_claims(spark, sf01), read_contracts(spark, sf01)
    salted = dict(broadcast_rows=0, hot_key_rows=1000, salt_buckets=8)
    # The fleet contract carries about a tenth of the claims, so it is salted here.
    assert joins.hot_keys(claims, ["CONTRAT_ID"], 1000).count() >= 1
    for how in ("left_semi", "left_anti"):
        a = joins.exists_join(claims, contracts, joins.CONTRACT_ID_PAIRS, how)
        b = joins.exists_join(claims, contracts, joins.CONTRACT_ID_PAIRS, how, **salted)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0 and a.count() == b.count()


def test_several_hot_keys_are_salted_without_any_broadcast_of_the_right_side(spark):
    left = spark.createDataFrame([(k % 4, n) for k in range(3) for n in range(20)] + [(9, 0)], "k long, n long")
    right = spark.createDataFrame([(0,), (1,), (5,)], "k long")
    kept = joins.exists_join(left, right, [("k", "k")], broadcast_rows=0, hot_key_rows=5, salt_buckets=3)
    assert sorted(map(tuple, kept.collect())) == sorted((k, n) for k in (0, 1) for n in range(20))
