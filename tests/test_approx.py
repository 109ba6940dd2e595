"""Approximate profiles stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from conformer.jobs import audits
from conformer.sources.tables import read_claims


def test_distinct_estimates_within_five_percent(spark, sf01, odd):
    for folder in (sf01, odd):
        claims = read_claims(spark, folder)
        exact = claims.agg(*[F.count_distinct(F.col(c)).alias(c) for c in claims.columns]).first().asDict()
        for r in audits.audit_distinct_values_approx(spark, folder).collect():
            assert abs(r.APPROX_DISTINCT - exact[r.COLUMN_NAME]) <= 0.05 * exact[r.COLUMN_NAME], r


def test_heavy_contracts_meet_the_bounds(spark, sf01, odd):
    for folder in (sf01, odd):
        claims = read_claims(spark, folder)
        total = claims.count()
        exact = {r.CONTRAT_ID: r["count"] / total for r in claims.groupBy("CONTRAT_ID").count().collect()}
        got = {r.CONTRAT_ID: r.APPROX_SHARE for r in audits.heavy_contracts_approx(spark, folder).collect()}
        assert None not in got
        for key, share in exact.items():
            if key is not None and share >= 0.01:
                assert key in got
        for key, approx in got.items():
            assert exact[key] >= 0.009 and abs(approx - exact[key]) <= 0.001
