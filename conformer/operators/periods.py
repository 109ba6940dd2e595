"""Insured periods against dates of loss.

The load never compares a claim's date of loss with the insured period of its
contract.  Per contract id, the insured span is taken from the latest version
of each (source system, contract id): earliest first insured day to latest
last insured day (``31.12.9999`` is open-ended).  Claims are then joined to
that one row per id (size-checked broadcast or salted shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conformer.functions.mapping import business_date
from conformer.operators.joins import lookup_join
from conformer.operators.versions import latest_contracts


def insured_spans(contracts: DataFrame) -> DataFrame:
    """(CONTRACT_ID, PERIOD_FROM, PERIOD_TO) over the latest versions; unparseable days are ignored."""
    latest = latest_contracts(contracts)
    return latest.groupBy("CONTRACT_ID").agg(
        F.min(business_date("INSURED_PERIOD_FROM")).alias("PERIOD_FROM"),
        F.max(business_date("INSURED_PERIOD_TO")).alias("PERIOD_TO"),
    ).where(F.col("CONTRACT_ID").isNotNull())


def period_violations(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Claim rows whose date of loss lies before or after the insured span of their contract id.

    Columns: CLAIM_ID, CONTRAT_ID, BUSINESS_DATE, PERIOD_FROM, PERIOD_TO, REASON
    ('before_period' or 'after_period'), FEED_FILE, ARRIVED_AT.  Claims without
    a parseable date of loss, without a contract, or whose span is unknown on
    the side in question are not reported.
    """
    dated = claims.select("CLAIM_ID", "CONTRAT_ID", business_date("DATE_OF_LOSS").alias("BUSINESS_DATE"),
                          "FEED_FILE", "ARRIVED_AT").where(F.col("BUSINESS_DATE").isNotNull())
    spans = insured_spans(contracts)
    joined = lookup_join(dated, spans, [("CONTRAT_ID", "CONTRACT_ID")], ["PERIOD_FROM", "PERIOD_TO"], "inner")
    reason = (
        F.when(F.col("BUSINESS_DATE") < F.col("PERIOD_FROM"), F.lit("before_period"))
        .when(F.col("BUSINESS_DATE") > F.col("PERIOD_TO"), F.lit("after_period"))
    )
    return joined.select(
        "CLAIM_ID", "CONTRAT_ID", "BUSINESS_DATE", "PERIOD_FROM", "PERIOD_TO", reason.alias("REASON"),
        "FEED_FILE", "ARRIVED_AT",
    ).where(F.col("REASON").isNotNull())
