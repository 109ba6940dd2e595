"""Transactions with the terms of their contract as they stood when the claim was created."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conformer.functions.mapping import business_date, utc_timestamp
from conformer.operators.asof import as_of_join, versions
from conformer.operators.joins import keep_known_contracts
from conformer.plans.transactions import map_claims
from conformer.schemas import TRANSACTION_COLUMNS

TERM_COLUMNS = ["CONTRACT_TYPE", "INSURED_PERIOD_FROM", "INSURED_PERIOD_TO", "CONTRACT_CREATED"]


def contract_versions(contracts: DataFrame) -> DataFrame:
    """The terms of each contract (source system and id) at each time that it was created or restated."""
    created = utc_timestamp("CREATION_DATE")
    order = [F.col(c) for c in ("ARRIVED_AT", "FEED_FILE", "CONTRACT_TYPE", "INSURED_PERIOD_FROM", "INSURED_PERIOD_TO")]
    terms = ["CONTRACT_TYPE", business_date("INSURED_PERIOD_FROM").alias("INSURED_PERIOD_FROM"),
             business_date("INSURED_PERIOD_TO").alias("INSURED_PERIOD_TO"), created.alias("CONTRACT_CREATED")]
    values = [t.alias(f"__{n}") if not isinstance(t, str) else F.col(t).alias(f"__{t}") for t, n in zip(terms, TERM_COLUMNS, strict=True)]
    return versions(contracts, ["SOURCE_SYSTEM", "CONTRACT_ID"], created, order, values)


def transactions_with_terms(claims: DataFrame, contracts: DataFrame, as_of=None, **options) -> DataFrame:
    """All transactions of the load, each with CONTRACT_TYPE, INSURED_PERIOD_FROM, INSURED_PERIOD_TO and CONTRACT_CREATED.

    The contract must be the claim's own, source system included, and created at or before the claim; the
    latest such version counts.  A version without a readable creation time comes before all others; a claim
    without one, or without such a contract, has NULL terms.
    """
    kept = keep_known_contracts(claims, contracts)
    termed = as_of_join(kept, contract_versions(contracts), ["CONTRACT_SOURCE_SYSTEM", "CONTRAT_ID"], utc_timestamp("CREATION_DATE"), **options)
    mapped = map_claims(termed, as_of, keep=[f"__{c}" for c in TERM_COLUMNS])
    return mapped.select(*TRANSACTION_COLUMNS, *[F.col(f"__{c}").alias(c) for c in TERM_COLUMNS])
