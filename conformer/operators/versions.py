"""Reduce delivered feeds to the latest version of each key.

The latest row per key is the maximum of a struct (version fields first, then
the whole row): an aggregate that is combined map-side, so a key delivered
many times (one contract can carry a large share of rows) is reduced inside
each task before the shuffle instead of being sorted whole in one task, as a
window would.  Rows tied on the version are decided by their content, so
reruns always pick the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conformer.functions.mapping import utc_timestamp


def latest_by(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (NULLs smallest), columns unchanged.

    Ties on ``order`` go to the greatest row content (column by column, NULL smallest).
    """
    # The key is the same in all rows of a group, so it is not carried a second time.
    ranked = F.struct(
        *[o.alias(f"__o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in key]).alias("__row"),
    )
    picked = df.groupBy(*key).agg(F.max(ranked).alias("__best"))
    return picked.select(*[F.col(f"`{c}`") if c in key else F.col(f"__best.__row.`{c}`") for c in df.columns])


def _version_order(creation_text: str) -> list[Column]:
    # NULL or unparseable creation times sort oldest; then arrival; then file name by code point.
    parsed = utc_timestamp(creation_text)
    return [
        parsed.isNotNull(),
        F.coalesce(parsed, F.lit(0).cast("timestamp")),
        F.col("ARRIVED_AT"),
        F.col("FEED_FILE").cast("binary"),
    ]


def latest_claims(claims: DataFrame) -> DataFrame:
    """The claim feed reduced to the latest version of each CLAIM_ID."""
    return latest_by(claims, ["CLAIM_ID"], _version_order("CREATION_DATE"))


def latest_contracts(contracts: DataFrame) -> DataFrame:
    """The contract feed reduced to the latest version of each (SOURCE_SYSTEM, CONTRACT_ID)."""
    return latest_by(contracts, ["SOURCE_SYSTEM", "CONTRACT_ID"], _version_order("CREATION_DATE"))


DECLARED_CONTRACT_COLUMNS = [
    "SOURCE_SYSTEM", "CONTRACT_ID", "CONTRACT_TYPE", "INSURED_PERIOD_FROM", "INSURED_PERIOD_TO", "CREATION_DATE",
]


def contract_duplicates(contracts: DataFrame) -> DataFrame:
    """Contract keys delivered more than once: N_ROWS, N_VERSIONS, OTHER_SYSTEM.

    N_VERSIONS counts distinct combinations of the six declared columns (NULL
    equal to NULL), by grouping on them first.  OTHER_SYSTEM compares the
    least and greatest system seen for the same id.
    """
    key = ["SOURCE_SYSTEM", "CONTRACT_ID"]
    per_version = contracts.groupBy(*DECLARED_CONTRACT_COLUMNS).agg(F.count(F.lit(1)).alias("__rows"))
    per_key = per_version.groupBy(*key).agg(
        F.sum("__rows").alias("N_ROWS"), F.count(F.lit(1)).alias("N_VERSIONS")
    ).where(F.col("N_ROWS") > 1)
    systems = contracts.groupBy("CONTRACT_ID").agg(
        (F.min("SOURCE_SYSTEM") != F.max("SOURCE_SYSTEM")).alias("OTHER_SYSTEM")
    )
    return per_key.join(systems, on="CONTRACT_ID", how="left").select(
        "SOURCE_SYSTEM", "CONTRACT_ID", "N_ROWS", "N_VERSIONS", F.coalesce("OTHER_SYSTEM", F.lit(False)).alias("OTHER_SYSTEM")
    )
