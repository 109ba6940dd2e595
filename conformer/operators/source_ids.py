"""Audits of the integer source-system id derived from claim ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conformer.functions import mapping as M


def source_id_collisions(claims: DataFrame) -> DataFrame:
    """(SOURCE_SYSTEM_ID, CLAIM_IDS, N_IDS) for ids shared by two or more distinct claim ids.

    Claim ids are de-duplicated first; ``collect_set`` is merged map-side and
    the array is sorted by code point.
    """
    ids = claims.select("CLAIM_ID").where(F.col("CLAIM_ID").isNotNull()).distinct()
    mapped = ids.select("CLAIM_ID", M.source_system_id("CLAIM_ID").alias("SOURCE_SYSTEM_ID"))
    grouped = (
        mapped.where(F.col("SOURCE_SYSTEM_ID").isNotNull())
        .groupBy("SOURCE_SYSTEM_ID")
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
    )
    # Only ids of colliding values are collected, so each array holds just the colliding ids.
    colliding = mapped.join(grouped.select("SOURCE_SYSTEM_ID"), on="SOURCE_SYSTEM_ID", how="left_semi")
    return colliding.groupBy("SOURCE_SYSTEM_ID").agg(
        F.array_sort(F.collect_list("CLAIM_ID")).alias("CLAIM_IDS")
    ).select("SOURCE_SYSTEM_ID", "CLAIM_IDS", F.size("CLAIM_IDS").alias("N_IDS"))


def source_id_anomalies(claims: DataFrame) -> DataFrame:
    """(CLAIM_ID, REASON, SOURCE_SYSTEM_ID) for ids whose number is lost or cut by the ten-character rule.

    REASON is 'not_numeric', 'overflow' or 'truncated'.
    """
    ids = claims.select("CLAIM_ID").where(F.col("CLAIM_ID").isNotNull()).distinct()
    stripped = F.regexp_replace(F.col("CLAIM_ID"), F.lit(M.SOURCE_ID_PREFIX_PATTERN), F.lit(""))
    kept = F.substring(stripped, 1, M.SOURCE_ID_LENGTH)
    rest = F.substring(stripped, M.SOURCE_ID_LENGTH + 1, 1 << 30)
    numeric = kept.rlike(r"^ *[+-]?[0-9]+ *$")
    value = M.integer_from_text(kept)
    reason = (
        F.when(~numeric, F.lit("not_numeric"))
        .when(value.isNull(), F.lit("overflow"))
        .when(F.length(F.trim(rest)) > 0, F.lit("truncated"))
    )
    return ids.select("CLAIM_ID", reason.alias("REASON"), value.alias("SOURCE_SYSTEM_ID")).where(
        F.col("REASON").isNotNull()
    )
