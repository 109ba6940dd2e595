"""Audit and profiling jobs over the feed tables and the transactions they give."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conformer.functions import mapping as M
from conformer.jobs import DEFAULT_AS_OF
from conformer.operators import audit, joins, source_ids, versions
from conformer.plans.transactions import map_claims
from conformer.schemas import CLAIM_KEY, CONTRACT_KEY, TRANSACTION_KEY
from conformer.session import new_work_dir
from conformer.sources.tables import FEED_TABLES, read_claims, read_contracts, read_feed


def audit_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each delivered feed table."""
    return audit.row_counts({name: read_feed(spark, folder, name) for name in FEED_TABLES})


def audit_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values of the feeds' code and system columns with their row counts."""
    claims, contracts = read_claims(spark, folder), read_contracts(spark, folder)
    return audit.distinct_values(claims, "claim_records", ["SOURCE_SYSTEM", "CONTRACT_SOURCE_SYSTEM", "CLAIM_TYPE"]).unionByName(
        audit.distinct_values(contracts, "contract_records", ["SOURCE_SYSTEM", "CONTRACT_TYPE"])
    )


def audit_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per column of the claim and contract feeds."""
    return audit.null_counts(read_claims(spark, folder), "claim_records").unionByName(
        audit.null_counts(read_contracts(spark, folder), "contract_records")
    )


def _kept_transactions(spark: SparkSession, folder: str, as_of: str, keep=()) -> DataFrame:
    claims, contracts = read_claims(spark, folder), read_contracts(spark, folder)
    return map_claims(joins.keep_known_contracts(claims, contracts), as_of, keep=keep)


def mapping_rules() -> list[tuple[str, Column, Column]]:
    """(name, condition on the claim, label that the transaction must carry then)."""
    ctype, cid = F.col("CLAIM_TYPE"), F.col("CLAIM_ID")
    other_type = ctype.isNull() | ~ctype.isin(1, 2)
    cl, rx = cid.startswith("CL"), cid.startswith("RX")
    return [
        ("type_2_corporate", ctype == 2, F.col("TRANSACTION_TYPE") == "Corporate"),
        ("type_1_private", ctype == 1, F.col("TRANSACTION_TYPE") == "Private"),
        ("type_other_unknown", other_type, F.col("TRANSACTION_TYPE") == "Unknown"),
        ("prefix_cl_coinsurance", cl, F.col("TRANSACTION_DIRECTION") == "COINSURANCE"),
        ("prefix_rx_reinsurance", rx, F.col("TRANSACTION_DIRECTION") == "REINSURANCE"),
        ("prefix_other_empty", ~F.coalesce(cl, F.lit(False)) & ~F.coalesce(rx, F.lit(False)),
         F.col("TRANSACTION_DIRECTION") == ""),
        ("source_europe_3", F.lit(True), F.col("CONTRACT_SOURCE_SYSTEM") == M.SOURCE_SYSTEM_LABEL),
    ]


def audit_mapping_rules(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Check every transaction's labels against its claim's type, id prefix and source rule."""
    return audit.rule_checks(_kept_transactions(spark, folder, as_of, keep=("CLAIM_ID", "CLAIM_TYPE")), mapping_rules())


def audit_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated or incomplete declared keys of the claim and contract feeds."""
    return audit.key_violations(read_claims(spark, folder), "claim_records", CLAIM_KEY).unionByName(
        audit.key_violations(read_contracts(spark, folder), "contract_records", CONTRACT_KEY)
    )


def transactions_key_audit(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Transactions whose declared key repeats or is incomplete, telling copies from conflicts."""
    return audit.repeated_keys(_kept_transactions(spark, folder, as_of), TRANSACTION_KEY)


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery file: rows and amounts received against rows and values kept by the load."""
    marked = joins.mark_known_contracts(read_claims(spark, folder), read_contracts(spark, folder), "__kept")
    amount = F.col("AMOUNT")
    kept = F.col("__kept")
    totals = marked.groupBy("FEED_FILE").agg(
        F.count(F.lit(1)).alias("ROWS_IN"),
        F.sum(F.when(~F.isnan(amount), amount)).alias("AMOUNT_IN"),
        F.count_if(kept).alias("ROWS_KEPT"),
        F.sum(F.when(kept, M.conformed_value("AMOUNT"))).alias("VALUE_KEPT"),
    )
    return totals.select(
        "FEED_FILE", "ROWS_IN", "AMOUNT_IN", "ROWS_KEPT",
        (F.col("ROWS_IN") - F.col("ROWS_KEPT")).alias("ROWS_DROPPED"),
        F.col("VALUE_KEPT").cast("decimal(26,5)").alias("VALUE_KEPT"),
    )


# Problem codes of claims_quarantine, in report order.
QUARANTINE_REASONS = ["no_contract", "bad_source_id", "bad_loss_date", "bad_creation_date", "bad_amount"]


def claims_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every claim row dropped or losing a value in the load, with its problem codes."""
    claims = read_claims(spark, folder)
    marked = joins.mark_known_contracts(claims, read_contracts(spark, folder), "__kept")
    checks = [
        ~F.col("__kept"),
        M.source_system_id("CLAIM_ID").isNull(),
        M.business_date("DATE_OF_LOSS").isNull(),
        M.utc_timestamp("CREATION_DATE").isNull(),
        M.conformed_value("AMOUNT").isNull(),
    ]
    codes = F.filter(
        F.array(*[F.when(c, F.lit(name)) for c, name in zip(checks, QUARANTINE_REASONS)]), lambda x: x.isNotNull()
    )
    return marked.select(*claims.columns, codes.alias("REASONS")).where(F.size("REASONS") > 0)


def partition_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per partition of the default layout (contract source system and id)."""
    claims, contracts = read_claims(spark, folder), read_contracts(spark, folder)
    kept = joins.keep_known_contracts(claims, contracts)
    return kept.groupBy(M.contract_source_system_id("CONTRAT_ID").alias("CONTRACT_SOURCE_SYSTEM_ID")).agg(
        F.count(F.lit(1)).alias("ROW_COUNT")
    ).select(M.source_system_label().alias("CONTRACT_SOURCE_SYSTEM"), "CONTRACT_SOURCE_SYSTEM_ID", "ROW_COUNT")


def top_contracts_by_claims(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """The ``top`` contracts carrying the most kept claim rows, with their share of the load."""
    kept = joins.keep_known_contracts(read_claims(spark, folder), read_contracts(spark, folder))
    # Distinct claim ids per contract are counted from (contract, claim id) groups, combined map-side.
    per_claim = kept.groupBy("CONTRAT_ID", "CLAIM_ID").agg(F.count(F.lit(1)).alias("__n"))
    per_contract = per_claim.groupBy("CONTRAT_ID").agg(
        F.sum("__n").alias("ROW_COUNT"), F.count("CLAIM_ID").alias("DISTINCT_CLAIMS")
    )
    counts_path = new_work_dir(spark, "contract-counts")
    per_contract.write.parquet(counts_path)
    per_contract = spark.read.schema(per_contract.schema).parquet(counts_path)
    total = per_contract.select(F.sum("ROW_COUNT")).scalar()
    best = per_contract.orderBy(F.col("ROW_COUNT").desc(), F.col("CONTRAT_ID").asc()).limit(top)
    from pyspark.sql import Window

    # The window spans at most ``top`` rows.
    rank = F.row_number().over(Window.orderBy(F.col("ROW_COUNT").desc(), F.col("CONTRAT_ID").asc()))
    return best.select(
        rank.alias("RANK"), "CONTRAT_ID", "ROW_COUNT", "DISTINCT_CLAIMS",
        (F.col("ROW_COUNT") / total).cast("double").alias("SHARE"),
    )


def audit_distinct_values_approx(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct values per claim column, within a few per cent."""
    return audit.approx_distinct(read_claims(spark, folder))


def heavy_contracts_approx(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Contracts carrying at least ``min_share`` of all claim rows, from one sketch pass."""
    return audit.heavy_hitters(read_claims(spark, folder), "CONTRAT_ID", min_share)


def claim_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return source_ids.source_id_collisions(read_claims(spark, folder))


def source_id_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return source_ids.source_id_anomalies(read_claims(spark, folder))


def claims_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    return versions.latest_claims(read_claims(spark, folder))


def contracts_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    return versions.latest_contracts(read_contracts(spark, folder))


def contract_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return versions.contract_duplicates(read_contracts(spark, folder))


def contract_period_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Claim rows whose date of loss falls outside the insured span of their contract."""
    from conformer.operators.periods import period_violations

    return period_violations(read_claims(spark, folder), read_contracts(spark, folder))
