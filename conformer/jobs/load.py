"""Jobs of the claims-to-transactions load and its column mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from conformer.functions import mapping as M
from conformer.jobs import DEFAULT_AS_OF
from conformer.operators import joins
from conformer.plans.terms import transactions_with_terms
from conformer.plans.transactions import build_transactions, write_load
from conformer.schemas import TRANSACTION_COLUMNS
from conformer.session import new_work_dir
from conformer.sources.tables import read_claims, read_contracts, read_transactions


def claims_to_transactions(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
                           path: str | None = None) -> DataFrame:
    """Build the transactions, overwrite the partitioned table and return what it holds."""
    claims, contracts = read_claims(spark, folder), read_contracts(spark, folder)
    df = build_transactions(claims, contracts, as_of)
    path = path or new_work_dir(spark, "transactions")
    write_load(df, claims, path)
    return read_transactions(spark, path)


def claims_to_transactions_coarse(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
                                  path: str | None = None) -> DataFrame:
    """The same load into one directory for each contract source system, which millions of contracts do not slow."""
    claims, contracts = read_claims(spark, folder), read_contracts(spark, folder)
    path = path or new_work_dir(spark, "transactions")
    write_load(build_transactions(claims, contracts, as_of), claims, path, partitions=["CONTRACT_SOURCE_SYSTEM"])
    return read_transactions(spark, path)


def stored_column_counts(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, path: str | None = None) -> DataFrame:
    """Run the coarse load and report the rows and NULLs of each column that it stored, counted by the write itself."""
    claims, contracts = read_claims(spark, folder), read_contracts(spark, folder)
    counts, path = Observation(), path or new_work_dir(spark, "transactions")
    write_load(build_transactions(claims, contracts, as_of), claims, path, partitions=["CONTRACT_SOURCE_SYSTEM"], counts=counts)
    found = counts.get
    rows = [(c, found["ROWS"], found[c]) for c in TRANSACTION_COLUMNS]
    return spark.createDataFrame(rows, "COLUMN_NAME string, ROWS_STORED long, NULLS long")


def transactions_with_contract_terms(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every transaction with the type and insured period that its contract had when the claim was created."""
    return transactions_with_terms(read_claims(spark, folder), read_contracts(spark, folder), as_of)


def semi_join_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Claim rows whose contract id exists among the contracts, unchanged."""
    return joins.keep_known_contracts(read_claims(spark, folder), read_contracts(spark, folder))


def semi_join_contracts_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Claim rows matching a contract on source system and id, unchanged."""
    return joins.keep_known_contracts_composite(read_claims(spark, folder), read_contracts(spark, folder))


def dropped_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claim rows the contract join drops (NULL or unknown contract id), unchanged."""
    return joins.drop_known_contracts(read_claims(spark, folder), read_contracts(spark, folder))


def tag_source_system(spark: SparkSession, folder: str) -> DataFrame:
    return read_claims(spark, folder).select("CLAIM_ID", M.source_system_label().alias("CONTRACT_SOURCE_SYSTEM"))


def map_contract_id(spark: SparkSession, folder: str) -> DataFrame:
    return read_claims(spark, folder).select(
        "CLAIM_ID", M.contract_source_system_id("CONTRAT_ID").alias("CONTRACT_SOURCE_SYSTEM_ID")
    )


def extract_source_id(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct claim id with its integer source-system id."""
    ids = read_claims(spark, folder).select("CLAIM_ID").distinct()
    return ids.select("CLAIM_ID", M.source_system_id("CLAIM_ID").alias("SOURCE_SYSTEM_ID"))


def decode_transaction_type(spark: SparkSession, folder: str) -> DataFrame:
    return read_claims(spark, folder).select(
        "CLAIM_ID", "CLAIM_TYPE", M.transaction_type("CLAIM_TYPE").alias("TRANSACTION_TYPE")
    )


def classify_direction(spark: SparkSession, folder: str) -> DataFrame:
    ids = read_claims(spark, folder).select("CLAIM_ID").distinct()
    return ids.select("CLAIM_ID", M.transaction_direction("CLAIM_ID").alias("TRANSACTION_DIRECTION"))


def parse_business_date(spark: SparkSession, folder: str) -> DataFrame:
    texts = read_claims(spark, folder).select("DATE_OF_LOSS").distinct()
    return texts.select("DATE_OF_LOSS", M.business_date("DATE_OF_LOSS").alias("BUSINESS_DATE"))


def parse_creation_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    texts = read_claims(spark, folder).select(F.col("CREATION_DATE").alias("CREATION_DATE_TEXT")).distinct()
    return texts.select("CREATION_DATE_TEXT", M.utc_timestamp("CREATION_DATE_TEXT").alias("CREATION_DATE"))


def stamp_system_timestamp(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return read_claims(spark, folder).select("CLAIM_ID", M.system_timestamp(as_of).alias("SYSTEM_TIMESTAMP"))


def conform_amount(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct amount (NaN one value) with its fixed-point value."""
    amounts = read_claims(spark, folder).select("AMOUNT").distinct()
    return amounts.select("AMOUNT", M.conformed_value("AMOUNT").alias("CONFORMED_VALUE"))


def assign_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct claim id with its MD4 transaction key."""
    ids = read_claims(spark, folder).select("CLAIM_ID").distinct()
    return ids.select("CLAIM_ID", M.nse_id("CLAIM_ID").alias("NSE_ID"))


def claim_files_to_transactions(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
                                path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """The load run from the raw delivered CSV files (latest version of each file)."""
    from conformer.plans.files import load_from_files
    from conformer.sources.tables import read_feed_lines

    path = path or new_work_dir(spark, "transactions")
    quarantine_path = quarantine_path or new_work_dir(spark, "quarantine")
    return load_from_files(read_feed_lines(spark, folder), read_contracts(spark, folder), path, quarantine_path, as_of)


def claims_to_transactions_via_lookup(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
                                      path: str | None = None, pending_path: str | None = None) -> DataFrame:
    """The load taking NSE_ID from the lookup service's recorded replies; claims without one wait."""
    from conformer.plans.lookup_load import load_via_lookup
    from conformer.sources.tables import read_lookup_replies

    path = path or new_work_dir(spark, "transactions")
    pending_path = pending_path or new_work_dir(spark, "pending-lookups")
    return load_via_lookup(read_claims(spark, folder), read_contracts(spark, folder),
                           read_lookup_replies(spark, folder), path, pending_path, as_of)
