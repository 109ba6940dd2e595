"""Claims to transactions: the load itself.

``build_transactions`` is a pure function of two DataFrames: one existence
join of claims on contract ids, then a single projection that derives the ten
transaction columns, conforms them to the target schema and enforces its NOT
NULL columns.  ``load_transactions`` adds the schema-checked, partitioned
overwrite of the transactions table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from conformer.functions import mapping as M
from conformer.operators.conform import conform_schema, enforce_not_null
from conformer.operators.joins import hot_keys, keep_known_contracts
from conformer.schemas import DEFAULT_PARTITIONS, TRANSACTION_SCHEMA
from conformer.session import DEFAULT_HOT_KEY_ROWS


def transaction_columns(as_of=None, key_algorithm: str = "md4", nse_id: Column | None = None) -> list[Column]:
    """The ten derived transaction columns over a claim row, in target order."""
    return [
        M.source_system_label().alias("CONTRACT_SOURCE_SYSTEM"),
        M.contract_source_system_id("CONTRAT_ID").alias("CONTRACT_SOURCE_SYSTEM_ID"),
        M.source_system_id("CLAIM_ID").alias("SOURCE_SYSTEM_ID"),
        M.transaction_type("CLAIM_TYPE").alias("TRANSACTION_TYPE"),
        M.transaction_direction("CLAIM_ID").alias("TRANSACTION_DIRECTION"),
        M.conformed_value("AMOUNT").alias("CONFORMED_VALUE"),
        M.business_date("DATE_OF_LOSS").alias("BUSINESS_DATE"),
        M.utc_timestamp("CREATION_DATE").alias("CREATION_DATE"),
        M.system_timestamp(as_of).alias("SYSTEM_TIMESTAMP"),
        (nse_id if nse_id is not None else M.nse_id("CLAIM_ID", key_algorithm)).alias("NSE_ID"),
    ]


def map_claims(claims: DataFrame, as_of=None, key_algorithm: str = "md4", keep: Sequence[str] = (),
               nse_id: Column | None = None) -> DataFrame:
    """Derive, conform and NOT-NULL-check the transaction columns of already kept claims.

    ``keep`` names claim columns carried after the ten (for lineage); they are
    not part of the conformed schema.  ``as_of`` may also be a Column (for
    per-batch run times); ``nse_id`` may supply the key from elsewhere.
    """
    derived = claims.select(*transaction_columns(as_of, key_algorithm, nse_id), *[F.col(c) for c in keep])
    conformed = conform_schema(derived, TRANSACTION_SCHEMA, keep)
    return enforce_not_null(conformed, TRANSACTION_SCHEMA, keep)


def build_transactions(claims: DataFrame, contracts: DataFrame, as_of=None, key_algorithm: str = "md4",
                       **join_options) -> DataFrame:
    """Transactions of every claim whose contract id exists (source systems ignored).

    Repeated claims give repeated rows; repeated contracts do not multiply rows;
    NULL contract ids never match.  Nothing is de-duplicated.
    """
    kept = keep_known_contracts(claims, contracts, **join_options)
    return map_claims(kept, as_of, key_algorithm)


def hot_partition_values(claims: DataFrame, hot_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Default-layout partition values (label, contract id) of contracts with at least ``hot_rows`` claims.

    Found from the claims' contract id column alone (a pruned scan and a
    map-side count), before any key is hashed; at most rows / ``hot_rows`` values.
    """
    hot = hot_keys(claims, ["CONTRAT_ID"], hot_rows)
    return hot.select(
        M.source_system_label().alias("CONTRACT_SOURCE_SYSTEM"),
        M.contract_source_system_id("CONTRAT_ID").alias("CONTRACT_SOURCE_SYSTEM_ID"),
    )


def write_load(df: DataFrame, claims: DataFrame, path: str, partitions: Sequence[str] = tuple(DEFAULT_PARTITIONS),
               mode: str = "overwrite", fmt: str = "parquet", counts: Observation | None = None) -> str:
    """Write load output; with the default layout, contracts carrying many claims are salted; without the contract id, all rows are."""
    from conformer.sources.tables import write_transactions

    hot = hot_partition_values(claims) if list(partitions) == list(DEFAULT_PARTITIONS) else None
    return write_transactions(df, path, partitions=partitions, mode=mode, fmt=fmt, hot_values=hot,
                              spread_all="CONTRACT_SOURCE_SYSTEM_ID" not in partitions, counts=counts)


def load_transactions(claims: DataFrame, contracts: DataFrame, path: str, as_of=None,
                      partitions: Sequence[str] = tuple(DEFAULT_PARTITIONS), fmt: str = "parquet",
                      key_algorithm: str = "md4") -> str:
    """Build the transactions and overwrite the partitioned table at ``path``; returns a message."""
    df = build_transactions(claims, contracts, as_of, key_algorithm)
    return write_load(df, claims, path, partitions=partitions, mode="overwrite", fmt=fmt)
