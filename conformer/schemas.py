"""The three record layouts of the load, each declared once.

Claims and contracts are the feeds as delivered; transactions are the target
model.  Key columns carry ``{"primary_key": True}`` metadata, which the
conformance step attaches and the schema-checked writer compares.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRIMARY_KEY = {"primary_key": True}

# Declared claim feed layout, in file order.  CONTRAT_ID is spelt as the senders spell it.
CLAIM_COLUMNS = [
    ("SOURCE_SYSTEM", T.StringType()),
    ("CLAIM_ID", T.StringType()),
    ("CONTRACT_SOURCE_SYSTEM", T.StringType()),
    ("CONTRAT_ID", T.LongType()),
    ("CLAIM_TYPE", T.IntegerType()),
    ("DATE_OF_LOSS", T.StringType()),
    ("AMOUNT", T.DoubleType()),
    ("CREATION_DATE", T.StringType()),
]
CLAIM_KEY = ["SOURCE_SYSTEM", "CLAIM_ID", "CONTRACT_SOURCE_SYSTEM", "CONTRAT_ID"]

# Declared contract feed layout, in file order (files spell the fifth header INSUDRED_PERIOD_TO).
CONTRACT_COLUMNS = [
    ("SOURCE_SYSTEM", T.StringType()),
    ("CONTRACT_ID", T.LongType()),
    ("CONTRACT_TYPE", T.StringType()),
    ("INSURED_PERIOD_FROM", T.StringType()),
    ("INSURED_PERIOD_TO", T.StringType()),
    ("CREATION_DATE", T.StringType()),
]
CONTRACT_KEY = ["SOURCE_SYSTEM", "CONTRACT_ID"]

# Delivery bookkeeping that the stored feed tables add after the declared columns.
DELIVERY_COLUMNS = [
    ("FEED_FILE", T.StringType()),
    ("ARRIVED_AT", T.TimestampType()),
]


def _struct(columns, nullable=True) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t in columns])


CLAIM_SCHEMA = _struct(CLAIM_COLUMNS)
CONTRACT_SCHEMA = _struct(CONTRACT_COLUMNS)
CLAIM_RECORD_SCHEMA = _struct(CLAIM_COLUMNS + DELIVERY_COLUMNS)
CONTRACT_RECORD_SCHEMA = _struct(CONTRACT_COLUMNS + DELIVERY_COLUMNS)

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("FILE_NAME", T.StringType()),
        T.StructField("MODIFIED_AT", T.TimestampType()),
        T.StructField("LINE_NO", T.IntegerType()),
        T.StructField("LINE", T.StringType()),
    ]
)

LOOKUP_REPLY_SCHEMA = T.StructType(
    [
        T.StructField("REQUEST_VALUE", T.StringType()),
        T.StructField("REQUESTED_AT", T.TimestampType()),
        T.StructField("STATUS", T.IntegerType()),
        T.StructField("BODY", T.StringType()),
        T.StructField("LATENCY_MS", T.IntegerType()),
    ]
)

# Target transactions model: names, order, types, nullability and key metadata.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("CONTRACT_SOURCE_SYSTEM", T.StringType(), True, PRIMARY_KEY),
        T.StructField("CONTRACT_SOURCE_SYSTEM_ID", T.LongType(), True, PRIMARY_KEY),
        T.StructField("SOURCE_SYSTEM_ID", T.IntegerType(), True),
        T.StructField("TRANSACTION_TYPE", T.StringType(), False),
        T.StructField("TRANSACTION_DIRECTION", T.StringType(), True),
        T.StructField("CONFORMED_VALUE", T.DecimalType(16, 5), True),
        T.StructField("BUSINESS_DATE", T.DateType(), True),
        T.StructField("CREATION_DATE", T.TimestampType(), True),
        T.StructField("SYSTEM_TIMESTAMP", T.TimestampType(), True),
        T.StructField("NSE_ID", T.StringType(), False, PRIMARY_KEY),
    ]
)
TRANSACTION_COLUMNS = TRANSACTION_SCHEMA.fieldNames()
TRANSACTION_KEY = [f.name for f in TRANSACTION_SCHEMA.fields if f.metadata.get("primary_key")]

# Default layout of the stored transactions table.
DEFAULT_PARTITIONS = ["CONTRACT_SOURCE_SYSTEM", "CONTRACT_SOURCE_SYSTEM_ID"]

# History tables add the batch id after the ten transaction columns.
HISTORY_SCHEMA = T.StructType(
    TRANSACTION_SCHEMA.fields + [T.StructField("BATCH_ID", T.StringType(), True)]
)


def with_batch_id(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("BATCH_ID", T.StringType(), True)])
