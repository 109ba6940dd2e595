"""Stored tables: the feed tables, and the partitioned transactions table.

Feeds are read with their declared types (no inference pass).  The
transactions writer refuses any frame whose schema differs from the target
and writes one directory per partition value combination; the reader
restores the exact target schema, which storage loses (partition columns move
last, their types are re-inferred and nullability is relaxed).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conformer.functions.timeutil import utc_iso
from conformer.operators.conform import non_null_literal, require_schema
from conformer.session import DEFAULT_BROADCAST_ROWS, DEFAULT_SALT_BUCKETS, settings
from conformer.schemas import (
    CLAIM_RECORD_SCHEMA,
    CONTRACT_RECORD_SCHEMA,
    DEFAULT_PARTITIONS,
    FEED_LINE_SCHEMA,
    LOOKUP_REPLY_SCHEMA,
    TRANSACTION_SCHEMA,
)

# Rows per written file at most; larger partition directories get several files.
DEFAULT_MAX_RECORDS_PER_FILE = 5_000_000
# Stands for '' in the directory names of text partition columns.
EMPTY_VALUE = "__EMPTY__"
# Local disks get no checksum file beside each data file, as Parquet pages carry their own checksums.
_WITHOUT_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}

FEED_TABLES = {
    "claim_records": CLAIM_RECORD_SCHEMA,
    "contract_records": CONTRACT_RECORD_SCHEMA,
    "feed_lines": FEED_LINE_SCHEMA,
    "lookup_replies": LOOKUP_REPLY_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored feed table (Parquet) read with its declared schema."""
    return spark.read.schema(FEED_TABLES[name]).parquet(table_path(folder, name))


def read_claims(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "claim_records")


def read_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "contract_records")


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "feed_lines")


def read_lookup_replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "lookup_replies")


def write_transactions(df: DataFrame, path: str, partitions: Sequence[str] = tuple(DEFAULT_PARTITIONS),
                       mode: str = "overwrite", fmt: str = "parquet",
                       schema: T.StructType = TRANSACTION_SCHEMA, write_tasks: int | None = None,
                       hot_values: DataFrame | None = None, spread_all: bool = False, salt_buckets: int = DEFAULT_SALT_BUCKETS,
                       max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE, counts: Observation | None = None) -> str:
    """Write a transactions frame as a partitioned table; returns a message naming the path.

    The frame must match ``schema`` exactly (names, order, types, nullability,
    metadata); otherwise nothing is written.  Rows reach the write tasks
    through a shuffle on the partition columns plus a salt column that is
    non-zero only for ``hot_values`` (partition-value combinations known to
    hold many rows, found cheaply from the input before mapping), so a hot
    directory is written by up to ``salt_buckets`` tasks and every other
    directory by one:

    * by default the shuffle is a ``rebalance`` hint, so adaptive execution
      splits any remaining skew; small tasks are not merged, as the time goes
      into creating directories and files, however few rows they hold;
    * ``spread_all`` salts every row, for layouts of a few large directories;
    * ``write_tasks`` fixes the number of tasks instead (hash partitioning).

    Files are cut at ``max_records_per_file`` rows.  ``counts`` receives the number of rows
    (``ROWS``) and of NULLs in each column while they are written, without another scan.
    """
    require_schema(df, schema)
    writer_df = df
    if partitions:
        salted = df
        salt = F.lit(0)
        if spread_all:
            salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(salt_buckets))
        elif hot_values is not None:
            # Values past the bound are written by one task each, like any other.
            flagged = hot_values.select(*partitions).distinct().limit(DEFAULT_BROADCAST_ROWS).withColumn("__hot_value", F.lit(True))
            salted = df.join(F.broadcast(flagged), on=list(partitions), how="left")
            row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
            salt = F.when(F.col("__hot_value"), F.pmod(row_hash, F.lit(salt_buckets))).otherwise(F.lit(0))
        salted = salted.withColumn("__salt", salt)
        if write_tasks:
            shuffled = salted.repartition(write_tasks, *[F.col(c) for c in partitions], F.col("__salt"))
        else:
            shuffled = salted.hint("rebalance", *partitions, "__salt")
        writer_df = shuffled.select(*df.columns)
        # A path cannot hold '', and storage would return NULL for it.
        text = [f.name for f in schema.fields if f.name in partitions and isinstance(f.dataType, T.StringType)]
        writer_df = writer_df.withColumns({c: F.when(F.col(c) == "", EMPTY_VALUE).otherwise(F.col(c)) for c in text})
    if counts is not None:
        # Counted by the writing tasks, after the shuffle: tasks before it may run again when an executor is lost.
        writer_df = writer_df.observe(counts, F.count(F.lit(1)).alias("ROWS"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    writer = writer_df.write.format(fmt).mode(mode).option("maxRecordsPerFile", max_records_per_file)
    writer = writer.option("partitionOverwriteMode", "static")  # whatever the session says, old rows go
    if fmt == "parquet":
        writer = writer.options(**_WITHOUT_CHECKSUM_FILES)
    if partitions:
        writer = writer.partitionBy(*partitions)
    many_directories = partitions and not spread_all
    with settings(df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"} if many_directories else {}):
        writer.save(path)
    return f"Successfully wrote file to {path}"


def _load(reader: DataFrameReader, spark: SparkSession, path: str) -> DataFrame:
    """Open a table, listing its directories in a few tasks for each core instead of one for each directory."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    with settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(tasks)}):
        return reader.load(path)


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet",
                      schema: T.StructType = TRANSACTION_SCHEMA) -> DataFrame:
    """Read a stored transactions table back under the exact target schema.

    Reading a NULL from a required column fails.
    """
    loose = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    raw = _load(spark.read.format(fmt).schema(loose), spark, path)
    # Plain columns, so that filters on partition columns still choose directories.
    columns = []
    for field in schema.fields:
        value = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            value = F.when(value == EMPTY_VALUE, "").otherwise(value)
        if not field.nullable:
            failure = F.raise_error(F.lit(f"NULL in non-nullable column {field.name}")).cast(field.dataType)
            value = F.coalesce(value, failure, non_null_literal(field.dataType))
        columns.append(value.alias(field.name, metadata=field.metadata))
    return raw.select(*columns)


def write_with_mode(df: DataFrame, path: str, mode: str, partitions: Sequence[str] = tuple(DEFAULT_PARTITIONS),
                    fmt: str = "parquet") -> str:
    """Save mode pass-through: overwrite, append, ignore or errorifexists."""
    if mode not in ("overwrite", "append", "ignore", "errorifexists", "error"):
        raise ValueError(f"unknown save mode {mode!r}")
    return write_transactions(df, path, partitions=partitions, mode=mode, fmt=fmt)


def read_transactions_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The stored table exactly as storage returns it (partition columns last, types inferred)."""
    return _load(spark.read.format(fmt), spark, path)


def checked_write(df: DataFrame, path: str, partitions: Sequence[str] = tuple(DEFAULT_PARTITIONS),
                  mode: str = "overwrite", fmt: str = "parquet", schema: T.StructType = TRANSACTION_SCHEMA) -> DataFrame:
    """Write ``df`` only if its schema equals ``schema``; returns the differences found (none: written)."""
    from conformer.operators.conform import schema_difference_frame

    diffs = schema_difference_frame(df.sparkSession, df.schema, schema)
    if diffs.isEmpty():
        write_transactions(df, path, partitions=partitions, mode=mode, fmt=fmt, schema=schema)
    return diffs


def _csv_quote(text: Column) -> Column:
    needs = text.rlike('[,"\\r\\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def csv_field_text(col: Column, dtype: T.DataType, quoted: bool = True) -> Column:
    """One export field: plain decimals, ISO dates, UTC timestamps, NULL and '' written as nothing."""
    if isinstance(dtype, T.TimestampType):
        text = utc_iso(col)
    elif isinstance(dtype, T.DateType):
        text = F.date_format(col, "yyyy-MM-dd")
    else:
        text = col.cast("string")
    return F.coalesce(_csv_quote(text) if quoted else text, F.lit(""))


def csv_lines(df: DataFrame) -> DataFrame:
    """(IS_HEADER, LINE): the header line and one CSV line per row, without line ends."""
    spark = df.sparkSession
    header = spark.range(1).select(F.lit(True).alias("IS_HEADER"), F.lit(",".join(df.columns)).alias("LINE"))
    fields = [csv_field_text(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    body = df.select(F.lit(False).alias("IS_HEADER"), F.concat_ws(",", *fields).alias("LINE"))
    return header.unionByName(body)


def write_csv_export(df: DataFrame, path: str) -> str:
    """Write a CSV copy for review: five-digit decimals, UTC ISO timestamps, a header in every file."""
    fields = [F.nullif(csv_field_text(F.col(f"`{f.name}`"), f.dataType, quoted=False), F.lit("")).alias(f.name) for f in df.schema.fields]
    df.select(*fields).write.mode("overwrite").csv(path, header=True, escape='"')
    return f"Successfully wrote CSV export to {path}"
