"""CSV feed files read with a header and inferred types, or under a declared schema.

``read_csv_inferred`` reads real files with Spark's CSV source
(``header`` and ``inferSchema``), dropping a byte-order mark from the first
column name.  ``infer_claim_frame`` does the same over the ``feed_lines``
table: column names come from the header line, and each column's type is the
narrowest of int, bigint, double, boolean and string that every non-empty
value fits (Spark's CSV inference order), found with one aggregate.
``read_csv_typed`` reads real claim files with the declared schema, keeping
undecodable lines in ``_corrupt_record``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conformer.functions.csvtext import BYTE_ORDER_MARK, csv_fields, empty_as_null, strip_line
from conformer.schemas import CLAIM_SCHEMA
from conformer.sources.feeds import CLAIM_FILE_PREFIX, data_lines, latest_lines

# Inferred types from narrowest to widest; values of mixed kinds fall back to string.
_INT, _BIGINT, _DOUBLE, _BOOLEAN, _STRING = 1, 2, 3, 4, 5
_TYPE_NAMES = {_INT: "int", _BIGINT: "bigint", _DOUBLE: "double", _BOOLEAN: "boolean", _STRING: "string"}
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_DOUBLE_TEXT = r"^\s*[+-]?(NaN|Infinity|Inf|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)\s*\z"


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Real CSV files with a header and types inferred from the data (an extra pass)."""
    df = spark.read.csv(paths, header=True, inferSchema=True)
    return df.toDF(*[c.lstrip(BYTE_ORDER_MARK) for c in df.columns])


def read_csv_typed(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType = CLAIM_SCHEMA,
                   corrupt_column: str = "_corrupt_record") -> DataFrame:
    """Real CSV files under a declared schema; undecodable lines kept whole in ``corrupt_column``."""
    with_corrupt = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
    return (
        spark.read.schema(with_corrupt)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt_column)
        .csv(paths)
    )


def _kind(value: Column) -> Column:
    low = F.lower(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("int"))
        .when(value.rlike(_INTEGER_TEXT) & value.try_cast("int").isNotNull(), F.lit(_INT))
        .when(value.rlike(_INTEGER_TEXT) & value.try_cast("bigint").isNotNull(), F.lit(_BIGINT))
        .when(value.rlike(_DOUBLE_TEXT), F.lit(_DOUBLE))
        .when(low.isin("true", "false"), F.lit(_BOOLEAN))
        .otherwise(F.lit(_STRING))
    )


def infer_claim_frame(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Claim files of ``feed_lines`` (newest versions) read with header and inferred types."""
    current = latest_lines(lines.where(F.col("FILE_NAME").startswith(CLAIM_FILE_PREFIX)))
    header_line = (
        current.where(F.col("LINE_NO") == 1)
        .orderBy("FILE_NAME")
        .select(strip_line("LINE").alias("h"))
        .limit(1)
        .collect()
    )
    if header_line:
        names = spark.createDataFrame([(header_line[0].h,)], "h string").select(csv_fields("h").alias("f")).first().f
    else:
        names = CLAIM_SCHEMA.fieldNames()
    body = data_lines(current, CLAIM_FILE_PREFIX).select(csv_fields("TEXT").alias("__f"))
    # Files may have more fields than the first header names; they get the names that Spark gives to such columns.
    width = max(len(names), body.agg(F.max(F.size("__f"))).first()[0] or 0)
    names = [*names, *[f"_c{i}" for i in range(len(names), width)]]
    values = body.select(*[empty_as_null(F.get(F.col("__f"), i)).alias(f"__v{i}") for i in range(width)])
    kinds = values.agg(
        *[F.max(_kind(F.col(f"__v{i}"))).alias(f"__t{i}") for i in range(width)],
        *[F.min(_kind(F.col(f"__v{i}"))).alias(f"__m{i}") for i in range(width)],
    ).first()
    cols = []
    for i, name in enumerate(names):
        hi, lo = kinds[f"__t{i}"], kinds[f"__m{i}"]
        if hi is None:
            kind = _STRING
        elif hi == _BOOLEAN and lo != _BOOLEAN:
            kind = _STRING
        else:
            kind = hi
        v = F.col(f"__v{i}")
        cols.append((v if kind == _STRING else v.try_cast(_TYPE_NAMES[kind])).alias(name))
    return values.select(*cols)


def read_feed_files(spark: SparkSession, paths: str | Sequence[str], modified_after: str | None = None) -> DataFrame:
    """Delivered files as a line table (FILE_NAME, MODIFIED_AT, LINE_NO, LINE), like ``feed_lines``.

    Each file is read whole by one task (delivery files are bounded daily
    exports) and split on line feeds, so a CRLF line keeps its carriage return
    and line numbers are exact; the decoders of ``conformer.sources.feeds``
    then apply unchanged.  ``modified_after`` (``yyyy-MM-ddTHH:mm:ss``, in the
    session time zone) skips files not changed since, at file listing.
    """
    reader = spark.read
    if modified_after:
        reader = reader.option("modifiedAfter", modified_after)
    files = reader.text(paths, wholetext=True).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("FILE_NAME"),
        F.col("_metadata.file_modification_time").alias("MODIFIED_AT"),
        F.col("value"),
    )
    return files.select(
        "FILE_NAME", "MODIFIED_AT", F.posexplode(F.split(F.col("value"), "\n")).alias("__i", "LINE")
    ).select("FILE_NAME", "MODIFIED_AT", (F.col("__i") + 1).cast("int").alias("LINE_NO"), "LINE")
