"""Conform any frame to a target schema, enforce NOT NULL, and compare schemas.

``conform_schema`` is one ``select``: each target column is looked up by name
(letter case ignored), converted with ``try_cast`` and given the target's
metadata.  ``enforce_not_null`` then makes the declared non-nullable columns
non-nullable in the schema and fails the job on a NULL in any of them - also
when only a row count is asked for - without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conformer.schemas import TRANSACTION_SCHEMA


class SchemaMismatch(ValueError):
    """Raised when a frame's schema differs from the target it is written under."""


def _find(df: DataFrame, name: str) -> str:
    exact = [c for c in df.columns if c == name]
    if exact:
        return exact[0]
    folded = [c for c in df.columns if c.lower() == name.lower()]
    if not folded:
        raise SchemaMismatch(f"column {name} of the target schema is missing from the frame")
    return folded[0]


def conform_schema(df: DataFrame, schema: T.StructType = TRANSACTION_SCHEMA,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Target columns in target order, converted to target types, with target metadata.

    Extra columns are dropped (``keep`` names any to carry after the target's,
    e.g. lineage); a missing one raises.  Conversion failures give NULL.
    Nullability is attached by :func:`enforce_not_null`.
    """
    cols = []
    for field in schema.fields:
        value = F.col(f"`{_find(df, field.name)}`").try_cast(field.dataType)
        if field.nullable:
            # Declared nullable even where the source expression cannot be NULL (a literal label).
            value = F.when(value.isNotNull(), value)
        cols.append(value.alias(field.name, metadata=field.metadata))
    return df.select(*cols, *[F.col(c) for c in keep])


_BARRIER = "__partition"


def _null_guard(name: str) -> Column:
    # The guard reads a column computed by a non-deterministic expression, so the
    # optimizer neither prunes it (a bare count still checks every row) nor moves
    # it below the projection that computes the checked value (which would
    # evaluate a UDF twice) or below a join whose dropped rows it must not see.
    message = F.lit(f"NULL in non-nullable column {name}")
    return F.when(F.col(name).isNull(), F.raise_error(message).cast("boolean")).otherwise(F.col(_BARRIER) >= 0)


def non_null_literal(dtype: T.DataType) -> Column:
    samples = {
        T.StringType: F.lit(""),
        T.LongType: F.lit(0).cast("bigint"),
        T.IntegerType: F.lit(0),
        T.DateType: F.lit("1970-01-01").cast("date"),
        T.TimestampType: F.lit(0).cast("timestamp"),
        T.BooleanType: F.lit(False),
        T.DoubleType: F.lit(0.0),
    }
    for t, lit in samples.items():
        if isinstance(dtype, t):
            return lit
    return F.lit(0).cast(dtype)


def enforce_not_null(df: DataFrame, schema: T.StructType = TRANSACTION_SCHEMA,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Fail the job on NULL in a non-nullable target column; mark those columns non-nullable.

    Expects a frame already conformed to ``schema``; ``keep`` columns follow unchanged.
    """
    required = [f for f in schema.fields if not f.nullable]
    checked = df.select("*", F.spark_partition_id().alias(_BARRIER))
    for f in required:
        checked = checked.where(_null_guard(f.name))
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if not f.nullable:
            # coalesce with a typed literal is non-nullable; the guard above has
            # already failed the job before a NULL could reach the literal.
            c = F.coalesce(c, non_null_literal(f.dataType))
        cols.append(c.alias(f.name, metadata=f.metadata))
    return checked.select(*cols, *[F.col(c) for c in keep])


def type_name(dtype: T.DataType) -> str:
    """Spark SQL name of a type, as written in schema reports (decimal(16,5), bigint, ...)."""
    return dtype.simpleString()


def schema_differences(actual: T.StructType, expected: T.StructType = TRANSACTION_SCHEMA) -> list[tuple]:
    """Rows (POSITION, EXPECTED_NAME, ACTUAL_NAME, EXPECTED_TYPE, ACTUAL_TYPE, PROBLEM).

    One row per target position whose field differs in name, type, nullability
    or metadata, or is missing, and one per extra field of the frame.
    """
    rows = []
    n = max(len(expected.fields), len(actual.fields))
    for i in range(n):
        e = expected.fields[i] if i < len(expected.fields) else None
        a = actual.fields[i] if i < len(actual.fields) else None
        if a is None:
            rows.append((i + 1, e.name, None, type_name(e.dataType), None, "missing"))
            continue
        if e is None:
            rows.append((i + 1, None, a.name, None, type_name(a.dataType), "extra"))
            continue
        problems = []
        if a.name != e.name:
            problems.append("name")
        if a.dataType != e.dataType:
            problems.append("type")
        if a.nullable != e.nullable:
            problems.append("nullability")
        if dict(a.metadata or {}) != dict(e.metadata or {}):
            problems.append("metadata")
        if problems:
            rows.append((i + 1, e.name, a.name, type_name(e.dataType), type_name(a.dataType), ",".join(problems)))
    return rows


SCHEMA_DIFFERENCE_SCHEMA = T.StructType(
    [
        T.StructField("POSITION", T.IntegerType(), False),
        T.StructField("EXPECTED_NAME", T.StringType()),
        T.StructField("ACTUAL_NAME", T.StringType()),
        T.StructField("EXPECTED_TYPE", T.StringType()),
        T.StructField("ACTUAL_TYPE", T.StringType()),
        T.StructField("PROBLEM", T.StringType()),
    ]
)


def schema_difference_frame(spark: SparkSession, actual: T.StructType,
                            expected: T.StructType = TRANSACTION_SCHEMA) -> DataFrame:
    """The schema comparison as a small DataFrame (one row per differing position)."""
    return spark.createDataFrame(schema_differences(actual, expected), SCHEMA_DIFFERENCE_SCHEMA)


def require_schema(df: DataFrame, expected: T.StructType = TRANSACTION_SCHEMA) -> DataFrame:
    """Return ``df`` unchanged if its schema equals ``expected`` exactly; else raise naming the fields."""
    diffs = schema_differences(df.schema, expected)
    if diffs:
        detail = "; ".join(f"#{p} {en or an}: {prob}" for p, en, an, _, _, prob in diffs)
        raise SchemaMismatch(f"frame schema differs from the target: {detail}")
    return df
