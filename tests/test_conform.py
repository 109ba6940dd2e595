"""Schema conformance, NOT NULL enforcement and the schema-checked write."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conformer.operators.conform import (
    SchemaMismatch,
    conform_schema,
    enforce_not_null,
    schema_differences,
)
from conformer.schemas import TRANSACTION_SCHEMA
from conformer.sources.tables import checked_write, read_transactions_raw, write_transactions

TEXT_ROW = ("Europe 3", "97563756", "68545123", "Corporate", "COINSURANCE", "523.21", "2021-02-14",
            "2022-01-17 14:45:00", "2023-04-15 00:14:37.157", "238cf61c3a7e1574bf12615d87697e45")


def _text_frame(spark, rows=(TEXT_ROW,)):
    names = [n.lower() if i % 2 else n for i, n in enumerate(TRANSACTION_SCHEMA.fieldNames())]
    df = spark.createDataFrame(list(rows), ", ".join(f"`{n}` string" for n in names))
    return df.withColumn("EXTRA", F.lit(1))


def test_conform_selects_casts_and_attaches_metadata(spark):
    out = conform_schema(_text_frame(spark))
    assert out.columns == TRANSACTION_SCHEMA.fieldNames()
    assert [f.dataType for f in out.schema.fields] == [f.dataType for f in TRANSACTION_SCHEMA.fields]
    assert [f.metadata for f in out.schema.fields] == [f.metadata for f in TRANSACTION_SCHEMA.fields]
    row = out.first()
    assert str(row.CONFORMED_VALUE) == "523.21000" and row.CONTRACT_SOURCE_SYSTEM_ID == 97563756


def test_conform_is_idempotent_and_bad_values_become_null(spark):
    bad = list(TEXT_ROW)
    bad[1], bad[6] = "not a number", "31.02.2021"
    once = enforce_not_null(conform_schema(_text_frame(spark, [TEXT_ROW, tuple(bad)])))
    twice = enforce_not_null(conform_schema(once))
    assert once.schema == twice.schema == TRANSACTION_SCHEMA
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert sum(r.CONTRACT_SOURCE_SYSTEM_ID is None for r in once.collect()) == 1


def test_missing_column_fails(spark):
    with pytest.raises(SchemaMismatch):
        conform_schema(_text_frame(spark).drop("NSE_ID"))


def test_null_in_required_column_fails_even_for_a_count(spark):
    planted = list(TEXT_ROW)
    planted[9] = None  # a NULL key planted for the test
    df = enforce_not_null(conform_schema(_text_frame(spark, [TEXT_ROW, tuple(planted)])))
    assert df.schema == TRANSACTION_SCHEMA
    with pytest.raises(Exception, match="NSE_ID"):
        df.count()
    with pytest.raises(Exception, match="NSE_ID"):
        df.select("CONTRACT_SOURCE_SYSTEM").collect()
    ok = enforce_not_null(conform_schema(_text_frame(spark)))
    assert ok.count() == 1


def test_read_back_unconverted_is_refused_field_by_field(spark, scratch):
    df = enforce_not_null(conform_schema(_text_frame(spark)))
    write_transactions(df, f"{scratch}/t")
    raw = read_transactions_raw(spark, f"{scratch}/t")
    diffs = checked_write(raw, f"{scratch}/copy").collect()
    problems = {r.POSITION: r.PROBLEM for r in diffs}
    assert problems[1] == "name,type,metadata"
    assert problems[4] == "name,type,nullability" and len(problems) == 10
    import os

    assert not os.path.exists(f"{scratch}/copy")
    assert checked_write(df, f"{scratch}/copy").count() == 0
    assert os.path.exists(f"{scratch}/copy")


def test_schema_differences_reports_missing_and_extra():
    shorter = T.StructType(TRANSACTION_SCHEMA.fields[:9])
    assert schema_differences(shorter) == [(10, "NSE_ID", None, "string", None, "missing")]
    longer = T.StructType(TRANSACTION_SCHEMA.fields + [T.StructField("X", T.IntegerType())])
    assert schema_differences(longer) == [(11, None, "X", None, "int", "extra")]
    retyped = T.StructType([T.StructField("CONTRACT_SOURCE_SYSTEM", T.StringType(), True, {"primary_key": True}),
                            T.StructField("CONTRACT_SOURCE_SYSTEM_ID", T.IntegerType(), True, {"primary_key": True})]
                           + TRANSACTION_SCHEMA.fields[2:])
    assert schema_differences(retyped) == [(2, "CONTRACT_SOURCE_SYSTEM_ID", "CONTRACT_SOURCE_SYSTEM_ID", "bigint", "int", "type")]
