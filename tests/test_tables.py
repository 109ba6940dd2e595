"""Save modes on an existing table, and the CSV export's text layout."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from conformer.functions.timeutil import batch_id, utc_iso
from conformer.operators.conform import conform_schema, enforce_not_null
from conformer.sources.tables import csv_lines, read_transactions, write_csv_export, write_transactions, write_with_mode


def _tx(spark, keys):
    rows = [("Europe 3", 10 + i, i, "Private", "", Decimal("1.50000") * i, dt.date(2021, 1, 1),
             dt.datetime(2022, 1, 17, 14, 45), dt.datetime(2023, 4, 15, 0, 14, 37, 157000), k)
            for i, k in enumerate(keys)]
    schema = ("CONTRACT_SOURCE_SYSTEM string, CONTRACT_SOURCE_SYSTEM_ID long, SOURCE_SYSTEM_ID int, TRANSACTION_TYPE string, "
              "TRANSACTION_DIRECTION string, CONFORMED_VALUE decimal(16,5), BUSINESS_DATE date, CREATION_DATE timestamp, "
              "SYSTEM_TIMESTAMP timestamp, NSE_ID string")
    return enforce_not_null(conform_schema(spark.createDataFrame(rows, schema)))


@pytest.mark.parametrize("mode,expected", [
    ("overwrite", "B"), ("append", "AB"), ("ignore", "A"), ("errorifexists", "A"),
])
def test_save_modes(spark, scratch, mode, expected):
    a, b = _tx(spark, ["a1", "a2"]), _tx(spark, ["b1", "b2", "b3"])
    path = f"{scratch}/t"
    write_transactions(a, path)
    if mode == "errorifexists":
        with pytest.raises(AnalysisException):
            write_with_mode(b, path, mode)
    else:
        write_with_mode(b, path, mode)
    got = Counter(r.NSE_ID for r in read_transactions(spark, path).collect())
    want = Counter((["a1", "a2"] if "A" in expected else []) + (["b1", "b2", "b3"] if "B" in expected else []))
    assert got == want


def test_csv_lines_layout(spark):
    df = _tx(spark, ["k1"]).withColumn("TRANSACTION_DIRECTION", F.lit('odd, "quoted"')).withColumn(
        "SOURCE_SYSTEM_ID", F.lit(None).cast("int"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        lines = {r.IS_HEADER: r.LINE for r in csv_lines(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert lines[True].split(",")[0] == "CONTRACT_SOURCE_SYSTEM" and len(lines[True].split(",")) == 10
    assert lines[False] == ('Europe 3,10,,Private,"odd, ""quoted""",0.00000,2021-01-01,'
                            '2022-01-17T14:45:00.000+0000,2023-04-15T00:14:37.157+0000,k1')


def test_hot_partition_values_are_spread_over_several_files(spark, scratch):
    import os

    from conformer.plans.transactions import hot_partition_values, write_load
    from conformer.schemas import CLAIM_SCHEMA

    keys = [f"k{i}" for i in range(60)]
    tx = _tx(spark, keys).withColumn(
        "CONTRACT_SOURCE_SYSTEM_ID", F.when(F.col("SOURCE_SYSTEM_ID") < 50, F.lit(7)).otherwise(F.col("CONTRACT_SOURCE_SYSTEM_ID")))
    tx = enforce_not_null(conform_schema(tx))
    # Made-up claims for the test: fifty on contract 7, one on each other contract.
    claims = spark.createDataFrame([("S", k, "C", 7 if i < 50 else 10 + i, 1, None, None, None) for i, k in enumerate(keys)],
                                   CLAIM_SCHEMA)
    assert [tuple(r) for r in hot_partition_values(claims, hot_rows=20).collect()] == [("Europe 3", 7)]
    from conformer.sources.tables import write_transactions

    path = f"{scratch}/t"
    write_transactions(tx, path, hot_values=hot_partition_values(claims, hot_rows=20), salt_buckets=4, write_tasks=16)
    hot_dir = os.path.join(path, "CONTRACT_SOURCE_SYSTEM=Europe 3", "CONTRACT_SOURCE_SYSTEM_ID=7")
    assert len([f for f in os.listdir(hot_dir) if f.endswith(".parquet")]) > 1
    other = os.path.join(path, "CONTRACT_SOURCE_SYSTEM=Europe 3", "CONTRACT_SOURCE_SYSTEM_ID=65")
    assert len([f for f in os.listdir(other) if f.endswith(".parquet")]) == 1
    assert Counter(map(tuple, read_transactions(spark, path).collect())) == Counter(map(tuple, tx.collect()))
    assert "Successfully" in write_load(tx, claims, f"{scratch}/u")


def test_many_small_directories_are_written_by_several_tasks(spark, scratch):
    write_transactions(_tx(spark, [str(k) for k in range(40)]), f"{scratch}/t")
    files = glob.glob(f"{scratch}/t/*/*/*.parquet")
    assert len(files) == 40 and len({os.path.basename(f).split("-")[1] for f in files}) > 1
    assert not glob.glob(f"{scratch}/t/*/*/.*.crc")
    assert read_transactions(spark, f"{scratch}/t").count() == 40
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"


def test_overwrite_leaves_only_new_rows_under_dynamic_partition_overwrite(spark, scratch):
    path = f"{scratch}/t"
    write_transactions(_tx(spark, ["a1", "a2", "a3"]), path)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_transactions(_tx(spark, ["b1"]), path)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.NSE_ID for r in read_transactions(spark, path).collect()] == ["b1"]


def test_empty_and_null_partition_values_survive(spark, scratch):
    tx = _tx(spark, ["a", "b"]).withColumn("TRANSACTION_DIRECTION", F.when(F.col("NSE_ID") == "a", F.lit("")))
    write_transactions(enforce_not_null(conform_schema(tx)), f"{scratch}/t", partitions=["TRANSACTION_DIRECTION"])
    assert {r.NSE_ID: r.TRANSACTION_DIRECTION for r in read_transactions(spark, f"{scratch}/t").collect()} == {"a": "", "b": None}


def test_filter_on_contract_reads_only_its_directory(spark, scratch, capsys):
    write_transactions(_tx(spark, ["a", "b"]), f"{scratch}/t")
    read_transactions(spark, f"{scratch}/t").where("CONTRACT_SOURCE_SYSTEM_ID = 11").explain("formatted")
    filters = next(x for x in capsys.readouterr().out.splitlines() if "PartitionFilters" in x)
    assert "CONTRACT_SOURCE_SYSTEM_ID" in filters


@pytest.mark.parametrize("zone,instant,text,batch", [
    ("Europe/Paris", "2021-03-28T02:30:00Z", "2021-03-28T02:30:00.000+0000", "20210328023000000"),
    ("America/Sao_Paulo", "2018-11-04T00:00:00Z", "2018-11-04T00:00:00.000+0000", "20181104000000000"),
])
def test_utc_text_on_days_of_clock_changes(spark, zone, instant, text, batch):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.range(1).select(utc_iso(F.lit(instant).cast("timestamp")), batch_id(F.lit(instant).cast("timestamp"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert tuple(row) == (text, batch)


def test_csv_export_files_have_a_header_each(spark, scratch):
    write_csv_export(_tx(spark, ["a", "b"]).repartition(2), f"{scratch}/csv")
    back = spark.read.csv(f"{scratch}/csv", header=True)
    assert sorted(r.NSE_ID for r in back.collect()) == ["a", "b"]
