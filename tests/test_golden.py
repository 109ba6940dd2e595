"""The sample feeds: seven claims and five contracts give six known transactions.

The sample files are rebuilt here byte for byte in layout: UTF-8 with a
byte-order mark, CRLF line ends, no final line end, and a contract file whose
every line is one quoted CSV field.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from conformer.plans.transactions import build_transactions
from conformer.schemas import CLAIM_SCHEMA, TRANSACTION_SCHEMA
from conformer.sources.csv_files import read_csv_inferred, read_feed_files
from conformer.sources.tables import read_transactions, write_transactions

CLAIM_LINES = [
    "SOURCE_SYSTEM,CLAIM_ID,CONTRACT_SOURCE_SYSTEM,CONTRAT_ID,CLAIM_TYPE,DATE_OF_LOSS,AMOUNT,CREATION_DATE",
    "Claim_SR_Europa_3,CL_68545123,Contract_SR_Europa_3,97563756,2,14.02.2021,523.21,17.01.2022 14:45",
    "Claim_SR_Europa_3,CL_962234,Contract_SR_Europa_4,408124123,1,30.01.2021,52369.0,17.01.2022 14:46",
    "Claim_SR_Europa_3,CL_895168,Contract_SR_Europa_3,13767503,,02.09.2020,98465,17.01.2022 14:45",
    "Claim_SR_Europa_3,CX_12066501,Contract_SR_Europa_3,656948536,2,04.01.2022,9000,17.01.2022 14:45",
    "Claim_SR_Europa_3,RX_9845163,Contract_SR_Europa_3,656948536,2,04.06.2015,11000,17.01.2022 14:45",
    "Claim_SR_Europa_3,CL_39904634,Contract_SR_Europa_3,656948536,2,04.11.2020,11000,17.01.2022 14:46",
    "Claim_SR_Europa_3,U_7065313,Contract_SR_Europa_3,46589516,1,29.09.2021,11000,17.01.2022 14:46",
]
CONTRACT_LINES = [
    '"SOURCE_SYSTEM,CONTRACT_ID,""CONTRACT_TYPE"",INSURED_PERIOD_FROM,INSUDRED_PERIOD_TO,CREATION_DATE"',
    '"Contract_SR_Europa_3,408124123,""Direct"",01.01.2015,01.01.2099,17.01.2022 13:42"',
    '"Contract_SR_Europa_3,46784575,""Direct"",01.01.2015,01.01.2099,17.01.2022 13:42"',
    '"Contract_SR_Europa_3,97563756,"""",01.01.2015,01.01.2099,17.01.2022 13:42"',
    '"Contract_SR_Europa_3,13767503,""Reinsurance"",01.01.2015,01.01.2099,17.01.2022 13:42"',
    '"Contract_SR_Europa_3,656948536,"""",01.01.2015,01.01.2099,17.01.2022 13:42"',
]
AS_OF = "2023-04-15T00:14:37.157Z"
SYSTEM_TIMESTAMP = dt.datetime(2023, 4, 15, 0, 14, 37, 157000)

# (contract, source id, type, direction, value, business date, creation minute, key)
GOLDEN = [
    (97563756, 68545123, "Corporate", "COINSURANCE", "523.21000", dt.date(2021, 2, 14), 45, "238cf61c3a7e1574bf12615d87697e45"),
    (408124123, 962234, "Private", "COINSURANCE", "52369.00000", dt.date(2021, 1, 30), 46, "738f8bad9d69baf14f9264f8be6d821d"),
    (13767503, 895168, "Unknown", "COINSURANCE", "98465.00000", dt.date(2020, 9, 2), 45, "01ffa3820d8f2d9421ca828a53be7449"),
    (656948536, 12066501, "Corporate", "", "9000.00000", dt.date(2022, 1, 4), 45, "3be76cd7f9646dd9d79132c46b3dd603"),
    (656948536, 9845163, "Corporate", "REINSURANCE", "11000.00000", dt.date(2015, 6, 4), 45, "96038ac921f5c5cc6405001d96760847"),
    (656948536, 39904634, "Corporate", "COINSURANCE", "11000.00000", dt.date(2020, 11, 4), 46, "572deffbf618d7c3b5f3448eb9c5c4c1"),
]


def _write_sample(folder: str) -> tuple[str, str]:
    claims, contracts = os.path.join(folder, "claim_sample.csv"), os.path.join(folder, "contract_sample.csv")
    for path, lines in ((claims, CLAIM_LINES), (contracts, CONTRACT_LINES)):
        with open(path, "wb") as fh:
            fh.write(("\ufeff" + "\r\n".join(lines)).encode("utf-8"))
    return claims, contracts


def _expected():
    return sorted(
        ("Europe 3", c, s, t, d, Decimal(v), b, dt.datetime(2022, 1, 17, 14, m), SYSTEM_TIMESTAMP, k)
        for c, s, t, d, v, b, m, k in GOLDEN
    )


def test_inferred_reader_reads_the_sample_with_its_header(spark, scratch):
    claim_path, _ = _write_sample(scratch)
    df = read_csv_inferred(spark, claim_path)
    assert df.columns == CLAIM_SCHEMA.fieldNames()
    assert df.count() == 7
    assert dict(df.dtypes)["CONTRAT_ID"] in ("int", "bigint")


def test_default_layout_gives_four_partitions_and_reads_back_exactly(spark, scratch):
    rows = [tuple(line.split(",")) for line in CLAIM_LINES[1:]]
    claims = spark.createDataFrame(rows, ",".join(f"{n} string" for n in CLAIM_SCHEMA.fieldNames())).select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in CLAIM_SCHEMA.fields]
    )
    contracts = spark.createDataFrame([(408124123,), (46784575,), (97563756,), (13767503,), (656948536,)], "CONTRACT_ID long")
    tx = build_transactions(claims, contracts, AS_OF)
    path = os.path.join(scratch, "TRANSACTIONS")
    message = write_transactions(tx, path)
    assert path in message
    top = os.listdir(path)
    assert [d for d in top if d.startswith("CONTRACT_SOURCE_SYSTEM=")] == ["CONTRACT_SOURCE_SYSTEM=Europe 3"]
    contract_dirs = os.listdir(os.path.join(path, "CONTRACT_SOURCE_SYSTEM=Europe 3"))
    assert sorted(d for d in contract_dirs if d.startswith("CONTRACT_SOURCE_SYSTEM_ID=")) == sorted(
        f"CONTRACT_SOURCE_SYSTEM_ID={c}" for c in (97563756, 408124123, 13767503, 656948536))
    back = read_transactions(spark, path)
    assert back.schema == TRANSACTION_SCHEMA
    assert sorted(tuple(r) for r in back.collect()) == _expected()


def test_declared_schema_reader_keeps_bad_lines_as_corrupt_records(spark, scratch):
    from conformer.sources.csv_files import read_csv_typed

    path = os.path.join(scratch, "claim_typed.csv")
    # The last line is corrupted on purpose for the test: a text contract id.
    with open(path, "wb") as fh:
        fh.write("\r\n".join(CLAIM_LINES + ["Claim_SR_Europa_3,CL_9,Contract_SR_Europa_3,abc,1,01.01.2021,1,x"]).encode())
    df = read_csv_typed(spark, path).cache()
    assert df.count() == 8
    bad = df.where(F.col("_corrupt_record").isNotNull()).collect()
    assert len(bad) == 1 and bad[0]._corrupt_record.startswith("Claim_SR_Europa_3,CL_9")


def test_changed_files_are_skipped_at_listing(spark, scratch):
    claim_path, contract_path = _write_sample(scratch)
    os.utime(claim_path, (0, 0))  # an old modification time for the claim file
    lines = read_feed_files(spark, scratch, modified_after="2000-01-01T00:00:00")
    assert {r.FILE_NAME for r in lines.select("FILE_NAME").distinct().collect()} == {"contract_sample.csv"}
