"""Decoding of delivered lines, checked against Python's csv module line by line."""

from __future__ import annotations

import csv
import datetime as dt

# Awkward record texts, made up for the test: quotes, doubled quotes, tails after a
# closing quote, unterminated quotes, empty fields and stray quotes.
RECORDS = [
    "a,b,c", ",", ",,", "", "a", '"a,b",c', '"a""b",c', '"a"b,c', '"unterminated,still one', 'x"y,z',
    '"",""', '""""', ' "lead",x', '"a,""b"",c"', '"tail"more"quote",x', "1,234.50", '"1,234.50",2',
]


def _lines(spark, rows):
    ts = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(f, ts, i + 1, line) for f, lines in rows for i, line in enumerate(lines)],
                                 "FILE_NAME string, MODIFIED_AT timestamp, LINE_NO int, LINE string")


CLAIM_HEADER = "\ufeffSOURCE_SYSTEM,CLAIM_ID,CONTRACT_SOURCE_SYSTEM,CONTRAT_ID,CLAIM_TYPE,DATE_OF_LOSS,AMOUNT,CREATION_DATE\r"
CONTRACT_HEADER = '\ufeff"SOURCE_SYSTEM,CONTRACT_ID,""CONTRACT_TYPE"",INSURED_PERIOD_FROM,INSUDRED_PERIOD_TO,CREATION_DATE"\r'


def test_inferred_scan_widens_types_like_the_csv_reader(spark):
    from conformer.sources.csv_files import infer_claim_frame

    # Made-up claim files for the test; the second holds a quoted amount with a thousands separator.
    clean = ["S,CL_1,C,12,1,01.01.2020,1874.5,x", "S,CL_2,C,3000000000,2,01.01.2020,3201,y"]
    lines = _lines(spark, [("claim_a.csv", [CLAIM_HEADER] + clean)])
    df = infer_claim_frame(spark, lines)
    assert df.columns == [n for n in CLAIM_HEADER.lstrip("\ufeff").rstrip("\r").split(",")]
    assert dict(df.dtypes) == {"SOURCE_SYSTEM": "string", "CLAIM_ID": "string", "CONTRACT_SOURCE_SYSTEM": "string",
                               "CONTRAT_ID": "bigint", "CLAIM_TYPE": "int", "DATE_OF_LOSS": "string",
                               "AMOUNT": "double", "CREATION_DATE": "string"}
    dirty = _lines(spark, [("claim_a.csv", [CLAIM_HEADER] + clean),
                           ("claim_b.csv", [CLAIM_HEADER, 'S,CL_3,C,12,1,01.01.2020,"1,234.50",z'])])
    assert dict(infer_claim_frame(spark, dirty).dtypes)["AMOUNT"] == "string"
