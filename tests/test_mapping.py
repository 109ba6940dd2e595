"""Column mappings on hand-built edge cases, including ones the feeds rarely show."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from conformer.functions import mapping as M


def _map(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[1] for r in df.select(df.columns[0], expr).collect()]


def test_source_system_id(spark):
    ids = ["A_1B_2", "CL_007", "CLX_5", "CL_12345678901", "CL_9999999999", "cl_12", "CL12", "CL_", " CL_1",
           "CL_RE_42", "ŠK_12", "CL_12ü", "CL_-5", "CL_+7", "CL_2147483647", "CL_2147483648", None]
    got = _map(spark, ids, "c string", M.source_system_id("c"))
    assert got == [12, 7, 5, 1234567890, None, None, None, None, 1, 42, None, None, -5, 7, 2147483647, None, None]


def test_transaction_type_and_direction(spark):
    assert _map(spark, [2, 1, 0, 3, None], "t int", M.transaction_type("t")) == [
        "Corporate", "Private", "Unknown", "Unknown", "Unknown"]
    ids = ["CL_1", "CLX_5", "CL12", "RX_1", "cl_12", " CL_1", "CX_1", "U_1", "RL_1"]
    assert _map(spark, ids, "c string", M.transaction_direction("c")) == [
        "COINSURANCE", "COINSURANCE", "COINSURANCE", "REINSURANCE", "", "", "", "", ""]


def test_business_date_is_strict(spark):
    texts = ["14.02.2021", "31.02.2021", "1.2.2021", "2021-02-01", "01.02.2021 10:00", "", None, " 01.02.2021",
             "29.02.2020", "29.02.2021"]
    got = _map(spark, texts, "d string", M.business_date("d"))
    assert got == [dt.date(2021, 2, 14), None, None, None, None, None, None, None, dt.date(2020, 2, 29), None]


def test_creation_timestamp_is_utc_whatever_the_session_zone(spark):
    texts = ["17.01.2022 14:45", "01.02.2021", "31.02.2021 10:00", "01.02.2021 24:00", "2021-02-01 10:00", None]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        micros = [r[0] for r in df.select(F.unix_micros(M.utc_timestamp("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    expected = int(dt.datetime(2022, 1, 17, 14, 45, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert micros == [expected, None, None, None, None, None]


def test_conformed_value_rounds_half_away_from_zero(spark):
    amounts = [1.000005, 88.4, -2.000005, 523.21, float("nan"), float("inf"), 1e11, 99999999999.99998, -1e11, None, 0.1 + 0.2]
    got = _map(spark, amounts, "a double", M.conformed_value("a"))
    assert got == [Decimal("1.00001"), Decimal("88.40000"), Decimal("-2.00001"), Decimal("523.21000"), None, None,
                   None, Decimal("99999999999.99998"), None, None, Decimal("0.30000")]


def test_conformed_value_matches_shortest_text_rounding_on_every_feed_amount(spark, sf01):
    from decimal import ROUND_HALF_UP

    from conformer.sources.tables import read_claims

    rows = read_claims(spark, sf01).select("AMOUNT", M.conformed_value("AMOUNT").alias("v")).distinct().collect()
    for r in rows:
        a = r.AMOUNT
        if a is None or a != a or a in (float("inf"), float("-inf")):
            assert r.v is None
            continue
        q = Decimal(repr(a)).quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP)
        assert r.v == (q if abs(q) < Decimal(10) ** 11 else None), a
