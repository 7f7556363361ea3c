"""Column expressions on literal edge cases."""

import datetime as dt
import decimal
import hashlib

import pytest
from pyspark.sql import functions as F

from pricetide.functions.exprs import (cents, csv_fields, first_match, iso_utc_timestamp, plain_decimal,
                                       pricegroup, region_rank, row_text, strict_date)
from pricetide.schemas import PRICE_GROUP_HASH_FIELDS


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("0.125", "0.13"), ("-0.125", "-0.13"), ("0.0049", "0.00"), ("0.5260000000", "0.53"), ("12", "12.00"),
])
def test_cents_round_half_away_from_zero(spark, text, expected):
    assert one(spark, cents(F.col("v")), text) == decimal.Decimal(expected)


@pytest.mark.parametrize("text,expected", [
    ("0.182000", "0.18200"), ("1.2345650", "1.23457"), ("-0.000005", "-0.00001"), ("7", "7.00000"),
    ("5E-7", None), ("0,5260000000", None), ("N/A", None), ("n/a", None), ("", None), (" 1.0", None),
    ("1.", None), (None, None),
])
def test_plain_decimal_is_strict(spark, text, expected):
    got = one(spark, plain_decimal(F.col("v"), 19, 5), text)
    assert got == (decimal.Decimal(expected) if expected else None)


@pytest.mark.parametrize("text,expected", [
    ("2026-02-28", dt.date(2026, 2, 28)), ("2026-02-30", None), ("2026-2-3", None), ("", None),
    ("2026-02-28 ", None), (None, None),
])
def test_strict_date(spark, text, expected):
    assert one(spark, strict_date(F.col("v")), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2026-08-01T10:15:00.000Z", dt.datetime(2026, 8, 1, 10, 15)),
    ("2026-08-01T10:15:00+00:00", dt.datetime(2026, 8, 1, 10, 15)),
    ("2026-08-01T10:15:00.123456Z", dt.datetime(2026, 8, 1, 10, 15, 0, 123456)),
    ("2026-08-01T10:15:00+02:00", None), ("2026-08-01 10:15:00", None), ("garbage", None), (None, None),
])
def test_iso_utc_timestamp(spark, text, expected):
    assert one(spark, iso_utc_timestamp(F.col("v")), text) == expected


def test_csv_fields_handles_quotes_commas_and_empty_fields(spark):
    # Made-up CSV line for the test: quoted comma, doubled quote, empty quoted and unquoted fields.
    line = '"a","b,c","say ""hi""","",,"back\\slash"'
    assert one(spark, csv_fields(F.col("v")), line) == ["a", "b,c", 'say "hi"', "", "", "back\\slash"]
    assert one(spark, F.size(csv_fields(F.col("v"))), "") == 1


def _record_text(values):
    out = []
    for v in values:
        if v is None:
            out.append("")
        elif v == "" or any(ch in v for ch in '",\\()') or any(ch.isspace() for ch in v):
            out.append('"' + v.replace("\\", "\\\\").replace('"', '""') + '"')
        else:
            out.append(v)
    return "(" + ",".join(out) + ")"


@pytest.mark.parametrize("values", [
    ["g4x.xlarge", "Dedicated", "RHEL", "No License required", "No Upfront", "standard", "No Upfront", "1yr"],
    ["g4x.xlarge", None, "RHEL", "", "x", "a,b", "x", "1 yr"],
    ["p3(v)", 'q"t', "back\\s", "tab\there", "", None, "", "3yr"],
])
def test_row_text_and_pricegroup(spark, values):
    cols = [f"c{i}" for i in range(8)]
    df = spark.createDataFrame([tuple(values)], ", ".join(f"{c} string" for c in cols))
    assert df.select(row_text(*cols)).first()[0] == _record_text(values)
    renamed = df.toDF(*PRICE_GROUP_HASH_FIELDS[:6], "dup_purchase", PRICE_GROUP_HASH_FIELDS[7])
    expected = [values[i] for i in range(8)]
    expected[6] = values[4]  # the key hashes purchase_option twice
    got = renamed.select(pricegroup()).first()[0]
    assert got == hashlib.md5(_record_text(expected).encode()).hexdigest()


def test_null_and_empty_hash_differently(spark):
    df = spark.createDataFrame([(None,), ("",)], "v string")
    texts = [r[0] for r in df.select(row_text("v")).collect()]
    assert texts == ["()", '("")']


@pytest.mark.parametrize("text,expected", [
    ("RHEL with SQL Server", "SQL"), ("sql first then SQL", "sql"), ("Windows Sql", None), (None, None),
])
def test_first_sql_match(spark, text, expected):
    assert one(spark, first_match(F.col("v"), "(sql|SQL)"), text) == expected


def test_region_rank_orders_fetch_regions(spark):
    df = spark.createDataFrame([("us-west-2",), ("us-east-1",), ("eu-west-1",), ("us-east-2",)], "region string")
    got = dict(df.select("region", region_rank()).collect())
    assert got == {"us-east-1": 1, "us-east-2": 2, "us-west-2": 4, "eu-west-1": 5}


def test_csv_fields_handle_very_long_fields(spark):
    # Made-up line for the test with one 200,000-character quoted field.
    line = '"a","' + "x" * 200_000 + '","b ""q"""'
    got = one(spark, csv_fields(F.col("v")), line)
    assert [len(v) for v in got] == [1, 200_000, 5] and got[2] == 'b "q"'
