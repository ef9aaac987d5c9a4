"""Column expressions on hand-made values, including the feed's dirty forms."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rxmart.functions import columns as C


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_decimal_plain_numbers_only(spark):
    values = ["12", "-3.5", "+0.00005", "1.00005", "12abc", "1,200.50", "", "N/A", " 5", "1 vial", "-", None]
    got = one_col(spark, values, C.parse_decimal)
    assert got == [Decimal("12"), Decimal("-3.5"), Decimal("0.0001"), Decimal("1.0001"),
                   None, None, None, None, None, None, None, None]


@pytest.mark.parametrize("label,expected", [
    ("July.2024", dt.date(2024, 7, 1)),
    ("Jul.2024", dt.date(2024, 7, 1)),
    ("Sept.2024", dt.date(2024, 9, 1)),
    ("july.2024", dt.date(2024, 7, 1)),
    ("JULY.2024", dt.date(2024, 7, 1)),
    ("July-2024", dt.date(2024, 7, 1)),
    ("July.2024 ", dt.date(2024, 7, 1)),
    ("Feburary.2016", dt.date(2016, 2, 1)),
    ("Oct.2024", dt.date(2024, 10, 1)),
    ("May.2015", dt.date(2015, 5, 1)),
    ("Q3.24", None),
    ("Jul.24", None),
    ("Smarch.2024", None),
    ("month_year", None),
    ("Ju.2024", None),
    (None, None),
])
def test_parse_period(spark, label, expected):
    assert one_col(spark, [label], C.parse_period) == [expected]


@pytest.mark.parametrize("text,expected", [
    ("1/5/69", dt.date(2069, 1, 5)),
    ("1/5/70", dt.date(1970, 1, 5)),
    ("3/14/98", dt.date(1998, 3, 14)),
    ("01/05/24", dt.date(2024, 1, 5)),
    ("1/27/2023", dt.date(2023, 1, 27)),
    ("2/30/24", None),
    ("13/1/19", None),
    ("0/0/00", None),
    ("", None),
    ("TBD", None),
    (" 1/5/24", None),
])
def test_parse_effect_date(spark, text, expected):
    assert one_col(spark, [text], C.parse_effect_date) == [expected]


def test_quarter_keys_round_trip(spark):
    df = spark.createDataFrame([(dt.date(2024, 11, 1),), (dt.date(2015, 1, 1),)], "d date")
    rows = df.select(
        C.quarter_label("d").alias("q"), C.quarter_index("d").alias("i"), C.quarter_start("d").alias("s")
    ).select("q", "i", "s", C.quarter_label_to_index("q").alias("i2"), C.quarter_label_to_start("q").alias("s2")).collect()
    assert [(r.q, r.i, r.s) for r in rows] == [("Q42024", 2024 * 4 + 3, dt.date(2024, 10, 1)),
                                             ("Q12015", 2015 * 4, dt.date(2015, 1, 1))]
    assert all(r.i == r.i2 and r.s == r.s2 for r in rows)


def test_unit_price_and_asp(spark):
    rows = [
        (Decimal("100"), Decimal("10"), None, Decimal("10.60")),
        (Decimal("70"), Decimal("0"), Decimal("0"), Decimal("11.00")),
        (None, Decimal("3"), Decimal("12"), None),
        (Decimal("10"), Decimal("3"), None, Decimal("0")),
    ]
    df = spark.createDataFrame(rows, "pkg decimal(18,4), units decimal(18,4), o decimal(18,4), lim decimal(18,4)")
    got = df.select(C.unit_price("pkg", "units").alias("u"), C.derived_asp("o", "lim").alias("a")).collect()
    assert [(r.u, r.a) for r in got] == [
        (Decimal("10.0000"), Decimal("10.0000")),
        (None, Decimal("10.3774")),
        (None, Decimal("12.0000")),
        (Decimal("3.3333"), None),
    ]


def test_listed_asp_keeps_zero(spark):
    df = spark.createDataFrame([(None, Decimal("0")), (Decimal("0"), Decimal("2.5")), (Decimal("4"), None)],
                               "o decimal(18,4), asp decimal(18,4)")
    assert [r[0] for r in df.select(C.listed_asp("o", "asp")).collect()] == [
        Decimal("0.0000"), Decimal("2.5000"), Decimal("4.0000")]


def test_change_ratio_and_labels(spark):
    df = spark.createDataFrame(
        [(Decimal("10.3774"), Decimal("10.00"), None), (Decimal("5"), Decimal("0"), "Alpha"),
         (Decimal("5000000"), Decimal("1"), "Beta")],
        "cur decimal(18,4), prev decimal(18,4), name string")
    got = df.select(
        C.price_change("cur", "prev").alias("pct"), C.safe_ratio("cur", "prev").alias("r"),
        C.drug_label_live(F.lit("J0001"), "name").alias("live"), C.drug_label_legacy(F.lit("J0001"), "name").alias("leg"),
    ).collect()
    assert got[0].pct == Decimal("3.7740") and got[0].live is None and got[0].leg is None
    assert got[1].pct is None and got[1].r is None and got[1].live == "Alpha (J0001)"
    assert got[2].r is None and got[2].leg == "J0001 - Beta"


def test_na_text_rounds_once(spark):
    df = spark.createDataFrame([(Decimal("1.00495"),), (Decimal("10.3774"),), (None,), (Decimal("0"),)],
                               "m decimal(19,5)")
    assert [r[0] for r in df.select(C.na_text("m")).collect()] == ["1.00", "10.38", "NA", "0.00"]
    back = spark.createDataFrame([("10.38",), ("NA",), ("0.00",), ("x",)], "t string")
    assert [r[0] for r in back.select(C.from_na_text("t")).collect()] == [Decimal("10.38"), None, Decimal("0.00"), None]


def test_last_price_change_sentinel(spark):
    df = spark.createDataFrame([(None, None), (dt.date(2020, 1, 1), None), (dt.date(2020, 1, 1), dt.date(2021, 5, 2))],
                               "w date, a date")
    assert [r[0] for r in df.select(C.last_price_change("w", "a")).collect()] == [
        dt.date(1900, 1, 1), dt.date(2020, 1, 1), dt.date(2021, 5, 2)]


def test_valid_month_label(spark):
    rows = [("J1", "July.2024"), ("J1", "July.2024 "), ("J1", "July-2024"), ("J1", "Q3.24"), ("J1", "Jul.24"),
            ("J1", "month_year"), (None, "July.2024"), ("J1", None), ("J1", "Jul.2024")]
    df = spark.createDataFrame(rows, "c string, m string")
    got = [r[0] for r in df.select(C.valid_month_label("c", "m")).collect()]
    assert [bool(x) for x in got] == [True, True, False, False, False, False, False, False, True]
