import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.functions import parse_day_first_date, parse_money, valid_rating


def test_day_first_dates(spark):
    texts = ["05-11-2024", "5/11/2024", "31-02-2024", "n/a", "2024-11-05", "29.02.2024",
             "29.02.2023", "1-1-2024", "05-11/2024", "", None, "TBD", " 05-11-2024"]
    rows = spark.createDataFrame([(t,) for t in texts], "s string") \
        .select(parse_day_first_date("s").alias("d")).collect()
    got = [r.d for r in rows]
    assert got == [dt.date(2024, 11, 5), dt.date(2024, 11, 5), None, None, None,
                   dt.date(2024, 2, 29), None, dt.date(2024, 1, 1), None, None, None, None, None]


def test_money(spark):
    texts = ["1234.50", "1234", "-12.5", "n/a", "", "--", "1.234,50", "12 34", None, "0.999", "7."]
    rows = spark.createDataFrame([(t,) for t in texts], "s string") \
        .select(parse_money("s").alias("m")).collect()
    assert [r.m for r in rows] == [Decimal("1234.50"), Decimal("1234.00"), Decimal("-12.50"),
                                   None, None, None, None, None, None, None, None]


def test_rating(spark):
    rows = spark.createDataFrame([(r,) for r in [0, 1, 5, 6, 10, None]], "r int") \
        .select(valid_rating(F.col("r")).alias("v")).collect()
    assert [r.v for r in rows] == [None, 1, 5, None, None, None]
