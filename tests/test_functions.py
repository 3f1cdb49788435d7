"""Calendar, code-policy and rate functions on hand-picked values, edges included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollcall.functions import calendar as cal
from rollcall.functions.codes import absent_of, enrolled_of, present_of, repair_code
from rollcall.functions.rates import ada, ratio, threshold_flag


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "day,long,short,first",
    [
        (dt.date(2023, 6, 30), "2022-2023", "22-23", 2022),
        (dt.date(2023, 7, 1), "2023-2024", "23-24", 2023),
        (dt.date(2000, 3, 1), "1999-2000", "99-00", 1999),
        (dt.date(2009, 1, 15), "2008-2009", "08-09", 2008),
    ],
)
def test_school_year(spark, day, long, short, first):
    d = F.col("d")
    assert one(spark, cal.school_year(d, "long"), day, "d date") == long
    assert one(spark, cal.school_year(d, "short"), day, "d date") == short
    assert one(spark, cal.school_year(d, "first_year"), day, "d date") == first
    assert one(spark, cal.school_year(d, "second_year"), day, "d date") == first + 1


def test_unknown_format_raises():
    with pytest.raises(ValueError):
        cal.school_year(F.col("d"), "medium")


def test_term_and_year_ids(spark):
    assert one(spark, cal.term_id(F.col("y")), 2019, "y int") == 2900
    assert one(spark, cal.year_id(F.col("t")), 2904, "t int") == 29
    assert one(spark, cal.year_id(F.col("t")), -2904, "t int") == -29


def test_weeks(spark):
    assert one(spark, cal.week_start(F.col("d")), dt.date(2019, 11, 3), "d date") == dt.date(2019, 10, 28)
    assert one(spark, cal.iso_week(F.col("d")), dt.date(2019, 12, 30), "d date") == 1
    assert one(spark, cal.week_label(F.col("d")), dt.date(2019, 9, 2), "d date") == "Sep 02"


def test_date_spine(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 30), dt.date(2024, 2, 2)), (dt.date(2024, 2, 2), dt.date(2024, 1, 30))], "s date, e date")
    sizes = [r["n"] for r in df.select(F.size(cal.date_spine(F.col("s"), F.col("e"))).alias("n")).collect()]
    assert sizes == [4, 0]


@pytest.mark.parametrize(
    "code,enrolled,present",
    [
        (None, 1, 1.0), ("", 1, 1.0), ("T", 1, 1.0), ("true", 1, 1.0), ("E", 1, 1.0), ("I", 1, 1.0), ("L", 1, 1.0),
        ("H", 1, 0.5), ("A", 1, 0.0), ("S", 1, 0.0), ("D", 0, 0.0), ("a", 1, 0.0), ("A ", 1, 0.0), ("X", 1, 0.0),
    ],
)
def test_code_policy(spark, code, enrolled, present):
    c = repair_code(F.col("c"))
    df = spark.createDataFrame([(code,)], "c string").select(
        enrolled_of(c).alias("e"), present_of(c).alias("p")
    ).select("e", "p", absent_of(F.col("p"), F.col("e")).alias("a"))
    r = df.first()
    assert (r.e, r.p, r.a) == (enrolled, present, (1 - present) * enrolled)
    assert r.p + r.a == r.e


def test_rates_and_flags(spark):
    df = spark.createDataFrame([(19.0, 20), (0.0, 0), (None, 5)], "p double, e long")
    rows = df.select(
        ada(F.col("p"), F.col("e")).alias("ada"), threshold_flag(ratio(F.col("p"), F.col("e")), 95).alias("f")
    ).collect()
    assert rows[0].ada == 95.0 and rows[0].f is True
    assert rows[1].ada is None and rows[1].f is False
    assert rows[2].ada is None and rows[2].f is False
