"""The hand-worked example: one school, grade 5, four students, three school days (values invented for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollcall.operators import attendance as att

D = dt.date
AS_OF = D(2019, 11, 5)
DAYS = [D(2019, 10, 31), D(2019, 11, 1), D(2019, 11, 4), D(2019, 11, 6)]
# code id per (student, day); None means no mark on that day.
MARKS = {
    (1, 0): None, (1, 1): "H", (1, 2): "true",
    (2, 0): "A", (2, 1): "", (2, 2): "X",
    (3, 0): "E", (3, 1): "S", (3, 2): "L",
    (4, 0): "D", (4, 1): "D", (4, 2): "D",
}
CODES = ["H", "true", "A", "", "X", "E", "S", "L", "D"]


@pytest.fixture(scope="module")
def example(spark):
    membership = spark.createDataFrame(
        [(s, 10, d, 1, 5, 1) for s in (1, 2, 3, 4) for d in DAYS],
        "studentid bigint, schoolid bigint, date date, enrolled int, grade_level int, attendance int",
    )
    codes = spark.createDataFrame(
        [(i + 100, 29, 10, c, None) for i, c in enumerate(CODES)],
        "id bigint, yearid int, schoolid bigint, att_code string, presence_status_cd string",
    )
    code_id = {c: i + 100 for i, c in enumerate(CODES)}
    marks = spark.createDataFrame(
        [(10, s, DAYS[d], code_id[c], 29) for (s, d), c in MARKS.items() if c is not None],
        "schoolid bigint, studentid bigint, date date, attendance_codeid bigint, yearid int",
    )
    students = spark.createDataFrame(
        [(1, 1001, "One, A", "R1", 0), (2, 1002, "Two, B", None, 0), (3, 1003, "Three, C", "R1", 2), (4, 1004, "Four, D", "R1", 0)],
        "id bigint, student_number bigint, lastfirst string, home_room string, enroll_status int",
    )
    schools = spark.createDataFrame([(10, "Example School", "EX")], "schoolid bigint, school_name string, school_abbrev string")
    terms = spark.createDataFrame(
        [
            ("Q1", 29, "Quarter 1", D(2019, 8, 19), D(2019, 10, 31)),
            ("Q1", 29, "Quarter 1", D(2019, 8, 19), D(2019, 10, 31)),
            ("Q2", 29, "Quarter 2", D(2019, 11, 1), D(2020, 1, 24)),
            ("19-20", 29, "Year", D(2019, 8, 19), D(2020, 6, 1)),
        ],
        "abbreviation string, yearid int, name string, firstday date, lastday date",
    )
    fact = att.attend_student(membership, marks, codes, students, schools, AS_OF)
    return fact, students, terms


def test_fact_rows(example):
    fact, _, _ = example
    assert fact.count() == 12
    assert fact.where(F.col("att_code") == "T").count() == 1


def _school(example, **kw):
    fact, _, terms = example
    daily = att.attend_daily(att.daily_totals(fact), att.SCHOOL_GRAIN, att.quarter_by_day(terms))
    return att.running_ada(daily, att.SCHOOL_GRAIN, **kw).orderBy("date").collect()


def test_school_grain_and_running(example):
    rows = _school(example)
    assert [(r.enrolled, r.present, r.absent) for r in rows] == [(3, 2.0, 1.0), (3, 1.5, 1.5), (3, 2.0, 1.0)]
    assert [r.week_in_year for r in rows] == [44, 44, 45]
    assert [r.week_of_date_short_label for r in rows] == ["Oct 28", "Oct 28", "Nov 04"]
    assert [r.week_in_sy for r in rows] == [1, 1, 2]
    assert [r.quarter for r in rows] == ["Q1", "Q2", "Q2"]
    assert [(r.ytd_present, r.ytd_enrolled) for r in rows] == [(2.0, 3), (3.5, 6), (5.5, 9)]
    assert [(r.cum_quarterly_present, r.cum_quarterly_enrolled) for r in rows] == [(2.0, 3), (1.5, 3), (3.5, 6)]
    assert [(r.cum_weekly_present, r.cum_weekly_enrolled) for r in rows] == [(2.0, 3), (3.5, 6), (2.0, 3)]
    assert [round(r.ytd_ada, 2) for r in rows] == [66.67, 58.33, 61.11]
    assert all(r.quarterly_ada == r.ytd_ada and r.weekly_ada == r.ytd_ada for r in rows)


def test_period_ratios(example):
    rows = _school(example, period_ratios=True)
    assert [round(r.quarterly_ada, 2) for r in rows] == [66.67, 50.0, 58.33]
    assert [round(r.weekly_ada, 2) for r in rows] == [66.67, 58.33, 66.67]


def test_last_day_only(example):
    rows = _school(example, last_day_only=True)
    assert [r.date for r in rows] == [D(2019, 11, 1), D(2019, 11, 4)]


def test_homeroom_grain_drops_missing_homeroom(example):
    fact, _, _ = example
    rows = att.daily_totals(fact, att.HOMEROOM_GRAIN).orderBy("date").collect()
    assert [(r.enrolled, r.present) for r in rows] == [(2, 2.0), (2, 0.5), (2, 2.0)]


def test_student_ranking(example):
    fact, students, _ = example
    rows = {r.student_number: r for r in att.student_ada(fact, students).collect()}
    assert set(rows) == {1001, 1002, 1004}
    assert round(rows[1002].ada, 2) == 33.33 and rows[1002].ada_rank == 1
    assert round(rows[1001].ada, 2) == 83.33 and rows[1001].ada_rank == 2
    assert rows[1004].ada is None and rows[1004].ada_rank is None


def test_missing_quarter_fails(spark, example):
    fact, _, terms = example
    only_q2 = terms.where(F.col("abbreviation") == "Q2")
    daily = att.attend_daily(att.daily_totals(fact), att.SCHOOL_GRAIN, att.quarter_by_day(only_q2))
    with pytest.raises(Exception, match="no quarter term covers"):
        daily.collect()
    lenient = att.with_quarter(att.daily_totals(fact), att.quarter_by_day(only_q2), on_missing="null")
    assert lenient.where(F.col("quarter").isNull()).count() == 1
