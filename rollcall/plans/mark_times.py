"""Jobs that look at when attendance marks were entered: late corrections and how fresh the marts are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import DEFAULT_AS_OF, dataset_key, job_dir, year_id_for
from rollcall.functions.codes import enrolled_of, present_of
from rollcall.functions.rates import ada
from rollcall.operators import attendance as att
from rollcall.operators import extracts as ex
from rollcall.operators.joins import broadcast_fixed
from rollcall.plans.dashboard import MART_NAMES, build_marts, load_inputs
from rollcall.sinks.files import replace_table
from rollcall.sources.tables import read_table

_ENTERED = ("transaction_date",)
_DAY_MICROS = 86_400_000_000


def _timed_marks(spark: SparkSession, base_dir: str, as_of: dt.date) -> DataFrame:
    return ex.extract_attendance(read_table(spark, base_dir, "attendance_marks"), year_id_for(as_of), _ENTERED)


def restated_days(membership: DataFrame, marks: DataFrame, schools: DataFrame) -> DataFrame:
    """Daily school totals from the marks entered by the end of each day (UTC), and from all marks.

    ``marks`` are coded marks with their ``transaction_date``. They are summed
    per student-day before they meet the calendar, so both views come from one
    join. A student-day without a mark that counts is one enrolled, present day.
    """
    on_time = F.unix_micros(F.col("transaction_date").cast("timestamp")) < (F.unix_date("date") + 1).cast("long") * _DAY_MICROS
    enrolled, present = enrolled_of(F.col("att_code")), present_of(F.col("att_code"))
    days = marks.groupBy("studentid", "date").agg(
        F.sum(F.when(on_time, enrolled)).alias("e_then"),
        F.sum(F.when(on_time, present)).alias("p_then"),
        F.sum(enrolled).alias("e_now"),
        F.sum(present).alias("p_now"),
    )
    spine = membership.select("studentid", "schoolid", "date").join(
        broadcast_fixed(schools.select("schoolid", "school_abbrev")), "schoolid"
    )
    sums = [
        F.sum(F.coalesce(source, F.lit(1))).cast(kind).alias(name)
        for source, kind, name in (
            ("e_then", "long", "enrolled_then"), ("p_then", "double", "present_then"),
            ("e_now", "long", "enrolled_now"), ("p_now", "double", "present_now"),
        )
    ]
    totals = spine.join(days, ["studentid", "date"], "left").groupBy("date", "school_abbrev").agg(*sums)
    return totals.select(
        "date", "school_abbrev",
        "enrolled_then", "present_then", ada(F.col("present_then"), F.col("enrolled_then")).alias("ada_then"),
        "enrolled_now", "present_now", ada(F.col("present_now"), F.col("enrolled_now")).alias("ada_now"),
        ((F.col("enrolled_then") != F.col("enrolled_now")) | (F.col("present_then") != F.col("present_now"))).alias("restated"),
    )


def attendance_restatements(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each school day's attendance as known at its end next to what is known now."""
    inputs = load_inputs(spark, base_dir, as_of)
    marks = att.coded_marks(_timed_marks(spark, base_dir, as_of), inputs.codes, keep=_ENTERED)
    return restated_days(inputs.membership.where(F.col("date") <= F.lit(as_of)), marks, inputs.schools)


#: What identifies a row of each mart; the fact itself is read as it is.
_MART_KEYS = {
    "attend_date_school": ("date", *att.SCHOOL_GRAIN),
    "attend_date_school_grade": ("date", *att.GRADE_GRAIN),
    "attend_date_grade_hr": ("date", *att.HOMEROOM_GRAIN),
    "ada_weekly_school": ("date", *att.SCHOOL_GRAIN),
    "ada_weekly_school_grade": ("date", *att.GRADE_GRAIN),
    "ada_weekly_grade_hr": ("date", *att.HOMEROOM_GRAIN),
    "attend_student_ytd": att.STUDENT_KEYS,
}


def mart_freshness(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rows of each dashboard mart and when the newest mark that it reflects was entered.

    The fact is written once with each mark's time. A mart reflects the marks
    of the fact rows that share the key of one of its rows.
    """
    inputs = load_inputs(spark, base_dir, as_of)
    timed = att.attend_student(
        inputs.membership, _timed_marks(spark, base_dir, as_of), inputs.codes, inputs.students, inputs.schools, as_of, keep=_ENTERED
    )
    path = job_dir(spark, "mart_freshness", dataset_key(base_dir))
    replace_table(timed, path)
    fact = spark.read.schema(timed.schema).parquet(path)
    marts, out = build_marts(inputs, fact.drop(*_ENTERED)), None
    for name in MART_NAMES:
        rows = fact
        if keys := _MART_KEYS.get(name):
            newest = fact.groupBy(*keys).agg(F.max("transaction_date").alias("transaction_date"))
            rows = marts[name].select(*keys).join(newest, list(keys), "left")
        one = rows.agg(F.count(F.lit(1)).alias("rows"), F.max("transaction_date").alias("newest_mark_at")).select(
            F.lit(name).alias("mart"), F.lit(as_of).alias("as_of"), "rows", "newest_mark_at"
        )
        out = one if out is None else out.union(one)
    return out
