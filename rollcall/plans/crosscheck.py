"""Cross-system checks between the SIS and the behaviour platform."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import DEFAULT_AS_OF, year_id_for
from rollcall.operators import extracts as ex
from rollcall.operators import quality
from rollcall.operators.attendance import coded_marks
from rollcall.plans.tenant_ingest import HISTORY_START, tenant_daily_attendance
from rollcall.sources.tables import read_table


def daily_code_reconciliation(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Student-days from the platform's first loaded day to ``as_of`` whose daily codes differ between systems.

    SIS side: current-year daily marks with their (repaired) code, keyed by the
    student number of the marked record. Platform side: the published
    daily-attendance entries, keyed by ``StudentSchoolID`` read as a number.
    """
    y = year_id_for(as_of)
    marks = ex.extract_attendance(read_table(spark, base_dir, "attendance_marks"), y)
    codes = ex.extract_att_code(read_table(spark, base_dir, "attendance_code"), y)
    sis = coded_marks(marks, codes).withColumnRenamed("att_code", "code")
    students = read_table(spark, base_dir, "sis_students").select(F.col("id").alias("studentid"), "student_number")
    sis = sis.join(students, "studentid", "inner").select("student_number", "date", "code")
    platform = tenant_daily_attendance(spark, base_dir).select(
        F.col("student_school_id").try_cast("bigint").alias("student_number"),
        F.col("attendance_date").alias("date"),
        "code",
    )
    in_window = F.col("date").between(F.lit(HISTORY_START), F.lit(as_of))
    return quality.daily_code_reconciliation(sis.where(in_window), platform.where(in_window))
