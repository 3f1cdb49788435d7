"""Stage the raw SIS tables into the narrow, renamed inputs of the fact build.

Each extract keeps the current school year (``yearid >= min_yearid``) where the
table has a year, projects only the columns the fact build reads, and renames
SIS names to the dashboard's. Filters and projections reach the Parquet scan.
Passing ``min_yearid=None`` keeps every year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.schemas import (
    ATTENDANCE_CODE,
    ATTENDANCE_MARKS,
    MEMBERSHIP_DAYS,
    SCHOOL_LIST,
    SCHOOL_TERMS,
    SIS_STUDENTS,
    require_columns,
)

DAILY_MODE = "ATT_ModeDaily"


def _from_year(df: DataFrame, min_yearid: int | None) -> DataFrame:
    return df if min_yearid is None else df.where(F.col("yearid") >= F.lit(min_yearid))


def extract_students(students: DataFrame) -> DataFrame:
    """Student columns the dashboard needs, every record, values unchanged."""
    require_columns(students, SIS_STUDENTS, "sis_students")
    return students.select("id", "student_number", "lastfirst", "home_room", "enroll_status")


def extract_attendance(marks: DataFrame, min_yearid: int | None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Daily marks of the current year, repeats kept; ``att_date`` becomes ``date``. ``keep`` names further columns."""
    require_columns(marks, ATTENDANCE_MARKS, "attendance_marks")
    return _from_year(marks, min_yearid).where(F.col("att_mode_code") == F.lit(DAILY_MODE)).select(
        "schoolid", "studentid", F.col("att_date").alias("date"), "attendance_codeid", "yearid", *keep
    )


def extract_att_code(codes: DataFrame, min_yearid: int | None) -> DataFrame:
    """Attendance codes of the current year, raw: no trimming or repair."""
    require_columns(codes, ATTENDANCE_CODE, "attendance_code")
    return _from_year(codes, min_yearid).select("id", "yearid", "schoolid", "att_code", "presence_status_cd")


def extract_membership(membership: DataFrame, min_yearid: int | None) -> DataFrame:
    """Membership calendar of the current year, future days and repeats kept, renamed for the fact build."""
    require_columns(membership, MEMBERSHIP_DAYS, "membership_days")
    return _from_year(membership, min_yearid).select(
        "studentid",
        "schoolid",
        F.col("calendardate").alias("date"),
        F.col("studentmembership").alias("enrolled"),
        "grade_level",
        F.col("att_calccntpresentabsent").alias("attendance"),
    )


def extract_terms(terms: DataFrame, min_yearid: int | None) -> DataFrame:
    """Terms of the current year for the quarter lookup; duplicates are left to the consumer."""
    require_columns(terms, SCHOOL_TERMS, "school_terms")
    return _from_year(terms, min_yearid).select("abbreviation", "yearid", "name", "firstday", "lastday")


def school_dimension(schools: DataFrame) -> DataFrame:
    """The configured school list as ``(schoolid, school_name, school_abbrev)``."""
    require_columns(schools, SCHOOL_LIST, "school_list")
    return schools.select("schoolid", "school_name", "school_abbrev")
