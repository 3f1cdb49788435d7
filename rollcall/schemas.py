"""Column contracts of the raw tables the jobs read.

Each entry lists the columns a job relies on. :func:`require_columns` checks
them when a plan is built, so a missing column fails before any data moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

SIS_STUDENTS = ("id", "student_number", "lastfirst", "home_room", "enroll_status")
ATTENDANCE_MARKS = ("schoolid", "studentid", "att_date", "attendance_codeid", "yearid", "att_mode_code")
ATTENDANCE_CODE = ("id", "yearid", "schoolid", "att_code", "presence_status_cd")
MEMBERSHIP_DAYS = (
    "studentid",
    "schoolid",
    "calendardate",
    "studentmembership",
    "grade_level",
    "att_calccntpresentabsent",
    "yearid",
)
SCHOOL_TERMS = ("abbreviation", "yearid", "name", "firstday", "lastday")
SCHOOL_LIST = ("schoolid", "school_name", "school_abbrev")

MARK_COLUMNS = (
    "id",
    "studentid",
    "schoolid",
    "att_date",
    "attendance_codeid",
    "yearid",
    "att_mode_code",
    "periodid",
    "ccid",
    "att_comment",
    "transaction_date",
    "whomodifiedid",
)


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job needs."""


def require_columns(df: DataFrame, columns, name: str = "input") -> DataFrame:
    """Return ``df`` unchanged if it has every column in ``columns``; raise otherwise."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{name} lacks required columns: {missing}")
    return df
