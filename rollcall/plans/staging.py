"""Stage the results of SQL statements with bound values over the raw tables, and sum up staged files."""

from __future__ import annotations

from dataclasses import dataclass, field
from string import Formatter
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import dataset_key, job_dir, ship_package
from rollcall.sinks import arrow_ipc
from rollcall.sinks.files import count_rows, replace_table
from rollcall.sources.tables import read_table


@dataclass(frozen=True)
class Statement:
    """SQL text that names raw tables in braces and parameters after a colon, with their values."""

    name: str
    text: str
    values: dict[str, Any] = field(default_factory=dict)


_YEAR = {"year": 33}
DASHBOARD_STATEMENTS = (
    Statement("students", "SELECT id, student_number, lastfirst, home_room, enroll_status FROM {sis_students}"),
    Statement(
        "attendance",
        """SELECT schoolid, studentid, att_date AS date, attendance_codeid, yearid FROM {attendance_marks}
        WHERE yearid >= :year AND att_mode_code = :mode""",
        _YEAR | {"mode": "ATT_ModeDaily"},
    ),
    Statement("att_code", "SELECT id, yearid, schoolid, att_code, presence_status_cd FROM {attendance_code} WHERE yearid >= :year", _YEAR),
    Statement(
        "membership",
        """SELECT studentid, schoolid, calendardate AS date, studentmembership AS enrolled, grade_level,
        att_calccntpresentabsent AS attendance FROM {membership_days} WHERE yearid >= :year""",
        _YEAR,
    ),
    Statement("terms", "SELECT abbreviation, yearid, name, firstday, lastday FROM {school_terms} WHERE yearid >= :year", _YEAR),
    Statement("students_named", "SELECT id, student_number, lastfirst FROM {sis_students} WHERE last_name = :name", {"name": "O'Connell"}),
)


def run_statement(spark: SparkSession, base_dir: str, statement: Statement) -> DataFrame:
    """The statement's result; values are bound by Spark and never read as SQL."""
    tables = {name: read_table(spark, base_dir, name) for _, name, _, _ in Formatter().parse(statement.text) if name}
    return spark.sql(statement.text, args=statement.values, **tables)


def stage_sql_results(spark: SparkSession, base_dir: str, statements: tuple[Statement, ...] = DASHBOARD_STATEMENTS) -> DataFrame:
    """Write each statement's result as a table under its name, replacing the one before; returns names, columns and row counts."""
    root, staged = job_dir(spark, "staged_sql", dataset_key(base_dir)), []
    for statement in statements:
        result = run_statement(spark, base_dir, statement)
        replace_table(result, f"{root}/{statement.name}")
        staged.append((statement.name, result.columns, count_rows(spark.read.parquet(f"{root}/{statement.name}"))))
    return spark.createDataFrame(staged, "name string, columns array<string>, rows bigint")


def file_summary(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Type and number of values of every column of Arrow (Feather) files, given by name and path; any program may have written them."""
    ship_package(spark)
    arrow_ipc.register(spark)
    out = spark.createDataFrame([], "file_name string, position int, column_name string, type string, rows bigint, filled bigint")
    for name, path in files.items():
        table = spark.read.format(arrow_ipc.FORMAT_NAME).load(path)
        columns = [
            F.struct(F.lit(k).alias("position"), F.lit(c).alias("column_name"), F.lit(kind.upper()).alias("type"), F.count(F.col(f"`{c}`")).alias("filled"))
            for k, (c, kind) in enumerate(table.dtypes, start=1)
        ]
        counted = table.agg(F.count("*").alias("rows"), F.array(*columns).alias("columns")).select("rows", F.inline("columns"))
        out = out.unionByName(counted.withColumn("file_name", F.lit(name)))
    return out
