"""Assessment export jobs over downloaded archives (``assessment_archives``).

Each download is a ZIP of five CSV tables for one term. The job keeps, per
account and term, the latest good download, and files each table under the
term named inside the archive, replacing only the terms just loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import DEFAULT_AS_OF, job_dir, ship_package
from rollcall.config import dataset_key
from rollcall.sources import archives as ar
from rollcall.sources.tables import read_table


class Unpacked:
    """Archives with their members listed and terms resolved; members are unpacked when rows are asked for."""

    def __init__(self, spark: SparkSession, base_dir: str):
        ship_package(spark)
        self.archives = ar.list_members(read_table(spark, base_dir, "assessment_archives"))
        self.terms = ar.archive_terms(self.archives)

    def kept_rows(self, tables=None) -> DataFrame:
        kept = self.archives.join(self.terms.where("kept").select("archive_id"), "archive_id", "left_semi")
        return ar.kept_rows(ar.parse_members(kept, tables), self.terms)


def archive_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term of each good download, and whether it is the kept download of its account and term."""
    return Unpacked(spark, base_dir).terms


def archive_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data rows per good download and CSV file."""
    u = Unpacked(spark, base_dir)
    return ar.row_counts(ar.parse_members(u.archives), u.terms)


def _table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return ar.table_rows(Unpacked(spark, base_dir).kept_rows([table]), table)


def assessment_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """AssessmentResults rows of the kept downloads."""
    return _table(spark, base_dir, "AssessmentResults")


def students_by_school(spark: SparkSession, base_dir: str) -> DataFrame:
    """StudentsBySchool rows of the kept downloads."""
    return _table(spark, base_dir, "StudentsBySchool")


def program_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """ProgramAssignments rows of the kept downloads."""
    return _table(spark, base_dir, "ProgramAssignments")


def class_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """ClassAssignments rows of the kept downloads."""
    return _table(spark, base_dir, "ClassAssignments")


def accommodation_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """AccommodationAssignment rows of the kept downloads."""
    return _table(spark, base_dir, "AccommodationAssignment")


#: Keep outer blanks, and write quotes the way CSV readers expect them.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def ingest_assessments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole assessment job: unpack, file each table by term as CSV with header, replace only loaded terms.

    Downloads that cannot be filed go to a side table. A term whose kept
    downloads have no rows for a table is left with the header alone. The unpacked rows are written once
    and re-read, so the five table writes do not unzip again. Returns the rows
    of the kept archives as ``(table, term_slug, account, archive_id, row_no, fields)``.
    """
    from rollcall.sinks.files import empty_partitions, replace_partitions, replace_table

    u = Unpacked(spark, base_dir)
    root = job_dir(spark, "assessments", dataset_key(base_dir))
    replace_table(ar.failed_downloads(u.archives), f"{root}/failed_downloads")
    replace_table(u.kept_rows(), f"{root}/work/kept_rows")
    kept = spark.read.parquet(f"{root}/work/kept_rows")
    replace_table(u.terms, f"{root}/terms")
    loaded = spark.read.parquet(f"{root}/terms").where("kept").select("term_slug")

    def publish(table: str) -> None:
        t = ar.table_rows(kept, table)
        path = f"{root}/tables/{table}"
        replace_partitions(t, path, ["term_slug"], fmt="csv", header="true", **EXACT_TEXT)
        header = ",".join(c for c in t.columns if c != "term_slug")
        empty_partitions(loaded.join(t, "term_slug", "left_anti"), path, header)

    # The five table writes read the same work table and are submitted together.
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(ar.TABLE_COLUMNS)) as pool:
        list(pool.map(publish, ar.TABLE_COLUMNS))
    return kept


def assessment_scores_by_school(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result counts and mean scores per term, school and subject."""
    return ar.scores_by_school(assessment_results(spark, base_dir))


def class_assessment_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each class's students grew per subject from the fall to the winter assessment."""
    unpacked = Unpacked(spark, base_dir)
    results, classes = (ar.table_rows(unpacked.kept_rows([t]), t) for t in ("AssessmentResults", "ClassAssignments"))
    return ar.class_growth(results, classes, "Fall_2023_2024", "Winter_2023_2024")


# The assessment window joined with attendance.
ATTENDANCE_TERM = "Fall_2023_2024"


def attendance_with_assessment(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each active student's year-to-date ADA next to their Fall 2023-2024 scores, by student number."""
    from rollcall.plans.dashboard import attend_student_ytd

    s = ar.scores(assessment_results(spark, base_dir)).where(F.col("term_slug") == ATTENDANCE_TERM)
    s = s.withColumn("student_number", F.trim(F.col("StudentID")).try_cast("bigint")).where(
        F.col("student_number").isNotNull()
    )
    per_student = s.groupBy("student_number").agg(
        F.count(F.lit(1)).alias("tests"), F.avg("score").alias("mean_score")
    )
    ada = attend_student_ytd(spark, base_dir, as_of).select("student_number", "lastfirst", "grade_level", "school_abbrev", "ada")
    return ada.join(per_student, "student_number", "inner").select(
        "student_number", "lastfirst", "grade_level", "school_abbrev", "ada", "tests", "mean_score"
    )
