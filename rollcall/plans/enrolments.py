"""Course enrolments: published slices by key, and period attendance of each section."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import DEFAULT_AS_OF, dataset_key, job_dir, year_id_for
from rollcall.functions.codes import absent_of, enrolled_of, present_of, repair_code
from rollcall.operators.joins import broadcast_fixed
from rollcall.sinks.files import empty_partitions, replace_partitions
from rollcall.sources.sis import slice_key
from rollcall.sources.tables import read_table

PERIOD_MODE = "ATT_ModeMeeting"


@dataclass(frozen=True)
class KeySlice:
    """Rows whose ``key`` meets all bounds given; a missing key meets none."""

    key: str
    equal: int | dt.date | None = None
    at_least: int | dt.date | None = None
    above: int | dt.date | None = None
    at_most: int | dt.date | None = None
    below: int | dt.date | None = None

    def _bounds(self) -> list[tuple[str, int | dt.date, Column]]:
        key = F.col(self.key)
        every = (
            ("==", self.equal, key == self.equal),
            ("=ge=", self.at_least, key >= self.at_least),
            ("=gt=", self.above, key > self.above),
            ("=le=", self.at_most, key <= self.at_most),
            ("=lt=", self.below, key < self.below),
        )
        return [bound for bound in every if bound[1] is not None]

    @property
    def expression(self) -> str:
        """The slice as the SIS writes it in a request."""
        return ";".join(f"{self.key}{sign}{value}" for sign, value, _ in self._bounds())

    def holds(self) -> Column:
        met = F.col(self.key).isNotNull()
        for _, _, bound in self._bounds():
            met &= bound
        return F.coalesce(met, F.lit(False))


ENROLMENT_SLICES = (
    KeySlice("termid", at_least=3300, below=3400),
    KeySlice("termid", above=-3400, at_most=-3300),
    KeySlice("termid", equal=3301),
    KeySlice("dateleft", at_least=dt.date(2023, 8, 14), at_most=dt.date(2024, 1, 30)),
    KeySlice("termid", at_least=3400),
)


def sliced(rows: DataFrame, slices: tuple[KeySlice, ...]) -> DataFrame:
    """``query_expression`` and ``slice_key`` before the columns of ``rows``, once for each slice that holds the row."""
    held = F.array_compact(F.array(*[F.when(s.holds(), F.lit(s.expression)) for s in slices]))
    found = rows.select(F.explode(held).alias("query_expression"), *rows.columns)
    return found.select("query_expression", slice_key(F.col("query_expression")).alias("slice_key"), *rows.columns)


def publish_enrolment_slices(
    spark: SparkSession, base_dir: str, slices: tuple[KeySlice, ...] = ENROLMENT_SLICES
) -> DataFrame:
    """Write each slice of the course enrolments under its key as gzipped JSON Lines; returns all their rows.

    The table is read once for all slices. Other slices stay as they were, and
    a slice that no row is in any more is left empty.
    """
    path = job_dir(spark, "enrolment_slices", dataset_key(base_dir))
    rows = sliced(read_table(spark, base_dir, "cc_enrolments"), slices)
    replace_partitions(rows, path, ["slice_key"], fmt="json", compression="gzip", ignoreNullFields="false")
    wanted = spark.createDataFrame([(s.expression,) for s in slices], "query_expression string")
    keys = wanted.select(slice_key(F.col("query_expression")).alias("slice_key"))
    empty_partitions(keys.join(rows.select("slice_key").distinct(), "slice_key", "left_anti"), path, compression="gzip")
    return rows.select("query_expression", "slice_key", "id", "studentid", "sectionid", "termid", "dateleft")


def section_attendance(marks: DataFrame, codes: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Marks, absences and tardies per section, course and day; marks without their code or enrolment are left out."""
    meetings = marks.where(F.col("att_mode_code") == PERIOD_MODE).select(
        "id", "ccid", "att_date", "attendance_codeid", "yearid", "schoolid"
    ).distinct()
    known = broadcast_fixed(codes.select(F.col("id").alias("attendance_codeid"), "yearid", "schoolid", repair_code(F.col("att_code")).alias("code")))
    coded = meetings.join(known, ["attendance_codeid", "yearid", "schoolid"])
    sections = enrolments.select(F.col("id").alias("ccid"), "sectionid", "course_number")
    code = F.col("code")
    absent = absent_of(present_of(code), enrolled_of(code)) == 1
    return coded.join(sections, "ccid").groupBy("sectionid", "course_number", "att_date").agg(
        F.count(F.lit(1)).alias("marks"), F.count_if(absent).alias("absent"), F.count_if(F.coalesce(code == "T", F.lit(False))).alias("tardy")
    )


def period_attendance_by_section(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Absent and tardy counts of each course section and day, from this year's period marks."""
    marks = read_table(spark, base_dir, "attendance_marks").where(F.col("yearid") >= year_id_for(as_of))
    return section_attendance(marks, read_table(spark, base_dir, "attendance_code"), read_table(spark, base_dir, "cc_enrolments"))
