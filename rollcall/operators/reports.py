"""Follow-up reports over the fact and the marts: quarters, chronic absence, streaks, code mix, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions import calendar as cal
from rollcall.functions.rates import ada, ratio

# ADA below this value (0 to 100 scale) counts as chronic absence.
CHRONIC_THRESHOLD = 90.0
# HyperLogLog sketch size: 2^16 registers keep the relative error near 0.4%,
# and small groups stay in the sketch's exact list mode.
DISTINCT_SKETCH_LG_K = 16
# Quantile sketch accuracy: rank error at most rows / 10000.
PERCENTILE_ACCURACY = 10_000


def quarter_totals(daily: DataFrame) -> DataFrame:
    """Totals and ADA per school and quarter from daily school rows (not running)."""
    out = daily.groupBy("school_abbrev", "quarter").agg(
        F.count("date").alias("days"),
        F.sum("enrolled").cast("long").alias("enrolled"),
        F.sum("present").cast("double").alias("present"),
        F.sum("absent").cast("double").alias("absent"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return out.select(
        "school_abbrev", "quarter", "days", "enrolled", "present", "absent",
        ada(F.col("present"), F.col("enrolled")).alias("ada"), "first_date", "last_date",
    )


def chronic_absence(student_ada: DataFrame, threshold: float = CHRONIC_THRESHOLD) -> DataFrame:
    """Per school: students, rated students, chronic (ADA below ``threshold``) and their share."""
    out = student_ada.groupBy("school_abbrev").agg(
        F.count(F.lit(1)).alias("students"),
        F.count("ada").alias("rated"),
        F.count(F.when(F.col("ada") < F.lit(threshold), 1)).alias("chronic"),
        F.min("ada").alias("lowest_ada"),
    )
    return out.select(
        "school_abbrev", "students", "rated", "chronic",
        ratio(F.col("chronic"), F.col("rated")).alias("chronic_share"), "lowest_ada",
    )


def absence_streaks(fact: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of ``min_days`` or more consecutive absent school days per student record.

    Each (studentid, schoolid, date) is one school day: enrolled is its largest
    enrolled value and present the sum over its rows. Days are numbered in date
    order per student record, and absent days are numbered too; the difference is
    constant along a run (gaps and islands), so a run is one group. Dates with no
    row are skipped, while a non-absent day ends the run. A window partition is
    one student record's days of the year, which is bounded by the calendar.
    """
    days = fact.groupBy("studentid", "schoolid", "date").agg(
        F.max("enrolled").alias("enrolled"), F.sum("present").alias("present")
    )
    w = Window.partitionBy("studentid", "schoolid").orderBy("date")
    days = days.withColumn("absent_day", (F.col("enrolled") == 1) & (F.col("present") == 0))
    days = days.withColumn("day_no", F.row_number().over(w))
    absent = days.where("absent_day")
    wa = Window.partitionBy("studentid", "schoolid").orderBy("date")
    absent = absent.withColumn("run", F.col("day_no") - F.row_number().over(wa))
    runs = absent.groupBy("studentid", "schoolid", "run").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("days")
    )
    return runs.where(F.col("days") >= min_days).select("studentid", "schoolid", "first_date", "last_date", "days")


def absence_code_mix(fact: DataFrame) -> DataFrame:
    """Row and distinct-student counts per school, week and exact daily code (NULL is its own code)."""
    return (
        fact.withColumn("week_of_date", cal.week_start(F.col("date")))
        .groupBy("school_abbrev", "week_of_date", "att_code")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("studentid").alias("students"))
    )


def approx_weekly_students(fact: DataFrame, lg_k: int = DISTINCT_SKETCH_LG_K) -> DataFrame:
    """Approximate distinct enrolled students per school and week from mergeable HLL sketches.

    Sketches are built per partition and merged in the shuffle, so a large school
    never gathers its student ids in one place.
    """
    weekly = fact.where(F.col("enrolled") == 1).withColumn("week_of_date", cal.week_start(F.col("date")))
    out = weekly.groupBy("school_abbrev", "week_of_date").agg(F.hll_sketch_agg("studentid", lg_k).alias("_sk"))
    return out.select("school_abbrev", "week_of_date", F.hll_sketch_estimate("_sk").cast("long").alias("students"))


def approx_ada_percentiles(student_ada: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of student ADA per school."""
    rated = student_ada.where(F.col("ada").isNotNull())
    out = rated.groupBy("school_abbrev").agg(
        F.count(F.lit(1)).alias("rated"),
        F.percentile_approx("ada", [0.1, 0.5, 0.9], accuracy).alias("_p"),
    )
    return out.select(
        "school_abbrev", "rated",
        F.col("_p")[0].alias("p10"), F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p90"),
    )
