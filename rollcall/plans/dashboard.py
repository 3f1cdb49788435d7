"""Attendance dashboard jobs over the raw SIS tables of a data folder.

Every function takes ``(spark, base_dir)`` and reads the raw tables stored as
``<base_dir>/<table>.parquet``. ``as_of`` fixes the cut-off day and the
current school year (2024-01-30 is in 2023-24, year id 33).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.config import DEFAULT_AS_OF, dataset_key, fresh_dir, job_dir, year_id_for
from rollcall.functions import calendar as cal
from rollcall.functions.rates import ada
from rollcall.operators import attendance as att
from rollcall.operators import extracts as ex
from rollcall.sources.tables import read_table


@dataclass(frozen=True)
class DashboardInputs:
    """Staged inputs of the fact build."""

    membership: DataFrame
    attendance: DataFrame
    codes: DataFrame
    students: DataFrame
    schools: DataFrame
    terms: DataFrame


def load_inputs(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF, all_years: bool = False) -> DashboardInputs:
    """Read and stage the six inputs; ``all_years`` skips the current-year filter."""
    min_y = None if all_years else year_id_for(as_of)
    return DashboardInputs(
        membership=ex.extract_membership(read_table(spark, base_dir, "membership_days"), min_y),
        attendance=ex.extract_attendance(read_table(spark, base_dir, "attendance_marks"), min_y),
        codes=ex.extract_att_code(read_table(spark, base_dir, "attendance_code"), min_y),
        students=ex.extract_students(read_table(spark, base_dir, "sis_students")),
        schools=ex.school_dimension(read_table(spark, base_dir, "school_list")),
        terms=ex.extract_terms(read_table(spark, base_dir, "school_terms"), min_y),
    )


def fact_of(inputs: DashboardInputs, as_of: dt.date = DEFAULT_AS_OF, tasks: int = 1) -> DataFrame:
    return att.attend_student(
        inputs.membership, inputs.attendance, inputs.codes, inputs.students, inputs.schools, as_of, tasks=tasks
    )


def attend_student(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Student-day fact: every enrolled school day up to ``as_of`` with its daily mark and measures."""
    return fact_of(load_inputs(spark, base_dir, as_of), as_of)


def _daily(spark, base_dir, grain, as_of):
    inputs = load_inputs(spark, base_dir, as_of)
    daily = att.daily_totals(fact_of(inputs, as_of), grain)
    return att.attend_daily(daily, grain, att.quarter_by_day(inputs.terms))


def attend_date_school(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Daily totals, rates, flags, week and quarter columns by date and school."""
    return _daily(spark, base_dir, att.SCHOOL_GRAIN, as_of)


def attend_date_school_grade(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Daily totals, rates, flags, week and quarter columns by date, school and grade."""
    return _daily(spark, base_dir, att.GRADE_GRAIN, as_of)


def attend_date_grade_hr(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Daily totals, rates, flags, week and quarter columns by date, school, grade and homeroom."""
    return _daily(spark, base_dir, att.HOMEROOM_GRAIN, as_of)


def ada_weekly_school(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """School-grain daily rows with year, quarter and week running sums and ADA."""
    return att.running_ada(attend_date_school(spark, base_dir, as_of), att.SCHOOL_GRAIN)


def ada_weekly_school_grade(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """School-and-grade daily rows with running sums and ADA."""
    return att.running_ada(attend_date_school_grade(spark, base_dir, as_of), att.GRADE_GRAIN)


def ada_weekly_grade_hr(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Homeroom-grain daily rows with running sums and ADA."""
    return att.running_ada(attend_date_grade_hr(spark, base_dir, as_of), att.HOMEROOM_GRAIN)


def ada_weekly_school_period_ratios(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """School-grain running ADA whose quarter and week ratios divide their own period sums."""
    return att.running_ada(attend_date_school(spark, base_dir, as_of), att.SCHOOL_GRAIN, period_ratios=True)


def ada_weekly_school_last_day(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """School-grain running ADA kept only on the last school day of each week."""
    return att.running_ada(attend_date_school(spark, base_dir, as_of), att.SCHOOL_GRAIN, last_day_only=True)


def attend_student_ytd(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Ranked year-to-date ADA per active student, school and grade; rank 1 is the lowest ADA."""
    inputs = load_inputs(spark, base_dir, as_of)
    return att.ranked_students(_written_totals(fact_of(inputs, as_of), inputs))


def _written_totals(fact: DataFrame, inputs: DashboardInputs) -> DataFrame:
    """Student totals in a table of their own, since ranking reads them several times."""
    totals = att.student_totals(fact, inputs.students)
    path = fresh_dir(fact.sparkSession, "student_totals")
    totals.write.parquet(path)
    return fact.sparkSession.read.schema(totals.schema).parquet(path)


def attend_all_grains(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Daily totals at the school, grade and homeroom grains from one aggregation pass."""
    return att.all_grain_totals(attend_student(spark, base_dir, as_of))


def school_year_ada(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Daily school ADA over every school year present, running sums restarting each school year."""
    inputs = load_inputs(spark, base_dir, as_of, all_years=True)
    fact = fact_of(inputs, as_of).withColumn("school_year", cal.school_year(F.col("date"), "long"))
    daily = att.daily_totals(fact, ("school_year", "school_abbrev"))
    w = Window.partitionBy("school_year", "school_abbrev").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = daily.select(
        "school_year",
        "date",
        "school_abbrev",
        "enrolled",
        "present",
        "absent",
        F.sum("present").over(w).cast("double").alias("ytd_present"),
        F.sum("enrolled").over(w).cast("long").alias("ytd_enrolled"),
    )
    return out.withColumn("ytd_ada", ada(F.col("ytd_present"), F.col("ytd_enrolled")))


def code_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enrolled, present and absent measures each configured code implies, all years."""
    from rollcall.functions.codes import absent_of, enrolled_of, present_of, repair_code

    codes = read_table(spark, base_dir, "attendance_code")
    code = repair_code(F.col("att_code"))
    out = codes.select("id", "yearid", "schoolid", "att_code", code.alias("code"))
    out = out.withColumn("enrolled", enrolled_of(F.col("code"))).withColumn("present", present_of(F.col("code")))
    return out.withColumn("absent", absent_of(F.col("present"), F.col("enrolled")))


def quarter_of_day(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The quarter of each enrolled school day up to ``as_of``; NULL where no quarter covers it."""
    inputs = load_inputs(spark, base_dir, as_of)
    days = inputs.membership.where(F.col("date") <= F.lit(as_of)).select("date").distinct()
    return att.with_quarter(days, att.quarter_by_day(inputs.terms), on_missing="null").select("date", "quarter")


def week_labels(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Ordered week labels of the dashboard, one per calendar week with attendance."""
    weeks = attend_date_school(spark, base_dir, as_of).select("week_of_date", "week_of_date_short_label").distinct()
    return weeks.withColumn("label_order", F.dense_rank().over(Window.orderBy("week_of_date")).cast("int"))


def school_weeks(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Week number within the school year for each school and week with attendance, with its day count."""
    daily = attend_date_school(spark, base_dir, as_of)
    return daily.groupBy("school_abbrev", "week_of_date").agg(
        F.min("week_in_sy").alias("week_in_sy"),
        F.countDistinct("date").cast("int").alias("days"),
        cal.iso_week(F.col("week_of_date")).alias("week_in_year"),
    )


def school_year_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """School-year labels, term id and year id for every membership date."""
    days = read_table(spark, base_dir, "membership_days").select(F.col("calendardate").alias("date")).distinct()
    d = F.col("date")
    first = cal.school_first_year(d)
    tid = cal.term_id(first)
    return days.select(
        "date",
        first.alias("first_year"),
        cal.school_year(d, "second_year").alias("second_year"),
        cal.school_year(d, "long").alias("sy_long"),
        cal.school_year(d, "short").alias("sy_short"),
        tid.alias("termid"),
        cal.year_id(tid).alias("yearid"),
    )


# ---------------------------------------------------------------------------
# Staging, publishing and the whole dashboard job.


def _stage(spark: SparkSession, base_dir: str, name: str, df: DataFrame) -> DataFrame:
    from rollcall.sinks.files import replace_table

    path = job_dir(spark, "staged", dataset_key(base_dir), name)
    replace_table(df, path)
    return spark.read.parquet(path)


def extract_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the student columns of the dashboard, replacing the previous staged table."""
    return _stage(spark, base_dir, "students", ex.extract_students(read_table(spark, base_dir, "sis_students")))


def extract_attendance(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stage the current year's daily marks."""
    marks = ex.extract_attendance(read_table(spark, base_dir, "attendance_marks"), year_id_for(as_of))
    return _stage(spark, base_dir, "attendance", marks)


def extract_att_code(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stage the current year's attendance codes."""
    codes = ex.extract_att_code(read_table(spark, base_dir, "attendance_code"), year_id_for(as_of))
    return _stage(spark, base_dir, "att_code", codes)


def extract_membership(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stage the current year's membership calendar."""
    m = ex.extract_membership(read_table(spark, base_dir, "membership_days"), year_id_for(as_of))
    return _stage(spark, base_dir, "membership", m)


def extract_terms(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stage the current year's terms."""
    return _stage(spark, base_dir, "terms", ex.extract_terms(read_table(spark, base_dir, "school_terms"), year_id_for(as_of)))


def export_attend_student_ipc(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Publish the student-day fact as Arrow IPC files (one per partition) and return the export read back."""
    from rollcall.config import ship_package
    from rollcall.sinks import arrow_ipc
    from rollcall.sinks.files import current_run, publish_run

    ship_package(spark)
    arrow_ipc.register(spark)
    root = job_dir(spark, "exports", dataset_key(base_dir), "attend_student_ipc")
    fact = attend_student(spark, base_dir, as_of)
    publish_run(spark, root, lambda run: fact.write.format(arrow_ipc.FORMAT_NAME).mode("append").save(run))
    return spark.read.format(arrow_ipc.FORMAT_NAME).load(current_run(spark, root))


# Mart writes submitted at the same time.
MART_WRITERS = 4

MART_NAMES = (
    "attend_student",
    "attend_date_school",
    "attend_date_school_grade",
    "attend_date_grade_hr",
    "ada_weekly_school",
    "ada_weekly_school_grade",
    "ada_weekly_grade_hr",
    "attend_student_ytd",
)


def build_marts(inputs: DashboardInputs, fact: DataFrame, grains: DataFrame | None = None) -> dict[str, DataFrame]:
    """The eight dashboard marts from one fact; the three daily grains come from one aggregation.

    ``grains`` may be passed in already computed (for example written and
    re-read), otherwise it is derived from ``fact``.
    """
    quarters = att.quarter_by_day(inputs.terms)
    grains = att.all_grain_totals(fact) if grains is None else grains
    marts: dict[str, DataFrame] = {"attend_student": fact}
    for mart, grain_name, grain, weekly in (
        ("attend_date_school", "school", att.SCHOOL_GRAIN, "ada_weekly_school"),
        ("attend_date_school_grade", "grade", att.GRADE_GRAIN, "ada_weekly_school_grade"),
        ("attend_date_grade_hr", "homeroom", att.HOMEROOM_GRAIN, "ada_weekly_grade_hr"),
    ):
        daily = grains.where(F.col("grain") == grain_name).select("date", *grain, "enrolled", "present", "absent")
        marts[mart] = att.attend_daily(daily, grain, quarters)
        marts[weekly] = att.running_ada(marts[mart], grain)
    marts["attend_student_ytd"] = att.ranked_students(_written_totals(fact, inputs))
    return marts


def attendance_marts(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Whole dashboard job: stage, build the fact once, publish the eight marts; returns rows per mart.

    Each mart replaces its previous folder whole.
    """
    root = job_dir(spark, "dashboard", dataset_key(base_dir))
    counts = write_marts(spark, base_dir, as_of, f"{root}/work", f"{root}/marts")
    return spark.createDataFrame(counts, "mart string, rows bigint")


def write_marts(spark: SparkSession, base_dir: str, as_of: dt.date, work: str, out: str) -> list[tuple[str, int]]:
    """Write the eight marts below ``out``; returns each one's number of rows.

    The fact and the all-grain daily totals are each written once to ``work``
    and re-read, which cuts their lineage: every mart starts from a written
    table, and a lost executor recomputes from there.
    """
    from concurrent.futures import ThreadPoolExecutor

    from rollcall.sinks.files import replace_table

    inputs = load_inputs(spark, base_dir, as_of)
    replace_table(fact_of(inputs, as_of), f"{work}/attend_student")
    fact = spark.read.parquet(f"{work}/attend_student")
    replace_table(att.all_grain_totals(fact), f"{work}/all_grains")
    marts = build_marts(inputs, fact, spark.read.parquet(f"{work}/all_grains"))

    def publish(name: str) -> tuple[str, int]:
        replace_table(marts[name], f"{out}/{name}")
        return name, spark.read.parquet(f"{out}/{name}").count()

    # The marts are independent once the fact and grains are written, so their
    # jobs are submitted together and share the cluster's cores.
    with ThreadPoolExecutor(max_workers=MART_WRITERS) as pool:
        return list(pool.map(publish, MART_NAMES))


# ---------------------------------------------------------------------------
# Reports.


def quarter_ada_by_school(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Totals and ADA per school and quarter from the daily school rows."""
    from rollcall.operators.reports import quarter_totals

    return quarter_totals(attend_date_school(spark, base_dir, as_of))


def chronic_absence_by_school(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Active students per school with year-to-date ADA below 90, and their share."""
    from rollcall.operators.reports import chronic_absence

    return chronic_absence(attend_student_ytd(spark, base_dir, as_of))


def absence_streaks(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Runs of three or more consecutive absent school days per student record."""
    from rollcall.operators import reports
    from rollcall.operators.joins import tasks_for

    inputs = load_inputs(spark, base_dir, as_of)
    return reports.absence_streaks(fact_of(inputs, as_of, tasks_for(inputs.membership)))


def absence_code_mix(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rows and distinct students per school, week and daily code."""
    from rollcall.operators import reports

    return reports.absence_code_mix(attend_student(spark, base_dir, as_of))


def approx_weekly_students(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Approximate distinct enrolled students per school and week."""
    from rollcall.operators import reports

    return reports.approx_weekly_students(attend_student(spark, base_dir, as_of))


def approx_ada_percentiles(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of active students' ADA per school."""
    from rollcall.operators import reports

    return reports.approx_ada_percentiles(attend_student_ytd(spark, base_dir, as_of))


# ---------------------------------------------------------------------------
# Data checks.


def double_marked_days(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Student-days of the current year with two or more distinct daily marks."""
    from rollcall.operators import quality

    return quality.double_marked_days(read_table(spark, base_dir, "attendance_marks"), year_id_for(as_of))


def mark_quarantine(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Validate current-year daily marks: passing marks go to a clean table, failing ones to quarantine.

    Returns the quarantine table (failing marks with their first failed check).
    """
    from rollcall.operators import quality
    from rollcall.sinks.files import replace_table

    checked = quality.classify_marks(
        read_table(spark, base_dir, "attendance_marks"),
        read_table(spark, base_dir, "attendance_code"),
        read_table(spark, base_dir, "membership_days"),
        year_id_for(as_of),
        as_of,
    )
    root = job_dir(spark, "marks_check", dataset_key(base_dir))
    classified = checked.withColumn("outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    replace_table(classified, f"{root}/classified", partition_by=["outcome"])
    q = spark.read.schema(classified.schema).parquet(f"{root}/classified").where(F.col("outcome") == "quarantine")
    return q.select("id", "studentid", "schoolid", "att_date", "reason")


def membership_anomalies(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Data-quality counts over the membership calendar."""
    from rollcall.operators import quality

    return quality.membership_anomalies(
        read_table(spark, base_dir, "membership_days"),
        read_table(spark, base_dir, "sis_students"),
        read_table(spark, base_dir, "school_list"),
        as_of,
        year_id_for(as_of),
    )


def duplicate_active_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Student numbers held by more than one active SIS record."""
    from rollcall.operators import quality

    return quality.duplicate_active_students(read_table(spark, base_dir, "sis_students"))
