"""Data-quality checks over the raw SIS tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.extracts import DAILY_MODE
from rollcall.operators.joins import broadcast_fixed, spread, tasks_for


def daily_marks(marks: DataFrame, min_yearid: int) -> DataFrame:
    """Daily-mode marks of the current year with an exactly repeated row kept once."""
    return marks.where((F.col("yearid") >= min_yearid) & (F.col("att_mode_code") == F.lit(DAILY_MODE))).dropDuplicates()


def double_marked_days(marks: DataFrame, min_yearid: int) -> DataFrame:
    """Student-days carrying two or more distinct daily marks, across schools, with their ids ascending."""
    d = daily_marks(marks, min_yearid)
    out = d.groupBy("studentid", "att_date").agg(F.array_sort(F.collect_set("id")).alias("mark_ids"))
    out = out.withColumn("marks", F.size("mark_ids").cast("long"))
    return out.where(F.col("marks") >= 2).select("studentid", "att_date", "marks", "mark_ids")


def classify_marks(marks: DataFrame, codes: DataFrame, membership: DataFrame, min_yearid: int, as_of: dt.date) -> DataFrame:
    """Current-year daily marks, each with the first check it fails (``reason``) or NULL when it passes.

    Checks in order: ``no_code`` (NULL code id), ``code_mismatch`` (no code row
    with that id, year and school), ``future`` (after ``as_of``) and
    ``no_membership`` (no membership day for that student, school and date).
    The membership lookup is a left join on distinct student-school-days, a
    shuffle on the day key rather than a broadcast, since membership is the
    largest table.
    """
    d = daily_marks(marks, min_yearid)
    c = broadcast_fixed(
        codes.select(
            F.col("id").alias("c_id"), F.col("yearid").alias("c_yearid"), F.col("schoolid").alias("c_schoolid")
        ).distinct()
    )
    d = d.join(
        c,
        (d["attendance_codeid"] == c["c_id"]) & (d["yearid"] == c["c_yearid"]) & (d["schoolid"] == c["c_schoolid"]),
        "left",
    )
    days = membership.select(
        F.col("studentid").alias("m_studentid"), F.col("schoolid").alias("m_schoolid"), F.col("calendardate").alias("m_date")
    )
    days = spread(days, tasks_for(membership), "m_studentid", "m_schoolid", "m_date").distinct()
    d = d.join(
        days,
        (d["studentid"] == days["m_studentid"]) & (d["schoolid"] == days["m_schoolid"]) & (d["att_date"] == days["m_date"]),
        "left",
    )
    reason = (
        F.when(F.col("attendance_codeid").isNull(), F.lit("no_code"))
        .when(F.col("c_id").isNull(), F.lit("code_mismatch"))
        .when(F.col("att_date") > F.lit(as_of), F.lit("future"))
        .when(F.col("m_date").isNull(), F.lit("no_membership"))
    )
    return d.select(*marks.columns, reason.alias("reason"))


def membership_anomalies(membership: DataFrame, students: DataFrame, schools: DataFrame, as_of: dt.date, current_yearid: int) -> DataFrame:
    """Counts of repeats, unknown schools and students, zero flags, future and prior-year days, double enrolment.

    One pass counts the per-row checks; repeats and double enrolment need one
    aggregation each, and the three results are stacked. Every check is present, 0 when nothing is found.
    Only days of students who share their number can be double enrolments, so no others are grouped for these.
    """
    membership = spread(membership, tasks_for(membership), "studentid")
    school_ids = broadcast_fixed(schools.select(F.col("schoolid").alias("l_schoolid")).distinct())
    ids = students.select(F.col("id").alias("s_id"), F.col("student_number").alias("s_number"))
    m = membership.join(school_ids, membership["schoolid"] == school_ids["l_schoolid"], "left")
    m = m.join(ids, m["studentid"] == ids["s_id"], "left")
    per_row = m.agg(
        F.count(F.when(F.col("l_schoolid").isNull(), 1)).alias("unlisted_school"),
        F.count(F.when(F.col("s_id").isNull(), 1)).alias("unknown_student"),
        F.count(F.when(F.col("studentmembership") == 0, 1)).alias("zero_membership"),
        F.count(F.when(F.col("calendardate") > F.lit(as_of), 1)).alias("future_day"),
        F.count(F.when(F.col("yearid") < F.lit(current_yearid), 1)).alias("prior_year"),
    )
    checks = ["unlisted_school", "unknown_student", "zero_membership", "future_day", "prior_year"]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("row_count")) for c in checks])
    )
    per_row = per_row.select(stacked.alias("c")).select("c.check", "c.row_count")
    repeated = (
        membership.groupBy(*membership.columns)
        .count()
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("row_count"))
        .select(F.lit("repeated_row").alias("check"), "row_count")
    )
    shared = ids.groupBy("s_number").agg(F.countDistinct("s_id").alias("_ids")).where(F.col("_ids") >= 2)
    pairs = (
        membership.join(ids.join(shared, "s_number", "left_semi"), F.col("studentid") == F.col("s_id"))
        .groupBy("s_number", "calendardate")
        .agg(F.countDistinct("studentid").alias("_records"))
        .agg(F.count(F.when(F.col("_records") >= 2, 1)).cast("long").alias("row_count"))
        .select(F.lit("two_records_same_day").alias("check"), "row_count")
    )
    return repeated.unionByName(per_row).unionByName(pairs)


def duplicate_active_students(students: DataFrame) -> DataFrame:
    """Student numbers held by two or more active records, with their ids ascending and matching school ids."""
    active = students.where(F.col("enroll_status") == 0)
    out = active.groupBy("student_number").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_list(F.struct("id", "schoolid"))).alias("_recs"),
    )
    return out.where(F.col("records") >= 2).select(
        "student_number", "records",
        F.transform("_recs", lambda r: r["id"]).alias("ids"),
        F.transform("_recs", lambda r: r["schoolid"]).alias("schoolids"),
    )


def daily_code_reconciliation(sis_codes: DataFrame, platform_codes: DataFrame) -> DataFrame:
    """Student-days where the SIS daily codes and the behaviour platform's daily codes disagree.

    Both inputs have ``student_number``, ``date`` and ``code``. Each side is
    reduced to its sorted distinct codes per student-day (bounded per key), then
    the two meet in one full outer join on the student-day. ``outcome`` is
    ``only_sis``, ``only_platform`` or ``different``; agreeing days give no row.
    """

    def codes_per_day(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(F.col("student_number").isNotNull() & F.col("date").isNotNull())
            .groupBy("student_number", "date")
            .agg(F.array_sort(F.collect_set("code")).alias(name))
        )

    s = codes_per_day(sis_codes, "sis_codes")
    p = codes_per_day(platform_codes, "platform_codes")
    j = s.join(p, ["student_number", "date"], "full")
    outcome = (
        F.when(F.col("platform_codes").isNull(), F.lit("only_sis"))
        .when(F.col("sis_codes").isNull(), F.lit("only_platform"))
        .when(F.col("sis_codes") != F.col("platform_codes"), F.lit("different"))
    )
    return j.withColumn("outcome", outcome).where(F.col("outcome").isNotNull()).select(
        "student_number", "date", "sis_codes", "platform_codes", "outcome"
    )
