"""The student-day attendance fact and the totals built on it.

The fact has one row per enrolled student-day up to the as-of day (the
membership spine), left-joined to that day's daily marks. The spine and the
marks are the large inputs. Codes, schools and the quarter calendar are
dimensions whose size is fixed by the data model (rows per school and year),
so they are broadcast. The student table grows with the data and is left to
the planner: Spark broadcasts it while its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and AQE can switch at runtime;
beyond that it is a shuffle join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions import calendar as cal
from rollcall.functions.codes import DEFAULT_POLICY, CodePolicy, absent_of, enrolled_of, present_of, repair_code
from rollcall.functions.rates import PRESENT_THRESHOLDS, ada, ratio, threshold_flag
from rollcall.operators.joins import broadcast_fixed, spread
from rollcall.operators.ranking import dense_rank

FACT_COLUMNS = (
    "studentid",
    "student_number",
    "lastfirst",
    "grade_level",
    "schoolid",
    "school_name",
    "school_abbrev",
    "home_room",
    "date",
    "att_code",
    "enrolled",
    "present",
    "absent",
)

# The three dashboard grains, each without the date column.
SCHOOL_GRAIN = ("school_abbrev",)
GRADE_GRAIN = ("school_abbrev", "grade_level")
HOMEROOM_GRAIN = ("school_abbrev", "grade_level", "home_room")


def coded_marks(
    attendance: DataFrame, codes: DataFrame, policy: CodePolicy = DEFAULT_POLICY, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Daily marks with their repaired code, and the columns of the marks that ``keep`` names.

    Inner join on ``attendance_codeid = id`` with equal ``yearid`` and
    ``schoolid``: a mark whose code row is missing or belongs to another school
    vanishes, so its day counts as having no mark.
    """
    c = broadcast_fixed(
        codes.select("id", F.col("yearid").alias("c_yearid"), F.col("schoolid").alias("c_schoolid"), "att_code")
    )
    joined = attendance.join(
        c,
        (attendance["attendance_codeid"] == c["id"])
        & (attendance["yearid"] == c["c_yearid"])
        & (attendance["schoolid"] == c["c_schoolid"]),
        "inner",
    )
    return joined.select("studentid", "date", repair_code(F.col("att_code"), policy).alias("att_code"), *keep)


def attend_student(
    membership: DataFrame,
    attendance: DataFrame,
    codes: DataFrame,
    students: DataFrame,
    schools: DataFrame,
    as_of: dt.date,
    policy: CodePolicy = DEFAULT_POLICY,
    keep: tuple[str, ...] = (),
    tasks: int = 1,
) -> DataFrame:
    """The 13-column student-day fact from the staged extracts.

    ``membership``, ``attendance``, ``codes`` and ``students`` are the outputs of
    :mod:`rollcall.operators.extracts`; ``schools`` has ``schoolid``,
    ``school_name`` and ``school_abbrev``. Membership days after ``as_of`` are
    dropped. Every mark matching a spine row on ``(studentid, date)`` gives its own
    row, so a double-marked day is counted twice, as the SIS has it. Null keys
    never match. ``keep`` names columns of ``attendance`` to carry along. With
    ``tasks``, the days are dealt over so many tasks, each student's to one of them.
    """
    spine = membership.where(F.col("date") <= F.lit(as_of)).select("studentid", "schoolid", "date", "grade_level")
    # The school join is a broadcast map-side filter: rows of unlisted schools
    # are dropped before the spine is shuffled for the mark join.
    spine = spine.join(broadcast_fixed(schools.select("schoolid", "school_name", "school_abbrev")), "schoolid", "inner")
    marks = coded_marks(attendance, codes, policy, keep)
    fact = spread(spread(spine, tasks, "studentid", "date").join(marks, ["studentid", "date"], "left"), tasks, "studentid")

    stu = students.select(F.col("id").alias("studentid"), "student_number", "lastfirst", "home_room")
    fact = fact.join(stu, "studentid", "left")

    code = F.col("att_code")
    fact = fact.withColumn("enrolled", enrolled_of(code, policy)).withColumn("present", present_of(code, policy))
    fact = fact.withColumn("absent", absent_of(F.col("present"), F.col("enrolled")))
    return fact.select(*FACT_COLUMNS, *keep)


def measure_sums() -> list[Column]:
    """Sums of the three day measures, typed as the marts publish them."""
    return [
        F.sum("enrolled").cast("long").alias("enrolled"),
        F.sum("present").cast("double").alias("present"),
        F.sum("absent").cast("double").alias("absent"),
    ]


def daily_totals(fact: DataFrame, grain=SCHOOL_GRAIN) -> DataFrame:
    """Sum the measures by ``date`` and ``grain``; rows with a NULL in the grain are left out of it.

    Aggregation is partial on the map side, so a school holding a large share of
    the rows adds no skew to the shuffle.
    """
    keys = ["date", *grain]
    return fact.dropna(subset=keys).groupBy(*keys).agg(*measure_sums())


GRAIN_NAMES = {"school": SCHOOL_GRAIN, "grade": GRADE_GRAIN, "homeroom": HOMEROOM_GRAIN}


def all_grain_totals(fact: DataFrame, grains: dict[str, tuple[str, ...]] = GRAIN_NAMES) -> DataFrame:
    """Daily totals at several grains in one pass over the fact.

    One ``GROUPING SETS`` aggregation computes every grain straight from the
    fact (never one grain from another). A grain drops only the rows with a NULL
    in its own columns; columns outside a grain are NULL. Output has a ``grain``
    column naming the grain.
    """
    all_cols: list[str] = []
    for g in grains.values():
        for c in g:
            if c not in all_cols:
                all_cols.append(c)
    sets = [[F.col("date"), *[F.col(c) for c in g]] for g in grains.values()]
    agg = fact.groupingSets(sets, F.col("date"), *[F.col(c) for c in all_cols]).agg(
        *measure_sums(), F.grouping_id(F.col("date"), *[F.col(c) for c in all_cols]).alias("_gid")
    )
    grain_col = None
    keep = None
    for name, g in grains.items():
        gid = sum(1 << (len(all_cols) - 1 - i) for i, c in enumerate(all_cols) if c not in g)
        is_grain = F.col("_gid") == F.lit(gid)
        not_null = F.lit(True)
        for c in ("date", *g):
            not_null = not_null & F.col(c).isNotNull()
        grain_col = F.when(is_grain, F.lit(name)) if grain_col is None else grain_col.when(is_grain, F.lit(name))
        cond = is_grain & not_null
        keep = cond if keep is None else keep | cond
    return agg.where(keep).select(grain_col.alias("grain"), "date", *all_cols, "enrolled", "present", "absent")


def quarter_by_day(terms: DataFrame) -> DataFrame:
    """Map each day covered by a quarter term to that quarter's abbreviation.

    ``terms`` are staged terms. Candidates are the distinct rows whose
    abbreviation contains upper-case ``Q``, from any school. Each term expands to
    its days; when several cover a day, the lowest ``(firstday, lastday,
    abbreviation)`` wins. The result is bounded by the calendar span of the
    term table, not by the attendance data.
    """
    q = terms.where(F.col("abbreviation").contains("Q")).distinct()
    days = q.select(
        F.explode(cal.date_spine(F.col("firstday"), F.col("lastday"))).alias("date"),
        F.struct("firstday", "lastday", "abbreviation").alias("_rank"),
        "abbreviation",
    )
    return days.groupBy("date").agg(F.min_by("abbreviation", "_rank").alias("quarter"))


def with_quarter(daily: DataFrame, quarters: DataFrame, on_missing: str = "error") -> DataFrame:
    """Add ``quarter`` to rows keyed by ``date``.

    ``on_missing='error'`` fails the job when a date falls in no quarter;
    ``'null'`` leaves it NULL.
    """
    out = daily.join(broadcast_fixed(quarters), "date", "left")
    if on_missing == "error":
        q = F.when(
            F.col("quarter").isNull(),
            F.raise_error(F.concat(F.lit("no quarter term covers "), F.col("date").cast("string"))),
        ).otherwise(F.col("quarter"))
        return out.withColumn("quarter", q.cast("string"))
    if on_missing != "null":
        raise ValueError("on_missing must be 'error' or 'null'")
    return out


def attend_daily(daily: DataFrame, grain, quarters: DataFrame, on_missing: str = "error") -> DataFrame:
    """Daily totals with rates, threshold flags, week columns and quarter (the ``attend_date_*`` marts).

    ``week_in_sy`` counts calendar weeks from the school's earliest week in
    ``daily``, so break weeks leave gaps. The window is partitioned by school
    over already aggregated rows (days times sub-grain), which stay small.
    """
    pct_present = ratio(F.col("present"), F.col("enrolled"))
    out = daily.select(
        "date",
        *grain,
        "enrolled",
        "present",
        "absent",
        ratio(F.col("absent"), F.col("enrolled")).alias("pct_absent"),
        pct_present.alias("pct_present"),
        *[threshold_flag(pct_present, t).alias(f"pct_present_gte{t}") for t in PRESENT_THRESHOLDS],
        cal.iso_week(F.col("date")).alias("week_in_year"),
        cal.week_start(F.col("date")).alias("week_of_date"),
    )
    first_week = F.min("week_of_date").over(Window.partitionBy("school_abbrev"))
    out = out.withColumn("week_in_sy", (F.datediff(F.col("week_of_date"), first_week) / 7 + 1).cast("int"))
    out = out.withColumn("week_of_date_short_label", cal.week_label(F.col("week_of_date")))
    return with_quarter(out, quarters, on_missing)


def running_ada(daily: DataFrame, grain, period_ratios: bool = False, last_day_only: bool = False) -> DataFrame:
    """Add year, quarter and week running sums and ADA to daily rows (the ``ada_weekly_*`` marts).

    Running sums are ordered by ``date`` within ``grain``; the quarter sums
    restart per ``quarter`` and the week sums per ``week_of_date``. By default
    ``quarterly_ada`` and ``weekly_ada`` repeat the year-to-date ratio, as the
    published dashboard does; ``period_ratios=True`` divides the period sums.
    ``last_day_only=True`` keeps only each week's last row.
    """
    run = Window.unboundedPreceding, Window.currentRow
    g = list(grain)
    ytd = Window.partitionBy(*g).orderBy("date").rowsBetween(*run)
    qtd = Window.partitionBy(*g, "quarter").orderBy("date").rowsBetween(*run)
    wtd = Window.partitionBy(*g, "week_of_date").orderBy("date").rowsBetween(*run)
    out = daily.select(
        "*",
        F.sum("present").over(ytd).cast("double").alias("ytd_present"),
        F.sum("enrolled").over(ytd).cast("long").alias("ytd_enrolled"),
        F.sum("present").over(qtd).cast("double").alias("cum_quarterly_present"),
        F.sum("enrolled").over(qtd).cast("long").alias("cum_quarterly_enrolled"),
        F.sum("present").over(wtd).cast("double").alias("cum_weekly_present"),
        F.sum("enrolled").over(wtd).cast("long").alias("cum_weekly_enrolled"),
    )
    ytd_ada = ada(F.col("ytd_present"), F.col("ytd_enrolled"))
    q_ada = ada(F.col("cum_quarterly_present"), F.col("cum_quarterly_enrolled")) if period_ratios else ytd_ada
    w_ada = ada(F.col("cum_weekly_present"), F.col("cum_weekly_enrolled")) if period_ratios else ytd_ada
    out = out.select(
        *daily.columns,
        "ytd_present",
        "ytd_enrolled",
        ytd_ada.alias("ytd_ada"),
        "cum_quarterly_present",
        "cum_quarterly_enrolled",
        q_ada.alias("quarterly_ada"),
        "cum_weekly_present",
        "cum_weekly_enrolled",
        w_ada.alias("weekly_ada"),
    )
    if last_day_only:
        last = F.max("date").over(Window.partitionBy(*g, "week_of_date"))
        out = out.withColumn("_last_day", last).where(F.col("date") == F.col("_last_day")).drop("_last_day")
    return out


def active_numbers(students: DataFrame) -> DataFrame:
    """Distinct student numbers of active (``enroll_status = 0``) records."""
    return students.where(F.col("enroll_status") == 0).select("student_number").distinct()


STUDENT_KEYS = ("student_number", "lastfirst", "grade_level", "school_abbrev")


def student_totals(fact: DataFrame, students: DataFrame) -> DataFrame:
    """Year-to-date sums and ADA per active student, school and grade.

    A semi join with the distinct active numbers keeps each student's rows
    once, even when a number has two active records.
    """
    active = fact.join(active_numbers(students), "student_number", "left_semi")
    totals = active.dropna(subset=list(STUDENT_KEYS)).groupBy(*STUDENT_KEYS).agg(*measure_sums())
    return totals.withColumn("ada", ada(F.col("present"), F.col("enrolled")))


def student_ada(fact: DataFrame, students: DataFrame) -> DataFrame:
    """Ranked year-to-date ADA for active students. The totals are computed for each step of the ranking; large jobs write them first."""
    return ranked_students(student_totals(fact, students))


def ranked_students(totals: DataFrame) -> DataFrame:
    """Student totals, written before, with their rank: 1 is the worst attendance in its school and grade."""
    ranked = dense_rank(totals, "ada", "ada_rank", ("school_abbrev", "grade_level"))
    return ranked.select(*STUDENT_KEYS, "enrolled", "present", "absent", "ada", "ada_rank").orderBy(
        "school_abbrev", "grade_level", F.asc_nulls_last("ada_rank"), "student_number"
    )


def school_ytd(fact: DataFrame, grain=SCHOOL_GRAIN) -> DataFrame:
    """Daily enrolled and present sums with year-to-date running sums and ADA per grain."""
    daily = fact.dropna(subset=["date", *grain]).groupBy("date", *grain).agg(
        F.sum("enrolled").cast("long").alias("enrolled"), F.sum("present").cast("double").alias("present")
    )
    w = Window.partitionBy(*grain).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = daily.select(
        "date",
        *grain,
        "enrolled",
        "present",
        F.sum("present").over(w).cast("double").alias("ytd_present"),
        F.sum("enrolled").over(w).cast("long").alias("ytd_enrolled"),
    )
    return out.withColumn("ytd_ada", ada(F.col("ytd_present"), F.col("ytd_enrolled")))
