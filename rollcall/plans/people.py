"""Students and staff across systems: identity map, support profiles, and staff details over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.config import DEFAULT_AS_OF, dataset_key, job_dir
from rollcall.functions.rates import ada
from rollcall.operators.attendance import active_numbers
from rollcall.plans import assessments, dashboard, sis_mirror, tenant_ingest
from rollcall.sinks.files import replace_table
from rollcall.sources import archives as ar
from rollcall.sources import tenant as tn
from rollcall.sources.tables import read_table

#: The assessment window that support meetings look at.
PROFILE_TERM = "Winter_2023_2024"


def crosswalk(sis: DataFrame, platform: DataFrame, assessed: DataFrame) -> DataFrame:
    """Which systems know each student number, and under which ids.

    The inputs have the number as text in ``student_number``; the first two also
    an ``id``. Numbers are compared as text without outer blanks.
    """
    none, sides = F.lit(None).cast("long"), []
    for k, side in enumerate((sis, platform, assessed)):
        key = F.col("id").cast("long") if k < 2 else none
        sides.append(side.select(F.trim("student_number").alias("student_number"), F.lit(k).alias("side"), key.alias("id")))
    every = sides[0].union(sides[1]).union(sides[2]).where(F.col("student_number") != "").distinct()

    def ids(k: int):
        return F.sort_array(F.collect_set(F.when(F.col("side") == k, F.col("id"))))

    def known(k: int):
        return F.bool_or(F.col("side") == k)

    return every.groupBy("student_number").agg(
        ids(0).alias("sis_ids"), ids(1).alias("platform_ids"),
        known(0).alias("in_sis"), known(1).alias("in_platform"), known(2).alias("in_assessment"),
    )


def student_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every student number of the SIS, the behaviour platform and the assessment exports, and who is missing where."""
    record = F.from_json("record", "struct<StudentSchoolID:string, StudentID:string>")
    platform = tenant_ingest.mirror_rows(spark, base_dir).select(record.alias("r")).select(
        F.col("r.StudentSchoolID").alias("student_number"), F.col("r.StudentID").try_cast("bigint").alias("id")
    )
    sis = read_table(spark, base_dir, "sis_students").select(F.col("student_number").cast("string").alias("student_number"), "id")
    assessed = assessments.students_by_school(spark, base_dir).select(F.col("StudentID").alias("student_number"))
    return crosswalk(sis, platform, assessed)


def student_support_profile(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write one profile of each active student for support meetings: attendance, behaviour, grades and assessment.

    Each source is summed per student number before it is joined, so none
    multiplies the counts of another.
    """
    students = read_table(spark, base_dir, "sis_students")
    attendance = dashboard.attend_student_ytd(spark, base_dir, as_of).groupBy("student_number").agg(
        F.sum("enrolled").alias("enrolled"), F.sum("present").alias("present")
    )
    behaviour = tenant_ingest.behavior_current(spark, base_dir).groupBy(F.trim("student_school_id").alias("number_text")).agg(
        F.count(F.lit(1)).alias("behavior_events"), F.sum("point_value").alias("behavior_points")
    )
    numbers = students.select(F.col("id").alias("studentid"), "student_number")
    failed = sis_mirror.mirror_storedgrades(spark, base_dir).where(F.col("grade") == "F").join(numbers, "studentid")
    grades = failed.groupBy("student_number").agg(F.countDistinct("dcid").alias("failed_grades"))
    scores = ar.scores(assessments.assessment_results(spark, base_dir)).where(F.col("term_slug") == PROFILE_TERM)
    tests = scores.groupBy(F.trim("StudentID").try_cast("bigint").alias("student_number")).agg(
        F.count(F.lit(1)).alias("tests"), F.avg("score").alias("mean_score")
    )
    active = active_numbers(students).withColumn("number_text", F.col("student_number").cast("string"))
    joined = active.join(behaviour, "number_text", "left")
    for side in (attendance, grades, tests):
        joined = joined.join(side, "student_number", "left")

    def filled(name: str, kind: str = "long"):
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    profiles = joined.select(
        "student_number", filled("enrolled"), filled("present", "double"), ada(F.col("present"), F.col("enrolled")).alias("ada"),
        filled("behavior_events"), filled("behavior_points"), filled("failed_grades"), filled("tests"), "mean_score",
    )
    path = job_dir(spark, "student_support_profile", dataset_key(base_dir))
    replace_table(profiles, path)
    return spark.read.schema(profiles.schema).parquet(path)


_DETAILS = ("first_name", "last_name", "title", "active")


def staff_versions(snapshots: DataFrame) -> DataFrame:
    """Dated versions of each staff member from snapshots (``tenant, response_id, fetched_at, data``).

    A version lasts while successive snapshots of the tenant list the person
    with the same details. Snapshots are numbered without their contents.
    """
    order = Window.partitionBy("tenant").orderBy("fetched_at", "response_id")
    numbered = snapshots.select(
        "response_id", F.row_number().over(order).alias("n"), F.lead("fetched_at").over(order).alias("next_at")
    )
    users = snapshots.select("tenant", "response_id", "fetched_at", F.posexplode("data").alias("place", "record"))
    r = F.from_json("record", "struct<DLUserID:string, FirstName:string, LastName:string, Title:string, Active:string>")
    users = users.withColumn("r", r).select(
        "tenant", "response_id", "fetched_at", "place", F.col("r.DLUserID").try_cast("bigint").alias("dl_user_id"),
        F.struct(
            F.col("r.FirstName").alias("first_name"), F.col("r.LastName").alias("last_name"),
            F.col("r.Title").alias("title"), (F.col("r.Active") == "Y").alias("active"),
        ).alias("details"),
    )
    listed = users.where("dl_user_id is not null").groupBy("tenant", "dl_user_id", "response_id", "fetched_at").agg(
        F.max_by("details", "place").alias("details")
    )
    person = Window.partitionBy("tenant", "dl_user_id").orderBy("n")
    seen = listed.join(numbered, "response_id")
    goes_on = (F.lag("n").over(person) == F.col("n") - 1) & F.lag("details").over(person).eqNullSafe(F.col("details"))
    begun = seen.withColumn("begins", F.when(goes_on, 0).otherwise(1))
    versions = begun.withColumn("version", F.sum("begins").over(person).cast("int"))
    return versions.groupBy("tenant", "dl_user_id", "version").agg(
        F.min_by("details", "n").alias("d"), F.min_by("fetched_at", "n").alias("valid_from"), F.max_by("next_at", "n").alias("valid_to")
    ).select("tenant", "dl_user_id", "version", *[F.col(f"d.{c}").alias(c) for c in _DETAILS], "valid_from", "valid_to")


def staff_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the dated history of every school's staff from all good, non-empty snapshots."""
    root = job_dir(spark, "staff_history", dataset_key(base_dir))
    fetched = tn.parse_envelope(tenant_ingest.responses(spark, base_dir).where(F.col("endpoint") == "users"))
    snapshots = fetched.where(F.col("good") & (F.array_size("_env.data") > 0)).select(
        "tenant", "response_id", "fetched_at", F.col("_env.data").alias("data")
    )
    replace_table(snapshots, f"{root}/work/snapshots")
    history = staff_versions(spark.read.schema(snapshots.schema).parquet(f"{root}/work/snapshots"))
    replace_table(history, f"{root}/history")
    return spark.read.schema(history.schema).parquet(f"{root}/history")
