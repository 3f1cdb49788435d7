"""Streaming jobs over attendance marks: keyed upsert and daily totals kept current.

Both follow ``attendance_marks`` as a file stream. The upsert lands the latest
version of each mark in a micro-batch in a folder of that batch and keeps no
state; the table is the latest version per id over all folders. The totals job appends marks to a log and
recomputes only the (date, school) rows the batch touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.schemas import MARK_COLUMNS


def latest_version(marks: DataFrame) -> DataFrame:
    """Per mark id, the version with the latest ``transaction_date``."""
    return marks.groupBy("id").agg(F.max_by(F.struct(*MARK_COLUMNS), "transaction_date").alias("r")).select("r.*")


def upsert_batches(marks: DataFrame, batch_id: int, target: str) -> None:
    """Land the latest versions of one micro-batch in the batch's own folder; a replay rewrites the same rows."""
    latest_version(marks).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
        f"{target}/batch_id={batch_id}"
    )


def _latest_base(spark: SparkSession, root: str) -> int | None:
    """Batch id up to which the newest complete base holds the table, or None without a base."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema("upto long").json(f"{root}/complete_bases").agg(F.max("upto")).first()[0]
    except AnalysisException:
        return None


def read_upserted(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The upserted table: per id, the version with the latest ``transaction_date``.

    Reads the newest complete base (if any) and only the batch folders after
    it, so the read cost follows the batches since the last compaction.
    """
    log = spark.read.schema(schema + ", batch_id long").parquet(f"{root}/table")
    upto = _latest_base(spark, root)
    if upto is not None:
        base = spark.read.schema(schema).parquet(f"{root}/base/upto={upto}")
        log = base.unionByName(log.where(F.col("batch_id") > upto).drop("batch_id"))
    return latest_version(log)


def compact_upserts(spark: SparkSession, root: str, schema: str, every: int) -> None:
    """Fold the table into a new base once ``every`` batches landed after the newest base.

    The base is written to its own new folder (``base/upto=N``) and listed as
    complete afterwards, so one that was cut off is never read. Earlier bases
    and batch folders are left in place and simply no longer read.
    """
    upto = _latest_base(spark, root)
    batches = spark.read.schema(schema + ", batch_id long").parquet(f"{root}/table").select("batch_id")
    if upto is not None:
        batches = batches.where(F.col("batch_id") > upto)
    stats = batches.agg(F.countDistinct("batch_id").alias("n"), F.max("batch_id").alias("last")).first()
    if stats["n"] < every:
        return
    read_upserted(spark, root, schema).write.mode("overwrite").parquet(f"{root}/base/upto={stats['last']}")
    spark.createDataFrame([(stats["last"],)], "upto long").coalesce(1).write.mode("append").json(f"{root}/complete_bases")


def log_marks(marks: DataFrame, batch_id: int, target: str) -> None:
    """Land one micro-batch in the log, a folder for each date in the batch's own folder; a replay rewrites it.

    Marks without a date count for no day and are left out.
    """
    dated = marks.where("date is not null")
    # Small dates share a task; Spark splits one that is larger than its advised partition size.
    dated.hint("rebalance", F.col("date")).write.mode("overwrite").partitionBy("date").parquet(f"{target}/batch_id={batch_id}")


def read_marks_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All logged marks with their ``batch_id``; both it and ``date`` are folders, so filters on them skip files."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(path)


def of_touched_dates(log: DataFrame, fresh: DataFrame) -> DataFrame:
    """The logged marks of the dates that ``fresh`` has marks for; only their files are read."""
    dates = [r["date"] for r in fresh.select("date").distinct().collect()]  # at most the days of one school year
    return log.where(F.col("date").isin(dates))


def touched_days(batch_marks: DataFrame, spine: DataFrame, schools: DataFrame) -> DataFrame:
    """(date, schoolid) of all rows behind the totals that this batch's marks change.

    Totals are kept by abbreviation, so a mark touches every school that shares it.
    """
    keys = batch_marks.select("studentid", "date").distinct()
    names = schools.select("schoolid", "school_abbrev").distinct()
    touched = spine.join(keys, ["studentid", "date"], "left_semi").join(names, "schoolid").select("date", "school_abbrev").distinct()
    return touched.join(names, "school_abbrev").select("date", "schoolid").distinct()


def daily_school_totals(fact: DataFrame) -> DataFrame:
    """Daily school totals with ``pct_present``, the streaming totals' columns."""
    from rollcall.functions.rates import ratio
    from rollcall.operators.attendance import daily_totals

    d = daily_totals(fact, ("school_abbrev",))
    return d.select(
        "date", "school_abbrev", "enrolled", "present", "absent", ratio(F.col("present"), F.col("enrolled")).alias("pct_present")
    )


def recompute_totals(
    spine: DataFrame, marks_log: DataFrame, codes: DataFrame, students: DataFrame, schools: DataFrame,
    pairs: DataFrame | None, as_of: dt.date,
) -> DataFrame:
    """Daily school totals over ``pairs`` of (date, schoolid), or over everything when ``pairs`` is None."""
    from rollcall.operators.attendance import attend_student

    s = spine if pairs is None else spine.join(pairs, ["date", "schoolid"], "left_semi")
    m = marks_log if pairs is None else marks_log.join(pairs.select("date").distinct(), "date", "left_semi")
    return daily_school_totals(attend_student(s, m, codes, students, schools, as_of))


def read_latest_totals(spark: SparkSession, path: str) -> DataFrame:
    """Per (date, school), the totals row of the latest batch that recomputed it."""
    log = spark.read.parquet(path)
    cols = ["enrolled", "present", "absent", "pct_present"]
    latest = log.groupBy("date", "school_abbrev").agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
    return latest.select("date", "school_abbrev", *[F.col(f"r.{c}").alias(c) for c in cols])
