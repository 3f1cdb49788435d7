"""All attendance marts as one version: readers see the eight marts of one run, never two runs mixed.

A run writes its marts into a folder of its own. One row in the list of versions
then makes all of them visible at once; it is the last thing that a run
writes, so a run that breaks off leaves readers on the version before. Earlier
versions keep their folders and stay readable.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import fresh_dir
from rollcall.plans.dashboard import MART_NAMES, write_marts
from rollcall.sinks.files import read_written

_VERSIONS = "version int, as_of date, folder string"


def versions(spark: SparkSession, root: str) -> DataFrame:
    """Published versions under ``root``, numbered from 1."""
    return read_written(spark, f"{root}/versions", _VERSIONS)


def read_mart(spark: SparkSession, root: str, mart: str, version: int | None = None) -> DataFrame:
    """A mart of the newest version, or of the one given."""
    known = versions(spark, root)
    found = (known if version is None else known.where(F.col("version") == version)).orderBy(F.desc("version")).first()
    if found is None:
        raise LookupError(f"no version {version or ''} under {root}")
    return spark.read.parquet(f"{found['folder']}/{mart}")


def publish_version(spark: SparkSession, base_dir: str, root: str, as_of: dt.date) -> int:
    """Build all marts up to ``as_of`` and publish them together; returns the new version's number.

    One job publishes under ``root`` at a time.
    """
    folder = f"{root}/runs/{uuid.uuid4().hex}"
    write_marts(spark, base_dir, as_of, f"{folder}/work", folder)
    version = (versions(spark, root).agg(F.max("version")).first()[0] or 0) + 1
    spark.createDataFrame([(version, as_of, folder)], _VERSIONS).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return version


def changed_rows(before: DataFrame | None, now: DataFrame) -> DataFrame:
    """One row: ``rows`` of ``now``, and how many it has ``added`` to and ``removed`` from ``before``; repeated rows count each time."""
    if before is None:  # every row is new, so none has to be looked up
        return now.agg(F.count("*").alias("rows"), F.count("*").alias("added"), F.lit(0).cast("bigint").alias("removed"))
    both = now.withColumn("_now", F.lit(1)).unionByName(before.withColumn("_now", F.lit(-1)))
    each = both.groupBy(*now.columns).agg(F.sum("_now").alias("_more"), F.count_if(F.col("_now") == 1).alias("_rows"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    return each.agg(
        total(F.col("_rows")).alias("rows"), total(F.greatest("_more", F.lit(0))).alias("added"), total(F.greatest(-F.col("_more"), F.lit(0))).alias("removed")
    )


def version_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each version changed in each mart against the version before it."""
    out, before = None, None
    for r in versions(spark, root).orderBy("version").collect():  # one row for each run
        for mart in MART_NAMES:
            earlier = spark.read.parquet(f"{before}/{mart}") if before else None
            found = changed_rows(earlier, spark.read.parquet(f"{r['folder']}/{mart}"))
            one = found.select(F.lit(r["version"]).alias("version"), F.lit(r["as_of"]).alias("as_of"), F.lit(mart).alias("mart"), "rows", "added", "removed")
            out = one if out is None else out.unionByName(one)
        before = r["folder"]
    if out is None:
        raise LookupError(f"no version under {root}")
    return out


def publish_mart_versions(spark: SparkSession, base_dir: str, days: tuple[dt.date, ...] = (dt.date(2024, 1, 29), dt.date(2024, 1, 30))) -> DataFrame:
    """Publish a version of the marts for each of ``days`` in a new folder; returns what each one changed."""
    root = fresh_dir(spark, "mart_versions")
    for day in days:
        publish_version(spark, base_dir, root, day)
    return version_changes(spark, root)
