"""Behaviour-platform ingestion jobs over landed responses (``tenant_responses``).

The landed table stands for the platform's API: one row per request. The
mirror job publishes one slice per tenant, endpoint and day as gzipped JSON
Lines, replacing a slice only when its chosen response has rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import DEFAULT_AS_OF, dataset_key, job_dir
from rollcall.sources import tenant as tn
from rollcall.sources.tables import read_table

# First day the day-slice endpoints are loaded for.
HISTORY_START = dt.date(2023, 8, 14)
# Requests that a history refresh has open at a time, so the platform is not overrun.
REFRESH_REQUESTS = 16


def responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tenant_responses")


def mirror_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return tn.mirror_rows(responses(spark, base_dir))


def endpoint_rows(spark: SparkSession, base_dir: str, endpoint: str) -> DataFrame:
    """Published rows of one endpoint; bodies of the others are not read."""
    return tn.mirror_rows(responses(spark, base_dir).where(F.col("endpoint") == endpoint))


def publish_slices(rows: DataFrame, path: str) -> None:
    """Write rows as gzipped JSON Lines partitioned by endpoint, tenant and slice day.

    Dynamic partition overwrite replaces exactly the slices present in ``rows``;
    a slice whose response yielded no rows is absent, so its previous files stay.
    """
    from rollcall.sinks.files import replace_partitions

    keys = ["endpoint", "tenant", "slice_date"]
    # Small slices share a task; Spark splits one that is larger than its advised partition size.
    spread = rows.hint("rebalance", *[F.col(k) for k in keys])
    replace_partitions(spread, path, keys, fmt="json", compression="gzip", ignoreNullFields="false")


def mirror_tenant_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole ingestion job: unwrap, tag, merge tombstones, publish each non-empty slice, log counts.

    Failed responses are written to a side table; per-slice row counts to a log
    table. Returns the published rows.
    """
    from rollcall.sinks.files import replace_table

    root = job_dir(spark, "tenant_mirror", dataset_key(base_dir))
    # Bodies are parsed once into a work table; the failure list and the slice
    # choice read it, and the unwrapped rows are written once for publishing,
    # counting and the result.
    replace_table(tn.parse_envelope(responses(spark, base_dir)).drop("body"), f"{root}/work/parsed")
    parsed = spark.read.parquet(f"{root}/work/parsed")
    replace_table(tn.failed_responses(parsed, parsed=True), f"{root}/failed_responses")
    replace_table(tn.unwrap(tn.choose_parsed(parsed)), f"{root}/work/rows")
    rows = spark.read.parquet(f"{root}/work/rows")
    publish_slices(rows, f"{root}/slices")
    replace_table(tn.slice_counts(rows), f"{root}/slice_counts")
    return rows.select(*tn.MIRROR_COLUMNS)


def tenant_slice_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts per published slice."""
    return tn.slice_counts(mirror_rows(spark, base_dir))


def tenant_slice_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day slices fetched more than once, with first and latest good fetch counts."""
    return tn.slice_corrections(responses(spark, base_dir))


def missing_days(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Catch-up list of tenant, day endpoint and day without a good response since the start date."""
    return tn.missing_days(responses(spark, base_dir), HISTORY_START, as_of)


def refresh_history(
    spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF, requests: int = REFRESH_REQUESTS
) -> DataFrame:
    """Weekly full-history refresh of master attendance: one request per tenant and day, non-empty slices replaced.

    The responses are read once, by at most ``requests`` tasks; later steps read
    what these wrote and use the whole cluster.
    """
    from rollcall.sinks.files import replace_table

    root = job_dir(spark, "tenant_history", dataset_key(base_dir))
    wanted = (F.col("endpoint") == "master-attendance") & F.col("sdt").between(HISTORY_START, as_of)
    fetched = tn.parse_envelope(responses(spark, base_dir).where(wanted)).drop("body")
    replace_table(fetched.coalesce(requests), f"{root}/work/parsed")
    rows = tn.unwrap(tn.choose_parsed(spark.read.parquet(f"{root}/work/parsed")))
    publish_slices(rows, f"{root}/slices")
    return rows.select(*tn.MIRROR_COLUMNS)


def tenant_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed behaviour events per tenant and day, tombstones kept as rows."""
    return tn.behavior(endpoint_rows(spark, base_dir, "behavior"))


def tenant_daily_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed daily attendance entries."""
    return tn.daily_attendance(endpoint_rows(spark, base_dir, "daily-attendance"))


def tenant_class_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed class-period attendance entries."""
    return tn.class_attendance(endpoint_rows(spark, base_dir, "class-attendance"))


def tenant_master_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed master attendance with per-period statuses as a map."""
    return tn.master_attendance(endpoint_rows(spark, base_dir, "master-attendance"))


def tenant_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed incidents from each tenant's latest snapshot."""
    return tn.incidents(endpoint_rows(spark, base_dir, "incidents"))


def tenant_suspensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed suspensions from each tenant's latest snapshot."""
    return tn.suspensions(endpoint_rows(spark, base_dir, "suspensions"))


def tenant_referrals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed referrals from each tenant's latest snapshot."""
    return tn.referrals(endpoint_rows(spark, base_dir, "referrals"))


def tenant_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed staff users from each tenant's latest snapshot."""
    return tn.users(endpoint_rows(spark, base_dir, "users"))


def behavior_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current behaviour events with deletions applied."""
    return tn.behavior_current(tenant_behavior(spark, base_dir))


def behavior_points_by_student(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour event counts and points per tenant and student."""
    return tn.behavior_points(behavior_current(spark, base_dir))


def incident_penalty_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents, penalties and penalty days per tenant and student."""
    return tn.incident_penalties(tenant_incidents(spark, base_dir))
