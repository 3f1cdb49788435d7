"""Streaming jobs over landed attendance marks and tenant responses, run over what is available.

Each entry point starts (or resumes) its streaming query with
``trigger(availableNow=True)``, waits until everything landed so far is
processed, and returns the job's current result table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import DEFAULT_AS_OF, job_dir, year_id_for
from rollcall.operators import extracts as ex
from rollcall.plans.tenant_ingest import dataset_key, publish_slices
from rollcall.schemas import MARK_COLUMNS
from rollcall.sources import tenant as tn
from rollcall.sources.tables import read_table_stream
from rollcall.streaming import marks as sm
from rollcall.streaming import tenant as st
from rollcall.streaming.runner import run_available

STATE_VERSION = "v3"
# Landed files per micro-batch: bounds what one batch, and one key within it, holds.
FILES_PER_TRIGGER = 64
# Landed upsert batches after which the mark table is folded into a new base.
COMPACT_EVERY = 16
MARK_SCHEMA = (
    "id bigint, studentid bigint, schoolid bigint, att_date date, attendance_codeid bigint, yearid int, "
    "att_mode_code string, periodid bigint, ccid bigint, att_comment string, transaction_date timestamp, whomodifiedid bigint"
)
MIRROR_SCHEMA = (
    "response_id bigint, is_deleted int, school_name string, record string, "
    "endpoint string, tenant string, slice_date date"
)


def _root(spark: SparkSession, base_dir: str, job: str) -> str:
    return job_dir(spark, "streams", STATE_VERSION, job, dataset_key(base_dir))


def merge_marks_incremental(
    spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = FILES_PER_TRIGGER, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Upsert attendance marks by id as they land; returns the current table (latest version per id).

    After the run, the batch folders are folded into a new base once
    ``compact_every`` of them landed since the last one.
    """
    root = _root(spark, base_dir, "merge_marks")
    marks = read_table_stream(spark, base_dir, "attendance_marks", max_files_per_trigger).select(*MARK_COLUMNS)
    run_available(marks, f"{root}/checkpoint", foreach_batch=lambda df, i: sm.upsert_batches(df, i, f"{root}/table"))
    sm.compact_upserts(spark, root, MARK_SCHEMA, compact_every)
    return sm.read_upserted(spark, root, MARK_SCHEMA).select(*MARK_COLUMNS)


def stream_daily_totals(
    spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF, max_files_per_trigger: int | None = FILES_PER_TRIGGER
) -> DataFrame:
    """Daily school totals kept current as marks land: each batch recomputes only the rows it touches.

    The log of marks is partitioned by date, and a batch reads the dates it touches.
    """
    from rollcall.plans.dashboard import load_inputs

    root = _root(spark, base_dir, "daily_totals")
    y = year_id_for(as_of)
    inputs = load_inputs(spark, base_dir, as_of)
    spine = inputs.membership.where(F.col("date") <= F.lit(as_of))
    marks = ex.extract_attendance(read_table_stream(spark, base_dir, "attendance_marks", max_files_per_trigger), y)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sm.log_marks(batch, batch_id, f"{root}/marks_log")
        log = sm.read_marks_log(spark, f"{root}/marks_log", marks.schema)
        pairs = None
        if batch_id != 0:
            fresh = log.where(F.col("batch_id") == batch_id)
            pairs = sm.touched_days(fresh, spine, inputs.schools)
            log = sm.of_touched_dates(log, fresh)
        totals = sm.recompute_totals(spine, log.drop("batch_id"), inputs.codes, inputs.students, inputs.schools, pairs, as_of)
        totals.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{root}/totals/batch_id={batch_id}"
        )

    run_available(marks, f"{root}/checkpoint", foreach_batch=handle)
    return sm.read_latest_totals(spark, f"{root}/totals")


def stream_tenant_ingest(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Consume landed tenant responses as they arrive and keep each published slice at its best response."""
    root = _root(spark, base_dir, "tenant_ingest")
    responses = read_table_stream(spark, base_dir, "tenant_responses", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        best = st.batch_best(batch)
        better = st.improved(best, st.read_choices(spark, f"{root}/choices", batch_id))
        publish_slices(tn.unwrap(better), f"{root}/slices")
        better.select(*st.SLICE, "response_id", "fetched_at").withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode(
            "overwrite"
        ).parquet(f"{root}/choices/batch_id={batch_id}")

    run_available(responses, f"{root}/checkpoint", foreach_batch=handle)
    published = spark.read.schema(MIRROR_SCHEMA).json(f"{root}/slices")
    return published.select(*tn.MIRROR_COLUMNS)
