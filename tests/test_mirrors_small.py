"""Mirror jobs on small made-up landings: page completeness, emptied slices, per-term replacement."""

import datetime as dt
import io
import json
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from rollcall.config import job_dir
from rollcall.plans import assessments
from rollcall.plans.tenant_ingest import dataset_key, publish_slices

T = dt.datetime
SIS = (
    "response_id long, instance string, table_name string, query_expression string, kind string, page int, "
    "page_size int, fetched_at timestamp, http_status int, body string"
)


def page(table, ids):
    return json.dumps({"record": [{"id": i, "name": table, "tables": {table: {"dcid": str(i), "name": f"n{i}"}}} for i in ids]})


def sis_rows(page2_ok):
    # Made-up paging landings: a 3-row slice in pages of 2, and an empty slice.
    q = "termid=ge=100;termid=lt=200"
    rows = [
        (1, "d1", "bell_schedule", None, "count", None, 2, T(2030, 1, 1, 0, 0), 200, '{"count": 3}'),
        (2, "d1", "bell_schedule", None, "page", 1, 2, T(2030, 1, 1, 0, 1), 200, page("bell_schedule", [1, 2])),
        (3, "d1", "bell_schedule", None, "page", 2, 2, T(2030, 1, 1, 0, 2), 500, '{"message": "error"}'),
        (4, "d1", "cc", q, "count", None, 2, T(2030, 1, 1, 0, 3), 200, '{"count": 0}'),
    ]
    if page2_ok:
        rows.append((5, "d1", "bell_schedule", None, "page", 2, 2, T(2030, 1, 1, 0, 9), 200, page("bell_schedule", [3])))
    return rows


def test_a_large_slice_is_written_by_several_tasks(spark, tmp_path):
    # Made-up rows: one snapshot holds nearly all of them.
    rows = spark.range(60_000).select(
        F.lit("users").alias("endpoint"),
        F.when(F.col("id") < 10, "South").otherwise("North").alias("tenant"),
        F.lit(None).cast("date").alias("slice_date"),
        F.sha2(F.col("id").cast("string"), 256).alias("record"),
    )
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "256k")
    try:
        publish_slices(rows, str(tmp_path / "slices"))
    finally:
        spark.conf.set(size, before)
    parts = list((tmp_path / "slices" / "endpoint=users" / "tenant=North").rglob("part-*"))
    assert len(parts) > 1
    assert spark.read.json(str(tmp_path / "slices")).count() == 60_000


def archive(term, n, results=None):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("StudentsBySchool.csv", "TermName,StudentID\r\n" + "".join(f"{term},{i}\r\n" for i in range(n)))
        scores = "".join(f"{term},{i},{200 + i}\r\n" for i in range(n if results is None else results))
        z.writestr("AssessmentResults.csv", f"TermName,StudentID,Score\r\n{scores}")
    return buf.getvalue()


def test_terms_replace_only_their_own_partition(spark, tmp_path):
    # Made-up assessment downloads for two terms.
    base = str(tmp_path / "landing")
    schema = "archive_id long, account string, file_name string, fetched_at timestamp, http_status int, body binary"
    first = [(1, "a", "x.zip", T(2030, 9, 1), 200, archive("Fall 2030-2031", 3)), (2, "a", "x.zip", T(2031, 1, 5), 200, archive("Winter 2030-2031", 2))]
    spark.createDataFrame(first, schema).write.parquet(f"{base}/assessment_archives.parquet")
    assessments.ingest_assessments(spark, base).count()
    later = [(3, "a", "x.zip", T(2031, 1, 9), 200, archive("Winter 2030-2031", 4))]
    spark.createDataFrame(later, schema).write.mode("overwrite").parquet(f"{base}/assessment_archives.parquet")
    assessments.ingest_assessments(spark, base).count()
    out = job_dir(spark, "assessments", dataset_key(base), "tables", "AssessmentResults")
    got = spark.read.option("header", "true").csv(out)
    by_term = {r.term_slug: r["count"] for r in got.groupBy("term_slug").count().collect()}
    assert by_term == {"Fall_2030_2031": 3, "Winter_2030_2031": 4}
    assert set(got.columns) == {"account", "TermName", "StudentID", "SchoolName", "Subject", "TestType", "TestName", "TestID",
                                "TestStartDate", "TestDurationMinutes", "Score", "StandardError", "Percentile", "term_slug"}


def test_a_damaged_download_is_listed_and_the_others_load(spark, tmp_path):
    # Made-up downloads; in the second a byte of the stored results is changed.
    base = str(tmp_path / "landing")
    schema = "archive_id long, account string, file_name string, fetched_at timestamp, http_status int, body binary"
    good, damaged = archive("Fall 2030-2031", 3), bytearray(archive("Winter 2030-2031", 2))
    damaged[damaged.rindex(b"201")] ^= 1
    rows = [(1, "a", "x.zip", T(2030, 9, 1), 200, good), (2, "a", "x.zip", T(2031, 1, 5), 200, bytes(damaged))]
    spark.createDataFrame(rows, schema).write.parquet(f"{base}/assessment_archives.parquet")
    assert {r.archive_id for r in assessments.ingest_assessments(spark, base).collect()} == {1}
    failed = spark.read.parquet(job_dir(spark, "assessments", dataset_key(base), "failed_downloads"))
    assert [r.archive_id for r in failed.collect()] == [2]


def test_a_table_without_rows_empties_its_term(spark, tmp_path):
    # Made-up downloads: the later one has students but no results, another has no students at all.
    base = str(tmp_path / "landing")
    schema = "archive_id long, account string, file_name string, fetched_at timestamp, http_status int, body binary"

    def ingest(rows):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{base}/assessment_archives.parquet")
        assessments.ingest_assessments(spark, base)

    first = (1, "a", "x.zip", T(2030, 9, 1), 200, archive("Fall 2030-2031", 3))
    ingest([first])
    ingest([first, (2, "a", "x.zip", T(2030, 9, 8), 200, archive("Fall 2030-2031", 3, results=0)), (3, "a", "x.zip", T(2030, 9, 9), 200, archive("-", 0))])
    root = job_dir(spark, "assessments", dataset_key(base))
    tables = {t: spark.read.option("header", "true").csv(f"{root}/tables/{t}").count() for t in ("StudentsBySchool", "AssessmentResults")}
    assert tables == {"StudentsBySchool": 3, "AssessmentResults": 0}
    terms = {r.archive_id: (r.term_slug, r.kept) for r in assessments.archive_terms(spark, base).collect()}
    assert terms == {1: ("Fall_2030_2031", False), 2: ("Fall_2030_2031", True), 3: (None, False)}
    assert [r.archive_id for r in spark.read.parquet(f"{root}/failed_downloads").collect()] == [3]
