"""Streaming jobs: several micro-batches, a stop and a resume give the same result as the batch statement."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from helpers import assert_same_rows
from rollcall.config import dataset_key, job_dir
from rollcall.plans import reference_sql, streams


def split_folder(src_dir, table, order, parts, copy=(), first_parts=None):
    """A fresh folder holding ``table`` cut into ``parts`` files in ``order``, and the ``copy`` tables whole."""
    dst = tempfile.mkdtemp(prefix="rollcall-stream-")
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet")).sort_by([(c, "ascending") for c in order])
    n = t.num_rows
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    pieces = [t.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(parts)]
    for name in copy:
        shutil.copy(os.path.join(src_dir, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))

    def land(i):
        pq.write_table(pieces[i], os.path.join(dst, f"{table}-{i:03d}.parquet"))

    for i in range(first_parts if first_parts is not None else parts):
        land(i)
    return dst, land


def stored_as_folder(src_dir, table, parts, copy=()):
    """A fresh folder holding ``table`` as a folder of ``parts`` files, and the ``copy`` tables as files."""
    dst = tempfile.mkdtemp(prefix="rollcall-stream-")
    for name in copy:
        shutil.copy(os.path.join(src_dir, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    os.mkdir(os.path.join(dst, f"{table}.parquet"))
    for i in range(parts):
        pq.write_table(t.take(list(range(i, t.num_rows, parts))), os.path.join(dst, f"{table}.parquet", f"part-{i}.parquet"))
    return dst


@pytest.fixture
def isolated(spark):
    """Jobs keep state per data folder, and every test lands its data in a fresh folder."""
    return spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_marks_batches_and_resume(isolated, data_root, folder):
    src = os.path.join(data_root, folder)
    dst, land = split_folder(src, "attendance_marks", ["transaction_date", "id"], 3, first_parts=2)
    streams.merge_marks_incremental(isolated, dst, max_files_per_trigger=1).count()
    land(2)
    df = streams.merge_marks_incremental(isolated, dst, max_files_per_trigger=1)
    assert df.count() == df.select("id").distinct().count()
    assert_same_rows(df, src, reference_sql("merge_marks_incremental"))


def test_stream_tenant_ingest_batches(isolated, data_root):
    src = os.path.join(data_root, "odd")
    dst, land = split_folder(src, "tenant_responses", ["fetched_at", "response_id"], 3, first_parts=2)
    streams.stream_tenant_ingest(isolated, dst, max_files_per_trigger=1).count()
    land(2)
    df = streams.stream_tenant_ingest(isolated, dst, max_files_per_trigger=1)
    assert_same_rows(df, src, reference_sql("stream_tenant_ingest"))


def test_merge_marks_compaction(isolated, data_root):
    src = os.path.join(data_root, "odd")
    dst, land = split_folder(src, "attendance_marks", ["transaction_date", "id"], 5, first_parts=3)
    streams.merge_marks_incremental(isolated, dst, max_files_per_trigger=1, compact_every=2).count()
    land(3)
    streams.merge_marks_incremental(isolated, dst, max_files_per_trigger=1, compact_every=2).count()
    land(4)
    df = streams.merge_marks_incremental(isolated, dst, max_files_per_trigger=1, compact_every=2)
    assert_same_rows(df, src, reference_sql("merge_marks_incremental"))
    bases = os.listdir(job_dir(isolated, "streams", streams.STATE_VERSION, "merge_marks", dataset_key(dst), "base"))
    assert any(b.startswith("upto=") for b in bases)


def test_merge_marks_of_a_table_stored_as_a_folder(isolated, data_root):
    src = os.path.join(data_root, "odd")
    dst = stored_as_folder(src, "attendance_marks", 3)
    assert_same_rows(streams.merge_marks_incremental(isolated, dst), src, reference_sql("merge_marks_incremental"))


def test_tenant_ingest_of_responses_stored_as_a_folder(isolated, data_root):
    src = os.path.join(data_root, "odd")
    dst = stored_as_folder(src, "tenant_responses", 3)
    assert_same_rows(streams.stream_tenant_ingest(isolated, dst), src, reference_sql("stream_tenant_ingest"))
