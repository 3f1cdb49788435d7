"""Statements with bound values give the rows of the extracts; quotes in a value stay part of it."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.feather as feather

from rollcall.config import dataset_key, job_dir
from rollcall.plans import dashboard, staging
from rollcall.sinks import arrow_ipc


def test_statements_are_staged_under_their_names(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    staged = {r.name: r for r in staging.stage_sql_results(spark, base).collect()}
    for name in ("students", "attendance", "att_code", "membership", "terms"):
        extract = getattr(dashboard, f"extract_{name}")(spark, base)
        table = spark.read.parquet(job_dir(spark, "staged_sql", dataset_key(base), name))
        assert (staged[name].columns, staged[name].rows) == (extract.columns, extract.count())
        assert table.exceptAll(extract).count() == 0


def test_values_are_never_read_as_sql(spark, tmp_path):
    names = ["O'Connell", "x' OR '1'='1", "o'connell", '"; --']
    rows = spark.createDataFrame([(k, k, "n", n) for k, n in enumerate(names)], "id long, student_number long, lastfirst string, last_name string")
    rows.write.parquet(str(tmp_path / "sis_students.parquet"))
    text = staging.DASHBOARD_STATEMENTS[-1].text
    for k, name in enumerate(names):
        found = staging.run_statement(spark, str(tmp_path), staging.Statement("one", text, {"name": name}))
        assert [r.id for r in found.collect()] == [k]


def test_files_of_other_programs_are_read_in_parts(spark, tmp_path, monkeypatch):
    n = 5000
    table = pa.table({
        "id": pa.array(range(n), pa.int64()),
        "name": pa.array(["a", None, ""] * (n // 3) + ["b"] * (n % 3)).dictionary_encode(),
        "day": pa.array([dt.date(2030, 1, 1)] * n),
        "at": pa.array([dt.datetime(2030, 1, 1, 12)] * n, pa.timestamp("ns")),
    })
    path = str(tmp_path / "marks.feather")
    feather.write_feather(table, path, chunksize=100, compression="lz4")
    feather.write_feather(table.slice(0, 0), str(tmp_path / "empty.feather"))
    arrow_ipc.register(spark)
    found = spark.read.format("arrow_ipc").load(path)
    assert found.dtypes == [("id", "bigint"), ("name", "string"), ("day", "date"), ("at", "timestamp_ntz")]
    assert sorted(tuple(r) for r in found.collect()) == sorted(zip(*(c.to_pylist() for c in table.columns)), key=lambda r: r[0])
    split = arrow_ipc._Reader([path], found.schema)
    monkeypatch.setattr(arrow_ipc, "SPLIT_BYTES", os.path.getsize(path) // 7)
    parts = split.partitions()
    assert 7 <= len(parts) <= 9 and sum(b.num_rows for part in parts for b in split.read(part)) == n

    summary = staging.file_summary(spark, {"marks": path, "empty": str(tmp_path / "empty.feather")}).collect()
    got = {(r.file_name, r.position): (r.column_name, r.type, r.rows, r.filled) for r in summary}
    assert len(got) == 8 and got["marks", 2] == ("name", "STRING", n, n - n // 3) and got["empty", 1] == ("id", "BIGINT", 0, 0)
