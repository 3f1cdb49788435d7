"""Writers keep their replace semantics, exports round-trip, and the analytic plans stay JVM-side."""

import os

from pyspark.sql import functions as F

from rollcall.config import ship_package
from rollcall.plans import dashboard, tenant_ingest
from rollcall.sinks import arrow_ipc
from rollcall.sinks.files import current_run, publish_run, replace_partitions


def test_dynamic_overwrite_keeps_absent_slices(spark, tmp_path):
    path = str(tmp_path / "t")
    a = spark.createDataFrame([("x", 1), ("y", 2)], "slice string, v int")
    replace_partitions(a, path, ["slice"])
    replace_partitions(spark.createDataFrame([("x", 9)], "slice string, v int"), path, ["slice"])
    replace_partitions(spark.createDataFrame([], "slice string, v int"), path, ["slice"])
    got = sorted((r.slice, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("x", 9), ("y", 2)]


def test_arrow_ipc_round_trip_and_rerun(spark, tmp_path):
    ship_package(spark)
    arrow_ipc.register(spark)
    df = spark.range(0, 1000, numPartitions=4).select(
        F.col("id"), (F.col("id") % 7).cast("int").alias("k"), F.when(F.col("id") % 5 == 0, None).otherwise(F.lit("s")).alias("s")
    )
    root = str(tmp_path / "export")
    for _ in range(2):
        publish_run(spark, root, lambda run: df.write.format(arrow_ipc.FORMAT_NAME).mode("append").save(run))
    run = current_run(spark, root)
    files = [f for f in os.listdir(run) if f.endswith(".arrow")]
    assert len(files) == 4
    back = spark.read.format(arrow_ipc.FORMAT_NAME).load(run)
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())


def test_export_matches_fact(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    exported = dashboard.export_attend_student_ipc(spark, base)
    fact = dashboard.attend_student(spark, base)
    assert exported.schema == fact.schema
    assert exported.exceptAll(fact).count() == 0 and fact.exceptAll(exported).count() == 0


def test_marts_job_is_repeatable(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    first = {r.mart: r.rows for r in dashboard.attendance_marts(spark, base).collect()}
    second = {r.mart: r.rows for r in dashboard.attendance_marts(spark, base).collect()}
    assert first == second and len(first) == 8
    assert first["attend_student"] == dashboard.attend_student(spark, base).count()
    assert first["ada_weekly_grade_hr"] == first["attend_date_grade_hr"]
    from rollcall.config import dataset_key, job_dir

    for name in first:
        written = spark.read.parquet(job_dir(spark, "dashboard", dataset_key(base), "marts", name))
        direct = getattr(dashboard, name)(spark, base)
        assert written.columns == direct.columns
        assert written.exceptAll(direct).count() == 0 and direct.exceptAll(written).count() == 0


def test_tenant_mirror_rerun_changes_nothing(spark, data_root):
    base = os.path.join(data_root, "odd")
    a = tenant_ingest.mirror_tenant_endpoints(spark, base).count()
    b = tenant_ingest.mirror_tenant_endpoints(spark, base).count()
    assert a == b


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_is_jvm_side_with_pushdown(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = _plan(dashboard.ada_weekly_school(spark, base))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    assert "PushedFilters: [IsNotNull(yearid), GreaterThanOrEqual(yearid,33)" in plan
