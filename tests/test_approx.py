"""Sketch-based reports stay within their stated error of the exact answers."""

import math
import os

from pyspark.sql import functions as F

from rollcall.functions.calendar import week_start
from rollcall.plans import dashboard


def test_weekly_students_close_to_exact(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    fact = dashboard.attend_student(spark, base)
    exact = (
        fact.where(F.col("enrolled") == 1)
        .withColumn("week_of_date", week_start(F.col("date")))
        .groupBy("school_abbrev", "week_of_date")
        .agg(F.countDistinct("studentid").alias("exact"))
    )
    approx = dashboard.approx_weekly_students(spark, base)
    rows = exact.join(approx, ["school_abbrev", "week_of_date"], "full").collect()
    assert rows
    for r in rows:
        assert r.exact is not None and r.students is not None
        if r.exact < 100:
            assert r.students == r.exact
        else:
            assert abs(r.students - r.exact) <= 0.03 * r.exact


def test_ada_percentiles_rank_error(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    ytd = dashboard.attend_student_ytd(spark, base).where(F.col("ada").isNotNull())
    values = {}
    for r in ytd.select("school_abbrev", "ada").collect():
        values.setdefault(r.school_abbrev, []).append(r.ada)
    for r in dashboard.approx_ada_percentiles(spark, base).collect():
        v = sorted(values[r.school_abbrev])
        assert r.rated == len(v)
        assert r.p10 <= r.p50 <= r.p90
        for q, p in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(v))
            positions = [i + 1 for i, x in enumerate(v) if x == p]
            tol = max(1, 0.01 * len(v))
            assert any(abs(pos - target) <= tol for pos in positions)
