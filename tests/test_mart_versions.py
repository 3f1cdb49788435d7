"""Versions of the dashboard marts: all eight at once, earlier ones readable, a broken run unseen."""

import datetime as dt
import os

import pytest

from rollcall.plans import dashboard, mart_versions


def test_versions_are_published_whole(spark, data_root, tmp_path, monkeypatch):
    base, root = os.path.join(data_root, "sf0.001"), str(tmp_path / "marts")
    with pytest.raises(LookupError):
        mart_versions.read_mart(spark, root, "attend_student")
    first, second = dt.date(2024, 1, 29), dt.date(2024, 1, 30)
    assert mart_versions.publish_version(spark, base, root, first) == 1

    before, replaced = {m: mart_versions.read_mart(spark, root, m).count() for m in dashboard.MART_NAMES}, dashboard.build_marts

    def broken(*args):
        marts = replaced(*args)
        return {**marts, dashboard.MART_NAMES[-1]: marts[dashboard.MART_NAMES[-1]].selectExpr("raise_error('made-up failure')")}

    monkeypatch.setattr(dashboard, "build_marts", broken)
    with pytest.raises(Exception, match="made-up failure"):
        mart_versions.publish_version(spark, base, root, second)
    assert {m: mart_versions.read_mart(spark, root, m).count() for m in dashboard.MART_NAMES} == before

    monkeypatch.setattr(dashboard, "build_marts", replaced)
    assert mart_versions.publish_version(spark, base, root, second) == 2
    assert mart_versions.read_mart(spark, root, "attend_student", 1).count() == before["attend_student"]
    rows = {(r.version, r.mart): r for r in mart_versions.version_changes(spark, root).collect()}
    assert len(rows) == 16
    for mart in dashboard.MART_NAMES:
        one, two = rows[1, mart], rows[2, mart]
        assert (one.rows, one.added, one.removed) == (before[mart], before[mart], 0)
        assert two.rows == one.rows + two.added - two.removed
    day = mart_versions.read_mart(spark, root, "attend_student").where(f"date = '{second}'").count()
    assert (rows[2, "attend_student"].added, rows[2, "attend_student"].removed) == (day, 0)


def test_repeated_rows_count_each_time(spark):
    one = spark.createDataFrame([(1, None), (2, "b")], "a int, b string")
    three = spark.createDataFrame([(1, None)] * 3, "a int, b string")
    assert tuple(mart_versions.changed_rows(one, three).first()) == (3, 2, 1)
    assert tuple(mart_versions.changed_rows(one, one.limit(0)).first()) == (0, 0, 2)


def test_first_version_is_counted_without_moving_its_rows(spark, capsys):
    rows = spark.createDataFrame([(1, None)] * 3, "a int, b string")
    found = mart_versions.changed_rows(None, rows)
    assert tuple(found.first()) == (3, 3, 0)
    capsys.readouterr()
    found.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
