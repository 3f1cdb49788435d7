"""Jobs over the membership calendar give the same rows when its days are dealt over many tasks."""

import os

import pytest

from helpers import assert_same_rows
from rollcall.operators import joins
from rollcall.plans import dashboard, reference_sql
from rollcall.sources.tables import read_table


@pytest.mark.parametrize("name", ["membership_anomalies", "mark_quarantine", "absence_streaks"])
def test_school_days_dealt_over_many_tasks(spark, data_root, monkeypatch, name):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 500)
    src = os.path.join(data_root, "odd")
    assert joins.tasks_for(read_table(spark, src, "membership_days")) > 4
    assert_same_rows(getattr(dashboard, name)(spark, src), src, reference_sql(name))
