"""Tenant envelopes on small made-up responses: tagging, tombstones, slice choice and failed requests."""

import datetime as dt
import json

from rollcall.plans import tenant_ingest
from rollcall.sources import tenant as tn

T = dt.datetime
D = dt.date
SCHEMA = "response_id long, tenant string, endpoint string, sdt date, edt date, fetched_at timestamp, http_status int, body string"


def body(data, deleted=None, with_deleted=True):
    env = {"data": data}
    if with_deleted:
        env["deleted_data"] = deleted if deleted is not None else []
    return json.dumps(env)


def responses(spark):
    # Made-up responses of two schools; names and ids are invented for the test.
    day = D(2030, 9, 2)
    rows = [
        (1, "North", "behavior", day, day, T(2030, 9, 3, 1), 200,
         body([{"DLSAID": 1, "school_name": "stale", "PointValue": "-1"}], [{"DLSAID": 9, "school_name": "Old"}])),
        (2, "North", "behavior", day, day, T(2030, 9, 10, 1), 200,
         body([{"DLSAID": 1, "PointValue": "2"}, {"DLSAID": 2, "Notes": "x, \"y\""}], [])),
        (3, "North", "behavior", day, day, T(2030, 9, 11, 1), 200, body([], [])),
        (4, "North", "behavior", day, day, T(2030, 9, 12, 1), 500, '{"error": "boom"}'),
        (5, "South", "behavior", day, day, T(2030, 9, 3, 1), 200, body([{"DLSAID": 5}], [{"DLSAID": 6}])),
        (6, "South", "daily-attendance", day, day, T(2030, 9, 3, 1), 200, body([{"StudentID": 7, "Code": "A"}], with_deleted=False)),
        (7, "South", "users", None, None, T(2030, 9, 3, 1), 200, body([{"DLUserID": 1, "Active": "Y"}], with_deleted=False)),
        (8, "South", "users", None, None, T(2030, 9, 4, 1), 200, body([{"DLUserID": 1, "Active": "N"}, {"DLUserID": 2}], with_deleted=False)),
        (9, "South", "users", None, None, T(2030, 9, 5, 1), 429, "<html>busy</html>"),
        (10, "South", "users", None, None, T(2030, 9, 6, 1), 200, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_slices_tags_and_tombstones(spark):
    rows = tn.mirror_rows(responses(spark)).collect()
    by_slice = {}
    for r in rows:
        by_slice.setdefault((r.tenant, r.endpoint, r.slice_date), []).append(r)
    north = by_slice[("North", "behavior", D(2030, 9, 2))]
    assert {r.response_id for r in north} == {2}
    assert sorted(json.loads(r.record)["DLSAID"] for r in north) == [1, 2]
    assert all(r.school_name == "North" and r.is_deleted == 0 for r in north)
    south = sorted(by_slice[("South", "behavior", D(2030, 9, 2))], key=lambda r: r.is_deleted)
    assert [(r.is_deleted, r.school_name) for r in south] == [(0, "South"), (1, None)]
    daily = by_slice[("South", "daily-attendance", D(2030, 9, 2))]
    assert [r.is_deleted for r in daily] == [None]
    users = by_slice[("South", "users", None)]
    assert {r.response_id for r in users} == {8} and len(users) == 2


def test_first_fetch_tombstone_keeps_its_own_school(spark):
    first = responses(spark).where("response_id = 1")
    rows = {json.loads(r.record)["DLSAID"]: r for r in tn.mirror_rows(first).collect()}
    assert rows[1].school_name == "North" and rows[9].school_name == "Old" and rows[9].is_deleted == 1


def test_failed_side_output_and_counts(spark):
    df = responses(spark)
    assert sorted(r.response_id for r in tn.failed_responses(df).collect()) == [4, 9, 10]
    counts = {(r.tenant, r.endpoint): (r.rows, r.live_rows, r.deleted_rows) for r in tn.slice_counts(tn.mirror_rows(df)).collect()}
    assert counts[("South", "behavior")] == (2, 1, 1)
    corr = tn.slice_corrections(df).collect()
    assert [(r.tenant, r.responses, r.first_rows, r.last_rows) for r in corr] == [("North", 3, 1, 0)]


def test_typed_and_current_behavior(spark):
    typed = tn.behavior(tn.mirror_rows(responses(spark)))
    current = {(r.tenant, r.dlsaid): r for r in tn.behavior_current(typed).collect()}
    assert set(current) == {("North", 1), ("North", 2), ("South", 5)}
    assert current[("North", 1)].point_value == 2
    assert current[("North", 2)].notes == 'x, "y"'


def test_a_typed_table_reads_only_its_endpoint(spark, tmp_path):
    base = str(tmp_path)
    responses(spark).write.parquet(f"{base}/tenant_responses.parquet")
    plan = tenant_ingest.tenant_users(spark, base)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("EqualTo(endpoint,users)" in line for line in scans)
    assert {r.dl_user_id for r in tenant_ingest.tenant_users(spark, base).collect()} == {1, 2}
