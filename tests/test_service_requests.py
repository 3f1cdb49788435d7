"""Jobs that ask a service: retries, pages that fail for good, days that are asked for again. The services are made up."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from rollcall.plans.fetching import catch_up_days, load_in_ranges
from rollcall.sources.service import ask

TOKEN = "made-up-token"


def paging_service(rows, broken=(), token=TOKEN):
    """Serves ``rows`` numbered records in pages; each page's first request fails, and ``broken`` pages always do."""

    def send(request):
        if request["kind"] == "count":
            return 200, json.dumps({"count": rows[request["table_name"]]})
        if request["page"] in broken:
            raise ConnectionError(f"refused {token}")
        if request["attempt"] == 1:
            return 500, "<html>error</html>"
        size, table = request["page_size"], request["table_name"]
        ids = range((request["page"] - 1) * size, min(request["page"] * size, rows[table]))
        values = lambda k: {c: f"{c}{k}" for c in request["columns"]}
        return 200, json.dumps({"record": [{"id": k, "name": table, "tables": {table: values(k)}} for k in ids]})

    return send


def test_no_secret_reaches_rows(spark, tmp_path):
    requests = spark.createDataFrame([("cc", "page", 2, 10)], "table_name string, kind string, page int, page_size int")
    answer = ask(requests, paging_service({"cc": 25}, broken=(2,)), wait=0).first()
    assert (answer.attempts, answer.http_status, answer.body, answer.error) == (3, None, None, "ConnectionError")
    assert ask(requests.limit(0), paging_service({}), wait=0).count() == 0


def test_only_failed_days_are_asked_for_again(spark, tmp_path):
    root, start, until = str(tmp_path / "days"), dt.date(2030, 1, 1), dt.date(2030, 1, 4)
    asked = str(tmp_path / "asked")
    os.makedirs(asked)

    def service(down):
        def send(request):
            with open(f"{asked}/{request['endpoint']}-{request['sdt']}", "a") as log:
                log.write(".")
            if request["sdt"] in down:
                return 502, None
            data = [{"ID": "1", "n": k} for k in range(request["sdt"].day % 3)]
            return 200, json.dumps({"data": data})

        return send

    tenants = spark.createDataFrame([("North",), ("North",)], "tenant string")
    first = catch_up_days(spark, tenants, service({start}), root, start, until, wait=0)
    outcome = {r.day.day: (r.status, r.attempts, r.rows) for r in first.where(F.col("endpoint") == "behavior").collect()}
    assert first.count() == 16 and outcome == {1: ("failed", 3, 0), 2: ("loaded", 1, 2), 3: ("empty", 1, 0), 4: ("loaded", 1, 1)}
    second = catch_up_days(spark, tenants, service(set()), root, start, until, wait=0)
    assert {r.status for r in second.where(F.col("day") == start).collect()} == {"loaded"}
    assert {name: os.path.getsize(f"{asked}/{name}") for name in os.listdir(asked) if name.startswith("behavior")} == {
        "behavior-2030-01-01": 4, "behavior-2030-01-02": 1, "behavior-2030-01-03": 1, "behavior-2030-01-04": 1}
    assert spark.read.json(f"{root}/slices").where("endpoint = 'behavior'").count() == 4


def test_ranges_are_split_until_they_are_small(spark, tmp_path):
    """A made-up table with one very full day, empty months and rows outside the first range."""
    start = dt.date(2030, 1, 1)
    days = [start + dt.timedelta(days=k) for k in (-5, 0, 0, 1, 3, 3, 3, 3, 3, 3, 3, 9, 10, 11, 12, 13, 60, 400)]

    def send(request):
        lo, hi = (dt.date.fromisoformat(part[-10:]) for part in request["query_expression"].split(";"))
        held = [k for k, day in enumerate(days) if lo <= day < hi]
        if request["kind"] == "count":
            return 200, json.dumps({"count": len(held)})
        page = held[(request["page"] - 1) * request["page_size"] :][: request["page_size"]]
        return 200, json.dumps({"record": [{"id": k, "name": "marks", "tables": {"marks": {"day": str(days[k])}}} for k in page]})

    last, root = start + dt.timedelta(days=100), str(tmp_path / "marks")
    plan = sorted((r.lo, r.hi, r.rows, r.pages) for r in load_in_ranges(spark, "marks", ["day"], "day", start, last, send, root, page_size=3, wait=0).collect())

    def split(lo, hi):
        n = sum(lo <= day < hi for day in days)
        if n > 3 and (hi - lo).days > 1:
            middle = lo + (hi - lo) // 2
            middle = dt.date(middle.year, middle.month, middle.day)
            return split(lo, middle) + split(middle, hi)
        return [(lo, hi, n, -(-n // 3))] if n else []

    assert plan == split(start, last)
    assert sorted(r.record_id for r in spark.read.json(f"{root}/slices").collect()) == list(range(1, 17))
