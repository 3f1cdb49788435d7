"""Key ranges, history slices and replayed batches on hand-worked rows."""

import datetime as dt

from rollcall.plans.history import History
from rollcall.sources.archives import scores
from rollcall.streaming import tenant as st


def test_history_steps_back_by_number_and_by_school_year(spark):
    years = spark.createDataFrame([(33,), (32,), (32,), (30,), (-1,), (-2,), (None,)], "y int")
    found = History("t", "y", 33, 0).rows(years).groupBy("query_expression").count().collect()
    assert {r[0]: r[1] for r in found} == {"y=ge=32;y=lt=33": 2, "y=ge=30;y=lt=31": 1, "y=ge=-1;y=lt=0": 1}
    days = [dt.date(2023, 7, 1), dt.date(2023, 6, 30), dt.date(2022, 7, 1), dt.date(2022, 6, 30), dt.date(1999, 7, 1), dt.date(1999, 6, 30)]
    history = History("t", "d", dt.date(2023, 7, 1), dt.date(2000, 7, 1))
    found = history.rows(spark.createDataFrame([(d,) for d in days], "d date")).groupBy("query_expression").count().collect()
    assert {r[0]: r[1] for r in found} == {
        "d=ge=2022-07-01;d=lt=2023-07-01": 2, "d=ge=2021-07-01;d=lt=2022-07-01": 1, "d=ge=1999-07-01;d=lt=2000-07-01": 1
    }


def test_a_replayed_batch_does_not_see_its_own_choices(spark, tmp_path):
    kind = "tenant string, endpoint string, slice_date date, response_id bigint, fetched_at timestamp"
    at = dt.datetime(2024, 1, 1)
    for batch, response in ((0, 1), (1, 2)):
        spark.createDataFrame([("a", "users", None, response, at)], kind).write.parquet(str(tmp_path / f"batch_id={batch}"))
    newer = spark.createDataFrame([("a", "users", None, 2, at)], kind)
    assert st.improved(newer, st.read_choices(spark, str(tmp_path), 1)).count() == 1
    assert st.improved(newer, st.read_choices(spark, str(tmp_path), 2)).count() == 0


def test_only_decimal_numbers_are_scores(spark):
    texts = [" 215 ", "-1.5", "215f", "0x1p3", "NaN", "1e3", None, ""]
    assert sorted(r["score"] for r in scores(spark.createDataFrame([(t,) for t in texts], "Score string")).collect()) == [-1.5, 215.0]
