"""Hand-worked rows for staff versions, the identity map, enrolment slices, sections and restated days."""

import datetime as dt
import json

from rollcall.plans.enrolments import KeySlice, publish_enrolment_slices, section_attendance, sliced
from rollcall.plans.mark_times import restated_days
from rollcall.plans.people import crosswalk, staff_versions


def _day(n, hour=0):
    return dt.datetime(2024, 1, n, hour)


def test_staff_versions_end_with_changes_and_absences(spark):
    # Made-up staff records: a person changes title, is missing from one snapshot and returns.
    def person(title, **more):
        return json.dumps({"DLUserID": "7", "FirstName": "Ana", "Title": title, "Active": "Y"} | more)

    data = [[person("Aide"), person("Teacher")], [person("Teacher")], [person("Dean")], ['{"FirstName": "nobody"}'], [person("Dean", Active=None)]]
    rows = [("a", k, _day(k + 1), d) for k, d in enumerate(data)]
    found = staff_versions(spark.createDataFrame(rows, "tenant string, response_id long, fetched_at timestamp, data array<string>"))
    got = [(r.version, r.title, r.last_name, r.active, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found.orderBy("version").collect()]
    assert got == [(1, "Teacher", None, True, 1, 3), (2, "Dean", None, True, 3, 4), (3, "Dean", None, None, 5, None)]


def test_crosswalk_compares_numbers_as_text(spark):
    sis = spark.createDataFrame([("12", 2), ("12", 1), (None, 3)], "student_number string, id long")
    platform = spark.createDataFrame([(" 12 ", None), ("012", 9), ("012", 9), ("", 4)], "student_number string, id long")
    assessed = spark.createDataFrame([("12",), ("5",)], "student_number string")
    found = {r[0]: tuple(r)[1:] for r in crosswalk(sis, platform, assessed).collect()}
    assert found == {
        "12": ([1, 2], [], True, True, True),
        "012": ([], [9], False, True, False),
        "5": ([], [], False, False, True),
    }


def test_slices_have_typed_bounds_and_may_overlap(spark):
    slices = (KeySlice("t", at_least=10, below=20), KeySlice("t", equal=10), KeySlice("t", above=-20, at_most=-10), KeySlice("d", at_most=dt.date(2024, 1, 2)))
    rows = spark.createDataFrame([(10, None), (20, None), (-20, None), (-10, dt.date(2024, 1, 2)), (None, None)], "t long, d date")
    found = sorted((r.query_expression, r.slice_key, r.t) for r in sliced(rows, slices).collect())
    assert found == [
        ("d=le=2024-01-02", "dle2024-01-02", -10), ("t==10", "t10", 10), ("t=ge=10;t=lt=20", "tge10tlt20", 10),
        ("t=gt=-20;t=le=-10", "tgt-20tle-10", -10),
    ]


def test_a_slice_without_rows_is_emptied_and_others_stay(spark, tmp_path):
    from rollcall.config import dataset_key, job_dir

    kind = "id long, studentid long, sectionid long, termid long, dateleft date"
    table, base = str(tmp_path / "cc_enrolments.parquet"), str(tmp_path)
    one, two = KeySlice("termid", equal=1), KeySlice("termid", equal=2)
    spark.createDataFrame([(1, 1, 1, 1, None), (2, 1, 1, 2, None)], kind).write.parquet(table)
    assert publish_enrolment_slices(spark, base, (one, two)).count() == 2
    spark.createDataFrame([(3, 1, 1, 3, None)], kind).write.mode("overwrite").parquet(table)
    publish_enrolment_slices(spark, base, (one,))
    left = spark.read.schema(kind + ", slice_key string").json(job_dir(spark, "enrolment_slices", dataset_key(base)))
    assert [(r.id, r.slice_key) for r in left.where("id is not null").collect()] == [(2, "termid2")]


def test_section_counts(spark):
    day, mode = dt.date(2024, 1, 2), "ATT_ModeMeeting"
    marks = [(1, 5, day, 1, 33, 1, mode), (1, 5, day, 1, 33, 1, mode), (2, 5, day, 2, 33, 1, mode), (3, 5, day, 3, 33, 1, mode), (4, 5, day, 1, 33, 2, mode), (5, 6, day, 1, 33, 1, mode), (6, 5, day, 1, 33, 1, None)]
    marks = spark.createDataFrame(marks, "id long, ccid long, att_date date, attendance_codeid long, yearid int, schoolid long, att_mode_code string")
    codes = spark.createDataFrame([(1, 33, 1, "A "), (2, 33, 1, "true"), (3, 33, 1, "H")], "id long, yearid int, schoolid long, att_code string")
    enrolments = spark.createDataFrame([(5, 50, "ART")], "id long, sectionid long, course_number string")
    assert [tuple(r) for r in section_attendance(marks, codes, enrolments).collect()] == [(50, "ART", day, 3, 1, 1)]


def test_restated_days_compare_then_and_now(spark):
    day = dt.date(2024, 1, 2)
    membership = spark.createDataFrame([(s, 1, day) for s in (1, 2, 3, 4)] + [(5, 9, day)], "studentid long, schoolid long, date date")
    # Student 1 was marked on the day, 2 at midnight after it, 3 has a corrected second mark, 4 has none.
    marks = [(1, day, "A", _day(2, 23)), (2, day, "A", _day(3)), (3, day, "H", _day(1)), (3, day, "D", _day(9))]
    marks = spark.createDataFrame(marks, "studentid long, date date, att_code string, transaction_date timestamp")
    schools = spark.createDataFrame([(1, "S")], "schoolid long, school_abbrev string")
    (row,) = restated_days(membership, marks, schools).collect()
    assert (row.enrolled_then, row.present_then, row.enrolled_now, row.present_now, row.restated) == (4, 2.5, 4, 1.5, True)
