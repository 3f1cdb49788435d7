"""Assessment archives: the Spark unpack equals a plain zipfile + csv reading of the same downloads."""

import csv
import datetime as dt
import io
import math
import os
import tracemalloc
import zipfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollcall.plans import assessments
from rollcall.sources.archives import _parse_members


def brute_force(base):
    """Per good archive: term, account, fetched time and every CSV's rows, read with the standard library."""
    t = pq.read_table(os.path.join(base, "assessment_archives.parquet")).to_pylist()
    good = {}
    for a in t:
        if a["http_status"] != 200 or a["body"] is None:
            continue
        try:
            z = zipfile.ZipFile(io.BytesIO(a["body"]))
        except zipfile.BadZipFile:
            continue
        if "StudentsBySchool.csv" not in z.namelist():
            continue
        tables = {}
        for n in z.namelist():
            if n.endswith(".csv"):
                rows = list(csv.reader(io.StringIO(z.read(n).decode("utf-8"), newline="")))
                tables[n[:-4]] = (rows[0], rows[1:]) if rows else None
        hdr, data = tables["StudentsBySchool"]
        term = data[0][hdr.index("TermName")]
        good[a["archive_id"]] = dict(account=a["account"], fetched=a["fetched_at"], term=term, tables=tables)
    kept = {}
    for aid, g in good.items():
        key = (g["account"], g["term"].replace(" ", "_").replace("-", "_"))
        if key not in kept or (g["fetched"], aid) > (good[kept[key]]["fetched"], kept[key]):
            kept[key] = aid
    return good, set(kept.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unpack_matches_standard_library(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    good, kept = brute_force(base)

    terms = {r.archive_id: r for r in assessments.archive_terms(spark, base).collect()}
    assert set(terms) == set(good)
    assert {a for a, r in terms.items() if r.kept} == kept
    for aid, r in terms.items():
        assert r.term_name == good[aid]["term"]

    counts = {(r.archive_id, r.table): r.rows for r in assessments.archive_row_counts(spark, base).collect()}
    expected = {(aid, t): len(v[1]) for aid, g in good.items() for t, v in g["tables"].items() if v is not None}
    assert counts == expected

    rows = assessments.ingest_assessments(spark, base).collect()
    got = Counter((r.table, r.archive_id, r.row_no, tuple(sorted(r.fields.items()))) for r in rows)
    want = Counter()
    for aid in kept:
        for t, v in good[aid]["tables"].items():
            if v is None:
                continue
            hdr, data = v
            for i, row in enumerate(data, start=1):
                want[(t, aid, i, tuple(sorted(zip(hdr, row))))] += 1
    assert got == want


TABLES = {
    "AssessmentResults": assessments.assessment_results,
    "StudentsBySchool": assessments.students_by_school,
    "ProgramAssignments": assessments.program_assignments,
    "ClassAssignments": assessments.class_assignments,
    "AccommodationAssignment": assessments.accommodation_assignments,
}


@pytest.mark.parametrize("table", TABLES)
def test_each_table_matches_standard_library(spark, data_root, table):
    base = os.path.join(data_root, "odd")
    good, kept = brute_force(base)
    found = TABLES[table](spark, base)
    want = Counter()
    for archive in (good[k] for k in kept):
        header, data = archive["tables"].get(table) or ([], [])
        slug = archive["term"].replace(" ", "_").replace("-", "_")
        for row in data:
            fields = dict(zip(header, row))
            want[(slug, archive["account"], *(fields.get(c) for c in found.columns[2:]))] += 1
    assert want
    assert Counter(map(tuple, found.collect())) == want


def test_quoted_fields_and_header_only(spark, tmp_path):
    # Made-up export for the test: quoted comma, doubled quote and a line break inside one field.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("StudentsBySchool.csv", "TermName,StudentID\r\nFall 2030-2031,7\r\n")
        z.writestr("ClassAssignments.csv", 'TermName,StudentID,ClassName\r\nFall 2030-2031,7,"Art, ""Studio""\r\nB"\r\n')
        z.writestr("ProgramAssignments.csv", "TermName,StudentID,Program\r\n")
    rows = [
        (1, "acct", "a.zip", dt.datetime(2030, 9, 1), 200, buf.getvalue()),
        (2, "acct", "a.zip", dt.datetime(2030, 9, 2), 401, None),
        (3, "acct", "a.zip", dt.datetime(2030, 9, 3), 200, b"not a zip"),
    ]
    df = spark.createDataFrame(rows, "archive_id long, account string, file_name string, fetched_at timestamp, http_status int, body binary")
    df.write.parquet(str(tmp_path / "assessment_archives.parquet"))
    base = str(tmp_path)
    classes = assessments.class_assignments(spark, base).collect()
    assert [(r.term_slug, r.ClassName) for r in classes] == [("Fall_2030_2031", 'Art, "Studio"\r\nB')]
    counts = {r.table: r.rows for r in assessments.archive_row_counts(spark, base).collect()}
    assert counts == {"StudentsBySchool": 1, "ClassAssignments": 1, "ProgramAssignments": 0}
    assert [r.archive_id for r in assessments.archive_terms(spark, base).collect()] == [1]


def test_scores_by_school_matches_standard_library(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    good, kept = brute_force(base)
    groups = {}
    for aid in kept:
        hdr, data = good[aid]["tables"]["AssessmentResults"]
        slug = good[aid]["term"].replace(" ", "_").replace("-", "_")
        for row in data:
            rec = dict(zip(hdr, row))
            try:
                score = float(rec["Score"].strip())
            except ValueError:
                continue
            if math.isnan(score) or math.isinf(score):
                continue
            groups.setdefault((slug, rec["SchoolName"], rec["Subject"]), []).append((rec["StudentID"], score))
    got = {(r.term_slug, r.SchoolName, r.Subject): r for r in assessments.assessment_scores_by_school(spark, base).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        r = got[k]
        scores = [v for _, v in vals]
        assert r.results == len(vals)
        assert r.students == len({s for s, _ in vals})
        assert math.isclose(r.mean_score, sum(scores) / len(scores), rel_tol=1e-12)
        assert r.max_score == max(scores)


def test_archives_leave_their_batch_one_at_a_time():
    """A batch of large downloads needs little more memory than one of them."""
    made_up = io.BytesIO()
    with zipfile.ZipFile(made_up, "w", zipfile.ZIP_STORED) as z:
        z.writestr("Programs.csv", "TermName,Program\r\nFall 2023-2024,Reading\r\n")
        z.writestr("padding.bin", bytes(20_000_000))
    names = ["archive_id", "member", "body"]
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2, 3, 4]), pa.array(["Programs.csv"] * 4), pa.array([made_up.getvalue()] * 4, pa.binary())], names=names)
    tracemalloc.start()
    try:
        before = pa.total_allocated_bytes()
        rows = sum(part.num_rows for part in _parse_members([batch]))
        peak = tracemalloc.get_traced_memory()[1] + pa.total_allocated_bytes() - before
    finally:
        tracemalloc.stop()
    assert rows == 8
    assert peak < 45_000_000
