"""Assessment exports: ZIP archives of CSV tables, unpacked on the executors.

A ZIP cannot be split, but its members can: one pass where the archives are
scanned reads each one's list of members and its term, then every wanted
(archive, member) pair is parsed by its own task, streaming the CSV into Arrow batches so memory is
bounded by the batch, not by the file. CSV fields may hold quoted commas,
doubled quotes and line breaks, so rows are never split on line ends.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# The member whose first data row names the archive's term.
TERM_TABLE = "StudentsBySchool"
TERM_FIELD = "TermName"
# Rows per Arrow batch emitted while parsing one member.
BATCH_ROWS = 8192

PARSED_SCHEMA = (
    "archive_id bigint, table string, kind string, row_no int, fields map<string,string>, columns array<string>"
)

# Column layouts of the five export tables, in file order.
TABLE_COLUMNS = {
    "AssessmentResults": (
        "TermName", "StudentID", "SchoolName", "Subject", "TestType", "TestName", "TestID", "TestStartDate",
        "TestDurationMinutes", "Score", "StandardError", "Percentile",
    ),
    "StudentsBySchool": (
        "TermName", "DistrictName", "SchoolName", "StudentLastName", "StudentFirstName", "StudentMI", "StudentID",
        "StudentDateOfBirth", "Grade",
    ),
    "ProgramAssignments": ("TermName", "StudentID", "Program"),
    "ClassAssignments": ("TermName", "StudentID", "SchoolName", "ClassName", "TeacherName", "TeacherID"),
    "AccommodationAssignment": (
        "TermName", "StudentID", "Subject", "TestName", "Accommodation", "AccommodationCategory",
    ),
}


def _look_into(body):
    """CSV member names and term of one ZIP body, an Arrow value; no names when it is not a readable ZIP, no term without a student row."""
    import csv
    import io
    import zipfile
    import zlib

    if not body.is_valid:
        return None, None
    csv.field_size_limit(2**31 - 1)
    try:
        with zipfile.ZipFile(pa.BufferReader(body.as_buffer())) as z:
            if z.testzip():  # reads every member; one that is damaged spoils the download
                return None, None
            names = [n for n in z.namelist() if n.lower().endswith(".csv")]
            if f"{TERM_TABLE}.csv" not in names:
                return names, None
            with z.open(f"{TERM_TABLE}.csv") as raw:
                first = next(csv.DictReader(io.TextIOWrapper(raw, encoding="utf-8", newline=""), restval=""), {})
            return names, first.get(TERM_FIELD)
    except (zipfile.BadZipFile, zlib.error, OSError, ValueError, RuntimeError):
        return None, None


def list_members(archives: DataFrame) -> DataFrame:
    """Add ``members`` (CSV member names; NULL for a failed or unreadable download) and ``term_name``."""
    from pyspark.sql.functions import arrow_udf

    @arrow_udf("struct<members:array<string>,term_name:string>")
    def look(body: pa.Array) -> pa.Array:
        kind = pa.struct([("members", pa.list_(pa.string())), ("term_name", pa.string())])
        return pa.array([dict(zip(("members", "term_name"), _look_into(b), strict=True)) for b in body], kind)

    found = archives.withColumn("_found", look(F.when(F.col("http_status") == 200, F.col("body"))))
    return found.select(*archives.columns, "_found.members", "_found.term_name")


def _parse_members(batches):
    """mapInArrow body: for each (archive_id, member, body) row, emit the header row and every data row.

    Only the archive being read is taken out of the batch, so memory follows the largest one and not their sum.
    """
    import csv
    import io
    import zipfile

    csv.field_size_limit(2**31 - 1)
    schema = pa.schema(
        [
            ("archive_id", pa.int64()),
            ("table", pa.string()),
            ("kind", pa.string()),
            ("row_no", pa.int32()),
            ("fields", pa.map_(pa.string(), pa.string())),
            ("columns", pa.list_(pa.string())),
        ]
    )

    def flush(buf):
        return pa.RecordBatch.from_pylist(buf, schema=schema)

    for batch in batches:
        keys = batch.select(["archive_id", "member"]).to_pylist()
        for rec, body in zip(keys, batch.column("body"), strict=True):
            table = rec["member"][: -len(".csv")] if rec["member"].lower().endswith(".csv") else rec["member"]
            buf = []
            with zipfile.ZipFile(pa.BufferReader(body.as_buffer())) as z, z.open(rec["member"]) as raw:
                text = io.TextIOWrapper(raw, encoding="utf-8", newline="")
                reader = csv.reader(text)
                header = next(reader, None)
                if header is None:
                    continue
                buf.append(
                    {"archive_id": rec["archive_id"], "table": table, "kind": "header", "row_no": 0, "fields": [], "columns": header}
                )
                for i, row in enumerate(reader, start=1):
                    fields = [(h, row[j] if j < len(row) else "") for j, h in enumerate(header)]
                    buf.append(
                        {"archive_id": rec["archive_id"], "table": table, "kind": "row", "row_no": i, "fields": fields, "columns": None}
                    )
                    if len(buf) >= BATCH_ROWS:
                        yield flush(buf)
                        buf = []
            if buf:
                yield flush(buf)


def parse_members(archives_with_members: DataFrame, tables=None) -> DataFrame:
    """One task per archive member: header rows (``kind = 'header'``) and data rows with their position.

    With ``tables``, only the members of these tables are unpacked.
    """
    m = archives_with_members.where(F.col("members").isNotNull()).select(
        "archive_id", F.explode("members").alias("member"), "body"
    )
    if tables is not None:
        m = m.where(F.col("member").isin(*[f"{t}.csv" for t in tables]))
    n = max(1, m.sparkSession.sparkContext.defaultParallelism)
    m = m.repartition(n, "archive_id", "member")
    return m.mapInArrow(_parse_members, PARSED_SCHEMA)


def term_slug(term: F.Column) -> F.Column:
    """Term name with every space and hyphen turned into ``_``: ``Fall 2023-2024`` gives ``Fall_2023_2024``."""
    return F.translate(term, " -", "__")


def archive_terms(archives: DataFrame) -> DataFrame:
    """Good archives with their term (first data row of the term table) and whether each is kept.

    Kept: per (account, term_slug), the latest ``fetched_at``, ties to the larger id.
    An archive without student rows has no term and is not kept.
    """
    good = archives.where(F.array_contains(F.col("members"), f"{TERM_TABLE}.csv"))
    t = good.select("archive_id", "account", "fetched_at", "term_name", term_slug(F.col("term_name")).alias("term_slug"))
    w = Window.partitionBy("account", "term_slug").orderBy(F.desc("fetched_at"), F.desc("archive_id"))
    return t.withColumn("kept", F.col("term_slug").isNotNull() & (F.row_number().over(w) == 1))


def failed_downloads(archives: DataFrame) -> DataFrame:
    """Side output: downloads that cannot be filed, as they failed, are no readable archive or name no term."""
    return archives.where(F.col("term_name").isNull()).select("archive_id", "account", "file_name", "fetched_at", "http_status")


def row_counts(parsed: DataFrame, terms: DataFrame) -> DataFrame:
    """Data rows per good archive and CSV file (0 for a header-only file)."""
    c = parsed.groupBy("archive_id", "table").agg(F.count(F.when(F.col("kind") == "row", 1)).alias("rows"))
    return c.join(terms.select("archive_id"), "archive_id", "left_semi")


def kept_rows(parsed: DataFrame, terms: DataFrame) -> DataFrame:
    """Data rows of kept archives with their term and account."""
    kept = terms.where("kept").select("archive_id", "account", "term_slug")
    rows = parsed.where(F.col("kind") == "row").join(kept, "archive_id", "inner")
    return rows.select("table", "term_slug", "account", "archive_id", "row_no", "fields")


def table_rows(rows: DataFrame, table: str) -> DataFrame:
    """One export table as columns: ``term_slug``, ``account``, then the table's CSV columns as text."""
    cols = TABLE_COLUMNS[table]
    t = rows.where(F.col("table") == table)
    return t.select("term_slug", "account", *[F.col("fields")[c].alias(c) for c in cols])


def scores(results: DataFrame) -> DataFrame:
    """Result rows with a numeric ``score`` (outer blanks trimmed); other rows are left out."""
    text = F.trim(F.col("Score"))
    s = F.when(text.rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"), text.try_cast("double"))
    finite = F.col("score").isNotNull() & ~F.isnan("score") & (F.abs("score") != F.lit(float("inf")))
    return results.withColumn("score", s).where(finite)


def scores_by_school(results: DataFrame) -> DataFrame:
    """Result counts, distinct students, mean and max score per term, school and subject."""
    return (
        scores(results)
        .groupBy("term_slug", "SchoolName", "Subject")
        .agg(
            F.count(F.lit(1)).alias("results"),
            F.countDistinct("StudentID").alias("students"),
            F.avg("score").alias("mean_score"),
            F.max("score").alias("max_score"),
        )
    )


#: A change of a mean score up to this size is rounding, not growth.
LEAST_GROWTH = 0.000001


def class_growth(results: DataFrame, classes: DataFrame, before: str, after: str) -> DataFrame:
    """Growth of each class's students from term ``before`` to term ``after``, per subject.

    A student's growth is the difference of their mean scores; those without a
    score in both terms are left out. Classes are those of term ``after``, and
    a student listed repeatedly counts once in a class.
    """
    student = F.trim("StudentID").alias("student")
    means = [F.avg(F.when(F.col("term_slug") == term, F.col("score"))).alias(name) for term, name in ((before, "first"), (after, "last"))]
    growth = (
        scores(results)
        .where(F.col("term_slug").isin(before, after))
        .groupBy(student, "Subject")
        .agg(*means)
        .where("student <> '' and first is not null and last is not null")
        .select("student", "Subject", (F.col("last") - F.col("first")).alias("growth"))
    )
    members = classes.where(F.col("term_slug") == after).select("SchoolName", "ClassName", student).distinct()
    return (
        members.join(growth, "student")
        .groupBy("SchoolName", "ClassName", "Subject")
        .agg(
            F.count(F.lit(1)).alias("students"),
            F.avg("growth").alias("mean_growth"),
            F.count_if(F.col("growth") > LEAST_GROWTH).alias("grew"),
        )
    )
