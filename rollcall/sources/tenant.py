"""Landed responses of the multi-tenant behaviour platform: unwrap, tag, merge tombstones, choose slices.

A landed response row holds one request's JSON envelope ``{"data": [...]}``;
the behaviour endpoint also carries ``deleted_data`` tombstones. Everything
here is column expressions plus one aggregation that picks each slice's
response, so bodies are parsed in the scan tasks and only the chosen
responses are exploded into records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Endpoints fetched one day at a time (sdt = edt = the day); the others are snapshots.
DAY_ENDPOINTS = ("behavior", "daily-attendance", "class-attendance", "master-attendance")
SNAPSHOT_ENDPOINTS = ("referrals", "users", "incidents", "suspensions")

_ENVELOPE = "struct<data: array<string>, deleted_data: array<string>>"

MIRROR_COLUMNS = ("tenant", "endpoint", "slice_date", "response_id", "is_deleted", "school_name", "record")


def parse_envelope(responses: DataFrame) -> DataFrame:
    """Add ``_env`` (parsed envelope), ``_has_deleted`` (body has a ``deleted_data`` key) and ``good``.

    A response is good when ``http_status = 200`` and its body is a JSON object
    with a ``data`` array. Elements stay JSON text, so nested values are kept
    intact. The body is parsed once; only a body whose ``deleted_data`` is
    JSON null has its top-level keys read again.
    """
    body = F.col("body")
    out = responses.withColumn("_env", F.from_json(body, _ENVELOPE))
    dd = F.col("_env.deleted_data")
    has_deleted = (
        F.when(dd.isNotNull(), F.lit(True))
        .when(body.contains('"deleted_data"'), F.coalesce(F.array_contains(F.json_object_keys(body), "deleted_data"), F.lit(False)))
        .otherwise(F.lit(False))
    )
    good = F.coalesce((F.col("http_status") == 200) & F.col("_env.data").isNotNull(), F.lit(False))
    return out.withColumn("_has_deleted", has_deleted).withColumn("good", good)


def slice_date(endpoint: Column, sdt: Column) -> Column:
    """The slice's day for day endpoints, NULL for snapshots."""
    return F.when(endpoint.isin(*DAY_ENDPOINTS), sdt).cast("date")


def yielded_rows(env: Column) -> Column:
    """Rows a parsed envelope yields: its data elements plus its tombstones."""
    return F.array_size(env["data"]) + F.coalesce(F.array_size(env["deleted_data"]), F.lit(0))


def failed_responses(responses: DataFrame, parsed: bool = False) -> DataFrame:
    """Side output: responses that are not good, without their bodies."""
    p = responses if parsed else parse_envelope(responses)
    return p.where(~F.col("good")).select("response_id", "tenant", "endpoint", "sdt", "fetched_at", "http_status")


def choose_slices(responses: DataFrame) -> DataFrame:
    """Per slice, the good response with the latest ``fetched_at`` (ties: larger id) that yields rows.

    The choice aggregates narrow columns only (partial aggregation per task).
    The chosen ids then select their raw responses with a semi join, and only
    those bodies are parsed again for unwrapping.
    """
    cand = parse_envelope(responses).where(F.col("good") & (yielded_rows(F.col("_env")) > 0))
    chosen = cand.groupBy("tenant", "endpoint", slice_date(F.col("endpoint"), F.col("sdt")).alias("slice_date")).agg(
        F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id")
    )
    picked = responses.join(chosen.select("response_id"), "response_id", "left_semi")
    return parse_envelope(picked).withColumn("slice_date", slice_date(F.col("endpoint"), F.col("sdt")))


def choose_parsed(parsed: DataFrame) -> DataFrame:
    """:func:`choose_slices` over responses already run through :func:`parse_envelope`."""
    cand = parsed.where(F.col("good") & (yielded_rows(F.col("_env")) > 0)).withColumn(
        "slice_date", slice_date(F.col("endpoint"), F.col("sdt"))
    )
    chosen = cand.groupBy("tenant", "endpoint", "slice_date").agg(
        F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id")
    )
    return cand.join(chosen.select("response_id"), "response_id", "left_semi")


def unwrap(chosen: DataFrame) -> DataFrame:
    """One row per data element and per tombstone of each chosen response.

    Live rows get ``school_name`` = the tenant and ``is_deleted`` = 0 when the
    body has a ``deleted_data`` key, else NULL. Tombstones get ``is_deleted`` = 1
    and their own ``school_name`` or NULL. ``record`` is the element as landed.
    """
    live = F.transform(
        F.col("_env.data"),
        lambda r: F.struct(
            r.alias("record"),
            F.when(F.col("_has_deleted"), F.lit(0)).alias("is_deleted"),
            F.col("tenant").alias("school_name"),
        ),
    )
    dead = F.transform(
        F.coalesce(F.col("_env.deleted_data"), F.array().cast("array<string>")),
        lambda r: F.struct(
            r.alias("record"),
            F.lit(1).alias("is_deleted"),
            F.get_json_object(r, "$.school_name").alias("school_name"),
        ),
    )
    rows = chosen.select(
        "tenant", "endpoint", "slice_date", "response_id", F.explode(F.concat(live, dead)).alias("r")
    )
    return rows.select(
        "tenant",
        "endpoint",
        "slice_date",
        "response_id",
        F.col("r.is_deleted").cast("int").alias("is_deleted"),
        F.col("r.school_name").alias("school_name"),
        F.col("r.record").alias("record"),
    )


def mirror_rows(responses: DataFrame) -> DataFrame:
    """All published rows: unwrap the chosen response of every slice that has rows."""
    return unwrap(choose_slices(responses))


def slice_counts(rows: DataFrame) -> DataFrame:
    """Rows, live rows and tombstones per published slice."""
    out = rows.groupBy("tenant", "endpoint", "slice_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_deleted") == 1, 1)).alias("deleted_rows"),
    )
    return out.select(
        "tenant", "endpoint", "slice_date", "rows", (F.col("rows") - F.col("deleted_rows")).alias("live_rows"), "deleted_rows"
    )


def slice_corrections(responses: DataFrame) -> DataFrame:
    """Day slices fetched two or more times with a good result: first and latest fetch and their data counts."""
    p = parse_envelope(responses).where(F.col("good") & F.col("endpoint").isin(*DAY_ENDPOINTS))
    p = p.select(
        "tenant", "endpoint", F.col("sdt").alias("slice_date"), "response_id", "fetched_at",
        F.size("_env.data").cast("long").alias("n"),
    )
    order = F.struct("fetched_at", "response_id")
    out = p.groupBy("tenant", "endpoint", "slice_date").agg(
        F.count(F.lit(1)).cast("int").alias("responses"),
        F.min_by(F.struct("fetched_at", "n"), order).alias("_first"),
        F.max_by(F.struct("fetched_at", "n"), order).alias("_last"),
    )
    return out.where(F.col("responses") >= 2).select(
        "tenant", "endpoint", "slice_date", "responses",
        F.col("_first.fetched_at").alias("first_fetched_at"), F.col("_last.fetched_at").alias("last_fetched_at"),
        F.col("_first.n").alias("first_rows"), F.col("_last.n").alias("last_rows"),
    )


def day_manifest(tenants: DataFrame, start: dt.date, end: dt.date, endpoints=DAY_ENDPOINTS) -> DataFrame:
    """Every (tenant, endpoint, day) from ``start`` to ``end`` inclusive; empty when ``end`` precedes ``start``.

    The grid is generated per tenant by exploding the endpoint list and the day
    sequence, so its size is tenants times endpoints times days, with no join.
    """
    from rollcall.functions.calendar import date_spine

    return (
        tenants.select("tenant")
        .distinct()
        .select(
            "tenant",
            F.explode(F.array(*[F.lit(e) for e in endpoints])).alias("endpoint"),
            F.explode(date_spine(F.lit(start), F.lit(end))).alias("day"),
        )
    )


def missing_days(responses: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Tenant, endpoint and day combinations with no good response yet (an empty good day counts as loaded)."""
    loaded = parse_envelope(responses).where(F.col("good")).select(
        "tenant", "endpoint", F.col("sdt").alias("day")
    )
    grid = day_manifest(responses.select("tenant"), start, end)
    return grid.join(loaded, ["tenant", "endpoint", "day"], "left_anti")


# ---------------------------------------------------------------------------
# Typed endpoint tables. Every field is parsed as text and cast, so numbers
# given as strings ("-1") and as JSON numbers read alike.


def _fields(record: Column, schema: str) -> Column:
    return F.from_json(record, schema)


def _date(c: Column) -> Column:
    return F.try_to_date(c, "yyyy-MM-dd")


def _utc_ts(c: Column) -> Column:
    """Timestamp text without zone, read as UTC."""
    return F.try_to_timestamp(F.concat(c, F.lit("+00:00")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def behavior(rows: DataFrame) -> DataFrame:
    f = _fields(
        F.col("record"),
        "struct<DLSAID:string, StudentID:string, StudentSchoolID:string, BehaviorDate:string, Behavior:string,"
        " BehaviorCategory:string, PointValue:string, Staff:string, Roster:string, Notes:string, DeletedDate:string>",
    )
    r = rows.where(F.col("endpoint") == "behavior").withColumn("f", f)
    return r.select(
        "tenant",
        "slice_date",
        F.col("f.DLSAID").try_cast("bigint").alias("dlsaid"),
        F.col("f.StudentID").try_cast("bigint").alias("student_id"),
        F.col("f.StudentSchoolID").alias("student_school_id"),
        _date(F.col("f.BehaviorDate")).alias("behavior_date"),
        F.col("f.Behavior").alias("behavior"),
        F.col("f.BehaviorCategory").alias("category"),
        F.col("f.PointValue").try_cast("int").alias("point_value"),
        F.col("f.Staff").alias("staff"),
        F.col("f.Roster").alias("roster"),
        F.col("f.Notes").alias("notes"),
        _date(F.col("f.DeletedDate")).alias("deleted_date"),
        "is_deleted",
        "school_name",
    )


def daily_attendance(rows: DataFrame) -> DataFrame:
    f = _fields(
        F.col("record"),
        "struct<StudentID:string, StudentSchoolID:string, AttendanceDate:string, Code:string, Status:string, Comment:string>",
    )
    r = rows.where(F.col("endpoint") == "daily-attendance").withColumn("f", f)
    return r.select(
        "tenant",
        "slice_date",
        F.col("f.StudentID").try_cast("bigint").alias("student_id"),
        F.col("f.StudentSchoolID").alias("student_school_id"),
        _date(F.col("f.AttendanceDate")).alias("attendance_date"),
        F.col("f.Code").alias("code"),
        F.col("f.Status").alias("status"),
        F.col("f.Comment").alias("comment"),
        "school_name",
    )


def class_attendance(rows: DataFrame) -> DataFrame:
    f = _fields(
        F.col("record"),
        "struct<StudentID:string, StudentSchoolID:string, AttendanceDate:string, SectionID:string, Period:string, Status:string>",
    )
    r = rows.where(F.col("endpoint") == "class-attendance").withColumn("f", f)
    return r.select(
        "tenant",
        "slice_date",
        F.col("f.StudentID").try_cast("bigint").alias("student_id"),
        F.col("f.StudentSchoolID").alias("student_school_id"),
        _date(F.col("f.AttendanceDate")).alias("attendance_date"),
        F.col("f.SectionID").try_cast("bigint").alias("section_id"),
        F.col("f.Period").alias("period"),
        F.col("f.Status").alias("status"),
        "school_name",
    )


def master_attendance(rows: DataFrame) -> DataFrame:
    f = _fields(
        F.col("record"),
        "struct<StudentID:string, StudentSchoolID:string, AttendanceDate:string, DailyStatus:string,"
        " PeriodStatuses:map<string,string>>",
    )
    r = rows.where(F.col("endpoint") == "master-attendance").withColumn("f", f)
    return r.select(
        "tenant",
        "slice_date",
        F.col("f.StudentID").try_cast("bigint").alias("student_id"),
        F.col("f.StudentSchoolID").alias("student_school_id"),
        _date(F.col("f.AttendanceDate")).alias("attendance_date"),
        F.col("f.DailyStatus").alias("daily_status"),
        F.col("f.PeriodStatuses").alias("period_statuses"),
        "school_name",
    )


_PENALTIES = "array<struct<PenaltyName:string, NumDays:string, StartDate:string>>"


def _penalties(c: Column) -> Column:
    return F.transform(
        c,
        lambda p: F.struct(
            p["PenaltyName"].alias("penalty_name"),
            p["NumDays"].try_cast("int").alias("num_days"),
            _date(p["StartDate"]).alias("start_date"),
        ),
    )


def incidents(rows: DataFrame) -> DataFrame:
    f = _fields(
        F.col("record"),
        "struct<IncidentID:string, StudentID:string, StudentSchoolID:string, IssueTS:string, Category:string,"
        " Location:struct<Name:string, Building:string>, Actions:array<struct<ActionID:string, ActionName:string>>,"
        f" Penalties:{_PENALTIES}>",
    )
    r = rows.where(F.col("endpoint") == "incidents").withColumn("f", f)
    return r.select(
        "tenant",
        F.col("f.IncidentID").try_cast("bigint").alias("incident_id"),
        F.col("f.StudentID").try_cast("bigint").alias("student_id"),
        F.col("f.StudentSchoolID").alias("student_school_id"),
        _utc_ts(F.col("f.IssueTS")).alias("issue_ts"),
        F.col("f.Category").alias("category"),
        F.col("f.Location.Name").alias("location_name"),
        F.col("f.Location.Building").alias("location_building"),
        F.transform(
            "f.Actions",
            lambda a: F.struct(a["ActionID"].try_cast("bigint").alias("action_id"), a["ActionName"].alias("action_name")),
        ).alias("actions"),
        _penalties(F.col("f.Penalties")).alias("penalties"),
        "school_name",
    )


def suspensions(rows: DataFrame) -> DataFrame:
    f = _fields(
        F.col("record"),
        f"struct<SuspensionID:string, IncidentID:string, StudentSchoolID:string, Penalties:{_PENALTIES}>",
    )
    r = rows.where(F.col("endpoint") == "suspensions").withColumn("f", f)
    return r.select(
        "tenant",
        F.col("f.SuspensionID").try_cast("bigint").alias("suspension_id"),
        F.col("f.IncidentID").try_cast("bigint").alias("incident_id"),
        F.col("f.StudentSchoolID").alias("student_school_id"),
        _penalties(F.col("f.Penalties")).alias("penalties"),
        "school_name",
    )


def referrals(rows: DataFrame) -> DataFrame:
    f = _fields(F.col("record"), "struct<ReferralID:string, StudentSchoolID:string, Category:string, Notes:string>")
    r = rows.where(F.col("endpoint") == "referrals").withColumn("f", f)
    return r.select(
        "tenant",
        F.col("f.ReferralID").try_cast("bigint").alias("referral_id"),
        F.col("f.StudentSchoolID").alias("student_school_id"),
        F.col("f.Category").alias("category"),
        F.col("f.Notes").alias("notes"),
        "school_name",
    )


def users(rows: DataFrame) -> DataFrame:
    f = _fields(F.col("record"), "struct<DLUserID:string, FirstName:string, LastName:string, Title:string, Active:string>")
    r = rows.where(F.col("endpoint") == "users").withColumn("f", f)
    return r.select(
        "tenant",
        F.col("f.DLUserID").try_cast("bigint").alias("dl_user_id"),
        F.col("f.FirstName").alias("first_name"),
        F.col("f.LastName").alias("last_name"),
        F.col("f.Title").alias("title"),
        (F.col("f.Active") == "Y").alias("active"),
        "school_name",
    )


def behavior_current(typed_behavior: DataFrame) -> DataFrame:
    """Live behaviour events with recorded deletions applied; the latest slice wins per event id."""
    tomb = typed_behavior.where(F.col("is_deleted") == 1).select("tenant", "dlsaid").distinct()
    live = typed_behavior.where(F.col("is_deleted") == 0).join(tomb, ["tenant", "dlsaid"], "left_anti")
    cols = [c for c in typed_behavior.columns if c not in ("tenant", "dlsaid", "deleted_date", "is_deleted")]
    latest = live.groupBy("tenant", "dlsaid").agg(F.max_by(F.struct(*cols), "slice_date").alias("r"))
    return latest.select(
        "tenant", F.col("r.slice_date").alias("slice_date"), "dlsaid", *[F.col(f"r.{c}").alias(c) for c in cols if c != "slice_date"]
    )


def behavior_points(current: DataFrame) -> DataFrame:
    """Events, points, negative events and date range per tenant and student."""
    return (
        current.where(F.col("student_id").isNotNull())
        .groupBy("tenant", "student_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.coalesce(F.sum("point_value"), F.lit(0)).cast("long").alias("points"),
            F.count(F.when(F.col("point_value") < 0, 1)).alias("negative_events"),
            F.min("behavior_date").alias("first_date"),
            F.max("behavior_date").alias("last_date"),
        )
    )


def incident_penalties(typed_incidents: DataFrame) -> DataFrame:
    """Distinct incidents, penalties and penalty days, and sorted categories per tenant and student."""
    i = typed_incidents.where(F.col("student_id").isNotNull())
    return i.groupBy("tenant", "student_id").agg(
        F.countDistinct("incident_id").alias("incidents"),
        F.coalesce(F.sum(F.array_size("penalties")), F.lit(0)).cast("long").alias("penalties"),
        F.coalesce(
            F.sum(F.aggregate("penalties", F.lit(0).cast("long"), lambda acc, p: acc + F.coalesce(p["num_days"].cast("long"), F.lit(0).cast("long")))),
            F.lit(0),
        ).cast("long").alias("penalty_days"),
        F.array_sort(F.collect_set("category")).alias("categories"),
    )
