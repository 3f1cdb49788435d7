"""Jobs that fetch from a service the caller supplies: whole SIS table slices, and missed days of the behaviour platform."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.plans.sis_mirror import publish_responses
from rollcall.plans.tenant_ingest import publish_slices
from rollcall.sinks.files import read_written, replace_table
from rollcall.sources import sis
from rollcall.sources import tenant as tn
from rollcall.sources.service import AT_ONCE, Send, ask

PAGE_SIZE = 1000
_DAYS = "tenant string, endpoint string, day date, status string, attempts int, rows bigint, asked_at timestamp"


def fetch_tables(spark: SparkSession, slices: DataFrame, columns: dict[str, list[str]], send: Send, root: str, instance: str = "main", page_size: int = PAGE_SIZE, at_once: int = AT_ONCE, wait: float = 1.0) -> DataFrame:
    """Fetch slices page by page and publish them under ``root``; returns their rows.

    A slice is a row of ``table_name`` and ``query_expression`` (NULL: the whole
    table); ``columns`` names what to ask for in each table. Each slice's row
    count is asked for first and gives the pages to request. Answers land in
    ``<root>-landed`` in the layout of ``sis_responses`` and are published like
    any landed responses: if a count or a page failed for good,
    :class:`~rollcall.plans.sis_mirror.IncompleteSliceError` is raised and
    nothing is published; otherwise each slice replaces itself alone.
    """

    def request(row: dict) -> tuple[int, str | None]:
        return send({**row, "columns": columns[row["table_name"]]})

    def landed(requests: DataFrame, kind: str) -> DataFrame:
        sent = requests.select(*sis.SLICE, F.lit(kind).alias("kind"), "page", F.lit(page_size).alias("page_size"))
        answers = ask(sent, request, at_once=at_once, wait=wait)
        stamped = answers.withColumn("response_id", F.monotonically_increasing_id()).withColumn("fetched_at", F.current_timestamp())
        replace_table(stamped, f"{root}-landed/kind={kind}")
        return spark.read.parquet(f"{root}-landed/kind={kind}")

    chosen = slices.select(F.lit(instance).alias("instance"), "table_name", "query_expression", F.lit(None).cast("int").alias("page"))
    counts = landed(chosen, "count")
    pages = landed(sis.page_manifest(sis.parse(counts)), "page")
    return publish_responses(spark, counts.unionByName(pages), root)


def plan_ranges(spark: SparkSession, table: str, key: str, first: dt.date, last: dt.date, send: Send, work: str, most: int = PAGE_SIZE, at_once: int = AT_ONCE, wait: float = 1.0) -> DataFrame:
    """Cut the days from ``first`` up to, not including, ``last`` into ranges of at most ``most`` rows, from row counts alone.

    Returns the ranges that hold rows: ``lo, hi, rows, query_expression``, with
    ``hi`` outside. All ranges of a step are counted together; those with more
    rows are halved and counted again, down to single days, which are kept
    whole. Raises an error if a count fails for good.
    """
    query = F.concat(F.lit(f"{key}=ge="), F.col("lo").cast("string"), F.lit(f";{key}=lt="), F.col("hi").cast("string"))
    ranges, done, step = spark.createDataFrame([(first, last)], "lo date, hi date"), [], 0
    while True:
        sent = ranges.select("lo", "hi", F.lit(table).alias("table_name"), query.alias("query_expression"), F.lit("count").alias("kind"))
        rows = F.from_json("body", "count bigint")["count"]
        replace_table(ask(sent, send, at_once=at_once, wait=wait).withColumn("rows", rows), f"{work}/step={step}")
        counted = spark.read.parquet(f"{work}/step={step}")
        if not counted.where("rows is null").isEmpty():
            raise RuntimeError(f"{table} did not tell the size of all its ranges")
        days = F.date_diff("hi", "lo")
        full = (F.col("rows") > most) & (days > 1)
        done.append(counted.where(~full & (F.col("rows") > 0)))
        if counted.where(full).isEmpty():
            break
        middle = F.date_add("lo", F.floor(days / 2).cast("int"))
        halves = F.array(F.struct(F.col("lo"), middle.alias("hi")), F.struct(middle.alias("lo"), F.col("hi")))
        ranges, step = counted.where(full).select(F.inline(halves)), step + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select("lo", "hi", "rows", "query_expression")


def load_in_ranges(spark: SparkSession, table: str, columns: list[str], key: str, first: dt.date, last: dt.date, send: Send, root: str, page_size: int = PAGE_SIZE, at_once: int = AT_ONCE, wait: float = 1.0) -> DataFrame:
    """Load a table of unknown size: plan ranges of ``key`` first, then fetch and publish each as a slice of its own.

    Returns the plan, with the number of ``pages`` of each range.
    """
    plan = plan_ranges(spark, table, key, first, last, send, f"{root}-plan", page_size, at_once, wait)
    fetch_tables(spark, plan.withColumn("table_name", F.lit(table)), {table: columns}, send, root, page_size=page_size, at_once=at_once, wait=wait)
    return plan.select("lo", "hi", "rows", F.ceil(F.col("rows") / page_size).alias("pages"))


def _has_data(status: int, body: str | None) -> bool:
    """A successful answer with a ``data`` array."""
    try:
        found = json.loads(body or "")
    except ValueError:
        return False
    return status == 200 and isinstance(found, dict) and isinstance(found.get("data"), list)


def _day_log(spark: SparkSession, root: str) -> DataFrame:
    """Latest outcome of every day that was ever asked for under ``root``."""
    log = read_written(spark, f"{root}/days", _DAYS)
    latest = F.max_by(F.struct("status", "attempts", "rows"), "asked_at").alias("last")
    return log.groupBy("tenant", "endpoint", "day").agg(latest).select("tenant", "endpoint", "day", "last.*")


def catch_up_days(spark: SparkSession, tenants: DataFrame, send: Send, root: str, start: dt.date, until: dt.date, at_once: int = AT_ONCE, wait: float = 1.0) -> DataFrame:
    """Request every day that is not done yet from each tenant's day endpoints; returns the outcome of all days.

    ``tenants`` has the column ``tenant``. Days with rows are published as
    slices of their own under ``<root>/slices``. These and empty days are done;
    a later run asks for failed days only. An outcome is ``loaded``, ``empty``
    or ``failed``. It is logged after its slice is published, so a run that
    breaks off asks again for what it had not finished.
    """
    days = F.sequence(F.lit(start), F.lit(until))
    wanted = tenants.select("tenant").distinct().select("tenant", F.explode(F.array(*map(F.lit, tn.DAY_ENDPOINTS))).alias("endpoint"))
    wanted = wanted.select("*", F.explode(days).alias("day"))
    left = wanted.join(_day_log(spark, root).where("status <> 'failed'"), ["tenant", "endpoint", "day"], "left_anti")
    answers = ask(left.select("tenant", "endpoint", F.col("day").alias("sdt")), send, _has_data, at_once=at_once, wait=wait)
    replace_table(answers.withColumn("response_id", F.monotonically_increasing_id()), f"{root}/work/answers")

    parsed = tn.parse_envelope(spark.read.parquet(f"{root}/work/answers")).withColumn("slice_date", F.col("sdt"))
    publish_slices(tn.unwrap(parsed.where("good")), f"{root}/slices")
    rows = F.when(F.col("good"), tn.yielded_rows(F.col("_env"))).otherwise(0).cast("bigint")
    status = F.when(~F.col("good"), "failed").when(F.col("rows") > 0, "loaded").otherwise("empty")
    done = parsed.withColumn("rows", rows).select("tenant", "endpoint", F.col("sdt").alias("day"), status.alias("status"), "attempts", "rows")
    done.withColumn("asked_at", F.current_timestamp()).write.mode("append").parquet(f"{root}/days")
    return _day_log(spark, root).select("tenant", "endpoint", "day", "status", "attempts", "rows")
