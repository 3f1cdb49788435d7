"""Streaming tenant ingestion: keep each published slice at its best response as responses land.

A slice's best response is the good response yielding rows with the latest
``(fetched_at, response_id)``. That is a maximum, so batch boundaries and
arrival order do not change it. Each micro-batch finds its own best response
per slice, compares it with the best published so far (a small choice log,
one folder per batch) and republishes only the slices it improves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources import tenant as tn

SLICE = ("tenant", "endpoint", "slice_date")
CHOICE_SCHEMA = "tenant string, endpoint string, slice_date date, response_id bigint, fetched_at timestamp, batch_id long"


def batch_best(batch: DataFrame) -> DataFrame:
    """Per slice, the batch's best good response that yields rows, with its parsed envelope."""
    return tn.choose_slices(batch)


def improved(best: DataFrame, choices: DataFrame | None) -> DataFrame:
    """Rows of ``best`` whose ``(fetched_at, response_id)`` beats the slice's published choice."""
    if choices is None:
        return best
    cur = choices.groupBy(*SLICE).agg(F.max(F.struct("fetched_at", "response_id")).alias("_cur"))
    b = best.alias("b").join(
        cur.alias("c"),
        (F.col("b.tenant") == F.col("c.tenant"))
        & (F.col("b.endpoint") == F.col("c.endpoint"))
        & F.col("b.slice_date").eqNullSafe(F.col("c.slice_date")),
        "left",
    )
    newer = F.col("c._cur").isNull() | (F.struct(F.col("b.fetched_at"), F.col("b.response_id")) > F.col("c._cur"))
    return b.where(newer).select("b.*")


def read_choices(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    """The choices of the batches before ``before``, or None if there are none.

    A batch that is run again after a stop does not see what it wrote the first time.
    """
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(CHOICE_SCHEMA).parquet(path).where(F.col("batch_id") < before)
    except AnalysisException:
        return None
