"""Join helpers: broadcasts for sides whose size the data model fixes, and shuffles whose tasks stay small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that one task sorts, groups or joins after :func:`spread`.
ROWS_PER_TASK = 1_000_000


def broadcast_fixed(df: DataFrame) -> DataFrame:
    """Broadcast a dimension whose size is fixed by the data model, not by the data volume.

    Use it only for tables such as the school list, the code table or the term
    table (rows per school and year), and for tables derived from them whose
    size is bounded by the calendar. Growing tables are left to the planner,
    which broadcasts them only under ``spark.sql.autoBroadcastJoinThreshold``
    and otherwise shuffles both sides; AQE can still switch from runtime sizes.
    """
    return F.broadcast(df)


def tasks_for(rows: DataFrame) -> int:
    """How many tasks take ``rows`` at about :data:`ROWS_PER_TASK` each; counts them."""
    return -(-rows.count() // ROWS_PER_TASK)


def spread(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Deal rows over ``tasks`` tasks by ``keys``, for a join or grouping on these keys that follows.

    Spark merges shuffle partitions by their compressed size. School days
    compress so well that a task would get many millions of them, and its
    memory would grow with the table; a number of tasks that is asked for stays.
    """
    return rows.repartition(tasks, *keys) if tasks > 1 else rows
