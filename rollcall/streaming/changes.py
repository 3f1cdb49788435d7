"""Streaming change detection on the table-version poll log, and the change-gated refresh job.

The detector keeps one small state per watched table: its last stamp and the
position (``received_at``, ``poll_id``) of the last poll applied. Polls are
applied in that order, so a repeated poll (same position) is skipped and a
late poll counts when it arrives. State lives in Spark's checkpointed state
store, keyed by table, so a restart resumes without repeating or losing a
change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from rollcall.operators.changes import NO_STAMP, stamp_text

CHANGE_SCHEMA = (
    "table_id string, poll_id bigint, polled_at timestamp, received_at timestamp, previous_stamp string, new_stamp string"
)
CHANGE_COLUMNS = ("table_id", "poll_id", "polled_at", "previous_stamp", "new_stamp")
STATE_SCHEMA = "stamp string, last_received timestamp, last_poll bigint"


def _apply_polls(key, batches, state):
    """Apply one table's polls of a micro-batch in (received_at, poll_id) order; emit a row per change.

    After a poll is applied the state always equals its stamp, so a poll is a
    change exactly when its stamp differs from the previous applied poll's
    stamp (the stored stamp for the first one): a shift, not a loop.
    """
    import pandas as pd

    (table_id,) = key
    pdf = pd.concat(list(batches), ignore_index=True)
    pdf = pdf.sort_values(["received_at", "poll_id"], kind="stable").drop_duplicates(["received_at", "poll_id"])
    if state.exists:
        stamp, last_received, last_poll = state.get
        if last_received is not None:
            seen = (pdf["received_at"] < pd.Timestamp(last_received)) | (
                (pdf["received_at"] == pd.Timestamp(last_received)) & (pdf["poll_id"] <= int(last_poll))
            )
            pdf = pdf[~seen]
    else:
        saved = pdf["saved_stamp"].dropna()
        stamp = saved.iloc[0] if len(saved) else NO_STAMP
        last_received, last_poll = None, None
    if len(pdf):
        previous = pdf["stamp"].shift(1, fill_value=stamp)
        changed = pdf[pdf["stamp"] != previous].assign(previous_stamp=previous[pdf["stamp"] != previous])
        tail = pdf.iloc[-1]
        stamp, last_received, last_poll = tail["stamp"], tail["received_at"].to_pydatetime(), int(tail["poll_id"])
    else:
        changed = pdf.assign(previous_stamp=pd.Series(dtype=object))
    state.update((stamp, last_received, last_poll))
    yield pd.DataFrame(
        {
            "table_id": table_id,
            "poll_id": changed["poll_id"].astype("int64"),
            "polled_at": changed["polled_at"],
            "received_at": changed["received_at"],
            "previous_stamp": changed["previous_stamp"],
            "new_stamp": changed["stamp"],
        }
    )


def detect_changes(polls: DataFrame, saved_state: DataFrame) -> DataFrame:
    """Change events of a (streaming or static) poll log against the saved stamps.

    ``saved_state`` is a static table ``(table_id, saved_stamp)``; a table
    without a row starts from ``'0'``. The stream-static join only attaches the
    starting stamp; after the first poll the state store holds it.
    """
    p = polls.where(F.col("last_modified_time").isNotNull()).select(
        "table_id", "poll_id", "polled_at", "received_at", stamp_text(F.col("last_modified_time")).alias("stamp")
    )
    p = p.join(saved_state.select("table_id", "saved_stamp"), "table_id", "left")
    return p.groupBy("table_id").applyInPandasWithState(
        _apply_polls, CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def saved_state_after(changes: DataFrame, versions: DataFrame, initial_state: DataFrame) -> DataFrame:
    """State after applying ``changes``: per table its last new stamp, else its saved stamp, else ``'0'``.

    ``changes`` carries ``batch_id`` and ``poll_id``; within a batch the last
    change is the latest (received order equals poll order per table).
    """
    last = changes.groupBy("table_id").agg(
        F.max_by("new_stamp", F.struct("batch_id", "received_at", "poll_id")).alias("_new"),
        F.count(F.lit(1)).alias("changes"),
    )
    tables = versions.select("table_id").union(initial_state.select("table_id")).distinct()
    out = tables.join(last, "table_id", "left").join(
        initial_state.select("table_id", F.col("saved_stamp").alias("_old")), "table_id", "left"
    )
    return out.select(
        "table_id",
        F.coalesce("_new", "_old", F.lit(NO_STAMP)).alias("saved_stamp"),
        F.coalesce("changes", F.lit(0)).cast("long").alias("changes"),
    )
