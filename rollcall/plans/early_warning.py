"""Students whose attendance fell lately, across the whole network."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import DEFAULT_AS_OF, fresh_dir
from rollcall.functions.rates import ada
from rollcall.operators.attendance import active_numbers
from rollcall.operators.ranking import dense_rank
from rollcall.plans.dashboard import fact_of, load_inputs

RECENT_DAYS = 28


def attendance_early_warning(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """ADA of each active student over the last four weeks against the days before; rank 1 fell the most.

    Students are ranked together, not by school. Without enrolled days on
    either side there is no change and no rank.
    """
    inputs = load_inputs(spark, base_dir, as_of)
    active = fact_of(inputs, as_of).join(active_numbers(inputs.students), "student_number", "left_semi")
    recent = F.col("date") > F.lit(as_of - dt.timedelta(days=RECENT_DAYS))
    sums = [
        F.sum(F.when(when, F.col(measure))).alias(f"{measure}_{name}")
        for name, when in (("before", ~recent), ("recent", recent))
        for measure in ("present", "enrolled")
    ]
    rates = active.groupBy("student_number").agg(*sums).select(
        "student_number", *(ada(F.col(f"present_{x}"), F.col(f"enrolled_{x}")).alias(f"ada_{x}") for x in ("before", "recent"))
    )
    path = fresh_dir(spark, "early_warning")
    rates.withColumn("change", F.round(F.col("ada_recent") - F.col("ada_before"), 6)).write.parquet(path)
    return dense_rank(spark.read.parquet(path), "change", "change_rank")
