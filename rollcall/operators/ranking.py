"""Dense ranks in groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of values that a group is cut into.
RANGES = 64


def dense_rank(df: DataFrame, value: str, name: str, within=(), ranges: int = RANGES) -> DataFrame:
    """``df`` with the dense rank of the number ``value``, ascending, in the column ``name``.

    Ranks start at 1 in each group of ``within``, or once for all rows without
    it; a NULL value gets no rank and takes none. No task sorts a whole group:
    approximate quantiles cut its distinct values into ranges, each range is
    ranked alone, and the number of distinct values in the ranges below is
    added. The cuts decide only how evenly the work is spread, not the ranks.
    ``df`` is read three times, so it should be a written table.
    """
    part = list(within) or ["_all"]
    rows = df if within else df.withColumn("_all", F.lit(0))
    values = rows.where(F.col(value).isNotNull()).select(*part, value).distinct()
    steps = F.array(*[F.lit(k / ranges) for k in range(1, ranges)])
    cuts = values.groupBy(*part).agg(F.percentile_approx(value, steps, F.lit(100 * ranges)).alias("_cuts"))
    ranged = values.join(cuts, part).withColumn("_range", F.size(F.filter("_cuts", lambda cut: cut < F.col(value)))).drop("_cuts")
    sizes = ranged.groupBy(*part, "_range").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*part).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*part, "_range", F.coalesce(before, F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy(*part, "_range").orderBy(value))
    ranked = ranged.withColumn("_local", local).join(offsets, [*part, "_range"])
    ranked = ranked.select(*part, value, (F.col("_before") + F.col("_local")).cast("int").alias(name))
    return rows.join(ranked, [*part, value], "left").select(*df.columns, name)
