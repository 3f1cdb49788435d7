"""Load each table's history below its current slice, in ranges that step back by year id or by date."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import dataset_key, job_dir
from rollcall.sinks.files import replace_partitions
from rollcall.sources.sis import key_range
from rollcall.sources.tables import read_table


@dataclass(frozen=True)
class History:
    """Ranges ``[start - step, start)``, each one step further back, as long as a range's upper end is at least ``stop``.

    Whole-number keys step by ``step``; dates step by so many years from the first day of a month.
    """

    table: str
    key: str
    start: int | dt.date
    stop: int | dt.date
    step: int = 1

    def low(self) -> Column:
        """Lower end of the range that holds the row's key."""
        key, start = F.col(self.key), F.lit(self.start)
        if isinstance(self.start, dt.date):
            months = 12 * self.step
            back = F.floor((12 * (F.year(start) - F.year(key)) + F.month(start) - F.month(key) - 1) / months) + 1
            return F.add_months(start, (-months * back).cast("int"))
        return start - F.ceil((start - key) / self.step) * self.step

    def last(self) -> int | dt.date:
        """Lower end of the last range."""
        if isinstance(self.start, dt.date):
            years = (self.start.year - self.stop.year - (self.stop.replace(year=self.start.year) > self.start)) // self.step + 1
            return self.start.replace(year=self.start.year - years * self.step)
        return self.start - ((self.start - self.stop) // self.step + 1) * self.step

    def rows(self, table: DataFrame) -> DataFrame:
        """The table's history rows with the expression of their range."""
        low = self.low()
        high = F.add_months(low, 12 * self.step) if isinstance(self.start, dt.date) else low + self.step
        text = F.concat(F.lit(f"{self.key}=ge="), low.cast("string"), F.lit(f";{self.key}=lt="), high.cast("string"))
        return table.where(key_range(F.col(self.key), F.lit(self.last()), F.lit(self.start))).withColumn("query_expression", text)


HISTORIES = (
    History("attendance_marks", "yearid", 33, 0),
    History("membership_days", "calendardate", dt.date(2023, 7, 1), dt.date(2000, 7, 1)),
    History("cc_enrolments", "dateenrolled", dt.date(2023, 7, 1), dt.date(2000, 7, 1)),
)


def backfill_history(spark: SparkSession, base_dir: str, histories: tuple[History, ...] = HISTORIES) -> DataFrame:
    """Write every range that holds rows as a slice of its own and count its rows.

    Only slices of the ranges found are replaced; the current slice is not touched.
    """
    root, out = job_dir(spark, "history", dataset_key(base_dir)), None
    for history in histories:
        rows = history.rows(read_table(spark, base_dir, history.table))
        slices = rows.withColumn("slice_key", F.regexp_replace("query_expression", "[^A-Za-z0-9-]", ""))
        replace_partitions(slices, f"{root}/{history.table}", ["slice_key"])
        counts = rows.groupBy(F.lit(history.table).alias("table_name"), "query_expression").agg(F.count("*").alias("rows"))
        out = counts if out is None else out.union(counts)
    return out
