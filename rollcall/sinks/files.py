"""File writers with explicit replace semantics.

* :func:`replace_table` replaces a whole table folder (Spark's static overwrite).
* :func:`replace_partitions` replaces only the partitions present in the data
  (dynamic partition overwrite); partitions absent from the data keep their
  files, so an empty input leaves the table as it was.
* :func:`empty_partitions` replaces partitions by empty ones.
* :func:`publish_run` writes a run into a folder of its own and then points the
  table's ``_current`` marker at it, for formats Spark cannot overwrite itself.

Options are set per write, never on the caller's session.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None, **options) -> None:
    """Write ``df`` to ``path``, replacing everything previously there."""
    w = df.write.mode("overwrite").format(fmt).options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by, fmt: str = "parquet", **options) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds rows for."""
    (
        df.write.mode("overwrite")
        .format(fmt)
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy(*partition_by)
        .save(path)
    )


def empty_partitions(keys: DataFrame, path: str, header: str = "", **options) -> None:
    """Leave the partitions named by the rows of ``keys`` without rows, all in one write.

    Each gets a text file of one line, ``header``. Readers of JSON Lines and of
    CSV with a header find no rows in it.
    """
    replace_partitions(keys.distinct().withColumn("value", F.lit(header)), path, keys.columns, fmt="text", **options)


def publish_run(spark: SparkSession, root: str, write) -> str:
    """Call ``write(run_dir)`` for a fresh run folder under ``root``, then mark it current.

    The marker is a one-row JSON table at ``<root>/_current``, replaced by Spark.
    Readers resolve it with :func:`current_run`. Earlier runs stay untouched.
    """
    run_dir = f"{root.rstrip('/')}/run={uuid.uuid4().hex}"
    write(run_dir)
    spark.createDataFrame([(run_dir,)], "run_dir string").coalesce(1).write.mode("overwrite").json(
        f"{root.rstrip('/')}/_current"
    )
    return run_dir


def current_run(spark: SparkSession, root: str) -> str:
    """The folder of the last run published under ``root``."""
    return spark.read.schema("run_dir string").json(f"{root.rstrip('/')}/_current").first()["run_dir"]


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``; an empty one with ``schema`` if no run has written it yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def count_rows(df: DataFrame) -> int:
    """Row count of a (written and re-read) table."""
    return df.select(F.count(F.lit(1))).first()[0]
