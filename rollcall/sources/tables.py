"""Read the raw Parquet tables of a data folder.

A table ``name`` is stored in ``base_dir`` as ``name.parquet`` (a file or a
folder) or as parts ``name-<part>.parquet`` landed one after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}{{.parquet,-*.parquet}}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``; the scan is lazy, so selects and filters reach the Parquet reader."""
    return spark.read.parquet(_path(base_dir, name))


def read_table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow table ``name`` in ``base_dir`` as a stream of files.

    Parts landing later are picked up by later micro-batches; the schema is
    taken from the files present now.
    """
    schema = read_table(spark, base_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_path(base_dir, name))
