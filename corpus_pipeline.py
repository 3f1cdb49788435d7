"""Turn the documents of a corpus into packed training sequences.

Each stage works on what the one before it kept: toxic documents go, then exact
copies, then near copies and documents that hold benchmark items; the rest is
packed. A stage takes ``(spark, docs, base_dir)``; its result is written as
Parquet and read again before the next one starts, so a failed stage can be
run again from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.common import documents, stored
from rollcall.llm.decontamination import drop_leaking
from rollcall.llm.exact_copies import drop_exact_copies
from rollcall.llm.near_copies import drop_near_copies
from rollcall.llm.packing import default_ranks, pack
from rollcall.llm.toxicity import drop_toxic


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return drop_toxic(docs, _table(spark, base_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return drop_leaking(docs, _table(spark, base_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return pack(docs, default_ranks())


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark items", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``; returns the pieces of the packed sequences."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
