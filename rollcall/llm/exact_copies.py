"""Exact duplicates by a stream with disk-backed keyed state, in DataFrame operations only.

Texts are equal when they are the same without blanks, tabs and line breaks.
Documents pass a stateful aggregation whose key is the digest of that form.
For each digest the state holds the identifier and place of the document that
stays and the number of equal texts, in RocksDB and without expiry, so a later
run that continues from the same folder recognises texts of all earlier ones.
Digests that were met more than once are then checked on their full texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import fresh_dir
from rollcall.llm.common import documents, stored

#: State on disk; without preallocation, which takes 4 MB for each partition of the state, however little it holds.
#: All partitions of an executor share one bound for what they hold in memory, and are closed soon after the stream ends.
_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    "spark.sql.streaming.stateStore.maintenanceInterval": "10s",
}


def normalised(text: Column) -> Column:
    """The text without blanks, tabs and line breaks; a null text is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), "[\\x20\\x09-\\x0D]+", "")


def digest(text: Column) -> Column:
    return F.sha2(normalised(text).cast("binary"), 256)


def landed_digests(docs: DataFrame) -> DataFrame:
    """One narrow row per document: what the stream needs to know of it."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        digest(F.col("text")).alias("text_sha256"),
        F.coalesce(F.length("text"), F.lit(0)).alias("n_points"),
        F.input_file_name().alias("place"),
    )


def follow_copies(landed: DataFrame, out_dir: str, state_dir: str) -> None:
    """Add the landed rows that are new to the state in ``state_dir``; write the changed groups to ``out_dir``.

    ``landed`` is a streaming frame of :func:`landed_digests` rows. A replayed
    batch overwrites its own folder, so a restart does not change the result.
    """
    spark = landed.sparkSession
    preferred = F.struct((-F.col("n_points")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place")
    groups = landed.groupBy("text_sha256").agg(F.min(preferred).alias("stays"), F.count("*").alias("group_size"))
    before = {key: spark.conf.get(key, None) for key in _STATE}
    for key, value in _STATE.items():
        spark.conf.set(key, value)
    try:
        query = (
            groups.writeStream.outputMode("update")
            .option("checkpointLocation", state_dir)
            .trigger(availableNow=True)
            .foreachBatch(lambda batch, n: batch.write.mode("overwrite").parquet(f"{out_dir}/batch={n}"))
            .start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def copy_groups(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest state of each group: ``text_sha256, keep_id, place, group_size``."""
    kind = "text_sha256 string, stays struct<shorter: int, unnamed: boolean, doc_id: bigint, place: string>, group_size bigint, batch long"
    seen = spark.read.schema(kind).parquet(out_dir)
    latest = seen.groupBy("text_sha256").agg(F.min("stays").alias("stays"), F.max("group_size").alias("group_size"))
    return latest.select("text_sha256", F.col("stays.doc_id").alias("keep_id"), F.col("stays.place").alias("place"), "group_size")


def checked_groups(docs: DataFrame, landed: DataFrame, groups: DataFrame) -> DataFrame:
    """Digests of several documents whose full texts are all the same.

    Only the smallest and largest text of each digest leave a task. Unequal
    texts with one SHA-256 digest would stop the job with an error: none are known.
    """
    copies = groups.where("group_size > 1").select("text_sha256")
    ids = landed.join(copies, "text_sha256").select("doc_id", "text_sha256").distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(ids, "doc_id")
    full = texts.select("text_sha256", normalised(F.col("text")).alias("full")).where(F.sha2(F.col("full").cast("binary"), 256) == F.col("text_sha256"))
    ends = full.groupBy("text_sha256").agg(F.min("full").alias("first"), F.max("full").alias("last"))
    return ends.select(
        "text_sha256",
        F.when(F.col("first") == F.col("last"), True)
        .otherwise(F.raise_error(F.concat(F.lit("unequal texts with digest "), "text_sha256")).cast("boolean"))
        .alias("equal"),
    )


def exact_copy_groups(docs: DataFrame) -> DataFrame:
    """Group of equal texts of every document.

    Returns one row for each row of ``docs``: ``doc_id``, ``keep_id`` (the
    document of the group with most code points, then the smallest
    ``doc_id``), ``group_size``, ``kept`` and ``text_sha256``, the digest of
    the normalised text in UTF-8. Null texts are empty, and all empty or blank
    texts are one group. Rows that repeat a ``doc_id`` with an equal text count
    in the group's size and share their ``kept``; a missing ``doc_id`` comes last.
    """
    spark = docs.sparkSession
    landed = stored(landed_digests(docs), "digests")
    out_dir, state_dir = fresh_dir(spark, "llm", "copies"), fresh_dir(spark, "llm", "copy-state")
    stream = spark.readStream.schema(landed.schema).parquet(landed.inputFiles()[0].rpartition("/")[0])
    follow_copies(stream, out_dir, state_dir)
    groups = stored(copy_groups(spark, out_dir), "copy-groups")
    equal = checked_groups(docs, landed, groups)
    out = landed.join(groups, "text_sha256").join(equal, "text_sha256", "left")
    return out.where(F.coalesce("equal", F.lit(True))).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, unchanged; rows that repeat a ``doc_id`` and its text become one."""
    gone = exact_copy_groups(docs).where("not kept").select("doc_id", "text_sha256")
    # The whole row travels as one column, so no name of its own can clash.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), digest(F.col("text")).alias("text_sha256"))
    return rows.join(gone, ["doc_id", "text_sha256"], "left_anti").dropDuplicates(["doc_id", "text_sha256"]).select("row.*")


def document_exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of equal texts of every document of the corpus, and which one of each group stays."""
    return exact_copy_groups(documents(spark, base_dir))
