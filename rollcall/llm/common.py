"""Helpers shared by the corpus operators: work tables and vectorised word splitting."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import fresh_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    The written table cuts the lineage: a lost executor rereads it instead of
    recomputing what led to it. Spark drops the shuffle files of the write
    when it ends, so a long job does not hold those of all its steps.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "llm", name)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def text_table(docs: DataFrame) -> DataFrame:
    """``doc_id`` as long and ``text`` as string; other columns are left behind."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def in_training_fold(doc_id) -> F.Column:
    """True for the documents that classifiers may learn labels from (two thirds of all ids)."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of a batch of texts: runs of anything but blanks, tabs and line breaks.

    Returns the offset of each text's first word (one more than texts), each
    word's index into the vocabulary, and the vocabulary. Null texts have no
    words. ``lower`` lower-cases A-Z only.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if lower:  # before the cast: Arrow lower-cases a slice of a cast array wrongly
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    codes, vocabulary = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary
    blank = pc.index(vocabulary, pa.scalar("", vocabulary.type)).as_py()
    if blank >= 0:  # the split leaves an empty word where a text begins or ends with blanks
        full = codes != blank
        counts = np.bincount(np.repeat(np.arange(len(counts)), counts)[full], minlength=len(counts))
        codes = codes[full]
    return np.concatenate([[0], np.cumsum(counts)]), codes, vocabulary


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    import xxhash

    words = vocabulary.cast(pa.large_binary()).to_pylist()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive word hashes.

    A polynomial hash modulo 2**64: differences of one running sum, each
    divided by its window's first power, so the cost does not grow with ``width``.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    power = np.full(len(hashes), _BASE, np.uint64)
    inverse = np.full(n, _INVERSE, np.uint64)
    power[0] = inverse[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(power))])
    return mixed((sums[width:] - sums[:n]) * np.cumprod(inverse))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return np.ascontiguousarray(x, np.uint64).view(np.int64)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def lanes(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Cut runs into lanes of ``width`` places, a new lane for each run.

    Returns the place of each element in the flat matrix of lanes, which of its
    places are taken, and the number of lanes.
    """
    counts = np.diff(starts)
    first = np.concatenate([[0], np.cumsum(-(-counts // width))])
    place = np.arange(starts[-1]) + np.repeat(first[:-1] * width - starts[:-1], counts)
    full = np.zeros(first[-1] * width, bool)
    full[place] = True
    return place, full.reshape(-1, width), int(first[-1])


def in_pieces(batches, column: str = "text", most_bytes: int = 4 << 20):
    """Cut record batches so that a piece holds at most ``most_bytes`` of text, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
