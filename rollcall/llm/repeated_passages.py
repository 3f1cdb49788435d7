"""Remove passages that occur more than once in a corpus, found by difference-cover anchors.

A passage is repeated when 35 consecutive words also start anywhere else.
Hashing every window of 35 words would send a row per word. Instead short
anchor windows are hashed only where the word's position, modulo a period,
lies in a difference cover: for any two positions there is a shift below the
period that brings both onto the cover, so two equal passages always share an
anchor at the same place inside them.

1. Anchors that occur once are dropped; the others mark suspect places.
2. Around suspect places the match is extended: every full window that holds
   the anchor is hashed, and windows whose hash occurs again are repeated.
3. Words under repeated windows are removed.

Occurrences are never paired with each other, so a passage in very many
documents costs one row per occurrence, combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import ship_package
from rollcall.llm.common import documents, in_pieces, signed, split_words, stored, text_table, window_hashes, word_hashes

WINDOW_WORDS = 35
#: Every difference modulo 21 occurs between two of these positions.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)


def _hashed(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each text, the position of each word in its text, and the hash of the window that starts there."""
    starts, codes, vocabulary = split_words(texts)
    counts = np.diff(starts)
    position = np.arange(len(codes)) - np.repeat(starts[:-1], counts)
    hashes = np.zeros(len(codes), np.uint64)
    if len(codes):
        found = window_hashes(word_hashes(vocabulary)[codes], width)
        hashes[: len(found)] = found
    return starts, position, hashes


def _anchors(window: int):
    width = window - PERIOD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            starts, position, hashes = _hashed(batch["text"], width)
            counts = np.diff(starts)
            doc = np.repeat(np.arange(len(counts)), counts)
            # A text shorter than the full window has no passage to lose or to match.
            good = np.isin(position % PERIOD, COVER) & (position + width <= counts[doc]) & (counts[doc] >= window)
            rows = np.flatnonzero(good)
            keys = batch["key"].to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(hashes[rows])), pa.array(keys[doc[rows]]), pa.array(position[rows].astype(np.int32))], names=["hash", "key", "at"]
            )

    return run


def _windows(window: int):
    """Hashes of the full windows around suspect anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            starts, position, hashes = _hashed(batch["text"], window)
            near = np.zeros(len(hashes) + 1, np.int32)
            for first, last, places in zip(starts[:-1], starts[1:], batch["places"], strict=True):
                at = places.values.to_numpy()
                np.add.at(near, first + np.maximum(at - PERIOD + 1, 0), 1)
                np.add.at(near, np.minimum(first + at, last - window) + 1, -1)
            rows = np.flatnonzero(np.cumsum(near[:-1]) > 0)
            doc = np.searchsorted(starts, rows, side="right") - 1
            rows, doc = rows[(ok := rows + window <= starts[doc + 1])], doc[ok]
            keys = batch["key"].to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(hashes[rows])), pa.array(keys[doc]), pa.array(position[rows].astype(np.int32))], names=["hash", "key", "at"]
            )

    return run


def _removed(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            starts, codes, vocabulary = split_words(batch["text"])
            under = np.zeros(len(codes) + 1, np.int32)
            for first, places in zip(starts[:-1], batch["places"], strict=True):
                if places.is_valid:
                    at = first + places.values.to_numpy()
                    np.add.at(under, at, 1)
                    np.add.at(under, at + window, -1)
            kept = np.cumsum(under[:-1]) == 0
            left = np.concatenate([[0], np.cumsum(kept)])[starts]
            words = vocabulary.take(pa.array(codes[kept])).to_pylist()
            texts = [" ".join(words[a:b]) for a, b in zip(left[:-1], left[1:], strict=True)]
            counts = np.diff(starts)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts), pa.array(counts - np.diff(left)), pa.array(texts, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return run


def _repeated(hashed: DataFrame) -> DataFrame:
    """Places of each text whose hash occurs more than once."""
    again = hashed.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    return hashed.join(again, "hash", "left_semi").groupBy("key").agg(F.collect_list("at").alias("places"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every text without the words that a repeated window covers.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_text``, the other words joined by single blanks.
    Words are compared as they are. Null and empty texts have no words. Equal
    rows are copies of each other like any two documents with equal texts.
    ``window`` is 22 words at least.
    """
    if window <= PERIOD:
        raise ValueError(f"a window needs more than {PERIOD} words")
    ship_package(docs.sparkSession)
    texts = text_table(docs).withColumn("key", F.xxhash64("doc_id", "text"))
    kind = "hash long, key long, at int"
    suspects = stored(_repeated(texts.mapInArrow(_anchors(window), kind)), "anchors")
    full = texts.join(suspects, "key").select("key", "text", "places").mapInArrow(_windows(window), kind)
    places = stored(_repeated(stored(full, "windows")), "repeated")
    return texts.join(places, "key", "left").mapInArrow(_removed(window), "doc_id long, n_words long, n_removed long, kept_text string")


def document_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words each document of the corpus loses to repeated passages, and a digest of what is left."""
    out = remove_repeated_passages(documents(spark, base_dir))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
