"""Near-duplicate documents by MinHash: universal hash minima, banding, and links confirmed on full sets.

A document is the set of its distinct runs of five words (A-Z lower-cased); a
shorter text counts as one run. Two documents are linked when the sets'
intersection is at least 85 % of their union.

1. Each text gives one narrow row: the size and digest of its set, and a key
   for each band of hash minima. Documents of equal sets are one node from
   here on, so thousands of copies cost one row.
2. Nodes that share a band key are candidates. Each is tied to the smallest
   node of its bucket, and connected components over these ties gather all
   candidates of a node in one candidate group.
3. Within a group, full sets are compared in blocks: a group of many blocks
   becomes many tasks, each of which holds two blocks and returns only enough
   confirmed links to keep its documents connected.
4. Connected components over confirmed links give the result.

With 20 bands of 5 minima, two documents of similarity 0.85 share no band in
about one of 100,000 cases, and more similar ones still more rarely. Dropping
near copies from a corpus links from 80 % on; there about 4 of 10,000 pairs of
similarity 0.80 share no band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import ship_package
from rollcall.llm.common import documents, in_pieces, mixed, signed, split_words, stored, text_table, window_hashes, word_hashes
from rollcall.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
#: Least similarity of documents of which a corpus keeps only one.
DROP_PERCENT = 80
BANDS, ROWS = 20, 5
#: Documents of a candidate group that one side of a comparison holds.
BLOCK = 512
#: Set elements that take part in one matrix product.
_SLICE = 4096


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    starts, codes, vocabulary = split_words(texts, lower=True)
    hashes = word_hashes(vocabulary)[codes] if len(codes) else np.empty(0, np.uint64)
    shingles = window_hashes(hashes, words)
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        if b - a >= words:
            yield np.unique(shingles[a : b - words + 1])
        else:
            yield window_hashes(hashes[a:b], int(b - a)) ^ np.uint64(b - a) if b > a else np.empty(0, np.uint64)


def _sketch(words: int, bands: int, rows: int):
    rng = np.random.default_rng(20)
    factor = rng.integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shift = rng.integers(0, 2**63, bands * rows, dtype=np.uint64)
    salt = rng.integers(0, 2**63, (bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in in_pieces(batches):
            sizes, digests, keys = [], [], []
            for found in _sets(batch["text"], words):
                sizes.append(len(found))
                if not len(found):
                    digests.append(None)
                    keys.append(None)
                    continue
                least = np.full(bands * rows, 2**64 - 1, np.uint64)
                for k in range(0, len(found), 1024):
                    np.minimum(least, (found[k : k + 1024, None] * factor + shift).min(0), out=least)
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                keys.append(signed(mixed((mixed(least).reshape(bands, rows) * salt).sum(1))))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_id", "bands"],
            )

    return run


def sketches(docs: DataFrame, words: int = SHINGLE_WORDS, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``doc_id, n_shingles, set_id, bands`` of every document; the last two are null without words."""
    ship_package(docs.sparkSession)
    return text_table(docs).mapInArrow(
        _sketch(words, bands, rows), "doc_id long, n_shingles long, set_id binary, bands array<long>"
    )


def _packed_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            packed = pa.array([x.tobytes() for x in _sets(batch["text"], words)], pa.binary())
            rest = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), packed], names=[*rest, "shingles"])

    return run


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what a symmetric matrix of links connects."""
    free, kept = np.ones(len(linked), bool), []
    for start in range(len(linked)):
        if not free[start]:
            continue
        free[start], front = False, [start]
        while front:
            at = front.pop()
            found = np.flatnonzero(linked[at] & free)
            free[found] = False
            kept += [(at, int(x)) for x in found]
            front += found.tolist()
    return kept


def confirmed_links(nodes: np.ndarray, side: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets of different sides, or among all when there is one side, thinned to a forest."""
    m, sizes = len(sets), np.array([len(x) for x in sets], np.float64)
    owner = np.repeat(np.arange(m), sizes.astype(np.int64))
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner, n = (np.cumsum(shared) - 1)[column[(k := shared[column])]], owner[k], int(shared.sum())
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((m, m), np.float32)
    for a in range(0, n, _SLICE):
        i, j = np.searchsorted(column, [a, a + _SLICE])
        part = np.zeros((m, min(_SLICE, n - a)), np.float32)
        part[owner[i:j], column[i:j] - a] = 1
        common += part @ part.T
    common = common.astype(np.float64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, False)
    if len(np.unique(side)) > 1:
        linked &= side[:, None] != side
    return [(int(nodes[a]), int(nodes[b])) for a, b in _forest(linked)]


def _compare(percent: int):
    """Rows come sorted by group; only the rows of one group are held at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []

        def links() -> pa.RecordBatch:
            found = []
            if len(held) > 1:
                found = confirmed_links(
                    np.array([x[0] for x in held]), np.array([x[1] for x in held]), [np.frombuffer(x[2], np.uint64) for x in held], percent
                )
            return pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"]
            )

        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("grp", "i", "j", "node", "block", "shingles"))
            for *group, node, block, shingles in zip(*columns, strict=True):
                if group != key:
                    yield links()
                    key, held = group, []
                held.append((node, block, shingles))
        yield links()

    return run


def near_copy_groups(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    bands: int = BANDS,
    rows: int = ROWS,
    block: int = BLOCK,
) -> DataFrame:
    """Component of near copies of every document.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles`` (size
    of its set), ``component_id`` (smallest ``doc_id`` that it reaches over
    links) and ``kept`` (whether that is itself). Null, empty and blank texts
    have no shingles and no links. Rows that repeat a ``doc_id`` are one
    document with the links of all of them. A row without ``doc_id`` has no
    links, a null component and is kept.
    """
    sketched = stored(sketches(docs, words, bands, rows), "sketches")
    known = sketched.where("doc_id is not null and set_id is not null")
    sets = known.groupBy("set_id").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    keyed = stored(sets.select("node", F.explode("bands").alias("bucket")).distinct(), "buckets")
    least = keyed.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    ties = keyed.join(least, "bucket").where("node > least").select("node", "least").distinct()
    groups = connected_components(ties).withColumnRenamed("component", "grp")

    blocks = groups.groupBy("grp").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    members = groups.join(blocks, "grp").withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
    # Written, so that Spark knows its size and shuffles the texts only if it is too large to send to them.
    members = stored(members, "members")
    texts = text_table(docs).join(members.withColumnRenamed("node", "doc_id"), "doc_id")
    packed = texts.select(F.col("doc_id").alias("node"), "grp", "blocks", "block", "text").mapInArrow(
        _packed_sets(words), "node long, grp long, blocks int, block int, shingles binary"
    )
    pairs = packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "grp", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node", "block", "shingles"
    )
    keys = ["grp", "i", "j"]
    links = pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare(percent), "a long, b long")
    found = connected_components(stored(links, "confirmed"))

    reached = sets.select("set_id", "node").join(found, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("component")
    )
    by_doc = found.withColumnRenamed("node", "doc_id").withColumnRenamed("component", "own")
    out = sketched.select("doc_id", "n_shingles", "set_id").join(reached, "set_id", "left").join(by_doc, "doc_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.least(F.coalesce("component", "doc_id"), F.coalesce("own", "doc_id")))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-copy component of every document of the corpus, and which one of each component stays."""
    return near_copy_groups(documents(spark, base_dir))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each component of near copies of at least 80 % similarity, with its columns."""
    gone = near_copy_groups(docs, percent=DROP_PERCENT).where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"].cast("long") == gone["_gone"], "left_anti")
