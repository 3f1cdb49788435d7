"""Best documents for each query by weighted words, over an index stratified by document length.

A term counts more the rarer it is, and more occurrences in a document count
less and less, the later the longer the document is. A document's length enters
only through its normaliser, a whole number ``m``. So documents of equal ``m``
form a stratum in which a term's impact depends on its frequency alone and is
computed once for each frequency.

1. Each text gives one row: its length, its terms as 64-bit hashes, and their
   frequencies. This is the index; it serves any number of queries.
2. Strata are put together into segments of bounded size, and a stratum that is
   too large is split over several. Queries are sent to every segment.
3. In a segment, the largest impact of each term in a stratum bounds what its
   documents can score. Strata are visited from the highest bound down, and one
   is skipped for all queries whose best documents it cannot change.
4. The best documents of all segments are ranked together.

All scores are whole numbers. Two terms share a hash in about one of 10**19
pairs; nothing else is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.config import ship_package
from rollcall.llm.common import documents, in_pieces, signed, split_words, stored, word_hashes

TOP = 10
#: Term entries of a segment, which one task holds.
SEGMENT_TERMS = 2**21
#: Scores, one for each document and query, that are computed at once.
_SCORES = 2**22
#: Anything but ASCII letters and digits and characters beyond ASCII.
_BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_RANKED = "item_id long, doc_id long, score long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches):
        starts, codes, vocabulary = split_words(pc.replace_substring_regex(pc.ascii_lower(batch["text"]), _BETWEEN_TERMS, " "))
        lengths, size = np.diff(starts), max(1, len(vocabulary))
        seen, tf = np.unique(np.repeat(np.arange(len(lengths)), lengths) * size + codes, return_counts=True)
        ends = pa.array(np.searchsorted(seen, np.arange(len(lengths) + 1) * size).astype(np.int32))
        terms = signed(word_hashes(vocabulary))[seen % size] if len(seen) else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, terms), pa.ListArray.from_arrays(ends, tf.astype(np.int32))],
            names=["id", "n", "terms", "tfs"],
        )


def term_counts(texts: DataFrame, key: str) -> DataFrame:
    """``id, n, terms, tfs`` of each row of ``texts`` with a value in ``key``: its number of terms, the different ones, how often each occurs.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII,
    with A-Z lower-cased. A null text has none.
    """
    ship_package(texts.sparkSession)
    rows = texts.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_count_terms, "id long, n long, terms array<long>, tfs array<int>")


def in_segments(index: DataFrame, documents: int, length: int, most: int) -> DataFrame:
    """``segment, id, m, terms, tfs`` of the documents with terms; neighbouring strata share a segment, large ones have several."""
    strata = index.where("n > 0").withColumn("m", F.expr(f"10 + (90 * n * {documents}L) div {length}L"))
    sizes = strata.groupBy("m").agg(F.sum(F.size("terms")).alias("size"))
    # One row for each different m, however many documents there are.
    before = F.coalesce(F.sum("size").over(Window.orderBy("m").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = sizes.select("m", F.floor(before / most).alias("first"), F.ceil(F.col("size") / most).alias("segments"))
    return strata.join(first, "m").select((F.col("first") + F.pmod(F.xxhash64("id"), "segments")).alias("segment"), "id", "m", "terms", "tfs")


def _expand(counts: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of ``counts`` elements from ``starts``: the run of each element, and its place."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` highest scores of each item in order, equal ones by document."""
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    kept = np.arange(len(item)) - np.searchsorted(item, item) < top
    return item[kept], score[kept], doc[kept]


def rank_segment(doc, m, owner, term, tf, item, item_term, weight, terms: int, items: int, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best documents of a segment for queries ``0..items-1``: query, score and document.

    ``owner``, ``term`` and ``tf`` are the segment's postings, ``item``,
    ``item_term`` and ``weight`` the queries' terms; both number terms ``0..terms-1``.
    """
    strata, stratum = np.unique(m, return_inverse=True)
    by_stratum = np.argsort(stratum[owner], kind="stable")
    owner, term, tf = owner[by_stratum], term[by_stratum], tf[by_stratum]
    begins = np.searchsorted(stratum[owner], np.arange(len(strata) + 1))

    # An impact for each frequency that occurs in a stratum.
    pairs, pair = np.unique(stratum[owner] * (tf.max(initial=0) + 1) + tf, return_inverse=True)
    s, f = np.divmod(pairs, tf.max(initial=0) + 1)
    impact = (1_000_000_000 * f // (1000 * f + 8 * strata[s]))[pair]

    order = np.argsort(item_term, kind="stable")
    item, weight = item[order], weight[order]
    users = np.searchsorted(item_term[order], np.arange(terms + 1))
    asked = np.diff(users)

    # The largest impact of each term in each stratum bounds its documents' scores.
    cell = stratum[owner] * len(asked) + term
    cells, at = np.unique(cell, return_inverse=True)
    largest = np.zeros(len(cells), np.int64)
    np.maximum.at(largest, at, impact)
    run, place = _expand(asked[cells % len(asked)], users[cells % len(asked)])
    bound = np.bincount((cells // len(asked))[run] * items + item[place], largest[run] * weight[place], minlength=len(strata) * items).reshape(-1, items)

    found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    least = np.ones(items)
    for k in np.argsort(-bound.max(1, initial=0), kind="stable"):
        open_items = bound[k] >= least
        if not open_items.any():
            continue
        some = slice(begins[k], begins[k + 1])
        docs, local = np.unique(owner[some], return_inverse=True)
        run, place = _expand(asked[term[some]], users[term[some]])
        use = open_items[item[place]]
        run, place = run[use], place[use]
        column, width = np.cumsum(open_items) - 1, int(open_items.sum())
        # Sums stay far below 2**53, so they are exact in doubles.
        score = np.bincount(local[run] * width + column[item[place]], impact[some][run] * weight[place], minlength=len(docs) * width)
        chosen = np.flatnonzero(score >= np.tile(least[open_items], len(docs)))
        new = np.flatnonzero(open_items)[chosen % width], score[chosen].astype(np.int64), doc[docs[chosen // width]]
        found = _best(*(np.concatenate(x) for x in zip(found, new, strict=True)), top)
        last = np.flatnonzero(np.arange(len(found[0])) - np.searchsorted(found[0], found[0]) == top - 1)
        least[found[0][last]] = found[1][last]
    return found


def _rank(top: int):
    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        lengths = pc.list_value_length(index["terms"]).to_numpy()
        every, tf = (pc.list_flatten(index[c]).to_numpy() for c in ("terms", "tfs"))
        doc, m = index["id"].to_numpy(), index["m"].to_numpy()
        names, item = np.unique(queries["item_id"].to_numpy(), return_inverse=True)
        known, item_term = np.unique(queries["term"].to_numpy(), return_inverse=True)
        weight = queries["weight"].to_numpy()
        out = []
        if len(known) and len(every):
            term = np.minimum(np.searchsorted(known, every), len(known) - 1)
            use = known[term] == every
            owner, term, tf = np.repeat(np.arange(len(doc)), lengths)[use], term[use], tf[use].astype(np.int64)
            step = max(1, _SCORES // len(doc))
            for a in range(0, len(names), step):
                block = (item >= a) & (item < a + step)
                n = min(step, len(names) - a)
                ranked, score, docs = rank_segment(doc, m, owner, term, tf, item[block] - a, item_term[block], weight[block], len(known), n, top)
                out.append(pa.table({"item_id": names[ranked + a], "doc_id": docs, "score": score}))
        empty = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())]).empty_table()
        return pa.concat_tables([empty, *out])

    return run


def best_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, most: int = SEGMENT_TERMS) -> DataFrame:
    """The ``top`` documents of ``docs`` (``doc_id``, ``text``) with the highest scores for each query.

    ``queries`` has ``item_id`` and ``text``; rows of one ``item_id`` are one
    query with the terms of all of them. Returns ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``; equal scores are ranked by ``doc_id``. Documents
    without a term of the query are never returned, so a query may have fewer
    rows or none. Rows without an id are left out; of rows that repeat a
    ``doc_id`` each is a document of its own.
    """
    index = stored(term_counts(docs, "doc_id"), "term-index")
    documents, length = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    asked = term_counts(queries, "item_id").select(F.col("id").alias("item_id"), F.explode("terms").alias("term")).distinct()
    held = index.select(F.explode("terms").alias("term")).join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("df") + 1)))
    weighed = stored(asked.join(held, "term").select("item_id", "term", weight.alias("weight")).where("weight > 0"), "query-terms")

    segments = in_segments(index, documents, max(1, length), most)
    last = index.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0] // most
    sent = weighed.withColumn("segment", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))))
    found = segments.groupBy("segment").cogroup(sent.groupBy("segment")).applyInArrow(_rank(top), _RANKED)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents of the corpus for each benchmark item."""
    return best_documents(documents(spark, base_dir), spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet"))
