"""Vector codes and ranked search against brute force, text quality on held-out texts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm import quality, ranked_search, vector_codes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def made_up_vectors(n, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.4, (12, 32))
    return [(int(k), (centres[k % 12] + rng.normal(0, 0.1, 32)).astype(np.float32).tolist(), int(k) % 3 or None) for k in range(n)]


def plain_codes(rows, parts, entries, rounds):
    x = np.floor(np.array([r[1] for r in rows], np.float64) * 256).astype(np.int64).reshape(len(rows), parts, -1)
    books = x[np.argsort([r[0] for r in rows], kind="stable")[:entries]].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        distance = ((x[:, :, None] - books[None]) ** 2).sum(-1)
        codes = distance.argmin(2)
        if left:
            for p, k in np.ndindex(books.shape[:2]):
                if len(members := x[codes[:, p] == k, p]):
                    books[p, k] = members.sum(0) // len(members)
    return {r[0]: (bytes(c.astype(np.uint8)), int(e)) for r, c, e in zip(rows, codes, distance.min(2).sum(1), strict=True)}, books


@pytest.mark.parametrize(("entries", "rounds"), [(64, 2), (24, 6), (1, 1), (256, 2)])
def test_codes_equal_a_search_of_all_entries(spark, entries, rounds):
    rows = made_up_vectors(900)
    odd = [(1000, None, 1), (1001, [None, *rows[0][1][1:]], 1), (1002, [float("nan")] * 32, 1), (1003, [float("inf")] * 32, 1), (1004, [], 1), (1005, [0.5] * 16, 2)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, label int, code string")
    codes, books = vector_codes.vector_codes(table.repartition(5), 8, entries, rounds)
    want, plain = plain_codes(rows, 8, entries, rounds)
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in codes.collect()} == want
    assert np.array_equal(books, plain)


def test_bounds_spare_most_searches():
    """Entries that moved little leave most parts to their bounds; the result is that of a full search."""
    rng = np.random.default_rng(3)
    entries = rng.integers(-200, 200, (64, 4)).astype(np.float64)
    x = entries[rng.integers(0, 64, 4000)] + rng.integers(-8, 9, (4000, 4))
    own, near, low, outer = (np.array(v) for v in vector_codes.search_all(x, entries, 16))
    later = entries + rng.integers(-2, 3, entries.shape)
    moved = np.sqrt(((later - entries) ** 2).sum(1)).astype(np.float32) + np.float32(1e-3)
    vector_codes.search_bounded(x, later, moved, own, near, low, outer)
    distance = ((x[:, None] - later) ** 2).sum(2)
    assert np.array_equal(own, distance.argmin(1))
    others = np.take_along_axis(distance, near, 1)
    assert (low**2 <= others + 1e-3).all()
    assert (low[:, 0] > np.sqrt(distance.min(1))).mean() > 0.8


def test_no_vectors_give_no_codes(spark):
    table = spark.createDataFrame([(1, None, None)], "vec_id long, embedding array<float>, label int")
    assert vector_codes.vector_codes(table)[0].count() == 0


def made_up_texts():
    rng = np.random.default_rng(9)
    known = ["".join(rng.choice(list("abcdeé"), 3)) for _ in range(60)]
    texts = [(k, " ".join(rng.choice(known, int(rng.integers(1, 90))))) for k in range(150)]
    texts += [(k, texts[0][1]) for k in range(150, 190)]  # copies: equal scores, one large stratum
    return [*texts, (200, None), (201, ""), (202, " .,; "), (203, "AbC-éa_c" * 9000), (204, known[0].upper())], known


def plain_ranking(texts, queries, top):
    words = lambda text: Counter(WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or "")))
    docs = [(k, words(t)) for k, t in texts]
    n, length = sum(1 for _, c in docs if c), sum(c.total() for _, c in docs)
    df = Counter(w for _, c in docs for w in c)
    out = []
    for item in sorted({k for k, _ in queries}):
        terms = {w for k, t in queries if k == item for w in words(t)}
        weights = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) for w in terms}
        scored = []
        for doc, c in docs:
            m = 10 + 90 * c.total() * n // length
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items())
            if score > 0:
                scored.append((-score, doc))
        out += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scored)[:top])]
    return out


@pytest.mark.parametrize(("top", "most"), [(10, 2**21), (3, 200)])
def test_ranking_equals_scoring_every_document(spark, top, most):
    texts, known = made_up_texts()
    queries = [(1, f"{known[0]} {known[1]}, {known[1].upper()}!"), (2, " ".join(known[5:25])), (3, "unheard"), (4, None), (5, ""), (6, known[7]), (6, known[8]), (7, texts[3][1])]
    docs = spark.createDataFrame([(k, t, "x", 7) for k, t in [*texts, (None, known[0])]], "doc_id long, text string, term string, m int")
    found = ranked_search.best_documents(docs, spark.createDataFrame(queries, "item_id long, text string"), top, most)
    assert [tuple(r) for r in found.orderBy("item_id", "rank").collect()] == plain_ranking(texts, queries, top)


def test_queries_are_ranked_alike_in_blocks(monkeypatch):
    """Invented term numbers; with room for few scores, each query is ranked alone."""
    rng = np.random.default_rng(6)
    terms = [np.unique(rng.integers(0, 50, 12)).tolist() for _ in range(40)]
    index = pa.table({"id": range(40), "m": rng.integers(20, 24, 40), "terms": terms, "tfs": [[1 + t % 3 for t in x] for x in terms]})
    queries = pa.table({"item_id": np.repeat(np.arange(9), 5), "term": np.arange(45) * 7 % 50, "weight": rng.integers(1, 900, 45)})
    together = ranked_search._rank(4)(index, queries)
    monkeypatch.setattr(ranked_search, "_SCORES", 50)
    assert together.num_rows == 36 and ranked_search._rank(4)(index, queries).equals(together)


def test_ranking_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0


def test_quality_is_learnt_from_parts_of_words(spark):
    """Invented texts: good ones are plain, bad ones have signs behind their words or one word over and over."""
    rng = np.random.default_rng(4)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 6))

    def text(k):
        if k % 4:
            return " ".join(word() for _ in range(60))
        return " ".join(word() + "%%#" for _ in range(60)) if k % 8 else " ".join([word()] * 60)

    texts = [(k, text(k)) for k in range(600)]
    odd = [(900, None), (901, ""), (902, " \n"), (903, "x" * 200_000), (904, "a")]
    docs = spark.createDataFrame([(k, t, 0.1) for k, t in texts + odd], "doc_id long, text string, quality double")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(600)] + [(3, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    got = {r["doc_id"]: r["quality"] for r in quality.score_quality(docs, model).collect()}
    held_out = [k for k, _ in texts if zlib.crc32(str(k).encode()) % 3 == 1]
    assert np.mean([(got[k] >= quality.THRESHOLD) == (k % 4 > 0) for k in held_out]) > 0.98
    assert got[900] == got[901] == got[902] and all(0 <= got[k] <= 1 for k, _ in odd)
    assert quality.fit(docs, labels.limit(0)) is None
    assert {r["quality"] for r in quality.score_quality(docs, None).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), model).count() == 0
