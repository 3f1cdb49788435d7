"""Benchmark passages in training texts, paraphrases included: latent semantic search, then checks on the words.

Benchmark items are cut into passages of at most 48 words and weighed by
TF-IDF, with document frequencies counted over the whole corpus. A randomised
singular value decomposition of these passages gives the latent space. Every
document is read in overlapping windows that hold any 48 consecutive words;
windows that hold enough of a passage's weight in the latent space become
candidates; what else stands in a window does not count against it. A candidate
counts when enough of the passage appears in order (longest common
subsequence) and its answer words, the rarest ones, are there. One such passage
is enough to report the item: part of a long item gives its answer away too.

Items are taken in blocks of bounded size, each with a latent space wide enough
for all its passages, so a larger benchmark loses no precision. A document is
compared where it is scanned; nothing of it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.config import ship_package
from rollcall.llm.common import documents, in_pieces, split_words

PASSAGE_WORDS = 48
#: Passages that share one latent space.
BLOCK_PASSAGES = 512
#: Least cosine of a passage and its own words in a window, share of its words found in order, and share of a passage's answer words.
SIMILARITY, OVERLAP, ANSWER = 0.35, 0.6, 0.5
ANSWER_WORDS = 8
_EDGES = "\"'`*#$%&!?.,;:-_()[]{}<>|~^=+/\\«»“”‘’…"
_LEAKS = "array<struct<item_id:bigint,overlap:double,similarity:double>>"


@dataclass
class Passages:
    item: list[int]
    words: list[np.ndarray]
    terms: pa.Array
    answers: list[np.ndarray] | None = None
    weights: np.ndarray | None = None
    latent: np.ndarray | None = None
    index: np.ndarray | None = None


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words in lower case without punctuation around them; what has nothing else is no word."""
    starts, codes, vocabulary = split_words(texts)
    coded = pc.utf8_trim(pc.utf8_lower(vocabulary), characters=_EDGES).dictionary_encode()
    plain = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)[codes] if len(codes) else codes
    full = plain != pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    return np.concatenate([[0], np.cumsum(full)])[starts], plain[full], coded.dictionary


def cut_passages(items: list[tuple[int, str]]) -> Passages:
    """Cut items into passages of nearly equal length."""
    starts, codes, terms = plain_words(pa.array([text for _, text in items], pa.string()))
    out = Passages([], [], terms)
    for (item, _), a, b in zip(items, starts[:-1], starts[1:], strict=True):
        for part in np.array_split(codes[a:b], -(-(b - a) // PASSAGE_WORDS)) if b > a else []:
            out.item.append(item)
            out.words.append(part)
    return out


def _term_counts(terms: pa.Array):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms), np.int64)
        for batch in in_pieces(batches):
            starts, codes, vocabulary = plain_words(batch["text"])
            at = pc.fill_null(pc.index_in(vocabulary, value_set=terms), -1).to_numpy(zero_copy_only=False)[codes]
            doc = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            known = at >= 0
            seen = np.unique(doc[known] * len(terms) + at[known])
            counts += np.bincount(seen % len(terms), minlength=len(terms))
        has = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(has, pa.int64()), pa.array(counts[has])], names=["term", "n"])

    return run


def randomised_svd(a: np.ndarray, rank: int, seed: int = 3) -> np.ndarray:
    """Leading right singular vectors of ``a``, as columns."""
    rank = min(rank, *a.shape)
    found = a.T @ (a @ np.random.default_rng(seed).standard_normal((a.shape[1], min(rank + 8, a.shape[1]))).astype(a.dtype))
    for _ in range(2):
        found = a.T @ (a @ np.linalg.qr(found)[0])
    basis = np.linalg.qr(found)[0]
    return basis @ np.linalg.svd(a @ basis, full_matrices=False)[2].T[:, :rank]


def index_passages(passages: Passages, docs: DataFrame) -> Passages:
    """Weigh the passages by the corpus's document frequencies and place them in their latent space."""
    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_term_counts(passages.terms), "term long, n long")
    seen = np.zeros(len(passages.terms))
    for term, n in counted.groupBy("term").agg(F.sum("n")).collect():  # at most one row for each benchmark word
        seen[term] = n
    passages.weights = np.log((docs.count() + 2) / (seen + 1))
    # A word that no document has cannot tell which document holds the passage or its answer.
    passages.weights[seen == 0] = 0
    weighed = np.zeros((len(passages.words), len(passages.terms)), np.float32)
    for row, words in zip(weighed, passages.words, strict=True):
        row[words] = passages.weights[words]
    size = np.maximum(np.linalg.norm(weighed, axis=1, keepdims=True), 1e-9)
    # As many directions as passages: the product with a window is the squared weight of the words that both have.
    passages.latent = randomised_svd(weighed / size, len(weighed)).astype(np.float32)
    passages.index = (weighed @ passages.latent / size**2).astype(np.float32)
    present = [np.unique(x[seen[x] > 0]) for x in passages.words]
    passages.answers = [x[np.argsort(seen[x], kind="stable")[:ANSWER_WORDS]] for x in present]
    return passages


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence; the places of ``a`` are the bits of one number."""
    places: dict[int, int] = {}
    for k, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    every = (1 << len(a)) - 1
    free = every
    for word in b.tolist():
        if hit := free & places.get(word, 0):
            free = ((free + hit) | (free - hit)) & every
    return len(a) - free.bit_count()


def _matches(passages: Passages, texts: pa.Array) -> list[list[dict]]:
    starts, codes, vocabulary = plain_words(texts)
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    at = pc.fill_null(pc.index_in(vocabulary, value_set=passages.terms), -1).to_numpy(zero_copy_only=False)[codes]
    counts = np.diff(starts)
    strides = -(-counts // PASSAGE_WORDS)
    first = np.concatenate([[0], np.cumsum(strides)])
    doc = np.repeat(np.arange(len(counts)), counts)
    stride = first[doc] + (np.arange(len(at)) - starts[doc]) // PASSAGE_WORDS

    # A passage without any of its answer words in a window fails the answer check, whatever its cosine.
    answer = np.zeros(len(passages.terms) + 1, bool)
    answer[np.concatenate(passages.answers)] = True
    near = np.zeros(first[-1] + 1, bool)
    near[stride[answer[at]]] = True
    owner = np.repeat(np.arange(len(counts)), strides)
    windows = np.flatnonzero(near[:-1] | near[1:] & (np.append(owner[1:], -1) == owner))
    if not len(windows):
        return out
    best: dict[tuple[int, int], tuple[int, float]] = {}
    terms, weights = len(passages.terms), passages.weights.astype(np.float32)
    begins = starts[owner[windows]] + (windows - first[owner[windows]]) * PASSAGE_WORDS
    ends = np.minimum(begins + 2 * PASSAGE_WORDS, starts[owner[windows] + 1])
    # Each passage's answer words, filled up with a word that no window has.
    wanted = np.full((len(passages.answers), ANSWER_WORDS), terms)
    for row, words in zip(wanted, passages.answers, strict=True):
        row[: len(words)] = words
    least = ANSWER * (wanted < terms).sum(1)
    for some in np.array_split(np.arange(len(windows)), -(-len(windows) // 2048)):
        sizes = ends[some] - begins[some]
        row = np.repeat(np.arange(len(some)), sizes)
        words = at[np.arange(len(row)) + np.repeat(begins[some] - np.cumsum(sizes) + sizes, sizes)]
        tf = np.zeros((len(some), terms + 1), np.float32)
        tf.reshape(-1)[(row * (terms + 1) + words)[words >= 0]] = 1
        share = (tf[:, :-1] * weights) @ passages.latent @ passages.index.T
        cosine = np.sqrt(np.clip(share, 0, 1))
        w, p = np.nonzero(cosine >= SIMILARITY)
        answered = (tf[w[:, None], wanted[p]] > 0).sum(1) >= least[p]
        for k, p in zip(w[answered].tolist(), p[answered].tolist(), strict=True):
            window = some[k]
            key = (int(owner[windows[window]]), p)
            length = common_subsequence(passages.words[p], at[begins[window] : ends[window]])
            best[key] = max(best.get(key, (0, 0.0)), (length, float(cosine[k, p])))
    for (d, p), (length, cosine) in sorted(best.items()):
        share = length / len(passages.words[p])
        if share >= OVERLAP:
            out[d].append({"item_id": passages.item[p], "overlap": share, "similarity": cosine})
    return out


def _by_item(leaks: list[dict]) -> list[dict]:
    """The passage of each item of which most was found."""
    best: dict[int, dict] = {}
    for leak in leaks:
        before = best.setdefault(leak["item_id"], leak)
        if (leak["overlap"], leak["similarity"]) > (before["overlap"], before["similarity"]):
            best[leak["item_id"]] = leak
    return [best[item] for item in sorted(best)]


def _with_leaks(docs: DataFrame, passages: Passages) -> DataFrame:
    names = docs.columns
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("overlap", pa.float64()), ("similarity", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            leaks = [_by_item((a or []) + b) for a, b in zip(batch["leaks"].to_pylist(), _matches(passages, batch["text"]), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names[:-1]), pa.array(leaks, kind)], names=names)

    return docs.mapInArrow(run, T.StructType(docs.schema.fields))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All columns of ``docs``, then ``leaks``: the benchmark items that each text holds.

    A column of ``docs`` named ``leaks`` is replaced. An item counts when 60 %
    of the words of one of its passages are found in order; ``overlap`` is that
    share for the passage of which most was found. Null and empty texts hold
    none; items without id or words are passed over. Different texts of one id
    are searched apart and reported once under that id.
    """
    out = docs.drop("leaks").withColumn("leaks", F.lit(None).cast(_LEAKS))
    for passages in _indexed_blocks(docs, benchmark):
        out = _with_leaks(out, passages)
    return out


def _indexed_blocks(docs: DataFrame, benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark's passages in blocks of bounded size."""
    ship_package(docs.sparkSession)
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")
    )
    block: list[tuple[int, str]] = []
    size = 0
    blocks = []
    for item, text in items.distinct().orderBy("item_id", "text").toLocalIterator():
        n = len(text.split()) // PASSAGE_WORDS + 1
        if block and size + n > BLOCK_PASSAGES:
            blocks.append(block)
            block, size = [], 0
        block.append((item, text))
        size += n
    for some in [*blocks, block]:
        passages = cut_passages(some)
        if passages.words:
            yield index_passages(passages, docs)


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, unchanged."""

    def clean(passages: Passages):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_pieces(batches):
                yield batch.filter(pa.array([not found for found in _matches(passages, batch["text"])], pa.bool_()))

        return run

    out = docs
    for passages in _indexed_blocks(docs, benchmark):
        out = out.mapInArrow(clean(passages), docs.schema)
    return out


def leaking_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document of the corpus that holds a benchmark item, with that item and how much of it was found."""
    benchmark = spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")
    found = benchmark_leaks(documents(spark, base_dir).select("doc_id", "text"), benchmark)
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), F.inline("leaks"))
