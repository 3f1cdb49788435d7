"""Text quality from learned subword vectors.

Every word has a few features: the word itself and its runs of three to five
characters, each hashed to one of a fixed number of learned vectors. A word is
the mean of its features' vectors and a document the mean of its words, so a
word that training never met still has a vector from its parts. Where a word
repeats the one before it, that counts as a word of its own. A softmax over the
document's vector gives the probability of good quality.

Vectors and softmax are learned together by stochastic gradient descent on a
bounded sample of labelled documents. The softmax is linear in the document's
vector, so scoring adds up one number per word: every whole text is read once,
in the task that scans it, without a shuffle.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.config import ship_package
from rollcall.llm.common import documents, in_pieces, in_training_fold, mixed, split_words, word_hashes

#: Labelled documents that training looks at: so many of each label, and none longer than so many characters.
SAMPLE_PER_LABEL, SAMPLE_CHARS = 2500, 20_000
THRESHOLD = 0.5
BUCKETS, WIDTH = 2**17, 8
_RUNS = (3, 4, 5)
#: The feature of a word that repeats the one before it; hashed features start behind it.
_AGAIN = 0


@dataclass
class QualityModel:
    """What each feature adds to the log-odds of good quality, and those of a document without words."""

    features: np.ndarray
    bias: float


def subwords(vocabulary: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word and hashed feature, first of whole words and then of each length of character runs; words are marked at both ends."""
    room = np.uint64(buckets - 1)
    yield np.arange(len(vocabulary)), (word_hashes(vocabulary) % room).astype(np.int64) + 1
    letters = np.frombuffer("".join(f"<{word}>" for word in vocabulary.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.cumsum(pc.utf8_length(vocabulary).to_numpy(zero_copy_only=False).astype(np.int64) + 2)
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    for n in _RUNS:
        if len(letters) < n:
            return
        value = np.zeros(len(letters) - n + 1, np.uint64)
        for k in range(n):
            value = value * np.uint64(0x100000001B3) + letters[k : k + len(value)]
        inside = owner[: len(value)] == owner[n - 1 :]
        yield owner[: len(value)][inside], (mixed(value[inside] + np.uint64(n)) % room).astype(np.int64) + 1


def _repeats(starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Number of words of each document that repeat the word before them."""
    same = np.concatenate([[0], np.cumsum(np.concatenate([[False], codes[1:] == codes[:-1]]))]) if len(codes) else np.zeros(1, np.int64)
    first = np.minimum(starts[:-1] + 1, starts[1:])
    return same[starts[1:]] - same[first]


def log_odds(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """Log-odds of good quality of each text."""
    starts, codes, vocabulary = split_words(texts)
    total, n = np.zeros(len(vocabulary)), np.zeros(len(vocabulary))
    for word, feature in subwords(vocabulary, len(model.features)) if len(vocabulary) else ():
        total += np.bincount(word, model.features[feature], minlength=len(total))
        n += np.bincount(word, minlength=len(n))
    sums = np.concatenate([[0], np.cumsum((total / np.maximum(n, 1))[codes])])
    again = _repeats(starts, codes)
    words = np.diff(starts) + again
    return model.bias + (sums[starts[1:]] - sums[starts[:-1]] + again * model.features[_AGAIN]) / np.maximum(words, 1)


def _document_features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all documents in one row after another, their shares of the document, and where each document starts."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    counts: list[int] = []
    for at in range(0, len(texts), 128):
        starts, codes, vocabulary = split_words(texts.slice(at, 128))
        again, n = _repeats(starts, codes), len(starts) - 1
        pairs = [np.concatenate(x) for x in zip(*subwords(vocabulary, buckets), strict=True)] if len(vocabulary) else [np.empty(0, np.int64)] * 2
        order = np.argsort(pairs[0], kind="stable")
        features, sizes = pairs[1][order], np.bincount(pairs[0], minlength=len(vocabulary))
        seen, times = np.unique(np.repeat(np.arange(n), np.diff(starts)) * max(1, len(vocabulary)) + codes, return_counts=True)
        doc, word = np.divmod(seen, max(1, len(vocabulary)))
        length = np.repeat(np.arange(len(seen)), sizes[word])
        place = np.arange(len(length)) + np.repeat((np.cumsum(sizes) - sizes)[word] - np.cumsum(sizes[word]) + sizes[word], sizes[word])
        keys = np.concatenate([doc[length] * buckets + features[place], np.arange(n) * buckets + _AGAIN])
        shares = np.concatenate([(times / sizes[word])[length], again])
        keys, inverse = np.unique(keys, return_inverse=True)
        doc, feature = np.divmod(keys, buckets)
        share = np.bincount(inverse, shares) / np.maximum(np.diff(starts) + again, 1)[doc]
        found.append((feature.astype(np.int32), share.astype(np.float32)))
        counts += np.bincount(doc, minlength=n).tolist()
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found]), np.concatenate([[0], np.cumsum(counts)])


def train(texts: pa.Array, good: np.ndarray, share: float, rounds: int = 5, step: float = 0.15, seed: int = 5) -> QualityModel:
    """Learn vectors and softmax; ``share`` is the share of good documents outside the sample."""
    features, shares, starts = _document_features(texts, BUCKETS)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    output, bias = rng.normal(0, 0.3, (WIDTH, 2)), np.log([1 - share, share])
    target = np.column_stack([1 - good, good])
    weight = np.where(good == 1, share / good.mean(), (1 - share) / (1 - good.mean()))
    speed, output_speed = np.full(BUCKETS, 1e-8), np.full((WIDTH, 2), 1e-4)
    for turn in range(rounds):
        rate = step * (1 - turn / rounds)
        for some in np.array_split(rng.permutation(len(good)), -(-len(good) // 32)):
            lengths = np.diff(starts)[some]
            owner = np.repeat(np.arange(len(some)), lengths)
            at = np.arange(len(owner)) + np.repeat(starts[some] - np.cumsum(lengths) + lengths, lengths)
            feature, part = features[at], shares[at]
            vector = np.add.reduceat(vectors[feature] * part[:, None], np.cumsum(lengths) - lengths)
            odds = vector @ output + bias
            p = np.exp(odds - odds.max(1, keepdims=True))
            off = (p / p.sum(1, keepdims=True) - target[some]) * weight[some, None]
            # Two classes: what pushes one up pushes the other down.
            pull = np.bincount(feature, part * off[owner, 1], minlength=BUCKETS)
            used = np.flatnonzero(pull)
            slope = vector.T @ off
            speed[used] += pull[used] ** 2
            output_speed += slope**2
            vectors[used] -= (rate * pull[used] / np.sqrt(speed[used]))[:, None] * (output[:, 1] - output[:, 0])
            output -= rate * slope / np.sqrt(output_speed)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL, most_chars: int = SAMPLE_CHARS) -> QualityModel | None:
    """Train on a bounded sample of the labelled documents of the training fold, in one task.

    Null labels and null ids are passed over; of contradicting labels the good
    one counts. Without a document of either label there is no model.
    """
    known = labels.where("quality is not null and doc_id is not null").where(in_training_fold(F.col("doc_id")))
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").cast("int").alias("good"))
    sizes = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return None
    ids = [known.where(F.col("good") == y).orderBy(F.xxhash64("doc_id")).limit(per_label) for y in (0, 1)]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Never more than twice ``per_label`` ids.
    sample = texts.where(F.length("text").between(1, most_chars)).join(F.broadcast(ids[0].union(ids[1])), "doc_id")
    share = sizes[1] / (sizes[0] + sizes[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("good", pa.int32()), ("text", pa.string())])).sort_by([("good", "ascending"), ("text", "ascending")])
        good = rows["good"].to_numpy().astype(np.float64)
        model = train(rows["text"].combine_chunks(), good, share) if 0 < good.sum() < len(good) else None
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], names=["model"])

    ship_package(docs.sparkSession)
    trained = sample.select("good", "text").repartition(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(trained[0]["model"]) if trained else None


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``quality`` (0 to 1, higher is better) of each row of ``docs``.

    Null, empty and blank texts get the share of good documents among the
    labelled ones; without a model every score is 0.5.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if model is None:
        return rows.select("doc_id", F.lit(0.5).alias("quality"))
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            score = 1 / (1 + np.exp(-np.clip(log_odds(model, batch["text"]), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], names=["doc_id", "quality"])

    return rows.mapInArrow(run, T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("quality", T.DoubleType())]))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and decision of every document of the corpus."""
    docs = documents(spark, base_dir)
    scored = score_quality(docs, fit(docs, spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")))
    return scored.select(
        "doc_id",
        F.coalesce(~in_training_fold(F.col("doc_id")), F.lit(False)).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"),
    )
