"""Toxic spans and document scores from a linear-chain conditional random field.

Labels exist for whole documents. In toxic sample documents, words whose
prefixes keep to toxic documents are taken as toxic tokens; all other tokens
are clean. A two-state linear-chain model is trained on these token labels.
Forward-backward then gives every token of every text its probability of being
toxic. Tokens likelier toxic than not are returned as spans, and a small
calibrated model turns a document's largest probability and its expected
number of toxic tokens into the document's score.

Training uses a bounded sample of labelled documents; scoring reads every
whole text once, in the tasks that scan it, without a shuffle.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.config import ship_package
from rollcall.llm.common import documents, in_pieces, in_training_fold, lanes, split_words

#: Labelled documents that training looks at: so many of each label, and none longer than so many characters.
SAMPLE_PER_LABEL, SAMPLE_CHARS = 3000, 20_000
THRESHOLD = 0.7
#: Training takes texts apart into chains of so many words; scoring runs the chain over the whole text.
_CHAIN = 64
_PREFIXES = (3, 4, 5, 32)
_EDGES = "\"'`*#$%&!?.,;:-_()[]{}<>|~^=+/\\"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


@dataclass
class ToxicityModel:
    prefixes: list[pa.Array]
    weights: list[np.ndarray]
    bias: float
    moves: np.ndarray
    calibration: np.ndarray


def _keys(vocabulary: pa.Array) -> list[pa.Array]:
    """Prefixes of each word in lower case, without punctuation around it."""
    plain = pc.utf8_trim(pc.utf8_lower(vocabulary), characters=_EDGES)
    return [pc.utf8_slice_codeunits(plain, 0, k) for k in _PREFIXES]


def _forward_backward(emission: np.ndarray, full: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Odds of the toxic state at each place given the words up to it, after it, and the weight of its own word."""
    odds = np.exp(np.clip(emission, -15, 15)).T.copy()
    held = full.T
    (stay, enter), (leave, remain) = np.exp(moves)
    ahead, behind = np.empty_like(odds), np.ones_like(odds)
    ahead[0] = odds[0]
    for t in range(1, len(odds)):
        ahead[t] = np.clip(odds[t] * (enter + remain * ahead[t - 1]) / (stay + leave * ahead[t - 1]), 1e-12, 1e12)
    for t in range(len(odds) - 2, -1, -1):
        later = odds[t + 1] * behind[t + 1]
        behind[t] = np.where(held[t + 1], (leave + remain * later) / (stay + enter * later), 1)
    return ahead.T, behind.T, odds.T


def _marginals(emission: np.ndarray, full: np.ndarray, moves: np.ndarray) -> np.ndarray:
    ahead, behind, _ = _forward_backward(emission, full, moves)
    both = ahead * behind
    return both / (1 + both)


def _token_probabilities(model: ToxicityModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    starts, codes, vocabulary = split_words(texts)
    if not len(codes):
        return starts, np.empty(0)
    score = np.full(len(vocabulary), model.bias)
    for keys, known, weights in zip(_keys(vocabulary), model.prefixes, model.weights, strict=True):
        at = pc.fill_null(pc.index_in(keys, value_set=known), len(weights)).to_numpy(zero_copy_only=False)
        score += np.append(weights, 0.0)[at]
    lengths, p = np.diff(starts), np.empty(len(codes))
    sizes = np.ceil(np.log2(np.maximum(lengths, 1)))
    for size in np.unique(sizes[lengths > 0]):  # texts of similar length side by side
        some = np.flatnonzero((sizes == size) & (lengths > 0))
        full = np.arange(lengths[some].max()) < lengths[some, None]
        at = (starts[some, None] + np.arange(full.shape[1]))[full]
        emission = np.zeros(full.shape)
        emission[full] = score[codes[at]]
        p[at] = _marginals(emission, full, model.moves)[full]
    return starts, p


def _document_scores(model: ToxicityModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score of each document, offset of its first word, and the probability of every word."""
    starts, p = _token_probabilities(model, texts)
    return 1 / (1 + np.exp(-np.clip(_evidence(starts, p) @ model.calibration, -30, 30))), starts, p


def _evidence(starts: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Per document: a constant, the log-odds of its likeliest token from about 0 up, and the log of its expected toxic tokens."""
    top, total = np.zeros(len(starts) - 1), np.zeros(len(starts) - 1)
    if has := np.flatnonzero(np.diff(starts)).tolist():
        top[has] = np.maximum.reduceat(p, starts[:-1][has])
        total[has] = np.add.reduceat(np.where(p > 0.01, p, 0), starts[:-1][has])
    top = np.clip(top, 1e-5, 1 - 1e-5)
    return np.column_stack([np.ones(len(top)), np.log(top / (1 - top)) + 11.6, np.log1p(total)])


def _token_labels(starts, codes, found: list[np.ndarray], sizes: list[int], toxic: np.ndarray) -> np.ndarray:
    """True for words of toxic documents with a prefix that keeps to toxic documents.

    A pair of neighbouring words counts where it is met first, so copies of one
    document do not make its words look toxic.
    """
    doc = np.repeat(np.arange(len(toxic)), np.diff(starts))
    before = np.concatenate([[-1], codes[:-1]])
    _, first = np.unique(before * (codes.max(initial=0) + 2) + codes, return_index=True)
    share, marked = min(max(toxic.mean(), 1e-3), 1 - 1e-3), np.zeros(len(codes), bool)
    for at, n in zip(found, sizes, strict=True):
        feature = at[codes]
        seen = np.unique(feature[first] * len(toxic) + doc[first])
        bad = np.bincount(seen // len(toxic), toxic[seen % len(toxic)], minlength=n + 1)[: n + 1]
        all_ = np.bincount(seen // len(toxic), minlength=n + 1)[: n + 1]
        good = all_ - bad
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.nan_to_num(bad * np.log(bad / (all_ * share))) + np.nan_to_num(good * np.log(good / (all_ * (1 - share))))
        clear = (gain > np.log(n + 2) + 3) & (bad > 0.95 * all_)
        clear[n] = False
        marked |= clear[feature]
    return marked & toxic[doc].astype(bool)


def train(texts: pa.Array, toxic: np.ndarray, share: float, rounds: int = 12, seed: int = 7) -> ToxicityModel:
    """Fit the chain and the calibration; ``share`` is the share of toxic documents outside the sample."""
    starts, codes, vocabulary = split_words(texts)
    prefixes, found, sizes = [], [], []
    for keys in _keys(vocabulary):
        coded = keys.dictionary_encode()
        ids = coded.indices.to_numpy(zero_copy_only=False)
        common = np.bincount(ids[codes], minlength=len(coded.dictionary)) >= 3
        prefixes.append(coded.dictionary.filter(pa.array(common)))
        found.append(np.where(common, np.cumsum(common) - 1, common.sum())[ids])
        sizes.append(int(common.sum()))
    labels = _token_labels(starts, codes, found, sizes, toxic)

    place, full, n = lanes(starts, _CHAIN)
    words, target = np.full(n * _CHAIN, len(vocabulary)), np.zeros(n * _CHAIN)
    words[place], target[place] = codes, labels
    words, target = words.reshape(n, _CHAIN), target.reshape(n, _CHAIN)
    rng = np.random.default_rng(seed)
    with_toxic = np.flatnonzero(target.any(1))
    clean = np.flatnonzero(~target.any(1))
    chosen = np.concatenate([with_toxic, rng.permutation(clean)[: 4 * len(with_toxic) + 4000]])
    features = [np.append(x, size) for x, size in zip(found, sizes, strict=True)]
    weights, squares = [np.zeros(s + 1) for s in sizes], [np.full(s + 1, 1.0) for s in sizes]
    bias, moves, small = -4.0, np.array([[0.0, -1.0], [0.0, 0.0]]), np.ones(5)
    for _ in range(rounds):
        for rows in np.array_split(rng.permutation(chosen), max(1, len(chosen) // 512)):
            w, held, y = words[rows], full[rows], target[rows]
            emission = bias + sum(weight[f[w]] for weight, f in zip(weights, features, strict=True))
            ahead, behind, odds = _forward_backward(emission, held, moves)
            p = ahead * behind / (1 + ahead * behind)
            off = np.where(held, p - y, 0)
            later = odds[:, 1:] * behind[:, 1:]
            joint = np.exp(moves)[None, None] * np.stack([np.ones_like(later), ahead[:, :-1]], -1)[..., None] * np.stack([np.ones_like(later), later], -1)[..., None, :]
            joint /= joint.sum((-1, -2), keepdims=True)
            a, b = y[:, :-1, None, None], y[:, 1:, None, None]
            seen = np.concatenate([np.concatenate([(1 - a) * (1 - b), (1 - a) * b], -1), np.concatenate([a * (1 - b), a * b], -1)], -2)
            slope = np.where(held[:, 1:, None, None], joint - seen, 0).sum((0, 1))
            for weight, square, f, size in zip(weights, squares, features, sizes, strict=True):
                gradient = np.bincount(f[w].ravel(), off.ravel(), minlength=size + 1)[: size + 1] + 0.01 * weight
                gradient[size] = 0
                square += gradient**2
                weight -= 0.5 * gradient / np.sqrt(square)
            small += np.append(slope.ravel(), off.sum()) ** 2
            bias -= 0.2 * off.sum() / np.sqrt(small[4])
            moves = moves - 0.2 * slope / np.sqrt(small[:4].reshape(2, 2))
    model = ToxicityModel(prefixes, [x[:-1] for x in weights], float(bias), moves, np.zeros(3))
    x = _evidence(*_token_probabilities(model, texts))
    weight = np.where(toxic == 1, share / max(toxic.mean(), 1e-9), (1 - share) / max(1 - toxic.mean(), 1e-9))
    fit, ridge = np.zeros(3), np.diag([1e-3, 0.05, 0.05])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (toxic - p)) - ridge @ fit)
        fit += step / max(1, np.abs(step).max() / 2)
    model.calibration = fit
    return model


def fit(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL, most_chars: int = SAMPLE_CHARS) -> ToxicityModel | None:
    """Train on a bounded sample of the labelled documents of the training fold.

    Null labels and null ids are passed over; of contradicting labels the toxic
    one counts. Without a document of either label there is no model.
    """
    known = labels.where("toxic is not null and doc_id is not null").where(in_training_fold(F.col("doc_id")))
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return None
    order = F.xxhash64("doc_id")
    ids = [known.where(F.col("toxic") == y).orderBy(order).limit(per_label) for y in (0, 1)]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = texts.where(F.length("text").between(1, most_chars)).join(F.broadcast(ids[0].union(ids[1])), "doc_id")
    share = sizes[1] / (sizes[0] + sizes[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("toxic", pa.int32()), ("text", pa.string())])).sort_by([("toxic", "ascending"), ("text", "ascending")])
        toxic = rows["toxic"].to_numpy().astype(np.float64)
        model = train(rows["text"], toxic, share) if 0 < toxic.sum() < len(toxic) else None
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], names=["model"])

    # One task trains on the bounded sample, so the texts do not pass through the driver.
    ship_package(docs.sparkSession)
    trained = sample.select(F.col("toxic").cast("int").alias("toxic"), "text").repartition(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(trained[0]["model"]) if trained else None


def _spans(text: str, p: np.ndarray) -> list[dict[str, int]]:
    """Code-point offsets of runs of words likelier toxic than not."""
    out: list[dict[str, int]] = []
    last = -2
    for k, word in enumerate(_WORD.finditer(text)):
        if p[k] >= 0.5:
            if last == k - 1:
                out[-1]["end"] = word.end()
            else:
                out.append({"start": word.start(), "end": word.end()})
            last = k
    return out


_SPANS = "array<struct<start:int,end:int>>"


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """All columns of ``docs``, then ``toxicity`` (0 to 1) and ``toxic_spans`` (code points, end exclusive).

    A column of ``docs`` with one of these names is replaced. Null, empty and
    blank texts have no spans and the lowest score; without a model every score is 0.
    """
    docs = docs.drop("toxicity", "toxic_spans")
    if model is None:
        return docs.withColumns({"toxicity": F.lit(0.0), "toxic_spans": F.lit(None).cast(_SPANS)})
    ship_package(docs.sparkSession)
    names = docs.columns
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            texts = batch["text"]
            score, starts, p = _document_scores(model, texts)
            spans: list[list[dict[str, int]]] = [[] for _ in range(batch.num_rows)]
            for k in np.unique(np.searchsorted(starts, np.flatnonzero(p >= 0.5), side="right") - 1):
                spans[k] = _spans(texts[int(k)].as_py(), p[starts[k] : starts[k + 1]])
            columns = [*(batch[c] for c in names), pa.array(score), pa.array(spans, spans_type)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "toxicity", "toxic_spans"])

    schema = T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType()), T.StructField("toxic_spans", T.DataType.fromDDL(_SPANS))])
    return docs.mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, unchanged; without a model all of them."""
    model = fit(docs, labels)
    if model is None:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            yield batch.filter(pa.array(_document_scores(model, batch["text"])[0] < threshold))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score, decision and toxic spans of every document of the corpus."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet"))
    return score_toxicity(docs, model).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(~in_training_fold(F.col("doc_id")), F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )
