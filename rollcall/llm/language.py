"""Language of a text by cross-parsing against labelled text of each language.

Each language has a suffix automaton of a sample of its texts. A text is parsed
greedily into the longest phrases that the automaton knows; text of the same
language falls into fewer, longer phrases. The language that needs the fewest
phrases per character wins. Letters are read as their UTF-8 bytes, so scripts
of any size fit one small alphabet and every letter keeps its identity.

Labelled samples are small and bounded: passages from anywhere in the texts. Every whole text is parsed where it is
scanned: its characters are laid out in lanes that step through the automaton
side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.config import ship_package
from rollcall.llm.common import documents, in_pieces, in_training_fold, lanes

#: Labelled documents for each language, and the length of the passage that each of them gives.
SAMPLE_DOCS, SAMPLE_CHARS = 120, 200
UNDETERMINED = "und"
_LANE = 256


@lru_cache(1)
def _letters() -> np.ndarray:
    """Lower-case code point of every letter; 32 for all other characters."""
    out = np.full(0x110000, 32, np.uint32)
    for c in range(0x110000):
        if chr(c).isalpha():
            out[c] = ord(chr(c).lower()[0])
    return out


def _plain(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Offset of each text and the letters of all, with one blank for whatever stands between words."""
    points = _letters()[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    kept = np.ones(len(points), bool)
    kept[1:] = (points[1:] != 32) | (points[:-1] != 32)
    return np.concatenate([[0], np.cumsum(kept)])[starts], points[kept]


def _as_bytes(starts: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same texts as UTF-8 bytes, with the offset of each."""
    sizes = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
    text = points.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    return np.concatenate([[0], np.cumsum(sizes)])[starts], np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)


def suffix_automaton(codes: np.ndarray, letters: int) -> np.ndarray:
    """Transition table of the automaton of all substrings; 0 is the start and also means that there is no transition."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in codes.tolist():
        now = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = now
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[now] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[now] = copy
        last = now
    table = np.zeros((len(moves), letters), np.uint16 if len(moves) < 2**16 else np.uint32)
    for row, found in zip(table, moves, strict=True):
        row[list(found)] = list(found.values())
    return table


@lru_cache(1)
def _automata(samples: tuple[str, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Number of each byte, and each language's automaton. The last number stands for bytes that no sample has."""
    plain = [_as_bytes(*_plain([x]))[1] for x in samples]
    known = np.unique(np.concatenate(plain))
    number = np.full(256, len(known), np.uint8)
    number[known] = np.arange(len(known))
    return number, [suffix_automaton(number[x], len(known) + 1) for x in plain]


def phrase_counts(texts: list[str], samples: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of each text for each language, and the number of letters of each text."""
    number, tables = _automata(samples)
    begins, points = _plain(texts)
    letters = np.diff(np.concatenate([[0], np.cumsum(points != 32)])[begins])
    starts, symbols = _as_bytes(begins, points)
    place, full, n = lanes(starts, _LANE)
    owner = np.repeat(np.arange(len(texts)), -(-np.diff(starts) // _LANE))
    grid = np.zeros(n * _LANE, np.uint8)
    grid[place] = number[symbols]
    steps, held = grid.reshape(n, _LANE).T.astype(np.int64), np.ascontiguousarray(full.T)
    out = np.zeros((len(tables), len(texts)))
    for found, table in zip(out, tables, strict=True):
        flat, width, start = table.ravel(), table.shape[1], table[0]
        state, phrases = np.zeros(n, np.int64), np.zeros(n, np.int64)
        for letter, here in zip(steps, held, strict=True):
            state = flat[state * width + letter].astype(np.int64)
            ended = state == 0
            phrases += ended & here
            state[ended] = start[letter[ended]]
        found += np.bincount(owner, phrases, minlength=len(texts))
    return out.T, letters


def labelled_samples(docs: DataFrame, per_language: int = SAMPLE_DOCS) -> dict[str, str]:
    """A bounded text of each language: one passage from each of some labelled documents of the training fold in the order of a hash."""
    known = docs.where("lang is not null and doc_id is not null and text is not null").where(in_training_fold(F.col("doc_id")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    ids = known.select("doc_id", "lang").withColumn("rank", rank).where(F.col("rank") <= per_language).select("doc_id", "lang", "rank")
    # The passage starts anywhere in its text, at a place that depends on the id alone.
    spare = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0))
    piece = F.col("text").substr((F.pmod(F.xxhash64("doc_id", F.lit("place")), spare + 1) + 1).cast("int"), F.lit(SAMPLE_CHARS)).alias("text")
    # At most ``per_language`` short rows for each language.
    rows = known.select("doc_id", "lang", piece).join(F.broadcast(ids), ["doc_id", "lang"]).orderBy("lang", "rank", "text").collect()
    out: dict[str, list[str]] = {}
    for row in rows:
        out.setdefault(row["lang"], []).append(row["text"])
    return {lang: " ".join(texts) for lang, texts in out.items()}


def identify_language(texts: DataFrame, samples: dict[str, str]) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row of ``texts`` (``doc_id``, ``text``).

    ``und`` with score 0 stands for texts that are null or have no letter, and
    for all texts when there are no samples. Of languages with equally few
    phrases, the first in alphabetical order is taken.
    """
    ship_package(texts.sparkSession)
    names, parts = sorted(samples), tuple(samples[k] for k in sorted(samples))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, most_bytes=4 << 20):
            found, score = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            if names:
                phrases, letters = phrase_counts([t or "" for t in batch["text"].to_pylist()], parts)
                best = phrases.argmin(1)
                share = 1 / np.exp(-np.minimum(phrases - phrases.min(1, keepdims=True), 50) / 2).sum(1)
                found = [names[k] if n else UNDETERMINED for k, n in zip(best, letters, strict=True)]
                score = np.where(letters > 0, share, 0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    plain = texts.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return plain.mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document of the corpus, learnt from the labelled ones of the training fold."""
    docs = documents(spark, base_dir).select("doc_id", "text", "lang")
    held_out = F.coalesce(~in_training_fold(F.col("doc_id")), F.lit(False)).alias("held_out")
    return identify_language(docs, labelled_samples(docs)).select("doc_id", held_out, "lang_pred", "score")
