"""Recover the turns of plain chat transcripts and render them in one form.

A hidden Markov model reads a transcript line by line. Its hidden states are
the speaker's role and whether the line begins a turn; a line shows the kind
of speaker marker it starts with, whether a blank line stands before it, and
whether it ends as a question. Viterbi decoding finds the likeliest roles of
all lines at once, so turns without a marker take theirs from their neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.config import ship_package

ROLES = ("system", "user", "assistant")
#: Names that transcripts give to speakers, by role.
MARKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "question", "q", "customer", "me"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "agent", "model"),
}
_MARKER = re.compile(r"[#*>\[(<|]{0,8}\s{0,8}([A-Za-z]{1,20})\s{0,8}[\])>|*]{0,8}\s{0,8}(?::|\]|\*\*|$)\s*")
_LINE = re.compile(r"[^\r\n]+")
_STATES, _SEEN = 2 * len(ROLES), (len(ROLES) + 2) * 2 * 2


def _read(text: str) -> tuple[list[tuple[int, int, int | None]], np.ndarray]:
    """Lines that hold text: where each begins, where its marker ends and whose that is; and what each line shows."""
    roles = {name: k for k, role in enumerate(ROLES) for name in MARKERS[role]}
    lines, shown, last = [], [], 0
    for line in _LINE.finditer(text):
        plain = line[0].strip()
        if not plain:
            continue
        found = _MARKER.match(plain)
        role = roles.get(found[1].lower()) if found else None
        gap = not lines or len(re.findall(r"\r\n|\r|\n", text[last : line.start()])) > 1
        indent = len(line[0]) - len(line[0].lstrip())
        lines.append((line.start(), line.start() + (indent + found.end() if found and role is not None else 0), role))
        shown.append(((len(ROLES) + 1 if role is None else role) * 2 + gap) * 2 + plain.endswith("?"))
        last = line.end()
    return lines, np.array(shown, np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = {f"{'+' * begins}{role}": 2 * k + (not begins) for k, role in enumerate(ROLES) for begins in (True, False)}
    first, moves, shows = np.zeros(_STATES, np.int64), np.zeros((_STATES, _STATES), np.int64), np.zeros((_STATES, _SEEN), np.int64)
    for batch in batches:
        for text, roles in zip(batch["text"].to_pylist(), batch["line_roles"].to_pylist(), strict=True):
            path, seen = [number.get(r) for r in roles or []], _read(text or "")[1]
            if path and None not in path and len(path) == len(seen):
                first[path[0]] += 1
                np.add.at(moves, (path[:-1], path[1:]), 1)
                np.add.at(shows, (path, seen), 1)
    counts = np.concatenate([first, moves.ravel(), shows.ravel()])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], names=["cell", "n"])


def fit_roles(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probabilities of first states, moves and lines, counted over all of ``labelled``.

    It has a transcript in ``text`` and in ``line_roles`` the role of each line
    that holds text, with ``+`` before it where a turn begins. Transcripts are
    counted where they are read; only the counts are brought together.
    """
    ship_package(labelled.sparkSession)
    counts = np.full(_STATES * (1 + _STATES + _SEEN), 0.1)
    for cell, n in labelled.select("text", "line_roles").mapInArrow(_counted, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] += n
    first, moves, shows = np.split(counts, [_STATES, _STATES * (1 + _STATES)])
    moves, shows = moves.reshape(_STATES, _STATES), shows.reshape(_STATES, _SEEN)
    first[1::2] = 1e-9  # a transcript begins with the beginning of a turn
    for k in range(_STATES):  # a turn goes on in the role in which it began
        moves[k, [j for j in range(1, _STATES, 2) if j // 2 != k // 2]] = 1e-9
    return np.log(first / first.sum()), np.log(moves / moves.sum(1, keepdims=True)), np.log(shows / shows.sum(1, keepdims=True))


def likeliest_states(first: np.ndarray, moves: np.ndarray, shows: np.ndarray, seen: np.ndarray) -> list[int]:
    """Viterbi path; of equally likely ones the lower state is taken."""
    if not len(seen):
        return []
    best, back = first + shows[:, seen[0]], []
    for x in seen[1:]:
        ways = best[:, None] + moves
        back.append(ways.argmax(0))
        best = ways.max(0) + shows[:, x]
    path = [int(best.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return path[::-1]


def recover_turns(transcripts: DataFrame, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """``id, turns, rendered`` of every row of ``transcripts`` (``id``, ``text``).

    ``turns`` are structs of ``role`` and ``text``; ``rendered`` holds each as
    ``<|role|>``, its text and ``<|end|>`` on lines of their own. Null, empty
    and blank texts have no turns and render as an empty text. Of a turn's text
    only its speaker marker is left out, and line breaks around it; words that
    look like a marker elsewhere, indents and blank lines stay.
    """
    ship_package(transcripts.sparkSession)
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, rendered = [], []
            for text in batch["text"].to_pylist():
                text = text or ""
                lines, seen = _read(text)
                begins: list[tuple[int, int, int]] = []
                for state, (start, after, marked) in zip(likeliest_states(*model, seen), lines, strict=True):
                    if state % 2 == 0 or not begins:
                        begins.append((state // 2, start, after if marked == state // 2 else start))
                ends = [start for _, start, _ in begins[1:]] + [len(text)]
                found = [{"role": ROLES[role], "text": text[at:end].strip("\r\n")} for (role, _, at), end in zip(begins, ends, strict=False)]
                every.append(found)
                rendered.append("\n".join(f"<|{t['role']}|>\n{t['text']}\n<|end|>" for t in found))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(every, kind), pa.array(rendered, pa.string())], names=["id", "turns", "rendered"])

    plain = transcripts.select(F.col("id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    return plain.mapInArrow(run, "id long, turns array<struct<role:string,text:string>>, rendered string")
