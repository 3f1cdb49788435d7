"""Pack tokenised documents into sequences of one length: concatenate all tokens and cut.

The first pass tokenises every document where it is scanned and writes its ids
with their offset inside the partition. One total per partition is enough to
give each partition, and so each document, its place in the concatenation of
the whole corpus. The second pass cuts documents at the multiples of the
sequence length. No token crosses the network, and only the last sequence is short.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.config import ship_package
from rollcall.llm.common import documents, in_pieces, stored, text_table

SEQUENCE_TOKENS = 2048
#: The id that closes every document.
END_ID = 1
RANKS_FILE = "byte_bpe_50k.tiktoken"
_END_OF_TEXT = "<|endoftext|>"
#: How byte-level BPE splits a text before merging: contractions, letters, digits, other signs, white space.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space (as Unicode defines it) that are too long for the pattern's search ahead.
_LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def load_ranks(path: str) -> dict[bytes, int]:
    """Byte sequences and their ids from a rank file (base64 and id in each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _tokenise(ranks: dict[bytes, int], end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        def pattern(split: str) -> tiktoken.Encoding:
            return tiktoken.Encoding("byte_bpe", pat_str=split, mergeable_ranks=ranks, special_tokens={_END_OF_TEXT: len(ranks)})

        encoding = pattern(_SPLIT)

        def encode(text: str) -> list[int]:
            ids, at = [], 0
            for run in _LONG_BLANKS.finditer(text):
                # The last blank before a word belongs to what follows.
                end = run.end() - (run.end() < len(text))
                ids += plain(text[at : run.start()]) + pattern(r"\s+").encode_ordinary(text[run.start() : end])
                at = end
            return ids + plain(text[at:])

        def plain(text: str) -> list[int]:
            return encoding.encode(text, allowed_special="all") if _END_OF_TEXT in text else encoding.encode_ordinary(text)

        part, before = TaskContext.get().partitionId(), 0
        for batch in in_pieces(batches):
            sizes, starts, packed = [], [], []
            for text in batch["text"].to_pylist():
                ids = [*encode(text or ""), end_id]
                packed.append(np.array(ids, np.uint16 if len(ranks) < 2**16 else np.uint32).tobytes())
                sizes.append(len(ids))
                starts.append(before)
                before += len(ids)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([part] * len(sizes), pa.int32()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())],
                names=["doc_id", "part", "before", "doc_tokens", "ids"],
            )

    return run


def _cut(tokens: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "ids"):
            rows = []
            for doc, place, size, packed in zip(*(batch[c].to_pylist() for c in ("doc_id", "place", "doc_tokens", "ids")), strict=True):
                ids = np.frombuffer(packed, f"<u{width}").astype("<u4")
                cuts = [0, *range(tokens - place % tokens, size, tokens), size]
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    at = place + a
                    rows.append((doc, a, b - a, zlib.crc32(ids[a:b].tobytes()), size, at // tokens, at % tokens, ids[a:b].astype(np.int32)))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(len(names))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([r[-1] for r in rows], pa.list_(pa.int32()))], names=[*names, "ids"])

    return run


def pack(docs: DataFrame, ranks: dict[bytes, int], tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents in sequences of ``tokens`` ids.

    A document is its text's ids and then ``end_id``; a null or empty text has
    only that. Returns a row per piece: ``doc_id``, ``start`` and ``length``
    in the document, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``
    in the sequence, and the piece's ``ids``. Each row of ``docs`` is packed,
    also when its ``doc_id`` is missing or repeated.
    """
    ship_package(docs.sparkSession)
    tokenised = stored(
        text_table(docs).mapInArrow(_tokenise(ranks, end_id), "doc_id long, part int, before long, doc_tokens long, ids binary"), "tokens"
    )
    totals = tokenised.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    # One row for each partition of the scan, so the broadcast does not grow with the texts.
    placed = tokenised.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("before")).alias("place"), "doc_tokens", "ids")
    width = 2 if len(ranks) < 2**16 else 4
    return placed.mapInArrow(
        _cut(tokens, width),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>",
    )


def default_ranks() -> dict[bytes, int]:
    return load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document of the corpus lies in the packed sequences."""
    return pack(documents(spark, base_dir), default_ranks()).drop("ids")
