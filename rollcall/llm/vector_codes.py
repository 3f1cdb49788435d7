"""Short codes for vectors: one codebook per part, trained by k-means with adaptive distance bounds.

A vector's components become integers and it is cut into equal parts. Each part
position has a codebook; a vector's code names the nearest entry of each part.

Codebooks are trained in rounds over all vectors. A round first finds each
part's nearest entry and then moves every entry to the mean of its parts. After
the first round, most searches are answered by bounds that are stored beside
the vectors (Drake and Hamerly): the ``b`` entries that were closest, in order,
each with a lower bound of its distance, and one outer bound for all others.
When entries move, bounds shrink by the distance moved. If the distance to a
part's own entry is below all bounds, it keeps its entry; otherwise only the
entries whose bounds it reaches are measured, and all of them only if it
reaches the outer bound. Each batch of vectors then keeps as many close entries
as its searches needed. Distances are compared as exact integers, so bounds
save work and never change a result.

Every round reads and writes the table of vectors where it lies, without a
shuffle. Only sums per codebook entry travel: one total for each task, entry
and component, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.config import ship_package
from rollcall.llm.common import stored

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Largest scaled component; with it, every squared distance is exact in a double.
LARGEST = 2**20
#: Vectors whose distances are computed at once.
_ROWS = 2048


@dataclass
class Bounds:
    """Per vector and part: own entry, closest other entries in order, their lower bounds, and one for the rest."""

    own: np.ndarray
    near: np.ndarray
    low: np.ndarray
    outer: np.ndarray

    def pack(self) -> list[pa.Array]:
        rows = range(len(self.own))
        return [pa.array([part[k].tobytes() for k in rows], pa.binary()) for part in (self.own, self.near, self.low, self.outer)]


def _unpack(batch: pa.RecordBatch, parts: int) -> Bounds:
    """Bounds of a batch; where its vectors keep different numbers of entries, the smallest number is taken for all."""
    own, near, low, outer = (batch[c].to_pylist() for c in ("own", "near", "low", "outer"))
    width = min(len(x) for x in near) // parts
    n, longer = len(own), {len(x) // parts for x in near} != {width}
    if not longer:
        ids = np.frombuffer(b"".join(near), np.uint8).reshape(n, parts, width)
        bounds = np.frombuffer(b"".join(low), np.float32).reshape(n, parts, width)
        rest = np.frombuffer(b"".join(outer), np.float32).reshape(n, parts)
    else:
        every = [np.frombuffer(x, np.float32).reshape(parts, -1) for x in low]
        ids = np.stack([np.frombuffer(x, np.uint8).reshape(parts, -1)[:, :width] for x in near])
        bounds = np.stack([x[:, :width] for x in every])
        dropped = np.stack([x[:, width:].min(1, initial=np.inf) for x in every])
        rest = np.minimum(np.frombuffer(b"".join(outer), np.float32).reshape(n, parts), dropped)
    return Bounds(np.frombuffer(b"".join(own), np.uint8).reshape(n, parts), ids, bounds, rest)


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all entries; whole numbers, exact in doubles."""
    return (x**2).sum(1)[:, None] - 2 * (x @ entries.T) + (entries**2).sum(1)


def _below(distance: np.ndarray) -> np.ndarray:
    """Root of a squared distance, rounded down to a single-precision number."""
    return np.nextafter(np.sqrt(distance).astype(np.float32), np.float32(0))


def _nearest(distance: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Columns in the order of distance, then entry number."""
    return np.lexsort((np.broadcast_to(ids, distance.shape), distance), axis=1)


def search_all(x: np.ndarray, entries: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry, ``keep`` next ones, their lower bounds and the outer bound, from all distances."""
    distance = _distances(x, entries)
    order = _nearest(distance, np.arange(len(entries)))
    ranked = np.take_along_axis(distance, order[:, : keep + 2], 1)
    outer = _below(ranked[:, keep + 1]) if len(entries) > keep + 1 else np.full(len(x), np.inf, np.float32)
    return order[:, 0], order[:, 1 : keep + 1], _below(ranked[:, 1 : keep + 1]), outer


def search_bounded(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, own, near, low, outer) -> int:
    """Update one part's bounds (in place) after its entries moved; returns how many close entries searches needed."""
    low[:] = np.nextafter(low - moved[near], -np.inf, dtype=np.float32)
    outer[:] = np.nextafter(outer - moved.max(), -np.inf, dtype=np.float32)
    # A place in the order is bounded by all later ones too, which keeps the bounds ordered.
    ordered = np.minimum.accumulate(np.column_stack([low, outer])[:, ::-1], axis=1)[:, ::-1]
    mine = ((x - entries[own]) ** 2).sum(1)
    reached = ordered <= np.sqrt(mine)[:, None] * (1 + 1e-12)
    depth = reached.sum(1)
    everywhere = np.flatnonzero(depth == ordered.shape[1])
    some = np.flatnonzero((depth > 0) & (depth < ordered.shape[1]))
    if len(everywhere):
        own[everywhere], near[everywhere], low[everywhere], outer[everywhere] = search_all(x[everywhere], entries, near.shape[1])
    if not len(some):
        return 0
    width = int(depth[some].max())
    ids = np.column_stack([own[some], near[some, :width]])
    distance = ((x[some, None] - entries[ids]) ** 2).sum(2)
    order = _nearest(distance, ids)
    ids, distance = np.take_along_axis(ids, order, 1), np.take_along_axis(distance, order, 1)
    own[some], near[some, :width], low[some, :width] = ids[:, 0], ids[:, 1:], _below(distance[:, 1:])
    return width


def _assign(codebooks: np.ndarray, moved: np.ndarray | None):
    """Find each part's nearest entry, from the stored bounds if entries ``moved`` since they were taken."""
    parts, size, width = codebooks.shape
    entries = codebooks.astype(np.float64)
    widest, least = min(size - 1, max(1, size // 4)), min(size - 1, max(1, size // 8))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                x = np.frombuffer(b"".join(batch["vector"].to_pylist()), np.int32).reshape(-1, parts, width).astype(np.float64)
                if moved is None:
                    found = [search_all(x[:, p], entries[p], widest) for p in range(parts)]
                    kept = Bounds(*(np.stack([f[k] for f in found], 1).astype(t) for k, t in enumerate((np.uint8, np.uint8, np.float32, np.float32))))
                else:
                    before = _unpack(batch, parts)
                    own, near, low, outer = before.own.astype(np.int64), before.near.astype(np.int64), before.low.copy(), before.outer.copy()
                    needed = max(search_bounded(x[:, p], entries[p], moved[p], own[:, p], near[:, p], low[:, p], outer[:, p]) for p in range(parts))
                    keep = min(near.shape[2], max(least, needed))
                    outer = np.minimum(outer, low[:, :, keep:].min(2, initial=np.inf))
                    kept = Bounds(own.astype(np.uint8), near[:, :, :keep].astype(np.uint8), np.ascontiguousarray(low[:, :, :keep]), outer)
                own_entries = entries[np.arange(parts), kept.own]
                error = ((x - own_entries) ** 2).sum((1, 2)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["label"], batch["vector"], *kept.pack(), pa.array(error)],
                    names=["vec_id", "label", "vector", "own", "near", "low", "outer", "error"],
                )

    return run


def _sums(parts: int, size: int, width: int):
    """Of each entry: the number of its parts, then their sum by component; one row for each value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts * size, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                x = np.frombuffer(b"".join(batch["vector"].to_pylist()), np.int32).reshape(-1, width)
                own = np.frombuffer(b"".join(batch["own"].to_pylist()), np.uint8).reshape(-1, parts)
                entry = (own + np.arange(parts) * size).ravel()
                totals[:, 0] += np.bincount(entry, minlength=parts * size)
                for k in range(width):  # a batch's sums are exact in doubles
                    totals[:, k + 1] += np.bincount(entry, x[:, k], minlength=parts * size).astype(np.int64)
        cells = np.flatnonzero(np.repeat(totals[:, :1] > 0, width + 1, 1))
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(totals.ravel()[cells])], names=["cell", "total"])

    return run


def integer_vectors(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """``vec_id, label, vector``: components times 256, rounded down, as 32-bit integers in a binary value.

    Left out are null vectors, those with null or non-finite components, and
    those whose length is not the table's usual one (the most frequent multiple
    of ``parts``). Scaled components beyond 2**20 count as that.
    """
    valid = F.expr("embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
    known = vectors.where(valid & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
    usual = known.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = known.where(F.size("embedding") == (usual["n"] if usual else 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
            whole = np.clip(np.floor(x * SCALE), -LARGEST, LARGEST).astype(np.int32).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([v.tobytes() for v in whole], pa.binary())], names=["vec_id", "label", "vector"]
            )

    ship_package(vectors.sparkSession)
    return rows.mapInArrow(run, f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, vector binary")


def first_codebooks(rows: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids; of several vectors of one id, the first in byte order."""
    first = rows.where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").limit(entries)
    found = [np.frombuffer(r["vector"], np.int32) for r in first.collect()]
    return np.stack(found).reshape(len(found), parts, -1).transpose(1, 0, 2).astype(np.int64) if found else np.empty((parts, 0, 0), np.int64)


def moved_codebooks(assigned: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; an entry without parts stays."""
    parts, size, width = codebooks.shape
    sums = assigned.select("vector", "own").mapInArrow(_sums(parts, size, width), "cell long, total long")
    totals = np.zeros(parts * size * (width + 1), np.int64)
    for cell, total in sums.groupBy("cell").agg(F.sum("total")).collect():  # at most one row for each number of the codebooks
        totals[cell] = total
    totals = totals.reshape(parts, size, width + 1)
    used = totals[:, :, 0] > 0
    out = codebooks.copy()
    out[used] = totals[used][:, 1:] // totals[used][:, :1]
    return out


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array (part, entry, component).

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns one row
    for each vector that :func:`integer_vectors` keeps: ``vec_id``, ``label``,
    ``code`` (one byte per part) and ``error`` (squared distance to what the
    code stands for). Codebooks start with the vectors of the smallest ids and
    have at most 256 entries, fewer if there are fewer vectors; of equally near
    entries the first is taken. Repeated rows each get their code.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part: 1 to 256 entries")
    rows = stored(integer_vectors(vectors, parts), "vectors")
    codebooks = first_codebooks(rows, parts, entries)
    if not codebooks.size:
        return rows.where("false").select("vec_id", "label", F.col("vector").alias("code"), F.lit(0).cast("long").alias("error")), codebooks
    schema = T.StructType([*rows.schema.fields, *(T.StructField(c, T.BinaryType()) for c in ("own", "near", "low", "outer")), T.StructField("error", T.LongType())])
    moved = None
    for _ in range(rounds):
        rows = stored(rows.mapInArrow(_assign(codebooks, moved), schema), "vector-bounds")
        before, codebooks = codebooks, moved_codebooks(rows, codebooks)
        # Rounded up, so that bounds stay bounds.
        moved = np.nextafter(np.sqrt(((codebooks - before) ** 2).sum(2)).astype(np.float32), np.float32(np.inf))
    coded = rows.mapInArrow(_assign(codebooks, moved), schema)
    return stored(coded.select("vec_id", "label", F.col("own").alias("code"), "error"), "codes"), codebooks


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code of every embedding, its error, that of all embeddings of its label, and a digest of the codebooks."""
    codes, codebooks = vector_codes(spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
