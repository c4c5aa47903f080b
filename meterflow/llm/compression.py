"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a small codebook.

Vectors are scaled to whole numbers, so codes, codebooks and errors are exact
and the same on every run. Finding nearest entries follows LAESA: a few
codebook entries of the start serve as fixed pivots, and the distance of every
part to them is computed once. In each round only the entries' own distances to
the pivots are new. The difference of two distances to a pivot is a lower bound
of the distance between part and entry, so entries are tried from the lowest
bound on, and the search ends when the next bound is beyond the best distance found.

Defined results: vectors that are null or hold null or non-finite components
are dropped, and so are those of another length than most. Rows that share an
id are coded each on their own. An empty table gives no rows. A component that
is 2**28 or more when scaled is an error, for its squares don't fit the sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.session import materialize

PIVOTS = 4
LARGEST = 1 << 28


@dataclass(frozen=True)
class Codebooks:
    """Entries for each part position, and the pivots: arrays of position, entry, and place within the part."""

    entries: np.ndarray
    pivots: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components as decimal text, by position, entry and place."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def choose_pivots(entries: np.ndarray, number: int = PIVOTS) -> np.ndarray:
    """Entries far from each other: each next pivot is the one farthest from those before it."""
    chosen = []
    for book in entries:
        places = [0]
        while len(places) < min(number, len(book)):
            apart = ((book[:, None] - book[places]) ** 2).sum(2).min(1)
            places.append(int(apart.argmax()))
        chosen.append(book[places])
    return np.stack(chosen)


def pivot_distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of each part to each pivot of its position; ``parts`` are by row, position and place."""
    return np.sqrt(((parts[:, :, None] - pivots) ** 2).sum(3))


def nearest_entries(parts: np.ndarray, near: np.ndarray, books: Codebooks) -> tuple[np.ndarray, np.ndarray]:
    """For each part its nearest entry, the first of equally near ones, and the squared distance to it.

    ``near`` holds the parts' distances to the pivots.
    """
    codes = np.zeros(parts.shape[:2], np.int64)
    errors = np.full(parts.shape[:2], np.iinfo(np.int64).max)
    for at, (entries, pivots) in enumerate(zip(books.entries, books.pivots, strict=True)):
        known = np.sqrt(((pivots[:, None] - entries) ** 2).sum(2))
        bound = np.zeros((len(parts), len(entries)))
        for mine, theirs in zip(near[:, at].T, known, strict=True):
            # A little less than the difference, so that rounding never prunes an equal distance.
            np.maximum(bound, np.abs(mine[:, None] - theirs) - 1e-9 * (mine[:, None] + theirs), out=bound)
        order = bound.argsort(1)
        bound = np.take_along_axis(bound, order, 1) ** 2
        code, best, own = codes[:, at], errors[:, at], parts[:, at]
        open_rows = np.arange(len(parts))
        for turn in range(len(entries)):
            open_rows = open_rows[bound[open_rows, turn] <= best[open_rows]]
            if not len(open_rows):
                break
            entry = order[open_rows, turn]
            distance = ((own[open_rows] - entries[entry]) ** 2).sum(1)
            before = best[open_rows]
            better = (distance < before) | ((distance == before) & (entry < code[open_rows]))
            code[open_rows[better]], best[open_rows[better]] = entry[better], distance[better]
    return codes, errors


def _read(batch: pa.RecordBatch, positions: int) -> tuple[np.ndarray, np.ndarray]:
    """Parts and pivot distances of a batch."""
    shaped = lambda name, kind: np.frombuffer(b"".join(batch[name].to_pylist()), kind).reshape(batch.num_rows, positions, -1)
    return shaped("parts", "<i4").astype(np.int64), shaped("near", "<f8")


def scaled(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))


def _finite(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def compress(
    vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", carry: tuple[str, ...] = (),
    scale: int = 256, positions: int = 16, size: int = 64, rounds: int = 2,
) -> tuple[DataFrame, Codebooks | None]:
    """Codes of all vectors, and the codebooks they refer to (None for an empty table).

    Codebooks of ``size`` entries start from the vectors with the smallest ids.
    In each round, every entry becomes the mean of its parts, rounded down.
    Returns the id, the columns to ``carry``, ``code`` (one byte a position) and ``error``.
    """
    spark = vectors.sparkSession
    rows = vectors.where(_finite(F.col(vector))).select(F.col(id_col).alias("id"), F.struct(F.lit(0), *carry).alias("more"), scaled(F.col(vector), scale).alias("v"))
    result = lambda df: df.select(F.col("id").alias(id_col), *(F.col("more")[c].alias(c) for c in carry), "code", "error")
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return result(rows.select("id", "more", F.lit(b"").alias("code"), F.lit(0).cast("bigint").alias("error"))), None
    if common.n % positions:
        raise ValueError(f"vectors of {common.n} components can't be cut into {positions} equal parts")
    rows = rows.where(F.size("v") == common.n)
    first = np.array([r.v for r in rows.select("id", "v").orderBy("id", "v").limit(size).collect()], np.int64)
    entries = first.reshape(len(first), positions, -1).swapaxes(0, 1)
    books = Codebooks(entries, choose_pivots(entries))
    pivots = books.pivots

    @F.arrow_udf("struct<parts:binary,near:binary>")
    def prepared(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), positions, -1)
            if np.abs(x).max(initial=0) >= LARGEST:
                raise ValueError(f"a component is {LARGEST} or more when scaled by {scale}")
            as_bytes = lambda a: pa.array([row.tobytes() for row in a], pa.binary())
            yield pa.StructArray.from_arrays([as_bytes(x.astype("<i4")), as_bytes(pivot_distances(x, pivots))], ["parts", "near"])

    ready = materialize(rows.select("id", "more", prepared("v").alias("p")).select("id", "more", "p.*"))
    for _ in range(rounds):
        books = Codebooks(_means(ready, books), pivots)

    @F.arrow_udf("struct<code:binary,error:bigint>")
    def coded(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for parts, near in batches:
            codes, errors = nearest_entries(*_read(pa.RecordBatch.from_arrays([parts, near], ["parts", "near"]), positions), books)
            yield pa.StructArray.from_arrays([pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()), pa.array(errors.sum(1))], ["code", "error"])

    return result(ready.select("id", "more", coded("parts", "near").alias("c")).select("id", "more", "c.*")), books


def _means(ready: DataFrame, books: Codebooks) -> np.ndarray:
    """New entries: the mean of the parts nearest to each, rounded down. Unused entries stay.

    Each task adds up its own parts, so only one row per codebook component leaves it.
    """
    positions, size, width = books.entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((positions, size, width + 1), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            parts, near = _read(batch, positions)
            codes, _ = nearest_entries(parts, near, books)
            for at in range(positions):
                total[at, :, width] += np.bincount(codes[:, at], minlength=size)
                for place in range(width):  # sums of a batch are far below 2**53, so they are exact
                    total[at, :, place] += np.bincount(codes[:, at], parts[:, at, place], size).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["i", "total"])

    sums = np.zeros(positions * size * (width + 1), np.int64)
    for row in ready.select("parts", "near").mapInArrow(add, "i bigint, total bigint").groupBy("i").agg(F.sum("total").alias("total")).collect():
        sums[row.i] = row.total
    sums = sums.reshape(positions, size, width + 1)
    counts = sums[:, :, width:]
    return np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), books.entries)
