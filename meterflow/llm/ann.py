"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut in two halves, and each half is quantised on its own codebook.
A pair of codewords names a cell, so two small codebooks give many cells. For a
query, cells are visited from the nearest on, by the summed distance of their
two codewords, until enough vectors lie in them. Those are ranked exactly.

The measure is the largest inner product, in double precision. Equal scores go
to the smaller id.

Defined results: vectors that are null, empty, zero, of another length than most, or that hold
null or non-finite components take no part. With fewer candidates than asked
for, all are returned. Repeated rows count once each.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import materialize

ROWS_A_BLOCK = 4000
QUERIES_A_TURN = 20_000


def usable(vector: Column) -> Column:
    """True for vectors that can take part."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def codebook(vectors: np.ndarray, words: int, rounds: int = 15) -> np.ndarray:
    """K-means centres of a sample; fewer if it has fewer different vectors."""
    different = np.unique(vectors, axis=0)
    rng = np.random.default_rng(1)
    centres = different[rng.permutation(len(different))[:words]]
    for _ in range(rounds):
        near = nearest(vectors, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, vectors)
        sizes = np.bincount(near, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The index of the nearest centre to each vector."""
    return ((centres**2).sum(1) - 2 * vectors @ centres.T).argmin(1)


def visited_cells(query: np.ndarray, books: tuple[np.ndarray, np.ndarray], sizes: dict[int, int], enough: int) -> list[int]:
    """Cells in order of the summed distance of their codewords, until they hold ``enough`` vectors."""
    first, second = (-(book @ half) for book, half in zip(books, np.split(query, [books[0].shape[1]]), strict=True))
    a, b = np.argsort(first), np.argsort(second)
    heap, cells, held = [(first[a[0]] + second[b[0]], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(second) + int(b[j])
        if size := sizes.get(cell, 0):
            cells.append(cell)
            held += size
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return cells


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best of a block for each query, itself left out; ``ids`` are in ascending order."""
    rough = queries @ vectors.T
    rows = []
    for q, own, near in zip(queries, query_ids, rough, strict=True):
        if len(ids) > k + 1:  # k and the query itself; with a margin, for the last digits depend on the block
            at = np.partition(near, -k - 1)[-k - 1]
            chosen = np.flatnonzero(near >= at - 1e-9 * (1 + abs(at)))
        else:
            chosen = np.arange(len(ids))
        chosen = chosen[ids[chosen] != own]
        exact = (vectors[chosen] * q).sum(1)
        order = np.lexsort((ids[chosen], -exact))[:k]
        rows.append((np.full(len(order), own), ids[chosen][order], exact[order]))
    return pd.DataFrame(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*rows, strict=True)), strict=True)))


def search(
    vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector: str = "embedding",
    k: int = 20, words: int = 16, share: float = 0.7, sample: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest of all other rows to every row for which ``queries`` is true.

    The codebooks of ``words`` entries a half are fitted on about ``sample``
    rows, chosen by a hash of their id; every row is indexed. Cells are visited
    until they hold a ``share`` of all rows. Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``.
    """
    rows = vectors.where(usable(F.col(vector))).select(
        F.col(id_col).alias("id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(queries, F.lit(False)).alias("asks")
    )
    result = "query_id bigint, rank int, id bigint, score double"
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], result).withColumnRenamed("id", id_col)
    rows = rows.where(F.size("v") == common.n)
    part = min(1.0, sample / common["count"])
    picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) <= int(part * 1_000_000)).select("v").limit(2 * sample)
    some = np.array([r.v for r in (picked.collect() or rows.select("v").limit(1).collect())])
    half = (common.n + 1) // 2
    books = codebook(some[:, :half], words), codebook(some[:, half:], words)

    @F.arrow_udf("int")
    def cell_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            yield pa.array(nearest(x[:, :half], books[0]) * len(books[1]) + nearest(x[:, half:], books[1]), pa.int32())

    indexed = materialize(rows.withColumn("cell", cell_of("v")))
    sizes = {r.cell: r["count"] for r in indexed.groupBy("cell").count().collect()}  # at most words * words rows
    enough = max(k + 1, int(share * common["count"]))
    blocks = {c: 1 + n // ROWS_A_BLOCK for c, n in sizes.items()}

    @F.arrow_udf("array<struct<cell:int,block:int>>")
    def visits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("cell", pa.int32()), ("block", pa.int32())]))
        for batch in batches:
            x = batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            found = [visited_cells(q, books, sizes, enough) for q in x]
            yield pa.array([[{"cell": c, "block": b} for c in cells for b in range(blocks[c])] for cells in found], kind)

    # Very many queries are asked in several parts, each against its own copy of the blocks.
    asking = indexed.where("asks")
    turns = 1 + asking.count() // QUERIES_A_TURN
    turn = F.pmod(F.xxhash64("id"), F.lit(turns)).cast("int").alias("turn")
    asked = asking.select("id", "v", turn, F.explode(visits("v")).alias("at")).select("id", "v", "turn", "at.*")
    parts = F.create_map(*[F.lit(x) for c, n in blocks.items() for x in (c, n)])
    held = indexed.select(
        "id", "v", "cell", F.pmod(F.xxhash64("id"), parts[F.col("cell")]).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"),
    )

    def compare(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or there.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        there = there.sort_values("id")
        x = np.stack(there["v"])
        found = [
            best(np.stack(part["v"]), part["id"].to_numpy(), x, there["id"].to_numpy(), k)
            for part in (asking[i : i + 500] for i in range(0, len(asking), 500))
        ]
        return pd.concat(found)

    group = ["cell", "block", "turn"]
    near = asked.groupBy(*group).cogroup(held.groupBy(*group)).applyInPandas(compare, "query_id bigint, id bigint, score double")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    ranked = near.withColumn("rank", order).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
