"""Near-duplicates by SimHash: fingerprints that differ in a few bits are linked.

Finding the links is meet-in-the-middle ball hashing. Two fingerprints within
``radius`` bits of each other have a common point within half of that of both.
So each fingerprint emits every point of a ball of half the radius, the points
are shuffled, and fingerprints that meet at a point are compared.

A whole-word ball of radius 2 has 2,081 points. The search therefore starts on
the two 32-bit halves: of 4 differing bits, one half has at most 2, so balls of
radius 1 (33 points a half) are enough. Where very many fingerprints meet at
one point of a half, they are searched again with whole-word balls, where a
point can hold no more than 2,081 different fingerprints.

Defined results: null and empty texts have fingerprint zero and are linked like
any other. Repeated rows share a group. A null id is never a group's smallest
id unless the group has no other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import in_parts
from meterflow.llm.graph import connected_components
from meterflow.session import materialize

SEED = 42
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle + 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle, len(words)) - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans), "<u8", last)
    ones = np.zeros(64, np.int64)
    for i in range(0, last, CHUNK):
        ones += np.unpackbits(hashes[i : i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int) -> Column:
    """Fingerprints as BIGINT (the same 64 bits, signed)."""

    @F.arrow_udf("bigint")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.fromiter((fingerprint(t, shingle) for some in in_parts(texts) for t in some), np.uint64, len(texts))
            yield pa.array(found.view(np.int64))

    return fingerprints(text)


def ball(bits: int, radius: int) -> list[int]:
    """Every mask of up to ``radius`` set bits, as signed numbers where ``bits`` is 64."""
    masks = [sum(1 << b for b in chosen) for n in range(radius + 1) for chosen in combinations(range(bits), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def forest(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all members within ``radius`` bits of each other, directly or through others."""
    links, left = [], members.view(np.uint64)  # bits are counted of unsigned numbers
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= radius
            links += [(int(at.view(np.int64)), x) for x in left[near].view(np.int64).tolist()]
            reached += list(left[near])
            left = left[~near]
    return links


def _forests(members: Column, radius: int) -> Column:
    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def forests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        for groups in batches:
            found = [forest(np.array(g.as_py(), np.int64), radius) for g in groups]
            yield pa.array([[{"a": a, "b": b} for a, b in links] for links in found], kind)

    return forests(members)


def links(fingerprints: DataFrame, radius: int = 4, crowd: int = 1000) -> DataFrame:
    """Enough links (``a``, ``b``) to connect all different ``fingerprint`` values within ``radius`` bits.

    ``crowd`` is the number of fingerprints at one point of a half from which
    on they are searched by whole-word balls instead. It bounds a group and
    changes no result.
    """
    spark = fingerprints.sparkSession
    # Each fingerprint grows 66-fold below, so the small table is first spread over as many tasks as a large one.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = fingerprints.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
    distinct = materialize(distinct.repartition(tasks, "fingerprint"))
    half_ball = F.array(*[F.lit(m).cast("bigint") for m in ball(32, (radius // 2 + 1) // 2)])
    halves = F.array(
        F.struct(F.lit(0).alias("half"), F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)).alias("bits")),
        F.struct(F.lit(1).alias("half"), F.shiftrightunsigned("fingerprint", 32).alias("bits")),
    )
    points = (
        distinct.select("fingerprint", F.explode(halves).alias("h"))
        .select("fingerprint", F.explode(F.transform(half_ball, lambda m: F.col("h.bits").bitwiseXOR(m) * 2 + F.col("h.half"))).alias("point"))
    )
    meeting = materialize(points.groupBy("point").agg(F.count("*").alias("n")).where("n > 1"))
    met = points.join(meeting, "point")
    close = (
        met.where(F.col("n") <= crowd)
        .groupBy("point")
        .agg(F.collect_list("fingerprint").alias("members"))
        .select(F.explode(_forests(F.col("members"), radius)).alias("l"))
        .select("l.*")
    )
    if meeting.where(F.col("n") > crowd).isEmpty():
        return close.distinct()
    word_ball = F.array(*[F.lit(m).cast("bigint") for m in ball(64, (radius + 1) // 2)])
    crowded = met.where(F.col("n") > crowd).select("fingerprint").distinct()
    whole = (
        crowded.select("fingerprint", F.explode(F.transform(word_ball, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("point"))
        .groupBy("point")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select(F.explode(_forests(F.col("members"), radius)).alias("l"))
        .select("l.*")
    )
    return close.union(whole).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``, the smallest id reachable over links."""
    prints = docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text), shingle).alias("fingerprint"))
    prints = materialize(prints)
    smallest = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    roots = connected_components(links(prints, radius)).withColumnsRenamed({"node": "fingerprint"})
    linked = smallest.join(roots, "fingerprint")
    component = linked.groupBy("root").agg(F.min("id").alias("component_id")).join(roots, "root").select("fingerprint", "component_id")
    named = smallest.join(component, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """The documents with one left of each group: the one with the smallest id.

    Rows that share an id are told apart by their fingerprints, and one of those that are alike stays.
    """
    groups = materialize(near_duplicates(docs, id_col, text, shingle, radius))
    own_id = F.col(id_col)
    stays = groups.where(own_id.eqNullSafe(F.col("component_id")))
    shared = materialize(groups.groupBy(own_id.alias("shared_id")).agg(F.count("*").alias("n")).where("n > 1"))
    single = stays.select(own_id.alias("kept_id")).join(shared, F.col("kept_id").eqNullSafe(F.col("shared_id")), "left_anti")
    kept = docs.join(single, own_id.eqNullSafe(single["kept_id"]), "left_semi")
    if shared.isEmpty():
        return kept
    rows = (
        docs.join(shared, own_id.eqNullSafe(shared["shared_id"]), "left_semi")
        .select(F.struct("*").alias("row"), own_id.alias("kept_id"), fingerprint_column(F.col(text), shingle).alias("fingerprint"))
    )
    alike = stays.select(own_id.alias("id"), F.col("fingerprint").alias("print"))
    among = rows.join(alike, F.col("kept_id").eqNullSafe(F.col("id")) & (F.col("fingerprint") == F.col("print")), "left_semi")
    return kept.union(among.dropDuplicates(["kept_id", "fingerprint"]).select("row.*"))
