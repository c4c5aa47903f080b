"""Packing of tokenized documents into sequences of a fixed size.

Documents are packed by length alone, so the plan is made from the histogram of
lengths, which has no more entries than a sequence has tokens:

1. Enumerate patterns: a few lengths that together fill a sequence exactly.
2. Fit how often to repeat each pattern by non-negative least squares, so that
   the patterns use up the histogram, and round down.
3. Pack what is left by best fit, also by histogram.

Every piece then finds its place from its length and its number among pieces of
that length. No document is compared with another and no sequence is gathered.

Defined results: null and empty texts are packed as their end token alone.
Rows that share an id are packed each on their own. An empty table gives no sequence.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.bpe import ID_BYTES, encoded
from meterflow.session import materialize

END = b"\0\0\0\0"
ROWS_A_SALT = 100_000

Group = tuple[tuple[int, ...], int]


def patterns(lengths: np.ndarray, size: int) -> list[tuple[int, ...]]:
    """Patterns that fill a sequence: one length, pairs, and triples and runs of a length with a fitting rest."""
    present = np.zeros(size + 1, bool)
    present[lengths] = True
    found = {(size,)} if present[size] else set()
    for a in lengths.tolist():
        if 2 * a <= size and present[size - a]:
            found.add((size - a, a))
        smaller = lengths[(lengths <= a) & (size - a - lengths <= lengths) & (size - a - lengths > 0)]
        smaller = smaller[present[size - a - smaller]]
        for b in smaller[np.linspace(0, len(smaller) - 1, min(4, len(smaller))).astype(int)].tolist():
            found.add(tuple(sorted((a, b, size - a - b), reverse=True)))
        times, rest = divmod(size, a)
        if times > 2 and (not rest or present[rest]):
            found.add(tuple(sorted((a,) * times + (rest,) * (rest > 0), reverse=True)))
    return sorted(found, key=lambda p: (len(p), [-x for x in p]))


def repeat_counts(shapes: list[tuple[int, ...]], histogram: np.ndarray, sweeps: int = 40) -> list[float]:
    """Non-negative least squares by coordinate descent: repeats of each pattern that best use up the histogram."""
    left = histogram.astype(float).tolist()
    uses = [Counter(p).items() for p in shapes]
    repeats = [0.0] * len(shapes)
    for _ in range(sweeps):
        moved = 0.0
        for i, parts in enumerate(uses):
            step = max(-repeats[i], sum(n * left[x] for x, n in parts) / sum(n * n for _, n in parts))
            if step:
                repeats[i] += step
                moved = max(moved, abs(step))
                for x, n in parts:
                    left[x] -= n * step
        if moved < 0.01:
            break
    return repeats


def best_fit(histogram: np.ndarray, size: int) -> list[Group]:
    """Best-fit decreasing on counts: equal sequences are filled together."""
    open_at: dict[int, list[Group]] = defaultdict(list)
    for length in range(size, 0, -1):
        left = int(histogram[length])
        while left:
            room = next((r for r in range(length, size) if open_at[r]), None)
            if room is None:
                fit = size // length
                for times, count in ((fit, left // fit), (left % fit, 1)):
                    if times and count:
                        open_at[size - times * length].append(((length,) * times, count))
                break
            shape, count = open_at[room].pop()
            each = max(1, min(room // length, left // count))
            filled = min(count, left // each)
            if filled < count:
                open_at[room].append((shape, count - filled))
            open_at[room - each * length].append((shape + (length,) * each, filled))
            left -= filled * each
    return [g for groups in open_at.values() for g in groups]


def plan(histogram: np.ndarray, size: int) -> list[Group]:
    """Patterns and how many sequences follow each; together they use every piece once."""
    left = histogram.copy()
    groups = []
    shapes = patterns(np.flatnonzero(histogram), size)
    for shape, repeats in zip(shapes, repeat_counts(shapes, histogram), strict=True):
        parts = Counter(shape)
        times = min(int(repeats + 1e-6), *(int(left[x]) // n for x, n in parts.items()))
        if times > 0:
            groups.append((shape, times))
            for x, n in parts.items():
                left[x] -= n * times
    return groups + best_fit(left, size)


@dataclass(frozen=True)
class Slots:
    """Where the pieces of each length go, in runs: sorted by ``first``, the length and number of a run's first piece."""

    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    SPAN = 1 << 44

    @classmethod
    def of(cls, groups: list[Group]) -> Slots:
        used: Counter[int] = Counter()
        rows, sequence = [], 0
        for shape, times in groups:
            offset = 0
            for length, each in sorted(Counter(shape).items(), reverse=True):
                rows.append((length * cls.SPAN + used[length], each, sequence, offset))
                used[length] += each * times
                offset += each * length
            sequence += times
        return cls(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, by their length and number."""
        key = length * self.SPAN + number
        run = np.searchsorted(self.first, key, "right") - 1
        nth, within = np.divmod(key - self.first[run], self.each[run])
        return self.sequence[run] + nth, self.offset[run] + within * length


def pieces(ids: Column, size: int) -> Column:
    """Cut a document's ids, its end token included, into pieces of ``size``; only the first may be shorter."""
    whole = F.concat(ids, F.lit(END))
    total = (F.octet_length(whole) / ID_BYTES).cast("bigint")
    short = F.pmod(total - 1, F.lit(size)) + 1
    start = lambda i: F.when(i == 0, F.lit(0)).otherwise(short + (i - 1) * size).cast("bigint")
    length = lambda i: F.when(i == 0, short).otherwise(F.lit(size)).cast("bigint")
    cut = lambda i: F.substring(whole, (start(i) * ID_BYTES + 1).cast("int"), (length(i) * ID_BYTES).cast("int"))
    return F.transform(
        F.sequence(F.lit(0), ((total - 1) / size).cast("int")),
        lambda i: F.struct(
            i.alias("piece"), start(i).alias("start"), length(i).alias("length"), F.crc32(cut(i)).alias("ids_crc32")
        ),
    )


def pack(docs: DataFrame, definition: str, id_col: str = "doc_id", text: str = "text", size: int = 2048) -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``."""
    tokens = docs.select(F.col(id_col).alias("id"), encoded(F.col(text), definition, ranked=True).alias("ids"))
    cut = tokens.select("id", pieces(F.col("ids"), size).alias("cut"))
    rows = materialize(cut.select("id", F.explode("cut").alias("p")).select("id", "p.*"))

    histogram = np.zeros(size + 1, np.int64)
    for length, count in rows.groupBy("length").count().collect():  # no more rows than a sequence has tokens
        histogram[length] = count
    slots = Slots.of(plan(histogram, size))

    # Number the pieces of each length; frequent lengths are numbered in several parts.
    parts = F.element_at(F.array(*[F.lit(int(1 + n // ROWS_A_SALT)) for n in histogram[1:]]), F.col("length").cast("int"))
    salted = rows.withColumn("part", F.pmod(F.xxhash64("id", "piece"), parts).cast("int"))
    sizes = salted.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))
    order = Window.partitionBy("length", "part").orderBy("id", "piece", "ids_crc32")
    numbered = salted.withColumn("n", F.row_number().over(order) - 1).join(begins, ["length", "part"])

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for length, number in batches:
            found = slots.place(length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False))
            yield pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    placed = numbered.withColumn("at", place("length", (F.col("begin") + F.col("n")).cast("bigint")))
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
