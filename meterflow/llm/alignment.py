"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenizers read the whole text with one space before it. A byte position
where tokens of both begin, each with a space, is an anchor: the tokens before
it end there on both sides. Anchors cut a text into windows, mostly words. A
window is known by its token ids alone, so each worker aligns equal windows
once and looks them up afterwards.

Within a window, a group ends wherever tokens of both sides end together, and
two tokens are linked if they share a byte. Links are counted over all texts.
The counts of frequent links go to every worker; those of the others are joined.

Defined results: texts that are null, empty, or that one of the tokenizers
doesn't keep byte by byte have no tokens, so their numbers are zero and their
groups an empty text. Rows that share an id are aligned each on their own. An
empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.batches import in_parts
from meterflow.llm.bpe import codec, ranked_encoder
from meterflow.session import materialize, work_path

KEPT_LINKS = 2_000_000
MARK = 1 << 31
#: A link counts as frequent if it is at least this part of all links, so no more links than this can be.
FREQUENT = 100_000
SPACE = "▁"


def read_pieces(spark: SparkSession, path: str) -> bytes:
    """A ``sentencepiece`` model file, from any store that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).first().content)


class ByteTokens:
    """Ids and bytes of a byte-level BPE vocabulary."""

    def __init__(self, definition: str) -> None:
        self.encoder = ranked_encoder(definition)
        self.bytes = codec(definition).tokens

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, read with a space before it."""
        return [np.frombuffer(ids, "<u4") for ids in self.encoder.encode([" " + t for t in texts])]


class PieceTokens:
    """Ids and bytes of a ``sentencepiece`` vocabulary, which adds the space itself."""

    def __init__(self, model: bytes) -> None:
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [(i, self.encoder.id_to_piece(i)) for i in range(self.encoder.get_piece_size())]
        self.bytes = {
            i: bytes([int(p[3:5], 16)]) if self.encoder.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in pieces
        }

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        return [np.array(ids, "<u4") for ids in self.encoder.encode(texts, num_threads=1)]


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between the tokens of two sides, from the byte positions where the tokens end.

    Between two neighbouring ends of either side lies a single token of each, so
    every such stretch is a link. Returns the linked tokens' places on both sides, and whether a group ends there.
    """
    ends = np.sort(np.concatenate([ends_a, ends_b]))
    ends = ends[np.diff(ends, prepend=-1) > 0]
    i, j = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
    return i, j, (ends_a[i] == ends) & (ends_b[j] == ends)


class Aligner:
    """Aligns texts and remembers the windows it has seen."""

    def __init__(self, definition: str, model: bytes) -> None:
        self.sides = ByteTokens(definition), PieceTokens(model)
        self.sizes, self.spaced = [], []
        for side in self.sides:
            sizes, spaced = np.zeros(max(side.bytes) + 1, np.int64), np.zeros(max(side.bytes) + 1, bool)
            sizes[list(side.bytes)] = [len(t) for t in side.bytes.values()]
            spaced[list(side.bytes)] = [t[:1] == b" " for t in side.bytes.values()]
            self.sizes.append(sizes)
            self.spaced.append(spaced)
        self.names = list(map(str, range(max(map(len, self.sizes)))))
        self._forget()

    def _forget(self) -> None:
        self.windows: dict[bytes, int] = {}
        self.spelled: list[str] = []
        self.links, self.ends, self.groups = np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def _learn(self, keys: list[bytes]) -> None:
        """Align windows that aren't known yet, all at once."""
        ids = np.frombuffer(b"".join(keys), "<u4")
        of = np.repeat(np.arange(len(keys)), [len(k) // 4 for k in keys])
        second = ids >= MARK
        a, b = ids[~second], ids[second] - MARK
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        i, j, closes = overlaps(ends_a, ends_b)
        window = of[~second][i]
        self.links = np.concatenate([self.links, a[i].astype(np.int64) << 32 | b[j]])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.bincount(window, minlength=len(keys)))])
        sizes = np.bincount(window[closes], minlength=len(keys))
        self.groups = np.concatenate([self.groups, sizes])
        names_a, names_b = ([self.names[x] for x in side.tolist()] for side in (a, b))
        stops_a, stops_b = (i[closes] + 1).tolist(), (j[closes] + 1).tolist()
        spelled = [
            ",".join(names_a[i:k]) + "|" + ",".join(names_b[j:m])
            for i, k, j, m in zip([0, *stops_a], stops_a, [0, *stops_b], stops_b, strict=False)
        ]
        stops = np.cumsum(sizes).tolist()
        self.windows.update(zip(keys, range(len(self.spelled), len(self.spelled) + len(keys)), strict=True))
        self.spelled += [";".join(spelled[i:k]) for i, k in zip([0, *stops], stops, strict=False)]

    def _windows(self, a: np.ndarray, b: np.ndarray) -> tuple[list[int], np.ndarray]:
        """The numbers of the windows of two token sequences over the same bytes, and where they begin in the first."""
        begins = [np.cumsum(size[x]) - size[x] for size, x in zip(self.sizes, (a, b), strict=True)]
        places = [np.flatnonzero(spaced[x]) for spaced, x in zip(self.spaced, (a, b), strict=True)]
        _, at_a, at_b = np.intersect1d(begins[0][places[0]], begins[1][places[1]], True, True)
        cuts_a, cuts_b = np.append(places[0][at_a], len(a)), np.append(places[1][at_b], len(b))
        # Each window's ids in a row; those of the second side are marked by their highest bit, so there is one reading.
        ids = np.empty(len(a) + len(b), "<u4")
        ids[np.arange(len(a)) + np.repeat(cuts_b[:-1], np.diff(cuts_a))] = a
        ids[np.arange(len(b)) + np.repeat(cuts_a[1:], np.diff(cuts_b))] = b + MARK
        data, bounds = ids.tobytes(), ((cuts_a + cuts_b) * 4).tolist()
        keys = [data[i:k] for i, k in zip(bounds, bounds[1:], strict=False)]
        found = list(map(self.windows.get, keys))
        if None in found:
            self._learn(list({k: None for k, n in zip(keys, found, strict=True) if n is None}))
            found = list(map(self.windows.__getitem__, keys))
        return found, cuts_a

    def documents(self, texts: list[str | None]) -> list[dict]:
        """Tokens, groups and links of each text."""
        blank = {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "links": [], "times": []}
        out = [blank] * len(texts)
        both = [side.encode([t or "" for t in texts]) for side in self.sides]
        # Byte-level tokens always keep a text; pieces may not.
        piece = self.sides[1].bytes.__getitem__
        kept = [n for n, t in enumerate(texts) if t and b"".join(map(piece, both[1][n].tolist())) == b" " + t.encode()]
        if not kept:
            return out
        if len(self.links) > KEPT_LINKS:
            self._forget()
        # All texts are cut as one: each begins with a space on both sides, which is an anchor.
        numbers, cuts = self._windows(*(np.concatenate([ids[n] for n in kept]) for ids in both))
        number, spelled = np.array(numbers), list(map(self.spelled.__getitem__, numbers))
        last = np.searchsorted(cuts, np.cumsum([len(both[0][n]) for n in kept])).tolist()
        for n, begin, end in zip(kept, [0, *last], last, strict=False):
            own = number[begin:end]
            sizes = self.ends[own + 1] - self.ends[own]
            first = np.repeat(self.ends[own] - np.cumsum(sizes) + sizes, sizes)
            found, times = np.unique(self.links[first + np.arange(len(first))], return_counts=True)
            out[n] = {
                "n_a": len(both[0][n]), "n_b": len(both[1][n]), "n_groups": int(self.groups[own].sum()), "n_links": len(first),
                "groups_sha256": hashlib.sha256(";".join(spelled[begin:end]).encode()).hexdigest(), "links": found, "times": times,
            }
        return out


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """One aligner per worker process."""
    return Aligner(definition, model)


NUMBERS = ("n_a", "n_b", "n_groups", "n_links")


def aligned(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id, a ``row`` number, tokens, groups and links, and its different ``links`` with how often each occurs.

    A link is a number: the first tokenizer's id times 2 to the power 32, plus the second's.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(definition, model)
        for batch in batches:
            found = list(chain.from_iterable(map(own.documents, in_parts(batch.column(2)))))
            ends = pa.array(np.cumsum([0] + [len(d["links"]) for d in found]), pa.int32())
            flat = lambda name, kind: pa.array(np.concatenate([np.asarray(d[name], np.int64) for d in found]), pa.int64()).cast(kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array([d[n] for d in found], pa.int64()) for n in NUMBERS),
                 pa.array([d["groups_sha256"] for d in found], pa.string()),
                 pa.ListArray.from_arrays(ends, flat("links", pa.int64())), pa.ListArray.from_arrays(ends, flat("times", pa.int32()))],
                ["id", "row", *NUMBERS, "groups_sha256", "links", "times"],
            )

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text).cast("string"))
    kind = "id bigint, row bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, links array<bigint>, times array<int>"
    return rows.mapInArrow(run, kind).withColumnRenamed("id", id_col)


def link_counts(links: DataFrame) -> DataFrame:
    """``link``, its ``count`` over all texts, and whether it is the ``best`` of its second id (ties included)."""
    counts = links.groupBy("link").agg(F.sum("n").alias("count")).withColumn("b", F.expr("link & 4294967295"))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("link", "count", (F.col("count") == F.col("most")).alias("best"))


def agreement(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: tokens, groups, links, and how far its links are the usual ones.

    ``n_best`` counts links that are the most frequent one of their second id, ``count_sum`` adds up the counts of all links.
    """
    spark = docs.sparkSession
    path = work_path(spark, "aligned-texts")
    aligned(docs, definition, model, id_col, text).write.parquet(path)
    rows = spark.read.parquet(path)
    links = rows.select("row", F.inline(F.arrays_zip(F.col("links").alias("link"), F.col("times").alias("n"))))
    counts = materialize(link_counts(links))
    total = rows.agg(F.sum("n_links")).first()[0] or 0
    often = F.col("count") >= max(1, total / FREQUENT)
    sums = [F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")]
    seen = links.join(F.broadcast(counts.where(often)), "link", "left")
    frequent = seen.where(F.col("count").isNotNull()).groupBy("row").agg(*sums)
    others = seen.where(F.col("count").isNull()).select("row", "link", "n").join(counts.where(~often), "link").groupBy("row").agg(*sums)
    both = frequent.union(others).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.join(both, "row", "left").na.fill(0, ["n_best", "count_sum"]).select(
        id_col, *NUMBERS, "n_best", "count_sum", "groups_sha256"
    )
