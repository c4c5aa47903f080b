"""Scoring texts with a log-bilinear language model.

A word's probability is that of its class after the words before it, times its
share of the class. The most frequent words are classes of their own; the others
are classed by their ending. The class probabilities come from a log-bilinear
network trained by noise-contrastive estimation, one copy for each partition of
the training texts, whose weights are averaged. It predicts a group of classes
first and then the class within it, so scoring normalises over a few dozen
entries twice, by matrix products, and thousands of classes cost little more than hundreds.

Within a class, words share by their counts in the training texts. Each count
is lowered by a discount, and what that saves goes to unseen words: how many of
those to expect follows from the words seen once or twice. All words not seen in
training count as one, which gets the same part of every class of endings.

Texts are split into words and numbered once, for training and scoring alike.
The counts of frequent words go to every worker; those of the others are joined,
so the vocabulary may be of any size.

Defined results: a null text is scored like an empty one, which is an end token
alone. Rows that share an id are scored each on their own. Without training
texts there is a single class that holds the unseen word only, so scores are 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.session import materialize, work_path

END = b""  # no word is empty, so this can stand for the end of a text
CONTEXT = 3
SIZE = 16
GROUP_NOISE = 16
NOISE = 4
BATCH = 4096
SCORED_AT_ONCE = 16384
COUNTED_WORDS = 200_000


def tokens(text: str | None) -> list[bytes]:
    """The words between blanks, with A to Z in lower case, and the end token."""
    return [*(text or "").encode().lower().split(), END]


def word_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (UTF-8 bytes) and ``count`` over all texts; each task adds up its own words first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for t in batch.column(0):
                found.update(tokens(t.as_py()))
                if len(found) > COUNTED_WORDS:
                    yield flush()
                    found.clear()
        yield flush()

    counted = texts.select(text).mapInArrow(count, "word binary, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("count"))


@dataclass
class Classes:
    """Frequent words, the most frequent first, and the class of every word.

    Classes are numbered in groups of ``group``. The first ``own`` words are classes of their own.
    The classes of endings begin with a new group, at ``first``. Of each of them, ``discount`` is taken from every
    count and ``seen`` is what is left of all counts. ``unseen`` is the part of these classes that unseen words get.
    """

    words: dict[bytes, int]
    counts: np.ndarray
    own: int
    endings: dict[bytes, int]
    discount: np.ndarray
    seen: np.ndarray
    unseen: float

    def __post_init__(self) -> None:
        self.group = int(np.ceil(np.sqrt(self.own + len(self.endings) + 1)))
        self.first = -(-self.own // self.group) * self.group
        self.number = self.first - (-(len(self.endings) + 1) // self.group) * self.group
        by_ending = np.array([self.ending(w) for w in list(self.words)[self.own :]], np.int64)
        #: The class of each frequent word.
        self.of_frequent = np.concatenate([np.arange(self.own), self.first + by_ending])
        #: The logarithm of each frequent word's share of its class.
        shares = (1 - self.unseen) * (self.counts[self.own :] - self.discount[by_ending]) / self.seen[by_ending]
        self.shares = np.concatenate([np.zeros(self.own), np.log10(shares)])

    def ending(self, word: bytes) -> int:
        """The number of a word's ending."""
        return self.endings.get(word[-2:], len(self.endings))

    def places(self, words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
        """The place of each word among the frequent ones, and the text's other words.

        The place of another word is negative. It holds the word's number in the text and its class.
        """
        found = list(map(self.words.get, words))
        others: dict[bytes, int] = {}
        for i, place in enumerate(found):
            if place is None:
                word = words[i]
                if word not in others:
                    others[word] = -1 - (len(others) * self.number + self.first + self.ending(word))
                found[i] = others[word]
        return np.array(found, "<i8"), list(others)

    def of(self, places: np.ndarray) -> np.ndarray:
        """The class of each word, by its place."""
        classes = (-1 - places) % self.number
        often = np.flatnonzero(places >= 0)
        classes[often] = self.of_frequent[places[often]]
        return classes

    def masses(self) -> np.ndarray:
        """How often each class occurs, at least a little."""
        out = np.full(self.number, 1e-3)
        out[: self.own] += self.counts[: self.own]
        out[self.first : self.first + len(self.seen)] += self.seen / max(1 - self.unseen, 1e-9)
        return out


def ending(word: Column) -> Column:
    """The last two bytes of a word."""
    return F.substring(word, F.greatest(F.lit(1), F.octet_length(word) - 1), F.lit(2))


def frequent_words(vocabulary: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """At most ``most`` words with their counts: all that occur more often than some limit, the most frequent first.

    The limit comes from how many words there are of each size of count, so only these words reach the driver.
    """
    step = F.floor(F.log2("count") * 16).cast("int")
    room, limit = most, None
    for row in vocabulary.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # a few hundred steps at most
        if row["count"] > room:
            break
        room, limit = room - row["count"], row.step
    found = [] if limit is None else vocabulary.where(step >= limit).select("word", "count").collect()
    return sorted(((bytes(r.word), r["count"]) for r in found), key=lambda x: (-x[1], x[0]))


def choose_classes(vocabulary: DataFrame, frequent: int = 100_000, own: int = 256, endings: int = 120) -> Classes:
    """Classes from the counts of all training words.

    ``own`` and ``endings`` are the least numbers of words and endings with a class of
    their own. Both grow with the cube root of the vocabulary, from 262,144 words on by default.
    """
    growth = max(1.0, (vocabulary.count() / 2**18) ** (1 / 3))
    top = frequent_words(vocabulary, frequent)
    own, endings = min(round(own * growth), len(top)), round(endings * growth)
    once = lambda n: F.count(F.when(F.col("count") == n, 1))
    ends = materialize(vocabulary.groupBy(ending(F.col("word")).alias("e")).agg(
        F.sum("count").alias("n"), F.count("*").alias("types"), once(1).alias("n1"), once(2).alias("n2")
    ))
    chosen = ends.orderBy(F.desc("n"), "e").limit(endings).collect()
    columns = ("n", "types", "n1", "n2")
    every = ends.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns)).first()
    held = np.array([[r[c] for c in columns] for r in chosen], float).reshape(-1, 4)
    held = np.concatenate([held, [[every[c] for c in columns] - held.sum(0)]])
    places = {bytes(r.e): i for i, r in enumerate(chosen)}
    for word, count in top[:own]:  # words with a class of their own leave that of their ending
        held[places.get(word[-2:], len(chosen))] -= (count, 1, count == 1, count == 2)
    n, types, n1, n2 = held.T
    discount = (n1 + 0.5) / (n1 + 2 * n2 + 1)
    unseen = (discount @ types + 1) / (n.sum() + 1)
    return Classes(
        {w: i for i, (w, _) in enumerate(top)}, np.array([c for _, c in top], float), own, places,
        discount, np.maximum(n - discount * types, 1e-9), float(min(1, unseen)),
    )


class LogBilinear:
    """Scores of the next group and class: a weighted sum of the vectors of the classes before it, times their own vectors."""

    def __init__(self, number: int, group: int, weights: np.ndarray | None = None) -> None:
        self.number, self.group, self.groups = number, group, number // group
        parts = {
            "before": (number + 1, SIZE), "after": (number, SIZE), "wide": (self.groups, SIZE), "near": (CONTEXT, SIZE),
            "bias": (number,), "wide_bias": (self.groups,),
        }
        sizes = [int(np.prod(shape)) for shape in parts.values()]
        if weights is None:
            weights = np.random.default_rng(1).normal(0, 0.1, sum(sizes))
            weights[sum(sizes[:3]) :] = 0
            weights[sum(sizes[:3]) : sum(sizes[:4])] = 1
        self.weights = weights.astype(np.float32)
        self.steepness = np.full(len(weights), 1e-8, np.float32)  # of each weight so far, to scale its steps
        for (name, shape), part in zip(parts.items(), np.split(self.weights, np.cumsum(sizes)[:-1]), strict=True):
            setattr(self, name, part.reshape(shape))

    @classmethod
    def starting(cls, masses: np.ndarray, group: int) -> LogBilinear:
        """An untrained model that gives every class its own frequency."""
        model = cls(len(masses), group)
        by_group = masses.reshape(-1, group)
        model.wide_bias[:] = np.log(by_group.sum(1) / masses.sum())
        model.bias[:] = np.log(by_group / by_group.sum(1)[:, None]).ravel()
        return model

    @staticmethod
    def contexts(classes: np.ndarray, sizes: np.ndarray, number: int) -> np.ndarray:
        """The classes before each token of texts of these sizes, nearest first; ``number`` stands for the start of a text."""
        within = np.arange(len(classes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.stack([np.where(within >= i, np.roll(classes, i), number) for i in range(1, CONTEXT + 1)], 1)

    def train(self, contexts: np.ndarray, classes: np.ndarray, noise: np.ndarray, rate: float, rng: np.random.Generator) -> None:
        """One step of noise-contrastive estimation: tell each token's group, and its class in the group, from drawn ones.

        Groups are drawn by their frequency, ``noise``; classes of a group are similarly frequent and drawn evenly.
        The batch shares what is drawn, so a step is a few matrix products.
        """
        order = classes.astype(np.int32 if self.number > 2**15 else np.int16).argsort(kind="stable")  # small numbers sort faster
        contexts, classes = contexts[order], classes[order]
        groups = classes // self.group
        vectors = self.before[contexts]
        state = np.einsum("nci,ci->ni", vectors, self.near)
        real = lambda score, log_noise: 1 / (1 + np.exp(log_noise - score))

        drawn = rng.choice(self.groups, GROUP_NOISE, p=noise)
        log_noise = np.log(noise * GROUP_NOISE).astype(np.float32)
        up = 1 - real(np.einsum("ni,ni->n", state, self.wide[groups]) + self.wide_bias[groups], log_noise[groups])
        down = real(state @ self.wide[drawn].T + self.wide_bias[drawn], log_noise[drawn])
        pull = up[:, None] * self.wide[groups] - down @ self.wide[drawn]
        wide, wide_bias = np.zeros_like(self.wide), np.zeros_like(self.wide_bias)
        of_group, of_class = (np.flatnonzero(np.diff(x, prepend=-1)) for x in (groups, classes))
        wide[groups[of_group]] = np.add.reduceat(up[:, None] * state, of_group)
        wide_bias[groups[of_group]] = np.add.reduceat(up, of_group)
        np.subtract.at(wide, drawn, down.T @ state)
        np.subtract.at(wide_bias, drawn, down.sum(0))

        log_even, after, bias = np.float32(np.log(NOISE / self.group)), np.zeros_like(self.after), np.zeros_like(self.bias)
        for turn, place in enumerate([None, *rng.integers(0, self.group, NOISE)]):
            found = classes if turn == 0 else groups * self.group + place
            own = self.after[found]
            push = (turn == 0) - real(np.einsum("ni,ni->n", state, own) + self.bias[found], log_even)
            pull += push[:, None] * own
            begins = of_class if turn == 0 else of_group
            after[found[begins]] += np.add.reduceat(push[:, None] * state, begins)
            bias[found[begins]] += np.add.reduceat(push, begins)

        columns = np.ascontiguousarray(pull.T, float)
        before = sum(
            np.stack([np.bincount(place, column, self.number + 1) for column in columns], 1) * near
            for place, near in zip(np.ascontiguousarray(contexts.T), self.near, strict=True)
        )
        near = np.einsum("nci,ni->ci", vectors, pull)
        slope = np.concatenate([x.ravel() for x in (before, after, wide, near, bias, wide_bias)]).astype(np.float32) / len(classes)
        self.steepness += slope**2
        self.weights += rate * slope / np.sqrt(self.steepness)

    def log_probabilities(self, classes: np.ndarray, sizes: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
        """The natural log probability of each class after those before it, and that of any class from ``first`` on.

        Both are normalised over all groups, and the former over all classes of its group. ``first`` begins a group.
        """
        out = np.empty((2, len(classes)), np.float32)
        contexts, after, bias = self.contexts(classes, sizes, self.number), self.after.reshape(-1, self.group, SIZE), self.bias.reshape(-1, self.group)
        for i in range(0, len(classes), SCORED_AT_ONCE):
            some = slice(i, i + SCORED_AT_ONCE)
            state = np.einsum("nci,ci->ni", self.before[contexts[some]], self.near)
            groups, within = np.divmod(classes[some], self.group)
            own, every = _exponentials(state @ self.wide.T + self.wide_bias, groups)
            whole = every.sum(1)
            known = own - np.log(whole)
            out[1, some] = np.log(every[:, first // self.group :].sum(1) / whole)
            # Tokens of one group are compared with its classes together.
            order = groups.argsort(kind="stable")
            cuts = np.flatnonzero(np.diff(groups[order], prepend=-1, append=-1))
            for begin, end in pairwise(cuts.tolist()):
                rows = order[begin:end]
                group = groups[rows[0]]
                own, every = _exponentials(state[rows] @ after[group].T + bias[group], within[rows])
                known[rows] += own - np.log(every.sum(1))
            out[0, some] = known
        return out[0], out[1]


def _exponentials(scores: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's score at its ``own`` place, and the exponentials of all scores, which replace them."""
    np.minimum(scores, 80, out=scores)  # the exponentials of larger ones don't fit a 32-bit float
    return scores[np.arange(len(scores)), own], np.exp(scores, out=scores)


def _unpacked(places: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places of all words of a batch of texts, and the number of words of each text."""
    texts = places.to_pylist()
    return np.frombuffer(b"".join(texts), "<i8"), np.array([len(t) // 8 for t in texts], np.int64)


def examples(places: pa.Array, classes: Classes, rng: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every token's context and class once, 50 texts mixed at a time."""
    for begin in range(0, len(places), 50):
        words, sizes = _unpacked(places[begin : begin + 50])
        targets = classes.of(words)
        contexts = LogBilinear.contexts(targets, sizes, classes.number)
        order = rng.permutation(len(targets))
        for i in range(0, len(order), BATCH):
            some = order[i : i + BATCH]
            yield contexts[some], targets[some]


def train(texts: DataFrame, classes: Classes, rate: float = 0.1) -> LogBilinear:
    """Train a copy of the model on each partition and average the weights, by how many tokens each has seen.

    ``texts`` has the ``places`` of their words. Every token of every text is predicted once.
    """
    masses = classes.masses()
    noise = masses.reshape(-1, classes.group).sum(1) / masses.sum()
    start = LogBilinear.starting(masses, classes.group).weights

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen, rng = LogBilinear(classes.number, classes.group, start.copy()), 0, np.random.default_rng(2)
        for batch in batches:
            for contexts, targets in examples(batch.column(0), classes, rng):
                model.train(contexts, targets, noise, rate, rng)
                seen += len(targets)
        if seen:
            place = pa.array(np.arange(len(model.weights)))
            yield pa.RecordBatch.from_arrays([place, pa.array(model.weights.astype(float) * seen), pa.array(np.full(len(place), float(seen)))], ["i", "w", "n"])

    parts = texts.select("places").mapInArrow(fit, "i bigint, w double, n double")
    weights = start.copy()
    for row in parts.groupBy("i").agg((F.sum("w") / F.sum("n")).alias("w")).collect():  # one row a weight
        weights[row.i] = row.w
    return LogBilinear(classes.number, classes.group, weights)


def numbered(docs: DataFrame, classes: Classes, text: str = "text") -> DataFrame:
    """Texts as ``places`` of their words, with their other columns and the ``rare`` words, those that aren't frequent."""

    @F.arrow_udf("struct<places:binary,rare:array<binary>>")
    def number(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [classes.places(tokens(t.as_py())) for t in texts]
            columns = [pa.array([p.tobytes() for p, _ in found], pa.binary()), pa.array([r for _, r in found], pa.list_(pa.binary()))]
            yield pa.StructArray.from_arrays(columns, ["places", "rare"])

    return docs.withColumn("found", number(F.col(text))).drop(text).select("*", "found.*").drop("found")


def score(docs: DataFrame, learns: Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the documents for which ``learns`` is true.
    ``base_score`` is the log10 probability by word counts alone, ``score`` that by the model.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    vocabulary = materialize(word_counts(docs.where("learns")))
    size = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    classes = choose_classes(vocabulary)
    path = work_path(spark, "numbered-texts")
    numbered(docs.withColumn("row", F.monotonically_increasing_id()), classes).write.parquet(path)
    rows = spark.read.parquet(path)
    model = train(rows.where("learns"), classes)
    log_counts, log_unseen = np.log10(classes.counts + 1), np.log10(classes.unseen)

    @F.arrow_udf("struct<n_tokens:bigint,n_frequent:bigint,counted:double,scored:double,times:array<bigint>,gains:array<double>>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            words, sizes = _unpacked(batch)
            often = words >= 0
            known, new = (x / np.log(10) for x in model.log_probabilities(classes.of(words), sizes, classes.first))
            new = new + log_unseen
            share, count = new.astype(float), np.zeros(len(words))
            share[often], count[often] = known[often] + classes.shares[words[often]], log_counts[words[often]]
            begins = np.cumsum(sizes) - sizes  # no text is without a token
            sums = [sizes, *(np.add.reduceat(x, begins) if len(begins) else x for x in (often.astype(np.int64), count, share))]
            # Rare words count as unseen here; gains say how much likelier their class is.
            of, rare = np.repeat(np.arange(len(sizes)), sizes)[~often], (-1 - words[~often]) // classes.number
            ends = np.zeros(len(sizes) + 1, np.int64)
            np.maximum.at(ends, of + 1, rare + 1)
            ends = np.cumsum(ends)
            at = ends[of] + rare
            times, gains = np.bincount(at, minlength=ends[-1]), np.bincount(at, (known - new)[~often], ends[-1])
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x)) for x in (times, gains.astype(float))]
            yield pa.StructArray.from_arrays([*map(pa.array, sums), *lists], ["n_tokens", "n_frequent", "counted", "scored", "times", "gains"])

    # Rare words that were seen get their share of their class.
    ends = spark.createDataFrame(
        [(bytearray(e), float(classes.discount[i]), float(classes.seen[i])) for e, i in classes.endings.items()], "e binary, discount double, seen double"
    )
    discount, seen = (F.coalesce(name, F.lit(float(values[-1]))) for name, values in (("discount", classes.discount), ("seen", classes.seen)))
    counts = vocabulary.join(F.broadcast(ends), ending(F.col("word")) == F.col("e"), "left").select(
        "word", F.log10(F.col("count") + 1).alias("counted"), F.log10((F.col("count") - discount) / seen * (1 - classes.unseen)).alias("share")
    )
    rows = materialize(rows.select("id", "row", "rare", scored("places").alias("s")).select("id", "row", "rare", "s.*"))
    each = F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("times").alias("n"), F.col("gains").alias("gain")))
    more = rows.select("row", each).join(counts.withColumnRenamed("counted", "log_count"), "word").groupBy("row").agg(
        F.sum("n").alias("n_rare"), F.sum(F.col("n") * F.col("log_count")).alias("rarely"), F.sum(F.col("gain") + F.col("n") * F.col("share")).alias("gained")
    )
    both = rows.drop("rare", "times", "gains").join(more, "row", "left").na.fill(0, ["n_rare", "rarely", "gained"])
    return both.select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_frequent") + F.col("n_rare")).alias("n_known"),
        F.lit(size.n).cast("bigint").alias("train_tokens"),
        (F.col("counted") + F.col("rarely") - F.col("n_tokens") * float(np.log10(size.n + size.v + 1))).alias("base_score"),
        (F.col("scored") + F.col("gained")).alias("score"),
    )
