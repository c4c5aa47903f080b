"""Toxicity by a weighted grammar of clauses.

A text is read clause by clause by small finite-state transducers, one each for
insults, threats, targets, negation and reported speech. Each turns words into
tags and keeps a state, and their composition gives the clause one pattern,
such as an insult aimed at a person or a quoted, negated threat. A text's score
comes from the patterns of its clauses, not from single words.

What is learnt from labelled documents: which words insult, and the weight of
every pattern. A word is learnt by a start that separates toxic from other
texts, so that its inflections count too. The start is as long as it can be
without losing a toxic text, so that "loser" doesn't teach "lose".

A threat weighs much only if it is aimed at somebody: "they will beat the
record" has a person and a verb of harm, but nobody after the verb.

Defined results: a null or empty text gets the score of a text without any
matched clause. Without labelled rows of both kinds no insults are known: only
threats count, with their stated weight.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.session import materialize

SHORTEST, LONGEST = 4, 20  # characters in a learnt word start; the blank after a word counts as one
CHANCE = 8  # a start must be so frequent in toxic texts that chance explains it at most once in e^8 starts
# Words of the grammar in English, German, Spanish and French; those that insult are learnt.
INTENT = """will gonna going shall should must i'll we'll he'll she'll they'll
    werde werden wird sollte voy vamos va van vais allons vont devrait""".split()
THREATS = """kill murder hurt destroy beat shoot stab burn strangle
    töten umbringen erschlagen erschießen erstechen verprügeln
    matar golpear apuñalar estrangular tuer frapper poignarder étrangler""".split()
AIMED_THREATS = "matarte mataros golpearte apuñalarte estrangularte".split()  # the verb and its target in one word
TARGETS = "you u him her them sie ihr vous lui usted ustedes".split()  # of a threat only after its verb
OBJECTS = "dich euch ihn te os".split()  # never the one who acts
PERSONS = "your youre you're he she they du dir er tú eres tu il elle ils".split()  # only of insults
NEGATIONS = """not never no isn't aren't don't wasn't won't nobody without
    nicht kein keine nie niemals niemand ohne nunca jamás nadie sin ne pas jamais personne sans""".split()
REPORTS = """said says wrote called claims claimed quoted alleged
    sagte sagt schrieb nannte behauptet dijo dice escribió llamó afirma dit écrit appelé affirme""".split()
CLAUSE_END = re.compile(r"(?<![.!?;:])[.!?;:]++(?:\s+|$)|\n+")  # each run of signs is read once
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


STATED = {"insult": 3.0, "insults": 4.0, "insult+target": 4.0, "threat": 0.5, "threat+target": 4.0}


@dataclass(frozen=True)
class Grammar:
    """The words of each tag, the learnt insulting stems, and the weights (log odds) of clause patterns."""

    stems: frozenset[str] = frozenset()
    weights: dict[str, float] = field(default_factory=lambda: dict(STATED))
    bias: float = -2.0

    def weight(self, pattern: str) -> float:
        """The weight of a pattern, or of its first part if the whole is unknown."""
        return self.weights.get(pattern, self.weights.get(pattern.split("+")[0], 0.0))

    def tags(self) -> dict[str, str]:
        """The tag that the transducers read for each stated word."""
        named = (
            ("report", REPORTS), ("negation", NEGATIONS), ("person", PERSONS), ("target", TARGETS), ("object", OBJECTS),
            ("intent", INTENT), ("harm", THREATS), ("aimed harm", AIMED_THREATS),
        )
        return {w: tag for tag, words in named for w in words}


# Transducers: state and tag to next state. A missing pair keeps the state.
INSULT = {("", "insult"): "insult", ("insult", "insult"): "insults"}
THREAT = {("", "intent"): "meant", ("meant", "harm"): "threat", ("meant", "aimed harm"): "threat"}
TARGET = {("", "target"): "target", ("", "object"): "target", ("", "person"): "target"}
AIM = {
    ("", "harm"): "verb", ("verb", "target"): "target",
    ("", "object"): "target", ("verb", "object"): "target", ("", "aimed harm"): "target", ("verb", "aimed harm"): "target",
}
NEGATION = {("", "negation"): "negated"}
REPORT = {("", "report"): "reported"}


def clause_pattern(tags: list[str]) -> str:
    """Run the tags of a clause through the composed transducers; empty if it neither insults nor threatens.

    Negation counts only before the insult or threat that it denies.
    """
    insult = threat = target = aim = negation = report = ""
    for tag in tags:
        insult = INSULT.get((insult, tag), insult)
        threat = THREAT.get((threat, tag), threat)
        target = TARGET.get((target, tag), target)
        aim = AIM.get((aim, tag), aim)
        report = REPORT.get((report, tag), report)
        if not insult and threat != "threat":
            negation = NEGATION.get((negation, tag), negation)
    threat = threat if threat == "threat" else ""
    if not (insult or threat):
        return ""
    if not insult:
        target = aim if aim == "target" else ""
    return "+".join(filter(None, (insult, threat, target, negation, report)))


def repeated(n: int) -> float:
    """How much a pattern counts that occurs n times."""
    return 1 + math.log(n)


def starts(word: str) -> list[str]:
    """The starts of a word that can be learnt, shortest first; the whole word ends with a blank."""
    word += " "
    return [word[:n] for n in range(min(SHORTEST, len(word)), min(LONGEST, len(word)) + 1)]


class Reader:
    """Turns texts into the patterns of their clauses."""

    def __init__(self, grammar: Grammar) -> None:
        self.grammar, self.known = grammar, grammar.tags()
        self.tag = lru_cache(100_000)(self._tag)

    def _tag(self, word: str) -> str | None:
        """The tag of a lower-case word: a stated one, or that of an insulting stem."""
        return self.known.get(word) or ("insult" if not self.grammar.stems.isdisjoint(starts(word)) else None)

    def patterns(self, text: str | None) -> Counter[str]:
        """How often each pattern occurs in the clauses of a text."""
        clauses = CLAUSE_END.split((text or "").lower())
        found = (clause_pattern([t for w in WORD.findall(c) if (t := self.tag(w))]) for c in clauses)
        return Counter(filter(None, found))

    def score(self, text: str | None) -> float:
        """How likely a text is toxic, from 0 to 1. Repeats of a pattern count less and less."""
        odds = self.grammar.bias + sum(self.grammar.weight(p) * repeated(n) for p, n in self.patterns(text).items())
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def learn(labelled: DataFrame, text: str = "text", toxic: str = "toxic", docs: int = 40_000, stems: int = 50_000) -> Grammar:
    """Learn insulting stems and pattern weights from labelled documents.

    At most about ``docs`` documents are read, chosen by a hash of the text, and
    at most ``stems`` word starts reach the driver. A start counts as insulting if it is
    many times as frequent in toxic documents as in others, and in too many of them for chance.
    """
    rows = labelled.where(F.col(toxic).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).alias("text"), (F.col(toxic) == 1).alias("toxic")
    )
    kinds = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(kinds) < 2:
        return Grammar()
    share = min(1.0, docs / sum(kinds.values()))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = materialize(sample.dropDuplicates(["text"]))  # copies would count as many witnesses
    kinds = {True: 0, False: 0} | {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not all(kinds.values()):
        return Grammar()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+(?:'\p{L}+)?)")))
    size = lambda w, most: F.least(F.length(w) + 1, F.lit(most))
    heads = F.transform(words, lambda w: F.transform(F.sequence(size(w, SHORTEST), size(w, LONGEST)), lambda n: F.rpad(F.left(w, n), n, " ")))
    counts = (
        sample.select("toxic", F.explode(F.array_distinct(F.flatten(heads))).alias("stem"))
        .groupBy("stem")
        .agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good"))
    )
    odds = (F.col("bad") + 0.5) / kinds[True] / ((F.col("good") + 0.5) / kinds[False])
    expected = (F.col("bad") + F.col("good")) * kinds[True] / (kinds[True] + kinds[False])
    unlikely = F.col("bad") * F.log(F.col("bad") / expected) - F.col("bad") + expected > CHANCE  # Chernoff's bound
    top = counts.where((F.col("bad") >= 5) & (odds > 20) & unlikely).orderBy(F.desc("bad"), F.length("stem"), "stem").limit(stems)
    return _weighted(sample, Grammar(stems=frozenset(separating({r.stem: r.bad for r in top.collect()}))))


def separating(starts: dict[str, int]) -> set[str]:
    """The shortest of the given word starts, each lengthened while it stays in as many texts."""
    longer = {s[:-1]: s for s, n in starts.items() if starts.get(s[:-1]) == n}
    found = set()
    for start in starts:
        if not any(start[:n] in starts for n in range(1, len(start))):
            while start in longer:
                start = longer[start]
            found.add(start)
    return found


def _weighted(sample: DataFrame, grammar: Grammar) -> Grammar:
    """Weights of patterns by logistic regression, so that one stray insult weighs less than several if the sample says so."""

    @F.arrow_udf("array<struct<pattern:string,n:bigint>>")
    def patterns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader(grammar)
        for texts in batches:
            found = [[{"pattern": p, "n": n} for p, n in sorted(reader.patterns(t.as_py()).items())] for t in texts]
            yield pa.array(found, pa.list_(pa.struct([("pattern", pa.string()), ("n", pa.int64())])))

    seen = sample.select("toxic", patterns("text").alias("patterns")).groupBy("patterns")
    rows = seen.agg(F.count_if("toxic").alias("bad"), F.count("*").alias("all")).collect()
    stated = Grammar()
    names = sorted({p.pattern for r in rows for p in r.patterns} | set(stated.weights))
    x = np.zeros((len(rows), len(names) + 1))
    for i, r in enumerate(rows):
        for p in r.patterns:
            x[i, names.index(p.pattern)] = repeated(p.n)
    # Fitted are the odds of a text with one pattern alone, so those that the sample says little about stay as stated.
    x[:, -1] = 1 - x.sum(1)
    start = np.array([*(stated.weight(p) + stated.bias for p in names), stated.bias])
    *odds, bias = _regression(x, np.array([r.bad for r in rows]), np.array([r["all"] for r in rows]), start).tolist()
    return Grammar(grammar.stems, {p: o - bias for p, o in zip(names, odds, strict=True)}, bias)


def _regression(x: np.ndarray, bad: np.ndarray, total: np.ndarray, start: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of the columns for the log odds of ``bad`` among ``total``, by Newton's method; a small ridge holds them near ``start``."""
    weights = start.copy()
    for _ in range(100):
        likely = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (bad - total * likely) - ridge * (weights - start)
        step = np.linalg.solve((x.T * (total * likely * (1 - likely))) @ x + ridge * np.eye(len(weights)), slope)
        weights += step / max(1.0, np.abs(step).max())  # at most one unit at a time, so that it can't overshoot
        if np.abs(step).max() < 1e-6:
            break
    return weights


def scores(text: Column, grammar: Grammar) -> Column:
    """The toxicity of each text, from 0 to 1."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader(grammar)
        for texts in batches:
            yield pa.array([reader.score(t.as_py()) for t in texts], pa.float64())

    return score(text)
