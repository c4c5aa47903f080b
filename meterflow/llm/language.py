"""Language identification by cross-parsing.

A text is parsed into the longest phrases that occur in a language's reference
words. The language that explains the text with the fewest phrases, weighed by
the bits needed to point into its reference, wins. A suffix automaton of each
reference gives the longest match in time proportional to the match.

Phrases never run across white space. So a reference holds each different word
of the labelled text once, each word of a text is parsed once per worker, and
its phrase counts are then looked up.

Defined results: a text that is null or has no letter is ``und`` with score 0,
and so is every text if there is nothing to learn from. A tie goes to the
language first in alphabetical order. Rows without a language are not learnt from.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import in_parts

UNKNOWN = "und"
CACHED_WORDS = 100_000
LETTERS_AT_ONCE = 320_000
LOW = 2**32 - 1


class SuffixAutomaton:
    """All substrings of a text, one state per set of substrings that end at the same places.

    Most states have a single step, which is kept as one number. Only the others
    have a dictionary, which takes some 200 bytes.
    """

    def __init__(self, letters: np.ndarray) -> None:
        """``letters`` are the text's letters as small numbers."""
        self.single, self.several = array("q", [-1]), {}
        single, several = self.single, self.several
        longest, link, last = array("i", [0]), array("i", [-1]), 0
        for c in letters.tolist():
            new = len(single)
            single.append(-1)
            longest.append(longest[last] + 1)
            link.append(0)
            at, last = last, new
            while at >= 0 and (after := self.step(at, c)) < 0:
                if at in several:
                    several[at][c] = new
                elif single[at] < 0:
                    single[at] = c << 32 | new
                else:
                    several[at] = {single[at] >> 32: single[at] & LOW, c: new}
                at = link[at]
            if at < 0:
                continue
            if longest[after] == longest[at] + 1:
                link[new] = after
                continue
            twin = len(single)
            single.append(single[after])
            if after in several:
                several[twin] = several[after].copy()
            longest.append(longest[at] + 1)
            link.append(link[after])
            link[after] = link[new] = twin
            while at >= 0 and self.step(at, c) == after:
                if at in several:
                    several[at][c] = twin
                else:
                    single[at] = c << 32 | twin
                at = link[at]

    def step(self, state: int, letter: int) -> int:
        """The state after a letter, or -1."""
        if state in self.several:
            return self.several[state].get(letter, -1)
        only = self.single[state]
        return only & LOW if only >> 32 == letter else -1

    def table(self) -> np.ndarray:
        """All steps, one row each: state, letter, next state."""
        single = np.array(self.single)
        several = np.fromiter((x for s, steps in self.several.items() for c, after in steps.items() for x in (s, c, after)), np.int64).reshape(-1, 3)
        single[np.fromiter(self.several, np.int64, len(self.several))] = -1
        states = np.flatnonzero(single >= 0)
        return np.concatenate([np.stack([states, single[states] >> 32, single[states] & LOW], 1), several])


def reference_words(labelled: DataFrame, text: str, lang: str, docs: int = 400) -> dict[str, list[str]]:
    """All different words of each language in a bounded sample of labelled documents.

    About ``docs`` different documents a language are used, chosen by a hash of
    the text; only their words reach the driver.
    """
    some = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("h")
    )
    share = some.groupBy("lang").agg((docs / F.count_distinct("h") * 1_000_000).alias("share"))
    sample = some.join(F.broadcast(share), "lang").where(F.pmod("h", F.lit(1_000_000)) < F.col("share")).dropDuplicates(["lang", "h"])
    split = F.array_distinct(F.split(F.lower(F.regexp_replace("text", r"[^\p{L}\s]+", "")), r"\s+"))
    words = sample.select("lang", F.explode(split).alias("word")).where("word <> ''").distinct()
    found: dict[str, list[str]] = {}
    for row in words.orderBy("lang", "word").collect():
        found.setdefault(row.lang, []).append(row.word)
    return found


class LanguageModel:
    """Phrase counts of words for every language, remembered per worker.

    The steps of all automata are one sorted table, so that all new words of a
    batch are parsed together in all languages, one letter of each at a time.
    """

    def __init__(self, references: dict[str, Sequence[str]]) -> None:
        self.langs = sorted(references)
        texts = [" " + " ".join(references[x]) + " " for x in self.langs]
        self.bits = np.array([math.log2(len(t) + 1) for t in texts])
        # Codes: 0 is no letter and is passed over, 1 a letter of no reference, 2 the space between words.
        letters = sorted(set("".join(texts)) - {" "})
        self.codes = np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.int32, 0x110000)
        self.codes[[ord(c) for c in letters]] = np.arange(3, 3 + len(letters))
        self.width = 3 + len(letters)
        known = self.codes.copy()
        known[ord(" ")] = 2
        keys, after, roots, states = [np.array([np.iinfo(np.int64).max])], [np.array([-1], np.int32)], [], 0
        for text in texts:
            automaton = SuffixAutomaton(known[np.array([text]).view(np.uint32)])
            steps = automaton.table()
            keys.append((steps[:, 0] + states) * self.width + steps[:, 1])
            after.append((steps[:, 2] + states).astype(np.int32))
            roots.append(states)
            states += len(automaton.single)
            del automaton, steps
        self.keys, self.after = np.concatenate(keys), np.concatenate(after)
        order = self.keys.argsort()
        self.keys, self.after = self.keys[order], self.after[order]
        self.roots = np.array(roots, np.int64).reshape(-1, 1)
        self.starts = self._next(self.roots, np.arange(self.width))
        self._forget()

    def _next(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The state after each letter, or -1 where the match can't go on."""
        key = states * self.width + codes
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.after[at], -1)

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.counts = np.zeros((0, len(self.langs)), np.int32)

    def parse(self, words: Sequence[str]) -> np.ndarray:
        """Phrases of each word in each language; none for a word without letters."""
        found = np.zeros((len(words), len(self.langs)), np.int32)
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        while order:
            n = max(1, LETTERS_AT_ONCE // max(1, len(words[order[0]])))
            some, order = order[:n], order[n:]
            codes = self.codes[np.array([words[i] for i in some]).view(np.uint32).reshape(len(some), -1)]
            lengths = np.fromiter((len(words[i]) for i in some), np.int64, len(some))
            found[some] = self._phrases(codes, lengths) * codes.any(1)[:, None]
        return found

    def _phrases(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Phrases of each row between two spaces, the longest words first.

        A phrase is the longest match from where the one before it ended; a letter of no reference is a phrase.
        """
        state = np.repeat(self.starts[:, 2:3], len(codes), 1)
        count = np.zeros(state.shape, np.int32)
        for at in range(codes.shape[1] + 1):
            n = len(codes) if at == codes.shape[1] else int(np.searchsorted(-lengths, -at))
            code = np.full(n, 2) if at == codes.shape[1] else codes[:n, at]
            here, again = state[:, :n], self.starts[:, code]
            step = np.where(code == 0, here, self._next(here, code))
            ends = step < 0
            count[:, :n] += ends
            count[:, :n] += ends & (again < 0) & (here != self.roots)
            state[:, :n] = np.where(ends, np.where(again < 0, self.roots, again), step)
        return (count + (state != self.roots)).T

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text, and how likely it is against the others by the code lengths."""
        if not self.langs:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        phrases = np.zeros((len(texts), len(self.langs)), np.int64)
        split = [(t or "").lower().split() for t in texts]
        if len(self.places) > CACHED_WORDS:
            self._forget()
        if new := list(set().union(*split).difference(self.places)):
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new)), strict=True))
            self.counts = np.concatenate([self.counts, self.parse(new)])
        for i, words in enumerate(split):
            phrases[i] = self.counts[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))].sum(0)
        bits = phrases * self.bits
        best = bits.argmin(1)
        more = np.minimum(bits - bits.min(1, keepdims=True), 1000)
        score = np.where(phrases.any(1), 1 / np.exp2(-more).sum(1), 0.0)
        return [self.langs[b] if s else UNKNOWN for b, s in zip(best.tolist(), score.tolist(), strict=True)], score.tolist()


def predictions(text: Column, references: dict[str, list[str]]) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each text."""
    model = LanguageModel(references)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            langs, scores = [], []
            for some in in_parts(texts):
                found = model.predict(some)
                langs += found[0]
                scores += found[1]
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict(text)


def keep_identified(docs: DataFrame, learn_from: DataFrame, text: str = "text", lang: str = "lang", least: float = 0.5) -> DataFrame:
    """The documents whose language can be told, with ``lang`` filled where it was null."""
    references = reference_words(learn_from, text, lang)
    judged = docs.select(F.struct("*").alias("row"), predictions(F.col(text), references).alias("found"))
    filled = F.col("row").withField(lang, F.coalesce(F.col(f"row.{lang}"), F.col("found.lang")))
    return judged.where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= least)).select(filled.alias("row")).select("row.*")
