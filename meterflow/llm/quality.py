"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one ``failed_bits`` number per document, where bit ``i`` is set if rule
``i`` failed. Policies are then cheap: a policy is a version name and the set
of rules that reject a document, so a new policy, or a study of what each rule
costs, reads the ledger and never the texts.

Everything here is built-in Spark SQL and works inside one row, so there is no
shuffle and a very long text costs only its own row.

Defined results: a null text counts as an empty one (all measurements 0, and
it fails ``too_few_words``). Repeated rows are judged alike, each on its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """``fails`` is a SQL condition over the measurements. A rule's place in the tuple is its bit."""

    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    """A version of the filter: a document is rejected if it fails any of ``rejects``."""

    version: str
    rejects: tuple[str, ...]


# Append new rules at the end, so that stored ledgers keep their meaning.
RULES = (
    Rule("too_few_words", "n_words < 20"),
    Rule("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    Rule("symbol_heavy", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "n_lines >= 4 AND 2 * n_dup_lines > n_lines"),
    Rule("shouting", "2 * n_upper > word_chars"),
    Rule("few_distinct_words", "n_words < 400 AND 3 * n_distinct_words < n_words"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
)
BASE = Policy("base", ("too_few_words", "repeated_words"))
STANDARD = Policy("standard", tuple(r.name for r in RULES))


def mask_of(rejects: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The bits of the named rules; an unknown name is an error."""
    bit = {r.name: 1 << i for i, r in enumerate(rules)}
    return sum(bit[name] for name in set(rejects))


def rejected(policy: Policy, rules: Sequence[Rule] = RULES, bits: str = "failed_bits") -> Column:
    """True where a ledger row fails a rule of the policy."""
    return F.col(bits).bitwiseAND(F.lit(mask_of(policy.rejects, rules)).cast("bigint")) != 0


def _joined_neighbours(hashes: str, width: int) -> Column:
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + width)))


def _covered_words(positions: Column) -> Column:
    """Words covered by windows that start at these sorted positions."""
    start = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        positions,
        start,
        lambda acc, p: F.struct((acc["total"] + F.least(F.lit(WINDOW), p - acc["last"])).alias("total"), p.alias("last")),
        lambda acc: acc["total"],
    )


def ledger(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: ``row`` (all its columns), the measurements and ``failed_bits``.

    The document's columns stay inside ``row``, so their names can't clash.
    A window of eight words counts as repeated if another window of the same
    text has the same 64-bit hash.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    parts = docs.select(
        F.struct("*").alias("row"),
        F.array_remove(F.split(body, BLANKS), "").alias("words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.regexp_count(body, F.lit(r"\p{Lu}")).cast("bigint").alias("n_upper"),
    )
    measured = parts.select(
        "row",
        "n_symbols",
        "n_upper",
        F.size("words").cast("bigint").alias("n_words"),
        F.size(F.array_distinct("words")).cast("bigint").alias("n_distinct_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("windows"),
    )
    # Hashes of one word, then of 2, 4 and 8 words: each step joins two neighbours of the step before.
    for width in (1, 2, 4):
        measured = measured.withColumn("windows", _joined_neighbours("windows", width))
    measured = measured.withColumn("windows", F.slice("windows", 1, F.greatest(F.lit(0), F.size("windows") - (WINDOW - 1))))
    # Only texts with a repeated window are sorted; most have none.
    ordered = measured.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    same = lambda w, i: (F.get("ordered", i - 1)["h"] == w["h"]) | (F.get("ordered", i + 1)["h"] == w["h"])
    counted = ordered.withColumn(
        "n_repeat_words",
        F.when(F.col("ordered").isNull(), F.lit(0))
        .otherwise(_covered_words(F.sort_array(F.transform(F.filter("ordered", same), lambda w: w["i"]))))
        .cast("bigint"),
    ).drop("windows", "ordered")
    bits = [F.when(F.expr(r.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, r in enumerate(rules)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    # A row number times zero changes no bit, but keeps Spark from moving a filter on the bits below the
    # steps above. It would put them into one expression there, computed anew for every word.
    return counted.withColumn("failed_bits", failed.bitwiseOR(F.monotonically_increasing_id() * 0))


def keep(docs: DataFrame, policy: Policy = STANDARD, text: str = "text") -> DataFrame:
    """The documents that pass the policy, with their own columns."""
    return ledger(docs, text).where(~rejected(policy)).select("row.*")


def ablation(judged: DataFrame, policies: Sequence[Policy], rules: Sequence[Rule] = RULES) -> DataFrame:
    """What each rule does within each policy, from the ledger alone.

    One row per policy and rule: ``failed`` documents, and those ``rejected_only_here``,
    which the policy would keep without this rule. Rows are first counted per bit
    pattern, of which there are at most two to the number of rules.
    """
    patterns = judged.groupBy("failed_bits").agg(F.count("*").alias("n"))
    cases = F.array(*[
        F.struct(
            F.lit(p.version).alias("policy"),
            F.lit(name).alias("rule"),
            F.lit(mask_of([name], rules)).cast("bigint").alias("bit"),
            F.lit(mask_of(p.rejects, rules)).cast("bigint").alias("mask"),
        )
        for p in policies
        for name in p.rejects
    ])
    each = patterns.select("failed_bits", "n", F.explode(cases).alias("c")).select("failed_bits", "n", "c.*")
    count = lambda hit: F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias
    failed = F.col("failed_bits").bitwiseAND(F.col("mask"))
    return each.groupBy("policy", "rule").agg(
        count(failed.bitwiseAND(F.col("bit")) != 0)("failed"),
        count(failed == F.col("bit"))("rejected_only_here"),
    )
