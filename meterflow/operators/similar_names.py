"""Names of an app that differ by a single character, as misspelt events, states and attributes do.

Comparing all names with each other grows with the square of their number.
Instead, each name is indexed by what is left of it without one character:

* Names of equal length that differ in one character leave the same rest when
  that character is taken out, at the same place.
* A name with one character more leaves the shorter name.

So only names that are one edit apart meet, however many names an app has. The
index holds 64-bit hashes instead of text and is shuffled once, to be joined
with itself; the pairs found are compared as text at the end.

A long name has as many rests as characters. It is indexed only if it shares
half of its text with another name: one edit leaves one half as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.flatten import usage_lines
from meterflow.operators.rules import STRICT, RuleSet
from meterflow.session import materialize

GROUP = ("app_id", "kind")
LONG_NAME = 32


def _fixed_width(value: Column) -> Column:
    """A text as four bytes per character, so that places in it are found without reading it from the start."""
    return F.encode(value, "UTF-32")


def _without(data: Column, at: Column) -> Column:
    """A text of fixed width without its character number ``at``, counted from 1; the whole text for 0."""
    return F.concat(F.substring(data, F.lit(1), 4 * at - 4), F.substring(data, 4 * at + 1, F.length(data)))


def one_edit_apart(a: Column, b: Column) -> Column:
    """True if inserting, deleting or replacing one character turns one text into the other."""
    short, long = F.when(F.length(a) <= F.length(b), a).otherwise(b), F.when(F.length(a) <= F.length(b), b).otherwise(a)
    more = F.length(long) - F.length(short)
    # What follows the first difference must agree, without the differing character.
    same = F.aggregate(
        F.sequence(F.lit(1), F.length(long)), F.lit(0),
        lambda found, i: F.when((found == i - 1) & (F.substring(short, i, F.lit(1)) == F.substring(long, i, F.lit(1))), i).otherwise(found),
    )
    rest = F.substring(long, same + 2, F.length(long)) == F.substring(short, same + 2 - more, F.length(long))
    return (a != b) & more.between(0, 1) & rest


def _sharing_half(names: DataFrame) -> DataFrame:
    """Long names that may be one edit away from another: the longer one's first or last half is also in the shorter one."""
    size = F.length("value")
    halves = []
    for longer in (size, size + 1):
        first = F.floor(longer / 2).cast("int")
        halves += [
            F.xxhash64(*GROUP, longer, F.lit("first"), F.substring("value", F.lit(1), first)),
            F.xxhash64(*GROUP, longer, F.lit("last"), F.substring("value", size - (longer - first) + 1, longer - first)),
        ]
    found = names.where(size >= LONG_NAME).select("name", F.explode(F.array(*halves)).alias("half"))
    shared = found.groupBy("half").agg(F.min("name").alias("least"), F.max("name").alias("most")).where("least < most")
    return names.where(size > LONG_NAME).join(found.join(shared, "half", "left_semi"), "name", "left_semi")


def name_index(names: DataFrame) -> DataFrame:
    """Each name's hash with those of the whole name (``at`` 0) and of what is left without each character.

    Long names without another that shares half of their text are left out.
    """
    indexed = names.where(F.length("value") <= LONG_NAME).unionByName(materialize(_sharing_half(names)))
    places = F.explode(F.sequence(F.lit(0), F.length("value"))).alias("at")
    return indexed.select(*GROUP, "name", _fixed_width(F.col("value")).alias("data"), places).select(
        "name", "at", F.xxhash64(*GROUP, _without(F.col("data"), F.col("at"))).alias("rest")
    )


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of names one edit apart: ``app_id, kind, value_a, value_b, lines_a, lines_b``, in code point order.

    ``names`` has one row per ``app_id``, ``kind`` and ``value``, with its number of ``lines``.
    """
    names = materialize(names.select(*GROUP, "value", "lines", F.xxhash64(*GROUP, "value").alias("name")))
    # One table under two aliases is shuffled once. It is far larger than Spark estimates, so it must not be broadcast.
    rests = name_index(names)
    replaced = (F.col("a.at") == F.col("b.at")) & (F.col("a.name") < F.col("b.name"))
    deleted = (F.col("a.at") > 0) & (F.col("b.at") == 0)
    meet = rests.alias("a").join(rests.hint("merge").alias("b"), (F.col("a.rest") == F.col("b.rest")) & (replaced | deleted))
    pairs = meet.select(F.col("a.name").alias("one"), F.col("b.name").alias("other")).distinct()
    both = pairs.join(names.alias("a"), F.col("one") == F.col("a.name")).join(
        names.alias("b"), (F.col("other") == F.col("b.name")) & (F.col("a.app_id") == F.col("b.app_id")) & (F.col("a.kind") == F.col("b.kind"))
    )
    both = both.select("a.app_id", "a.kind", *[F.col(f"{x}.{c}").alias(f"{c}_{x}") for c in ("value", "lines") for x in "ab"])
    first = F.col("value_a") < F.col("value_b")
    order = lambda column, x, y: F.when(first, F.col(f"{column}_{x}")).otherwise(F.col(f"{column}_{y}")).alias(f"{column}_{x}")
    found = both.where(one_edit_apart(F.col("value_a"), F.col("value_b")))
    return found.select(*GROUP, order("value", "a", "b"), order("value", "b", "a"), order("lines", "a", "b"), order("lines", "b", "a"))


def similar_value_names(requests: DataFrame, rules: RuleSet = STRICT) -> DataFrame:
    """Similar names among the billed names of each app and kind; NULL names are left out."""
    lines = usage_lines(requests, rules, carry=()).where(F.col("value").isNotNull())
    return similar_names(lines.groupBy(*GROUP, "value").agg(F.count("*").alias("lines")))
