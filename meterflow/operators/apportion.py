"""Splitting each request's operations over its billed values in whole numbers.

Shares by weight are fractions, and rounding each on its own would bill more or
less than the request was charged. By the method of largest remainders, every
value gets its share rounded down, and the units left over go to the largest
fractions. Everything happens inside the request's row: there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.rules import STRICT, is_split_kind

#: Fractions that agree to so many decimals count as equal.
DECIMALS = 6


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once; as a plain expression it would be computed anew for every array element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _weight(action: Column, actions: Column, total: Column, v: Column) -> Column:
    """A billed value's part in its request's operations; NULL for values that aren't billed."""
    size = F.abs(v["occurrences"].cast("double"))
    weight = F.when(is_split_kind(v["type"]), F.try_divide(size, total)).otherwise(size)
    return F.when(STRICT.keep_contribution(action) & STRICT.keep_value(action, actions, v["type"]), weight)


def _weights(contrib: Column) -> Column:
    """The weight of every value of a request, in order."""
    return F.flatten(
        F.transform(
            F.filter(contrib, lambda c: c["values"].isNotNull()),
            lambda c: _bound(STRICT.total(c["values"]), lambda total: F.transform(c["values"], lambda v: _weight(c["type"], c["actions"], total, v))),
        )
    )


def largest_remainders(weights: Column, units: Column) -> Column:
    """``units`` split by weight in whole numbers that add up to it; NULL where the weight is NULL, 0 if all weights are 0.

    Negative units are split like positive ones, then negated. Among equal fractions the first comes first.
    """
    zero = F.lit(0).cast("bigint")
    size = F.abs(units)

    def split(whole: Column) -> Column:
        share = lambda w: F.try_divide(size.cast("double") * w, whole)
        parts = F.transform(weights, lambda w, i: _bound(share(w), lambda s: F.struct(
            F.round(F.floor(s) - s, DECIMALS).alias("rest"), i.alias("at"), F.floor(s).alias("units"),
        )))
        return _bound(F.array_sort(F.filter(parts, lambda p: p["units"].isNotNull())), hand_out)

    def hand_out(parts: Column) -> Column:
        """The parts are in order of their fractions, largest first."""
        left = size - F.aggregate(parts, zero, lambda sum_, p: sum_ + p["units"])
        # Rounding of very large shares can leave more units than parts, or less than none: then all parts get some.
        count = F.size(parts).cast("bigint")
        each = lambda n: F.struct(F.floor(n / count).cast("bigint").alias("all"), F.pmod(n, count).alias("first"))
        return _bound(_bound(left, each), lambda more: F.transform(parts, lambda p, i: F.struct(
            p["at"].alias("at"), (p["units"] + more["all"] + F.when(i < more["first"], 1).otherwise(0)).alias("units"),
        )))

    def in_place(parts: Column) -> Column:
        """Back to the order of the weights, with NULL between the parts."""
        others = F.filter(F.transform(weights, lambda w, i: F.when(w.isNull(), F.struct(i.alias("at"), F.lit(None).cast("bigint").alias("units")))), lambda p: p.isNotNull())
        return F.transform(F.array_sort(F.concat(parts, others)), lambda p: p["units"] * F.signum(units.cast("double")).cast("bigint"))

    whole = F.aggregate(weights, F.lit(0.0), lambda sum_, w: sum_ + F.coalesce(w, F.lit(0.0)))
    unweighted = F.transform(weights, lambda w: F.when(w.isNotNull(), zero))
    return _bound(whole, lambda all_: F.when(all_ > 0, in_place(split(all_))).otherwise(unweighted))


def apportioned_requests(requests: DataFrame) -> DataFrame:
    """The requests as they are, with ``ops`` as a last field of every value: its part of the operations, NULL if not billed."""
    weighted = requests.withColumn("w", _weights(F.col("contrib")))
    # Each contribution's values begin where those before it end.
    begins = F.aggregate(
        "contrib", F.array(F.lit(0)), lambda ends, c: F.array_append(ends, F.element_at(ends, -1) + F.coalesce(F.array_size(c["values"]), F.lit(0))),
    )

    def with_ops(both: Column) -> Column:
        return F.transform("contrib", lambda c, i: F.struct(
            c["type"].alias("type"), c["user_index"].alias("user_index"), c["actions"].alias("actions"),
            F.when(c["values"].isNotNull(), F.zip_with(
                c["values"], F.slice(both["ops"], F.get(both["begins"], i) + 1, F.array_size(c["values"])),
                lambda v, ops: F.struct(v["type"].alias("type"), v["Value"].alias("Value"), v["occurrences"].alias("occurrences"), ops.alias("ops")),
            )).alias("values"),
        ))

    both = F.struct(_bound(F.col("w"), lambda w: largest_remainders(w, F.col("operations"))).alias("ops"), begins.alias("begins"))
    contrib = F.when(F.col("contrib").isNotNull(), _bound(both, with_ops))
    return weighted.select("request_id", "server_time", "customer_id", contrib.alias("contrib"), "operations")
