"""Unnesting of request records: contributions, values and usage lines.

Two shapes are offered for billed usage lines:

* :func:`usage_lines` explodes contributions, computes each contribution's
  total once (between the two explodes, so it costs O(values) and not
  O(values^2)), drops the values the rule set does not bill while they are
  still in the array, and explodes only the kept values.
* :func:`line_array` builds the same lines as an array per request with
  higher-order functions, without creating rows. Per-request measures such as
  "operations allocated to this request" reduce that array in place, so they
  need no explode and no row identity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.time import utc_day
from meterflow.operators.rules import RuleSet


# Element type of :func:`line_array`.
LINE_ARRAY_TYPE = "array<struct<kind:int,value:string,cnt:bigint,ops:double>>"


def contributions(requests: DataFrame) -> DataFrame:
    """One row per contribution, keeping the request's columns.

    A NULL or empty ``contrib`` gives no row. ``values`` is passed on unchanged.
    """
    c = F.col("c")
    return requests.select(
        "request_id", "server_time", "customer_id", "operations", F.explode("contrib").alias("c")
    ).select(
        "request_id",
        "server_time",
        "customer_id",
        "operations",
        c["type"].alias("action"),
        c["user_index"].alias("user_index"),
        c["actions"].alias("actions"),
        c["values"].alias("values"),
    )


def value_rows(requests: DataFrame) -> DataFrame:
    """One flat row per value, with the request's and the contribution's columns.

    NULL or empty arrays at either level give no row; names and codes are
    copied as they are.
    """
    v = F.col("v")
    return (
        contributions(requests)
        .select(
            "request_id", "server_time", "customer_id", "operations", "action", "user_index", "actions",
            F.explode("values").alias("v"),
        )
        .select(
            "request_id",
            "server_time",
            "customer_id",
            "operations",
            "action",
            "user_index",
            "actions",
            v["type"].alias("kind"),
            v["Value"].alias("value"),
            v["occurrences"].alias("occurrences"),
        )
    )


def usage_lines(requests: DataFrame, rules: RuleSet, carry: tuple[str, ...] = ("server_time",)) -> DataFrame:
    """Billed usage lines: ``app_id, <carry...>, kind, value, cnt, ops``.

    One line per (request row, contribution, value) that ``rules`` keeps;
    repeated request rows give repeated lines. ``cnt`` is the value's
    occurrences as BIGINT and ``ops`` its allocated operations. ``carry`` names
    request-level columns to pass through (computed ones such as a day are
    cheaper per request than per line).
    """
    c = F.col("c")
    carry = tuple(carry)
    contrib = requests.select(
        "customer_id", *carry, "operations", F.explode("contrib").alias("c")
    ).where(rules.keep_contribution(c["type"]))
    kept = contrib.select(
        "customer_id",
        *carry,
        "operations",
        rules.total(c["values"]).alias("total"),
        F.filter(c["values"], lambda v: rules.keep_value(c["type"], c["actions"], v["type"])).alias("kept"),
    )
    v = F.col("v")
    return kept.select("customer_id", *carry, "operations", "total", F.explode("kept").alias("v")).select(
        F.col("customer_id").alias("app_id"),
        *carry,
        v["type"].alias("kind"),
        v["Value"].alias("value"),
        v["occurrences"].cast("long").alias("cnt"),
        rules.allocate(v["occurrences"], F.col("operations"), v["type"], F.col("total")).alias("ops"),
    )


def dated_lines(requests: DataFrame, rules: RuleSet, day: Column | None = None) -> DataFrame:
    """Usage lines ``app_id, server_time, date, kind, value, cnt, ops``.

    ``date`` is the UTC day of ``server_time`` unless another per-request day
    expression is given; it is computed once per request, before expanding.
    """
    day = utc_day(F.col("server_time")) if day is None else day
    return usage_lines(requests.withColumn("date", day), rules, carry=("server_time", "date"))


def line_array(rules: RuleSet, contrib: Column | None = None, operations: Column | None = None) -> Column:
    """The request's billed lines as ``array<struct<kind, value, cnt, ops>>``, built in place.

    Contributions with a NULL ``values`` array are removed first, since a single
    NULL inner array would turn the flattened result into NULL. Each
    contribution's total is materialized once in an intermediate struct.
    """
    contrib = F.col("contrib") if contrib is None else contrib
    operations = F.col("operations") if operations is None else operations
    usable = F.filter(contrib, lambda c: rules.keep_contribution(c["type"]) & c["values"].isNotNull())
    with_total = F.transform(
        usable,
        lambda c: F.struct(
            c["type"].alias("action"),
            c["actions"].alias("actions"),
            rules.total(c["values"]).alias("total"),
            c["values"].alias("values"),
        ),
    )
    per_contribution = F.transform(
        with_total,
        lambda c: F.transform(
            F.filter(c["values"], lambda v: rules.keep_value(c["action"], c["actions"], v["type"])),
            lambda v: F.struct(
                v["type"].alias("kind"),
                v["Value"].alias("value"),
                v["occurrences"].cast("long").alias("cnt"),
                rules.allocate(v["occurrences"], operations, v["type"], c["total"]).alias("ops"),
            ),
        ),
    )
    return F.coalesce(F.flatten(per_contribution), F.array().cast(LINE_ARRAY_TYPE))


def line_measures(lines: Column) -> Column:
    """Reduce a request's line array to NULL-aware sums.

    Returns ``struct<lines, cnt, cnt_n, ops, ops_n>``: the number of lines, the
    sum and count of non-NULL ``cnt``, and the sum and count of non-NULL ``ops``.
    Summing these per group reproduces SQL ``sum`` semantics over the lines
    (skip NULLs; NULL when nothing was summed) without exploding them.
    """
    zero = F.struct(
        F.lit(0).cast("long").alias("lines"), F.lit(0).cast("long").alias("cnt"), F.lit(0).cast("long").alias("cnt_n"), F.lit(0.0).alias("ops"), F.lit(0).cast("long").alias("ops_n")
    )
    return F.aggregate(
        lines,
        zero,
        lambda acc, ln: F.struct(
            (acc["lines"] + 1).alias("lines"),
            (acc["cnt"] + F.coalesce(ln["cnt"], F.lit(0).cast("long"))).alias("cnt"),
            (acc["cnt_n"] + F.when(ln["cnt"].isNotNull(), 1).otherwise(0)).alias("cnt_n"),
            (acc["ops"] + F.coalesce(ln["ops"], F.lit(0.0))).alias("ops"),
            (acc["ops_n"] + F.when(ln["ops"].isNotNull(), 1).otherwise(0)).alias("ops_n"),
        ),
    )
