"""Checks of request rows against the fields the request schema declares required.

Spark drops NOT NULL constraints when it reads files, so a faulty writer's
NULLs reach the jobs. These operators find them in place, with higher-order
functions over the nested arrays: no explode and no shuffle per row, and the
audit is one global aggregate whose partial sums are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.schema import REQUIRED_FIELDS


def _count_in_contrib(pred) -> Column:
    """Number of contributions of the row for which ``pred(c)`` holds (0 for NULL arrays)."""
    return F.coalesce(F.array_size(F.filter("contrib", pred)), F.lit(0).cast("long")).cast("long")


def _count_in_values(pred) -> Column:
    """Number of value elements over all contributions of the row for which ``pred(v)`` holds."""
    return F.coalesce(
        F.aggregate(
            "contrib",
            F.lit(0).cast("long"),
            lambda acc, c: acc + F.coalesce(F.array_size(F.filter(c["values"], pred)), F.lit(0).cast("long")).cast("long"),
        ),
        F.lit(0).cast("long"),
    )


def null_counts(requests: DataFrame) -> dict[str, Column]:
    """Per-row NULL counts of each required field, keyed by the field's dotted name."""
    return {
        "server_time": F.col("server_time").isNull().cast("long"),
        "customer_id": F.col("customer_id").isNull().cast("long"),
        "operations": F.col("operations").isNull().cast("long"),
        "contrib.type": _count_in_contrib(lambda c: c["type"].isNull()),
        "contrib.user_index": _count_in_contrib(lambda c: c["user_index"].isNull()),
        "contrib.actions": _count_in_contrib(lambda c: c["actions"].isNull()),
        "contrib.values.type": _count_in_values(lambda v: v["type"].isNull()),
        "contrib.values.Value": _count_in_values(lambda v: v["Value"].isNull()),
        "contrib.values.occurrences": _count_in_values(lambda v: v["occurrences"].isNull()),
    }


def audit_required_fields(requests: DataFrame) -> DataFrame:
    """NULL counts of the nine required fields: ``field, null_count``, nine rows always.

    Elements of NULL or empty arrays do not exist and are not counted; repeated
    rows count again.
    """
    counts = null_counts(requests)
    aliases = {name: f"f{i}" for i, name in enumerate(REQUIRED_FIELDS)}
    totals = requests.agg(*[F.coalesce(F.sum(counts[n]), F.lit(0).cast("long")).alias(aliases[n]) for n in REQUIRED_FIELDS])
    stack = ", ".join(f"'{n}', {aliases[n]}" for n in REQUIRED_FIELDS)
    return totals.selectExpr(f"stack({len(REQUIRED_FIELDS)}, {stack}) AS (field, null_count)")


def failure_reason(requests: DataFrame) -> Column:
    """The first required field that is NULL in the row (in declared order), else NULL."""
    present = {
        "server_time": F.col("server_time").isNull(),
        "customer_id": F.col("customer_id").isNull(),
        "operations": F.col("operations").isNull(),
        "contrib.type": F.exists("contrib", lambda c: c["type"].isNull()),
        "contrib.user_index": F.exists("contrib", lambda c: c["user_index"].isNull()),
        "contrib.actions": F.exists("contrib", lambda c: c["actions"].isNull()),
        "contrib.values.type": F.exists(
            "contrib", lambda c: F.coalesce(F.exists(c["values"], lambda v: v["type"].isNull()), F.lit(False))
        ),
        "contrib.values.Value": F.exists(
            "contrib", lambda c: F.coalesce(F.exists(c["values"], lambda v: v["Value"].isNull()), F.lit(False))
        ),
        "contrib.values.occurrences": F.exists(
            "contrib",
            lambda c: F.coalesce(F.exists(c["values"], lambda v: v["occurrences"].isNull()), F.lit(False)),
        ),
    }
    reason = F.lit(None).cast("string")
    for name in reversed(REQUIRED_FIELDS):
        reason = F.when(F.coalesce(present[name], F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def with_failure_reason(requests: DataFrame) -> DataFrame:
    """The request rows with a ``reason`` column: the first NULL required field, or NULL if valid."""
    return requests.withColumn("reason", failure_reason(requests))
