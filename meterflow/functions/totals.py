"""Occurrence totals of one contribution, computed inside the row.

Both totals are reductions over the contribution's ``values`` array, done with
``aggregate`` so they never need an explode or a shuffle. They are widened to
BIGINT before adding, since counts above 10^9 occur and 32-bit sums would
overflow. A NULL occurrence makes the total NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

def _zero() -> Column:
    return F.lit(0).cast("long")


# Name under which the absolute total is registered as a SQL function.
OCCURRENCE_TOTAL_FUNCTION = "val_occurrences"


def abs_total(values: Column) -> Column:
    """64-bit sum of ``|occurrences|`` over a values array (NULL for a NULL array)."""
    return F.aggregate(values, _zero(), lambda acc, v: acc + F.abs(v["occurrences"].cast("long")))


def signed_total(values: Column) -> Column:
    """64-bit signed sum of ``occurrences`` over a values array (NULL for a NULL array)."""
    return F.aggregate(values, _zero(), lambda acc, v: acc + v["occurrences"].cast("long"))


def register_occurrence_total(spark: SparkSession, name: str = OCCURRENCE_TOTAL_FUNCTION) -> str:
    """Register the absolute total of an ``array<int>`` of occurrences as a session SQL function.

    The function is a SQL function, so Catalyst inlines it into the plan and it
    runs in generated code like any built-in expression. It returns 0 for a
    NULL or empty array and NULL when any element is NULL.
    """
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(occurrences ARRAY<INT>)
        RETURNS BIGINT
        RETURN IF(occurrences IS NULL, 0L,
                  aggregate(occurrences, 0L, (acc, x) -> acc + abs(CAST(x AS BIGINT))))
        """
    )
    return name
