"""Approximate answers with bounded error for very wide input.

The sketches are mergeable aggregate buffers, so Spark builds them per map
task and merges them after the shuffle: memory per group is fixed by the
sketch size, not by the group's row count, and a hot app costs no more than
any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.reports import strict_lines
from meterflow.session import materialize

# log2 of the HLL sketch's bucket count: about 0.8% relative standard error.
HLL_LG_K = 14
# Accuracy parameter of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_names_per_app_day(requests: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct (kind, name) pairs of strict lines per app and UTC day.

    Uses HyperLogLog sketches (``hll_sketch_agg``), whose sparse list mode is
    exact for small counts. NULL names are ignored. The pair is hashed to one
    64-bit key first.
    """
    key = F.xxhash64(F.col("kind"), F.col("value"))
    return (
        strict_lines(requests)
        .where(F.col("value").isNotNull())
        .groupBy("app_id", "date")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).alias("names_est"))
    )


def approx_request_ops_quantiles(requests: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per app: exact request rows and approximate p50, p90, p99 of operations per request."""
    q = F.percentile_approx("operations", [0.5, 0.9, 0.99], accuracy)
    per_app = requests.groupBy(F.col("customer_id").alias("app_id")).agg(
        F.count(F.lit(1)).alias("requests"), q.alias("q")
    )
    return per_app.select(
        "app_id", "requests", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def frequent_value_names(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Per kind, the names carried by at least ``share`` of the kind's strict lines, with line counts.

    Lines are counted per (kind, name) with a map-side-combined aggregate. The
    per-kind totals are summed from those counts (at most four rows, since
    strict lines only have the four known kinds) and broadcast back; the
    per-name counts are written once to the checkpoint folder so both
    branches read them instead of rescanning the input. The counts reported
    are exact, which is within any error bound.
    """
    per_name = materialize(strict_lines(requests).groupBy("kind", "value").agg(F.count(F.lit(1)).alias("lines")))
    kind_totals = per_name.groupBy("kind").agg(F.sum("lines").alias("kind_lines"))
    return (
        per_name.join(F.broadcast(kind_totals), "kind")
        .where(F.col("value").isNotNull() & (F.col("lines") >= F.col("kind_lines") * share))
        .select("kind", "value", F.col("lines").alias("lines_est"))
    )
