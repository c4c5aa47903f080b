"""Repeated deliveries of request rows across the main log and a late delivery.

Two rows are equal when all five columns are equal, nested arrays element by
element, NULL equal to NULL; this is exactly Spark's grouping equality on the
whole row. Every operator here groups equal rows first: the map-side partial
aggregate collapses copies of a row before they are shuffled, so even a single
request copied millions of times never lands whole in one task. Reports that
need no contributions afterwards shuffle a digest in place of the nested array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.time import utc_day
from meterflow.operators.flatten import dated_lines, line_array, line_measures
from meterflow.operators.rules import STRICT
from meterflow.schema import REQUEST_COLUMNS


CONTENT = ("request_id", "server_time", "customer_id", "contrib_digest", "operations")


def contrib_digest() -> Column:
    """32 bytes that are equal for equal contributions only; NULL for NULL.

    JSON with its NULLs written out tells apart all arrays of the declared type.
    """
    return F.unhex(F.sha2(F.to_json("contrib", {"ignoreNullFields": "false"}), 256)).alias("contrib_digest")


def request_digest() -> Column:
    """32 bytes that are equal for equal requests only."""
    return F.unhex(F.sha2(F.to_json(F.struct(*REQUEST_COLUMNS), {"ignoreNullFields": "false"}), 256)).alias("digest")


def _tagged(main: DataFrame, late: DataFrame) -> DataFrame:
    """Both deliveries with ``contrib`` as a digest."""
    kept = [c for c in CONTENT if c != "contrib_digest"]
    return main.select(*kept, contrib_digest(), F.lit(0).alias("is_late")).unionByName(
        late.select(*kept, contrib_digest(), F.lit(1).alias("is_late"))
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row of every set of equal request rows; rows differing in anything all stay."""
    return requests.select(*REQUEST_COLUMNS).distinct()


def duplicate_request_ids(main: DataFrame, late: DataFrame) -> DataFrame:
    """Request ids found in more than one row of both deliveries, and whether the copies agree.

    Rows are reduced to distinct contents per id first; an id is ``identical``
    when it has a single distinct content.
    """
    per_content = (
        _tagged(main, late)
        .where(F.col("request_id").isNotNull())
        .groupBy(*CONTENT)
        .agg(F.count(F.lit(1)).alias("copies"), F.sum("is_late").alias("in_late"))
    )
    per_id = per_content.groupBy("request_id").agg(
        F.sum("copies").alias("copies"),
        F.sum("in_late").cast("long").alias("in_late"),
        F.count_distinct("server_time").alias("distinct_times"),
        (F.count(F.lit(1)) == 1).alias("identical"),
    )
    return per_id.where(F.col("copies") > 1)


def late_arrivals_report(main: DataFrame, late: DataFrame) -> DataFrame:
    """Per app and UTC day of the late delivery: rows, re-deliveries of main rows, new rows.

    ``day_seen`` tells whether the main log has any row for that app and day.
    Whole rows of both deliveries are counted per distinct content first; one
    more aggregate per app and day then yields the late rows, those whose
    content also occurs in the main log, and whether the main log has any
    content on that day. Two shuffles, each input scanned once, no join.
    """
    per_content = _tagged(main, late).groupBy(*CONTENT).agg(
        F.sum("is_late").alias("late_n"), F.min("is_late").alias("min_late")
    )
    in_main = F.col("min_late") == 0
    per_day = per_content.groupBy(
        F.col("customer_id").alias("app_id"), utc_day(F.col("server_time")).alias("date")
    ).agg(
        F.sum("late_n").cast("long").alias("late_rows"),
        F.coalesce(F.sum(F.when(in_main, F.col("late_n"))), F.lit(0)).cast("long").alias("redelivered"),
        F.max(in_main).alias("day_seen"),
    )
    return per_day.where(F.col("late_rows") > 0).select(
        "app_id",
        "date",
        "late_rows",
        "redelivered",
        (F.col("late_rows") - F.col("redelivered")).alias("new_rows"),
        "day_seen",
    )


def request_retry_report(requests: DataFrame) -> DataFrame:
    """Per app and UTC day: retried requests and the strict usage the retries add.

    A retry is a row whose request id (not NULL), customer, contributions and
    operations equal those of a row with an earlier ``server_time``; the
    earliest copy is the original. Rows are first reduced per content and
    time (exact copies collapse map-side), the earliest time per content is
    joined back on the content (adaptive execution splits a hot content
    across tasks), and the retries are summed on their own day: rows, distinct
    ids, strictly billed occurrences and operations.
    """
    m = line_measures(line_array(STRICT))
    content = F.struct("request_id", "customer_id", contrib_digest(), "operations").alias("content")
    per_time = (
        requests.where(F.col("request_id").isNotNull())
        .select(content, "server_time", m.alias("m"))
        .groupBy("content", "server_time")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("m.cnt")).alias("cnt"),
            F.sum(F.col("m.ops")).alias("ops"),
        )
    )
    first = per_time.groupBy("content").agg(F.min("server_time").alias("first_time"))
    retries = per_time.join(first, "content").where(F.col("server_time") > F.col("first_time"))
    return retries.groupBy(
        F.col("content.customer_id").alias("app_id"), utc_day(F.col("server_time")).alias("date")
    ).agg(
        F.sum("rows").alias("retry_rows"),
        F.count_distinct(F.col("content.request_id")).alias("retried_ids"),
        F.sum("cnt").alias("cnt"),
        F.sum("ops").alias("ops"),
    )


def late_usage_delta(main: DataFrame, late: DataFrame) -> DataFrame:
    """How merging a late delivery changes strict daily usage, per group it touches.

    Lines of both deliveries are tagged and summed in one aggregate per
    (app, day, kind, name): the totals before (main log only), after (both)
    and the difference (late rows only). Groups without late lines are left out.
    """
    both = dated_lines(main, STRICT).withColumn("is_late", F.lit(False)).unionByName(
        dated_lines(late, STRICT).withColumn("is_late", F.lit(True))
    )
    is_late = F.col("is_late")
    per_group = both.groupBy("app_id", "date", "kind", "value").agg(
        F.max(is_late).alias("touched"),
        F.sum(F.when(~is_late, F.col("cnt"))).alias("cnt_before"),
        F.sum(F.when(~is_late, F.col("ops"))).alias("ops_before"),
        F.sum("cnt").alias("cnt_after"),
        F.sum("ops").alias("ops_after"),
        F.sum(F.when(is_late, F.col("cnt"))).alias("cnt_delta"),
        F.sum(F.when(is_late, F.col("ops"))).alias("ops_delta"),
    )
    return per_group.where(F.col("touched")).drop("touched")
