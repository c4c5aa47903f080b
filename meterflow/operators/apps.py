"""Reports that combine request traffic with the apps table.

The apps table is a small dimension. Request rows are first reduced per
customer id (strict allocation is summed inside each row from its line array,
so no explode is needed), and only the reduced rows meet the apps table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.time import utc_day
from meterflow.operators.flatten import line_array, line_measures
from meterflow.operators.rules import STRICT


def _per_row_strict(requests: DataFrame) -> DataFrame:
    m = line_measures(line_array(STRICT))
    return requests.select(
        F.col("customer_id").alias("app_id"),
        "server_time",
        "operations",
        m["cnt"].alias("cnt"),
        m["ops"].alias("ops"),
        m["ops_n"].alias("ops_n"),
    )


def app_usage_summary(requests: DataFrame, apps: DataFrame) -> DataFrame:
    """One row per app: request rows, active UTC days, strict occurrences and operations.

    Apps that sent nothing get zeros. Requests are reduced per (app, day)
    first, which also yields the active days, then per app.
    """
    per_day = (
        _per_row_strict(requests)
        .groupBy("app_id", utc_day(F.col("server_time")).alias("date"))
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("cnt").alias("cnt"), F.sum("ops").alias("ops"))
    )
    per_app = per_day.groupBy("app_id").agg(
        F.sum("requests").alias("requests"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("cnt").alias("cnt"),
        F.sum("ops").alias("ops"),
    )
    return apps.select("app_id", "app_name").join(per_app, "app_id", "left").select(
        "app_id",
        "app_name",
        F.coalesce(F.col("requests"), F.lit(0).cast("long")).alias("requests"),
        F.coalesce(F.col("active_days"), F.lit(0)).cast("int").alias("active_days"),
        F.coalesce(F.col("cnt"), F.lit(0).cast("long")).alias("cnt"),
        F.coalesce(F.col("ops"), F.lit(0.0)).alias("ops"),
    )


def orphan_customer_usage(requests: DataFrame, apps: DataFrame) -> DataFrame:
    """Traffic and strict usage of customer ids missing from the apps table.

    The anti join against the small apps table runs map-side once Spark
    broadcasts it; only orphan rows reach the aggregate.
    """
    known = apps.select(F.col("app_id").alias("known_id"))
    orphans = requests.join(known, requests["customer_id"] == known["known_id"], "left_anti")
    return _per_row_strict(orphans).groupBy("app_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("operations").alias("operations"),
        F.sum("cnt").alias("cnt"),
        F.sum(F.when(F.col("ops_n") > 0, F.col("ops"))).alias("ops"),
    )


def app_lifecycle_violations(requests: DataFrame, apps: DataFrame) -> DataFrame:
    """Apps with requests sent before they were created or after they were deleted.

    Times are compared in epoch milliseconds. Requests from unknown apps are
    ignored; a NULL ``deleted_at`` never counts as deleted.
    """
    life = apps.select(
        F.col("app_id"),
        F.unix_millis("created_at").alias("created_ms"),
        F.unix_millis("deleted_at").alias("deleted_ms"),
    )
    joined = requests.select("customer_id", "server_time", "operations").join(
        life, F.col("customer_id") == F.col("app_id"), "inner"
    )
    before = F.col("server_time") < F.col("created_ms")
    after = F.coalesce(F.col("server_time") > F.col("deleted_ms"), F.lit(False))
    flagged = joined.where(before | after)
    return flagged.groupBy("app_id").agg(
        F.count(F.when(before, 1)).alias("before_created"),
        F.count(F.when(after, 1)).alias("after_deleted"),
        F.sum("operations").alias("operations"),
    )
