"""Erasing the data of deleted apps from tables that are partitioned by day.

Only days that hold rows of erased apps are rewritten. Their remaining rows are
complete in a staging folder before any day is replaced, so a stop loses no
other app's rows, and a repeated run completes a stopped one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.plans.partitions import finish_update, replace_partitions
from meterflow.session import materialize


def deleted_before(apps: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Ids of apps that were deleted before ``cutoff``, an aware time."""
    return apps.where(F.unix_millis("deleted_at") < int(cutoff.timestamp() * 1000)).select("app_id").distinct()


def erase_apps(spark: SparkSession, table_path: str, schema: T.StructType, erased: DataFrame, app: str = "app_id") -> DataFrame:
    """Remove all rows of the ``erased`` apps from the table at ``table_path``; returns the removed rows without nested columns.

    ``app`` names the table's column with the app's id, ``schema`` ends with the partition column ``date``.
    """
    finish_update(spark, table_path, schema, "date")
    table = spark.read.schema(schema).parquet(table_path)
    # Eight bytes per erased app go to every task, so that the table's rows stay where they are read.
    ids = F.broadcast(erased.select(F.col("app_id").alias(app)))
    plain = [f.name for f in schema.fields if not isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))]
    removed = materialize(table.join(ids, app, "left_semi").select(*plain))
    days = [r.date for r in removed.select("date").distinct().collect()]
    if not days:
        return removed
    kept = table.where(F.col("date").isin(days)).join(ids, app, "left_anti")
    left = {r.date for r in kept.select("date").distinct().collect()}
    replace_partitions(kept, table_path, schema, "date", rebalance=False)
    for day in days:  # no row is left to replace the others of such a day
        if day not in left:
            spark.createDataFrame([], T.StructType(schema.fields[:-1])).coalesce(1).write.mode("overwrite").parquet(f"{table_path}/date={day}")
    return removed


def erasure_report(erased: DataFrame, requests: DataFrame, usage: DataFrame) -> DataFrame:
    """Per erased app the rows removed from the request log and from daily usage, and the operations of the former."""
    none = F.lit(0).cast("bigint")
    logged = requests.groupBy(F.col("customer_id").alias("app_id")).agg(F.count("*").alias("requests_erased"), F.sum("operations").alias("operations_erased"))
    used = usage.groupBy("app_id").agg(F.count("*").alias("usage_rows_erased"))
    return erased.join(logged, "app_id", "left").join(used, "app_id", "left").select(
        "app_id", *(F.coalesce(c, none).alias(c) for c in ("requests_erased", "usage_rows_erased", "operations_erased"))
    )
