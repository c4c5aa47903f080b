"""What drove the change of an app's billed operations between two weeks, and what was lost on the way to the logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.time import MS_PER_DAY
from meterflow.operators.ranking import global_row_number
from meterflow.operators.reports import strict_lines

EPOCH = dt.date(1970, 1, 1)


def usage_change_drivers(requests: DataFrame, later_week: dt.date) -> DataFrame:
    """Strict usage per app, kind and name in the seven days from ``later_week`` and the seven before it.

    ``position`` ranks an app's names by the size of their change in
    operations. All rows are put in order together, so an app with very many
    names is ranked by many tasks.
    """
    start = (later_week - EPOCH).days * MS_PER_DAY
    both = requests.where(F.col("server_time").between(start - 7 * MS_PER_DAY, start + 7 * MS_PER_DAY - 1))
    after = F.col("server_time") >= start
    total = lambda when, name, zero: F.coalesce(F.sum(F.when(when, F.col(name))), zero)
    count0, ops0 = F.lit(0).cast("bigint"), F.lit(0.0)
    sums = strict_lines(both).groupBy("app_id", "kind", "value").agg(
        total(~after, "cnt", count0).alias("cnt_before"),
        total(after, "cnt", count0).alias("cnt_after"),
        total(~after, "ops", ops0).alias("ops_before"),
        total(after, "ops", ops0).alias("ops_after"),
    )
    changes = sums.withColumn("change", F.col("ops_after") - F.col("ops_before"))
    order = [F.col("app_id"), F.abs("change").desc(), F.col("kind"), F.col("value")]
    ranked = global_row_number(changes, order, "place")
    first = ranked.groupBy("app_id").agg(F.min("place").alias("first"))
    position = (F.col("place") - F.col("first") + 1).cast("int").alias("position")
    return ranked.join(first, "app_id").select(*changes.columns, position)


def receipt_log_mismatches(receipts: DataFrame, *logs: DataFrame) -> DataFrame:
    """Requests that only the receipts or only the logs hold, by customer, time and id (a NULL id equals a NULL id).

    Both sides are counted in one aggregate, which reduces copies before the shuffle; there is no join.
    """
    columns = ("customer_id", "server_time", "request_id", "operations")
    rows = receipts.select(*columns, F.lit(1).alias("received"))
    for log in logs:
        rows = rows.union(log.select(*columns, F.lit(0).alias("received")))
    found = rows.groupBy(F.col("customer_id").alias("app_id"), "server_time", "request_id").agg(
        F.min("received").alias("least"), F.max("received").alias("most"),
        F.count("*").alias("copies"), F.max("operations").alias("operations"),
    )
    side = F.when(F.col("most") == 1, "receipts").otherwise("logs").alias("found_in")
    return found.where(F.col("least") == F.col("most")).select("app_id", "server_time", "request_id", side, "copies", "operations")
