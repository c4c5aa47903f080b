"""Positions in a total order without funnelling all rows through one task.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into a
single partition. :func:`global_row_number` instead range-partitions the rows
on the order (Spark samples the keys to balance the ranges), numbers them
within each range, and adds the number of rows in all earlier ranges. The
table of range sizes has one row per partition, so it is small by
construction and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import materialize


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """``df`` with ``name``: the 1-based position of each row in ``order`` (ties must be broken by ``order``)."""
    # Written once: both branches below must see the same ranges, also if one is computed again.
    ranged = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("bigint"))
        .drop("_range", "_local", "_offset")
    )
