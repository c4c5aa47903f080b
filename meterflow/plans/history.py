"""Daily usage with all its past states, so that an invoice can be explained by what was known on the day it was made.

Usage has two time axes: the day it belongs to, and the day the request behind
it was received. Late requests change days that were billed before. The history
table keeps one row per usage group and day on which the group changed, valid
until the next change.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.time import utc_day
from meterflow.operators.duplicates import contrib_digest
from meterflow.operators.flatten import usage_lines
from meterflow.operators.rules import STRICT, RuleSet
from meterflow.schema import DAILY_USAGE_KEYS, DAILY_USAGE_SCHEMA, RECEIPT_SCHEMA, REQUEST_COLUMNS
from meterflow.sources.requests import read_requests, refuse_overlap, require_paths, write_partitioned

HISTORY_SCHEMA = T.StructType(
    [
        *(f for f in DAILY_USAGE_SCHEMA.fields if f.name in ("app_id", "kind", "value")),
        T.StructField("known_from", T.DateType()),
        T.StructField("known_until", T.DateType()),
        *(f for f in DAILY_USAGE_SCHEMA.fields if f.name in ("cnt", "ops")),
        T.StructField("date", T.DateType()),
    ]
)
SLICES = 32  # of a day, so that a busy day is spread over tasks
COLUMNS = (*DAILY_USAGE_KEYS, "known_from", "known_until", "cnt", "ops")


def with_day_known(requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """Distinct requests with ``known_from``, the UTC day of their first receipt, or of the request itself if it has none.

    A receipt belongs to the requests with its customer, time and id; a NULL id equals a NULL id. Copies of a
    request share these three, so requests are moved once, both to find copies and to meet their receipts.
    """
    same = F.struct("customer_id", "server_time", "request_id").alias("same")  # structs are equal where both have a NULL
    first = receipts.groupBy(same).agg(F.min("received_at").alias("_received"))
    once = requests.select(same, "contrib", "operations").repartition("same").withColumn("digest", contrib_digest())
    once = once.dropDuplicates(["same", "digest", "operations"])
    known = utc_day(F.coalesce("_received", "server_time")).alias("known_from")
    return once.join(first, "same", "left").select("same.*", "contrib", "operations", known).select(*REQUEST_COLUMNS, "known_from")


def usage_history(requests: DataFrame, receipts: DataFrame, rules: RuleSet = STRICT) -> DataFrame:
    """Every state of daily usage, from requests of which re-delivered copies count once."""
    known = with_day_known(requests, receipts).withColumn("date", utc_day(F.col("server_time")))
    changes = usage_lines(known, rules, carry=("date", "known_from")).groupBy(*DAILY_USAGE_KEYS, "known_from").agg(
        F.sum("cnt").alias("cnt"), F.sum("ops").alias("ops")
    )
    # All changes of a group are in one slice of its day, and each task writes the files of the slices it holds.
    changes = changes.withColumn("slice", F.pmod(F.xxhash64(*DAILY_USAGE_KEYS), F.lit(SLICES))).repartition("date", "slice")
    # A group has no more rows here than days on which it changed.
    in_order = Window.partitionBy("date", "slice", "app_id", "kind", "value").orderBy("known_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        *DAILY_USAGE_KEYS, "known_from", F.lead("known_from").over(in_order).alias("known_until"),
        F.sum("cnt").over(so_far).alias("cnt"), F.sum("ops").over(so_far).alias("ops"),
    )


def write_history(
    spark: SparkSession, request_paths: Iterable[str] | str, receipt_paths: Iterable[str] | str, table_path: str, rules: RuleSet = STRICT
) -> str:
    """Write the history of daily usage, partitioned by usage day (replacing the table)."""
    requests, receipts = require_paths(request_paths), require_paths(receipt_paths)
    refuse_overlap(table_path, [*requests, *receipts])
    received = spark.read.schema(RECEIPT_SCHEMA).parquet(*receipts)
    history = usage_history(read_requests(spark, requests), received, rules)
    write_partitioned(history.select(*HISTORY_SCHEMA.fieldNames()), table_path, "date", rebalance=False)
    return table_path


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    """All states of all usage groups."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(table_path).select(*COLUMNS)


def usage_known_on(history: DataFrame, day: dt.date) -> DataFrame:
    """Daily usage as it was known at the end of ``day``."""
    valid = (F.col("known_from") <= F.lit(day)) & (F.col("known_until").isNull() | (F.col("known_until") > F.lit(day)))
    return history.where(valid).select(*DAILY_USAGE_SCHEMA.fieldNames())
