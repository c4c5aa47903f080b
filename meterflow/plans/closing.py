"""Closing a billing month: one invoice line per app, and what the invoices leave out.

Invoices count valid requests without re-delivered copies. Invalid requests are
set aside with the reason, and requests that the collector received but that
never reached the logs are listed as missing. Each of the three tables keeps all
closed months; closing a month again replaces its rows and no others. New rows
are complete before they replace old ones, and a stopped closing can be repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.time import MS_PER_DAY
from meterflow.operators.changes import EPOCH, receipt_log_mismatches
from meterflow.operators.duplicates import contrib_digest
from meterflow.operators.flatten import line_array, line_measures
from meterflow.operators.rules import STRICT, RuleSet
from meterflow.operators.validate import with_failure_reason
from meterflow.schema import RECEIPT_SCHEMA, REQUEST_COLUMNS, REQUEST_SCHEMA
from meterflow.session import materialize
from meterflow.sources.requests import read_requests, refuse_overlap, require_paths

MONTH = T.StructField("month", T.DateType())
INVOICES, QUARANTINED, MISSING = "invoices", "quarantined", "missing"
SCHEMAS = {
    INVOICES: T.StructType(
        [
            T.StructField("app_id", T.LongType()), T.StructField("app_name", T.StringType()), T.StructField("requests", T.LongType()),
            T.StructField("cnt", T.LongType()), T.StructField("ops", T.DoubleType()),
            T.StructField("quarantined", T.LongType()), T.StructField("quarantined_operations", T.LongType()),
            T.StructField("missing", T.LongType()), T.StructField("missing_operations", T.LongType()), MONTH,
        ]
    ),
    QUARANTINED: T.StructType([*REQUEST_SCHEMA.fields, T.StructField("reason", T.StringType()), MONTH]),
    MISSING: T.StructType(
        [
            T.StructField("app_id", T.LongType()), T.StructField("server_time", T.LongType()), T.StructField("request_id", T.StringType()),
            T.StructField("copies", T.LongType()), T.StructField("operations", T.LongType()), MONTH,
        ]
    ),
}


def _within(month: dt.date):
    """Requests of a calendar month (UTC)."""
    following = (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    start, end = ((day - EPOCH).days * MS_PER_DAY for day in (month.replace(day=1), following))
    return F.col("server_time").between(start, end - 1)


def _replace_month(rows: DataFrame, root: str, table: str, month: dt.date) -> None:
    columns = [c for c in SCHEMAS[table].fieldNames() if c != "month"]
    materialize(rows.select(*columns)).write.mode("overwrite").parquet(f"{root}/{table}/month={month.replace(day=1)}")


def checked_requests(requests: DataFrame, rules: RuleSet = STRICT) -> DataFrame:
    """Distinct requests with the ``reason`` why they are invalid and the sums of their ``lines``.

    Copies are found by a digest of their contributions, so only those of invalid requests, which are set aside, are moved and kept.
    """
    measured = with_failure_reason(requests).withColumn("lines", line_measures(line_array(rules))).withColumn("digest", contrib_digest())
    return measured.withColumn("contrib", F.when(F.col("reason").isNotNull(), F.col("contrib"))).distinct().drop("digest")


def close_month(
    spark: SparkSession, month: dt.date, request_paths: Iterable[str] | str, receipt_paths: Iterable[str] | str, apps: DataFrame, root: str,
    rules: RuleSet = STRICT,
) -> None:
    """Invoice every app for the month of ``month`` into the tables under ``root``."""
    requests, receipts = require_paths(request_paths), require_paths(receipt_paths)
    refuse_overlap(root, [*requests, *receipts])
    sent = read_requests(spark, requests).where(_within(month))
    received = spark.read.schema(RECEIPT_SCHEMA).parquet(*receipts).where(_within(month))

    checked = materialize(checked_requests(sent, rules))
    missing = materialize(receipt_log_mismatches(received, sent).where(F.col("found_in") == "receipts"))
    _replace_month(checked.where(F.col("reason").isNotNull()).select(*REQUEST_COLUMNS, "reason"), root, QUARANTINED, month)
    _replace_month(missing, root, MISSING, month)

    app, valid = F.col("customer_id").alias("app_id"), F.col("reason").isNull()
    none, nothing = F.lit(0).cast("bigint"), F.lit(0.0)
    found = checked.select(
        app, valid.cast("bigint").alias("requests"), F.when(valid, F.col("lines.cnt")).otherwise(none).alias("cnt"),
        F.when(valid, F.col("lines.ops")).otherwise(nothing).alias("ops"), (~valid).cast("bigint").alias("quarantined"),
        F.when(valid, none).otherwise(F.coalesce("operations", none)).alias("quarantined_operations"), none.alias("missing"), none.alias("missing_operations"),
    )
    lost = missing.select(
        "app_id", none.alias("requests"), none.alias("cnt"), nothing.alias("ops"), none.alias("quarantined"), none.alias("quarantined_operations"),
        F.lit(1).cast("bigint").alias("missing"), F.coalesce("operations", none).alias("missing_operations"),
    )
    sums = found.unionByName(lost).groupBy("app_id").agg(*(F.sum(c).alias(c) for c in found.columns[1:]))
    _replace_month(sums.join(apps.select("app_id", "app_name"), "app_id", "left"), root, INVOICES, month)


def read_closed(spark: SparkSession, root: str, table: str = INVOICES) -> DataFrame:
    """One of the three tables, with all closed months."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{root}/{table}")
