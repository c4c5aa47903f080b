"""Merge a late delivery into an existing daily usage table.

The table is partitioned by ``date``. Merging a batch rewrites only the dates
the batch touches: the batch's daily usage is added to the existing groups of
those dates (NULL-aware sums, as if both inputs had been aggregated together),
and the result replaces those date partitions through dynamic partition
overwrite. Dates the batch does not touch are neither read nor rewritten.

Each row carries ``merged_batches``, the batch ids applied to its date
partition, written in the same files as the data. A date that already holds
the batch id is skipped, so applying the same batch again changes nothing,
and a merge stopped half way can be rerun: dates already replaced are skipped
and the rest are merged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.operators.rules import STRICT, RuleSet
from meterflow.plans.daily_usage import daily_usage_of
from meterflow.plans.partitions import finish_update, replace_partitions, touched_rows
from meterflow.schema import DAILY_USAGE_KEYS, DAILY_USAGE_SCHEMA, UNBILLED_FIELDS
from meterflow.sources.requests import read_requests, refuse_overlap, require_paths, write_partitioned

USAGE_TABLE_SCHEMA = T.StructType(
    [f for f in DAILY_USAGE_SCHEMA.fields if f.name != "date"] + [T.StructField("date", T.DateType())]
)
USAGE_COLUMNS = USAGE_TABLE_SCHEMA.fieldNames()
TABLE_SCHEMA = T.StructType(
    [f for f in DAILY_USAGE_SCHEMA.fields if f.name != "date"]
    + [T.StructField("merged_batches", T.ArrayType(T.StringType())), T.StructField("date", T.DateType())]
)


def write_usage_table(
    spark: SparkSession, input_paths: Iterable[str] | str, table_path: str, batch_id: str, rules: RuleSet = STRICT
) -> str:
    """Write the daily usage of the first batch as a new date-partitioned table (replacing it)."""
    paths = require_paths(input_paths)
    refuse_overlap(table_path, paths)
    usage = daily_usage_of(read_requests(spark, paths, skip=UNBILLED_FIELDS), rules)
    usage = usage.withColumn("merged_batches", F.array(F.lit(batch_id)))
    write_partitioned(usage.select(*TABLE_SCHEMA.fieldNames()), table_path, "date")
    return table_path


def merge_batch(
    spark: SparkSession, input_paths: Iterable[str] | str, table_path: str, batch_id: str, rules: RuleSet = STRICT
) -> None:
    """Upsert the daily usage of a batch into the table, keyed by app, date, kind and name.

    The batch's daily usage is written once to ``<table>/_merge_batch`` (the
    input is scanned once, and every later step reads the small aggregated
    table). A merge that was stopped while it replaced partitions is finished first.
    """
    paths = require_paths(input_paths)
    refuse_overlap(table_path, paths)
    finish_update(spark, table_path, TABLE_SCHEMA, "date")
    batch_path = f"{table_path}/_merge_batch"
    batch_usage = daily_usage_of(read_requests(spark, paths, skip=UNBILLED_FIELDS), rules)
    write_partitioned(batch_usage.select(*USAGE_COLUMNS), batch_path, "date")
    batch = spark.read.schema(USAGE_TABLE_SCHEMA).parquet(batch_path)
    existing = touched_rows(spark.read.schema(TABLE_SCHEMA).parquet(table_path), batch, "date")
    applied = existing.where(F.array_contains("merged_batches", batch_id)).select("date").distinct()
    existing = existing.join(applied, "date", "left_anti")
    batch = batch.join(applied, "date", "left_anti")

    ledger = existing.groupBy("date").agg(F.array_distinct(F.flatten(F.collect_set("merged_batches"))).alias("before"))
    merged = (
        existing.select(*DAILY_USAGE_KEYS, "cnt", "ops")
        .unionByName(batch.select(*DAILY_USAGE_KEYS, "cnt", "ops"))
        .groupBy(*DAILY_USAGE_KEYS)
        .agg(F.sum("cnt").alias("cnt"), F.sum("ops").alias("ops"))
        .join(ledger, "date", "left")
        .withColumn(
            "merged_batches",
            F.array_union(F.coalesce(F.col("before"), F.array().cast("array<string>")), F.array(F.lit(batch_id))),
        )
    )
    replace_partitions(merged, table_path, TABLE_SCHEMA, "date")


def read_usage_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged table in the daily usage column order."""
    return spark.read.schema(TABLE_SCHEMA).parquet(table_path).select(*DAILY_USAGE_SCHEMA.fieldNames())
