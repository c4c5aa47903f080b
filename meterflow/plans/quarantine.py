"""Validate request rows and set failing rows aside with a reason.

One pass over the input writes both tables: every row gets a status
(``clean`` or ``quarantine``) and the rows are written partitioned by it, so
the input is read once. The clean table is ``<output>/status=clean`` and the
quarantine table ``<output>/status=quarantine``; the quarantine rows keep all
input columns and add ``reason``, the first required field found NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.operators.validate import with_failure_reason
from meterflow.schema import REQUEST_COLUMNS, REQUEST_SCHEMA
from meterflow.sources.requests import read_requests, refuse_overlap, require_paths, write_partitioned

CLEAN, QUARANTINE = "clean", "quarantine"

VALIDATED_SCHEMA = T.StructType(
    REQUEST_SCHEMA.fields
    + [T.StructField("reason", T.StringType()), T.StructField("status", T.StringType())]
)


def run_validation(spark: SparkSession, input_paths: Iterable[str] | str, output_path: str) -> str:
    """Split the input into a clean and a quarantine table under ``output_path`` (replaced)."""
    paths = require_paths(input_paths)
    refuse_overlap(output_path, paths)
    checked = with_failure_reason(read_requests(spark, paths))
    status = F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    # Two statuses, so each task writes two files at most and no row needs to be shuffled.
    write_partitioned(checked.withColumn("status", status), output_path, "status", rebalance=False)
    return output_path


def _part(spark: SparkSession, output_path: str, status: str) -> DataFrame:
    table = spark.read.schema(VALIDATED_SCHEMA).option("basePath", output_path).parquet(output_path)
    return table.where(F.col("status") == status)


def clean_rows(spark: SparkSession, output_path: str) -> DataFrame:
    """The clean table: valid rows with the request columns only."""
    return _part(spark, output_path, CLEAN).select(*REQUEST_COLUMNS)


def quarantined_rows(spark: SparkSession, output_path: str) -> DataFrame:
    """The quarantine table: failing rows with the request columns and ``reason``."""
    return _part(spark, output_path, QUARANTINE).select(*REQUEST_COLUMNS, "reason")
