"""One request log from many deliveries, partitioned by UTC day and without re-delivered copies.

A delivery adds files to the days it touches and rewrites none. Only requests that
the log doesn't hold yet are added, so adding a delivery again changes nothing,
and completes one that was stopped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.time import utc_day
from meterflow.operators.duplicates import request_digest
from meterflow.plans.partitions import finish_update, touched_rows
from meterflow.schema import REQUEST_COLUMNS, REQUEST_SCHEMA
from meterflow.sources.requests import read_requests, refuse_overlap, require_paths

LOG_SCHEMA = T.StructType([*REQUEST_SCHEMA.fields, T.StructField("date", T.DateType())])
SLICES = 32  # of a day, so that a busy day is spread over tasks


def _distinct_by_day(requests: DataFrame) -> DataFrame:
    """One row of every set of equal requests, in tasks that hold few days each.

    Rows move once: copies have the same day and slice, so they are found where the day's files are written,
    by sorting digests, which leaves the rows in the order that writing by day needs.
    """
    sliced = requests.withColumn("slice", F.pmod(F.xxhash64(*REQUEST_COLUMNS), F.lit(SLICES))).repartition("date", "slice")
    return sliced.withColumn("digest", request_digest()).dropDuplicates(["date", "slice", "digest"]).select(*requests.columns)


def add_delivery(spark: SparkSession, input_paths: Iterable[str] | str, table_path: str) -> None:
    """Add request files to the log at ``table_path``, which the first delivery creates."""
    paths = require_paths(input_paths)
    refuse_overlap(table_path, paths)
    finish_update(spark, table_path, LOG_SCHEMA, "date")
    dated = read_requests(spark, paths).withColumn("date", utc_day(F.col("server_time")))
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(table_path)
    except AnalysisException:
        new = dated
    else:
        held = touched_rows(log, dated, "date").select(request_digest())
        new = dated.withColumn("digest", request_digest()).join(held, "digest", "left_anti").drop("digest")
    _distinct_by_day(new).write.mode("append").partitionBy("date").parquet(table_path)


def read_log(spark: SparkSession, table_path: str) -> DataFrame:
    """The requests and their ``date``; a filter on it reads only those days."""
    return spark.read.schema(LOG_SCHEMA).parquet(table_path)
