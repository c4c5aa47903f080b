"""Streaming row-level jobs: drop repeated request ids, route invalid rows to a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterflow.operators.validate import with_failure_reason
from meterflow.schema import REQUEST_COLUMNS, REQUEST_SCHEMA
from meterflow.streaming.usage import _run, request_stream

QUARANTINE_SCHEMA = T.StructType(
    REQUEST_SCHEMA.fields + [T.StructField("reason", T.StringType()), T.StructField("batch_id", T.LongType())]
)
CLEAN_SCHEMA = T.StructType(REQUEST_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])


def start_request_dedup_stream(
    spark: SparkSession,
    source_dir: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Pass each non-NULL request id on once, and every row without an id unchanged.

    The ids already passed on live in the deduplication state, which the
    checkpoint keeps across restarts, so an id emitted before a restart is
    never emitted again. Rows without an id bypass the state. The file sink
    commits each micro-batch exactly once.
    """
    requests = request_stream(spark, source_dir, max_files_per_trigger)
    with_id = requests.where(F.col("request_id").isNotNull()).dropDuplicates(["request_id"])
    without_id = requests.where(F.col("request_id").isNull())
    writer = (
        with_id.unionByName(without_id)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .option("path", output_path)
        .queryName("request_dedup")
    )
    return _run(writer, available_now, processing_time)


def read_deduplicated(spark: SparkSession, output_path: str) -> DataFrame:
    """Rows written by the deduplication stream."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(output_path).select(*REQUEST_COLUMNS)


def start_quarantine_stream(
    spark: SparkSession,
    source_dir: str,
    clean_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Validate arriving rows; write valid rows to a clean sink and failing rows, with a reason, to a quarantine.

    Each
    sink writes the batch into its own ``batch_id=<n>`` partition, replacing
    it: a micro-batch replayed after a failure rewrites the same partitions.
    """
    requests = request_stream(spark, source_dir, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = with_failure_reason(batch)
        clean = checked.where(F.col("reason").isNull()).select(*REQUEST_COLUMNS)
        bad = checked.where(F.col("reason").isNotNull()).select(*REQUEST_COLUMNS, "reason")
        clean.write.mode("overwrite").parquet(f"{clean_path}/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")

    writer = (
        requests.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
        .queryName("request_quarantine")
    )
    return _run(writer, available_now, processing_time)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Failing rows routed by the quarantine stream, with their reason."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).select(*REQUEST_COLUMNS, "reason")


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    """Valid rows routed by the quarantine stream."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(clean_path).select(*REQUEST_COLUMNS)
