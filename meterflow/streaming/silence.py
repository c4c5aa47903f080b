"""Apps that stopped sending requests, found while requests arrive.

The table holds each app's active spans: stretches of requests without a pause
longer than the limit. An app is silent between its spans, and after the last
one once the log as a whole has moved on for longer than the limit. So a
silence shows while it lasts, without a further request of that app.

Spans are joined like sets: adding the same requests again changes nothing, and
a late request shortens, splits or closes the silence it falls into, whenever
it arrives. The table stays small, since a span or a pause takes at least the limit.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.time import MS_PER_DAY, floor_ms
from meterflow.plans.partitions import finish_update, replace_partitions, touched_rows
from meterflow.session import materialize
from meterflow.streaming.usage import _run, request_stream

BUCKETS = 32
SPAN_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.LongType()),
        T.StructField("active_from", T.LongType()),
        T.StructField("active_until", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def short_spans(requests: DataFrame, pause_ms: int) -> DataFrame:
    """First and last request per app and stretch of ``pause_ms``.

    Requests of one stretch are never a pause apart, so nothing else of them
    matters; even the busiest app leaves each task with a few rows.
    """
    return requests.groupBy(F.col("customer_id").alias("app_id"), floor_ms(F.col("server_time"), pause_ms).alias("stretch")).agg(
        F.min("server_time").alias("active_from"), F.max("server_time").alias("active_until")
    ).drop("stretch")


def join_spans(spans: DataFrame, pause_ms: int) -> DataFrame:
    """Spans of an app that overlap or lie no more than ``pause_ms`` apart become one."""
    in_order = Window.partitionBy("app_id").orderBy("active_from", "active_until")
    before = F.max("active_until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("active_from") - before > pause_ms, F.lit(True))
    marked = spans.withColumn("begins", begins.cast("int"))
    numbered = marked.withColumn("span", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("app_id", "span").agg(
        F.min("active_from").alias("active_from"), F.max("active_until").alias("active_until")
    ).drop("span")


def silences(spans: DataFrame, pause_ms: int) -> DataFrame:
    """``app_id, silent_from, silent_until``; the end is NULL while a silence lasts."""
    following = F.lead("active_from").over(Window.partitionBy("app_id").orderBy("active_from"))
    latest = spans.agg(F.max("active_until").alias("latest"))
    return (
        spans.select("app_id", F.col("active_until").alias("silent_from"), following.alias("silent_until"))
        .join(F.broadcast(latest))
        .where(F.col("silent_until").isNotNull() | (F.col("latest") - F.col("silent_from") > pause_ms))
        .drop("latest")
    )


def add_requests(requests: DataFrame, table_path: str, pause_ms: int) -> None:
    """Add requests to the table of active spans, which the first ones create."""
    spark = requests.sparkSession
    finish_update(spark, table_path, SPAN_SCHEMA, "bucket")
    bucket = F.pmod(F.xxhash64("app_id"), F.lit(BUCKETS)).cast("int").alias("bucket")
    new = materialize(short_spans(requests, pause_ms).select("*", bucket))
    if new.isEmpty():
        return
    try:
        table = spark.read.schema(SPAN_SCHEMA).parquet(table_path)
        new = touched_rows(table, new, "bucket").unionByName(new)
    except AnalysisException:  # nothing written yet
        pass
    joined = join_spans(new, pause_ms).select("*", bucket)
    replace_partitions(joined, table_path, SPAN_SCHEMA, "bucket")


def start_silence_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    pause_ms: int = MS_PER_DAY,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the active spans at ``table_path`` up to date from arriving request files.

    A table must always be updated and read with the same ``pause_ms``, the longest normal pause.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        add_requests(batch, table_path, pause_ms)

    writer = (
        request_stream(spark, source_dir, max_files_per_trigger)
        .select("customer_id", "server_time")
        .writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
        .queryName("silent_apps")
    )
    return _run(writer, available_now, processing_time)


def read_silences(spark: SparkSession, table_path: str, pause_ms: int = MS_PER_DAY) -> DataFrame:
    """All silences known so far, from the table alone."""
    return silences(spark.read.schema(SPAN_SCHEMA).parquet(table_path), pause_ms)
