"""How late requests arrive: the distribution of arrival delays per app, kept up to date while receipts come in.

A request's delay says how many days back its usage belongs, and so how many
days of a usage table late data rewrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.time import utc_day
from meterflow.schema import RECEIPT_SCHEMA
from meterflow.streaming.tables import add_batch, with_batch_column
from meterflow.streaming.usage import _run

LATENCY_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.LongType()),
        T.StructField("days_back", T.IntegerType()),
        T.StructField("requests", T.LongType()),
        T.StructField("operations", T.LongType()),
        T.StructField("min_delay_ms", T.LongType()),
        T.StructField("max_delay_ms", T.LongType()),
    ]
)
TABLE_SCHEMA = with_batch_column(LATENCY_SCHEMA, "days_back")


def arrival_latency(receipts: DataFrame) -> DataFrame:
    """Requests, operations and the range of delays per app and number of days between request and receipt."""
    delay = F.col("received_at") - F.col("server_time")
    days = F.datediff(utc_day(F.col("received_at")), utc_day(F.col("server_time")))
    return receipts.groupBy(F.col("customer_id").alias("app_id"), days.alias("days_back")).agg(
        F.count("*").alias("requests"), F.sum("operations").alias("operations"),
        F.min(delay).alias("min_delay_ms"), F.max(delay).alias("max_delay_ms"),
    )


def start_latency_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the table at ``table_path`` up to date from arriving receipt files.

    Nothing is dropped for lateness, and each batch is counted once, also
    after a stop while the table was being updated.
    """
    reader = spark.readStream.schema(RECEIPT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        add_batch(
            arrival_latency(batch), batch_id, table_path, TABLE_SCHEMA, keys=("app_id", "days_back"), partition="days_back",
            sums=("requests", "operations"), least=("min_delay_ms",), most=("max_delay_ms",),
        )

    writer = (
        reader.parquet(source_dir).writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
        .queryName("arrival_latency")
    )
    return _run(writer, available_now, processing_time)


def read_latency(spark: SparkSession, table_path: str) -> DataFrame:
    """The running distribution."""
    return spark.read.schema(TABLE_SCHEMA).parquet(table_path).select(*LATENCY_SCHEMA.fieldNames())
