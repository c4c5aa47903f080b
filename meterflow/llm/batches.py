"""Passing long texts to Python workers in small parts, so that few of them are held at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def use_small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Let the session send at most ``rows`` rows at a time to Python workers.

    A batch is held whole by the executor and by the worker, and Spark's own
    limit of 10,000 rows is meant for short ones. A lower limit is left as it is.
    """
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= rows:
        spark.conf.set(BATCH_SETTING, str(rows))


def in_parts(texts: pa.Array, rows: int = 200) -> Iterator[list[str | None]]:
    """The texts of a batch, ``rows`` at a time; unused buffers are given back to the system afterwards."""
    for begin in range(0, len(texts), rows):
        yield texts[begin : begin + rows].to_pylist()
    pa.default_memory_pool().release_unused()
