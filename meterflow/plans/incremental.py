"""Build daily usage one UTC day at a time into a date-partitioned table.

The build survives a stop at any point and takes in new input:

1. Input files that no earlier run has read are aggregated into sums per day
   under ``<output>/_sums``. A small table, ``<output>/_files``, then records
   them under the number of this intake, which commits the step as a whole.
2. Days are built in order, each from its own partition of the sums. Every row
   of the table says in ``intake`` up to which intake its day was built.

A restart skips recorded files and resumes at the first day that is missing or
older than its sums, so late rows reach days that were built before. Folders
starting with ``_`` are ignored by Parquet readers of the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.operators.rules import STRICT, RuleSet
from meterflow.plans.daily_usage import daily_usage_of
from meterflow.schema import DAILY_USAGE_SCHEMA, UNBILLED_FIELDS
from meterflow.sources.requests import read_requests, refuse_overlap, require_paths, write_partitioned

TABLE_SCHEMA = T.StructType(
    [f for f in DAILY_USAGE_SCHEMA.fields if f.name != "date"]
    + [T.StructField("intake", T.IntegerType()), T.StructField("date", T.DateType())]
)
FILES_SCHEMA = "file string, intake int"


def _table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, empty before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _take_in(spark: SparkSession, paths: list[str], output_path: str, rules: RuleSet) -> int:
    """Add the sums of input files not read before; return the number of the last intake."""
    known = _table(spark, f"{output_path}/_files", FILES_SCHEMA)
    there = spark.createDataFrame([(unquote(f),) for f in read_requests(spark, paths).inputFiles()], "file string")
    new = [r.file for r in there.join(known, "file", "left_anti").distinct().collect()]
    intake = known.agg(F.coalesce(F.max("intake"), F.lit(0))).first()[0]
    if not new:
        return intake
    intake += 1
    sums = daily_usage_of(read_requests(spark, new, skip=UNBILLED_FIELDS), rules).withColumn("intake", F.lit(intake))
    write_partitioned(sums.select(*TABLE_SCHEMA.fieldNames()), f"{output_path}/_sums/part={intake}", "date")
    rows = spark.createDataFrame([(f, intake) for f in new], FILES_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(f"{output_path}/_files")
    return intake


def _last_intakes(table: DataFrame) -> dict[dt.date, int]:
    return {r.date: r.intake for r in table.groupBy("date").agg(F.max("intake").alias("intake")).collect()}


def build_by_day(
    spark: SparkSession,
    input_paths: Iterable[str] | str,
    output_path: str,
    rules: RuleSet = STRICT,
    stop_after_days: int | None = None,
    rebuild: Iterable[dt.date] = (),
) -> list[dt.date]:
    """Build or resume the day-partitioned daily usage table; return the days built in this run.

    ``stop_after_days`` ends the run after that many days (a planned stop);
    ``rebuild`` lists committed days to build again, which replaces them.
    """
    paths = require_paths(input_paths)
    refuse_overlap(output_path, paths)
    last = _take_in(spark, paths, output_path, rules)
    parts = [f"{output_path}/_sums/part={i}" for i in range(1, last + 1)]
    sums = reduce(DataFrame.union, [spark.read.schema(TABLE_SCHEMA).parquet(p) for p in parts])
    newest, done = _last_intakes(sums), _last_intakes(_table(spark, output_path, TABLE_SCHEMA))
    redo = set(rebuild)
    built: list[dt.date] = []
    for day in sorted(newest, key=lambda d: (d is not None, d)):
        if done.get(day, 0) >= newest[day] and day not in redo:
            continue
        if stop_after_days is not None and len(built) >= stop_after_days:
            break
        usage = (
            sums.where(F.col("date").eqNullSafe(F.lit(day)))
            .groupBy("app_id", "kind", "value", "date")
            .agg(F.sum("cnt").alias("cnt"), F.sum("ops").alias("ops"), F.lit(last).alias("intake"))
        )
        # A day lost to a stop in the middle of this write is missing afterwards, and is built again.
        write_partitioned(usage.select(*TABLE_SCHEMA.fieldNames()), output_path, "date", replace_all=False, rebalance=False)
        built.append(day)
    return built


def read_day_table(spark: SparkSession, output_path: str) -> DataFrame:
    """The built table in the daily usage column order."""
    table = spark.read.schema(TABLE_SCHEMA).parquet(output_path)
    return table.select(*DAILY_USAGE_SCHEMA.fieldNames())
