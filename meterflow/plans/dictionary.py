"""Short, lasting numbers for billed names, so that usage tables need not repeat them.

Each extension numbers only the names that are new and writes them as one
partition; earlier entries are never rewritten. An extension that was stopped
is finished by the next one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.operators.flatten import usage_lines
from meterflow.operators.ranking import global_row_number
from meterflow.operators.rules import STRICT, RuleSet
from meterflow.plans.partitions import finish_update, replace_partitions
from meterflow.schema import UNBILLED_FIELDS
from meterflow.session import materialize
from meterflow.sources.requests import read_requests, refuse_overlap, require_paths

DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("value_id", T.LongType()),
        T.StructField("extension", T.IntegerType()),
    ]
)


def read_dictionary(spark: SparkSession, table_path: str) -> DataFrame:
    """``kind, value, value_id`` and the number of the ``extension`` that added the name, from 1."""
    return spark.read.schema(DICTIONARY_SCHEMA).parquet(table_path)


def _same_name(a: DataFrame, b: DataFrame):
    return a["kind"].eqNullSafe(b["kind"]) & a["value"].eqNullSafe(b["value"])


def extend_dictionary(spark: SparkSession, input_paths: Iterable[str] | str, table_path: str, rules: RuleSet = STRICT) -> None:
    """Number the names billed in the input that have no number yet."""
    paths = require_paths(input_paths)
    refuse_overlap(table_path, paths)
    finish_update(spark, table_path, DICTIONARY_SCHEMA, "extension")
    names = usage_lines(read_requests(spark, paths, skip=UNBILLED_FIELDS), rules).select("kind", "value").distinct()
    try:
        known = read_dictionary(spark, table_path)
    except AnalysisException:
        known = spark.createDataFrame([], DICTIONARY_SCHEMA)
    last = known.agg(F.coalesce(F.max("value_id"), F.lit(0)).alias("id"), F.coalesce(F.max("extension"), F.lit(0)).alias("extension")).first()
    new = materialize(names.join(known, _same_name(names, known), "left_anti"))
    if new.isEmpty():
        return
    numbered = global_row_number(new, [F.col("kind"), F.col("value")], "place").select(
        "kind", "value", (F.col("place") + F.lit(last.id)).cast("bigint").alias("value_id"), F.lit(last.extension + 1).alias("extension")
    )
    replace_partitions(numbered, table_path, DICTIONARY_SCHEMA, "extension")


def with_value_ids(usage: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Daily usage with ``value_id`` in place of ``kind`` and ``value``."""
    return usage.join(dictionary, _same_name(usage, dictionary)).select("app_id", "date", "value_id", "cnt", "ops")
