"""Which names apps keep using, from one summary per app and week.

A summary is a theta sketch of the (kind, name) pairs an app was billed for in
a week. Its size is bounded however many names there are, and sketches can be
intersected and subtracted, so any two weeks are compared without the request
log. Adding a delivery unites sketches like sets: doing it twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.time import utc_day
from meterflow.operators.flatten import usage_lines
from meterflow.operators.rules import STRICT, RuleSet
from meterflow.plans.partitions import finish_update, replace_partitions, touched_rows
from meterflow.schema import UNBILLED_FIELDS
from meterflow.session import materialize
from meterflow.sources.requests import read_requests, refuse_overlap, require_paths

#: log2 of the entries a sketch keeps. Fewer names than that are counted exactly; beyond, the standard error is
#: about 0.8 % of the names of both weeks. A sketch takes 128 KiB at most.
LG_ENTRIES = 14
SUMMARY_SCHEMA = T.StructType(
    [T.StructField("app_id", T.LongType()), T.StructField("names", T.BinaryType()), T.StructField("week", T.DateType())]
)


def weekly_names(requests: DataFrame, rules: RuleSet = STRICT) -> DataFrame:
    """A sketch of each app's names per week, which begins on Monday (UTC). NULL names are left out."""
    weekly = requests.withColumn("week", F.trunc(utc_day(F.col("server_time")), "week").cast("date"))
    lines = usage_lines(weekly, rules, carry=("week",)).where(F.col("value").isNotNull())
    name = F.concat_ws(":", F.col("kind").cast("string"), "value")
    return lines.groupBy("app_id", "week").agg(F.theta_sketch_agg(name, F.lit(LG_ENTRIES)).alias("names"))


def add_delivery(spark: SparkSession, input_paths: Iterable[str] | str, table_path: str, rules: RuleSet = STRICT) -> None:
    """Add request files to the summaries at ``table_path``; only weeks that they touch are rewritten."""
    paths = require_paths(input_paths)
    refuse_overlap(table_path, paths)
    finish_update(spark, table_path, SUMMARY_SCHEMA, "week")
    new = materialize(weekly_names(read_requests(spark, paths, skip=UNBILLED_FIELDS), rules))
    if new.isEmpty():
        return
    try:
        new = touched_rows(read_summaries(spark, table_path), new, "week").unionByName(new)
    except AnalysisException:  # nothing written yet
        pass
    united = new.groupBy("app_id", "week").agg(F.theta_union_agg("names", F.lit(LG_ENTRIES)).alias("names"))
    replace_partitions(united, table_path, SUMMARY_SCHEMA, "week")


def read_summaries(spark: SparkSession, table_path: str) -> DataFrame:
    """One sketch per app and week."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(table_path)


def retention(summaries: DataFrame) -> DataFrame:
    """Names ``kept``, ``dropped`` and ``added`` between any two weeks of an app, the earlier week first."""
    a, b = (summaries.select("app_id", F.col("week").alias(f"week_{x}"), F.col("names").alias(x)) for x in "ab")
    size = F.theta_sketch_estimate
    return a.join(b, "app_id").where(F.col("week_a") < F.col("week_b")).select(
        "app_id", "week_a", "week_b",
        size(F.theta_intersection("a", "b")).alias("kept"),
        size(F.theta_difference("a", "b")).alias("dropped"),
        size(F.theta_difference("b", "a")).alias("added"),
    )
