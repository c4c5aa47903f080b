"""Daily usage of hand-computed requests, and UTC day boundaries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from golden import request_rows
from meterflow.functions.time import local_day, utc_day
from meterflow.operators.flatten import line_array, usage_lines
from meterflow.operators.rules import PERMISSIVE, STRICT
from meterflow.schema import REQUEST_SCHEMA


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(request_rows(), REQUEST_SCHEMA)


@pytest.mark.parametrize("rules", [STRICT, PERMISSIVE], ids=lambda r: r.name)
def test_line_array_equals_exploded_lines(spark, golden, rules):
    exploded = usage_lines(golden, rules).select("app_id", "kind", "value", "cnt", "ops")
    in_place = golden.select(F.col("customer_id").alias("app_id"), F.inline(line_array(rules)))
    assert_same_rows([tuple(r) for r in in_place.collect()], [tuple(r) for r in exploded.collect()])


@pytest.mark.parametrize(
    "ms, zone, day",
    [
        (1704153599999, "UTC", dt.date(2024, 1, 1)),
        (1704153600000, "UTC", dt.date(2024, 1, 2)),
        (1704067200000, "America/Los_Angeles", dt.date(2023, 12, 31)),
        (-1, "UTC", dt.date(1969, 12, 31)),
        (-1000, "UTC", dt.date(1969, 12, 31)),
        (1711846800000, "Europe/Berlin", dt.date(2024, 3, 31)),
        (1704067200000, "Asia/Kathmandu", dt.date(2024, 1, 1)),
    ],
)
def test_day_boundaries(spark, ms, zone, day):
    row = spark.range(1).select(
        utc_day(F.lit(ms).cast("long")).alias("utc"), local_day(F.lit(ms).cast("long"), F.lit(zone)).alias("local")
    ).first()
    assert row.local == day
    if zone == "UTC":
        assert row.utc == day


def test_days_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = spark.range(1).select(
            utc_day(F.lit(1704153599999).cast("long")).alias("utc"),
            local_day(F.lit(1704153599999).cast("long"), F.lit("UTC")).alias("local"),
        ).first()
        assert row.utc == row.local == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
