"""Restartable day-by-day build, idempotent merge, and the validation split."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from meterflow.operators.reports import strict_daily_usage
from meterflow.plans import incremental, merge, quarantine
from meterflow.sources.requests import read_requests, refuse_overlap


def _rows(df):
    return [tuple(r) for r in df.select("app_id", "date", "kind", "value", "cnt", "ops").collect()]


@pytest.fixture()
def out():
    return os.path.join(tempfile.mkdtemp(prefix="meterflow-plan-"), "table")


@pytest.fixture(scope="module")
def main_path(sf_small):
    return os.path.join(sf_small, "billing_requests.parquet")


@pytest.fixture(scope="module")
def late_path(sf_small):
    return os.path.join(sf_small, "billing_requests_late.parquet")


def test_day_build_resumes_after_stop(spark, out, main_path):
    first = incremental.build_by_day(spark, [main_path], out, stop_after_days=3)
    assert len(first) == 3
    rest = incremental.build_by_day(spark, [main_path], out)
    assert not set(first) & set(rest)
    assert incremental.build_by_day(spark, [main_path], out) == []
    expected = strict_daily_usage(read_requests(spark, [main_path]))
    assert_same_rows(_rows(incremental.read_day_table(spark, out)), _rows(expected))


def test_rebuilding_a_committed_day_replaces_it(spark, out, main_path):
    incremental.build_by_day(spark, [main_path], out)
    table = incremental.read_day_table(spark, out)
    before = _rows(table)
    day = table.select(F.min("date")).first()[0]
    assert incremental.build_by_day(spark, [main_path], out, rebuild=[day]) == [day]
    assert_same_rows(_rows(incremental.read_day_table(spark, out)), before)


def test_merge_equals_both_inputs_and_is_idempotent(spark, out, main_path, late_path):
    merge.write_usage_table(spark, [main_path], out, batch_id="main")
    before = merge.read_usage_table(spark, out)
    late_days = {r.date for r in strict_daily_usage(read_requests(spark, [late_path])).select("date").distinct().collect()}
    untouched = before.where(~F.col("date").isin(list(late_days)))
    untouched_rows = _rows(untouched)

    merge.merge_batch(spark, [late_path], out, batch_id="late")
    expected = _rows(strict_daily_usage(read_requests(spark, [main_path, late_path])))
    assert_same_rows(_rows(merge.read_usage_table(spark, out)), expected)
    after = merge.read_usage_table(spark, out).where(~F.col("date").isin(list(late_days)))
    assert_same_rows(_rows(after), untouched_rows)

    merge.merge_batch(spark, [late_path], out, batch_id="late")
    assert_same_rows(_rows(merge.read_usage_table(spark, out)), expected)


def test_validation_split_adds_up(spark, out, odd_dir):
    path = os.path.join(odd_dir, "billing_requests.parquet")
    quarantine.run_validation(spark, [path], out)
    clean = quarantine.clean_rows(spark, out)
    bad = quarantine.quarantined_rows(spark, out)
    total = read_requests(spark, [path]).count()
    assert clean.count() + bad.count() == total
    assert bad.count() > 0
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert clean.columns == ["request_id", "server_time", "customer_id", "contrib", "operations"]


class Stopped(Exception):
    """Stands for a machine that is lost in the middle of an update."""


def test_day_build_takes_in_new_files(spark, out, main_path, late_path):
    incremental.build_by_day(spark, [main_path], out)
    assert incremental.build_by_day(spark, [main_path, late_path], out)
    expected = _rows(strict_daily_usage(read_requests(spark, [main_path, late_path])))
    assert_same_rows(_rows(incremental.read_day_table(spark, out)), expected)
    assert incremental.build_by_day(spark, [main_path, late_path], out) == []


def test_output_over_input_is_refused_however_it_is_spelled(spark, main_path, monkeypatch):
    folder = tempfile.mkdtemp(prefix="meterflow-in-")
    for inputs, output in (([f"{folder}/*"], f"{folder}/a"), ([f"file://{folder}"], folder), (["s3://b/x"], "s3a://b/x/y")):
        os.makedirs(f"{folder}/a", exist_ok=True)
        with pytest.raises(ValueError, match="overlaps"):
            refuse_overlap(output, inputs)
    relative = os.path.relpath(folder, spark._jvm.java.lang.System.getProperty("user.dir"))
    with pytest.raises(ValueError, match="overlaps"):
        refuse_overlap(folder, [relative])
