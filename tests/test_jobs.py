"""Job-level behaviour of the daily usage batch jobs: paths, overwrite, file counts."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from golden import request_rows
from meterflow.schema import DAILY_USAGE_SCHEMA, REQUEST_SCHEMA
from meterflow.sources.requests import paths_overlap


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="meterflow-job-")


@pytest.fixture()
def inputs(spark, workdir):
    rows = request_rows()
    first, second = os.path.join(workdir, "in", "a"), os.path.join(workdir, "in", "b")
    spark.createDataFrame(rows[:9], REQUEST_SCHEMA).write.parquet(first)
    spark.createDataFrame(rows[9:], REQUEST_SCHEMA).write.parquet(second)
    return first, second


def _rows(spark, path):
    return [tuple(r) for r in spark.read.schema(DAILY_USAGE_SCHEMA).parquet(path).collect()]


def _parts(path):
    return glob.glob(os.path.join(path, "part-*"))


def test_paths_overlap_rules():
    assert paths_overlap("/a/b", "/a/b/")
    assert paths_overlap("file:/a/b", "/a/b/c")
    assert paths_overlap("s3a://bucket/x", "s3a://bucket/x/y")
    assert not paths_overlap("/a/b", "/a/bc")
    assert not paths_overlap("s3a://one/x", "s3a://two/x")
