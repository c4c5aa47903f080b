"""Jobs that take in one delivery after another, and the names behind a change of usage."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from collections import defaultdict

import pytest

from compare import assert_same_rows
from meterflow import queries
from meterflow.operators.reports import strict_lines
from meterflow.plans import request_log
from meterflow.sources.requests import read_requests


@pytest.fixture()
def out():
    return os.path.join(tempfile.mkdtemp(prefix="meterflow-plan-"), "table")


@pytest.fixture(scope="module")
def deliveries(odd_dir):
    return [os.path.join(odd_dir, f"{t}.parquet") for t in ("billing_requests", "billing_requests_late")]


def test_adding_a_delivery_again_changes_nothing(spark, out, deliveries):
    for path in deliveries:
        request_log.add_delivery(spark, path, out)
    before = request_log.read_log(spark, out).count()
    request_log.add_delivery(spark, deliveries[1], out)
    assert request_log.read_log(spark, out).count() == before == read_requests(spark, deliveries).distinct().count()


def test_a_delivery_rewrites_no_file(spark, out, deliveries):
    files = lambda: set(glob.glob(f"{out}/date=*/*.parquet"))
    request_log.add_delivery(spark, deliveries[0], out)
    before = files()
    request_log.add_delivery(spark, deliveries[1], out)
    assert before < files()
    rows, expected = request_log.read_log(spark, out).drop("date"), read_requests(spark, deliveries).distinct()
    assert rows.exceptAll(expected).isEmpty() and expected.exceptAll(rows).isEmpty()


def test_change_drivers_equal_sums_over_lines(spark, odd_dir, deliveries):
    week = dt.date(2026, 3, 23)
    sums = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for r in strict_lines(read_requests(spark, deliveries[0])).collect():
        if -7 <= (r.date - week).days < 7:
            after = r.date >= week
            sums[r.app_id, r.kind, r.value][after] += r.cnt or 0
            sums[r.app_id, r.kind, r.value][2 + after] += r.ops or 0.0
    got = queries.usage_change_drivers(spark, odd_dir).collect()
    assert_same_rows([tuple(r)[:7] for r in got], [(*k, *v) for k, v in sums.items()])
    places = defaultdict(list)
    for r in got:
        assert r.change == r.ops_after - r.ops_before
        places[r.app_id].append((r.position, -abs(r.change)))
    for found in places.values():
        found.sort()
        assert [p for p, _ in found] == list(range(1, len(found) + 1))
        assert [c for _, c in found] == sorted(c for _, c in found)
