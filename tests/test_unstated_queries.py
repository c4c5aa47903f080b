"""Queries without a SQL statement, checked against brute-force Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import zoneinfo
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from meterflow import queries
from meterflow.functions.time import iana_zone_names
from meterflow.operators.names import normal_name
from meterflow.operators.reports import strict_lines
from meterflow.sources.requests import read_requests


@pytest.fixture(scope="module")
def lines(spark, sf_medium):
    requests = read_requests(spark, [os.path.join(sf_medium, "billing_requests.parquet")])
    return strict_lines(requests).collect()


def test_distinct_names_estimates_within_bounds(spark, sf_medium, lines):
    exact = defaultdict(set)
    for ln in lines:
        if ln.value is not None:
            exact[(ln.app_id, ln.date)].add((ln.kind, ln.value))
    got = {(r.app_id, r.date): r.names_est for r in queries.approx_distinct_names_per_app_day(spark, sf_medium).collect()}
    assert set(got) == set(exact)
    errors = []
    for key, names in exact.items():
        n, est = len(names), got[key]
        if n <= 10:
            assert est == n, (key, n, est)
        assert abs(est - n) <= 0.1 * n, (key, n, est)
        errors.append(abs(est - n) / n)
    assert sum(errors) / len(errors) < 0.03


def test_request_ops_quantiles_within_rank_error(spark, sf_medium):
    rows = spark.read.parquet(os.path.join(sf_medium, "billing_requests.parquet")).select("customer_id", "operations").collect()
    per_app = defaultdict(list)
    for r in rows:
        per_app[r.customer_id].append(r.operations)
    result = queries.approx_request_ops_quantiles(spark, sf_medium).collect()
    assert {r.app_id for r in result} == set(per_app)
    for r in result:
        ops = sorted(per_app[r.app_id])
        n = len(ops)
        assert r.requests == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert est in ops
            # With ties a value covers a range of ranks: from one past the rows
            # below it to the rows at or below it.
            low = sum(1 for x in ops if x < est) + 1
            high = sum(1 for x in ops if x <= est)
            target, slack = math.ceil(q * n), 0.01 * n + 1
            assert low - slack <= target <= high + slack, (r.app_id, q, low, high, n)


def test_frequent_names_thresholds(spark, sf_medium, lines):
    per_kind = Counter(ln.kind for ln in lines)
    per_name = Counter((ln.kind, ln.value) for ln in lines if ln.value is not None)
    got = {(r.kind, r.value): r.lines_est for r in queries.approx_frequent_value_names(spark, sf_medium).collect()}
    for (kind, value), f in per_name.items():
        n = per_kind[kind]
        if f >= 0.01 * n:
            assert (kind, value) in got
        if f < 0.005 * n:
            assert (kind, value) not in got
    for (kind, value), est in got.items():
        assert abs(est - per_name[(kind, value)]) <= 0.001 * per_kind[kind]


def _sum(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) if xs else None


def test_local_day_usage_matches_python_zones(spark, sf_medium, lines):
    valid = iana_zone_names()
    zones = {}
    for a in spark.read.parquet(os.path.join(sf_medium, "apps.parquet")).select("app_id", "timezone").collect():
        zones[a.app_id] = a.timezone if a.timezone in valid else "UTC"
    groups = defaultdict(list)
    for ln in lines:
        zone = zoneinfo.ZoneInfo(zones.get(ln.app_id, "UTC"))
        day = dt.datetime.fromtimestamp(ln.server_time / 1000, tz=dt.timezone.utc).astimezone(zone).date()
        groups[(ln.app_id, day, ln.kind, ln.value)].append((ln.cnt, ln.ops))
    expected = [(*k, _sum([c for c, _ in v]), _sum([o for _, o in v])) for k, v in groups.items()]
    got = [tuple(r) for r in queries.daily_usage_local_day(spark, sf_medium).collect()]
    assert_same_rows(got, expected)


def test_zone_validation_is_exact(spark):
    from meterflow.functions.time import valid_zone_or_utc

    # Made-up zone names for the test, next to real ones.
    names = ["Europe/Berlin", "Europe/Berlin ", "utc", "UTC", "PST", "GMT+3", "", None, "Mars/Olympus", "Asia/Kathmandu"]
    df = spark.createDataFrame([(n,) for n in names], "tz string")
    got = [r.z for r in df.select(valid_zone_or_utc(F.col("tz")).alias("z")).collect()]
    assert got == ["Europe/Berlin", "UTC", "UTC", "UTC", "UTC", "UTC", "UTC", "UTC", "UTC", "Asia/Kathmandu"]


def test_normalized_names_match_python(spark, sf_medium, lines):
    groups = defaultdict(list)
    for ln in lines:
        groups[(ln.app_id, ln.date, ln.kind, normal_name(ln.value))].append((ln.cnt, ln.ops))
    expected = [(*k, _sum([c for c, _ in v]), _sum([o for _, o in v])) for k, v in groups.items()]
    got = [tuple(r) for r in queries.daily_usage_normalized_names(spark, sf_medium).collect()]
    assert_same_rows(got, expected)


def test_name_variants_match_python(spark, sf_medium):
    values = (
        queries.explode_values(spark, sf_medium)
        .where(F.col("kind").isin(1, 2, 3, 4) & F.col("value").isNotNull())
        .select("kind", "value")
        .collect()
    )
    raw = defaultdict(set)
    elements = Counter()
    for v in values:
        key = (v.kind, normal_name(v.value))
        raw[key].add(v.value)
        elements[key] += 1
    expected = [(k[0], k[1], len(names), elements[k]) for k, names in raw.items() if len(names) >= 2]
    got = [tuple(r) for r in queries.value_name_variants(spark, sf_medium).collect()]
    assert_same_rows(got, expected)


def test_normal_name_rules():
    # Made-up names for the test: composed/decomposed accents, odd white space, full-width letters.
    assert normal_name("  Café ") == "café"
    assert normal_name(" LEVEL_Up　") == "level_up"
    assert normal_name("Ｆｕｌｌ") == "ｆｕｌｌ"
    assert normal_name("inner  space") == "inner  space"
    assert normal_name(None) is None


def test_every_accepted_zone_converts(spark):
    from meterflow.functions.time import local_day, valid_zone_or_utc

    names = sorted(iana_zone_names())
    df = spark.createDataFrame([(n,) for n in names], "tz string")
    days = df.select(local_day(F.lit(1772323200000).cast("long"), valid_zone_or_utc(F.col("tz"))).alias("d")).collect()
    assert len(days) == len(names) and all(r.d is not None for r in days)


def test_local_month_invoice_matches_python_zones(spark, sf_medium, lines):
    valid = iana_zone_names()
    apps = spark.read.parquet(os.path.join(sf_medium, "apps.parquet")).select("app_id", "timezone", "app_name").collect()
    zones = {a.app_id: (a.timezone if a.timezone in valid else "UTC") for a in apps}
    names = {a.app_id: a.app_name for a in apps}
    groups = defaultdict(list)
    for ln in lines:
        zone = zoneinfo.ZoneInfo(zones.get(ln.app_id, "UTC"))
        day = dt.datetime.fromtimestamp(ln.server_time / 1000, tz=dt.timezone.utc).astimezone(zone).date()
        groups[(ln.app_id, day.replace(day=1), names.get(ln.app_id))].append((ln.cnt, ln.ops))
    expected = [(*k, _sum([c for c, _ in v]), _sum([o for _, o in v])) for k, v in groups.items()]
    got = [tuple(r) for r in queries.monthly_invoice_local_month(spark, sf_medium).collect()]
    assert_same_rows(got, expected)
