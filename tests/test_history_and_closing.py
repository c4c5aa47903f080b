"""Tables with a history: usage as known on past days, closed months, erased apps, weekly summaries.

All requests that are built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from golden import SERVER_TIME, request_rows
from meterflow import queries
from meterflow.functions.time import MS_PER_DAY
from meterflow.operators import apportion, similar_names
from meterflow.operators.reports import strict_daily_usage, strict_lines
from meterflow.plans import closing, erasure, history, merge, retention
from meterflow.schema import RECEIPT_SCHEMA, REQUEST_SCHEMA
from meterflow.sources.requests import read_requests, read_table, write_partitioned

MARCH, APRIL = dt.date(2026, 3, 1), dt.date(2026, 4, 1)


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="meterflow-history-")


def _paths(folder, *tables):
    return [os.path.join(folder, f"{t}.parquet") for t in tables]


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_history_moves_each_request_once(spark, odd_dir):
    logs, receipts = _paths(odd_dir, "billing_requests", "billing_requests_late"), _paths(odd_dir, "request_receipts")
    found = history.usage_history(read_requests(spark, logs), spark.read.schema(RECEIPT_SCHEMA).parquet(*receipts))
    # Requests, receipts, lines and changes.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 4


def _apportioned_exactly(request):
    """Billed places of a request with their operations, by fractions."""
    weights = {}
    for i, c in enumerate(request.contrib or []):
        values = c["values"] or []
        counts = [v["occurrences"] for v in values]
        total = None if None in counts else sum(map(abs, counts))
        for j, v in enumerate(values):
            billed = {(1, 1): (c["actions"] or 0) > 0, (2, 2): True, (3, 3): total, (3, 4): total}.get((c["type"], v["type"]))
            if billed and v["occurrences"] is not None:
                weights[i, j] = Fraction(abs(v["occurrences"]), total if v["type"] > 2 else 1)
    whole, units = sum(weights.values()), abs(request.operations)
    shares = {at: units * w / whole if whole else Fraction(0) for at, w in weights.items()}
    out = {at: int(s) for at, s in shares.items()}
    left = units - sum(out.values()) if whole else 0
    for at in sorted(shares, key=lambda at: (-round(float(shares[at] % 1), 6), at))[:left]:
        out[at] += 1
    return {at: n if request.operations > 0 else -n for at, n in out.items()}


def test_apportioned_operations_equal_exact_fractions(spark, odd_dir):
    made_up = [
        (None, 0, 1, [{"type": 2, "user_index": 0, "actions": 0, "values": [{"type": 2, "Value": n, "occurrences": o} for n, o in values]}], operations)
        for values, operations in (([("a", 1), ("b", 1), ("c", 1)], 10), ([("a", 1), ("b", 1)], -3), ([("a", 0)], 5), ([("a", 7), ("b", 2_000_000_000)], 10**15))
    ]
    requests = read_requests(spark, _paths(odd_dir, "billing_requests")).union(spark.createDataFrame(made_up, REQUEST_SCHEMA))
    plain = apportion.apportioned_requests(requests)
    for r in plain.collect():
        got = {(i, j): v["ops"] for i, c in enumerate(r.contrib or []) for j, v in enumerate(c["values"] or []) if v["ops"] is not None}
        if abs(r.operations) < 10**9:
            assert got == _apportioned_exactly(r)
        elif any(got.values()):
            assert sum(got.values()) == r.operations
    without = plain.withColumn("contrib", F.transform("contrib", lambda c: c.withField("values", F.transform(c["values"], lambda v: v.dropFields("ops")))))
    assert without.exceptAll(requests).isEmpty() and requests.exceptAll(without).isEmpty()


def _one_edit(a, b):
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])


def test_similar_names_equal_comparing_all_pairs(spark, odd_dir):
    names = ["", "a", "b", "aa", "ab", "ba", "aab", "aba", "age", "Age", "age ", "gae", "é", "é", "👍", "👍👍", "x" * 300, "x" * 301, "x" * 299 + "y", "ñandú", "nandú"]
    rows = [(app, 1, n, i + 1) for app in (1, 2) for i, n in enumerate(names[: 30 // app])]
    expected = [
        (app, 1, a, b, i, j)
        for app in (1, 2) for o, _, a, i in rows if o == app for p, _, b, j in rows if p == app and a.encode() < b.encode() and _one_edit(a, b)
    ]
    got = similar_names.similar_names(spark.createDataFrame(rows, "app_id long, kind int, value string, lines long"))
    assert sorted(_rows(got)) == sorted(expected)

    found, lines = queries.similar_value_names(spark, odd_dir), {}
    for r in strict_lines(read_requests(spark, _paths(odd_dir, "billing_requests"))).where("value is not null").select("app_id", "kind", "value").collect():
        own = lines.setdefault((r.app_id, r.kind), {})
        own[r.value] = own.get(r.value, 0) + 1
    pairs = [
        (*key, a, b, own[a], own[b]) for key, own in lines.items() for a in own for b in own
        if abs(len(a) - len(b)) < 2 and a.encode() < b.encode() and _one_edit(a, b)
    ]
    assert sorted(_rows(found)) == sorted(pairs)


def test_long_similar_names_are_found_wherever_they_differ(spark):
    text = "abcdefghijklmnopqrstuvwxyzñ👍01234567"
    names = {text[:n] for n in range(30, 36)}
    names |= {text[:i] + new + text[j:n] for n in (32, 33, 34) for i in (0, 15, 16, 17, n - 1) for new, j in (("", i + 1), ("_", i), ("_", i + 1))}
    rows = [(1, 1, n, 1) for n in sorted(names)]
    got = similar_names.similar_names(spark.createDataFrame(rows, "app_id long, kind int, value string, lines long"))
    pairs = [(1, 1, a, b, 1, 1) for a in names for b in names if a.encode() < b.encode() and _one_edit(a, b)]
    assert sorted(_rows(got)) == sorted(pairs)


def test_similar_names_shuffle_a_small_index_once(spark):
    rows = [(1, 1, c * 300, 1) for c in "abc"] + [(1, 1, "c" * 301, 1), (1, 1, "ab", 1)]
    names = spark.createDataFrame(rows, "app_id long, kind int, value string, lines long")
    found = similar_names.similar_names(names)
    assert len(found.collect()) == 1
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Generate explode") == 1
    # "ab" and the two alike, each whole and without each of its characters.
    index = similar_names.name_index(names.withColumn("name", F.xxhash64("app_id", "kind", "value")))
    assert index.count() == 3 + 301 + 302


def test_large_summaries_stay_within_their_error(spark, root):
    """Two weeks of 60,000 made-up names each, half of them in common."""
    value = lambda i: F.struct(F.lit(2).alias("type"), F.concat(F.lit("state "), i.cast("string")).alias("Value"), F.lit(1).alias("occurrences"))
    contrib = F.array(F.struct(F.lit(2).alias("type"), F.lit(0).alias("user_index"), F.lit(0).alias("actions"), F.array(value(F.col("id"))).alias("values")))
    week = lambda ids, start: ids.select(
        F.lit("r").alias("request_id"), F.lit(start).cast("long").alias("server_time"), F.lit(7).cast("long").alias("customer_id"), contrib.alias("contrib"), F.lit(1).cast("long").alias("operations")
    )
    for n, ids in enumerate((spark.range(60_000), spark.range(30_000, 90_000))):
        week(ids, SERVER_TIME + 7 * n * MS_PER_DAY).write.parquet(f"{root}/{n}")
        for _ in range(1 + n):  # the second delivery arrives twice
            retention.add_delivery(spark, f"{root}/{n}", f"{root}/summaries")
    summaries = retention.read_summaries(spark, f"{root}/summaries")
    assert summaries.agg(F.max(F.length("names"))).first()[0] < 2**18
    (r,) = retention.retention(summaries).collect()
    assert max(abs(x - 30_000) for x in (r.kept, r.dropped, r.added)) < 0.05 * 90_000


def test_closing_a_month_again_leaves_other_months(spark, odd_dir, root):
    apps, receipts = read_table(spark, odd_dir, "apps"), _paths(odd_dir, "request_receipts")
    logs = _paths(odd_dir, "billing_requests", "billing_requests_late")
    close = lambda month, paths: closing.close_month(spark, month, paths, receipts, apps, f"{root}/closed")
    invoices = lambda month: _rows(closing.read_closed(spark, f"{root}/closed").where(F.col("month") == F.lit(month)).drop("month"))
    close(MARCH, logs[:1])
    close(dt.date(2026, 2, 1), logs)
    february, incomplete = invoices(dt.date(2026, 2, 1)), invoices(MARCH)
    close(dt.date(2026, 3, 31), logs)
    assert_same_rows(invoices(dt.date(2026, 2, 1)), february)
    assert_same_rows(invoices(MARCH), _rows(queries.close_billing_month(spark, odd_dir)))
    assert len(invoices(MARCH)) >= len(incomplete)
    quarantined = closing.read_closed(spark, f"{root}/closed", closing.QUARANTINED)
    assert quarantined.where("reason is null").isEmpty()
    sums = closing.read_closed(spark, f"{root}/closed").agg(F.sum("quarantined"), F.sum("missing")).first()
    assert tuple(sums) == (quarantined.count(), closing.read_closed(spark, f"{root}/closed", closing.MISSING).count())


def test_no_file_holds_an_erased_app(spark, root):
    """App 1 to 3 have a day of their own; app 4 shares the first day with app 1."""
    request = request_rows()[2]
    rows = [(None, SERVER_TIME + day * MS_PER_DAY, app, request[3], 5) for app, day in ((1, 0), (2, 1), (3, 2), (4, 0))]
    table = f"{root}/usage"
    usage = strict_daily_usage(spark.createDataFrame(rows, REQUEST_SCHEMA)).select(*merge.USAGE_COLUMNS)
    write_partitioned(usage, table, "date")
    untouched = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table}/date=2024-01-03/*.parquet")}
    erased = spark.createDataFrame([(1,), (2,), (9,)], "app_id long")
    removed = erasure.erase_apps(spark, table, merge.USAGE_TABLE_SCHEMA, erased)
    assert sorted(r.app_id for r in removed.collect()) == [1, 2]
    files = glob.glob(f"{table}/**/*.parquet", recursive=True)
    assert {r.app_id for f in files if "_note" not in f and "_staged" not in f and "_moved_in" not in f for r in spark.read.parquet(f).collect()} == {3, 4}
    assert untouched and untouched == {f: os.stat(f).st_mtime_ns for f in untouched}
    assert erasure.erase_apps(spark, table, merge.USAGE_TABLE_SCHEMA, erased).isEmpty()
    assert_same_rows(_rows(spark.read.schema(merge.USAGE_TABLE_SCHEMA).parquet(table)), _rows(usage.where("app_id > 2")))


def test_erasing_leaves_rows_where_they_are_read(spark, root, monkeypatch):
    rows = [(app, 1, "a", 1, 1.0, day) for app in (1, 2, 3) for day in (MARCH, APRIL)]
    write_partitioned(spark.createDataFrame(rows, merge.USAGE_TABLE_SCHEMA), f"{root}/usage", "date")
    erased, hints = spark.createDataFrame([(1,)], "app_id long"), []
    hint = type(erased).hint
    monkeypatch.setattr(type(erased), "hint", lambda df, name, *more: hints.append(name) or hint(df, name, *more))
    erasure.erase_apps(spark, f"{root}/usage", merge.USAGE_TABLE_SCHEMA, erased)
    assert "rebalance" not in hints
    assert sorted(_rows(spark.read.schema(merge.USAGE_TABLE_SCHEMA).parquet(f"{root}/usage"))) == sorted(r for r in rows if r[0] != 1)


def test_only_invalid_requests_keep_their_contributions(spark, odd_dir):
    requests = read_requests(spark, _paths(odd_dir, "billing_requests", "billing_requests_late"))
    checked = closing.checked_requests(requests)
    assert checked.count() == requests.distinct().count()
    assert checked.where("reason is null and contrib is not null").isEmpty()
