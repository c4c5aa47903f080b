"""Streaming jobs: a restart neither loses nor double counts input, and sinks hold running results."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from golden import request_rows
from meterflow.schema import REQUEST_SCHEMA
from meterflow.streaming import silence
from meterflow.streaming import requests as request_streams


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="meterflow-stream-")


def _arrive(spark, rows, landing):
    spark.createDataFrame(rows, REQUEST_SCHEMA).write.mode("append").parquet(landing)


def _usage_rows(df):
    return [tuple(r) for r in df.select("app_id", "date", "kind", "value", "cnt", "ops").collect()]


def test_dedup_stream_emits_each_id_once_across_restarts(spark, root):
    rows = request_rows()
    with_ids = [(f"id-{i % 5}",) + r[1:] for i, r in enumerate(rows)]
    no_ids = rows[:3]
    landing, out, checkpoint = (os.path.join(root, p) for p in ("landing", "out", "checkpoint"))
    _arrive(spark, with_ids[:9] + no_ids, landing)
    request_streams.start_request_dedup_stream(spark, landing, out, checkpoint)
    _arrive(spark, with_ids[9:] + no_ids, landing)
    request_streams.start_request_dedup_stream(spark, landing, out, checkpoint)
    result = request_streams.read_deduplicated(spark, out)
    ids = [r.request_id for r in result.where(F.col("request_id").isNotNull()).collect()]
    assert sorted(ids) == [f"id-{i}" for i in range(5)]
    assert result.where(F.col("request_id").isNull()).count() == 2 * len(no_ids)


def test_quarantine_stream_routes_every_row_once(spark, root):
    rows = request_rows()
    # Made-up broken rows for the test: a NULL operations field and a NULL value name.
    broken = [
        (None, 1, 1, None, None),
        (None, 1, 2, [{"type": 1, "user_index": 0, "actions": 1,
                       "values": [{"type": 1, "Value": None, "occurrences": 1}]}], 1),
    ]
    landing, clean, bad, checkpoint = (os.path.join(root, p) for p in ("landing", "clean", "bad", "checkpoint"))
    _arrive(spark, rows + broken[:1], landing)
    request_streams.start_quarantine_stream(spark, landing, clean, bad, checkpoint)
    _arrive(spark, broken[1:], landing)
    request_streams.start_quarantine_stream(spark, landing, clean, bad, checkpoint)
    reasons = sorted(r.reason for r in request_streams.read_quarantine(spark, bad).collect())
    assert reasons == ["contrib.values.Value", "operations"]
    assert request_streams.read_clean(spark, clean).count() == len(rows)


@pytest.mark.parametrize("files", [1, 5])
def test_silences_do_not_depend_on_the_order_of_arrival(spark, root, files):
    rng = random.Random(files)
    pause = 100
    # Made-up request times, some exactly the pause apart; the last app is silent from early on.
    times = {app: [rng.randrange(0, 6000, 20 * app) for _ in range(40)] for app in range(1, 6)} | {6: [0, 100, 201]}
    rows = [(None, t, app, None, 1) for app, own in times.items() for t in own]
    rng.shuffle(rows)
    landing = f"{root}/landing"
    for part in (rows[:60], rows[60:150], rows[150:] + rows[:5]):
        spark.createDataFrame(part, REQUEST_SCHEMA).repartition(5).write.mode("append").parquet(landing)
        silence.start_silence_stream(spark, landing, f"{root}/spans", f"{root}/checkpoint", pause, max_files_per_trigger=files)
    latest = max(t for _, t, *_ in rows)
    expected = []
    for app, own in times.items():
        own = sorted(own)
        expected += [(app, a, b) for a, b in zip(own, own[1:], strict=False) if b - a > pause]
        expected += [(app, own[-1], None)] if latest - own[-1] > pause else []
    assert_same_rows([tuple(r) for r in silence.read_silences(spark, f"{root}/spans", pause).collect()], expected)
