"""Shape of the physical plans: one shuffle, no Python, totals between the explodes, pruned scans."""

from __future__ import annotations

import os
import random

import pytest
from meterflow.schema import UNBILLED_FIELDS
from meterflow.sources.requests import read_requests

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDTF", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def requests(spark, sf_small):
    return read_requests(spark, [os.path.join(sf_small, "billing_requests.parquet")], skip=UNBILLED_FIELDS)


def _agreeing_requests(seed: int, n: int = 200):
    """Requests where every pairing is billable, tracks have actions and counts are positive."""
    rng = random.Random(seed)
    pairs = [(1, 1), (2, 2), (3, 3), (3, 4)]
    rows = []
    for i in range(n):
        contrib = []
        for _ in range(rng.randint(0, 3)):
            action, _ = rng.choice(pairs)
            kinds = [k for a, k in pairs if a == action]
            values = [
                {"type": rng.choice(kinds), "Value": rng.choice(["a", "b", "c"]), "occurrences": rng.randint(1, 9)}
                for _ in range(rng.randint(1, 4))
            ]
            contrib.append({"type": action, "user_index": 0, "actions": rng.randint(1, 3), "values": values})
        rows.append((None, 1_772_323_200_000 + rng.randint(0, 3 * 86_400_000), rng.randint(1, 3), contrib, rng.randint(1, 50)))
    return rows


def test_global_row_number_equals_sorted_positions(spark):
    from pyspark.sql import functions as F

    from meterflow.operators.ranking import global_row_number

    rng = random.Random(9)
    rows = [(i, rng.randint(0, 50)) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, score long").repartition(17)
    ranked = global_row_number(df, [F.col("score").desc(), F.col("id").asc()], "pos")
    plan = _plan(ranked)
    assert "Exchange SinglePartition" not in plan.split("BroadcastExchange")[0]
    got = {r.id: r.pos for r in ranked.collect()}
    expected = {i: p + 1 for p, (i, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected
