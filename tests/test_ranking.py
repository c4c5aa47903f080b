"""Positions in a total order are counted in 64 bits."""

from __future__ import annotations

from pyspark.sql import functions as F

from meterflow.operators.ranking import global_row_number


def test_positions_have_64_bits(spark):
    ranked = global_row_number(spark.range(100).repartition(5), [F.col("id").desc()], "place")
    assert dict(ranked.dtypes)["place"] == "bigint"
    assert {r.id: r.place for r in ranked.collect()} == {i: 100 - i for i in range(100)}
