"""Forecast and segmentation checked against exact constructions, plain medians and a held-out week."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from meterflow import queries
from meterflow.operators.forecast import forecast_daily_ops

START = dt.date(2026, 3, 2)  # a Monday


def _series(app, days, level, slope, weekly):
    return [(app, START + dt.timedelta(days=i), level + slope * i + weekly[(START + dt.timedelta(days=i)).weekday()])
            for i in range(days)]


def test_forecast_recovers_trend_and_weekday_pattern(spark):
    weekly = [5.0, 0.0, -5.0, 0.0, 0.0, 10.0, -10.0]
    rows = _series(1, 28, 100.0, 2.0, weekly) + _series(2, 28, 50.0, -1.0, [0.0] * 7)
    daily = spark.createDataFrame(rows, "app_id long, date date, ops double")
    out = {(r.app_id, r.horizon): r for r in forecast_daily_ops(daily, days=7).collect()}
    assert len(out) == 14
    for h in range(1, 8):
        day = START + dt.timedelta(days=27 + h)
        assert out[(1, h)].date == day
        assert out[(1, h)].ops_forecast == pytest.approx(100.0 + 2.0 * (27 + h) + weekly[day.weekday()], abs=1e-6)
        assert out[(2, h)].ops_forecast == pytest.approx(max(0.0, 50.0 - (27 + h)), abs=1e-6)


def test_forecast_is_the_median_where_a_rare_day_is_huge(spark):
    rng = np.random.default_rng(3)
    rows = [(app, START + dt.timedelta(days=i), float(rng.integers(0, 100))) for app in range(5) for i in range(40) if i == 39 or rng.random() < 0.7]
    rows = [(a, d, 1e9 if d.day == 9 else y) for a, d, y in rows]
    daily = spark.createDataFrame(rows, "app_id long, date date, ops double")
    got = {r.app_id: r for r in forecast_daily_ops(daily, days=1).collect()}
    for app in range(5):
        mine = {d: y for a, d, y in rows if a == app}
        days = (max(mine) - min(mine)).days + 1
        assert not got[app].patterned
        assert got[app].ops_forecast == np.median([*mine.values(), *[0.0] * (days - len(mine))])


def test_a_stray_future_day_does_not_stretch_the_calendar(spark):
    rows = [(app, START + dt.timedelta(days=i), 1.0) for app in range(30) for i in range(3)] + [(0, dt.date(2999, 1, 1), 1.0)]
    daily = spark.createDataFrame(rows, "app_id long, date date, ops double")
    assert {(r.date, r.history_days) for r in forecast_daily_ops(daily, days=1).collect()} == {(START + dt.timedelta(days=3), 3)}


def test_forecast_of_a_held_out_week_is_as_good_as_the_median(spark, sf_medium):
    rows = queries.ops_forecast_backtest(spark, sf_medium).toPandas()
    assert not rows.isna().any().any() and not rows.duplicated(["app_id", "date"]).any()
    busy = rows[rows.baseline > 0]  # billed on more than half of the days
    assert (busy.forecast - busy.actual).abs().median() <= 1.1 * (busy.baseline - busy.actual).abs().median()
