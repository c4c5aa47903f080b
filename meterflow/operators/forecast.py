"""Forecast each app's daily billable operations from its strict daily history.

Usage is heavy-tailed: on a rare day an app bills thousands of times its usual
operations. The forecast is therefore made of medians, which such days do not
move. An app's usual level is the median of its days, where days without usage
count as zero. A pattern, which is a trend plus a level for each weekday, takes
its place only where it explains the app's history much better.

One app's history is one row per day. It is gathered into one array per app,
and everything is fitted inside that row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.reports import daily_ops
from meterflow.session import materialize

# Days forecast past the last day of the history.
FORECAST_DAYS = 7
# A day belongs to the history if at least this share of the apps of the busiest day billed on it.
SETTLED_SHARE = 0.05
# The pattern is used if its absolute errors add up to less than this share of those of the usual level.
PATTERN_ERROR = 0.5
PATTERN_DAYS = 21


def settled_span(daily: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and last day with usual traffic; stray timestamps far outside do not stretch the calendar."""
    apps = daily.groupBy("date").agg(F.count("*").alias("apps"))
    busy = apps.where(F.col("apps") >= SETTLED_SHARE * apps.agg(F.max("apps")).scalar())
    return tuple(busy.agg(F.min("date"), F.max("date")).first())


def histories(daily: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """``app_id`` and ``ops``: an array with one entry per day, from the app's first day in the span to its end."""
    inside = daily.where(F.col("date").between(F.lit(first), F.lit(last)))
    begins = inside.groupBy("app_id").agg(F.min("date").alias("first_day"))
    calendar = begins.select("app_id", F.explode(F.sequence("first_day", F.lit(last).cast("date"))).alias("date"))
    dense = calendar.join(inside, ["app_id", "date"], "left")
    days = F.sort_array(F.collect_list(F.struct("date", F.coalesce("ops", F.lit(0.0)).alias("ops"))))
    return dense.groupBy("app_id").agg(days["ops"].alias("ops"))


def median_of(values: Column) -> Column:
    """The median of an array, the mean of the middle two where its size is even; NULL if it is empty."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, ((n - 1) / 2).cast("int")) + F.get(ordered, (n / 2).cast("int"))) / 2


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def fit(history: DataFrame) -> DataFrame:
    """Add ``usual``, ``slope``, ``levels`` (by day of the history modulo 7) and ``patterned`` to each history.

    The slope is the median change per day between equal weekdays half a history apart.
    """
    n = F.size("ops")
    lag = ((n / 14).cast("int") * 7).alias("lag")
    usual = history.select("app_id", "ops", n.alias("history_days"), median_of(F.col("ops")).alias("usual"), lag)
    changes = F.transform(F.slice("ops", F.col("lag") + 1, n), lambda y, i: (y - F.get("ops", i)) / F.col("lag"))
    sloped = usual.withColumn("slope", F.when(F.col("lag") > 0, median_of(changes)).otherwise(0.0))
    flat = sloped.withColumn("flat", F.transform("ops", lambda y, i: y - F.col("slope") * i))
    weekday = lambda w: median_of(F.filter("flat", lambda y, i: i % 7 == w))
    levelled = flat.withColumn("levels", F.array(*[weekday(w) for w in range(7)]))
    pattern_error = _total(F.transform("flat", lambda y, i: F.abs(y - F.get("levels", i % 7))))
    usual_error = _total(F.transform("ops", lambda y: F.abs(y - F.col("usual"))))
    better = (F.col("history_days") >= PATTERN_DAYS) & (pattern_error < PATTERN_ERROR * usual_error)
    return levelled.select("app_id", "history_days", "usual", "slope", "levels", better.alias("patterned"))


def forecast_daily_ops(
    daily: DataFrame, days: int = FORECAST_DAYS, span: tuple[dt.date, dt.date] | None = None
) -> DataFrame:
    """Forecast ``ops`` for the ``days`` days after the history, per app.

    ``daily`` holds ``app_id, date, ops`` (one row per app and day with usage).
    ``span`` is the first and last day to learn from, by default the days with
    usual traffic. Returns ``app_id, date, horizon, ops_forecast`` (never below
    zero), ``usual``, ``patterned, slope, history_days``.
    """
    daily = materialize(daily)
    first, last = span or settled_span(daily)
    future = fit(histories(daily, first, last)).withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(days))))
    at = F.col("history_days") - 1 + F.col("horizon")
    expected = F.when(F.col("patterned"), F.get("levels", at % 7) + F.col("slope") * at).otherwise(F.col("usual"))
    return future.select(
        "app_id",
        F.date_add(F.lit(last).cast("date"), F.col("horizon")).alias("date"),
        "horizon",
        F.greatest(expected, F.lit(0.0)).alias("ops_forecast"),
        "usual",
        "patterned",
        "slope",
        "history_days",
    )


def ops_forecast_per_app(requests: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Forecast each app's strict daily operations for the coming ``days`` days."""
    return forecast_daily_ops(daily_ops(requests), days)


def backtest(requests: DataFrame, first: dt.date, last: dt.date, days: int = FORECAST_DAYS) -> DataFrame:
    """Forecast the ``days`` days after ``last`` from those up to it, next to what happened.

    Returns ``app_id, date, actual, baseline, forecast`` for every app billed
    from ``first`` to ``last``; ``baseline`` is its median over all those days.
    """
    daily = materialize(daily_ops(requests))
    known = daily.where(F.col("date").between(F.lit(first), F.lit(last)))
    length = (last - first).days + 1
    billed = F.collect_list("ops")
    idle = F.array_repeat(F.lit(0.0), F.lit(length) - F.size(billed))
    baseline = known.groupBy("app_id").agg(median_of(F.concat(billed, idle)).alias("baseline"))
    forecast = forecast_daily_ops(known, days, (first, last)).select("app_id", "date", F.col("ops_forecast").alias("forecast"))
    actual = daily.withColumnRenamed("ops", "actual")
    return forecast.join(baseline, "app_id").join(actual, ["app_id", "date"], "left").select(
        "app_id", "date", F.coalesce("actual", F.lit(0.0)).alias("actual"), "baseline", "forecast"
    )
