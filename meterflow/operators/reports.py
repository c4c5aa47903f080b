"""Usage reports built on strict usage lines.

Every report starts from :func:`~meterflow.operators.flatten.dated_lines` and
ends in one grouped aggregate, sometimes followed by a second aggregate or a
window over the already reduced rows (one row per app and day at most), so
the wide stage is always the single map-side-combined shuffle of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.time import epoch_days, local_day, month_start, utc_hour_ms, valid_zone_or_utc
from meterflow.operators.aggregate import daily_usage
from meterflow.operators.flatten import dated_lines, usage_lines
from meterflow.operators.rules import STRICT
from meterflow.schema import Kind


def _sums():
    return F.sum("cnt").alias("cnt"), F.sum("ops").alias("ops")


def strict_lines(requests: DataFrame) -> DataFrame:
    """Strict usage lines with ``app_id, server_time, date, kind, value, cnt, ops``."""
    return dated_lines(requests, STRICT)


def strict_daily_usage(requests: DataFrame) -> DataFrame:
    """Strict daily usage (lazy, not written)."""
    return daily_usage(usage_lines(requests, STRICT))


def daily_usage_by_kind(requests: DataFrame) -> DataFrame:
    """Strict usage per app, UTC day and kind."""
    return strict_lines(requests).groupBy("app_id", "date", "kind").agg(*_sums())


def daily_ops_per_app(requests: DataFrame) -> DataFrame:
    """Per app and UTC day: distinct (kind, name) pairs, occurrences and operations.

    The daily usage groups are exactly the distinct (kind, name) pairs of a
    day, a NULL name being its own group, so counting them gives ``n_names``.
    """
    return strict_daily_usage(requests).groupBy("app_id", "date").agg(
        F.count(F.lit(1)).alias("n_names"), *_sums()
    )


def hourly_usage(requests: DataFrame) -> DataFrame:
    """Strict usage per app, UTC hour (epoch ms of its start), kind and name."""
    lines = usage_lines(requests.withColumn("hour", utc_hour_ms(F.col("server_time"))), STRICT, carry=("hour",))
    return lines.groupBy("app_id", "hour", "kind", "value").agg(*_sums())


def monthly_usage(requests: DataFrame, apps: DataFrame) -> DataFrame:
    """Strict usage per app and UTC calendar month, with the app's name (NULL when unknown)."""
    per_month = (
        strict_lines(requests)
        .groupBy("app_id", month_start(F.col("date")).alias("month"))
        .agg(*_sums())
    )
    names = apps.select("app_id", "app_name")
    return per_month.join(names, "app_id", "left").select("app_id", "month", "app_name", "cnt", "ops")


def kind_mix_per_app(requests: DataFrame) -> DataFrame:
    """Per app, strictly counted occurrences of each kind side by side, and their total."""
    kinds = {"events": Kind.EVENT, "states": Kind.STATE, "attributes": Kind.ATTRIBUTE, "locales": Kind.LOCALIZATION}
    per_app = strict_lines(requests).groupBy("app_id").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("kind") == int(k), F.col("cnt"))), F.lit(0).cast("long")).alias(name)
            for name, k in kinds.items()
        ]
    )
    return per_app.withColumn("total", sum((F.col(n) for n in kinds), F.lit(0).cast("long")))


def usage_rollup(requests: DataFrame) -> DataFrame:
    """Strict usage at (app, day, kind), (app, day), (app) and grand-total levels in one result.

    Lines are first reduced to (app, day, kind) groups; the rollup then runs on
    those, so its fourfold row expansion applies to reduced rows only.
    """
    base = strict_lines(requests).groupBy("app_id", "date", "kind").agg(*_sums())
    return base.rollup("app_id", "date", "kind").agg(*_sums())


def top_values_per_app(requests: DataFrame, k: int = 10) -> DataFrame:
    """Each app's ``k`` most used names per kind by strictly counted occurrences (ties by name).

    The filter on ``row_number`` lets Spark keep only the top rows per window
    group before the window's shuffle.
    """
    per_name = (
        strict_lines(requests)
        .where(F.col("value").isNotNull())
        .groupBy("app_id", "kind", "value")
        .agg(F.sum("cnt").alias("cnt"))
    )
    w = Window.partitionBy("app_id", "kind").orderBy(F.col("cnt").desc_nulls_last(), F.col("value").asc())
    return (
        per_name.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("app_id", "kind", "rank", "value", "cnt")
    )


def top_apps_by_ops(requests: DataFrame, apps: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` apps with the most strictly billed operations (ties by app id), with names.

    The per-app totals are cut to the top ``k`` with a distributed top-k
    (``orderBy().limit()``), and only those rows are ranked and joined.
    """
    per_app = (
        strict_lines(requests)
        .groupBy("app_id")
        .agg(F.sum("ops").alias("ops"), F.sum("cnt").alias("cnt"))
        .where(F.col("ops").isNotNull())
    )
    top = per_app.orderBy(F.col("ops").desc(), F.col("app_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("ops").desc(), F.col("app_id").asc())).cast("int")
    )
    names = apps.select("app_id", "app_name")
    return ranked.join(names, "app_id", "left").select("rank", "app_id", "app_name", "ops", "cnt")


def new_value_names_per_day(requests: DataFrame) -> DataFrame:
    """Per app, UTC day and kind: names billed for the first time in the input."""
    first = (
        strict_lines(requests)
        .where(F.col("value").isNotNull())
        .groupBy("app_id", "kind", "value")
        .agg(F.min("date").alias("date"))
    )
    return first.groupBy("app_id", "date", "kind").agg(F.count(F.lit(1)).alias("new_names"))


def value_first_last_seen(requests: DataFrame) -> DataFrame:
    """Per app, kind and name: first and last billed UTC day, active days and occurrences."""
    return (
        strict_daily_usage(requests)
        .groupBy("app_id", "kind", "value")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            F.count(F.lit(1)).cast("int").alias("active_days"),
            F.sum("cnt").alias("cnt"),
        )
    )


def daily_ops(requests: DataFrame) -> DataFrame:
    """Strict operations per app and UTC day, for days with at least one non-NULL line."""
    return (
        strict_lines(requests)
        .where(F.col("ops").isNotNull())
        .groupBy("app_id", "date")
        .agg(F.sum("ops").alias("ops"))
    )


def rolling_7day_ops(requests: DataFrame) -> DataFrame:
    """Daily strict operations with the trailing seven-day sum (days without usage add nothing).

    The window holds one row per app and day, so a hot app costs one row per
    day of history.
    """
    w = Window.partitionBy("app_id").orderBy(epoch_days(F.col("date"))).rangeBetween(-6, 0)
    return daily_ops(requests).select("app_id", "date", "ops", F.sum("ops").over(w).alias("ops_7d"))


def month_to_date_ops(requests: DataFrame) -> DataFrame:
    """Daily strict operations with the running total since the first day of the month."""
    w = (
        Window.partitionBy("app_id", month_start(F.col("date")))
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_ops(requests).select("app_id", "date", "ops", F.sum("ops").over(w).alias("mtd"))


def usage_anomaly_days(requests: DataFrame, factor: float = 3.0, days: int = 7) -> DataFrame:
    """App days whose strict operations exceed ``factor`` times the average of the previous ``days`` days.

    The average divides the sum over the previous days by ``days``, with
    missing days counting as zero.
    """
    w = Window.partitionBy("app_id").orderBy(epoch_days(F.col("date"))).rangeBetween(-days, -1)
    scored = daily_ops(requests).select("app_id", "date", "ops", (F.sum("ops").over(w) / days).alias("trailing"))
    return scored.where((F.col("trailing") > 0) & (F.col("ops") > factor * F.col("trailing")))


def daily_usage_local_day(requests: DataFrame, apps: DataFrame) -> DataFrame:
    """Strict daily usage with the day cut in each app's own time zone.

    The zone is looked up per request by joining the apps table (small and
    fixed in size, so Spark broadcasts it once it passes the size check) and
    the local day is computed once per request, before values are expanded.
    Unknown apps and zone names that are not exactly IANA names use UTC.
    """
    zones = apps.select(F.col("app_id").alias("zone_app_id"), F.col("timezone"))
    with_zone = requests.join(zones, requests["customer_id"] == zones["zone_app_id"], "left")
    day = local_day(F.col("server_time"), valid_zone_or_utc(F.col("timezone")))
    lines = dated_lines(with_zone, STRICT, day=day)
    return lines.groupBy("app_id", "date", "kind", "value").agg(*_sums())


def monthly_usage_local_month(requests: DataFrame, apps: DataFrame) -> DataFrame:
    """Strict usage per app and calendar month cut in the app's own time zone, with the app's name.

    Days are cut as in :func:`daily_usage_local_day` (zone looked up per
    request, invalid or missing zones fall back to UTC); the month is the
    first day of the local day's month.
    """
    zones = apps.select(F.col("app_id").alias("zone_app_id"), F.col("timezone"), F.col("app_name"))
    with_zone = requests.join(zones, requests["customer_id"] == zones["zone_app_id"], "left")
    month = month_start(local_day(F.col("server_time"), valid_zone_or_utc(F.col("timezone"))))
    lines = usage_lines(with_zone.withColumn("month", month), STRICT, carry=("month", "app_name"))
    return lines.groupBy("app_id", "month", "app_name").agg(*_sums()).select("app_id", "month", "app_name", "cnt", "ops")
