"""Ready-made queries over a data folder.

Each function takes a SparkSession and the folder that holds the tables
``billing_requests``, ``billing_requests_late`` and ``apps`` (one Parquet
folder or file each, named ``<table>.parquet``) and returns a DataFrame.
Queries that run a writing job put their output in a fresh folder under the
session's checkpoint root and return the table read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import apps as app_reports
from meterflow.operators import (
    apportion,
    changes,
    duplicates,
    forecast,
    names,
    reports,
    similar_names,
    sketches,
    traffic,
    validate,
)
from meterflow.operators.duplicates import distinct_requests
from meterflow.operators.flatten import contributions, line_array, usage_lines, value_rows
from meterflow.operators.rules import PERMISSIVE, STRICT
from meterflow.plans import closing, dictionary, erasure, history, incremental, merge, quarantine, request_log, retention
from meterflow.schema import DAILY_USAGE_SCHEMA, UNBILLED_FIELDS
from meterflow.session import work_path
from meterflow.sources.requests import (
    APPS_TABLE,
    LATE_REQUESTS_TABLE,
    RECEIPTS_TABLE,
    REQUESTS_TABLE,
    read_requests,
    read_table,
    table_path,
    write_partitioned,
)


def _main(data_dir: str) -> str:
    return table_path(data_dir, REQUESTS_TABLE)


def _late(data_dir: str) -> str:
    return table_path(data_dir, LATE_REQUESTS_TABLE)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, [_main(data_dir)])


def _billed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log without the fields billing never reads (not scanned at all)."""
    return read_requests(spark, [_main(data_dir)], skip=UNBILLED_FIELDS)


def _late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, [_late(data_dir)])


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, APPS_TABLE)


def scan_request_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the main log and the late delivery, read as one table with the declared schema."""
    return read_requests(spark, [_main(data_dir), _late(data_dir)])


def explode_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per contribution, keeping the request's columns."""
    return contributions(_requests(spark, data_dir))


def explode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per value, keeping the request's and the contribution's columns."""
    return value_rows(_requests(spark, data_dir))


def contribution_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contribution's value count and absolute and signed occurrence totals."""
    return traffic.contribution_totals(_requests(spark, data_dir))


def occurrence_total_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contribution's absolute total through the session SQL function ``val_occurrences``."""
    return traffic.occurrence_totals_by_function(_requests(spark, data_dir))


def billable_tracked_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of track contributions with external actions, as flat value rows."""
    return traffic.tracked_events(_requests(spark, data_dir))


def billable_advanced_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """States of advance contributions, as flat value rows."""
    return traffic.advanced_states(_requests(spark, data_dir))


def billable_set_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes and localizations of set-user-attributes contributions, as flat value rows."""
    return traffic.set_attributes(_requests(spark, data_dir))


def usage_lines_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every strictly billed value with its UTC day and allocated operations, before grouping."""
    return reports.strict_lines(_billed(spark, data_dir)).select(
        "app_id", "server_time", "date", "kind", "value", "cnt", "ops"
    )


def usage_lines_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every permissively billed value with its time (epoch ms) and allocated operations."""
    lines = usage_lines(_billed(spark, data_dir), PERMISSIVE)
    return lines.select("app_id", lines["server_time"].alias("date"), "kind", "value", "cnt", "ops")


def audit_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the nine required request fields."""
    return validate.audit_required_fields(_requests(spark, data_dir))


def dropped_value_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app, values not billed under strict rules, counted by reason."""
    return traffic.dropped_value_reasons(_requests(spark, data_dir))


def zero_total_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and day, attribute contributions whose absolute or signed total is zero."""
    return traffic.zero_total_contributions(_requests(spark, data_dir))


def daily_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and day: rows, distinct request ids, contributions and accounted operations."""
    return traffic.daily_request_counts(_requests(spark, data_dir))


def billable_actions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app, day and action code: contributions, actions and contributions with external actions."""
    return traffic.billable_actions_daily(_requests(spark, data_dir))


def users_updated_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and day: rows, users updated and users with billable actions."""
    return traffic.users_updated_daily(_requests(spark, data_dir))


def request_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per number of contributions, with value counts, to expose nesting skew."""
    return traffic.request_size_distribution(_billed(spark, data_dir))


def app_request_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps ranked by their share of request rows."""
    return traffic.app_request_share(_billed(spark, data_dir))


def request_ops_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and day: accounted operations against strictly allocated operations."""
    return traffic.request_ops_reconciliation(_billed(spark, data_dir))


def long_value_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and kind: names longer than 256 code points."""
    return traffic.long_value_names(_requests(spark, data_dir))


def daily_usage_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict usage per app, day and kind."""
    return reports.daily_usage_by_kind(_billed(spark, data_dir))


def daily_ops_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and day: distinct names, occurrences and operations under strict rules."""
    return reports.daily_ops_per_app(_billed(spark, data_dir))


def hourly_usage_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict usage per app, UTC hour, kind and name."""
    return reports.hourly_usage(_billed(spark, data_dir))


def monthly_invoice_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict operations and occurrences per app and calendar month, with the app's name."""
    return reports.monthly_usage(_billed(spark, data_dir), _apps(spark, data_dir))


def kind_mix_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app, strict occurrences split by kind."""
    return reports.kind_mix_per_app(_billed(spark, data_dir))


def usage_rollup_app_kind_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict usage rolled up from (app, day, kind) to (app, day), app and grand total."""
    return reports.usage_rollup(_billed(spark, data_dir))


def top_values_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app's ten most used names per kind."""
    return reports.top_values_per_app(_billed(spark, data_dir))


def top_apps_by_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty apps with the most strictly billed operations, with names."""
    return reports.top_apps_by_ops(_billed(spark, data_dir), _apps(spark, data_dir))


def new_value_names_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app, day and kind, the names billed for the first time."""
    return reports.new_value_names_per_day(_billed(spark, data_dir))


def value_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app, kind and name: first and last billed day and active days."""
    return reports.value_first_last_seen(_billed(spark, data_dir))


def rolling_7day_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily strict operations per app with a trailing seven-day sum."""
    return reports.rolling_7day_ops(_billed(spark, data_dir))


def month_to_date_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily strict operations per app with the month-to-date running total."""
    return reports.month_to_date_ops(_billed(spark, data_dir))


def usage_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """App days whose strict operations exceed three times the previous week's average."""
    return reports.usage_anomaly_days(_billed(spark, data_dir))


def daily_usage_local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict daily usage with days cut in each app's own time zone."""
    return reports.daily_usage_local_day(_billed(spark, data_dir), _apps(spark, data_dir))


def app_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every app's traffic and strict usage, including apps that sent nothing."""
    return app_reports.app_usage_summary(_billed(spark, data_dir), _apps(spark, data_dir))


def orphan_customer_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic and strict usage of customer ids missing from the apps table."""
    return app_reports.orphan_customer_usage(_billed(spark, data_dir), _apps(spark, data_dir))


def app_lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps with requests sent before creation or after deletion."""
    return app_reports.app_lifecycle_violations(_billed(spark, data_dir), _apps(spark, data_dir))


def value_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that differ only in case, surrounding white space or Unicode composition."""
    return names.value_name_variants(_requests(spark, data_dir))


def daily_usage_normalized_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict daily usage with name variants merged."""
    return names.daily_usage_normalized_names(_billed(spark, data_dir))


def duplicate_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request ids delivered more than once across both deliveries, and whether the copies agree."""
    return duplicates.duplicate_request_ids(_requests(spark, data_dir), _late_requests(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and day of the late delivery: re-delivered and new rows."""
    return duplicates.late_arrivals_report(_requests(spark, data_dir), _late_requests(spark, data_dir))


def approx_distinct_names_per_app_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct billed names per app and day (HyperLogLog)."""
    return sketches.approx_distinct_names_per_app_day(_billed(spark, data_dir))


def approx_request_ops_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app, approximate quantiles of operations per request."""
    return sketches.approx_request_ops_quantiles(_billed(spark, data_dir))


def approx_frequent_value_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind, names making up at least one percent of strict lines."""
    return sketches.frequent_value_names(_billed(spark, data_dir))


def validate_and_quarantine_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing request rows with their reason, from the job that writes a clean and a quarantine table."""
    out = quarantine.run_validation(spark, [_main(data_dir)], work_path(spark, "validated-requests"))
    return quarantine.quarantined_rows(spark, out)


def daily_usage_incremental_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict daily usage built one UTC day at a time into a date-partitioned, restartable table."""
    out = work_path(spark, "daily-usage-by-day")
    incremental.build_by_day(spark, [_main(data_dir)], out)
    return incremental.read_day_table(spark, out)


def merge_late_requests_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict daily usage of the main log with the late delivery merged in by upsert."""
    table = work_path(spark, "daily-usage-merged")
    merge.write_usage_table(spark, [_main(data_dir)], table, batch_id=REQUESTS_TABLE)
    merge.merge_batch(spark, [_late(data_dir)], table, batch_id=LATE_REQUESTS_TABLE)
    return merge.read_usage_table(spark, table)


def ops_forecast_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app's strict daily operations forecast for the seven days after the input."""
    return forecast.ops_forecast_per_app(_billed(spark, data_dir))


def usage_lines_permissive_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permissive usage lines built inside each request with higher-order functions and one inline.

    Same rows as :func:`usage_lines_permissive`, without intermediate
    contribution rows: the other plan shape for requests with few values.
    """
    requests = _billed(spark, data_dir)
    return requests.select(
        F.col("customer_id").alias("app_id"), F.col("server_time").alias("date"), F.inline(line_array(PERMISSIVE))
    )


def request_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and day, requests re-sent later with the same id and content, and the strict usage they add."""
    return duplicates.request_retry_report(_requests(spark, data_dir))


def monthly_invoice_local_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict operations and occurrences per app and calendar month in the app's own time zone."""
    return reports.monthly_usage_local_month(_billed(spark, data_dir), _apps(spark, data_dir))


def daily_usage_late_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per strict usage group touched by the late delivery: totals before, after and the change."""
    return duplicates.late_usage_delta(_billed(spark, data_dir), read_requests(spark, [_late(data_dir)], skip=UNBILLED_FIELDS))


def ops_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast of the last week of March 2026 from the days before it, next to each app's median and what happened."""
    return forecast.backtest(_billed(spark, data_dir), dt.date(2026, 3, 1), dt.date(2026, 3, 24))


def usage_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The names behind each app's change in strict operations in the week from 23 March 2026."""
    return changes.usage_change_drivers(_billed(spark, data_dir), dt.date(2026, 3, 23))


def receipt_log_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests received but never logged, and logged requests without a receipt."""
    receipts = read_table(spark, data_dir, RECEIPTS_TABLE)
    return changes.receipt_log_mismatches(receipts, _requests(spark, data_dir), _late_requests(spark, data_dir))


def request_log_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both deliveries as one day-partitioned log without re-delivered copies, the late one added to the main one."""
    path = work_path(spark, "request-log")
    for delivery in (_main(data_dir), _late(data_dir)):
        request_log.add_delivery(spark, delivery, path)
    return request_log.read_log(spark, path)


def request_ops_apportioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with its operations split over its billed values in whole numbers."""
    return apportion.apportioned_requests(_requests(spark, data_dir))


def daily_usage_as_known_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """All past states of strict daily usage, from both deliveries and the receipts."""
    receipts = table_path(data_dir, RECEIPTS_TABLE)
    path = history.write_history(spark, [_main(data_dir), _late(data_dir)], receipts, work_path(spark, "usage-history"))
    return history.read_history(spark, path)


def similar_value_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of an app that differ by a single character."""
    return similar_names.similar_value_names(_billed(spark, data_dir))


def weekly_name_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that each app kept, dropped and took up between any two weeks; the late delivery is added to the main one's summaries."""
    path = work_path(spark, "weekly-names")
    for delivery in (_main(data_dir), _late(data_dir)):
        retention.add_delivery(spark, delivery, path)
    return retention.retention(retention.read_summaries(spark, path))


def close_billing_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoices of March 2026."""
    root, month = work_path(spark, "closed-months"), dt.date(2026, 3, 1)
    closing.close_month(
        spark, month, [_main(data_dir), _late(data_dir)], table_path(data_dir, RECEIPTS_TABLE), _apps(spark, data_dir), root
    )
    return closing.read_closed(spark, root).where(F.col("month") == F.lit(month)).drop("month")
