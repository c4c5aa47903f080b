"""Reports on raw request traffic, contributions and values.

Per-request measures are computed inside the row with higher-order functions
(``size``, ``filter``, ``aggregate``), so the only shuffle of each report is
its final grouped aggregate, which Spark pre-aggregates map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.time import utc_day
from meterflow.functions.totals import abs_total, register_occurrence_total, signed_total
from meterflow.operators.flatten import contributions, line_array, line_measures, value_rows
from meterflow.operators.ranking import global_row_number
from meterflow.operators.rules import (
    STRICT,
    advanced_state,
    known_action,
    known_kind,
    set_attribute,
    strict_value,
    tracked_event,
)
from meterflow.schema import Action, Kind

VALUE_ROW_COLUMNS = (
    "request_id", "server_time", "customer_id", "operations",
    "action", "user_index", "actions", "kind", "value", "occurrences",
)


def _long0():
    return F.lit(0).cast("long")


def select_values(requests: DataFrame, predicate) -> DataFrame:
    """Flat value rows for which ``predicate(action, actions, kind)`` holds; NULL never matches."""
    rows = value_rows(requests)
    return rows.where(predicate(F.col("action"), F.col("actions"), F.col("kind"))).select(*VALUE_ROW_COLUMNS)


def tracked_events(requests: DataFrame) -> DataFrame:
    """Events of track contributions that carry external actions."""
    return select_values(requests, tracked_event)


def advanced_states(requests: DataFrame) -> DataFrame:
    """States of advance contributions."""
    return select_values(requests, lambda a, n, k: advanced_state(a, k))


def set_attributes(requests: DataFrame) -> DataFrame:
    """Attributes and localizations of set-user-attributes contributions."""
    return select_values(requests, lambda a, n, k: set_attribute(a, k))


def contribution_totals(requests: DataFrame) -> DataFrame:
    """Per contribution: number of values and the absolute and signed occurrence totals.

    Totals are 0 for a NULL or empty values array and NULL if any occurrence is NULL.
    """
    values = F.col("values")
    return contributions(requests).select(
        "customer_id",
        "server_time",
        "action",
        "user_index",
        F.coalesce(F.array_size(values), F.lit(0)).cast("int").alias("n_values"),
        F.when(values.isNull(), _long0()).otherwise(abs_total(values)).alias("abs_total"),
        F.when(values.isNull(), _long0()).otherwise(signed_total(values)).alias("signed_total"),
    )


def occurrence_totals_by_function(requests: DataFrame) -> DataFrame:
    """Per contribution, the absolute total computed by the session SQL function ``val_occurrences``.

    The function is (re)registered in the session, then called by name on the
    array of occurrences projected out of each contribution's values.
    """
    name = register_occurrence_total(requests.sparkSession)
    return contributions(requests).select(
        "customer_id",
        "server_time",
        "action",
        "user_index",
        F.call_function(name, F.col("values")["occurrences"]).alias(name),
    )


def zero_total_contributions(requests: DataFrame) -> DataFrame:
    """Per app and UTC day, set-user-attributes contributions whose totals are zero.

    Only contributions with at least one attribute or localization count.
    ``abs_zero`` drops operations under strict rules; ``signed_zero`` yields NaN
    or infinities under permissive rules.
    """
    values = F.col("values")
    c = contributions(requests).where(
        (F.col("action") == int(Action.SET_USER_ATTRIBUTES))
        & F.coalesce(F.exists(values, lambda v: v["type"].isin(int(Kind.ATTRIBUTE), int(Kind.LOCALIZATION))), F.lit(False))
    )
    grouped = c.groupBy(F.col("customer_id").alias("app_id"), utc_day(F.col("server_time")).alias("date")).agg(
        F.count(F.when(abs_total(values) == 0, 1)).alias("abs_zero"),
        F.count(F.when(signed_total(values) == 0, 1)).alias("signed_zero"),
    )
    return grouped.where((F.col("abs_zero") > 0) | (F.col("signed_zero") > 0))


def daily_request_counts(requests: DataFrame) -> DataFrame:
    """Per app and UTC day: rows, distinct request ids, contributions and accounted operations."""
    return requests.groupBy(
        F.col("customer_id").alias("app_id"), utc_day(F.col("server_time")).alias("date")
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("request_id").alias("distinct_ids"),
        F.sum(F.coalesce(F.array_size("contrib"), F.lit(0)).cast("long")).alias("contributions"),
        F.sum("operations").alias("operations"),
    )


def billable_actions_daily(requests: DataFrame) -> DataFrame:
    """Per app, UTC day and action code: contributions, summed actions and contributions with external actions."""
    return (
        contributions(requests)
        .groupBy(F.col("customer_id").alias("app_id"), utc_day(F.col("server_time")).alias("date"), "action")
        .agg(
            F.count(F.lit(1)).alias("contributions"),
            F.coalesce(F.sum(F.col("actions").cast("long")), _long0()).alias("actions"),
            F.count(F.when(F.col("actions") > 0, 1)).alias("external"),
        )
    )


def users_updated_daily(requests: DataFrame) -> DataFrame:
    """Per app and UTC day: rows, users updated and users with billable actions.

    Users of a row are the distinct non-NULL ``user_index`` values of its
    contributions; the counts add up over rows.
    """
    users = F.array_distinct(
        F.transform(F.filter("contrib", lambda c: c["user_index"].isNotNull()), lambda c: c["user_index"])
    )
    billable = F.array_distinct(
        F.transform(
            F.filter("contrib", lambda c: c["user_index"].isNotNull() & (c["actions"] > 0)), lambda c: c["user_index"]
        )
    )
    return requests.groupBy(
        F.col("customer_id").alias("app_id"), utc_day(F.col("server_time")).alias("date")
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.coalesce(F.array_size(users), F.lit(0)).cast("long")).alias("users"),
        F.sum(F.coalesce(F.array_size(billable), F.lit(0)).cast("long")).alias("billable_users"),
    )


def request_size_distribution(requests: DataFrame) -> DataFrame:
    """Requests per number of contributions, with the values they hold and the largest values array."""
    n_values = F.transform("contrib", lambda c: F.coalesce(F.array_size(c["values"]), F.lit(0)))
    per_row = requests.select(
        F.when(F.col("contrib").isNull(), F.lit(None)).otherwise(F.array_size("contrib")).cast("int").alias("contributions"),
        F.coalesce(F.aggregate(n_values, _long0(), lambda acc, n: acc + n.cast("long")), _long0()).alias("values"),
        F.coalesce(F.array_max(n_values), F.lit(0)).cast("int").alias("max_values"),
    )
    return per_row.groupBy("contributions").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("values").alias("values"),
        F.max("max_values").cast("int").alias("max_values"),
    )


def app_request_share(requests: DataFrame) -> DataFrame:
    """Apps ranked by their share of request rows (ties by app id).

    Rows are counted per app in parallel; the total is a scalar subquery and
    the rank a distributed position in the order (see
    :func:`meterflow.operators.ranking.global_row_number`).
    """
    per_app = requests.groupBy(F.col("customer_id").alias("app_id")).agg(F.count(F.lit(1)).alias("requests"))
    total = per_app.agg(F.sum("requests")).scalar()
    ranked = global_row_number(per_app, [F.col("requests").desc(), F.col("app_id").asc()], "rank")
    return ranked.select("app_id", "requests", (F.col("requests") / total).alias("share"), F.col("rank").cast("int").alias("rank"))


def request_ops_reconciliation(requests: DataFrame) -> DataFrame:
    """Per app and UTC day: accounted operations next to the operations strict rules allocate.

    Each row's allocation is reduced inside the row from its strict line
    array, so the report needs no explode and no row identity.
    """
    m = line_measures(line_array(STRICT))
    per_row = requests.select(
        F.col("customer_id").alias("app_id"),
        utc_day(F.col("server_time")).alias("date"),
        "operations",
        m.alias("m"),
    )
    return per_row.groupBy("app_id", "date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("operations").alias("operations"),
        F.coalesce(F.sum(F.col("m.ops")), F.lit(0.0)).alias("allocated"),
        F.count(F.when(F.col("m.ops_n") == 0, 1)).alias("unbilled"),
    )


# Reasons a value is not billed under strict rules, in the order they are tested.
DROP_REASONS = ("null_field", "unknown_action", "unknown_kind", "track_without_actions", "mismatched_kind", "kept")


def dropped_value_reasons(requests: DataFrame) -> DataFrame:
    """Per app and reason: values and their occurrences, for every value element.

    The reason is the first that applies: a NULL field, an unknown action, an
    unknown kind, a track event without external actions, any other pairing
    the strict filter drops, else ``kept``.
    """
    a, n, k, occ = F.col("action"), F.col("actions"), F.col("kind"), F.col("occurrences")
    is_track_event = (a == int(Action.TRACK)) & (k == int(Kind.EVENT))
    reason = (
        F.when(a.isNull() | k.isNull() | occ.isNull() | (is_track_event & n.isNull()), "null_field")
        .when(~known_action(a), "unknown_action")
        .when(~known_kind(k), "unknown_kind")
        .when(is_track_event & (n <= 0), "track_without_actions")
        .when(~strict_value(a, n, k), "mismatched_kind")
        .otherwise("kept")
    )
    return (
        value_rows(requests)
        .groupBy(F.col("customer_id").alias("app_id"), reason.alias("reason"))
        .agg(
            F.count(F.lit(1)).alias("n_values"),
            F.coalesce(F.sum(occ.cast("long")), _long0()).alias("occurrences"),
        )
    )


# Names longer than this many code points are reported as long.
LONG_NAME_CHARS = 256


def long_value_names(requests: DataFrame, limit: int = LONG_NAME_CHARS) -> DataFrame:
    """Per app and kind (all kinds, NULL its own group): value names longer than ``limit`` code points."""
    length = F.length("value")
    return (
        value_rows(requests)
        .where(length > limit)
        .groupBy(F.col("customer_id").alias("app_id"), "kind")
        .agg(
            F.count(F.lit(1)).alias("n_values"),
            F.count_distinct("value").alias("distinct_names"),
            F.max(length).cast("int").alias("max_length"),
        )
    )
