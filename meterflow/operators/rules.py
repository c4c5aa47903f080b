"""The two billing rule sets.

A rule set decides which values of a contribution are billed and how the
request's operations are allocated to them:

``STRICT``
    Keeps events of track contributions with external actions, states of
    advance contributions, and attributes and localizations of
    set-user-attributes contributions. Attributes and localizations share the
    operations in proportion to ``|occurrences|``; a zero or NULL total gives
    NULL operations, which sums skip.

``PERMISSIVE``
    Keeps every value of a known kind in a contribution of a known action, with
    no pairing and no actions test. Shares use the signed total, and a zero
    total gives IEEE infinities or NaN, which spread through sums.

Every predicate and allocation takes plain Columns, so the same rule set runs
on exploded rows and inside higher-order functions over the nested arrays.
In both rule sets the total covers all values of the contribution, including
values that the filter drops, and every contribution uses the request's full
``operations``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.totals import abs_total, signed_total
from meterflow.schema import KNOWN_ACTIONS, KNOWN_KINDS, SPLIT_KINDS, Action, Kind


def is_split_kind(kind: Column) -> Column:
    """True for kinds whose operations are split by occurrence share (attributes, locales)."""
    return kind.isin(*SPLIT_KINDS)


def known_action(action: Column) -> Column:
    """True for the action codes track, advance and set user attributes."""
    return action.isin(*KNOWN_ACTIONS)


def known_kind(kind: Column) -> Column:
    """True for the kind codes event, state, attribute and localization."""
    return kind.isin(*KNOWN_KINDS)


def tracked_event(action: Column, actions: Column, kind: Column) -> Column:
    """An event of a track contribution that carries external (billable) actions."""
    return (action == int(Action.TRACK)) & (kind == int(Kind.EVENT)) & (actions > 0)


def advanced_state(action: Column, kind: Column) -> Column:
    """A state of an advance contribution."""
    return (action == int(Action.ADVANCE)) & (kind == int(Kind.STATE))


def set_attribute(action: Column, kind: Column) -> Column:
    """An attribute or localization of a set-user-attributes contribution."""
    return (action == int(Action.SET_USER_ATTRIBUTES)) & is_split_kind(kind)


def strict_value(action: Column, actions: Column, kind: Column) -> Column:
    """The strict filter: one of the three billable (action, kind) pairings."""
    return tracked_event(action, actions, kind) | advanced_state(action, kind) | set_attribute(action, kind)


def permissive_value(action: Column, actions: Column, kind: Column) -> Column:
    """The permissive filter: any known kind (the action was checked per contribution)."""
    return known_kind(kind)


def allocate_strict(occurrences: Column, operations: Column, kind: Column, total: Column) -> Column:
    """Operations of one value under strict rules.

    ``occurrences / total * operations`` for split kinds and
    ``occurrences * operations`` otherwise, in doubles. ``try_divide`` yields
    NULL for a zero or NULL total instead of failing under ANSI mode.
    """
    share = F.try_divide(occurrences.cast("double"), F.when(is_split_kind(kind), total).otherwise(F.lit(1)))
    return share * operations.cast("double")


def allocate_permissive(occurrences: Column, operations: Column, kind: Column, total: Column) -> Column:
    """Operations of one value under permissive rules.

    ``occurrences * operations`` for events and states and
    ``occurrences * operations / total`` for split kinds, with IEEE semantics:
    a zero total gives +inf, -inf or NaN (0 * inf). The zero case is written
    out because ANSI mode rejects a division by zero even on doubles.
    """
    product = occurrences.cast("double") * operations.cast("double")
    return (
        F.when(~is_split_kind(kind), product)
        .when(total == 0, product * F.lit(float("inf")))
        .otherwise(product / total.cast("double"))
    )


@dataclass(frozen=True)
class RuleSet:
    """How one billing job selects values and allocates operations.

    ``keep_contribution(action)`` filters contributions before their values are
    expanded; ``keep_value(action, actions, kind)`` filters values;
    ``total(values)`` is the contribution's denominator; and
    ``allocate(occurrences, operations, kind, total)`` gives a value's operations.
    """

    name: str
    keep_contribution: Callable[[Column], Column]
    keep_value: Callable[[Column, Column, Column], Column]
    total: Callable[[Column], Column]
    allocate: Callable[[Column, Column, Column, Column], Column]


# Strict rules never keep an unknown action, so that test runs before the
# values are expanded; it is implied by the value filter.
STRICT = RuleSet("strict", known_action, strict_value, abs_total, allocate_strict)
PERMISSIVE = RuleSet("permissive", known_action, permissive_value, signed_total, allocate_permissive)

RULE_SETS = {STRICT.name: STRICT, PERMISSIVE.name: PERMISSIVE}
