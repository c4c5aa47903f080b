"""Calendar helpers over epoch-millisecond columns.

UTC buckets are computed with integer arithmetic, so they do not depend on
the session time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def floor_ms(ms: Column, step_ms: int) -> Column:
    """Round an epoch-ms column down to a multiple of ``step_ms`` (floor, also below zero)."""
    return ms - F.pmod(ms, F.lit(step_ms).cast("long"))


def utc_day(ms: Column) -> Column:
    """Calendar day (UTC) of an epoch-ms column, as a DATE."""
    days = (floor_ms(ms, MS_PER_DAY) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_ms(ms: Column) -> Column:
    """Start of the UTC hour of an epoch-ms column, in epoch ms."""
    return floor_ms(ms, MS_PER_HOUR)


def month_start(day: Column) -> Column:
    """First day of the calendar month of a DATE column."""
    return F.trunc(day, "month")


def epoch_days(day: Column) -> Column:
    """Days since 1970-01-01 of a DATE column, as BIGINT."""
    return F.unix_date(day).cast("long")


def utc_wall_clock(ms: Column) -> Column:
    """UTC wall-clock time of an epoch-ms column as TIMESTAMP_NTZ (session zone ignored)."""
    return F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def local_day(ms: Column, zone: Column) -> Column:
    """Calendar day of an epoch-ms column in the IANA zone named by ``zone``.

    Daylight-saving rules come from the JVM's time-zone database. ``zone`` must
    already be a valid zone name; see :func:`valid_zone_or_utc`.
    """
    return F.to_date(F.convert_timezone(F.lit("UTC"), zone, utc_wall_clock(ms)))


def iana_zone_names() -> frozenset[str]:
    """Names of the IANA time-zone database, as shipped with Python's tzdata."""
    # "localtime" and "posixrules" are files of the system zone folder, not zone
    # names; "Factory" is a placeholder without rules that the JVM does not load.
    names = frozenset(zoneinfo.available_timezones()) - {"localtime", "posixrules", "Factory"}
    if not names:
        raise RuntimeError("no time-zone database found; install the tzdata package")
    return names


# IANA link names whose rules the JVM does not carry, with the zone they link to.
JVM_MISSING_LINKS = {"ROC": "Asia/Taipei"}


def valid_zone_or_utc(zone: Column) -> Column:
    """``zone`` if it is exactly an IANA zone name (case and spaces included), else ``'UTC'``.

    The check is a constant hash-set lookup of a few hundred names, so it runs
    per row without a join. Links the JVM lacks are replaced by their target.
    """
    names = sorted(iana_zone_names())
    checked = F.when(zone.isin(names), zone).otherwise(F.lit("UTC"))
    for link, target in JVM_MISSING_LINKS.items():
        checked = F.when(checked == link, F.lit(target)).otherwise(checked)
    return checked
