"""Record layouts of the request log and of the usage tables derived from it.

A request is one API call of a customer app. It holds contributions (one per
updated user and action) and each contribution holds values: events, states,
user attributes and locales, each with an occurrence count.
"""

from __future__ import annotations

from enum import IntEnum

from pyspark.sql import types as T


class Action(IntEnum):
    """Action codes of a contribution (``contrib[].type``)."""

    TRACK = 1
    ADVANCE = 2
    SET_USER_ATTRIBUTES = 3


class Kind(IntEnum):
    """Kind codes of a value (``contrib[].values[].type``)."""

    EVENT = 1
    STATE = 2
    ATTRIBUTE = 3
    LOCALIZATION = 4


KNOWN_ACTIONS = tuple(int(a) for a in Action)
KNOWN_KINDS = tuple(int(k) for k in Kind)
# Kinds whose cost is split over the contribution's occurrence total.
SPLIT_KINDS = (int(Kind.ATTRIBUTE), int(Kind.LOCALIZATION))

VALUE_TYPE = T.StructType(
    [
        T.StructField("type", T.IntegerType()),
        T.StructField("Value", T.StringType()),
        T.StructField("occurrences", T.IntegerType()),
    ]
)

CONTRIBUTION_TYPE = T.StructType(
    [
        T.StructField("type", T.IntegerType()),
        T.StructField("user_index", T.IntegerType()),
        T.StructField("actions", T.IntegerType()),
        T.StructField("values", T.ArrayType(VALUE_TYPE)),
    ]
)

# The declared request schema. Files are always read with it, never with a
# schema inferred per file, so that every input path yields the same columns.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("server_time", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("contrib", T.ArrayType(CONTRIBUTION_TYPE)),
        T.StructField("operations", T.LongType()),
    ]
)

REQUEST_COLUMNS = tuple(f.name for f in REQUEST_SCHEMA.fields)

# The collector's receipt log: one row for each request row it took in.
RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("received_at", T.LongType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("server_time", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("operations", T.LongType()),
    ]
)

# Fields the billing rules never read; jobs leave them out of the read schema.
# Spark prunes unused top-level columns by itself, but not nested fields of
# arrays that are exploded, so the scan would otherwise read them.
UNBILLED_FIELDS = ("request_id", "contrib.user_index")


def without_fields(schema: T.StructType, dotted: tuple[str, ...]) -> T.StructType:
    """``schema`` without the fields named by dotted paths (through arrays of structs)."""

    def prune(dtype: T.DataType, paths: list[list[str]]) -> T.DataType:
        if isinstance(dtype, T.ArrayType):
            return T.ArrayType(prune(dtype.elementType, paths), dtype.containsNull)
        if not isinstance(dtype, T.StructType):
            return dtype
        fields = []
        for f in dtype.fields:
            if [f.name] in paths:
                continue
            below = [p[1:] for p in paths if len(p) > 1 and p[0] == f.name]
            fields.append(T.StructField(f.name, prune(f.dataType, below) if below else f.dataType, f.nullable))
        return T.StructType(fields)

    return prune(schema, [p.split(".") for p in dotted])

# Fields the request schema declares required, in validation order.
REQUIRED_FIELDS = (
    "server_time",
    "customer_id",
    "operations",
    "contrib.type",
    "contrib.user_index",
    "contrib.actions",
    "contrib.values.type",
    "contrib.values.Value",
    "contrib.values.occurrences",
)

# One usage line per billed value; ``date`` is still epoch milliseconds.
USAGE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.LongType()),
        T.StructField("date", T.LongType()),
        T.StructField("kind", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("cnt", T.LongType()),
        T.StructField("ops", T.DoubleType()),
    ]
)

# Daily usage as the jobs write it.
DAILY_USAGE_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("kind", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("cnt", T.LongType()),
        T.StructField("ops", T.DoubleType()),
    ]
)

DAILY_USAGE_KEYS = ("app_id", "date", "kind", "value")
