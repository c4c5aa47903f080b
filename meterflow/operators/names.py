"""Name hygiene: variants of the same name, and usage with variants merged.

Names arrive in several spellings of one thing: different case, surrounding
white space, and composed or decomposed accents. The normal form is Unicode
NFC, stripped of leading and trailing Unicode white space, then in full
Unicode lower case, independent of any locale. Spark SQL has no Unicode
normalization, so that one step is a vectorized pandas UDF; it is applied to
already aggregated rows (one per distinct name and group), never to raw lines.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.operators.flatten import value_rows
from meterflow.operators.reports import strict_daily_usage
from meterflow.operators.rules import known_kind

# The characters with the Unicode White_Space property: U+0009..U+000D, U+0020,
# U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normal_name(name: str | None) -> str | None:
    """NFC, then strip Unicode white space at both ends, then full lower case."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip(UNICODE_WHITE_SPACE).lower()


@F.pandas_udf(T.StringType())
def _normalize_batch(names: pd.Series) -> pd.Series:
    return names.map(normal_name, na_action="ignore")


def normalize_name(name: Column) -> Column:
    """Column form of :func:`normal_name` (NULL stays NULL)."""
    return _normalize_batch(name)


def value_name_variants(requests: DataFrame) -> DataFrame:
    """Normalized names of known kinds that have at least two distinct raw spellings.

    Values are first counted per (kind, raw name), so the UDF sees each distinct
    spelling once per kind.
    """
    per_raw = (
        value_rows(requests)
        .where(known_kind(F.col("kind")) & F.col("value").isNotNull())
        .groupBy("kind", "value")
        .agg(F.count(F.lit(1)).alias("elements"))
    )
    return (
        per_raw.withColumn("normalized", normalize_name(F.col("value")))
        .groupBy("kind", "normalized")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("elements").alias("elements"))
        .where(F.col("variants") >= 2)
    )


def daily_usage_normalized_names(requests: DataFrame) -> DataFrame:
    """Strict daily usage with name variants merged into their normal form.

    Exact-name daily usage is computed first; its groups are then renamed and
    summed again, which keeps the NULL rules of the sums.
    """
    exact = strict_daily_usage(requests)
    return (
        exact.withColumn("value", normalize_name(F.col("value")))
        .groupBy("app_id", "date", "kind", "value")
        .agg(F.sum("cnt").alias("cnt"), F.sum("ops").alias("ops"))
    )
