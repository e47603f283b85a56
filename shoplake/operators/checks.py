"""Data tests: uniqueness, completeness, primary keys and source freshness.

Each test returns a DataFrame of violations (an empty result is a pass), so
checks compose with the rest of a job and run as ordinary aggregations with
map-side partial counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class KeyViolation(Exception):
    """A primary key check failed; nothing was published."""


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value found on more than one row, with its row count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """One row with the number of NULLs in ``column``, if there are any."""
    return (df.agg(F.count(F.when(F.col(column).isNull(), 1)).alias("n"))
            .where(F.col("n") > 0))


def primary_key_violations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Key values that are NULL in any part or occur more than once."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
            .where(any_null | (F.col("n") > 1)))


def check_primary_key(df: DataFrame, columns: list[str], table: str = "") -> None:
    """Raise :class:`KeyViolation` if ``columns`` is not a primary key."""
    bad = primary_key_violations(df, columns).limit(1).collect()
    if bad:
        raise KeyViolation(f"{table or 'table'}: {columns} is not a primary key, e.g. {bad[0]}")


def source_freshness(df: DataFrame, column: str, as_of: str,
                     group_by: list[str] | None = None) -> DataFrame:
    """Latest non-NULL ``column`` value (per group) and its age at ``as_of``
    in whole seconds, rounded down (negative when later than ``as_of``)."""
    groups = group_by or []
    agg = df.groupBy(*groups).agg(F.max(column).alias("max_loaded_at"))
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    age = wall_seconds(as_of_ts) - wall_seconds(F.col("max_loaded_at").cast("timestamp_ntz"))
    return agg.withColumn("age_seconds", F.floor(age).cast("bigint"))


def wall_seconds(t: Column) -> Column:
    """Seconds since 1970 of a time without zone, whatever the session's zone."""
    return (F.unix_date(t.cast("date")) * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60
            + F.extract(F.lit("SECOND"), t))
