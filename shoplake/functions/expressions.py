"""Column expressions shared by the staging models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+\z"
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def natural_order(col: str) -> list[Column]:
    """Sort keys for a text natural key: values made only of decimal digits
    come first, by numeric value; then other text by code point; NULL last.

    One text key carries the whole rule: digits become '0', their length
    without leading zeros (10 digits), then those digits -- so numbers of any
    length compare by value -- and other text becomes
    '1' followed by the text.  Equal values with different spellings ('12',
    '012') are then ordered by their text.  A leading text key lets Spark's
    sort compare 8-byte prefixes instead of whole rows.
    """
    c = F.col(col)
    stripped = F.expr(f"TRIM(LEADING '0' FROM `{col}`)")
    key = (F.when(c.rlike(DIGITS),
                  F.concat(F.lit("0"), F.lpad(F.length(stripped).cast("string"), 10, "0"),
                           stripped))
           .when(c.isNotNull(), F.concat(F.lit("1"), c)))
    return [key.asc_nulls_last(), c.asc_nulls_last()]


def ascending(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def split_name(col: str, part: int) -> Column:
    """Token ``part`` (1-based) of ``col`` split on single U+0020 spaces.

    Missing tokens are '', later tokens are dropped, NULL stays NULL, and
    leading or doubled spaces give empty tokens (no trimming).
    """
    return F.split_part(F.col(col), F.lit(" "), F.lit(part))


def integer_key(col: Column) -> Column:
    """Read a text reference as a 64-bit integer key.

    Decimal digits with an optional sign (leading zeros allowed) are read by
    value; a number too large for BIGINT can equal no key and reads NULL;
    NULL stays NULL; any other text fails the job, whatever the session's
    ANSI setting.
    """
    return (F.when(col.isNull(), F.lit(None).cast("bigint"))
            .when(col.rlike(SIGNED_DIGITS), col.try_cast("bigint"))
            .otherwise(F.raise_error(F.concat(F.lit("not an integer key: "), col))
                       .cast("bigint")))


# Change rules.  Each returns a predicate over a new value and a stored
# value that is true only when the row counts as changed.  Comparisons with
# NULL are unknown, which a filter treats as false.

def strict(new: Column, old: Column) -> Column:
    """Both present and different."""
    return new != old


def ignore_case(new: Column, old: Column) -> Column:
    """Both present and different after lower-casing both."""
    return F.lower(new) != F.lower(old)


def null_safe(new: Column, old: Column) -> Column:
    """Different, where NULL counts as a value (IS DISTINCT FROM)."""
    return ~new.eqNullSafe(old)


RULES = {"strict": strict, "ignore_case": ignore_case, "null_safe": null_safe}
