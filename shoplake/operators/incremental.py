"""Change detection and keyed upserts between a source snapshot and a table.

All of it is joins on the match key.  Change detection left-joins each
source row to a one-row-per-key summary of the stored rows (each source row
at most once, however many stored rows share its key), and an upsert is an
anti join of the stored rows against the applied keys plus a union.  NULL
key parts never match, as in SQL equality.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.expressions import RULES

Rule = tuple[str, str]  # (rule name, column)


def _key_cond(left: DataFrame, right: DataFrame, keys: list[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b,
                  [left[k] == right[f"{prefix}{k}"] for k in keys])


def _rule_aggregates(rule: str, col: str, i: int) -> list[Column]:
    """Per-key summaries of stored values that decide a rule."""
    v = F.lower(F.col(col)) if rule == "ignore_case" else F.col(col)
    aggs = [F.min(v).alias(f"__mn{i}"), F.max(v).alias(f"__mx{i}")]
    if rule == "null_safe":
        aggs += [F.count(F.lit(1)).alias(f"__na{i}"), F.count(v).alias(f"__nn{i}")]
    return aggs


def _rule_holds(rule: str, new: Column, i: int) -> Column:
    """True when some stored row of the key differs from ``new`` by the rule.

    For a strict or case-insensitive rule, some present stored value differs
    from a present ``new`` exactly when the smallest or largest one does.
    For the null-safe rule, a NULL ``new`` differs from any present value,
    and a present one from any NULL or any other value.
    """
    v = F.lower(new) if rule == "ignore_case" else new
    mn, mx = F.col(f"__mn{i}"), F.col(f"__mx{i}")
    other_value = (mn != v) | (mx != v)
    if rule == "null_safe":
        return F.when(v.isNull(), F.col(f"__nn{i}") > 0).otherwise(
            (F.col(f"__na{i}") > F.col(f"__nn{i}")) | F.coalesce(other_value, F.lit(False)))
    return v.isNotNull() & mn.isNotNull() & other_value


def detect_changes(src: DataFrame, existing: DataFrame, keys: list[str],
                   rules: list[Rule], reason_col: str | None = None) -> DataFrame:
    """Source rows that are new, or that differ from some stored row with
    the same key by any rule.  With ``reason_col`` each row is tagged
    'new' or 'changed'.

    "Some stored row differs by rule A or rule B" is "some row differs by
    A, or some row differs by B", and each of those depends only on a few
    per-key aggregates of the stored values.  So the stored rows are
    reduced to one summary row per key (partial aggregation: a hot key
    collapses map-side) and each source row meets at most one summary in
    a single left join -- no pairs of rows within a key are formed.
    """
    for r, _ in rules:
        if r not in RULES:
            raise ValueError(f"unknown change rule {r!r}")
    nonnull = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    aggs = [a for i, (r, c) in enumerate(rules) for a in _rule_aggregates(r, c, i)]
    summary = (existing.where(nonnull).groupBy(*keys)
               .agg(F.lit(True).alias("__seen"), *aggs))
    summary = summary.select(*[F.col(k).alias(f"__ex_{k}") for k in keys],
                             *[c for c in summary.columns if c.startswith("__")])
    joined = src.join(summary, _key_cond(src, summary, keys, "__ex_"), "left")
    seen = F.col("__seen").isNotNull()
    changed = reduce(lambda a, b: a | b,
                     [F.coalesce(_rule_holds(r, src[c], i), F.lit(False))
                      for i, (r, c) in enumerate(rules)], F.lit(False))
    out = joined.where(~seen | changed)
    if reason_col:
        out = out.withColumn(reason_col, F.when(seen, "changed").otherwise("new"))
    return out.select(*src.columns, *([reason_col] if reason_col else []))


def upsert(existing: DataFrame, applied: DataFrame, keys: list[str]) -> DataFrame:
    """Delete+insert: drop stored rows whose key equals an applied row's key,
    then add the applied rows.  Stored columns missing from the applied rows
    (for example a column added to the table later) read NULL on inserts."""
    gone = applied.select(*[F.col(k).alias(f"__ap_{k}") for k in keys])
    kept = existing.join(gone, _key_cond(existing, gone, keys, "__ap_"), "left_anti")
    cols = existing.columns
    extra = [c for c in applied.columns if c not in cols]
    return kept.unionByName(applied.drop(*extra), allowMissingColumns=True).select(*cols)


def keep_stable_keys(applied: DataFrame, existing: DataFrame, keys: list[str],
                     key: str) -> DataFrame:
    """Let changed rows keep their stored surrogate key.

    An applied row whose match key exists in the table takes the smallest
    stored key of that match key; when several applied rows share a match
    key, only the first in key order does.  Aggregations are partial
    (map-side) and the final join is on the unique new key, so a hot match
    key does not land in one task.
    """
    nonnull = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    old = (existing.where(nonnull).groupBy(*keys)
           .agg(F.min(key).alias("__old")))
    first = (applied.where(nonnull).groupBy(*keys)
             .agg(F.min(key).alias("__first")))
    swap = first.join(old, keys).select("__first", "__old")
    out = applied.join(swap, applied[key] == swap["__first"], "left")
    return (out.withColumn(key, F.coalesce(F.col("__old"), F.col(key)))
            .drop("__first", "__old"))
