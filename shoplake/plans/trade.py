"""What the raw exports say about trade: orders sent twice, products bought together,
and next week's demand.

The ``*_SQL`` constants state the same results in DuckDB's dialect.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.checks import wall_seconds

# -- re-sent orders ---------------------------------------------------------------

CONTENT = ("customer", "store_id", "ordered_at", "subtotal", "tax_paid", "order_total")


def resent_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders of the export ``after`` with a new number but the content of one ``before``.

    Returns order_id; original_id, the first of the earlier numbers with that content;
    n_originals, how many these are; and order_total, the largest that matches.  Orders
    without number or time are left out.  Earlier orders meet as one row per content, so
    contents that many orders share make no pairs.
    """
    old, new = (e.where("id is not null and ordered_at is not null").select("id", *CONTENT).distinct()
                for e in (before, after))
    fresh = new.join(old.select("id").distinct(), "id", "left_anti").withColumnRenamed("id", "order_id")
    contents = old.groupBy(*(F.col(c).alias(f"old_{c}") for c in CONTENT)).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    same = lambda left, right: reduce(lambda a, b: a & b, (left[c].eqNullSafe(right[f"old_{c}"]) for c in CONTENT))
    found = (fresh.join(contents, same(fresh, contents)).groupBy("order_id")
             .agg(F.min("first").alias("original_id"), F.sum("n").alias("n"), F.count("*").alias("contents"),
                  F.max("order_total").alias("order_total")))
    # Few orders have several contents; only there may an earlier number count twice.
    several = found.where("contents > 1").select("order_id").join(fresh, "order_id")
    ids = old.withColumnsRenamed({c: f"old_{c}" for c in CONTENT})
    exact = several.join(ids, same(several, ids)).groupBy("order_id").agg(F.count_distinct("id").alias("exact"))
    return found.join(exact, "order_id", "left").select(
        "order_id", "original_id", F.coalesce("exact", "n").alias("n_originals"), "order_total")


RESENT_ORDERS_SQL = """
WITH o AS (SELECT * FROM raw_orders WHERE id IS NOT NULL AND ordered_at IS NOT NULL)
SELECT b.id, min(a.id), count(DISTINCT a.id), max(b.order_total)
FROM o b JOIN o a ON a.load_id = 1 AND a.ordered_at = b.ordered_at AND a.customer IS NOT DISTINCT FROM b.customer
    AND a.store_id IS NOT DISTINCT FROM b.store_id AND a.subtotal IS NOT DISTINCT FROM b.subtotal
    AND a.tax_paid IS NOT DISTINCT FROM b.tax_paid AND a.order_total IS NOT DISTINCT FROM b.order_total
WHERE b.load_id = 2 AND b.id NOT IN (SELECT id FROM o WHERE load_id = 1)
GROUP BY b.id
"""


# -- products bought together -----------------------------------------------------

def bought_together(items: DataFrame, partners: int = 10) -> DataFrame:
    """The products most often bought with each product (sku), beyond chance.

    A product counts once per order.  Partners rank by how many more orders hold both
    than if they were bought independently; ties go by sku.  ``lift`` is the ratio of
    the two.
    """
    lines = items.where("order_id is not null and sku is not null").select("order_id", "sku").distinct()
    # Kept once, as it is read four times.
    lines = lines.checkpoint(eager=True)
    orders = lines.select("order_id").distinct().count()
    sold = lines.groupBy("sku").agg(F.count("*").alias("n"))
    both = (lines.join(lines.select("order_id", F.col("sku").alias("partner_sku")), "order_id").where("sku <> partner_sku")
            .groupBy("sku", "partner_sku").agg(F.count("*").alias("n_together")))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    surplus = exact("n_together") * F.lit(orders).cast("decimal(19,0)") - exact("n") * exact("partner_n")
    ranked = Window.partitionBy("sku").orderBy(F.desc("surplus"), "partner_sku")
    return (both.join(sold, "sku").join(sold.toDF("partner_sku", "partner_n"), "partner_sku")
            .withColumn("surplus", surplus).where("surplus > 0").withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= partners)
            .select("sku", "rank", "partner_sku", "n_together",
                    (F.col("n_together") * F.lit(float(orders)) / (F.col("n").cast("double") * F.col("partner_n"))).alias("lift")))


BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT order_id, sku FROM raw_items WHERE load_id = 1 AND order_id IS NOT NULL AND sku IS NOT NULL),
     n AS (SELECT sku, count(*)::HUGEINT AS n FROM l GROUP BY sku),
     p AS (SELECT a.sku, b.sku AS partner, count(*) AS ab, (SELECT count(DISTINCT order_id) FROM l)::HUGEINT AS total
           FROM l a JOIN l b ON a.order_id = b.order_id AND a.sku <> b.sku GROUP BY ALL)
SELECT p.sku, row_number() OVER (PARTITION BY p.sku ORDER BY ab * total - x.n * y.n DESC, partner) AS rank, partner, ab,
       (ab * total)::DOUBLE / (x.n * y.n)::DOUBLE
FROM p JOIN n x ON x.sku = p.sku JOIN n y ON y.sku = partner
WHERE ab * total > x.n * y.n QUALIFY rank <= 10
"""


# -- demand -----------------------------------------------------------------------

WEEK = dt.datetime(2024, 12, 25)
DAY = 86_400


def demand_forecast(orders: DataFrame, items: DataFrame, week: dt.datetime = WEEK, keep: float = 0.97) -> DataFrame:
    """Sales of each product in each store in the seven days from ``week``, as expected and
    as they were.

    A sale is a distinct (item, sku, store, time).  The forecast is the product's mean rate
    in the store, in which a day counts ``keep`` times the day after it.  One more week
    stands in the mean: what the store's and the product's own totals would give, so that
    rare products lean on both.  Sales from ``week`` on don't enter it.
    """
    sales = (items.where("order_id is not null").select("order_id", F.col("id").alias("item"), "sku")
             .join(orders.select(F.col("id").alias("order_id"), "store_id", "ordered_at"), "order_id")
             .select("item", "sku", "store_id", "ordered_at").dropna().distinct())
    before = wall_seconds(F.lit(week).cast("timestamp_ntz")) - wall_seconds(F.col("ordered_at"))
    age = F.ceil(F.col("before") / DAY) - 1
    known = (sales.withColumn("before", before).where(F.col("before") > -7 * DAY).groupBy("store_id", "sku").agg(
        F.count(F.when(F.col("before").between(1, 7 * DAY), 1)).alias("sold_before"),
        F.count(F.when(F.col("before") <= 0, 1)).alias("sold"),
        F.sum(F.when(F.col("before") > 0, F.pow(F.lit(keep), age))).alias("past"), F.max(age).alias("oldest"))
        .where("past is not null"))
    # One row per product and store.
    known = known.checkpoint(eager=True)
    total = known.agg(F.sum("past").alias("all"), F.max("oldest")).first()
    weeks = sum(keep**d for d in range(int(total[1] or 0) + 1)) / 7
    per = lambda c: known.groupBy(c).agg(F.sum("past").alias(f"of_{c}"))
    usual = F.col("of_store_id") * F.col("of_sku") / F.lit(float(total[0] or 1)) / F.lit(weeks)
    return (known.join(per("store_id"), "store_id").join(per("sku"), "sku")
            .select("store_id", "sku", "sold_before", "sold", ((F.col("past") + usual) / F.lit(weeks + 1)).alias("forecast")))


DEMAND_FORECAST_SQL = """
WITH s AS (SELECT DISTINCT i.id, i.sku, o.store_id, o.ordered_at, epoch(TIMESTAMP '2024-12-25') - epoch(o.ordered_at) AS before
           FROM raw_items i JOIN raw_orders o ON o.id = i.order_id AND o.load_id = 1
           WHERE i.load_id = 1 AND i.id IS NOT NULL AND i.sku IS NOT NULL AND o.store_id IS NOT NULL AND o.ordered_at IS NOT NULL),
     w AS (SELECT *, pow(0.97, ceil(before / 86400) - 1) AS weight FROM s WHERE before > 0),
     t AS (SELECT sum(weight) AS every, (SELECT sum(pow(0.97, d)) / 7 FROM range((SELECT (max(ceil(before / 86400)))::BIGINT FROM w)) r(d)) AS weeks FROM w),
     k AS (SELECT store_id, sku, sum(weight) AS past, count(*) FILTER (before <= 7 * 86400) AS sold_before FROM w GROUP BY ALL)
SELECT store_id, sku, sold_before,
       (SELECT count(*) FROM s WHERE s.store_id = k.store_id AND s.sku = k.sku AND before <= 0 AND before > -7 * 86400),
       (past + sum(past) OVER (PARTITION BY store_id) * sum(past) OVER (PARTITION BY sku) / every / weeks) / (weeks + 1)
FROM k, t
"""
