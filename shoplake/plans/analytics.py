"""Business reports over the mart, the staging tables and the raw exports:
sales by month, store and product type; orders whose amounts do not add up; the
order behind each social post; and every version a product ever had.

The ``*_SQL`` constants state the same results in DuckDB's dialect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.checks import wall_seconds
from shoplake.plans import duckdb_sql as sql
from shoplake.sources.store import TableStore


# -- sales ----------------------------------------------------------------------

def sales_report(mart: DataFrame) -> DataFrame:
    """Revenue, supply cost and margin in cents at four levels: 'type' (month, store
    and product type), 'store', 'month' and 'total'.

    The mart repeats an order line for each supply, so a line's price counts once
    and the costs of its rows are summed.  NULL amounts count 0; a NULL month,
    store or type is a group of its own.
    """
    same = ("price", "type", "store_id", "store_name", "ordered_at")
    lines = mart.groupBy("item_id", "order_id").agg(
        *[F.max(c).alias(c) for c in same], F.sum("cost").alias("cost"))
    # An order has one month and store but may have several types.  Marking one of
    # them makes its orders add up at the levels above, without a distinct count.
    by_order = lines.groupBy("order_id", "type").agg(
        F.trunc(F.max("ordered_at").cast("date"), "month").alias("month"),
        F.max("store_id").alias("store_id"), F.max("store_name").alias("store_name"),
        F.count("*").alias("n_lines"), F.sum("price").alias("price"), F.sum("cost").alias("cost"))
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("type")) == 1
    by_type = (by_order.withColumn("first", first.cast("bigint"))
               .groupBy("month", "store_id", "store_name", "type")
               .agg(F.count("*").alias("with_type"), F.sum("first").alias("orders"),
                    *[F.sum(c).alias(c) for c in ("n_lines", "price", "cost")]))
    store = [F.col(c) for c in ("month", "store_id", "store_name")]
    levels = by_type.groupingSets([[*store, F.col("type")], store, store[:1], []],
                                  *store, F.col("type"))
    level = (F.when(F.grouping("month") == 1, "total").when(F.grouping("store_id") == 1, "month")
             .when(F.grouping("type") == 1, "store").otherwise("type"))
    revenue, cost = (F.coalesce(F.sum(c), F.lit(0)) for c in ("price", "cost"))
    return levels.agg(
        level.alias("level"), F.sum("n_lines").alias("n_lines"),
        F.when(level == "type", F.sum("with_type")).otherwise(F.sum("orders")).alias("n_orders"),
        revenue.alias("revenue"), cost.alias("supply_cost"), (revenue - cost).alias("margin"),
    ).select("level", "month", "store_id", "store_name", "type", "n_lines", "n_orders", "revenue",
             "supply_cost", "margin")


SALES_REPORT_SQL = f"""
WITH lines AS (
    SELECT item_id, order_id, date_trunc('month', any_value(ordered_at))::DATE AS month,
           any_value(store_id) AS store_id, any_value(store_name) AS store_name,
           any_value(type) AS type, coalesce(any_value(price), 0) AS price,
           coalesce(sum(cost), 0) AS cost
    FROM ({sql.MART_NATURAL_AFTER_FULL_REFRESH}) GROUP BY item_id, order_id)
SELECT CASE WHEN grouping(month) = 1 THEN 'total' WHEN grouping(store_id) = 1 THEN 'month'
            WHEN grouping(type) = 1 THEN 'store' ELSE 'type' END AS level,
       month, store_id, store_name, type, count(*), count(DISTINCT order_id), sum(price)::BIGINT,
       sum(cost)::BIGINT, (sum(price) - sum(cost))::BIGINT
FROM lines
GROUP BY GROUPING SETS ((month, store_id, store_name, type), (month, store_id, store_name), (month), ())
HAVING count(*) > 0
"""


# -- amounts ----------------------------------------------------------------------

def unbalanced_orders(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Staged orders with lines of unknown price, or whose subtotal differs from
    their lines' prices or whose total differs from subtotal plus tax.

    Lines belong to an order by its raw number.  They are summed per number before
    they meet the orders, so repeated orders each get all lines and a number with
    very many lines costs no more than another.
    """
    prices = products.select(F.col("product_id").alias("__product"), "price")
    lines = (items.where("order_id is not null")
             .join(prices, F.col("product_id") == F.col("__product"), "left")
             .groupBy(F.col("order_id").alias("__order"))
             .agg(F.count("*").alias("n_lines"), F.count("price").alias("priced"),
                  F.sum("price").alias("total")))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0).cast("bigint"))
    found = orders.join(lines, F.col("source_id") == F.col("__order"), "left").select(
        "order_id", "source_id", zero("n_lines").alias("n_lines"),
        (zero("n_lines") - zero("priced")).alias("n_unpriced"), zero("total").alias("lines_total"),
        (F.col("subtotal") - zero("total")).alias("subtotal_gap"),
        (F.col("order_total") - F.col("subtotal") - F.col("tax_paid")).alias("total_gap"))
    balanced = (F.col("n_unpriced") == 0) & F.col("subtotal_gap").eqNullSafe(0) & F.col("total_gap").eqNullSafe(0)
    return found.where(~balanced)


UNBALANCED_ORDERS_SQL = f"""
WITH orders AS ({sql.STAGED_FIRST_LOAD["orders"]}), items AS ({sql.STAGED_FIRST_LOAD["items"]}),
     products AS ({sql.STAGED_FIRST_LOAD["products"]}),
     sums AS (
         SELECT o.order_id, o.source_id, count(i.item_id) AS n_lines,
                count(i.item_id) - count(p.price) AS n_unpriced,
                coalesce(sum(p.price), 0)::BIGINT AS lines_total,
                any_value(o.subtotal) AS subtotal, any_value(o.tax_paid) AS tax,
                any_value(o.order_total) AS total
         FROM orders o LEFT JOIN items i ON i.order_id = o.source_id
         LEFT JOIN products p ON p.product_id = i.product_id
         GROUP BY o.order_id, o.source_id)
SELECT order_id, source_id, n_lines, n_unpriced, lines_total, subtotal - lines_total AS subtotal_gap,
       total - subtotal - tax AS total_gap
FROM sums
WHERE n_unpriced > 0 OR subtotal_gap IS DISTINCT FROM 0 OR total_gap IS DISTINCT FROM 0
"""


# -- posts ------------------------------------------------------------------------

def _hour(t: str) -> Column:
    return F.unix_date(F.col(t).cast("date")) * 24 + F.hour(t)


def posts_with_latest_order(posts: DataFrame, orders: DataFrame) -> DataFrame:
    """Each post (id, user_id, tweeted_at) with its author's latest order up to then.

    Of orders at the same time the greatest id, then store, counts.  Posts without
    such an order stay, with NULLs.

    Posts and orders are not joined in pairs.  A running maximum finds the order
    within the hour of the post; another, over one row per author and hour, carries
    the latest order of earlier hours forward.  A very busy author is thus spread
    over as many groups as there are hours.
    """
    posts = posts.select(F.col("id").alias("post_id"), "user_id", "tweeted_at")
    placed = orders.where("customer is not null and ordered_at is not null").select(
        F.col("customer").alias("user"), F.col("ordered_at").alias("at"), _hour("ordered_at").alias("hour"),
        F.struct("ordered_at", "id", "store_id").alias("order")).distinct()
    known = F.col("user_id").isNotNull() & F.col("tweeted_at").isNotNull()
    asked = posts.where(known).select(
        F.col("user_id").alias("user"), F.col("tweeted_at").alias("at"), _hour("tweeted_at").alias("hour"),
        F.struct(*posts.columns).alias("post"))
    events = asked.unionByName(placed, allowMissingColumns=True)

    so_far = Window.partitionBy("user", "hour").orderBy("at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = events.withColumn("latest", F.max("order").over(so_far)).where("post is not null")
    before = Window.partitionBy("user").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("user", "hour").agg(F.max("order").alias("order"))
               .select("user", "hour", F.max("order").over(before).alias("earlier")))
    linked = (within.join(carried, ["user", "hour"])
              .select("post.*", F.coalesce("latest", "earlier").alias("order")))
    found = linked.unionByName(posts.where(~known), allowMissingColumns=True)
    since = F.floor(wall_seconds(F.col("tweeted_at")) - wall_seconds(F.col("order.ordered_at")))
    return found.select("post_id", "user_id", "tweeted_at", F.col("order.id").alias("order_id"),
                        "order.store_id", "order.ordered_at", since.cast("bigint").alias("seconds_since"))


POSTS_WITH_LATEST_ORDER_SQL = """
SELECT t.id, t.user_id, t.tweeted_at, o.id, o.store_id, o.ordered_at,
       floor(epoch(t.tweeted_at) - epoch(o.ordered_at))::BIGINT
FROM (SELECT *, row_number() OVER () AS n FROM raw_tweets WHERE load_id = 1) t
LEFT JOIN (SELECT * FROM raw_orders WHERE load_id = 1) o
       ON o.customer = t.user_id AND o.ordered_at <= t.tweeted_at
QUALIFY row_number() OVER (PARTITION BY t.n ORDER BY o.ordered_at DESC NULLS LAST,
                           o.id DESC NULLS LAST, o.store_id DESC NULLS LAST) = 1
"""


# -- product versions ---------------------------------------------------------------

VERSION = ("sku", "name", "type", "price", "description")


class ProductHistory:
    """Stored versions of products, each with the first and last export of an
    unbroken run that holds it.  Exports are applied in ascending order."""

    TABLE = "product_history"

    def __init__(self, store: TableStore):
        self.store = store

    def apply(self, export: DataFrame, load_id: int) -> None:
        """Extend runs that end at the export before this one, and start new ones.

        An export already applied changes nothing; one older than the last applied
        is refused, as it would have to split runs.
        """
        stored = self.store.current(self.TABLE)
        last = stored.props["load_id"] if stored else None
        if last == load_id:
            return
        if last is not None and load_id < last:
            raise ValueError(f"export {load_id} comes after export {last} in the product history")
        load = F.lit(load_id).cast("int")
        runs = (export.where("sku is not null").select(*VERSION).distinct()
                .select(*VERSION, load.alias("first_load"), load.alias("last_load")))
        if stored:
            held = self.store.read(self.TABLE, stored)
            runs = (runs.unionByName(held.where(F.col("last_load") == last)).groupBy(*VERSION)
                    .agg(F.min("first_load").alias("first_load"), F.max("last_load").alias("last_load"))
                    .unionByName(held.where(F.col("last_load") < last)))
        self.store.publish(self.TABLE, runs, props={"load_id": load_id}, cluster_by=["sku"])

    def read(self) -> DataFrame:
        latest = self.store.current(self.TABLE).props["load_id"]
        return self.store.read(self.TABLE).withColumn("is_current", F.col("last_load") == latest)


PRODUCT_HISTORY_SQL = """
WITH loads AS (SELECT load_id, row_number() OVER (ORDER BY load_id) AS n
               FROM (SELECT DISTINCT load_id FROM raw_products)),
     held AS (SELECT DISTINCT sku, name, type, price, description, load_id, n
              FROM raw_products JOIN loads USING (load_id) WHERE sku IS NOT NULL),
     runs AS (SELECT *, n - row_number() OVER (PARTITION BY sku, name, type, price, description
                                               ORDER BY n) AS run FROM held)
SELECT sku, name, type, price, description, min(load_id), max(load_id),
       max(load_id) = (SELECT max(load_id) FROM loads)
FROM runs GROUP BY sku, name, type, price, description, run
"""
