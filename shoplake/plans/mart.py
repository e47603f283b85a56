"""The order-item mart: one wide row per order line and supply.

Items join their order and the order's customer (inner: lines without
either drop out; orders meet customers first), then the order's store,
the product's supplies and the product (left: no match gives NULLs).  An item whose product has k supplies
appears k times.  ``order_join="cast"`` reads the item's order reference as
a decimal integer and matches the order's surrogate key (non-integer text
fails the job); ``"natural"`` matches the order's raw number text exactly.

Join strategy is Spark's: stores, products and supplies are catalogue-sized
and fall under the broadcast threshold by their stored size; items, orders
and customers grow with the data and sort-merge, with adaptive execution
splitting hot customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.expressions import integer_key

MART_COLUMNS = ("item_id", "product_name", "type", "price", "description", "order_id",
                "ordered_at", "first_name", "store_id", "store_name", "opened_at",
                "tax_rate", "supply_id", "cost", "perishable")


def flat_items(items: DataFrame, orders: DataFrame, customers: DataFrame,
               stores: DataFrame, supplies: DataFrame, products: DataFrame,
               order_join: str = "cast") -> DataFrame:
    o = orders.select(F.col("order_id").alias("__o_id"), F.col("source_id").alias("__o_src"),
                      F.col("customer_id").alias("__o_cust"),
                      F.col("store_id").alias("__o_store"), "ordered_at")
    c = customers.select(F.col("customer_id").alias("__c_id"), "first_name")
    # Orders meet their customers before the (larger) order lines do, so a
    # sort-merge plan shuffles order rows, not line rows, by customer.
    oc = o.join(c, o["__o_cust"] == c["__c_id"])
    i = items.select("item_id", F.col("order_id").alias("__i_order"),
                     F.col("product_id").alias("__i_product"))
    if order_join == "cast":
        j = i.join(oc, integer_key(i["__i_order"]) == oc["__o_id"])
    elif order_join == "natural":
        j = i.join(oc, i["__i_order"] == oc["__o_src"])
    else:
        raise ValueError(f"order_join must be 'cast' or 'natural', not {order_join!r}")
    s = stores.select(F.col("store_id").alias("__s_id"), "store_name", "opened_at", "tax_rate")
    j = j.join(s, j["__o_store"] == s["__s_id"], "left")
    u = supplies.select("supply_id", F.col("product_id").alias("__u_product"),
                        "cost", "perishable")
    j = j.join(u, j["__i_product"] == u["__u_product"], "left")
    p = products.select(F.col("product_id").alias("__p_id"),
                        F.col("name").alias("product_name"), "type", "price", "description")
    j = j.join(p, j["__i_product"] == p["__p_id"], "left")
    j = j.withColumnRenamed("__o_id", "order_id").withColumnRenamed("__s_id", "store_id")
    return j.select(*MART_COLUMNS)


# The same mart as a SQL view over the published staging views, so it
# follows them as they are re-pointed at new versions.
FLAT_ITEMS_VIEW = """
CREATE OR REPLACE {kind} {mart} AS
SELECT i.item_id, p.name AS product_name, p.type, p.price, p.description,
       o.order_id, o.ordered_at, c.first_name, s.store_id, s.store_name,
       s.opened_at, s.tax_rate, u.supply_id, u.cost, u.perishable
FROM {items} i
JOIN ({orders} o JOIN {customers} c ON o.customer_id = c.customer_id) ON {order_cond}
LEFT JOIN {stores} s ON o.store_id = s.store_id
LEFT JOIN {supplies} u ON i.product_id = u.product_id
LEFT JOIN {products} p ON i.product_id = p.product_id
"""

_ORDER_COND = {
    "cast": ("CASE WHEN i.order_id IS NULL THEN NULL "
             "WHEN i.order_id RLIKE '^[+-]?[0-9]+\\\\z' THEN try_cast(i.order_id AS BIGINT) "
             "ELSE CAST(raise_error(concat('not an integer key: ', i.order_id)) AS BIGINT) "
             "END = o.order_id"),
    "natural": "i.order_id = o.source_id",
}


def create_mart_view(spark: SparkSession, view_names: dict[str, str],
                     mart: str = "flat_items", order_join: str = "cast", lasting: bool = False) -> None:
    """Publish the mart as a view over the named staging views: for this session, or
    in the catalog (``lasting``), where the staging views must be as well."""
    kind = "VIEW" if lasting else "TEMP VIEW"
    spark.sql(FLAT_ITEMS_VIEW.format(kind=kind, mart=mart, order_cond=_ORDER_COND[order_join],
                                     **view_names))
