"""Staging models: raw export rows -> keyed staging rows.

Each model shapes one raw export (renames, name splitting, foreign-key
lookups against already staged dimensions), numbers the shaped rows with a
dense surrogate key in a fixed total order, and either replaces the stored
table (full load) or applies the rows that are new or changed by the
model's rules (incremental load), deleting and re-inserting by match key.

Numbering order: the natural key (decimal-digit values first by value, then
other text by code point, NULL last), then the model's remaining columns
ascending with NULLs last.  Every source row uses up a key, applied or not,
so the high-water mark advances by the source row count on every run.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.expressions import ascending, natural_order, split_name
from shoplake.operators.keys import lookup_key


@dataclass(frozen=True)
class Model:
    """How one staging table is built and maintained."""

    name: str                       # staging table name
    raw: str                        # raw table it reads
    key: str                        # surrogate key column
    match: tuple[str, ...]          # match (natural) key of staged rows
    columns: tuple[str, ...]        # stored columns, in order
    rules: tuple[tuple[str, str], ...]  # change rules (rule, column)
    order: Callable[[], list[Column]]   # numbering order over shaped rows
    shape: Callable[..., DataFrame]     # (raw, **dims) -> shaped rows
    depends: tuple[str, ...] = ()       # staged dimensions it looks up
    check_pk: bool = False              # primary key test before publish
    cluster_by: tuple[str, ...] = ()    # lookup layout of the stored files
    published: tuple[str, ...] | None = None  # columns readers see
    natural: str = "source_id"          # column holding the natural key text
    compared: tuple[str, ...] = field(default=())  # reconciliation columns
    person: str | None = None           # column with the id of the customer a row is about

    @property
    def output(self) -> tuple[str, ...]:
        return self.published or self.columns


def _customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").alias("source_id"),
        split_name("name", 1).alias("first_name"),
        split_name("name", 2).alias("last_name"),
        F.col("name").alias("full_name"))


def _stores(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").alias("source_id"), F.col("name").alias("store_name"),
        "opened_at", "tax_rate")


def _products(raw: DataFrame) -> DataFrame:
    return raw.select("sku", "name", "type", "price", "description")


def _orders(raw: DataFrame, customers: DataFrame, stores: DataFrame) -> DataFrame:
    o = raw.select(F.col("id").alias("source_id"), F.col("customer").alias("__customer"),
                   F.col("store_id").alias("__store"), "ordered_at", "subtotal",
                   "tax_paid", "order_total")
    o = lookup_key(o, customers, "__customer", "source_id", "customer_id")
    o = lookup_key(o, stores, "__store", "source_id", "store_id")
    return o


def _items(raw: DataFrame, products: DataFrame) -> DataFrame:
    i = raw.select(F.col("id").alias("source_id"), "order_id",
                   F.col("sku").alias("__sku"))
    return lookup_key(i, products, "__sku", "sku", "product_id")


def _supplies(raw: DataFrame, products: DataFrame) -> DataFrame:
    s = raw.select(F.col("id").alias("source_id"), "name", "cost", "perishable",
                   F.col("sku").alias("__sku"))
    return lookup_key(s, products, "__sku", "sku", "product_id")


def _tweets(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("id").alias("source_id"), "user_id", "tweeted_at",
                      "content")


CUSTOMERS = Model(
    name="customers", raw="raw_customers", key="customer_id", match=("source_id",),
    columns=("customer_id", "source_id", "first_name", "last_name", "full_name"),
    rules=(("ignore_case", "full_name"),),
    order=lambda: natural_order("source_id") + ascending(["full_name"]),
    shape=_customers, cluster_by=("customer_id",),
    compared=("first_name", "last_name", "full_name"), person="source_id")

STORES = Model(
    name="stores", raw="raw_stores", key="store_id", match=("source_id",),
    columns=("store_id", "source_id", "store_name", "opened_at", "tax_rate"),
    rules=(("ignore_case", "store_name"),),
    order=lambda: natural_order("source_id") + ascending(["store_name", "opened_at", "tax_rate"]),
    shape=_stores, check_pk=True, cluster_by=("store_id",),
    compared=("store_name", "opened_at", "tax_rate"))

PRODUCTS = Model(
    name="products", raw="raw_products", key="product_id", match=("sku",),
    columns=("product_id", "sku", "name", "type", "price", "description"),
    rules=(("ignore_case", "name"), ("ignore_case", "description"),
           ("strict", "price"), ("strict", "type")),
    order=lambda: natural_order("sku") + ascending(["name", "type", "price", "description"]),
    shape=_products, check_pk=True, cluster_by=("sku",), natural="sku",
    compared=("name", "type", "price", "description"))

ORDERS = Model(
    name="orders", raw="raw_orders", key="order_id", match=("source_id",),
    columns=("order_id", "source_id", "customer_id", "store_id", "ordered_at",
             "subtotal", "tax_paid", "order_total"),
    rules=(("strict", "order_total"), ("strict", "ordered_at")),
    order=lambda: natural_order("source_id") + ascending(
        ["__customer", "__store", "ordered_at", "subtotal", "tax_paid", "order_total",
         "customer_id", "store_id"]),
    shape=_orders, depends=("customers", "stores"), check_pk=True,
    cluster_by=("order_id",),
    compared=("ordered_at", "subtotal", "tax_paid", "order_total"))

ITEMS = Model(
    name="items", raw="raw_items", key="item_id", match=("source_id",),
    columns=("item_id", "source_id", "order_id", "product_id"),
    rules=(("strict", "order_id"), ("strict", "product_id")),
    order=lambda: natural_order("source_id") + ascending(["order_id", "__sku", "product_id"]),
    shape=_items, depends=("products",), cluster_by=("item_id",),
    compared=("order_id",))

SUPPLIES = Model(
    name="supplies", raw="raw_supplies", key="supply_id", match=("source_id", "product_id"),
    columns=("supply_id", "source_id", "name", "cost", "perishable", "product_id"),
    rules=(("ignore_case", "name"), ("strict", "cost"), ("null_safe", "perishable")),
    order=lambda: natural_order("source_id") + ascending(
        ["__sku", "name", "cost", "perishable", "product_id"]),
    shape=_supplies, depends=("products",), check_pk=True,
    cluster_by=("source_id", "product_id"),
    compared=("name", "cost", "perishable"))

TWEETS = Model(
    name="tweets", raw="raw_tweets", key="tweet_id", match=("source_id",),
    columns=("tweet_id", "source_id", "user_id", "tweeted_at", "content"),
    rules=(),
    order=lambda: natural_order("source_id") + ascending(["user_id", "tweeted_at", "content"]),
    shape=_tweets, cluster_by=("source_id",),
    published=("tweet_id", "tweeted_at", "content"),
    compared=("tweeted_at", "content"), person="user_id")

MODELS: dict[str, Model] = {m.name: m for m in
                            (CUSTOMERS, STORES, PRODUCTS, ORDERS, ITEMS, SUPPLIES, TWEETS)}
# Dependency order of a refresh: dimensions before the facts that look them up.
REFRESH_ORDER = ("customers", "stores", "products", "orders", "items", "supplies", "tweets")
