"""Reports on trade and the erasure of customers, against SQL and small made-up rows."""

import datetime as dt
import os

import pytest
from test_oracle import Oracle, rows

from shoplake.plans import duckdb_sql, erasure, jobs, trade
from shoplake.sources.raw import RawExports

REPORTS = {
    "resent": (jobs.resent_orders, trade.RESENT_ORDERS_SQL),
    "together": (jobs.products_bought_together, trade.BOUGHT_TOGETHER_SQL),
    "demand": (jobs.product_demand_forecast, trade.DEMAND_FORECAST_SQL),
    "erased": (jobs.customer_erasure, duckdb_sql.CUSTOMERS_AND_POSTS_TO_ERASE),
}


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_reports_equal_their_sql(spark, name, data):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], data)
    job, statement = REPORTS[name]
    rounded = lambda found: {tuple(round(v, 6) if isinstance(v, float) else v for v in r): n for r, n in found.items()}
    assert rounded(rows(job(spark, folder))) == rounded(Oracle(folder)(statement))


def test_forecast_beats_last_week_and_ignores_what_follows(spark, sf_medium):
    raw = RawExports(spark, sf_medium)
    orders, items = raw.export("raw_orders", 1), raw.export("raw_items", 1)
    found = trade.demand_forecast(orders, items).collect()
    error = lambda c: sum((r[c] - r.sold) ** 2 for r in found)
    assert error("forecast") < error("sold_before") and min(r.forecast for r in found) >= 0
    early = trade.demand_forecast(orders.where("ordered_at < '2024-12-25'"), items).collect()
    assert {(r.store_id, r.sku): round(r.forecast, 9) for r in early} == {(r.store_id, r.sku): round(r.forecast, 9) for r in found}


def test_an_order_with_several_contents(spark):
    # Made-up orders: number 9 matches the first two in one row and the second again in another.
    day = dt.datetime(2024, 5, 1, 9)
    schema = "id string, customer string, store_id string, ordered_at timestamp_ntz, subtotal long, tax_paid long, order_total long"
    before = [("1", "a", "s", day, 1, 1, 2), ("2", "a", "s", day, 1, 1, 2), ("2", None, "s", day, 5, 1, None), ("3", "b", "s", None, 1, 1, 2)]
    after = [("9", "a", "s", day, 1, 1, 2), ("9", None, "s", day, 5, 1, None), ("3", "b", "s", None, 1, 1, 2), ("1", "a", "s", day, 1, 1, 2)]
    got = trade.resent_orders(*(spark.createDataFrame(r, schema) for r in (before, after)))
    assert [tuple(r) for r in got.collect()] == [("9", "1", 2, 2)]


def test_erased_customers_stay_away_and_sales_stay(spark, sf_medium):
    raw = RawExports(spark, sf_medium)
    wh = jobs.incremental_refresh(spark, sf_medium)
    gone = erasure.leavers(raw.export("raw_customers", 1), raw.export("raw_customers", 2)).checkpoint()
    mart = spark.table("flat_items").drop("first_name")
    before = rows(mart)
    treated = rows(erasure.erase_customers(wh, gone))
    assert treated and treated == Oracle(sf_medium)(duckdb_sql.CUSTOMERS_AND_POSTS_TO_ERASE)
    assert rows(spark.table("flat_items").drop("first_name")) == before
    assert erasure.erase_customers(wh, gone).count() == 0
    names = {r.id for r in gone.collect()}
    wh.refresh(raw, 2)
    for table, person in (("customers", "source_id"), ("tweets", "user_id")):
        assert not names & {r[0] for r in wh.table(table).select(person).collect()}
        # No file that is left holds one of them either.
        files = spark.read.parquet(f"{wh.store.root}/{table}/data-*")
        assert not names & {r[0] for r in files.select(person).collect()}
