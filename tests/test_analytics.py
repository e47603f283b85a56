"""Business reports against their SQL statements and small made-up rows."""

import datetime as dt
import os

import pytest
from test_oracle import Oracle, rows

from shoplake.plans import analytics, jobs
from shoplake.session import new_run_dir
from shoplake.sources.store import TableStore

REPORTS = {
    "sales": (jobs.mart_sales_report, analytics.SALES_REPORT_SQL),
    "amounts": (jobs.order_amount_reconciliation, analytics.UNBALANCED_ORDERS_SQL),
    "posts": (jobs.post_latest_order, analytics.POSTS_WITH_LATEST_ORDER_SQL),
    "products": (jobs.product_history, analytics.PRODUCT_HISTORY_SQL),
}


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_reports_equal_their_sql(spark, name, data):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], data)
    job, statement = REPORTS[name]
    assert rows(job(spark, folder)) == Oracle(folder)(statement)


def test_sales_count_each_line_once(spark):
    day = dt.datetime(2024, 3, 9)
    mart = spark.createDataFrame(
        [(1, 7, day, 1, "North", "food", 500, 5), (1, 7, day, 1, "North", "food", 500, 40),
         (2, 7, day, 1, "North", "Food", None, None), (3, 8, None, None, None, None, 100, 1)],
        "item_id long, order_id long, ordered_at timestamp_ntz, store_id long, store_name string, "
        "type string, price long, cost long")
    got = {tuple(r)[:5]: tuple(r)[5:] for r in analytics.sales_report(mart).collect()}
    month = dt.date(2024, 3, 1)
    assert got == {
        ("type", month, 1, "North", "food"): (1, 1, 500, 45, 455),
        ("type", month, 1, "North", "Food"): (1, 1, 0, 0, 0),
        ("type", None, None, None, None): (1, 1, 100, 1, 99),
        ("store", month, 1, "North", None): (2, 1, 500, 45, 455),
        ("store", None, None, None, None): (1, 1, 100, 1, 99),
        ("month", month, None, None, None): (2, 1, 500, 45, 455),
        ("month", None, None, None, None): (1, 1, 100, 1, 99),
        ("total", None, None, None, None): (3, 2, 600, 46, 554)}
    assert analytics.sales_report(mart.limit(0)).count() == 0


def test_latest_order_across_hours_and_ties(spark):
    at = lambda h, m=0: dt.datetime(2024, 3, 10, h, m)
    posts = spark.createDataFrame(
        [("p1", "a", at(9)), ("p2", "a", at(9, 30)), ("p3", "a", at(23)), ("p4", "a", at(8)),
         ("p5", None, at(9)), ("p6", "b", None), ("p3", "a", at(23))],
        "id string, user_id string, tweeted_at timestamp_ntz")
    orders = spark.createDataFrame(
        [("1", "a", "s1", at(9)), ("2", "a", None, at(9)), ("2", "a", "s2", at(9)), ("0", "a", "s3", at(9, 20)),
         ("9", None, "s1", at(9)), ("8", "b", "s1", None)],
        "id string, customer string, store_id string, ordered_at timestamp_ntz")
    got = sorted((r.post_id, r.order_id, r.store_id, r.seconds_since)
                 for r in analytics.posts_with_latest_order(posts, orders).collect())
    late = ("p3", "0", "s3", 13 * 3600 + 2400)
    assert got == [("p1", "2", "s2", 0), ("p2", "0", "s3", 600), late, late,
                   ("p4", None, None, None), ("p5", None, None, None), ("p6", None, None, None)]


def test_product_version_that_comes_back(spark):
    history = analytics.ProductHistory(TableStore(spark, new_run_dir(spark, "history")))
    schema = "sku string, name string, type string, price long, description string"
    tea, cheap = ("T", "Tea", "drink", 300, None), ("T", "Tea", "drink", 200, None)
    for load, products in ((1, [tea, tea]), (4, [cheap, tea]), (5, [cheap]), (5, [tea]), (9, [tea])):
        history.apply(spark.createDataFrame(products, schema), load)
    got = sorted((r.price, r.first_load, r.last_load, r.is_current) for r in history.read().collect())
    assert got == [(200, 4, 5, False), (300, 1, 4, False), (300, 9, 9, True)]
    with pytest.raises(ValueError, match="export 3"):
        history.apply(spark.createDataFrame([tea], schema), 3)
