"""Erasing customers who left: their names and posts go, sales figures stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.plans.warehouse import ERASED, Warehouse, erasure_mark


def leavers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customer ids of the export ``before`` that ``after`` no longer has."""
    return (before.where("id is not null").select("id").distinct()
            .join(after.where("id is not null").select("id"), "id", "left_anti"))


def erase_customers(warehouse: Warehouse, gone: DataFrame) -> DataFrame:
    """Erase the customers whose id is in ``gone`` (id) from the staging tables.

    Their customer rows keep only the surrogate key, so that orders and the mart stay
    whole, and their posts are deleted.  Digests of the ids stay in a table of their own,
    which keeps them out of later refreshes.  Versions of the two tables that this run
    made before are dropped; files of earlier runs are left to the storage's own
    clean-up.  Returns table_name, row_key and action for each row treated.
    """
    store = warehouse.store
    gone = gone.where("id is not null").select("id").distinct().checkpoint(eager=True)
    customers, posts = (warehouse.table(t) for t in ("customers", "tweets"))
    people = customers.join(gone.withColumnRenamed("id", "source_id"), "source_id", "left_semi")
    authors = gone.withColumnRenamed("id", "user_id")
    done = (people.select(F.lit("customers").alias("table_name"), F.col("customer_id").alias("row_key"), F.lit("blanked").alias("action"))
            .unionByName(posts.join(authors, "user_id", "left_semi").select(
                F.lit("tweets").alias("table_name"), F.col("tweet_id").alias("row_key"), F.lit("deleted").alias("action")))
            .checkpoint(eager=True))
    # First the marks: a job stopped after them can run again.
    store.append(ERASED, gone.select(erasure_mark(F.col("id")).alias("mark")))
    blank = people.select(*(F.col(c) if c == "customer_id" else F.lit(None).cast(people.schema[c].dataType).alias(c)
                            for c in customers.columns))
    store.replace_rows("customers", ["source_id"], gone.withColumnRenamed("id", "source_id"), blank, sort_within=["customer_id"])
    store.replace_rows("tweets", ["user_id"], authors, posts.limit(0), sort_within=["source_id"])
    for table in ("customers", "tweets"):
        store.drop_old_versions(table)
        store.register_view(table, warehouse.view_prefix + table)
    warehouse.publish_mart()
    return done
