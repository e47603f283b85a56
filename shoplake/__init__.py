"""shoplake: incremental retail warehouse jobs on Spark.

Loads raw exports of a shop system, keeps staging tables (customers, stores,
products, orders, items, supplies, posts) current with dense surrogate keys,
change detection and keyed upserts, checks them, and publishes a wide
order-item mart.  Everything runs as Spark DataFrame / SQL jobs.
"""

__version__ = "0.1.0"
