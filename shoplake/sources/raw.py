"""Raw exports: one Parquet table per entity, several full exports each.

Each raw table holds complete snapshots of its entity told apart by
``load_id``.  Reading one export filters on ``load_id``, which Spark pushes
into the Parquet scan (row-group statistics skip other exports).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("raw_customers", "raw_stores", "raw_products", "raw_supplies",
              "raw_orders", "raw_items", "raw_tweets")

# Natural key of each raw table: (key column, second key column or None).
RAW_KEYS = {
    "raw_customers": ("id", None), "raw_stores": ("id", None),
    "raw_products": ("sku", None), "raw_supplies": ("id", "sku"),
    "raw_orders": ("id", None), "raw_items": ("id", None), "raw_tweets": ("id", None),
}


class RawExports:
    """Access to the raw tables under one folder (``<dir>/<table>.parquet``)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def export(self, table: str, load_id: int) -> DataFrame:
        """Rows of one export, without the ``load_id`` column."""
        return self.table(table).where(F.col("load_id") == F.lit(load_id)).drop("load_id")

    def load_ids(self, tables: tuple[str, ...] = RAW_TABLES) -> list[int]:
        """Every export number present in any of ``tables``, ascending."""
        df = None
        for t in tables:
            ids = self.table(t).select("load_id").distinct()
            df = ids if df is None else df.union(ids)
        return sorted(r[0] for r in df.distinct().collect())
