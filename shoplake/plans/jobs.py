"""Runnable jobs: each takes a session and the folder of raw tables, runs
its steps against a fresh warehouse folder under the shared checkpoint
folder, and returns its result as a DataFrame over the stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans import analytics, erasure, landing, mart_maintenance, reports, trade
from shoplake.plans.models import MODELS, REFRESH_ORDER
from shoplake.plans.warehouse import Warehouse, run_in_dependency_order
from shoplake.session import new_run_dir
from shoplake.sources.raw import RawExports
from shoplake.sources.store import TableStore

def new_warehouse(spark: SparkSession, name: str = "warehouse") -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, name))


def _closure(table: str) -> list[str]:
    need = {table}
    for t in reversed(REFRESH_ORDER):
        if t in need:
            need.update(MODELS[t].depends)
    return [t for t in REFRESH_ORDER if t in need]


def stage_first_load(spark: SparkSession, data_dir: str, table: str,
                     load_id: int = 1) -> DataFrame:
    """Full load of one staging table (and the dimensions it looks up)."""
    wh, raw = new_warehouse(spark, f"stage-{table}"), RawExports(spark, data_dir)
    run_in_dependency_order(
        _closure(table), lambda t: wh.stage(t, raw.export(MODELS[t].raw, load_id), full=True),
        wh.parallelism)
    return wh.published(table)


def stage_next_load(spark: SparkSession, data_dir: str, table: str,
                    stable: tuple[str, ...] = ()) -> tuple[Warehouse, DataFrame]:
    """Full load of export 1, then export 2 applied incrementally to the
    table and the dimensions it looks up; ``stable`` names the tables whose
    changed rows keep their stored key."""
    wh, raw = new_warehouse(spark, f"stage-{table}"), RawExports(spark, data_dir)
    tables = _closure(table)
    run_in_dependency_order(
        tables, lambda t: wh.stage(t, raw.export(MODELS[t].raw, 1), full=True), wh.parallelism)
    run_in_dependency_order(
        tables, lambda t: wh.stage(t, raw.export(MODELS[t].raw, 2),
                                   key_policy="stable" if t in stable else "reissue"),
        wh.parallelism)
    return wh, wh.published(table)


def full_refresh(spark: SparkSession, data_dir: str, load_id: int = 1) -> Warehouse:
    wh = new_warehouse(spark)
    wh.refresh(RawExports(spark, data_dir), load_id, full=True)
    return wh


def incremental_refresh(spark: SparkSession, data_dir: str, key_policy: str = "reissue",
                        order_join: str = "cast", record_changes: bool = False) -> Warehouse:
    raw = RawExports(spark, data_dir)
    wh = new_warehouse(spark)
    wh.refresh(raw, 1, full=True, order_join=order_join)
    wh.refresh(raw, 2, key_policy=key_policy, order_join=order_join,
               record_changes=record_changes)
    return wh


# -- staging tables -------------------------------------------------------------

def stage_customers_full(spark, data_dir):
    return stage_first_load(spark, data_dir, "customers")


def stage_stores_full(spark, data_dir):
    return stage_first_load(spark, data_dir, "stores")


def stage_products_full(spark, data_dir):
    return stage_first_load(spark, data_dir, "products")


def stage_orders_full(spark, data_dir):
    return stage_first_load(spark, data_dir, "orders")


def stage_items_full(spark, data_dir):
    return stage_first_load(spark, data_dir, "items")


def stage_supplies_full(spark, data_dir):
    return stage_first_load(spark, data_dir, "supplies")


def stage_tweets_full(spark, data_dir):
    return stage_first_load(spark, data_dir, "tweets")


def stage_customers_incremental(spark, data_dir):
    return stage_next_load(spark, data_dir, "customers")[1]


def stage_stores_incremental(spark, data_dir):
    return stage_next_load(spark, data_dir, "stores")[1]


def stage_products_incremental(spark, data_dir):
    return stage_next_load(spark, data_dir, "products")[1]


def stage_orders_incremental(spark, data_dir):
    return stage_next_load(spark, data_dir, "orders")[1]


def stage_items_incremental(spark, data_dir):
    return stage_next_load(spark, data_dir, "items")[1]


def stage_supplies_incremental(spark, data_dir):
    return stage_next_load(spark, data_dir, "supplies")[1]


def stage_tweets_incremental(spark, data_dir):
    return stage_next_load(spark, data_dir, "tweets")[1]


def stage_customers_incremental_stable(spark, data_dir):
    return stage_next_load(spark, data_dir, "customers", stable=("customers",))[1]


def stage_orders_incremental_stable(spark, data_dir):
    return stage_next_load(spark, data_dir, "orders", stable=("customers", "orders"))[1]


# -- warehouse and mart -----------------------------------------------------------

def flat_items(spark, data_dir):
    """The mart view after a full refresh of export 1."""
    full_refresh(spark, data_dir)
    return spark.table("flat_items")


def flat_items_natural(spark, data_dir):
    """The mart joined to orders by raw order number, after a full refresh."""
    wh = full_refresh(spark, data_dir)
    wh.publish_mart(mart="flat_items_natural", order_join="natural")
    return spark.table("flat_items_natural")


def warehouse_full_refresh(spark, data_dir):
    full_refresh(spark, data_dir)
    return spark.table("flat_items")


def warehouse_incremental_refresh(spark, data_dir):
    incremental_refresh(spark, data_dir)
    return spark.table("flat_items")


def warehouse_refresh_stable_natural(spark, data_dir):
    incremental_refresh(spark, data_dir, key_policy="stable", order_join="natural")
    return spark.table("flat_items")


def warehouse_replay_exports(spark, data_dir):
    wh = new_warehouse(spark)
    wh.replay(RawExports(spark, data_dir))
    return spark.table("flat_items")


def warehouse_rerun_same_export(spark, data_dir):
    raw = RawExports(spark, data_dir)
    wh = incremental_refresh(spark, data_dir)
    wh.refresh(raw, 2)
    return wh.state_report()


def warehouse_shared_publish(spark, data_dir):
    """Rows that another session finds under each shared name, after export 1 and again
    after export 2, through which the mart view stays as it was defined."""
    raw, wh, found = RawExports(spark, data_dir), new_warehouse(spark), []
    for load_id in (1, 2):
        wh.refresh(raw, load_id, full=load_id == 1)
        wh.share_tables()
        if load_id == 1:
            wh.share_mart()
        reader = spark.newSession()
        found += [(load_id, name, reader.table(f"`default`.{name}" if name == "flat_items" else name).count())
                  for name in (*(f"staging.{t}" for t in REFRESH_ORDER), "flat_items")]
    return spark.createDataFrame(found, "load_id INT, relation STRING, n_rows BIGINT")


# -- reports -----------------------------------------------------------------------

def staging_key_checks(spark, data_dir):
    return reports.staging_key_checks(incremental_refresh(spark, data_dir))


def orphan_report(spark, data_dir):
    return reports.orphan_report(full_refresh(spark, data_dir))


def key_drift_report(spark, data_dir):
    return reports.key_drift_report(incremental_refresh(spark, data_dir))


def staging_change_sets(spark, data_dir):
    return reports.staging_change_sets(
        incremental_refresh(spark, data_dir, record_changes=True))


def staging_drift_vs_full_refresh(spark, data_dir):
    a = incremental_refresh(spark, data_dir)
    b = full_refresh(spark, data_dir, load_id=2)
    return reports.staging_drift(a, b)


def mart_grain_check(spark, data_dir):
    wh = incremental_refresh(spark, data_dir)
    return reports.mart_grain_check(wh, spark.table("flat_items"))


def mart_fanout_profile(spark, data_dir):
    return reports.mart_fanout_profile(full_refresh(spark, data_dir))


def raw_snapshot_diff(spark, data_dir):
    return reports.raw_snapshot_diff(RawExports(spark, data_dir))


def raw_key_profile(spark, data_dir):
    return reports.raw_key_profile(RawExports(spark, data_dir))


def raw_key_profile_approx(spark, data_dir):
    return reports.raw_key_profile_approx(RawExports(spark, data_dir))


def source_freshness(spark, data_dir, as_of: str = "2025-01-15 00:00:00"):
    return reports.freshness_report(RawExports(spark, data_dir), as_of)


# -- business reports ------------------------------------------------------------------

def mart_sales_report(spark, data_dir):
    """Sales, supply cost and margin of export 1 by month, store and product type."""
    return analytics.sales_report(full_refresh(spark, data_dir).mart("natural"))


def order_amount_reconciliation(spark, data_dir):
    """Staged orders of export 1 whose amounts do not add up."""
    wh = full_refresh(spark, data_dir)
    return analytics.unbalanced_orders(wh.table("orders"), wh.table("items"), wh.table("products"))


def post_latest_order(spark, data_dir, load_id: int = 1):
    """Each post of an export with its author's latest order up to that moment."""
    raw = RawExports(spark, data_dir)
    return analytics.posts_with_latest_order(raw.export("raw_tweets", load_id),
                                             raw.export("raw_orders", load_id))


def product_history(spark, data_dir):
    """All product versions, stored and extended export by export."""
    raw = RawExports(spark, data_dir)
    history = analytics.ProductHistory(TableStore(spark, new_run_dir(spark, "product-history")))
    for load_id in raw.load_ids(("raw_products",)):
        history.apply(raw.export("raw_products", load_id), load_id)
    return history.read()


def resent_orders(spark, data_dir):
    """Orders of export 2 that export 1 already had under another number."""
    raw = RawExports(spark, data_dir)
    return trade.resent_orders(raw.export("raw_orders", 1), raw.export("raw_orders", 2))


def products_bought_together(spark, data_dir, load_id: int = 1):
    """The ten best partners of each product, for combo offers and the menu."""
    return trade.bought_together(RawExports(spark, data_dir).export("raw_items", load_id))


def product_demand_forecast(spark, data_dir, load_id: int = 1):
    """Next week's sales of each product in each store, next to the real ones."""
    raw = RawExports(spark, data_dir)
    return trade.demand_forecast(raw.export("raw_orders", load_id), raw.export("raw_items", load_id))


def customer_erasure(spark, data_dir):
    """Rows blanked or deleted for customers whom export 2 no longer has."""
    raw, wh = RawExports(spark, data_dir), incremental_refresh(spark, data_dir)
    return erasure.erase_customers(wh, erasure.leavers(raw.export("raw_customers", 1), raw.export("raw_customers", 2)))


# -- table layout and schema changes ------------------------------------------------

def clustered_staging_write(spark, data_dir):
    """Staged items written range-partitioned and sorted by item_id."""
    wh, raw = new_warehouse(spark, "clustered"), RawExports(spark, data_dir)
    wh.stage("products", raw.export("raw_products", 1), full=True)
    wh.stage("items", raw.export("raw_items", 1), full=True)
    return wh.table("items")


def add_column_then_refresh(spark, data_dir):
    """Add a nullable zoned timestamp to stored customers, then load export 2."""
    wh, raw = new_warehouse(spark, "add-column"), RawExports(spark, data_dir)
    wh.stage("customers", raw.export("raw_customers", 1), full=True)
    wh.store.add_column("customers", "date_name", "timestamp")
    wh.store.register_view("customers", wh.view_prefix + "customers")
    wh.stage("customers", raw.export("raw_customers", 2))
    return wh.table("customers")


# -- landing area ----------------------------------------------------------------------

def landing_folder_ingest(spark, data_dir):
    """Load every landing folder's raw files into raw tables; report each file."""
    store = TableStore(spark, new_run_dir(spark, "raw"))
    return landing.folder_ingest(landing.landing_files(spark, data_dir), store)


def landing_backfill(spark, data_dir):
    """Replay all landing folders in arrival order; report what each table holds."""
    store = TableStore(spark, new_run_dir(spark, "raw"))
    return landing.backfill(landing.landing_files(spark, data_dir), store)


def landing_typed(spark, data_dir, table: str):
    store = TableStore(spark, new_run_dir(spark, "quarantine"))
    return landing.typed(landing.landing_files(spark, data_dir), table, quarantine=store)


def landing_customers_typed(spark, data_dir):
    return landing_typed(spark, data_dir, "customers")


def landing_stores_typed(spark, data_dir):
    return landing_typed(spark, data_dir, "stores")


def landing_products_typed(spark, data_dir):
    return landing_typed(spark, data_dir, "products")


def landing_orders_typed(spark, data_dir):
    return landing_typed(spark, data_dir, "orders")


def landing_items_typed(spark, data_dir):
    return landing_typed(spark, data_dir, "items")


def landing_supplies_typed(spark, data_dir):
    return landing_typed(spark, data_dir, "supplies")


def landing_tweets_typed(spark, data_dir):
    return landing_typed(spark, data_dir, "tweets")


def landing_quarantine(spark, data_dir):
    """Records of loaded landing files that fail typing, with the reason."""
    return landing.quarantine(landing.landing_files(spark, data_dir))


def csv_schema_inference(spark, data_dir):
    """Column types of every loaded landing file, inferred over all its values."""
    return landing.schema_inference(landing.landing_files(spark, data_dir))


def mart_incremental_maintenance(spark, data_dir):
    """Stored mart after export 1, then maintained through export 2's deltas."""
    raw = RawExports(spark, data_dir)
    wh = new_warehouse(spark)
    wh.refresh(raw, 1, full=True)
    mart_maintenance.store_mart(wh)
    wh.refresh(raw, 2, record_delta=True)
    return mart_maintenance.maintain_mart(wh)
