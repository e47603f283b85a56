"""The warehouse: stored staging tables, their refresh and the published mart.

A :class:`Warehouse` owns a folder of versioned staging tables
(:class:`~shoplake.sources.store.TableStore`).  ``stage`` runs one model
against one raw export; ``refresh`` runs all seven in dependency order so
each lookup sees the dimensions this run already updated, then re-points
the published views (``<prefix>customers`` ... and the mart view).

Publishing is per table: each staging table moves to its new version only
after its rows are written and, where the model asks, its primary key is
checked.  A run stopped half-way leaves every table in its old or its new
state; running it again needs no cleanup.
"""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.checks import check_primary_key
from shoplake.operators.incremental import detect_changes, keep_stable_keys
from shoplake.operators.keys import assign_keys
from shoplake.plans.mart import create_mart_view, flat_items
from shoplake.plans.models import MODELS, REFRESH_ORDER, Model
from shoplake.sources.raw import RawExports
from shoplake.sources.store import TableStore, Version

CHANGES_SUFFIX = "__changes"
DELTA_SUFFIX = "__delta"
#: Marks of customers whose rows are not to be stored again.
ERASED = "erased"


def erasure_mark(customer: Column) -> Column:
    """A digest that tells an erased customer's id without showing it."""
    return F.sha2(customer, 256)


@dataclass
class StageResult:
    table: str
    version: Version
    source_rows: int
    high_water_mark: int


def run_in_dependency_order(names: list[str], fn, parallelism: int = 4) -> dict:
    """Call ``fn(name)`` for each model once its dependencies are done.

    ``names`` must list dependencies before dependents; with FIFO workers a
    waiting model only waits on models that already started, so the pool
    cannot deadlock.  The first failure is raised after running models end.
    """
    if parallelism <= 1:
        return {n: fn(n) for n in names}
    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for n in names:
            deps = [futures[d] for d in MODELS[n].depends if d in futures]

            def task(n=n, deps=deps):
                for d in deps:
                    d.result()
                return fn(n)
            futures[n] = pool.submit(task)
        return {n: f.result() for n, f in futures.items()}


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, view_prefix: str = "staging_",
                 parallelism: int = 4):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.view_prefix = view_prefix
        self.parallelism = parallelism

    # -- reading -----------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """Stored rows of a staging table, all stored columns."""
        return self.store.read(name)

    def published(self, name: str) -> DataFrame:
        """Rows of a staging table as readers see them."""
        m = MODELS.get(name)
        df = self.store.read(name)
        if m is None or m.published is None:
            return df
        extra = [c for c in df.columns if c not in m.columns]
        return df.select(*m.published, *extra)

    def high_water_mark(self, name: str) -> int:
        return self.store.high_water_mark(name)

    def mart(self, order_join: str = "cast") -> DataFrame:
        t = self.table
        return flat_items(t("items"), t("orders"), t("customers"), t("stores"),
                          t("supplies"), t("products"), order_join=order_join)

    # -- one model ---------------------------------------------------------
    def stage(self, model: Model | str, raw: DataFrame, full: bool = False,
              key_policy: str = "reissue", record_changes: bool = False,
              record_delta: bool = False, props: dict | None = None) -> StageResult:
        """Apply one raw export to one staging table.

        ``full`` (or no stored table) rebuilds it with keys from 1;
        otherwise new and changed rows are upserted with keys continuing
        from the stored high-water mark.  ``key_policy="stable"`` lets a
        changed row keep its stored key.  ``record_changes`` stores the
        applied rows with their reason ('new' or 'changed') next to the
        table.  ``record_delta`` stores the rows this run removes and adds
        (column ``op``), which incremental mart maintenance reads.
        """
        m = MODELS[model] if isinstance(model, str) else model
        dims = {d: self.store.read(d) for d in m.depends}
        shaped = m.shape(raw, **dims)
        current = None if full else self.store.current(m.name)
        hwm = current.high_water_mark if current else 0
        keyed, n = assign_keys(shaped, m.key, m.order(), start_after=hwm)
        rows = keyed.select(*m.columns)
        if m.person and self.store.exists(ERASED):
            erased = self.store.read(ERASED)
            rows = rows.join(erased, erasure_mark(rows[m.person]) == erased["mark"], "left_anti")
        removed = None
        if current is None:
            previous = self.store.current(m.name) if record_delta else None
            if previous is not None:  # a full rebuild replaces every stored row
                removed = self.store.read(m.name, previous).select(*m.columns)
            applied = rows.withColumn("__reason", F.lit("new"))
        else:
            existing = self.store.read(m.name, current)
            applied = detect_changes(rows, existing, list(m.match), list(m.rules),
                                     reason_col="__reason")
            if key_policy == "stable":
                applied = keep_stable_keys(applied, existing, list(m.match), m.key)
            elif key_policy != "reissue":
                raise ValueError(f"key_policy must be 'reissue' or 'stable', not {key_policy!r}")
            # The change set says which rows go and which come; materialize it once
            # instead of joining export and table twice.  Its measured size then lets
            # adaptive execution broadcast it when it is small.
            applied = applied.checkpoint(eager=True)
            gone = applied.select(*[F.col(k).alias(f"__g_{k}") for k in m.match])
            cond = None
            for k in m.match:
                c = existing[k] == gone[f"__g_{k}"]
                cond = c if cond is None else cond & c
            removed = existing.join(gone, cond, "left_semi").select(*m.columns)
        if record_delta:
            added = applied.select(*m.columns).withColumn("op", F.lit("added"))
            delta = added if removed is None else removed.withColumn(
                "op", F.lit("removed")).unionByName(added)
            self.store.publish(m.name + DELTA_SUFFIX, delta)
        if record_changes:
            self.store.publish(m.name + CHANGES_SUFFIX, applied.select(
                F.col(m.key).alias("new_key"), F.col(m.natural).alias("source_key"),
                F.col("__reason").alias("reason")))
        check = None
        if m.check_pk:
            def check(written: DataFrame, _m=m) -> None:
                check_primary_key(written, [_m.key], _m.name)
        new_hwm = hwm + n
        table_props = {**(props or {}), "high_water_mark": new_hwm}
        if current is not None and not m.rules:
            # Append-only log: applied rows are new keys only, so stored
            # rows stay where they are and only the new rows are written.
            version = self.store.append(m.name, applied.select(*m.columns), table_props,
                                        cluster_by=list(m.cluster_by))
        elif current is None:
            # A full load is already range-partitioned and sorted by its new
            # keys; other layouts need one range shuffle before the write.
            in_key_order = list(m.cluster_by) == [m.key]
            version = self.store.publish(
                m.name, rows, props=table_props,
                cluster_by=None if in_key_order else list(m.cluster_by), check=check)
        else:
            # Only files that hold an applied row's key are written again, without a
            # shuffle; range separation comes back with a full rebuild or ``recluster``.
            version = self.store.replace_rows(m.name, list(m.match), applied.select(*m.match), applied.drop("__reason"),
                                              table_props, check, sort_within=list(m.cluster_by))
        self.store.register_view(m.name, self.view_prefix + m.name)
        return StageResult(m.name, version, n, new_hwm)

    # -- all models --------------------------------------------------------
    def refresh(self, raw: RawExports, load_id: int, full: bool = False,
                key_policy: str = "reissue", order_join: str = "cast",
                record_changes: bool = False, record_delta: bool = False) -> list[StageResult]:
        """Apply export ``load_id`` to every staging table in dependency
        order, then publish the mart view over them.

        Models that do not depend on each other run concurrently (Spark
        schedules jobs from several threads side by side); a model starts
        once the dimensions it looks up are published.
        """
        def run(name: str) -> StageResult:
            m = MODELS[name]
            policy = "reissue" if name == "tweets" else key_policy
            return self.stage(m, raw.export(m.raw, load_id), full=full, key_policy=policy,
                              record_changes=record_changes, record_delta=record_delta,
                              props={"load_id": load_id})
        results = run_in_dependency_order(list(REFRESH_ORDER), run, self.parallelism)
        self.publish_mart(order_join=order_join)
        return [results[n] for n in REFRESH_ORDER]

    def recluster(self, name: str) -> Version:
        """Restore a staging table's lookup layout (range-separated files)."""
        version = self.store.recluster(name, list(MODELS[name].cluster_by))
        self.store.register_view(name, self.view_prefix + name)
        return version

    def replay(self, raw: RawExports, load_ids: list[int] | None = None,
               key_policy: str = "reissue", order_join: str = "cast") -> None:
        """First export as a full refresh, each later one incrementally."""
        ids = load_ids if load_ids is not None else raw.load_ids()
        for k, load_id in enumerate(ids):
            self.refresh(raw, load_id, full=(k == 0), key_policy=key_policy,
                         order_join=order_join)

    def publish_mart(self, mart: str = "flat_items", order_join: str = "cast") -> None:
        """(Re)register the staging views and the mart view over them."""
        names = {}
        for name in ("items", "orders", "customers", "stores", "supplies", "products"):
            view = self.view_prefix + name
            self.store.register_view(name, view)
            names[name] = view
        create_mart_view(self.spark, names, mart=mart, order_join=order_join)

    def share_tables(self, schema: str = "staging") -> None:
        """Publish the staging tables as catalog views that other sessions can query,
        or point those at the current versions.  A shared mart follows them."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        for name in REFRESH_ORDER:
            model = MODELS[name]
            hidden = set(model.columns) - set(model.output)
            columns = [c for c in self.table(name).columns if c not in hidden]
            self.store.create_view(name, f"{schema}.{name}", columns)

    def share_mart(self, mart: str = "`default`.flat_items", schema: str = "staging",
                   order_join: str = "cast") -> None:
        """Publish the mart as a catalog view over the shared staging tables."""
        create_mart_view(self.spark, {n: f"{schema}.{n}" for n in REFRESH_ORDER}, mart=mart,
                         order_join=order_join, lasting=True)

    def state_report(self) -> DataFrame:
        """One row per staging table: stored row count and high-water mark,
        from table metadata (row counts are taken while writing)."""
        rows = []
        for name in REFRESH_ORDER:
            v = self.store.current(name)
            if v is None:
                continue
            n = v.props.get("n_rows")
            if n is None:
                n = self.store.read(name, v).count()
            rows.append((name, int(n), v.high_water_mark))
        return self.spark.createDataFrame(
            rows, "table_name string, n_rows bigint, high_water_mark bigint")
