"""A small made-up shop, refreshed with single edits between two exports.

Rows reference unknown customers, stores, products and orders on purpose.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoplake.plans import jobs

T = dt.datetime(2024, 1, 1, 9, 0)

BASE = {
    "raw_customers": (["id", "name"], [("c1", "Ada Byron"), ("c2", "Cher"),
                                       ("c3", "Mary Ann Evans"), ("c4", None)]),
    "raw_stores": (["id", "name", "opened_at", "tax_rate"],
                   [("s1", "North", T, 0.06), ("s2", "South", T, 0.04)]),
    "raw_products": (["sku", "name", "type", "price", "description"],
                     [("A", "Toast", "food", 500, "plain"), ("B", "Tea", "drink", 300, None)]),
    "raw_orders": (["id", "customer", "store_id", "ordered_at", "subtotal", "tax_paid", "order_total"],
                   [("1", "c1", "s1", T, 800, 48, 848), ("2", "c2", "s2", T, 500, 20, 520),
                    ("3", "c9", "s1", T, 500, 30, 530), ("4", "c3", "s9", T, 100, 0, 100)]),
    "raw_items": (["id", "order_id", "sku"], [("i1", "1", "A"), ("i2", "1", "B"), ("i3", "2", "A"),
                                              ("i4", "3", "A"), ("i5", "4", "Z"), ("i6", "9", "A")]),
    "raw_supplies": (["id", "name", "cost", "perishable", "sku"],
                     [("u1", "wrap", 5, False, "A"), ("u1", "wrap", 5, False, "Z"),
                      ("u2", "bread", 40, True, "A")]),
    "raw_tweets": (["id", "user_id", "tweeted_at", "content"],
                   [("t1", "c1", T, "good"), ("t2", "c2", T, "fine")]),
}
TYPES = {"opened_at": pa.timestamp("us"), "ordered_at": pa.timestamp("us"),
         "tweeted_at": pa.timestamp("us"), "tax_rate": pa.float64(), "price": pa.int64(),
         "subtotal": pa.int64(), "tax_paid": pa.int64(), "order_total": pa.int64(),
         "cost": pa.int64(), "perishable": pa.bool_()}


def write_exports(folder, edit=None):
    for table, (cols, rows) in BASE.items():
        second = [list(r) for r in rows]
        if edit and edit[0] == table:
            edit[1](second)
        schema = pa.schema([(c, TYPES.get(c, pa.string())) for c in cols] + [("load_id", pa.int32())])
        data = [tuple(r) + (1,) for r in rows] + [tuple(r) + (2,) for r in second]
        cols_data = list(zip(*data))
        pq.write_table(pa.table({n: list(v) for n, v in zip(schema.names, cols_data)},
                                schema=schema), os.path.join(folder, f"{table}.parquet"))


def _set(i, j, v):
    def f(rows):
        rows[i][j] = v
    return f


def test_first_load_mart(spark, tmp_path):
    write_exports(str(tmp_path))
    rows = jobs.warehouse_full_refresh(spark, str(tmp_path)).collect()
    assert len(rows) == 6
    assert sorted(r.item_id for r in rows) == [1, 1, 2, 3, 3, 5]
    i5 = [r for r in rows if r.item_id == 5][0]
    assert i5.store_id is None and i5.product_name is None and i5.supply_id is None
    cust = {r.source_id: (r.first_name, r.last_name) for r in
            jobs.stage_customers_full(spark, str(tmp_path)).collect()}
    assert cust == {"c1": ("Ada", "Byron"), "c2": ("Cher", ""), "c3": ("Mary", "Ann"),
                    "c4": (None, None)}


@pytest.mark.parametrize("edit,policy,mart_rows", [
    (None, "reissue", 6),
    (("raw_customers", _set(0, 1, "ADA BYRON")), "reissue", 6),
    (("raw_customers", _set(3, 1, "Dee Lee")), "reissue", 6),
    (("raw_customers", _set(0, 1, "Ada King")), "reissue", 3),
    (("raw_customers", _set(0, 1, "Ada King")), "stable", 6),
    (("raw_orders", _set(1, 6, 521)), "reissue", 4),
])
def test_incremental_edits(spark, tmp_path, edit, policy, mart_rows):
    write_exports(str(tmp_path), edit)
    wh = jobs.incremental_refresh(spark, str(tmp_path), key_policy=policy)
    assert spark.table("flat_items").count() == mart_rows
    # The supply of unknown SKU Z has a NULL key part and is inserted again.
    assert wh.table("supplies").count() == 4
    assert wh.high_water_mark("customers") == 8
    if edit is not None and edit[0] == "raw_customers" and mart_rows == 3:
        ids = {r.source_id: r.customer_id for r in wh.table("customers").collect()}
        assert ids["c1"] == 5


def test_rerun_is_idempotent_for_unique_keys(spark, tmp_path):
    write_exports(str(tmp_path))
    wh = jobs.incremental_refresh(spark, str(tmp_path))
    before = {t: wh.table(t).count() for t in ("customers", "orders", "items", "supplies")}
    from shoplake.sources.raw import RawExports
    wh.refresh(RawExports(spark, str(tmp_path)), 2)
    after = {t: wh.table(t).count() for t in ("customers", "orders", "items", "supplies")}
    assert after == {**before, "supplies": before["supplies"] + 1}
    assert wh.high_water_mark("orders") == 12


def test_clustered_item_write_layout(spark, sf_medium):
    df = jobs.clustered_staging_write(spark, sf_medium)
    ranges = []
    for f in df.inputFiles():
        ks = pq.read_table(f.replace("file://", "")).column("item_id").to_pylist()
        if ks:
            assert ks == sorted(ks)
            ranges.append((ks[0], ks[-1]))
    ranges.sort()
    assert len(ranges) > 1 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert df.count() == jobs.stage_items_full(spark, sf_medium).count()


def test_export_missing_from_a_table_applies_nothing(spark, tmp_path):
    write_exports(str(tmp_path))
    from shoplake.plans.warehouse import Warehouse
    from shoplake.session import new_run_dir
    from shoplake.sources.raw import RawExports
    raw = RawExports(spark, str(tmp_path))
    wh = Warehouse(spark, new_run_dir(spark, "empty-export"))
    wh.refresh(raw, 1, full=True)
    before = {t: (wh.table(t).count(), wh.high_water_mark(t)) for t in ("stores", "orders")}
    wh.refresh(raw, 3)  # no table holds export 3
    assert {t: (wh.table(t).count(), wh.high_water_mark(t)) for t in ("stores", "orders")} == before
    # Rows whose key part is NULL are applied on every run; an empty export has none.
    assert wh.table("supplies").count() == 3
    fresh = Warehouse(spark, new_run_dir(spark, "empty-first"))
    fresh.refresh(raw, 3, full=True)
    assert fresh.table("orders").count() == 0 and spark.table("flat_items").count() == 0


def test_non_integer_order_reference_fails_cast_join_only(spark, tmp_path):
    BAD = dict(BASE)
    cols, rows = BASE["raw_items"]
    BAD["raw_items"] = (cols, rows + [("i7", "ab-1", "A")])
    folder = str(tmp_path)
    for table, (cols, rows) in BAD.items():
        schema = pa.schema([(c, TYPES.get(c, pa.string())) for c in cols] + [("load_id", pa.int32())])
        data = list(zip(*[tuple(r) + (1,) for r in rows]))
        pq.write_table(pa.table({n: list(v) for n, v in zip(schema.names, data)}, schema=schema),
                       os.path.join(folder, f"{table}.parquet"))
    wh = jobs.full_refresh(spark, folder)
    with pytest.raises(Exception, match="not an integer key"):
        wh.mart().collect()
    with pytest.raises(Exception, match="not an integer key"):
        spark.table("flat_items").collect()
    assert len(wh.mart("natural").collect()) == 6


def test_other_sessions_see_shared_tables_and_mart(spark, tmp_path):
    write_exports(str(tmp_path), ("raw_customers", _set(0, 1, "Ada King")))
    for _ in range(2):
        got = {(r.load_id, r.relation): r.n_rows for r in
               jobs.warehouse_shared_publish(spark, str(tmp_path)).collect()}
        assert got[1, "flat_items"] == 6 and got[2, "flat_items"] == 3
        assert got[1, "staging.supplies"] == 3 and got[2, "staging.supplies"] == 4
        assert got[2, "staging.tweets"] == 2 and len(got) == 16
    assert spark.newSession().table("staging.tweets").columns == ["tweet_id", "tweeted_at", "content"]
