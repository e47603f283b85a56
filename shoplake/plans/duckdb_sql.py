"""Plain-SQL statements of what the warehouse jobs return, for DuckDB.

They restate each job's result over the raw tables (registered as views
under their own names) with window numbering, correlated EXISTS tests and
UNION ALL, independent of the Spark implementation, and serve as its test
oracle.  Each constant below is one complete statement.
"""

from __future__ import annotations

# Models in refresh order: staged columns, numbering order, match key,
# change rule (SQL over new row ``n`` and stored row ``e``), dimensions.
_NUM = "regexp_full_match({c}, '[0-9]+')"


def _nat(c: str) -> str:
    num = _NUM.format(c=c)
    return (f"CASE WHEN {c} IS NULL THEN 2 WHEN {num} THEN 0 ELSE 1 END, "
            f"CASE WHEN {num} THEN TRY_CAST({c} AS DECIMAL(38,0)) END NULLS LAST, "
            f"{c} NULLS LAST")


def _asc(*cols: str) -> str:
    return ", ".join(f"{c} NULLS LAST" for c in cols)


_MODELS = {
    "customers": dict(
        key="customer_id", cols="source_id, first_name, last_name, full_name",
        shape=("SELECT id AS source_id, split_part(name, ' ', 1) AS first_name, "
               "split_part(name, ' ', 2) AS last_name, name AS full_name, id AS r_id, "
               "name AS r_name FROM raw_customers WHERE load_id = {load}"),
        order=_nat("r_id") + ", " + _asc("r_name"), match=["source_id"],
        rule="lower(n.full_name) <> lower(e.full_name)", natural="source_id"),
    "stores": dict(
        key="store_id", cols="source_id, store_name, opened_at, tax_rate",
        shape=("SELECT id AS source_id, name AS store_name, opened_at, tax_rate, id AS r_id "
               "FROM raw_stores WHERE load_id = {load}"),
        order=_nat("r_id") + ", " + _asc("store_name", "opened_at", "tax_rate"),
        match=["source_id"], rule="lower(n.store_name) <> lower(e.store_name)",
        natural="source_id"),
    "products": dict(
        key="product_id", cols="sku, name, type, price, description",
        shape=("SELECT sku, name, type, price, description FROM raw_products "
               "WHERE load_id = {load}"),
        order=_nat("sku") + ", " + _asc("name", "type", "price", "description"),
        match=["sku"],
        rule=("lower(n.name) <> lower(e.name) OR lower(n.description) <> lower(e.description) "
              "OR n.price <> e.price OR n.type <> e.type"), natural="sku"),
    "orders": dict(
        key="order_id",
        cols="source_id, customer_id, store_id, ordered_at, subtotal, tax_paid, order_total",
        shape=("SELECT o.id AS source_id, c.customer_id, s.store_id, o.ordered_at, o.subtotal, "
               "o.tax_paid, o.order_total, o.id AS r_id, o.customer AS r_customer, "
               "o.store_id AS r_store FROM raw_orders o "
               "LEFT JOIN {customers} c ON o.customer = c.source_id "
               "LEFT JOIN {stores} s ON o.store_id = s.source_id WHERE o.load_id = {load}"),
        order=_nat("r_id") + ", " + _asc("r_customer", "r_store", "ordered_at", "subtotal",
                                         "tax_paid", "order_total", "customer_id", "store_id"),
        match=["source_id"],
        rule="n.order_total <> e.order_total OR n.ordered_at <> e.ordered_at",
        natural="source_id"),
    "items": dict(
        key="item_id", cols="source_id, order_id, product_id",
        shape=("SELECT i.id AS source_id, i.order_id, p.product_id, i.id AS r_id, "
               "i.sku AS r_sku FROM raw_items i LEFT JOIN {products} p ON i.sku = p.sku "
               "WHERE i.load_id = {load}"),
        order=_nat("r_id") + ", " + _asc("order_id", "r_sku", "product_id"),
        match=["source_id"],
        rule="n.order_id <> e.order_id OR n.product_id <> e.product_id",
        natural="source_id"),
    "supplies": dict(
        key="supply_id", cols="source_id, name, cost, perishable, product_id",
        shape=("SELECT u.id AS source_id, u.name, u.cost, u.perishable, p.product_id, "
               "u.id AS r_id, u.sku AS r_sku FROM raw_supplies u "
               "LEFT JOIN {products} p ON u.sku = p.sku WHERE u.load_id = {load}"),
        order=_nat("r_id") + ", " + _asc("r_sku", "name", "cost", "perishable", "product_id"),
        match=["source_id", "product_id"],
        rule=("lower(n.name) <> lower(e.name) OR n.cost <> e.cost "
              "OR n.perishable IS DISTINCT FROM e.perishable"), natural="source_id"),
    "tweets": dict(
        key="tweet_id", cols="source_id, user_id, tweeted_at, content",
        shape=("SELECT id AS source_id, user_id, tweeted_at, content, id AS r_id "
               "FROM raw_tweets WHERE load_id = {load}"),
        order=_nat("r_id") + ", " + _asc("user_id", "tweeted_at", "content"),
        match=["source_id"], rule=None, natural="source_id"),
}
_DEPS = {"orders": ("customers", "stores"), "items": ("products",),
         "supplies": ("products",)}
ORDER = ("customers", "stores", "products", "orders", "items", "supplies", "tweets")


class _Plan:
    """Builds a chain of CTEs: the state of each staging table after each
    step, plus the applied rows of each incremental step."""

    def __init__(self):
        self.ctes: list[tuple[str, str]] = []
        self.state: dict[str, str] = {}   # table -> CTE with its current rows
        self.hwm: dict[str, str] = {}     # table -> SQL scalar for its mark
        self.applied: dict[str, str] = {}
        self._n = 0

    def add(self, name: str, sql: str) -> str:
        self._n += 1
        name = f"{name}_{self._n}"
        self.ctes.append((name, sql))
        return name

    def stage(self, table: str, load: int, full: bool, stable: bool = False) -> None:
        m = _MODELS[table]
        dims = {d: self.state[d] for d in _DEPS.get(table, ())}
        shaped = self.add(f"{table}_shaped", m["shape"].format(load=load, **dims))
        start = "0" if full or table not in self.state else f"({self.hwm[table]})"
        numbered = self.add(
            f"{table}_numbered",
            f"SELECT {start} + row_number() OVER (ORDER BY {m['order']}) AS {m['key']}, "
            f"{m['cols']} FROM {shaped}")
        mark = f"{start} + (SELECT count(*) FROM {numbered})"
        key = m["key"]
        if full or table not in self.state:
            self.state[table] = numbered
            self.hwm[table] = mark
            self.applied[table] = self.add(
                f"{table}_applied", f"SELECT *, 'new' AS reason FROM {numbered}")
            return
        old = self.state[table]
        same = " AND ".join(f"e.{k} = n.{k}" for k in m["match"])
        changed = (f"EXISTS (SELECT 1 FROM {old} e WHERE {same} AND ({m['rule']}))"
                   if m["rule"] else "FALSE")
        applied = self.add(
            f"{table}_applied",
            f"SELECT n.*, CASE WHEN EXISTS (SELECT 1 FROM {old} e WHERE {same}) "
            f"THEN 'changed' ELSE 'new' END AS reason FROM {numbered} n "
            f"WHERE NOT EXISTS (SELECT 1 FROM {old} e WHERE {same}) OR {changed}")
        if stable:
            same_a = " AND ".join(f"a2.{k} = n.{k}" for k in m["match"])
            same_e = " AND ".join(f"e.{k} = n.{k}" for k in m["match"])
            applied = self.add(
                f"{table}_stable",
                f"SELECT * REPLACE (COALESCE(CASE WHEN n.{key} = (SELECT min(a2.{key}) FROM "
                f"{applied} a2 WHERE {same_a}) THEN (SELECT min(e.{key}) FROM {old} e "
                f"WHERE {same_e}) END, n.{key}) AS {key}) FROM {applied} n")
        self.applied[table] = applied
        same_x = " AND ".join(f"a.{k} = e.{k}" for k in m["match"])
        self.state[table] = self.add(
            f"{table}_next",
            f"SELECT * FROM {old} e WHERE NOT EXISTS (SELECT 1 FROM {applied} a "
            f"WHERE {same_x}) UNION ALL SELECT {key}, {m['cols']} FROM {applied}")
        self.hwm[table] = mark

    def refresh(self, load: int, full: bool, stable: bool = False) -> None:
        for t in ORDER:
            self.stage(t, load, full, stable=stable and t != "tweets")

    def sql(self, final: str) -> str:
        body = ",\n".join(f"{n} AS (\n  {s}\n)" for n, s in self.ctes)
        return f"WITH {body}\n{final}"


def _mart(p: _Plan, natural: bool = False) -> str:
    s = p.state
    cond = ("i.order_id = o.source_id" if natural else
            "CASE WHEN regexp_full_match(i.order_id, '[0-9]+') THEN TRY_CAST(i.order_id AS BIGINT) "
            "ELSE CAST(i.order_id AS BIGINT) END = o.order_id")
    return (
        "SELECT i.item_id, p.name AS product_name, p.type, p.price, p.description, "
        "o.order_id, o.ordered_at, c.first_name, st.store_id, st.store_name, st.opened_at, "
        "st.tax_rate, u.supply_id, u.cost, u.perishable "
        f"FROM {s['items']} i JOIN {s['orders']} o ON {cond} "
        f"JOIN {s['customers']} c ON o.customer_id = c.customer_id "
        f"LEFT JOIN {s['stores']} st ON o.store_id = st.store_id "
        f"LEFT JOIN {s['supplies']} u ON i.product_id = u.product_id "
        f"LEFT JOIN {s['products']} p ON i.product_id = p.product_id")


_PUBLISHED = {"tweets": "tweet_id, tweeted_at, content"}


def _published(table: str, cte: str) -> str:
    cols = _PUBLISHED.get(table, f"{_MODELS[table]['key']}, {_MODELS[table]['cols']}")
    return f"SELECT {cols} FROM {cte}"


def _closure(table: str) -> list[str]:
    need = {table}
    for t in reversed(ORDER):
        if t in need:
            need.update(_DEPS.get(t, ()))
    return [t for t in ORDER if t in need]


def stage_full_sql(table: str, load: int = 1) -> str:
    p = _Plan()
    for t in _closure(table):
        p.stage(t, load, full=True)
    return p.sql(_published(table, p.state[table]))


def stage_incremental_sql(table: str, stable_tables: tuple[str, ...] = ()) -> str:
    p = _Plan()
    tables = _closure(table)
    for t in tables:
        p.stage(t, 1, full=True)
    for t in tables:
        p.stage(t, 2, full=False, stable=t in stable_tables)
    return p.sql(_published(table, p.state[table]))


def _incremental_plan(stable: bool = False) -> _Plan:
    p = _Plan()
    p.refresh(1, full=True)
    p.refresh(2, full=False, stable=stable)
    return p


def _full_plan(load: int = 1) -> _Plan:
    p = _Plan()
    p.refresh(load, full=True)
    return p


def mart_after_exports(load_ids: list[int]) -> str:
    """The mart after the first export in full and each later one
    incrementally, in the given order."""
    p = _Plan()
    for k, load in enumerate(load_ids):
        p.refresh(load, full=(k == 0))
    return p.sql(_mart(p))


# --- statements -----------------------------------------------------------

STAGED_FIRST_LOAD = {t: stage_full_sql(t) for t in ORDER}
STAGED_AFTER_SECOND_EXPORT = {t: stage_incremental_sql(t) for t in ORDER}
STAGED_CUSTOMERS_STABLE_KEYS = stage_incremental_sql("customers", ("customers",))
STAGED_ORDERS_STABLE_KEYS = stage_incremental_sql("orders", ("customers", "orders"))

_p = _full_plan()
MART_AFTER_FULL_REFRESH = _p.sql(_mart(_p))
MART_NATURAL_AFTER_FULL_REFRESH = _p.sql(_mart(_p, natural=True))
_p = _incremental_plan()
MART_AFTER_INCREMENTAL_REFRESH = _p.sql(_mart(_p))
_p = _incremental_plan(stable=True)
MART_NATURAL_AFTER_STABLE_REFRESH = _p.sql(_mart(_p, natural=True))

_p = _incremental_plan()
CHANGE_SETS_OF_SECOND_EXPORT = _p.sql(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {_MODELS[t]['key']} AS new_key, "
    f"{_MODELS[t]['natural']} AS source_key, reason FROM {_p.applied[t]}"
    for t in ORDER))

ORPHANS_AFTER_FULL_REFRESH = (lambda p: p.sql(
    f"SELECT 'items' AS table_name, item_id AS row_key, source_id, 'product_unknown' AS problem "
    f"FROM {p.state['items']} WHERE product_id IS NULL "
    f"UNION ALL SELECT 'items', item_id, source_id, 'order_unknown' FROM {p.state['items']} i "
    f"WHERE i.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM {p.state['orders']} o WHERE "
    f"o.order_id = CASE WHEN regexp_full_match(i.order_id, '[0-9]+') "
    f"THEN TRY_CAST(i.order_id AS BIGINT) ELSE CAST(i.order_id AS BIGINT) END) "
    f"UNION ALL SELECT 'orders', order_id, source_id, 'customer_unknown' FROM {p.state['orders']} "
    f"WHERE customer_id IS NULL "
    f"UNION ALL SELECT 'orders', order_id, source_id, 'store_unknown' FROM {p.state['orders']} "
    f"WHERE store_id IS NULL "
    f"UNION ALL SELECT 'supplies', supply_id, source_id, 'product_unknown' "
    f"FROM {p.state['supplies']} WHERE product_id IS NULL"))(_full_plan())

KEY_DRIFT_AFTER_INCREMENTAL_REFRESH = (lambda p: p.sql(
    f"SELECT 'orders' AS table_name, order_id AS row_key, 'customer_id' AS column_name, "
    f"customer_id AS stale_key FROM {p.state['orders']} o WHERE customer_id IS NOT NULL AND "
    f"NOT EXISTS (SELECT 1 FROM {p.state['customers']} c WHERE c.customer_id = o.customer_id) "
    f"UNION ALL SELECT 'orders', order_id, 'store_id', store_id FROM {p.state['orders']} o "
    f"WHERE store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p.state['stores']} s "
    f"WHERE s.store_id = o.store_id) "
    f"UNION ALL SELECT 'items', item_id, 'product_id', product_id FROM {p.state['items']} i "
    f"WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p.state['products']} x "
    f"WHERE x.product_id = i.product_id) "
    f"UNION ALL SELECT 'supplies', supply_id, 'product_id', product_id FROM {p.state['supplies']} u "
    f"WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p.state['products']} x "
    f"WHERE x.product_id = u.product_id) "
    f"UNION ALL SELECT 'items', item_id, 'order_id', k FROM (SELECT item_id, "
    f"CASE WHEN regexp_full_match(order_id, '[0-9]+') THEN TRY_CAST(order_id AS BIGINT) "
    f"ELSE CAST(order_id AS BIGINT) END AS k FROM {p.state['items']}) i WHERE k IS NOT NULL AND "
    f"NOT EXISTS (SELECT 1 FROM {p.state['orders']} o WHERE o.order_id = i.k)"))(
        _incremental_plan())

MART_FANOUT_AFTER_FULL_REFRESH = (lambda p: p.sql(
    f"SELECT i.product_id, count(*) AS n_items, "
    f"(SELECT count(*) FROM {p.state['supplies']} u WHERE u.product_id = i.product_id) "
    f"AS n_supplies, count(*) * greatest(1, (SELECT count(*) FROM {p.state['supplies']} u "
    f"WHERE u.product_id = i.product_id)) AS mart_rows "
    f"FROM {p.state['items']} i JOIN {p.state['orders']} o ON CASE WHEN "
    f"regexp_full_match(i.order_id, '[0-9]+') THEN TRY_CAST(i.order_id AS BIGINT) "
    f"ELSE CAST(i.order_id AS BIGINT) END = o.order_id JOIN {p.state['customers']} c "
    f"ON o.customer_id = c.customer_id GROUP BY i.product_id"))(_full_plan())

_KEY_TESTS = (("customers", "customer_id"), ("customers", "source_id"), ("stores", "store_id"),
              ("stores", "source_id"), ("products", "product_id"), ("products", "sku"),
              ("orders", "order_id"), ("orders", "source_id"), ("items", "item_id"),
              ("items", "source_id"), ("supplies", "supply_id"), ("tweets", "tweet_id"))

STAGING_KEY_VIOLATIONS = (lambda p: p.sql(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'unique' AS test, "
    f"CAST({c} AS VARCHAR) AS value, count(*) AS n FROM {p.state[t]} WHERE {c} IS NOT NULL "
    f"GROUP BY {c} HAVING count(*) > 1 UNION ALL SELECT '{t}', '{c}', 'not_null', NULL, "
    f"count(*) FROM {p.state[t]} WHERE {c} IS NULL HAVING count(*) > 0"
    for t, c in _KEY_TESTS)))(_incremental_plan())

STATE_AFTER_INCREMENTAL_REFRESH = (lambda p: p.sql(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {p.state[t]}) AS n_rows, "
    f"{p.hwm[t]} AS high_water_mark" for t in ORDER)))(_incremental_plan())


def _rerun_plan() -> _Plan:
    p = _incremental_plan()
    p.refresh(2, full=False)
    return p


STATE_AFTER_RERUN_OF_SECOND_EXPORT = (lambda p: p.sql(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {p.state[t]}) AS n_rows, "
    f"{p.hwm[t]} AS high_water_mark" for t in ORDER)))(_rerun_plan())

_COMPARED = {"customers": ("source_id", "first_name, last_name, full_name"),
             "stores": ("source_id", "store_name, opened_at, tax_rate"),
             "products": ("sku", "name, type, price, description"),
             "orders": ("source_id", "ordered_at, subtotal, tax_paid, order_total"),
             "items": ("source_id", "order_id"),
             "supplies": ("source_id", "name, cost, perishable"),
             "tweets": ("source_id", "tweeted_at, content")}


def _drift_sql() -> str:
    a = _incremental_plan()
    b = _Plan()
    b._n = 1000
    b.refresh(2, full=True)
    ctes = a.ctes + b.ctes
    parts = []
    for t in ORDER:
        k, cols = _COMPARED[t]
        ta, tb = a.state[t], b.state[t]
        parts.append(
            f"SELECT '{t}' AS table_name, k AS source_key, CASE WHEN nb = 0 THEN 'only_incremental' "
            f"WHEN na = 0 THEN 'only_full' ELSE 'differs' END AS kind FROM ("
            f"SELECT k, sum(ca) AS na, sum(cb) AS nb, bool_or(ca <> cb) AS diff FROM ("
            f"SELECT k, row, sum(ca) AS ca, sum(cb) AS cb FROM ("
            f"SELECT {k} AS k, ({cols}) AS row, 1 AS ca, 0 AS cb FROM {ta} WHERE {k} IS NOT NULL "
            f"UNION ALL SELECT {k}, ({cols}), 0, 1 FROM {tb} WHERE {k} IS NOT NULL) "
            f"GROUP BY k, row) GROUP BY k) WHERE diff")
    body = ",\n".join(f"{n} AS (\n  {s}\n)" for n, s in ctes)
    return f"WITH {body}\n" + " UNION ALL ".join(parts)


STAGING_DRIFT_VS_FULL_REFRESH = _drift_sql()

_RAW_KEYS = {"raw_customers": ("id", "NULL", "id, name"),
             "raw_stores": ("id", "NULL", "id, name, opened_at, tax_rate"),
             "raw_products": ("sku", "NULL", "sku, name, type, price, description"),
             "raw_supplies": ("id", "sku", "id, name, cost, perishable, sku"),
             "raw_orders": ("id", "NULL",
                            "id, customer, store_id, ordered_at, subtotal, tax_paid, order_total"),
             "raw_items": ("id", "NULL", "id, order_id, sku"),
             "raw_tweets": ("id", "NULL", "id, user_id, tweeted_at, content")}


def _diff_part(t: str) -> str:
    k, k2, cols = _RAW_KEYS[t]
    nn = f"{k} IS NOT NULL" + (f" AND {k2} IS NOT NULL" if k2 != "NULL" else "")
    return (
        f"SELECT '{t}' AS table_name, key, key2, CASE WHEN max(in1) = 0 THEN 'added' "
        f"WHEN max(in2) = 0 THEN 'removed' ELSE 'changed' END AS change FROM ("
        f"SELECT key, key2, row, max(in1) AS in1, max(in2) AS in2 FROM ("
        f"SELECT {k} AS key, CAST({k2} AS VARCHAR) AS key2, ({cols}) AS row, "
        f"CASE WHEN load_id = 1 THEN 1 ELSE 0 END AS in1, "
        f"CASE WHEN load_id = 2 THEN 1 ELSE 0 END AS in2 FROM {t} "
        f"WHERE load_id IN (1, 2) AND {nn}) GROUP BY key, key2, row) "
        f"GROUP BY key, key2 HAVING bool_or(in1 <> in2)")


RAW_SNAPSHOT_DIFF = " UNION ALL ".join(_diff_part(t) for t in _RAW_KEYS)
RAW_CHANGE_FEED = f"SELECT *, 2 AS to_load FROM ({RAW_SNAPSHOT_DIFF})"


def _profile_part(t: str) -> str:
    k, k2, cols = _RAW_KEYS[t]
    keyexpr = f"({k}, {k2})" if k2 != "NULL" else k
    nullk = f"{k} IS NULL" + (f" OR {k2} IS NULL" if k2 != "NULL" else "")
    return (
        f"SELECT '{t}' AS table_name, load_id, count(*) AS n_rows, "
        f"count(DISTINCT ({cols}, 0)) AS n_distinct_rows, "
        f"count(*) FILTER (WHERE {nullk}) AS n_null_keys, "
        f"count(DISTINCT {keyexpr}) FILTER (WHERE NOT ({nullk})) AS n_keys, "
        f"(SELECT count(*) FROM (SELECT 1 FROM {t} x WHERE x.load_id = t.load_id AND NOT ({nullk}) "
        f"GROUP BY {k}{', ' + k2 if k2 != 'NULL' else ''} HAVING count(*) > 1)) AS n_repeated_keys, "
        f"(SELECT count(*) FROM (SELECT 1 FROM {t} x WHERE x.load_id = t.load_id AND NOT ({nullk}) "
        f"GROUP BY {k}{', ' + k2 if k2 != 'NULL' else ''} "
        f"HAVING count(DISTINCT ({cols}, 0)) > 1)) AS n_conflicting_keys "
        f"FROM {t} t GROUP BY load_id")


RAW_KEY_PROFILE = " UNION ALL ".join(_profile_part(t) for t in _RAW_KEYS)

SOURCE_FRESHNESS = (
    "SELECT 'orders' AS source, load_id, max(ordered_at) AS max_loaded_at, "
    "CAST(floor(epoch_us(TIMESTAMP '2025-01-15 00:00:00' - max(ordered_at)) / 1000000) AS BIGINT) "
    "AS age_seconds FROM raw_orders GROUP BY load_id UNION ALL "
    "SELECT 'stores', load_id, max(opened_at), "
    "CAST(floor(epoch_us(TIMESTAMP '2025-01-15 00:00:00' - max(opened_at)) / 1000000) AS BIGINT) "
    "FROM raw_stores GROUP BY load_id")

RAW_ORDERS_ROWS = ("SELECT id, customer, store_id, ordered_at, subtotal, tax_paid, order_total, "
                   "load_id FROM raw_orders")

STAGED_CUSTOMERS_WITH_ADDED_COLUMN = (
    f"SELECT *, CAST(NULL AS TIMESTAMPTZ) AS date_name FROM ({STAGED_AFTER_SECOND_EXPORT['customers']})")

CUSTOMERS_AND_POSTS_TO_ERASE = (lambda p: p.sql(f"""
    SELECT 'customers', customer_id, 'blanked' FROM {p.state["customers"]} WHERE source_id IN (
        SELECT id FROM raw_customers WHERE load_id = 1 EXCEPT SELECT id FROM raw_customers WHERE load_id = 2)
    UNION ALL SELECT 'tweets', tweet_id, 'deleted' FROM {p.state["tweets"]} WHERE user_id IN (
        SELECT id FROM raw_customers WHERE load_id = 1 EXCEPT SELECT id FROM raw_customers WHERE load_id = 2)"""))(
    _incremental_plan())
