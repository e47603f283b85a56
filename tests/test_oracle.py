"""Warehouse results against plain-SQL statements run by DuckDB.

Each data folder is refreshed once per module (export 1 in full, export 2
incrementally, and export 2 in full for reconciliation); the tests compare
stored tables, the mart and the reports as multisets.
"""

import os
from collections import Counter

import duckdb
import pytest

from shoplake.plans import duckdb_sql as S
from shoplake.plans import jobs
from shoplake.plans.models import REFRESH_ORDER
from shoplake.sources.raw import RAW_TABLES

DIRS = ["sf0.001", "odd"]


def rows(df):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                   for r in df.collect())


class Oracle:
    def __init__(self, folder):
        self.con = duckdb.connect()
        self.con.execute("SET TimeZone='UTC'")
        for t in RAW_TABLES:
            self.con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")

    def __call__(self, sql):
        return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                       for r in self.con.execute(sql).fetchall())


@pytest.fixture(scope="module", params=DIRS)
def case(request, spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    full = jobs.full_refresh(spark, folder)
    full_mart_view = rows(spark.table("flat_items"))
    incr = jobs.incremental_refresh(spark, folder, record_changes=True)
    incr_mart_view = rows(spark.table("flat_items"))
    return dict(folder=folder, full=full, incr=incr, oracle=Oracle(folder),
                full_view=full_mart_view, incr_view=incr_mart_view)


@pytest.mark.parametrize("table", REFRESH_ORDER)
def test_first_load_tables(case, table):
    assert rows(case["full"].published(table)) == case["oracle"](S.STAGED_FIRST_LOAD[table])


@pytest.mark.parametrize("table", REFRESH_ORDER)
def test_second_export_tables(case, table):
    assert rows(case["incr"].published(table)) == case["oracle"](S.STAGED_AFTER_SECOND_EXPORT[table])


def test_marts_and_views(case):
    full = case["oracle"](S.MART_AFTER_FULL_REFRESH)
    assert rows(case["full"].mart()) == full == case["full_view"]
    incr = case["oracle"](S.MART_AFTER_INCREMENTAL_REFRESH)
    assert rows(case["incr"].mart()) == incr == case["incr_view"]
    assert rows(case["full"].mart("natural")) == case["oracle"](S.MART_NATURAL_AFTER_FULL_REFRESH)


def test_state_report(case):
    assert rows(case["incr"].state_report()) == case["oracle"](S.STATE_AFTER_INCREMENTAL_REFRESH)


def test_replay_of_three_exports(spark, tmp_path):
    """Export 3 re-sends export 1, reverting export 2's edits."""
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for t in RAW_TABLES:
        tbl = pq.read_table(os.path.join(src, f"{t}.parquet"))
        again = tbl.filter(pc.equal(tbl["load_id"], 1))
        again = again.set_column(again.schema.get_field_index("load_id"), "load_id",
                                 pa.array([3] * again.num_rows, pa.int32()))
        pq.write_table(pa.concat_tables([tbl, again]), tmp_path / f"{t}.parquet")
    got = rows(jobs.warehouse_replay_exports(spark, str(tmp_path)))
    assert got == Oracle(str(tmp_path))(S.mart_after_exports([1, 2, 3]))
