"""Exports and landing folders that come late, twice, or with stray quotes."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shoplake.functions.expressions import integer_key, natural_order
from shoplake.operators.checks import source_freshness
from shoplake.session import new_run_dir
from shoplake.sources.store import TableStore

FILES = "folder string, file_name string, body string, landed_at timestamp_ntz"


def test_long_numbers_sort_by_value_and_line_breaks_are_no_digits(spark):
    values = ["9" * 9_999, "1" + "0" * 10_000, "7", "x", None]
    df = spark.createDataFrame([(v,) for v in reversed(values)], "k string")
    assert [r.k for r in df.orderBy(*natural_order("k")).collect()] == ["7", *values[:2], "x", None]
    with pytest.raises(Exception, match="not an integer key"):
        spark.createDataFrame([("12\n",)], "k string").select(integer_key(F.col("k"))).collect()


def test_stored_ids_take_less_room_than_their_text(spark):
    store = TableStore(spark, new_run_dir(spark, "ids"))
    version = store.publish("ids", spark.range(0, 20_000, 1, 1).select(F.md5(F.col("id").cast("string")).alias("id")))
    size = sum(length for _, length, _ in store.fs.files(version.data[0]))
    assert size < 0.8 * 32 * 20_000
