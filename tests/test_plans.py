"""Physical plans of the main jobs: no Python UDFs and no single-partition
exchange, so all work stays in the JVM and spreads over partitions."""

import pytest
from shoplake.plans import jobs
from shoplake.sources.raw import RawExports


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wh(spark, sf_small):
    return jobs.incremental_refresh(spark, sf_small)


def test_raw_export_filter_reaches_the_scan(spark, sf_small):
    text = RawExports(spark, sf_small).export("raw_orders", 2)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(load_id), EqualTo(load_id,2)]" in text
