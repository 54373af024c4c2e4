"""Joins on skewed keys stay exact when adaptive execution splits the hot partitions."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from shoplake.operators import geo, orders, reports
from shoplake.plans import jobs

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def forced_skew_split(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.item_categories, orders.ITEM_CATEGORIES_SQL),
        (jobs.customer_seller_distance, geo.CUSTOMER_SELLER_DISTANCE_SQL),
        (jobs.seller_delivery_scorecard, reports.SELLER_DELIVERY_SCORECARD_SQL),
        (jobs.orphan_reference_check, None),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_skew_split_joins_are_exact(spark, sf_dir, forced_skew_split, job, sql):
    df = job(spark, sf_dir)
    if sql is None:
        from shoplake.operators.quality import ORPHAN_REFERENCE_CHECK_SQL as sql
    assert_same_rows(df, sf_dir, sql)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
    if job is jobs.customer_seller_distance:
        # The seller holding a tenth of the lines is split across tasks.
        assert "skew=true" in plan
