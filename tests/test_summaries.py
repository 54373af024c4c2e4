"""Stored sketches against exact answers. The orders of the larger tables are made up for the tests."""

from __future__ import annotations

import bisect

import pytest
from conftest import duck_rows
from pyspark.sql import functions as F

from shoplake.operators import mart, summaries
from shoplake.plans import jobs

VALUES_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', o.order_purchase_timestamp)) AS DATE) AS month, v.value
FROM (SELECT DISTINCT order_id, order_purchase_timestamp FROM shop_orders) o
JOIN (SELECT order_id, CAST(sum(CAST(payment_value AS DECIMAL(18, 6))) AS DOUBLE) AS value
      FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id) v USING (order_id)
"""


def assert_quartiles(rows, values_by_month):
    """Every range of months has a row, whose quartiles hold a rank within a hundredth of all values."""
    months = sorted(values_by_month)
    assert sorted((r.from_month, r.to_month) for r in rows) == [(a, b) for i, a in enumerate(months) for b in months[i:]]
    for r in rows:
        values = sorted(v for m in months if r.from_month <= m <= r.to_month for v in values_by_month[m])
        n = len(values)
        assert r.orders == n and r.p25 <= r.p50 <= r.p75
        for value, share in ((r.p25, 0.25), (r.p50, 0.5), (r.p75, 0.75)):
            low, high = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
            assert low <= high, "the value doesn't occur"
            assert low - max(1, 0.01 * n) <= share * n <= high + max(1, 0.01 * n)


@pytest.mark.parametrize("which", ["sf_dir", "small_dir", "odd_dir"])
def test_quartiles_of_every_range_of_months(spark, request, which):
    folder = request.getfixturevalue(which)
    values = {}
    for month, value in duck_rows(folder, VALUES_SQL):
        values.setdefault(month, []).append(value)
    assert_quartiles(jobs.order_value_quantiles_by_period(spark, folder).collect(), values)


def test_quartiles_of_many_orders_come_from_bounded_sketches(spark):
    orders = spark.range(400_000).select(
        F.col("id").cast("string").alias("order_id"), F.expr("timestamp'2020-01-01' + make_dt_interval(cast(id % 120 as int))").alias("order_purchase_timestamp")
    )
    payments = orders.select("order_id", F.lit(1).alias("payment_sequential"), (F.pmod(F.xxhash64("order_id"), F.lit(1_000_003)) / 100).alias("payment_value"))
    sketches = summaries.order_value_sketches(orders, payments).persist()
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 80_000
    values = {}
    rows = payments.join(orders, "order_id").select(F.trunc("order_purchase_timestamp", "month").alias("month"), "payment_value")
    for month, value in rows.toPandas().itertuples(index=False):
        values.setdefault(month, []).append(value)
    assert_quartiles(summaries.order_value_quartiles(sketches).collect(), values)


def test_shared_buyers_of_a_large_state_are_estimated_closely(spark):
    n = 300_000
    bought = spark.range(n).select(F.col("id").cast("string").alias("customer_unique_id"), F.when(F.col("id") % 2 == 0, "SP").alias("customer_state"))
    quarter = lambda month, share, tag: bought.where(F.pmod(F.xxhash64("customer_unique_id", F.lit(tag)), F.lit(100)) < share).select(
        F.concat("customer_unique_id", F.lit(tag)).alias("customer_id"), "*", F.lit(month).cast("timestamp").alias("order_purchase_timestamp")
    )
    rows = quarter("2020-02-03", 70, "a").unionByName(quarter("2020-05-03", 40, "b"))
    found = summaries.buyers_shared_by_quarters(summaries.buyer_sketches(rows, rows)).collect()
    assert {r.customer_state for r in found} == {"SP", None} and len(found) == 2
    first, second = (rows.where(f"month(order_purchase_timestamp) = {m}").select("customer_unique_id", "customer_state") for m in (2, 5))
    for r in found:
        mine = F.col("customer_state").eqNullSafe(F.lit(r.customer_state))
        either, both = first.union(second).where(mine).distinct().count(), first.intersect(second).where(mine).count()
        assert abs(r.buyers_in_either - either) <= 0.05 * either
        assert abs(r.buyers_in_both - both) <= max(0.01 * either, 0.05 * both)


def test_a_member_named_like_the_unknown_one_keeps_its_own_row(spark):
    line = ("o1", 1, "p1", "unknown", 5.0, 1.0)
    lines = spark.createDataFrame([line, ("o2", 1, "p1", "nobody", 6.0, None)], "order_id string, order_item_id int, product_id string, seller_id string, price double, freight_value double")
    sellers = spark.createDataFrame([("unknown", "lima", "SP"), ("unknown*", "ica", "RJ")], "seller_id string, seller_city string, seller_state string")
    seen = mart.dimension(sellers, "seller_id", "seller_key", "seller_city", "seller_state")
    joined = lines.join(seen, mart.member_key(F.col("seller_id")) == F.col("seller_key"), "left").collect()
    assert sorted((r.order_id, r.seller_city) for r in joined) == [("o1", "lima"), ("o2", None)]
    assert seen.where("seller_key = 'unknown'").count() == 1 and seen.count() == 3
