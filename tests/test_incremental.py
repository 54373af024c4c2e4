"""Incremental updates of the gold order tables. The changed orders are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, normalize
from pyspark.sql import functions as F

from shoplake.operators import orders as om
from shoplake.plans import jobs
from shoplake.plans.incremental import GOLD_CHANGES_SQL, GoldOrders

GOLD = ("orders", "customer_orders", "multiple_orders", "total_orders_month_year")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_changes_match_a_comparison_of_both_states(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(jobs.gold_tables_upsert(spark, folder), folder, GOLD_CHANGES_SQL)


def test_few_changes_touch_few_files_and_end_in_a_full_rebuild(spark, small_dir):
    orders, updates, payments, reviews, customers = jobs.tables(
        spark, small_dir, "shop_orders", "order_updates", "order_payments", "order_reviews", "shop_customers"
    )
    wh = jobs.warehouse(spark, "few-changes", own_names=True)
    gold = GoldOrders(wh, payments, reviews, customers)
    gold.load(orders)
    before = {t: set(wh.table("gold", t).inputFiles()) for t in GOLD}

    first, second, third = orders.distinct().where("order_purchase_timestamp < '2017-03-01'").orderBy("order_id").limit(3).collect()
    known = customers.where(F.col("customer_id") == second.customer_id).first()
    other_buyer = customers.where(F.col("customer_unique_id") != (known.customer_unique_id if known else "")).orderBy("customer_id").first()
    later = dt.datetime(2018, 10, 2)
    rows = [
        first.asDict() | {"order_status": "canceled"},  # the same month and buyer
        second.asDict() | {"customer_id": other_buyer.customer_id},  # another buyer
        third.asDict() | {"order_purchase_timestamp": dt.datetime(2019, 1, 5)},  # a new month
        first.asDict() | {"order_id": "new order", "customer_id": "nobody"},
    ]
    extracts = spark.createDataFrame([tuple(r[c] for c in orders.columns) + (later,) for r in rows], updates.schema)
    report = {r.table_name: r for r in gold.update(extracts).collect()}
    assert (report["orders"].inserted, report["orders"].updated, report["orders"].deleted) == (1, 3, 0)
    for table in ("orders", "customer_orders"):
        after = set(wh.table("gold", table).inputFiles())
        touched = {r[0] for r in wh.table("silver", "changed_orders").selectExpr("explode(array_compact(array(part, old_part)))").collect()}
        assert {f for f in before[table] - after} == {f for f in before[table] if f.split("part=")[1].split("/")[0] in touched}
        assert len(before[table] & after) > 15

    merged = orders.distinct().join(extracts.select("order_id"), "order_id", "left_anti").unionByName(extracts.drop("extracted_at"))
    wide = om.gold_orders(merged, payments, reviews)
    with_customers = om.add_customers(wide, customers)
    rebuilt = dict(zip(GOLD, (wide, with_customers, om.orders_per_customer(with_customers), om.orders_by_month(wide))))
    for table, want in rebuilt.items():
        assert normalize(wh.table("gold", table).select(*want.columns).collect()) == normalize(want.collect()), table

    files = {t: set(wh.table("gold", t).inputFiles()) for t in GOLD}
    assert gold.update(extracts).where("inserted + updated + deleted > 0").count() == 0
    assert files == {t: set(wh.table("gold", t).inputFiles()) for t in GOLD}
