"""The late-delivery classifier on held-out orders, and that it knows nothing of what came after the purchase."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from shoplake.operators import risk
from shoplake.plans import jobs

DAY = dt.timedelta(days=1)


def log_loss(pairs) -> float:
    return -sum(math.log(p if late else 1 - p) for late, p in pairs) / len(pairs)


@pytest.mark.parametrize("scale, bound", [("sf0.1", 0.9), ("sf0.01", 0.95), ("odd", 0.95)])
def test_scores_beat_the_usual_share(spark, scale, bound):
    folder = str(Path(data_root()) / scale)
    orders = jobs.table(spark, folder, "shop_orders").distinct()
    cutoff = F.lit(risk.split_date(orders)).cast("timestamp")
    delivered = orders.where("order_delivered_customer_date IS NOT NULL")
    scored = {r.order_id: (r.overdue, r.overdue_probability) for r in jobs.overdue_risk_scores(spark, folder).collect()}
    asked = delivered.where(F.col("order_purchase_timestamp") >= cutoff)
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    assert {k: v[0] for k, v in scored.items()} == {r.order_id: r.late for r in asked.select("order_id", late.alias("late")).collect()}
    assert all(0 < p < 1 for _, p in scored.values())
    known = delivered.where((F.col("order_purchase_timestamp") < cutoff) & (F.col("order_delivered_customer_date") < cutoff))
    usual = known.agg(F.avg(late.cast("double"))).first()[0]
    assert log_loss(scored.values()) <= bound * log_loss([(was_late, usual) for was_late, _ in scored.values()])


def test_later_facts_change_no_score(spark, small_dir):
    orders, *others = jobs.tables(spark, small_dir, "shop_orders", "order_lines", "shop_customers", "shop_sellers", "shop_products")
    cutoff = risk.split_date(orders)
    start = F.lit(cutoff).cast("timestamp")
    after = F.col("order_delivered_customer_date") >= start
    other = orders.withColumns(
        {
            "order_status": F.lit("changed"),
            "order_approved_at": F.lit(None).cast("timestamp"),
            "order_delivered_carrier_date": F.lit(None).cast("timestamp"),
            "order_delivered_customer_date": F.when(after, F.col("order_delivered_customer_date") + F.expr("interval 50 days")).otherwise(F.col("order_delivered_customer_date")),
        }
    )
    scores = []
    for version in (orders, other):
        features, names = risk.purchase_features(version, *others, cutoff)
        scores.append({r.order_id: round(r.overdue_probability, 9) for r in risk.overdue_probabilities(features, names, cutoff).collect()})
    assert scores[0] == scores[1] and scores[0]


def test_records_count_earlier_days_only(spark):
    day = dt.date(2020, 1, 1)
    deliveries = spark.createDataFrame([("s", day, True), ("s", day, False), ("s", day + DAY, True), ("t", day, False)], "seller_id string, day date, overdue boolean")
    asked = spark.createDataFrame([("s", day), ("s", day + DAY), ("s", day + 9 * DAY), ("u", day)], "seller_id string, day date")
    found = {(r.seller_id, r.day): r.seller_id_late for r in risk.record_before(deliveries, asked, "seller_id").collect()}
    usual, prior = 2 / 4, risk.PRIOR_DELIVERIES
    want = {("s", day): usual, ("s", day + DAY): (1 + prior * usual) / (2 + prior), ("s", day + 9 * DAY): (2 + prior * usual) / (3 + prior), ("u", day): usual}
    assert {k: found[k] for k in want} == pytest.approx(want)


@pytest.mark.parametrize("late_days", [-3, 3])
def test_orders_that_were_all_alike_give_their_share(spark, late_days):
    start = dt.datetime(2020, 1, 1)
    rows = [(f"o{i}", f"c{i}", "delivered", start + i * 10 * DAY, None, None, start + (i * 10 + 9 + late_days) * DAY, start + (i * 10 + 9) * DAY) for i in range(30)]
    orders = spark.createDataFrame(rows, jobs.SCHEMAS["shop_orders"])
    none = [spark.createDataFrame([], jobs.SCHEMAS[t]) for t in ("order_lines", "shop_customers", "shop_sellers", "shop_products")]
    cutoff = risk.split_date(orders)
    found = risk.overdue_probabilities(*risk.purchase_features(orders, *none, cutoff), cutoff).collect()
    assert found and len({r.overdue_probability for r in found}) == 1 and (found[0].overdue_probability > 0.9) == (late_days > 0)
