"""Return scores and demand forecasts on held-out days, and that they use nothing from these days."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from shoplake.operators import history, outlook, risk
from shoplake.plans import jobs


@pytest.fixture(scope="module")
def large_dir() -> str:
    return str(Path(data_root()) / "sf0.1")


def test_return_scores_beat_the_actual_share(spark, large_dir):
    rows = jobs.buyer_return_scores(spark, large_dir).collect()
    orders, customers = jobs.tables(spark, large_dir, "shop_orders", "shop_customers")
    cutoff = F.lit(risk.split_date(orders)).cast("timestamp")
    bought = orders.join(customers, "customer_id")
    known = {r[0] for r in bought.where(F.col("order_purchase_timestamp") < cutoff).select("customer_unique_id").distinct().collect()}
    later = {r[0] for r in bought.where(F.col("order_purchase_timestamp") >= cutoff).select("customer_unique_id").distinct().collect()}
    assert {r.customer_unique_id: r.returned for r in rows} == {b: b in later for b in known} and len(rows) == len(known)
    share = len(known & later) / len(known)
    loss = -sum(math.log(r.return_probability if r.returned else 1 - r.return_probability) for r in rows)
    usual = -sum(math.log(share if r.returned else 1 - share) for r in rows)
    assert loss <= 0.85 * usual


def test_scores_and_forecasts_ignore_what_comes_later(spark, small_dir):
    orders, payments, customers, lines, products = jobs.tables(spark, small_dir, "shop_orders", "order_payments", "shop_customers", "order_lines", "shop_products")
    cutoff = risk.split_date(orders)
    purchases = outlook.buyer_purchases(orders, payments, customers)
    score = lambda p: {r.customer_unique_id: round(r.return_probability, 9) for r in outlook.return_probabilities(p, cutoff).collect()}
    assert score(purchases) == score(purchases.where(F.col("day") < F.lit(cutoff)))
    last = risk.split_date(orders, 0)
    days = outlook.category_days(orders, lines, products)
    forecast = lambda d: {(r.category, r.sale_date): round(r.forecast_lines, 9) for r in outlook.demand_forecast(d, last).collect()}
    assert forecast(days) == forecast(days.where(F.col("sale_date") < F.lit(last - dt.timedelta(days=27))))


@pytest.mark.parametrize("scale", ["sf0.1", "sf0.01"])
def test_forecasts_beat_the_last_same_weekday(spark, scale):
    folder = str(Path(data_root()) / scale)
    rows = jobs.category_demand_forecast(spark, folder).collect()
    tables = jobs.tables(spark, folder, "shop_orders", "order_lines", "shop_products")
    sold = {(r.category, r.sale_date): r.lines for r in outlook.category_days(*tables).collect()}
    start = min(r.sale_date for r in rows)
    week_before = lambda day: day - dt.timedelta(days=7 * ((day - start).days // 7 + 1))
    categories = {c for c, day in sold if day < start}
    assert len(rows) == 28 * len(categories) and {r.category for r in rows} == categories
    assert all(r.actual_lines == sold.get((r.category, r.sale_date), 0) and r.forecast_lines >= 0 for r in rows)
    error = sum((r.actual_lines - r.forecast_lines) ** 2 for r in rows)
    assert error <= 0.7 * sum((r.actual_lines - sold.get((r.category, week_before(r.sale_date)), 0)) ** 2 for r in rows)


def test_figures_count_what_is_strictly_earlier(spark):
    at = lambda hours: dt.datetime(2020, 1, 1) + dt.timedelta(hours=hours)
    events = spark.createDataFrame([("s", at(h), n) for h, n in ((0, 1), (5, 2), (5, 4), (30, 8))], "k string, at timestamp, n int")
    asked = spark.createDataFrame([("s", at(h), h) for h in (0, 5, 6, 30, 31, 500)] + [("t", at(9), 9)], "k string, at timestamp, hour int")
    found = {(r.k, r.hour): (r.n, r.latest) for r in history.figures_before(events, asked, "k", ["n"], "latest").collect()}
    assert found == {
        ("s", 0): (0, None), ("s", 5): (1, at(0)), ("s", 6): (7, at(5)), ("s", 30): (7, at(5)), ("s", 31): (15, at(30)), ("s", 500): (15, at(30)), ("t", 9): (0, None),
    }
