"""Approximate and model queries, checked against brute-force answers computed on the driver."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.operators import  reports
from shoplake.plans import jobs


def _rank_ok(values, cut, p, tol):
    """True when some rank position of ``cut`` lies within ``tol`` of ``p * n``."""
    xs = sorted(values)
    n = len(xs)
    lo = sum(1 for x in xs if x < cut) + 1
    hi = sum(1 for x in xs if x <= cut)
    return hi >= lo and (hi >= p * n - tol) and (lo <= p * n + tol)


def _exact_disc(values, p):
    xs = sorted(values)
    k = max(1, math.ceil(p * len(xs)))
    return xs[k - 1]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_approx_distinct_buyers_within_bound(spark, request, which):
    d = request.getfixturevalue(which)
    customers = jobs.table(spark, d, "shop_customers")
    exact = {r[0]: r[1] for r in customers.groupBy("customer_state").agg(F.count_distinct("customer_unique_id")).collect()}
    est = {r[0]: r[1] for r in jobs.approx_distinct_buyers_by_state(spark, d).collect()}
    assert set(est) == set(exact)
    for state, n in exact.items():
        assert abs(est[state] - n) <= (5 if n < 100 else 0.05 * n), state


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_approx_delivery_quantiles_within_bound(spark, request, which):
    d = request.getfixturevalue(which)
    orders, customers = jobs.tables(spark, d, "shop_orders", "shop_customers")
    so = reports.silver_orders(reports.distinct_orders(orders)).where("total_elapsed_days IS NOT NULL")
    pairs = so.join(customers, "customer_id").select("customer_state", "total_elapsed_days").collect()
    by_state: dict = {}
    for s, v in pairs:
        by_state.setdefault(s, []).append(v)
    got = {r.customer_state: r for r in jobs.approx_delivery_days_quantiles(spark, d).collect()}
    assert set(got) == set(by_state)
    for s, values in by_state.items():
        r = got[s]
        n = len(values)
        assert r.delivered_orders == n and r.p50_days <= r.p90_days
        tol = max(1.0, 0.01 * n)
        assert _rank_ok(values, r.p50_days, 0.5, tol) and _rank_ok(values, r.p90_days, 0.9, tol), s


def test_kmeans_segments_cover_every_buyer(spark, sf_dir):
    seg = jobs.rfv_kmeans_segments(spark, sf_dir)
    assert seg.count() == jobs.rfv_metrics(spark, sf_dir).count()
    assert seg.select("customer_unique_id").distinct().count() == seg.count()
    means = [r.mv for r in seg.groupBy("segment").agg(F.avg("value").alias("mv")).orderBy("segment").collect()]
    assert means == sorted(means) and len(means) == 4


def test_bucketed_rank_matches_plain_window(spark):
    from pyspark.sql import Window

    from shoplake.operators.ranking import rank_desc_with_running_total

    rnd = random.Random(5)
    # Made-up groups: one holds most rows, values repeat, one group is NULL.
    rows = [(rnd.choice(["hot"] * 8 + ["a", "b", None]), i, float(rnd.randint(0, 300))) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, id long, v double")
    got = {r.id: (r.rank_desc, r.running_total, r.group_total) for r in rank_desc_with_running_total(df, "g", "v", 16).collect()}
    w = Window.partitionBy("g").orderBy(F.desc("v"))
    want_df = df.select(
        "id",
        F.rank().over(w).alias("r"),
        F.sum("v").over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("c"),
        F.sum("v").over(Window.partitionBy("g")).alias("t"),
    )
    want = {r.id: (r.r, r.c, r.t) for r in want_df.collect()}
    assert got == want


def test_kmeans_assigns_points_to_nearest_centre(spark, sf_dir):
    seg = jobs.rfv_kmeans_segments(spark, sf_dir).collect()
    x = np.array([[r.recency, r.frequency, r.value] for r in seg], dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = np.array([r.segment for r in seg])
    centres = np.array([z[labels == k].mean(axis=0) for k in range(4)])
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    # Lloyd's algorithm stops at a fixed point where (almost) every buyer sits in its nearest cluster.
    assert (nearest == labels).mean() >= 0.99
