"""Small summaries of large tables, kept per month and merged on request instead of reading the tables again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplake.functions.calendar import utc_date
from shoplake.functions.measures import money_sum

#: Size of a quantile sketch. Its rank error is about 0.25 % with 99 % confidence, at some 50 KB.
QUANTILE_SKETCH_SIZE = 2048
#: Binary logarithm of the ids that a set sketch keeps: 65,536, for a standard error of 0.4 %, at most 512 KB.
SET_SKETCH_BITS = 16


def order_value_sketches(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per UTC purchase month (its first day): the number of paid orders and a quantile sketch of their values.

    An order's value is the exact sum of its distinct payment rows; orders without payments don't count.
    """
    months = orders.select("order_id", F.trunc(utc_date(F.col("order_purchase_timestamp")), "month").alias("month")).distinct()
    values = payments.distinct().groupBy("order_id").agg(money_sum(F.col("payment_value")).alias("value"))
    paid = months.join(values, "order_id")
    return paid.groupBy("month").agg(
        F.count("*").alias("orders"), F.kll_sketch_agg_double("value", F.lit(QUANTILE_SKETCH_SIZE)).alias("sketch")
    )


def order_value_quartiles(sketches: DataFrame) -> DataFrame:
    """Orders and quartiles of their values for every range of months, from :func:`order_value_sketches` alone.

    There is one row per pair of months, so the work follows the length of the calendar. Each range extends
    the one that ends a month earlier.
    """
    starts = F.broadcast(sketches.select(F.col("month").alias("from_month")))
    ranges = sketches.withColumnRenamed("month", "to_month").join(starts, F.col("from_month") <= F.col("to_month"))
    so_far = W.partitionBy("from_month").orderBy("to_month").rowsBetween(W.unboundedPreceding, W.currentRow)
    merged = ranges.select(
        "from_month", "to_month", F.sum("orders").over(so_far).alias("orders"), F.kll_merge_agg_double("sketch").over(so_far).alias("sketch")
    )
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}") for p in (25, 50, 75)]
    return merged.select("from_month", "to_month", "orders", *quartiles)


def buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per buyer state and UTC purchase month (its first day): a sketch of the set of buyers."""
    month = F.trunc(utc_date(F.col("order_purchase_timestamp")), "month").alias("month")
    purchases = orders.select("customer_id", month).join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
    return purchases.groupBy("customer_state", "month").agg(F.theta_sketch_agg("customer_unique_id", F.lit(SET_SKETCH_BITS)).alias("buyers"))


def buyers_shared_by_quarters(sketches: DataFrame) -> DataFrame:
    """Per state and pair of quarters, about how many buyers bought in either and in both, from :func:`buyer_sketches` alone."""
    quarter = F.trunc("month", "quarter").alias("quarter")
    quarters = sketches.groupBy("customer_state", quarter).agg(F.theta_union_agg("buyers", F.lit(SET_SKETCH_BITS)).alias("buyers"))
    later = quarters.select(F.col("customer_state").alias("state"), F.col("quarter").alias("second_quarter"), F.col("buyers").alias("later"))
    pairs = quarters.join(later, F.col("customer_state").eqNullSafe(F.col("state")) & (F.col("quarter") < F.col("second_quarter")))
    either = F.theta_sketch_estimate(F.theta_union("buyers", "later", F.lit(SET_SKETCH_BITS)))
    both = F.theta_sketch_estimate(F.theta_intersection("buyers", "later"))
    return pairs.select(
        "customer_state", F.col("quarter").alias("first_quarter"), "second_quarter", either.alias("buyers_in_either"), F.least(both, either).alias("buyers_in_both")
    )


#: The exact counts. The estimates equal them as long as no state has more buyers in a pair of quarters than a sketch keeps.
BUYERS_SHARED_BY_QUARTERS_SQL = """
WITH q AS (SELECT DISTINCT customer_state, customer_unique_id AS buyer, CAST(date_trunc('quarter', timezone('UTC', order_purchase_timestamp)) AS DATE) AS q
           FROM shop_orders JOIN shop_customers USING (customer_id)),
s AS (SELECT DISTINCT customer_state, q FROM q),
p AS (SELECT a.customer_state, a.q AS first_quarter, b.q AS second_quarter
      FROM s a JOIN s b ON a.customer_state IS NOT DISTINCT FROM b.customer_state AND a.q < b.q),
n AS (SELECT p.*, q.buyer, count(*) AS quarters
      FROM p JOIN q ON p.customer_state IS NOT DISTINCT FROM q.customer_state AND q.q IN (p.first_quarter, p.second_quarter) GROUP BY ALL)
SELECT customer_state, first_quarter, second_quarter, count(*) AS buyers_in_either, count(*) FILTER (quarters = 2) AS buyers_in_both
FROM n GROUP BY ALL
"""
