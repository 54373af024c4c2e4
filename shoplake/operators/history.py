"""What was known before each purchase: running figures of buyers and sellers at a point in time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplake.functions.calendar import overdue_flag
from shoplake.operators.reports import distinct_orders

_DAY = 86_400_000_000


def figures_before(events: DataFrame, asked: DataFrame, key: str, sums: list[str], latest: str | None = None) -> DataFrame:
    """``asked`` (``key``, ``at`` and others) with the sums over all ``events`` of the same key strictly before ``at``.

    ``latest`` names a column for the time of the last of them. Events are first summed per key and day; only those of
    the asked day itself are ordered one by one. So a seller with a large share of all orders is spread over its days.
    """
    measures: Mapping[str, tuple] = {c: (F.sum, F.col(c)) for c in sums} | ({latest: (F.max, F.col("at"))} if latest else {})
    day = F.expr(f"unix_micros(at) div {_DAY}").alias("day")
    rows = asked.withColumn("asked", F.lit(True)).unionByName(events.select(key, "at", *sums), allowMissingColumns=True)
    rows = rows.select("*", day).withColumn("event_at", F.when(F.col("asked").isNull(), F.col("at")))
    over = {name: (how, F.col("event_at") if name == latest else column) for name, (how, column) in measures.items()}

    per_day = rows.groupBy(key, "day").agg(*[how(column).alias(name) for name, (how, column) in over.items()])
    earlier_days = W.partitionBy(key).orderBy("day").rangeBetween(W.unboundedPreceding, -1)
    per_day = per_day.select(key, "day", *[how(F.col(name)).over(earlier_days).alias(f"{name}_days") for name, (how, _) in over.items()])
    same_day = W.partitionBy(key, "day").orderBy(F.unix_micros("at")).rangeBetween(W.unboundedPreceding, -1)
    within = rows.select("*", *[how(column).over(same_day).alias(f"{name}_today") for name, (how, column) in over.items()]).where("asked")
    found = within.join(per_day, [key, "day"])
    total = {name: _both(name, name == latest) for name in over}
    return found.select(*asked.columns, *[column.alias(name) for name, column in total.items()])


def _both(name: str, is_time: bool) -> Column:
    today, days = F.col(f"{name}_today"), F.col(f"{name}_days")
    return F.coalesce(today, days) if is_time else F.coalesce(today, F.lit(0)) + F.coalesce(days, F.lit(0))


def features_at_purchase(orders: DataFrame, lines: DataFrame, customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per order and seller, the record of its buyer and seller in other orders, as known just before the purchase.

    An order counts from its purchase on, its delivery from when both purchase and delivery have passed, and its reviews
    from their answer on. Repeated rows count once. The buyer's figures are NULL for orders without a customer row.
    """
    kept = ["customer_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"]
    bought = distinct_orders(orders, *kept).withColumnRenamed("order_purchase_timestamp", "purchased_at")
    buyers = bought.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    purchases = buyers.select("order_id", "customer_unique_id", F.col("purchased_at").alias("at"))
    of_buyer = figures_before(purchases.withColumn("buyer_orders", F.lit(1)), purchases, "customer_unique_id", ["buyer_orders"], "buyer_last_purchase")

    sold = lines.select("order_id", "seller_id").distinct().join(bought, "order_id")
    delivered = F.greatest("purchased_at", "order_delivered_customer_date")
    late = overdue_flag(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")).cast("int")
    scores = reviews.distinct().select("order_id", "review_score", "review_answer_timestamp").join(sold, "order_id")
    events = (
        sold.select("seller_id", F.col("purchased_at").alias("at"), F.lit(1).alias("seller_orders"))
        .unionByName(
            sold.where("order_delivered_customer_date IS NOT NULL").select("seller_id", delivered.alias("at"), F.lit(1).alias("seller_delivered"), late.alias("seller_overdue")),
            allowMissingColumns=True,
        )
        .unionByName(
            scores.where("review_score IS NOT NULL").select(
                "seller_id", F.greatest("purchased_at", "review_answer_timestamp").alias("at"), F.lit(1).alias("reviews"), F.col("review_score").alias("points")
            ),
            allowMissingColumns=True,
        )
    )
    asked = sold.select("order_id", "seller_id", F.col("purchased_at").alias("at"))
    of_seller = figures_before(events, asked, "seller_id", ["seller_orders", "seller_delivered", "seller_overdue", "reviews", "points"])
    return of_seller.join(of_buyer.drop("customer_unique_id", "at"), "order_id", "left").select(
        "order_id", "seller_id", F.col("at").alias("purchased_at"), F.col("buyer_orders").cast("long").alias("buyer_orders"), "buyer_last_purchase",
        "seller_orders", "seller_delivered", "seller_overdue", F.when(F.col("reviews") > 0, F.col("points") / F.col("reviews")).alias("seller_score"),
    )


FEATURES_AT_PURCHASE_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS t, order_delivered_customer_date AS d,
                  coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS late FROM shop_orders),
b AS (SELECT o.*, customer_unique_id AS buyer FROM o JOIN shop_customers USING (customer_id)),
s AS (SELECT DISTINCT order_id, seller_id, t, d, late FROM order_lines JOIN o USING (order_id)),
pb AS (SELECT a.order_id, count(p.order_id) AS n, max(p.t) AS latest FROM b a LEFT JOIN b p ON a.buyer = p.buyer AND p.t < a.t GROUP BY 1),
ps AS (SELECT a.order_id, a.seller_id, count(p.order_id) AS n, count(*) FILTER (p.d < a.t) AS delivered, count(*) FILTER (p.d < a.t AND p.late) AS late
       FROM s a LEFT JOIN s p ON a.seller_id = p.seller_id AND p.t < a.t GROUP BY 1, 2),
pr AS (SELECT a.order_id, a.seller_id, avg(r.review_score) AS score
       FROM s a JOIN s p ON a.seller_id = p.seller_id AND p.t < a.t
       JOIN (SELECT DISTINCT * FROM order_reviews) r ON r.order_id = p.order_id AND r.review_answer_timestamp < a.t GROUP BY 1, 2)
SELECT s.order_id, s.seller_id, s.t AS purchased_at, pb.n AS buyer_orders, pb.latest AS buyer_last_purchase,
       ps.n AS seller_orders, ps.delivered AS seller_delivered, ps.late AS seller_overdue, pr.score AS seller_score
FROM s JOIN ps USING (order_id, seller_id) LEFT JOIN pb USING (order_id) LEFT JOIN pr USING (order_id, seller_id)
"""
