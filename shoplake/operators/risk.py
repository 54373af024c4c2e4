"""Which orders will arrive late: a classifier trained on past deliveries, using what is known at purchase."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplake.functions.calendar import overdue_flag, utc_date, weekend_flag
from shoplake.operators.reports import distinct_lines, distinct_orders

#: Days at which the effect of the promised delivery time may change its slope.
PROMISE_KNOTS = (8, 12, 16, 20, 25, 30, 40)
#: Deliveries that a seller's or state's own record must outweigh before it counts more than the average.
PRIOR_DELIVERIES = 20
#: Probabilities stay this far away from 0 and 1.
MARGIN = 1e-4


def split_date(orders: DataFrame, days: int = 90) -> dt.date | None:
    """The date ``days`` before the latest UTC purchase date; None without orders."""
    return orders.agg(F.date_sub(F.max(utc_date(F.col("order_purchase_timestamp"))), days)).first()[0]


def record_before(deliveries: DataFrame, asked: DataFrame, key: str) -> DataFrame:
    """For each ``key`` and ``day`` in ``asked``: ``<key>_late``, the share of late ones among the key's deliveries before that day.

    ``deliveries`` has ``key``, ``day`` and ``overdue``. They are first counted per key and day, so a key with a large share
    of all deliveries is as small as any other. Few deliveries are drawn towards the share of all keys.
    """
    per_day = deliveries.groupBy(key, "day").agg(F.count("*").alias("n"), F.count_if("overdue").alias("late"))
    days = per_day.unionByName(asked.select(key, "day").distinct(), allowMissingColumns=True).groupBy(key, "day").agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
    earlier = W.partitionBy(key).orderBy(F.unix_date("day")).rangeBetween(W.unboundedPreceding, -1)
    running = days.select(key, "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("n", "late")])
    everyone = per_day.agg((F.sum("late") / F.sum("n")).alias("usual"))
    share = (F.col("late") + PRIOR_DELIVERIES * F.coalesce("usual", F.lit(0.0))) / (F.col("n") + PRIOR_DELIVERIES)
    return running.crossJoin(F.broadcast(everyone)).select(key, "day", share.alias(f"{key}_late"))


def purchase_features(orders: DataFrame, lines: DataFrame, customers: DataFrame, sellers: DataFrame, products: DataFrame, cutoff: dt.date) -> tuple[DataFrame, list[str]]:
    """Per distinct order with an estimated date what is known at purchase, and the names of these features.

    Records of sellers and states count deliveries before the purchase date, and before ``cutoff`` for later purchases.
    """
    purchased, delivered = utc_date(F.col("order_purchase_timestamp")), F.col("order_delivered_customer_date")
    kept = ["order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"]
    state = customers.select("customer_id", "customer_state")
    per_order = distinct_orders(orders, *kept).join(state, "customer_id", "left").withColumns(
        {"day": F.least(purchased, F.lit(cutoff)), "overdue": overdue_flag(delivered, F.col("order_estimated_delivery_date"))}
    )
    items = distinct_lines(lines, "seller_id", "product_id", "price", "freight_value")
    items = items.join(per_order.select("order_id", "day", "customer_state", "overdue", utc_date(delivered).alias("arrived")), "order_id")
    items = items.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
    items = items.join(products.select("product_id", "product_weight_g"), "product_id", "left")

    arrived = items.where(F.col("arrived") < F.lit(cutoff))
    by_seller = arrived.select("seller_id", "order_id", F.col("arrived").alias("day"), "overdue").distinct()
    items = items.join(record_before(by_seller, items, "seller_id"), ["seller_id", "day"], "left")
    bundle = items.groupBy("order_id").agg(
        F.count("*").cast("double").alias("items"),
        F.log1p(F.sum("price")).alias("price"),
        F.log1p(F.sum("freight_value")).alias("freight"),
        F.log1p(F.sum(F.col("product_weight_g").cast("double"))).alias("weight"),
        F.max("seller_id_late").alias("seller_late"),
        F.max((F.col("seller_state") != F.col("customer_state")).cast("double")).alias("other_state"),
    )
    by_state = per_order.where(utc_date(delivered) < F.lit(cutoff)).select("customer_state", utc_date(delivered).alias("day"), "overdue")
    per_order = per_order.join(bundle, "order_id", "left").join(
        record_before(by_state, per_order, "customer_state").withColumnRenamed("customer_state_late", "state_late"), ["customer_state", "day"], "left"
    )
    promised = (F.unix_seconds("order_estimated_delivery_date") - F.unix_seconds("order_purchase_timestamp")) / 86400
    slopes = {f"promised_over_{k}": F.greatest(promised - k, F.lit(0.0)) for k in PROMISE_KNOTS}
    derived = {"promised": promised, **slopes, "weekend": weekend_flag(purchased).cast("double")}
    names = [*derived, "items", "price", "freight", "weight", "seller_late", "other_state", "state_late"]
    filled = per_order.withColumns(derived).fillna(0.0, names)
    return filled, names


def logistic_score(known: DataFrame, names: list[str], label: str) -> Column:
    """A logistic regression of the boolean ``label`` on the columns ``names``, as an expression over these columns."""
    labelled = VectorAssembler(inputCols=names, outputCol="features").transform(known.withColumn("label", F.col(label).cast("double")))
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(labelled)
    odds = sum((F.col(n) * float(w) for n, w in zip(names, model.coefficients)), F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-odds))


def overdue_probabilities(features: DataFrame, names: list[str], cutoff: dt.date) -> DataFrame:
    """The chance of a late delivery for every delivered order purchased from ``cutoff`` on.

    A logistic regression learns from orders that were purchased and delivered before. Where these were all late or all in time, or
    none exist, every order gets their smoothed share. ``features`` is read several times: pass a stored table.
    """
    start = F.lit(cutoff).cast("timestamp")
    known = features.where((F.col("order_purchase_timestamp") < start) & (F.col("order_delivered_customer_date") < start))
    asked = features.where((F.col("order_purchase_timestamp") >= start) & F.col("order_delivered_customer_date").isNotNull())
    late, in_time = known.agg(F.count_if("overdue"), F.count_if(~F.col("overdue"))).first()
    if late and in_time:
        probability = logistic_score(known, names, "overdue")
    else:
        probability = F.lit((late + 1) / (late + in_time + 2))
    return asked.select("order_id", "overdue", F.greatest(F.least(probability, F.lit(1 - MARGIN)), F.lit(MARGIN)).alias("overdue_probability"))
