"""What comes next: which buyers will return, and how much of each category will be ordered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.calendar import utc_date
from shoplake.functions.measures import money_sum
from shoplake.operators.reports import distinct_lines, distinct_orders
from shoplake.operators.risk import MARGIN, logistic_score

#: Days in which a buyer counts as returned.
RETURN_DAYS = 90
#: Latest days of the past that set the level of a category, and days that are forecast.
LEVEL_DAYS, FORECAST_DAYS = 84, 28


def buyer_purchases(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per distinct order of a known buyer: ``customer_unique_id``, ``day`` (UTC) and the ``value`` paid."""
    paid = payments.distinct().groupBy("order_id").agg(money_sum(F.col("payment_value")).alias("value"))
    bought = distinct_orders(orders, "customer_id", "order_purchase_timestamp").join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    return bought.join(paid, "order_id", "left").select("customer_unique_id", utc_date(F.col("order_purchase_timestamp")).alias("day"), "value")


def buyer_states(purchases: DataFrame, cutoff: dt.date) -> tuple[DataFrame, list[str]]:
    """Each buyer with a purchase before ``cutoff`` as known then, whether it ``returned`` within 90 days, and the feature names."""
    end = cutoff + dt.timedelta(days=RETURN_DAYS)
    before, after = F.col("day") < F.lit(cutoff), (F.col("day") >= F.lit(cutoff)) & (F.col("day") <= F.lit(end))
    when = lambda column: F.when(before, column)
    known = purchases.groupBy("customer_unique_id").agg(
        F.count_if(before).alias("n"), F.max(when(F.col("day"))).alias("last"), F.min(when(F.col("day"))).alias("first"),
        F.coalesce(F.sum(when(F.col("value"))), F.lit(0.0)).alias("value"), (F.count_if(after) > 0).alias("returned"),
    )
    recency, span = F.datediff(F.lit(cutoff), "last"), F.datediff("last", "first")
    features = {
        "came_back_before": (F.col("n") > 1).cast("double"),
        "came_back_often": F.log(F.col("n").cast("double")),
        "recency": recency / 90.0,
        "recency_of_regulars": F.when(F.col("n") > 1, recency / 90.0).otherwise(0.0),
        "usual_pause": F.log1p(span / F.greatest(F.col("n") - 1, F.lit(1))),
        "spent": F.log1p(F.greatest("value", F.lit(0.0)) / F.col("n")),
    }
    return known.where("n > 0").withColumns(features), list(features)


def return_probabilities(purchases: DataFrame, cutoff: dt.date) -> DataFrame:
    """The chance that each buyer known before ``cutoff`` buys again in the 90 days from then on.

    The model learns from the 90 days before: what was known at their start, and who had returned by their end. It never
    sees a purchase from ``cutoff`` on. ``purchases`` is read several times: pass a stored table.
    """
    past = purchases.where(F.col("day") < F.lit(cutoff))
    known, names = buyer_states(past, cutoff - dt.timedelta(days=RETURN_DAYS))
    yes, no = known.agg(F.count_if("returned"), F.count_if(~F.col("returned"))).first()
    probability = logistic_score(known, names, "returned") if yes and no else F.lit((yes + 1) / (yes + no + 2))
    asked, _ = buyer_states(purchases, cutoff)
    inside = F.greatest(F.least(probability, F.lit(1 - MARGIN)), F.lit(MARGIN))
    return asked.select("customer_unique_id", "returned", inside.alias("return_probability"))


def category_days(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct order lines per product category (NULL is one) and UTC purchase date: ``category``, ``sale_date``, ``lines``."""
    day = distinct_orders(orders, "order_purchase_timestamp").select("order_id", utc_date(F.col("order_purchase_timestamp")).alias("sale_date"))
    sold = distinct_lines(lines, "product_id").join(day, "order_id").groupBy("product_id", "sale_date").agg(F.count("*").alias("lines"))
    named = sold.join(products.select("product_id", F.col("product_category_name").alias("category")), "product_id", "left")
    return named.groupBy("category", "sale_date").agg(F.sum("lines").alias("lines"))


def demand_forecast(days: DataFrame, last: dt.date) -> DataFrame:
    """Forecast lines per category for the 28 days up to ``last``, next to the actual ones, 0 included.

    A category's level is its mean per day over the latest twelve weeks before; the weekday's share of all sales in that time shapes
    it. Averages over whole weeks don't repeat the chance of a single day. ``days`` comes from :func:`category_days`.
    """
    start = last - dt.timedelta(days=FORECAST_DAYS - 1)
    past = days.where(F.col("sale_date") < F.lit(start))
    recent = past.where(F.col("sale_date") >= F.lit(start - dt.timedelta(days=LEVEL_DAYS)))
    span = recent.agg((F.datediff(F.lit(start), F.min("sale_date"))).alias("days"))
    level = recent.groupBy("category").agg(F.sum("lines").alias("total")).crossJoin(F.broadcast(span))
    level = level.select(F.col("category").alias("of"), (F.col("total") / F.col("days")).alias("level"))
    weekday = F.dayofweek("sale_date").alias("weekday")
    shape = recent.groupBy(weekday).agg(F.sum("lines").alias("sold"))
    shape = shape.crossJoin(F.broadcast(shape.agg(F.avg("sold").alias("usual")))).select("weekday", (F.col("sold") / F.col("usual")).alias("factor"))
    calendar = F.explode(F.sequence(F.lit(start), F.lit(last))).alias("sale_date")
    wanted = past.select("category").distinct().select("category", calendar).withColumn("weekday", F.dayofweek("sale_date"))
    actual = days.select(F.col("category").alias("sold_of"), F.col("sale_date").alias("sold_on"), "lines")
    same = F.col("category").eqNullSafe(F.col("sold_of")) & (F.col("sale_date") == F.col("sold_on"))
    found = wanted.join(actual, same, "left").join(level, F.col("category").eqNullSafe(F.col("of")), "left").join(F.broadcast(shape), "weekday", "left")
    forecast = F.coalesce("level", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))
    return found.select("category", "sale_date", F.coalesce("lines", F.lit(0)).cast("long").alias("actual_lines"), forecast.alias("forecast_lines"))
