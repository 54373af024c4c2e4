"""Order marts: silver orders, reviews and sellers; payment summary; the wide gold order tables.

All joins here are equi-joins on ``order_id``, ``customer_id`` or ``seller_id``.
Large tables are never broadcast: Spark picks the strategy from sizes, and
adaptive execution splits skewed partitions. Aggregates are computed before
joins wherever that keeps the result exact, so the shuffle carries one row per
key instead of one row per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.calendar import (
    delivery_delay,
    elapsed_time,
    month_year_label,
    overdue_flag,
    utc_date,
    weekday_name,
    weekday_number,
    weekend_flag,
)
from shoplake.functions.measures import money_sum, repeat_customer_flag
from shoplake.operators import duck

JUNK_SELLER_CITY = "04482255"

REVIEW_COLUMNS = (
    "review_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
)
CUSTOMER_COLUMNS = ("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")


def silver_orders(orders: DataFrame) -> DataFrame:
    """Every order row, unchanged, plus calendar parts, durations, lateness and weekday columns."""
    purchase = F.col("order_purchase_timestamp")
    approved = F.col("order_approved_at")
    carrier = F.col("order_delivered_carrier_date")
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    day = utc_date(purchase)
    return orders.withColumns(
        {
            "month_year": month_year_label(day),
            "order_purchase_month": F.month(day),
            "order_purchase_year": F.year(day),
            "minutes_to_approve": elapsed_time(approved, purchase, "minutes"),
            "days_to_deliver": elapsed_time(delivered, carrier, "days"),
            "hours_to_deliver": elapsed_time(delivered, carrier, "hours"),
            "total_elapsed_days": elapsed_time(delivered, purchase, "days"),
            "total_elapsed_hours": elapsed_time(delivered, purchase, "hours"),
            "overdue": overdue_flag(delivered, estimated),
            "delay_hours": delivery_delay(delivered, estimated, "hours"),
            "delay_days": delivery_delay(delivered, estimated, "days"),
            "number_day_of_week": weekday_number(day),
            "day_of_week": weekday_name(day),
            "weekend": weekend_flag(day),
        }
    )


SILVER_ORDERS_SQL = duck.SILVER_ORDERS


def silver_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with the creation timestamp reduced to its UTC calendar date; text untouched."""
    return reviews.withColumn("review_creation_date", utc_date(F.col("review_creation_date")))


SILVER_REVIEWS_SQL = duck.SILVER_REVIEWS


def exclude_value(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows whose ``column`` differs from ``value``; NULLs go too, as with ``!=``."""
    return df.where(F.col(column) != F.lit(value))


def silver_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers whose city is neither NULL nor exactly the junk value ``04482255``."""
    return exclude_value(sellers, "seller_city", JUNK_SELLER_CITY)


SILVER_SELLERS_SQL = duck.SILVER_SELLERS


def sellers_per_city(sellers: DataFrame) -> DataFrame:
    """Silver sellers per exact city text."""
    return silver_sellers(sellers).groupBy("seller_city").agg(F.count(F.lit(1)).alias("total_hits"))


SELLERS_PER_CITY_SQL = duck.with_views(
    "SELECT seller_city, count(*) AS total_hits FROM s GROUP BY seller_city", s=duck.SILVER_SELLERS
)


def payment_summary(payments: DataFrame) -> DataFrame:
    """Per order: highest payment sequence, exact total paid, sorted distinct payment types."""
    return payments.groupBy("order_id").agg(
        F.max("payment_sequential").alias("total_payment_sequential"),
        money_sum(F.col("payment_value")).alias("total_payment_value"),
        F.array_sort(F.collect_set("payment_type")).alias("payment_types"),
    )


PAYMENT_SUMMARY_SQL = duck.PAYMENT_SUMMARY


def wide_orders(silver: DataFrame, payments: DataFrame, clean_reviews: DataFrame) -> DataFrame:
    """Already-enriched orders with the payment summary and silver reviews attached."""
    rev = clean_reviews.select("order_id", *REVIEW_COLUMNS)
    wide = silver.join(payment_summary(payments), "order_id", "left").join(rev, "order_id", "left")
    return wide.select(*silver.columns, "total_payment_sequential", "total_payment_value", "payment_types", *REVIEW_COLUMNS)


def add_customers(wide: DataFrame, customers: DataFrame) -> DataFrame:
    """The buyer's id, zip, city and state appended to every order row (left join)."""
    cust = customers.select("customer_id", *CUSTOMER_COLUMNS)
    return wide.join(cust, "customer_id", "left").select(*wide.columns, *CUSTOMER_COLUMNS)


def gold_orders(orders: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Silver orders with the payment summary and one row per review (orders without reviews once)."""
    return wide_orders(silver_orders(orders), payments, silver_reviews(reviews))


GOLD_ORDERS_SQL = duck.GOLD_ORDERS


def wide_customer_orders(silver: DataFrame, payments: DataFrame, clean_reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """As :func:`wide_orders`, with the buyer's id, zip, city and state appended to every row.

    The customer columns are joined to the narrow order rows first, so the shuffle
    on ``customer_id`` moves order rows rather than rows with review texts.
    """
    wide = wide_orders(add_customers(silver, customers), payments, clean_reviews)
    return wide.select(*[c for c in wide.columns if c not in CUSTOMER_COLUMNS], *CUSTOMER_COLUMNS)


def gold_customer_orders(
    orders: DataFrame, payments: DataFrame, reviews: DataFrame, customers: DataFrame
) -> DataFrame:
    """The wide order table with the buyer's id, zip, city and state on every row."""
    return wide_customer_orders(silver_orders(orders), payments, silver_reviews(reviews), customers)


GOLD_CUSTOMER_ORDERS_SQL = duck.GOLD_CUSTOMER_ORDERS


def _order_count(distinct_orders: bool) -> Column:
    return F.count_distinct("order_id") if distinct_orders else F.count("order_id")


def orders_per_customer(customer_orders: DataFrame, distinct_orders: bool = False) -> DataFrame:
    """Per buyer: wide-table rows with an order id, and whether that is more than one.

    An order with two reviews has two such rows; with ``distinct_orders`` it counts once.
    """
    counts = customer_orders.groupBy("customer_unique_id").agg(_order_count(distinct_orders).alias("total_orders"))
    return counts.withColumn("multiple_order", repeat_customer_flag(F.col("total_orders")))


GOLD_MULTIPLE_ORDERS_SQL = duck.with_views(
    """SELECT customer_unique_id, count(order_id) AS total_orders, count(order_id) > 1 AS multiple_order
FROM co GROUP BY customer_unique_id""",
    co=duck.GOLD_CUSTOMER_ORDERS,
)


def orders_by_month(gold: DataFrame, distinct_orders: bool = False) -> DataFrame:
    """Wide-table rows, or distinct orders, per purchase year and month, sorted by time."""
    return (
        gold.groupBy("order_purchase_year", "order_purchase_month")
        .agg(_order_count(distinct_orders).alias("total_orders_by_month_year"))
        .orderBy("order_purchase_year", "order_purchase_month")
    )


GOLD_ORDERS_BY_MONTH_SQL = duck.with_views(
    """SELECT order_purchase_year, order_purchase_month, count(order_id) AS total_orders_by_month_year
FROM g GROUP BY ALL ORDER BY 1, 2""",
    g=duck.GOLD_ORDERS,
)


def revenue_by_seller_city(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller city of silver sellers: line rows, item revenue, freight revenue and their total.

    Lines are first summed per seller (a partial aggregate, so a seller holding a
    large share of the lines does not load one task), then joined to the seller
    table one row per seller, then summed per city.
    """
    per_seller = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("price").cast("decimal(18,6)")).alias("items"),
        F.sum(F.col("freight_value").cast("decimal(18,6)")).alias("freight"),
    )
    kept = silver_sellers(sellers).select("seller_id", "seller_city")
    per_city = (
        per_seller.join(kept, "seller_id", "inner")
        .groupBy("seller_city")
        .agg(
            F.sum("n").alias("total_orders_by_seller_city"),
            F.sum("items").alias("items"),
            F.sum("freight").alias("freight"),
        )
    )
    # The total is added in decimal and converted once, so it is the exact sum too.
    return per_city.select(
        "seller_city",
        "total_orders_by_seller_city",
        F.col("items").cast("double").alias("total_items_sell_profit"),
        F.col("freight").cast("double").alias("total_freight_profit"),
        (F.col("items") + F.col("freight")).cast("double").alias("total_profit"),
    )


GOLD_SELLER_CITY_REVENUE_SQL = duck.with_views(
    f"""SELECT s.seller_city, count(*) AS total_orders_by_seller_city,
       {duck.money_sum('l.price')} AS total_items_sell_profit,
       {duck.money_sum('l.freight_value')} AS total_freight_profit,
       CAST(sum(CAST(l.price AS DECIMAL(18,6))) + sum(CAST(l.freight_value AS DECIMAL(18,6))) AS DOUBLE)
         AS total_profit
FROM order_lines l JOIN s ON l.seller_id = s.seller_id GROUP BY s.seller_city""",
    s=duck.SILVER_SELLERS,
)


def item_categories(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line of a known product with the product's category."""
    prod = products.select("product_id", "product_category_name")
    return lines.select("order_id", "product_id").join(prod, "product_id", "inner").select(
        "order_id", "product_id", "product_category_name"
    )


ITEM_CATEGORIES_SQL = """
SELECT l.order_id, l.product_id, p.product_category_name
FROM order_lines l JOIN shop_products p ON l.product_id = p.product_id
"""


def join_row_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows before and after a join, and the extra rows the join added."""
    b = before.agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.agg(F.count(F.lit(1)).alias("rows_after"))
    return b.crossJoin(a).withColumn("extra_rows", F.col("rows_after") - F.col("rows_before"))


REVIEW_JOIN_FANOUT_AUDIT_SQL = duck.with_views(
    """SELECT (SELECT count(*) FROM shop_orders) AS rows_before, (SELECT count(*) FROM g) AS rows_after,
       (SELECT count(*) FROM g) - (SELECT count(*) FROM shop_orders) AS extra_rows""",
    g=duck.GOLD_ORDERS,
)


STREAM_ORDERS_BY_MONTH_SQL = f"""
SELECT CAST(year({duck.utc_date('order_purchase_timestamp')}) AS INTEGER) AS order_purchase_year,
       CAST(month({duck.utc_date('order_purchase_timestamp')}) AS INTEGER) AS order_purchase_month, count(*) AS orders
FROM shop_orders GROUP BY ALL
"""
