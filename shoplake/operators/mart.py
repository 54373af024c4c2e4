"""Star schema of sales: order lines as facts, with date, customer, seller and product dimensions.

Each dimension has one row per member and one whose key is ``UNKNOWN``, for facts without a member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.calendar import overdue_flag, utc_date, weekday_name
from shoplake.operators import duck
from shoplake.operators.reports import distinct_lines, distinct_orders, normalized_status

UNKNOWN = "unknown"


def member_key(member_id: Column) -> Column:
    """The key of a known member: its id, with a star at the end where it begins like ``UNKNOWN``, so that no id can equal that."""
    return F.when(member_id.startswith(UNKNOWN), F.concat(member_id, F.lit("*"))).otherwise(member_id)


def dimension(members: DataFrame, member_id: str, key: str, *columns: str) -> DataFrame:
    """One row per ``member_id``, named ``key``, with ``columns``; and the unknown member, whose columns are NULL."""
    known = members.select(member_key(F.col(member_id)).alias(key), *columns).dropDuplicates([key])
    return known.unionByName(members.sparkSession.range(1).select(F.lit(UNKNOWN).alias(key)), allowMissingColumns=True)


def date_dimension(orders: DataFrame) -> DataFrame:
    """Every day from the first to the last UTC purchase date; the key reads ``yyyy-MM-dd``."""
    day = utc_date(F.col("order_purchase_timestamp"))
    span = orders.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("purchase_date")).withColumns(
        {
            "id": F.col("purchase_date").cast("string"),
            "year": F.year("purchase_date"),
            "month": F.month("purchase_date"),
            "day_of_week": weekday_name(F.col("purchase_date")),
        }
    )
    return dimension(days, "id", "date_key", "purchase_date", "year", "month", "day_of_week")


def sales_dimensions(
    orders: DataFrame, customers: DataFrame, sellers: DataFrame, products: DataFrame, categories: DataFrame
) -> dict[str, DataFrame]:
    """The four dimensions by table name."""
    english = categories.select("product_category_name", F.col("product_category_name_english").alias("category_english"))
    translated = products.join(english, "product_category_name", "left")
    return {
        "dim_dates": date_dimension(orders),
        "dim_customers": dimension(customers, "customer_id", "customer_key", "customer_unique_id", "customer_state"),
        "dim_sellers": dimension(sellers, "seller_id", "seller_key", "seller_city", "seller_state"),
        "dim_products": dimension(translated, "product_id", "product_key", "product_category_name", "category_english"),
    }


def sales_facts(lines: DataFrame, orders: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct order line, with the key of one row in each dimension."""
    order_columns = ["customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"]
    per_order = distinct_orders(orders, *order_columns).select(
        "order_id",
        "customer_id",
        utc_date(F.col("order_purchase_timestamp")).cast("string").alias("date_id"),
        normalized_status(F.col("order_status")).alias("order_status"),
        overdue_flag(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")).alias("overdue"),
    )
    facts = distinct_lines(lines, "seller_id", "product_id", "price", "freight_value").join(per_order, "order_id", "left")
    pointers = {"date_key": ("dim_dates", "date_id"), "customer_key": ("dim_customers", "customer_id")}
    pointers |= {"seller_key": ("dim_sellers", "seller_id"), "product_key": ("dim_products", "product_id")}
    for key, (table, member_id) in pointers.items():
        facts = facts.join(dimensions[table].select(key), member_key(F.col(member_id)) == F.col(key), "left")
        facts = facts.withColumn(key, F.coalesce(key, F.lit(UNKNOWN)))
    return facts.drop("date_id", "customer_id")


def sales_by_dimension(facts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """The facts joined back to their dimensions, one row per line."""
    rows = facts
    for table, key in (("dim_dates", "date_key"), ("dim_customers", "customer_key"), ("dim_sellers", "seller_key"), ("dim_products", "product_key")):
        rows = rows.join(dimensions[table], key)
    return rows.select(
        "order_id", "order_item_id", "purchase_date", "order_status", "overdue", "customer_unique_id", "customer_state", "seller_id",
        "seller_city", "seller_state", "product_id", "product_category_name", "category_english", "price", "freight_value",
    )


SALES_STAR_SCHEMA_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM order_lines),
o AS (SELECT DISTINCT order_id, customer_id, {duck.utc_date('order_purchase_timestamp')} AS purchase_date,
             lower(trim(order_status)) AS order_status,
             coalesce(order_estimated_delivery_date < order_delivered_customer_date, false) AS overdue FROM shop_orders)
SELECT l.order_id, order_item_id, purchase_date, order_status, overdue, customer_unique_id, customer_state, l.seller_id, seller_city,
       seller_state, l.product_id, p.product_category_name, product_category_name_english AS category_english, price, freight_value
FROM l LEFT JOIN o ON l.order_id = o.order_id LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
LEFT JOIN shop_sellers s ON l.seller_id = s.seller_id LEFT JOIN shop_products p ON l.product_id = p.product_id
LEFT JOIN category_names n ON p.product_category_name = n.product_category_name
"""
