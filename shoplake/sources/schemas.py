"""Declared schemas of the raw marketplace and store tables.

CSV inference turns ``1/5/2019`` into text at best and drops leading zeros of
postal codes, so every reader takes one of these schemas instead.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, D, TS = StringType(), IntegerType(), DoubleType(), TimestampType()

ORDER_COLUMNS = (
    ("order_id", S),
    ("customer_id", S),
    ("order_status", S),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(*ORDER_COLUMNS),
    "shop_customers": _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", I),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "order_lines": _schema(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", TS),
        ("price", D),
        ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S),
        ("payment_sequential", I),
        ("payment_type", S),
        ("payment_installments", I),
        ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S),
        ("order_id", S),
        ("review_score", I),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    "shop_products": _schema(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_lenght", I),
        ("product_description_lenght", I),
        ("product_photos_qty", I),
        ("product_weight_g", I),
        ("product_length_cm", I),
        ("product_height_cm", I),
        ("product_width_cm", I),
    ),
    "shop_sellers": _schema(
        ("seller_id", S),
        ("seller_zip_code_prefix", I),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "geo_points": _schema(
        ("geolocation_zip_code_prefix", I),
        ("geolocation_lat", D),
        ("geolocation_lng", D),
        ("geolocation_city", S),
        ("geolocation_state", S),
    ),
    "category_names": _schema(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
    "order_updates": _schema(*ORDER_COLUMNS, ("extracted_at", TS)),
    "holidays": _schema(("holiday_date", DateType()), ("holiday_name", S)),
    "store_invoices": _schema(
        ("invoice_id", S),
        ("branch", S),
        ("city", S),
        ("customer_type", S),
        ("gender", S),
        ("product_line", S),
        ("unit_price", D),
        ("quantity", I),
        ("tax_5", D),
        ("total", D),
        ("date", S),
        ("time", S),
        ("payment", S),
        ("cogs", D),
        ("gross_margin_percentage", D),
        ("gross_income", D),
        ("rating", D),
    ),
}

MARKETPLACE_TABLES = (
    "shop_orders",
    "shop_customers",
    "order_lines",
    "order_payments",
    "order_reviews",
    "shop_products",
    "shop_sellers",
    "geo_points",
    "category_names",
)

STORE_TABLES = ("store_invoices",)

PROFILED_TABLES = MARKETPLACE_TABLES + ("order_updates",) + STORE_TABLES
