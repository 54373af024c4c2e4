"""DuckDB spellings of the shared column rules, for the reference SQL beside each query.

The reference SQL states what a query returns over the raw tables, registered
as views under their own names; tests run it in DuckDB and compare. These
helpers only build SQL text.
"""

from __future__ import annotations


def epoch_s(ts: str) -> str:
    return f"(epoch_us({ts}) // 1000000)"


def elapsed(end: str, start: str, unit_seconds: int) -> str:
    s = f"({epoch_s(end)} - {epoch_s(start)})"
    u = unit_seconds
    return f"(CASE WHEN {s} < 0 THEN -1 ELSE 1 END * CAST((abs({s}) * 200 + {u}) // {2 * u} AS DOUBLE) / 100)"


def utc_date(ts: str) -> str:
    return f"CAST(({ts} AT TIME ZONE 'UTC') AS DATE)"


def weekday_number(day: str) -> str:
    return f"CAST(dayofweek({day}) + 1 AS INTEGER)"


def weekday_name(day: str) -> str:
    names = ["Domingo", "Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira", "Sexta-feira", "Sábado"]
    whens = " ".join(f"WHEN {i} THEN '{n}'" for i, n in enumerate(names))
    return f"(CASE dayofweek({day}) {whens} END)"


def weekend(day: str) -> str:
    return f"coalesce(dayofweek({day}) IN (0, 6), false)"


def money_sum(col: str) -> str:
    return f"CAST(sum(CAST({col} AS DECIMAL(18, 6))) AS DOUBLE)"


SILVER_ORDERS = f"""
SELECT
  o.*,
  strftime({utc_date('o.order_purchase_timestamp')}, '%m-%Y') AS month_year,
  CAST(month({utc_date('o.order_purchase_timestamp')}) AS INTEGER) AS order_purchase_month,
  CAST(year({utc_date('o.order_purchase_timestamp')}) AS INTEGER) AS order_purchase_year,
  {elapsed('o.order_approved_at', 'o.order_purchase_timestamp', 60)} AS minutes_to_approve,
  {elapsed('o.order_delivered_customer_date', 'o.order_delivered_carrier_date', 86400)} AS days_to_deliver,
  {elapsed('o.order_delivered_customer_date', 'o.order_delivered_carrier_date', 3600)} AS hours_to_deliver,
  {elapsed('o.order_delivered_customer_date', 'o.order_purchase_timestamp', 86400)} AS total_elapsed_days,
  {elapsed('o.order_delivered_customer_date', 'o.order_purchase_timestamp', 3600)} AS total_elapsed_hours,
  coalesce(o.order_estimated_delivery_date < o.order_delivered_customer_date, false) AS overdue,
  CASE WHEN coalesce(o.order_estimated_delivery_date < o.order_delivered_customer_date, false)
       THEN {elapsed('o.order_delivered_customer_date', 'o.order_estimated_delivery_date', 3600)} ELSE 0.0 END
       AS delay_hours,
  CASE WHEN coalesce(o.order_estimated_delivery_date < o.order_delivered_customer_date, false)
       THEN {elapsed('o.order_delivered_customer_date', 'o.order_estimated_delivery_date', 86400)} ELSE 0.0 END
       AS delay_days,
  {weekday_number(utc_date('o.order_purchase_timestamp'))} AS number_day_of_week,
  {weekday_name(utc_date('o.order_purchase_timestamp'))} AS day_of_week,
  {weekend(utc_date('o.order_purchase_timestamp'))} AS weekend
FROM shop_orders o
"""

SILVER_REVIEWS = f"""
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       {utc_date('review_creation_date')} AS review_creation_date, review_answer_timestamp
FROM order_reviews
"""

SILVER_SELLERS = """
SELECT * FROM shop_sellers WHERE seller_city IS NOT NULL AND seller_city <> '04482255'
"""

PAYMENT_SUMMARY = f"""
SELECT order_id,
       max(payment_sequential) AS total_payment_sequential,
       {money_sum('payment_value')} AS total_payment_value,
       list_sort(list_distinct(list(payment_type))) AS payment_types
FROM order_payments
GROUP BY order_id
"""

GOLD_ORDERS = f"""
WITH so AS ({SILVER_ORDERS}), ps AS ({PAYMENT_SUMMARY}), sr AS ({SILVER_REVIEWS})
SELECT so.*, ps.total_payment_sequential, ps.total_payment_value, ps.payment_types,
       sr.review_id, sr.review_score, sr.review_comment_title, sr.review_comment_message,
       sr.review_creation_date, sr.review_answer_timestamp
FROM so LEFT JOIN ps ON so.order_id = ps.order_id LEFT JOIN sr ON so.order_id = sr.order_id
"""

GOLD_CUSTOMER_ORDERS = f"""
WITH g AS ({GOLD_ORDERS})
SELECT g.*, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state
FROM g LEFT JOIN shop_customers c ON g.customer_id = c.customer_id
"""


def with_views(body: str, **views: str) -> str:
    """Prefix a query with named subqueries."""
    ctes = ", ".join(f"{name} AS ({sql})" for name, sql in views.items())
    return f"WITH {ctes}\n{body}"
