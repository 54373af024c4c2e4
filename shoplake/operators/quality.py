"""Data-quality checks: dangling references, invoice arithmetic and order timelines.

Each check splits its input into passing rows and failing rows with the names
of the broken rules, so a job can write both sides and keep the input intact.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.calendar import clock_seconds, parse_us_date, utc_date
from shoplake.operators.reports import normalized_status

# (check name, child table, child column, parent table, parent column)
REFERENCE_CHECKS = (
    ("order_customer", "shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("line_order", "order_lines", "order_id", "shop_orders", "order_id"),
    ("line_product", "order_lines", "product_id", "shop_products", "product_id"),
    ("line_seller", "order_lines", "seller_id", "shop_sellers", "seller_id"),
    ("payment_order", "order_payments", "order_id", "shop_orders", "order_id"),
    ("review_order", "order_reviews", "order_id", "shop_orders", "order_id"),
)


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose reference is NULL or missing from the parent (an anti-join; NULL never matches).

    Repeated parent keys don't matter to an anti-join. Left as they are, both sides are plain shuffles,
    whose hot keys adaptive execution can split.
    """
    keys = parent.select(F.col(parent_column).alias(column))
    return child.join(keys, column, "left_anti")


def reference_orphans(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Orphan rows of every reference check, by check name."""
    return {
        name: orphan_rows(tables[child], col, tables[parent], pcol)
        for name, child, col, parent, pcol in REFERENCE_CHECKS
    }


def reference_summary(tables: Mapping[str, DataFrame], orphans: Mapping[str, DataFrame]) -> DataFrame:
    """One row per check: rows checked and orphan rows, as a union of one-row aggregates."""
    parts = []
    for name, child, _, _, _ in REFERENCE_CHECKS:
        checked = tables[child].agg(F.count(F.lit(1)).alias("checked_rows"))
        bad = orphans[name].agg(F.count(F.lit(1)).alias("orphan_rows"))
        parts.append(checked.crossJoin(bad).select(F.lit(name).alias("check_name"), "checked_rows", "orphan_rows"))
    return reduce(DataFrame.unionByName, parts)


ORPHAN_REFERENCE_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE {col} IS NULL OR {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL))
         AS orphan_rows FROM {child}"""
    for name, child, col, parent, pcol in REFERENCE_CHECKS
)


def _failed(rules: Mapping[str, Column]) -> Column:
    """Sorted names of the rules whose condition is not true (NULL counts as failed)."""
    names = sorted(rules)
    return F.array_compact(F.array(*[F.when(~F.coalesce(rules[n], F.lit(False)), F.lit(n)) for n in names]))


def invoice_rules() -> dict[str, Column]:
    tol = F.lit(0.005)
    c = F.col
    return {
        "cogs": F.abs(c("cogs") - c("unit_price") * c("quantity")) <= tol,
        "tax": F.abs(c("tax_5") - F.lit(0.05) * c("cogs")) <= tol,
        "total": F.abs(c("total") - (c("cogs") + c("tax_5"))) <= tol,
        "income": F.abs(c("gross_income") - c("tax_5")) <= tol,
        "quantity": c("quantity") >= 1,
        "date": parse_us_date(c("date")).isNotNull(),
        "time": clock_seconds(c("time")).isNotNull(),
        "rating": c("rating").isNull() | c("rating").between(0, 10),
    }


def validate_invoices(invoices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, failing rows with ``failed_rules``) of the store invoices."""
    checked = invoices.withColumn("failed_rules", _failed(invoice_rules()))
    good = checked.where(F.size("failed_rules") == 0).drop("failed_rules")
    bad = checked.where(F.size("failed_rules") > 0)
    return good, bad


def invoice_failures(invoices: DataFrame) -> DataFrame:
    """Failing invoices: id, date and time text, total and the sorted failed rule names."""
    return validate_invoices(invoices)[1].select("invoice_id", "date", "time", "total", "failed_rules")


INVOICE_ARITHMETIC_VALIDATION_SQL = """
WITH r AS (SELECT invoice_id, date, time, total, list_sort(list_filter([
  CASE WHEN NOT coalesce(abs(cogs - unit_price * quantity) <= 0.005, false) THEN 'cogs' END,
  CASE WHEN NOT coalesce(abs(tax_5 - 0.05 * cogs) <= 0.005, false) THEN 'tax' END,
  CASE WHEN NOT coalesce(abs(total - (cogs + tax_5)) <= 0.005, false) THEN 'total' END,
  CASE WHEN NOT coalesce(abs(gross_income - tax_5) <= 0.005, false) THEN 'income' END,
  CASE WHEN NOT coalesce(quantity >= 1, false) THEN 'quantity' END,
  CASE WHEN NOT coalesce(regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                         AND try_strptime(date, '%m/%d/%Y') IS NOT NULL, false) THEN 'date' END,
  CASE WHEN NOT coalesce(regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]'), false) THEN 'time' END,
  CASE WHEN NOT coalesce(rating IS NULL OR rating BETWEEN 0 AND 10, false) THEN 'rating' END
], lambda x: x IS NOT NULL)) AS failed_rules FROM store_invoices)
SELECT * FROM r WHERE len(failed_rules) > 0
"""


def timeline_rules() -> dict[str, Column]:
    c = F.col
    status = normalized_status(c("order_status"))
    purchase_midnight = F.timestamp_seconds(F.unix_date(utc_date(c("order_purchase_timestamp"))).cast("long") * 86400)
    return {
        "approved_before_purchase": ~(c("order_approved_at") < c("order_purchase_timestamp")),
        "carrier_before_purchase": ~(c("order_delivered_carrier_date") < c("order_purchase_timestamp")),
        "delivered_before_carrier": ~(c("order_delivered_customer_date") < c("order_delivered_carrier_date")),
        "delivered_without_date": ~((status == "delivered") & c("order_delivered_customer_date").isNull()),
        "date_without_delivery": ~(c("order_delivered_customer_date").isNotNull() & (status != "delivered")),
        "estimate_before_purchase": ~(c("order_estimated_delivery_date") < purchase_midnight),
    }


def _failed_strict(rules: Mapping[str, Column]) -> Column:
    """Sorted names of rules that are false; a comparison with a NULL side does not fail."""
    names = sorted(rules)
    return F.array_compact(F.array(*[F.when(~F.coalesce(rules[n], F.lit(True)), F.lit(n)) for n in names]))


def validate_timelines(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(consistent orders, orders with ``failed_rules``) over distinct order rows."""
    # Copies of an order are identical, so a distinct keeps one row per order.
    checked = orders.distinct().withColumn("failed_rules", _failed_strict(timeline_rules()))
    good = checked.where(F.size("failed_rules") == 0).drop("failed_rules")
    bad = checked.where(F.size("failed_rules") > 0)
    return good, bad


def timeline_failures(orders: DataFrame) -> DataFrame:
    return validate_timelines(orders)[1].select("order_id", "failed_rules")


ORDER_TIMELINE_VALIDATION_SQL = r"""
WITH o AS (SELECT DISTINCT ON (order_id) *,
             lower(regexp_replace(order_status, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS st FROM shop_orders),
r AS (SELECT order_id, list_sort(list_filter([
  CASE WHEN order_approved_at < order_purchase_timestamp THEN 'approved_before_purchase' END,
  CASE WHEN order_delivered_carrier_date < order_purchase_timestamp THEN 'carrier_before_purchase' END,
  CASE WHEN order_delivered_customer_date < order_delivered_carrier_date THEN 'delivered_before_carrier' END,
  CASE WHEN st = 'delivered' AND order_delivered_customer_date IS NULL THEN 'delivered_without_date' END,
  CASE WHEN order_delivered_customer_date IS NOT NULL AND st <> 'delivered' THEN 'date_without_delivery' END,
  CASE WHEN order_estimated_delivery_date
            < CAST(CAST((order_purchase_timestamp AT TIME ZONE 'UTC') AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC'
       THEN 'estimate_before_purchase' END
], lambda x: x IS NOT NULL)) AS failed_rules FROM o)
SELECT * FROM r WHERE len(failed_rules) > 0
"""
