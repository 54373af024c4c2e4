"""Marketplace dashboard and analysis queries.

Patterns used throughout:

* exact repeats are removed by key (``order_id``, or ``order_id`` plus
  ``order_item_id``), which the source tables guarantee to identify copies;
* lines are summed per order, product or seller before they are joined to a
  dimension, so the skewed seller and product keys reach the join as one row;
* grand totals are one-row aggregates joined by broadcast, never a window over
  the whole table;
* money is summed as decimal and returned as double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.calendar import elapsed_time, utc_date
from shoplake.functions.measures import MONEY, money, money_sum
from shoplake.functions.text import clean_text, fold_accents_sql
from shoplake.operators import duck
from shoplake.operators.orders import GOLD_SELLER_CITY_REVENUE_SQL, silver_orders
from shoplake.operators.quantiles import SKETCH_HEADROOM
from shoplake.operators.ranking import rank_desc_with_running_total

WHITESPACE_EDGES = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def distinct_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """One row per order id, keeping ``columns`` (every column when none are named).

    Copies of an order are identical, so a distinct over the kept columns gives
    one row per order. Spark plans it as a hash aggregate that drops copies
    before the shuffle and reads only the kept columns.
    """
    keep = ["order_id", *[c for c in columns if c != "order_id"]] if columns else orders.columns
    return orders.select(*keep).distinct()


def distinct_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """One row per (order id, item id), keeping ``columns`` (every column when none are named).

    Copies of a line are identical, so a distinct over the kept columns is enough.
    """
    keys = ["order_id", "order_item_id"]
    keep = [*keys, *[c for c in columns if c not in keys]] if columns else lines.columns
    return lines.select(*keep).distinct()


def normalized_status(col):
    """Status text with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(col, WHITESPACE_EDGES, ""))


# --- dashboards over the wide order table ---------------------------------------------------


def sales_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders and buyers per buyer state.

    Review and payment fan-out never changes distinct counts, so this reads the
    orders joined to their customers rather than the review-wide order table.
    """
    cust = customers.select("customer_id", "customer_unique_id", "customer_state")
    rows = orders.select("order_id", "customer_id").join(cust, "customer_id", "left")
    return rows.groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_unique_id").alias("buyers"),
    )


SALES_BY_STATE_SQL = duck.with_views(
    """SELECT customer_state, count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS buyers
FROM co GROUP BY customer_state""",
    co=duck.GOLD_CUSTOMER_ORDERS,
)


def top_seller_cities(city_revenue: DataFrame, k: int = 5) -> DataFrame:
    """The k cities with the largest total revenue, ties by city, NULL totals last."""
    order = [F.desc_nulls_last("total_profit"), F.asc("seller_city")]
    top = city_revenue.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "seller_city",
        "total_items_sell_profit",
        "total_freight_profit",
        "total_profit",
    )


TOP_SELLER_CITIES_SQL = duck.with_views(
    """SELECT CAST(row_number() OVER (ORDER BY total_profit DESC NULLS LAST, seller_city) AS INTEGER) AS rank,
       seller_city, total_items_sell_profit, total_freight_profit, total_profit
FROM c ORDER BY rank LIMIT 5""",
    c=GOLD_SELLER_CITY_REVENUE_SQL,
)


def clean_review_text(reviews: DataFrame) -> DataFrame:
    """Review messages with Latin accents folded and line feeds, punctuation and symbols removed."""
    return reviews.select("review_id", "order_id", clean_text(F.col("review_comment_message")).alias("clean_message"))


CLEAN_REVIEW_TEXT_SQL = rf"""
SELECT review_id, order_id,
       regexp_replace(replace({fold_accents_sql('review_comment_message')}, chr(10), ''),
         '[^\pL\pN_\pZ\t\n\x0B\f\r\x1C-\x1F\x{{85}}]', '', 'g') AS clean_message
FROM order_reviews
"""


def delay_by_weekday(orders: DataFrame) -> DataFrame:
    """Per purchase weekday: order rows, mean delay in days (on-time rows count 0) and overdue share."""
    return (
        silver_orders(orders)
        .groupBy("number_day_of_week", "day_of_week", "weekend")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("delay_days").alias("avg_delay_days"),
            (F.count_if(F.col("overdue")) / F.count(F.lit(1))).alias("overdue_share"),
        )
    )


DELAY_BY_WEEKDAY_SQL = duck.with_views(
    """SELECT number_day_of_week, day_of_week, weekend, count(*) AS orders, avg(delay_days) AS avg_delay_days,
       count(*) FILTER (WHERE overdue) / count(*) AS overdue_share FROM so GROUP BY ALL""",
    so=duck.SILVER_ORDERS,
)


def dispatch_days(orders: DataFrame) -> DataFrame:
    """Silver orders with ``dispatch_days``: purchase to carrier hand-over, in days."""
    return silver_orders(orders).withColumn(
        "dispatch_days",
        elapsed_time(F.col("order_delivered_carrier_date"), F.col("order_purchase_timestamp"), "days"),
    )


def dispatch_vs_delivery(orders: DataFrame) -> DataFrame:
    """Least-squares line and correlation of total delivery days on dispatch days; one row."""
    pts = dispatch_days(orders).select(F.col("dispatch_days").alias("x"), F.col("total_elapsed_days").alias("y"))
    pts = pts.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        # Merged partial variances of equal values are not exactly 0, so spread is told from the extremes.
        (F.min("x") < F.max("x")).alias("x_varies"),
        (F.min("y") < F.max("y")).alias("y_varies"),
    )
    slope = F.when(F.col("x_varies"), F.col("cxy") / F.col("vx"))
    corr = F.when(F.col("x_varies") & F.col("y_varies"), F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy")))
    return stats.select(
        "n",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        corr.alias("correlation"),
    )


DISPATCH_VS_DELIVERY_SQL = duck.with_views(
    """SELECT count(*) AS n,
  CASE WHEN min(x) < max(x) THEN covar_pop(x, y) / var_pop(x) END AS slope,
  CASE WHEN min(x) < max(x) THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) END AS intercept,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END
    AS correlation
FROM pts""",
    so=duck.SILVER_ORDERS,
    pts=f"""SELECT {duck.elapsed('order_delivered_carrier_date', 'order_purchase_timestamp', 86400)} AS x,
       total_elapsed_days AS y FROM so WHERE x IS NOT NULL AND y IS NOT NULL""",
)


def repeat_buyer_rate_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per buyer state: buyers seen there, and those with two or more distinct orders anywhere."""
    cust = customers.select("customer_id", "customer_unique_id", "customer_state")
    pairs = distinct_orders(orders, "customer_id").join(cust, "customer_id")
    per_buyer = pairs.groupBy("customer_unique_id").agg(F.count_distinct("order_id").alias("n_orders"))
    buyer_states = pairs.select("customer_state", "customer_unique_id").distinct()
    return (
        buyer_states.join(per_buyer, "customer_unique_id")
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n_orders") >= 2).alias("repeat_buyers"))
        .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))
    )


REPEAT_BUYER_RATE_BY_STATE_SQL = """
WITH pairs AS (SELECT DISTINCT o.order_id, c.customer_unique_id, c.customer_state
               FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id),
pb AS (SELECT customer_unique_id, count(DISTINCT order_id) AS n FROM pairs GROUP BY 1),
bs AS (SELECT DISTINCT customer_state, customer_unique_id FROM pairs)
SELECT customer_state, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM bs JOIN pb USING (customer_unique_id) GROUP BY customer_state
"""


# --- payments and revenue -------------------------------------------------------------------


def _paid_per_order(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct orders with purchase year, month and quarter and their exact paid amount (decimal)."""
    day = utc_date(F.col("order_purchase_timestamp"))
    o = distinct_orders(orders, "order_purchase_timestamp").select(
        "order_id", F.year(day).alias("year"), F.month(day).alias("month"), F.quarter(day).alias("quarter")
    )
    paid = payments.dropDuplicates().groupBy("order_id").agg(F.sum(money(F.col("payment_value"))).alias("paid"))
    return o.join(paid, "order_id", "left")


def quarterly_order_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct orders and exact amount paid per purchase quarter, with yearly subtotals and a grand total."""
    rolled = (
        _paid_per_order(orders, payments)
        .rollup("year", "quarter")
        .agg(
            F.grouping_id().alias("gid"),
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("paid"), F.lit(0).cast(MONEY)).cast("double").alias("paid"),
        )
    )
    level = F.when(F.col("gid") == 0, "quarter").when(F.col("gid") == 1, "year").otherwise("total")
    return rolled.select(level.alias("level"), "year", "quarter", "orders", "paid")


_PAID_PER_ORDER_SQL = f"""
SELECT o.order_id, CAST(year({duck.utc_date('o.order_purchase_timestamp')}) AS INTEGER) AS year,
       CAST(month({duck.utc_date('o.order_purchase_timestamp')}) AS INTEGER) AS month,
       CAST(quarter({duck.utc_date('o.order_purchase_timestamp')}) AS INTEGER) AS quarter, p.paid
FROM (SELECT DISTINCT order_id, order_purchase_timestamp FROM shop_orders) o
LEFT JOIN (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,6))) AS paid
           FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id) p ON o.order_id = p.order_id
"""

QUARTERLY_ORDER_TOTALS_SQL = duck.with_views(
    """SELECT CASE grouping(year, quarter) WHEN 0 THEN 'quarter' WHEN 1 THEN 'year' ELSE 'total' END AS level,
       year, quarter, count(*) AS orders, CAST(coalesce(sum(paid), 0) AS DOUBLE) AS paid
FROM po GROUP BY ROLLUP (year, quarter)""",
    po=_PAID_PER_ORDER_SQL,
)


def monthly_revenue_running_total(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct orders and exact amount paid per purchase month, and the running total.

    The running sum is a window over the monthly result, one row per month.
    """
    monthly = (
        _paid_per_order(orders, payments)
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("paid"), F.lit(0).cast(MONEY)).alias("paid"))
    )
    w = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "year",
        "month",
        "orders",
        F.col("paid").cast("double").alias("paid"),
        F.sum("paid").over(w).cast("double").alias("running_paid"),
    )


MONTHLY_REVENUE_RUNNING_TOTAL_SQL = duck.with_views(
    """SELECT year, month, orders, CAST(paid AS DOUBLE) AS paid,
       CAST(sum(paid) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS running_paid
FROM (SELECT year, month, count(*) AS orders, coalesce(sum(paid), 0) AS paid FROM po GROUP BY ALL)""",
    po=_PAID_PER_ORDER_SQL,
)


def payment_installments_profile(payments: DataFrame) -> DataFrame:
    """Per payment type over distinct payment rows: count, exact amount, installment statistics."""
    return (
        payments.dropDuplicates()
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            money_sum(F.col("payment_value")).alias("total_value"),
            F.avg("payment_installments").alias("avg_installments"),
            F.max("payment_installments").alias("max_installments"),
            (F.count_if(F.col("payment_installments") > 1) / F.count(F.lit(1))).alias("multi_share"),
        )
    )


PAYMENT_INSTALLMENTS_PROFILE_SQL = f"""
SELECT payment_type, count(*) AS payments, {duck.money_sum('payment_value')} AS total_value,
       avg(payment_installments) AS avg_installments, max(payment_installments) AS max_installments,
       count(*) FILTER (WHERE payment_installments > 1) / count(*) AS multi_share
FROM (SELECT DISTINCT * FROM order_payments) GROUP BY payment_type
"""


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Distinct orders per normalized status and each status's share."""
    o = distinct_orders(orders, "order_status").select(normalized_status(F.col("order_status")).alias("status"))
    groups = o.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
    total = F.broadcast(o.agg(F.count(F.lit(1)).alias("all_orders")))
    return groups.crossJoin(total).select("status", "orders", (F.col("orders") / F.col("all_orders")).alias("share"))


ORDER_STATUS_FUNNEL_SQL = r"""
WITH o AS (SELECT DISTINCT ON (order_id) order_id,
             lower(regexp_replace(order_status, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS status
           FROM shop_orders)
SELECT status, count(*) AS orders, count(*) / (SELECT count(*) FROM o) AS share FROM o GROUP BY status
"""


# --- lines, products and categories ---------------------------------------------------------


def category_revenue_by_month(
    lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Line count, exact item revenue and freight per purchase month and product category.

    Lines are summed per (product, month) before meeting the product table, so a
    product with a large share of the lines is one row at that join.
    """
    day = utc_date(F.col("order_purchase_timestamp"))
    o = distinct_orders(orders, "order_purchase_timestamp").select("order_id", F.year(day).alias("year"), F.month(day).alias("month"))
    per_product = (
        distinct_lines(lines, "product_id", "price", "freight_value")
        .join(o, "order_id")
        .groupBy("product_id", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(money(F.col("price"))).alias("rev"),
            F.sum(money(F.col("freight_value"))).alias("fr"),
        )
    )
    prod = products.select("product_id", "product_category_name")
    # The category table is a fixed list of about seventy names.
    names = categories.select("product_category_name", F.col("product_category_name_english").alias("category_english"))
    per_cat = (
        per_product.join(prod, "product_id", "left")
        .groupBy("year", "month", "product_category_name")
        .agg(F.sum("n").alias("lines"), F.sum("rev").alias("rev"), F.sum("fr").alias("fr"))
    )
    return per_cat.join(names, "product_category_name", "left").select(
        "year",
        "month",
        "product_category_name",
        "category_english",
        "lines",
        F.col("rev").cast("double").alias("revenue"),
        F.coalesce(F.col("fr"), F.lit(0).cast(MONEY)).cast("double").alias("freight"),
    )


CATEGORY_REVENUE_BY_MONTH_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, order_purchase_timestamp FROM shop_orders),
l AS (SELECT DISTINCT * FROM order_lines)
SELECT CAST(year({duck.utc_date('o.order_purchase_timestamp')}) AS INTEGER) AS year,
       CAST(month({duck.utc_date('o.order_purchase_timestamp')}) AS INTEGER) AS month,
       p.product_category_name, n.product_category_name_english AS category_english,
       count(*) AS lines, {duck.money_sum('l.price')} AS revenue,
       CAST(coalesce(sum(CAST(l.freight_value AS DECIMAL(18,6))), 0) AS DOUBLE) AS freight
FROM l JOIN o ON l.order_id = o.order_id
LEFT JOIN shop_products p ON l.product_id = p.product_id
LEFT JOIN category_names n ON p.product_category_name = n.product_category_name
GROUP BY ALL
"""


def products_missing_translation(products: DataFrame, lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Categories with no English name: products carrying them and distinct lines of those products."""
    names = categories.select("product_category_name")
    missing = products.where(F.col("product_category_name").isNotNull()).join(names, "product_category_name", "left_anti")
    per_product = distinct_lines(lines, "product_id").groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        missing.select("product_id", "product_category_name")
        .join(per_product, "product_id", "left")
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("products"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("lines"))
    )


PRODUCTS_MISSING_TRANSLATION_SQL = """
WITH m AS (SELECT product_id, product_category_name FROM shop_products
           WHERE product_category_name IS NOT NULL
             AND product_category_name NOT IN (SELECT product_category_name FROM category_names)),
l AS (SELECT product_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_lines) GROUP BY product_id)
SELECT m.product_category_name, count(*) AS products, CAST(coalesce(sum(l.n), 0) AS BIGINT) AS lines
FROM m LEFT JOIN l ON m.product_id = l.product_id GROUP BY m.product_category_name
"""


def category_pair_cooccurrence(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Unordered pairs of categories bought in the same order, with order counts and support.

    Each order is reduced to its set of distinct categories first; pairs are then
    formed inside that set, so an order yields at most C(c, 2) pairs for c
    categories in the catalogue, whatever its number of lines.
    """
    prod = products.where(F.col("product_category_name").isNotNull()).select("product_id", "product_category_name")
    baskets = (
        lines.select("order_id", "product_id")
        .join(prod, "product_id")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_category_name")).alias("cats"))
    )
    pairs = baskets.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("cats"),
                    lambda a, i: F.transform(
                        F.slice(F.col("cats"), i + 2, F.size(F.col("cats"))),
                        lambda b: F.struct(a.alias("category_a"), b.alias("category_b")),
                    ),
                )
            )
        ).alias("p")
    ).select("p.category_a", "p.category_b")
    counts = pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("orders"))
    total = F.broadcast(baskets.agg(F.count(F.lit(1)).alias("baskets")))
    return counts.crossJoin(total).select(
        "category_a", "category_b", "orders", (F.col("orders") / F.col("baskets")).alias("support")
    )


CATEGORY_PAIR_COOCCURRENCE_SQL = """
WITH b AS (SELECT DISTINCT l.order_id, p.product_category_name AS c
           FROM order_lines l JOIN shop_products p ON l.product_id = p.product_id
           WHERE p.product_category_name IS NOT NULL)
SELECT x.c AS category_a, y.c AS category_b, count(*) AS orders,
       count(*) / (SELECT count(DISTINCT order_id) FROM b) AS support
FROM b x JOIN b y ON x.order_id = y.order_id AND x.c < y.c GROUP BY 1, 2
"""


def seller_revenue_rank(lines: DataFrame, sellers: DataFrame, buckets: int = 256) -> DataFrame:
    """Sellers ranked by exact item revenue within their state, with share and cumulative share.

    Revenue is summed per seller first. The ranking within a state uses
    value buckets (:mod:`shoplake.operators.ranking`), so a state holding most
    sellers is still ranked by many tasks. Sellers missing from the seller table
    form one NULL state.
    """
    rev = distinct_lines(lines, "seller_id", "price").groupBy("seller_id").agg(F.sum(money(F.col("price"))).alias("rev"))
    st = sellers.select("seller_id", "seller_state")
    per_seller = rev.join(st, "seller_id", "left")
    ranked = rank_desc_with_running_total(per_seller, "seller_state", "rev", buckets)
    total = F.col("group_total").cast("double")
    return ranked.select(
        "seller_id",
        "seller_state",
        F.col("rev").cast("double").alias("revenue"),
        F.col("rank_desc").alias("state_rank"),
        F.try_divide(F.col("rev").cast("double"), total).alias("state_share"),
        F.try_divide(F.col("running_total").cast("double"), total).alias("cumulative_share"),
    )


SELLER_REVENUE_RANK_SQL = """
WITH r AS (SELECT l.seller_id, s.seller_state, sum(CAST(l.price AS DECIMAL(18,6))) AS rev
           FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN shop_sellers s ON l.seller_id = s.seller_id
           GROUP BY 1, 2)
SELECT a.seller_id, a.seller_state, CAST(a.rev AS DOUBLE) AS revenue,
       CAST(1 + (SELECT count(*) FROM r b WHERE b.seller_state IS NOT DISTINCT FROM a.seller_state AND b.rev > a.rev)
            AS INTEGER) AS state_rank,
       CAST(a.rev AS DOUBLE) / CAST((SELECT sum(rev) FROM r b WHERE b.seller_state IS NOT DISTINCT FROM a.seller_state) AS DOUBLE)
         AS state_share,
       CAST((SELECT sum(rev) FROM r b WHERE b.seller_state IS NOT DISTINCT FROM a.seller_state AND b.rev >= a.rev) AS DOUBLE)
         / CAST((SELECT sum(rev) FROM r b WHERE b.seller_state IS NOT DISTINCT FROM a.seller_state) AS DOUBLE)
         AS cumulative_share
FROM r a
"""


def seller_delivery_scorecard(lines: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: distinct orders, exact revenue, delivered and overdue orders, overdue rate, mean review score."""
    so = silver_orders(distinct_orders(orders)).select(
        "order_id",
        F.col("order_delivered_customer_date").isNotNull().alias("delivered"),
        "overdue",
    )
    rv = reviews.dropDuplicates().groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"), F.count("review_score").alias("score_n")
    )
    facts = so.join(rv, "order_id", "left")
    kept = distinct_lines(lines, "seller_id", "price").join(so.select("order_id"), "order_id", "left_semi")
    revenue = kept.groupBy("seller_id").agg(F.sum(money(F.col("price"))).alias("rev"))
    seller_orders = kept.select("seller_id", "order_id").distinct().join(facts, "order_id")
    per_seller = seller_orders.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("delivered")).alias("delivered_orders"),
        F.count_if(F.col("overdue")).alias("overdue_orders"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_n").alias("score_n"),
    )
    return per_seller.join(revenue, "seller_id").select(
        "seller_id",
        "orders",
        F.col("rev").cast("double").alias("revenue"),
        "delivered_orders",
        "overdue_orders",
        F.when(F.col("delivered_orders") > 0, F.col("overdue_orders") / F.col("delivered_orders")).alias("overdue_rate"),
        F.when(F.col("score_n") > 0, F.col("score_sum") / F.col("score_n")).alias("avg_review_score"),
    )


SELLER_DELIVERY_SCORECARD_SQL = duck.with_views(
    """SELECT sl.seller_id, count(DISTINCT sl.order_id) AS orders,
       (SELECT CAST(sum(CAST(price AS DECIMAL(18,6))) AS DOUBLE) FROM l WHERE l.seller_id = sl.seller_id) AS revenue,
       count(DISTINCT sl.order_id) FILTER (WHERE so.order_delivered_customer_date IS NOT NULL) AS delivered_orders,
       count(DISTINCT sl.order_id) FILTER (WHERE so.overdue) AS overdue_orders,
       CASE WHEN count(DISTINCT sl.order_id) FILTER (WHERE so.order_delivered_customer_date IS NOT NULL) > 0
            THEN count(DISTINCT sl.order_id) FILTER (WHERE so.overdue)
               / count(DISTINCT sl.order_id) FILTER (WHERE so.order_delivered_customer_date IS NOT NULL) END
         AS overdue_rate,
       (SELECT avg(r.review_score) FROM (SELECT DISTINCT * FROM order_reviews) r
        WHERE r.order_id IN (SELECT order_id FROM l WHERE l.seller_id = sl.seller_id)) AS avg_review_score
FROM (SELECT DISTINCT seller_id, order_id FROM l) sl JOIN so ON sl.order_id = so.order_id
GROUP BY sl.seller_id""",
    so=f"SELECT DISTINCT ON (order_id) * FROM ({duck.SILVER_ORDERS})",
    l="SELECT DISTINCT * FROM order_lines WHERE order_id IN (SELECT order_id FROM shop_orders)",
)


def review_score_by_overdue(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review rows, mean score, low-score share and reviewed orders for late versus on-time orders."""
    so = silver_orders(distinct_orders(orders)).select("order_id", "overdue")
    r = reviews.select("order_id", "review_score").join(so, "order_id")
    return r.groupBy("overdue").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("avg_score"),
        (F.count_if(F.col("review_score") <= 2) / F.count(F.lit(1))).alias("low_share"),
    )


REVIEW_SCORE_BY_OVERDUE_SQL = duck.with_views(
    """SELECT so.overdue, count(DISTINCT r.order_id) AS orders, count(*) AS reviews, avg(r.review_score) AS avg_score,
       count(*) FILTER (WHERE r.review_score <= 2) / count(*) AS low_share
FROM order_reviews r JOIN so ON r.order_id = so.order_id GROUP BY so.overdue""",
    so=f"SELECT DISTINCT ON (order_id) order_id, overdue FROM ({duck.SILVER_ORDERS})",
)


def freight_ratio_by_state(lines: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per buyer state: distinct lines, exact price and freight sums, and freight relative to price."""
    per_order = (
        distinct_lines(lines, "price", "freight_value")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(money(F.col("price"))).alias("p"),
            F.sum(money(F.col("freight_value"))).alias("f"),
        )
    )
    o = distinct_orders(orders, "customer_id")
    c = customers.select("customer_id", "customer_state")
    per_state = (
        per_order.join(o, "order_id")
        .join(c, "customer_id")
        .groupBy("customer_state")
        .agg(
            F.sum("n").alias("lines"),
            F.sum("p").cast("double").alias("price_sum"),
            F.sum("f").cast("double").alias("freight_sum"),
        )
    )
    return per_state.withColumn("freight_ratio", F.try_divide(F.col("freight_sum"), F.col("price_sum")))


FREIGHT_RATIO_BY_STATE_SQL = f"""
SELECT c.customer_state, count(*) AS lines, {duck.money_sum('l.price')} AS price_sum,
       {duck.money_sum('l.freight_value')} AS freight_sum,
       CASE WHEN {duck.money_sum('l.price')} = 0 THEN NULL
            ELSE {duck.money_sum('l.freight_value')} / {duck.money_sum('l.price')} END AS freight_ratio
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN (SELECT DISTINCT order_id, customer_id FROM shop_orders) o ON l.order_id = o.order_id
JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_state
"""


# --- buyers -----------------------------------------------------------------------------------


def _buyer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    cust = customers.select("customer_id", "customer_unique_id", "customer_state")
    return distinct_orders(orders, "customer_id", "order_purchase_timestamp").join(cust, "customer_id")


def purchase_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers per first-purchase month, and the share active in each later month."""
    month = F.trunc(utc_date(F.col("order_purchase_timestamp")), "month")
    active = _buyer_orders(orders, customers).select("customer_unique_id", month.alias("month")).distinct()
    cohorts = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    offset = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).alias("month_offset")
    counts = (
        active.join(cohorts, "customer_unique_id")
        .groupBy("cohort_month", offset)
        .agg(F.count(F.lit(1)).alias("active_buyers"))
    )
    # Every buyer is active in its own cohort month, so the offset-0 count is the cohort size.
    sizes = counts.where(F.col("month_offset") == 0).select("cohort_month", F.col("active_buyers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_buyers",
        (F.col("active_buyers") / F.col("cohort_size")).alias("retention"),
    )


PURCHASE_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT c.customer_unique_id AS b, date_trunc('month', {duck.utc_date('o.order_purchase_timestamp')}) AS m
           FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id),
co AS (SELECT b, min(m) AS cm FROM a GROUP BY b),
sz AS (SELECT cm, count(*) AS n FROM co GROUP BY cm)
SELECT CAST(co.cm AS DATE) AS cohort_month,
       CAST((year(a.m) - year(co.cm)) * 12 + month(a.m) - month(co.cm) AS INTEGER) AS month_offset,
       sz.n AS cohort_size, count(*) AS active_buyers, count(*) / sz.n AS retention
FROM a JOIN co USING (b) JOIN sz ON sz.cm = co.cm GROUP BY co.cm, 2, sz.n
"""


def customer_lifetime_summary(
    orders: DataFrame, customers: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Per buyer: first and last purchase, orders, lines, exact spend, categories and states seen.

    Lines are reduced to one row per order before the buyer join; category and
    state sets are bounded by the catalogue and the state list.
    """
    prod = products.select("product_id", "product_category_name")
    spend = money(F.col("price")) + F.coalesce(money(F.col("freight_value")), F.lit(0).cast(MONEY))
    per_order = (
        distinct_lines(lines, "product_id", "price", "freight_value")
        .join(prod, "product_id", "left")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("items"), F.sum(spend).alias("spend"), F.collect_set("product_category_name").alias("cats"))
    )
    bo = _buyer_orders(orders, customers).join(per_order, "order_id", "left")
    per_buyer = bo.groupBy("customer_unique_id").agg(
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("long").alias("items"),
        F.coalesce(F.sum("spend"), F.lit(0).cast(MONEY)).cast("double").alias("spend"),
        F.array_sort(F.collect_set("customer_state")).alias("states"),
    )
    cats = (
        bo.select("customer_unique_id", F.explode("cats").alias("c"))
        .groupBy("customer_unique_id")
        .agg(F.array_sort(F.collect_set("c")).alias("categories"))
    )
    return per_buyer.join(cats, "customer_unique_id", "left").select(
        "customer_unique_id",
        "first_purchase",
        "last_purchase",
        "orders",
        "items",
        "spend",
        F.coalesce(F.col("categories"), F.array().cast("array<string>")).alias("categories"),
        "states",
    )


CUSTOMER_LIFETIME_SUMMARY_SQL = """
WITH bo AS (SELECT DISTINCT o.order_id, o.order_purchase_timestamp, c.customer_unique_id, c.customer_state
            FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders) o
            JOIN shop_customers c ON o.customer_id = c.customer_id),
l AS (SELECT l.*, p.product_category_name AS cat FROM (SELECT DISTINCT * FROM order_lines) l
      LEFT JOIN shop_products p ON l.product_id = p.product_id),
ol AS (SELECT bo.customer_unique_id, l.* FROM l JOIN bo ON l.order_id = bo.order_id)
SELECT bo.customer_unique_id,
       min(bo.order_purchase_timestamp) AS first_purchase, max(bo.order_purchase_timestamp) AS last_purchase,
       count(*) AS orders,
       coalesce((SELECT count(*) FROM ol WHERE ol.customer_unique_id = bo.customer_unique_id), 0) AS items,
       coalesce((SELECT CAST(sum(CAST(price AS DECIMAL(18,6)) + coalesce(CAST(freight_value AS DECIMAL(18,6)), 0)) AS DOUBLE)
                 FROM ol WHERE ol.customer_unique_id = bo.customer_unique_id), 0.0) AS spend,
       coalesce((SELECT list_sort(list_distinct(list(cat))) FROM ol WHERE ol.customer_unique_id = bo.customer_unique_id), [])
         AS categories,
       list_sort(list_distinct(list(bo.customer_state))) AS states
FROM bo GROUP BY bo.customer_unique_id
"""


def approx_distinct_buyers_by_state(customers: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per state; one sketch per state, merged across tasks."""
    return customers.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", relative_sd).alias("buyers_estimate")
    )


def approx_delivery_days_quantiles(
    orders: DataFrame, customers: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Per buyer state: delivered orders and sketch-based median and 90th percentile of delivery days.

    The sketch runs ten times tighter than ``relative_error``, the rank error
    each result must stay within.
    """
    accuracy = max(1, round(SKETCH_HEADROOM / relative_error))
    so = silver_orders(distinct_orders(orders)).where(F.col("total_elapsed_days").isNotNull())
    c = customers.select("customer_id", "customer_state")
    q = (
        so.select("customer_id", "total_elapsed_days")
        .join(c, "customer_id")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.percentile_approx("total_elapsed_days", [0.5, 0.9], accuracy).alias("q"),
        )
    )
    return q.select("customer_state", "delivered_orders", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days"))


# --- further analyses -------------------------------------------------------------------------


def delivery_time_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per buyer state: distinct orders, delivered orders, mean delivery days and delay, overdue share.

    Means and the overdue share are over delivered orders (those with a delivery date).
    """
    so = silver_orders(distinct_orders(orders)).select(
        "customer_id", "total_elapsed_days", "delay_days", "overdue",
        F.col("order_delivered_customer_date").isNotNull().alias("delivered"),
    )
    c = customers.select("customer_id", "customer_state")
    per_state = so.join(c, "customer_id").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("delivered")).alias("delivered_orders"),
        F.avg(F.when(F.col("delivered"), F.col("total_elapsed_days"))).alias("avg_delivery_days"),
        F.avg(F.when(F.col("delivered"), F.col("delay_days"))).alias("avg_delay_days"),
        F.count_if(F.col("delivered") & F.col("overdue")).alias("overdue_orders"),
    )
    return per_state.select(
        "customer_state",
        "orders",
        "delivered_orders",
        "avg_delivery_days",
        "avg_delay_days",
        F.when(F.col("delivered_orders") > 0, F.col("overdue_orders") / F.col("delivered_orders")).alias("overdue_share"),
    )


DELIVERY_TIME_BY_STATE_SQL = duck.with_views(
    """SELECT c.customer_state, count(*) AS orders,
       count(*) FILTER (WHERE so.order_delivered_customer_date IS NOT NULL) AS delivered_orders,
       avg(so.total_elapsed_days) FILTER (WHERE so.order_delivered_customer_date IS NOT NULL) AS avg_delivery_days,
       avg(so.delay_days) FILTER (WHERE so.order_delivered_customer_date IS NOT NULL) AS avg_delay_days,
       CASE WHEN count(*) FILTER (WHERE so.order_delivered_customer_date IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE so.order_delivered_customer_date IS NOT NULL AND so.overdue)
                 / count(*) FILTER (WHERE so.order_delivered_customer_date IS NOT NULL) END AS overdue_share
FROM so JOIN shop_customers c ON so.customer_id = c.customer_id GROUP BY c.customer_state""",
    so=f"SELECT DISTINCT ON (order_id) * FROM ({duck.SILVER_ORDERS})",
)


def review_answer_time_by_score(reviews: DataFrame, within_hours: float = 48.0) -> DataFrame:
    """Per review score: reviews, mean hours from review creation to answer, share answered within a bound."""
    hours = elapsed_time(F.col("review_answer_timestamp"), F.col("review_creation_date"), "hours")
    r = reviews.dropDuplicates().select("review_score", hours.alias("h"))
    return r.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("h").alias("avg_answer_hours"),
        (F.count_if(F.col("h") <= F.lit(within_hours)) / F.count(F.lit(1))).alias("answered_within_48h_share"),
    )


REVIEW_ANSWER_TIME_BY_SCORE_SQL = f"""
WITH r AS (SELECT review_score,
                  {duck.elapsed('review_answer_timestamp', 'review_creation_date', 3600)} AS h
           FROM (SELECT DISTINCT * FROM order_reviews))
SELECT review_score, count(*) AS reviews, avg(h) AS avg_answer_hours,
       count(*) FILTER (WHERE h <= 48) / count(*) AS answered_within_48h_share
FROM r GROUP BY review_score
"""


def seller_monthly_growth(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and purchase month: lines, exact item revenue, the previous calendar month's revenue and the growth.

    The previous month is joined by month number, so a month without sales
    gives a NULL previous revenue rather than the last month that had sales.
    """
    day = utc_date(F.col("order_purchase_timestamp"))
    o = distinct_orders(orders, "order_purchase_timestamp").select("order_id", F.year(day).alias("year"), F.month(day).alias("month"))
    monthly = (
        distinct_lines(lines, "seller_id", "price")
        .join(o, "order_id")
        .groupBy("seller_id", "year", "month")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(money(F.col("price"))).alias("rev"))
        .withColumn("idx", F.col("year") * 12 + F.col("month") - 1)
    )
    prev = monthly.select("seller_id", (F.col("idx") + 1).alias("idx"), F.col("rev").alias("prev"))
    joined = monthly.join(prev, ["seller_id", "idx"], "left")
    return joined.select(
        "seller_id",
        "year",
        "month",
        "lines",
        F.col("rev").cast("double").alias("revenue"),
        F.col("prev").cast("double").alias("previous_revenue"),
        F.when(
            F.col("prev") != 0,
            (F.col("rev").cast("double") - F.col("prev").cast("double")) / F.col("prev").cast("double"),
        ).alias("growth"),
    )


SELLER_MONTHLY_GROWTH_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, order_purchase_timestamp FROM shop_orders),
m AS (SELECT l.seller_id, CAST(year({duck.utc_date('o.order_purchase_timestamp')}) AS INTEGER) AS year,
             CAST(month({duck.utc_date('o.order_purchase_timestamp')}) AS INTEGER) AS month,
             count(*) AS lines, sum(CAST(l.price AS DECIMAL(18,6))) AS rev
      FROM (SELECT DISTINCT * FROM order_lines) l JOIN o ON l.order_id = o.order_id GROUP BY 1, 2, 3)
SELECT a.seller_id, a.year, a.month, a.lines, CAST(a.rev AS DOUBLE) AS revenue, CAST(b.rev AS DOUBLE) AS previous_revenue,
       CASE WHEN b.rev <> 0 THEN (CAST(a.rev AS DOUBLE) - CAST(b.rev AS DOUBLE)) / CAST(b.rev AS DOUBLE) END AS growth
FROM m a LEFT JOIN m b ON a.seller_id = b.seller_id AND a.year * 12 + a.month - 1 = b.year * 12 + b.month
"""


def payment_mix_by_state(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Per buyer state and payment type: orders paying with it, exact amount, and its share of the state's amount.

    Distinct payment rows of distinct orders with a customer row; NULL states form one group.
    """
    p = payments.dropDuplicates().select("order_id", "payment_type", money(F.col("payment_value")).alias("v"))
    o = distinct_orders(orders, "customer_id")
    c = customers.select("customer_id", "customer_state")
    rows = p.join(o, "order_id").join(c, "customer_id")
    per_type = rows.groupBy("customer_state", "payment_type").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("v").alias("paid")
    )
    per_state = rows.groupBy(F.col("customer_state").alias("s")).agg(F.sum("v").alias("state_paid"))
    joined = per_type.join(per_state, F.col("customer_state").eqNullSafe(F.col("s")), "left")
    return joined.select(
        "customer_state",
        "payment_type",
        "orders",
        F.col("paid").cast("double").alias("paid"),
        F.try_divide(F.col("paid").cast("double"), F.col("state_paid").cast("double")).alias("share_of_state_paid"),
    )


PAYMENT_MIX_BY_STATE_SQL = """
WITH r AS (SELECT p.order_id, p.payment_type, CAST(p.payment_value AS DECIMAL(18,6)) AS v, c.customer_state
           FROM (SELECT DISTINCT * FROM order_payments) p
           JOIN (SELECT DISTINCT order_id, customer_id FROM shop_orders) o ON p.order_id = o.order_id
           JOIN shop_customers c ON o.customer_id = c.customer_id),
t AS (SELECT customer_state, sum(v) AS tp FROM r GROUP BY customer_state)
SELECT r.customer_state, r.payment_type, count(DISTINCT r.order_id) AS orders, CAST(sum(r.v) AS DOUBLE) AS paid,
       CASE WHEN CAST(t.tp AS DOUBLE) = 0 THEN NULL ELSE CAST(sum(r.v) AS DOUBLE) / CAST(t.tp AS DOUBLE) END
         AS share_of_state_paid
FROM r JOIN t ON r.customer_state IS NOT DISTINCT FROM t.customer_state
GROUP BY r.customer_state, r.payment_type, t.tp
"""


# --- billing and layer questions --------------------------------------------------------------

#: Rounding of split payments that still counts as balanced.
BALANCE_TOLERANCE = "0.05"


def payment_reconciliation(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order was billed and what was paid for it, with the reason if they differ.

    The three tables are stacked, so one aggregation by order does the work of two full joins.
    """
    none = F.lit(None).cast(MONEY)
    known = orders.select("order_id", F.lit("order").alias("part"), none.alias("amount"))
    due = money(F.col("price")) + F.coalesce(money(F.col("freight_value")), F.lit(0).cast(MONEY))
    billed = distinct_lines(lines, "price", "freight_value").select("order_id", F.lit("line").alias("part"), due.alias("amount"))
    paid = payments.select("order_id", "payment_sequential", "payment_value").distinct()
    paid = paid.select("order_id", F.lit("payment").alias("part"), money(F.col("payment_value")).alias("amount"))
    total = lambda part: F.coalesce(F.sum(F.when(F.col("part") == part, F.col("amount"))), F.lit(0))
    has = lambda part: F.bool_or(F.col("part") == part)
    sums = known.unionByName(billed).unionByName(paid).groupBy("order_id").agg(
        total("line").alias("billed"),
        total("payment").alias("paid"),
        has("order").alias("known"),
        has("line").alias("has_lines"),
        has("payment").alias("has_payments"),
    )
    difference = F.col("paid") - F.col("billed")
    outcome = (
        F.when(~F.col("known"), "unknown_order")
        .when(~F.col("has_payments"), "no_payment")
        .when(~F.col("has_lines"), "no_lines")
        .when(F.abs(difference) <= F.lit(BALANCE_TOLERANCE).cast(MONEY), "balanced")
        .when(difference < 0, "underpaid")
        .otherwise("overpaid")
    )
    doubles = {"billed": F.col("billed"), "paid": F.col("paid"), "difference": difference}
    return sums.select("order_id", *(c.cast("double").alias(n) for n, c in doubles.items()), outcome.alias("outcome"))


PAYMENT_RECONCILIATION_SQL = f"""
WITH l AS (SELECT order_id, sum(CAST(price AS DECIMAL(18, 6)) + coalesce(CAST(freight_value AS DECIMAL(18, 6)), 0)) AS b
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1),
p AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18, 6))) AS p FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
o AS (SELECT DISTINCT order_id, true AS known FROM shop_orders),
j AS (SELECT order_id, known, b, p, coalesce(p, 0) - coalesce(b, 0) AS d FROM o FULL JOIN l USING (order_id) FULL JOIN p USING (order_id))
SELECT order_id, CAST(coalesce(b, 0) AS DOUBLE) AS billed, CAST(coalesce(p, 0) AS DOUBLE) AS paid, CAST(d AS DOUBLE) AS difference,
       CASE WHEN known IS NULL THEN 'unknown_order' WHEN p IS NULL THEN 'no_payment' WHEN b IS NULL THEN 'no_lines'
            WHEN abs(d) <= {BALANCE_TOLERANCE} THEN 'balanced' WHEN d < 0 THEN 'underpaid' ELSE 'overpaid' END AS outcome
FROM j
"""

#: Which seller states sell to which buyer states, asked of the published silver tables.
SALES_BETWEEN_STATES_QUESTION = """
SELECT s.seller_state, c.customer_state, count(DISTINCT l.order_id) AS orders, count(*) AS lines,
       CAST(sum(CAST(l.price AS DECIMAL(18, 6))) AS DOUBLE) AS revenue
FROM (SELECT DISTINCT order_id, order_item_id, seller_id, price FROM order_lines) l
JOIN (SELECT DISTINCT order_id, customer_id FROM shop_orders) o ON l.order_id = o.order_id
JOIN shop_sellers s ON l.seller_id = s.seller_id
LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY s.seller_state, c.customer_state
"""
SALES_BETWEEN_STATES_SQL = duck.with_views(
    SALES_BETWEEN_STATES_QUESTION.replace("shop_sellers", "silver_sellers"), silver_sellers=duck.SILVER_SELLERS
)
