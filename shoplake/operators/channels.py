"""Sales of the marketplace and the stores in one daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.calendar import parse_us_date, utc_date
from shoplake.functions.measures import money
from shoplake.operators import duck
from shoplake.operators.reports import distinct_orders


def daily_sales(orders: DataFrame, payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Sales, their amount and its mean over seven days, for each channel and day from its first to its last sale.

    A marketplace order counts on its UTC purchase date with all that was paid for it, an invoice on
    its own date. Invoices without a valid date are left out.
    """
    paid = payments.select("order_id", "payment_sequential", "payment_value").distinct()
    paid = paid.groupBy("order_id").agg(F.sum(money(F.col("payment_value"))).alias("amount"))
    placed = distinct_orders(orders, "order_purchase_timestamp").join(paid, "order_id", "left")
    marketplace = placed.select(F.lit("marketplace").alias("channel"), utc_date(F.col("order_purchase_timestamp")).alias("sale_date"), "amount")
    billed = invoices.select("invoice_id", "date", "total").distinct()
    store = billed.select(F.lit("store").alias("channel"), parse_us_date(F.col("date")).alias("sale_date"), money(F.col("total")).alias("amount"))

    daily = marketplace.unionByName(store).where("sale_date IS NOT NULL").groupBy("channel", "sale_date")
    daily = daily.agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("amount"))
    span = daily.groupBy("channel").agg(F.sequence(F.min("sale_date"), F.max("sale_date")).alias("days"))
    days = span.select("channel", F.explode("days").alias("sale_date")).join(daily, ["channel", "sale_date"], "left")
    days = days.withColumns({"sales": F.coalesce("sales", F.lit(0).cast("long")), "amount": F.coalesce("amount", F.lit(0))})
    week = Window.partitionBy("channel").orderBy("sale_date").rowsBetween(-6, Window.currentRow)
    mean = F.sum("amount").over(week).cast("double") / F.count(F.lit(1)).over(week)
    return days.select("channel", "sale_date", "sales", F.col("amount").cast("double").alias("amount"), mean.alias("mean_amount_7d"))


DAILY_SALES_SQL = f"""
WITH paid AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18, 6))) AS amount FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
s AS (SELECT 'marketplace' AS channel, {duck.utc_date('order_purchase_timestamp')} AS sale_date, amount
      FROM (SELECT DISTINCT order_id, order_purchase_timestamp FROM shop_orders) LEFT JOIN paid USING (order_id)
      UNION ALL
      SELECT 'store', CAST(try_strptime(date, '%m/%d/%Y') AS DATE), CAST(total AS DECIMAL(18, 6))
      FROM (SELECT DISTINCT invoice_id, date, total FROM store_invoices)),
d AS (SELECT channel, sale_date, count(*) AS sales, sum(amount) AS amount FROM s WHERE sale_date IS NOT NULL GROUP BY ALL),
days AS (SELECT channel, CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE) AS sale_date FROM d GROUP BY 1)
SELECT channel, sale_date, coalesce(sales, 0) AS sales, CAST(coalesce(amount, 0) AS DOUBLE) AS amount,
       avg(coalesce(amount, 0)) OVER (PARTITION BY channel ORDER BY sale_date ROWS 6 PRECEDING) AS mean_amount_7d
FROM days LEFT JOIN d USING (channel, sale_date)
"""
