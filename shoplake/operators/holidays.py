"""Holidays on and after the days of purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.calendar import utc_date
from shoplake.operators import duck
from shoplake.operators.reports import distinct_orders


def holiday_calendar(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """For each date in ``days`` (column ``day``): ``holiday_names``, NULL on other days, and ``days_to_next_holiday``.

    Both inputs shrink to one row per date first, so the ordered window holds calendar days only.
    """
    names = F.array_sort(F.collect_set("holiday_name")).alias("holiday_names")
    named = holidays.groupBy(F.col("holiday_date").alias("day")).agg(names)
    wanted = days.where("day IS NOT NULL").distinct().withColumn("wanted", F.lit(True))
    both = wanted.join(named, "day", "full")
    onwards = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upcoming = F.min(F.when(F.col("holiday_names").isNotNull(), F.col("day"))).over(onwards)
    return both.withColumn("days_to_next_holiday", F.date_diff(upcoming, "day")).where("wanted").drop("wanted")


def order_holidays(orders: DataFrame, holidays: DataFrame) -> DataFrame:
    """Every order row with the holidays of its UTC purchase date and the days left to the next one."""
    dated = orders.select("order_id", utc_date(F.col("order_purchase_timestamp")).alias("purchase_date"))
    calendar = holiday_calendar(dated.select(F.col("purchase_date").alias("day")), holidays)
    return dated.join(calendar, F.col("purchase_date") == F.col("day"), "left").select(
        "order_id", "purchase_date", F.col("holiday_names").isNotNull().alias("is_holiday"), "holiday_names", "days_to_next_holiday"
    )


_DATED = f"SELECT order_id, {duck.utc_date('order_purchase_timestamp')} AS purchase_date FROM shop_orders"

ORDER_HOLIDAYS_SQL = f"""
WITH d AS ({_DATED}),
n AS (SELECT holiday_date, list_sort(list_distinct(list(holiday_name))) AS holiday_names FROM holidays GROUP BY 1)
SELECT order_id, purchase_date, holiday_names IS NOT NULL AS is_holiday, holiday_names,
       CAST((SELECT min(h.holiday_date) FROM holidays h WHERE h.holiday_date >= purchase_date) - purchase_date AS INTEGER)
         AS days_to_next_holiday
FROM d LEFT JOIN n ON holiday_date = purchase_date
"""


def purchases_before_holidays(orders: DataFrame, holidays: DataFrame) -> DataFrame:
    """Calendar days, distinct orders and orders per day, by the number of days to the next holiday.

    Days without orders count too. NULL stands for days after the last known holiday.
    """
    dated = distinct_orders(orders, "order_purchase_timestamp").select(utc_date(F.col("order_purchase_timestamp")).alias("day"))
    per_day = dated.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    span = per_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = holiday_calendar(span.select(F.explode(F.sequence("first", "last")).alias("day")), holidays)
    counts = calendar.join(per_day, "day", "left").groupBy("days_to_next_holiday").agg(
        F.count(F.lit(1)).alias("calendar_days"), F.coalesce(F.sum("n"), F.lit(0)).alias("orders")
    )
    return counts.withColumn("orders_per_day", F.col("orders") / F.col("calendar_days"))


PURCHASES_BEFORE_HOLIDAYS_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM ({_DATED})),
days AS (SELECT CAST(unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY)) AS DATE) AS d FROM o),
c AS (SELECT d, CAST((SELECT min(holiday_date) FROM holidays WHERE holiday_date >= d) - d AS INTEGER) AS days_to_next_holiday,
             (SELECT count(*) FROM o WHERE purchase_date = d) AS n FROM days)
SELECT days_to_next_holiday, count(*) AS calendar_days, CAST(sum(n) AS BIGINT) AS orders, sum(n) / count(*) AS orders_per_day
FROM c GROUP BY 1
"""
