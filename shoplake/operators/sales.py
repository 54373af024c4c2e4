"""Store invoices: column-name cleaning, silver enrichment and sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.calendar import (
    combine_date_time,
    month_year_label,
    parse_us_date,
    utc_hour,
    weekday_name,
    weekday_number,
    weekend_flag,
)
from shoplake.functions.measures import money_sum
from shoplake.functions.text import normalized_names
from shoplake.sources.literals import literal_frame
from shoplake.operators import duck


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower-case ASCII words joined by underscores, in one projection."""
    return df.toDF(*normalized_names(df.columns))


def column_name_report(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, raw name and cleaned name.

    The names are schema metadata, so they are cleaned on the driver; the frame
    carries one row per column of the input.
    """
    spark = df.sparkSession
    rows = [(i + 1, raw, new) for i, (raw, new) in enumerate(zip(df.columns, normalized_names(df.columns)))]
    return literal_frame(spark, rows, "position int, raw_name string, clean_name string")


NORMALIZE_COLUMN_NAMES_SQL = r"""
SELECT CAST(column_index AS INTEGER) AS position, column_name AS raw_name,
       replace(trim(lower(regexp_replace(replace(strip_accents(column_name), chr(10), ''), '[^\pL\pN_\s]', '', 'g'))), ' ', '_')
         AS clean_name
FROM duckdb_columns() WHERE table_name = 'store_invoices'
"""


def silver_sales(invoices: DataFrame) -> DataFrame:
    """Invoices with a parsed date, a UTC sale timestamp, calendar and weekday columns and tax per unit.

    The raw ``time`` text is dropped. Unparseable dates or times give NULL in the
    columns derived from them, never an error.
    """
    df = normalize_columns(invoices)
    day = parse_us_date(F.col("date"))
    out = df.withColumns(
        {
            "sale_time": combine_date_time(day, F.col("time")),
            "date": day,
        }
    ).drop("time")
    return out.withColumns(
        {
            "month_year": month_year_label(F.col("date")),
            "sale_month": F.month("date"),
            "sale_year": F.year("date"),
            "total_tax_unity": F.try_divide(F.col("tax_5"), F.col("quantity")),
            "number_day_of_week": weekday_number(F.col("date")),
            "day_of_week": weekday_name(F.col("date")),
            "weekend": weekend_flag(F.col("date")),
        }
    )


_DUCK_DATE = "CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END"
_DUCK_CLOCK = (
    "CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]') "
    "THEN CAST(substr(time, 1, 2) AS INTEGER) * 3600 + CAST(substr(time, 4, 2) AS INTEGER) * 60 END"
)

SILVER_SUPERMARKET_SALES_SQL = f"""
WITH d AS (SELECT *, {_DUCK_DATE} AS pdate, {_DUCK_CLOCK} AS clock FROM store_invoices)
SELECT invoice_id, branch, city, customer_type, gender, product_line, unit_price, quantity, tax_5, total,
       pdate AS date, payment, cogs, gross_margin_percentage, gross_income, rating,
       make_timestamp(CAST(epoch(pdate) AS BIGINT) * 1000000 + CAST(clock AS BIGINT) * 1000000) AS sale_time,
       strftime(pdate, '%m-%Y') AS month_year,
       CAST(month(pdate) AS INTEGER) AS sale_month, CAST(year(pdate) AS INTEGER) AS sale_year,
       CASE WHEN quantity = 0 THEN NULL ELSE tax_5 / quantity END AS total_tax_unity,
       {duck.weekday_number('pdate')} AS number_day_of_week, {duck.weekday_name('pdate')} AS day_of_week,
       {duck.weekend('pdate')} AS weekend
FROM d
"""

SILVER_VIEW = {"s": SILVER_SUPERMARKET_SALES_SQL}


def sales_by_month(silver: DataFrame) -> DataFrame:
    """Invoice rows per sale year and month, sorted by time, the unparseable-date group last."""
    return (
        silver.groupBy("sale_year", "sale_month")
        .agg(F.count("invoice_id").alias("total_sales_by_month_year"))
        .orderBy(F.asc_nulls_last("sale_year"), F.asc_nulls_last("sale_month"))
    )


GOLD_SUPERMARKET_SALES_BY_MONTH_SQL = duck.with_views(
    """SELECT sale_year, sale_month, count(invoice_id) AS total_sales_by_month_year
FROM s GROUP BY ALL ORDER BY sale_year NULLS LAST, sale_month NULLS LAST""",
    **SILVER_VIEW,
)


def share_report(silver: DataFrame, key: str) -> DataFrame:
    """Per value of ``key``: invoices, share of all invoices, exact total amount.

    The grand total is a one-row aggregate joined by broadcast, so no step puts
    all rows in one partition.
    """
    groups = silver.groupBy(key).agg(
        F.count(F.lit(1)).alias("invoices"), money_sum(F.col("total")).alias("total_amount")
    )
    grand = F.broadcast(silver.agg(F.count(F.lit(1)).alias("all_invoices")))
    return groups.crossJoin(grand).select(
        key, "invoices", (F.col("invoices") / F.col("all_invoices")).alias("share"), "total_amount"
    )


def _share_sql(key: str) -> str:
    return duck.with_views(
        f"""SELECT {key}, count(*) AS invoices, count(*) / (SELECT count(*) FROM s) AS share,
       {duck.money_sum('total')} AS total_amount FROM s GROUP BY {key}""",
        **SILVER_VIEW,
    )


SALES_BY_GENDER_SQL = _share_sql("gender")
SALES_BY_PAYMENT_SQL = _share_sql("payment")
SALES_BY_PRODUCT_LINE_SQL = _share_sql("product_line")


def hourly_heatmap(silver: DataFrame) -> DataFrame:
    """Invoices, exact amount and mean rating per weekday and UTC hour of the sale."""
    return (
        silver.where(F.col("sale_time").isNotNull())
        .groupBy("number_day_of_week", utc_hour(F.col("sale_time")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            money_sum(F.col("total")).alias("total_amount"),
            F.avg("rating").alias("avg_rating"),
        )
    )


SUPERMARKET_HOURLY_HEATMAP_SQL = duck.with_views(
    f"""SELECT number_day_of_week, CAST(hour(sale_time) AS INTEGER) AS hour, count(*) AS invoices,
       {duck.money_sum('total')} AS total_amount, avg(rating) AS avg_rating
FROM s WHERE sale_time IS NOT NULL GROUP BY ALL""",
    **SILVER_VIEW,
)


def branch_product_line_cube(silver: DataFrame) -> DataFrame:
    """Invoices, units and gross income for every grouping of branch and product line."""
    cube = silver.cube("branch", "product_line").agg(
        F.grouping("branch").alias("gb"),
        F.grouping("product_line").alias("gl"),
        F.count(F.lit(1)).alias("invoices"),
        F.sum("quantity").cast("long").alias("quantity"),
        money_sum(F.col("gross_income")).alias("gross_income"),
    )
    return cube.select(
        "branch",
        "product_line",
        (F.col("gb") == 1).alias("all_branches"),
        (F.col("gl") == 1).alias("all_lines"),
        "invoices",
        "quantity",
        "gross_income",
    )


BRANCH_PRODUCT_LINE_CUBE_SQL = duck.with_views(
    f"""SELECT branch, product_line, grouping(branch) = 1 AS all_branches, grouping(product_line) = 1 AS all_lines,
       count(*) AS invoices, CAST(sum(quantity) AS BIGINT) AS quantity, {duck.money_sum('gross_income')} AS gross_income
FROM s GROUP BY CUBE (branch, product_line)""",
    **SILVER_VIEW,
)


def rating_by_branch_customer_type(silver: DataFrame) -> DataFrame:
    """Rating statistics per branch and customer type."""
    return silver.groupBy("branch", "customer_type").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


RATING_BY_BRANCH_CUSTOMER_TYPE_SQL = duck.with_views(
    """SELECT branch, customer_type, count(*) AS invoices, count(rating) AS rated, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating FROM s GROUP BY ALL""",
    **SILVER_VIEW,
)

BRONZE_SUPERMARKET_SQL = "SELECT * FROM store_invoices"
