"""Profiling reports over many tables: row counts, NULL shares, exact repeats, previews.

Each report is a union of per-table aggregates, so every table is scanned by
its own distributed job and only one small row per table (or column) is built.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplake.operators.duck import SILVER_ORDERS as _SILVER_ORDERS
from shoplake.operators.orders import silver_orders


def row_count(df: DataFrame) -> DataFrame:
    """One row: the table's row count."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: name and row count, repeats and all-NULL rows included."""
    parts = [row_count(df).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def table_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, column): rows, NULL count and NULL share, from one scan per table."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
        )
        per_column = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls")) for i, c in enumerate(cols)])
        )
        parts.append(
            agg.select(F.col("__rows").alias("rows"), per_column.alias("p")).select(
                F.lit(name).alias("table_name"),
                "p.column_name",
                "rows",
                "p.nulls",
                F.try_divide(F.col("p.nulls"), F.col("rows")).alias("null_share"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: rows, distinct rows (all columns, NULL equal to NULL) and their difference."""
    parts = []
    for name, df in tables.items():
        # One pass: group identical rows, then count groups and their members.
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
        parts.append(
            copies.agg(
                F.coalesce(F.sum("__copies"), F.lit(0)).cast("long").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a distributed top-n), or any ``n`` rows without it."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def preview_orders(orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` enriched order rows with the smallest order id."""
    return preview(silver_orders(orders), n, ["order_id"])


PREVIEW_ORDERS_SQL = f"SELECT * FROM ({_SILVER_ORDERS}) ORDER BY order_id LIMIT 10"


def _count_sql(names) -> str:
    return " UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in names)


def table_row_counts_sql(names) -> str:
    return _count_sql(names)


def duplicate_rows_sql(names) -> str:
    return " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS distinct_rows, "
        f"(SELECT count(*) FROM {n}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS duplicate_rows"
        for n in names
    )


def null_profile_sql(columns: Mapping[str, list[str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
        f"CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) END AS null_share FROM {t}"
        for t, cols in columns.items()
        for c in cols
    )


def _profiled_columns() -> dict[str, list[str]]:
    from shoplake.sources.schemas import PROFILED_TABLES, SCHEMAS

    return {t: SCHEMAS[t].names for t in PROFILED_TABLES}


TABLE_ROW_COUNTS_SQL = _count_sql(_profiled_columns())
BRONZE_DUPLICATE_ROWS_SQL = duplicate_rows_sql(_profiled_columns())
TABLE_NULL_PROFILE_SQL = null_profile_sql(_profiled_columns())


#: Joins between the marketplace tables: name, left and right table, and the key column in each.
TABLE_JOINS = (
    ("orders_payments", "shop_orders", "order_payments", "order_id", "order_id"),
    ("orders_reviews", "shop_orders", "order_reviews", "order_id", "order_id"),
    ("orders_customers", "shop_orders", "shop_customers", "customer_id", "customer_id"),
    ("lines_sellers", "order_lines", "shop_sellers", "seller_id", "seller_id"),
    ("lines_products", "order_lines", "shop_products", "product_id", "product_id"),
    ("customers_points", "shop_customers", "geo_points", "customer_zip_code_prefix", "geolocation_zip_code_prefix"),
    ("sellers_points", "shop_sellers", "geo_points", "seller_zip_code_prefix", "geolocation_zip_code_prefix"),
)


def join_size(left: DataFrame, right: DataFrame, left_key: str, right_key: str, top: int = 10) -> DataFrame:
    """How many rows an inner join will give, and the ``top`` keys that give most of them, from counts per key.

    Only one row per key takes part in a join here, so a key that would multiply into billions of rows costs no more
    than any other. Ties go to the smaller key as text. No rows if no key matches.
    """
    per_key = lambda df, key, name: df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.count("*").alias(name))
    matched = per_key(left, left_key, "left_rows").join(per_key(right, right_key, "right_rows"), "key")
    matched = matched.select(F.col("key").cast("string").alias("join_key"), "left_rows", "right_rows", (F.col("left_rows") * F.col("right_rows")).alias("key_rows"))
    largest = matched.orderBy(F.desc("key_rows"), "join_key").limit(top)
    rank = F.row_number().over(W.orderBy(F.desc("key_rows"), "join_key"))
    return largest.withColumn("key_rank", rank).crossJoin(F.broadcast(matched.agg(F.sum("key_rows").alias("joined_rows"))))


def join_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`join_size` of all ``TABLE_JOINS`` between ``tables`` (by name)."""
    sizes = [
        join_size(tables[left], tables[right], *keys).select(
            F.lit(name).alias("join_name"), "key_rank", "join_key", "left_rows", "right_rows", "key_rows", "joined_rows"
        )
        for name, left, right, *keys in TABLE_JOINS
    ]
    return reduce(DataFrame.unionByName, sizes)


JOIN_SIZES_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
WITH j AS (SELECT CAST(a.{a} AS VARCHAR) AS join_key FROM {left} a JOIN {right} b ON a.{a} = b.{b}),
k AS (SELECT join_key, count(*) AS key_rows FROM j GROUP BY 1 ORDER BY key_rows DESC, join_key LIMIT 10)
SELECT '{name}' AS join_name, CAST(row_number() OVER (ORDER BY key_rows DESC, join_key) AS INTEGER) AS key_rank, join_key,
       (SELECT count(*) FROM {left} WHERE CAST({a} AS VARCHAR) = join_key) AS left_rows,
       (SELECT count(*) FROM {right} WHERE CAST({b} AS VARCHAR) = join_key) AS right_rows, key_rows, (SELECT count(*) FROM j) AS joined_rows
FROM k)"""
    for name, left, right, a, b in TABLE_JOINS
)
