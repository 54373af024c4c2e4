"""Gold order tables that are brought up to date from the orders that changed.

The order tables are partitioned by purchase period, the table of buyers by a hash of the buyer. An update finds the orders
whose state differs from the stored one, builds the gold rows of these alone, and carries the difference into the
counts per buyer and month. Only partitions with changed keys are written; the others keep their files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.calendar import utc_date
from shoplake.functions.measures import repeat_customer_flag
from shoplake.operators import orders as om
from shoplake.operators import versions
from shoplake.operators.versions import ORDER_NAMES
from shoplake.sources.literals import literal_frame
from shoplake.sources.sinks import Warehouse

#: Column that names a row's partition in every table kept here.
PART = "part"
REPORT_SCHEMA = "table_name string, inserted bigint, updated bigint, deleted bigint, unchanged bigint, row_count bigint"


class GoldOrders:
    """The current state of all orders and the four gold tables derived from it, in one warehouse.

    ``period`` is the date pattern of an order partition: ``yyyy-MM`` by default, ``yyyy-MM-dd`` where a month is too large
    to be rewritten for a few orders. Buyers are dealt to ``buyer_parts`` partitions. Both must stay as they were at the first load.
    """

    def __init__(self, warehouse: Warehouse, payments: DataFrame, reviews: DataFrame, customers: DataFrame, period: str = "yyyy-MM", buyer_parts: int = 16):
        self.warehouse, self.payments, self.reviews, self.customers = warehouse, payments, reviews, customers
        self.period, self.buyer_parts = period, buyer_parts

    def _order_part(self) -> Column:
        return F.date_format(utc_date(F.col("order_purchase_timestamp")), self.period)

    def _buyer_part(self) -> Column:
        return F.pmod(F.xxhash64("customer_unique_id"), F.lit(self.buyer_parts)).cast("string")

    def _gold_rows(self, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows of ``orders`` and ``customer_orders`` for whole orders (``ORDER_NAMES``)."""
        raw = (orders.select(*ORDER_NAMES), self.payments, self.reviews)
        both = om.gold_orders(*raw), om.gold_customer_orders(*raw, self.customers)
        return tuple(table.withColumn(PART, self._order_part()) for table in both)

    def load(self, orders: DataFrame) -> None:
        """Store the state of all orders, repeated rows once, and the gold tables for it."""
        wh = self.warehouse
        state = wh.write("silver", "orders_current", orders.select(*ORDER_NAMES).distinct().withColumn(PART, self._order_part()).hint("rebalance", PART), [PART])
        wide, with_customers = self._gold_rows(state)
        gold = wh.write("gold", "orders", wide.hint("rebalance", PART), [PART])
        with_customers = wh.write("gold", "customer_orders", with_customers.hint("rebalance", PART), [PART])
        buyers = om.orders_per_customer(with_customers).withColumn(PART, self._buyer_part())
        wh.write("gold", "multiple_orders", buyers.hint("rebalance", PART), [PART])
        months = om.orders_by_month(gold).withColumn(PART, F.col("order_purchase_year").cast("string"))
        wh.write("gold", "total_orders_month_year", months.hint("rebalance", PART), [PART])

    def update(self, extracts: DataFrame) -> DataFrame:
        """Take over the latest extract of each order; returns the changed keys and stored rows per gold table."""
        wh = self.warehouse
        state = wh.table("silver", "orders_current").select("order_id", F.struct(*ORDER_NAMES).alias("was"), F.col(PART).alias("old_part"))
        latest = versions.latest_versions(extracts).select(*ORDER_NAMES).withColumn(PART, self._order_part())
        differs = F.col("was").isNull() | ~F.struct(*ORDER_NAMES).eqNullSafe(F.col("was"))
        changed = wh.write("silver", "changed_orders", latest.join(state, "order_id", "left").where(differs).drop("was"))
        parts = [r[0] for r in changed.select(F.explode(F.array_compact(F.array(PART, "old_part")))).distinct().collect()]
        if not parts:
            return self._report({})

        narrow = ["order_purchase_year", "order_purchase_month", "customer_unique_id"]
        customer_orders = self._of_changed(wh.table("gold", "customer_orders"), parts, changed)
        wide, with_customers = self._gold_rows_of(changed)
        with_customers = wh.write("gold", "changed_customer_orders", with_customers)
        moved = customer_orders.select(*narrow, F.lit(-1).alias("n")).unionByName(with_customers.select(*narrow, F.lit(1).alias("n")))
        moved = wh.write("silver", "moved_order_rows", moved.groupBy(*narrow).agg(F.sum("n").alias("n")).where("n <> 0"))

        for layer, name, rows in (
            ("gold", "orders", wide), ("gold", "customer_orders", with_customers), ("silver", "orders_current", changed.select(*ORDER_NAMES, PART)),
        ):
            stored = wh.table(layer, name)
            kept = stored.where(F.col(PART).isin(parts)).join(changed.select("order_id"), "order_id", "left_anti")
            wh.replace_partitions(layer, name, kept.select(*stored.columns).unionByName(rows), PART, parts)

        counts = changed.agg(F.count_if(F.col("old_part").isNull()), F.count_if(F.col("old_part").isNotNull())).first()
        months = ["order_purchase_year", "order_purchase_month"]
        return self._report(
            {
                "orders": (*counts, 0),
                "customer_orders": (*counts, 0),
                "multiple_orders": self._recount("multiple_orders", ["customer_unique_id"], "total_orders", moved, self._buyer_part()),
                "total_orders_month_year": self._recount(
                    "total_orders_month_year", months, "total_orders_by_month_year", moved, F.col("order_purchase_year").cast("string")
                ),
            }
        )

    def _of_changed(self, table: DataFrame, parts: list[str], changed: DataFrame) -> DataFrame:
        return table.where(F.col(PART).isin(parts)).join(changed.select("order_id"), "order_id", "left_semi")

    def _gold_rows_of(self, changed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """As :meth:`_gold_rows`, reading no more payments, reviews and customers than ``changed`` needs."""
        ids = changed.select("order_id")
        few = GoldOrders(
            self.warehouse, self.payments.join(ids, "order_id", "left_semi"), self.reviews.join(ids, "order_id", "left_semi"),
            self.customers.join(changed.select("customer_id"), "customer_id", "left_semi"), self.period, self.buyer_parts,
        )
        return few._gold_rows(changed)

    def _recount(self, name: str, keys: list[str], count: str, moved: DataFrame, part: Column) -> tuple[int, int, int]:
        """Add the moved rows to a table of counts per key; returns the inserted, updated and deleted keys."""
        wh = self.warehouse
        moved = moved.groupBy(*keys).agg(F.sum("n").alias("n")).where("n <> 0").withColumn(PART, part)
        parts = [r[0] for r in moved.select(PART).distinct().collect()]
        stored = wh.table("gold", name)
        before = stored.where(F.col(PART).isin(parts)).select(*keys, PART, F.col(count).alias("was"), F.lit(0).cast("long").alias("n"))
        both = before.unionByName(moved.withColumn("was", F.lit(0).cast("long")))
        recounted = both.groupBy(*keys, PART).agg(F.sum("was").alias("was"), F.sum("n").alias("n"))
        recounted = wh.write("silver", f"recounted_{name}", recounted.withColumn(count, F.col("was") + F.col("n")))
        rows = recounted.where(F.col(count) > 0)
        if "multiple_order" in stored.columns:
            rows = rows.withColumn("multiple_order", repeat_customer_flag(F.col(count)))
        wh.replace_partitions("gold", name, rows.select(*stored.columns), PART, parts)
        kinds = (F.col("was") == 0, (F.col("was") > 0) & (F.col(count) > 0) & (F.col("n") != 0), F.col(count) == 0)
        return tuple(recounted.agg(*map(F.count_if, kinds)).first())

    def _report(self, changes: dict[str, tuple[int, int, int]]) -> DataFrame:
        rows, orders = [], self.warehouse.table("silver", "orders_current").count()
        for name in ("orders", "customer_orders", "multiple_orders", "total_orders_month_year"):
            inserted, updated, deleted = changes.get(name, (0, 0, 0))
            stored = self.warehouse.table("gold", name).count()
            keys = orders if name.endswith("orders") and name != "multiple_orders" else stored
            rows.append((name, inserted, updated, deleted, keys - inserted - updated, stored))
        return literal_frame(self.warehouse.spark, rows, REPORT_SCHEMA)


_MERGED = f"SELECT {', '.join(ORDER_NAMES)} FROM ({versions.UPSERT_ORDERS_SQL})"


def _changes_sql() -> str:
    """Both states of each gold table, compared key by key as sorted lists of rows."""
    tables = {
        "orders": (om.GOLD_ORDERS_SQL, "order_id"),
        "customer_orders": (om.GOLD_CUSTOMER_ORDERS_SQL, "order_id"),
        "multiple_orders": (om.GOLD_MULTIPLE_ORDERS_SQL, "customer_unique_id"),
        "total_orders_month_year": (om.GOLD_ORDERS_BY_MONTH_SQL, "order_purchase_year * 100 + order_purchase_month"),
    }
    parts = []
    for name, (sql, key) in tables.items():
        state = lambda source: f"""(WITH shop_orders AS ({source}) SELECT coalesce(CAST({key} AS VARCHAR), '-') AS k, count(*) AS n,
            list_sort(list(CAST(g AS VARCHAR))) AS rows FROM ({sql}) g GROUP BY 1)"""
        parts.append(
            f"""SELECT '{name}' AS table_name, count(*) FILTER (a.k IS NULL) AS inserted,
       count(*) FILTER (a.k IS NOT NULL AND b.k IS NOT NULL AND a.rows <> b.rows) AS updated, count(*) FILTER (b.k IS NULL) AS deleted,
       count(*) FILTER (a.k IS NOT NULL AND b.k IS NOT NULL AND a.rows = b.rows) AS unchanged, CAST(sum(b.n) AS BIGINT) AS row_count
FROM {state("SELECT DISTINCT * FROM main.shop_orders")} a FULL JOIN {state("SELECT * FROM merged_orders")} b ON a.k = b.k"""
        )
    merged = _MERGED.replace("shop_orders", "main.shop_orders")
    return f"WITH merged_orders AS MATERIALIZED ({merged}) " + " UNION ALL ".join(parts)


GOLD_CHANGES_SQL = _changes_sql()
