"""Structured Streaming jobs over files landing in a folder.

Progress lives in a checkpoint folder on shared storage, so a stopped job
restarts exactly where it left off: the file source records which files each
micro-batch read, and the Parquet file sink records which batches it committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoplake.functions.calendar import utc_date
from shoplake.operators import sales
from shoplake.operators.orders import silver_orders
from shoplake.operators.versions import latest_versions
from shoplake.sources.sinks import Warehouse


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema (no inference on every restart)."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def append_files(
    stream: DataFrame, target: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once file-sink commits."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(target)


def ingest_files(
    spark: SparkSession,
    source: str,
    schema: StructType,
    target: str,
    checkpoint: str,
    extra_columns: dict | None = None,
) -> None:
    """Load the files in ``source`` that no earlier run loaded, append them to ``target`` and stop.

    Running it again with no new files adds nothing.
    """
    stream = file_stream(spark, source, schema)
    if extra_columns:
        stream = stream.withColumns(extra_columns)
    append_files(stream, target, checkpoint, available_now=True).awaitTermination()


def running_counts(
    stream: DataFrame, keys: list, name: str, checkpoint: str, warehouse: Warehouse, layer: str, table: str
) -> None:
    """Maintain per-key row counts of a stream in a table, rewritten from state after each micro-batch.

    The aggregation state holds one row per key, so each micro-batch rewrite
    costs the number of keys, not the number of rows seen.
    """
    counts = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    def publish(batch: DataFrame, _epoch: int) -> None:
        warehouse.write(layer, table, batch)

    (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def orders_by_month_stream(orders_stream: DataFrame) -> DataFrame:
    day = utc_date(F.col("order_purchase_timestamp"))
    return orders_stream.select(
        F.year(day).alias("order_purchase_year"), F.month(day).alias("order_purchase_month")
    )


def sales_by_month_stream(invoice_stream: DataFrame) -> DataFrame:
    return sales.silver_sales(invoice_stream).select("sale_year", "sale_month", "invoice_id").where(
        F.col("invoice_id").isNotNull()
    )


def dedup_invoices(invoice_stream: DataFrame, target: str, checkpoint: str) -> None:
    """Emit each invoice id once; copies arriving in later micro-batches are dropped by state."""
    append_files(invoice_stream.dropDuplicates(["invoice_id"]), target, checkpoint).awaitTermination()


def upsert_latest(
    extract_stream: DataFrame, warehouse: Warehouse, layer: str, table: str, checkpoint: str, parts: int = 64
) -> None:
    """Keep ``layer.table`` holding the newest extract per order, micro-batch by micro-batch.

    Each batch is reduced to its newest row per order. Those rows replace the current row of their order only when
    they are newer, so an older extract arriving late never wins. The table is dealt to ``parts`` partitions by a hash of
    the order (column ``part``), and only partitions with a changed order are read and written: a small batch
    leaves all other files alone. Within them, the batch side of the joins is small, so nothing needs to be shuffled.
    """
    part = F.pmod(F.xxhash64("order_id"), F.lit(parts)).cast("string")

    def merge(batch: DataFrame, _epoch: int) -> None:
        newest = latest_versions(batch).withColumn("part", part)
        if not warehouse.exists(layer, table):
            warehouse.write(layer, table, newest.hint("rebalance", "part"), partition_by=["part"])
            return
        newest = newest.persist()
        seen = [r.part for r in newest.select("part").distinct().collect()]
        current = warehouse.table(layer, table).where(F.col("part").isin(seen))
        stamps = current.join(newest.select("order_id"), "order_id", "left_semi").select(
            "order_id", F.col("extracted_at").alias("__current_at")
        )
        winners = (
            newest.join(stamps, "order_id", "left")
            .where(F.col("__current_at").isNull() | (F.col("extracted_at") > F.col("__current_at")))
            .drop("__current_at")
            .persist()
        )
        changed = [r.part for r in winners.select("part").distinct().collect()]
        kept = current.where(F.col("part").isin(changed)).join(winners.select("order_id"), "order_id", "left_anti")
        warehouse.replace_partitions(layer, table, kept.unionByName(winners), "part", changed)
        winners.unpersist()
        newest.unpersist()

    (
        extract_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def late_delivery_windows(
    orders_stream: DataFrame, checkpoint: str, warehouse: Warehouse, layer: str, table: str, lateness_days: int = 3
) -> None:
    """Maintain ``layer.table``: delivered and overdue orders per day of delivery.

    Orders arrive by purchase, so deliveries come in any order. The state keeps one row per day and counts
    every delivery, however late. ``closed`` tells whether a delivery ``lateness_days`` past the day's end
    has been seen, after which few changes are to be expected.
    """
    delivered = silver_orders(orders_stream).where(F.col("order_delivered_customer_date").isNotNull())
    days = delivered.groupBy(F.window("order_delivered_customer_date", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("overdue")).alias("overdue_orders"),
        F.max("order_delivered_customer_date").alias("latest"),
    )

    def publish(batch: DataFrame, _epoch: int) -> None:
        latest = batch.agg(F.max("latest").alias("latest_of_all"))
        closed = F.col("latest_of_all") >= F.col("w.end") + F.make_dt_interval(F.lit(lateness_days))
        rows = batch.crossJoin(F.broadcast(latest)).select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "delivered_orders",
            "overdue_orders",
            (F.col("overdue_orders") / F.col("delivered_orders")).alias("overdue_share"),
            closed.alias("closed"),
        )
        warehouse.write(layer, table, rows)

    (
        days.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
