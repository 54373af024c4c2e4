"""Streaming jobs over files landing in a folder, with several micro-batches and restarts.

The extracts and invoices here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from shoplake.sources.schemas import SCHEMAS
from shoplake.sources.sinks import Warehouse, write_overwrite
from shoplake.streaming import streams
from shoplake.workspace import run_dir


def _extract(order_id, status, extracted_day):
    t = dt.datetime(2018, 10, 1)
    return (order_id, "c-" + order_id, status, t, None, None, None, t + dt.timedelta(days=20), t + dt.timedelta(days=extracted_day))


def _land(spark, folder, name, rows, schema):
    write_overwrite(spark.createDataFrame(rows, schema), f"{folder}/{name}")


def test_small_batches_leave_other_files_alone(spark):
    root = run_dir(spark, "upsert-files-test")
    schema = SCHEMAS["order_updates"]
    _land(spark, f"{root}/landing", "f1", [_extract(f"order {i}", "created", 1) for i in range(300)], schema)
    wh = Warehouse(spark, f"{root}/wh", prefix="upsert_files")
    wh.create_layers(("silver",))
    files = []
    # The second file holds one newer and one older extract; the third only what is known.
    for extra in ([], [_extract("order 7", "shipped", 3), _extract("order 8", "approved", 0)], [_extract("order 9", "created", 1)]):
        if extra:
            _land(spark, f"{root}/landing", f"f{len(files) + 1}", extra, schema)
        stream = streams.file_stream(spark, f"{root}/landing/*", schema)
        streams.upsert_latest(stream, wh, "silver", "orders", f"{root}/ck", parts=20)
        files.append(set(wh.table("silver", "orders").inputFiles()))
    assert len(files[0]) == 20 and len(files[0] & files[1]) == 19 and files[1] == files[2]
    status = {r.order_id: r.order_status for r in wh.table("silver", "orders").collect()}
    assert len(status) == 300 and status["order 7"] == "shipped" and status["order 8"] == status["order 9"] == "created"


def test_ingest_restart_loads_each_file_once(spark):
    root = run_dir(spark, "ingest-test")
    schema = SCHEMAS["order_updates"]
    _land(spark, f"{root}/landing", "f1", [_extract("a", "created", 1), _extract("a", "created", 1)], schema)
    streams.ingest_files(spark, f"{root}/landing/*", schema, f"{root}/bronze", f"{root}/ck", {"load_run": F.lit(1)})
    streams.ingest_files(spark, f"{root}/landing/*", schema, f"{root}/bronze", f"{root}/ck", {"load_run": F.lit(1)})
    _land(spark, f"{root}/landing", "f2", [_extract("a", "created", 1), _extract("b", "shipped", 0)], schema)
    streams.ingest_files(spark, f"{root}/landing/*", schema, f"{root}/bronze", f"{root}/ck", {"load_run": F.lit(2)})
    got = sorted((r.order_id, r.load_run) for r in spark.read.parquet(f"{root}/bronze").collect())
    assert got == [("a", 1), ("a", 1), ("a", 2), ("b", 2)]


def test_dedup_and_running_counts_across_batches(spark):
    root = run_dir(spark, "invoice-stream-test")
    schema = SCHEMAS["store_invoices"]
    inv = ("750-67-8428", "A", "Yangon", "Member", "Female", "Health and beauty", 74.69, 7, 26.1415, 548.9715,
           "1/5/2019", "13:08", "Ewallet", 522.83, 4.761904762, 26.1415, 9.1)
    inv2 = ("226-31-3081",) + inv[1:10] + ("3/8/2019", "10:29") + inv[12:]
    bad = ("631-41-3108",) + inv[1:10] + ("13/45/2019", "10:29") + inv[12:]
    _land(spark, f"{root}/landing", "f1", [inv, inv2], schema)
    _land(spark, f"{root}/landing", "f2", [inv, bad], schema)
    stream = streams.file_stream(spark, f"{root}/landing/*", schema, max_files_per_trigger=1)
    streams.dedup_invoices(stream, f"{root}/dedup", f"{root}/ck-dedup")
    assert sorted(r.invoice_id for r in spark.read.parquet(f"{root}/dedup").collect()) == [
        "226-31-3081", "631-41-3108", "750-67-8428"
    ]
    wh = Warehouse(spark, f"{root}/wh")
    wh.create_layers(("gold",))
    stream = streams.file_stream(spark, f"{root}/landing/*", schema, max_files_per_trigger=1)
    streams.running_counts(
        streams.sales_by_month_stream(stream), ["sale_year", "sale_month"], "n", f"{root}/ck-counts", wh, "gold", "probe"
    )
    got = sorted((tuple(r) for r in wh.table("gold", "probe").collect()), key=str)
    assert got == sorted([(2019, 1, 2), (2019, 3, 1), (None, None, 1)], key=str)


def test_late_delivery_windows_count_overdue(spark):
    root = run_dir(spark, "late-window-test")
    schema = SCHEMAS["shop_orders"]
    t = dt.datetime(2018, 5, 1)
    day = dt.timedelta(days=1)
    rows = [
        ("o1", "c1", "delivered", t, t, t, t + 5 * day, t + 4 * day),
        ("o2", "c2", "delivered", t, t, t, t + 5 * day + dt.timedelta(hours=3), t + 10 * day),
        ("o3", "c3", "delivered", t, t, t, t + 20 * day, t + 10 * day),
    ]
    _land(spark, f"{root}/landing", "f1", rows, schema)
    stream = streams.file_stream(spark, f"{root}/landing/*", schema)
    wh = Warehouse(spark, f"{root}/tables")
    wh.create_layers()
    streams.late_delivery_windows(stream, f"{root}/ck", wh, "gold", "late_probe", 1)
    got = [(r.window_start, r.delivered_orders, r.overdue_orders, r.closed) for r in wh.table("gold", "late_probe").orderBy("window_start").collect()]
    assert got == [(t + 5 * day, 2, 1, True), (t + 20 * day, 1, 1, False)]


def test_late_delivery_windows_do_not_depend_on_the_files(spark, sf_dir):
    orders = spark.read.parquet(f"{sf_dir}/shop_orders.parquet")
    results = []
    for files in (1, 12):
        root = run_dir(spark, "late-window-files")
        orders.repartitionByRange(files, "order_purchase_timestamp").write.parquet(f"{root}/landing")
        stream = spark.readStream.schema(orders.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing")
        wh = Warehouse(spark, f"{root}/tables")
        wh.create_layers()
        streams.late_delivery_windows(stream, f"{root}/ck", wh, "gold", "late_probe")
        results.append(sorted(tuple(r) for r in wh.table("gold", "late_probe").collect()))
    assert results[0] == results[1]
    assert sum(r[2] for r in results[0]) == orders.where("order_delivered_customer_date is not null").count()
