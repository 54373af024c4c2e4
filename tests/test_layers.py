"""Jobs that publish the same table names, one after the other and side by side."""

from __future__ import annotations

from conftest import assert_same_rows

from shoplake.operators import reports
from shoplake.plans import jobs
from shoplake.sources.sinks import is_bucketed, publish_table


def _all_readable_by_order(spark):
    for name in ("shop_orders", "order_payments", "order_reviews", "order_lines"):
        table = spark.table(f"silver.{name}")
        per_order = table.groupBy("order_id").count()
        assert per_order.selectExpr("sum(count)").first()[0] == table.count()
        assert spark.table("silver.shop_orders").join(table, "order_id").count() > 0


def test_silver_tables_stay_readable_by_key_after_a_refresh(spark, small_dir):
    jobs.ecommerce_refresh(spark, small_dir)
    _all_readable_by_order(spark)
    jobs.promote_to_silver(spark, small_dir)
    assert is_bucketed(spark, "silver.order_payments") and not is_bucketed(spark, "silver.order_lines")
    _all_readable_by_order(spark)
    jobs.silver_orders(spark, small_dir)
    jobs.silver_reviews(spark, small_dir)
    assert not is_bucketed(spark, "silver.shop_orders")
    _all_readable_by_order(spark)
    assert_same_rows(jobs.sql_layer_report(spark, small_dir), small_dir, reports.SALES_BETWEEN_STATES_SQL)
    jobs.ecommerce_refresh(spark, small_dir)
    _all_readable_by_order(spark)


def test_plain_files_replace_a_bucketed_table(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS scratch_layers")
    rows = spark.range(50).selectExpr("id AS k", "id % 7 AS v")
    rows.write.bucketBy(4, "k").option("path", str(tmp_path / "old")).saveAsTable("scratch_layers.t")
    rows.where("v < 3").write.parquet(str(tmp_path / "new"))
    publish_table(spark, "scratch_layers.t", str(tmp_path / "new"))
    assert spark.table("scratch_layers.t").groupBy("k").count().count() == rows.where("v < 3").count()
