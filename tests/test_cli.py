"""The command-line runner."""

from __future__ import annotations

from shoplake.__main__ import available_jobs, main


def test_every_job_is_reachable_from_the_command_line():
    names = set(available_jobs())
    assert {"gold_customers_rfv", "ecommerce_refresh", "seller_revenue_rank", "stream_invoice_dedup"} <= names
    assert not {"tables", "table", "warehouse"} & names


def test_runs_a_job_and_writes_its_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "period")
    main(["analysis_period", small_dir, "--output", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].days_between >= 0
