"""Physical-plan properties: no Python evaluation, pushed filters, pruned columns, no Cartesian products."""

from __future__ import annotations

import pytest

from shoplake.plans import jobs

LAZY_JOBS = [
    jobs.sellers_per_city, jobs.payment_summary, jobs.item_categories, jobs.review_join_fanout_audit,
    jobs.analysis_period, jobs.customer_payments, jobs.rfv_metrics, jobs.rfv_quartile_cuts_approx,
    jobs.rfv_quartile_cuts_exact, jobs.rfv_segments_exact, jobs.tier_summary, jobs.top_customers,
    jobs.preview_orders, jobs.clean_review_text, jobs.table_row_counts, jobs.table_null_profile,
    jobs.bronze_duplicate_rows, jobs.sales_by_state, jobs.top_seller_cities, jobs.delay_by_weekday,
    jobs.dispatch_vs_delivery, jobs.sales_by_gender, jobs.supermarket_hourly_heatmap,
    jobs.branch_product_line_cube, jobs.rating_by_branch_customer_type, jobs.repeat_buyer_rate_by_state,
    jobs.quarterly_order_totals, jobs.monthly_revenue_running_total, jobs.payment_installments_profile,
    jobs.order_status_funnel, jobs.category_revenue_by_month, jobs.products_missing_translation,
    jobs.category_pair_cooccurrence, jobs.seller_revenue_rank, jobs.seller_delivery_scorecard,
    jobs.review_score_by_overdue, jobs.freight_ratio_by_state, jobs.purchase_cohort_retention,
    jobs.customer_lifetime_summary, jobs.approx_distinct_buyers_by_state, jobs.approx_delivery_days_quantiles,
    jobs.geolocation_zip_centroids, jobs.customer_seller_distance, jobs.latest_order_versions,
    jobs.delivery_time_by_state, jobs.review_answer_time_by_score, jobs.seller_monthly_growth,
    jobs.payment_mix_by_state,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan


def test_seller_filter_reaches_the_scan(spark, small_dir):
    plan = plan_text(jobs.sellers_per_city(spark, small_dir))
    assert "PushedFilters: [IsNotNull(seller_city), Not(EqualTo(seller_city,04482255))]" in plan


def test_only_needed_columns_are_read(spark, small_dir):
    plan = plan_text(jobs.analysis_period(spark, small_dir))
    assert "ReadSchema: struct<order_purchase_timestamp:timestamp>" in plan
    plan = plan_text(jobs.top_seller_cities(spark, small_dir))
    assert "ReadSchema: struct<seller_id:string,price:double,freight_value:double>" in plan


def test_lines_are_aggregated_before_the_seller_join(spark, small_dir):
    df = jobs.top_seller_cities(spark, small_dir)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.index("Join Inner")
    assert "Aggregate [seller_id" in optimized[join_at:]
