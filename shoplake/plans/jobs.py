"""Runnable jobs: each takes a session and the folder holding the input tables
(``<data_dir>/<table>.parquet``) and returns its result as a DataFrame.

Jobs that persist tables write them under a fresh run folder inside the
session's warehouse folder (``spark.sql.warehouse.dir``) and return what was
stored, read back from the catalog.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import channels, geo, history, holidays, mart, models, outlook, profiling, quality, reports, rfv, risk, sales, summaries, versions
from shoplake.operators import orders as om
from shoplake.plans import pipelines, retention
from shoplake.plans.incremental import GoldOrders
from shoplake.sources.files import read_table_files
from shoplake.sources.schemas import MARKETPLACE_TABLES, PROFILED_TABLES, SCHEMAS
from shoplake.sources.sinks import Warehouse, publish_table, write_append, write_overwrite
from shoplake.streaming import streams
from shoplake.workspace import run_dir, warehouse_dir


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables from ``<data_dir>/<name>.parquet``."""
    found = read_table_files(spark, data_dir, names)
    return [found[n] for n in names]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<data_dir>/<name>.parquet``."""
    return tables(spark, data_dir, name)[0]


def warehouse(spark: SparkSession, label: str, own_names: bool = False) -> Warehouse:
    """A warehouse under a fresh folder of the session's warehouse directory, with its layers created.

    With ``own_names`` its tables replace none of other jobs or runs.
    """
    root = warehouse_dir(spark, label)
    wh = Warehouse(spark, root, prefix=root.rpartition("/")[2].replace("-", "_") if own_names else "")
    wh.create_layers()
    return wh


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file, for sources that need a folder or pattern."""
    return f"{path[:-1]}[{path[-1]}]"


# --- silver and gold tables -------------------------------------------------------------------


def silver_orders(spark, data_dir):
    """Enrich every order row and write it as silver.shop_orders; returns the stored table."""
    df = om.silver_orders(table(spark, data_dir, "shop_orders"))
    return warehouse(spark, "silver-orders").write("silver", "shop_orders", df)


def silver_reviews(spark, data_dir):
    """Reduce review creation times to UTC dates and write silver.order_reviews."""
    df = om.silver_reviews(table(spark, data_dir, "order_reviews"))
    return warehouse(spark, "silver-reviews").write("silver", "order_reviews", df)


def silver_sellers(spark, data_dir):
    """Drop sellers with a NULL or junk city and write silver.shop_sellers."""
    df = om.silver_sellers(table(spark, data_dir, "shop_sellers"))
    return warehouse(spark, "silver-sellers").write("silver", "shop_sellers", df)


def gold_orders(spark, data_dir):
    """Build the wide order table (payments summary, one row per review) and write gold.orders."""
    o, p, r = tables(spark, data_dir, "shop_orders", "order_payments", "order_reviews")
    return warehouse(spark, "gold-orders").write("gold", "orders", om.gold_orders(o, p, r))


def gold_customer_orders(spark, data_dir):
    """Wide order table with the buyer's id, zip, city and state; written as gold.customer_orders."""
    o, p, r, c = tables(spark, data_dir, "shop_orders", "order_payments", "order_reviews", "shop_customers")
    return warehouse(spark, "gold-customer-orders").write("gold", "customer_orders", om.gold_customer_orders(o, p, r, c))


def gold_multiple_orders(spark, data_dir):
    """Wide-table rows per buyer and the repeat-buyer flag; written as gold.multiple_orders."""
    o, p, r, c = tables(spark, data_dir, "shop_orders", "order_payments", "order_reviews", "shop_customers")
    df = om.orders_per_customer(om.gold_customer_orders(o, p, r, c))
    return warehouse(spark, "gold-multiple-orders").write("gold", "multiple_orders", df)


def gold_orders_by_month(spark, data_dir):
    """Wide-table rows per purchase year and month, written as gold.total_orders_month_year, sorted."""
    o, p, r = tables(spark, data_dir, "shop_orders", "order_payments", "order_reviews")
    stored = warehouse(spark, "gold-orders-by-month").write(
        "gold", "total_orders_month_year", om.orders_by_month(om.gold_orders(o, p, r))
    )
    return stored.orderBy("order_purchase_year", "order_purchase_month")


def gold_seller_city_revenue(spark, data_dir):
    """Line rows, item and freight revenue per silver seller city; gold.total_orders_profit_by_seller_city."""
    lines, sellers = tables(spark, data_dir, "order_lines", "shop_sellers")
    df = om.revenue_by_seller_city(lines, sellers)
    return warehouse(spark, "gold-seller-city").write("gold", "total_orders_profit_by_seller_city", df)


def gold_customers_rfv(spark, data_dir):
    """Recency, frequency, value, sketch-based quartile labels and tier per buyer; gold.customers_rfv."""
    o, p, c = tables(spark, data_dir, "shop_orders", "order_payments", "shop_customers")
    return warehouse(spark, "gold-rfv").write("gold", "customers_rfv", rfv.rfv_segments(o, p, c))


def silver_supermarket_sales(spark, data_dir):
    """Enrich store invoices (date, sale time, calendar, tax per unit); written as silver.supermarket_sales."""
    df = sales.silver_sales(table(spark, data_dir, "store_invoices"))
    return warehouse(spark, "silver-sales").write("silver", "supermarket_sales", df)


def gold_supermarket_sales(spark, data_dir):
    """Publish the enriched invoices as gold.supermarket_sales at their own location."""
    wh = warehouse(spark, "gold-sales")
    silver = wh.write("silver", "supermarket_sales", sales.silver_sales(table(spark, data_dir, "store_invoices")))
    return wh.write("gold", "supermarket_sales", silver)


def gold_supermarket_sales_by_month(spark, data_dir):
    """Invoice rows per sale year and month, written as gold.supermarket_sales_by_month, sorted."""
    wh = warehouse(spark, "gold-sales-by-month")
    silver = wh.write("silver", "supermarket_sales", sales.silver_sales(table(spark, data_dir, "store_invoices")))
    stored = wh.write("gold", "supermarket_sales_by_month", sales.sales_by_month(silver))
    return stored.orderBy(F.asc_nulls_last("sale_year"), F.asc_nulls_last("sale_month"))


# --- lazy queries -------------------------------------------------------------------------------


def sellers_per_city(spark, data_dir):
    """Silver sellers per exact city text."""
    return om.sellers_per_city(table(spark, data_dir, "shop_sellers"))


def payment_summary(spark, data_dir):
    """Per order: highest payment sequence, exact total paid and sorted payment types."""
    return om.payment_summary(table(spark, data_dir, "order_payments"))


def item_categories(spark, data_dir):
    """Each line of a known product with the product's category."""
    return om.item_categories(*tables(spark, data_dir, "order_lines", "shop_products"))


def review_join_fanout_audit(spark, data_dir):
    """Order rows before and after attaching payments and reviews."""
    o, p, r = tables(spark, data_dir, "shop_orders", "order_payments", "order_reviews")
    return om.join_row_audit(o, om.gold_orders(o, p, r))


def analysis_period(spark, data_dir):
    """First and last purchase date and the days between them."""
    return rfv.analysis_period(table(spark, data_dir, "shop_orders"))


def customer_payments(spark, data_dir):
    """Each payment of each order with its known buyer and state."""
    return rfv.customer_payments(*tables(spark, data_dir, "shop_orders", "order_payments", "shop_customers"))


def _metrics(spark, data_dir):
    return rfv.rfv_metrics(*tables(spark, data_dir, "shop_orders", "order_payments", "shop_customers"))


def rfv_metrics(spark, data_dir):
    """Recency, frequency and exact value per buyer, from the latest order date."""
    return _metrics(spark, data_dir)


def rfv_quartile_cuts_approx(spark, data_dir):
    """Sketch-based 25/50/75 % points of the RFV metrics."""
    return rfv.quartile_cuts_approx(_metrics(spark, data_dir))


def rfv_quartile_cuts_exact(spark, data_dir):
    """Exact discrete 25/50/75 % points of the RFV metrics."""
    return rfv.quartile_cuts_exact(_metrics(spark, data_dir))


def rfv_segments_exact(spark, data_dir):
    """Quartile labels and tiers per buyer from exact cuts."""
    o, p, c = tables(spark, data_dir, "shop_orders", "order_payments", "shop_customers")
    return rfv.rfv_segments(o, p, c, exact=True)


def tier_summary(spark, data_dir):
    """Buyers, exact value and mean recency and frequency per tier."""
    return rfv.tier_summary(rfv_segments_exact(spark, data_dir))


def top_customers(spark, data_dir):
    """The five buyers with the largest value."""
    return rfv.top_customers(_metrics(spark, data_dir)).orderBy("rank")


def preview_orders(spark, data_dir):
    """The ten enriched order rows with the smallest order id."""
    return profiling.preview_orders(table(spark, data_dir, "shop_orders"))


def clean_review_text(spark, data_dir):
    """Review messages folded to ASCII and stripped of punctuation, symbols and line feeds."""
    return reports.clean_review_text(table(spark, data_dir, "order_reviews"))


def _profiled(spark, data_dir):
    return dict(zip(PROFILED_TABLES, tables(spark, data_dir, *PROFILED_TABLES)))


def table_row_counts(spark, data_dir):
    """Row count of every input table."""
    return profiling.table_row_counts(_profiled(spark, data_dir))


def table_null_profile(spark, data_dir):
    """NULL count and share of every column of every input table."""
    return profiling.table_null_profile(_profiled(spark, data_dir))


def bronze_duplicate_rows(spark, data_dir):
    """Rows, distinct rows and exact repeats of every input table."""
    return profiling.duplicate_rows(_profiled(spark, data_dir))


def normalize_column_names(spark, data_dir):
    """Raw and cleaned name of every store-invoice column."""
    return sales.column_name_report(table(spark, data_dir, "store_invoices"))


# --- dashboards and analyses --------------------------------------------------------------------


def sales_by_state(spark, data_dir):
    """Distinct orders and buyers per buyer state."""
    return reports.sales_by_state(*tables(spark, data_dir, "shop_orders", "shop_customers"))


def top_seller_cities(spark, data_dir):
    """The five seller cities with the largest total revenue."""
    lines, sellers = tables(spark, data_dir, "order_lines", "shop_sellers")
    return reports.top_seller_cities(om.revenue_by_seller_city(lines, sellers)).orderBy("rank")


def delay_by_weekday(spark, data_dir):
    """Mean delay in days and overdue share per purchase weekday."""
    return reports.delay_by_weekday(table(spark, data_dir, "shop_orders"))


def dispatch_vs_delivery(spark, data_dir):
    """Least-squares line and correlation of delivery days on dispatch days."""
    return reports.dispatch_vs_delivery(table(spark, data_dir, "shop_orders"))


def _silver_sales(spark, data_dir):
    return sales.silver_sales(table(spark, data_dir, "store_invoices"))


def sales_by_gender(spark, data_dir):
    """Invoices, share and exact amount per customer gender."""
    return sales.share_report(_silver_sales(spark, data_dir), "gender")


def sales_by_payment(spark, data_dir):
    """Invoices, share and exact amount per payment method."""
    return sales.share_report(_silver_sales(spark, data_dir), "payment")


def sales_by_product_line(spark, data_dir):
    """Invoices, share and exact amount per product line."""
    return sales.share_report(_silver_sales(spark, data_dir), "product_line")


def supermarket_hourly_heatmap(spark, data_dir):
    """Invoices, amount and mean rating per weekday and hour."""
    return sales.hourly_heatmap(_silver_sales(spark, data_dir))


def branch_product_line_cube(spark, data_dir):
    """Invoices, units and gross income for every grouping of branch and product line."""
    return sales.branch_product_line_cube(_silver_sales(spark, data_dir))


def rating_by_branch_customer_type(spark, data_dir):
    """Rating statistics per branch and customer type."""
    return sales.rating_by_branch_customer_type(_silver_sales(spark, data_dir))


def repeat_buyer_rate_by_state(spark, data_dir):
    """Buyers and repeat buyers per buyer state."""
    return reports.repeat_buyer_rate_by_state(*tables(spark, data_dir, "shop_orders", "shop_customers"))


def quarterly_order_totals(spark, data_dir):
    """Distinct orders and exact amount paid per quarter, with yearly subtotals and a total."""
    return reports.quarterly_order_totals(*tables(spark, data_dir, "shop_orders", "order_payments"))


def monthly_revenue_running_total(spark, data_dir):
    """Amount paid per purchase month and its running total."""
    return reports.monthly_revenue_running_total(*tables(spark, data_dir, "shop_orders", "order_payments"))


def payment_installments_profile(spark, data_dir):
    """Payments, amount and installment statistics per payment type."""
    return reports.payment_installments_profile(table(spark, data_dir, "order_payments"))


def order_status_funnel(spark, data_dir):
    """Distinct orders and share per normalized order status."""
    return reports.order_status_funnel(table(spark, data_dir, "shop_orders"))


def category_revenue_by_month(spark, data_dir):
    """Lines, item revenue and freight per category and purchase month."""
    return reports.category_revenue_by_month(
        *tables(spark, data_dir, "order_lines", "shop_orders", "shop_products", "category_names")
    )


def products_missing_translation(spark, data_dir):
    """Categories without an English name and the products and lines they affect."""
    return reports.products_missing_translation(
        *tables(spark, data_dir, "shop_products", "order_lines", "category_names")
    )


def category_pair_cooccurrence(spark, data_dir):
    """Pairs of categories bought in the same order, with order counts and support."""
    return reports.category_pair_cooccurrence(*tables(spark, data_dir, "order_lines", "shop_products"))


def seller_revenue_rank(spark, data_dir):
    """Sellers ranked by revenue within their state, with share and cumulative share."""
    return reports.seller_revenue_rank(*tables(spark, data_dir, "order_lines", "shop_sellers"))


def seller_delivery_scorecard(spark, data_dir):
    """Per seller: orders, revenue, delivered and overdue orders, overdue rate, review score."""
    return reports.seller_delivery_scorecard(*tables(spark, data_dir, "order_lines", "shop_orders", "order_reviews"))


def review_score_by_overdue(spark, data_dir):
    """Review score distribution for late versus on-time orders."""
    return reports.review_score_by_overdue(*tables(spark, data_dir, "shop_orders", "order_reviews"))


def freight_ratio_by_state(spark, data_dir):
    """Freight relative to item price per buyer state."""
    return reports.freight_ratio_by_state(*tables(spark, data_dir, "order_lines", "shop_orders", "shop_customers"))


def purchase_cohort_retention(spark, data_dir):
    """Buyers per first-purchase month and their activity in later months."""
    return reports.purchase_cohort_retention(*tables(spark, data_dir, "shop_orders", "shop_customers"))


def customer_lifetime_summary(spark, data_dir):
    """Per buyer: purchase span, orders, lines, spend, categories and states."""
    return reports.customer_lifetime_summary(
        *tables(spark, data_dir, "shop_orders", "shop_customers", "order_lines", "shop_products")
    )


def approx_distinct_buyers_by_state(spark, data_dir):
    """HyperLogLog estimate of distinct buyers per state."""
    return reports.approx_distinct_buyers_by_state(table(spark, data_dir, "shop_customers"))


def approx_delivery_days_quantiles(spark, data_dir):
    """Sketch-based median and 90th percentile of delivery days per buyer state."""
    return reports.approx_delivery_days_quantiles(*tables(spark, data_dir, "shop_orders", "shop_customers"))


def geolocation_zip_centroids(spark, data_dir):
    """One cleaned location, city and state per postal prefix."""
    return geo.zip_centroids(table(spark, data_dir, "geo_points"))


def customer_seller_distance(spark, data_dir):
    """Buyer-to-seller great-circle distance for every order line."""
    return geo.customer_seller_distance(
        *tables(spark, data_dir, "order_lines", "shop_orders", "shop_customers", "shop_sellers", "geo_points")
    )


def delivery_days_regression(spark, data_dir):
    """Least-squares model of delivery days on order features, with R²."""
    return models.delivery_days_regression(*tables(spark, data_dir, "shop_orders", "order_lines"))


def rfv_kmeans_segments(spark, data_dir):
    """k-means clusters of buyers on standardized recency, frequency and value."""
    stored = warehouse(spark, "rfv-clusters").write("silver", "rfv_metrics", _metrics(spark, data_dir))
    return models.rfv_clusters(stored)


# --- quality checks with quarantine tables ------------------------------------------------------


def orphan_reference_check(spark, data_dir):
    """Rows pointing at missing parents per reference, with the orphans quarantined."""
    names = ("shop_orders", "shop_customers", "order_lines", "order_payments", "order_reviews", "shop_products", "shop_sellers")
    t = dict(zip(names, tables(spark, data_dir, *names)))
    wh = warehouse(spark, "orphans")
    wh.create_layers(("quarantine",))
    stored = {name: wh.write("quarantine", f"orphan_{name}", df) for name, df in quality.reference_orphans(t).items()}
    return quality.reference_summary(t, stored)


def invoice_arithmetic_validation(spark, data_dir):
    """Invoices failing arithmetic, date or time rules, quarantined with their reasons."""
    good, bad = quality.validate_invoices(table(spark, data_dir, "store_invoices"))
    wh = warehouse(spark, "invoice-checks")
    wh.create_layers(("quarantine",))
    wh.write("bronze", "store_invoices_valid", good)
    stored = wh.write("quarantine", "store_invoices_rejected", bad)
    return stored.select("invoice_id", "date", "time", "total", "failed_rules")


def order_timeline_validation(spark, data_dir):
    """Orders whose milestones contradict each other or their status, quarantined."""
    _, bad = quality.validate_timelines(table(spark, data_dir, "shop_orders"))
    wh = warehouse(spark, "timeline-checks")
    wh.create_layers(("quarantine",))
    return wh.write("quarantine", "order_timelines", bad).select("order_id", "failed_rules")


# --- marts across tables ------------------------------------------------------------------------


def silver_order_holidays(spark, data_dir):
    """Holidays of each order's purchase date and the days left to the next; written as silver.order_holidays."""
    df = holidays.order_holidays(*tables(spark, data_dir, "shop_orders", "holidays"))
    return warehouse(spark, "order-holidays").write("silver", "order_holidays", df)


def holiday_purchase_pattern(spark, data_dir):
    """Orders per day by the number of days to the next holiday."""
    return holidays.purchases_before_holidays(*tables(spark, data_dir, "shop_orders", "holidays"))


def order_payment_reconciliation(spark, data_dir):
    """What each order was billed against what was paid for it."""
    return reports.payment_reconciliation(*tables(spark, data_dir, "shop_orders", "order_lines", "order_payments"))


def sales_star_schema(spark, data_dir):
    """Write the sales facts and their four dimensions to gold; returns the stored facts joined to the dimensions."""
    lines, orders = tables(spark, data_dir, "order_lines", "shop_orders")
    members = tables(spark, data_dir, "shop_customers", "shop_sellers", "shop_products", "category_names")
    wh = warehouse(spark, "sales-star")
    dimensions = {name: wh.write("gold", name, df) for name, df in mart.sales_dimensions(orders, *members).items()}
    facts = wh.write("gold", "fact_order_lines", mart.sales_facts(lines, orders, dimensions))
    return mart.sales_by_dimension(facts, dimensions)


def sql_layer_report(spark, data_dir, question=reports.SALES_BETWEEN_STATES_QUESTION):
    """Publish four silver tables and answer ``question``, SQL text that uses them by name.

    The tables live in namespaces of this run, so the report neither replaces those of a refresh nor is disturbed by one.
    """
    lines, orders, customers, sellers = tables(spark, data_dir, "order_lines", "shop_orders", "shop_customers", "shop_sellers")
    wh = warehouse(spark, "sql-report", own_names=True)
    wh.write("silver", "order_lines", lines)
    wh.write("silver", "shop_orders", om.silver_orders(orders))
    wh.write("silver", "shop_customers", customers)
    wh.write("silver", "shop_sellers", om.silver_sellers(sellers))
    return wh.sql("silver", question)


def rfv_tier_changes(spark, data_dir):
    """How buyers move between tiers from one quarter's end to the next."""
    o, p, c = tables(spark, data_dir, "shop_orders", "order_payments", "shop_customers")
    snapshots = warehouse(spark, "tier-changes").write("silver", "quarterly_rfv", rfv.quarterly_metrics(o, p, c))
    return rfv.tier_changes(snapshots)


def all_channel_daily_sales(spark, data_dir):
    """Daily sales of marketplace and stores without gaps; written as gold.all_channel_daily_sales."""
    df = channels.daily_sales(*tables(spark, data_dir, "shop_orders", "order_payments", "store_invoices"))
    return warehouse(spark, "daily-sales").write("gold", "all_channel_daily_sales", df)


def seller_city_repair(spark, data_dir):
    """One clean city per seller, from its own text or its postal prefix."""
    return geo.repaired_seller_cities(*tables(spark, data_dir, "shop_sellers", "geo_points"))


# --- summaries and forecasts -----------------------------------------------------------------------


def order_value_quantiles_by_period(spark, data_dir):
    """Quartiles of order values for every range of months, from one stored summary per month."""
    sketches = summaries.order_value_sketches(*tables(spark, data_dir, "shop_orders", "order_payments"))
    return summaries.order_value_quartiles(warehouse(spark, "order-values").write("gold", "order_value_sketches", sketches))


def buyers_shared_by_quarters(spark, data_dir):
    """Buyers that two quarters share per state, estimated from one stored summary per state and month."""
    sketches = summaries.buyer_sketches(*tables(spark, data_dir, "shop_orders", "shop_customers"))
    return summaries.buyers_shared_by_quarters(warehouse(spark, "shared-buyers").write("gold", "buyer_sketches", sketches))


def join_size_forecast(spark, data_dir):
    """Rows that each join between the marketplace tables will give, and the keys that cause most of them."""
    names = sorted({name for _, left, right, *_ in profiling.TABLE_JOINS for name in (left, right)})
    return profiling.join_sizes(dict(zip(names, tables(spark, data_dir, *names))))


def overdue_risk_scores(spark, data_dir):
    """The chance of a late delivery for recent orders, learnt from deliveries up to 90 days before the latest purchase."""
    orders, *others = tables(spark, data_dir, "shop_orders", "order_lines", "shop_customers", "shop_sellers", "shop_products")
    cutoff = risk.split_date(orders) or datetime.date.min
    features, names = risk.purchase_features(orders, *others, cutoff)
    stored = warehouse(spark, "overdue-risk").write("gold", "purchase_features", features)
    return risk.overdue_probabilities(stored, names, cutoff)


def order_features_at_purchase(spark, data_dir):
    """What was known of each order's buyer and sellers when it was placed; written as gold.order_features."""
    df = history.features_at_purchase(*tables(spark, data_dir, "shop_orders", "order_lines", "shop_customers", "order_reviews"))
    return warehouse(spark, "order-features").write("gold", "order_features", df)


def buyer_return_scores(spark, data_dir):
    """The chance that each buyer returned in the latest 90 days, learnt from the 90 days before."""
    orders, payments, customers = tables(spark, data_dir, "shop_orders", "order_payments", "shop_customers")
    purchases = warehouse(spark, "buyer-returns").write("silver", "buyer_purchases", outlook.buyer_purchases(orders, payments, customers))
    return outlook.return_probabilities(purchases, risk.split_date(orders) or datetime.date.today())


def category_demand_forecast(spark, data_dir):
    """Daily lines per product category over the latest 28 days, as forecast from earlier orders and as they came."""
    orders, lines, products = tables(spark, data_dir, "shop_orders", "order_lines", "shop_products")
    days = warehouse(spark, "category-demand").write("silver", "category_days", outlook.category_days(orders, lines, products))
    return outlook.demand_forecast(days, risk.split_date(orders, 0) or datetime.date.today())


# --- order versions -----------------------------------------------------------------------------


def order_state_history(spark, data_dir):
    """Every state of each order with the time it was valid; written as silver.order_history."""
    df = versions.state_history(*tables(spark, data_dir, "shop_orders", "order_updates"))
    return warehouse(spark, "order-history").write("silver", "order_history", df)


def latest_order_versions(spark, data_dir):
    """The most recent extract of each order."""
    return versions.latest_versions(table(spark, data_dir, "order_updates"))


def upsert_orders(spark, data_dir):
    """Merge the latest extracts into the orders table by order id, twice, to show the rerun changes nothing."""
    orders, updates = tables(spark, data_dir, "shop_orders", "order_updates")
    wh = warehouse(spark, "upsert-orders")
    first = orders.distinct().withColumn("last_extracted_at", F.lit(None).cast("timestamp"))
    target = wh.write("silver", "orders_current", first)
    latest = versions.latest_versions(updates)
    merged = wh.write("silver", "orders_current", versions.merge_latest(target, latest))
    return wh.write("silver", "orders_current", versions.merge_latest(merged, latest))


def gold_tables_upsert(spark, data_dir):
    """Store the gold order tables, then bring them up to date from later extracts; returns the changed keys per table.

    The same extracts are taken over a second time, which must find nothing to change.
    """
    orders, updates, *others = tables(spark, data_dir, "shop_orders", "order_updates", "order_payments", "order_reviews", "shop_customers")
    gold = GoldOrders(warehouse(spark, "gold-upsert", own_names=True), *others)
    gold.load(orders)
    report = gold.update(updates)
    again = gold.update(updates)
    if not again.where("inserted + updated + deleted > 0").isEmpty():
        raise RuntimeError("the gold tables changed again for extracts they had taken over")
    return report


# --- layers, sources and sinks ------------------------------------------------------------------


def ecommerce_refresh(spark, data_dir):
    """Full marketplace refresh through staging, bronze, silver and gold; stored rows per table."""
    raw = dict(zip(MARKETPLACE_TABLES, tables(spark, data_dir, *MARKETPLACE_TABLES)))
    return pipelines.ecommerce_refresh(raw, warehouse(spark, "ecommerce"))


def erase_inactive_buyers(spark, data_dir):
    """Refresh all marketplace layers, then erase buyers without a purchase in the latest year; rows and messages per table.

    The erasure runs a second time, which must find nothing to change.
    """
    raw = dict(zip(MARKETPLACE_TABLES, tables(spark, data_dir, *MARKETPLACE_TABLES)))
    wh = warehouse(spark, "erasure", own_names=True)
    before = {(r.layer, r.table_name): r.row_count for r in pipelines.ecommerce_refresh(raw, wh).collect()}
    report = retention.erase_inactive_buyers(wh, before)
    after = {(r.layer, r.table_name): r.rows_after for r in report.collect()}
    again = retention.erase_inactive_buyers(wh, after)
    if not again.where("rows_before <> rows_after").isEmpty():
        raise RuntimeError("a second erasure changed stored tables")
    return report


def supermarket_refresh(spark, data_dir):
    """Full store refresh through staging, bronze, silver and two gold tables; stored rows per table."""
    return pipelines.supermarket_refresh(table(spark, data_dir, "store_invoices"), warehouse(spark, "supermarket"))


def bronze_load_ecommerce(spark, data_dir):
    """Load every marketplace table into bronze from a name-to-location manifest."""
    manifest = {name: f"{data_dir.rstrip('/')}/{name}.parquet" for name in MARKETPLACE_TABLES}
    return pipelines.bronze_load(spark, manifest, warehouse(spark, "bronze-ecommerce"))


def bronze_load_supermarket(spark, data_dir):
    """Load store invoices into bronze with normalized column names."""
    df = sales.normalize_columns(table(spark, data_dir, "store_invoices"))
    return warehouse(spark, "bronze-supermarket").write("bronze", "supermarket_sales", df)


def promote_to_silver(spark, data_dir):
    """Copy the tables that need no cleaning from bronze to silver."""
    wh = warehouse(spark, "promote")
    for name, df in zip(pipelines.SILVER_COPIES, tables(spark, data_dir, *pipelines.SILVER_COPIES)):
        wh.write("bronze", name, df)
    return pipelines.promote_to_silver(wh)


def publish_table_job(spark, data_dir):
    """Publish sellers, then customers under the same table name; the name then reads customers only."""
    sellers, customers = tables(spark, data_dir, "shop_sellers", "shop_customers")
    root = warehouse(spark, "publish").root
    write_overwrite(sellers, f"{root}/sellers")
    publish_table(spark, "gold.published_entities", f"{root}/sellers")
    write_overwrite(customers, f"{root}/customers")
    publish_table(spark, "gold.published_entities", f"{root}/customers")
    return spark.table("gold.published_entities")


def write_overwrite_roundtrip(spark, data_dir):
    """Write categories, overwrite the same fresh location with orders, and read it back."""
    categories, orders = tables(spark, data_dir, "category_names", "shop_orders")
    path = f"{run_dir(spark, 'overwrite')}/table"
    write_overwrite(categories, path)
    write_overwrite(orders, path)
    return spark.read.parquet(path)


def write_append_roundtrip(spark, data_dir):
    """Append the order extracts twice to one fresh location and read it back."""
    updates = table(spark, data_dir, "order_updates")
    path = f"{run_dir(spark, 'append')}/table"
    write_append(updates, path)
    write_append(updates, path)
    return spark.read.parquet(path)


# --- streams over the input tables --------------------------------------------------------------


def _stream(spark, data_dir, name):
    path = single_file_glob(f"{data_dir.rstrip('/')}/{name}.parquet")
    return streams.file_stream(spark, path, SCHEMAS[name])


def stream_orders_by_month(spark, data_dir):
    """Running order counts per purchase month over the orders table read as a stream."""
    wh = warehouse(spark, "stream-orders-by-month")
    months = streams.orders_by_month_stream(_stream(spark, data_dir, "shop_orders"))
    streams.running_counts(
        months,
        ["order_purchase_year", "order_purchase_month"],
        "orders",
        f"{wh.root}/_checkpoint",
        wh,
        "gold",
        "orders_by_month_stream",
    )
    return wh.table("gold", "orders_by_month_stream")


def stream_supermarket_sales_by_month(spark, data_dir):
    """Running invoice counts per sale month over the invoice table read as a stream."""
    wh = warehouse(spark, "stream-sales-by-month")
    rows = streams.sales_by_month_stream(_stream(spark, data_dir, "store_invoices"))
    streams.running_counts(
        rows, ["sale_year", "sale_month"], "total_sales_by_month_year", f"{wh.root}/_checkpoint", wh, "gold",
        "sales_by_month_stream",
    )
    return wh.table("gold", "sales_by_month_stream")


def stream_invoice_dedup(spark, data_dir):
    """Each invoice once from the invoice stream; later copies are dropped by state."""
    root = run_dir(spark, "stream-invoice-dedup")
    streams.dedup_invoices(_stream(spark, data_dir, "store_invoices"), f"{root}/invoices", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/invoices")


def stream_order_updates_upsert(spark, data_dir):
    """Current state per order kept from the extract stream, micro-batch by micro-batch."""
    wh = warehouse(spark, "stream-upsert")
    streams.upsert_latest(_stream(spark, data_dir, "order_updates"), wh, "silver", "streamed_orders", f"{wh.root}/_checkpoint")
    return wh.table("silver", "streamed_orders").drop("part")


def stream_late_delivery_windows(spark, data_dir):
    """Daily delivered and overdue counts by delivery time, with a flag for days that are closed."""
    wh, progress = warehouse(spark, "stream-late-windows"), run_dir(spark, "stream-late-windows")
    streams.late_delivery_windows(_stream(spark, data_dir, "shop_orders"), progress, wh, "gold", "late_deliveries")
    return wh.table("gold", "late_deliveries")


# --- further analyses ---------------------------------------------------------------------------


def delivery_time_by_state(spark, data_dir):
    """Delivered orders, mean delivery days and delay, and overdue share per buyer state."""
    return reports.delivery_time_by_state(*tables(spark, data_dir, "shop_orders", "shop_customers"))


def review_answer_time_by_score(spark, data_dir):
    """Reviews, mean answer hours and share answered within 48 hours per review score."""
    return reports.review_answer_time_by_score(table(spark, data_dir, "order_reviews"))


def seller_monthly_growth(spark, data_dir):
    """Revenue per seller and month with the previous month's revenue and the growth."""
    return reports.seller_monthly_growth(*tables(spark, data_dir, "order_lines", "shop_orders"))


def payment_mix_by_state(spark, data_dir):
    """Orders, exact amount and share of the state's amount per buyer state and payment type."""
    return reports.payment_mix_by_state(*tables(spark, data_dir, "shop_orders", "order_payments", "shop_customers"))
