"""Runnable jobs: each takes (spark, data_dir) and returns the job's result DataFrame.

``data_dir`` holds the Parquet tables (invoice_lines, invoice_feed, market_codes,
segment_centroids, feature_scaling, score_requests, anchor_requests,
view_filters).  Jobs share one materialised ledger per session and folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import affinity, approx, leads, ledger as ledger_ops, reports, views
from tillroll.operators.segments import score_requests as score_probe_rows
from tillroll.plans.context import context
from tillroll.plans.build import (
    build_ledger, build_rfm_table, build_summary, business_findings, dataset_profile, filtered_export,
    fit_customer_segments, output_contract_checks, product_catalog, product_neighbors, publish_summary_tables,
    quality_report, readonly_query, saved_filters, segment_k_sweep,
)
from tillroll.session import written

TEXT_KEY_COLUMNS = ["line_no", "description_clean", "country_clean", "customer_key", "is_merchandise"]
DUPLICATE_COLUMNS = ["line_no", "group_size", "is_duplicate", "duplicate_rank", "is_canonical"]
FLAG_COLUMNS = ["line_no", "missing_customer", "missing_description", "missing_date", "cancelled", "is_return",
                "zero_quantity", "negative_price", "zero_price", "completed", "ready", "rfm_eligible",
                "rec_eligible", "issue_count", "status"]
MEASURE_COLUMNS = ["line_no", "observed_value", "gross", "return_value", "net"]
CALENDAR_COLUMNS = ["line_no", "invoice_ts", "year_month", "weekday", "hour", "purchase_date", "price_band"]


# ------------------------------------------------------------------ ledger columns

def ledger_text_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return context(spark, data_dir).enriched().select(*TEXT_KEY_COLUMNS)


def ledger_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return context(spark, data_dir).enriched().select(*DUPLICATE_COLUMNS)


def ledger_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return context(spark, data_dir).enriched().select(*FLAG_COLUMNS)


def ledger_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return context(spark, data_dir).enriched().select(*MEASURE_COLUMNS)


def ledger_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return context(spark, data_dir).enriched().select(*CALENDAR_COLUMNS)


def ledger_segment_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return context(spark, data_dir).ledger().select("line_no", "customer_key", "customer_segment")


def sql_transactions_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_ops.sql_transactions(context(spark, data_dir).ledger())


def _on_ledger(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(context(spark, data_dir).enriched())
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


# ------------------------------------------------------------------ customers and products

def score_segment_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return score_probe_rows(ctx.table("score_requests"), ctx.model())


def anchor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return affinity.anchor_recommendations(ctx.table("anchor_requests"), ctx.neighbors())


def selectable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.selectable_products(context(spark, data_dir).neighbors())


def anchor_product_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return affinity.anchor_product_neighbors(ctx.enriched(), ctx.neighbors())


def approx_product_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.approx_product_neighbors(context(spark, data_dir).enriched())


def neighbor_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.neighbor_listing(context(spark, data_dir).neighbors())


# ------------------------------------------------------------------ catalogue analyses

def _on_segments(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(context(spark, data_dir).rfm_segments())
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


kpi_summary = _on_ledger(reports.kpi_summary)
market_revenue = _on_ledger(reports.market_revenue)
monthly_revenue = _on_ledger(reports.monthly_revenue)
weekday_revenue = _on_ledger(reports.weekday_revenue)
hourly_revenue = _on_ledger(reports.hourly_revenue)
top_products = _on_ledger(reports.top_products)
product_velocity_value = _on_ledger(reports.product_velocity_value)
product_returns = _on_ledger(reports.product_returns)
market_returns = _on_ledger(reports.market_returns)
basket_value_bands = _on_ledger(reports.basket_value_bands)
customer_revenue_concentration = _on_ledger(reports.customer_revenue_concentration)
new_vs_repeat_revenue = _on_ledger(reports.new_vs_repeat_revenue)
new_repeat_long = _on_ledger(reports.new_repeat_long)
cohort_retention = _on_ledger(reports.cohort_retention)
cohort_retention_matrix = _on_ledger(reports.cohort_retention_matrix)
price_band_revenue = _on_ledger(reports.price_band_revenue)
zero_price_lines = _on_ledger(reports.zero_price_lines)
issue_counts = _on_ledger(reports.issue_counts)
issue_share = _on_ledger(reports.issue_share)
segment_portfolio = _on_segments(reports.segment_portfolio)
segment_profile = _on_segments(reports.segment_profile)
at_risk_opportunity = _on_segments(reports.at_risk_opportunity)


def cadence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cadence_bands(context(spark, data_dir).rfm())


# ------------------------------------------------------------------ dashboard views

def view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.view_kpis(saved_filters(context(spark, data_dir)), context(spark, data_dir).ledger())


def view_lead_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What leads each of fifteen analyses under every saved filter."""
    ctx = context(spark, data_dir)
    return leads.view_lead_findings(saved_filters(ctx), ctx.ledger(), ctx.rfm_segments())


def view_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.view_monthly_trend(saved_filters(context(spark, data_dir)), context(spark, data_dir).ledger())


def market_segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.market_segment_share(saved_filters(context(spark, data_dir)), context(spark, data_dir).rfm_segments())


def market_map_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return views.market_map_revenue(ctx.enriched(), ctx.table("market_codes"))


weekday_profile = _on_ledger(views.weekday_profile)
weekday_hour_heatmap = _on_ledger(views.weekday_hour_heatmap)
ready_top_products = _on_ledger(views.ready_top_products)
product_quadrants = _on_ledger(views.product_quadrants)
basket_distribution = _on_ledger(views.basket_distribution)
basket_value_histogram = _on_ledger(views.basket_value_histogram)
customer_pareto = _on_ledger(views.customer_pareto)
price_band_orders = _on_ledger(views.price_band_orders)
zero_price_products = _on_ledger(views.zero_price_products)
segment_radar = _on_segments(views.segment_radar)
top_at_risk_customers = _on_segments(views.top_at_risk_customers)
cadence_histogram = _on_segments(views.cadence_histogram)
rfm_sample = _on_segments(views.rfm_sample)


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.filter_facets(context(spark, data_dir).ledger())


def ledger_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    first = written(ctx.marked().orderBy("line_no").limit(views.PREVIEW_ROWS))  # on its own, as a longer plan would sort all lines
    return views.ledger_preview(ctx.tagged(ledger_ops.described(first)))


approx_market_customers = _on_ledger(approx.approx_market_customers)
approx_basket_quantiles = _on_ledger(approx.approx_basket_quantiles)
