"""Batch build: ledger, customer table, segmentation, neighbours, audit outputs and
the published analysis catalogue, with their file sinks."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import ledger as ledger_ops
from tillroll.operators import quality, reports, views
from tillroll.operators.segments import SegmentModel, euclidean_silhouette, fit_segments, k_sweep, \
    standardised_features, _assign
from tillroll.plans.context import LedgerContext, context
from tillroll.plans.readonly import run_readonly
from tillroll.session import work_dir

log = logging.getLogger(__name__)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write zstd Parquet (replacing an earlier version) and return the table read back."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    writer = df.write.mode("overwrite").option("header", True)
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.csv(path)


def write_json(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


# ------------------------------------------------------------------ ledger and customers

def build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched ledger with segment tags, written as zstd Parquet and gzip CSV."""
    ctx = context(spark, data_dir)
    out = f"{ctx.run_dir()}/outputs/ledger"
    ledger = ledger_ops.with_field_comments(ctx.ledger())
    write_csv(ledger, out + "_csv", gzip=True)
    return write_parquet(ledger, out + "_parquet")


def build_rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    out = f"{ctx.run_dir()}/outputs/rfm_customers"
    rfm = ctx.rfm()
    write_csv(rfm, out + "_csv")
    return write_parquet(rfm, out + "_parquet")


def product_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    out = f"{ctx.run_dir()}/outputs/product_neighbors"
    nb = ctx.neighbors()
    write_csv(nb, out + "_csv")
    return write_parquet(nb, out + "_parquet")


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillroll.operators import affinity

    ctx = context(spark, data_dir)
    return write_parquet(affinity.product_catalog(ctx.enriched()), f"{ctx.run_dir()}/outputs/product_catalog")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    rep = write_parquet(quality.quality_report(ctx.enriched()), f"{ctx.run_dir()}/outputs/data_quality")
    write_csv(rep, f"{ctx.run_dir()}/outputs/data_quality_csv")
    return rep.drop("treatment")


# ------------------------------------------------------------------ saved filters

def saved_filters(ctx: LedgerContext) -> DataFrame:
    """The table of saved filters; those that start after their end are listed in ``outputs/rejected_filters``."""
    filters = ctx.table("view_filters")
    path = f"{ctx.run_dir()}/outputs/rejected_filters"
    if rejected := write_parquet(views.rejected_views(filters), path).count():
        log.warning("%d saved filters start after their end, see %s", rejected, path)
    return filters


def filtered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines of every saved filter, also written as one CSV file per filter (``view_id=<id>/``)."""
    ctx = context(spark, data_dir)
    out = f"{ctx.run_dir()}/outputs/filtered_export"
    lines = write_parquet(views.filtered_export(saved_filters(ctx), ctx.ledger()), out + "_parquet")
    # a filter exports a limited number of lines, so one task can write its file
    files = lines.repartition("view_id").write.mode("overwrite").partitionBy("view_id")
    files.option("header", True).csv(out + "_csv")
    return lines


# ------------------------------------------------------------------ segmentation

class Fit:
    def __init__(self, assignments: DataFrame, model: SegmentModel, inertia: float, silhouette: float):
        self.assignments, self.model, self.inertia, self.silhouette = assignments, model, inertia, silhouette


_FITS: dict[int, Fit] = {}


def segment_fit(ctx: LedgerContext) -> Fit:
    """The K = 4 fit of this context (fitted once), with its scaler, centroids and labels persisted."""
    fit = _FITS.get(id(ctx))
    if fit is None:
        rfm = ctx.rfm()
        assignments, model, inertia = fit_segments(rfm)
        out = f"{ctx.run_dir()}/outputs/segment_model"
        scaling, centroids = model.to_frames(ctx.spark)
        write_parquet(scaling, out + "/scaler")
        write_parquet(centroids, out + "/centroids")
        write_parquet(centroids.select("cluster", "segment"), out + "/cluster_segments")
        assignments = write_parquet(assignments, f"{ctx.run_dir()}/outputs/customer_clusters")
        features, _ = standardised_features(rfm)
        centers = [c for _, _, c in model.centroids]
        sil = euclidean_silhouette(_assign(features, centers), len(centers))
        fit = Fit(assignments, model, inertia, sil)
        _FITS[id(ctx)] = fit
    return fit


def fit_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_fit(context(spark, data_dir)).assignments


def segment_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of the clusterings for each K, also written as a CSV report."""
    ctx = context(spark, data_dir)
    sweep = write_parquet(k_sweep(ctx.rfm()), f"{ctx.run_dir()}/outputs/cluster_evaluation")
    write_csv(sweep, f"{ctx.run_dir()}/outputs/cluster_evaluation_csv")
    return sweep


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    fit = segment_fit(ctx)
    prof = quality.dataset_profile(ctx.enriched(), ctx.table("invoice_lines"), ctx.rfm(), fit.silhouette, fit.inertia)
    write_json(prof, f"{ctx.run_dir()}/outputs/dataset_profile_json")
    return prof


def build_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    fit = segment_fit(ctx)
    return quality.build_summary(ctx.table("invoice_lines"), ctx.enriched(), ctx.rfm(), ctx.neighbors(),
                                 fit.silhouette)


def output_contract_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    checks = quality.output_contract_checks(ctx.ledger(), ctx.table("invoice_lines"), ctx.rfm_segments(),
                                            ctx.neighbors())
    checks = write_parquet(checks, f"{ctx.run_dir()}/outputs/contract_checks")
    quality.assert_contracts(checks)
    return checks


# ------------------------------------------------------------------ analysis catalogue

def analysis_catalogue(ctx: LedgerContext) -> list[tuple[str, DataFrame]]:
    """The named analyses in publication order."""
    led, seg = ctx.enriched(), ctx.rfm_segments()
    return [
        ("kpi_summary", reports.kpi_summary(led)),
        ("market_revenue", reports.market_revenue(led)),
        ("monthly_revenue", reports.monthly_revenue(led)),
        ("weekday_revenue", reports.weekday_revenue(led)),
        ("hourly_revenue", reports.hourly_revenue(led)),
        ("top_products", reports.top_products(led)),
        ("product_velocity_value", reports.product_velocity_value(led)),
        ("product_returns", reports.product_returns(led)),
        ("market_returns", reports.market_returns(led)),
        ("basket_value_bands", reports.basket_value_bands(led)),
        ("customer_revenue_concentration", reports.customer_revenue_concentration(led)),
        ("new_vs_repeat_revenue", reports.new_vs_repeat_revenue(led)),
        ("segment_portfolio", reports.segment_portfolio(seg)),
        ("segment_profile", reports.segment_profile(seg)),
        ("at_risk_opportunity", reports.at_risk_opportunity(seg)),
        ("cadence_bands", reports.cadence_bands(ctx.rfm())),
        ("cohort_retention", reports.cohort_retention(led)),
        ("price_band_revenue", reports.price_band_revenue(led)),
        ("zero_price_lines", reports.zero_price_lines(led)),
        ("issue_counts", reports.issue_counts(led)),
        ("neighbor_listing", reports.neighbor_listing(ctx.neighbors())),
    ]


_PUBLISHED: dict[int, dict[str, DataFrame]] = {}


def publish_tables(ctx: LedgerContext) -> dict[str, DataFrame]:
    """Write every analysis (CSV folder + Parquet) and register it as a named view, replacing older ones.

    Published once per context; later calls re-register the same stored tables.
    """
    done = _PUBLISHED.get(id(ctx))
    if done is not None:
        for name, stored in done.items():
            stored.createOrReplaceTempView(name)
        return done
    base = f"{ctx.run_dir()}/published"
    tables = analysis_catalogue(ctx) + [
        ("rfm_customers", ctx.rfm()),
        ("product_neighbors", ctx.neighbors()),
        ("data_quality", quality.quality_report(ctx.enriched()).drop("treatment")),
    ]
    published = {}
    for name, df in tables:
        stored = write_parquet(df, f"{base}/{name}")
        write_csv(stored, f"{base}/csv/{name}")
        stored.createOrReplaceTempView(name)
        published[name] = stored
    _PUBLISHED[id(ctx)] = published
    record = ctx.spark.createDataFrame([(name, f"{base}/{name}") for name in published], "table_name string, path string")
    record.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
        publications(ctx.spark, ctx.data_dir))
    return published


def publish_transactions(ctx: LedgerContext) -> DataFrame:
    """Register the ledger for SQL users as ``transactions``: one row per line, flags as 0/1 and timestamps as text.

    A view over the stored ledger, so queries read only the columns and rows that they name.
    """
    transactions = ledger_ops.sql_transactions(ctx.ledger())
    transactions.createOrReplaceTempView("transactions")
    return transactions


def publications(spark: SparkSession, data_dir: str) -> str:
    """Folder that lists where the summary tables of ``data_dir`` were published, by this and earlier sessions."""
    return f"{work_dir(spark)}/tillroll-published-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def open_summary_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the summary tables last published for ``data_dir``, by whatever session, and return their names."""
    last = spark.read.parquet(publications(spark, data_dir)).groupBy("table_name").agg(
        F.max_by("path", "published_at").alias("path")).orderBy("table_name").collect()
    for name, path in last:
        spark.read.parquet(path).createOrReplaceTempView(name)
    return [name for name, _ in last]


def publish_summary_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    published = publish_tables(context(spark, data_dir))
    counts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for name, df in published.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("table_name", F.col("row_count").cast("bigint"))


def business_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    findings = write_parquet(quality.business_findings(dict(analysis_catalogue(ctx))), f"{ctx.run_dir()}/outputs/findings")
    write_json(findings, f"{ctx.run_dir()}/outputs/findings_json")
    return findings


# ------------------------------------------------------------------ ad-hoc SQL

def list_tables(spark: SparkSession) -> list[str]:
    """Names of the registered summary tables, sorted."""
    return sorted(t.name for t in spark.catalog.listTables())


EXAMPLE_QUERY = """
WITH seg AS (SELECT segment, customers, value FROM segment_portfolio)
SELECT s.segment, s.customers, s.value, r.avg_recency_days
FROM seg s JOIN segment_profile r ON s.segment = r.segment
ORDER BY s.value DESC
"""


def readonly_query(spark: SparkSession, data_dir: str, sql: str = EXAMPLE_QUERY) -> DataFrame:
    """Publish the summary tables and the ledger, then answer a read-only query over them."""
    ctx = context(spark, data_dir)
    publish_tables(ctx)
    publish_transactions(ctx)
    return run_readonly(spark, sql, ctx.run_dir())
