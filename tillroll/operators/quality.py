"""Audit outputs: quality report, dataset profile, output contracts and findings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY, exact_ratio, zero
from tillroll.sources.tables import SOURCE_COLUMNS

SEGMENTS = ["Champions", "Loyal Growth", "At Risk", "Occasional"]


def quality_checks() -> list[tuple[str, Column, str]]:
    """(check, condition, treatment) for the eleven ledger quality checks."""
    return [
        ("Rows preserved", F.lit(True), "Every source row is kept; derived columns only describe it."),
        ("Missing CustomerID", F.col("missing_customer"), "Kept as a guest key; left out of customer metrics."),
        ("Missing Description", F.col("missing_description"), "Labelled with the stock code; left out of recommendations."),
        ("Missing / invalid date", F.col("missing_date"), "Kept; left out of time-based analyses and sales."),
        ("Exact duplicate rows", F.col("is_duplicate"), "First copy in export order counts; later copies weigh zero."),
        ("Cancelled invoices", F.col("cancelled"), "Counted as returns, never as sales."),
        ("Negative quantity", F.col("is_return"), "Counted as returns, never as sales."),
        ("Zero quantity", F.col("zero_quantity"), "Kept; no revenue."),
        ("Negative price", F.col("negative_price"), "Treated as an adjustment; no revenue."),
        ("Zero price", F.col("zero_price"), "Treated as a free item; no revenue."),
        ("Analysis-ready positive sales", F.col("ready"), "The set used for revenue, customer and product metrics."),
    ]


def quality_report(ledger: DataFrame) -> DataFrame:
    """Rows flagged by each check and their share of all ledger rows (one scan)."""
    checks = quality_checks()
    wide = ledger.agg(F.count(F.lit(1)).alias("_all"),
                      *[F.count(F.when(cond, 1)).alias(f"_c{i}") for i, (_, cond, _) in enumerate(checks)])
    stacked = wide.select("_all", F.explode(F.array(*[
        F.struct(F.lit(i).alias("ord"), F.lit(name).alias("check"), F.col(f"_c{i}").alias("rows"),
                 F.lit(treatment).alias("treatment"))
        for i, (name, _, treatment) in enumerate(checks)])).alias("s"))
    return stacked.select(
        "s.ord", "s.check", F.col("s.rows").cast("bigint").alias("rows"),
        exact_ratio(F.col("s.rows"), F.col("_all"), factor=100, digits=4,
                    zero_as=F.lit(0).cast("decimal(10,4)")).cast("decimal(10,4)").alias("percent_of_rows"),
        "s.treatment").orderBy("ord").drop("ord")


def dataset_profile(ledger: DataFrame, input_rows: DataFrame, rfm: DataFrame,
                    silhouette: float, inertia: float, selected_k: int = 4) -> DataFrame:
    """One-record profile of the processed ledger and the chosen segmentation."""
    n_in = input_rows.select(F.count(F.lit(1))).scalar()
    n_rfm = rfm.select(F.count(F.lit(1))).scalar()
    agg = ledger.agg(
        F.count(F.lit(1)).alias("rows"), F.min("invoice_ts").alias("date_min"), F.max("invoice_ts").alias("date_max"),
        F.count_distinct("country_clean").alias("countries"), F.count_distinct("description_clean").alias("products"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.coalesce(F.sum("gross"), zero()).cast(MONEY).alias("gross"),
        F.coalesce(F.sum("return_value"), zero()).cast(MONEY).alias("return_value"),
        F.coalesce(F.sum("net"), zero()).cast(MONEY).alias("net"))
    return agg.select(
        F.col("rows").cast("bigint"), F.lit(len(SOURCE_COLUMNS)).cast("int").alias("columns_original"),
        exact_ratio(F.col("rows"), n_in, factor=100, digits=4).cast("decimal(10,4)").alias("retention_pct"),
        "date_min", "date_max", F.col("countries").cast("bigint"),
        n_rfm.cast("bigint").alias("identified_customers"),
        F.col("products").cast("bigint"), F.col("invoices").cast("bigint"), "gross", "return_value", "net",
        F.lit(selected_k).cast("int").alias("selected_k"), F.lit(float(silhouette)).alias("silhouette"),
        F.lit(float(inertia)).alias("inertia"))


def _row(name: str, violations: Column) -> Column:
    return F.struct(F.lit(name).alias("check"), violations.cast("bigint").alias("violations"))


def output_contract_checks(ledger: DataFrame, input_rows: DataFrame, rfm_seg: DataFrame,
                           neighbors: DataFrame) -> DataFrame:
    """One pass/fail row per output contract; each check is one aggregate over its table."""
    n_in = input_rows.select(F.count(F.lit(1))).scalar()
    missing_src = len(set(SOURCE_COLUMNS) - set(ledger.columns))
    guest_bad = (F.col("missing_customer") & (F.col("customer_id").isNotNull()
                 | ~F.coalesce(F.col("customer_key").startswith("GUEST-"), F.lit(False))
                 | F.col("rfm_eligible")))
    led = ledger.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~F.coalesce(F.col("source_row_preserved"), F.lit(False)), 1)).alias("unpreserved"),
        F.coalesce(F.sum("gross"), zero()).alias("g"), F.coalesce(F.sum("return_value"), zero()).alias("r"),
        F.coalesce(F.sum("net"), zero()).alias("n"),
        F.count(F.when(guest_bad, 1)).alias("guest_bad"))
    balance_bad = F.when(F.abs(F.col("g") - F.col("r") - F.col("n")) < F.lit(0.01), 0).otherwise(1)
    led_rows = led.select(F.explode(F.array(
        _row("rows_preserved", F.when(F.col("rows") == n_in, 0).otherwise(1)),
        _row("preserved_flag", F.col("unpreserved")),
        _row("source_columns_kept", F.lit(1 if missing_src else 0)),
        _row("revenue_balance", balance_bad),
        _row("guest_rules", F.col("guest_bad")))).alias("c")).select("c.*")

    segs = rfm_seg.agg(F.array_sort(F.collect_set("segment")).alias("s"))
    want = F.array_sort(F.array(*[F.lit(s) for s in SEGMENTS]))
    seg_rows = segs.select(_row("four_segments", F.when(F.col("s") == want, 0).otherwise(1)).alias("c")).select("c.*")

    per_product = neighbors.groupBy("product").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("rank").alias("d"), F.min("rank").alias("lo"),
        F.max("rank").alias("hi"))
    gaps = per_product.agg(F.count(F.when(
        (F.col("n") > 5) | (F.col("d") != F.col("n")) | (F.col("lo") != 1) | (F.col("hi") != F.col("n")), 1)).alias("v"))
    rank_rows = gaps.select(_row("neighbor_ranks", F.col("v")).alias("c")).select("c.*")
    sim = neighbors.agg(F.count(F.when(~F.coalesce(F.col("similarity").between(0.0, 1.0), F.lit(False)), 1)).alias("v"))
    sim_rows = sim.select(_row("similarity_range", F.col("v")).alias("c")).select("c.*")

    out = reduce(DataFrame.unionByName, [led_rows, seg_rows, rank_rows, sim_rows])
    return out.withColumn("passed", F.col("violations") == 0)


def assert_contracts(checks: DataFrame) -> None:
    """Fail the build when any output contract fails."""
    failed = checks.where(~F.col("passed")).limit(100).collect()
    if failed:
        raise AssertionError("output contracts failed: " + ", ".join(
            f"{r['check']} ({r['violations']} violations)" for r in failed))


def _lead(df: DataFrame, order: list[Column], text: Column, name: str, title: str, action: str) -> DataFrame:
    top = (df.orderBy(*order) if order else df).limit(1)
    return top.select(F.lit(name).alias("analysis"), F.lit(title).alias("title"), text.alias("finding"),
                      F.lit(action).alias("business_action"))


def business_findings(results: dict[str, DataFrame]) -> DataFrame:
    """One written finding per analysis, built from the lead row of its result.

    ``results`` maps analysis names to their result DataFrames; analyses
    missing from it are skipped.  Every finding is a Spark expression over the
    analysis result, so no result row leaves the cluster.
    """
    def fmt(col: str, digits: int = 2) -> Column:
        return F.format_number(F.col(col).cast("double"), digits)

    specs = [
        ("kpi_summary", [], F.concat(F.lit("Net revenue is "), fmt("net"), F.lit(" over "), fmt("invoices", 0),
                                      F.lit(" invoices; returns take "), fmt("return_rate_pct"), F.lit("% of gross.")),
         "Headline health", "Track net revenue and the return rate weekly."),
        ("market_revenue", [F.col("revenue").desc(), F.col("country_clean")],
         F.concat(F.col("country_clean"), F.lit(" leads with "), fmt("revenue_share_pct"), F.lit("% of revenue.")),
         "Market concentration", "Protect the lead market and test growth in the next two."),
        ("monthly_revenue", [F.col("revenue").desc(), F.col("year_month")],
         F.concat(F.lit("Peak month is "), F.col("year_month"), F.lit(" with revenue "), fmt("revenue"), F.lit(".")),
         "Seasonality", "Plan stock and staff ahead of the peak month."),
        ("weekday_revenue", [F.col("revenue").desc(), F.col("weekday")],
         F.concat(F.col("weekday"), F.lit(" is the strongest day at "), fmt("revenue"), F.lit(".")),
         "Weekly rhythm", "Time campaigns for the strongest trading day."),
        ("hourly_revenue", [F.col("revenue").desc(), F.col("hour")],
         F.concat(F.lit("Hour "), F.col("hour").cast("string"), F.lit(" earns the most revenue.")),
         "Daily rhythm", "Staff support around the busiest hour."),
        ("top_products", [F.col("revenue").desc(), F.col("description_clean")],
         F.concat(F.col("description_clean"), F.lit(" is the top product with revenue "), fmt("revenue"), F.lit(".")),
         "Hero products", "Keep hero products in stock and visible."),
        ("product_returns", [F.col("return_value").desc(), F.col("description_clean")],
         F.concat(F.col("description_clean"), F.lit(" has the largest return value, "), fmt("return_value"), F.lit(".")),
         "Return hot spots", "Review quality and descriptions of the most returned products."),
        ("basket_value_bands", [F.col("orders").desc(), F.col("band")],
         F.concat(F.lit("Most orders fall in the "), F.col("band"), F.lit(" band.")),
         "Basket size", "Use bundles to lift baskets into the next band."),
        ("customer_revenue_concentration", [],
         F.concat(F.lit("The top fifth of identified customers earn "), fmt("top20_share_pct"), F.lit("% of their revenue.")),
         "Customer concentration", "Give key accounts dedicated care."),
        ("segment_portfolio", [F.col("value").desc(), F.col("segment")],
         F.concat(F.col("segment"), F.lit(" hold "), fmt("value_share_pct"), F.lit("% of customer value.")),
         "Segment value", "Match service levels to segment value."),
        ("at_risk_opportunity", [],
         F.concat(fmt("customers", 0), F.lit(" at-risk customers carry "), fmt("value_at_risk"), F.lit(" of past value.")),
         "Win-back pool", "Run a win-back offer for at-risk customers."),
        ("price_band_revenue", [F.col("revenue").desc(), F.col("price_band")],
         F.concat(F.col("price_band"), F.lit(" items earn "), fmt("revenue_share_pct"), F.lit("% of revenue.")),
         "Price mix", "Keep the range deep in the strongest price band."),
        ("issue_counts", [F.col("rows").desc(), F.col("issue")],
         F.concat(F.lit("Most common data issue: "), F.col("issue"), F.lit(" ("), fmt("rows", 0), F.lit(" rows).")),
         "Data quality", "Fix the most common issue at the source system."),
        ("product_velocity_value", [F.col("units_sold").desc(), F.col("description_clean")],
         F.concat(F.col("description_clean"), F.lit(" moves the most units, "), fmt("units_sold", 0), F.lit(", at "),
                  fmt("revenue_per_unit"), F.lit(" each.")),
         "Velocity and value", "Test small price steps on fast movers with low revenue per unit."),
        ("market_returns", [F.col("return_value").desc(), F.col("country_clean")],
         F.concat(F.col("country_clean"), F.lit(" returns goods worth "), fmt("return_value"), F.lit(", "),
                  fmt("return_rate_pct"), F.lit("% of its sales.")),
         "Market returns", "Look into delivery and product fit in that market."),
        ("new_vs_repeat_revenue", [F.col("year_month").desc()],
         F.concat(F.lit("In "), F.col("year_month"), F.lit(", returning customers brought "), fmt("repeat_revenue"),
                  F.lit(" and new ones "), fmt("new_revenue"), F.lit(".")),
         "New and repeat revenue", "Balance spending on acquisition and retention."),
        ("segment_profile", [F.col("avg_customer_value").desc(), F.col("segment")],
         F.concat(F.col("segment"), F.lit(" are worth "), fmt("avg_customer_value"), F.lit(" each over "),
                  fmt("avg_orders", 1), F.lit(" orders.")),
         "Segment behaviour", "Move the next segment towards the order habits of the best."),
        ("cadence_bands", [F.col("customers").desc(), F.col("band")],
         F.concat(F.lit("The most common purchase rhythm is "), F.col("band"), F.lit(" ("), fmt("customers", 0), F.lit(" customers).")),
         "Purchase rhythm", "Send reminders shortly before the next order is due."),
        ("cohort_retention", [(F.col("cohort_index") == 1).desc(), F.col("retention_pct").desc(), F.col("cohort_month")],
         F.concat(F.lit("Of the customers won in "), F.col("cohort_month"), F.lit(", "), fmt("retention_pct"),
                  F.lit("% were active "), F.col("cohort_index").cast("string"), F.lit(" month(s) later.")),
         "Cohort retention", "Find out what that cohort was offered and repeat it."),
        ("zero_price_lines", [],
         F.concat(fmt("lines", 0), F.lit(" lines over "), fmt("products", 0), F.lit(" products carry no price.")),
         "Free items", "Check whether free items are meant as such."),
        ("neighbor_listing", [F.col("similarity").desc(), F.col("product"), F.col("rank")],
         F.concat(F.col("recommended_product"), F.lit(" is the closest match for "), F.col("product"), F.lit(".")),
         "Cross-selling", "Show the closest matches next to each product."),
    ]
    parts = [_lead(results[name], order, text, name, title, action)
             for name, order, text, title, action in specs if name in results]
    return reduce(DataFrame.unionByName, parts)


def build_summary(input_rows: DataFrame, ledger: DataFrame, rfm: DataFrame, neighbors: DataFrame,
                  silhouette: float, selected_k: int = 4) -> DataFrame:
    n_in = input_rows.select(F.count(F.lit(1))).scalar()
    n_rfm = rfm.select(F.count(F.lit(1))).scalar()
    n_rec = neighbors.select(F.count_distinct("product")).scalar()
    return ledger.agg(F.count(F.lit(1)).alias("output_rows")).select(
        n_in.cast("bigint").alias("input_rows"), F.col("output_rows").cast("bigint"),
        n_rfm.cast("bigint").alias("customers"), n_rec.cast("bigint").alias("recommendation_products"),
        F.lit(selected_k).cast("int").alias("selected_k"), F.lit(float(silhouette)).alias("silhouette"))
