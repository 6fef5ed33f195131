"""Dashboard views: saved filters and the chart tables behind them.

A saved filter selects ledger rows by an inclusive purchase-date range, an
exact market list and a segment list (empty lists select everything).  Filters
are applied with an equi-join on the purchase date: each accepted filter is
expanded to the days of its range clipped to the data span, and the ledger is
first reduced to (date, market, segment) grain.  Filters whose start is after
their end are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import day_number
from tillroll.functions.money import MONEY, exact_ratio, ratio_double, rounded, zero
from tillroll.operators.ordered import first_n_per_group, global_rank
from tillroll.operators.reports import AT_RISK, MIN_CUSTOMERS, MIN_ORDERS, contending_lines, product_number
from tillroll.session import written

EXPORT_ROW_LIMIT = 100_000
PREVIEW_ROWS = 1_000
SAMPLE_ROWS = 3_500
SAMPLE_SEED = 42
HISTOGRAM_BINS_BASKET = 50
HISTOGRAM_BINS_CADENCE = 60
QUADRANT_TOP = 300

# Product roles by units and revenue against the medians of the top products.
ROLE_STAR, ROLE_TRAFFIC, ROLE_PREMIUM, ROLE_TAIL = "Scalable star", "Traffic driver", "Premium earner", "Long tail"

PREVIEW_COLUMNS = [
    "line_no", "invoice_no", "description_clean", "quantity", "unit_price", "invoice_ts", "customer_key",
    "country_clean", "status", "gross", "return_value", "net", "price_band", "year_month", "is_canonical",
    "is_merchandise", "ready", "rfm_eligible", "issue_count", "customer_segment",
]
EXPORT_COLUMNS = [
    "line_no", "invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price",
    "customer_id", "country", "customer_key", "description_clean", "country_clean", "invoice_ts", "gross",
    "customer_segment",
]


def _sum_money(col: str) -> Column:
    return F.coalesce(F.sum(col), zero()).cast(MONEY)


# ------------------------------------------------------------------ saved filters

def filter_ledger(ledger: DataFrame, start, end, markets: list[str] | None = None,
                  segments: list[str] | None = None) -> DataFrame:
    """Ledger rows of one dashboard filter: purchase date in [start, end], exact market and segment match.

    Empty lists mean all.  The date bound is written on ``invoice_ts`` as
    ``>= start`` and ``< end + 1 day`` so Parquet can skip row groups; rows
    without a date drop out.  A start after the end is rejected.
    """
    import datetime as dt

    start_d = start if isinstance(start, dt.date) else dt.date.fromisoformat(str(start))
    end_d = end if isinstance(end, dt.date) else dt.date.fromisoformat(str(end))
    if start_d > end_d:
        raise ValueError(f"filter start {start_d} is after its end {end_d}")
    out = ledger.where((F.col("invoice_ts") >= F.lit(start_d).cast("timestamp"))
                       & (F.col("invoice_ts") < F.lit(end_d + dt.timedelta(days=1)).cast("timestamp")))
    if markets:
        out = out.where(F.col("country_clean").isin(list(markets)))
    if segments:
        out = out.where(F.col("customer_segment").isin(list(segments)))
    return out


def accepted_views(views: DataFrame) -> DataFrame:
    return views.where(F.col("start_date") <= F.col("end_date"))


def rejected_views(views: DataFrame) -> DataFrame:
    """Filters that cannot select anything because their start is after their end."""
    return views.where(F.col("start_date") > F.col("end_date")).select("view_id", "start_date", "end_date")


def view_days(views: DataFrame, ledger: DataFrame) -> DataFrame:
    """(view_id, purchase_date, markets, segments) for each day of each accepted view inside the data span."""
    span = ledger.where(F.col("purchase_date").isNotNull())
    lo = span.select(F.min("purchase_date")).scalar()
    hi = span.select(F.max("purchase_date")).scalar()
    v = accepted_views(views).select(
        "view_id", "markets", "segments",
        F.greatest(F.col("start_date"), lo).alias("_s"), F.least(F.col("end_date"), hi).alias("_e"))
    v = v.where(F.col("_s") <= F.col("_e"))
    return v.select("view_id", "markets", "segments",
                    F.explode(F.sequence(F.col("_s"), F.col("_e"))).alias("purchase_date"))


def _in_view() -> Column:
    markets = (F.size("markets") == 0) | F.array_contains("markets", F.col("country_clean"))
    segments = (F.size("segments") == 0) | F.array_contains("segments", F.col("customer_segment"))
    return F.coalesce(markets & segments, F.lit(False))


def _per_view(days: DataFrame, grain: DataFrame) -> DataFrame:
    return days.join(grain, "purchase_date").where(_in_view())


def view_kpis(views: DataFrame, ledger: DataFrame) -> DataFrame:
    dated = ledger.where(F.col("purchase_date").isNotNull())
    keys = ["purchase_date", "country_clean", "customer_segment"]
    money = dated.groupBy(*keys).agg(_sum_money("gross").alias("g"), _sum_money("return_value").alias("r"),
                                     _sum_money("net").alias("n"))
    orders = (dated.where(F.col("ready") & F.col("invoice_no").isNotNull())
              .select(*keys, "invoice_no").distinct())
    custs = (dated.where(F.col("ready") & F.col("customer_id").isNotNull())
             .select(*keys, "customer_key").distinct())
    days = view_days(views, ledger)
    m = _per_view(days, money).groupBy("view_id").agg(
        _sum_money("g").alias("g"), _sum_money("r").alias("r"), _sum_money("n").alias("n"))
    o = _per_view(days, orders).groupBy("view_id").agg(F.count_distinct("invoice_no").alias("orders"))
    c = _per_view(days, custs).groupBy("view_id").agg(F.count_distinct("customer_key").alias("custs"))
    out = (accepted_views(views).select("view_id")
           .join(m, "view_id", "left").join(o, "view_id", "left").join(c, "view_id", "left"))
    g = F.coalesce(F.col("g"), zero())
    orders_n = F.coalesce(F.col("orders"), F.lit(0))
    return out.select(
        "view_id", rounded(g).alias("gross"),
        rounded(F.coalesce(F.col("r"), zero())).alias("return_value"),
        rounded(F.coalesce(F.col("n"), zero())).alias("net"),
        orders_n.cast("bigint").alias("orders"),
        F.coalesce(F.col("custs"), F.lit(0)).cast("bigint").alias("identified_customers"),
        exact_ratio(g, orders_n, zero_as=F.lit(0).cast("decimal(38,2)")).alias("average_order_value"),
        exact_ratio(F.coalesce(F.col("r"), zero()), g, factor=100).alias("return_rate_pct"))


def view_monthly_trend(views: DataFrame, ledger: DataFrame) -> DataFrame:
    dated = ledger.where(F.col("purchase_date").isNotNull())
    keys = ["purchase_date", "country_clean", "customer_segment"]
    money = dated.groupBy(*keys).agg(_sum_money("gross").alias("g"), _sum_money("return_value").alias("r"),
                                     _sum_money("net").alias("n"))
    invoices = dated.where(F.col("invoice_no").isNotNull()).select(*keys, "invoice_no").distinct()
    days = view_days(views, ledger).withColumn("year_month", F.date_format("purchase_date", "yyyy-MM"))
    m = _per_view(days, money).groupBy("view_id", "year_month").agg(
        _sum_money("g").alias("g"), _sum_money("r").alias("r"), _sum_money("n").alias("n"))
    i = _per_view(days, invoices).groupBy("view_id", "year_month").agg(
        F.count_distinct("invoice_no").alias("invoices"))
    out = m.join(i, ["view_id", "year_month"], "left")
    peak = Window.partitionBy("view_id").orderBy(F.col("g").desc(), F.col("year_month").asc())
    return out.select(
        "view_id", "year_month", rounded(F.col("g")).alias("gross"), rounded(F.col("r")).alias("return_value"),
        rounded(F.col("n")).alias("net"), F.coalesce(F.col("invoices"), F.lit(0)).cast("bigint").alias("invoices"),
        (F.row_number().over(peak) == 1).alias("is_peak"))


def market_segment_share(views: DataFrame, rfm_seg: DataFrame) -> DataFrame:
    """Per accepted view and segment: customers and value among customers of the view's markets."""
    by_market = rfm_seg.groupBy("country", "segment").agg(
        F.count(F.lit(1)).alias("customers"), _sum_money("monetary_value").alias("v"))
    all_markets = rfm_seg.select(F.collect_set("country")).scalar()
    v = accepted_views(views).select(
        "view_id", F.explode(F.when(F.size("markets") == 0, all_markets)
                             .otherwise(F.array_distinct("markets"))).alias("country"))
    agg = v.join(by_market, "country").groupBy("view_id", "segment").agg(
        F.sum("customers").alias("customers"), _sum_money("v").alias("v"))
    total = F.sum("v").over(Window.partitionBy("view_id"))
    return agg.select("view_id", "segment", F.col("customers").cast("bigint"), rounded(F.col("v")).alias("value"),
                      exact_ratio(F.col("v"), total, factor=100).alias("value_share_pct"))


def rows_of_days(days: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` of every view, given its ``view_days`` (a row appears once per view that selects it).

    Every task gets the days of all views, so that the rows stay in place.
    """
    return rows.join(F.broadcast(days), "purchase_date").where(_in_view()).drop("markets", "segments")


def filtered_export(views: DataFrame, ledger: DataFrame, limit: int = EXPORT_ROW_LIMIT) -> DataFrame:
    """Rows of each accepted view with its ``limit`` smallest line numbers.

    The selection runs on a narrow projection (line number, date, market,
    segment); only the kept lines are joined back to the full-width ledger.
    """
    narrow = ledger.select("line_no", "purchase_date", "country_clean", "customer_segment")
    selected = view_days(views, ledger).join(narrow, "purchase_date").where(_in_view()).select("view_id", "line_no")
    kept = first_n_per_group(selected, ["view_id"], "line_no", limit)
    return kept.join(ledger.select(*EXPORT_COLUMNS), "line_no").select("view_id", *EXPORT_COLUMNS)


# ------------------------------------------------------------------ unfiltered chart tables

def market_map_revenue(ledger: DataFrame, market_codes: DataFrame, n: int = 20) -> DataFrame:
    agg = ledger.groupBy("country_clean").agg(
        _sum_money("gross").alias("g"), _sum_money("return_value").alias("r"),
        F.count_distinct("invoice_no").alias("invoices"))
    agg = agg.withColumn("share", exact_ratio(F.col("g"), F.sum("g").over(Window.partitionBy()), factor=100))
    top = agg.orderBy(F.col("g").desc(), F.col("country_clean").asc()).limit(n)
    codes = market_codes.select(F.col("market").alias("country_clean"), "iso3")
    return top.join(codes, "country_clean", "left").select(
        "country_clean", rounded(F.col("g")).alias("revenue"), rounded(F.col("r")).alias("return_value"),
        F.col("invoices").cast("bigint"), F.col("share").alias("revenue_share_pct"), "iso3")


def weekday_profile(ledger: DataFrame) -> DataFrame:
    agg = ledger.where(F.col("invoice_ts").isNotNull()).groupBy("weekday").agg(
        F.first(day_number(F.col("invoice_ts"))).alias("day_number"),
        _sum_money("gross").alias("g"), F.count_distinct("invoice_no").alias("invoices"))
    lead = Window.orderBy(F.col("g").desc(), F.col("day_number").asc())
    return agg.select("weekday", F.col("day_number").cast("int"), rounded(F.col("g")).alias("revenue"),
                      F.col("invoices").cast("bigint"), (F.row_number().over(lead) == 1).alias("is_lead"))


def weekday_hour_heatmap(ledger: DataFrame) -> DataFrame:
    """All 168 (weekday, hour) cells; the spine is generated, the figures come from the ledger."""
    spark = ledger.sparkSession
    agg = ledger.where(F.col("invoice_ts").isNotNull()).groupBy(
        day_number(F.col("invoice_ts")).alias("day_number"), F.col("hour")).agg(
        _sum_money("gross").alias("g"), F.count_distinct("invoice_no").alias("invoices"))
    spine = spark.range(7 * 24).select((F.floor(F.col("id") / 24) + 1).cast("int").alias("day_number"),
                                       (F.col("id") % 24).cast("int").alias("hour"))
    # Day names for day numbers 1..7 (Monday first): a fixed calendar lookup.
    names = F.element_at(F.array(*[F.lit(d) for d in ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
                                                       "Saturday", "Sunday"]]), F.col("day_number"))
    grid = spine.join(agg, ["day_number", "hour"], "left").select(
        "day_number", "hour", names.alias("weekday"), F.coalesce(F.col("g"), zero()).alias("g"),
        F.coalesce(F.col("invoices"), F.lit(0)).cast("bigint").alias("invoices"))
    rank = Window.orderBy(F.col("g").desc(), F.col("day_number").asc(), F.col("hour").asc())
    return grid.select("day_number", "hour", "weekday", rounded(F.col("g")).alias("revenue"), "invoices",
                       F.row_number().over(rank).cast("int").alias("rank_in_grid"))


def _ready_products(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("ready") & F.col("is_merchandise")).groupBy("description_clean").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"), _sum_money("gross").alias("g"),
        F.count_distinct("invoice_no").alias("orders"), F.count_distinct("customer_key").alias("customers"))


def ready_top_products(ledger: DataFrame, n: int = 20) -> DataFrame:
    p = _ready_products(contending_lines(ledger.where("ready and is_merchandise"), n)).where(
        (F.col("orders") >= MIN_ORDERS) & (F.col("customers") >= MIN_CUSTOMERS))
    top = p.orderBy(F.col("g").desc(), F.col("description_clean").asc()).limit(n)
    return top.select("description_clean", "units_sold", rounded(F.col("g")).alias("revenue"),
                      F.col("orders").cast("bigint"), F.col("customers").cast("bigint"))


def product_quadrants(ledger: DataFrame, n: int = QUADRANT_TOP) -> DataFrame:
    p = _ready_products(ledger).where((F.col("units_sold") >= 20) & (F.col("customers") >= 5))
    top = p.orderBy(F.col("g").desc(), F.col("description_clean").asc()).limit(n)
    everyone = Window.partitionBy()
    ordered_u = Window.orderBy("units_sold")
    ordered_g = Window.orderBy("g")
    ranked = (top.withColumn("_n", F.count(F.lit(1)).over(everyone))
              .withColumn("_ru", F.row_number().over(ordered_u))
              .withColumn("_rg", F.row_number().over(ordered_g)))
    lo_i = F.floor((F.col("_n") + 1) / 2)
    hi_i = F.ceil((F.col("_n") + 1) / 2)
    mid_u = (F.sum(F.when((F.col("_ru") == lo_i) | (F.col("_ru") == hi_i), F.col("units_sold").cast("decimal(38,4)"))
                   .otherwise(None)).over(everyone)
             / F.when(lo_i == hi_i, 1).otherwise(2))
    # the sum above counts the middle value once when n is odd
    mid_g = (F.sum(F.when((F.col("_rg") == lo_i) | (F.col("_rg") == hi_i), F.col("g")).otherwise(None)).over(everyone)
             / F.when(lo_i == hi_i, 1).otherwise(2))
    ranked = ranked.withColumn("_mu", mid_u).withColumn("_mg", mid_g)
    units_hi = F.col("units_sold") >= F.col("_mu")
    rev_hi = F.col("g") >= F.col("_mg")
    role = (F.when(units_hi & rev_hi, ROLE_STAR).when(units_hi, ROLE_TRAFFIC)
            .when(rev_hi, ROLE_PREMIUM).otherwise(ROLE_TAIL))
    return ranked.select("description_clean", "units_sold", rounded(F.col("g")).alias("revenue"),
                         F.col("customers").cast("bigint"), role.alias("role"))


def exact_quantiles(values: DataFrame, col: str, probs: list[float]) -> DataFrame:
    """One row with q<i> = linear-interpolated quantile at 1 + p (n - 1) of ascending ``col``.

    Rows are counted per distinct value first, so a value that very many rows share is one row of the
    distributed ``global_rank``; only the few needed positions are picked out by a global aggregate.
    """
    counts = values.groupBy(F.col(col).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    ranked = global_rank(counts, [F.col("_v").asc()], value_col="_n", running_col="_to")
    n = values.select(F.count(F.lit(1))).scalar()
    picks = []
    for i, p in enumerate(probs):
        pos = F.lit(1.0) + F.lit(p) * (n - 1)
        for name, at in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            here = (F.col("_to") - F.col("_n") < at) & (at <= F.col("_to"))
            picks.append(F.max(F.when(here, F.col("_v"))).alias(f"{name}{i}"))
        picks.append(F.first(pos - F.floor(pos)).alias(f"fr{i}"))
    return ranked.agg(*picks).select(*[
        (F.col(f"lo{i}") + (F.col(f"hi{i}") - F.col(f"lo{i}")) * F.col(f"fr{i}")).alias(f"q{i}") for i in range(len(probs))])


BASKET_PROBS = [0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


BASKET_MEASURES = ("value", "units", "products")


def invoice_baskets(ledger: DataFrame, measures: tuple[str, ...] = BASKET_MEASURES) -> DataFrame:
    """Ready lines per invoice (a null invoice_no is one basket): value, units and distinct products, or those asked for.

    Stored, as every measure reads the baskets several times.  Tasks put the products of an invoice together
    before the shuffle, as its lines are mostly neighbours.
    """
    ready = ledger.where(F.col("ready"))
    measure = {"value": lambda: F.sum("gross"), "units": lambda: F.sum("quantity"),
               "products": lambda: F.size(F.collect_set(product_number(ready)))}
    return written(ready.groupBy("invoice_no").agg(*(measure[m]().cast("double").alias(m) for m in measures)))


def basket_distribution(ledger: DataFrame) -> DataFrame:
    baskets = invoice_baskets(ledger)
    out = None
    names = ["p25", "p50", "p75", "p90", "p95", "p99"]
    for measure in BASKET_MEASURES:
        v = F.col(measure)
        whole = baskets.select(F.struct(
            F.count(F.lit(1)).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"), F.max(v).alias("max"))).scalar()
        row = exact_quantiles(baskets, measure, BASKET_PROBS).withColumn("whole", whole).select(
            F.lit(measure).alias("measure"), F.col("whole.count").cast("bigint").alias("count"),
            *[F.round(F.col(f"whole.{c}"), 2).alias(c) for c in ["mean", "std", "min"]],
            *[F.round(F.col(f"q{i}"), 2).alias(nm) for i, nm in enumerate(names)],
            F.round(F.col("whole.max"), 2).alias("max"))
        out = row if out is None else out.unionByName(row)
    return out


def basket_value_histogram(ledger: DataFrame, bins: int = HISTOGRAM_BINS_BASKET) -> DataFrame:
    baskets = invoice_baskets(ledger, ("value",))
    p99 = exact_quantiles(baskets, "value", [0.99]).select("q0").scalar()
    lo = baskets.select(F.min("value")).scalar()
    width = (p99 - lo) / F.lit(float(bins))
    inside = baskets.where(F.col("value") <= p99)
    b = F.when(width > 0, F.least(F.floor((F.col("value") - lo) / width), F.lit(bins - 1))).otherwise(0)
    counts = inside.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("baskets"))
    spine = ledger.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return spine.join(counts, "bin", "left").select(
        "bin", (lo + F.col("bin") * width).alias("lower"), (lo + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce(F.col("baskets"), F.lit(0)).cast("bigint").alias("baskets"))


def customer_pareto(ledger: DataFrame) -> DataFrame:
    per = (ledger.where(F.col("ready") & F.col("customer_id").isNotNull())
           .groupBy("customer_key").agg(_sum_money("gross").alias("revenue")))
    ranked = global_rank(per, [F.col("revenue").desc(), F.col("customer_key").asc()], value_col="revenue",
                         rank_col="customer_rank", running_col="running")
    n = per.select(F.count(F.lit(1))).scalar()
    total = per.select(F.sum("revenue")).scalar()
    return ranked.select(
        "customer_key", F.col("revenue").cast(MONEY), F.col("customer_rank").cast("bigint"),
        ratio_double(F.col("customer_rank"), n, 100.0).alias("cumulative_customer_pct"),
        ratio_double(F.col("running"), total, 100.0).alias("cumulative_revenue_pct"))


def segment_radar(rfm_seg: DataFrame) -> DataFrame:
    metrics = [("recency", "recency_days"), ("frequency", "frequency_orders"), ("monetary", "monetary_value"),
               ("order_value", "average_order_value"), ("cadence", "cadence_days")]
    means = rfm_seg.groupBy("segment").agg(*[
        F.round(F.avg(F.col(src).cast("double")), 2).alias(name) for name, src in metrics])
    everyone = Window.partitionBy()
    out = means
    for name, _ in metrics:
        filled = F.coalesce(F.col(name), F.median(name).over(everyone))
        out = out.withColumn(f"_f_{name}", filled)
    for name, _ in metrics:
        f = F.col(f"_f_{name}")
        lo, hi = F.min(f).over(everyone), F.max(f).over(everyone)
        rng = F.when(hi - lo == 0, F.lit(1.0)).otherwise(hi - lo)
        norm = (f - lo) / rng
        if name == "recency":
            norm = F.lit(1.0) - norm
        out = out.withColumn(f"n_{name}", norm.cast("double"))
    return out.select("segment", *[F.col(n).cast("double") for n, _ in metrics],
                      *[f"n_{n}" for n, _ in metrics])


def top_at_risk_customers(rfm_seg: DataFrame, n: int = 30) -> DataFrame:
    return (rfm_seg.where(F.col("segment") == AT_RISK)
            .orderBy(F.col("monetary_value").desc(), F.col("customer_key").asc()).limit(n)
            .select("customer_key", "country", "recency_days", "frequency_orders", "monetary_value",
                    "average_order_value"))


def cadence_histogram(rfm_seg: DataFrame, bins: int = HISTOGRAM_BINS_CADENCE) -> DataFrame:
    c = rfm_seg.where(F.col("cadence_days").isNotNull())
    lo = c.select(F.min("cadence_days")).scalar()
    hi = c.select(F.max("cadence_days")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(width > 0, F.least(F.floor((F.col("cadence_days") - lo) / width), F.lit(bins - 1))).otherwise(0)
    agg = c.groupBy("segment", b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("customers"))
    return agg.select("segment", "bin", (lo + F.col("bin") * width).alias("lower"),
                      (lo + (F.col("bin") + 1) * width).alias("upper"), F.col("customers").cast("bigint"))


def price_band_orders(ledger: DataFrame) -> DataFrame:
    agg = ledger.where(F.col("price_band").isNotNull()).groupBy("price_band").agg(
        F.coalesce(F.sum(F.when(F.col("ready"), F.col("quantity"))), F.lit(0)).cast("bigint").alias("units"),
        _sum_money("gross").alias("g"), F.count_distinct("invoice_no").alias("invoices"))
    lead = Window.orderBy(F.col("g").desc(), F.col("price_band").asc())
    return agg.select("price_band", "units", rounded(F.col("g")).alias("revenue"),
                      F.col("invoices").cast("bigint"), (F.row_number().over(lead) == 1).alias("is_lead"))


def zero_price_products(ledger: DataFrame, n: int = 25) -> DataFrame:
    z = ledger.where(F.coalesce(F.col("unit_price") == 0, F.lit(False)))
    agg = z.groupBy("description_clean").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.count_distinct("invoice_no").cast("bigint").alias("invoices"))
    return agg.orderBy(F.col("lines").desc(), F.col("description_clean").asc()).limit(n)


def filter_facets(ledger: DataFrame) -> DataFrame:
    dated = ledger.where(F.col("purchase_date").isNotNull())
    span = dated.agg(F.date_format(F.min("purchase_date"), "yyyy-MM-dd").alias("date_min"),
                     F.date_format(F.max("purchase_date"), "yyyy-MM-dd").alias("date_max"))
    dates = span.select(F.explode(F.array(
        F.struct(F.lit("date_min").alias("facet"), F.col("date_min").alias("value")),
        F.struct(F.lit("date_max").alias("facet"), F.col("date_max").alias("value")))).alias("f")).select("f.*")
    dates = dates.where(F.col("value").isNotNull())
    markets = ledger.select(F.lit("market").alias("facet"), F.col("country_clean").alias("value")).distinct()
    segments = ledger.select(F.lit("segment").alias("facet"), F.col("customer_segment").alias("value")).distinct()
    return dates.unionByName(markets).unionByName(segments)


def ledger_preview(ledger: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    return ledger.orderBy("line_no").limit(n).select(*PREVIEW_COLUMNS)


RAW_PREVIEW_ROWS = 250


def raw_preview(raw: DataFrame, n: int = RAW_PREVIEW_ROWS) -> DataFrame:
    """The first rows of the raw export in file order, source columns only."""
    return raw.orderBy("line_no").limit(n)


def rfm_sample(rfm_seg: DataFrame, n: int = SAMPLE_ROWS, seed: int = SAMPLE_SEED) -> DataFrame:
    """Up to ``n`` customers chosen by a seeded hash of the key: the same subset on any partitioning."""
    key = F.xxhash64(F.col("customer_key"), F.lit(seed))
    return (rfm_seg.orderBy(key, F.col("customer_key")).limit(n)
            .select("customer_key", "recency_days", "frequency_orders", "monetary_value", "segment"))
