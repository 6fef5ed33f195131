"""The named analysis catalogue over the enriched ledger and the customer table.

Conventions shared by every report: money sums are exact decimals rounded half
away from zero to 2 places at the end; ratios use the unrounded sums; "orders"
counts distinct non-null invoices over analysis-ready lines.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_index
from tillroll.functions.money import MONEY, exact_ratio, rounded, zero
from tillroll.operators.ordered import global_rank
from tillroll.session import written

AT_RISK = "At Risk"

# Basket-value bands: (exclusive upper bound, label); at or above the last bound is the top band.
BASKET_BANDS = [(25, "Under £25"), (75, "£25-£75"), (150, "£75-£150"), (500, "£150-£500")]
BASKET_BAND_TOP = "£500+"

# Purchase-cadence bands in days, closed on the right; no cadence is a single purchase.
CADENCE_BANDS = [(7, "Weekly"), (30, "Monthly"), (90, "Quarterly")]
CADENCE_BAND_TOP = "Long cycle"
CADENCE_SINGLE = "Single purchase"

COHORT_MAX_INDEX = 12


def _sum_money(col: str) -> Column:
    return F.coalesce(F.sum(col), zero()).cast(MONEY)


def _ready_orders() -> Column:
    return F.count_distinct(F.when(F.col("ready"), F.col("invoice_no")))


def _ready_customers() -> Column:
    return F.count_distinct(F.when(F.col("ready"), F.col("customer_key")))


def _ready_units() -> Column:
    return F.coalesce(F.sum(F.when(F.col("ready"), F.col("quantity")).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def _share_of_total(col: str, factor: int = 100) -> Column:
    """col / sum(col) over a small aggregated result (one row per market, band, ...)."""
    return exact_ratio(F.col(col), F.sum(col).over(Window.partitionBy()), factor=factor)


def kpi_summary(ledger: DataFrame) -> DataFrame:
    agg = ledger.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct(F.when(F.col("customer_id").isNotNull(), F.col("customer_key"))).alias("identified_customers"),
        _sum_money("gross").alias("g"), _sum_money("return_value").alias("r"), _sum_money("net").alias("n"),
        _ready_orders().alias("orders"),
    )
    return agg.select(
        F.col("rows").cast("bigint"), F.col("invoices").cast("bigint"),
        F.col("identified_customers").cast("bigint"),
        rounded(F.col("g")).alias("gross"), rounded(F.col("r")).alias("return_value"),
        rounded(F.col("n")).alias("net"),
        exact_ratio(F.col("g"), F.col("orders")).alias("average_order_value"),
        exact_ratio(F.col("r"), F.col("g"), factor=100).alias("return_rate_pct"),
    )


def market_revenue(ledger: DataFrame) -> DataFrame:
    agg = ledger.groupBy("country_clean").agg(
        _ready_orders().alias("orders"), _ready_customers().alias("customers"),
        _sum_money("gross").alias("g"), _sum_money("return_value").alias("r"))
    return agg.select(
        "country_clean", F.col("orders").cast("bigint"), F.col("customers").cast("bigint"),
        rounded(F.col("g")).alias("revenue"), rounded(F.col("r")).alias("return_value"),
        _share_of_total("g").alias("revenue_share_pct"))


def monthly_revenue(ledger: DataFrame) -> DataFrame:
    agg = ledger.where(F.col("year_month").isNotNull()).groupBy("year_month").agg(
        _ready_orders().alias("orders"), _sum_money("gross").alias("g"),
        _sum_money("return_value").alias("r"), _sum_money("net").alias("n"))
    return agg.select("year_month", F.col("orders").cast("bigint"), rounded(F.col("g")).alias("revenue"),
                      rounded(F.col("r")).alias("return_value"), rounded(F.col("n")).alias("net"))


def weekday_revenue(ledger: DataFrame) -> DataFrame:
    agg = ledger.where(F.col("weekday").isNotNull()).groupBy("weekday").agg(
        _ready_orders().alias("orders"), _sum_money("gross").alias("g"))
    return agg.select("weekday", F.col("orders").cast("bigint"), rounded(F.col("g")).alias("revenue"),
                      exact_ratio(F.col("g"), F.col("orders")).alias("average_order_value"))


def hourly_revenue(ledger: DataFrame) -> DataFrame:
    agg = ledger.where(F.col("hour").isNotNull()).groupBy("hour").agg(
        _ready_orders().alias("orders"), _sum_money("gross").alias("g"))
    return agg.select(F.col("hour").cast("int"), F.col("orders").cast("bigint"), rounded(F.col("g")).alias("revenue"),
                      exact_ratio(F.col("g"), F.col("orders")).alias("revenue_per_order"))


def _merchandise_products(ledger: DataFrame) -> DataFrame:
    m = ledger.where(F.col("is_merchandise"))
    return m.groupBy("description_clean").agg(
        _ready_units().alias("units_sold"), _ready_orders().alias("orders"),
        _ready_customers().alias("customers"), _sum_money("gross").alias("g"),
        _sum_money("return_value").alias("r"),
        F.count_distinct(F.when(F.col("return_value") > 0, F.col("invoice_no"))).alias("return_invoices"))


def _top(df: DataFrame, value: str, n: int, key: str = "description_clean") -> DataFrame:
    return df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(n)


MIN_ORDERS, MIN_CUSTOMERS = 10, 5


def filled_bits(key: str) -> Column:
    """How many of 64 bits the ``key`` values of ready lines set: there are at least as many values."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(key), F.lit(64)).cast("int"))
    return F.bit_count(F.bit_or(F.when(F.col("ready") & F.col(key).isNotNull(), bit)))


def contending_lines(lines: DataFrame, n: int) -> DataFrame:
    """Lines of the products that can be among the ``n`` with the most revenue, given enough orders and customers.

    Counting distinct invoices and customers shuffles every line, so it has to be left to few products.  Each
    invoice and customer sets one of 64 bits of its product: a product has at least as many as it has bits.  Products
    that earn less than ``n`` others which surely qualify are out; all others stay, whatever their bits say.
    """
    sums = lines.groupBy("description_clean").agg(
        _sum_money("gross").alias("g"), _ready_units().alias("units"),
        filled_bits("invoice_no").alias("orders"), filled_bits("customer_key").alias("customers"))
    sums = written(sums)
    sure = sums.where((F.col("units") > 0) & (F.col("orders") >= MIN_ORDERS) & (F.col("customers") >= MIN_CUSTOMERS))
    least = sure.orderBy(F.desc("g")).limit(n).agg(F.when(F.count(F.lit(1)) == n, F.min("g"))).first()[0]
    names = sums if least is None else sums.where(F.col("g") >= F.lit(least))
    return lines.join(written(names.select("description_clean")), "description_clean", "left_semi")


def top_products(ledger: DataFrame, n: int = 25) -> DataFrame:
    p = _merchandise_products(contending_lines(ledger.where("is_merchandise"), n)).where(
        (F.col("units_sold") > 0) & (F.col("orders") >= MIN_ORDERS) & (F.col("customers") >= MIN_CUSTOMERS))
    return _top(p, "g", n).select(
        "description_clean", "units_sold", F.col("orders").cast("bigint"), F.col("customers").cast("bigint"),
        rounded(F.col("g")).alias("revenue"))


def product_velocity_value(ledger: DataFrame, n: int = 200) -> DataFrame:
    p = _merchandise_products(ledger).where((F.col("units_sold") >= 20) & (F.col("customers") >= 5))
    return _top(p, "g", n).select(
        "description_clean", "units_sold", rounded(F.col("g")).alias("revenue"),
        F.col("customers").cast("bigint"),
        exact_ratio(F.col("g"), F.col("units_sold")).alias("revenue_per_unit"))


def _returns_columns(key: str) -> list[Column]:
    return [key, rounded(F.col("g")).alias("gross"), rounded(F.col("r")).alias("return_value"),
            exact_ratio(F.col("r"), F.col("g"), factor=100).alias("return_rate_pct"),
            F.col("return_invoices").cast("bigint")]


def product_returns(ledger: DataFrame, n: int = 30) -> DataFrame:
    p = _merchandise_products(ledger).where((F.col("g") >= 1000) & (F.col("r") > 0))
    return _top(p, "r", n).select(*_returns_columns("description_clean"))


def market_returns(ledger: DataFrame) -> DataFrame:
    agg = ledger.groupBy("country_clean").agg(
        _sum_money("gross").alias("g"), _sum_money("return_value").alias("r"),
        F.count_distinct(F.when(F.col("return_value") > 0, F.col("invoice_no"))).alias("return_invoices"))
    return agg.where(F.col("g") >= 5000).select(*_returns_columns("country_clean"))


def _band(value: Column, bands: list[tuple[float, str]], top: str, closed_right: bool) -> Column:
    expr = None
    for bound, label in bands:
        cond = value <= bound if closed_right else value < bound
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(top)


def product_number(lines: DataFrame) -> Column:
    """A number for each product name of ``lines``, for sets that would be large with names; no two names share one.

    Short hashes are tried first, and another one whenever two names clash.
    """
    names = written(lines.select("description_clean").distinct())
    for salt in count():
        number = (F.hash if salt < 4 else F.xxhash64)(F.lit(salt), F.col("description_clean"))
        if names.select(F.count("description_clean") == F.count_distinct(F.when(F.col("description_clean").isNotNull(), number))).first()[0]:
            return F.when(F.col("description_clean").isNotNull(), number)


def basket_value_bands(ledger: DataFrame) -> DataFrame:
    """Baskets by value.  Tasks put the products of a basket together before the shuffle, as its lines are mostly neighbours."""
    baskets = ledger.groupBy("invoice_no", "customer_key").agg(
        _ready_units().alias("units"), _sum_money("gross").alias("value"),
        F.size(F.collect_set(F.when(F.col("ready"), product_number(ledger)))).alias("products"))
    baskets = baskets.where(F.col("value") > 0).withColumn(
        "band", _band(F.col("value"), BASKET_BANDS, BASKET_BAND_TOP, closed_right=False))
    agg = baskets.groupBy("band").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("value").alias("v"),
        F.sum("units").alias("u"), F.sum("products").alias("p"))
    return agg.select("band", F.col("orders").cast("bigint"),
                      exact_ratio(F.col("v"), F.col("orders")).alias("average_basket_value"),
                      exact_ratio(F.col("u"), F.col("orders")).alias("average_units"),
                      exact_ratio(F.col("p"), F.col("orders")).alias("average_distinct_products"))


def _identified_revenue(ledger: DataFrame, ready_only: bool) -> DataFrame:
    rows = ledger.where(F.col("customer_id").isNotNull())
    if ready_only:
        rows = rows.where(F.col("ready"))
    return rows.groupBy("customer_key").agg(_sum_money("gross").alias("revenue"))


def customer_revenue_concentration(ledger: DataFrame, top_share: float = 0.2) -> DataFrame:
    """Share of revenue earned by the top floor(0.2 n) identified customers.

    The ranking is the distributed ``global_rank`` (range partitions plus
    per-partition offsets); n is a scalar subquery.
    """
    per = _identified_revenue(ledger, ready_only=False)
    ranked = global_rank(per, [F.col("revenue").desc(), F.col("customer_key").asc()], rank_col="rank")
    n = per.select(F.count(F.lit(1))).scalar()
    k = F.floor(n * F.lit(top_share))
    agg = ranked.agg(F.sum(F.when(F.col("rank") <= k, F.col("revenue"))).alias("top"),
                     _sum_money("revenue").alias("total"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        exact_ratio(F.coalesce(F.col("top"), zero()), F.col("total"), factor=100).alias("top20_share_pct"),
        F.col("n").cast("bigint").alias("identified_customers"),
        rounded(F.col("total")).alias("identified_revenue"))


def customer_months(ledger: DataFrame) -> DataFrame:
    """(customer_key, year_month, revenue, first_month) over ready, identified lines.

    Lines are first combined per customer and month, so the per-customer window
    sees at most one row per month even for the largest customer.
    """
    cm = (ledger.where(F.col("ready") & F.col("customer_id").isNotNull() & F.col("year_month").isNotNull())
          .groupBy("customer_key", "year_month").agg(_sum_money("gross").alias("revenue")))
    return cm.withColumn("first_month", F.min("year_month").over(Window.partitionBy("customer_key")))


def new_vs_repeat_revenue(ledger: DataFrame) -> DataFrame:
    cm = customer_months(ledger)
    is_new = F.col("year_month") == F.col("first_month")
    is_rep = F.col("year_month") > F.col("first_month")
    agg = cm.groupBy("year_month").agg(
        F.coalesce(F.sum(F.when(is_new, F.col("revenue"))), zero()).alias("nr"),
        F.coalesce(F.sum(F.when(is_rep, F.col("revenue"))), zero()).alias("rr"),
        F.count(F.when(is_new, 1)).alias("new_customers"),
        F.count(F.when(is_rep, 1)).alias("repeat_customers"))
    return agg.select("year_month", rounded(F.col("nr")).alias("new_revenue"),
                      rounded(F.col("rr")).alias("repeat_revenue"),
                      F.col("new_customers").cast("bigint"), F.col("repeat_customers").cast("bigint"))


def new_repeat_long(ledger: DataFrame) -> DataFrame:
    cm = customer_months(ledger).withColumn(
        "buyer_type", F.when(F.col("year_month") == F.col("first_month"), "New").otherwise("Repeat"))
    agg = cm.groupBy("year_month", "buyer_type").agg(
        _sum_money("revenue").alias("r"), F.count(F.lit(1)).alias("customers"))
    return agg.select("year_month", "buyer_type", rounded(F.col("r")).alias("revenue"),
                      F.col("customers").cast("bigint"))


def cohort_activity(ledger: DataFrame) -> DataFrame:
    """(cohort_month, cohort_index, active_customers, cohort_size) for every index with activity."""
    cm = customer_months(ledger).withColumnRenamed("first_month", "cohort_month")
    cm = cm.withColumn("cohort_index", (month_index(F.col("year_month")) - month_index(F.col("cohort_month"))).cast("int"))
    act = cm.groupBy("cohort_month", "cohort_index").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.sum(F.when(F.col("cohort_index") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return act.withColumn("cohort_size", size)


def cohort_retention(ledger: DataFrame, max_index: int = COHORT_MAX_INDEX) -> DataFrame:
    act = cohort_activity(ledger).where(F.col("cohort_index").between(0, max_index))
    return act.select("cohort_month", "cohort_index", F.col("active_customers").cast("bigint"),
                      F.col("cohort_size").cast("bigint"),
                      exact_ratio(F.col("active_customers"), F.col("cohort_size"), factor=100).alias("retention_pct"))


def cohort_retention_matrix(ledger: DataFrame, max_index: int = COHORT_MAX_INDEX) -> DataFrame:
    act = cohort_activity(ledger).where(F.col("cohort_index").between(0, max_index)).withColumn(
        "pct", F.lit(100.0) * F.col("active_customers").cast("double") / F.col("cohort_size").cast("double"))
    wide = act.groupBy("cohort_month").pivot("cohort_index", list(range(max_index + 1))).agg(F.first("pct"))
    return wide.select("cohort_month", *[F.col(str(i)).cast("double").alias(f"m{i}") for i in range(max_index + 1)])


def price_band_revenue(ledger: DataFrame) -> DataFrame:
    agg = ledger.where(F.col("price_band").isNotNull()).groupBy("price_band").agg(
        _ready_units().alias("units"), _ready_orders().alias("orders"), _sum_money("gross").alias("g"))
    return agg.select("price_band", "units", F.col("orders").cast("bigint"), rounded(F.col("g")).alias("revenue"),
                      _share_of_total("g").alias("revenue_share_pct"))


def zero_price_lines(ledger: DataFrame) -> DataFrame:
    z = ledger.where(F.coalesce(F.col("unit_price") == 0, F.lit(False)))
    return z.agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("is_canonical"), F.col("quantity"))), F.lit(0)).cast("bigint").alias("units"),
        F.count_distinct("invoice_no").cast("bigint").alias("invoices"),
        F.count_distinct("description_clean").cast("bigint").alias("products"),
        F.count_distinct("customer_key").cast("bigint").alias("customer_keys"))


def issue_checks(with_negative_price: bool = False) -> list[tuple[str, Column]]:
    """Data-quality issues counted over all ledger rows, copies included."""
    checks = [
        ("Missing CustomerID", F.col("missing_customer")),
        ("Missing Description", F.col("missing_description")),
        ("Exact duplicate membership", F.col("is_duplicate")),
        ("Returns / cancellations", F.col("status") == "Return / Cancellation"),
        ("Zero-price lines", F.coalesce(F.col("unit_price") == 0, F.lit(False))),
    ]
    if with_negative_price:
        checks.append(("Negative-price lines", F.coalesce(F.col("unit_price") < 0, F.lit(False))))
    return checks


def _issue_table(ledger: DataFrame, checks, with_share: bool) -> DataFrame:
    """One scan counting every check, then reshaped to one row per check."""
    names = [f"_c{i}" for i in range(len(checks))]
    wide = ledger.agg(F.count(F.lit(1)).alias("_all"),
                      *[F.count(F.when(cond, 1)).alias(n) for n, (_, cond) in zip(names, checks)])
    stacked = wide.select("_all", F.explode(F.array(*[
        F.struct(F.lit(i).alias("ord"), F.lit(label).alias("issue"), F.col(n).alias("rows"))
        for i, (n, (label, _)) in enumerate(zip(names, checks))])).alias("s"))
    out = stacked.select("s.ord", "s.issue", F.col("s.rows").cast("bigint").alias("rows"), "_all")
    if with_share:
        out = out.withColumn("pct_of_rows", exact_ratio(F.col("rows"), F.col("_all"), factor=100,
                                                        zero_as=F.lit(0).cast("decimal(38,2)")))
    return out.orderBy("ord").drop("ord", "_all")


def issue_counts(ledger: DataFrame) -> DataFrame:
    return _issue_table(ledger, issue_checks(), with_share=False)


def issue_share(ledger: DataFrame) -> DataFrame:
    return _issue_table(ledger, issue_checks(True), with_share=True)


def neighbor_listing(neighbors: DataFrame) -> DataFrame:
    return neighbors.select("product", "rank", "recommended_product",
                            F.round(F.col("similarity"), 4).cast("double").alias("similarity"),
                            "shared_customers")


# ------------------------------------------------------------- customer table reports

def segment_portfolio(rfm_seg: DataFrame) -> DataFrame:
    agg = rfm_seg.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"),
                                         _sum_money("monetary_value").alias("v"))
    return agg.select("segment", F.col("customers").cast("bigint"),
                      _share_of_total("customers").alias("customer_share_pct"),
                      rounded(F.col("v")).alias("value"),
                      _share_of_total("v").alias("value_share_pct"))


def _round_double(col: Column, digits: int) -> Column:
    return F.round(col, digits).cast(f"decimal(38,{digits})")


def segment_profile(rfm_seg: DataFrame) -> DataFrame:
    agg = rfm_seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("recency_days").alias("rec"),
        F.sum("frequency_orders").alias("freq"), _sum_money("monetary_value").alias("mon"),
        _sum_money("average_order_value").alias("aov"), F.avg("cadence_days").alias("cad"))
    n = F.col("customers")
    return agg.select(
        "segment", n.cast("bigint").alias("customers"),
        exact_ratio(F.col("rec"), n, digits=1).alias("avg_recency_days"),
        exact_ratio(F.col("freq"), n, digits=1).alias("avg_orders"),
        exact_ratio(F.col("mon"), n).alias("avg_customer_value"),
        exact_ratio(F.col("aov"), n).alias("avg_order_value"),
        _round_double(F.col("cad"), 1).alias("avg_cadence_days"))


def at_risk_opportunity(rfm_seg: DataFrame) -> DataFrame:
    agg = rfm_seg.where(F.col("segment") == AT_RISK).groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), _sum_money("monetary_value").alias("v"),
        F.sum("recency_days").alias("rec"))
    n = F.col("customers")
    return agg.select("segment", n.cast("bigint").alias("customers"), rounded(F.col("v")).alias("value_at_risk"),
                      exact_ratio(F.col("v"), n).alias("avg_value"),
                      exact_ratio(F.col("rec"), n, digits=1).alias("avg_days_since_purchase"))


def cadence_band(col: Column) -> Column:
    return F.when(col.isNull(), CADENCE_SINGLE).otherwise(_band(col, CADENCE_BANDS, CADENCE_BAND_TOP, True))


def cadence_bands(rfm: DataFrame) -> DataFrame:
    agg = rfm.withColumn("band", cadence_band(F.col("cadence_days"))).groupBy("band").agg(
        F.count(F.lit(1)).alias("customers"), _sum_money("monetary_value").alias("v"),
        F.sum("recency_days").alias("rec"))
    n = F.col("customers")
    return agg.select("band", n.cast("bigint").alias("customers"),
                      exact_ratio(F.col("v"), n).alias("avg_customer_value"),
                      exact_ratio(F.col("rec"), n, digits=1).alias("avg_recency_days"))
