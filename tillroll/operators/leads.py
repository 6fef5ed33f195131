"""The leading entry or headline figure of each analysis, for every saved filter at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import day_number, month_index
from tillroll.functions.money import MONEY, ratio_double, zero
from tillroll.operators.ordered import global_rank, likely_matches
from tillroll.operators.reports import MIN_CUSTOMERS, MIN_ORDERS, cadence_band, filled_bits, issue_checks
from tillroll.operators.views import QUADRANT_TOP, accepted_views, rows_of_days, view_days
from tillroll.session import written

PLACE = ["purchase_date", "country_clean", "customer_segment"]


def _money(column: str) -> Column:
    return F.coalesce(F.sum(column), zero()).cast(MONEY)


def _lead(entries: DataFrame, analysis: str, lead: Column, value: str, *ties: Column) -> DataFrame:
    """Each view's entry with the largest ``value``; ``ties`` and then the smallest name decide between equal ones."""
    best = F.min(F.struct((-F.col(value)).alias("order"), *(t.alias(f"tie{i}") for i, t in enumerate(ties)), lead.alias("lead")))
    return entries.groupBy("view_id").agg(best.alias("b")).select(
        "view_id", F.lit(analysis).alias("analysis"), F.col("b.lead").alias("lead"), (-F.col("b.order")).cast("double").alias("value"))


def _figure(figures: DataFrame, analysis: str) -> DataFrame:
    return figures.where("value is not null").select(
        "view_id", F.lit(analysis).alias("analysis"), F.lit(None).cast("string").alias("lead"), F.col("value").cast("double").alias("value"))


def _products(rows: DataFrame) -> list[DataFrame]:
    """Leading products by revenue and returns, and how many of the best-selling are stars.

    Counting distinct invoices and customers shuffles lines, so it is left to products for which ``filled_bits`` does
    not settle whether they have enough.
    """
    pair = ["view_id", "description_clean"]
    sold = written(rows.where("is_merchandise").groupBy(*pair).agg(
        F.count_if("ready").alias("lines"), F.sum(F.when(F.col("ready"), F.col("quantity"))).alias("units"), _money("gross").alias("g"),
        _money("return_value").alias("r"), filled_bits("invoice_no").alias("orders"), filled_bits("customer_key").alias("customers")))
    enough = (F.col("orders") >= MIN_ORDERS) & (F.col("customers") >= MIN_CUSTOMERS)
    leading = sold.where(enough).groupBy("view_id").agg(F.max("g").alias("least"))
    may_lead = ~enough & (F.col("lines") >= MIN_ORDERS) & (F.col("g") >= F.coalesce("least", "g"))
    may_place = (F.col("customers") < MIN_CUSTOMERS) & (F.col("lines") >= MIN_CUSTOMERS) & (F.col("units") >= 20)
    unsure = written(sold.join(leading, "view_id", "left").where(may_lead | may_place).select(*pair))
    lines = rows.where("is_merchandise and ready").select(*pair, "invoice_no", "customer_key")
    counted = likely_matches(lines, unsure, pair).join(unsure, pair, "left_semi").groupBy(*pair).agg(
        F.count_distinct("invoice_no").alias("all_orders"), F.count_distinct("customer_key").alias("all_customers"))
    ready = sold.where("lines > 0").join(counted, pair, "left").withColumns({
        "orders": F.coalesce("all_orders", "orders"), "customers": F.coalesce("all_customers", "customers")})

    first = Window.partitionBy("view_id").orderBy(F.desc("g"), "description_clean")  # one row per product
    top = ready.where("units >= 20 and customers >= 5").withColumn("place", F.row_number().over(first)).where(F.col("place") <= QUADRANT_TOP)
    whole = Window.partitionBy("view_id")
    star = (F.col("units") >= F.median("units").over(whole)) & (F.col("g").cast("double") >= F.median(F.col("g").cast("double")).over(whole))
    name = F.col("description_clean")
    return [_lead(ready.where(enough), "ready_top_products", name, "g"),
            _lead(sold.where("g >= 1000 and r > 0"), "product_returns", name, "r"),
            _figure(top.select("view_id", star.alias("star")).groupBy("view_id").agg(F.count_if("star").alias("value")), "product_quadrants")]


def _buyers(days: DataFrame, lines: DataFrame) -> list[DataFrame]:
    """Revenue share of the top fifth of customers, share of repeat purchases, and retention after one month.

    The days on which a customer bought are brought together once.  Sums per filter and customer are then made in place.
    """
    spent = written(lines.where("ready and customer_id is not null").groupBy("customer_key", *PLACE).agg(_money("gross").alias("g")))
    months = rows_of_days(days, spent.repartition("customer_key")).groupBy(
        "view_id", "customer_key", F.date_format("purchase_date", "yyyy-MM").alias("year_month")).agg(_money("g").alias("g"))
    customers = months.groupBy("view_id", "customer_key").agg(_money("g").alias("g")).select("view_id", "g")
    # customers with equal revenue may change places: the sum of the first n stays the same
    ranked = global_rank(customers, [F.asc("view_id"), F.desc("g")], rank_col="place")
    views = ranked.groupBy("view_id").agg(F.min("place").alias("first"), F.count("*").alias("n"), F.sum("g").alias("total"))
    top = F.sum(F.when(5 * (F.col("place") - F.col("first") + 1) <= F.col("n"), F.col("g")))
    pareto = ranked.join(views, "view_id").groupBy("view_id", "n", "total").agg(F.coalesce(top, zero()).alias("top")).select(
        "view_id", F.when(F.col("n") < 5, F.lit(0.0)).otherwise(ratio_double(F.col("top"), F.col("total"), 100.0)).alias("value"))

    since = months.withColumn("since", F.min("year_month").over(Window.partitionBy("view_id", "customer_key")))
    later = month_index(F.col("year_month")) - month_index(F.col("since"))
    cohorts = written(since.groupBy("view_id", "since").agg(
        F.count_if(later == 0).alias("size"), F.count_if(later == 1).alias("active"), _money("g").alias("g"),
        F.coalesce(F.sum(F.when(later > 0, F.col("g"))), zero()).cast(MONEY).alias("again")))
    repeat = cohorts.groupBy("view_id").agg(ratio_double(F.sum("again"), F.sum("g"), 100.0).alias("value"))
    retained = cohorts.where("active > 0").groupBy("view_id").agg(
        F.avg(ratio_double(F.col("active"), F.col("size"), 100.0)).alias("value"))
    return [_figure(pareto, "customer_pareto"), _figure(repeat, "new_repeat_long"), _figure(retained, "cohort_retention_matrix")]


def _customers(views: DataFrame, rfm_seg: DataFrame) -> list[DataFrame]:
    """Leading segment and purchase rhythm among the customers of each filter's markets."""
    sums = rfm_seg.groupBy("country", "segment", cadence_band(F.col("cadence_days")).alias("band")).agg(
        F.count("*").alias("customers"), _money("monetary_value").alias("v"))
    markets = rfm_seg.select(F.collect_set("country")).scalar()
    chosen = accepted_views(views).select("view_id", F.explode(
        F.when(F.size("markets") == 0, markets).otherwise(F.array_distinct("markets"))).alias("country")).join(sums, "country")
    return [_lead(chosen.groupBy("view_id", "segment").agg(_money("v").alias("v")), "market_segment_share", F.col("segment"), "v"),
            _lead(chosen.groupBy("view_id", "band").agg(F.sum("customers").alias("n")), "cadence_bands", F.col("band"), "n")]


def view_lead_findings(views: DataFrame, ledger: DataFrame, rfm_seg: DataFrame) -> DataFrame:
    """One row per accepted filter and analysis: the entry that leads it, or its headline figure with a null ``lead``.

    Lines are added up by day, market and segment before filters are applied, or filters are applied where the lines
    are, so the lines that a filter selects are not stored.  An analysis without entries gives no row, so a filter that
    selects nothing has only the two findings on customers.
    """
    days = written(view_days(views, ledger))
    lines = ledger.where(F.col("purchase_date").isNotNull())
    checks = issue_checks(with_negative_price=True)
    bands = rows_of_days(days, written(lines.groupBy(*PLACE, "price_band").agg(
        _money("gross").alias("g"), _money("return_value").alias("r"), *(F.count_if(found).alias(f"n{i}") for i, (_, found) in enumerate(checks)))))
    by = lambda *keys: bands.groupBy("view_id", *keys).agg(_money("g").alias("g"), _money("r").alias("r"))
    markets, date = by("country_clean"), F.col("purchase_date")
    hours = rows_of_days(days, written(lines.groupBy(*PLACE, "hour").agg(_money("gross").alias("g")))).groupBy(
        "view_id", F.date_format(date, "EEEE").alias("weekday"), day_number(date).alias("day"), "hour").agg(_money("g").alias("g"))
    # cells without lines count as 0, and the first of the week leads where all are 0
    start = bands.select("view_id").distinct().select(
        "view_id", F.lit("Monday").alias("weekday"), F.lit(1).alias("day"), F.lit(0).alias("hour"), zero().alias("g"))
    cells = hours.unionByName(start)
    issues = bands.groupBy("view_id").agg(F.array(*(
        F.struct(F.lit(name).alias("issue"), F.sum(f"n{i}").alias("n")) for i, (name, _) in enumerate(checks))).alias("issues"))
    found = [
        _lead(markets, "market_map_revenue", F.col("country_clean"), "g"),
        _lead(by(F.date_format(date, "yyyy-MM").alias("year_month")), "view_monthly_trend", F.col("year_month"), "g"),
        _lead(hours.groupBy("view_id", "weekday", "day").agg(_money("g").alias("g")), "weekday_profile", F.col("weekday"), "g", F.col("day")),
        _lead(cells, "weekday_hour_heatmap", F.format_string("%s %02d", "weekday", "hour"), "g", F.col("day"), F.col("hour")),
        _lead(markets.where("g >= 5000"), "market_returns", F.col("country_clean"), "r"),
        _lead(by("price_band").where("price_band is not null"), "price_band_orders", F.col("price_band"), "g"),
        _lead(issues.select("view_id", F.inline("issues")), "issue_share", F.col("issue"), "n"),
        *_products(rows_of_days(days, lines)), *_buyers(days, lines), *_customers(views, rfm_seg)]
    return reduce(DataFrame.unionByName, found)
