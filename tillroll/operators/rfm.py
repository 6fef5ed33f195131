"""Customer recency / frequency / monetary table over eligible sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import midnight_after, whole_days_between
from tillroll.functions.money import MONEY, exact_ratio
from tillroll.session import written

RFM_COLUMNS = [
    "customer_key", "last_purchase", "first_purchase", "frequency_orders", "monetary_value",
    "units", "active_months", "country", "recency_days", "average_order_value",
    "tenure_days", "cadence_days",
]


GRAIN_COLUMNS = ["customer_key", "invoice_no", "year_month", "country_clean", "last_ts", "first_ts",
                 "gross", "units", "lines"]


def rfm_grain(ledger: DataFrame) -> DataFrame:
    """Eligible lines combined per (customer, invoice, month, market).

    Every customer measure is mergeable from this grain, which is far smaller
    than the lines (an invoice usually has one month and market), so customer
    rows can be rebuilt from it incrementally.  Lines of one invoice sit next to
    each other in the export, so the partial aggregate combines most of them
    before the shuffle.
    """
    eligible = ledger.where(F.col("rfm_eligible"))
    return eligible.groupBy("customer_key", "invoice_no", "year_month", "country_clean").agg(
        F.max("invoice_ts").alias("last_ts"), F.min("invoice_ts").alias("first_ts"),
        F.sum("gross").cast(MONEY).alias("gross"), F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"))


def rfm_from_grain(grain: DataFrame, snapshot_from: DataFrame | None = None) -> DataFrame:
    """Customer rows from the grain table.

    The snapshot (midnight after the latest eligible timestamp) is a scalar
    subquery over ``snapshot_from`` (default: the grain itself), computed once by
    a global aggregate.  The modal market counts eligible lines; ties go to the
    smallest name.  The per-customer window sees one row per market only.
    """
    source = grain if snapshot_from is None else snapshot_from
    snapshot = source.select(F.to_date(midnight_after(F.max("last_ts")))).scalar()
    per_customer = grain.groupBy("customer_key").agg(
        F.max("last_ts").alias("last_purchase"),
        F.min("first_ts").alias("first_purchase"),
        F.count_distinct("invoice_no").alias("frequency_orders"),
        F.sum("gross").cast(MONEY).alias("monetary_value"),
        F.sum("units").cast("bigint").alias("units"),
        F.count_distinct("year_month").alias("active_months"),
    )
    markets = grain.groupBy("customer_key", "country_clean").agg(F.sum("lines").alias("n"))
    first = Window.partitionBy("customer_key").orderBy(F.col("n").desc(), F.col("country_clean").asc())
    modal = (markets.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1)
             .select("customer_key", F.col("country_clean").alias("country")))
    tenure = F.greatest(whole_days_between(F.col("first_purchase"), F.col("last_purchase")), F.lit(0))
    return (per_customer.join(modal, "customer_key")
            .withColumn("recency_days", F.datediff(snapshot, F.to_date("last_purchase")).cast("bigint"))
            .withColumn("average_order_value",
                        exact_ratio(F.col("monetary_value"), F.col("frequency_orders"), digits=4).cast(MONEY))
            .withColumn("tenure_days", tenure.cast("bigint"))
            .withColumn("cadence_days",
                        F.when(F.col("frequency_orders") > 1,
                               F.col("tenure_days").cast("double") / (F.col("frequency_orders") - 1).cast("double")))
            .withColumn("frequency_orders", F.col("frequency_orders").cast("bigint"))
            .withColumn("active_months", F.col("active_months").cast("bigint"))
            .select(*RFM_COLUMNS))


def build_rfm(ledger: DataFrame) -> DataFrame:
    """One row per identified customer with at least one RFM-eligible line.

    The grain is stored, as it is read several times: the ledger is gone through once.
    """
    return rfm_from_grain(written(rfm_grain(ledger)))
