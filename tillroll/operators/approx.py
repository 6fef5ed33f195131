"""Approximate aggregates for dashboards at scale.

Both use mergeable sketches that Spark combines map-side: HyperLogLog++ for
distinct counts and the Greenwald-Khanna summary of ``percentile_approx`` for
quantiles.  Memory per group is bounded by the sketch, not by the group size,
so a market holding a third of all baskets is summarised like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ estimate (1 %).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
BASKET_QUANTILES = [0.5, 0.9, 0.99]


def approx_market_customers(ledger: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    rows = ledger.where(F.col("ready") & F.col("customer_id").isNotNull() & F.col("year_month").isNotNull())
    return rows.groupBy("country_clean", "year_month").agg(
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("customers_estimate"))


def approx_basket_quantiles(ledger: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    baskets = (ledger.where(F.col("ready")).groupBy("country_clean", "invoice_no")
               .agg(F.sum("gross").cast("double").alias("value")))
    agg = baskets.groupBy("country_clean").agg(
        F.count(F.lit(1)).cast("bigint").alias("baskets"),
        F.percentile_approx("value", BASKET_QUANTILES, accuracy).alias("q"))
    return agg.select("country_clean", "baskets", *[F.col("q")[i].alias(f"p{int(p * 100)}")
                                                    for i, p in enumerate(BASKET_QUANTILES)])
