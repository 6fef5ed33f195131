"""Exact quantiles, histogram bins and the approximate aggregates against direct computation."""

import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.operators.approx import approx_basket_quantiles, approx_market_customers
from tillroll.operators.views import exact_quantiles
from tillroll.plans.context import context


def test_exact_quantiles_match_linear_interpolation(spark):
    rnd = random.Random(11)
    values = [float(rnd.randint(0, 50)) for _ in range(997)] + [1e6, -3.0]  # ties and outliers
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(6)
    probs = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]
    row = exact_quantiles(df, "v", probs).first()
    want = np.percentile(np.array(values), [p * 100 for p in probs], method="linear")
    assert np.allclose([row[f"q{i}"] for i in range(len(probs))], want)


def test_approx_distinct_within_five_percent(spark, small_dir):
    ledger = context(spark, small_dir).enriched()
    est = approx_market_customers(ledger)
    exact = (ledger.where(F.col("ready") & F.col("customer_id").isNotNull() & F.col("year_month").isNotNull())
             .groupBy("country_clean", "year_month").agg(F.count_distinct("customer_key").alias("n")))
    rows = est.join(exact, ["country_clean", "year_month"], "full_outer").collect()
    assert rows and all(abs(r["customers_estimate"] - r["n"]) <= 0.05 * r["n"] for r in rows)


def test_approx_quantiles_rank_error(spark, small_dir):
    ledger = context(spark, small_dir).enriched()
    got = {r["country_clean"]: r for r in approx_basket_quantiles(ledger).collect()}
    baskets = (ledger.where(F.col("ready")).groupBy("country_clean", "invoice_no")
               .agg(F.sum("gross").cast("double").alias("v")).collect())
    by = {}
    for b in baskets:
        by.setdefault(b["country_clean"], []).append(b["v"])
    for market, vals in by.items():
        vals.sort()
        n = len(vals)
        assert got[market]["baskets"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[market][col]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
