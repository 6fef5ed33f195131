"""Frozen-model scoring, segment naming and the K-Means fit law."""

import math

from pyspark.sql import functions as F

from tillroll.operators.segments import SegmentModel, fit_segments, label_clusters, score_requests, \
    standardised_features

SCALING = {"recency_days": (3.0, 1.0), "frequency_orders": (1.0, 0.5), "monetary_value": (6.0, 1.5)}
CENTROIDS = [(0, "Loyal Growth", [0.0, 0.0, 0.0]), (1, "At Risk", [1.0, -1.0, -1.0]),
             (2, "Champions", [-1.0, 1.0, 1.0]), (3, "Occasional", [0.0, 0.0, 0.0])]


def _z(x, f):
    m, s = SCALING[f]
    return (math.log1p(max(x, 0)) - m) / s


def test_scoring_rules(spark):
    model = SegmentModel(SCALING, CENTROIDS)
    # probes made up for the test: nulls, negatives, a tie between clusters 0 and 3, repeats
    probes = [(1, 30, 6, 1500.0), (2, None, 3, 10.0), (3, -5, 0, -10.0), (4, 19, 1, 402.4),
              (5, 30, 6, 1500.0)]
    df = spark.createDataFrame(probes, "request_id long, recency_days int, frequency_orders int, monetary_value double")
    got = {r["request_id"]: r for r in score_requests(df, model).collect()}
    assert got[2]["cluster"] is None and got[2]["segment"] is None and got[2]["distance"] is None
    assert (got[1]["cluster"], got[1]["segment"]) == (got[5]["cluster"], got[5]["segment"])
    for rid, rec, fr, mon in [p for p in probes if p[1] is not None]:
        z = [_z(rec, "recency_days"), _z(fr, "frequency_orders"), _z(mon, "monetary_value")]
        d = [sum((a - b) ** 2 for a, b in zip(z, c)) for _, _, c in CENTROIDS]
        best = min(range(4), key=lambda k: (d[k] > min(d) + 1e-12, k))
        assert got[rid]["cluster"] == best and abs(got[rid]["distance"] - min(d)) < 1e-9
    assert got[3]["cluster"] in (0, 1, 2)  # equal centroids 0 and 3: never 3


def test_label_rules():
    # (cluster, mean recency, mean frequency, mean value)
    labels = label_clusters([(0, 20.0, 10.0, 5000.0), (1, 200.0, 1.0, 100.0), (2, 60.0, 4.0, 1500.0),
                             (3, 90.0, 2.0, 400.0)])
    assert labels == {0: "Champions", 1: "At Risk", 2: "Loyal Growth", 3: "Occasional"}


def test_fit_assigns_each_customer_to_nearest_mean(spark, small_dir):
    from tillroll.plans.context import context

    rfm = context(spark, small_dir).rfm()
    assigned, model, inertia = fit_segments(rfm, seeds=(42,))
    assert inertia >= 0
    assert sorted(r[0] for r in assigned.select("segment").distinct().collect()) == sorted(
        ["Champions", "Loyal Growth", "At Risk", "Occasional"])
    feats, _ = standardised_features(rfm)
    joined = feats.join(assigned, "customer_key")
    means = {r["cluster"]: [r["a"], r["b"], r["c"]] for r in joined.groupBy("cluster").agg(
        F.avg("f0").alias("a"), F.avg("f1").alias("b"), F.avg("f2").alias("c")).collect()}
    for r in joined.collect():
        d = {k: sum((r[f"f{i}"] - m[i]) ** 2 for i in range(3)) for k, m in means.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-9
