"""Customer segmentation: frozen-model scoring, K-Means fitting and business labels.

Scoring uses a frozen model (feature scaler plus four labelled centroids).  The
model is a handful of numbers, so it is read once and inlined into column
expressions: scoring is a projection with no join and no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The three model features, in the order of the centroid coordinates.
FEATURES = ["recency_days", "frequency_orders", "monetary_value"]
CENTROID_COORDS = ["recency_z", "frequency_z", "monetary_z"]

# Business names of the four segments.
SEGMENT_NAMES = ["Champions", "Loyal Growth", "At Risk", "Occasional"]

# Distances closer than this count as a tie; ties go to the lower cluster id.
TIE_TOLERANCE = 1e-12

MAX_MODEL_ROWS = 1000


class SegmentModel:
    """Scaler parameters and labelled centroids of a segmentation."""

    def __init__(self, scaling: dict[str, tuple[float, float]], centroids: list[tuple[int, str, list[float]]]):
        self.scaling = scaling
        self.centroids = sorted(centroids, key=lambda c: c[0])

    @classmethod
    def from_tables(cls, scaling_df: DataFrame, centroids_df: DataFrame) -> "SegmentModel":
        """Read a model from its two small tables (size checked before collecting)."""
        for name, df in (("feature_scaling", scaling_df), ("segment_centroids", centroids_df)):
            if df.limit(MAX_MODEL_ROWS + 1).count() > MAX_MODEL_ROWS:
                raise ValueError(f"{name} is not a model table: more than {MAX_MODEL_ROWS} rows")
        scaling = {r["feature"]: (float(r["mean"]), float(r["scale"])) for r in scaling_df.collect()}
        missing = sorted(set(FEATURES) - set(scaling))
        if missing:
            raise ValueError(f"feature_scaling lacks features: {', '.join(missing)}")
        centroids = [(int(r["cluster"]), r["segment"], [float(r[c]) for c in CENTROID_COORDS])
                     for r in centroids_df.collect()]
        return cls(scaling, centroids)

    def z(self, feature: str, col: Column) -> Column:
        mean, scale = self.scaling[feature]
        return (F.log1p(F.greatest(col.cast("double"), F.lit(0.0))) - F.lit(mean)) / F.lit(scale)

    def score(self, df: DataFrame, recency: str = "recency_days", frequency: str = "frequency_orders",
              monetary: str = "monetary_value") -> DataFrame:
        """Add cluster (tinyint), segment and distance (least squared distance)."""
        zs = [self.z(f, F.col(c)) for f, c in zip(FEATURES, [recency, frequency, monetary])]
        out = df
        for i, zc in enumerate(zs):
            out = out.withColumn(f"_z{i}", zc)
        dists = []
        for k, (_, _, coords) in enumerate(self.centroids):
            d = sum((F.col(f"_z{i}") - F.lit(coords[i])) * (F.col(f"_z{i}") - F.lit(coords[i])) for i in range(3))
            out = out.withColumn(f"_d{k}", d)
            dists.append(F.col(f"_d{k}"))
        out = out.withColumn("distance", F.least(*dists) if len(dists) > 1 else dists[0])
        cluster = None
        segment = None
        for k, (cid, name, _) in enumerate(self.centroids):
            hit = F.col(f"_d{k}") <= F.col("distance") + F.lit(TIE_TOLERANCE)
            cluster = F.when(hit, F.lit(cid)) if cluster is None else cluster.when(hit, F.lit(cid))
            segment = F.when(hit, F.lit(name)) if segment is None else segment.when(hit, F.lit(name))
        out = (out.withColumn("cluster", cluster.cast("tinyint"))
               .withColumn("segment", segment))
        return out.drop(*[f"_z{i}" for i in range(3)], *[f"_d{k}" for k in range(len(self.centroids))])

    def to_frames(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        scaling = spark.createDataFrame(
            [(f, m, s) for f, (m, s) in self.scaling.items()], "feature string, mean double, scale double")
        cents = spark.createDataFrame(
            [(c, n, *v) for c, n, v in self.centroids],
            "cluster tinyint, segment string, recency_z double, frequency_z double, monetary_z double")
        return scaling, cents


def score_requests(requests: DataFrame, model: SegmentModel) -> DataFrame:
    """Batch scoring of probe rows; any null input gives null cluster, segment and distance."""
    scored = model.score(requests)
    any_null = (F.col("recency_days").isNull() | F.col("frequency_orders").isNull()
                | F.col("monetary_value").isNull())
    return scored.select(
        "request_id",
        F.when(any_null, F.lit(None)).otherwise(F.col("cluster")).cast("tinyint").alias("cluster"),
        F.when(any_null, F.lit(None)).otherwise(F.col("segment")).alias("segment"),
        F.when(any_null, F.lit(None)).otherwise(F.col("distance")).cast("double").alias("distance"),
    )


def customer_segments(rfm: DataFrame, model: SegmentModel) -> DataFrame:
    """RFM rows with their model cluster and segment."""
    return model.score(rfm).drop("distance")


# ---------------------------------------------------------------- fitting

def standardised_features(rfm: DataFrame) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """log1p-clipped features standardised with mean and population std.

    Returns the frame with columns f0, f1, f2 and the scaler parameters (three
    pairs of numbers from one global aggregate).
    """
    logs = rfm.select("customer_key", *[
        F.log1p(F.greatest(F.col(f).cast("double"), F.lit(0.0))).alias(f) for f in FEATURES])
    stats = logs.agg(*[F.avg(f).alias(f"m{i}") for i, f in enumerate(FEATURES)],
                     *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(FEATURES)]).first()
    scaling = {}
    cols = [F.col("customer_key")]
    for i, f in enumerate(FEATURES):
        mean = float(stats[f"m{i}"] or 0.0)
        scale = float(stats[f"s{i}"] or 0.0) or 1.0
        scaling[f] = (mean, scale)
        cols.append(((F.col(f) - F.lit(mean)) / F.lit(scale)).alias(f"f{i}"))
    return logs.select(*cols), scaling


def _assign(features: DataFrame, centers: list[list[float]]) -> DataFrame:
    dists = []
    for k, c in enumerate(centers):
        dists.append(sum((F.col(f"f{i}") - F.lit(c[i])) ** 2 for i in range(3)))
    out = features.withColumn("_dmin", F.least(*dists))
    label = None
    for k, d in enumerate(dists):
        hit = d <= F.col("_dmin")
        label = F.when(hit, F.lit(k)) if label is None else label.when(hit, F.lit(k))
    return out.withColumn("cluster", label.cast("int")).drop("_dmin")


def fit_kmeans(features: DataFrame, k: int, seeds: tuple[int, ...] = (42, 7, 2024),
               max_iter: int = 100, polish_iter: int = 1000) -> tuple[list[list[float]], float]:
    """Best-of-seeds K-Means on f0..f2 with Spark ML, then Lloyd steps to a fixed point.

    The polishing steps make every point nearest to the mean of its own cluster,
    which Spark's tolerance-based stop does not guarantee.  Each step is one
    distributed aggregate returning k rows; a fit that does not settle is an error.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=["f0", "f1", "f2"], outputCol="features").transform(features)
    vec = vec.select("features").persist()
    best = None
    try:
        for seed in seeds:
            model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-6, initMode="k-means||").fit(vec)
            cost = model.summary.trainingCost
            if best is None or cost < best[1]:
                best = ([list(map(float, c)) for c in model.clusterCenters()], cost)
    finally:
        vec.unpersist()
    centers = best[0]
    for _ in range(polish_iter):
        assigned = _assign(features, centers)
        rows = assigned.groupBy("cluster").agg(*[F.avg(f"f{i}").alias(f"c{i}") for i in range(3)]).collect()
        new = [list(c) for c in centers]
        for r in rows:
            new[r["cluster"]] = [float(r[f"c{i}"]) for i in range(3)]
        if max(abs(a - b) for c0, c1 in zip(centers, new) for a, b in zip(c0, c1)) < 1e-12:
            centers = new
            break
        centers = new
    else:
        raise RuntimeError(f"cluster means still move after {polish_iter} steps")
    inertia = float(_assign(features, centers).select(
        F.sum(F.least(*[sum((F.col(f"f{i}") - F.lit(c[i])) ** 2 for i in range(3)) for c in centers]))).first()[0] or 0.0)
    return centers, inertia


def _avg_rank_pct(values: list[float], higher_is_better: bool = True) -> list[float]:
    """Average rank / n, rank 1 for the smallest value (pandas rank(pct=True))."""
    n = len(values)
    out = []
    for v in values:
        below = sum(1 for w in values if w < v)
        equal = sum(1 for w in values if w == v)
        out.append((below + (equal + 1) / 2.0) / n)
    return out


def label_clusters(profile: list[tuple[int, float, float, float]]) -> dict[int, str]:
    """Name four clusters from their mean raw (recency, frequency, value).

    Champions: best sum of pct ranks of -recency, frequency and value.  At Risk:
    of the rest, the largest mean recency.  Loyal Growth: of the remaining two,
    the better sum of frequency and value ranks (ranked among those two).
    Occasional: the last.  Ties go to the lower cluster id.
    """
    if len(profile) != 4:
        raise ValueError("segment labels are defined for exactly four clusters")
    profile = sorted(profile)
    ids = [p[0] for p in profile]
    r = _avg_rank_pct([-p[1] for p in profile])
    f = _avg_rank_pct([p[2] for p in profile])
    m = _avg_rank_pct([p[3] for p in profile])
    score = {ids[i]: r[i] + f[i] + m[i] for i in range(4)}
    champion = max(ids, key=lambda c: (score[c], -c))
    rest = [c for c in ids if c != champion]
    recency = {p[0]: p[1] for p in profile}
    at_risk = max(rest, key=lambda c: (recency[c], -c))
    two = [c for c in rest if c != at_risk]
    sub = [p for p in profile if p[0] in two]
    f2 = _avg_rank_pct([p[2] for p in sub])
    m2 = _avg_rank_pct([p[3] for p in sub])
    score2 = {sub[i][0]: f2[i] + m2[i] for i in range(2)}
    loyal = max(two, key=lambda c: (score2[c], -c))
    occasional = [c for c in two if c != loyal][0]
    return {champion: "Champions", at_risk: "At Risk", loyal: "Loyal Growth", occasional: "Occasional"}


def cluster_profile(rfm: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per cluster: customers and the mean raw recency, frequency and value."""
    return (assignments.select("customer_key", "cluster").join(rfm.select("customer_key", *FEATURES), "customer_key")
            .groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"),
                                    *[F.avg(F.col(f).cast("double")).alias(f) for f in FEATURES]))


def fit_segments(rfm: DataFrame, k: int = 4, seeds: tuple[int, ...] = (42, 7, 2024)):
    """Fit the four-segment model on an RFM table.

    Returns (assignments DataFrame [customer_key, cluster, segment], SegmentModel,
    inertia).  Cluster ids are those of the fit; names come from ``label_clusters``.
    """
    features, scaling = standardised_features(rfm)
    features = features.persist()
    try:
        centers, inertia = fit_kmeans(features, k, seeds)
        assigned = _assign(features, centers)
        profile_rows = cluster_profile(rfm, assigned).collect()
        profile = [(r["cluster"], r[FEATURES[0]], r[FEATURES[1]], r[FEATURES[2]]) for r in profile_rows]
        labels = label_clusters(profile)
    finally:
        features.unpersist()
    model = SegmentModel(scaling, [(c, labels[c], centers[c]) for c in range(k)])
    # Scoring with the fitted model reproduces the polished assignment exactly.
    scored = model.score(rfm).select("customer_key", F.col("cluster").cast("tinyint"), "segment")
    return scored, model, inertia


# ---------------------------------------------------------------- silhouette

# Cell edge in standard deviations of the log-scaled features, the same for any number of customers.
GRID_STEP = 0.1


def euclidean_silhouette(assigned: DataFrame, k: int, step: float = GRID_STEP) -> float:
    """Mean Euclidean silhouette of an assignment (columns f0..f2, cluster).

    Exact silhouette needs every pair of points.  Points are instead summarised
    per (cluster, grid cell) with counts and coordinate means: the summary is
    bounded by the grid, not by the number of customers.  Each cell's mean
    distance to every cluster is computed by a pandas task against the
    broadcast summary, so the per-point distances are off by at most the cell
    diagonal.
    """
    import numpy as np
    import pandas as pd

    from tillroll.session import ship_package

    spark = assigned.sparkSession
    ship_package(spark)
    cells = (assigned.groupBy("cluster", *[F.floor(F.col(f"f{i}") / step).alias(f"g{i}") for i in range(3)])
             .agg(F.count(F.lit(1)).alias("n"), *[F.avg(f"f{i}").alias(f"f{i}") for i in range(3)]))
    summary = cells.select("cluster", "n", "f0", "f1", "f2").toPandas()
    sizes = summary.groupby("cluster")["n"].sum().to_dict()
    if len(sizes) < 2:
        return 0.0
    bc = spark.sparkContext.broadcast(summary.to_numpy(dtype="float64"))

    counts = np.array([sizes.get(c, 0) for c in range(k)], dtype="float64")

    def per_cell(batches):
        table = bc.value
        cl, cnt, xyz = table[:, 0].astype(int), table[:, 1], table[:, 2:5]
        onehot = np.zeros((len(cl), k))
        onehot[np.arange(len(cl)), cl] = cnt
        for pdf in batches:
            pts_all = pdf[["f0", "f1", "f2"]].to_numpy(dtype="float64")
            own_all = pdf["cluster"].to_numpy(dtype=int)
            out = np.zeros(len(pdf))
            for lo in range(0, len(pdf), 256):
                pts, own = pts_all[lo:lo + 256], own_all[lo:lo + 256]
                d = np.sqrt(((pts[:, None, :] - xyz[None, :, :]) ** 2).sum(axis=2))
                sums = d @ onehot  # (points, clusters): count-weighted distance sums
                means = np.where(counts > 0, sums / np.maximum(counts, 1), np.inf)
                own_n = counts[own]
                a = sums[np.arange(len(own)), own] / np.maximum(own_n - 1, 1)
                means[np.arange(len(own)), own] = np.inf
                b = means.min(axis=1)
                denom = np.maximum(a, b)
                s_val = np.where(denom > 0, (b - a) / np.where(denom > 0, denom, 1), 0.0)
                out[lo:lo + 256] = np.where(own_n > 1, s_val, 0.0)
            yield pd.DataFrame({"n": pdf["n"].to_numpy(dtype="float64"), "s": out})

    per = cells.select("cluster", "n", "f0", "f1", "f2").mapInPandas(per_cell, "n double, s double")
    total = per.agg(F.sum(F.col("n") * F.col("s")).alias("t"), F.sum("n").alias("n")).first()
    bc.unpersist()
    return float(total["t"] / total["n"]) if total["n"] else 0.0


def k_sweep(rfm: DataFrame, ks: range = range(2, 9), seeds: tuple[int, ...] = (42, 7)) -> DataFrame:
    """Within-cluster sum of squares and Euclidean silhouette for each K."""
    features, _ = standardised_features(rfm)
    features = features.persist()
    rows = []
    try:
        for k in ks:
            centers, inertia = fit_kmeans(features, k, seeds)
            sil = euclidean_silhouette(_assign(features, centers), k)
            rows.append((k, inertia, sil))
    finally:
        features.unpersist()
    return rfm.sparkSession.createDataFrame(rows, "k int, inertia double, silhouette double")
