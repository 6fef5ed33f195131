"""Item-to-item recommendations by cosine similarity of customer purchase weights.

Exact job: the product x product Gram matrix W^T W (and the co-buyer counts
B^T B) is accumulated per partition of customers with numpy, then the partial
sums are shuffled by product pair and added.  No row is ever emitted per
(customer, product pair): a task emits at most one partial row per product pair
it has seen, which is map-side combining of the pair sums.

Approximate job: the same sums over a sample of each product's customers pick
the products that may be among the nearest, which are re-ranked by exact cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.money import MONEY
from tillroll.functions.text import clean_upper
from tillroll.operators.ordered import global_rank
from tillroll.session import ship_package, written

MIN_CUSTOMERS = 5
TOP_K = 5
# Similarities closer than this are ordered as equal (by recommended product name).
SIMILARITY_DIGITS = 9
# Pair cells accumulated per bincount call in the Gram kernel, and products per tile.
GRAM_CELLS_PER_BLOCK = 4_000_000
GRAM_TILE = 4096
INTERACTIONS_PER_TASK = 2_000_000

PAIR_SCHEMA = T.StructType([
    T.StructField("p1", T.LongType()), T.StructField("p2", T.LongType()),
    T.StructField("dot", T.DoubleType()), T.StructField("shared", T.LongType()),
])

NEIGHBOR_SCHEMA = "product string, rank int, recommended_product string, similarity double, shared_customers bigint"


def recommendation_lines(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("rec_eligible") & F.col("is_merchandise")).select(
        F.col("description_clean").alias("product"), "customer_key", "quantity")


def supported_products(ledger: DataFrame, min_customers: int = MIN_CUSTOMERS) -> DataFrame:
    """Products bought by at least ``min_customers`` distinct customers on eligible merchandise lines."""
    return (recommendation_lines(ledger).groupBy("product")
            .agg(F.count_distinct("customer_key").alias("customers"))
            .where(F.col("customers") >= min_customers).select("product"))


def interactions(ledger: DataFrame, min_customers: int = MIN_CUSTOMERS) -> DataFrame:
    """(product, pid, customer_key, w) with w = ln(1 + max(total quantity, 1)).

    ``pid`` is a 64-bit hash of the product name, a compact pair key for the
    shuffles; ``product_neighbors`` checks that no two names share one.
    """
    lines = recommendation_lines(ledger)
    lines = lines.join(supported_products(ledger, min_customers), "product", "left_semi")
    return (lines.groupBy("product", "customer_key").agg(F.sum("quantity").alias("q"))
            .select("product", F.xxhash64("product").alias("pid"), "customer_key",
                    F.log1p(F.greatest(F.col("q").cast("double"), F.lit(1.0))).alias("w")))


def _gram_partials(batches):
    """Per task: product-pair sums of w_p*w_r and of co-buyers over the task's customers.

    The task's rows are grouped by customer; each customer adds the outer
    product of its weight vector to a local Gram matrix (work = sum of squared
    basket breadths), accumulated with ``bincount`` in chunks of bounded size.
    Catalogues wider than ``GRAM_TILE`` are processed in tiles of the matrix.
    Only the non-zero upper triangle leaves the task.
    """
    frames = [b for b in batches]
    if not frames:
        return
    pdf = pd.concat(frames, ignore_index=True)
    if pdf.empty:
        return
    p_idx, products = pd.factorize(pdf["pid"], sort=True)
    c_idx, _ = pd.factorize(pdf["customer_key"])
    products = np.asarray(products, dtype="int64")
    w = pdf["w"].to_numpy(dtype="float64")
    order = np.lexsort((p_idx, c_idx))
    c_sorted, p_sorted, w_sorted = c_idx[order], p_idx[order], w[order]
    starts = np.flatnonzero(np.r_[True, c_sorted[1:] != c_sorted[:-1]])
    ends = np.r_[starts[1:], len(c_sorted)]
    n_p = len(products)
    for t0 in range(0, n_p, GRAM_TILE):
        for t1 in range(t0, n_p, GRAM_TILE):
            a_hi, b_hi = min(t0 + GRAM_TILE, n_p), min(t1 + GRAM_TILE, n_p)
            width = b_hi - t1
            cells = (a_hi - t0) * width
            dot = np.zeros(cells)
            cnt = np.zeros(cells)
            pending_i, pending_j, pending_w, size = [], [], [], 0
            for lo, hi in zip(starts, ends):
                ps, ws = p_sorted[lo:hi], w_sorted[lo:hi]
                left = (ps >= t0) & (ps < a_hi)
                right = (ps >= t1) & (ps < b_hi)
                if not left.any() or not right.any():
                    continue
                li, lw = ps[left] - t0, ws[left]
                ri, rw = ps[right] - t1, ws[right]
                pending_i.append(np.repeat(li, len(ri)))
                pending_j.append(np.tile(ri, len(li)))
                pending_w.append(np.outer(lw, rw).ravel())
                size += len(li) * len(ri)
                if size >= GRAM_CELLS_PER_BLOCK:
                    flat = np.concatenate(pending_i) * width + np.concatenate(pending_j)
                    dot += np.bincount(flat, weights=np.concatenate(pending_w), minlength=cells)
                    cnt += np.bincount(flat, minlength=cells)
                    pending_i, pending_j, pending_w, size = [], [], [], 0
            if pending_i:
                flat = np.concatenate(pending_i) * width + np.concatenate(pending_j)
                dot += np.bincount(flat, weights=np.concatenate(pending_w), minlength=cells)
                cnt += np.bincount(flat, minlength=cells)
            nz = np.flatnonzero(cnt)
            ii, jj = nz // width + t0, nz % width + t1
            keep = ii < jj
            if not keep.any():
                continue
            yield pd.DataFrame({
                "p1": products[ii[keep]], "p2": products[jj[keep]],
                "dot": dot[nz[keep]], "shared": cnt[nz[keep]].astype("int64"),
            })


def product_pairs(inter: DataFrame, interactions_per_task: int = INTERACTIONS_PER_TASK) -> DataFrame:
    """(p1 < p2 product hashes, dot, shared) summed over all customers."""
    ship_package(inter.sparkSession)
    n_rows = inter.count()
    cores = inter.sparkSession.sparkContext.defaultParallelism
    parts = max(cores, -(-n_rows // interactions_per_task))
    by_customer = inter.select("pid", "customer_key", "w").repartition(parts, "customer_key")
    partial = by_customer.mapInPandas(_gram_partials, PAIR_SCHEMA)
    return partial.groupBy("p1", "p2").agg(F.sum("dot").alias("dot"), F.sum("shared").alias("shared"))


def frequent_pairs(baskets: DataFrame, support: float, interactions_per_task: int = INTERACTIONS_PER_TASK) -> DataFrame:
    """(p1 < p2, shared) of the pairs that at least ``support`` of all ``baskets`` have, given as rows of ``products`` arrays.

    Few pairs are frequent, but tasks would pass on all that they see.  A frequent pair has its share of support among
    the baskets of at least one task, so a first pass collects the pairs with that share, and only those are added up.
    """
    ship_package(baskets.sparkSession)
    size = baskets.agg(F.count(F.lit(1)), F.sum(F.size("products"))).first()
    parts = max(baskets.sparkSession.sparkContext.defaultParallelism, -(-(size[1] or 0) // interactions_per_task))
    share = support / max(size[0], 1) * (1 - 1e-9)

    def often_here(batches):
        frames = list(batches)
        least = share * len(set().union(*(frame["customer_key"] for frame in frames)))
        for found in _gram_partials(frames):
            yield found.loc[found["shared"] >= least, ["p1", "p2"]]

    rows = baskets.repartition(parts).select(
        F.monotonically_increasing_id().alias("customer_key"), "products").select(
        F.explode("products").alias("pid"), "customer_key", F.lit(1.0).alias("w"))
    likely = written(rows.mapInPandas(often_here, "p1 long, p2 long").distinct())
    return rows.mapInPandas(_gram_partials, PAIR_SCHEMA).join(F.broadcast(likely), ["p1", "p2"], "left_semi").groupBy("p1", "p2").agg(
        F.sum("shared").alias("shared"))


def rank_neighbors(pairs: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Mirror the half-pairs and keep the first ``top_k`` per product."""
    both = pairs.select(F.col("p1").alias("product"), F.col("p2").alias("recommended_product"), "similarity",
                        F.col("shared").alias("shared_customers")).unionByName(
        pairs.select(F.col("p2").alias("product"), F.col("p1").alias("recommended_product"), "similarity",
                     F.col("shared").alias("shared_customers")))
    order = Window.partitionBy("product").orderBy(F.round("similarity", SIMILARITY_DIGITS).desc(),
                                                  F.col("recommended_product").asc())
    return (both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_k)
            .select("product", F.col("rank").cast("int"), "recommended_product",
                    F.col("similarity").cast("double"), F.col("shared_customers").cast("bigint")))


def _product_norms(inter: DataFrame) -> DataFrame:
    """(pid, product, norm, customers); fails loudly if two product names ever shared a hash."""
    norms = inter.groupBy("pid").agg(
        F.min("product").alias("product"), F.max("product").alias("_other"),
        F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"), F.count(F.lit(1)).alias("customers"))
    return norms.select("pid", "norm", "customers", F.when(F.col("product") == F.col("_other"), F.col("product"))
                        .otherwise(F.raise_error(F.lit("product hash collision"))).alias("product"))


def _similarities(pairs: DataFrame, norms: DataFrame) -> DataFrame:
    """Product names, co-buyers and cosine of each (p1, p2, dot, shared) row."""
    n1, n2 = norms.alias("n1"), norms.alias("n2")
    return (pairs.join(n1, pairs.p1 == F.col("n1.pid")).join(n2, pairs.p2 == F.col("n2.pid"))
            .select(F.col("n1.product").alias("p1"), F.col("n2.product").alias("p2"), "shared",
                    F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("dot") / (F.col("n1.norm") * F.col("n2.norm"))))
                    .alias("similarity")))


def product_neighbors(ledger: DataFrame, top_k: int = TOP_K, min_customers: int = MIN_CUSTOMERS) -> DataFrame:
    """Top ``top_k`` most similar products per supported product, with shared-customer counts."""
    inter = interactions(ledger, min_customers).persist()
    return rank_neighbors(_similarities(product_pairs(inter), _product_norms(inter)), top_k)


def product_catalog(ledger: DataFrame, min_customers: int = MIN_CUSTOMERS) -> DataFrame:
    sales = ledger.where(F.col("ready") & F.col("is_merchandise")).groupBy("description_clean").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("gross").cast(MONEY).alias("revenue"),
        F.count_distinct("customer_key").cast("bigint").alias("customers"),
        F.count_distinct("invoice_no").cast("bigint").alias("orders"))
    ready = supported_products(ledger, min_customers).select(
        F.col("product").alias("description_clean"), F.lit(True).alias("recommendation_ready"))
    return (sales.join(ready, "description_clean", "left")
            .withColumn("recommendation_ready", F.coalesce(F.col("recommendation_ready"), F.lit(False))))


def anchor_recommendations(requests: DataFrame, neighbors: DataFrame, default_limit: int = TOP_K) -> DataFrame:
    """Answer typed product look-ups: trimmed, upper-cased text must equal a product exactly."""
    req = requests.select("request_id", clean_upper(F.col("product")).alias("product"),
                          F.coalesce(F.col("max_results"), F.lit(default_limit)).alias("limit"))
    req = req.where(F.col("product").isNotNull() & (F.col("product") != "") & (F.col("limit") > 0))
    joined = req.join(neighbors, "product").where(F.col("rank") <= F.col("limit"))
    return joined.select("request_id", "rank", "recommended_product", "similarity", "shared_customers")


def selectable_products(neighbors: DataFrame) -> DataFrame:
    """Products with recommendations, numbered in code-point order (one row per catalogue product)."""
    prods = neighbors.select("product").distinct()
    ranked = global_rank(prods, [F.col("product").asc()], rank_col="sort_order")
    return ranked.withColumn("sort_order", F.col("sort_order").cast("int"))


def anchor_product_neighbors(ledger: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Neighbours of the best-selling product that has recommendations."""
    prods = neighbors.select("product").distinct()
    sales = (ledger.where(F.col("ready") & F.col("is_merchandise"))
             .groupBy(F.col("description_clean").alias("product")).agg(F.sum("gross").alias("revenue")))
    ranked = prods.join(sales, "product", "left")
    anchor = ranked.orderBy(F.col("revenue").desc_nulls_last(), F.col("product").asc()).limit(1)
    return neighbors.join(anchor.select("product"), "product").select(
        "product", "rank", "recommended_product", "similarity", "shared_customers")


# ---------------------------------------------------------------- approximate

# Customers per product, on average, from which similarities are estimated; products with fewer keep all.
SAMPLED_CUSTOMERS = 2_000
# Standard errors by which an estimate may be off before a neighbour is missed.
ESTIMATE_MARGIN = 2.0
_DRAWS = 1 << 30


def neighbor_candidates(inter: DataFrame, norms: DataFrame, top_k: int, sampled_customers: int) -> DataFrame:
    """(p1 < p2 product hashes) that may be among the ``top_k`` nearest of one of the two.

    A customer's draw is the same for every product, so a pair of products sees the sample of the one with
    the lower rate, and its sums are scaled up by that rate.  A partner stays a candidate while the upper end
    of its estimate reaches the lower end of the ``top_k``-th; how many that are depends on the data alone.
    """
    rates = norms.select("pid", "norm", F.least(F.lit(1.0), F.lit(float(sampled_customers)) / F.col("customers")).alias("rate"))
    draw = F.pmod(F.xxhash64("customer_key"), F.lit(_DRAWS)) / F.lit(float(_DRAWS))
    pairs = product_pairs(inter.join(rates, "pid").where(draw < F.col("rate")))
    one, other = (rates.toDF(f"p{i}", f"norm{i}", f"rate{i}") for i in (1, 2))
    rate = F.least("rate1", "rate2")
    cosine = F.col("dot") / (rate * F.col("norm1") * F.col("norm2"))
    error = ESTIMATE_MARGIN * cosine * F.sqrt((1 - rate) / F.col("shared")) + 10.0 ** -SIMILARITY_DIGITS
    found = pairs.join(one, "p1").join(other, "p2").select(
        "p1", "p2", (cosine - error).alias("low"), (cosine + error).alias("high"))
    both = found.select(F.col("p1").alias("pid"), "*").unionByName(found.select(F.col("p2").alias("pid"), "*"))
    order = Window.partitionBy("pid").orderBy(F.col("low").desc())
    bar = (both.select("pid", "low").withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= top_k)
           .groupBy("pid").agg(F.min("low").alias("bar")))
    return both.join(bar, "pid").where(F.col("high") >= F.col("bar")).select("p1", "p2").distinct()


def approx_product_neighbors(ledger: DataFrame, top_k: int = TOP_K, min_customers: int = MIN_CUSTOMERS,
                             sampled_customers: int = SAMPLED_CUSTOMERS) -> DataFrame:
    """Approximate cosine top-k: candidates from a sample of customers, re-ranked by exact cosine.

    The pair sums, which dominate the exact job, run over ``sampled_customers`` customers per product however
    many there are.  Similarities and shared customers of the result are exact; a neighbour is missed only
    if its estimate was off by more than ``ESTIMATE_MARGIN`` standard errors or no sampled customer bought both.
    """
    inter = interactions(ledger, min_customers).persist()
    norms = _product_norms(inter).persist()
    pairs = neighbor_candidates(inter, norms, top_k, sampled_customers)
    a = inter.select(F.col("pid").alias("p1"), "customer_key", F.col("w").alias("w1"))
    b = inter.select(F.col("pid").alias("p2"), "customer_key", F.col("w").alias("w2"))
    dots = (pairs.join(a, "p1").join(b, ["p2", "customer_key"]).groupBy("p1", "p2")
            .agg(F.sum(F.col("w1") * F.col("w2")).alias("dot"), F.count(F.lit(1)).alias("shared")))
    return rank_neighbors(_similarities(dots, norms), top_k)
