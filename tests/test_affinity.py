"""Exact cosine neighbours against a dense numpy computation on built rows."""

import math
import random
from decimal import Decimal

import numpy as np
import pytest

from tillroll.operators.affinity import anchor_recommendations, approx_product_neighbors, product_neighbors


def _ledger(spark):
    rnd = random.Random(3)
    products = [f"PRODUCT {c}" for c in "ABCDEFGHIJ"] + [""]  # the empty text is a product too
    rows = []
    for cust in range(40):
        for p in rnd.sample(products, rnd.randint(1, 6)):
            for _ in range(rnd.randint(1, 2)):
                rows.append((str(12000 + cust), p, rnd.choice([-3, 1, 2, 5, 12])))
    schema = "customer_key string, description_clean string, quantity int"
    df = spark.createDataFrame(rows, schema)
    return df.selectExpr("*", "true as rec_eligible", "true as is_merchandise", "true as ready",
                         "cast(1 as decimal(38,4)) as gross", "'1' as invoice_no"), rows


def _expected(rows, top_k=5, min_customers=5):
    buyers = {}
    for c, p, q in rows:
        buyers.setdefault(p, {}).setdefault(c, 0)
        buyers[p][c] += q
    products = sorted(p for p, cs in buyers.items() if len(cs) >= min_customers)
    custs = sorted({c for p in products for c in buyers[p]})
    w = np.zeros((len(products), len(custs)))
    for i, p in enumerate(products):
        for c, q in buyers[p].items():
            w[i, custs.index(c)] = math.log1p(max(q, 1))
    norms = np.linalg.norm(w, axis=1)
    out = {}
    for i, p in enumerate(products):
        cands = []
        for j, r in enumerate(products):
            shared = int(((w[i] > 0) & (w[j] > 0)).sum())
            if i != j and shared:
                cands.append((-round(max(0.0, w[i] @ w[j] / (norms[i] * norms[j])), 9), r, shared))
        out[p] = [(rank + 1, r, -s, sh) for rank, (s, r, sh) in enumerate(sorted(cands)[:top_k])]
    return out


def test_neighbors_match_dense_cosine(spark):
    ledger, rows = _ledger(spark)
    got = {}
    for r in product_neighbors(ledger).collect():
        got.setdefault(r["product"], []).append((r["rank"], r["recommended_product"], r["similarity"],
                                                 r["shared_customers"]))
    want = _expected(rows)
    assert set(got) == {p for p, v in want.items() if v}
    for p, lst in got.items():
        lst.sort()
        assert [(a, b, d) for a, b, _, d in lst] == [(a, b, d) for a, b, _, d in want[p]]
        for (_, _, s1, _), (_, _, s2, _) in zip(lst, want[p]):
            assert abs(s1 - s2) < 1e-9 and 0.0 <= s1 <= 1.0


def test_anchor_lookups(spark):
    ledger, _ = _ledger(spark)
    nb = product_neighbors(ledger)
    # typed look-ups made up for the test: padded, lower case, unknown, empty, null, zero limit
    req = spark.createDataFrame([(1, "  product a\t", None), (2, "PRODUCT A", 2), (3, "nope", 5), (4, "", 5),
                                 (5, None, 5), (6, "product a", 0)], "request_id long, product string, max_results int")
    got = anchor_recommendations(req, nb).collect()
    by = {}
    for r in got:
        by.setdefault(r["request_id"], []).append(r["rank"])
    assert sorted(by) == [1, 2]
    assert sorted(by[2]) == [1, 2] and len(by[1]) <= 5


@pytest.mark.parametrize("sampled_customers, least_recall", [(2_000, 1.0), (20, 0.9)])
def test_approximate_neighbors_recall_and_exact_scores(spark, small_dir, sampled_customers, least_recall):
    """The approximate job finds the exact neighbours, nearly all from few customers too, and scores them exactly."""
    from tillroll.plans.context import context

    ledger = context(spark, small_dir).enriched()
    exact = {(r["product"], r["recommended_product"]): r["similarity"] for r in product_neighbors(ledger).collect()}
    approx = approx_product_neighbors(ledger, sampled_customers=sampled_customers).collect()
    found = {(r["product"], r["recommended_product"]): r["similarity"] for r in approx}
    assert len(found.keys() & exact.keys()) >= least_recall * len(exact)
    assert all(abs(found[pair] - exact[pair]) < 1e-9 for pair in found.keys() & exact.keys())
    assert all(1 <= r["rank"] <= 5 for r in approx)
