"""Counts of distinct invoices, customers and products that do not shuffle every line."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from tillroll.operators import affinity, reports, views

SCHEMA = ("invoice_no string, customer_key string, description_clean string, quantity int, gross decimal(38,4), return_value decimal(38,4), "
          "ready boolean, is_merchandise boolean")


def _lines(spark):
    """Made-up lines: product i sells i pieces a line, the dearest ones in too few invoices or to too few customers."""
    rnd, rows = random.Random(5), []
    for i in range(1, 121):
        for k in range(8 if i > 115 else 60):
            invoice = rnd.randrange(400)
            rows.append((str(invoice), str(invoice % (3 if 110 < i < 116 else 90)), f"P{i:03}", i, i, 0, rnd.random() < 0.9, i % 10 > 0))
    rows.append((None, None, "P001", 1, 1, 0, True, True))
    lines = spark.createDataFrame([(a, b, c, q, None, None, r, m) for a, b, c, q, _, _, r, m in rows], SCHEMA)
    money = F.when(F.col("ready"), F.col("quantity")).otherwise(0).cast("decimal(38,4)")
    return lines.withColumns({"gross": money, "return_value": F.lit(0).cast("decimal(38,4)")}).repartition(5)


def _best(lines, n):
    seen = defaultdict(lambda: [0, set(), set()])
    for r in lines.where("ready and is_merchandise").collect():
        p = seen[r.description_clean]
        p[0] += r.gross
        p[1].add(r.invoice_no)
        p[2].add(r.customer_key)
    found = [(name, g, len(o - {None}), len(c - {None})) for name, (g, o, c) in seen.items()]
    return sorted((x for x in found if x[2] >= 10 and x[3] >= 5), key=lambda x: (-x[1], x[0]))[:n]


def test_top_products_count_only_lines_of_products_that_can_win(spark):
    lines = _lines(spark).localCheckpoint()
    for n in (7, 500):
        for job in (reports.top_products, views.ready_top_products):
            got = [(r.description_clean, r.revenue, r.orders, r.customers) for r in job(lines, n).collect()]
            assert sorted(got, key=lambda x: (-x[1], x[0])) == _best(lines, n)
    left = reports.contending_lines(lines.where("is_merchandise"), 7)
    assert left.select("description_clean").distinct().count() < 25


def test_no_two_products_share_a_number(spark):
    # made-up names, so many that 32 bits do not tell them apart
    names = spark.range(300_000).select(F.concat(F.lit("MUG "), "id").alias("description_clean"))
    assert names.select(F.count_distinct(reports.product_number(names))).first()[0] == 300_000


def test_baskets_count_each_product_once(spark, capsys):
    lines = _lines(spark).localCheckpoint()
    want = lines.where("ready").groupBy("invoice_no").agg(F.count_distinct("description_clean").cast("double").alias("n"))
    assert sorted(views.invoice_baskets(lines).select("invoice_no", "products").collect(), key=str) == sorted(want.collect(), key=str)
    reports.basket_value_bands(lines).explain()
    assert "count(distinct" not in capsys.readouterr().out  # products are put together before the shuffle


def test_frequent_pairs_are_counted_over_all_baskets(spark):
    rnd = random.Random(8)
    baskets = [sorted({int(rnd.expovariate(0.1)) for _ in range(rnd.randrange(9))}) for _ in range(900)]
    want = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    found = affinity.frequent_pairs(spark.createDataFrame([(b,) for b in baskets], "products array<bigint>"), 12, interactions_per_task=300)
    got = {(r.p1, r.p2): r.shared for r in found.collect()}
    assert {p: n for p, n in got.items() if n >= 12} == {p: n for p, n in want.items() if n >= 12}
    assert all(want[p] == n for p, n in got.items()) and len(got) < len(want)
