"""Distributed order operators against brute-force single-window versions."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.ordered import first_n_per_group, global_rank, likely_matches, rank_within_groups


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    # keys with a hot group (half of all rows), nulls and repeats; made up for the test
    out = []
    for i in range(1, n + 1):
        hot = rnd.random() < 0.5
        a = "hot" if hot else rnd.choice(["x", "y", None, "z"])
        b = None if hot else rnd.choice([1, 2, None])
        out.append((i, a, b, float(rnd.randint(0, 20))))
    return out


def test_rank_within_groups_matches_row_number(spark):
    df = spark.createDataFrame(_rows(), "id long, a string, b int, v double").repartition(5)
    got = rank_within_groups(df, ["a", "b"], ["id"], [F.floor(F.col("id") / 7)], "size", "rank")
    w = Window.partitionBy("a", "b")
    want = df.withColumn("size", F.count(F.lit(1)).over(w)).withColumn("rank", F.row_number().over(w.orderBy("id")))
    assert sorted(got.select("id", "size", "rank").collect()) == sorted(want.select("id", "size", "rank").collect())


def test_groups_too_large_for_one_task_are_ranked_in_pieces(spark):
    df = spark.createDataFrame(_rows(), "id long, a string, b int, v double").repartition(5)
    keys, order, buckets = ["a", "b"], ["id"], [F.floor(F.col("id") / 7)]
    whole, pieces = (rank_within_groups(df, keys, order, buckets, hot_rows=n) for n in (1000, 20))
    assert sorted(whole.select("id", "group_size", "group_rank").collect()) == sorted(pieces.select("id", "group_size", "group_rank").collect())


def test_rows_without_a_like_are_not_shuffled(spark, tmp_path):
    # made up: long texts of which few repeat
    df = spark.range(20_000).select("id", F.sha2(F.greatest("id", F.lit(50)).cast("string"), 512).alias("text"))
    ranked = rank_within_groups(df, ["text"], ["id"], [F.floor(F.col("id") / 1000)])
    ranked.write.parquet(str(tmp_path / "ranked"))
    rows = spark.read.parquet(str(tmp_path / "ranked"))
    assert rows.where("group_size = 1 and group_rank = 1").count() == 20_000 - 51
    assert [tuple(r) for r in rows.where("group_size > 1").select("id", "group_size", "group_rank").orderBy("id").collect()] == [
        (i, 51, i + 1) for i in range(51)]
    order = rows.where("group_size = 1").groupBy(F.input_file_name()).agg(F.max("id") - F.min("id") + 1 - F.count("*"))
    assert all(gaps == 0 for _, gaps in order.collect())  # neighbours have stayed together


def test_hashes_are_no_longer_kept_when_rows_are_ranked(spark, capsys):
    df = spark.createDataFrame(_rows(), "id long, a string, b int, v double")
    rank_within_groups(df, ["a", "b"], ["id"], [F.floor(F.col("id") / 7)]).where("group_size = 1 and group_rank = 1").explain()
    plan = capsys.readouterr().out
    assert "tillroll-round-" in plan and "bit_or" not in plan  # the bits come from a stored table


def test_global_rank_and_running_sum(spark):
    df = spark.createDataFrame(_rows(), "id long, a string, b int, v double").repartition(7)
    got = global_rank(df, [F.col("v").desc(), F.col("id").asc()], value_col="v", rank_col="r",
                      running_col="run", partitions=5)
    rows = sorted(df.collect(), key=lambda r: (-r["v"], r["id"]))
    expect, run = {}, 0.0
    for i, r in enumerate(rows, 1):
        run += r["v"]
        expect[r["id"]] = (i, run)
    assert {r["id"]: (r["r"], r["run"]) for r in got.collect()} == expect


def test_first_n_per_group(spark):
    df = spark.createDataFrame(_rows(), "id long, a string, b int, v double").repartition(3)
    got = first_n_per_group(df, ["a"], "id", 37, bucket_rows=8)
    w = Window.partitionBy("a").orderBy("id")
    want = df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 37).drop("_r")
    assert sorted(got.select("id").collect()) == sorted(want.select("id").collect())


def test_likely_matches_keep_every_partner_and_little_else(spark):
    rows, others = spark.range(100_000).selectExpr("id", "cast(id as string) as text"), spark.range(0, 200_000, 1000).selectExpr("id", "cast(id as string) as text")
    kept = {r.id for r in likely_matches(rows, others, ["id", "text"]).collect()}
    assert set(range(0, 100_000, 1000)) <= kept and len(kept) < 200
