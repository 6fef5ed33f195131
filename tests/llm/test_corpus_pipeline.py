"""The corpus pipeline over the smallest tables."""

import os
import random

import corpus_pipeline
from pyspark.sql import functions as F

from tillroll.llm.toxicity import held_out


def packed_ids(spark, tmp_path, change):
    """Tokens of each document that the whole pipeline returns for the smallest tables, with changed documents."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    change(spark.read.parquet(f"{source}/documents.parquet")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    return {r[0]: r[1] for r in out.groupBy("doc_id").agg(F.sum("length")).collect()}


def test_each_stage_keeps_the_columns_and_only_takes_documents_away(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumnRenamed("source", "positions")
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, data_dir)
        out.write.parquet(f"{tmp_path}/{i}")
        after = spark.read.parquet(f"{tmp_path}/{i}")
        ids = {r[0] for r in after.select("doc_id").distinct().collect()}
        assert ids and ids <= {r[0] for r in docs.select("doc_id").collect()}, name
        if i < len(corpus_pipeline.STAGES) - 1:
            assert after.columns == docs.columns
        docs = after


def test_a_repeated_row_stays_once(spark, tmp_path):
    plain = packed_ids(spark, tmp_path / "plain", lambda docs: docs)
    again = sorted(plain, key=plain.get)[-3:]
    assert packed_ids(spark, tmp_path / "again", lambda docs: docs.unionByName(docs.where(F.col("doc_id").isin(again)))) == plain


def test_documents_without_an_id_stay(spark, tmp_path):
    plain = packed_ids(spark, tmp_path / "plain", lambda docs: docs)
    # the toxicity classifier is not fitted on held-out documents, so it stays the same without their ids
    unnamed = [r[0] for r in spark.createDataFrame([(i,) for i in sorted(plain)], "doc_id long").where(held_out()).take(3)]
    found = packed_ids(spark, tmp_path / "unnamed", lambda docs: docs.withColumn(
        "doc_id", F.when(~F.col("doc_id").isin(unnamed), F.col("doc_id"))))
    assert found.pop(None) == sum(plain.pop(i) for i in unnamed)
    assert found == plain


def test_any_columns_and_a_very_long_text(spark, tmp_path):
    draw = random.Random(2)
    words = [f"{a}{b}{c}" for a in ("ta", "ri", "mo") for b in ("len", "sti", "ka") for c in ("", "r", "nd", "ta")]
    made_up = " ".join(draw.choices(words, k=500_000))  # 2.5 MB, more than operators take at a time
    found = packed_ids(spark, tmp_path, lambda docs: docs.where("doc_id <> 3").unionByName(docs.where("doc_id = 3").withColumn(
        "text", F.lit(made_up))).withColumns({c: F.lit(7) for c in ("kept_text", "_row_key", "key", "row", "component_id", "score")}))
    assert len(found) > 50


def test_no_documents(spark, tmp_path):
    assert packed_ids(spark, tmp_path, lambda docs: docs.limit(0)) == {}
