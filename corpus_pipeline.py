"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a table that is stored and read again as the next
stage's documents.  All but the last return the columns of ``documents``, whatever others there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm.fertility import judge
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.packing import pack_documents
from tillroll.llm.storage import read_columns, stored
from tillroll.llm.substring_duplicates import remove_repeats
from tillroll.llm.tokenizing import vocabulary
from tillroll.llm.toxicity import fit_toxicity, held_out, score_toxicity


def keyed(docs: DataFrame, *columns: str) -> DataFrame:
    """Whole rows as ``row``, so that any column names will do, with a ``key``.

    The key is a hash of ``doc_id`` and the named columns, which all rows have, whatever their ``doc_id`` is.
    """
    return docs.select(F.xxhash64("doc_id", *columns).alias("key"), F.struct("*").alias("row"))


def by_key(rows: DataFrame, *columns: str) -> DataFrame:
    """The named columns of the rows, with the key as ``doc_id``."""
    return rows.select(F.col("key").alias("doc_id"), *(F.col("row")[c].alias(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the table ``labels`` gives a toxicity score under 0.3.

    Null and empty texts have nothing toxic in them and get the score of a text without known features.
    """
    labels = read_columns(spark, data_dir, "labels", "doc_id", "toxic").where(~held_out())
    rows = keyed(docs, "text")
    scores = score_toxicity(by_key(rows, "text"), fit_toxicity(docs, labels))
    toxic = scores.where("score >= 0.3").select(F.col("doc_id").alias("key"))
    return rows.join(toxic, "key", "left_anti").select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules.  Null, empty and other texts of fewer than 20 words do not."""
    rows = keyed(docs, "text", "lang")
    texts = by_key(rows, "text", "lang", *{"source"}.intersection(docs.columns))
    good = judge(texts, vocabulary("piece_bpe_32k.model")).where("kept").select(F.col("doc_id").alias("key"))
    return rows.join(good, "key", "left_semi").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates: one with the smallest ``doc_id``.

    Rows that repeat both ``doc_id`` and text are copies like any others, so one of them stays.
    """
    rows = keyed(docs, "text")
    groups = near_duplicates(by_key(rows, "text")).select(F.col("doc_id").alias("key"), "component_id").distinct()
    doc_id = F.col("row")["doc_id"].alias("doc_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key", "n")).alias("first")
    chosen = stored(rows.groupBy("key", doc_id).agg(F.count("*").alias("n")).join(groups, "key").groupBy("component_id").agg(
        first).select("first.key", "first.n"), "chosen")
    repeated = chosen.where("n > 1")
    kept = rows.join(chosen.where("n = 1"), "key", "left_semi")
    if not repeated.isEmpty():
        kept = kept.unionByName(rows.join(repeated, "key", "left_semi").dropDuplicates(["key"]))
    return kept.select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 35 words or more that occur elsewhere; texts that are left empty go.

    Texts without such a passage stay as they are, null ones too; in the others, single spaces join the words left.
    """
    rows = keyed(docs, "text")
    cut = remove_repeats(by_key(rows, "text")).where("n_removed > 0").select(F.col("doc_id").alias("key"), "kept_text")
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return rows.join(cut, "key", "left").where("kept_text is null or kept_text <> ''").select(*(
        F.when(F.col("kept_text").isNotNull(), changed[c]).otherwise(F.col("row")[c]).alias(c) if c in changed
        else F.col("row")[c].alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of up to 1024 tokens, as pieces of documents with their ids; id 50256 ends a document."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"), end_id=50256)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
