"""Toxicity scores from a linear classifier on character n-grams, scaled by naive Bayes ratios.

A text's features are the distinct runs of three to five characters in it.  Each feature is scaled by the
logarithm of how much more common it is in toxic texts than in others, and a logistic regression weighs
the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillroll.llm.storage import read_columns, stored
from tillroll.llm.textcols import _LOWER, mix, prefix_hash, slices, span_hash, utf8
from tillroll.llm.tokenizing import release

ORDERS = (3, 4, 5)
#: N-grams are hashed to this many features.
FEATURES = 1 << 18
#: Features with the surest ratios that the regression weighs.
SELECTED = 4096
#: Labelled texts that the classifier is fitted on at most, chosen by a hash of their id.
SAMPLE = 20_000
#: Bytes of text whose n-grams are made at a time; they take a hundred times as much memory.
SLICE = 1 << 19


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each hashed n-gram, most of them 0, and the score's offset."""

    weights: np.ndarray
    bias: float


def _ngrams(column: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature of each distinct wanted n-gram of each text, lower-cased in A-Z."""
    data, offsets = utf8(column)
    begins = (data & 0xC0) != 0x80
    edges = np.concatenate(([0], np.cumsum(begins)))[offsets]
    codes = np.frombuffer(_LOWER[data].tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    doc = np.repeat(np.arange(len(column)), np.diff(edges))
    sums = prefix_hash(mix(codes.astype(np.uint64) + np.uint64(1)))
    found = []
    for n in ORDERS:
        start = np.arange(max(0, len(codes) - n + 1))
        feature = (span_hash(sums, start, start + n) >> np.uint64(46)).astype(np.int64)
        own = np.flatnonzero(wanted[feature])
        own = own[doc[own] == doc[own + n - 1]]
        found.append(doc[own] * FEATURES + feature[own])
    pairs = np.unique(np.concatenate(found))
    return pairs // FEATURES, pairs % FEATURES


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other texts that have each feature."""
    count = np.zeros((2, FEATURES), np.int64)
    everything = np.ones(FEATURES, bool)
    release()
    for batch in slices(batches, size=SLICE):
        doc, feature = _ngrams(batch.column("text"), everything)
        toxic = batch.column("toxic").to_numpy()[doc]
        for kind in (0, 1):
            count[kind] += np.bincount(feature[toxic == kind], minlength=FEATURES)
    some = np.flatnonzero(count.any(axis=0))
    yield pa.record_batch({"feature": some, "others": count[0, some], "toxic": count[1, some]})


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit the classifier on up to ``sample`` labelled texts.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic`` (0, 1 or null); labels without a
    text are ignored.  The driver gets counts per hashed feature and the selected features of the sample.
    Without labels of both kinds, every text scores 0.5 or the share of the one kind's side.
    """
    chosen = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample)
    # at most ``sample`` rows of two numbers, so they fit any executor
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    n = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    found = texts.mapInArrow(_counts, "feature long, others long, toxic long").groupBy("feature").agg(
        F.sum("others").alias("others"), F.sum("toxic").alias("toxic")).toPandas()
    toxic, others = found["toxic"].to_numpy() + 1.0, found["others"].to_numpy() + 1.0
    ratio = np.log(toxic / (n.get(1, 0) + 2)) - np.log(others / (n.get(0, 0) + 2))
    sure = np.abs(ratio) / np.sqrt(1 / toxic + 1 / others)
    best = np.argsort(-sure, kind="stable")[:SELECTED]
    scale = np.zeros(FEATURES)
    scale[found["feature"].to_numpy()[best].astype(np.int64)] = ratio[best]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            doc, feature = _ngrams(batch.column("text"), scale != 0)
            edges = np.searchsorted(doc, np.arange(batch.num_rows + 1)).tolist()
            yield pa.record_batch({"toxic": batch.column("toxic"), "features": pa.array(
                [feature[a:b].astype(np.int32).tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())})

    rows = texts.mapInArrow(features, "toxic int, features binary").toPandas()
    weights, bias = _regression([np.frombuffer(x, np.int32) for x in rows["features"]], rows["toxic"].to_numpy(float), scale)
    return ToxicityModel((weights * scale).astype(np.float32), bias)


def _regression(rows: list[np.ndarray], y: np.ndarray, scale: np.ndarray, strength: float = 1e-4,
                steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on scaled 0/1 features with a squared penalty, by accelerated gradient steps."""
    weights, bias = np.zeros(len(scale)), 0.0
    if not len(y):
        return weights, bias
    columns = np.concatenate([*rows, np.zeros(0, np.int32)]).astype(np.int64)
    row = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    used, columns = np.unique(columns, return_inverse=True)
    values = scale[used][columns]
    rate = 4 / (1 + np.bincount(row, values**2, len(y)).mean() + strength)
    w = ahead = np.zeros(len(used))
    b = b_ahead = 0.0
    for step in range(steps):
        error = 1 / (1 + np.exp(-np.clip(np.bincount(row, values * ahead[columns], len(y)) + b_ahead, -50, 50))) - y
        new = ahead - rate * (np.bincount(columns, values * error[row], len(used)) / len(y) + strength * ahead)
        new_b = b_ahead - rate * error.mean()
        pull = step / (step + 3)
        ahead, b_ahead = new + pull * (new - w), new_b + pull * (new_b - b)
        w, b = new, new_b
    weights[used] = w
    return weights, float(b)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score of every text from 0 to 1, as ``doc_id`` and ``score``; null and empty texts get the model's offset.

    ``docs`` needs ``doc_id`` and ``text``; nothing else is read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in slices(batches, size=SLICE):
            doc, feature = _ngrams(batch.column("text"), model.weights != 0)
            total = np.bincount(doc, model.weights[feature], batch.num_rows) + model.bias
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": 1 / (1 + np.exp(-np.clip(total, -50, 50)))})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of all, by the checksum of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the ``documents`` table with a classifier fitted on the ``labels`` of documents not held out."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    labels = read_columns(spark, data_dir, "labels", "doc_id", "toxic")
    model = fit_toxicity(docs, labels.where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
