"""Removal of word sequences that repeat anywhere in a corpus, by level-wise doubling.

A run of ``size`` words can repeat only if the shorter runs in it do.  So the first level looks at windows
of a quarter of that length, and what repeats there is alone extended to twice the length, until the full
length is reached or no candidate is left.  Below the full length, one short window stands for each long
one: that with the smallest hash in it, which is the same wherever the long one occurs.  So only one window
in fourteen is counted at the first level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm.occurrences import SENT, parts_of, repeated, send
from tillroll.llm.storage import read_columns, stored
from tillroll.llm.textcols import Words, mix, slices, window_hash


def least_in_reach(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Position of the leftmost smallest among each ``reach`` consecutive hashes."""
    best, width = np.arange(len(hashes)), 1
    while width < reach and len(best):  # two stretches cover one of up to twice their length
        step = min(width, reach - width)
        left, right = best[:-step], best[step:]
        best = np.where(hashes[right] < hashes[left], right, left)
        width += step
    return best


def marked(batch: pa.RecordBatch, first: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words or bytes, counted over the batch, a row's ``positions`` name."""
    out = np.zeros(n, bool)
    for start, found in zip(first.tolist(), batch.column("positions").to_pylist()):
        if found:
            out[start + np.frombuffer(b"".join(found), np.int32)] = True
    return out


def _level(size: int, length: int, before: int, parts: int):
    """Send the windows of ``length`` words that stand for a run of ``size`` words.

    ``before``: length of the level before, whose repeated windows the batch names; 0 at the first level.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            hashes = words.hashes()
            whole = np.flatnonzero(words.doc[:-size + 1 or None] == words.doc[size - 1:]) if len(hashes) >= size else np.zeros(0, np.int64)
            if before and len(whole):
                shorter = least_in_reach(window_hash(hashes, before), size - before + 1)
                whole = whole[marked(batch, words.first[:-1], len(hashes))[shorter[whole]]]
            if not len(whole):
                continue
            windows = window_hash(hashes, length)
            own = np.unique(least_in_reach(windows, size - length + 1)[whole])
            docs = words.doc[own]
            # words go by what the last level finds, so there a second hash has to agree
            checks = window_hash(mix(hashes), length)[own] if length == size else own[:0].astype(np.uint64)
            yield from send(windows[own], batch.column("doc_id").to_numpy()[docs], own - words.first[docs], parts, checks)
    return run


def _remove(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            starts = np.flatnonzero(marked(batch, words.first[:-1], len(words.start)))
            cover = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(cover, starts, 1)
            np.add.at(cover, starts + size, -1)
            gone = np.cumsum(cover)[:-1] > 0
            raw, texts = words.data.tobytes(), []
            keep = np.flatnonzero(~gone)
            spans = list(zip(words.start[keep].tolist(), words.end[keep].tolist()))
            at = np.searchsorted(keep, words.first).tolist()
            texts = [b" ".join([raw[a:b] for a, b in spans[i:j]]).decode("utf-8", "replace") for i, j in zip(at[:-1], at[1:])]
            removed = words.count - np.diff(at)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(words.count),
                                   "n_removed": pa.array(removed), "kept_text": pa.array(texts, pa.string())})
    return run


def remove_repeats(docs: DataFrame, size: int = 35) -> DataFrame:
    """Remove every word that lies in a run of ``size`` words which also starts anywhere else.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are ignored.  Words are runs of
    characters other than ASCII white space, compared unchanged; runs lie within one document and are judged
    on the input, so all copies of a passage go.  Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the other words joined by single spaces (empty for null, empty or fully removed texts).
    """
    docs = docs.select("doc_id", "text")
    parts, left, before, found = parts_of(docs), docs, 0, None
    for length in dict.fromkeys((-(-size // 4), -(-size // 2), size)):
        sent = left.mapInArrow(_level(size, length, before, parts), SENT)
        found = stored(repeated(sent), f"repeated_{length}")
        if length == size or found.isEmpty():
            break
        left, before = stored(docs.join(found, "doc_id") if not before else
                              left.drop("positions").join(found, "doc_id"), f"left_{length}"), length
    return docs.join(found, "doc_id", "left").mapInArrow(
        _remove(size), "doc_id long, n_words long, n_removed long, kept_text string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated runs of 35 words from the ``documents`` table; kept texts are given by hash."""
    kept = remove_repeats(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
