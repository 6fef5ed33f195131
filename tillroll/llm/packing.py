"""Packing documents into training windows of equal size by multiway differencing.

Full windows are cut from long documents.  What is left is cut into smaller pieces, and the pieces of
many documents are divided into windows by the Karmarkar-Karp method: every piece starts as a division
of its own with one loaded window; the two divisions with the largest imbalance are merged again and
again, the fullest window of one with the emptiest of the other.  The windows come out nearly equal.
If one exceeds the capacity, the pieces are divided anew into one window more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm.storage import read_columns
from tillroll.llm.textcols import slices
from tillroll.llm.tokenizing import shared, text_ids, tokenizers_encoder, vocabulary

#: The rest of a document is cut into pieces of at most this share of a window.
SHARE = 4
#: Windows that are balanced together.
TOGETHER = 128

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Window of each piece, so that the sums of ``sizes`` per window are nearly equal."""
    load = {i: np.array([size]) for i, size in enumerate(sizes.tolist())}  # loaded windows, fullest first
    held = {i: np.array([i]) for i in load}  # the last piece of each loaded window; earlier ones follow by ``before``
    before = np.full(len(sizes), -1)
    first = np.arange(len(sizes))  # of the window that ends with a piece
    order = [(-int(size), i) for i, size in enumerate(sizes.tolist())]
    heapq.heapify(order)
    while len(order) > 1:
        (_, x), (_, y) = heapq.heappop(order), heapq.heappop(order)
        a, b, p, q = load.pop(x), load.pop(y), held.pop(x), held.pop(y)
        alone = min(len(b), windows - len(a))  # the fullest of b meet empty windows, the others the emptiest of a
        total, last = np.concatenate([a, b[:alone]]), np.concatenate([p, q[:alone]])
        if alone < len(b):
            mine = np.arange(windows - len(b), len(a))
            other = windows - 1 - mine
            total[mine] += b[other]
            before[first[p[mine]]] = q[other]
            first[p[mine]] = first[q[other]]
        down = np.argsort(-total, kind="stable")
        load[x], held[x] = total[down], last[down]
        heapq.heappush(order, (-int(load[x][0] - (load[x][-1] if len(total) == windows else 0)), x))
    out = np.zeros(len(sizes), np.int64)
    for window, piece in enumerate(next(iter(held.values())).tolist() if held else []):
        while piece >= 0:
            out[piece] = window
            piece = before[piece]
    return out


def divide(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Window of each piece, with at most ``capacity`` in a window and as few windows as differencing allows."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        found = difference(sizes, windows)
        if np.bincount(found, sizes, windows).max(initial=0) <= capacity:
            return found
        windows += 1


def _pack(file: bytes, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = shared(tokenizers_encoder, file)
        sequence = TaskContext.get().partitionId() << 32
        size = max(1, capacity // SHARE)
        rest: list[tuple[int, int, int, np.ndarray]] = []  # document, start, tokens of the document, ids
        waiting = 0

        def rows(pieces: list[tuple[int, int, int, np.ndarray]], window: np.ndarray) -> pa.RecordBatch:
            nonlocal sequence
            length = np.array([len(x[3]) for x in pieces])
            order = np.argsort(window, kind="stable")
            ends = np.cumsum(length[order])
            opens = np.concatenate(([True], np.diff(window[order]) != 0))
            offset = ends - length[order]
            offset -= np.maximum.accumulate(np.where(opens, offset, 0))
            docs, start, total, ids = zip(*(pieces[i] for i in order))
            out = pa.record_batch({
                "doc_id": pa.array(docs, pa.int64()), "start": start, "length": length[order], "doc_tokens": total,
                "sequence_id": sequence + np.cumsum(opens) - 1, "offset": offset,
                "ids": pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())})
            sequence += int(opens.sum())
            return out

        for batch in slices(batches):
            ids, at = text_ids(encoder, batch.column("text"))
            full = []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), at[:-1], at[1:]):
                own = np.append(ids[a:b], np.uint32(end_id))
                whole = len(own) // capacity * capacity
                full += [(doc_id, i, len(own), own[i:i + capacity]) for i in range(0, whole, capacity)]
                rest += [(doc_id, i, len(own), own[i:i + size]) for i in range(whole, len(own), size)]
                waiting += len(own) - whole
                if waiting >= TOGETHER * capacity:
                    yield rows(rest, divide(np.array([len(x[3]) for x in rest]), capacity))
                    rest, waiting = [], 0
            if full:
                yield rows(full, np.arange(len(full)))
        if rest:
            yield rows(rest, divide(np.array([len(x[3]) for x in rest]), capacity))
    return run


def pack_documents(docs: DataFrame, tokenizer: bytes, end_id: int, capacity: int = 1024) -> DataFrame:
    """Token sequences of at most ``capacity`` ids, as the pieces of documents they are made of.

    ``docs`` needs ``doc_id`` and ``text`` (null counts as empty); other columns are ignored.  ``end_id``
    follows every document.  Each id lies in one piece: ``start`` is its place in the document,
    ``sequence_id`` and ``offset`` its place in the output, ``ids`` its little-endian unsigned 32-bit
    ids.  Documents are packed with others of the same input partition, so nothing is shuffled; the
    last windows of a partition may be less full.
    """
    return docs.select("doc_id", "text").mapInArrow(_pack(tokenizer, end_id, capacity), SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the ``documents`` table into sequences of 1024 tokens; each piece with a checksum of its ids."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"), end_id=0).withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
