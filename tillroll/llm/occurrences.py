"""Finding hashes that occur more than once in a corpus, with places packed into binary columns.

A place is a document and a position in it.  Tasks send the hashes of their texts to parts by hash value;
what meets its like there is reported back per document.  A hash that repeats within one task's slice of
texts is settled there and sent once, so a passage found in a third of all documents costs its part one
entry for each slice, not one for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, functions as F

from tillroll.llm.textcols import mix

SENT = "part int, settled boolean, hashes binary, docs binary, positions binary, known binary, checks binary"
HOMEWARD = "part int, docs binary, positions binary"
FOUND = "doc_id long, positions binary"


def parts_of(df: DataFrame) -> int:
    """Number of parts: the session's number of shuffle partitions, which grows with the input."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of equal values in a sorted array."""
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return first, np.diff(np.append(first, len(keys)))


def _alike(hashes: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by hash, and by second hash where there is one; first index and length of each run of equal ones."""
    if not len(checks):
        order = np.argsort(hashes)
        return order, *runs(hashes[order])
    order = np.lexsort((checks, hashes))
    hashes, checks = hashes[order], checks[order]
    return order, *runs(np.cumsum(np.concatenate(([False], (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])))))


def packed(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def send(hashes: np.ndarray, docs: np.ndarray, positions: np.ndarray, parts: int,
         checks: np.ndarray = np.zeros(0, np.uint64)) -> Iterator[pa.RecordBatch]:
    """One slice's places, by part; those whose hash repeats in the slice are settled.

    With ``checks``, a second hash of each place, only places with both hashes equal count as repeated.  A job
    needs it where nothing later looks at the text again: among 10^12 places, many share one hash by chance.
    """
    order, first, length = _alike(hashes, checks)
    hashes, docs, positions = hashes[order], docs[order], positions[order].astype(np.int32)
    checks = checks[order] if len(checks) else checks
    again = np.repeat(length > 1, length)
    part = (hashes[first] % np.uint64(parts)).astype(np.int32)
    by_part = np.argsort(part, kind="stable")
    at, count = runs(part[by_part])
    rows = []
    for a, n in zip(at.tolist(), count.tolist()):
        own = first[by_part[a:a + n]]
        rows.append((int(part[by_part[a]]), False, packed(hashes[own]), packed(docs[own]), packed(positions[own]), packed(again[own]),
                     packed(checks[own]) if len(checks) else b""))
    if again.any():
        rows.append((int(part[0]), True, b"", packed(docs[again]), packed(positions[again]), b"", b""))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (
            pa.int32(), pa.bool_(), *[pa.binary()] * 5))],
            ["part", "settled", "hashes", "docs", "positions", "known", "checks"])


def by_document(docs: np.ndarray, positions: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Places as one row per document."""
    if len(docs):
        order = np.argsort(docs, kind="stable")
        docs, positions = docs[order], positions[order]
        first, length = runs(docs)
        yield pa.record_batch({"doc_id": pa.array(docs[first]), "positions": pa.array(
            [packed(positions[a:a + n]) for a, n in zip(first.tolist(), length.tolist())], pa.binary())})


def joined(column: pa.Array, kind: type) -> np.ndarray:
    """All packed values of a binary column."""
    return np.frombuffer(b"".join(x.as_py() for x in column), kind)


def home_of(docs: np.ndarray, parts: int) -> np.ndarray:
    """The part that gathers a document's places."""
    return (mix(docs.astype(np.uint64)) % np.uint64(parts)).astype(np.int32)


def homeward(docs: np.ndarray, positions: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Places packed by the part that gathers their documents, so rows do not grow with documents times parts."""
    if len(docs):
        home = home_of(docs, parts)
        order = np.argsort(home, kind="stable")
        first, length = runs(home[order])
        rows = [order[a:a + n] for a, n in zip(first.tolist(), length.tolist())]
        yield pa.record_batch({"part": pa.array(home[order[first]]),
                               "docs": pa.array([packed(docs[row]) for row in rows], pa.binary()),
                               "positions": pa.array([packed(positions[row]) for row in rows], pa.binary())})


def _meet(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            settled = batch.filter(batch.column("settled"))
            yield from homeward(joined(settled.column("docs"), np.int64), joined(settled.column("positions"), np.int32), parts)
            got.append(tuple(joined(batch.filter(pa.compute.invert(batch.column("settled"))).column(c), t) for c, t in (
                ("hashes", np.uint64), ("docs", np.int64), ("positions", np.int32), ("known", np.bool_), ("checks", np.uint64))))
        if got:
            hashes, docs, positions, known, checks = map(np.concatenate, zip(*got))
            order, _, length = _alike(hashes, checks)
            found = order[np.repeat(length > 1, length)]
            # those known to repeat were settled where they came from
            found = found[~known[found]]
            yield from homeward(docs[found], positions[found], parts)
    return run


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    got = [(joined(batch.column("docs"), np.int64), joined(batch.column("positions"), np.int32)) for batch in batches]
    if got:
        yield from by_document(*map(np.concatenate, zip(*got)))


def gathered(places: DataFrame) -> DataFrame:
    """Places sent home, as one row per document (``doc_id``, ``positions``)."""
    found = places.repartitionById(parts_of(places), F.col("part")).mapInArrow(_gather, FOUND)
    return found.select("doc_id", F.array("positions").alias("positions"))


def repeated(sent: DataFrame) -> DataFrame:
    """Places of all hashes that occur at two places or more, one row per document (``doc_id``, ``positions``)."""
    parts = parts_of(sent)
    return gathered(sent.repartitionById(parts, F.col("part")).mapInArrow(_meet(parts), HOMEWARD))
