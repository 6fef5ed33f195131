"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed from left to right into phrases, each the shortest stretch that is not a phrase yet.
Texts that would help to compress each other have many phrases in common.  The fingerprint keeps the
smallest hash in each of 128 bins of the phrase set, one byte each, so the share of equal bytes estimates
the similarity of two phrase sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.occurrences import parts_of
from tillroll.llm.storage import in_order, range_starts, read_columns
from tillroll.llm.textcols import mix, slices

BINS = 128


def phrases(text: str, known: list[str] | None = None) -> list[str]:
    """Phrases of a text; with ``known``, those that follow these phrases.  Only the last may repeat one."""
    seen, found = set(known or ()), []
    at, n, size = 0, len(text), 1
    while at < n:
        # every start of a phrase is a phrase, so the length is found from the last one's up or down
        if text[at:at + size] in seen:
            size += 1
            while at + size <= n and text[at:at + size] in seen:
                size += 1
        else:
            while size > 1 and text[at:at + size - 1] not in seen:
                size -= 1
        phrase = text[at:at + size]
        seen.add(phrase)
        found.append(phrase)
        at += size
    return found


def fingerprint(hashes: np.ndarray) -> np.ndarray:
    """One byte per bin from the smallest hash in it; 0 marks an empty bin."""
    out = np.zeros(BINS, np.uint8)
    down = np.sort(hashes)[::-1]
    out[(down % np.uint64(BINS)).astype(np.int64)] = mix(down) % np.uint64(255) + np.uint64(1)  # the smallest is written last
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated similarity of two phrase sets, 0 to 1; two empty texts are alike."""
    used = (a > 0) | (b > 0)
    return float((a[used] == b[used]).mean()) if used.any() else 1.0


class Parsed:
    """A text with its phrases, their hashes and its fingerprint."""

    def __init__(self, text: str, known: list[str] | None = None, known_hashes: np.ndarray | None = None, start: int = 0):
        from xxhash import xxh3_64_intdigest

        self.text = text
        new = phrases(text[start:] if start else text, known)
        hashes = np.fromiter((xxh3_64_intdigest(x.encode()) for x in new), np.uint64, len(new))
        self.phrases = known + new if known else new
        self.hashes = np.concatenate([known_hashes, hashes]) if known else hashes
        self.fingerprint = fingerprint(self.hashes)

    def edited(self, end: str) -> "Parsed":
        """This text with its last characters replaced by as many or fewer of ``end``, a quarter of its length."""
        cut = len(self.text) - len(self.text) // 4
        ends = np.cumsum(np.fromiter(map(len, self.phrases), np.int64, len(self.phrases)))
        same = int(np.searchsorted(ends, cut, "right"))
        if same == len(ends):
            same -= same > 0  # the last phrase may go on
        start = int(ends[same - 1]) if same else 0
        return Parsed(self.text[:cut] + end[:len(self.text) - cut], self.phrases[:same], self.hashes[:same], start)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document against its edited text and the next document; rows come in order, the next part's first last."""
    last: tuple[int, Parsed] | None = None
    for batch in slices(batches):
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            now = Parsed(text or "")
            if last is not None:
                one, edited = last[1], last[1].edited(now.text)
                rows.append((last[0], len(one.text), hashlib.sha256(edited.text.encode()).hexdigest(),
                             one.fingerprint.tobytes().hex(), edited.fingerprint.tobytes().hex(),
                             likeness(one.fingerprint, edited.fingerprint), likeness(one.fingerprint, now.fingerprint)))
            last = doc_id, now
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], [
                "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text and of an edited version, with their likeness and that to the next document.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text`` (null counts as empty); other columns are ignored.
    The edited version has its last quarter replaced by the start of the next document in ``doc_id`` order; the
    first document follows the last.
    """
    docs = docs.select("doc_id", "text")
    ordered = in_order(docs, range_starts(docs, parts_of(docs)), ahead=True)
    return ordered.select("doc_id", "text").mapInArrow(
        _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase fingerprints of the ``documents`` table."""
    return compare_neighbours(read_columns(spark, data_dir, "documents", "doc_id", "text"))
