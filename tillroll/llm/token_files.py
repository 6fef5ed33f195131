"""Token-id files of directly addressable codes: any token can be read without decoding a block.

Ids are split into chunks of eight bits.  The first level holds the lowest chunk of every id and a bitmap
that says which ids continue; the next level holds only the second chunks of those, and so on.  A
directory of running bit counts per 64 ids leads from a position to its place in the next level, so
frequent short ids take one byte and a look-up takes a few array reads.

A file is a Parquet table with one row per segment of whole documents, in ``doc_id`` order.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm.storage import in_order, range_starts, read_columns, stored
from tillroll.llm.textcols import slices
from tillroll.llm.tokenizing import shared, text_ids, tokenizers_encoder, vocabulary

#: Tokens after which a segment ends with the document at hand.
SEGMENT = 1 << 20

SCHEMA = ("part int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, "
          "levels array<struct<chunks: binary, more: binary, ranks: binary>>")

_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of an array of ids."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bits = np.packbits(np.concatenate([more, np.zeros(-len(more) % 64, bool)]), bitorder="little")
        counts = np.bitwise_count(bits.view(np.uint64)).astype(np.uint32)
        levels.append({"chunks": (rest & 255).astype(np.uint8).tobytes(), "more": bits.tobytes(),
                       "ranks": (np.cumsum(counts, dtype=np.uint32) - counts).tobytes()})
        rest = rest[more] >> 8
    return levels


def tokens_at(levels: list[Mapping[str, bytes]], positions: np.ndarray) -> np.ndarray:
    """The ids at any positions of a segment, each found on its own."""
    out = np.zeros(len(positions), np.uint32)
    open_, at = np.arange(len(positions)), np.asarray(positions, np.int64)
    for depth, level in enumerate(levels):
        if not len(open_):
            break
        out[open_] |= np.frombuffer(level["chunks"], np.uint8)[at].astype(np.uint32) << np.uint32(8 * depth)
        word, bit = np.frombuffer(level["more"], np.uint64)[at // 64], (at % 64).astype(np.uint64)
        on = (word >> bit) & np.uint64(1) == 1
        below = word[on] & ((np.uint64(1) << bit[on]) - np.uint64(1))
        at = np.frombuffer(level["ranks"], np.uint32)[at[on] // 64] + np.bitwise_count(below).astype(np.int64)
        open_ = open_[on]
    return out


def _segments(file: bytes, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared(tokenizers_encoder, file)
        start, size, part = 0, 0, 0
        doc_ids: list[int] = []
        found: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            return pa.record_batch({
                "part": pa.array([part], pa.int32()), "start": [start], "n_tokens": [size], "doc_ids": [doc_ids],
                "lengths": [[len(x) for x in found]], "levels": pa.array([encode_levels(np.concatenate(found))], pa.list_(_LEVEL))})

        for batch in slices(batches):
            part = batch.column("part")[0].as_py()
            ids, at = text_ids(encoder, batch.column("text"))
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), at[:-1], at[1:]):
                doc_ids.append(doc_id)
                found.append(np.append(ids[a:b], np.uint32(end_id)))
                size += len(found[-1])
                if size >= SEGMENT:
                    yield segment()
                    start, size, doc_ids, found = start + size, 0, [], []
        if found:
            yield segment()
    return run


def write_tokens(docs: DataFrame, tokenizer: bytes, end_id: int) -> DataFrame:
    """Write the ids of all texts, each followed by ``end_id``, in ``doc_id`` order; returns the file's segments.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text`` (null counts as empty); other columns are
    ignored.  ``start`` counts from the first token of the segment's ``part``; parts follow in order.
    """
    docs = docs.select("doc_id", "text")
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = in_order(docs, range_starts(docs, ranges)).select("part", "doc_id", "text")
    return stored(ordered.mapInArrow(_segments(tokenizer, end_id), SCHEMA), "tokens")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = tokens_at(row["levels"], np.arange(row["n_tokens"]))
            length = np.array(row["lengths"])
            at = np.cumsum(length) - length
            yield pa.record_batch({
                "part": pa.array([row["part"]] * len(at), pa.int32()), "doc_id": row["doc_ids"],
                "start": pa.array(row["start"] + at), "ids": pa.array([ids[a:a + n].astype("<u4").tobytes() for a, n in zip(at, length)], pa.binary())})


def read_tokens(segments: DataFrame) -> DataFrame:
    """Documents of a token file: ``doc_id``, ``start`` (tokens of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.  One number per part passes through the driver.
    """
    totals = segments.groupBy("part").agg(F.sum("n_tokens")).orderBy("part").collect()
    before, at = [0] * (totals[-1][0] + 1 if totals else 1), 0
    for part, n in totals:
        before[part], at = at, at + n
    docs = segments.mapInArrow(_documents, "part int, doc_id long, start long, ids binary")
    offset = F.element_at(F.lit(before).cast("array<long>"), F.col("part") + 1)
    return docs.select("doc_id", (F.col("start") + offset).alias("start"), "ids")


def document_token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``documents`` table as a token file and check each document's ids as read back."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    tokens = read_tokens(write_tokens(docs, vocabulary("byte_bpe_50k.json"), end_id=2))
    return tokens.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
