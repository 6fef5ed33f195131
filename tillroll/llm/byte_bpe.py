"""Byte-level BPE encoding and decoding from a rank file.

Words (matches of the split pattern) that are tokens themselves are resolved by a minimal perfect hash
over the vocabulary.  The others are merged from single bytes: the bytes form a linked list, and a heap
gives the adjacent pair of lowest rank, leftmost first, until no pair is in the vocabulary.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.storage import read_columns
from tillroll.llm.textcols import slices
from tillroll.llm.tokenizing import Remembered, shared, text_ids, vocabulary

#: The split pattern of the vocabulary: contractions, words, numbers and marks with a space before, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class PerfectHash:
    """Minimal perfect hash: each of n keys has a slot of its own among n.

    Keys fall into buckets.  A bucket's number displaces its keys to free slots; buckets with one key
    name their slot directly, as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        from xxhash import xxh3_64_intdigest

        self.hash = xxh3_64_intdigest
        self.size = max(1, len(keys))
        buckets: list[list[bytes]] = [[] for _ in range(self.size)]
        for key in keys:
            buckets[self.hash(key) % self.size].append(key)
        self.shift = [0] * self.size
        self.keys: list[bytes | None] = [None] * self.size
        order = sorted(range(self.size), key=lambda i: -len(buckets[i]))
        free = self.size - 1
        for i in order:
            bucket = buckets[i]
            if len(bucket) > 1:
                seed = 1
                while True:
                    slots = [self.hash(key, seed) % self.size for key in bucket]
                    if len(set(slots)) == len(slots) and all(self.keys[slot] is None for slot in slots):
                        break
                    seed += 1
                self.shift[i] = seed
                for slot, key in zip(slots, bucket):
                    self.keys[slot] = key
            elif bucket:
                while self.keys[free] is not None:
                    free -= 1
                self.shift[i] = -free - 1
                self.keys[free] = bucket[0]

    def slot(self, key: bytes) -> int:
        """Slot of a key, or -1 for any other bytes."""
        shift = self.shift[self.hash(key) % self.size]
        slot = -shift - 1 if shift < 0 else self.hash(key, shift) % self.size
        return slot if self.keys[slot] == key else -1


class ByteBPE:
    """Encoder and decoder for the ranks in a file of lines ``base64(token) rank``."""

    def __init__(self, file: bytes):
        import regex

        self.split = regex.compile(PATTERN).findall
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}
        self.tokens: list[bytes] = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.decimal = [str(i) for i in range(len(self.tokens))]
        self.bytes = [ranks[bytes([i])] for i in range(256)]
        self.whole = PerfectHash(list(ranks))
        self.rank = [ranks[key] for key in self.whole.keys]
        #: Rank of each pair of tokens whose bytes together are a token.
        self.pairs = {(a, b): rank for token, rank in ranks.items() for i in range(1, len(token))
                      if (a := ranks.get(token[:i])) is not None and (b := ranks.get(token[i:])) is not None}

    def merge(self, word: bytes) -> list[int]:
        """Ids of a word that is not a token itself."""
        ids = [self.bytes[b] for b in word]
        pairs, n = self.pairs.get, len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i) for i in range(n - 1) if (rank := pairs((ids[i], ids[i + 1]))) is not None]
        heapify(heap)
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if ids[i] < 0 or j == n or pairs((ids[i], ids[j])) != rank:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j] = rank, -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (found := pairs((rank, ids[k]))) is not None:
                    heappush(heap, (found, i))
            h = before[i]
            if h >= 0 and (found := pairs((ids[h], rank))) is not None:
                heappush(heap, (found, h))
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> list[int]:
        """Ids of a text."""
        out: list[int] = []
        for word in self.split(text):
            raw = word.encode()
            slot = self.whole.slot(raw)
            if slot >= 0:
                out.append(self.rank[slot])
            else:
                out += self.merge(raw)
        return out

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def _encoder(file: bytes) -> tuple[ByteBPE, Remembered]:
    bpe = ByteBPE(file)
    return bpe, Remembered(lambda texts: [bpe.encode(text) for text in texts])


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Ids of every text (null counts as empty) as ``doc_id`` and ``ids``, little-endian unsigned 32-bit integers.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, remembered = shared(_encoder, ranks)
        for batch in slices(batches):
            ids, at = text_ids(remembered, batch.column("text"))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.array(
                [ids[a:b].astype("<u4").tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def check_round_trip(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Number of ids of each document and the hashes of its ids and of the bytes they decode to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, _ = shared(_encoder, ranks)
        for batch in batches:
            count, ids_hash, text_hash = [], [], []
            for raw in batch.column("ids"):
                ids = np.frombuffer(raw.as_py(), "<u4").tolist()
                count.append(len(ids))
                ids_hash.append(hashlib.sha256(" ".join(map(bpe.decimal.__getitem__, ids)).encode()).hexdigest())
                text_hash.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": pa.array(count, pa.int64()),
                                   "ids_sha256": pa.array(ids_hash, pa.string()), "decoded_sha256": pa.array(text_hash, pa.string())})

    return encoded.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the texts of the ``documents`` table and decode the ids again."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    return check_round_trip(encode_texts(docs, ranks), ranks)
