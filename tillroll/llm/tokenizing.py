"""Whole texts to token ids with a public byte-level BPE vocabulary.

Byte-level BPE never merges across the start of a word or from a letter to punctuation, so a text's ids
are those of its pieces, cut there.  Each worker process encodes a piece once and looks it up afterwards.
Runs of white space, which Unicode has more of than ASCII, stay in one piece with what surrounds them.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa

from tillroll.llm.textcols import _SPACE, byte_values, prefix_hash, span_hash, utf8

#: Pieces that a worker process remembers before it starts anew; bounds its tables to 64 MB.
REMEMBERED = 2_000_000

#: UTF-8 of the white space beyond ASCII, by its first bytes, and which last bytes complete it.
_WIDE_SPACE = {b"\xc2": [0x85, 0xA0], b"\xe1\x9a": [0x80], b"\xe2\x80": [*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF],
               b"\xe2\x81": [0x9F], b"\xe3\x80": [0x80]}

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = np.zeros(256, bool)
_MARK[33:127] = True
_MARK[48:58] = _MARK[65:91] = _MARK[97:123] = False

_shared: dict[tuple, object] = {}


def shared(build, *args):
    """``build(*args)``, made once per worker process, so that tasks which follow each other share it.

    A worker keeps the latest only, so jobs with different vocabularies do not add up in its memory.
    """
    key = (build.__module__, build.__qualname__, *map(hash, args))
    if key not in _shared:
        _shared.clear()
        _shared[key] = build(*args)
    return _shared[key]


def release() -> None:
    """Free what ``shared`` keeps, in tasks that need the memory for other work."""
    _shared.clear()


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file, read where the job is started and sent along with its tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def white_space(data: np.ndarray) -> np.ndarray:
    """Bytes of white space characters, ASCII control characters from 28 to 31 included."""
    white = _SPACE[data] | ((data >= 28) & (data < 32))
    for lead, last in _WIDE_SPACE.items():
        at = np.flatnonzero(data[:-len(lead)] == lead[0])
        for i, byte in enumerate(lead[1:], start=1):
            at = at[data[at + i] == byte]
        at = at[np.isin(data[at + len(lead)], last)]
        for i in range(len(lead) + 1):
            white[at + i] = True
    return white


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every piece (one more than pieces) and first piece of every text (one more than texts)."""
    cut = np.zeros(len(data) + 1, bool)
    solid = ~white_space(data)
    cut[1:-2] = solid[:-2] & (data[1:-1] == 32) & solid[2:]
    cut[1:-1] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    cut[offsets] = True
    start = np.flatnonzero(cut)
    return start, np.searchsorted(start, offsets)


class Remembered:
    """Ids of stretches of text by ``encode``, which gets each distinct stretch once."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode_new = encode
        self._forget()

    def _forget(self) -> None:
        """An empty hash table: the piece's hash, where its ids start and how many it has."""
        self.known = self.used = 0
        self.key = np.zeros(1 << 12, np.uint64)
        self.start = np.zeros(len(self.key), np.int32)
        self.length = np.zeros(len(self.key), np.int32)
        self.ids = np.zeros(1 << 12, np.uint32)

    def _make_room(self, more: int) -> None:
        """Enlarge the hash table until ``more`` pieces leave a quarter of it free."""
        size = len(self.key)
        while 3 * size < 4 * (self.known + more):
            size *= 2
        if size > len(self.key):
            held = np.flatnonzero(self.key)
            key, start, length = self.key[held], self.start[held], self.length[held]
            self.key, self.start, self.length = np.zeros(size, np.uint64), np.zeros(size, np.int32), np.zeros(size, np.int32)
            self._enter(key, start, length)

    def _enter(self, hashes: np.ndarray, start: np.ndarray, length: np.ndarray) -> None:
        left = np.arange(len(hashes))
        while len(left):  # of several that want one free slot, the last gets it and the others try again
            slot = self._slots(hashes[left])
            self.key[slot] = hashes[left]
            got = self.key[slot] == hashes[left]
            self.start[slot[got]], self.length[slot[got]] = start[left[got]], length[left[got]]
            left = left[~got]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Slot of each hash: its own, or the free one where it belongs."""
        slot = (hashes % np.uint64(len(self.key))).astype(np.int64)
        held = self.key[slot]
        open_ = np.flatnonzero((held != hashes) & (held != 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.key)
            held = self.key[slot[open_]]
            open_ = open_[(held != hashes[open_]) & (held != 0)]
        return slot

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        found = self.encode_new(texts)
        length = np.fromiter(map(len, found), np.int64, len(found))
        ends = self.used + np.cumsum(length)
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:ends[-1]] = np.fromiter(chain.from_iterable(found), np.uint32, int(length.sum()))
        self.used = int(ends[-1])
        self._make_room(len(hashes))
        self.known += len(hashes)
        self._enter(hashes, ends - length, length)

    def encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the stretches of ``data``, end to end, and each one's start (one more than stretches)."""
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        hashes = span_hash(prefix_hash(byte_values(data)), start, end)
        hashes |= np.uint64(1)  # 0 marks a free slot
        if self.known > REMEMBERED:
            self._forget()
        slot = self._slots(hashes)
        new = np.flatnonzero(self.key[slot] == 0)
        if len(new):
            distinct, example = np.unique(hashes[new], return_index=True)
            raw, example = data.tobytes(), new[example]
            self._learn(distinct, [raw[a:b].decode("utf-8", "replace")
                                   for a, b in zip(start[example].tolist(), end[example].tolist())])
            slot = self._slots(hashes)  # the table may have grown
        length = self.length[slot]
        ends = np.cumsum(length, dtype=np.int64)
        source = np.repeat(self.start[slot] - (ends - length), length) + np.arange(ends[-1])
        return self.ids[source], np.concatenate(([0], ends))


def text_ids(remembered: Remembered, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte-level BPE ids of whole texts, end to end, and each text's start (one more than texts)."""
    data, offsets = utf8(column)
    start, first = pieces(data, offsets)
    ids, at = remembered.encode(data, start[:-1], start[1:])
    return ids, at[first]


def tokenizers_encoder(file: bytes) -> Remembered:
    """Encoder of a tokenizers file; strings of special tokens are ordinary text, and none are added."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.encode_special_tokens = True
    return Remembered(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
