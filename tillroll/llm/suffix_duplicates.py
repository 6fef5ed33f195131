"""Removal of byte strings that an earlier document has too, by a hash-compared suffix sort.

Every string of ``size`` bytes is represented by an anchor: the short string in it with the smallest hash,
which is the same wherever the long one occurs.  Suffixes are compared only where anchors repeat.  There,
occurrences with equal surroundings count as one, and the surroundings that remain are sorted as suffixes:
a merge sort whose comparisons find the common extension of two suffixes by binary search over prefix
hashes.  Common extensions are then checked on the bytes, so a hash collision cannot remove text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm.occurrences import (HOMEWARD, SENT, gathered, homeward, joined, packed, parts_of, repeated, runs,
                                      send)
from tillroll.llm.storage import discard, read_columns, stored
from tillroll.llm.substring_duplicates import least_in_reach, marked
from tillroll.llm.textcols import byte_values, mix, powers, prefix_hash, slices, span_hash, utf8, window_hash

#: Bytes of an anchor.
ANCHOR = 16

#: Surroundings that are compared at once; a comparison takes some 1,500 bytes for each.
PIECE = 1 << 14

#: Windows that a task holds back, to send them on together.
HELD = 1 << 19

_AROUND = "part int, anchors binary, around binary, docs binary, positions binary"
_SIFTED = f"{HOMEWARD}, covered boolean"
_CONTEXT = "part int, anchor long, doc_id long, position int, before binary, after binary"


def _anchors(size: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            short = window_hash(byte_values(data), ANCHOR)
            chosen = least_in_reach(short, size - ANCHOR + 1)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            whole = doc[:len(chosen)] == doc[size - 1:] if len(chosen) else np.zeros(0, bool)
            own = np.unique(chosen[whole])
            if len(own):
                yield from send(short[own], batch.column("doc_id").to_numpy()[doc[own]], own - offsets[doc[own]], parts)
    return run


def _places(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, ...]:
    """The bytes, each named anchor's place and row, and where its surroundings begin and end in its text."""
    data, offsets = utf8(batch.column("text"))
    at = np.flatnonzero(marked(batch, offsets[:-1], len(data)))
    doc = np.searchsorted(offsets, at, "right") - 1
    return data, offsets, at, doc, np.maximum(offsets[doc], at - size + ANCHOR), np.minimum(offsets[doc + 1], at + size)


def _groups(anchors: np.ndarray, around: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by anchor and surroundings; where surroundings are new; whether a smaller document has the same ones."""
    order = np.lexsort((docs, around, anchors))
    anchors, around, docs = anchors[order], around[order], docs[order]
    new = np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (around[1:] != around[:-1])))
    return order, new, docs > docs[new][np.cumsum(new) - 1]


def _surroundings(size: int, parts: int):
    """Send each repeated anchor with a hash of its surroundings; what a slice settles by itself is only passed on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets, at, doc, begin, end = _places(batch, size)
            if not len(at):
                continue
            sums = prefix_hash(byte_values(data))
            anchor = span_hash(sums, at, at + ANCHOR)
            around = mix(span_hash(sums, begin, end) + (at - begin).astype(np.uint64))
            docs, positions = batch.column("doc_id").to_numpy()[doc], (at - offsets[doc]).astype(np.int32)
            order, _, covered = _groups(anchor, around, docs)
            rows = [(int(docs[0] % parts), b"", b"", packed(docs[order[covered]]), packed(positions[order[covered]]))]
            order = order[~covered]
            part = (anchor[order] % np.uint64(parts)).astype(np.int32)
            order = order[np.argsort(part, kind="stable")]
            part = np.sort(part)
            for a, n in zip(*(x.tolist() for x in runs(part))):
                own = order[a:a + n]
                rows.append((int(part[a]), *(packed(x[own]) for x in (anchor, around, docs, positions))))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary() if i else pa.int32()) for i, x in enumerate(zip(*rows))],
                                             ["part", "anchors", "around", "docs", "positions"])
    return run


def _sift(parts: int):
    """Settle what has equal surroundings in a smaller document; ask for the text of the rest if it can match."""
    def out(docs: np.ndarray, positions: np.ndarray, covered: bool) -> Iterator[pa.RecordBatch]:
        for batch in homeward(docs, positions, parts):
            yield batch.append_column("covered", pa.array([covered] * batch.num_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = []
        for batch in batches:
            passed = pa.compute.equal(pa.compute.binary_length(batch.column("anchors")), 0)
            settled, batch = batch.filter(passed), batch.filter(pa.compute.invert(passed))
            yield from out(joined(settled.column("docs"), np.int64), joined(settled.column("positions"), np.int32), True)
            got.append(tuple(joined(batch.column(c), t) for c, t in (
                ("anchors", np.uint64), ("around", np.uint64), ("docs", np.int64), ("positions", np.int32))))
        anchors, around, docs, positions = map(np.concatenate, zip(*got)) if got else [np.zeros(0, np.int64)] * 4
        if len(anchors):
            order, new, covered = _groups(anchors, around, docs)
            # an anchor whose surroundings are all alike has nothing more to compare
            first, length = runs(anchors[order])
            asked = np.repeat(np.add.reduceat(new.astype(np.int64), first) > 1, length) & ~covered
            yield from out(docs[order[covered]], positions[order[covered]], True)
            yield from out(docs[order[asked]], positions[order[asked]], False)
    return run


def _contexts(size: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets, at, doc, begin, end = _places(batch, size)
            if not len(at):
                continue
            anchor = span_hash(prefix_hash(byte_values(data)), at, at + ANCHOR)
            raw = data.tobytes()
            yield pa.record_batch({
                "part": (anchor % np.uint64(parts)).astype(np.int32), "anchor": anchor.view(np.int64),
                "doc_id": batch.column("doc_id").to_numpy()[doc], "position": (at - offsets[doc]).astype(np.int32),
                "before": pa.array([raw[a:b] for a, b in zip(begin.tolist(), at.tolist())], pa.binary()),
                "after": pa.array([raw[a:b] for a, b in zip(at.tolist(), end.tolist())], pa.binary())})
    return run


def suffix_order(text: np.ndarray, starts: np.ndarray, reach: int, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at ``starts`` by group and first ``reach`` bytes, and neighbours' common extensions.

    ``text`` must go on for ``reach`` bytes after each start.  Suffixes are compared only within a group.  Merges all pairs of sorted runs of a level at
    once: each suffix finds its rank in the other run by binary search.
    """
    sums = prefix_hash(byte_values(text))
    back = powers(len(sums))[1]

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.zeros(len(a), np.int64), np.full(len(a), reach)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = (sums[a + middle] - sums[a]) * back[a] == (sums[b + middle] - sums[b]) * back[b]
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def below(x: np.ndarray, y: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix y sorts before suffix x; equal ones do if ``ties``."""
        out = group[y] < group[x]
        same = np.flatnonzero(group[y] == group[x])
        a, b = starts[x[same]], starts[y[same]]
        n = common(a, b)
        inside = np.minimum(n, reach - 1)
        out[same] = np.where(n == reach, ties[same], text[b + inside] < text[a + inside])
        return out

    order, n, width = np.argsort(group, kind="stable"), len(starts), 1
    while width < n:
        index = np.arange(n)
        run = index // width
        other = (run ^ 1) * width
        low, high = np.minimum(other, n), np.minimum(other + width, n)
        base, after = low.copy(), run % 2 == 1
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            less = below(order[open_], order[middle], after[open_])
            low[open_], high[open_] = np.where(less, middle + 1, low[open_]), np.where(less, high[open_], middle)
            open_ = open_[low[open_] < high[open_]]
        merged = np.empty_like(order)
        merged[run // 2 * 2 * width + index % width + low - base] = order
        order, width = merged, width * 2
    rows = text[starts[order][:, None] + np.arange(reach)]
    same = rows[1:] == rows[:-1]  # what the hashes took for equal is checked on the bytes
    return order, np.where(same.all(axis=1), reach, np.argmin(same, axis=1))


def _padded(column: pa.Array, width: int, right: bool) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as rows of a matrix, filled up with zeros on the left if ``right``; and their lengths."""
    values = column.to_pylist()
    fill = bytes.rjust if right else bytes.ljust
    out = np.frombuffer(b"".join(fill(x, width, b"\0") for x in values), np.uint8).reshape(len(values), width)
    return out, np.fromiter(map(len, values), np.int64, len(values))


def _whole_anchors(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Rows sorted by anchor as tables of about ``rows`` rows, or more where a single anchor has more."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column("anchor").to_numpy()
        last = int(np.searchsorted(anchors, anchors[-1]))
        ends = last > 0 or bool(held) and held[-1].column("anchor")[-1].as_py() != anchors[0]
        if ends and sum(x.num_rows for x in held) + last >= rows:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held, batch = [], batch.slice(last)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _pieces(table: pa.Table, size: int, rows: int, least: int, most: int) -> Iterator[tuple[pa.Table, int, int]]:
    """Pieces of at most ``rows`` rows, and one, in which equal windows meet; with the windows to compare in each.

    A window is named by its number of bytes before the anchor, from ``least`` to ``most``.  Where an anchor has too
    many surroundings, half of its windows share more bytes than the anchor: rows that differ in these stand apart.
    """
    if table.num_rows <= rows:
        yield table, least, most
    elif least == most:  # all have this one window, so each has only to meet the smallest document
        table = table.sort_by("doc_id")
        for at in range(1, table.num_rows, rows):
            yield pa.concat_tables([table.slice(0, 1), table.slice(at, rows)]), least, most
    else:
        middle = (least + most) // 2
        for low, high in ((least, middle), (middle + 1, most)):
            long = pa.compute.and_(pa.compute.greater_equal(pa.compute.binary_length(table["before"]), low),
                                   pa.compute.greater_equal(pa.compute.binary_length(table["after"]), size - high))
            able = table.filter(long)
            shared = pa.compute.binary_join_element_wise(
                pa.compute.binary_slice(able["before"], -low) if low else pa.scalar(b"", pa.binary()),
                pa.compute.binary_slice(able["after"], 0, size - high), pa.scalar(b"", pa.binary()))
            order = pa.compute.sort_indices(shared)
            able, shared = able.take(order), shared.take(order)
            n = able.num_rows
            new = np.flatnonzero(pa.compute.not_equal(shared.slice(1), shared.slice(0, n - 1)).to_numpy()) + 1 if n else []
            edges, at = np.concatenate(([0], new, [n])).astype(np.int64), 0
            while edges[at] < n:
                end = max(at + 1, int(np.searchsorted(edges, edges[at] + rows, "right")) - 1)
                yield from _pieces(able.slice(edges[at], edges[end] - edges[at]), size, rows, low, high)
                at = end


def _earlier_windows(table: pa.Table, size: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and places of the windows that a smaller document has at the same anchor."""
    table = table.sort_by("doc_id").combine_chunks()
    docs, positions = table["doc_id"].to_numpy(), table["position"].to_numpy()
    after, n_after = _padded(table["after"], size, False)
    before, n_before = _padded(table["before"], size - ANCHOR, True)
    order, shared = suffix_order(np.concatenate([after.ravel(), np.zeros(size, np.uint8)]), np.arange(len(docs)) * size, size,
                                 table["anchor"].to_numpy())
    # hash of the bytes before the anchor, from the anchor outwards
    outward = np.zeros((len(docs), size - ANCHOR + 1), np.uint64)
    weights = np.random.default_rng(8).integers(0, 1 << 63, size - ANCHOR, np.uint64) * np.uint64(2) + np.uint64(1)
    np.cumsum(byte_values(before[:, ::-1]) * weights, axis=1, out=outward[:, 1:])
    rank = np.zeros(len(docs), np.uint64)
    found = np.zeros((len(docs), size - ANCHOR + 1), bool)
    for lead in range(least, most + 1):
        rank[order] = np.concatenate(([0], np.cumsum(shared < size - lead)))
        valid = np.flatnonzero((n_before >= lead) & (n_after >= size - lead))
        key = mix(mix(rank[valid]) + outward[valid, lead])
        alike = np.argsort(key, kind="stable")  # stable: the smallest document comes first
        first, length = runs(key[alike])
        smallest = valid[np.repeat(alike[first], length)]
        mine = valid[alike]
        later = docs[mine] > docs[smallest]
        mine, smallest = mine[later], smallest[later]
        same = ((before[mine, size - ANCHOR - lead:] == before[smallest, size - ANCHOR - lead:]).all(axis=1)
                & (after[mine, :size - lead] == after[smallest, :size - lead]).all(axis=1))
        found[mine[same], lead] = True
        if not same.all():  # different strings have one hash: look for the others' first documents by their bytes
            earliest: dict[bytes, int] = {}
            for row in valid[np.isin(key, key[np.isin(valid, mine[~same])])].tolist():  # ascending documents
                string = before[row, size - ANCHOR - lead:].tobytes() + after[row, :size - lead].tobytes()
                found[row, lead] = docs[row] > earliest.setdefault(string, docs[row])
    at, lead = np.nonzero(found)
    return docs[at], (positions[at] - lead).astype(np.int32)


def _compare(size: int, parts: int, rows: int = PIECE):
    """Windows of ``size`` bytes around an anchor that a smaller document has at the same anchor; rows come sorted by anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for table in _whole_anchors(batches, rows // 2):
            for piece in _pieces(table, size, rows, 0, size - ANCHOR):
                held.append(_earlier_windows(piece[0], size, *piece[1:]))
                if sum(len(docs) for docs, _ in held) >= HELD:
                    yield from homeward(*map(np.concatenate, zip(*held)), parts)
                    held = []
        if held:
            yield from homeward(*map(np.concatenate, zip(*held)), parts)
    return run


def _remove(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = utf8(batch.column("text"))
            cover = np.zeros(len(data) + 1, np.int32)
            for name, reach in (("covered", size - ANCHOR), ("windows", 0)):
                named = batch.select([name]).rename_columns(["positions"])
                at = np.flatnonzero(marked(named, offsets[:-1], len(data)))
                doc = np.searchsorted(offsets, at, "right") - 1
                np.add.at(cover, np.maximum(offsets[doc], at - reach), 1)
                np.add.at(cover, np.minimum(offsets[doc + 1], at + size), -1)
            gone = np.cumsum(cover)[:-1] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            starts = offsets[:-1][np.diff(offsets) > 0]
            opens[starts] = gone[starts]
            spans, removed = (np.diff(np.concatenate(([0], np.cumsum(x)))[offsets]) for x in (opens, gone))
            kept = data[~gone].tobytes()
            at = (offsets - np.concatenate(([0], np.cumsum(removed)))).tolist()
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_bytes": np.diff(offsets), "n_removed": removed.astype(np.int64),
                "n_spans": spans.astype(np.int64), "kept": pa.array([kept[a:b] for a, b in zip(at[:-1], at[1:])], pa.binary())})
    return run


def remove_earlier_strings(docs: DataFrame, size: int = 50) -> DataFrame:
    """Remove every byte that lies in a string of ``size`` bytes which a document of smaller ``doc_id`` has too.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text`` (null counts as empty); other columns are ignored.
    Texts are taken as UTF-8; strings lie within one document, may overlap and are judged on the input, so the
    first document with a string keeps it.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept``, the remaining bytes, which may cut a character.  ``size`` must be over 16.
    """
    docs = docs.select("doc_id", "text")
    parts = parts_of(docs)
    anchors = stored(repeated(docs.mapInArrow(_anchors(size, parts), SENT)), "anchors")
    left = stored(docs.join(anchors, "doc_id"), "left")
    discard(anchors)
    sifted = stored(left.mapInArrow(_surroundings(size, parts), _AROUND).repartitionById(parts, F.col("part")).mapInArrow(
        _sift(parts), _SIFTED), "sifted")
    asked = gathered(sifted.where("not covered"))
    contexts = left.select("doc_id", "text").join(asked, "doc_id").mapInArrow(_contexts(size, parts), _CONTEXT)
    contexts = contexts.repartitionById(parts, F.col("part")).sortWithinPartitions("anchor")
    windows = contexts.mapInArrow(_compare(size, parts), HOMEWARD)
    windows = stored(gathered(windows).withColumnRenamed("positions", "windows"), "windows")
    discard(left)
    covered = gathered(sifted.where("covered")).withColumnRenamed("positions", "covered")
    return docs.join(covered, "doc_id", "left").join(windows, "doc_id", "left").mapInArrow(
        _remove(size), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_earlier_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove strings of 50 bytes that an earlier document of the ``documents`` table has; the rest is given by hash."""
    kept = remove_earlier_strings(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
