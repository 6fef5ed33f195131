"""Near-duplicate documents: exact components of the graph of texts with similar word shingles.

Every document gets a signature of minimum hashes of its shingle set, kept to 16 bits each.  The
signature is split into chunks.  Two signatures that differ in at most ``2 * CHUNKS - 1`` places have,
by the pigeonhole principle, a chunk with at most one difference, so leaving out each place of each
chunk in turn gives them a key in common (a multi-index join on Hamming distance).  Links found this
way count only after the full shingle sets confirm them.

Work stays near-linear in groups of thousands of copies: documents with equal sets are one node;
nodes that share a key are first linked along a chain; after that only nodes which the chain did not
join to the rest of their key's group are compared with that group, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm.graph import components
from tillroll.llm.storage import read_columns, stored
from tillroll.llm.textcols import Words, mix, slices, span_hash, prefix_hash, window_hash
from tillroll.llm.tokenizing import release

#: Seven chunks of four places: texts of similarity 0.8 miss each other in all chunks once in 160,000 pairs.
CHUNKS, PLACES = 7, 4
#: A second signature, of single bytes, rules out pairs far below the threshold before sets are compared.
SKETCH = 512
#: Standard deviations by which the sketch of a pair at the threshold may fall short.
MARGIN = 4.5
#: Nodes of one key's group that are compared in one task.
BLOCK = 1024

_FACTORS = np.random.default_rng(4).integers(0, 1 << 63, CHUNKS * PLACES + SKETCH, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and each text's start (one more than texts).

    Words are lower-cased in A-Z.  A text of fewer than ``size`` words is one shingle, without words none.
    """
    words = Words(column, lower=True)
    hashes = words.hashes()
    sums = prefix_hash(hashes)
    first = words.first
    windows = window_hash(hashes, size)
    found, count = [], np.zeros(len(first), np.int64)
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if b - a >= size:
            own = np.sort(windows[a:b - size + 1])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            own = span_hash(sums, np.array([a]), np.array([b]))
        else:
            continue
        found.append(own)
        count[i + 1] = len(own)
    return np.concatenate(found) if found else np.zeros(0, np.uint64), np.cumsum(count)


def _least(values: np.ndarray, starts: np.ndarray, factors: np.ndarray, kind: type) -> np.ndarray:
    """Top bits of the minimum of ``values`` times each factor within each run; one row per run."""
    out = np.empty((len(starts), len(factors)), kind)
    shift = np.uint64(64 - 8 * np.dtype(kind).itemsize)
    for j, factor in enumerate(factors):
        out[:, j] = mix(np.minimum.reduceat(values * factor, starts)) >> shift
    return out


def _profiles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in slices(batches):
            values, starts = shingles(batch.column("text"), size)
            count = np.diff(starts)
            full = np.flatnonzero(count)
            digest = np.zeros((2, len(count)), np.int64)
            signature = np.zeros((len(count), CHUNKS * PLACES), np.uint16)
            if len(full):
                at = starts[:-1][full]
                digest[0, full] = np.add.reduceat(mix(values), at).view(np.int64)
                digest[1, full] = np.add.reduceat(mix(values * _FACTORS[0]), at).view(np.int64)
                signature[full] = _least(values, at, _FACTORS[:CHUNKS * PLACES], np.uint16)
            none = count == 0
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(count),
                "set_a": pa.array(digest[0], mask=none), "set_b": pa.array(digest[1], mask=none),
                "signature": pa.array([row.tobytes() for row in signature], pa.binary())})
    return run


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node, one key per chunk and left-out place: the place's number and the other three values."""
    for batch in batches:
        if not batch.num_rows:
            continue
        signature = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
        signature = signature.reshape(batch.num_rows, -1).astype(np.int64)
        keys = np.stack([_key(signature, place) for place in range(CHUNKS * PLACES)])
        yield pa.record_batch({"key": pa.array(keys.ravel()),
                               "id": pa.array(np.tile(batch.column("id").to_numpy(), CHUNKS * PLACES))})


def _key(signature: np.ndarray, place: int) -> np.ndarray:
    key = np.full(len(signature), place, np.int64)
    for other in range(place - place % PLACES, place - place % PLACES + PLACES):
        if other != place:
            key = (key << 16) | signature[:, other]
    return key


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, starts = shingles(batch.column("text"), size)
            sketch = _least(values, starts[:-1], _FACTORS[CHUNKS * PLACES:], np.uint8)
            signature = _least(values, starts[:-1], _FACTORS[:CHUNKS * PLACES], np.uint16)
            yield pa.record_batch({
                "id": batch.column("doc_id"),
                "shingles": pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values.view(np.int64))),
                "sketch": pa.array([row.tobytes() for row in sketch], pa.binary()),
                "signature": pa.array([row.tobytes() for row in signature], pa.binary())})
    return run


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbours within each key, from rows sorted by key."""
    last_key, last_id = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        keys = np.concatenate((last_key, batch.column("key").to_numpy()))
        ids = np.concatenate((last_id, batch.column("id").to_numpy()))
        same = keys[1:] == keys[:-1]
        yield pa.record_batch({"a": pa.array(ids[:-1][same]), "b": pa.array(ids[1:][same])})
        last_key, last_id = keys[-1:], ids[-1:]


def _compare(percent: int):
    similarity = percent / 100
    least = similarity - MARGIN * (similarity * (1 - similarity) / SKETCH) ** 0.5

    def run(group: pa.Table) -> pa.Table:
        """Links between one key's stray nodes and the nodes of one block, one for each other component."""
        group = group.combine_chunks()
        ids, labels, stray, home = (group[c].to_numpy() for c in ("id", "component", "stray", "home"))
        sketch = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(len(ids), SKETCH)
        signature = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint16).reshape(len(ids), -1).astype(np.int64)
        sets = group["shingles"].combine_chunks()
        values, at = sets.flatten().to_numpy(), np.concatenate(([0], np.cumsum(sets.value_lengths().to_numpy())))
        place = int(group["key"][0].as_py()) >> 48
        earlier = np.stack([_key(signature, p) for p in range(place)], 1) if place else np.zeros((len(ids), 0), np.int64)
        links = []
        for x in np.flatnonzero(stray):
            # pairs of strays count once, in the home block of the larger one, and each pair only under its first common key
            others = np.flatnonzero(home & (labels != labels[x]) & (~stray | (ids > ids[x])))
            same = np.count_nonzero(sketch[others] == sketch[x], axis=1)
            others = others[np.argsort(-same, kind="stable")[:np.count_nonzero(same >= least * SKETCH)]]
            others = others[~(earlier[others] == earlier[x]).any(axis=1)]
            own, joined = values[at[x]:at[x + 1]], set()
            for y in others.tolist():  # the most similar first, until the component is reached
                if labels[y] not in joined:
                    common = len(np.intersect1d(own, values[at[y]:at[y + 1]], assume_unique=True))
                    if 100 * common >= percent * (len(own) + at[y + 1] - at[y] - common):
                        links.append((ids[x], ids[y]))
                        joined.add(labels[y])
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets have ``100 * intersection >= percent * union``."""
    one, other = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(one, "a").join(other, "b").where(100 * common >= percent * union).select("a", "b")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document under links between texts with similar sets of word shingles.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are ignored.  Shingles are runs
    of ``size`` words, lower-cased in A-Z; a shorter text is a single shingle.  Texts are linked if
    100 * intersection >= ``percent`` * union.  Null, empty and blank texts have no shingles and no links.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable) and ``kept``,
    true for that one document.  An empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    profiles = stored(texts.mapInArrow(
        _profiles(size), "doc_id long, n_shingles long, set_a long, set_b long, signature binary"), "profiles")
    nodes = profiles.where("set_a is not null").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("id"), F.first("signature").alias("signature"))
    nodes = stored(nodes, "nodes")
    keys = nodes.select("id", "signature").mapInArrow(_keys, "key long, id long")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = stored(keys.join(shared, "key"), "members")
    sets = stored(texts.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id").mapInArrow(
        _sets(size), "id long, shingles array<long>, sketch binary, signature binary"), "sets")

    # sorting by key and then at random deals a large group out over several tasks
    chain = members.withColumn("order", F.xxhash64("id")).repartitionByRange("key", "order").sortWithinPartitions(
        "key", "order").select("key", "id").mapInArrow(_chain, "a long, b long")
    pairs = chain.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = stored(_confirmed(pairs, sets, percent), "links")
    found = components(links)

    labelled = stored(members.join(found, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component")),
                      "labelled")
    by_label = labelled.groupBy("key", "component").agg(F.count("*").alias("n"))
    split = by_label.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                        F.sum("n").alias("n"), F.count("*").alias("labels")).where("labels > 1")
    stray = F.col("component") != F.col("main")
    blocks = F.ceil(F.col("n") / BLOCK)
    home = F.pmod(F.xxhash64("id"), blocks)
    rest = labelled.join(split, "key").withColumns({"stray": stray, "at": home}).withColumn(
        "block", F.explode(F.when(F.col("stray"), F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array("at"))))
    rest = rest.withColumn("home", F.col("block") == F.col("at")).select("key", "block", "id", "component", "stray", "home")
    more = stored(rest.join(sets, "id").groupBy("key", "block").applyInArrow(_compare(percent), "a long, b long"), "more_links")
    found = components(links.unionByName(more)) if not more.isEmpty() else found

    labels = nodes.join(found, "id", "left").select("set_a", "set_b", F.coalesce("component", "id").alias("component"))
    return profiles.join(labels, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates of the ``documents`` table under shingles of four words."""
    return near_duplicates(read_columns(spark, data_dir, "documents", "doc_id", "text"), size=4)
