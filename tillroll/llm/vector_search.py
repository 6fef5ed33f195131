"""Approximate nearest neighbours by cosine: a navigable small-world graph per shard, with merged results.

Vectors are dealt out to shards of bounded size.  In each shard, layers of ever fewer vectors lie over each
other; in every layer a vector is linked to near ones in different directions.  A query descends from the top
layer and then follows links at the bottom, keeping the most similar vectors seen.  A shard is one row of the
index table: its vectors and, for each layer, a flat array of neighbours.

Equal vectors are one node, which keeps as many ids as a result can hold, so thousands of copies do not fill each
other's links.  All nodes that a search returns are compared again on the original vectors, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillroll.llm.storage import read_columns, stored

#: Vectors in a shard, about.
SHARD = 16_384
#: Each layer has about one vector in this many of the layer below.
THINNING = 16
#: Links of a vector in a layer, half of them its own choice and half chosen by others.
LINKS = 64
#: Nearest vectors among which a vector chooses its links.
CANDIDATES = 64
#: Vectors that a search keeps, and how many it follows in each step.
BEAM, STEP = 192, 8
#: Queries that a shard answers at a time.
TOGETHER = 256

INDEX = "shard int, width int, vectors binary, layers array<binary>, ids binary, ends binary"


def usable(column: str) -> F.Column:
    """Vectors with a direction: not null, no component null or not finite, and not all zero."""
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.col(column).isNotNull() & F.forall(column, fits) & F.exists(column, lambda x: x != 0)


def directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, in single precision."""
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True, initial=0)
    return (wide / np.sqrt((wide * wide).sum(axis=1, keepdims=True))).astype(np.float32)


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with that of ``b``, in double precision."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    return (a * b).sum(axis=-1) / np.sqrt((a * a).sum(axis=-1) * (b * b).sum(axis=-1))


def _own_links(units: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that the vectors from ``start`` to ``end`` choose, -1 where there are none, and their similarities."""
    near = units[start:end] @ units.T
    near[np.arange(end - start), np.arange(start, end)] = -2
    count = min(CANDIDATES, len(units) - 1)
    found = np.argpartition(-near, count - 1, axis=1)[:, :count]
    found = np.take_along_axis(found, np.argsort(-np.take_along_axis(near, found, 1), axis=1), 1)
    similar = np.take_along_axis(near, found, 1)
    between = units[found] @ units[found].transpose(0, 2, 1)
    # a candidate that is nearer to a chosen one than to the vector itself is reached through that one
    chosen = np.zeros(found.shape, bool)
    for j in range(count):
        hidden = (chosen[:, :j] & (between[:, j, :j] > similar[:, j:j + 1])).any(axis=1)
        chosen[:, j] = ~hidden & (chosen[:, :j].sum(axis=1) < LINKS // 2)
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS // 2]  # the nearest others fill up
    return np.take_along_axis(found, order, 1).astype(np.int32), np.take_along_axis(similar, order, 1)


def layer(units: np.ndarray) -> np.ndarray:
    """Neighbours of each vector in one layer, -1 in free places."""
    n = len(units)
    links = np.full((n, LINKS), -1, np.int32)
    if n < 2:
        return links
    parts = [_own_links(units, i, min(i + 512, n)) for i in range(0, n, 512)]
    own, similar = (np.concatenate(x) for x in zip(*parts))
    links[:, :own.shape[1]] = own
    # links back, the most similar first, as far as there is room
    target, source = own.ravel(), np.repeat(np.arange(n, dtype=np.int32), own.shape[1])
    mutual = (own[target] == source[:, None]).any(axis=1)
    order = np.lexsort((-similar.ravel(), target))
    order = order[~mutual[order]]
    target, source = target[order], source[order]
    place = np.arange(len(target)) - np.searchsorted(target, target) + own.shape[1]
    fits = place < LINKS
    links[target[fits], place[fits]] = source[fits]
    return links


def _sizes(n: int) -> list[int]:
    """Vectors in each layer, the bottom one first; layers end with at most ``THINNING`` * 4 vectors."""
    sizes = [n]
    while sizes[-1] > 4 * THINNING:
        sizes.append(-(-sizes[-1] // THINNING))
    return sizes


def _walk(units: np.ndarray, links: np.ndarray, asked: np.ndarray, entry: np.ndarray, beam: int) -> np.ndarray:
    """The up to ``beam`` most similar vectors that links lead to from the entries of each query; -1 for none."""
    rows = np.arange(len(asked))[:, None]
    seen = np.zeros((len(asked), len(units) + 1), bool)  # the last column stands for free places
    seen[:, -1] = True
    seen[rows, entry] = True
    kept, done = entry, entry < 0
    similar = np.where(done, -2, np.einsum("qed,qd->qe", units[entry], asked))
    while True:
        step = np.argsort(np.where(done, 2, -similar), axis=1)[:, :STEP]
        follow = np.where(np.take_along_axis(done, step, 1), -1, np.take_along_axis(kept, step, 1))
        if (follow < 0).all():
            return kept
        np.put_along_axis(done, step, True, 1)
        new = np.where(follow[:, :, None] < 0, -1, links[follow]).reshape(len(asked), -1)
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[rows, new]] = -1
        seen[rows, new] = True
        new = -np.sort(-new, axis=1)
        new = new[:, :max(1, int((new >= 0).sum(axis=1).max()))]
        likeness = np.where(new < 0, -2, np.einsum("qed,qd->qe", units[new], asked))
        kept, similar = np.concatenate((kept, new), 1), np.concatenate((similar, likeness), 1)
        done = np.concatenate((done, new < 0), 1)
        if kept.shape[1] > beam:
            best = np.argpartition(-similar, beam - 1, axis=1)[:, :beam]
            kept, similar, done = (np.take_along_axis(x, best, 1) for x in (kept, similar, done))


class Shard:
    """One row of the index, ready to be searched."""

    def __init__(self, row: dict):
        self.vectors = np.frombuffer(row["vectors"], np.float32).reshape(-1, row["width"])
        self.units = directions(self.vectors)
        self.layers = [np.frombuffer(x, np.int32).reshape(-1, LINKS) for x in row["layers"]]
        self.ids, self.ends = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["ends"], np.int64)

    def nearest(self, asked: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and cosines of up to ``k`` nearest vectors of each query, without the id in ``own``."""
        units = directions(asked)
        found = np.tile(np.arange(len(self.layers[-1])), (len(asked), 1))
        for i, links in reversed(list(enumerate(self.layers))):
            found = _walk(self.units[:len(links)], links, units, found, BEAM if i == 0 else BEAM // 8)
        rough = np.where(found < 0, -2, np.einsum("qed,qd->qe", self.units[found], units))
        found = np.take_along_axis(found, np.argsort(-rough, axis=1)[:, :2 * k + 2], 1)
        for vector, me, nodes in zip(asked, own, found):
            nodes = nodes[nodes >= 0]
            start = np.where(nodes > 0, self.ends[nodes - 1], 0)
            count = self.ends[nodes] - start
            ids = self.ids[np.repeat(start - (np.cumsum(count) - count), count) + np.arange(count.sum())]
            scores = np.repeat(cosine(self.vectors[nodes], vector[None]), count)
            ids, scores = ids[ids != me], scores[ids != me]
            order = np.lexsort((ids, -scores))[:k]
            yield ids[order], scores[order]


def _build(group: pa.Table) -> pa.Table:
    """The index row of one shard.  Vectors come in random order, so the first of them form the upper layers."""
    group = group.sort_by([("order", "ascending"), ("first_id", "ascending")]).combine_chunks()
    vectors = group["vector"].combine_chunks().flatten().to_numpy().reshape(group.num_rows, -1)
    units = directions(vectors)
    ids = group["ids"].combine_chunks()
    return pa.table({
        "shard": group["shard"][:1], "width": pa.array([vectors.shape[1]], pa.int32()),
        "vectors": pa.array([vectors.tobytes()], pa.binary()),
        "layers": pa.array([[layer(units[:n]).tobytes() for n in _sizes(len(units))]], pa.list_(pa.binary())),
        "ids": pa.array([ids.flatten().to_numpy().tobytes()], pa.binary()),
        "ends": pa.array([np.cumsum(ids.value_lengths().to_numpy(), dtype=np.int64).tobytes()], pa.binary())})


def build_index(vectors: DataFrame, k: int = 5) -> DataFrame:
    """One row per shard with its graph, for results of up to ``k`` neighbours.

    ``vectors`` needs ``id`` and ``vector``; other columns are ignored.  Rows whose id is null, or whose vector is null,
    zero or holds a null or non-finite component, are left out, and so are vectors of another length than most.
    """
    rows = stored(vectors.select("id", F.col("vector").cast("array<float>").alias("vector")).where(
        F.col("id").isNotNull() & usable("vector")), "vectors")
    widths = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "width").first()
    if widths is None:
        return rows.sparkSession.createDataFrame([], INDEX)
    # a result holds at most k copies besides the query itself
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = rows.where(F.size("vector") == widths.width).withColumn("copy", copy).where(F.col("copy") <= k + 1).groupBy(
        "vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    shards = max(-(-widths.n // SHARD), min(rows.sparkSession.sparkContext.defaultParallelism, -(-widths.n // (SHARD // 8))))
    order = F.xxhash64("vector")
    dealt = nodes.select(F.pmod(order, F.lit(shards)).cast("int").alias("shard"), order.alias("order"),
                         F.col("ids")[0].alias("first_id"), "vector", "ids")
    return stored(dealt.groupBy("shard").applyInArrow(_build, INDEX), "vector_index")


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each shard's row comes before its queries."""
        shard, number = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                rows = batch.slice(at, TOGETHER)
                numbers = rows.column("shard").to_numpy()
                for own in np.unique(numbers):
                    part = rows.filter(pa.array(numbers == own))
                    if part.column("layers")[0].is_valid:
                        shard, number = Shard(part.slice(0, 1).to_pylist()[0]), own
                        part = part.slice(1)
                    if not part.num_rows or shard is None or number != own:
                        continue
                    asked = np.frombuffer(b"".join(part.column("vectors").to_pylist()), np.float32).reshape(part.num_rows, -1)
                    ids = part.column("query_id").to_numpy()
                    found = list(shard.nearest(asked, ids, k))
                    yield pa.record_batch({
                        "query_id": pa.array(np.repeat(ids, [len(x) for x, _ in found])),
                        "id": pa.array(np.concatenate([x for x, _ in found])),
                        "score": pa.array(np.concatenate([x for _, x in found]))})
    return run


def search_index(index: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``, ``id`` and ``score``, their cosine.

    ``queries`` needs ``query_id`` and ``vector``.  A vector whose id equals ``query_id`` is not a result.  Equal scores go
    by smaller id.  Queries with unusable vectors, or of another length than the index, have no results.
    """
    width = index.select("width").first()
    shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    asked = queries.select("query_id", F.col("vector").cast("array<float>").alias("vector")).where(
        F.col("query_id").isNotNull() & usable("vector") & (F.size("vector") == (width.width if width else 0)))
    packed = asked.mapInArrow(_packed, "query_id long, vectors binary").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    both = index.withColumn("query_id", F.lit(None).cast("long")).unionByName(packed, allowMissingColumns=True)
    found = both.repartitionById(shards, F.col("shard")).sortWithinPartitions(F.col("query_id").asc_nulls_first()).mapInArrow(
        _search(k), "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.record_batch({"query_id": batch.column("query_id"), "vectors": pa.array([x.tobytes() for x in vectors], pa.binary())})


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows of the table ``embeddings`` for every fiftieth of them."""
    vectors = read_columns(spark, data_dir, "embeddings", "vec_id", "embedding").toDF("id", "vector")
    queries = vectors.where(F.col("id") % 50 == 0).withColumnRenamed("id", "query_id")
    return search_index(build_index(vectors), queries).withColumnRenamed("id", "vec_id")
