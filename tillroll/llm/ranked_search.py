"""Ranked lexical search: the best documents for each of many queries, one term at a time.

The corpus is read once to keep, of each document, only its length and how often it has the terms of the
queries.  Each task then turns its documents into lists by term and answers every query on them, rarest term
first.  A document gets an accumulator when a term that it has is read.  As soon as the terms still to come
could not lift a new document to the k-th score so far, no more accumulators are made, and the long lists of
frequent terms only update those that exist.  What a task has found raises that bar for its next documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillroll.llm.storage import read_columns, stored
from tillroll.llm.textcols import Words, slices

#: Queries that are answered in one pass over the corpus; more are taken in several passes.
QUERIES = 1000
#: Documents that a task turns into lists by term at a time.
DOCUMENTS = 1 << 17

#: ASCII bytes that part terms: all but letters and digits.
_APART = np.zeros(256, bool)
_APART[:128] = True
_APART[48:58] = _APART[65:91] = _APART[97:123] = False


def terms(column: pa.Array) -> Words:
    """Runs of ASCII letters, digits and other characters beyond ASCII, lower-cased in A-Z."""
    return Words(column, lower=True, apart=_APART)


class Queries:
    """The terms of a block of queries, numbered in the order of their hashes."""

    def __init__(self, table: pa.Table):
        found = terms(table["text"])
        hashes = found.hashes()
        self.ids = table["query_id"].to_pylist()
        self.hashes = np.unique(hashes)
        number = np.searchsorted(self.hashes, hashes)
        #: For each query its distinct terms and how often it has them.
        self.terms = [np.unique(number[a:b], return_counts=True) for a, b in zip(found.first[:-1], found.first[1:])]


def _postings(hashes: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Length of each document with a term, and its query terms with their frequencies."""
        for batch in slices(batches):
            found = terms(batch.column("text"))
            own = found.hashes()
            at = np.minimum(np.searchsorted(hashes, own), max(len(hashes) - 1, 0))
            hit = np.flatnonzero(hashes[at] == own) if len(hashes) else np.zeros(0, np.int64)
            pair, tf = np.unique(found.doc[hit] * max(len(hashes), 1) + at[hit], return_counts=True)
            doc, term = np.divmod(pair, max(len(hashes), 1))
            first = np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)
            rows = pa.record_batch({
                "doc_id": batch.column("doc_id"), "length": pa.array(found.count.astype(np.int64)),
                "terms": pa.ListArray.from_arrays(pa.array(first), pa.array(term.astype(np.int32))),
                "frequencies": pa.ListArray.from_arrays(pa.array(first), pa.array(tf.astype(np.int32)))})
            yield rows.filter(pa.array(found.count > 0))
    return run


def _frequencies(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents that have each term, within one task."""
        total = np.zeros(n, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n)
        has = np.flatnonzero(total)
        yield pa.record_batch({"term": pa.array(has.astype(np.int32)), "documents": pa.array(total[has])})
    return run


def length_share(length: np.ndarray, documents: int, total: int) -> np.ndarray:
    """25 + 75 * length * documents div total, which is 100 for a document of mean length."""
    if 75 * int(length.max(initial=0)) * documents >= 1 << 63:
        return np.array([25 + 75 * n * documents // total for n in length.tolist()], np.int64)
    return 25 + 75 * length * documents // total


class Lists:
    """The documents of each term, with what the term adds to their scores."""

    def __init__(self, rows: pa.Table, weight: np.ndarray, documents: int, total: int):
        self.ids = rows["doc_id"].to_numpy()
        terms_of = rows["terms"].combine_chunks()
        term = terms_of.flatten().to_numpy()
        tf = rows["frequencies"].combine_chunks().flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(self.ids)), terms_of.value_lengths().to_numpy())
        share = length_share(rows["length"].to_numpy(), documents, total)
        adds = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * share[doc]))
        order = np.argsort(term, kind="stable")
        self.docs, self.adds = doc[order], adds[order]
        self.first = np.searchsorted(term[order], np.arange(len(weight) + 1))
        filled = self.first[:-1] < self.first[1:]
        self.most = np.zeros(len(weight), np.int64)
        if filled.any():
            self.most[filled] = np.maximum.reduceat(self.adds, self.first[:-1][filled])

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        return self.docs[self.first[term]:self.first[term + 1]], self.adds[self.first[term]:self.first[term + 1]]

    def best(self, wanted: np.ndarray, times: np.ndarray, k: int, bar: int, score: np.ndarray) -> np.ndarray:
        """Documents that may be among the ``k`` best, with their exact sums in ``score``.

        ``wanted``: the query's terms, rarest first; ``bar``: a score that ``k`` earlier documents have at least.
        """
        rest = np.append(np.cumsum((times * self.most[wanted])[::-1])[::-1], 0)
        at = 0
        while at < len(wanted) and rest[at] >= max(bar, 1):
            docs, adds = self.of(wanted[at])
            score[docs] += times[at] * adds
            if len(docs) >= k:
                bar = max(bar, int(np.partition(score[docs], -k)[-k]))
            at += 1
        alive = np.flatnonzero(score)
        for term, n in zip(wanted[at:].tolist(), times[at:].tolist()):
            docs, adds = self.of(term)
            if len(alive) < len(docs):
                place = np.minimum(np.searchsorted(docs, alive), len(docs) - 1)
                hit = docs[place] == alive
                score[alive[hit]] += n * adds[place[hit]]
            else:
                hit = score[docs] > 0
                score[docs[hit]] += n * adds[hit]
        return alive


def first_k(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by smaller id."""
    place = np.arange(len(score))
    if len(score) > k:
        place = np.flatnonzero(score >= np.partition(score, -k)[-k])
    return place[np.lexsort((ids[place], -score[place]))][:k]


def _answers(queries: Queries, weight: np.ndarray, rarest: list[np.ndarray], documents: int, total: int, k: int):
    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= DOCUMENTS:
                yield pa.Table.from_batches(held)
                held, n = [], 0
        if n:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ``k`` best documents of one task for every query."""
        none = np.zeros(0, np.int64)
        found = [(none, none)] * len(queries.ids)
        for rows in gathered(batches):
            lists = Lists(rows, weight, documents, total)
            score = np.zeros(len(lists.ids), np.int64)
            for i, order in enumerate(rarest):
                scores, ids = found[i]
                wanted, times = (x[order] for x in queries.terms[i])
                alive = lists.best(wanted, times, k, int(scores[-1]) if len(scores) == k else 0, score)
                scores, ids = np.append(scores, score[alive]), np.append(ids, lists.ids[alive])
                kept = first_k(scores, ids, k)
                found[i] = scores[kept], ids[kept]
                score[alive] = 0
        for i, (scores, ids) in enumerate(found):
            if len(ids):
                yield pa.record_batch({"query": pa.array(np.full(len(ids), i, np.int32)), "doc_id": pa.array(ids),
                                       "score": pa.array(scores)})
    return run


def _search_block(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    spark = docs.sparkSession
    postings = stored(docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        _postings(queries.hashes), "doc_id long, length long, terms array<int>, frequencies array<int>"), "postings")
    documents, total = postings.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    frequency = np.zeros(len(queries.hashes), np.int64)
    # one number for each term of the queries comes back
    for term, n in postings.select("terms").mapInArrow(_frequencies(len(frequency)), "term int, documents long").groupBy(
            "term").agg(F.sum("documents")).collect():
        frequency[term] = n
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * frequency + 1))).astype(np.int64)
    rarest = [np.argsort(frequency[t], kind="stable") for t, _ in queries.terms]
    found = postings.mapInArrow(_answers(queries, weight, rarest, documents, total, k), "query int, doc_id long, score long")
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    names = spark.createDataFrame(pa.table({"query": pa.array(range(len(queries.ids)), pa.int32()),
                                            "query_id": pa.array(queries.ids, pa.int64())}))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(
        F.broadcast(names), "query").select("query_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: ``query_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``queries`` needs ``query_id`` and ``text``; other columns are ignored.
    Terms are runs of letters, digits and characters beyond ASCII, lower-cased in A-Z.  A term counts by how rare it
    is, with less gain from each repeat in a document and in long documents; all sums are in whole numbers.  Equal
    scores go by smaller ``doc_id``.  Null and empty texts have no terms; rows without ``doc_id`` or ``query_id`` take
    no part, and repeated rows count as documents, or queries, of their own.  Queries are taken in blocks of about
    ``QUERIES``, each with one pass over the corpus.
    """
    asked = queries.select("query_id", "text").where("query_id is not null")
    blocks = max(1, -(-asked.count() // QUERIES))
    parts = [_search_block(docs, Queries(asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == i).toArrow()), k)
             for i in range(blocks)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each item of the table ``benchmark``."""
    items = read_columns(spark, data_dir, "benchmark", "item_id", "text").withColumnRenamed("item_id", "query_id")
    return search(read_columns(spark, data_dir, "documents", "doc_id", "text"), items).withColumnRenamed("query_id", "item_id")
