"""Phrases whose words occur together more often than apart, by mining shards before counting.

Documents are dealt out to a few shards.  A phrase that occurs often enough in the corpus must occur at least
its share of that in some shard, so each shard is mined for all phrases that reach the lowered support.  The
shards exchange 32-bit hashes only; what any of them finds frequent is marked in a bitmap of fixed size.  A second pass
over the texts then counts every marked phrase exactly, by its words.  A hash or a place in the bitmap that phrases
share lets rare ones through to that count, which drops them; it never loses a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillroll.llm.occurrences import joined, packed, parts_of, runs
from tillroll.llm.storage import read_columns, stored
from tillroll.llm.textcols import Words, mix, prefix_hash, slices, span_hash

#: Shards that are mined on their own.  With support 10, a phrase must occur 3 times in one of four.
SHARDS = 4
#: The bitmap of locally frequent phrases has 2 to this power places: 32 MB, whatever the size of the corpus.
BITS = 28
#: Bytes of text whose phrases are counted together before they leave a task.
SLICE = (4 << 20) - 1

_BREAK = np.zeros(256, bool)
_BREAK[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_APART = _BREAK.copy()
_APART[[9, 32]] = True

COUNTS = "lang string, phrase string, n long"


class Phrases:
    """Runs of words of a batch of texts that do not cross punctuation or line ends."""

    def __init__(self, column: pa.Array):
        self.words = words = Words(column, lower=True, apart=_APART)
        self.sums = prefix_hash(words.hashes())
        breaks = np.cumsum(_BREAK[words.data], dtype=np.int32)
        #: Words of the same text and piece have the same number here.
        self.piece = (breaks[words.start] if len(breaks) else np.zeros(0, np.int32)) + words.doc.astype(np.int32)

    def of(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every phrase of ``length`` words."""
        count = max(len(self.piece) - length + 1, 0)
        first = np.flatnonzero(self.piece[:count] == self.piece[length - 1:length - 1 + count])
        return first, span_hash(self.sums, first, first + length)


def _place(part: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Place in the bitmap of a phrase that is known by its part and the rest of its hash."""
    return mix(rest.astype(np.uint64) | (part.astype(np.uint64) << np.uint64(32))) >> np.uint64(64 - BITS)


def _address(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    return (hashes % np.uint64(parts)).astype(np.int32), (hashes >> np.uint64(32)).astype(np.uint32)


def _local_counts(longest: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hashes of the phrases of two words or more of one slice, with their counts, by shard and part."""
        for batch in slices(batches, size=SLICE):
            phrases = Phrases(batch.column("text"))
            hashes = np.concatenate([phrases.of(n)[1] for n in range(2, longest + 1)])
            if not len(hashes):
                continue
            part, rest = _address(hashes, parts)
            keys = np.sort((part.astype(np.uint64) << np.uint64(32)) | rest)
            first, count = runs(keys)
            keys, count = keys[first], np.minimum(count, 255).astype(np.uint8)
            part = (keys >> np.uint64(32)).astype(np.int32)
            at, n = runs(part)
            shard = int(hashes[0] >> np.uint64(40)) % SHARDS  # any rule will do, as each slice is in one shard
            yield pa.record_batch({
                "part": pa.array(part[at] * SHARDS + shard),
                "rest": pa.array([packed(keys[a:a + m].astype(np.uint32)) for a, m in zip(at, n)], pa.binary()),
                "counts": pa.array([packed(count[a:a + m]) for a, m in zip(at, n)], pa.binary())})
    return run


def _locally_frequent(support: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Places in the bitmap of all phrases that reach ``support`` in one shard."""
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for part, rest, counts in zip(*(batch.column(c) for c in ("part", "rest", "counts"))):
                held.setdefault(part.as_py(), []).append((np.frombuffer(rest.as_py(), np.uint32), np.frombuffer(counts.as_py(), np.uint8)))
        for part, got in held.items():
            rest, counts = map(np.concatenate, zip(*got))
            order = np.argsort(rest)
            first, _ = runs(rest[order])
            often = np.add.reduceat(counts[order].astype(np.int64), first) >= support
            places = np.unique(_place(np.array([part // SHARDS]), rest[order[first[often]]]).astype(np.uint32))
            yield pa.record_batch({"places": pa.array([packed(places)], pa.binary())})
    return run


def _bitmap(found: DataFrame) -> np.ndarray:
    """The places as a bitmap, in sections of equal size that are put together one by one."""
    section = 1 << (BITS - 8)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places in batch.column("places"):
                places = np.frombuffer(places.as_py(), np.uint32)
                at, n = runs(places // section)
                yield pa.record_batch({"section": pa.array((places[at] // section).astype(np.int32)),
                                       "places": pa.array([packed(places[a:a + m]) for a, m in zip(at, n)], pa.binary())})

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, places in zip(batch.column("section").to_pylist(), batch.column("places")):
                own = bits.setdefault(number, np.zeros(section, bool))
                own[np.frombuffer(places.as_py(), np.uint32) % section] = True
        for number, own in bits.items():
            yield pa.record_batch({"section": pa.array([number], pa.int32()), "bits": pa.array([np.packbits(own).tobytes()], pa.binary())})

    spread = found.mapInArrow(split, "section int, places binary").repartition("section")
    out = np.zeros(1 << (BITS - 3), np.uint8)
    for number, bits in spread.mapInArrow(fill, "section int, bits binary").toLocalIterator():
        out[number * section // 8:(number + 1) * section // 8] = np.frombuffer(bits, np.uint8)
    return out


def _exact_counts(longest: int, parts: int, bitmap):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each language of one slice has each word and each marked phrase; the phrase is null for all words."""
        bits = bitmap.value
        for batch in slices(batches, size=SLICE):
            phrases = Phrases(batch.column("text"))
            words = phrases.words
            langs = batch.column("lang").dictionary_encode()
            names, lang = langs.dictionary.to_pylist(), langs.indices.to_numpy()
            total = np.bincount(lang, weights=words.count, minlength=len(names)).astype(np.int64)
            yield pa.record_batch({"lang": pa.array(names, pa.string()), "phrase": pa.nulls(len(names), pa.string()), "n": pa.array(total)})
            raw = words.data.tobytes()
            for length in range(1, longest + 1):
                first, hashes = phrases.of(length)
                if length > 1:
                    place = _place(*_address(hashes, parts))
                    marked = (bits[place >> np.uint64(3)] >> (np.uint8(7) - (place & np.uint64(7)).astype(np.uint8))) & 1 == 1
                    first, hashes = first[marked], hashes[marked]
                own = lang[words.doc[first]]
                # a slice holds few enough phrases for 64-bit hashes to tell them apart
                _, example, count = np.unique(mix(hashes + own.astype(np.uint64)), return_index=True, return_counts=True)
                start, end = words.start[first[example]].tolist(), words.end[first[example] + length - 1].tolist()
                texts = [raw[a:b] for a, b in zip(start, end)]
                if length > 1:
                    texts = [b" ".join(text.split()) for text in texts]
                yield pa.record_batch({"lang": pa.array(names, pa.string()).take(pa.array(own[example])),
                                       "phrase": pa.array(texts, pa.binary()).cast(pa.string()), "n": pa.array(count)})
    return run


def phrase_counts(docs: DataFrame, support: int = 10, longest: int = 3) -> DataFrame:
    """How often each language has each phrase of up to ``longest`` words, for those with ``support``: ``lang, phrase, n``.

    One row for each language has no phrase and counts all its words.  ``docs`` needs ``text`` and ``lang``.
    """
    spark = docs.sparkSession
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    parts = parts_of(docs)
    local = texts.mapInArrow(_local_counts(longest, parts), "part int, rest binary, counts binary")
    found = stored(local.repartitionById(parts * SHARDS, F.col("part")).mapInArrow(
        _locally_frequent(-(-support // SHARDS)), "places binary"), "locally_frequent")
    bitmap = spark.sparkContext.broadcast(_bitmap(found))
    counts = texts.mapInArrow(_exact_counts(longest, parts, bitmap), COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return stored(counts.where((F.col("n") >= support) | F.col("phrase").isNull()), "phrase_counts")


def collocations(docs: DataFrame, support: int = 10, longest: int = 3, covered: int = 50, first: int = 2000) -> DataFrame:
    """The ``first`` phrases of each language by how much more often their words occur together than apart.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored.  Null texts are empty, a null language is ``und``, and
    repeated rows count each time.  Words are lower-cased in A-Z; phrases have 2 to ``longest`` words, at least ``support``
    occurrences ``a``, and do not cross punctuation or line ends.  The score is 1,000,000 * a * a div (l * r) for the
    cut into two parts, which occur ``l`` and ``r`` times, that makes it lowest.  A phrase goes if a longer one that
    contains it has at least ``covered`` percent of its occurrences.  Equal scores go by ``a``, then by phrase.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    """
    counts = phrase_counts(docs, support, longest)
    words = F.split("phrase", " ")
    phrases = counts.where(F.col("phrase").contains(" ")).withColumn("words", words)
    joined_words = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    size = F.size("words")

    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined_words(F.lit(1), F.col("k")).alias("left"),
                       joined_words(F.col("k") + 1, size - F.col("k")).alias("right"))
    parts = counts.where("phrase is not null")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]).join(
        parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    whole = lambda c: f"cast({c} as decimal(38, 0))"
    scored = cuts.withColumn("score", F.expr(f"(1000000 * {whole('a')} * {whole('a')}) div ({whole('l')} * {whole('r')})"))
    lowest = F.min(F.struct("score", "k", "a", "l", "r")).alias("lowest")
    scored = scored.groupBy("lang", "phrase").agg(lowest).select("lang", "phrase", "lowest.*")

    inner = phrases.where(size > 2).select("lang", F.col("n").alias("longer"), F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), "
        "i -> array_join(slice(words, i, m), ' '))))")).alias("phrase"))
    hidden = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    left = scored.join(hidden, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered} * a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    totals = counts.where("phrase is null").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of the texts of the table ``documents``, by language."""
    return collocations(read_columns(spark, data_dir, "documents", "text", "lang"))
