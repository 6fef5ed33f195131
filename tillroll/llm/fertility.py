"""Quality rules for texts: plain counts, and how well a public vocabulary fits a text.

A tokenizer trained on ordinary text needs few tokens for it.  Characters per token, the share of bytes it
had to spell out and the entropy of a text's tokens tell prose from noise in any language.  A text is
rejected if one of them lies outside a band around what is usual for its language and length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm.occurrences import runs
from tillroll.llm.storage import read_columns, stored
from tillroll.llm.textcols import Words, byte_values, mix, prefix_hash, slices, span_hash, window_hash
from tillroll.llm.tokenizing import Remembered, shared, vocabulary

#: Words of a repeated window.
WINDOW = 8
SYMBOLS = b"#*$%&|<>"

MEASURES = ("chars_per_token", "spelled_share", "token_entropy")
#: Least distance of the quartiles that a band counts with, for measures that are 0 in most texts.
LEAST = {"spelled_share": 0.01}
#: Spelled-out tokens that no text is rejected for: a rare character takes up to four, an emoji often a second character.
SPELLED = 8
#: Distinct texts that a language and length needs for bands of its own.
ENOUGH = 30
SCHEMA = ("doc_id long, lang string, source string, n_tokens long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "chars_per_token double, spelled_share double, token_entropy double")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True


def _vocabulary(file: bytes) -> tuple[Remembered, np.ndarray]:
    """Encoder of a sentencepiece model, and which of its ids stand for a single byte."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=file)
    return (Remembered(lambda texts: model.encode(texts, num_threads=1)),
            np.array([model.is_byte(i) or model.is_unknown(i) for i in range(model.get_piece_size())]))


def _again(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes their document has more than once, and which it has earlier."""
    keys = mix(hashes + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    first, length = runs(keys[order])
    twice, later = np.zeros(len(keys), bool), np.ones(len(keys), bool)
    twice[order] = np.repeat(length > 1, length)
    later[order[first]] = False
    return twice, later


def _per_doc(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Number of true flags between each two edges."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[edges])


def _measures(file: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered, spelled = shared(_vocabulary, file)
        for batch in slices(batches):
            words = Words(batch.column("text"))
            data, offsets, rows = words.data, words.offsets, batch.num_rows
            inside = np.zeros(len(data) + 1, np.int8)
            np.add.at(inside, words.start, 1)
            np.add.at(inside, words.end, -1)
            characters = (data & 0xC0) != 0x80
            word_chars = _per_doc(characters & (np.cumsum(inside, dtype=np.int8)[:-1] > 0), offsets)

            cut = np.zeros(len(data) + 1, bool)
            cut[1:] = data == 10
            cut[offsets] = True
            line = np.flatnonzero(cut)
            end = line[1:] - (data[line[1:] - 1] == 10) if len(line) > 1 else line[1:]
            full = np.flatnonzero(np.diff(np.searchsorted(words.start, line)))
            line_doc = words.doc[np.searchsorted(words.start, line[full])] if len(full) else np.zeros(0, np.int64)
            later = _again(line_doc, span_hash(prefix_hash(byte_values(data)), line[full], end[full]))[1]

            window = window_hash(words.hashes(), WINDOW)
            own = np.flatnonzero(words.doc[:len(window)] == words.doc[WINDOW - 1:]) if len(window) else np.zeros(0, np.int64)
            twice = own[_again(words.doc[own], window[own])[0]]
            cover = np.zeros(len(words.doc) + 1, np.int64)
            np.add.at(cover, twice, 1)
            np.add.at(cover, twice + WINDOW, -1)

            ids, at = remembered.encode(data, words.start, words.end)
            edges = at[words.first]
            count = np.diff(edges)
            entropy = np.zeros(rows)
            short = ids.astype(np.uint16)
            for i in np.flatnonzero(count).tolist():
                n = runs(np.sort(short[edges[i]:edges[i + 1]], kind="stable"))[1]
                entropy[i] = np.log2(count[i]) - (n * np.log2(n)).sum() / count[i]
            empty, total = count == 0, np.maximum(count, 1)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "lang": batch.column("lang"), "source": batch.column("source"), "n_tokens": count, "n_words": words.count, "word_chars": word_chars,
                "n_symbols": _per_doc(_SYMBOL[data], offsets), "n_dup_lines": np.bincount(line_doc[later], minlength=rows),
                "n_repeat_words": _per_doc(np.cumsum(cover)[:-1] > 0, words.first),
                "chars_per_token": pa.array(word_chars / total, mask=empty),
                "spelled_share": pa.array(_per_doc(spelled[ids], edges) / total, mask=empty),
                "token_entropy": pa.array(entropy, mask=empty)})
    return run


def measures(docs: DataFrame, model: bytes) -> DataFrame:
    """Counts and token measures of every text; null counts as empty.  The measures are null without words."""
    lang = F.coalesce("lang", F.lit("")).alias("lang")
    source = F.coalesce(F.col("source").cast("string"), F.lit("")) if "source" in docs.columns else F.lit("")
    return docs.select("doc_id", "text", lang, source.alias("source")).mapInArrow(_measures(model), SCHEMA)


def _medians(texts: DataFrame, group: list[str]) -> DataFrame:
    """Median over sources of each source's median of every measure, and the number of texts, by ``group``."""
    of_source = texts.groupBy(*group, "source").agg(
        *(F.percentile_approx(m, 0.5, 1000).alias(m) for m in MEASURES), F.count("*").alias("texts"))
    return of_source.groupBy(*group).agg(
        *(F.percentile_approx(m, 0.5, 1000).alias(m) for m in MEASURES), F.sum("texts").alias("texts"))


def _bands(texts: DataFrame, group: list[str], below: float, above: float, least: float) -> DataFrame:
    """Lower and upper limit of every measure by ``group``, and the number of texts.

    The limits lie around the median by multiples of the median deviation from it.  Half of a symmetric
    distribution lies within one deviation, so its quartiles are two deviations apart.
    """
    middle = stored(_medians(texts, group), "middle")
    named = middle.select(*group, *(F.col(m).alias(f"{m}_middle") for m in MEASURES))
    away = texts.join(named, group).select(*group, "source", *(F.abs(F.col(m) - F.col(f"{m}_middle")).alias(m) for m in MEASURES))
    width = _medians(away, group).select(*group, *(F.col(m).alias(f"{m}_away") for m in MEASURES))
    limits = []
    for m in MEASURES:
        centre, quarter = F.col(m), F.col(f"{m}_away")
        spread = F.greatest(2 * quarter, least * centre, F.lit(LEAST.get(m, 0.0)))
        limits.append(F.struct((centre - quarter - below * spread).alias("low"),
                               (centre + quarter + above * spread).alias("high")).alias(f"{m}_band"))
    return middle.join(width, group).select(*group, "texts", *limits)


def judge(docs: DataFrame, model: bytes, below: float = 2.0, above: float = 4.0, least: float = 0.03) -> DataFrame:
    """Quality verdict on every text.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, and may have ``source``; other columns are ignored.  A text fails the base rules with
    fewer than 20 words or with over 30 % of its words in runs of eight that it repeats.  The others are held
    against the bands of their language (null is one too) and length in powers of two.  Bands come from all texts
    that pass the base rules, where texts with equal measures, such as copies, count once in a source and each
    source weighs the same, so one large source of noise does not set the limits.  A language and length with few
    texts takes the bands of the language and of its nearest common length, whichever is wider.  Bands reach ``below`` and ``above`` times the distance of the quartiles
    beyond these, as estimated from the median deviation, and that distance counts as at least
    the share ``least`` of the median, or 1 % of tokens for those spelled out.  A few spelled-out tokens, as for one
    rare character, reject no text.  Returns the columns of ``measures``, ``base_failed`` and ``kept``.
    """
    found = measures(docs, model).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    found = stored(found.withColumn("length", F.floor(F.log2(F.greatest("n_words", F.lit(1))))), "measures")
    texts = stored(found.where("not base_failed").select("lang", "length", "source", *MEASURES).distinct(), "texts")
    own = stored(_bands(texts, ["lang", "length"], below, above, least), "bands")
    whole = _bands(texts, ["lang"], below, above, least).select("lang", *(F.col(f"{m}_band").alias(f"{m}_whole") for m in MEASURES))
    # entropy grows with length, so a text of a rare length may also be as usual for the nearest common one
    common = own.where(F.col("texts") >= ENOUGH).select("lang", F.col("length").alias("at"), *(
        F.col(f"{m}_band").alias(f"{m}_near") for m in MEASURES))
    near = own.select("lang", "length").join(common, "lang").groupBy("lang", "length").agg(*(
        F.min_by(f"{m}_near", F.struct(F.abs(F.col("at") - F.col("length")), "at")).alias(f"{m}_near") for m in MEASURES))
    bands = own.join(whole, "lang").join(near, ["lang", "length"], "left").select("lang", "length", *(
        F.when(F.col("texts") >= ENOUGH, F.col(f"{m}_band")).otherwise(F.struct(
            F.least(f"{m}_whole.low", f"{m}_near.low").alias("low"),
            F.greatest(f"{m}_whole.high", f"{m}_near.high").alias("high"))).alias(f"{m}_band") for m in MEASURES))
    # the measures as they are without a few spelled-out tokens, each of which the text has once
    n = F.greatest("n_tokens", F.lit(1))
    few = F.least(F.round(F.col("spelled_share") * n), F.lit(SPELLED))
    rest = F.greatest(n - few, F.lit(1))
    without = {"chars_per_token": F.col("chars_per_token") * n / rest, "spelled_share": F.col("spelled_share") - few / n,
               "token_entropy": F.log2(rest) - n * (F.log2(n) - F.col("token_entropy")) / rest}
    inside = F.lit(True)
    for m in MEASURES:
        low, high = F.col(f"{m}_band.low"), F.col(f"{m}_band.high")
        fits = F.col(m).between(low, high)
        inside &= fits | without[m].between(low, high)
    judged = found.join(bands, ["lang", "length"], "left")
    return judged.withColumn("kept", F.coalesce(~F.col("base_failed") & inside, F.lit(False))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *MEASURES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts on the ``documents`` table with a public vocabulary of 32,000 pieces."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text", "lang", "source")
    return judge(docs, vocabulary("piece_bpe_32k.model"))
