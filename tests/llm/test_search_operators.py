"""Ranked search, vector search and collocations against brute-force versions; all texts and vectors are made up."""

import collections
import math
import random
import re

import numpy as np
import pytest

from tillroll.llm import collocations, ranked_search, vector_search

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
#: Columns with names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, rank string, score string, phrase string, length int"


def made_up_texts() -> list[str | None]:
    """Prose over a small vocabulary with frequent words, copies, and odd texts."""
    draw = random.Random(8)
    names = ["the", "of", "Tin", "cup", "blau", "Été", "x1", "ñu", "door", "lamp", "日本", "sun-lit"]
    weights = [40, 30, 8, 8, 5, 5, 3, 3, 2, 2, 1, 1]
    prose = lambda n: " ".join(w + draw.choice(("", "", "", "", ".", ",", "\n", "\t")) for w in draw.choices(names, weights, k=n))
    texts: list[str | None] = [prose(draw.randint(1, 80)) for _ in range(150)]
    return texts + [texts[0]] * 30 + [None, "", " \n ", "...", "cup", prose(5000), "ends with a break.\n"]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", "de", None)[i % 3], "r", "s", "p", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def ranked(texts, query, k):
    find = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
    counts = {i: c for i, t in enumerate(texts) if (c := collections.Counter(find((t or "").translate(LOWER))))}
    n, total = len(counts), sum(c.total() for c in counts.values())
    having = collections.Counter(t for c in counts.values() for t in c)
    scores = []
    for i, c in counts.items():
        share = 25 + 75 * c.total() * n // total
        score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * share))
                    for t in find((query or "").translate(LOWER)) if t in c)
        if score > 0:
            scores.append((-score, i))
    return [(r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]


@pytest.mark.parametrize("documents", [16, 1 << 17])  # one set of lists, and many with a bar carried on
def test_search_ranks_as_scoring_every_document_does(spark, docs, texts, monkeypatch, documents):
    monkeypatch.setattr(ranked_search, "DOCUMENTS", documents)
    asked = ["lamp the the of DOOR", "of the", "cup", "unknown words", "", None, texts[0], "日本 x1 ñu of the tin", texts[-2]]
    queries = spark.createDataFrame([(i, q, 5) for i, q in enumerate(asked)] + [(None, "cup", 5)], "query_id long, text string, rank int")
    found = collections.defaultdict(list)
    for r in ranked_search.search(docs, queries, 7).collect():
        found[r.query_id].append((r["rank"], r.doc_id, r.score))
    assert {i: sorted(x) for i, x in found.items()} == {i: x for i, q in enumerate(asked) if (x := ranked(texts, q, 7))}


def test_search_in_several_blocks_of_queries(spark, docs, monkeypatch):
    queries = spark.createDataFrame([(i, q) for i, q in enumerate(["lamp", "cup of", "door", "the"])], "query_id long, text string")
    once = sorted(ranked_search.search(docs, queries).collect())
    monkeypatch.setattr(ranked_search, "QUERIES", 2)
    assert sorted(ranked_search.search(docs, queries).collect()) == once


def test_long_corpora_keep_exact_length_shares():
    length = np.array([3, 10**9])
    assert ranked_search.length_share(length, 10**12, 10**14).tolist() == [25 + 75 * n * 10**12 // 10**14 for n in length.tolist()]


def test_vector_search_finds_the_nearest(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 512)
    draw = np.random.default_rng(3)
    vectors = {i: v for i, v in enumerate(draw.normal(size=(1500, 24)).astype(np.float32).tolist())}
    vectors |= {i: vectors[7] for i in range(2000, 2300)}  # a large group of copies
    odd = {3000: None, 3001: [0.0] * 24, 3002: [float("nan")] * 24, 3003: [None] + [1.0] * 23, 3004: [1.0] * 5, 3005: [float("inf")] * 24}
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in (vectors | odd).items()] + [(None, [1.0] * 24, 1, "x")],
                                  "id long, vector array<float>, shard int, ids string").repartition(4)
    queries = table.where("id % 25 = 0 or id > 2990").withColumnRenamed("id", "query_id")
    found = collections.defaultdict(dict)
    for r in vector_search.search_index(vector_search.build_index(table), queries).collect():
        found[r.query_id][r["rank"]] = (r.id, r.score)
    ids, all_ = np.array(list(vectors)), np.array(list(vectors.values()), np.float64)
    all_ /= np.linalg.norm(all_, axis=1)[:, None]
    hits, expected = 0, [i for i in vectors if i % 25 == 0]
    assert sorted(found) == expected
    for i in expected:
        likeness = np.round(all_ @ all_[list(ids).index(i)], 12)
        likeness[list(ids).index(i)] = -2
        best = np.lexsort((ids, -likeness))[:5]
        assert sorted(found[i]) == [1, 2, 3, 4, 5] and i not in {x for x, _ in found[i].values()}
        assert all(abs(s - likeness[list(ids).index(x)]) < 1e-9 for x, s in found[i].values())
        hits += len({x for x, _ in found[i].values()} & set(ids[best].tolist()))
    assert hits >= 0.95 * 5 * len(expected)
    assert [found[2000][r][0] for r in range(1, 6)] == [7, 2001, 2002, 2003, 2004]


def phrases(texts, support, first):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for i, text in enumerate(texts):
        lang = ("en", "de", "und")[i % 3]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = set()
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= support}
        hidden = {s for p, a in frequent.items() if len(p) == 3 for s in (p[:2], p[1:]) if 100 * a >= 50 * c[s]}
        rows = []
        for p, a in frequent.items():
            if p not in hidden:
                score, k = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out |= {(lang, r, p.decode(), -a, left, right, total[lang], -s) for r, (s, a, p, left, right) in enumerate(sorted(rows)[:first], 1)}
    return out


@pytest.mark.parametrize("support,first", [(10, 2000), (3, 25)])
def test_collocations_match_plain_counts(docs, texts, support, first):
    assert set(map(tuple, collocations.collocations(docs, support, first=first).collect())) == phrases(texts, support, first)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    queries = spark.createDataFrame([(1, "cup")], "query_id long, text string")
    assert ranked_search.search(none, queries).count() == 0
    assert ranked_search.search(docs, queries.limit(0)).count() == 0
    assert collocations.collocations(none).count() == 0
    vectors = spark.createDataFrame([], "id long, vector array<float>")
    assert vector_search.search_index(vector_search.build_index(vectors), vectors.withColumnRenamed("id", "query_id")).count() == 0
