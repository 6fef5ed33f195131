"""Corpus operators against brute-force versions over small texts made up for these tests."""

import base64
import collections
import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import (byte_bpe, fertility, near_duplicates, occurrences, packing, phrase_fingerprints, substring_duplicates,
                          suffix_duplicates, token_files, tokenizing, toxicity, url_templates)
from tillroll.llm.storage import work_dir
from tillroll.llm.tokenizing import vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Columns that the operators must ignore, with names that they use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, positions long, part string, id long"


def made_up_texts() -> list[str | None]:
    """Random prose with exact and near copies, shared passages, and odd texts."""
    draw = random.Random(5)
    names = [f"{a}{b}" for a in ("ba", "ko", "Li", "mé", "zu", "or") for b in ("n", "ta", "ss", "", "ri")]
    prose = lambda n: " ".join(draw.choice(names) + draw.choice(("", "", "", ".", ",")) for _ in range(n))
    texts: list[str | None] = [prose(draw.randint(1, 160)) for _ in range(40)]
    base, passage = prose(150), prose(45)
    for _ in range(12):
        words = base.split(" ")
        for _ in range(draw.randint(0, 6)):
            words[draw.randrange(len(words))] = draw.choice(names)
        texts.append(" ".join(words))
    texts += [prose(20) + "\n" + passage + "\n" + prose(30) for _ in range(4)]
    texts += [texts[3], texts[3], base.upper(), None, "", " \t\n ", "one", "one", "two words", "same " * 90, "x" * 3000,
              "a\tb\vc\x0bd  e\r\nf", "日本語 の テキスト", "😀 don't <|endoftext|> I'LL 12%%", prose(6000)]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts(), start=10))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", 1, 7, "p", 3) for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(*columns).collect()}


def covered(n, starts, size):
    out = [False] * n
    for s in starts:
        out[s:s + size] = [True] * size
    return out


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_match_all_pairs(docs, texts, size):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").translate(lower))
        sets[i] = {tuple(w[j:j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    top = {i: i for i in sets}
    for _ in sets:  # relax until every node has the smallest of its component
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    top[a] = top[b] = min(top[a], top[b])
    found = rows(near_duplicates.near_duplicates(docs, size), "doc_id", "n_shingles", "component_id", "kept")
    assert found == {i: (len(s), top[i], top[i] == i) for i, s in sets.items()}


def test_texts_of_one_template_are_compared_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    draw = random.Random(8)
    frame = [f"w{i}" for i in range(60)]  # a made-up template with five blanks; texts that differ in one are similar enough
    texts = {}
    for i in range(90):
        words = list(frame)
        for at in range(5, 50, 10):
            words[at] = f"x{draw.randrange(4)}"
        texts[i] = " ".join(words)
    sets = {i: {tuple(t.split()[j:j + 4]) for j in range(57)} for i, t in texts.items()}
    top = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if top[a] != top[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    top[a] = top[b] = min(top[a], top[b])
                    changed = True
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {i: c for i, (c,) in rows(near_duplicates.near_duplicates(docs, 4), "doc_id", "component_id").items()} == top
    assert len(set(top.values())) > 5


def test_repeated_runs_match_counts_of_all_windows(docs, texts):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    for size in (2, 35):
        count = collections.Counter(tuple(w[j:j + size]) for w in words.values() for j in range(len(w) - size + 1))
        want = {}
        for i, w in words.items():
            gone = covered(len(w), [j for j in range(len(w) - size + 1) if count[tuple(w[j:j + size])] > 1], size)
            want[i] = len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)
        assert rows(substring_duplicates.remove_repeats(docs, size), "doc_id", "n_words", "n_removed", "kept_text") == want


def test_earlier_strings_match_a_set_of_all_strings(docs, texts):
    seen, want = set(), {}
    for i, t in sorted(texts.items()):
        raw = (t or "").encode()
        own = [raw[j:j + 50] for j in range(len(raw) - 49)]
        gone = covered(len(raw), [j for j, s in enumerate(own) if s in seen], 50)
        seen.update(own)
        want[i] = len(raw), sum(gone), sum(g and not p for g, p in zip(gone, [False, *gone])), bytes(
            b for b, g in zip(raw, gone) if not g)
    found = rows(suffix_duplicates.remove_earlier_strings(docs), "doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    assert {i: (*v[:3], bytes(v[3])) for i, v in found.items()} == want


def test_places_with_one_hash_by_chance_do_not_repeat():
    hashes, docs = np.array([5, 5, 5, 9, 9], np.uint64), np.array([1, 2, 3, 4, 5])
    checks = np.array([1, 2, 1, 3, 4], np.uint64)

    def found(*pieces, checked=True):
        sent = [b for own in pieces for b in occurrences.send(hashes[own], docs[own], docs[own], 1, *[checks[own]] * checked)]
        return sorted(occurrences.joined(pa.chunked_array([b.column("docs") for b in occurrences._meet(1)(iter(sent))]), np.int64))

    assert found(slice(0, 5)) == found(slice(0, 2), slice(2, 5)) == [1, 3]
    assert found(slice(0, 5), checked=False) == found(slice(0, 2), slice(2, 5), checked=False) == [1, 2, 3, 4, 5]


def test_a_phrase_in_very_many_texts_is_compared_in_bounded_pieces():
    draw, n = np.random.default_rng(3), 60_000
    # made-up surroundings of one phrase
    sides = draw.integers(97, 99, (n, 2, 6), np.uint8)
    table = pa.table({"anchor": pa.array([7] * n, pa.int64()), "doc_id": draw.permutation(n), "position": pa.array([34] * n, pa.int32()),
                      "before": pa.array([b"-" * 28 + x.tobytes() for x in sides[:, 0]], pa.binary()),
                      "after": pa.array([b"an anchor phrase" + x.tobytes() + b"-" * 28 for x in sides[:, 1]], pa.binary())})
    firsts: dict[tuple[int, bytes], int] = {}
    rows = list(zip(table["doc_id"].to_pylist(), table["before"].to_pylist(), table["after"].to_pylist()))
    for doc, before, after in sorted(rows):
        for lead in range(35):
            firsts.setdefault((lead, before[34 - lead:] + after[:50 - lead]), doc)
    tracemalloc.start()
    found = list(suffix_duplicates._compare(50, 1)(iter(table.to_batches(10_000))))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80e6  # all at once take over 1,000 bytes for each place
    docs, positions = (np.concatenate([occurrences.joined(x.column(c), t) for x in found]) for c, t in (("docs", np.int64), ("positions", np.int32)))
    assert len(docs) == 35 * n - len(firsts)
    assert set(zip(docs.tolist(), positions.tolist())) == {
        (doc, 34 - lead) for doc, before, after in rows for lead in range(35) if firsts[lead, before[34 - lead:] + after[:50 - lead]] < doc}


def test_strings_with_one_hash_are_told_apart_by_their_bytes(monkeypatch):
    draw = random.Random(3)
    near = [bytes(draw.choice(b"ab") for _ in range(4)) for _ in range(80)]
    rows = pa.record_batch({"part": pa.array([0] * 40, pa.int32()), "anchor": [7] * 40, "doc_id": range(40),
                            "position": pa.array([4] * 40, pa.int32()), "before": pa.array(near[:40], pa.binary()),
                            "after": pa.array([b"the same anchor." + x for x in near[40:]], pa.binary())})

    def windows():
        out = set()
        for batch in suffix_duplicates._compare(20, 1)(iter([rows])):
            out |= set(zip(occurrences.joined(batch.column("docs"), np.int64).tolist(), occurrences.joined(batch.column("positions"), np.int32).tolist()))
        return out

    texts = [a + b"the same anchor." + b for a, b in zip(near[:40], near[40:])]
    plain = {(i, at) for i, x in enumerate(texts) for at in range(5) if any(x[at:at + 20] == y[at:at + 20] for y in texts[:i])}
    assert windows() == plain
    monkeypatch.setattr(suffix_duplicates, "mix", lambda h: h * np.uint64(0))  # every string has the same hash
    assert windows() == plain


def test_suffix_order_is_the_sorted_order():
    text = np.random.default_rng(1).integers(97, 99, 400).astype(np.uint8)
    starts = np.arange(0, 360)
    order, shared = suffix_duplicates.suffix_order(text, starts, 40, np.zeros(len(starts), np.int64))
    cut = [text[s:s + 40].tobytes() for s in starts[order]]
    assert cut == sorted(cut)
    assert shared.tolist() == [next((k for k in range(40) if a[k] != b[k]), 40) for a, b in zip(cut, cut[1:])]


@pytest.fixture(scope="module")
def reference_ids(texts):
    import base64

    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary("byte_bpe_50k.tiktoken").splitlines())}
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    return {i: encoding.encode_ordinary(t or "") for i, t in texts.items()}


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(docs, texts, reference_ids):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    found = rows(byte_bpe.check_round_trip(byte_bpe.encode_texts(docs, ranks), ranks),
                 "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    sha = lambda x: hashlib.sha256(x).hexdigest()
    assert found == {i: (len(ids), sha(" ".join(map(str, ids)).encode()), sha((texts[i] or "").encode()))
                     for i, ids in reference_ids.items()}


def test_token_file_returns_every_document_in_order(docs, reference_ids, monkeypatch):
    found = rows(token_files.read_tokens(token_files.write_tokens(docs, vocabulary("byte_bpe_50k.json"), 2)), "doc_id", "start", "ids")
    at = 0
    for i, ids in sorted(reference_ids.items()):
        assert found[i][0] == at and np.frombuffer(found[i][1], "<u4").tolist() == [*ids, 2]
        at += len(ids) + 1
    assert len(found) == len(reference_ids)


def test_any_token_is_read_on_its_own():
    ids = np.random.default_rng(2).choice([0, 3, 255, 256, 50_000, 70_000, 1 << 31], 5000).astype(np.uint32)
    levels = token_files.encode_levels(ids)
    places = np.array([4999, 0, 64, 63, 17, 17])
    assert token_files.tokens_at(levels, places).tolist() == ids[places].tolist()
    assert token_files.tokens_at(levels, np.arange(5000)).tolist() == ids.tolist()


def test_packing_places_every_token_once(docs, reference_ids):
    found = packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), 0).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in found:
        assert r.length * 4 == len(r.ids) and r.doc_tokens == len(reference_ids[r.doc_id]) + 1
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in reference_ids.items():
        assert [x for _, part in sorted(pieces[i]) for x in part] == [*ids, 0]
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert ends[-1] <= 1024 and [o for o, _ in sorted(parts)] == [0, *ends[:-1]]


def test_differencing_balances_windows():
    sizes = np.random.default_rng(3).integers(1, 257, 900)
    windows = packing.divide(sizes, 1024)
    load = np.bincount(windows, sizes)
    assert load.max() <= 1024 and len(load) <= sizes.sum() / 1024 * 1.02 + 1


def test_quality_counts_match_plain_ones(docs, texts):
    found = rows(fertility.judge(docs, vocabulary("piece_bpe_32k.model")), "doc_id", "n_words", "word_chars", "n_symbols",
                 "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    for i, t in texts.items():
        t, w = t or "", WORD.findall(t or "")
        lines = [x for x in t.split("\n") if WORD.search(x)]
        count = collections.Counter(tuple(w[j:j + 8]) for j in range(len(w) - 7))
        again = sum(covered(len(w), [j for j in range(len(w) - 7) if count[tuple(w[j:j + 8])] > 1], 8))
        failed = len(w) < 20 or 100 * again > 30 * len(w)
        assert found[i][:6] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), again, failed)
        assert not (failed and found[i][6])


def made_up_prose(draw, n):
    return " ".join(draw.choices("the river ran past an old stone house where people came to buy bread and tell each other news".split(), k=n))


def kept_texts(spark, texts):
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, text string, lang string, source string")
    return {i for i, (kept,) in rows(fertility.judge(docs, vocabulary("piece_bpe_32k.model")), "doc_id", "kept").items() if kept}


def test_one_rare_character_rejects_no_text(spark):
    draw = random.Random(3)
    plain = [made_up_prose(draw, n) for n in [40] * 30 + [400] * 30]
    places = range(0, 60, 5)
    rare = [plain[i] + " " + ("\u2615", "\U0001f951", "\u203c\ufe0f")[i // 5 % 3] for i in places]
    kept = kept_texts(spark, [(t, "en", "s") for t in plain + rare])
    assert [60 + k in kept for k in range(len(places))] == [i in kept for i in places]
    assert len(kept) > 65


def test_a_large_source_of_noise_does_not_set_the_limits(spark):
    draw = random.Random(4)
    noise = lambda n: " ".join("".join(draw.choices("qxzjkvw0123456789", k=9)) for _ in range(n))  # made-up junk
    plain = [(made_up_prose(draw, draw.randint(140, 250)), "en", f"s{i % 4}") for i in range(80)]
    junk = [(noise(draw.randint(140, 250)), "en", "hot") for _ in range(60)]
    alone = [(noise(600), "en", "s1")]  # the only text of its length
    kept = kept_texts(spark, plain + junk + alone)
    assert not kept & set(range(80, 141)) and len(kept) > 75


def test_phrases_are_new_and_rebuild_the_text(docs, texts):
    for t in texts.values():
        parsed = phrase_fingerprints.phrases(t or "")
        assert "".join(parsed) == (t or "") and len(set(parsed[:-1])) == len(parsed[:-1])
    order = sorted(texts)
    found = rows(phrase_fingerprints.compare_neighbours(docs), "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint")
    for i, after in zip(order, order[1:] + order[:1]):
        t, n = texts[i] or "", texts[after] or ""
        edited = t[:len(t) - len(t) // 4] + n[:len(t) // 4]
        prints = [phrase_fingerprints.Parsed(x).fingerprint.tobytes().hex() for x in (t, edited)]
        assert found[i] == (len(t), hashlib.sha256(edited.encode()).hexdigest(), *prints)


def test_toxicity_is_learned_from_labels(spark):
    draw = random.Random(9)
    mild = ["river", "stone", "cloud", "paper", "green", "window"]
    texts = [" ".join(draw.choices(mild, k=30) + ["vilegrub"] * (i % 4 == 0)) for i in range(400)]  # a made-up insult
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(201, None)], "doc_id long, toxic int")
    score = rows(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)), "doc_id", "score")
    assert all((score[i][0] >= 0.3) == (i % 4 == 0) for i in range(200, 400))
    assert score[900] == score[901] and 0 <= score[900][0] <= 1
    unlabelled = toxicity.fit_toxicity(docs, labels.limit(0))
    assert rows(toxicity.score_toxicity(docs, unlabelled), "doc_id", "score")[5] == (0.5,)


def test_url_rules_and_templates(spark):
    urls = [None, "", "no scheme/x", "http://A.Example.NET/en/1?q#f", "https://example.net", "x://b.net/de/5", "https://n.example.com/de/7/",
            "https://example.com/de", "https://a.org/fr/2", "https://notexample.net/en/", "https://a.org?x/fr/", "https://É.org/fr/é#"]
    pages = spark.createDataFrame([(i, u, "h", 1) for i, u in enumerate(urls)], "page_id long, url string, host string, labels long")
    found = rows(url_templates.judge_urls(pages), "page_id", "host", "path", "rule", "verdict")
    assert found[0][:3] == found[1][:3] == found[2][:3] == ("", "", None)
    assert found[3] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[4][:3] == ("example.net", "", None)
    assert found[5] == ("b.net", "/de/5", "net/", "block") and found[6][2:] == ("example.com/de/", "block")
    assert found[7][2] is None and found[8][2:] == ("org/fr/", "allow") and found[9][2:] == ("net/", "block")
    assert found[10][:3] == ("a.org", "", None) and found[11][:3] == ("É.org", "/fr/é", "org/fr/")
    assert all(v[3] in ("allow", "block") for v in found.values())


def test_deep_branches_have_verdicts_of_their_own(spark):
    rules = {"a.com/x/y/z/bad/": "block", "a.com/x/y/z/good/": "allow"}
    urls = [f"http://a.com/x/y/z/{kind}/p{i}" for kind in ("bad", "good") for i in range(20)]
    urls += ["http://b.org/x/y/z/bad/p1", "http://b.org/x/y/z/good/p1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = rows(url_templates.judge_urls(pages, rules), "page_id", "verdict")
    assert (found[40], found[41]) == (("block",), ("allow",))


def test_templates_match_a_walk_down_the_tree(spark, monkeypatch):
    monkeypatch.setattr(url_templates, "VARIETY", 2)
    draw = random.Random(6)
    shapes = {(draw.choice("hk"), tuple(draw.choices("abcde", k=draw.randint(1, 5)))): draw.randint(1, 6) for _ in range(120)}
    shapes["h", tuple("zzzz" * 50)] = 1  # one very deep path
    want = {}

    def walk(host, template, members, level):
        ended = [m for m in members if len(m) == level]
        want.update(((host, m), template) for m in ended)
        below = [m for m in members if len(m) > level]
        names = {m[level] for m in below}
        variable = len(names) > 2 and sum(shapes[host, m] for m in below) < 3 * len(names)
        for name in {"*"} if variable else names:
            walk(host, f"{template}/{name}", [m for m in below if variable or m[level] == name], level + 1)

    for host in "hk":
        walk(host, "", [m for h, m in shapes if h == host], 0)
    levels = []
    kept = url_templates.stored
    monkeypatch.setattr(url_templates, "stored", lambda df, name: levels.append(name) or kept(df, name))
    table = spark.createDataFrame([(h, list(m), n) for (h, m), n in shapes.items()], "host string, shape array<string>, pages long")
    assert {(r.host, tuple(r.shape)): r.template for r in url_templates._generalised(table).collect()} == want
    assert len(levels) <= 6


def test_empty_tables_give_empty_results(empty):
    spark = empty.sparkSession
    bpe, json = vocabulary("byte_bpe_50k.tiktoken"), vocabulary("byte_bpe_50k.json")
    assert work_dir(spark)
    for found in (near_duplicates.near_duplicates(empty), substring_duplicates.remove_repeats(empty),
                  suffix_duplicates.remove_earlier_strings(empty), fertility.judge(empty, vocabulary("piece_bpe_32k.model")),
                  byte_bpe.encode_texts(empty, bpe), token_files.read_tokens(token_files.write_tokens(empty, json, 2)),
                  packing.pack_documents(empty, json, 0), phrase_fingerprints.compare_neighbours(empty),
                  url_templates.judge_urls(spark.createDataFrame([], "page_id long, url string"))):
        assert found.count() == 0


def test_ids_of_any_white_space_equal_those_of_the_libraries():
    import tiktoken
    from tokenizers import Tokenizer

    draw = random.Random(1)
    spaces = [chr(c) for c in (*range(9, 14), *range(28, 32), 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200C), 0x2028, 0x2029,
                               0x202F, 0x205F, 0x3000, 0xFEFF)]
    signs = [" "] * 25 + spaces + list("ab'sT1.,-éà—’ñ日") + ["don't", " the", "😀", "  "]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 14))) for _ in range(100_000)]
    file, ranks = vocabulary("byte_bpe_50k.json"), vocabulary("byte_bpe_50k.tiktoken")
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.encode_special_tokens = True
    other = tiktoken.Encoding("ranks", pat_str=byte_bpe.PATTERN, special_tokens={}, mergeable_ranks={
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())})
    for encoder, expected in (
            (tokenizing.tokenizers_encoder(file), [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]),
            (byte_bpe._encoder(ranks)[1], [other.encode_ordinary(text) for text in texts])):
        for first in range(0, len(texts), 10_000):
            ids, at = tokenizing.text_ids(encoder, pa.array(texts[first:first + 10_000]))
            assert [x.tolist() for x in np.split(ids, at[1:-1])] == expected[first:first + 10_000]
