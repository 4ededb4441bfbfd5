"""Searches and collocations against plain versions on small rows, odd rows included."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import collocations, lexical_search, vector_search
from orderlens.llm.words import split_words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS = "doc_id long, text string, lang string, score long, term string"


def _documents() -> list:
    draw = random.Random(4)
    vocabulary = ["Red", "blue", "Ärger", "a-b", "x1", "of", "the", "new", "york", "city", "old"]
    texts = ["".join(w + draw.choice([" ", " ", " ", ", ", "\t", ".\n"])
                     for w in draw.choices(vocabulary, k=draw.randint(1, 60))) for _ in range(60)]
    texts += [texts[0], texts[0], None, "", " \n", "!?", "new york city " * 400, "x" * 3000]
    rows = [(3 * i % 101, t, [None, "und", "en", "de"][i % 4], 1, "t") for i, t in enumerate(texts)]
    return rows + [rows[0], (None, *rows[1][1:])]


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _ranked(rows, item, k):
    counts = [(i, Counter(_terms(t))) for i, t, *_ in rows]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    found = []
    for i, c in counts:
        m = 75 + 25 * sum(c.values()) * n_docs // n_terms
        score = 0
        for term in _terms(item):
            df = sum(term in other for _, other in counts)
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            score += weight * (10**9 * c[term] // (1000 * c[term] + 12 * m))
        if score > 0:
            found.append((-score, i is None, i))
    return [(r + 1, i, -s) for r, (s, _, i) in enumerate(sorted(found)[:k])]


def test_documents_are_ranked_for_each_item(spark, docs, rows, monkeypatch):
    items = [(1, "new York, new red"), (2, "Ärger of x1"), (3, None), (4, "nowhere"), (1, "new York, new red"),
             (None, "blue city")]
    expected = {i: _ranked(rows, text, 7) for i, text in items}
    frame = spark.createDataFrame(items, "item_id int, text string")
    for entries, scores in ((10**6, 1 << 21), (3, 40)):
        monkeypatch.setattr(lexical_search, "INDEX_ENTRIES", entries)
        monkeypatch.setattr(lexical_search, "SCORES_AT_ONCE", scores)
        got = defaultdict(list)
        for r in sorted(lexical_search.rank_documents(docs, frame, 7).collect(), key=lambda r: r["rank"]):
            got[r.item_id].append((r["rank"], r.doc_id, r.score))
        assert dict(got) == {i: found for i, found in expected.items() if found}


def test_search_without_documents_or_items(spark, docs, empty):
    items = spark.createDataFrame([("a", "new york")], "item_id string, text string")
    assert lexical_search.rank_documents(empty, items).count() == 0
    found = lexical_search.rank_documents(docs, items.limit(0))
    assert (found.count(), found.schema["item_id"].dataType.simpleString()) == (0, "string")


def _products(rows, queries, k):
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = {}
    for q, vector in whole:
        if q in queries:
            found = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, other in whole if i != q)
            out[q] = [(r + 1, i, -s) for r, (s, i) in enumerate(found[:k])]
    return out


@pytest.mark.parametrize("size", [1.0, 2.0**21])
def test_highest_products(spark, monkeypatch, size):
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(4, 12))
    vectors = (centres[draw.integers(0, 4, 300)] + draw.normal(size=(300, 12)) / 4) * size
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(draw.permutation(300), vectors)]
    rows += [(400 + i, rows[0][1]) for i in range(30)]
    rows += [(500, None), (501, [None] * 12), (502, [math.inf] + [0.0] * 11), (503, [math.nan] * 12),
             (None, rows[1][1]), (504, [3.0, 1.0]), (505, []), (20, [0.0] * 12)]
    rows = [r for i, r in enumerate(rows) if r[0] != 20 or i == len(rows) - 1]
    monkeypatch.setattr(vector_search, "SCORES_AT_ONCE", 640)
    monkeypatch.setattr(vector_search, "QUERY_COMPONENTS", 100)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(2)
    got = defaultdict(list)
    found = vector_search.highest_products(frame, frame.where("vec_id % 20 = 0"), 5)
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert dict(got) == _products(rows, {q for q, _ in rows if q is not None and q % 20 == 0}, 5)
    assert vector_search.highest_products(frame.limit(0), frame).count() == 0


def _collocations(rows, least, top):
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            if len(p) < 2 or a < least:
                continue
            if any(len(q) > len(p) and b >= least and 100 * b >= 80 * a
                   and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in f.items()):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, r + 1, p.decode(), -a, x, y, n[lang], -s)
                for r, (s, a, p, x, y) in enumerate(sorted(found)[:top])]
    return sorted(out)


def test_collocations(docs, rows, empty, monkeypatch):
    assert sorted(map(tuple, collocations.find_collocations(docs, 5, 40).collect())) == _collocations(rows, 5, 40)
    # With so few places for pairs, rare ones pass as frequent; no result may change.
    monkeypatch.setattr(collocations, "PAIR_BITS", collocations.BLOCK_BITS)
    monkeypatch.setattr(collocations, "SLICE_BYTES", 200)
    assert sorted(map(tuple, collocations.find_collocations(docs, 2, 9).collect())) == _collocations(rows, 2, 9)
    assert collocations.find_collocations(empty).count() == 0


def test_words_with_equal_sums_of_bytes_have_different_hashes():
    sign = [0]
    for _ in range(12):
        sign += [1 - s for s in sign]
    one = "".join("ab"[s] for s in sign)
    texts = [one, one.translate(str.maketrans("ab", "ba")), one[:-1], "a", "aa", "a\0", "abcdefgh", "abcdefgh\0"]
    hashes = split_words(pa.array(texts)).hashes()
    assert len(set(hashes.tolist())) == len(texts)


@pytest.mark.parametrize("held", [1 << 20, 16])
def test_a_task_adds_up_equal_windows_of_all_its_texts(monkeypatch, held):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 20)
    monkeypatch.setattr(collocations, "HELD_ROWS", held)
    texts = pa.RecordBatch.from_pydict({"lang": ["en"] * 50, "text": ["red green blue"] * 50})
    every_bit = SimpleNamespace(value=np.full(collocations.PAIR_BITS // 8, 255, np.uint8))
    rows = pa.Table.from_batches(collocations._windows(every_bit)(iter([texts]))).to_pylist()
    assert sorted(r["n"] for r in rows if r["word"] is None) == [50, 50, 50]
    assert sorted(r["word"] for r in rows if r["word"]) == ["blue", "green", "red"]


def test_equal_windows_of_many_parts_are_added_up_before_they_are_stored(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(collocations, "stored", lambda df, name: kept.setdefault(name, df.localCheckpoint())
                        if name == "windows" else df.localCheckpoint())
    texts = spark.range(0, 640, 1, 64).selectExpr("'en' AS lang", "'red green blue' AS text")
    found = collocations.find_collocations(texts, 30).collect()
    assert [(r.phrase, r.a) for r in found] == [("red green blue", 640)]
    counts = [r.n for r in kept["windows"].where("n IS NOT NULL").collect()]
    assert sum(counts) == 3 * 640
    assert len(counts) <= 3 * 64 // collocations.PARTS_PER_TASK
