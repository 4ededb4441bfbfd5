"""The whole pipeline on a small table with odd rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import corpus_pipeline
from orderlens.llm import near_duplicates


def _text(draw, words=120):
    """Made-up prose that the quality rules keep."""
    plain = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "la", "ti")]
    common = ["the", "of", "and", "in", "is", "to"]
    return ". ".join(" ".join(draw.choices(common, k=4) + draw.choices(plain, k=6)).capitalize()
                     for _ in range(words // 10)) + "."


def test_pipeline(spark, tmp_path):
    draw = random.Random(2)
    texts = [_text(draw) for _ in range(400)]
    quiz = _text(draw, 30)
    rows = [(i, t, "en", "abcd"[i % 4], i) for i, t in enumerate(texts)]
    rows += [(1000, texts[0], "en", "a", 0), (1001, texts[1].replace(" of ", " on ", 1), "en", "b", 0), rows[2],
             (3, _text(draw), "en", "a", 0), (1002, quiz + " " + _text(draw), "en", "a", 0),
             (1003, None, "en", "a", 0), (1004, "", None, None, 0), (1005, "too short", "en", "b", 0),
             (None, _text(draw), None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, quiz), (2, None)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "_size", "shard", "slot"]
    got = out.collect()
    ids = Counter(r.doc_id for r in got)
    assert not {1000, 1001, 1002, 1003, 1004, 1005} & set(ids)
    slots, sources = defaultdict(list), defaultdict(Counter)
    for r in got:
        slots[r.shard].append(r.slot)
        sources[r.shard][r.source] += r["_size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 16
    sizes = [sum(s.values()) for s in sources.values()]
    assert max(sizes) < 1.3 * min(sizes)
    # The largest source has its share in every shard, give or take chance.
    name, words = sum(sources.values(), Counter()).most_common(1)[0]
    assert all(abs(s[name] / sum(s.values()) - words / sum(sizes)) < 0.3 for s in sources.values())
    ordered = sorted(got, key=lambda r: (r.shard, r.slot))
    beside = sum(a.text == b.text for a, b in zip(ordered, ordered[1:]))
    assert beside < len(got) / 10


def test_different_texts_under_one_id_all_stay(spark):
    draw = random.Random(3)
    one, two, three = (_text(draw) for _ in range(3))
    rows = [(1, one), (1, two), (1, one), (2, two + " end"), (None, three), (7, three), (0, one), (5, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates.drop_near_duplicates(docs).collect()), key=repr)
    assert got == sorted([(0, one), (1, two), (7, three), (5, None), (5, "")], key=repr)
