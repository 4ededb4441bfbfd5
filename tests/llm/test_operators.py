"""Each operator against a plain version on small rows, odd rows included."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import (
    chat_format, decontamination, mixing, near_duplicates, quality_model, quality_rules,
    repeated_passages, sharding, token_files, tokenizing, url_rules,
)
from orderlens.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, row string, size long, text_key string"


def _texts() -> list:
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["é", "of", "the", "Ä!"]
    base = [" ".join(draw.choices(vocabulary, k=n)) for n in (5, 40, 90, 150, 300)]
    near = [t.replace(" w7 ", " x ", 1) for t in base]
    joined = [base[2] + "\n" + base[3], base[3][50:] + " " + base[1], (base[1] + "\n") * 4]
    return [*base, *near, *joined, base[4], None, "", " \n\t ", "one", "one", "a b", "same " * 3000]


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    ids = random.Random(5).sample(range(1000), len(texts))
    return [(i, t, "abc"[k % 3] if k % 7 else None, "x", 1, "y")
            for k, (i, t) in enumerate(zip(ids, texts))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Documents whose further columns have names that the operators use themselves."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark, rows):
    """Repeated rows, and rows without doc_id."""
    return spark.createDataFrame(rows + rows[:4] + [(None, *r[1:]) for r in rows[:3]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, rows):
    first, expected = {}, {}
    for i, text, *_ in sorted(rows):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), i) < i:
                gone.update(range(k, k + 13))
        expected[i] = (len(words), len(gone), " ".join(
            w for k, w in enumerate(words) if k not in gone))
    got = {r[0]: tuple(r[1:]) for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert got == expected


def test_near_duplicates(docs, rows):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").translate(lower))
        sets[i] = {tuple(words[k:k + 3]) for k in range(len(words) - 2)} or (
            {tuple(words)} if words else set())
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = near_duplicates.near_duplicates(docs, 3, 0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), component[i], component[i] == i) for i, s in sets.items()}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (60, 60)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**dict.fromkeys(range(41), 0), 50: 50, 51: 50}


def test_quality_counts(docs, rows):
    expected = {}
    for i, text, *_ in rows:
        words, at = WORD.findall(text or ""), defaultdict(list)
        for k in range(len(words) - 7):
            at[tuple(words[k:k + 8])].append(k)
        covered = {p + k for ps in at.values() if len(ps) > 1 for p in ps for k in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected[i] = (len(words), sum(map(len, words)), 0, len(lines) - len(set(lines)), len(covered))
    got = quality_rules.judge_quality(docs).select("row.doc_id", *quality_rules.COUNTS).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected


def test_shards_are_the_smallest_that_fit(docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text].append((i, len((text or "").encode()) + 1))
    sizes = [sum(s for _, s in g) for g in sorted(groups.values(), key=min)]

    def best(sizes, shards):
        if shards == 1 or not sizes:
            return sum(sizes)
        return min(max(sum(sizes[:k]), best(sizes[k:], shards - 1)) for k in range(1, len(sizes) + 1))

    got = sharding.shard_documents(docs, 3).select("row.text", "size", "shard", "slot").collect()
    totals, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for text, size, shard, slot in got:
        totals[shard] += size
        slots[shard].append(slot)
        homes[text].add(shard)
    assert max(totals.values()) == best(sizes, 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_mix_meets_its_targets(docs):
    assert mixing.mixing_targets([100, 100, 100]) == pytest.approx([200, 500 / 3, 250 / 3])
    quotas = mixing.split_quotas([40, 7, 0], 5, 1)
    assert quotas.sum(0).tolist() == [40, 7, 0] and np.ptp(quotas.sum(1)) <= 1
    plan = mixing.plan_mix(docs).selectExpr(
        "row.source", "size", "target", "size * size(places) AS taken", "size(places) AS n").collect()
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
    assert max(r.n for r in plan) <= 2


def test_no_exchange_brings_a_small_source_closer_to_its_target(spark):
    draw = random.Random(8)
    rows = [(i, "w " * int(draw.paretovariate(0.8) * 20), f"s{i % 9}") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs).selectExpr(
        "row.source", "size", "source_size", "target", "size(places) AS n").collect()
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        passes = int(own[0].target // own[0].source_size)
        missing = own[0].target - sum(r.size * r.n for r in own)
        taken = [0] + [r.size for r in own if r.n > passes]
        others = [0] + [r.size for r in own if r.n == passes < 2]
        assert all(abs(missing - new + old) > abs(missing) - 1 for new in others for old in taken)
        assert {r.n for r in own} <= {passes, min(passes + 1, 2)}


def test_benchmark_items_with_other_values(spark):
    item = ("A farmer named Ostrava sold 35 eggs on market day and kept 12 eggs for the family "
            "before Ostrava walked 5 km back to the old farm")
    texts = [item, "Before. " + item.upper().lower() + " after", item.replace("35", "48").replace("Ostrava", "Brno"),
             item[:60], None, "", "nothing of the kind is said here at all by anyone"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    found = decontamination.find_benchmark_items(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= {(0, 7), (1, 7), (2, 7)}
    assert not {r.doc_id for r in found} & {3, 4, 5, 6}


def test_benchmark_items_with_several_fillings(spark):
    item = ("A farmer named Ostrava sold 35 eggs on market day and kept 12 eggs for the family "
            "before Ostrava drew 1 2 3 4 5 6 on the old barn")
    brno = item.replace("Ostrava", "Brno").replace("35", "48")
    praha = item.replace("Ostrava", "Praha").replace("35", "70").replace("12", "9")
    names = "Later {} asked the others why {} never told them that {} had sold all of it to {} at last"
    texts = [brno + ". " + praha + ". Then " + item.replace("35", "36").replace("Ostrava", "Opava"),
             brno + ". " + " ".join(str(n * n) for n in range(300)),
             names.format("Brno", "Praha", "Opava", "Zlin")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, names.format(*["Ostrava"] * 4))],
                                  "item_id long, text string")
    found = decontamination.find_benchmark_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.slot_share) for r in found) == [(0, 7, 1), (1, 7, 1)]


def test_short_benchmark_items(spark):
    items = ["What is the capital of France?", "Compute 12 + 7 + 3 + 5.", "Define entropy", "?!", None]
    texts = ["Geography quiz\nWhat is the capital of France?\nParis", "Then COMPUTE 12 + 7 + 3 + 5. Now",
             "define  Entropy", "What is the capital city of France? Compute 12 + 7 + 3 + 6. Entropy",
             "", None]
    found = decontamination.find_benchmark_items(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.share) for r in found) == [(0, 0, 1), (1, 1, 1), (2, 2, 1)]


def test_quotes_from_benchmark_items(spark):
    words = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)]
    texts = [" ".join(["So:", *words[a:b], "and so on"]) for a, b in ((0, 150), (200, 213), (200, 212))]
    found = decontamination.find_benchmark_items(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")).collect()
    assert {r.doc_id: round(r.share * 296) for r in found} == {0: 146, 1: 9}


def test_token_files_read_back(spark, odd, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(odd, folder, path, 2)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    encode = tokenizing.load_encoder(path).tokenizer.encode
    at = 0
    texts = sorted((r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or "")
                   for r in odd.collect())
    for row, (named, doc_id, _, text) in zip(got, texts, strict=True):
        ids = encode(text, add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id if named else None, at, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        at += len(ids)


def test_pieces_encode_like_whole_texts():
    encoder = tokenizing.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a  b", " c\nd\n\ne \n f", "it's. don't!", "x  　y", "<|endoftext|>. z", None, "é é."]
    ids, counts = tokenizing.encode_texts(pa.array(texts), encoder)
    whole = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == [len(w) for w in whole] and ids.tolist() == sum(whole, [])


def test_turns_read_back():
    # Made-up turns that hold the template's own markers.
    texts = ["</s>[INST] ok [/INST]", "a\\", "\\", "[/INST", " [/INST]", " ", "", "<<SYS>> x", "]", "\\]"]
    for role in ("user", "assistant", "system", None, "", "to]ol\\", "[ROLE "):
        for text in texts:
            written = chat_format.write_turn(role, text)
            assert chat_format.parse_turn(written + written)[:2] == (role, text)
            assert chat_format.parse_turn(written + written)[-1] == len(written)


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("org/", "allow"), ("example.org/es/", "block"), ("a.b/x", "allow"), ("a.b/x", "block"),
         (None, "block"), ("nohost", "block")], "rule string, verdict string")
    urls = {"http://WWW.Example.org/es/1?q": "example.org/es/", "https://example.org/en": "org/",
            "http://notexample.com/": None, "http://c.a.b/xy#z": "a.b/x", "org/": None, None: None,
            "http://example.org": None}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_rules.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [r.rule for r in got] == list(urls.values())
    assert [r.verdict for r in got] == ["block", "allow", "allow", "block", "allow", "allow", "allow"]


def test_url_rules_against_all_rules(spark):
    draw = random.Random(4)
    hosts = ["org", "a.org", "b.a.org", "xa.org", "com", "a.com", ""]
    paths = ["/", "/e", "/en/", "/en/1", "/é/x", "/en/1/2"]
    rules = {draw.choice(hosts[:6]) + draw.choice(paths): draw.choice(["allow", "block"]) for _ in range(14)}
    urls = [f"http://{h}{p}{end}" for h in hosts for p in ["", *paths] for end in ("", "?/en/1", "#x")] * 2
    listed = spark.createDataFrame(list(rules.items()), "rule string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for given, table in ((rules, listed), ({}, listed.limit(0))):
        expected = []
        for url in urls:
            host, slash, path = re.split("[?#]", url[7:])[0].partition("/")
            fits = [(len(r), r.index("/"), r) for r in given if (slash + path).startswith(r[r.index("/"):])
                    and ("." + host).endswith("." + r[:r.index("/")])]
            rule = max(fits)[2] if fits else None
            expected.append((rule, given.get(rule, "allow")))
        got = url_rules.judge_urls(pages, table).orderBy("page_id").collect()
        assert [(r.rule, r.verdict) for r in got] == expected
    assert url_rules.judge_urls(pages.limit(0), listed).count() == 0


def test_quality_verdicts(spark):
    draw = random.Random(6)
    plain = ["river", "house", "market", "window", "garden", "yellow", "winter", "always"]
    english = " ".join(draw.choices(plain + ["The", "of", "and"], k=80))
    names = " ".join(draw.choices(plain, k=80))
    russian = " ".join(draw.choices("река дом рынок окно сад зима всегда опять".split(), k=80))
    rows = [(english, "en", []), (names, "en", ["stop words"]), (names, "EN-gb", ["stop words"]),
            (russian, "ru", []), (russian, None, []), (" ".join(plain), "en", ["too short"]),
            (english + " #" * 20 + " |<>", "en", ["symbols"]),
            ((" ".join(plain) + "\n") * 5, "ru", ["repeated passages", "repeated lines"]),
            (None, "en", ["too short"])]
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang, _) in enumerate(rows)],
                                 "doc_id long, text string, lang string")
    got = quality_rules.judge_quality(docs).orderBy("row.doc_id").collect()
    assert [r.broken for r in got] == [broken for *_, broken in rows]
    assert [r.kept for r in got] == [not broken for *_, broken in rows]
    assert [r.base_failed for r in got] == [
        bool({"too short", "repeated passages"} & set(broken)) for *_, broken in rows]
    assert [r.n_symbols for r in got] == [sum(c in "#*$%&|<>" for c in t or "") for t, *_ in rows]
    assert quality_rules.judge_quality(docs.drop("lang")).where("kept").count() == 5


def test_quality_scores_on_held_out_rows(spark):
    draw = random.Random(1)
    good = [(i, " ".join(draw.choices(["the", "river", "was", "calm", "again"], k=60)) + ".", 1)
            for i in range(150)]
    bad = [(i + 150, " ".join(draw.choices(["BUY###", "NOW!!", "$$$"], k=60)), 0) for i in range(150)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    scores = quality_model.score_quality(table, table.where("doc_id % 5 <> 0")).where("doc_id % 5 = 0")
    assert all((r.score > 0.5) == (r.doc_id < 150) for r in scores.collect())


@pytest.mark.parametrize("name", ["odd", "empty"])
def test_odd_and_empty_tables(spark, request, name):
    docs = request.getfixturevalue(name)
    n = docs.count()
    items = spark.createDataFrame([(1, _texts()[3])], "item_id long, text string")
    labels = docs.selectExpr("doc_id", "1 AS quality").distinct()
    assert repeated_passages.remove_repeated_passages(docs).count() == n
    assert near_duplicates.near_duplicates(docs).count() == n
    assert quality_rules.judge_quality(docs).count() == n
    assert sharding.shard_documents(docs).count() == n
    assert mixing.plan_mix(docs).count() == n
    assert quality_model.score_quality(docs, labels).count() == n
    for kept in (quality_rules.keep_good_documents(docs), near_duplicates.drop_near_duplicates(docs),
                 decontamination.remove_benchmark_documents(docs, items), mixing.mix_documents(docs)):
        assert kept.columns == docs.columns
        assert kept.count() <= 2 * n
