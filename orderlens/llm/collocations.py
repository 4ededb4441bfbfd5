"""Phrases whose words occur together far more often than apart, per language.

Every word begins one window: itself and the words after it in its piece of text, four at
most, padded where the piece ends.  Only these longest windows are counted.  A phrase
occurs once for each window that it begins, so ROLLUP gets the counts of all shorter
phrases by adding up windows with a common beginning.

A frequent phrase holds frequent pairs and triples of neighbours only.  So passes ahead find
these, and a window ends early where one is rare; the many windows that occur once thus fall
together before they are shuffled.  What is frequent goes to the tasks as bits of a hash
table of fixed size.  When it fills up, some windows stay longer than they
need to, and no count changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderlens.llm.storage import stored
from orderlens.llm.words import bytes_except, mix, split_words, text_slices

LONGEST = 4
# Pieces of text end at these signs; spaces and tabs part the words within.
PIECE_ENDS = b".,;:!?\n\v\f\r"
WORD_BYTES = bytes_except(b" \t" + PIECE_ENDS)
_ENDS = ~bytes_except(PIECE_ENDS)

# 8 MB of bits for frequent pairs and triples, put together in blocks.
PAIR_BITS = 1 << 26
BLOCK_BITS = 1 << 15

SLICE_BYTES = 1 << 20
# So many rows of a task's slices are held to add up equal windows.
HELD_ROWS = 1 << 21
# So many parts of the input, at most, are counted by one task.
PARTS_PER_TASK = 8
# Rows that go to Spark at once, as it copies each batch whole.
SENT_ROWS = 1 << 16

_WINDOWS = "lang string, w1 long, w2 long, w3 long, w4 long, n long, word string"


def _words(part: pa.RecordBatch):
    """The words of a slice, their hashes, and whether the next word follows in the same piece."""
    words = split_words(part["text"], lower=True, made_of=WORD_BYTES)
    piece = np.concatenate([[0], np.cumsum(_ENDS[words.data], dtype=np.int32)])[words.starts]
    text = words.text_of_word()
    joined = np.zeros(len(text), dtype=bool)
    joined[:-1] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
    langs = part["lang"].dictionary_encode()
    lang = langs.indices.to_numpy(zero_copy_only=False)[text]
    return words, words.hashes(), joined, lang, langs.dictionary


def _tags(hashes: np.ndarray, lang: np.ndarray, langs: pa.Array) -> np.ndarray:
    """A 32-bit tag for each word of each language."""
    names = split_words(pa.array([f"_{x}" for x in langs.to_pylist()]), made_of=np.ones(256, bool)).hashes()
    return mix(hashes ^ mix(names)[lang]) >> np.uint64(32)


def _pair_keys(tags: np.ndarray) -> np.ndarray:
    """The tags of each word and the one after it."""
    keys = tags << np.uint64(32)
    keys[:-1] |= tags[1:]
    return keys


def _triple_keys(tags: np.ndarray) -> np.ndarray:
    keys = mix(_pair_keys(tags), seed=5)
    keys[:-2] += tags[2:]
    return mix(keys)


def _next(marks: np.ndarray) -> np.ndarray:
    """Each word's mark is that of the word after it."""
    return np.append(marks[1:], False)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, SLICE_BYTES):
            _, hashes, joined, lang, langs = _words(part)
            keys = _pair_keys(_tags(hashes, lang, langs))[joined]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], names=["key"])


def _triples(frequent):
    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, SLICE_BYTES):
                _, hashes, joined, lang, langs = _words(part)
                tags = _tags(hashes, lang, langs)
                joined &= _is_set(frequent.value, _pair_keys(tags))
                keys = _triple_keys(tags)[joined & _next(joined)]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], names=["key"])
    return triples


def _bits(keys: DataFrame, least: int, bits_of: str) -> np.ndarray:
    """A table with the bits of all keys that occur ``least`` times; ``bits_of`` lists what
    else is marked for a key."""
    # Spark's bitmaps count from 1 and hold BLOCK_BITS bits each.
    blocks = stored(keys.sparkSession.sql(
        f"""SELECT bitmap_bucket_number(place) - 1 AS block,
                   bitmap_construct_agg(bitmap_bit_position(place)) AS bits
            FROM (SELECT ((mark ^ shiftrightunsigned(mark, 31)) & {{last}}) + 1 AS place FROM (
                SELECT explode(array({bits_of})) AS mark
                FROM (SELECT key FROM {{keys}} GROUP BY key HAVING count(1) >= {{least}})))
            GROUP BY 1""", keys=keys, least=least, last=PAIR_BITS - 1), "frequent-words")
    table = np.zeros((PAIR_BITS // BLOCK_BITS, BLOCK_BITS // 8), dtype=np.uint8)
    # As many rows as the table has, 8 MB in all.
    for block, bits in blocks.collect():
        table[block] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1)


def _frequent_neighbours(texts: DataFrame, least: int) -> np.ndarray:
    """The bits of all frequent pairs, their words, and frequent triples."""
    pairs = _bits(texts.mapInArrow(_pairs, "key long"), least,
                  "key, shiftrightunsigned(key, 32), key & 4294967295")
    shared = texts.sparkSession.sparkContext.broadcast(pairs)
    return pairs | _bits(texts.mapInArrow(_triples(shared), "key long"), least, "key")


def _is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = (keys ^ keys >> np.uint64(31)) & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1) == 1


def _merged(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with ``n`` added up over equal ones.  When ``HELD_ROWS`` are held and most
    of them differ, they go on, so memory stays bounded."""
    names = ["lang", "w1", "w2", "w3", "w4", "n", "word"]
    keys = [name for name in names if name != "n"]

    def merge(held: list) -> pa.Table:
        sums = pa.Table.from_batches(held).group_by(keys, use_threads=False).aggregate([("n", "sum")])
        return pa.table([sums["n_sum" if name == "n" else name] for name in names], names)

    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += part.num_rows
        if rows >= HELD_ROWS:
            held = merge(held).to_batches(SENT_ROWS)
            rows = sum(batch.num_rows for batch in held)
            if rows >= HELD_ROWS // 2:
                yield from held
                held, rows = [], 0
            # Arrow keeps freed memory for later, which the rest of the executor may need.
            pa.default_memory_pool().release_unused()
    if held:
        yield from merge(held).to_batches(SENT_ROWS)
        held.clear()
        pa.default_memory_pool().release_unused()


def _in_larger_parts(texts: DataFrame) -> DataFrame:
    """The same rows in fewer parts, while all cores stay busy.

    Every task has its own sums of the frequent windows, so fewer tasks leave fewer rows.
    """
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return texts.coalesce(cores * max(1, -(-texts.rdd.getNumPartitions() // (cores * PARTS_PER_TASK))))


def _windows(frequent):
    """Counts of the padded windows of a task's texts; rows with ``word`` spell a hash out."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = frequent.value
        for batch in batches:
            for part in text_slices(batch, SLICE_BYTES):
                words, hashes, joined, lang, langs = _words(part)
                if not len(hashes):
                    continue
                tags = _tags(hashes, lang, langs)
                able = _is_set(bits, tags)
                joined &= able & _next(able) & _is_set(bits, _pair_keys(tags))
                three = joined & _next(joined) & _is_set(bits, _triple_keys(tags))
                reach = able.astype(np.int64) + joined + three + (three & _next(three))
                yield _counted(hashes, reach, lang, langs)
                spoken = joined.copy()
                spoken[1:] |= joined[:-1]
                spoken = np.flatnonzero(spoken)
                distinct, at = np.unique(hashes[spoken], return_index=True)
                yield _spelled(words, spoken[at], distinct)
    return lambda batches: _merged(windows(batches))


def _counted(hashes: np.ndarray, reach: np.ndarray, lang: np.ndarray,
             langs: pa.Array) -> pa.RecordBatch:
    """The distinct windows, of ``reach`` words each, with their counts.  Windows without
    words, where no frequent phrase can be, count for the language."""
    n = len(hashes)
    hashes = np.where(reach > 0, hashes, np.uint64(0))
    # A key over the words within reach tells equal windows.
    key = mix(hashes) ^ mix(lang.astype(np.uint64), seed=4)
    for k in range(1, LONGEST):
        far = np.flatnonzero(reach > k)
        key[far] = mix(key[far] + hashes[far + k], seed=k)
    _, at, counts = np.unique(key, return_index=True, return_counts=True)
    columns = []
    for k in range(LONGEST):
        there = np.minimum(at + k, n - 1)
        columns.append(pa.array(hashes[there].view(np.int64), mask=reach[at] <= k))
    return pa.RecordBatch.from_arrays(
        [langs.take(pa.array(lang[at])), *columns, pa.array(counts.astype(np.int64)),
         pa.nulls(len(at), pa.string())], names=["lang", "w1", "w2", "w3", "w4", "n", "word"])


def _spelled(words, at: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    raw = words.data.tobytes()
    spelled = [raw[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
    none = pa.nulls(len(at), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.nulls(len(at), pa.string()), pa.array(hashes.view(np.int64)), none, none, none, none,
         pa.array(spelled, pa.string())], names=["lang", "w1", "w2", "w3", "w4", "n", "word"])


def find_collocations(docs: DataFrame, least: int = 30, top: int = 2000,
                      contained: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words in each language.

    ``docs`` needs ``text`` and ``lang`` (NULL counts as ``und``); other columns are not
    read.  Words are lower-cased (A-Z), and phrases do not reach over ``PIECE_ENDS``.  A phrase
    with ``a`` occurrences, ``least`` or more, is cut in two at each place; with ``l`` and
    ``r`` occurrences of the parts a cut scores 2,000,000 a div (l + r).  The lowest score
    counts, the earliest of equal ones.  A phrase is dropped when a longer one with
    ``least`` occurrences holds it and has at least ``contained`` percent of its own.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the language) and ``score``, ranked by score, ``a`` and phrase.  NULL and empty texts have
    no words.  Repeated rows count each time.
    """
    spark = docs.sparkSession
    texts = docs.selectExpr("coalesce(CAST(lang AS STRING), 'und') AS lang", "CAST(text AS STRING) AS text")
    frequent = spark.sparkContext.broadcast(_frequent_neighbours(texts, least))
    windows = stored(_in_larger_parts(texts).mapInArrow(_windows(frequent), _WINDOWS), "windows")
    # grouping_id has a set bit for every word that is rolled up; a padded word makes no phrase.
    phrases = stored(spark.sql(
        """SELECT lang, filter(array(w1, w2, w3, w4), w -> w IS NOT NULL) AS words, f
           FROM (SELECT lang, w1, w2, w3, w4, sum(n) AS f, grouping_id() AS rolled
                 FROM {windows} WHERE n IS NOT NULL
                 GROUP BY lang, ROLLUP(w1, w2, w3, w4))
           WHERE rolled = 15 OR f >= {least} AND CASE rolled
                 WHEN 7 THEN w1 WHEN 3 THEN w2 WHEN 1 THEN w3 ELSE w4 END IS NOT NULL""",
        windows=windows, least=least), "phrases")
    scored = stored(spark.sql(
        """WITH cuts AS (
               SELECT lang, words, f AS a, k, slice(words, 1, k) AS start, slice(words, k + 1, 4) AS rest
               FROM {phrases} LATERAL VIEW explode(sequence(1, size(words) - 1)) AS k
               WHERE size(words) > 1),
           rated AS (
               SELECT c.lang, c.words, c.a, min(struct(
                          CAST(2000000 * CAST(c.a AS DECIMAL(20, 0)) div (x.f + y.f) AS BIGINT) AS score,
                          k, x.f AS l, y.f AS r)) AS cut
               FROM cuts c JOIN {phrases} x ON c.lang = x.lang AND c.start = x.words
               JOIN {phrases} y ON c.lang = y.lang AND c.rest = y.words
               GROUP BY c.lang, c.words, c.a),
           inside AS (
               SELECT lang, words, max(f) AS f FROM (
                   SELECT lang, f, explode(flatten(transform(
                       sequence(2, size(words) - 1), n -> transform(
                       sequence(1, size(words) - n + 1), at -> slice(words, at, n))))) AS words
                   FROM {phrases} WHERE size(words) > 2)
               GROUP BY lang, words)
           SELECT r.lang, r.words, r.a, r.cut.l, r.cut.r, r.cut.score
           FROM rated r LEFT JOIN inside i ON r.lang = i.lang AND r.words = i.words
           WHERE i.f IS NULL OR CAST(100 AS DECIMAL(20, 0)) * i.f < CAST({contained} AS DECIMAL(20, 0)) * r.a""",
        phrases=phrases, contained=contained), "scored")
    return spark.sql(
        """WITH spelling AS (SELECT w1, any_value(word) AS word FROM {windows} WHERE word IS NOT NULL GROUP BY w1),
           -- Ties at the last place stay in until the phrases can be compared.
           near AS (SELECT * FROM (
               SELECT *, rank() OVER (PARTITION BY lang ORDER BY score DESC, a DESC) AS place FROM {scored})
               WHERE place <= {top}),
           spelled AS (
               SELECT lang, a, l, r, score,
                      concat_ws(' ', transform(array_sort(collect_list(struct(at, word))), x -> x.word)) AS phrase
               FROM (SELECT * FROM near LATERAL VIEW posexplode(words) AS at, w) JOIN spelling ON w = w1
               GROUP BY lang, words, a, l, r, score)
           SELECT lang, rank, phrase, a, l, r, n, score FROM (
               SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank
               FROM spelled)
           JOIN (SELECT lang, f AS n FROM {phrases} WHERE size(words) = 0) USING (lang)
           WHERE rank <= {top}""",
        windows=windows, scored=scored, phrases=phrases, top=top)
