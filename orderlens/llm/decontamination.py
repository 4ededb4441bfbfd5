"""Benchmark items that documents contain, also with other numbers and names.

Texts become templates: numbers, quantities with a unit, and names turn into typed
placeholders, and the other words lose case and punctuation.  Windows of template
words are hashed and joined with those of the benchmark.  A document that has most
windows of an item is a candidate; then the values behind the placeholders are
compared.  In a copied or re-parameterised item one value stands for one other value
throughout; slots that change without such a pattern speak against the match.  A page
may hold an item several times with different values, so each occurrence is judged on
its own: the windows that lie about as far apart in the document as in the item.

Names show by their capitals, so a copy in other letter case has another template.
Windows of the plain words are joined as well, and most of an item's settle the match.
A long quote is a match too, whatever share of the item it is: a fixed number of plain
words in a row, or all words of an item that has fewer.  It shows as plain windows that
follow one another in the document as in the item.

Everything is Spark SQL on column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.document_keys import KEYS, keyed
from orderlens.llm.storage import stored

WINDOW = 5
THRESHOLD = 0.8

# So many plain words of an item in a row make a quote.  Items too short for a window are
# hashed whole; the mark keeps these hashes apart from those of windows.
RUN = 13
RUN_MARK = 0

# The benchmark's windows are sent to every executor up to this many (about 30 MB);
# beyond it a shuffle joins them.
BROADCAST_WINDOWS = 1_000_000

# Units of measure that may follow a number.
UNITS = ("mm cm dm m km in ft yd mi mg g kg t lb oz ml cl l s ms min h km/h m/s °C °F "
         "W kW kWh V A Hz kHz MHz GHz KB MB GB TB % $ € £").split()

# Placeholders are letters that texts hardly use; each match becomes one word.
NUMBER, QUANTITY, NAME = "ℕ", "ℚ", "ℙ"

_DIGITS = r"(?<![\p{L}\p{N}])([0-9]+(?:[.,:/][0-9]+)*)"
_RULES = (
    (_DIGITS + r"\s?(" + "|".join(UNITS).replace("$", r"\$") + r")(?![\p{L}\p{N}])", QUANTITY, "$1$2"),
    (_DIGITS + r"(?![\p{L}\p{N}])", NUMBER, "$1"),
    # A capital inside a sentence begins a name.
    (r"\p{Lu}(?<=[^.!?:\s]\s{1,3}\p{Lu})\p{Ll}\S*", NAME, "$0"),
)


def template_words(text: Column, values: bool = False) -> Column:
    """The template of a text as an array of words.

    With ``values`` each placeholder is followed by the text it stands for.
    """
    for pattern, sign, value in _RULES:
        text = F.regexp_replace(text, pattern, f" {sign}{value if values else ''} ")
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\s]+", "")
    return F.array_remove(F.split(plain, r"\s+"), "")


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, without punctuation."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def _windows(words: str, window: int, make) -> Column:
    """``make(start)`` for every window of the array column ``words``."""
    last = F.size(words) - (window - 1)
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), make)).otherwise(F.array())


def _hashes(words: str, window: int, *mark: Column) -> Column:
    return _windows(words, window, lambda i: F.xxhash64(*mark, F.slice(words, i, window)))


def _is_slot(word: Column) -> Column:
    return F.substring(word, 1, 1).isin(NUMBER, QUANTITY, NAME)


def _without_values(words: Column) -> Column:
    return F.transform(words, lambda w: F.when(_is_slot(w), F.substring(w, 1, 1)).otherwise(w))


def _placed_windows(texts: DataFrame, keys: list[str], window: int) -> DataFrame:
    """Every template window: its place in the text, and the values of its placeholders."""
    words = texts.select(*keys, template_words(F.col("text"), values=True).alias("words"))
    parts = words.select(*keys, F.size("words").alias("n_words"), F.posexplode(_windows(
        "words", window, lambda i: F.slice("words", i, window))).alias("place", "part"))
    return parts.select(
        *keys, "n_words", "place", F.xxhash64(_without_values(F.col("part"))).alias("window"),
        F.filter("part", _is_slot).alias("slots")).where(F.size("slots") <= window // 2)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                         threshold: float = THRESHOLD) -> DataFrame:
    """Documents and the benchmark items they contain.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``.
    An item counts by its distinct windows of ``window`` words.  A document contains
    it if it has ``RUN`` plain words of the item in a row (all, if the item has fewer), or
    at least the share ``threshold`` of the windows

    - as plain words, or
    - as template words, of which at most half are placeholders, and the same share of
      slots keeps to one value per value.  Both shares must hold in the whole document
      or in one occurrence, whose windows are shifted against each other by less than
      half the item's words.

    Returns distinct ``doc_id``, ``text_key``, ``item_id``, ``share`` (windows found, in
    the form that has more; 1 for an item too short for windows) and ``slot_share`` (1 without slots,
    and for plain words).  NULL texts, and items without words, match nothing.  Repeated
    rows give one result.
    """
    spark = docs.sparkSession
    items = stored(benchmark.selectExpr("item_id", "CAST(text AS STRING) AS text").distinct(),
                   "items")
    shingles = items.select("item_id", template_words(F.col("text")).alias("words")).select(
        "item_id", F.explode(_windows("words", window, lambda i: F.slice("words", i, window)))
        .alias("part")).where(F.size(F.filter("part", _is_slot)) <= window // 2)
    plain = items.select("item_id", plain_words(F.col("text")).alias("words"))
    # No more sizes than a window has words.
    sizes = sorted(r.n for r in plain.select(F.size("words").alias("n")).where(
        f"n BETWEEN 1 AND {window - 1}").distinct().collect())
    no_place = "CAST(NULL AS INT) AS item_place", "CAST(NULL AS INT) AS in_row"
    wanted = stored(reduce(DataFrame.unionByName, [
        shingles.select("item_id", F.xxhash64("part").alias("window")).distinct().selectExpr(
            "item_id", "'template' AS form", "window", *no_place),
        plain.select("item_id", F.lit("plain").alias("form"),
                     (F.least(F.size("words"), F.lit(RUN)) - (window - 1)).alias("in_row"),
                     F.posexplode(_hashes("words", window)).alias("item_place", "window")).distinct(),
        *(plain.where(F.size("words") == n).select(
            "item_id", F.explode(_hashes("words", n, F.lit(RUN_MARK))).alias("window")).distinct().selectExpr(
            "item_id", "'run' AS form", "window", *no_place) for n in sizes)]), "item-windows")
    probe = F.broadcast(wanted) if wanted.count() <= BROADCAST_WINDOWS else wanted
    rows = keyed(docs)
    found = rows.select("doc_id", "text_key", template_words(F.col("text")).alias("words"),
                        plain_words(F.col("text")).alias("plain")).select(
        "doc_id", "text_key", _hashes("words", window).alias("templates"), F.concat(
            _hashes("plain", window), *(_hashes("plain", n, F.lit(RUN_MARK)) for n in sizes)).alias("plain")
    ).select("doc_id", "text_key", F.size("templates").alias("n_templates"),
             F.posexplode(F.concat("templates", "plain")).alias("place", "window"))
    hits = stored(found.join(probe, "window").selectExpr(
        "doc_id", "text_key", "item_id", "form", "window", "in_row",
        "IF(form = 'plain' AND place >= n_templates, place - n_templates, NULL) AS place", "item_place"), "hits")
    matches = stored(spark.sql(
        f"""WITH totals AS (SELECT item_id, form, count(DISTINCT window) AS total FROM {{wanted}}
                            GROUP BY item_id, form),
            -- Neighbours keep their distance from their rank.
            quotes AS (
                SELECT DISTINCT {KEYS}, item_id FROM (
                    SELECT *, place - dense_rank() OVER (
                        PARTITION BY {KEYS}, item_id, place - item_place ORDER BY place) AS stretch
                    FROM {{hits}} WHERE place IS NOT NULL)
                GROUP BY {KEYS}, item_id, place - item_place, stretch
                HAVING count(DISTINCT place) >= any_value(in_row)),
            counted AS (
                SELECT {KEYS}, item_id, form, n, total FROM (
                    SELECT {KEYS}, item_id, form, count(DISTINCT window) AS n FROM {{hits}}
                    GROUP BY {KEYS}, item_id, form) JOIN totals USING (item_id, form)
                UNION ALL SELECT {KEYS}, item_id, 'run', 0, 1 FROM quotes)
            SELECT {KEYS}, item_id, coalesce(max(IF(form = 'run', NULL, n / total)), 1D) AS share,
                   bool_or(form = 'run' OR form = 'plain' AND n >= {{threshold}} * total) AS verbatim
            FROM counted GROUP BY {KEYS}, item_id
            HAVING bool_or(form = 'run' OR n >= {{threshold}} * total)""",
        hits=hits, wanted=wanted, threshold=threshold), "matches")
    candidates = matches.where("NOT verbatim").drop("verbatim")
    texts = spark.sql(
        f"""SELECT DISTINCT r.doc_id, r.text_key, r.text FROM {{rows}} r
            LEFT SEMI JOIN {{candidates}} c ON r.doc_id <=> c.doc_id AND r.text_key = c.text_key""",
        rows=rows, candidates=candidates)
    adapted = spark.sql(
        f"""WITH aligned AS (
                SELECT c.doc_id, c.text_key, c.item_id, i.window,
                       zip_with(i.slots, d.slots, (a, b) -> struct(a AS item_value, b AS value)) AS pairs,
                       2 * (d.place - i.place) / i.n_words AS shift
                FROM {{candidates}} c
                JOIN {{item_windows}} i ON c.item_id = i.item_id
                JOIN {{doc_windows}} d ON c.doc_id <=> d.doc_id AND c.text_key = d.text_key
                     AND i.window = d.window),
            -- Two rows of bands, half a band apart: what one cuts lies whole in the other.
            placed AS (
                SELECT {KEYS}, item_id, window, pairs, explode(array(
                    'all', concat('a', floor(shift)), concat('b', floor(shift + 0.5)))) AS occurrence
                FROM aligned),
            whole AS (
                SELECT {KEYS}, item_id, occurrence, count(DISTINCT window) / any_value(total) AS share
                FROM placed JOIN (SELECT item_id, count(1) AS total FROM {{wanted}}
                                  WHERE form = 'template' GROUP BY item_id) USING (item_id)
                GROUP BY ALL HAVING count(DISTINCT window) >= {{threshold}} * any_value(total)),
            kept AS (
                SELECT {KEYS}, item_id, occurrence, sum(most) / sum(n) AS slot_share FROM (
                    SELECT {KEYS}, item_id, occurrence, item_value, max(n) AS most, sum(n) AS n FROM (
                        SELECT {KEYS}, item_id, occurrence, pair.item_value, pair.value, count(1) AS n
                        FROM placed LATERAL VIEW explode(pairs) AS pair GROUP BY ALL)
                    GROUP BY ALL)
                GROUP BY ALL)
            SELECT w.doc_id, w.text_key, w.item_id, max(share) AS share,
                   max(coalesce(slot_share, 1D)) AS slot_share
            FROM whole w LEFT JOIN kept k ON w.doc_id <=> k.doc_id AND w.text_key = k.text_key
                 AND w.item_id = k.item_id AND w.occurrence = k.occurrence
            WHERE coalesce(slot_share, 1D) >= {{threshold}} GROUP BY ALL""",
        candidates=candidates, wanted=wanted, item_windows=_placed_windows(items, ["item_id"], window),
        doc_windows=_placed_windows(texts, ["doc_id", "text_key"], window), threshold=threshold)
    return matches.where("verbatim").selectExpr(
        "doc_id", "text_key", "item_id", "share", "1D AS slot_share").unionByName(adapted)


def remove_benchmark_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``, same columns, without the documents that contain a benchmark item."""
    found = find_benchmark_items(docs, benchmark).select("doc_id", "text_key").distinct()
    return docs.sparkSession.sql(
        """SELECT row.* FROM {rows} r LEFT ANTI JOIN {found} f
           ON r.doc_id <=> f.doc_id AND r.text_key = f.text_key""",
        rows=keyed(docs), found=found)
