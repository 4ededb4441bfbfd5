"""Rule-based quality filter: a threshold table turned into one projection.

Each rule bounds a ratio of counts taken from the text: its length, its symbols,
its stop words, its repeated lines and repeated passages.  Counts and verdicts are
Spark column expressions, so texts never leave the JVM and nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]"
GAPS = GAP + "+"
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8

# The commonest function words per language.
STOP_WORDS = {
    "en": "the of and to in is that for it as was with be by on not from this are or an at",
    "es": "de la el en que los del las un una por con se y no al es",
    "fr": "le et les des du est dans pour pas qui sur par de la en que un une se",
    "de": "der die und den von zu das mit sich ist dem ein eine auf",
}
# Texts mix languages, so each language's words count in all of them, also capitalised.
COUNTED_STOP_WORDS = sorted({form for words in STOP_WORDS.values() for word in words.split()
                             for form in (word, word.capitalize(), word.upper())})


@dataclass(frozen=True)
class Rule:
    """``low <= top / bottom <= high`` for texts of at least ``min_words`` words."""

    name: str
    top: str
    bottom: str | None = None
    low: float | None = None
    high: float | None = None
    min_words: int = 0

    def broken(self) -> Column:
        ratio = F.col(self.top)
        if self.bottom:
            ratio = F.try_divide(ratio, F.col(self.bottom))
        outside = F.lit(False)
        if self.low is not None:
            outside |= ratio < self.low
        if self.high is not None:
            outside |= ratio > self.high
        return F.coalesce(outside & (F.col("n_words") >= self.min_words), F.lit(False))


# What every document must meet, and the further thresholds of this filter.
BASE_RULES = (
    Rule("too short", "n_words", low=20),
    Rule("repeated passages", "100 * n_repeat_words", "n_words", high=30),
)
RATIO_RULES = (
    Rule("word length", "word_chars", "n_words", low=3, high=10),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("stop words", "n_stop_words", "n_words", low=0.03, min_words=50),
    Rule("repeated lines", "n_dup_lines", "n_lines", high=0.5),
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeat_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more, from each window's hash."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), placed)


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as a struct column ``row``, with the counts that rules refer to.

    ``n_stop_words`` is NULL unless the column ``lang`` names a language that has a list.
    The steps are separate projections because each reads the arrays of the one
    before several times.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    split = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.lower(F.substring_index(lang, "-", 1)).isin(*STOP_WORDS).alias("listed"),
        F.array_remove(F.split(whole, GAPS), "").alias("words"),
        F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(whole, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        (F.char_length(whole) - F.regexp_count(whole, F.lit(GAP))).cast("long").alias("word_chars"))
    last = F.size("words") - (REPEAT_WORDS - 1)
    windowed = split.select(
        "row", "n_symbols", "word_chars",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("listed"), F.size(F.filter(
            "words", lambda w: w.isin(COUNTED_STOP_WORDS))).cast("long")).alias("n_stop_words"),
        F.when(last > 0, F.transform(
            F.sequence(F.lit(1), last),
            lambda i: F.xxhash64(F.slice("words", i, REPEAT_WORDS)))).alias("windows"))
    placed = windowed.withColumn("windows", _repeat_words(F.col("windows")))
    repeated = placed.withColumn("windows", F.array_sort(F.transform(
        F.filter("windows", lambda w, i: F.coalesce(
            (w["h"] == F.get("windows", i - 1)["h"]) | (w["h"] == F.get("windows", i + 1)["h"]),
            w["h"] == F.get("windows", i - 1)["h"], w["h"] == F.get("windows", i + 1)["h"],
            F.lit(False))), lambda w: w["i"])))
    covered = F.aggregate(
        F.transform("windows", lambda p, i: F.least(
            F.lit(REPEAT_WORDS), F.coalesce(F.get("windows", i + 1) - p, F.lit(REPEAT_WORDS)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return repeated.select(
        "row", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words",
        F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"))


def judge_quality(docs: DataFrame, base: tuple = BASE_RULES,
                  rules: tuple = RATIO_RULES) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, its counts and the verdict.

    Adds ``base_failed`` (a base rule is broken), ``broken`` (names of all broken
    rules) and ``kept`` (none is).  A NULL text counts as an empty one and so fails
    for its length.  Ratios over zero words or lines break no rule, and neither do stop
    words in a language without a list.
    """
    counted = with_counts(docs).withColumn("100 * n_repeat_words", 100 * F.col("n_repeat_words"))
    names = [F.when(r.broken(), F.lit(r.name)) for r in (*base, *rules)]
    judged = counted.withColumn("broken", F.array_compact(F.array(*names)))
    in_base = F.arrays_overlap("broken", F.array(*(F.lit(r.name) for r in base)))
    return (judged.drop("100 * n_repeat_words")
            .withColumn("base_failed", in_base).withColumn("kept", F.size("broken") == 0))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs``, same columns, without the rows that a quality rule rejects.

    The verdict unpacks each row or nothing.  As a filter it would be moved below the
    projections that compute it, which then run many times over.
    """
    return judge_quality(docs).selectExpr("inline(filter(array(row), r -> kept))")
