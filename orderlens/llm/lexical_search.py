"""Ranked lexical search with the roles reversed: documents stream past the queries.

The queries, here called items, are few and the documents many.  So the inverted index
holds the items: for each term the items that have it.  It is broadcast, the documents'
term counts run through it, and every task keeps a short list of the best documents for
each item.  The lists are merged at the end.  No document leaves its task unless it is on
such a list.

The score is a saturating term frequency with length normalisation, times the term's
rarity, in whole numbers, so that equal documents score equally on every machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from orderlens.llm.heaps import BestEntries, ids_from_numpy, ids_to_numpy
from orderlens.llm.storage import stored
from orderlens.llm.words import bytes_except, split_words, text_slices

# Terms are runs of letters and digits; every character beyond ASCII counts as one.
TERM_BYTES = bytes_except(bytes(
    b for b in range(128) if not chr(b).isalnum()))

# An index part holds about this many entries (term, item): some 30 MB to broadcast.
# More items are searched for part by part.
INDEX_ENTRIES = 1_000_000

# How many (document, item) scores are worked on at once.
SCORES_AT_ONCE = 1 << 21

_COUNTS = "doc_id long, n long, terms array<int>, times array<int>"


@dataclass
class ItemIndex:
    """Some items, and for term ``t`` (``terms[t]`` is its hash, in ascending order) the
    entries ``first[t] : first[t + 1]``: an item's number and how often it has the term."""

    item_ids: list
    terms: np.ndarray
    first: np.ndarray
    item: np.ndarray
    times: np.ndarray


def _term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All terms' hashes, each one's text, and the number of terms of each text."""
    words = split_words(texts, lower=True, made_of=TERM_BYTES)
    return words.hashes(), words.text_of_word(), words.counts


def _index(items: list) -> ItemIndex:
    hashes, item, _ = _term_counts(pa.array([text for _, text in items], pa.string()))
    terms, term = np.unique(hashes, return_inverse=True)
    pairs, times = np.unique(term * len(items) + item, return_counts=True)
    term, item = np.divmod(pairs, max(len(items), 1))
    return ItemIndex([i for i, _ in items], terms, np.searchsorted(term, np.arange(len(terms) + 1)),
                     item, times)


def _index_parts(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over consecutive items, of bounded size each."""
    part, size = [], 0
    for row in items.toLocalIterator():
        part.append((row[0], row[1]))
        size += len(row[1] or "") // 4 + 1
        if size >= INDEX_ENTRIES:
            yield _index(part)
            part, size = [], 0
    if part:
        yield _index(part)


def _count_terms(index):
    """Per document: its number of terms, and the counts of those that the index has."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = index.value.terms
        for batch in batches:
            for part in text_slices(batch):
                hashes, text, counts = _term_counts(part["text"])
                at = np.searchsorted(terms, hashes)
                at[at == len(terms)] = 0
                known = terms[at] == hashes if len(terms) else np.zeros(len(at), dtype=bool)
                pairs, times = np.unique(text[known] * len(terms) + at[known], return_counts=True)
                text, term = np.divmod(pairs, max(len(terms), 1))
                bounds = pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts.astype(np.int64)),
                     *(pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in (term, times))],
                    names=["doc_id", "n", "terms", "times"])
    return count


def _keep_best(index, weights, k: int, id_type: pa.DataType):
    """The best ``k`` documents for each item among those of one task."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        n_items = len(own.item_ids)
        entries = np.diff(own.first)
        best = BestEntries(n_items, k, least=1)
        for batch in batches:
            docs = ids_to_numpy(batch["doc_id"])
            term = batch["terms"].flatten().to_numpy()
            times = batch["times"].flatten().to_numpy().astype(np.int64)
            doc = np.repeat(np.arange(len(docs)), batch["terms"].value_lengths().to_numpy())
            value = weights.value[term] * (
                (10**9 * times) // (1000 * times + 12 * batch["m"].to_numpy()[doc]))
            work = np.cumsum(np.bincount(doc, entries[term], len(docs)) + n_items) // SCORES_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(work)) + 1), len(docs)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                x, y = np.searchsorted(doc, (a, b))
                many = entries[term[x:y]]
                source = np.repeat(np.arange(x, y), many)
                entry = np.arange(len(source)) + np.repeat(
                    own.first[term[x:y]] - (np.cumsum(many) - many), many)
                scores = np.zeros((n_items, b - a), dtype=np.int64)
                np.add.at(scores.reshape(-1), own.item[entry] * (b - a) + doc[source] - a,
                          value[source] * own.times[entry])
                best.add_table(scores, docs[a:b])
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.group), pa.array(own.item_ids, id_type).take(pa.array(best.group)),
             ids_from_numpy(best.id), pa.array(best.score)],
            names=["item", "item_id", "doc_id", "score"])
    return score


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that fit each item best.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``; other
    columns are not read.  With N documents that have terms, L terms in all of them, and
    ``df`` documents that hold a term, the term weighs floor(1000 ln((2N + 2) / (2 df + 1))).
    A document of ``n`` terms, ``tf`` of them this one, adds to its score the weight times
    10^9 tf div (1000 tf + 12 (75 + 25 n N div L)), for every time the item has the term.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, for scores above 0;
    equal scores rank by ``doc_id``, NULL last.  NULL and empty texts have no terms, so they
    are never found and find nothing.  Repeated rows of ``docs`` are ranked one by one;
    repeated rows of ``items`` count once, and two texts under one ``item_id`` are ranked
    apart.
    """
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType
    texts = docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "CAST(text AS STRING) AS text")
    ranked = spark.createDataFrame(
        [], f"item_id {kind.simpleString()}, rank int, doc_id long, score long")
    for index in _index_parts(items.selectExpr("item_id", "CAST(text AS STRING) AS text").distinct()):
        shared = spark.sparkContext.broadcast(index)
        counts = stored(texts.mapInArrow(_count_terms(shared), _COUNTS), "term-counts")
        n_docs, n_terms = counts.selectExpr("count_if(n > 0)", "coalesce(sum(n), 0)").first()
        weights = np.zeros(len(index.terms), dtype=np.int64)
        # One row for each of the index's terms at most.
        for term, df in spark.sql(
                "SELECT term, count(1) FROM (SELECT explode(terms) AS term FROM {counts}) GROUP BY term",
                counts=counts).collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        sized = counts.where("size(terms) > 0").selectExpr(
            "doc_id", "terms", "times",
            f"75 + CAST({25 * n_docs} AS DECIMAL(25, 0)) * n div {max(n_terms, 1)} AS m")
        best = sized.mapInArrow(
            _keep_best(shared, spark.sparkContext.broadcast(weights), k, to_arrow_type(kind)),
            f"item long, item_id {kind.simpleString()}, doc_id long, score long")
        ranked = ranked.unionByName(stored(spark.sql(
            """SELECT item_id, rank, doc_id, score FROM (
                   SELECT *, row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id NULLS LAST)
                             AS rank FROM {best})
               WHERE rank <= {k}""", best=best, k=k), "ranked"))
    return ranked
