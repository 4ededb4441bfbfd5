"""Exact search for the highest inner products, by MaxScore.

The components of a query are its terms, and a task holds each term's postings: that
component of all its vectors.  Bounds on what a term can add to a score split the terms in
two.  The essential ones are traversed for every vector.  What the others add is bounded by
the lengths of the two remaining parts.  Only vectors that could still enter a query's list
are probed for them.  While the lists fill, all terms are essential.

Vectors are turned into whole numbers first, so scores are exact and do not depend on the
order of adding up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.heaps import LOWEST, BestEntries
from orderlens.llm.storage import stored

# Queries are searched for in blocks of about this many components, 32 MB to broadcast.
QUERY_COMPONENTS = 1 << 22
# How many scores are worked on at once.
SCORES_AT_ONCE = 1 << 21
# The other terms may add at most this share of the score to beat; more terms are essential.
OPEN_SHARE = 0.5
# Whole numbers up to here are exact as floating-point numbers.
_EXACT = 2**53


def _whole_numbers(scale: float):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"]
            lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            flat = vectors.flatten()
            values = np.floor(scale * flat.fill_null(np.nan).to_numpy(zero_copy_only=False))
            fits = np.abs(values) < 2.0**62
            row = np.repeat(np.arange(len(lengths)), lengths)
            usable = np.bincount(row[~fits], minlength=len(lengths)) == 0
            usable &= vectors.is_valid().to_numpy(zero_copy_only=False)
            usable &= batch["vec_id"].is_valid().to_numpy(zero_copy_only=False)
            data = values[usable[row]].astype("<i8").tobytes()
            ends = np.concatenate([[0], np.cumsum(8 * lengths[usable].astype(np.int64))])
            packed = pa.Array.from_buffers(pa.large_binary(), int(usable.sum()),
                                           [None, pa.py_buffer(ends), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].filter(pa.array(usable)), packed.cast(pa.binary())],
                names=["vec_id", "vector"])
    return convert


def _matrix(vectors: list[bytes] | pa.Array) -> np.ndarray:
    """One row per vector; shorter ones are filled up with zeros."""
    parts = [np.frombuffer(v, "<i8") for v in (
        vectors if isinstance(vectors, list) else vectors.to_pylist())]
    lengths = np.array([len(p) for p in parts], dtype=np.int64)
    out = np.zeros((len(parts), lengths.max(initial=0)), dtype=np.int64)
    if len(parts):
        out[np.arange(out.shape[1]) < lengths[:, None]] = np.concatenate(parts)
    return out


def _split_terms(queries: np.ndarray, vectors: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, int]:
    """The terms by falling bounds, and how many of them are essential."""
    bounds = np.abs(queries).sum(axis=0) * np.abs(vectors).max(axis=0)
    order = np.argsort(-bounds, kind="stable")
    n = len(order)
    if (floor <= 0).any():
        return order, n
    left = np.sqrt(np.cumsum(queries[:, order[::-1]] ** 2, axis=1))
    longest = np.sqrt(np.cumsum(vectors[:, order[::-1]] ** 2, axis=1).max(axis=0))
    open_terms = np.count_nonzero(np.median(left * longest / floor[:, None], axis=0) <= OPEN_SHARE)
    return order, n - int(open_terms)


def _search(queries, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, wanted = queries.value
        best = BestEntries(len(query_ids), k)
        step = max(k + 1, SCORES_AT_ONCE // len(query_ids))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                _add_part(best, query_ids, wanted, part["vec_id"].to_numpy(), _matrix(part["vector"]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.group), pa.array(query_ids[best.group]), pa.array(best.id),
             pa.array(best.score)], names=["query", "query_id", "vec_id", "score"])
    return search


def _add_part(best: BestEntries, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray,
              vectors: np.ndarray) -> None:
    both = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :both], vectors[:, :both]
    own = query_ids[:, None] == ids
    largest = (float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * both)
    if largest >= _EXACT:
        scores = queries @ vectors.T
        scores[own] = LOWEST
        best.add_table(scores, ids)
        return
    queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    order, essential = _split_terms(queries, vectors, best.floor) if both else (np.arange(0), 0)
    first, rest = order[:essential], order[essential:]
    scores = queries[:, first] @ vectors[:, first].T
    if not len(rest):
        scores[own] = LOWEST
        best.add_table(scores, ids)
        return
    bound = np.outer(np.linalg.norm(queries[:, rest], axis=1), np.linalg.norm(vectors[:, rest], axis=1))
    # The margin covers what rounding may take from the bound.
    able = scores + bound * (1 + 1e-9) + 1e-3 >= best.floor[:, None]
    query, entry = np.nonzero(able & ~own)
    for start in range(0, len(query), SCORES_AT_ONCE // 16):
        q, e = query[start:start + SCORES_AT_ONCE // 16], entry[start:start + SCORES_AT_ONCE // 16]
        added = np.einsum("ij,ij->i", queries[q][:, rest], vectors[e][:, rest])
        best.add(q, scores[q, e] + added, ids[e])


def _query_blocks(queries: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids, vectors, size = [], [], 0
    for row in queries.toLocalIterator():
        ids.append(row[0])
        vectors.append(bytes(row[1]))
        size += len(vectors[-1]) // 8 + 1
        if size >= QUERY_COMPONENTS:
            yield np.array(ids), _matrix(vectors)
            ids, vectors, size = [], [], 0
    if ids:
        yield np.array(ids), _matrix(vectors)


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 20,
                     scale: float = 64.0) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    ``vectors`` and ``queries`` need ``vec_id`` and ``embedding``, an array of numbers;
    other columns are not read.  Each component x becomes floor(``scale`` x).

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores rank by
    ``vec_id``.  A query never finds rows of its own ``vec_id``.  Rows take no part without
    ``vec_id`` or vector, or with a component that is NULL, not finite or beyond 2^62.  A
    shorter vector counts as filled up with zeros.  Scores are 64-bit numbers.  Repeated
    rows of ``vectors`` are ranked one by one; repeated queries count once, and two vectors
    under one ``vec_id`` are ranked apart.
    """
    spark = vectors.sparkSession
    packed, wanted = (df.selectExpr(
        "CAST(vec_id AS LONG) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector").mapInArrow(
        _whole_numbers(scale), "vec_id long, vector binary") for df in (vectors, queries))
    packed = stored(packed, "vectors")
    ranked = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for block in _query_blocks(wanted.distinct()):
        best = packed.mapInArrow(_search(spark.sparkContext.broadcast(block), k),
                                 "query long, query_id long, vec_id long, score long")
        ranked = ranked.unionByName(stored(spark.sql(
            """SELECT query_id, rank, vec_id, score FROM (
                   SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, vec_id) AS rank
                   FROM {best})
               WHERE rank <= {k}""", best=best, k=k), "ranked"))
    return ranked
