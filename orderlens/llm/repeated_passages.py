"""Passages that an earlier document already has, cut out word by word.

Looking up every window of every text would shuffle a row per word.  Anchors are
shorter windows that start only where a word's position, modulo a period, lies in
a difference cover: whatever the two positions of a shared passage are, some
offset below the period puts both on the cover.  So two equal passages always
have an equal anchor, though under half of all positions carry one.

Only where an anchor occurs in two documents does the search extend to full
windows, with 128-bit hashes, and find the smallest document that has each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.runs import run_heads
from orderlens.llm.storage import stored
from orderlens.llm.words import Words, split_words, text_slices

PERIOD = 7
COVER = (0, 1, 3)  # every difference modulo 7 is one of these minus another

_ON_COVER = np.isin(np.arange(PERIOD), COVER)


def _anchors(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash at each word, and whether an anchor starts there."""
    length = size - PERIOD + 1
    starts = _ON_COVER[words.position_in_text() % PERIOD] & words.window_starts(length)
    starts &= np.repeat(words.counts >= size, words.counts)
    return words.window_hashes(hashes, length), starts


def _anchor_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part["text"])
                anchors, starts = _anchors(words, words.hashes(), size)
                docs = part["doc_id"].to_numpy()[words.text_of_word()[starts]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[starts].view(np.int64)), pa.array(docs)],
                    names=["anchor", "doc_id"])
    return rows


def _in_two_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (anchor, doc_id): those whose anchor has another document."""
    anchors, docs, joined = np.zeros(0, np.int64), np.zeros(0, np.int64), False

    def emit(keep: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(docs[: len(keep)][keep]), pa.array(anchors[: len(keep)][keep])],
            names=["doc_id", "anchor"])

    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = np.concatenate([anchors[-1:], batch["anchor"].to_numpy()])
        docs = np.concatenate([docs[-1:], batch["doc_id"].to_numpy()])
        new = np.ones(len(docs), dtype=bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (docs[1:] != docs[:-1])
        anchors, docs = anchors[new], docs[new]
        same = anchors[1:] == anchors[:-1]
        before = np.concatenate([[joined], same])
        # The last row waits for the next batch, which may hold its partner.
        yield emit(before[:-1] | same)
        joined = bool(before[-1])
    if len(docs):
        anchors, docs = anchors[-1:], docs[-1:]
        yield emit(np.array([joined]))


def _text_tags(texts: pa.Array) -> np.ndarray:
    """31 bits that tell apart different texts under one doc_id."""
    return np.array([zlib.crc32(t.as_buffer()) >> 1 if t.is_valid else 0 for t in texts],
                    dtype=np.int64)


def _window_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part["text"])
                hashes = words.hashes()
                anchors, starts = _anchors(words, hashes, size)
                shared = np.unique(part["anchors"].flatten().to_numpy().view(np.uint64))
                starts[starts] = np.isin(anchors[starts], shared)
                ahead = np.concatenate([[0], np.cumsum(starts)])
                last = np.minimum(np.arange(len(starts)) + PERIOD, len(starts))
                at = np.flatnonzero((ahead[last] > ahead[:-1]) & words.window_starts(size))
                text = words.text_of_word()[at]
                spots = (_text_tags(part["text"])[text] << 32) | words.position_in_text()[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.window_hashes(hashes, size, seed)[at].view(np.int64))
                     for seed in (1, 2)]
                    + [pa.array(part["doc_id"].to_numpy()[text]), pa.array(spots)],
                    names=["window_a", "window_b", "doc_id", "spot"])
    return rows


def _later_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (window, doc_id): those after the window's first document."""
    for batch, heads in run_heads(batches, ["window_a", "window_b"], "doc_id"):
        later = batch["doc_id"].to_numpy() > heads
        yield batch.select(["doc_id", "spot"]).filter(pa.array(later))


def _cut(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part["text"])
                spots = part["spots"]
                flat = spots.flatten().to_numpy()
                counts = spots.value_lengths().fill_null(0).to_numpy()
                text = np.repeat(np.arange(part.num_rows), counts)
                own = (flat >> 32) == _text_tags(part["text"])[text]
                begins = words.first[text[own]] + (flat[own] & 0xFFFFFFFF)
                edges = np.bincount(begins, minlength=len(words.starts) + 1)
                edges = edges - np.bincount(begins + size, minlength=len(edges))[: len(edges)]
                kept = np.cumsum(edges)[: len(words.starts)] == 0
                left = np.add.reduceat(np.append(kept, False), words.first[:-1], dtype=np.int64)
                left[words.counts == 0] = 0
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(words.counts.astype(np.int64)),
                     pa.array(words.counts - left), joined_words(words, kept)],
                    names=["doc_id", "n_words", "n_removed", "kept_text"])
    return cut


def joined_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    at = np.flatnonzero(kept)
    text = words.text_of_word()[at]
    data = words.data.copy()
    step = np.zeros(len(data) + 1, dtype=np.int32)
    step[words.starts[at]] += 1
    step[words.ends[at]] -= 1
    take = np.cumsum(step[:-1]).astype(bool)
    spaces = words.ends[at[:-1]][text[1:] == text[:-1]]
    take[spaces] = True
    data[spaces] = 32
    sizes = np.bincount(text, weights=words.ends[at] - words.starts[at] + 1,
                        minlength=len(words.counts)).astype(np.int64)
    sizes[sizes > 0] -= 1
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeStringArray.from_buffers(
        len(sizes), pa.py_buffer(offsets), pa.py_buffer(data[take])).cast(pa.string())


def remove_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """Each document without the passages that an earlier document has too.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  A window
    is ``size`` consecutive words of one text (at least 7).  Every word of a window
    that also occurs in a document with a smaller doc_id goes; windows are judged
    on the texts as given.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the words left, joined by one space.  A NULL text has no
    words.  Rows that share a doc_id are no copies of each other.  A row without
    doc_id keeps all its words and takes none from others.
    """
    if size < PERIOD:
        raise ValueError(f"size must be at least {PERIOD}")
    spark = docs.sparkSession
    texts = docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "CAST(text AS STRING) AS text")
    named = texts.where("doc_id IS NOT NULL AND text IS NOT NULL")
    shared = stored(
        named.mapInArrow(_anchor_rows(size), "anchor long, doc_id long")
        .repartition("anchor").sortWithinPartitions("anchor", "doc_id")
        .mapInArrow(_in_two_documents, "doc_id long, anchor long"), "shared-anchors")
    near = spark.sql(
        """SELECT t.doc_id, t.text, s.anchors FROM {texts} t
           JOIN (SELECT doc_id, collect_list(anchor) AS anchors FROM {shared} GROUP BY doc_id) s
           ON t.doc_id = s.doc_id""", texts=named, shared=shared)
    copies = stored(
        near.mapInArrow(_window_rows(size),
                        "window_a long, window_b long, doc_id long, spot long")
        .repartition("window_a").sortWithinPartitions("window_a", "window_b", "doc_id")
        .mapInArrow(_later_copies, "doc_id long, spot long"), "repeated-windows")
    marked = spark.sql(
        """SELECT t.doc_id, t.text, c.spots FROM {texts} t
           LEFT JOIN (SELECT doc_id, collect_list(spot) AS spots FROM {copies} GROUP BY doc_id) c
           ON t.doc_id = c.doc_id""", texts=texts, copies=copies)
    return marked.mapInArrow(
        _cut(size), "doc_id long, n_words long, n_removed long, kept_text string")
