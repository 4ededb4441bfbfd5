"""Near-duplicate documents by circulant MinHash.

A document is the set of its word shingles.  Every signature coordinate is the
minimum of one permutation of the shingles' values, shifted round the circle by
a step of its own after a first permutation has scattered them; two permutations
thus serve for any number of coordinates.  Coordinates are joined in bands, and
documents that agree in a band are candidates.

The work then runs in three steps that never list the pairs of a group:

1. Equal shingle sets fold into their smallest document.
2. Documents of a band bucket are chained to its smallest one; the connected
   groups of these chains hold every candidate pair.
3. Each group's texts meet, in blocks of bounded size.  There the most similar
   signatures are tried first, and a link counts once the full sets confirm it.
   Documents that are already connected are not compared again, so a block
   returns fewer links than it has documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.runs import run_heads
from orderlens.llm.storage import stored
from orderlens.llm.words import mix, split_words, text_slices

# Coordinates per band, and how likely a pair at the threshold may share no band.
BAND_ROWS = 6
MISS_RATE = 1e-6

# A block of texts to compare holds about this many documents and bytes at most.
BLOCK_DOCS = 2048
BLOCK_BYTES = 16 << 20

_SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def band_count(threshold: float) -> int:
    """Bands needed for ``MISS_RATE`` at a similarity of ``threshold``."""
    return math.ceil(math.log(MISS_RATE) / math.log(1 - threshold ** BAND_ROWS))


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, end to end, and their bounds.

    A text of fewer than ``words`` words has one shingle, its whole sequence; a
    text without words has none.
    """
    found = split_words(texts, lower=True)
    hashes = found.hashes()
    counts = found.counts
    shingles = found.window_hashes(hashes, words)
    keep = found.window_starts(words)
    for size in range(1, words):
        short = np.flatnonzero(counts == size)
        if len(short):
            at = found.first[short]
            shingles[at] = found.window_hashes(hashes, size)[at]
            keep[at] = True
    text = found.text_of_word()[keep]
    shingles = shingles[keep]
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        shingles[a:b].sort()
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def signatures(shingles: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` coordinates per text; texts without shingles get zeros."""
    filled = np.flatnonzero(np.diff(bounds))
    out = np.zeros((size, len(bounds) - 1), dtype=np.uint32)
    if not len(filled):
        return out.T
    scattered = (mix(shingles, seed=1) >> np.uint64(32)).astype(np.uint32)
    step = 2**32 // size
    for k in range(size):
        h = scattered + np.uint32(k * step)
        h ^= h >> np.uint32(16)
        h *= np.uint32(0x7FEB352D)
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x846CA68B)
        h ^= h >> np.uint32(16)
        out[k, filled] = np.minimum.reduceat(h, bounds[filled])
    return out.T


def _sketches(words: int, bands: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                shingles, bounds = shingle_sets(part["text"], words)
                rows = signatures(shingles, bounds, bands * BAND_ROWS).astype(np.uint64)
                sizes = np.diff(bounds)
                keys = np.zeros((part.num_rows, bands), dtype=np.uint64)
                for k in range(BAND_ROWS):
                    keys = mix(keys ^ rows[:, k::BAND_ROWS][:, :bands])
                keys = mix(keys + np.arange(bands, dtype=np.uint64))
                digests = []
                for seed in (2, 3):
                    sums = np.concatenate([np.zeros(1, np.uint64),
                                           np.cumsum(mix(shingles, seed), dtype=np.uint64)])
                    digests.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
                offsets = np.arange(part.num_rows + 1, dtype=np.int32) * bands
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes.astype(np.int64)), *map(pa.array, digests),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64)))],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return sketch


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (bucket, doc_id): a link from each document to the
    first of its bucket."""
    for batch, heads in run_heads(batches, ["bucket"], "doc_id"):
        docs = batch["doc_id"].to_numpy()
        linked = docs != heads
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs[linked]), pa.array(heads[linked])], names=["a", "b"])


def _confirm(words: int, percent: int, size: int):
    """Links that connect one block of candidate documents."""
    threshold = percent / 100
    least = math.floor(size * (threshold - 5 * math.sqrt(threshold * (1 - threshold) / size)))

    def similar(a: np.ndarray, b: np.ndarray) -> bool:
        small, large = sorted((len(a), len(b)))
        if 100 * small < percent * large:
            return False
        both = np.concatenate([a, b])
        both.sort()
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * shared >= percent * (small + large - shared)

    def confirm(block: pa.Table) -> pa.Table:
        docs = block["doc_id"].to_numpy()
        texts = block["text"].combine_chunks()
        shingles, bounds = shingle_sets(texts, words)
        coordinates = signatures(shingles, bounds, size).astype(np.uint8)
        sets = [shingles[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        left, right, agree = [], [], []
        for i in range(len(docs) - 1):
            same = np.count_nonzero(coordinates[i + 1:] == coordinates[i], axis=1)
            near = np.flatnonzero(same >= least)
            left.append(np.full(len(near), i, dtype=np.int32))
            right.append((near + i + 1).astype(np.int32))
            agree.append(same[near].astype(np.int32))
        links = []
        if left:
            left, right, agree = map(np.concatenate, (left, right, agree))
            group = np.arange(len(docs))
            for level in range(size, least - 1, -1):
                a, b = left[agree == level], right[agree == level]
                apart = group[a] != group[b]
                for i, j in zip(a[apart].tolist(), b[apart].tolist()):
                    if group[i] != group[j] and similar(sets[i], sets[j]):
                        group[group == group[j]] = group[i]
                        links.append((i, j))
        ends = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": docs[ends[:, 0]], "b": docs[ends[:, 1]]})
    return confirm


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The near-duplicate component of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  Two
    documents are linked when the Jaccard similarity of their distinct shingles
    of ``words`` words (A-Z lower-cased) reaches ``threshold``, a whole percent.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id that links lead to, the own one included) and ``kept``
    (whether the two are equal).  NULL texts and texts without words have no
    shingles and no links.  Rows that share a doc_id count as one document.  A
    row without doc_id has no component and is kept.
    """
    spark = docs.sparkSession
    percent = round(threshold * 100)
    bands = band_count(threshold)
    texts = docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "CAST(text AS STRING) AS text")
    sketches = stored(texts.mapInArrow(_sketches(words, bands), _SKETCH_SCHEMA), "sketches")
    filled = "doc_id IS NOT NULL AND n_shingles > 0"
    folded = stored(spark.sql(
        f"""SELECT set_a, set_b, n_shingles, min(doc_id) AS doc_id, min_by(bands, doc_id) AS bands
            FROM {{sketches}} WHERE {filled} GROUP BY set_a, set_b, n_shingles""",
        sketches=sketches), "folded")
    copies = spark.sql(
        f"""SELECT s.doc_id AS a, f.doc_id AS b FROM {{sketches}} s
            JOIN {{folded}} f USING (set_a, set_b, n_shingles)
            WHERE s.doc_id <> f.doc_id""", sketches=sketches, folded=folded)
    chains = (folded.select("doc_id", F.explode("bands").alias("bucket"))
              .repartition("bucket").sortWithinPartitions("bucket", "doc_id")
              .mapInArrow(_chains, "a long, b long"))
    groups = stored(connected_components(chains), "groups")
    links = _links_in_groups(texts, groups, words, percent, bands * BAND_ROWS)
    components = connected_components(copies.unionByName(links))
    return spark.sql(
        """SELECT s.doc_id, s.n_shingles, coalesce(c.component, s.doc_id) AS component_id,
                  s.doc_id IS NULL OR c.component IS NULL OR c.component = s.doc_id AS kept
           FROM {sketches} s LEFT JOIN {components} c ON s.doc_id = c.node""",
        sketches=sketches, components=components)


def _links_in_groups(texts: DataFrame, groups: DataFrame, words: int, percent: int,
                     size: int) -> DataFrame:
    """Confirmed links between the documents of each candidate group.

    A group too large for one block is cut into several, and every two of them
    meet in one task.
    """
    spark = texts.sparkSession
    members = stored(spark.sql(
        "SELECT g.component AS members_of, t.doc_id, t.text FROM {texts} t "
        "JOIN {groups} g ON t.doc_id = g.node", texts=texts, groups=groups), "members")
    blocks = spark.sql(
        """WITH cuts AS (
               SELECT members_of, CAST(greatest(ceil(count(1) / {docs}),
                      ceil(sum(octet_length(text)) / {bytes})) AS INT) AS n
               FROM {members} GROUP BY members_of),
           dealt AS (
               SELECT members_of, n, pmod(xxhash64(doc_id), n) AS own, doc_id, text
               FROM {members} JOIN cuts USING (members_of))
           SELECT members_of, least(own, other) AS low, greatest(own, other) AS high, doc_id, text
           FROM dealt LATERAL VIEW explode(sequence(0, n - 1)) AS other""",
        members=members, docs=BLOCK_DOCS, bytes=BLOCK_BYTES)
    found = blocks.groupBy("members_of", "low", "high").applyInArrow(
        _confirm(words, percent, size), "a long, b long")
    return stored(found, "confirmed")


def drop_near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs``, same columns, with one row of each near-duplicate component.

    That is the row with the smallest doc_id, NULL last; of repeated rows one stays.  Rows are
    told apart by more than their doc_id, so different texts that share one all stay.
    """
    spark = docs.sparkSession
    columns = ", ".join(f"`{c}`" for c in docs.columns)
    rows = stored(docs.selectExpr(f"struct({columns}) AS row", "monotonically_increasing_id() AS id"),
                  "numbered")
    grouped = stored(near_duplicates(rows.selectExpr("id AS doc_id", "row.text AS text"), words, threshold)
                     .where("NOT kept").selectExpr("doc_id AS id", "component_id"), "copies")
    members = stored(spark.sql(
        """SELECT g.id, component_id, CAST(r.row.doc_id AS LONG) AS doc_id FROM {rows} r JOIN (
               SELECT id, component_id FROM {grouped}
               UNION SELECT component_id, component_id FROM {grouped}) g ON r.id = g.id""",
        rows=rows, grouped=grouped), "members")
    return spark.sql(
        """WITH firsts AS (SELECT component_id, min(struct(doc_id IS NULL, doc_id, id)) AS first
                           FROM {members} GROUP BY component_id)
           SELECT row.* FROM {rows} r LEFT ANTI JOIN (
               SELECT id FROM {members} JOIN firsts USING (component_id) WHERE id <> first.id) d
           ON r.id = d.id""", rows=rows, members=members)
