"""Even contiguous shards: the smallest capacity that fits, then the cuts.

Documents with equal texts form one atomic group.  Groups stand in a fixed order,
each ending at the running sum of bytes so far.  A capacity is feasible when
filling shard after shard, each with as many whole groups as fit, places all of
them; a binary search finds the smallest.

The search runs on a summary of bounded size: the first and last group end in each
of many equal blocks of the running sum.  Where a cut's block holds more ends than
these two, just that block is summed up again on a finer scale, until every cut is
known exactly.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.ranking import prefix_sums
from orderlens.llm.document_keys import KEYS, keyed
from orderlens.llm.storage import stored

SUMMARY_BLOCKS = 1 << 15


class _Ends:
    """Ascending group ends, known as blocks (first end, last end)."""

    def __init__(self, blocks: list[tuple[int, int]]):
        self.blocks = sorted(blocks)
        self.firsts = [first for first, _ in self.blocks]

    def block_at(self, limit: int) -> int:
        return bisect_right(self.firsts, limit) - 1

    def reach(self, limit: int, hopeful: bool) -> int:
        """The largest end up to ``limit``; its upper or lower bound if unknown."""
        at = self.block_at(limit)
        if at < 0:
            return 0
        first, last = self.blocks[at]
        return last if last <= limit else limit if hopeful else first

    def cuts(self, capacity: int, shards: int, hopeful: bool) -> list[int]:
        out, at = [], 0
        for _ in range(shards):
            at = self.reach(at + capacity, hopeful)
            out.append(at)
        return out

    def capacity(self, shards: int, hopeful: bool) -> int:
        """The smallest capacity at which the shards hold everything."""
        total = self.blocks[-1][1]
        low, high = -(-total // shards), total
        while low < high:
            middle = (low + high) // 2
            if self.cuts(middle, shards, hopeful)[-1] >= total:
                high = middle
            else:
                low = middle + 1
        return low

    def unclear_spans(self, shards: int) -> list[tuple[int, int]]:
        """Ranges of blocks whose inner ends decide where a cut falls."""
        low, high = self.capacity(shards, True), self.capacity(shards, False)
        early = [0, *self.cuts(low, shards, False)]
        late = [0, *self.cuts(high, shards, True)]
        spans: list[tuple[int, int]] = []
        for a, b in zip(early[:-1], late[:-1]):
            for i in range(max(0, self.block_at(a + low)), self.block_at(b + high) + 1):
                first, last = self.blocks[i]
                if first == last or last <= a + low or (spans and i <= spans[-1][1]):
                    continue
                if spans and i == spans[-1][1] + 1:
                    spans[-1] = (spans[-1][0], i)
                else:
                    spans.append((i, i))
        return spans


def minimax_cuts(ends: DataFrame, shards: int) -> list[int]:
    """Where to cut ascending group ends (``ends.end``, long), so that the largest of
    ``shards`` contiguous parts is as small as it can be.  No groups give no cuts."""
    blocks = max(SUMMARY_BLOCKS, 4 * shards ** 2)

    def summary(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
        width = max(1, sum(b - a for a, b in spans) // blocks)
        span = " ".join(f"WHEN end BETWEEN {a} AND {b} THEN {i}" for i, (a, b) in enumerate(spans))
        rows = ends.sparkSession.sql(
            f"""SELECT min(end) AS first, max(end) AS last
                FROM (SELECT end, CASE {span} END AS span FROM {{ends}}) WHERE span IS NOT NULL
                GROUP BY span, end DIV {width}""", ends=ends)
        return [(r.first_end, r.last_end) for r in
                rows.toDF("first_end", "last_end").collect()]

    total = ends.selectExpr("max(end)").first()[0]
    if total is None:
        return []
    known = _Ends(summary([(0, total)]))
    while spans := known.unclear_spans(shards):
        replaced = {i for a, b in spans for i in range(a, b + 1)}
        finer = summary([(known.blocks[a][0], known.blocks[b][1]) for a, b in spans])
        known = _Ends([b for i, b in enumerate(known.blocks) if i not in replaced] + finer)
    return known.cuts(known.capacity(shards, False), shards, False)


def shard_documents(docs: DataFrame, shards: int = 16, shuffle: int | None = None) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with its shard and place there.

    ``docs`` needs ``doc_id`` and ``text``.  A row's ``size`` is the UTF-8 length of
    its text plus 1; a NULL text has length 0.  Rows with equal texts share a shard,
    NULL texts among themselves too.  Groups stand in the order of their smallest
    doc_id, and the largest shard is as small as this order allows.

    With ``shuffle``, a seed, the groups stand in random order instead, and so do the rows of a
    shard, equal texts included.  Each shard then has about the same share of every source.

    Adds ``size``, ``shard`` (from 0) and ``slot`` (from 0 in each shard, without
    gaps).  Repeated rows get slots of their own.  Meant for up to about a thousand
    shards, as the summary of group ends grows with their square.
    """
    spark = docs.sparkSession
    rows = keyed(docs).withColumn("size", F.octet_length("text").cast("long") + 1).drop("text")
    counted = spark.sql(
        f"SELECT {KEYS}, sum(size) AS bytes, count(1) AS n FROM {{rows}} GROUP BY {KEYS}",
        rows=rows)
    lead = "min(doc_id)" if shuffle is None else f"xxhash64({int(shuffle)}, text_key)"
    grouped = stored(spark.sql(
        f"""SELECT lead, {KEYS}, bytes, n FROM {{counted}} c JOIN (
                SELECT text_key, {lead} AS lead FROM {{counted}} GROUP BY text_key)
            USING (text_key)""", counted=stored(counted, "document-sizes")), "text-groups")
    placed = stored(prefix_sums(grouped, [], ["lead", "text_key", "doc_id"], ["bytes", "n"]),
                    "placed")
    cuts = minimax_cuts(spark.sql(
        "SELECT max(bytes_before + bytes) AS end FROM {placed} GROUP BY text_key",
        placed=placed), shards)
    inner = ", ".join(f"{c}L" for c in cuts[:-1])
    dealt = placed.selectExpr(
        "*", f"size(filter(CAST(array({inner}) AS array<long>), c -> c <= bytes_before)) AS shard")
    if shuffle is not None:
        return _shuffled(rows, dealt, int(shuffle))
    firsts = dealt.groupBy("shard").agg(F.min("n_before").alias("first"))
    return spark.sql(
        f"""WITH slots AS (
                SELECT {KEYS}, shard, n_before - first AS slot FROM {{dealt}} JOIN {{firsts}} USING (shard)),
            copies AS (
                SELECT *, row_number() OVER (PARTITION BY {KEYS} ORDER BY size) - 1 AS copy FROM {{rows}})
            SELECT row, c.size, shard, slot + copy AS slot FROM copies c
            JOIN slots s ON c.doc_id <=> s.doc_id AND c.text_key = s.text_key""",
        dealt=dealt, firsts=firsts, rows=rows)


def _shuffled(rows: DataFrame, dealt: DataFrame, seed: int) -> DataFrame:
    """The rows with their shards, and random places there."""
    spark = rows.sparkSession
    single = spark.sql(
        f"""SELECT {KEYS}, shard, copy, 1L AS one, xxhash64({seed}, doc_id, text_key, copy) AS place
            FROM {{dealt}} LATERAL VIEW explode(sequence(1L, n)) AS copy""", dealt=dealt)
    slots = prefix_sums(single, ["shard"], ["place", "doc_id", "text_key", "copy"], ["one"])
    return spark.sql(
        f"""SELECT row, c.size, shard, one_before AS slot FROM (
                SELECT *, row_number() OVER (PARTITION BY {KEYS} ORDER BY size) AS copy FROM {{rows}}) c
            JOIN {{slots}} s ON c.doc_id <=> s.doc_id AND c.text_key = s.text_key AND c.copy = s.copy""",
        rows=rows, slots=slots)
