"""Mixing sources to target weights through a splitting tree of exact quotas.

Each source gets a target number of words.  Its documents, in a fixed random order,
are taken whole: all of them as many times as the target allows, and then those
that fill the rest, with a few exchanges where few documents leave a gap.  The copies taken are numbered in that order and cut into blocks.

The tree decides which output shard gets how many blocks of each source.  It starts
with all quotas and halves the shards again and again; each half draws its blocks
without replacement, so the sources' counts follow a multivariate hypergeometric
distribution and add up exactly.  Every shard then owns disjoint block ranges of each
source, and a random key shuffles its documents locally.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.ranking import prefix_sums
from orderlens.llm.document_keys import KEYS, keyed
from orderlens.llm.storage import stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_PASSES = 2

BLOCK_DOCS = 16
# Blocks of all sources together; larger mixes get larger blocks.
MOST_BLOCKS = 100_000_000
# How often the gap that whole documents leave is filled with smaller ones.
FILL_ROUNDS = 3
# How often a source then exchanges a document for one that fits its target better.
EXCHANGE_ROUNDS = 6


def mixing_targets(sizes: list[int], weights: tuple = WEIGHTS, share: float = SHARE,
                   most: float = MOST_PASSES) -> list[float]:
    """Words to take of each source: ``share`` of all words by weight, at most
    ``most`` times a source's size; what is above is dealt out again by weight."""
    weigh = [weights[i % len(weights)] for i in range(len(sizes))]
    targets = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), set(range(len(sizes)))
    while open_:
        total = sum(weigh[i] for i in open_)
        full = {i for i in open_ if left * weigh[i] / total > most * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = left * weigh[i] / total
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            left -= targets[i]
        open_ -= full
    return targets


def split_quotas(quotas: list[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (column) for each shard (row), with exact sums."""
    draw = np.random.default_rng(seed)

    def split(counts: np.ndarray, n: int) -> list[np.ndarray]:
        if n == 1:
            return [counts]
        left = n // 2
        part = draw.multivariate_hypergeometric(
            counts, int(counts.sum()) * left // n, method="marginals")
        return split(part, left) + split(counts - part, n - left)

    return np.array(split(np.array(quotas, dtype=np.int64), shards))


def _table(spark: SparkSession, rows: list[str], columns: str) -> DataFrame:
    return spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS t({columns})")


def plan_mix(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
             shards: int = 16, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, and how often the mix takes it.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  A document's ``size`` is its
    number of words.  Sources in code-point order, NULL last, weigh ``weights`` in
    turn.  Their number must suit a list on the driver, like the weights themselves.

    Adds ``size``, ``source_size``, ``target`` (of its source) and ``places``: for each
    copy taken, the output shard and the random key that orders it there.  Repeated rows
    are taken equally often.  Equal input gives an equal mix.
    """
    spark = docs.sparkSession
    rows = keyed(docs).selectExpr(
        "row", "doc_id", "text_key", "CAST(row.source AS STRING) AS source",
        r"CAST(regexp_count(text, r'[^\x20\x09-\x0D]+') AS LONG) AS size").selectExpr(
        "*", "coalesce(source, '') AS name", "source IS NULL AS unnamed")
    group = f"unnamed, name, {KEYS}"
    counted = stored(spark.sql(
        f"""SELECT {group}, xxhash64({KEYS}, {{seed}}) AS key, sum(size) AS size, count(1) AS n
            FROM {{rows}} GROUP BY {group}""", rows=rows, seed=seed), "mix-sizes")
    sources = spark.sql("""SELECT unnamed, name, sum(size) AS size FROM {counted}
                           GROUP BY unnamed, name ORDER BY unnamed, name""",
                        counted=counted).collect()
    if not sources:
        return spark.sql("""SELECT row, size, 0L AS source_size, 0D AS target,
                            array(struct(0 AS shard, 0L AS key)) AS places FROM {rows}""", rows=rows)
    targets = mixing_targets([s["size"] for s in sources], weights, share)
    numbered = _table(spark, [
        f"({i}, {str(s.unnamed).lower()}, unhex('{s['name'].encode().hex()}'), {s['size']}L, "
        f"CAST('{t!r}' AS DOUBLE), {int(t // s['size']) if s['size'] else 0})"
        for i, (s, t) in enumerate(zip(sources, targets))],
        "number, unnamed, name, source_size, target, passes")
    taken = _fill(spark.sql(
        """SELECT c.*, number, source_size, target, passes, target - passes * source_size AS gap
           FROM {counted} c JOIN {numbered} s
           ON c.unnamed = s.unnamed AND CAST(c.name AS BINARY) = s.name""",
        counted=counted, numbered=numbered))
    dealt = _deal(taken, len(sources), shards, seed)
    return spark.sql(
        f"""SELECT row, r.size, source_size, target, coalesce(places, array()) AS places
            FROM {{rows}} r JOIN {{dealt}} d
            ON r.doc_id <=> d.doc_id AND r.text_key = d.text_key
               AND r.name = d.name AND r.unnamed = d.unnamed""", rows=rows, dealt=dealt)


def _fill(docs: DataFrame) -> DataFrame:
    """Adds ``copies``: the full passes, and one more for documents that fill the gap.

    In random order documents are taken up to the first that is too large for what is
    left.  What that leaves goes to those of the others that are small enough, again in
    order, so the mix misses its target by little even if few documents hold most words.
    """
    spark = docs.sparkSession
    open_, done = docs, []
    for _ in range(FILL_ROUNDS):
        fits = stored(prefix_sums(
            open_.where("size <= gap"), ["number"], ["key", "doc_id", "text_key"], ["size"]), "fits")
        chosen = fits.where("size_before + size <= gap").drop("size_before")
        done.append(chosen)
        sums = chosen.groupBy("number").sum("size").toDF("number", "filled")
        open_ = spark.sql(
            """SELECT f.* EXCEPT (gap, size_before), gap - coalesce(filled, 0) AS gap
               FROM {fits} f LEFT JOIN {sums} s USING (number)
               WHERE size_before + size > gap""", fits=fits, sums=sums)
    extra = done[0]
    for more in done[1:]:
        extra = extra.unionByName(more)
    filled = stored(spark.sql(
        f"""SELECT d.*, e.key IS NOT NULL AS chosen FROM {{docs}} d
            LEFT JOIN (SELECT number, {KEYS}, key FROM {{extra}}) e
            ON d.number = e.number AND d.doc_id <=> e.doc_id AND d.text_key = e.text_key""",
        docs=docs, extra=extra), "filled")
    return spark.sql(
        """SELECT f.*, passes + IF(chosen = (x.number IS NULL), 1, 0) AS copies FROM {filled} f
           LEFT JOIN {exchanged} x
           ON f.number = x.number AND f.doc_id <=> x.doc_id AND f.text_key = x.text_key""",
        filled=filled, exchanged=_exchanges(filled))


def _exchanges(filled: DataFrame) -> DataFrame:
    """The documents whose choice is to be turned round, so that sources meet their targets.

    In each round a source takes one document more, one less, or one in place of another,
    whichever brings it closest to its target.  Only sizes matter for that, so one document
    stands for all of its source, size and choice; a source has few rows here, whatever its
    number of documents.  Sorted by size, with the missing words added to chosen ones, the
    best partner of a document is its neighbour.
    """
    spark = filled.sparkSession
    state = spark.sql(
        """WITH sizes AS (
               SELECT number, size, chosen, min(struct(doc_id, text_key)) AS doc,
                      sum(size) AS total, first(gap) AS gap
               FROM {filled} WHERE size > 0 GROUP BY number, size, chosen),
           nothing AS (
               SELECT number, 0L AS size, explode(array(true, false)) AS chosen, NULL AS doc,
                      0L AS total, gap
               FROM (SELECT number, first(gap) AS gap FROM sizes GROUP BY number))
           SELECT number, doc, chosen, struct(size, chosen) AS id,
                  gap - sum(IF(chosen, total, 0)) OVER (PARTITION BY number) AS missing
           FROM (SELECT * FROM sizes UNION ALL SELECT * FROM nothing)""", filled=filled)
    near = "last_value(IF(chosen, id, NULL), true) OVER (PARTITION BY number ORDER BY at {}, chosen DESC)"
    pair = "IF(chosen OR {0} IS NULL, NULL, struct(abs(missing - id.size + {0}.size) AS off, id AS new, {0} AS old))"
    for _ in range(EXCHANGE_ROUNDS):
        state = spark.sql(
            f"""WITH placed AS (SELECT *, id.size + IF(chosen, missing, 0) AS at FROM {{state}}),
                paired AS (SELECT *, {near.format("")} AS below, {near.format("DESC")} AS above
                           FROM placed),
                best AS (SELECT *, min(least({pair.format("below")}, {pair.format("above")}))
                                   OVER (PARTITION BY number) AS best FROM paired),
                judged AS (SELECT *, coalesce(best.off + 1 <= abs(missing), false) AS better FROM best)
                SELECT number, doc, id,
                       chosen <> (better AND doc IS NOT NULL AND id IN (best.new, best.old)) AS chosen,
                       missing - IF(better, best.new.size - best.old.size, 0) AS missing
                FROM judged""", state=state)
    return stored(state.where("chosen <> id.chosen").selectExpr("number", "doc.*"), "exchanged")


def _deal(taken: DataFrame, sources: int, shards: int, seed: int) -> DataFrame:
    """Adds ``places``, from the blocks that the splitting tree gives each shard."""
    spark = taken.sparkSession
    passes = range(MOST_PASSES)
    ranked = stored(prefix_sums(
        taken.selectExpr("*", *(f"CAST(copies > {p} AS LONG) AS pass_{p}" for p in passes)),
        ["number"], ["key", "doc_id", "text_key"], [f"pass_{p}" for p in passes]), "ranked")
    counts = {r["number"]: list(r)[1:] for r in ranked.groupBy("number").sum(
        *(f"pass_{p}" for p in passes)).collect()}
    totals = [counts.get(i, [0] * MOST_PASSES) for i in range(sources)]
    block = max(BLOCK_DOCS, -(-sum(map(sum, totals)) // MOST_BLOCKS))
    quotas = split_quotas([-(-sum(t) // block) for t in totals], shards, seed)
    ends = np.cumsum(quotas, axis=0)
    bounds = _table(spark, [
        f"({i}, CAST(array({', '.join(map(str, ends[:-1, i]))}) AS array<long>), "
        f"array({', '.join(f'{sum(t[:p])}L' for p in passes)}))" for i, t in enumerate(totals)],
        "number, ends, before")
    places = ", ".join(
        f"IF(pass_{p} = 1, struct(size(filter(ends, e -> e <= (before[{p}] + pass_{p}_before) "
        f"DIV {block})) AS shard, xxhash64(key, {p}, {seed}) AS key), NULL)" for p in passes)
    return spark.sql(
        f"""SELECT unnamed, name, {KEYS}, source_size, target,
                   array_compact(array({places})) AS places
            FROM {{ranked}} r JOIN {{bounds}} b USING (number)""", ranked=ranked, bounds=bounds)


def mix_documents(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                  shards: int = 16, seed: int = 0) -> DataFrame:
    """``docs``, same columns, each row as often as ``plan_mix`` takes it.

    Rows are dealt out by output shard and shuffled within it.  A shard is spread over as
    many tasks as the session's shuffle partitions allow.
    """
    tasks = -(-int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)
    places = plan_mix(docs, weights, share, shards, seed).selectExpr(
        "row", "explode(places) AS place").selectExpr(
        "row", "place.shard", "place.key", f"pmod(place.key, {tasks}) AS part")
    return places.repartition("shard", "part").sortWithinPartitions("shard", "key").select("row.*")
