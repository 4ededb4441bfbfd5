"""Distributed running sums, ranks and exact quantiles.

A window ordered over a whole group puts the group in one task, which fails
when one group (a class, a feature, a city) holds a large share of the rows.
These helpers avoid that: rows are range-partitioned on (group, order), each
task sums within its own slice, and per-slice totals (one row per group and
slice) give every slice the offset of the slices before it.

Quantiles and ranks work on counts per distinct value, so heavy repeats
shrink the data before anything is ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.nulls import ident
from orderlens.session import shared_dir

SLICE = "_slice"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _cols(names) -> str:
    return ", ".join(ident(c) for c in names)


def prefix_sums(df: DataFrame, group_cols: list, order_cols: list, measures: list,
                num_partitions: int | None = None, suffix: str = "_before") -> DataFrame:
    """Adds, for each measure ``m``, ``m + suffix``: the sum of ``m`` over the rows
    of the same group that come earlier in ``order_cols`` order (0 for the first).

    ``order_cols`` should be unique within a group; rows with equal order keys
    are summed in no particular order.  The per-slice totals table has one row
    per (group, slice), about groups + slices rows; the planner picks the join.
    """
    n = _partitions(df, num_partitions)
    keys = list(group_cols) + list(order_cols)
    g = _cols(group_cols)
    g_comma = g + ", " if group_cols else ""
    part_by = f"PARTITION BY {g}" if group_cols else ""
    local = ", ".join(
        f"coalesce(sum({ident(m)}) OVER (PARTITION BY {g_comma}{SLICE} ORDER BY "
        f"{_cols(order_cols)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
        f" AS `_local_{m}`" for m in measures)
    totals = ", ".join(f"sum({ident(m)}) AS `_total_{m}`" for m in measures)
    offsets = ", ".join(
        f"coalesce(sum(`_total_{m}`) OVER ({part_by} ORDER BY {SLICE} ROWS BETWEEN "
        f"UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS `_offset_{m}`" for m in measures)
    outs = ", ".join(f"l.`_local_{m}` + o.`_offset_{m}` AS {ident(m + suffix)}"
                     for m in measures)
    on = " AND ".join([f"l.{ident(c)} <=> o.{ident(c)}" for c in group_cols]
                      + [f"l.{SLICE} = o.{SLICE}"])
    sliced = df.repartitionByRange(n, *keys).withColumn(SLICE, F.spark_partition_id())
    # Slice numbers come from sampled range bounds; storing the sliced rows once
    # makes the in-slice sums and the slice totals see the same slices.
    shared_dir(df.sparkSession)
    local = df.sparkSession.sql(f"SELECT *, {local} FROM {{sliced}}", sliced=sliced)
    local = local.checkpoint(eager=True)
    return df.sparkSession.sql(f"""
        WITH totals AS (SELECT {g_comma}{SLICE}, {totals} FROM {{local}}
                        GROUP BY {g_comma}{SLICE}),
        offsets AS (SELECT {g_comma}{SLICE}, {offsets} FROM totals)
        SELECT {', '.join('l.' + ident(c) for c in df.columns)}, {outs}
        FROM {{local}} l JOIN offsets o ON {on}
    """, local=local)


def value_counts(df: DataFrame, group_cols: list, value_col: str,
                 weight: str | None = None) -> DataFrame:
    """Rows per distinct (group, value), NULL values excluded.

    With ``weight`` each input row counts as that many rows (pre-counted input).
    """
    keys = _cols(list(group_cols) + [value_col])
    count = f"sum({ident(weight)})" if weight else "count(1)"
    return df.sparkSession.sql(
        f"SELECT {keys}, {count} AS cnt FROM {{src}} WHERE {ident(value_col)} IS NOT NULL "
        f"GROUP BY {keys}", src=df)


def ranked_values(df: DataFrame, group_cols: list, value_col: str,
                  num_partitions: int | None = None, weight: str | None = None) -> DataFrame:
    """Distinct (group, value) with ``cnt``, ``below`` (rows with a smaller value
    in the group) and ``mean_rank`` (1-based, ties share the mean of their ranks)."""
    vc = value_counts(df, group_cols, value_col, weight)
    ranked = prefix_sums(vc, group_cols, [value_col], ["cnt"], num_partitions)
    return ranked.selectExpr(
        *[ident(c) for c in group_cols], ident(value_col), "cnt", "cnt_before AS below",
        "cnt_before + (cnt + 1) / 2.0 AS mean_rank")


def exact_quantiles(df: DataFrame, group_cols: list, value_col: str, probs: list,
                    num_partitions: int | None = None) -> DataFrame:
    """Exact quantiles per group with linear interpolation at position p*(n-1).

    Returns (group..., ``p``, ``q``) with one row per group and probability.
    Nothing is held in memory per group: the order statistics are found by
    joining the ranked distinct values to the wanted positions.
    """
    ranked = ranked_values(df, group_cols, value_col, num_partitions)
    return quantiles_from_ranked(ranked, group_cols, value_col, probs)


def quantiles_from_ranked(ranked: DataFrame, group_cols: list, value_col: str,
                          probs: list) -> DataFrame:
    """Exact quantiles from the output of ``ranked_values``.

    The wanted positions form a table of (groups x probabilities) rows, a
    size set by the caller, so it is broadcast to the ranked values.
    """
    g = _cols(group_cols)
    g_comma = g + ", " if group_cols else ""
    probs_sql = ", ".join(f"CAST({float(p)!r} AS DOUBLE)" for p in probs)
    on = " AND ".join([f"r.{ident(c)} <=> q.{ident(c)}" for c in group_cols] + ["TRUE"])
    lo_hit = "r.below <= q.lo AND q.lo < r.below + r.cnt"
    hi_hit = "r.below <= q.hi AND q.hi < r.below + r.cnt"
    qg = ", ".join(f"q.{ident(c)}" for c in group_cols)
    qg_comma = qg + ", " if group_cols else ""
    v = f"CAST(r.{ident(value_col)} AS DOUBLE)"
    group_by = f"GROUP BY {g}" if group_cols else ""
    return ranked.sparkSession.sql(f"""
        WITH sizes AS (SELECT {g_comma}sum(cnt) AS n FROM {{ranked}} {group_by}),
        pos AS (SELECT {g_comma}p, p * (n - 1) AS pos
                FROM sizes LATERAL VIEW explode(array({probs_sql})) e AS p),
        wanted AS (SELECT *, CAST(floor(pos) AS BIGINT) AS lo, CAST(ceil(pos) AS BIGINT) AS hi
                   FROM pos),
        picked AS (
            SELECT /*+ BROADCAST(q) */ {qg_comma}q.p, q.pos, q.lo,
                   max(CASE WHEN {lo_hit} THEN {v} END) AS v_lo,
                   max(CASE WHEN {hi_hit} THEN {v} END) AS v_hi
            FROM {{ranked}} r JOIN wanted q ON {on} AND (({lo_hit}) OR ({hi_hit}))
            GROUP BY {qg_comma}q.p, q.pos, q.lo)
        SELECT {g_comma}p, v_lo + (pos - lo) * (v_hi - v_lo) AS q FROM picked
    """, ranked=ranked)


def bin_by_edges_sql(value: str, edges: str) -> str:
    """Right-closed bin number: 1 plus the number of edges strictly below the value."""
    return f"(size(filter({edges}, e -> e < {value})) + 1)"
