"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.llm.storage import stored

# Every node hands its larger neighbours the smallest node it knows.
_LARGE_STAR = """
    WITH both AS (SELECT a, b FROM {links} UNION ALL SELECT b, a FROM {links}),
    least AS (SELECT a, least(a, min(b)) AS low FROM both GROUP BY a)
    SELECT DISTINCT both.b AS a, low AS b FROM both JOIN least ON both.a = least.a
    WHERE both.b > both.a AND both.b <> low"""

# Every node and its smaller neighbours move to the smallest of them.
_SMALL_STAR = """
    WITH least AS (SELECT a, min(b) AS low FROM {links} GROUP BY a)
    SELECT a, low AS b FROM least
    UNION
    SELECT l.b AS a, low AS b FROM {links} l JOIN least ON l.a = least.a WHERE l.b <> low"""


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``: long).

    A component is named after its smallest node.  Links of a node to itself,
    NULL ends and repeated links are allowed and change nothing; no links give
    no rows.  The rounds alternate two star operations until the links stand
    still, which takes about as many rounds as the logarithm of the longest
    chain; each works by joins that may be split when one node has most links.
    """
    spark = links.sparkSession
    links = stored(spark.sql(
        "SELECT DISTINCT greatest(a, b) AS a, least(a, b) AS b FROM {links} "
        "WHERE a <> b", links=links), "links")
    seen = None
    while True:
        state = links.selectExpr("count(1)", "sum(hash(a, b))", "sum(hash(b, a, 1))").first()
        if state == seen:
            break
        seen = state
        links = stored(spark.sql(_SMALL_STAR, links=spark.sql(_LARGE_STAR, links=links)), "links")
    return spark.sql("SELECT a AS node, b AS component FROM {links} "
                     "UNION SELECT b, b FROM {links}", links=links)
