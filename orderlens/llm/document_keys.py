"""Rows of a document table under a key that repeated rows share.

Plans that need only sizes are made on these narrow rows; a join by the same key
then brings the texts back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

KEYS = "doc_id, text_key"


def keyed(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as the struct ``row``, with ``doc_id`` and ``text_key``.

    Equal texts have equal keys; NULL has a key of its own.
    """
    columns = ", ".join(f"`{c}`" for c in docs.columns)
    return docs.selectExpr(
        f"struct({columns}) AS row", "CAST(doc_id AS LONG) AS doc_id",
        f"coalesce(md5(CAST(`{text}` AS STRING)), 'none') AS text_key",
        f"coalesce(CAST(`{text}` AS STRING), '') AS text")
