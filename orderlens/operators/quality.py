"""Declarative data checks: unique, not-null and relationship tests.

A check returns the offending rows and passes when there are none.  The
report form counts failures per check; not-null checks of one table share a
single scan, and the other checks are one aggregation or anti-join each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from orderlens.functions.nulls import ident, sql_str


def _sql(df: DataFrame, text: str, **frames) -> DataFrame:
    return df.sparkSession.sql(text, **frames)


def check_unique(df: DataFrame, col: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``col`` that occur on more than one row, with their counts."""
    c = ident(col)
    return _sql(df, f"SELECT {c}, count(1) AS {ident(count_name)} FROM {{t}} "
                    f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(1) > 1", t=df)


def check_not_null(df: DataFrame, columns=None) -> DataFrame:
    """NULL rows per column, all columns counted in one scan."""
    columns = list(columns or df.columns)
    counts = ", ".join(f"count_if({ident(c)} IS NULL) AS {ident(c)}" for c in columns)
    stack = ", ".join(f"{sql_str(c)}, {ident(c)}" for c in columns)
    return _sql(df, f"SELECT stack({len(columns)}, {stack}) AS (column_name, null_rows) "
                    f"FROM (SELECT {counts} FROM {{t}})", t=df)


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str,
                       count_name: str = "child_rows") -> DataFrame:
    """Distinct non-NULL child values with no equal parent key, with child row counts.

    Child rows are first counted per value, so the anti-join sees one row per
    distinct value, not one per child row.
    """
    c, k = ident(col), ident(key)
    return _sql(child, f"""
        WITH counted AS (SELECT {c}, count(1) AS {ident(count_name)} FROM {{child}}
                         WHERE {c} IS NOT NULL GROUP BY {c}),
        keys AS (SELECT DISTINCT {k} AS _key FROM {{parent}} WHERE {k} IS NOT NULL)
        SELECT * FROM counted LEFT ANTI JOIN keys ON counted.{c} = keys._key
    """, child=child, parent=parent)


# The project's declared checks: (model, check, column, parent model, parent column).
DECLARED_CHECKS = [
    ("stg_customers", "unique", "customer_id", None, None),
    ("stg_customers", "not_null", "customer_id", None, None),
    ("stg_orders", "unique", "order_id", None, None),
    ("stg_orders", "not_null", "order_id", None, None),
    ("stg_orders", "not_null", "customer_id", None, None),
    ("stg_orders", "relationships", "customer_id", "stg_customers", "customer_id"),
    ("stg_order_items", "not_null", "order_id", None, None),
    ("stg_order_items", "relationships", "order_id", "stg_orders", "order_id"),
    ("stg_order_items", "not_null", "product_id", None, None),
    ("stg_order_items", "relationships", "product_id", "stg_products", "product_id"),
    ("stg_order_items", "not_null", "seller_id", None, None),
    ("stg_order_items", "relationships", "seller_id", "stg_sellers", "seller_id"),
    ("stg_products", "unique", "product_id", None, None),
    ("stg_products", "not_null", "product_id", None, None),
    ("stg_sellers", "unique", "seller_id", None, None),
    ("stg_sellers", "not_null", "seller_id", None, None),
    ("dim_customers", "unique", "customer_id", None, None),
    ("dim_customers", "not_null", "customer_id", None, None),
    ("dim_sellers", "unique", "seller_id", None, None),
    ("dim_sellers", "not_null", "seller_id", None, None),
    ("dim_products", "unique", "product_id", None, None),
    ("dim_products", "not_null", "product_id", None, None),
    ("fct_order_items", "not_null", "order_item_id", None, None),
    ("fct_order_items", "not_null", "order_id", None, None),
    ("fct_order_items", "relationships", "order_id", "fct_orders", "order_id"),
    ("fct_order_items", "not_null", "product_id", None, None),
    ("fct_order_items", "not_null", "seller_id", None, None),
    ("fct_orders", "unique", "order_id", None, None),
    ("fct_orders", "not_null", "order_id", None, None),
    ("fct_orders", "not_null", "customer_id", None, None),
    ("fct_orders", "relationships", "customer_id", "dim_customers", "customer_id"),
    ("dim_date", "unique", "date_id", None, None),
    ("dim_date", "not_null", "date_id", None, None),
    ("dim_date", "unique", "date", None, None),
    ("dim_date", "not_null", "date", None, None),
]


def checked_columns(model: str, checks=DECLARED_CHECKS) -> list:
    """The columns of ``model`` that the checks read."""
    return sorted({col for name, _, col, _, _ in checks if name == model}
                  | {key for *_, parent, key in checks if parent == model})


def quality_report(tables: dict, checks=DECLARED_CHECKS) -> DataFrame:
    """One row per check: model, column_name, check_name, failures, passed.

    ``tables`` maps model names to DataFrames.  Not-null checks of one model
    are counted in one scan; unique checks count values seen more than once;
    relationship checks count child rows whose non-NULL key has no parent.
    """
    parts = []
    not_null = {}
    for model, check, col, _, _ in checks:
        if check == "not_null":
            not_null.setdefault(model, []).append(col)
    for model, cols in not_null.items():
        nn = check_not_null(tables[model].select(*cols), cols)
        parts.append(nn.selectExpr(f"{sql_str(model)} AS model", "column_name",
                                   "'not_null' AS check_name", "null_rows AS failures"))
    for model, check, col, parent, key in checks:
        if check == "unique":
            dup = check_unique(tables[model].select(col), col, "n")
            parts.append(dup.selectExpr("count(1) AS failures").selectExpr(
                f"{sql_str(model)} AS model", f"{sql_str(col)} AS column_name",
                "'unique' AS check_name", "failures"))
        elif check == "relationships":
            orphans = check_relationship(tables[model].select(col), col,
                                         tables[parent].select(key), key, "n")
            parts.append(orphans.selectExpr("coalesce(sum(n), 0) AS failures").selectExpr(
                f"{sql_str(model)} AS model", f"{sql_str(col)} AS column_name",
                "'relationships' AS check_name", "failures"))
    report = reduce(lambda a, b: a.unionByName(b), parts)
    return report.selectExpr("model", "column_name", "check_name",
                             "CAST(failures AS BIGINT) AS failures", "failures = 0 AS passed")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row: total rows, distinct whole rows (NULL equals NULL) and the repeats.

    A single aggregation over all columns; repeats are summed per distinct row.
    """
    cols = ", ".join(ident(c) for c in df.columns)
    return _sql(df, f"""
        SELECT coalesce(CAST(sum(n) AS BIGINT), 0) AS total_rows, count(1) AS distinct_rows,
               coalesce(CAST(sum(n) AS BIGINT), 0) - count(1) AS duplicate_rows
        FROM (SELECT count(1) AS n FROM {{t}} GROUP BY {cols})
    """, t=df)
