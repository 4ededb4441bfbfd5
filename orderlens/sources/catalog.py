"""Catalog layers: bronze tables, silver views, gold tables.

Layer names are catalog databases.  A given name is trimmed and used as is;
an empty or missing name falls back to the default for the layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.nulls import NULL_TOKENS
from orderlens.operators.staging import STAGING_SPEC

DEFAULT_LAYERS = {"bronze": "bronze", "silver": "silver", "gold": "gold",
                  "analysis": "analysis"}


def layer_name(layer: str, given: str | None = None) -> str:
    """The database for a layer: the given name trimmed, else the default."""
    if given is not None and given.strip():
        return given.strip()
    return DEFAULT_LAYERS[layer]


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(database: str, table: str) -> str:
    return f"{quote(database)}.{quote(table)}"


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by short or qualified name."""
    return spark.table(name)


def table_location(spark: SparkSession, database: str, table: str) -> str:
    """The storage location of a table: its own if registered, else under its database."""
    name = qualified(database, table)
    if spark.catalog.tableExists(f"{database}.{table}"):
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'")
        found = rows.select("data_type").first()
        if found and found[0]:
            return found[0]
    base = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    return f"{base}/{table}"


def table_overwrite(df: DataFrame, database: str, table: str) -> DataFrame:
    """Replace a table with ``df`` and return the stored table, read back.

    The table is written at an explicit location under its database, so a
    rerun replaces the files even when the catalog of a new session has not
    seen the table before.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    name = qualified(database, table)
    location = table_location(spark, database, table)
    (df.write.mode("overwrite").format("parquet").option("path", location)
     .saveAsTable(name))
    spark.sql(f"REFRESH TABLE {name}")
    return table_scan(spark, name)


def table_append(df: DataFrame, database: str, table: str) -> DataFrame:
    """Add ``df`` to a table and return the whole table.

    Rows are added at the table's location, so earlier ones stay even when the catalog
    of a new session has not seen the table before; it is then registered.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    name, location = qualified(database, table), table_location(spark, database, table)
    df.write.mode("append").parquet(location)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION {_sql_literal(location)}")
    spark.sql(f"REFRESH TABLE {name}")
    return table_scan(spark, name)


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def staging_view_sql(view: str, source: str) -> str:
    """SQL text of a staging view over a landing relation.

    Null tokens become NULL and each column is strictly cast to its type.
    """
    tokens = ", ".join(_sql_literal(t) for t in NULL_TOKENS)
    exprs = []
    for name, kind in STAGING_SPEC[view][1]:
        col = quote(name)
        cleaned = f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END"
        exprs.append(f"{cleaned} AS {col}" if kind == "string"
                     else f"CAST({cleaned} AS {kind}) AS {col}")
    return f"SELECT {', '.join(exprs)} FROM {source}"


def publish_staging_views(spark: SparkSession, sources: dict, silver: str | None = None) -> dict:
    """Create or replace the nine staging views in the silver layer.

    ``sources`` maps each landing table name to a relation the view reads:
    a catalog table name or a path relation such as ``parquet.`/landing/x```.
    Returns the views as DataFrames, keyed by view name.
    """
    db = layer_name("silver", silver)
    ensure_database(spark, db)
    out = {}
    for view, (raw_table, _) in STAGING_SPEC.items():
        name = qualified(db, view)
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {staging_view_sql(view, sources[raw_table])}")
        out[view] = table_scan(spark, name)
    return out


def parquet_relation(path: str) -> str:
    return "parquet.`" + path.replace("`", "``") + "`"


def row_counts(tables: dict, name_col: str = "table_name",
               count_col: str = "row_count") -> DataFrame:
    """One row per table: its name and row count, from one count per table."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(
        F.lit(name).alias(name_col), count_col) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
