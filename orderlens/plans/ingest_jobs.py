"""Ingestion jobs: landed files into bronze tables, and result export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.nulls import sql_str
from orderlens.session import join_path, scratch_path
from orderlens.sources import csv
from orderlens.sources.catalog import layer_name, table_overwrite
from orderlens.sources.raw import RAW_COLUMNS, RAW_TABLES, read_raw


def load_bronze(spark: SparkSession, landing_dir: str, bronze: str | None = None,
                tables=RAW_TABLES) -> DataFrame:
    """Load each table's landed files (``landing_dir/<table>/``) into its bronze table.

    Every record of every file read is kept, repeats included; null tokens
    become NULL.  Returns (table_name, rows_loaded) from the stored tables.
    """
    db = layer_name("bronze", bronze)
    parts = []
    for table in tables:
        stored = table_overwrite(csv.csv_load(spark, join_path(landing_dir, table), table),
                                 db, table)
        parts.append(stored.selectExpr(f"{sql_str(table)} AS table_name",
                                       "count(1) AS rows_loaded"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def csv_export(spark: SparkSession, data_dir: str, table: str = "raw_order_reviews"
               ) -> DataFrame:
    """Export a landing table as CSV files with a header and read the files back."""
    path = scratch_path(spark, f"export-{table}")
    csv.csv_export(read_raw(spark, data_dir, table, normalize=False), path)
    return csv.csv_read_back(spark, path, RAW_COLUMNS[table])
