"""Warehouse jobs: staging views, the gold star schema and its data checks.

Each job reads the landing tables under ``data_dir`` and publishes what it
builds in the catalog: staging as views in the silver layer, marts as tables
in the gold layer, fully replaced on every run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.nulls import sql_str
from orderlens.operators import marts, quality
from orderlens.operators.staging import staging_profile
from orderlens.plans.materialize import reusable
from orderlens.plans.tables import staged_tables
from orderlens.session import apply_recommended_conf, join_path
from orderlens.sources.catalog import (
    layer_name, parquet_relation, publish_staging_views, row_counts, table_overwrite,
)
from orderlens.sources.raw import RAW_TABLES, read_raw

GOLD_TABLES = ["dim_customers", "dim_sellers", "dim_products", "dim_date", "fct_order_items",
               "fct_orders"]


def build_gold(spark: SparkSession, staged: dict) -> dict:
    """The six gold tables as DataFrames, from staging DataFrames keyed by view name."""
    return {
        "dim_customers": marts.dim_customers(staged["stg_customers"]),
        "dim_sellers": marts.dim_sellers(staged["stg_sellers"]),
        "dim_products": marts.dim_products(staged["stg_products"],
                                           staged["stg_category_translation"]),
        "dim_date": marts.dim_date(spark),
        "fct_order_items": marts.fct_order_items(staged["stg_order_items"]),
        "fct_orders": marts.fct_orders(staged["stg_orders"], staged["stg_order_items"],
                                       staged["stg_order_payments"],
                                       staged["stg_order_reviews"], staged["stg_customers"]),
    }


def landing_relations(data_dir: str) -> dict:
    """SQL relations over the landing tables, for views that read them directly."""
    return {t: parquet_relation(join_path(data_dir, f"{t}.parquet")) for t in RAW_TABLES}


def silver_staging(spark: SparkSession, data_dir: str, silver: str | None = None) -> DataFrame:
    """Publish the nine typed staging views and profile their columns."""
    apply_recommended_conf(spark)
    views = publish_staging_views(spark, landing_relations(data_dir), silver)
    return staging_profile(views)


def gold_star_schema(spark: SparkSession, data_dir: str, silver: str | None = None,
                     gold: str | None = None) -> DataFrame:
    """Publish staging views, then build and overwrite the six gold tables.

    Returns one row per gold table with its stored row count.
    """
    apply_recommended_conf(spark)
    views = publish_staging_views(spark, landing_relations(data_dir), silver)
    gold_db = layer_name("gold", gold)
    stored = {name: table_overwrite(df, gold_db, name)
              for name, df in build_gold(spark, views).items()}
    return row_counts(stored)


def _gold_table(spark: SparkSession, data_dir: str, name: str,
                gold: str | None = None) -> DataFrame:
    df = build_gold(spark, staged_tables(spark, data_dir))[name]
    return table_overwrite(df, layer_name("gold", gold), name)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold_table(spark, data_dir, "dim_customers")


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold_table(spark, data_dir, "dim_sellers")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold_table(spark, data_dir, "dim_products")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold_table(spark, data_dir, "dim_date")


def fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold_table(spark, data_dir, "fct_order_items")


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold_table(spark, data_dir, "fct_orders")


def gold_quality_tests(spark: SparkSession, data_dir: str,
                       report_db: str | None = None) -> DataFrame:
    """Run the 35 declared checks over staging and gold; store and return the report.

    The checked columns of the gold tables are stored first, so that the checks read rows
    and do not rebuild the tables.
    The report is written whether or not checks fail.
    """
    staged = staged_tables(spark, data_dir)
    tables = dict(staged)
    tables.update((name, reusable(df.select(*quality.checked_columns(name))))
                  for name, df in build_gold(spark, staged).items())
    report = quality.quality_report(tables)
    return table_overwrite(report, layer_name("analysis", report_db), "quality_report")


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per loaded landing table, repeats and NULL rows included."""
    return row_counts({t: read_raw(spark, data_dir, t, normalize=False) for t in RAW_TABLES})


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids that occur more than once."""
    reviews = read_raw(spark, data_dir, "raw_order_reviews").select("review_id")
    return quality.check_unique(reviews, "review_id")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the orders table, counted in one pass."""
    return quality.check_not_null(read_raw(spark, data_dir, "raw_orders"))


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item seller ids without a seller."""
    items = read_raw(spark, data_dir, "raw_order_items").select("seller_id")
    sellers = read_raw(spark, data_dir, "raw_sellers").select("seller_id")
    return quality.check_relationship(items, "seller_id", sellers, "seller_id")


DUPLICATE_CHECKED = ["raw_geolocation", "raw_order_items", "raw_order_payments"]


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row repeats in the landing tables that carry them, text as landed."""
    parts = [quality.duplicate_rows(read_raw(spark, data_dir, t, normalize=False))
             .selectExpr(f"{sql_str(t)} AS table_name", "*") for t in DUPLICATE_CHECKED]
    return reduce(lambda a, b: a.unionByName(b), parts)

