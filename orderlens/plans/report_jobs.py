"""Report jobs over the landing tables: sales, customers and sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import reports
from orderlens.plans.tables import staged_tables


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per month and product category, beside the month before."""
    t = staged_tables(spark, data_dir)
    return reports.monthly_category_sales(t["stg_orders"], t["stg_order_items"], t["stg_products"],
                                          t["stg_category_translation"])


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers who buy again in later months."""
    t = staged_tables(spark, data_dir)
    return reports.customer_retention(t["stg_orders"], t["stg_customers"])


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores of each person, for segmentation."""
    t = staged_tables(spark, data_dir)
    return reports.customer_rfm(t["stg_orders"], t["stg_customers"], t["stg_order_payments"])


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery lateness and mean review score of sellers with enough orders."""
    t = staged_tables(spark, data_dir)
    return reports.seller_performance(t["stg_orders"], t["stg_order_items"], t["stg_order_reviews"])
