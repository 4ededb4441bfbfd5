"""Raw landing tables: fixed column lists and readers.

The nine landing tables of the marketplace keep every column as text.  Their
column lists are fixed, so that files are bound to columns by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.nulls import ident, null_if_token_sql
from orderlens.session import join_path

# Column lists of the landing tables, in file order (the public marketplace
# dataset's layout, including its "lenght" spelling).
RAW_COLUMNS = {
    "raw_customers": [
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state",
    ],
    "raw_geolocation": [
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
        "geolocation_city", "geolocation_state",
    ],
    "raw_orders": [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ],
    "raw_order_items": [
        "order_id", "order_item_id", "product_id", "seller_id",
        "shipping_limit_date", "price", "freight_value",
    ],
    "raw_order_payments": [
        "order_id", "payment_sequential", "payment_type",
        "payment_installments", "payment_value",
    ],
    "raw_order_reviews": [
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_date", "review_answer_timestamp",
    ],
    "raw_products": [
        "product_id", "product_category_name", "product_name_lenght",
        "product_description_lenght", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
    ],
    "raw_sellers": [
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state",
    ],
    "raw_category_translation": [
        "product_category_name", "product_category_name_english",
    ],
}

RAW_TABLES = list(RAW_COLUMNS)


def raw_schema_ddl(table: str) -> str:
    return ", ".join(f"{ident(c)} STRING" for c in RAW_COLUMNS[table])


def read_table(spark: SparkSession, data_dir: str, table: str, schema=None) -> DataFrame:
    """Read one Parquet table named ``table`` from ``data_dir``.

    A known schema skips footer inference; Parquet then reads only the
    columns that the plan uses.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(join_path(data_dir, f"{table}.parquet"))


def read_raw(spark: SparkSession, data_dir: str, table: str, normalize: bool = True) -> DataFrame:
    """Read a landing table; null tokens become NULL unless ``normalize`` is off."""
    df = read_table(spark, data_dir, table, raw_schema_ddl(table))
    if not normalize:
        return df
    return df.selectExpr(*[f"{null_if_token_sql(c)} AS {ident(c)}" for c in RAW_COLUMNS[table]])


def read_raw_tables(spark: SparkSession, data_dir: str, normalize: bool = True) -> dict:
    """All nine landing tables, keyed by table name."""
    return {t: read_raw(spark, data_dir, t, normalize) for t in RAW_TABLES}
