"""Silver staging: typed projections of the landing tables.

Staging keeps every row (no filtering, no de-duplication), keeps the landed
column names and casts each column to its documented type.  Casts are strict:
with ANSI mode on, text that is not a valid number or timestamp fails the job
instead of silently becoming NULL.  Null tokens are expected to be NULL
already (see ``orderlens.sources.raw.read_raw``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.functions.nulls import ident, normalize_null_tokens, sql_str

TS = "timestamp_ntz"

# Staged columns and their types, in output order.  Columns not listed for a
# table are dropped (only the two name/description lengths of products).
STAGING_SPEC = {
    "stg_customers": ("raw_customers", [
        ("customer_id", "string"), ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "string"), ("customer_city", "string"),
        ("customer_state", "string"),
    ]),
    "stg_geolocation": ("raw_geolocation", [
        ("geolocation_zip_code_prefix", "string"), ("geolocation_lat", "double"),
        ("geolocation_lng", "double"), ("geolocation_city", "string"),
        ("geolocation_state", "string"),
    ]),
    "stg_orders": ("raw_orders", [
        ("order_id", "string"), ("customer_id", "string"), ("order_status", "string"),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ]),
    "stg_order_items": ("raw_order_items", [
        ("order_id", "string"), ("order_item_id", "int"), ("product_id", "string"),
        ("seller_id", "string"), ("shipping_limit_date", TS), ("price", "double"),
        ("freight_value", "double"),
    ]),
    "stg_order_payments": ("raw_order_payments", [
        ("order_id", "string"), ("payment_sequential", "int"), ("payment_type", "string"),
        ("payment_installments", "int"), ("payment_value", "double"),
    ]),
    "stg_order_reviews": ("raw_order_reviews", [
        ("review_id", "string"), ("order_id", "string"), ("review_score", "double"),
        ("review_comment_title", "string"), ("review_comment_message", "string"),
        ("review_creation_date", TS), ("review_answer_timestamp", TS),
    ]),
    "stg_products": ("raw_products", [
        ("product_id", "string"), ("product_category_name", "string"),
        ("product_photos_qty", "int"), ("product_weight_g", "double"),
        ("product_length_cm", "double"), ("product_height_cm", "double"),
        ("product_width_cm", "double"),
    ]),
    "stg_sellers": ("raw_sellers", [
        ("seller_id", "string"), ("seller_zip_code_prefix", "string"),
        ("seller_city", "string"), ("seller_state", "string"),
    ]),
    "stg_category_translation": ("raw_category_translation", [
        ("product_category_name", "string"), ("product_category_name_english", "string"),
    ]),
}

STAGING_VIEWS = list(STAGING_SPEC)


def stage(raw: DataFrame, view: str, normalize: bool = False) -> DataFrame:
    """Project and strictly cast one landing table into its staging shape."""
    if normalize:
        raw = normalize_null_tokens(raw)
    _, columns = STAGING_SPEC[view]
    return raw.selectExpr(*[
        ident(name) if kind == "string" else f"CAST({ident(name)} AS {kind}) AS {ident(name)}"
        for name, kind in columns
    ])


def stage_all(raw_tables: dict) -> dict:
    """All nine staging views from a dict of landing tables."""
    return {view: stage(raw_tables[src], view) for view, (src, _) in STAGING_SPEC.items()}


def stg_customers(raw: DataFrame) -> DataFrame:
    return stage(raw, "stg_customers")


def stg_geolocation(raw: DataFrame) -> DataFrame:
    return stage(raw, "stg_geolocation")


def stg_orders(raw: DataFrame) -> DataFrame:
    return stage(raw, "stg_orders")


def stg_order_items(raw: DataFrame) -> DataFrame:
    return stage(raw, "stg_order_items")


def stg_order_payments(raw: DataFrame) -> DataFrame:
    return stage(raw, "stg_order_payments")


def stg_order_reviews(raw: DataFrame) -> DataFrame:
    return stage(raw, "stg_order_reviews")


def stg_products(raw: DataFrame) -> DataFrame:
    return stage(raw, "stg_products")


def stg_sellers(raw: DataFrame) -> DataFrame:
    return stage(raw, "stg_sellers")


def stg_category_translation(raw: DataFrame) -> DataFrame:
    return stage(raw, "stg_category_translation")


def staging_profile(views: dict) -> DataFrame:
    """One row per staged column: view, column, Spark type name and non-NULL rows.

    Each view is counted in a single aggregation pass.
    """
    parts = []
    for view, df in views.items():
        fields = df.schema.fields
        counts = df.selectExpr(*[f"count({ident(f.name)}) AS {ident(f.name)}" for f in fields])
        stack = ", ".join(
            f"{sql_str(f.name)}, {sql_str(f.dataType.simpleString())}, {ident(f.name)}"
            for f in fields)
        parts.append(counts.selectExpr(
            f"{sql_str(view)} AS view_name",
            f"stack({len(fields)}, {stack}) AS (column_name, data_type, non_null_rows)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
