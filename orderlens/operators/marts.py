"""Gold star schema: four dimensions and two facts.

Child tables (items, payments, reviews) are aggregated per order *before*
they are joined to orders, so no join fans out.  All three aggregates come
out hash-partitioned by ``order_id``; the order joins then reuse that
partitioning, so the large shuffles are one per child table plus the order
side itself.  The customer attributes are joined first, on ``customer_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions import bands
from orderlens.functions.dates import calendar_flags_sql, calendar_parts_sql, day_diff_sql


# Dimensions ----------------------------------------------------------------

def dim_customers(customers: DataFrame) -> DataFrame:
    """Staged customer columns, unchanged, one row per staged row."""
    return customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                            "customer_city", "customer_state")


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Staged seller columns, unchanged, one row per staged row."""
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def product_measures_sql() -> list:
    """Select items adding volume, density and the three size classes."""
    volume = "(product_length_cm * product_height_cm * product_width_cm)"
    return [
        f"{volume} AS product_volume_cm3",
        f"try_divide(product_weight_g, CASE WHEN {volume} <> 0 THEN {volume} END)"
        " AS product_density_g_cm3",
        f"{bands.dimension_category_sql(volume)} AS product_dimension_category",
        f"{bands.weight_category_sql('product_weight_g')} AS product_weight_category",
        f"{bands.shipping_size_class_sql('product_weight_g', volume)} AS shipping_size_class",
    ]


DIM_PRODUCTS_COLUMNS = [
    "product_id", "product_category_name", "product_category_name_english",
    "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
    "product_width_cm", "product_volume_cm3", "product_density_g_cm3",
    "product_dimension_category", "product_weight_category", "shipping_size_class",
]


def dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products left-joined to their English category name, with size classes.

    The join is on the exact category text; a NULL or untranslated category
    keeps its row with a NULL English name.  The planner broadcasts the
    translation side when its measured size is under the broadcast limit.
    """
    spark = products.sparkSession
    return spark.sql(f"""
        SELECT p.product_id, p.product_category_name, t.product_category_name_english,
               p.product_photos_qty, p.product_weight_g, p.product_length_cm,
               p.product_height_cm, p.product_width_cm, {', '.join(product_measures_sql())}
        FROM {{products}} p
        LEFT JOIN {{translation}} t ON p.product_category_name = t.product_category_name
    """, products=products, translation=translation)


# Item fact -------------------------------------------------------------------

FCT_ORDER_ITEMS_COLUMNS = [
    "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
    "freight_value", "item_total_value", "freight_percentage", "is_free_shipping",
    "shipping_cost_category",
]


def fct_order_items(items: DataFrame) -> DataFrame:
    """One row per staged item row with totals, freight share and freight band.

    A pure projection: no shuffle.
    """
    return items.selectExpr(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
        "price", "freight_value",
        "price + freight_value AS item_total_value",
        "round(try_divide(freight_value, CASE WHEN price <> 0 THEN price END) * 100, 2)"
        " AS freight_percentage",
        "coalesce(freight_value = 0, false) AS is_free_shipping",
        f"{bands.shipping_cost_category_sql('freight_value')} AS shipping_cost_category",
    )


# Per-order child aggregates --------------------------------------------------

# Per-order item totals: units (rows), distinct products, value, freight,
# revenue (price + freight where both exist) and mean price.
ITEM_TOTALS_SQL = [
    "count(1) AS total_order_volume",
    "CAST(size(collect_set(product_id)) AS BIGINT) AS total_products",
    "sum(price) AS total_order_value",
    "sum(freight_value) AS order_shipping_cost",
    "sum(price + freight_value) AS total_order_revenue",
    "avg(price) AS average_item_value",
]

PAYMENT_TOTALS_SQL = [
    "sum(payment_value) AS total_payment_value",
    "sum(CAST(payment_installments AS BIGINT)) AS total_payment_installments",
    "count(1) AS payment_count",
]

# A message counts as written when it is not empty after trimming spaces; a
# tab or line break counts as written.  Titles are ignored.
REVIEW_TOTALS_SQL = [
    "count(1) AS total_reviews",
    "round(avg(review_score), 2) AS average_review_score",
    "max(CASE WHEN review_comment_message IS NOT NULL AND "
    "trim(BOTH ' ' FROM review_comment_message) <> '' THEN 1 ELSE 0 END) AS is_comment_written",
    f"round(avg({day_diff_sql('review_creation_date', 'review_answer_timestamp')}), 2)"
    " AS average_review_response_days",
]


def _group_by_order(df: DataFrame, aggs: list) -> DataFrame:
    return df.sparkSession.sql(
        f"SELECT order_id, {', '.join(aggs)} FROM {{src}} GROUP BY order_id", src=df)


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order with items: units, distinct products, value, freight, revenue, mean price."""
    return _group_by_order(items, ITEM_TOTALS_SQL)


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order with payments: total paid, summed instalments, number of payments."""
    return _group_by_order(payments, PAYMENT_TOTALS_SQL)


def order_review_totals(reviews: DataFrame) -> DataFrame:
    """Per order with reviews: count, mean score, comment flag, mean response days.

    Means are rounded half away from zero.
    """
    return _group_by_order(reviews, REVIEW_TOTALS_SQL)


# Order fact ------------------------------------------------------------------

FCT_ORDERS_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "total_shipping_days", "total_delivery_days",
    "approval_efficiency_days", "delivery_efficiency_days", "total_products",
    "total_order_volume", "total_order_value", "order_shipping_cost", "total_order_revenue",
    "average_item_value", "total_payment_value", "total_payment_installments", "payment_count",
    "total_reviews", "average_review_score", "is_comment_written",
    "average_review_response_days", "customer_city", "customer_state",
]

DELIVERY_KPIS_SQL = {
    "total_shipping_days": day_diff_sql("o.order_delivered_carrier_date",
                                        "o.order_delivered_customer_date"),
    "total_delivery_days": day_diff_sql("o.order_purchase_timestamp",
                                        "o.order_delivered_customer_date"),
    "approval_efficiency_days": day_diff_sql("o.order_purchase_timestamp",
                                             "o.order_approved_at"),
    "delivery_efficiency_days": day_diff_sql("o.order_approved_at",
                                             "o.order_delivered_customer_date"),
}


def fct_orders(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
               customers: DataFrame) -> DataFrame:
    """One row per order with KPIs, child aggregates and the customer's city and state.

    Orders without a child get NULL measures (counts included), not 0.
    """
    spark = orders.sparkSession
    kpis = ", ".join(f"{expr} AS {name}" for name, expr in DELIVERY_KPIS_SQL.items())
    return spark.sql(f"""
        WITH cust AS (SELECT customer_id, customer_city, customer_state FROM {{customers}}),
        it AS (SELECT order_id, {', '.join(ITEM_TOTALS_SQL)} FROM {{items}} GROUP BY order_id),
        pay AS (SELECT order_id, {', '.join(PAYMENT_TOTALS_SQL)}
                FROM {{payments}} GROUP BY order_id),
        rev AS (SELECT order_id, {', '.join(REVIEW_TOTALS_SQL)}
                FROM {{reviews}} GROUP BY order_id),
        base AS (
            SELECT o.*, {kpis}, c.customer_city, c.customer_state
            FROM {{orders}} o LEFT JOIN cust c ON o.customer_id = c.customer_id)
        SELECT {', '.join('b.' + c if c in ('order_id', 'customer_id') else c
                          for c in FCT_ORDERS_COLUMNS)}
        FROM base b
        LEFT JOIN it ON b.order_id = it.order_id
        LEFT JOIN pay ON b.order_id = pay.order_id
        LEFT JOIN rev ON b.order_id = rev.order_id
    """, orders=orders, items=items, payments=payments, reviews=reviews, customers=customers)


# Calendar --------------------------------------------------------------------

DIM_DATE_COLUMNS = [
    "date_id", "date", "year", "semester", "quarter", "month_number", "month_name",
    "week_of_year", "week_of_month", "day_of_year", "day_of_month", "day_of_week",
    "day_name_of_week", "season", "is_weekend", "is_month_start", "is_month_end",
    "is_quarter_start", "is_quarter_end",
]


def date_spine(spark: SparkSession, start: str = "2016-01-01", days: int = 1827) -> DataFrame:
    """``days`` consecutive dates from ``start``, keyed by yyyyMMdd as an integer."""
    return spark.range(days).selectExpr(
        f"CAST(date_format(date_add(DATE'{start}', CAST(id AS INT)), 'yyyyMMdd') AS INT)"
        " AS date_id",
        f"date_add(DATE'{start}', CAST(id AS INT)) AS date")


def dim_date(spark: SparkSession, start: str = "2016-01-01", days: int = 1827) -> DataFrame:
    """The calendar dimension: spine, calendar parts, season and boundary flags."""
    parts = calendar_parts_sql("date")
    flags = calendar_flags_sql("date")
    return date_spine(spark, start, days).selectExpr(
        "date_id", "date",
        *[f"{expr} AS {name}" for name, expr in parts.items()],
        *[f"{expr} AS {name}" for name, expr in flags.items()])
