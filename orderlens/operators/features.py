"""The per-order feature table that all analysis and modelling start from.

Every block is one aggregation keyed by ``order_id`` (or a projection of
orders) and the table is a chain of left joins on ``order_id``.  Item rows are
joined to their product once, and one aggregation over that join yields the
basket profile, the dominant and dearest categories and the physical profile
together, so the largest table is shuffled once.

Skew: products and sellers are skewed, orders are not.  The item-to-product
join is a plain equi-join; the planner broadcasts the product side when its
measured size allows, and adaptive execution splits skewed partitions
otherwise.  All aggregations run partially on the map side, and per-order
state (a category count map for the dominant category) is bounded by the
number of categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.functions.dates import (
    day_diff_sql, hour_diff_sql, semester_sql, southern_season_sql,
)
from orderlens.operators.marts import ITEM_TOTALS_SQL, PAYMENT_TOTALS_SQL, product_measures_sql

FEATURE_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "is_late_order", "order_approval_efficiency_hours",
    "order_delivery_efficiency_days", "order_shipping_days", "delivery_delayed_days",
    "customer_city", "customer_state", "customer_lat", "customer_lng", "total_products",
    "total_order_volume", "total_sellers", "total_order_value", "order_shipping_cost",
    "total_order_revenue", "average_item_value", "payment_count", "total_payment_installments",
    "payment_type", "total_payment_value", "payment_difference", "distinct_product_categories",
    "dominant_product_category_english", "most_expensive_product_category_english",
    "avg_product_weight_g", "max_product_weight_g", "avg_product_volume_cm3",
    "max_product_volume_cm3", "avg_product_density_g_cm3", "avg_product_photos_qty",
    "max_product_photos_qty", "heavy_product_ratio", "large_product_ratio",
    "oversized_product_ratio", "order_year", "order_semester", "order_quarter",
    "order_month_number", "order_season", "order_day_of_week", "order_day_of_month",
    "order_day_of_year", "average_review_score",
]

ORDER_HEADER = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

_DELAY = day_diff_sql("order_estimated_delivery_date", "order_delivered_customer_date")

# Lateness and milestone durations of an order (signed; NULL when an end is
# missing, except the late flag, which is 0 for undelivered orders).
LATENESS_SQL = {
    "delivery_delayed_days": f"CAST({_DELAY} AS DOUBLE)",
    "is_late_order": f"CASE WHEN {_DELAY} > 0 THEN 1 ELSE 0 END",
    "order_approval_efficiency_hours":
        f"CAST({hour_diff_sql('order_purchase_timestamp', 'order_approved_at')} AS DOUBLE)",
    "order_delivery_efficiency_days":
        f"CAST({day_diff_sql('order_approved_at', 'order_delivered_customer_date')} AS DOUBLE)",
    "order_shipping_days":
        f"CAST({day_diff_sql('order_delivered_carrier_date', 'order_delivered_customer_date')}"
        " AS DOUBLE)",
}

_PURCHASE_DATE = "to_date(order_purchase_timestamp)"

# Calendar parts of the purchase date; no calendar table is joined, so any
# date range works.
CALENDAR_SQL = {
    "order_year": f"year({_PURCHASE_DATE})",
    "order_semester": semester_sql(_PURCHASE_DATE),
    "order_quarter": f"quarter({_PURCHASE_DATE})",
    "order_month_number": f"month({_PURCHASE_DATE})",
    "order_season": southern_season_sql(_PURCHASE_DATE),
    "order_day_of_week": f"dayofweek({_PURCHASE_DATE}) - 1",
    "order_day_of_month": f"dayofmonth({_PURCHASE_DATE})",
    "order_day_of_year": f"dayofyear({_PURCHASE_DATE})",
}

BASKET_COLUMNS = [
    "total_products", "total_order_volume", "total_sellers", "total_order_value",
    "order_shipping_cost", "total_order_revenue", "average_item_value",
    "distinct_product_categories",
]

PHYSICAL_COLUMNS = [
    "avg_product_weight_g", "max_product_weight_g", "avg_product_volume_cm3",
    "max_product_volume_cm3", "avg_product_density_g_cm3", "avg_product_photos_qty",
    "max_product_photos_qty", "heavy_product_ratio", "large_product_ratio",
    "oversized_product_ratio",
]

# The English category of the dearest item: highest price, ties to the lowest
# item id, NULL prices never win (NULL when no price is known).
DEAREST_CATEGORY_SQL = (
    "CASE WHEN count(price) > 0 THEN max_by(product_category_name_english, "
    "struct(price IS NOT NULL, price, -order_item_id)) END")

# The English category with most item rows; ties to the smallest name.
DOMINANT_CATEGORY_SQL = "mode(product_category_name_english, true)"

ITEM_PROFILE_SQL = ITEM_TOTALS_SQL + [
    "CAST(size(collect_set(seller_id)) AS BIGINT) AS total_sellers",
    "CAST(size(collect_set(product_category_name)) AS BIGINT) AS distinct_product_categories",
    f"{DOMINANT_CATEGORY_SQL} AS dominant_product_category_english",
    f"{DEAREST_CATEGORY_SQL} AS most_expensive_product_category_english",
    "avg(product_weight_g) AS avg_product_weight_g",
    "max(product_weight_g) AS max_product_weight_g",
    "avg(product_volume_cm3) AS avg_product_volume_cm3",
    "max(product_volume_cm3) AS max_product_volume_cm3",
    "avg(product_density_g_cm3) AS avg_product_density_g_cm3",
    "avg(product_photos_qty) AS avg_product_photos_qty",
    "CAST(max(product_photos_qty) AS DOUBLE) AS max_product_photos_qty",
    "avg(CASE WHEN product_weight_category = 'Heavy' THEN 1.0D ELSE 0.0D END)"
    " AS heavy_product_ratio",
    "avg(CASE WHEN product_dimension_category = 'Large' THEN 1.0D ELSE 0.0D END)"
    " AS large_product_ratio",
    "avg(CASE WHEN shipping_size_class = 'Oversized' THEN 1.0D ELSE 0.0D END)"
    " AS oversized_product_ratio",
]

# Type of the largest payment; ties to the lowest sequence; NULL values last.
LARGEST_PAYMENT_TYPE_SQL = (
    "max_by(payment_type, struct(payment_value IS NOT NULL, payment_value, "
    "-payment_sequential))")

# Item rows with their product's category, English name and size classes.
# A category translated twice keeps one English name, so products never repeat.
ITEMS_WITH_PRODUCTS_CTE = f"""
    tr AS (SELECT product_category_name,
                  min(product_category_name_english) AS product_category_name_english
           FROM {{translation}} GROUP BY product_category_name),
    prod AS (SELECT p.product_id, p.product_category_name, tr.product_category_name_english,
                    p.product_weight_g, p.product_photos_qty,
                    {', '.join(product_measures_sql())}
             FROM {{products}} p
             LEFT JOIN tr ON p.product_category_name = tr.product_category_name),
    items_products AS (SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id,
                              i.price, i.freight_value, prod.product_category_name,
                              prod.product_category_name_english, prod.product_weight_g,
                              prod.product_photos_qty, prod.product_volume_cm3,
                              prod.product_density_g_cm3, prod.product_dimension_category,
                              prod.product_weight_category, prod.shipping_size_class
                       FROM {{items}} i LEFT JOIN prod ON i.product_id = prod.product_id)"""


def _sql(df: DataFrame, text: str, **frames) -> DataFrame:
    return df.sparkSession.sql(text, **frames)


def order_lateness(orders: DataFrame) -> DataFrame:
    """Days late against the estimate, late flag, approval hours, delivery and shipping days."""
    return orders.selectExpr(
        "order_id", *[f"{LATENESS_SQL[c]} AS {c}" for c in [
            "delivery_delayed_days", "is_late_order", "order_approval_efficiency_hours",
            "order_delivery_efficiency_days", "order_shipping_days"]])


def order_calendar_features(orders: DataFrame) -> DataFrame:
    """Calendar parts of the purchase date, with the southern-hemisphere season."""
    return orders.selectExpr("order_id", *[f"{e} AS {n}" for n, e in CALENDAR_SQL.items()])


GEO_CTE = """
    geo AS (SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS customer_lat,
                   avg(geolocation_lng) AS customer_lng
            FROM {geolocation} GROUP BY geolocation_zip_code_prefix)"""


def customer_geolocation(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Each customer at the mean point of its zip prefix (NULL when unknown).

    Points are averaged per prefix before the join, so customers never repeat.
    """
    return _sql(customers, f"""
        WITH {GEO_CTE}
        SELECT c.customer_id, geo.customer_lat, geo.customer_lng
        FROM {{customers}} c
        LEFT JOIN geo ON c.customer_zip_code_prefix = geo.geolocation_zip_code_prefix
    """, customers=customers, geolocation=geolocation)


def order_item_profile(items: DataFrame, products: DataFrame,
                       translation: DataFrame) -> DataFrame:
    """One row per order with items: basket, categories and physical profile."""
    return _sql(items, f"""
        WITH {ITEMS_WITH_PRODUCTS_CTE}
        SELECT order_id, {', '.join(ITEM_PROFILE_SQL)}
        FROM items_products GROUP BY order_id
    """, items=items, products=products, translation=translation)


def order_basket_profile(items: DataFrame, products: DataFrame,
                         translation: DataFrame) -> DataFrame:
    """Item totals plus distinct sellers and distinct (untranslated) categories."""
    return order_item_profile(items, products, translation).select("order_id", *BASKET_COLUMNS)


def dominant_category(items: DataFrame, products: DataFrame,
                      translation: DataFrame) -> DataFrame:
    """English category with the most item rows per order (ties: smallest name)."""
    return _sql(items, f"""
        WITH {ITEMS_WITH_PRODUCTS_CTE}
        SELECT order_id, {DOMINANT_CATEGORY_SQL} AS dominant_product_category_english
        FROM items_products GROUP BY order_id
    """, items=items, products=products, translation=translation)


def most_expensive_category(items: DataFrame, products: DataFrame,
                            translation: DataFrame) -> DataFrame:
    """English category of the dearest item (ties: lowest item id)."""
    return _sql(items, f"""
        WITH {ITEMS_WITH_PRODUCTS_CTE}
        SELECT order_id, {DEAREST_CATEGORY_SQL} AS most_expensive_product_category_english
        FROM items_products GROUP BY order_id
    """, items=items, products=products, translation=translation)


def order_physical_profile(items: DataFrame, products: DataFrame,
                           translation: DataFrame) -> DataFrame:
    """Weight, volume, density and photo statistics and heavy/large/oversized shares."""
    return order_item_profile(items, products, translation).select("order_id", *PHYSICAL_COLUMNS)


def order_payment_profile(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Payment count, instalments, total, type of the largest payment, paid minus revenue."""
    return _sql(payments, f"""
        WITH pay AS (SELECT order_id, {', '.join(PAYMENT_TOTALS_SQL)},
                            {LARGEST_PAYMENT_TYPE_SQL} AS payment_type
                     FROM {{payments}} GROUP BY order_id),
        rev AS (SELECT order_id, sum(price + freight_value) AS total_order_revenue
                FROM {{items}} GROUP BY order_id)
        SELECT pay.order_id, payment_count, total_payment_installments, payment_type,
               total_payment_value,
               CASE WHEN rev.order_id IS NOT NULL
                    THEN total_payment_value - total_order_revenue END AS payment_difference
        FROM pay LEFT JOIN rev ON pay.order_id = rev.order_id
    """, payments=payments, items=items)


def order_features(staged: dict) -> DataFrame:
    """The 51-column, one-row-per-order feature table.

    ``staged`` holds the staging views by name (``stg_orders`` ...).  Orders
    without a child get NULL measures, never 0; the late flag and the three
    size shares are the only defined defaults.
    """
    orders = staged["stg_orders"]
    # Computed after the joins, so that orders are shuffled with their own columns only.
    derived = LATENESS_SQL | CALENDAR_SQL
    select_list = ", ".join(
        f"h.{c}" if c in ("order_id", "customer_id") else f"{derived[c]} AS {c}" if c in derived else
        ("CASE WHEN ip.order_id IS NOT NULL THEN total_payment_value - total_order_revenue END"
         " AS payment_difference" if c == "payment_difference" else c)
        for c in FEATURE_COLUMNS)
    return _sql(orders, f"""
        WITH {ITEMS_WITH_PRODUCTS_CTE},
        item_profile AS (SELECT order_id, {', '.join(ITEM_PROFILE_SQL)}
                         FROM items_products GROUP BY order_id),
        {GEO_CTE},
        cust AS (SELECT c.customer_id, c.customer_city, c.customer_state,
                        geo.customer_lat, geo.customer_lng
                 FROM {{customers}} c
                 LEFT JOIN geo ON c.customer_zip_code_prefix = geo.geolocation_zip_code_prefix),
        pay AS (SELECT order_id, {', '.join(PAYMENT_TOTALS_SQL)},
                       {LARGEST_PAYMENT_TYPE_SQL} AS payment_type
                FROM {{payments}} GROUP BY order_id),
        rev AS (SELECT order_id, round(avg(review_score), 2) AS average_review_score
                FROM {{reviews}} GROUP BY order_id),
        header AS (SELECT {', '.join(ORDER_HEADER)} FROM {{orders}})
        SELECT {select_list}
        FROM header h
        LEFT JOIN cust ON h.customer_id = cust.customer_id
        LEFT JOIN item_profile ip ON h.order_id = ip.order_id
        LEFT JOIN pay ON h.order_id = pay.order_id
        LEFT JOIN rev ON h.order_id = rev.order_id
    """, orders=orders, customers=staged["stg_customers"],
        geolocation=staged["stg_geolocation"], items=staged["stg_order_items"],
        products=staged["stg_products"], translation=staged["stg_category_translation"],
        payments=staged["stg_order_payments"], reviews=staged["stg_order_reviews"])
