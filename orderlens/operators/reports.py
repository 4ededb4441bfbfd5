"""Reports on customers, sellers and sales over the typed order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.functions.ranking import ranked_values
from orderlens.operators.features import order_lateness
from orderlens.operators.marts import fct_order_items

SCORES = 5
MIN_SELLER_ORDERS = 50


def _sql(df: DataFrame, text: str, **frames) -> DataFrame:
    return df.sparkSession.sql(text, **frames)


def monthly_category_sales(orders: DataFrame, items: DataFrame, products: DataFrame,
                           translation: DataFrame) -> DataFrame:
    """Orders, units and revenue per purchase month and English product category.

    ``previous_revenue`` is that of the calendar month just before, NULL if the category
    sold nothing in it.  Items of orders without a purchase date are left out; those without
    an English category share the category NULL.  A name translated twice keeps the smallest
    English one, so no item counts twice.
    """
    return _sql(items, """
        WITH names AS (SELECT product_category_name, min(product_category_name_english) AS category
                       FROM {translation} GROUP BY product_category_name),
        sales AS (
            SELECT CAST(trunc(o.order_purchase_timestamp, 'MM') AS DATE) AS month, n.category,
                   count(DISTINCT i.order_id) AS orders, count(1) AS units,
                   sum(i.item_total_value) AS revenue
            FROM {items} i JOIN {orders} o ON i.order_id = o.order_id
            LEFT JOIN {products} p ON i.product_id = p.product_id
            LEFT JOIN names n ON p.product_category_name = n.product_category_name
            WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2)
        SELECT *, first(revenue) OVER (
                   PARTITION BY category ORDER BY 12 * year(month) + month(month)
                   RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous_revenue
        FROM sales
    """, items=fct_order_items(items), orders=orders, products=products, translation=translation)


def customer_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How many people who first bought in a month buy again so many months later.

    A person counts once a month, however many orders there are.  Orders without a person or
    purchase date are left out.
    """
    return _sql(orders, """
        WITH buyers AS (
            SELECT DISTINCT c.customer_unique_id AS person,
                   CAST(trunc(o.order_purchase_timestamp, 'MM') AS DATE) AS month
            FROM {orders} o JOIN {customers} c ON o.customer_id = c.customer_id
            WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
        cohorts AS (SELECT *, min(month) OVER (PARTITION BY person) AS cohort_month FROM buyers),
        counts AS (
            SELECT cohort_month, 12 * (year(month) - year(cohort_month)) + month(month)
                       - month(cohort_month) AS months_since_first, count(1) AS customers
            FROM cohorts GROUP BY 1, 2)
        SELECT *, customers / cohort_size AS retention FROM (
            SELECT *, max(IF(months_since_first = 0, customers, NULL))
                      OVER (PARTITION BY cohort_month) AS cohort_size FROM counts)
    """, orders=orders, customers=customers)


def customer_rfm(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of each person, each with a score from 1 to 5.

    The score says what share of the people with a value have a strictly worse one, in fifths;
    equal values share a score.  The shares come from running counts over distinct values, so
    the many people with one order never meet in one task.  A missing measure has no score.
    """
    people = _sql(orders, """
        WITH paid AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(30, 6))) AS paid
                      FROM {payments} GROUP BY order_id)
        SELECT c.customer_unique_id,
               datediff((SELECT max(order_purchase_timestamp) FROM {orders}),
                        max(o.order_purchase_timestamp)) AS recency_days,
               count(1) AS frequency, CAST(round(sum(p.paid), 2) AS DOUBLE) AS monetary
        FROM {orders} o JOIN {customers} c ON o.customer_id = c.customer_id
        LEFT JOIN paid p ON o.order_id = p.order_id
        WHERE c.customer_unique_id IS NOT NULL GROUP BY c.customer_unique_id
    """, orders=orders, customers=customers, payments=payments)
    values = _sql(people, """
        SELECT stack(3, 'recency', -CAST(recency_days AS DOUBLE), 'frequency', CAST(frequency AS DOUBLE),
                     'monetary', monetary) AS (measure, value) FROM {people}""", people=people)
    scores = _sql(people, f"""
        SELECT measure, value, CAST(1 + {SCORES} * below div sum(cnt) OVER (PARTITION BY measure) AS INT) AS score
        FROM {{ranked}}""", ranked=ranked_values(values, ["measure"], "value"))
    return _sql(people, """
        SELECT p.*, r.score AS recency_score, f.score AS frequency_score, m.score AS monetary_score
        FROM {people} p
        LEFT JOIN {scores} r ON r.measure = 'recency' AND r.value = -CAST(p.recency_days AS DOUBLE)
        LEFT JOIN {scores} f ON f.measure = 'frequency' AND f.value = CAST(p.frequency AS DOUBLE)
        LEFT JOIN {scores} m ON m.measure = 'monetary' AND m.value = p.monetary
    """, people=people, scores=scores)


def seller_performance(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                       min_orders: int = MIN_SELLER_ORDERS) -> DataFrame:
    """Late share, mean delay and mean score of each seller with ``min_orders`` orders.

    An order counts once for each of its sellers, whatever its items and reviews.  Delays
    are in days, early deliveries negative; a measure without any known value is NULL.
    """
    return _sql(items, """
        WITH sold AS (SELECT DISTINCT seller_id, order_id FROM {items}),
        scores AS (SELECT order_id, avg(review_score) AS score FROM {reviews} GROUP BY order_id)
        SELECT seller_id, count(1) AS orders,
               avg(IF(delivery_delayed_days IS NULL, NULL, IF(delivery_delayed_days > 0, 1D, 0D))) AS late_rate,
               avg(delivery_delayed_days) AS mean_delay_days, avg(score) AS mean_score
        FROM sold LEFT JOIN {lateness} USING (order_id) LEFT JOIN scores USING (order_id)
        GROUP BY seller_id HAVING count(1) >= {min_orders}
    """, items=items, reviews=reviews, lateness=order_lateness(orders), min_orders=min_orders)
