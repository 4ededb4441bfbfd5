"""Reports on made-up orders with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens.operators import reports


def _orders(spark, rows):
    """(order, customer, purchase, estimate, delivery)"""
    return spark.createDataFrame(rows, "order_id string, customer_id string, bought string, due string, got string") \
        .selectExpr("order_id", "customer_id", "CAST(bought AS TIMESTAMP_NTZ) AS order_purchase_timestamp",
                    "CAST(NULL AS TIMESTAMP_NTZ) AS order_approved_at",
                    "CAST(NULL AS TIMESTAMP_NTZ) AS order_delivered_carrier_date",
                    "CAST(due AS TIMESTAMP_NTZ) AS order_estimated_delivery_date",
                    "CAST(got AS TIMESTAMP_NTZ) AS order_delivered_customer_date")


@pytest.fixture(scope="module")
def orders(spark):
    return _orders(spark, [
        ("a", "c1", "2020-12-31 23:00:00", "2021-01-10", "2021-01-12 09:00:00"),
        ("b", "c2", "2021-01-01 01:00:00", "2021-01-10", "2021-01-09 23:00:00"),
        ("c", "c3", "2021-03-05 00:00:00", "2021-03-10", None),
        ("d", "c4", "2021-03-06 00:00:00", None, None),
        ("e", "c5", None, None, None)])


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame([("c1", "p"), ("c2", "p"), ("c3", "p"), ("c4", "q"), ("c5", "r"), ("c6", "s")],
                                 "customer_id string, customer_unique_id string")


def _items(spark, rows):
    return spark.createDataFrame(
        [(o, 1, p, s, price, 1.0) for o, p, s, price in rows],
        "order_id string, order_item_id int, product_id string, seller_id string, price double, "
        "freight_value double").selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS shipping_limit_date")


def test_a_month_without_sales_leaves_the_previous_revenue_open(spark, orders):
    items = _items(spark, [("a", "x", "s", 9.0), ("a", "x", "s", 9.0), ("b", "x", "s", 4.0), ("b", "y", "s", None),
                           ("c", "x", "s", 1.0), ("d", "z", "s", 2.0), ("e", "x", "s", 5.0)])
    products = spark.createDataFrame([("x", "jogos"), ("y", "outros"), ("z", None)],
                                     "product_id string, product_category_name string")
    names = spark.createDataFrame([("jogos", "games"), ("jogos", "toys"), ("outros", None)],
                                  "product_category_name string, product_category_name_english string")
    got = reports.monthly_category_sales(orders, items, products, names).collect()
    assert {tuple(r) for r in got} == {
        (dt.date(2020, 12, 1), "games", 1, 2, 20.0, None),
        (dt.date(2021, 1, 1), "games", 1, 1, 5.0, 20.0),
        (dt.date(2021, 1, 1), None, 1, 1, None, None),
        (dt.date(2021, 3, 1), "games", 1, 1, 2.0, None),
        (dt.date(2021, 3, 1), None, 1, 1, 3.0, None)}


def test_retention_counts_each_person_once_a_month(orders, customers):
    got = {tuple(r) for r in reports.customer_retention(orders, customers).collect()}
    first, second = dt.date(2020, 12, 1), dt.date(2021, 3, 1)
    assert got == {(first, 0, 1, 1, 1.0), (first, 1, 1, 1, 1.0), (first, 3, 1, 1, 1.0), (second, 0, 1, 1, 1.0)}


def test_rfm_scores_share_ties_and_leave_missing_measures_open(spark, orders, customers):
    payments = spark.createDataFrame([("a", 5.0), ("a", 5.0), ("b", 0.1), ("d", 10.1)],
                                     "order_id string, payment_value double")
    got = {r[0]: tuple(r[1:]) for r in reports.customer_rfm(orders, customers, payments).collect()}
    assert got == {"p": (1, 3, 10.1, 1, 4, 1), "q": (0, 1, 10.1, 3, 1, 1), "r": (None, 1, None, None, 1, None)}


def test_an_order_counts_once_for_each_of_its_sellers(spark, orders):
    items = _items(spark, [("a", "x", "s", 1.0), ("a", "y", "s", 1.0), ("a", "x", "t", 1.0), ("b", "x", "s", 1.0),
                           ("c", "x", "t", 1.0), ("d", "x", "u", 1.0), ("gone", "x", "u", 1.0), ("e", "x", "v", 1.0)])
    reviews = spark.createDataFrame([("a", 1.0), ("a", 4.0), ("b", 5.0), ("c", None)],
                                    "order_id string, review_score double")
    got = {tuple(r) for r in reports.seller_performance(orders, items, reviews, 2).collect()}
    assert got == {("s", 2, 0.5, 0.5, 3.75), ("t", 2, 1.0, 2.0, 2.5), ("u", 2, None, None, None)}
