"""Edge cases of the column rules, built from small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from orderlens.operators import cleaning, features, marts, staging
from orderlens.functions.nulls import normalize_null_tokens
from orderlens.plans.tables import staged_tables


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text else None


def test_null_tokens_become_null(spark):
    df = spark.createDataFrame([("", "NULL", "null", " ", "x")], "a string, b string, c string, "
                                                                 "d string, e string")
    row = normalize_null_tokens(df).first()
    assert (row.a, row.b, row.c, row.d, row.e) == (None, None, None, " ", "x")


def test_staging_casts_strictly(spark):
    raw = spark.createDataFrame([("o1", "2", "p", "s", "2018-01-01 10:00:00", "9.99", "0.00")],
                                "order_id string, order_item_id string, product_id string, "
                                "seller_id string, shipping_limit_date string, price string, "
                                "freight_value string")
    out = staging.stage(raw, "stg_order_items")
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types["order_item_id"] == "int" and types["price"] == "double"
    assert types["shipping_limit_date"] == "timestamp_ntz"
    bad = spark.createDataFrame([("o1", "two", "p", "s", None, "9.99", "0")],
                                raw.schema)
    with pytest.raises(Exception):
        staging.stage(bad, "stg_order_items").collect()


def test_item_fact_bands_and_nulls(spark):
    items = spark.createDataFrame([
        ("o1", 1, "p", "s", None, 10.0, 0.0),
        ("o1", 2, "p", "s", None, 0.0, 5.0),
        ("o2", 1, "p", "s", None, None, None),
        ("o3", 1, "p", "s", None, 100.0, 24.99),
    ], "order_id string, order_item_id int, product_id string, seller_id string, "
       "shipping_limit_date timestamp_ntz, price double, freight_value double")
    rows = {(r.order_id, r.order_item_id): r for r in marts.fct_order_items(items).collect()}
    assert rows[("o1", 1)].is_free_shipping is True
    assert rows[("o1", 1)].shipping_cost_category == "Low"
    assert rows[("o1", 2)].freight_percentage is None
    assert rows[("o2", 1)].shipping_cost_category == "High"
    assert rows[("o2", 1)].is_free_shipping is False
    assert rows[("o3", 1)].shipping_cost_category == "Medium"
    assert rows[("o3", 1)].freight_percentage == 24.99


def test_product_bands_null_falls_to_last(spark):
    products = spark.createDataFrame([
        ("p1", "a", 1, 400.0, 9.0, 10.0, 10.0),
        ("p2", "b", 1, None, None, None, None),
        ("p3", None, 1, 4999.0, 30.0, 30.0, 30.0),
        ("p4", "a", 1, 10.0, 0.0, 5.0, 5.0),
    ], "product_id string, product_category_name string, product_photos_qty int, "
       "product_weight_g double, product_length_cm double, product_height_cm double, "
       "product_width_cm double")
    translation = spark.createDataFrame([("a", "alpha")], "product_category_name string, "
                                                          "product_category_name_english string")
    rows = {r.product_id: r for r in marts.dim_products(products, translation).collect()}
    assert rows["p1"].shipping_size_class == "Small Parcel"
    assert rows["p1"].product_category_name_english == "alpha"
    assert rows["p2"].product_dimension_category == "Large"
    assert rows["p2"].product_weight_category == "Heavy"
    assert rows["p2"].shipping_size_class == "Oversized"
    assert rows["p3"].shipping_size_class == "Large Parcel"
    assert rows["p3"].product_category_name_english is None
    assert rows["p4"].product_density_g_cm3 is None


def test_calendar_has_1827_days_and_flags(spark):
    cal = marts.dim_date(spark)
    assert cal.count() == 1827
    first = cal.orderBy("date").first()
    assert first.date_id == 20160101 and first.day_of_week == 5 and first.season == "Summer"
    assert first.is_month_start and first.is_quarter_start and not first.is_weekend
    last = cal.orderBy("date", ascending=False).first()
    assert last.date_id == 20201231 and last.is_quarter_end and last.is_month_end


def _orders(spark, rows):
    return spark.createDataFrame(
        [(o, c, s, ts(a), ts(b), ts(cc), ts(d), ts(e)) for o, c, s, a, b, cc, d, e in rows],
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz")


def test_lateness_counts_calendar_days(spark):
    orders = _orders(spark, [
        ("o1", "c1", "delivered", "2018-01-01 23:59:00", "2018-01-02 00:01:00",
         "2018-01-02 10:00:00", "2018-01-10 00:01:00", "2018-01-09 00:00:00"),
        ("o2", "c2", "shipped", "2018-01-01 10:30:00", None, None, None, "2018-01-09 00:00:00"),
    ])
    rows = {r.order_id: r for r in features.order_lateness(orders).collect()}
    assert rows["o1"].delivery_delayed_days == 1.0 and rows["o1"].is_late_order == 1
    assert rows["o1"].order_approval_efficiency_hours == 1.0
    assert rows["o2"].is_late_order == 0 and rows["o2"].delivery_delayed_days is None


def test_dominant_and_dearest_category_ties(spark):
    # Made-up ids for the test.
    items = spark.createDataFrame([
        ("o1", 1, "pa", "s1", None, 10.0, 1.0),
        ("o1", 2, "pb", "s1", None, 30.0, 1.0),
        ("o1", 3, "pb", "s2", None, 30.0, 1.0),
        ("o1", 4, "pa", "s2", None, None, 1.0),
        ("o2", 1, "pn", "s1", None, 50.0, 1.0),
        ("o2", 2, "pa", "s1", None, 5.0, 1.0),
        ("o3", 1, "pa", "s1", None, None, 1.0),
    ], "order_id string, order_item_id int, product_id string, seller_id string, "
       "shipping_limit_date timestamp_ntz, price double, freight_value double")
    products = spark.createDataFrame([
        ("pa", "cat_b", 1, 100.0, 1.0, 1.0, 1.0),
        ("pb", "cat_a", 1, 100.0, 1.0, 1.0, 1.0),
        ("pn", None, 1, 100.0, 1.0, 1.0, 1.0),
    ], "product_id string, product_category_name string, product_photos_qty int, "
       "product_weight_g double, product_length_cm double, product_height_cm double, "
       "product_width_cm double")
    translation = spark.createDataFrame([("cat_a", "zeta"), ("cat_b", "alpha")],
                                        "product_category_name string, "
                                        "product_category_name_english string")
    dom = {r.order_id: r[1] for r in features.dominant_category(items, products, translation)
           .collect()}
    dear = {r.order_id: r[1] for r in
            features.most_expensive_category(items, products, translation).collect()}
    assert dom == {"o1": "alpha", "o2": "alpha", "o3": "alpha"}
    assert dear["o1"] == "zeta"
    assert dear["o2"] is None
    assert dear["o3"] is None
    basket = {r.order_id: r for r in
              features.order_basket_profile(items, products, translation).collect()}
    assert basket["o1"].total_order_volume == 4 and basket["o1"].total_products == 2
    assert basket["o1"].total_sellers == 2 and basket["o1"].distinct_product_categories == 2
    assert basket["o2"].distinct_product_categories == 1


def test_largest_payment_type_ties_to_lowest_sequence(spark):
    payments = spark.createDataFrame([
        ("o1", 1, "credit_card", 1, 20.0), ("o1", 2, "voucher", 1, 20.0),
        ("o2", 1, "boleto", 1, None), ("o2", 2, "voucher", 3, 5.0),
    ], "order_id string, payment_sequential int, payment_type string, "
       "payment_installments int, payment_value double")
    items = spark.createDataFrame([("o1", 1, "p", "s", None, 30.0, 5.0)],
                                  "order_id string, order_item_id int, product_id string, "
                                  "seller_id string, shipping_limit_date timestamp_ntz, "
                                  "price double, freight_value double")
    rows = {r.order_id: r for r in features.order_payment_profile(payments, items).collect()}
    assert rows["o1"].payment_type == "credit_card" and rows["o1"].payment_difference == 5.0
    assert rows["o2"].payment_type == "voucher" and rows["o2"].payment_difference is None
    assert rows["o2"].total_payment_installments == 4


def test_review_comment_flag_trims_spaces_only(spark):
    reviews = spark.createDataFrame([
        ("r1", "o1", 5.0, None, "   ", ts("2018-01-01 00:00:00"), ts("2018-01-02 23:00:00")),
        ("r2", "o2", 4.0, None, "\t", ts("2018-01-01 00:00:00"), ts("2018-01-01 01:00:00")),
        ("r3", "o3", 2.0, "title", None, ts("2018-01-01 00:00:00"), None),
        ("r4", "o3", 3.0, None, None, ts("2018-01-01 00:00:00"), ts("2018-01-04 00:00:00")),
    ], "review_id string, order_id string, review_score double, review_comment_title string, "
       "review_comment_message string, review_creation_date timestamp_ntz, "
       "review_answer_timestamp timestamp_ntz")
    rows = {r.order_id: r for r in marts.order_review_totals(reviews).collect()}
    assert rows["o1"].is_comment_written == 0
    assert rows["o2"].is_comment_written == 1
    assert rows["o3"].is_comment_written == 0 and rows["o3"].average_review_score == 2.5
    assert rows["o3"].average_review_response_days == 3.0
    assert rows["o1"].average_review_response_days == 1.0


def test_score_rounds_half_to_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (4.5,), (1.49,)], "average_review_score double")
    out = [r[0] for r in cleaning.round_score(df).collect()]
    assert out == [2, 4, 4, 1]
    labels = spark.createDataFrame([(1,), (3,), (4,), (9,)], "average_review_score int")
    got = [r[0] for r in labels.selectExpr(cleaning.sentiment_sql()).collect()]
    assert got == ["Negative", "Neutral", "Positive", None]


def test_leakage_columns_leave_features_and_label(spark, sf0001):
    from orderlens.plans.tables import clean_table
    from orderlens.operators.profiling import numeric_columns, string_columns
    model_input = cleaning.drop_leakage_columns(clean_table(spark, sf0001))
    assert len(numeric_columns(model_input)) == 36
    assert string_columns(model_input, exclude=("order_id", "review_sentiment")) == [
        "order_status", "customer_city", "customer_state", "payment_type",
        "dominant_product_category_english", "most_expensive_product_category_english",
        "order_season"]


def test_orders_are_joined_with_their_own_columns_only(spark, sf0001):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        df = features.order_features(staged_tables(spark, sf0001))
        plan = df._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    above, below = plan.split("Join", 1)
    for column in ("order_year", "order_season", "delivery_delayed_days"):
        assert f"AS {column}#" in above and f"AS {column}#" not in below
