"""Operators against values worked out by hand."""

from __future__ import annotations

import math

import pytest

from orderlens.operators import encoding, profiling
from orderlens.operators.staging import STAGING_SPEC
from orderlens.plans import warehouse_jobs


def test_schema_profile_counts_values(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (None, None)], "n int, s string")
    assert sorted(map(tuple, profiling.schema_profile(df).collect())) == [
        ("n", 1, "int", 2, 3), ("s", 2, "string", 1, 3)]


def test_describe_columns_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x int")
    row = profiling.describe_columns(df, ["x"]).first()
    assert tuple(row)[:3] == ("x", 4, 4.0)
    assert row.stddev == pytest.approx((50 / 3) ** 0.5)
    assert (row.min, row.q25, row.q50, row.q75, row.max) == (1, 1.75, 2.5, 4.75, 10)


def test_approximate_box_takes_quartiles_from_the_column(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 5, 6, 7, 8, 100]], "x int")
    row = profiling.approx_box_stats(df, ["x"]).first()
    assert (row.q1, row.median, row.q3, row.iqr) == (3, 5, 7, 4)
    assert (row.lower_whisker, row.upper_whisker, row.outliers) == (1, 8, 1)


def test_scaling_uses_the_population_deviation(spark):
    df = spark.createDataFrame([(1, 5), (3, 5)], "x int, fixed int")
    assert sorted(map(tuple, encoding.scaling_statistics(df, ["x", "fixed"]).collect())) == [
        ("fixed", 5.0, 0.0), ("x", 2.0, 1.0)]


def test_assembled_features_keep_their_places(spark):
    levels = spark.createDataFrame([("colour", "blue", 1), ("colour", "red", 2)],
                                   "column_name string, level string, position int")
    df = spark.createDataFrame([("a", 2, "red", 0.5), ("b", 3, "new", 0.25), ("c", 4, None, 1.0)],
                               "id string, x int, colour string, city double")
    rows = encoding.assemble_features(df, ["x"], levels, key="id", encoded="city",
                                      columns=["colour"]).collect()
    assert {r.id: list(r.features) for r in rows} == {
        "a": [2.0, 0.0, 1.0, 0.5], "b": [3.0, 0.0, 0.0, 0.25], "c": [4.0, 0.0, 0.0, 1.0]}


def test_a_row_looks_up_each_column_once_however_many_indicators(spark, capsys):
    levels = spark.createDataFrame(
        [("colour", "blue", 1), ("colour", "red", 2), ("size", "l", 3), ("size", "m", 4), ("size", "s", 5)],
        "column_name string, level string, position int")
    df = spark.createDataFrame([("a", "blue", "m"), ("b", "m", "s"), ("c", None, "l")],
                               "id string, colour string, size string").selectExpr("*", "0.5D AS city")
    out = encoding.assemble_features(df, ["city"], levels, key="id", encoded="city", columns=["colour", "size"])
    assert {r.id: list(r.features)[1:-1] for r in out.collect()} == {
        "a": [1, 0, 0, 1, 0], "b": [0, 0, 0, 0, 1], "c": [0, 0, 1, 0, 0]}
    # A lookup inside a lambda runs again for every indicator of the row.
    out.explain(True)
    plan = capsys.readouterr().out
    assert "map_from_entries" in plan and "lambda" not in plan


def test_star_schema_holds_every_order_and_item(spark, sf0001):
    stored = dict(map(tuple, warehouse_jobs.gold_star_schema(
        spark, sf0001, silver=" silver_check ", gold=" gold_check ").collect()))
    for table, landed in (("fct_orders", "raw_orders"), ("fct_order_items", "raw_order_items")):
        assert stored[table] == spark.read.parquet(f"{sf0001}/{landed}.parquet").count()
    assert spark.catalog.databaseExists("gold_check")


def test_staging_views_keep_rows_and_type_columns(spark, tmp_path):
    text = {"string": "007", "double": "1.50", "int": "3", "timestamp_ntz": "2018-01-02 03:04:05"}
    for source, columns in STAGING_SPEC.values():
        landed = [text[kind] for _, kind in columns]
        missing = [("", "NULL", "null", None)[i % 4] for i in range(len(columns))]
        spark.createDataFrame(
            [(*landed, "x"), (*landed, "x"), (*missing, "x")],
            ", ".join(f"{name} string" for name, _ in columns) + ", more string",
        ).write.parquet(f"{tmp_path}/{source}.parquet")
    profile = warehouse_jobs.silver_staging(spark, str(tmp_path), silver="silver_typed").collect()
    assert len(profile) == sum(len(columns) for _, columns in STAGING_SPEC.values())
    assert {r.non_null_rows for r in profile} == {2}
    types = {(r.view_name, r.column_name): r.data_type for r in profile}
    assert types["stg_orders", "order_approved_at"] == "timestamp_ntz"
    assert types["stg_order_items", "order_item_id"] == "int"
    assert types["stg_order_reviews", "review_score"] == "double"
    sellers = spark.table("silver_typed.stg_sellers")
    assert sellers.count() == 3
    assert sellers.first().seller_zip_code_prefix == "007"


def test_ordered_encoding_of_repeated_and_missing_keys(spark):
    rows = [("a", "x", 1), ("a", "x", 0), ("b", "x", 1), (None, None, 1)]
    df = spark.createDataFrame(rows, "order_id string, customer_city string, label int")
    encoded = encoding.ordered_target_encode_train(df).collect()
    values = {k: [r.city_encoded for r in encoded if r.order_id == k] for k in ("a", "b", None)}
    mean = 3 / 4
    assert values[None] == [mean]
    a_first = {"a": [mean, mean], "b": [pytest.approx((1 + mean) / 3)], None: [mean]}
    b_first = {"a": [pytest.approx((1 + mean) / 2)] * 2, "b": [mean], None: [mean]}
    assert values in (a_first, b_first)
