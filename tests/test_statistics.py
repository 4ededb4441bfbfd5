"""Distributed ranks, quantiles, screens and metrics against brute-force versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from orderlens.functions.ranking import exact_quantiles, prefix_sums, ranked_values
from orderlens.operators import encoding, profiling, quality


def test_prefix_sums_match_running_totals(spark):
    rnd = random.Random(3)
    rows = [("hot" if rnd.random() < 0.6 else rnd.choice("abc"), i, rnd.randint(0, 9))
            for i in range(400)]
    df = spark.createDataFrame(rows, "g string, k int, m int")
    got = {(r.g, r.k): r.m_before for r in prefix_sums(df, ["g"], ["k"], ["m"], 7).collect()}
    running = {}
    for g, k, m in sorted(rows, key=lambda t: (t[0], t[1])):
        assert got[(g, k)] == running.get(g, 0)
        running[g] = running.get(g, 0) + m


def test_mean_ranks_share_ties(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (20.0,), (30.0,), (None,)], "v double")
    ranks = {r.v: r.mean_rank for r in ranked_values(df, [], "v").collect()}
    assert ranks == {10.0: 1.0, 20.0: 2.5, 30.0: 4.0}


def test_exact_quantiles_match_linear_interpolation(spark):
    rnd = random.Random(5)
    rows = [(f, float(rnd.randint(0, 50))) for f in ("x", "y") for _ in range(101)]
    rows += [("z", 7.0)]
    df = spark.createDataFrame(rows, "feature string, value double")
    probs = [0.1, 0.25, 0.5, 0.9]
    got = {(r.feature, r.p): r.q for r in exact_quantiles(df, ["feature"], "value", probs).collect()}
    for f in ("x", "y", "z"):
        vals = np.array([v for g, v in rows if g == f])
        for p in probs:
            assert got[(f, p)] == pytest.approx(float(np.quantile(vals, p)))


def test_box_stats_whiskers_and_outliers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0, -50.0, 3.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    row = profiling.box_stats(df, ["x"]).first()
    q1, q3 = np.quantile(vals, 0.25), np.quantile(vals, 0.75)
    iqr = q3 - q1
    inside = [v for v in vals if q1 - 1.5 * iqr <= v <= q3 + 1.5 * iqr]
    assert row.q1 == pytest.approx(q1) and row.q3 == pytest.approx(q3)
    assert row.lower_whisker == min(inside) and row.upper_whisker == max(inside)
    assert row.outliers == len(vals) - len(inside)


def test_approx_box_stats_from_sketches_of_two_loads(spark):
    loads = [spark.sql(f"""SELECT CAST(IF(id % 3 = 0, 7, pmod(hash(id), 5000)) AS INT) AS x,
                                  IF(id % 10 = 0, NULL, CAST(id * id AS DOUBLE)) AS y,
                                  CAST(NULL AS DOUBLE) AS empty
                           FROM range({a}, {b})""") for a, b in ((0, 30000), (30000, 40000))]
    both, columns = loads[0].union(loads[1]), ["x", "y", "empty"]
    stored = [profiling.quantile_sketches(part, columns) for part in loads]
    merged = profiling.merge_sketches(stored[0].union(stored[1]))
    frame = both.toPandas()
    for got in (profiling.approx_box_stats(both, columns),
                profiling.approx_box_stats(both, columns, merged)):
        rows = {r.feature: r for r in got.collect()}
        assert set(rows) == {"x", "y"}
        for name, r in rows.items():
            vals = np.sort(frame[name].dropna().to_numpy(dtype=float))
            for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
                low, high = np.searchsorted(vals, q, "left"), np.searchsorted(vals, q, "right")
                assert low < high
                assert low - 0.01 * len(vals) <= p * len(vals) <= high + 0.01 * len(vals)
            low, high = r.q1 - 1.5 * r.iqr, r.q3 + 1.5 * r.iqr
            inside = vals[(vals >= low) & (vals <= high)]
            assert (r.lower_whisker, r.upper_whisker) == (inside[0], inside[-1])
            assert r.outliers == len(vals) - len(inside)


def _predictions(spark, rows):
    return spark.createDataFrame(rows, "order_id string, label int, prediction int, "
                                       "probability array<double>")


def test_split_is_stratified_reproducible_and_disjoint(spark):
    rows = [(f"id{i:04d}", "Positive" if i % 10 < 7 else ("Negative" if i % 10 < 9 else "Neutral"))
            for i in range(1000)]
    df = spark.createDataFrame(rows, "order_id string, review_sentiment string")
    a = {r.order_id: r.is_test for r in encoding.stratified_split(df).collect()}
    b = {r.order_id: r.is_test for r in encoding.stratified_split(df.repartition(7)).collect()}
    c = {r.order_id: r.is_test for r in encoding.stratified_split(df, seed=43).collect()}
    assert a == b and a != c and len(a) == 1000
    summary = {r.review_sentiment: r for r in
               encoding.split_summary(encoding.stratified_split(df)).collect()}
    for s in summary.values():
        assert abs(s.test_rows - 0.2 * s.rows) < 1


def test_class_weights_example(spark):
    rows = [("a",)] * 2 + [("b",)] * 1 + [("c",)] * 7
    df = spark.createDataFrame(rows, "review_sentiment string")
    w = {r.review_sentiment: r.weight for r in encoding.class_weights(df).collect()}
    assert w["a"] == pytest.approx(10 / 6) and w["b"] == pytest.approx(10 / 3)
    assert w["c"] == pytest.approx(10 / 21)


def test_ordered_encoding_never_uses_own_label(spark):
    rows = [(f"o{i}", "hot" if i < 30 else "cold", i % 3) for i in range(40)]
    df = spark.createDataFrame(rows, "order_id string, customer_city string, label int")
    # One label up and one in the other city down: the overall mean stays.
    changed = {"o0": 1, "o31": 0}
    other = spark.createDataFrame([(k, c, changed.get(k, y)) for k, c, y in rows], df.schema)
    before, after = ({r.order_id: r.city_encoded for r in
                      encoding.ordered_target_encode_train(d).collect()} for d in (df, other))
    assert len(before) == 40
    assert all(before[k] == pytest.approx(after[k]) for k in changed)
    assert any(before[k] != pytest.approx(after[k]) for k in before)


def test_quality_checks_catch_seeded_faults(spark):
    parent = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "k string")
    child = spark.createDataFrame([("a",), ("z",), ("z",), (None,)], "k string")
    assert quality.check_unique(parent, "k").collect()[0].occurrences == 2
    orphans = quality.check_relationship(child, "k", parent, "k").collect()
    assert [(r.k, r.child_rows) for r in orphans] == [("z", 2)]
    nn = {r.column_name: r.null_rows for r in quality.check_not_null(parent).collect()}
    assert nn == {"k": 1}
    report = quality.quality_report(
        {"p": parent, "c": child},
        [("p", "unique", "k", None, None), ("p", "not_null", "k", None, None),
         ("c", "relationships", "k", "p", "k")]).collect()
    assert {(r.check_name, r.failures, r.passed) for r in report} == {
        ("unique", 1, False), ("not_null", 1, False), ("relationships", 2, False)}
