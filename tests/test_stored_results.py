"""Stored tables follow their input, and logs keep what they have."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from orderlens.operators.encoding import stratified_split
from orderlens.plans import tables


def test_replaced_file_changes_the_signature(spark, sf0001, tmp_path):
    folder = tmp_path / "landed"
    # Contents only: the given files may be read-only.
    shutil.copytree(sf0001, folder, copy_function=shutil.copyfile, ignore=lambda d, names: [
        n for n in names if d == sf0001 and not n.startswith("raw_")])
    before = tables.input_signature(spark, str(folder))
    assert before == tables.input_signature(spark, str(folder))
    orders = folder / "raw_orders.parquet"
    spark.read.parquet(str(orders)).limit(100).toPandas().to_parquet(tmp_path / "fewer.parquet")
    shutil.copyfile(tmp_path / "fewer.parquet", orders)
    assert before != tables.input_signature(spark, str(folder))


def test_split_takes_the_exact_share_of_each_class(spark):
    rows = [(i, "ab"[i % 10 == 0], i) for i in range(500)]
    split = stratified_split(spark.createDataFrame(rows, "k long, c string, x long"), "c", "k")
    got = split.groupBy("c").agg({"is_test": "count"}).collect()
    tests = {r.c: r["n"] for r in split.where("is_test").groupBy("c").count().toDF("c", "n").collect()}
    assert sum(r[1] for r in got) == 500 and tests == {"a": 90, "b": 10}
