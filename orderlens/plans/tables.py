"""Shared inputs of the jobs: staged tables, the feature table, the clean table.

Each job reads the landing tables under ``data_dir`` (one Parquet table per
landing file name) and derives what it needs from them, so its work grows
with the data.

The feature table feeds most jobs.  Within one Spark application it is
built once per landing directory and stored as Parquet in the
shared folder (``spark.checkpoint.dir``); later jobs read the stored files,
which also cuts the long lineage.  The stored copy is keyed by the landing
directory and the state of its input files, so newly landed or replaced files
lead to a rebuild.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.cleaning import clean_features
from orderlens.operators.features import order_features
from orderlens.operators.staging import stage_all
from orderlens.session import apply_recommended_conf, join_path, scratch_path
from orderlens.sources.raw import RAW_TABLES, read_raw_tables

_STORED: dict = {}
_LOCK = threading.RLock()


def staged_tables(spark: SparkSession, data_dir: str) -> dict:
    """The nine staging views, built from the landing tables under ``data_dir``."""
    apply_recommended_conf(spark)
    return stage_all(read_raw_tables(spark, data_dir))


def input_signature(spark: SparkSession, data_dir: str) -> tuple:
    """The application, the directory, and a digest of the landing tables' files.

    Path, size and modification time of every file enter the digest, so a file
    replaced under its old name counts as new.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [join_path(data_dir, f"{t}.parquet") for t in RAW_TABLES])
    state = files.selectExpr("count(1)", "sum(length)", "max(modificationTime)",
                             "bit_xor(xxhash64(path, length, modificationTime))").first()
    return spark.sparkContext.applicationId, data_dir, tuple(state)


def stored_table(spark: SparkSession, kind: str, data_dir: str, build) -> DataFrame:
    """``build()`` written once as Parquet in the shared folder, then read back."""
    key = (kind,) + input_signature(spark, data_dir)
    with _LOCK:
        path = _STORED.get(key)
        if path is None:
            path = scratch_path(spark, kind)
            build().write.mode("overwrite").parquet(path)
            _STORED[key] = path
    return spark.read.parquet(path)


def forget_stored_tables() -> None:
    """Drop the references to stored tables (the files stay in the shared folder)."""
    with _LOCK:
        _STORED.clear()


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 51-column order feature table, computed from the landing tables."""
    return order_features(staged_tables(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 51-column order feature table (stored once per application and input)."""
    return stored_table(spark, "order-features", data_dir,
                        lambda: build_feature_table(spark, data_dir))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 52-column clean feature table: a filter and projection over the stored
    feature table, so its missing-value filter is pushed into the Parquet scan."""
    return clean_features(feature_table(spark, data_dir))
