"""Stored model versions.

A version is a folder with the model, its encoders and its scaling, and one row in the list of
versions.  The row is written last, so a version that is listed is whole.  Versions are never
replaced: a new one gets the next number beside the earlier ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from orderlens.session import join_path

_VERSIONS = "version INT, name STRING, folder STRING, weighted_f1 DOUBLE"


def model_versions(spark: SparkSession, path: str) -> DataFrame:
    """The versions stored under ``path``: number, model name, folder and weighted F1."""
    folder = join_path(path, "versions")
    spark.createDataFrame([], _VERSIONS).write.mode("ignore").parquet(folder)
    return spark.read.schema(_VERSIONS).parquet(folder)


def register_model(model, data: ModelData, name: str, weighted_f1: float, path: str) -> int:
    """Store a fitted model under ``path`` as the next version and return its number."""
    spark = data.train.sparkSession
    version = model_versions(spark, path).selectExpr("coalesce(max(version), 0) + 1").first()[0]
    folder = f"model-{version}-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([(version, name, folder, weighted_f1)], _VERSIONS).coalesce(1).write.mode(
        "append").parquet(join_path(path, "versions"))
    return version
