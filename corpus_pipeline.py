"""From raw documents to training shards, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  ``run`` writes every
result to the shared folder and hands what it reads back to the next stage, so a lost
executor never sets the job back by more than a stage.  All stages but the last return
the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.decontamination import remove_benchmark_documents
from orderlens.llm.jobs import read_table
from orderlens.llm.mixing import mix_documents
from orderlens.llm.near_duplicates import drop_near_duplicates
from orderlens.llm.quality_rules import keep_good_documents
from orderlens.llm.sharding import shard_documents
from orderlens.llm.storage import stored

SEED = 1


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return remove_benchmark_documents(docs, read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources take them."""
    return mix_documents(docs)


def shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with its size in bytes, its shard and its place there.

    Shards and places are random, so that each shard keeps the mix of sources.  Where ``docs``
    has a column of the same name, the new one gets an underscore in front.
    """
    names = []
    for name in ("size", "shard", "slot"):
        while name.lower() in {c.lower() for c in docs.columns}:
            name = "_" + name
        names.append(name)
    return shard_documents(docs, shuffle=SEED).selectExpr(
        "row.*", *(f"{old} AS {new}" for old, new in zip(("size", "shard", "slot"), names)))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shards made from all documents under ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
