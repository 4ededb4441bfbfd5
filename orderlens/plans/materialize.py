"""Cutting lineage before a table is read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.session import scratch_path


def reusable(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet in the shared folder, and read back from there.

    Used where a job reads the same derived table in several passes: later
    plans start from the stored rows instead of recomputing (and re-planning)
    the whole lineage, and a lost executor only costs re-reading the files.
    Feature arrays are mostly zeros, which Parquet packs.
    """
    path = scratch_path(df.sparkSession, "reusable")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
