"""Profiling and feature-screening jobs over the feature and clean tables.

The feature and clean tables come stored from ``plans.tables``, so jobs that
read them in several passes start from stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import profiling, screening
from orderlens.plans.tables import clean_table, feature_table


def _numeric(clean: DataFrame) -> list:
    return profiling.numeric_columns(clean)


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.schema_profile(feature_table(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_profile(feature_table(spark, data_dir))


def complete_case_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.complete_case_loss(feature_table(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_table(spark, data_dir)
    return profiling.box_stats(clean, _numeric(clean))


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_table(spark, data_dir)
    return profiling.approx_box_stats(clean, _numeric(clean))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_table(spark, data_dir)
    return profiling.describe_columns(clean, _numeric(clean))


def top_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_category_shares(clean_table(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.score_distribution(feature_table(spark, data_dir),
                                        clean_table(spark, data_dir))


def pearson_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_table(spark, data_dir)
    return screening.pearson_screen(clean, _numeric(clean))


def spearman_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_table(spark, data_dir)
    return screening.spearman_screen(clean, _numeric(clean))


def correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_table(spark, data_dir)
    return screening.correlation_report(clean, _numeric(clean))


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.contingency_table(clean_table(spark, data_dir), "payment_type")


def chi_square_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.chi_square_screen(clean_table(spark, data_dir))


def cramers_v_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.cramers_v_screen(clean_table(spark, data_dir))


def anova_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_table(spark, data_dir)
    return screening.anova_screen(clean, _numeric(clean))


def mutual_information_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_table(spark, data_dir)
    return screening.mutual_information_screen(clean, _numeric(clean))


def feature_screening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_table(spark, data_dir)
    return screening.feature_screening_report(clean, _numeric(clean))
