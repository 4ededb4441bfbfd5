"""Cleaning the feature table for analysis.

Rows with no score are dropped, then rows with any missing value (NULL, or
NaN in a floating column), then the mean score is rounded half to even and
mapped to a three-class sentiment.  Only delivered orders with every
milestone, item, payment, category, size, photo and coordinate survive; the
analysis therefore speaks about delivered orders only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.functions.nulls import ident, is_missing_sql, sql_str

SCORE = "average_review_score"
# Score to sentiment: 1-2 Negative, 3 Neutral, 4-5 Positive.
SENTIMENT_BY_SCORE = {1: "Negative", 2: "Negative", 3: "Neutral", 4: "Positive", 5: "Positive"}
# Late flag to delivery status.
STATUS_BY_LATE_FLAG = {0: "On Time", 1: "Delayed"}
SENTIMENTS = ["Negative", "Neutral", "Positive"]


def map_labels_sql(col: str, mapping: dict) -> str:
    """Dictionary recode as SQL; values without a mapping become NULL."""
    pairs = ", ".join(f"{k}, {sql_str(v)}" for k, v in mapping.items())
    return f"try_element_at(map({pairs}), {col})"


def sentiment_sql(score_col: str = SCORE) -> str:
    return map_labels_sql(score_col, SENTIMENT_BY_SCORE)


def delivery_status_sql(late_col: str = "is_late_order") -> str:
    return map_labels_sql(late_col, STATUS_BY_LATE_FLAG)


def any_missing_sql(df: DataFrame, columns=None) -> str:
    """SQL text: true when any of the columns is NULL (or NaN if floating)."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    return " OR ".join(is_missing_sql(f.name, f.dataType) for f in fields)


def drop_missing_target(df: DataFrame, col: str = SCORE) -> DataFrame:
    return df.where(f"{ident(col)} IS NOT NULL AND NOT isnan({ident(col)})")


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    return df.where(f"NOT ({any_missing_sql(df)})")


def round_score(df: DataFrame, col: str = SCORE) -> DataFrame:
    """Round half to even (2.5 to 2, 3.5 to 4) and make it an integer."""
    return df.selectExpr(*[f"CAST(bround({ident(c)}) AS INT) AS {ident(c)}" if c == col
                           else ident(c) for c in df.columns])


def clean_features(features: DataFrame) -> DataFrame:
    """The 52-column clean table: complete scored orders, integer score, sentiment.

    Spark joins the steps to one filter and one projection; no shuffle.
    """
    complete = drop_incomplete_rows(drop_missing_target(features))
    return round_score(complete).selectExpr("*", f"{sentiment_sql()} AS review_sentiment")


# Columns that identify an order or record its outcome timeline; they are not
# model inputs.  The score is the target's source.
LEAKAGE_COLUMNS = [
    "order_id", "customer_id", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", SCORE,
]


def drop_leakage_columns(clean: DataFrame, keep_key: bool = True) -> DataFrame:
    """Model input columns: the 36 numeric and 7 text features and the sentiment label.

    ``order_id`` stays as a non-feature key unless ``keep_key`` is off.
    """
    drop = [c for c in LEAKAGE_COLUMNS if not (keep_key and c == "order_id")]
    return clean.drop(*drop)
