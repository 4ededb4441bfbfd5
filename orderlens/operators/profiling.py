"""Profiling of the feature table: schema, missing values, shapes, distributions.

Per-column counts are one aggregation over the whole table (one partial
aggregate per task, no data shuffle).  Distribution statistics work on the
long form (feature, value), counted per distinct value first, so quantiles,
whiskers and outliers never hold a whole column in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.functions.nulls import ident, is_missing_sql, sql_str
from orderlens.functions.ranking import quantiles_from_ranked, ranked_values
from orderlens.operators.cleaning import any_missing_sql

SCORE = "average_review_score"
# Values that a quantile sketch keeps at its top level: ranks are off by about 0.2 %.
SKETCH_SIZE = 2000
# Descriptive text columns of the clean table (ids excluded).
DESCRIPTIVE_STRING_COLUMNS = [
    "order_status", "customer_city", "customer_state", "payment_type",
    "dominant_product_category_english", "most_expensive_product_category_english",
    "order_season", "review_sentiment",
]


def _sql(df: DataFrame, text: str, **frames) -> DataFrame:
    return df.sparkSession.sql(text, **frames)


def numeric_columns(df: DataFrame, exclude=(SCORE,)) -> list:
    """Numeric columns in table order, less the excluded ones (the target)."""
    numeric = ("int", "bigint", "double", "float", "smallint", "tinyint")
    return [f.name for f in df.schema.fields
            if f.dataType.simpleString() in numeric and f.name not in exclude]


def string_columns(df: DataFrame, exclude=()) -> list:
    return [f.name for f in df.schema.fields
            if f.dataType.simpleString() == "string" and f.name not in exclude]


def long_numeric(df: DataFrame, columns: list, keep=()) -> DataFrame:
    """(keep..., feature, value) with one row per input row and column, values as double."""
    stack = ", ".join(f"{sql_str(c)}, CAST({ident(c)} AS DOUBLE)" for c in columns)
    return df.selectExpr(*[ident(k) for k in keep],
                         f"stack({len(columns)}, {stack}) AS (feature, value)")


def long_strings(df: DataFrame, columns: list, keep=()) -> DataFrame:
    """(keep..., feature, value) for text columns."""
    stack = ", ".join(f"{sql_str(c)}, {ident(c)}" for c in columns)
    return df.selectExpr(*[ident(k) for k in keep],
                         f"stack({len(columns)}, {stack}) AS (feature, value)")


def schema_profile(df: DataFrame) -> DataFrame:
    """Name, position, type and non-NULL count per column, with the row count."""
    fields = df.schema.fields
    counts = ", ".join(f"count({ident(f.name)}) AS `c{i}`" for i, f in enumerate(fields))
    stack = ", ".join(
        f"{sql_str(f.name)}, {i + 1}, {sql_str(f.dataType.simpleString())}, `c{i}`"
        for i, f in enumerate(fields))
    return _sql(df, f"""
        SELECT column_name, CAST(position AS INT) AS position, data_type,
               non_null, total_rows
        FROM (SELECT count(1) AS total_rows, {counts} FROM {{t}})
        LATERAL VIEW stack({len(fields)}, {stack}) s AS column_name, position, data_type,
                                                       non_null
    """, t=df)


def missing_profile(df: DataFrame) -> DataFrame:
    """Percent missing (NULL, or NaN in floating columns) per column with any missing."""
    fields = df.schema.fields
    counts = ", ".join(f"count_if({is_missing_sql(f.name, f.dataType)}) AS `m{i}`"
                       for i, f in enumerate(fields))
    stack = ", ".join(f"{sql_str(f.name)}, `m{i}`" for i, f in enumerate(fields))
    return _sql(df, f"""
        WITH per_column AS (
            SELECT rows, column_name, missing_count
            FROM (SELECT count(1) AS rows, {counts} FROM {{t}})
            LATERAL VIEW stack({len(fields)}, {stack}) s AS column_name, missing_count)
        SELECT column_name, missing_count, 100.0D * missing_count / rows AS missing_percent,
               total_missing_cells
        FROM (SELECT *, sum(missing_count) OVER () AS total_missing_cells FROM per_column)
        WHERE missing_count > 0
    """, t=df)


def complete_case_loss(features: DataFrame, target: str = SCORE) -> DataFrame:
    """Scored rows, and how many of them have a missing value in any column."""
    t = ident(target)
    return _sql(features, f"""
        SELECT scored_rows, incomplete_rows,
               CASE WHEN scored_rows > 0 THEN 100.0D * incomplete_rows / scored_rows END
                   AS incomplete_percent
        FROM (SELECT count(1) AS scored_rows,
                     count_if({any_missing_sql(features)}) AS incomplete_rows
              FROM {{t}} WHERE {t} IS NOT NULL AND NOT isnan({t}))
    """, t=features)


def _whiskers(ranked: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Whiskers and outlier counts from counted values and per-feature quartiles.

    The quartile table has one row per feature, so it is broadcast.
    """
    return _sql(ranked, """
        WITH fences AS (SELECT feature, q1, median, q3, q3 - q1 AS iqr,
                               q1 - 1.5 * (q3 - q1) AS lo_fence, q3 + 1.5 * (q3 - q1) AS hi_fence
                        FROM {quartiles})
        SELECT /*+ BROADCAST(f) */ f.feature, first(f.q1) AS q1, first(f.median) AS median,
               first(f.q3) AS q3, first(f.iqr) AS iqr,
               min(CASE WHEN r.value >= f.lo_fence THEN r.value END) AS lower_whisker,
               max(CASE WHEN r.value <= f.hi_fence THEN r.value END) AS upper_whisker,
               coalesce(sum(CASE WHEN r.value < f.lo_fence OR r.value > f.hi_fence
                                 THEN r.cnt END), 0) AS outliers
        FROM {ranked} r JOIN fences f ON r.feature = f.feature
        GROUP BY f.feature
    """, ranked=ranked, quartiles=quartiles)


def _pivot_quartiles(q: DataFrame) -> DataFrame:
    return _sql(q, """
        SELECT feature, max(CASE WHEN p = 0.25D THEN q END) AS q1,
               max(CASE WHEN p = 0.5D THEN q END) AS median,
               max(CASE WHEN p = 0.75D THEN q END) AS q3
        FROM {q} GROUP BY feature
    """, q=q)


def box_stats(df: DataFrame, columns: list) -> DataFrame:
    """Quartiles (exact, interpolated), IQR, whiskers within 1.5 IQR and outlier counts."""
    ranked = ranked_values(long_numeric(df, columns), ["feature"], "value")
    quartiles = _pivot_quartiles(
        quantiles_from_ranked(ranked, ["feature"], "value", [0.25, 0.5, 0.75]))
    return _whiskers(ranked, quartiles)


def quantile_sketches(df: DataFrame, columns: list, k: int = SKETCH_SIZE) -> DataFrame:
    """One quantile sketch per column: ``feature`` and ``sketch`` (binary, about 12 ``k`` bytes).

    All columns are read in one pass.  Store the result of each load; ``merge_sketches``
    then describes all loads together without reading their rows again.  NULL values
    are left out, and a column without values has an empty sketch.
    """
    aggs = ", ".join(f"kll_sketch_agg_double(CAST({ident(c)} AS DOUBLE), {int(k)}) AS `s{i}`"
                     for i, c in enumerate(columns))
    stack = ", ".join(f"{sql_str(c)}, `s{i}`" for i, c in enumerate(columns))
    return _sql(df, f"SELECT stack({len(columns)}, {stack}) AS (feature, sketch) "
                    f"FROM (SELECT {aggs} FROM {{t}})", t=df)


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch per feature from the sketches of several loads."""
    return _sql(sketches, "SELECT feature, kll_merge_agg_double(sketch) AS sketch "
                          "FROM {s} GROUP BY feature", s=sketches)


def sketch_quartiles(sketches: DataFrame) -> DataFrame:
    """``q1``, ``median`` and ``q3`` of each feature that has values."""
    return _sql(sketches, """
        SELECT feature, qs[0] AS q1, qs[1] AS median, qs[2] AS q3
        FROM (SELECT feature,
                     CASE WHEN kll_sketch_get_n_double(sketch) > 0 THEN
                          kll_sketch_get_quantile_double(sketch, array(0.25D, 0.5D, 0.75D)) END AS qs
              FROM {s})
        WHERE qs IS NOT NULL
    """, s=sketches)


def approx_box_stats(df: DataFrame, columns: list, sketches: DataFrame | None = None) -> DataFrame:
    """Box statistics with approximate quartiles, for inputs too large for exact ones.

    Quartiles are values of the column, read from ``sketches`` (by default made from
    ``df``).  Whiskers and outliers follow exactly from them in a second pass, summed up
    in each task, so neither pass shuffles more than a row per task and feature.
    """
    if sketches is None:
        sketches = quantile_sketches(df, columns)
    values = _sql(df, "SELECT feature, value, 1L AS cnt FROM {t} WHERE value IS NOT NULL",
                  t=long_numeric(df, columns))
    return _whiskers(values, sketch_quartiles(sketches))


def describe_columns(df: DataFrame, columns: list) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column."""
    long = long_numeric(df, columns)
    ranked = ranked_values(long, ["feature"], "value")
    q = quantiles_from_ranked(ranked, ["feature"], "value", [0.25, 0.5, 0.75])
    moments = _sql(long, """
        SELECT feature, count(value) AS n, avg(value) AS mean,
               CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS stddev,
               min(value) AS min, max(value) AS max
        FROM {long} GROUP BY feature
    """, long=long)
    return _sql(moments, """
        SELECT m.feature, n, mean, stddev, min, q25, q50, q75, max
        FROM {moments} m JOIN (
            SELECT feature, max(CASE WHEN p = 0.25D THEN q END) AS q25,
                   max(CASE WHEN p = 0.5D THEN q END) AS q50,
                   max(CASE WHEN p = 0.75D THEN q END) AS q75
            FROM {q} GROUP BY feature) qq ON m.feature = qq.feature
    """, moments=moments, q=q)


def top_category_shares(df: DataFrame, columns=DESCRIPTIVE_STRING_COLUMNS,
                        k: int = 10) -> DataFrame:
    """The k commonest values of each text column, as percent of its non-NULL rows.

    The rank filter lets Spark keep only the top k per column in each task
    before the per-column shuffle.
    """
    long = long_strings(df, list(columns))
    return _sql(long, f"""
        WITH counts AS (SELECT feature, value, count(1) AS orders FROM {{long}}
                        WHERE value IS NOT NULL GROUP BY feature, value),
        totals AS (SELECT feature, sum(orders) AS non_null FROM counts GROUP BY feature),
        ranked AS (SELECT feature, value, orders,
                          row_number() OVER (PARTITION BY feature
                                             ORDER BY orders DESC, value ASC) AS rank
                   FROM counts),
        top AS (SELECT * FROM ranked WHERE rank <= {int(k)})
        SELECT /*+ BROADCAST(t) */ top.feature, top.value, CAST(top.rank AS INT) AS rank,
               top.orders, 100.0D * top.orders / t.non_null AS percent
        FROM top JOIN totals t ON top.feature = t.feature
    """, long=long)


def value_distribution(df: DataFrame, value_sql: str, measure: str) -> DataFrame:
    """Orders and percent (2 places) per value of one expression, NULL values left out."""
    return _sql(df, f"""
        WITH v AS (SELECT {value_sql} AS value FROM {{t}}),
        counts AS (SELECT value, count(1) AS orders FROM v WHERE value IS NOT NULL
                   GROUP BY value)
        SELECT {sql_str(measure)} AS measure, value, orders,
               round(100.0D * orders / sum(orders) OVER (), 2) AS percent
        FROM counts
    """, t=df)


def score_distribution(features: DataFrame, clean: DataFrame) -> DataFrame:
    """Distribution of the raw mean score, the rounded score and the sentiment."""
    raw = value_distribution(
        features, f"CASE WHEN {SCORE} IS NOT NULL THEN format_string('%.2f', {SCORE}) END",
        "raw_score")
    rounded = value_distribution(clean, f"CAST({SCORE} AS STRING)", "rounded_score")
    sentiment = value_distribution(clean, "review_sentiment", "sentiment")
    return raw.unionByName(rounded).unionByName(sentiment)
