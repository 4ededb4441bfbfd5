"""Feature preparation for the sentiment models.

Every encoder is fitted on training rows only and applied unchanged to test
rows.  Fitted state is a small table (levels, per-city statistics, per-feature
moments, class weights) joined to the rows; nothing is collected to the
driver.  Orderings that would put a whole class or city in one task (the
split quota, the ordered target statistics) use the distributed running-sum
helper instead of a window over the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.functions.nulls import ident, sql_str
from orderlens.functions.ranking import prefix_sums

SENTIMENT = "review_sentiment"
KEY = "order_id"
# Categorical columns encoded as one indicator per training level.
ONE_HOT_COLUMNS = [
    "order_status", "customer_state", "payment_type", "dominant_product_category_english",
    "most_expensive_product_category_english", "order_season",
]
TARGET_ENCODED_COLUMN = "customer_city"


def _sql(df: DataFrame, text: str, **frames) -> DataFrame:
    return df.sparkSession.sql(text, **frames)


def seeded_hash_sql(key: str, seed: int) -> str:
    """A reproducible pseudo-random order key: independent of partitioning and row order."""
    return f"xxhash64({int(seed)}, {ident(key)})"


def stratified_split(df: DataFrame, label: str = SENTIMENT, key: str = KEY,
                     test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``is_test``: within each class the rows with the smallest seeded hash
    (ties by key) up to round(test_fraction * class rows) go to test.

    The rank within a class comes from a range-partitioned running count, so
    a class holding most rows is still spread over many tasks.  Only class, hash
    and key are ranked; the table itself is filtered by one cut-off per class.
    """
    l, k, h = ident(label), ident(key), seeded_hash_sql(key, seed)
    hashed = df.selectExpr(f"{l} AS _cls", f"{k} AS _key", f"{h} AS _h", "1 AS _one")
    ranked = prefix_sums(hashed, ["_cls"], ["_h", "_key"], ["_one"])
    return _sql(ranked, f"""
        WITH quotas AS (SELECT _cls, round(count(1) * {float(test_fraction)!r}) AS _quota
                        FROM {{ranked}} GROUP BY _cls),
        cuts AS (SELECT r._cls, max(struct(_h, _key)) AS _last
                 FROM {{ranked}} r JOIN quotas q ON r._cls <=> q._cls
                 WHERE _one_before < _quota GROUP BY r._cls)
        SELECT /*+ BROADCAST(c) */ {', '.join('d.' + ident(c) for c in df.columns)},
               coalesce(struct({h} AS _h, {k} AS _key) <= c._last, false) AS is_test
        FROM {{source}} d LEFT JOIN cuts c ON d.{l} <=> c._cls
    """, ranked=ranked, source=df)


def split_summary(split: DataFrame, label: str = SENTIMENT) -> DataFrame:
    """Rows, test rows and training rows per class of a split table."""
    l = ident(label)
    return _sql(split, f"""
        SELECT {l}, count(1) AS rows, count_if(is_test) AS test_rows,
               count(1) - count_if(is_test) AS train_rows
        FROM {{s}} GROUP BY {l}
    """, s=split)


def label_classes(train: DataFrame, col: str = SENTIMENT) -> DataFrame:
    """Training classes numbered from 0 in ascending byte order: (col, label)."""
    c = ident(col)
    return _sql(train, f"""
        SELECT {c}, CAST(row_number() OVER (ORDER BY {c}) - 1 AS INT) AS label
        FROM (SELECT DISTINCT {c} FROM {{t}} WHERE {c} IS NOT NULL)
    """, t=train)


def with_labels(df: DataFrame, classes: DataFrame, col: str = SENTIMENT) -> DataFrame:
    """Adds the integer ``label`` of each row's class (NULL for an unseen class)."""
    c = ident(col)
    return _sql(df, f"""
        SELECT /*+ BROADCAST(k) */ d.*, k.label FROM {{d}} d LEFT JOIN {{k}} k ON d.{c} = k.{c}
    """, d=df, k=classes)


def one_hot_levels(train: DataFrame, columns=ONE_HOT_COLUMNS) -> DataFrame:
    """One row per (column, training level): indicator name and 1-based position.

    Positions run by column in the given order, then level in byte order.
    No level is dropped.
    """
    stack = ", ".join(f"{sql_str(c)}, {i}, {ident(c)}" for i, c in enumerate(columns))
    return _sql(train, f"""
        WITH levels AS (
            SELECT DISTINCT column_name, col_order, level
            FROM (SELECT stack({len(columns)}, {stack}) AS (column_name, col_order, level)
                  FROM {{t}})
            WHERE level IS NOT NULL)
        SELECT column_name, level, concat(column_name, '_', level) AS indicator_name,
               CAST(row_number() OVER (ORDER BY col_order, level) AS INT) AS position
        FROM levels
    """, t=train)


def one_hot_report(test: DataFrame, levels: DataFrame, columns=ONE_HOT_COLUMNS) -> DataFrame:
    """The level table with ``test_rows_set``: test rows carrying each level."""
    stack = ", ".join(f"{sql_str(c)}, {ident(c)}" for c in columns)
    return _sql(test, f"""
        WITH counts AS (
            SELECT column_name, value, count(1) AS n
            FROM (SELECT stack({len(columns)}, {stack}) AS (column_name, value) FROM {{t}})
            WHERE value IS NOT NULL GROUP BY column_name, value)
        SELECT v.column_name, v.level, v.indicator_name, v.position,
               coalesce(c.n, 0) AS test_rows_set
        FROM {{levels}} v LEFT JOIN counts c
             ON v.column_name = c.column_name AND v.level = c.value
    """, t=test, levels=levels)


def target_statistics(train: DataFrame, col: str = TARGET_ENCODED_COLUMN,
                      label: str = "label") -> DataFrame:
    """Per category: training rows, label sum, and the training prior on every row."""
    c, y = ident(col), ident(label)
    return _sql(train, f"""
        WITH prior AS (SELECT avg(CAST({y} AS DOUBLE)) AS prior FROM {{t}})
        SELECT /*+ BROADCAST(p) */ s.{c}, s.n, s.label_sum, p.prior
        FROM (SELECT {c}, count(1) AS n, sum(CAST({y} AS DOUBLE)) AS label_sum
              FROM {{t}} GROUP BY {c}) s CROSS JOIN prior p
    """, t=train)


def ordered_target_encode_train(train: DataFrame, col: str = TARGET_ENCODED_COLUMN,
                                label: str = "label", key: str = KEY,
                                seed: int = 42, out: str = "city_encoded") -> DataFrame:
    """Training rows encoded from the rows of the same category seen before them.

    Rows are ordered by a seeded hash (ties by key); a row gets
    (sum of earlier labels + prior) / (earlier rows + 1), so its own label
    never leaks into its value.  Repeated rows of one key and category share a
    place in the order, and a value.

    Only category, key and label are ordered and stored; the other columns join after.
    """
    c, y, k = ident(col), ident(label), ident(key)
    places = _sql(train, f"""
        SELECT {c}, {k}, {seeded_hash_sql(key, seed)} AS _h, count(1) AS _rows,
               coalesce(sum(CAST({y} AS DOUBLE)), 0D) AS _y
        FROM {{t}} GROUP BY {c}, {k}
    """, t=train)
    ranked = prefix_sums(places, [col], ["_h", key], ["_rows", "_y"])
    return _sql(ranked, f"""
        WITH prior AS (SELECT avg(CAST({y} AS DOUBLE)) AS prior FROM {{t}})
        SELECT /*+ BROADCAST(p) */ t.*,
               (r._y_before + p.prior) / (r._rows_before + 1) AS {ident(out)}
        FROM {{t}} t JOIN {{ranked}} r ON t.{k} <=> r.{k} AND t.{c} <=> r.{c} CROSS JOIN prior p
    """, t=train, ranked=ranked)


def target_encoding_table(train: DataFrame, test: DataFrame, col: str = TARGET_ENCODED_COLUMN,
                          label: str = "label", min_rows: int = 2) -> DataFrame:
    """Per category in training or test rows: training rows and the value test rows get.

    Categories seen fewer than ``min_rows`` times in training (or never) get
    the prior.
    """
    stats = target_statistics(train, col, label)
    c = ident(col)
    return _sql(stats, f"""
        WITH cats AS (SELECT {c} FROM {{stats}} UNION SELECT DISTINCT {c} FROM {{test}}),
        prior AS (SELECT first(prior) AS prior FROM {{stats}})
        SELECT /*+ BROADCAST(p) */ k.{c}, coalesce(s.n, 0) AS train_rows,
               CASE WHEN coalesce(s.n, 0) >= {int(min_rows)}
                    THEN (s.label_sum + p.prior) / (s.n + 1) ELSE p.prior END AS test_value
        FROM cats k LEFT JOIN {{stats}} s ON k.{c} <=> s.{c} CROSS JOIN prior p
    """, stats=stats, test=test)


def scaling_statistics(train: DataFrame, columns: list) -> DataFrame:
    """Mean and population deviation per feature over training rows, in one pass."""
    aggs = ", ".join(f"avg(CAST({ident(c)} AS DOUBLE)) AS `m{i}`, "
                     f"stddev_pop(CAST({ident(c)} AS DOUBLE)) AS `s{i}`"
                     for i, c in enumerate(columns))
    stack = ", ".join(f"{sql_str(c)}, `m{i}`, `s{i}`" for i, c in enumerate(columns))
    return _sql(train, f"""
        SELECT feature, mean, std_pop FROM (SELECT {aggs} FROM {{t}})
        LATERAL VIEW stack({len(columns)}, {stack}) s AS feature, mean, std_pop
    """, t=train)


def class_weights(train: DataFrame, label: str = SENTIMENT) -> DataFrame:
    """Balanced weight per class: training rows / (classes * class rows)."""
    l = ident(label)
    return _sql(train, f"""
        WITH c AS (SELECT {l}, count(1) AS rows FROM {{t}} GROUP BY {l})
        SELECT {l}, rows, sum(rows) OVER () / (count(1) OVER () * rows) AS weight FROM c
    """, t=train)


def attach_sample_weights(train: DataFrame, label: str = SENTIMENT,
                          out: str = "weight") -> DataFrame:
    """Each training row with its class weight (a class-sized table, broadcast)."""
    weights = class_weights(train, label)
    l = ident(label)
    return _sql(train, f"""
        SELECT /*+ BROADCAST(w) */ t.*, w.weight AS {ident(out)}
        FROM {{t}} t JOIN {{w}} w ON t.{l} <=> w.{l}
    """, t=train, w=weights)


def with_target_encoding(df: DataFrame, table: DataFrame, col: str = TARGET_ENCODED_COLUMN,
                         out: str = "city_encoded") -> DataFrame:
    """Adds the encoded category of each row from a ``target_encoding_table``."""
    c = ident(col)
    return _sql(df, f"""
        SELECT d.*, t.test_value AS {ident(out)}
        FROM {{d}} d LEFT JOIN {{t}} t ON d.{c} <=> t.{c}
    """, d=df, t=table)


def assemble_features(df: DataFrame, numeric: list, levels: DataFrame, key: str = KEY,
                      encoded: str = "city_encoded", keep=(),
                      columns=ONE_HOT_COLUMNS) -> DataFrame:
    """(key, keep..., features): numeric columns in order, then the one-hot indicators
    by position (1.0 or 0.0), then the encoded city from column ``encoded``.

    The level table becomes one row (per column, its levels' places and their number)
    broadcast to every task, so rows are encoded where they are, with no shuffle; every row
    has the same length.  A row looks each column up once, whatever the number of indicators:
    its indicators are zeros up to the level's place, a one, and zeros after it.
    """
    k = ident(key)
    nums = ", ".join(f"CAST(d.{ident(c)} AS DOUBLE)" for c in numeric)
    keep_sql = "".join(f"{ident(c)}, " for c in keep)
    places = ", ".join(
        f"map_from_entries(collect_list(struct(level, place)) FILTER (WHERE column_name = {sql_str(c)})) AS places{i}, "
        f"CAST(count_if(column_name = {sql_str(c)}) AS INT) AS size{i}" for i, c in enumerate(columns))
    lookups = "".join(f"coalesce(try_element_at(v.places{i}, d.{ident(c)}), 0) AS at{i}, v.size{i}, "
                      for i, c in enumerate(columns))
    indicators = ", ".join(
        f"array_repeat(0D, if(at{i} = 0, size{i}, at{i} - 1)), array_repeat(1D, if(at{i} = 0, 0, 1)), "
        f"array_repeat(0D, if(at{i} = 0, 0, size{i} - at{i}))" for i in range(len(columns)))
    return _sql(df, f"""
        WITH v AS (SELECT {places}
                   FROM (SELECT column_name, level, CAST(row_number() OVER (
                             PARTITION BY column_name ORDER BY position) AS INT) AS place
                         FROM {{levels}}))
        SELECT {keep_sql}{k}, concat(numbers, {indicators}, array(city)) AS features
        FROM (SELECT /*+ BROADCAST(v) */ {"".join(f"d.{ident(c)}, " for c in keep)}d.{k},
                     array({nums}) AS numbers, {lookups}CAST(d.{ident(encoded)} AS DOUBLE) AS city
              FROM {{d}} d CROSS JOIN v)
    """, d=df, levels=levels)
