"""Banding of measures into named classes, as SQL expressions.

In every banding the first matching rule wins, bounds are strict, and a NULL
measure matches no rule, so it lands in the last band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.nulls import sql_str


def band_sql(value: str, bounds, labels) -> str:
    """``labels[i]`` for the first bound with value < bound, else the last label."""
    whens = " ".join(f"WHEN {value} < {b} THEN {sql_str(lab)}"
                     for b, lab in zip(bounds, labels[:-1]))
    return f"CASE {whens} ELSE {sql_str(labels[-1])} END"


def labels_by_threshold_sql(value: str, bounds, labels) -> str:
    """Like ``band_sql`` but a NULL value stays NULL (for undefined statistics)."""
    return f"CASE WHEN {value} IS NULL THEN NULL ELSE {band_sql(value, bounds, labels)} END"


# Freight bands of an item: under 10 Low, under 25 Medium, else High.
def shipping_cost_category_sql(freight: str = "freight_value") -> str:
    return band_sql(freight, [10, 25], ["Low", "Medium", "High"])


# Volume bands in cubic cm: under 1,000 Small, under 10,000 Medium, else Large.
def dimension_category_sql(volume: str = "product_volume_cm3") -> str:
    return band_sql(volume, [1000, 10000], ["Small", "Medium", "Large"])


# Weight bands in grams: under 500 Light, under 2,000 Medium, else Heavy.
def weight_category_sql(weight: str = "product_weight_g") -> str:
    return band_sql(weight, [500, 2000], ["Light", "Medium", "Heavy"])


def shipping_size_class_sql(weight: str = "product_weight_g",
                            volume: str = "product_volume_cm3") -> str:
    """Parcel class from weight (g) and volume (cubic cm)."""
    return (f"CASE WHEN {weight} < 500 AND {volume} < 1000 THEN 'Small Parcel' "
            f"WHEN {weight} < 2000 AND {volume} < 10000 THEN 'Medium Parcel' "
            f"WHEN {weight} < 5000 THEN 'Large Parcel' ELSE 'Oversized' END")


def band(value: str, bounds, labels) -> Column:
    return F.expr(band_sql(value, bounds, labels))
