"""Exact per-category price metrics of valid landings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepulse.functions.money import money_mean, to_money
from pricepulse.operators.products import LANDING


def landing_category_metrics(stats: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Mean, min, max and count per valid landing and listed category.

    Prices are aggregated unrounded; each result is rounded half-up to cents
    once.  A product listed twice counts twice.  ``verdicts`` holds one row
    per landing, so the semi join keeps the plan a single pass over ``stats``.
    """
    valid = verdicts.where("valid").select(*LANDING)
    return (
        stats.where("listed")
        .join(valid, LANDING, "left_semi")
        .select(
            *LANDING, "category",
            money_mean("price_sum", "price_n").alias("avg_price"),
            to_money("price_min").alias("min_price"),
            to_money("price_max").alias("max_price"),
            F.col("matched").alias("product_count"),
        )
    )


def matched_products(normalized: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Product rows of valid landings that count towards a listed category.

    In a valid landing every product has a present, non-empty category and an
    ok price, so an exact match is always a listed name.
    """
    valid = verdicts.where("valid").select(*LANDING)
    return (
        normalized.where("cat_exact")
        .join(valid, LANDING, "left_semi")
        .withColumnRenamed("cat_name", "matched_category")
    )
