"""Publish decision per landing and the per-category statistics behind it.

Both flattened and JSON landings are judged from one normalized product
shape (see ``products.normalize_flat_products`` and
``sources.payloads.normalize_payload_products``):
``run_id, landed_at, position, cat_name, cat_truthy, cat_exact,
price_status, price, missing``.

Two aggregations carry the whole decision, each with a map-side partial
aggregate, so a category holding a large share of all rows costs no more
than any other:

* per landing: row count and the first product rule broken, by position;
* per landing and trimmed name: whether the name is listed, how many products
  match it exactly, how many only after trimming, and the exact price sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepulse.operators.products import LANDING, RULES, rule_column

EMPTY_BATCH = "empty_batch"
NO_CATEGORIES = "no_categories"
CATEGORY_WITHOUT_PRODUCTS = "category_without_products"
CATEGORY_TOO_LONG = "category_too_long"

# Stored category names are VARCHAR(120).
CATEGORY_MAX_CHARS = 120


def category_stats(normalized: DataFrame, *more: str) -> DataFrame:
    """Per landing and trimmed category name (null names form their own group).

    ``more`` names further columns of the landing to keep.

    ``rows``: landed product rows; ``first_bad``: the lowest-position product
    breaking a rule, encoded by ``encode_violation``.
    ``listed``: some truthy product carries the name, so the job lists it.
    ``matched``: products whose category equals the name exactly.
    ``trimmed_only``: products that equal it only after trimming.
    ``price_n/sum/min/max``: exact prices of the matched products.

    Every landing-level figure is derived from this one aggregate, so the
    product rows are scanned and shuffled once for the whole decision.
    """
    exact = F.col("cat_exact")
    rule = rule_column()
    matched_price = F.when(exact, F.col("price"))
    return (
        normalized
        .groupBy(*LANDING, *more, F.col("cat_name").alias("category"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(encode_violation(F.col("position"), rule)).alias("first_bad"),
            F.bool_or("cat_truthy").alias("listed"),
            F.count_if(exact).alias("matched"),
            F.count_if(~exact).alias("trimmed_only"),
            F.count(matched_price).alias("price_n"),
            F.sum(matched_price).alias("price_sum"),
            F.min(matched_price).alias("price_min"),
            F.max(matched_price).alias("price_max"),
        )
    )


def encode_violation(position, rule):
    """Pack (position, rule) into one long whose minimum is the first violation.

    A long keeps the product-level aggregate hash-based; a struct or string
    minimum would force a sort-based aggregate over every product row.
    """
    code = F.lit(None).cast("long")
    for i, name in enumerate(RULES):
        code = F.when(rule == F.lit(name), F.lit(i)).otherwise(code) if i else F.when(rule == F.lit(name), F.lit(i))
    return position.cast("long") * F.lit(len(RULES)) + code


def decode_violation(encoded):
    """Inverse of ``encode_violation``: ``(position, rule)`` columns."""
    position = F.floor(encoded / F.lit(len(RULES))).cast("bigint")
    rule = F.element_at(F.array(*[F.lit(r) for r in RULES]), (encoded % F.lit(len(RULES))).cast("int") + 1)
    return position, rule


def listed_categories(stats: DataFrame) -> DataFrame:
    """The names each landing lists: trimmed, distinct, case-sensitive."""
    return stats.where("listed").select(*LANDING, "category")


def match_audit(stats: DataFrame) -> DataFrame:
    """Exact and trimmed-only matches for each listed name of a landing."""
    return stats.where("listed").select(
        *LANDING, "category", "matched", "trimmed_only",
        (F.col("matched") == 0).alias("without_products"),
    )


def validate_landings(stats: DataFrame) -> DataFrame:
    """One verdict row per landing, from ``category_stats``.

    The first error that applies wins: an empty batch; the rule broken by the
    lowest-position product; no listed category; a listed name without an
    exact match (the smallest such name); a matched name too long to store.
    ``category_count`` counts distinct trimmed non-null names before any rule.
    """
    listed = F.coalesce(F.col("listed"), F.lit(False))
    too_long = listed & (F.col("matched") > 0) & (F.length("category") > CATEGORY_MAX_CHARS)
    per_landing = stats.groupBy(*LANDING).agg(
        F.sum("rows").alias("product_count"),
        F.min("first_bad").alias("first_bad"),
        F.count("category").alias("category_count"),
        F.bool_or(listed).alias("has_listed"),
        F.min(F.when(listed & (F.col("matched") == 0), F.col("category"))).alias("first_without"),
        F.min(F.when(too_long, F.col("category"))).alias("first_too_long"),
    )
    return per_landing.select(*LANDING, *verdict_columns(), "product_count", "category_count")


def verdict_columns():
    """valid, error, error_position, error_category from the landing aggregates."""
    bad = F.col("first_bad")
    bad_position, bad_rule = decode_violation(bad)
    error = (
        F.when(F.col("product_count") == 0, F.lit(EMPTY_BATCH))
        .when(bad.isNotNull(), bad_rule)
        .when(~F.coalesce(F.col("has_listed"), F.lit(False)), F.lit(NO_CATEGORIES))
        .when(F.col("first_without").isNotNull(), F.lit(CATEGORY_WITHOUT_PRODUCTS))
        .when(F.col("first_too_long").isNotNull(), F.lit(CATEGORY_TOO_LONG))
    )
    position = F.when((F.col("product_count") > 0) & bad.isNotNull(), bad_position)
    category = (
        F.when(error == F.lit(CATEGORY_WITHOUT_PRODUCTS), F.col("first_without"))
        .when(error == F.lit(CATEGORY_TOO_LONG), F.col("first_too_long"))
    )
    return [
        error.isNull().alias("valid"),
        error.alias("error"),
        position.cast("bigint").alias("error_position"),
        category.alias("error_category"),
    ]
