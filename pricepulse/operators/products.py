"""Landings of flattened catalogs and the per-product rules.

A *landing* is one delivery of a catalog: ``(run_id, landed_at)``.  The
landing process may ship a row twice; such copies share
``(run_id, landed_at, position)`` and are dropped once, here, with a single
shuffle on those three columns.  Genuine repeats of a product at different
positions are kept, because the metrics count every listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepulse.functions import money
from pricepulse.functions.text import is_missing, strip_ws

LANDING = ["run_id", "landed_at"]
ROW_KEY = ["run_id", "landed_at", "position"]

# Product rules, in the order they are checked; the first broken one is reported.
MISSING_FIELDS = "missing_fields"
NON_NUMERIC_PRICE = "non_numeric_price"
NEGATIVE_PRICE = "negative_price"
PRICE_OUT_OF_RANGE = "price_out_of_range"
RULES = [MISSING_FIELDS, NON_NUMERIC_PRICE, NEGATIVE_PRICE, PRICE_OUT_OF_RANGE]

_RULE_OF_STATUS = {
    money.NON_NUMERIC: NON_NUMERIC_PRICE,
    money.NEGATIVE: NEGATIVE_PRICE,
    money.OUT_OF_RANGE: PRICE_OUT_OF_RANGE,
}


def clean_landed_rows(products: DataFrame) -> DataFrame:
    """One row per ``(run_id, landed_at, position)``; copies collapse to one.

    Rows equal in those three columns are whole-row copies, so a ``distinct``
    over the projected columns is the same result; it runs as a hash
    aggregate on grouping keys with a map-side pre-aggregation, where
    ``dropDuplicates`` on a key subset needs ``first()`` buffers over strings
    and falls back to a sort-based aggregate.
    """
    return products.distinct()


def _number_is_zero(text: Column) -> Column:
    return F.coalesce(text.try_cast("double") == F.lit(0.0), F.lit(False))


def normalize_flat_products(rows: DataFrame) -> DataFrame:
    """Add the columns validation and metrics need to cleaned landed rows.

    * ``cat_name``: the category as the job lists it, trimmed of Unicode
      white space; null only when the category is null.
    * ``cat_truthy``: false for null, ``''`` and the number zero, which the
      job skips when listing names; a blank string is truthy.
    * ``cat_exact``: the product matches its listed name without trimming,
      which needs a string category that is already trimmed.
    * ``price_status`` / ``price``: the exact parsed price.
    * ``missing``: the required fields that are null or empty, in order.
    """
    cat = F.col("category")
    ctype = F.col("category_type")
    cat_missing = is_missing(cat) | (ctype == F.lit("null"))
    truthy = ~cat_missing & ~((ctype == F.lit("number")) & _number_is_zero(cat))
    return money.with_price(rows, "price_raw").select(
        *rows.columns,
        F.when(ctype != F.lit("null"), strip_ws(cat)).alias("cat_name"),
        truthy.alias("cat_truthy"),
        ((ctype == F.lit("string")) & (cat == strip_ws(cat))).alias("cat_exact"),
        "price_status",
        "price",
        missing_fields(is_missing("product_id"), is_missing("title"), is_missing("price_raw"), cat_missing).alias("missing"),
    )


def missing_fields(id_missing: Column, title_missing: Column, price_missing: Column, category_missing: Column) -> Column:
    """Names of the missing required fields, in the job's checking order."""
    return F.array_compact(F.array(
        F.when(id_missing, F.lit("product_id")),
        F.when(title_missing, F.lit("title")),
        F.when(price_missing, F.lit("price_raw")),
        F.when(category_missing, F.lit("category")),
    ))


def rule_column() -> Column:
    """The first product rule a normalized row breaks, or null."""
    rule = F.when(F.size("missing") > 0, F.lit(MISSING_FIELDS))
    for status, name in _RULE_OF_STATUS.items():
        rule = rule.when(F.col("price_status") == F.lit(status), F.lit(name))
    return rule


def product_violations(normalized: DataFrame) -> DataFrame:
    """Every product row that breaks a rule, with only its first broken rule."""
    rule = rule_column()
    return (
        normalized.where(rule.isNotNull())
        .select(
            "run_id", "landed_at", "position",
            rule.alias("rule"),
            F.when(rule == F.lit(MISSING_FIELDS), F.col("missing"))
            .otherwise(F.array().cast("array<string>")).alias("missing"),
        )
    )


def parsed_prices(normalized: DataFrame) -> DataFrame:
    """Each landed row's raw price, its status and exact value."""
    return normalized.select("run_id", "landed_at", "position", "price_raw",
                             F.col("price_status").alias("status"), "price")
