"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the job's Parquet tables.  The functions here
compose operators and fix output columns; the work lives in
``pricepulse.operators`` and ``pricepulse.sources``.  Parameters that a query
needs (a publish time, a date range, a moment) are keyword arguments with
defaults inside the tables' period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pricepulse.operators import history as H
from pricepulse.operators import products as P
from pricepulse.operators import validation as V
from pricepulse.plans.catalog import AllCatalogs, FlatCatalog, PayloadCatalog
from pricepulse.sources import payloads as PL
from pricepulse.sources.tables import read_table

# Defaults for parameterised queries, inside the period the tables cover.
FIRST_METRIC_DATE = "2026-06-01"
LAST_METRIC_DATE = "2026-07-30"
FRESHNESS_AT = "2026-07-31 12:00:00"
SNAPSHOT_AS_OF = "2026-06-15 00:00:00"


def _runs(spark, data_dir, cols=("run_id", "source_id", "run_type", "logical_date", "triggered_at")):
    return read_table(spark, data_dir, "fetch_runs", list(cols))


def _history(spark, data_dir):
    return read_table(spark, data_dir, "price_history")


def _snapshot(spark, data_dir):
    return read_table(spark, data_dir, "price_snapshot")


# ---------------------------------------------------------------- flattened landings

def landed_products_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed product rows with delivery copies removed; genuine repeats kept."""
    return P.clean_landed_rows(read_table(spark, data_dir, "feed_products"))


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed row's raw price parsed exactly, with a status for unusable ones."""
    return P.parsed_prices(FlatCatalog.read(spark, data_dir).normalized)


def product_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows breaking a rule, with the first rule and the missing fields."""
    return P.product_violations(FlatCatalog.read(spark, data_dir).normalized)


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landing's listed category names: trimmed, distinct, case-sensitive."""
    return V.listed_categories(FlatCatalog.read(spark, data_dir).stats)


def category_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact and trimmed-only matches per listed name of each landing."""
    return V.match_audit(FlatCatalog.read(spark, data_dir).stats)


def run_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish decision per flattened landing with its first error and a summary."""
    return FlatCatalog.read(spark, data_dir).verdicts.select(
        "run_id", "landed_at", "valid", "error", "error_position", "error_category",
        "product_count", "category_count")


def category_price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, min, max price and product count per valid landing and category."""
    return FlatCatalog.read(spark, data_dir).metrics.select(
        "run_id", "landed_at", "category", "avg_price", "min_price", "max_price", "product_count")


# ---------------------------------------------------------------- JSON landings

def payload_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structural verdict per landed JSON body."""
    return PayloadCatalog.read(spark, data_dir).checks.select(
        "run_id", "fetched_at", "verdict", "bad_position", "element_count")


def payload_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered product rows of each landed JSON array body."""
    return PayloadCatalog.read(spark, data_dir).products


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish decision per landed JSON body, structural failures included."""
    return PayloadCatalog.read(spark, data_dir).verdicts.select(
        "run_id", F.col("landed_at").alias("fetched_at"), "valid", "error", "error_position",
        "error_category", "product_count", "category_count")


def payload_price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category price metrics of every valid landed JSON body."""
    return PayloadCatalog.read(spark, data_dir).metrics.select(
        "run_id", F.col("landed_at").alias("fetched_at"), "category",
        "avg_price", "min_price", "max_price", "product_count")


def payload_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body size statistics per endpoint, to plan parallelism and spot truncation."""
    cat = PayloadCatalog.read(spark, data_dir)
    sized = PL.distinct_landings(cat.payloads).select(
        "run_id", "fetched_at", "source_endpoint", F.octet_length("body").alias("bytes"))
    joined = sized.join(cat.checks.select("run_id", "fetched_at", "element_count", "verdict"), ["run_id", "fetched_at"])
    return joined.groupBy("source_endpoint").agg(
        F.count(F.lit(1)).alias("landings"),
        F.avg("bytes").alias("bytes_avg"),
        F.max("bytes").cast("bigint").alias("bytes_max"),
        F.avg("element_count").alias("elements_avg"),
        F.count_if(F.col("verdict") == PL.MALFORMED).alias("unparsable"),
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level keys and value types of object elements per source endpoint."""
    cat = PayloadCatalog.read(spark, data_dir)
    objects = cat.parsed.where(F.col("elements").isNotNull()).select(
        "source_endpoint", F.explode("elements").alias("el")
    ).select("source_endpoint", F.try_variant_get("el", "$", "map<string,variant>").alias("m")).where(
        F.col("m").isNotNull())
    totals = objects.groupBy("source_endpoint").agg(F.count(F.lit(1)).alias("total"))
    from pricepulse.functions.json_values import json_type
    keys = objects.select("source_endpoint", F.explode("m").alias("field", "value")).groupBy(
        "source_endpoint", "field", json_type(F.col("value")).alias("json_type")
    ).agg(F.count(F.lit(1)).alias("elements"))
    return keys.join(totals, "source_endpoint").select(
        "source_endpoint", "field", "json_type", "elements", (F.col("elements") / F.col("total")).alias("share"))


# ---------------------------------------------------------------- both landing kinds

def _rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["run_id", "landed_at", "error", "error_position", "error_category"]
    flat = FlatCatalog.read(spark, data_dir).verdicts.where(~F.col("valid")).select(
        *cols, F.lit("products").alias("kind"))
    bodies = PayloadCatalog.read(spark, data_dir).verdicts.where(~F.col("valid")).select(
        *cols, F.lit("payload").alias("kind"))
    runs = _runs(spark, data_dir, ("run_id", "logical_date", "source_id"))
    return flat.unionByName(bodies).join(runs, "run_id", "left").select(
        "run_id", "kind", "landed_at", "logical_date", "error", "error_position", "error_category", "source_id")


def rejected_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flattened or JSON landing the publish job rejects, with its first error."""
    return _rejected(spark, data_dir).drop("source_id")


def validation_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landings per metric date and error code."""
    return _rejected(spark, data_dir).groupBy("logical_date", "error").agg(
        F.count(F.lit(1)).alias("landings"), F.count_distinct("source_id").alias("sources"))


# ---------------------------------------------------------------- fetch runs and attempts


# ---------------------------------------------------------------- published tables

def category_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last published date of each category and how many dates."""
    return H.category_lifetime(_history(spark, data_dir))


def history_publish_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys published more than once, to spot reruns."""
    return H.publish_counts(_history(spark, data_dir))


def category_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing mean of each category's published mean price."""
    return H.price_trend(_history(spark, data_dir))


def weekly_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily category metrics rolled up to Monday-based weeks."""
    return H.weekly_rollup(_history(spark, data_dir))


def top_categories_by_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` categories with most products on each published date."""
    return H.top_categories(_history(spark, data_dir), k)


def snapshot_as_of(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """The snapshot as it stood at ``as_of``, rebuilt from history."""
    return H.snapshot_from_history(_history(spark, data_dir), as_of)


def snapshot_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot keys stored more than once."""
    return H.duplicate_keys(_snapshot(spark, data_dir))


def snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report view: every snapshot row, newest date first, then category."""
    return H.report(_snapshot(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored snapshot rows breaking the table's rules."""
    return H.constraint_violations(_snapshot(spark, data_dir))


def snapshot_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot row traced to the run and source that published it."""
    sources = read_table(spark, data_dir, "feed_sources", ["source_id", "source_code"])
    return H.snapshot_lineage(_snapshot(spark, data_dir), _runs(spark, data_dir), sources)


def snapshot_history_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot keys that differ from, or lack, their newest history row."""
    return H.snapshot_history_drift(_snapshot(spark, data_dir), _history(spark, data_dir))


def stale_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows left from an older run because a rerun dropped the category."""
    return H.stale_rows(_snapshot(spark, data_dir), _history(spark, data_dir))


# ---------------------------------------------------------------- all sources together
