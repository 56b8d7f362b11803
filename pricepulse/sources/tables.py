"""Typed access to the catalog job's Parquet tables.

Every reader selects the columns it needs so that the Parquet scan reads
only those (``ReadSchema`` in the plan) and filters are pushed to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SOURCES = T.StructType([
    T.StructField("source_id", T.LongType()),
    T.StructField("source_code", T.StringType()),
    T.StructField("shop_name", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("feed_format", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("schedule_local", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

FETCH_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("run_type", T.StringType()),
    T.StructField("logical_date", T.DateType()),
    T.StructField("data_interval_start", T.TimestampType()),
    T.StructField("triggered_at", T.TimestampType()),
])

FETCH_ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("try_number", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("elapsed_ms", T.LongType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("response_bytes", T.LongType()),
])

FEED_PAYLOADS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("source_endpoint", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FEED_PRODUCTS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price_raw", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("category_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

_METRICS = [
    T.StructField("metric_date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("avg_price", T.DecimalType(12, 2)),
    T.StructField("min_price", T.DecimalType(12, 2)),
    T.StructField("max_price", T.DecimalType(12, 2)),
    T.StructField("product_count", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("source_endpoint", T.StringType()),
]

PRICE_HISTORY = T.StructType(
    [T.StructField("history_id", T.LongType())]
    + _METRICS
    + [T.StructField("inserted_at", T.TimestampNTZType()), T.StructField("publish_id", T.StringType())]
)

PRICE_SNAPSHOT = T.StructType(
    _METRICS + [T.StructField("updated_at", T.TimestampNTZType()), T.StructField("created_at", T.TimestampNTZType())]
)

FEED_RESPONSES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("try_number", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("elapsed_ms", T.LongType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "feed_sources": FEED_SOURCES,
    "fetch_runs": FETCH_RUNS,
    "fetch_attempts": FETCH_ATTEMPTS,
    "feed_payloads": FEED_PAYLOADS,
    "feed_products": FEED_PRODUCTS,
    "price_history": PRICE_HISTORY,
    "price_snapshot": PRICE_SNAPSHOT,
    "feed_responses": FEED_RESPONSES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema.

    The schema is given, not inferred, so a job never depends on sampling and
    a missing column fails at once.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
