"""Shared building blocks over flattened catalog landings.

``FlatCatalog`` wires the operators once so that each query is a short,
readable composition.  Nothing here is computed until a query runs an action;
Spark reuses identical exchanges between branches of one plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepulse.functions.text import is_missing
from pricepulse.operators import metrics, products, validation
from pricepulse.session import materialize
from pricepulse.sources import payloads
from pricepulse.sources.tables import read_table

PRODUCT_COLUMNS = ["run_id", "position", "product_id", "title", "price_raw",
                   "category", "category_type", "landed_at"]


class FlatCatalog:
    """Cleaned, normalized flattened landings and their verdicts."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> "FlatCatalog":
        return cls(read_table(spark, data_dir, "feed_products", columns or PRODUCT_COLUMNS))

    @cached_property
    def clean(self) -> DataFrame:
        """Landed rows without copies.  Only whether a title is there matters, so its text is not shuffled."""
        rows = self.rows
        if "title" in rows.columns:
            rows = rows.withColumn("title", F.when(~is_missing("title"), F.lit("present")))
        return products.clean_landed_rows(rows)

    @cached_property
    def normalized(self) -> DataFrame:
        return products.normalize_flat_products(self.clean)

    @cached_property
    def stats(self) -> DataFrame:
        """Per (landing, name) aggregate, written once to the shared work
        folder: verdicts, metrics and audits all read it, and it is small
        (landings x categories) next to the product rows."""
        return materialize(validation.category_stats(self.normalized), "landing-category-stats")

    @cached_property
    def verdicts(self) -> DataFrame:
        return validation.validate_landings(self.stats)

    @cached_property
    def metrics(self) -> DataFrame:
        return metrics.landing_category_metrics(self.stats, self.verdicts)

    @cached_property
    def matched(self) -> DataFrame:
        return metrics.matched_products(self.normalized, self.verdicts)


class PayloadCatalog:
    """Distinct landed JSON bodies, their structural checks and product rows."""

    def __init__(self, payloads: DataFrame):
        self.payloads = payloads

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "PayloadCatalog":
        return cls(read_table(spark, data_dir, "feed_payloads"))

    @cached_property
    def parsed(self) -> DataFrame:
        return payloads.with_parsed(payloads.distinct_landings(self.payloads))

    @cached_property
    def checks(self) -> DataFrame:
        """Structural verdict per body, written once to the shared work folder."""
        return materialize(payloads.payload_checks(self.parsed), "body-checks")

    @cached_property
    def elements(self) -> DataFrame:
        return payloads.element_rows(self.parsed)

    @cached_property
    def products(self) -> DataFrame:
        return payloads.payload_products(self.elements)

    @cached_property
    def normalized(self) -> DataFrame:
        ok = self.checks.where(F.col("verdict") == F.lit(payloads.OK)).select("run_id", "fetched_at")
        return payloads.normalize_payload_products(self.elements.join(ok, ["run_id", "fetched_at"], "left_semi"))

    @cached_property
    def judged(self) -> DataFrame:
        """Category statistics with the body's endpoint and structural verdict, written once.

        Parsing is the costly step over bodies.  Verdicts and metrics both read this
        small table, in which a body that fails its checks has one row.
        """
        products = payloads.normalize_checked_products(payloads.checked_element_rows(self.parsed))
        return materialize(validation.category_stats(products, "source_endpoint", *payloads.CHECKS), "body-category-stats")

    @cached_property
    def stats(self) -> DataFrame:
        passed = (F.col("verdict") == F.lit(payloads.OK)) & F.col("run_id").isNotNull() & F.col("landed_at").isNotNull()
        return self.judged.where(passed).drop("source_endpoint", *payloads.CHECKS)

    @cached_property
    def _landings(self) -> DataFrame:
        return self.judged.select("run_id", "landed_at", "source_endpoint", *payloads.CHECKS).distinct()

    @cached_property
    def verdicts(self) -> DataFrame:
        """Publish decision per body: a structural failure, else the product rules.

        Rows are keyed ``(run_id, landed_at)`` like flattened landings, with the
        body's ``source_endpoint`` carried along.
        """
        rules = validation.validate_landings(self.stats)
        structural = F.col("verdict") != F.lit(payloads.OK)
        joined = self._landings.join(rules, ["run_id", "landed_at"], "left")
        return joined.select(
            "run_id", "landed_at", "source_endpoint",
            F.when(structural, F.lit(False)).otherwise(F.col("valid")).alias("valid"),
            F.when(structural, F.col("verdict")).otherwise(F.col("error")).alias("error"),
            F.when(structural, F.col("bad_position")).otherwise(F.col("error_position")).alias("error_position"),
            F.when(structural, F.lit(None).cast("string")).otherwise(F.col("error_category")).alias("error_category"),
            F.when(~structural, F.col("product_count")).alias("product_count"),
            F.when(~structural, F.col("category_count")).alias("category_count"),
        )

    @cached_property
    def metrics(self) -> DataFrame:
        """Metrics per valid body and category, with the body's endpoint."""
        endpoints = self._landings.select("run_id", "landed_at", "source_endpoint")
        return metrics.landing_category_metrics(self.stats, self.verdicts).join(endpoints, ["run_id", "landed_at"])


class AllCatalogs:
    """The landings of flattened and JSON catalogs together; ``kind`` tells them apart."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.flat = FlatCatalog.read(spark, data_dir)
        self.bodies = PayloadCatalog.read(spark, data_dir)
        self.runs = read_table(spark, data_dir, "fetch_runs", ["run_id", "source_id", "logical_date"])

    def _both(self, flat: DataFrame, bodies: DataFrame, *columns: str) -> DataFrame:
        columns = columns or flat.columns
        return flat.select(F.lit("products").alias("kind"), *columns).unionByName(
            bodies.select(F.lit("payload").alias("kind"), *columns))

    @cached_property
    def stats(self) -> DataFrame:
        return self._both(self.flat.stats, self.bodies.stats)

    @cached_property
    def verdicts(self) -> DataFrame:
        return self._both(self.flat.verdicts, self.bodies.verdicts, "run_id", "landed_at", "valid", "error",
                          "error_position", "error_category")

    @cached_property
    def valid_landings(self) -> DataFrame:
        """Valid landings of known runs with their source and date."""
        return self.verdicts.where("valid").select("kind", "run_id", "landed_at").join(self.runs, "run_id")

    @cached_property
    def products(self) -> DataFrame:
        """Product rows with title, category and parsed price; copies of a row count once."""
        flat = products.normalize_flat_products(products.clean_landed_rows(self.flat.rows))
        return self._both(flat, payloads.priced_products(self.bodies.elements), "run_id", "landed_at", "position",
                          "product_id", "title", "category", "category_type", "price_status", "price", "cat_exact")
