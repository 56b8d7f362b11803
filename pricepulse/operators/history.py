"""Analyses of the published tables: price history and the daily snapshot.

History is append-only, one row per publish of a ``(metric_date, category)``
key; the snapshot holds the current row per key.  The "newest row per key"
reduction uses ``max_by`` in a grouped aggregate, which pre-aggregates on the
map side, so a key published many times never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepulse.functions.money import MONEY_LIMIT, money_mean
from pricepulse.operators.validation import CATEGORY_MAX_CHARS

KEY = ["metric_date", "category"]
METRICS = ["avg_price", "min_price", "max_price", "product_count"]
SNAPSHOT_COLUMNS = ["metric_date", "category", "avg_price", "min_price", "max_price", "product_count",
                    "run_id", "source_endpoint", "updated_at", "created_at"]
RUN_ID_MAX_CHARS = 250

# Stored-row rules of the snapshot table, in report order.
NULL_VALUE = "null_value"
CATEGORY_TOO_LONG = "category_too_long"
RUN_ID_TOO_LONG = "run_id_too_long"
MONEY_OUT_OF_RANGE = "money_out_of_range"
NEGATIVE_COUNT = "negative_count"
PRICE_ORDER = "price_order"
DUPLICATE_KEY = "duplicate_key"


def newest_per_key(history: DataFrame, with_first_inserted: bool = False) -> DataFrame:
    """The newest history row of each key: latest ``inserted_at``, then largest id."""
    cols = ["history_id", *METRICS, "run_id", "source_endpoint", "inserted_at", "publish_id"]
    aggs = [F.max_by(F.struct(*cols), F.struct("inserted_at", "history_id")).alias("newest")]
    if with_first_inserted:
        aggs.append(F.min("inserted_at").alias("first_inserted_at"))
    out = history.groupBy(*KEY).agg(*aggs)
    extra = ["first_inserted_at"] if with_first_inserted else []
    return out.select(*KEY, *[F.col(f"newest.{c}").alias(c) for c in cols], *extra)


def snapshot_from_history(history: DataFrame, as_of=None) -> DataFrame:
    """The snapshot that history implies, optionally as it stood at ``as_of``.

    Metrics, run and endpoint from each key's newest row; ``updated_at`` is
    that row's insert time and ``created_at`` the key's first insert time.
    """
    if as_of is not None:
        history = history.where(F.col("inserted_at") <= F.lit(as_of).cast("timestamp_ntz"))
    newest = newest_per_key(history, with_first_inserted=True)
    return newest.select(
        *KEY, *METRICS, "run_id", "source_endpoint",
        F.col("inserted_at").alias("updated_at"),
        F.col("first_inserted_at").alias("created_at"),
    )


def category_lifetime(history: DataFrame) -> DataFrame:
    return history.groupBy("category").agg(
        F.min("metric_date").alias("first_date"),
        F.max("metric_date").alias("last_date"),
        F.count_distinct("metric_date").alias("dates"),
        F.count(F.lit(1)).alias("publishes"),
    )


def publish_counts(history: DataFrame) -> DataFrame:
    """Keys published more than once, with distinct runs and whether values changed."""
    values = F.struct(*METRICS)
    return (
        history.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_distinct(F.struct(F.col("run_id").isNull(), F.col("run_id"))).alias("runs"),
            F.min(values).alias("lo"),
            F.max(values).alias("hi"),
        )
        .where(F.col("total") > 1)
        .select(*KEY, "total", "runs", (F.col("lo") != F.col("hi")).alias("changed"))
    )


def price_trend(history: DataFrame) -> DataFrame:
    """Seven-day trailing mean of each category's published mean price.

    A range window over the day number; one category's keys number one per
    date, so each window partition is bounded by the calendar, not by data.
    """
    newest = newest_per_key(history).select(*KEY, "avg_price")
    day = F.unix_date("metric_date")
    w = Window.partitionBy("category").orderBy(day).rangeBetween(-6, 0)
    return newest.select(
        "category", "metric_date", "avg_price",
        F.avg(F.col("avg_price").cast("double")).over(w).alias("avg_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_present"),
    )


def weekly_rollup(history: DataFrame) -> DataFrame:
    """Daily metrics rolled up to Monday-based weeks, means weighted by count."""
    newest = newest_per_key(history)
    week = F.to_date(F.date_trunc("week", F.col("metric_date")))
    return (
        newest.groupBy("category", week.alias("week_start"))
        .agg(
            F.sum(F.col("avg_price") * F.col("product_count")).alias("weighted"),
            F.sum("product_count").alias("product_count"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            F.count(F.lit(1)).cast("int").alias("days"),
        )
        .select("category", "week_start",
                money_mean("weighted", "product_count").alias("avg_price"),
                "min_price", "max_price", "product_count", "days")
    )


def top_categories(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with most products per date (ties by name).

    ``row_number() <= k`` lets Spark apply the limit per partition before the
    shuffle (window group limit), so only k rows per date and task move.
    """
    newest = newest_per_key(history)
    w = Window.partitionBy("metric_date").orderBy(F.desc("product_count"), F.asc("category"))
    return (
        newest.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("metric_date", F.col("rank").cast("int"), "category", "product_count", "avg_price")
    )


def duplicate_keys(snapshot: DataFrame) -> DataFrame:
    """Snapshot keys stored more than once."""
    return (snapshot.groupBy(*KEY).agg(F.count(F.lit(1)).alias("total"))
            .where(F.col("total") > 1))


def report(snapshot: DataFrame) -> DataFrame:
    """The snapshot report: every row, newest date first, then category."""
    return snapshot.select(
        "metric_date", "category", "avg_price", "min_price", "max_price", "product_count", "run_id", "updated_at",
    ).orderBy(F.desc("metric_date"), F.asc("category"))


def row_rules() -> Column:
    """The table rules that a metric row breaks by itself, in report order.

    Every column but ``run_id`` must have a value.  Audit times that a row does
    not have yet are not looked at.
    """
    filled = [F.col(c).isNull() for c in (*KEY, *METRICS, "source_endpoint")]
    prices = [F.coalesce(F.abs(F.col(c)) >= F.lit(MONEY_LIMIT), F.lit(False)) for c in ("avg_price", "min_price", "max_price")]
    in_order = (F.col("min_price") <= F.col("avg_price")) & (F.col("avg_price") <= F.col("max_price"))
    return F.array_compact(F.array(
        F.when(reduce(or_, filled), F.lit(NULL_VALUE)),
        F.when(F.length("category") > CATEGORY_MAX_CHARS, F.lit(CATEGORY_TOO_LONG)),
        F.when(F.length("run_id") > RUN_ID_MAX_CHARS, F.lit(RUN_ID_TOO_LONG)),
        F.when(reduce(or_, prices), F.lit(MONEY_OUT_OF_RANGE)),
        F.when(F.col("product_count") < 0, F.lit(NEGATIVE_COUNT)),
        F.when(F.coalesce(~in_order, F.lit(False)), F.lit(PRICE_ORDER)),
    ))


def constraint_violations(snapshot: DataFrame) -> DataFrame:
    """One row per stored snapshot row and table rule it breaks."""
    counts = snapshot.where(F.col("metric_date").isNotNull() & F.col("category").isNotNull()) \
        .groupBy(*KEY).agg(F.count(F.lit(1)).alias("key_rows"))
    untimed = F.when(F.col("updated_at").isNull() | F.col("created_at").isNull(), F.lit(NULL_VALUE))
    repeated = F.when(F.col("key_rows") > 1, F.lit(DUPLICATE_KEY))
    rules = F.array_distinct(F.array_compact(F.concat(F.array(untimed), row_rules(), F.array(repeated))))
    return (
        snapshot.join(counts, KEY, "left")
        .select("metric_date", "category", "run_id", "updated_at", F.explode(rules).alias("rule"))
    )


def snapshot_lineage(snapshot: DataFrame, runs: DataFrame, sources: DataFrame) -> DataFrame:
    """Each snapshot row with the run and source that published it."""
    runs_src = runs.select("run_id", "run_type", "logical_date", "source_id").join(
        sources.select("source_id", "source_code"), "source_id", "left")
    return snapshot.select("metric_date", "category", "run_id").join(runs_src, "run_id", "left").select(
        "metric_date", "category", "run_id", "run_type", "logical_date", "source_code",
        F.when(F.col("logical_date").isNotNull(), F.col("logical_date") == F.col("metric_date")).alias("date_matches"),
    )


def snapshot_history_drift(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Snapshot rows that disagree with, or lack, the newest history row of their key,
    and history keys missing from the snapshot."""
    newest = newest_per_key(history).select(
        *KEY, *[F.col(c).alias(f"h_{c}") for c in [*METRICS, "run_id"]], F.lit(True).alias("in_history"))
    snap = snapshot.select(*KEY, *METRICS, "run_id", F.lit(True).alias("in_snapshot"))
    joined = snap.join(newest, KEY, "full_outer")
    differs = F.lit(False)
    for c in [*METRICS, "run_id"]:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"h_{c}"))
    status = (
        F.when(F.col("in_history").isNull(), F.lit("missing_history"))
        .when(F.col("in_snapshot").isNull(), F.lit("missing_snapshot"))
        .when(differs, F.lit("differs"))
    )
    return joined.where(status.isNotNull()).select(
        *KEY, status.alias("status"),
        F.col("avg_price").alias("snapshot_avg_price"), F.col("h_avg_price").alias("history_avg_price"),
        F.col("run_id").alias("snapshot_run_id"), F.col("h_run_id").alias("history_run_id"),
    )


def stale_rows(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Snapshot rows of a date that its latest publish no longer covered.

    A publish is identified by ``publish_id``, or by ``run_id`` for rows
    written before publish ids existed.
    """
    publish = F.when(F.col("publish_id").isNotNull(), F.concat(F.lit("p:"), F.col("publish_id"))) \
        .otherwise(F.concat(F.lit("r:"), F.col("run_id")))
    tagged = history.withColumn("publish_key", publish)
    latest = tagged.groupBy("metric_date").agg(
        F.max_by(F.struct("publish_key", "run_id"), F.struct("inserted_at", "history_id")).alias("latest"))
    latest = latest.select("metric_date", F.col("latest.publish_key").alias("latest_key"),
                           F.col("latest.run_id").alias("latest_run_id"))
    covered = tagged.join(latest, ["metric_date"]).where(
        F.col("publish_key").eqNullSafe(F.col("latest_key"))).select("metric_date", "category").distinct()
    return (
        snapshot.join(latest, "metric_date")
        .join(covered, KEY, "left_anti")
        .select("metric_date", "category", "run_id", "latest_run_id", "updated_at")
    )
