"""Incremental publish: landings are validated and published as they arrive.

Both jobs read landed files with Structured Streaming and publish each
micro-batch with ``plans.publish.publish`` from ``foreachBatch``; the stream's
checkpoint makes a restart resume after the last committed batch.

A landing log in the warehouse (``taken_landings/``) records every landing the
stream has taken, with the epoch that first took it.  A landing that shows
up again in a later batch (a shipped copy) is skipped, so it appends no
history and changes no metric.  A batch replayed after a crash re-runs its
own landings: those that are already published change nothing.

JSON bodies are complete on arrival.  Flattened rows of one landing may be
split over several files; rows wait in a per-epoch pending table until a
row of a later landing has been seen (files arrive in landing-time order),
and ``drain_pending_products`` publishes what is left when the input ends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricepulse.operators.products import LANDING
from pricepulse.plans.catalog import PRODUCT_COLUMNS, FlatCatalog, PayloadCatalog
from pricepulse.plans.publish import landing_publish_id, publish, stamp_metrics
from pricepulse.plans.warehouse import Warehouse
from pricepulse.session import materialize, table_exists
from pricepulse.sources.tables import FEED_PAYLOADS, FEED_PRODUCTS

STREAM_TOKEN = "stream"

LANDING_LOG = T.StructType([
    T.StructField("publish_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("epoch", T.LongType()),
])


def _log_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/taken_landings"


def _landing_log(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    path = _log_path(warehouse)
    if not table_exists(spark, path):
        return spark.createDataFrame([], LANDING_LOG)
    return spark.read.schema(LANDING_LOG).parquet(path)


def _claim_landings(spark: SparkSession, warehouse: Warehouse, landings: DataFrame, kind: str,
                    epoch_id: int) -> DataFrame:
    """Landings of this batch that no earlier batch took; logs the new ones.

    ``landings`` has ``run_id, landed_at``.  Returns those to publish now.
    """
    ids = landings.select(*LANDING).distinct().withColumn("publish_id", landing_publish_id(STREAM_TOKEN, kind))
    log = _landing_log(spark, warehouse).where(F.col("kind") == kind)
    earlier = log.where(F.col("epoch") < epoch_id).select("publish_id")
    mine = materialize(ids.join(earlier, "publish_id", "left_anti"), "claimed-landings")  # read again by each later step
    new = mine.join(log.select("publish_id"), "publish_id", "left_anti")
    new.select("publish_id", F.lit(kind).alias("kind"), *LANDING, F.lit(epoch_id).cast("long").alias("epoch")) \
        .write.mode("append").parquet(_log_path(warehouse))
    return mine.select(*LANDING)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def publish_payload_batch(spark: SparkSession, warehouse: Warehouse, batch: DataFrame, runs: DataFrame,
                          epoch_id: int, publish_time=None) -> None:
    """Validate and publish the JSON bodies of one micro-batch."""
    publish_time = publish_time or _now()
    claimed = _claim_landings(spark, warehouse, batch.withColumnRenamed("fetched_at", "landed_at"),
                              "payload", epoch_id)
    bodies = batch.join(claimed.withColumnRenamed("landed_at", "fetched_at"), ["run_id", "fetched_at"], "left_semi")
    catalog = PayloadCatalog(bodies)
    stamped = stamp_metrics(catalog.metrics, runs, None, publish_time)
    publish(spark, warehouse, stamped, catalog.verdicts, publish_time, "payload", token=STREAM_TOKEN)


def start_payload_refresh(spark: SparkSession, landing_dir: str, warehouse: Warehouse, runs: DataFrame,
                          checkpoint_dir: str, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Publish landed JSON bodies (Parquet files in ``landing_dir``) as they arrive."""
    warehouse.ensure_tables(spark)
    stream = (spark.readStream.schema(FEED_PAYLOADS).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(landing_dir))
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, epoch_id: publish_payload_batch(spark, warehouse, batch, runs, epoch_id))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _pending_path(warehouse: Warehouse, epoch_id: int) -> str:
    return f"{warehouse.root}/pending_products/epoch={epoch_id}"


def _read_pending(spark: SparkSession, warehouse: Warehouse, epoch_id: int) -> DataFrame:
    """Rows left waiting by the batch before ``epoch_id`` (empty for the first)."""
    path = _pending_path(warehouse, epoch_id - 1)
    if not table_exists(spark, path):
        return spark.createDataFrame([], FEED_PRODUCTS)
    return spark.read.schema(FEED_PRODUCTS).parquet(path)


def _publish_products(spark, warehouse, rows, runs, endpoints, publish_time) -> None:
    catalog = FlatCatalog(rows.select(*PRODUCT_COLUMNS))
    stamped = stamp_metrics(catalog.metrics, runs, endpoints, publish_time)
    publish(spark, warehouse, stamped, catalog.verdicts, publish_time, "products", token=STREAM_TOKEN)


def publish_product_batch(spark: SparkSession, warehouse: Warehouse, batch: DataFrame, runs: DataFrame,
                          endpoints: DataFrame, epoch_id: int, publish_time=None) -> None:
    """Publish the landings of one micro-batch that are complete.

    A landing is complete once a row with a later ``landed_at`` has arrived;
    the others are written to this epoch's pending table for the next batch.
    """
    publish_time = publish_time or _now()
    rows = _read_pending(spark, warehouse, epoch_id).unionByName(batch)
    log = _landing_log(spark, warehouse).where((F.col("kind") == "products") & (F.col("epoch") < epoch_id))
    landings = rows.select(*LANDING).distinct().withColumn("publish_id", landing_publish_id(STREAM_TOKEN, "products"))
    # One small row per landing, so that the product rows are read only to keep or to publish them.
    landings = materialize(landings.join(log.select("publish_id"), "publish_id", "left_anti").select(*LANDING), "open-landings")
    newest = landings.agg(F.max("landed_at")).first()[0]
    waiting = rows.join(landings.where(F.col("landed_at") >= F.lit(newest)), LANDING, "left_semi")
    waiting.distinct().write.mode("append").parquet(_pending_path(warehouse, epoch_id))
    if newest is None:
        return
    claimed = _claim_landings(spark, warehouse, landings.where(F.col("landed_at") < F.lit(newest)), "products", epoch_id)
    _publish_products(spark, warehouse, rows.join(claimed, LANDING, "left_semi"), runs, endpoints, publish_time)


def start_product_refresh(spark: SparkSession, landing_dir: str, warehouse: Warehouse, runs: DataFrame,
                          endpoints: DataFrame, checkpoint_dir: str, files_per_batch: int = 1,
                          available_now: bool = True) -> StreamingQuery:
    """Publish flattened landings (Parquet files in ``landing_dir``) as they complete."""
    warehouse.ensure_tables(spark)
    stream = (spark.readStream.schema(FEED_PRODUCTS).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(landing_dir))
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, epoch_id: publish_product_batch(spark, warehouse, batch, runs, endpoints, epoch_id))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def drain_pending_products(spark: SparkSession, warehouse: Warehouse, runs: DataFrame, endpoints: DataFrame,
                           publish_time=None) -> None:
    """Publish the rows still pending after the last batch, once input has ended.

    Rows of the newest pending epoch are published as one more batch.  After a
    stop, a further call publishes the same landings and appends none twice.
    """
    publish_time = publish_time or _now()
    schema = T.StructType(FEED_PRODUCTS.fields + [T.StructField("epoch", T.LongType())])
    if not table_exists(spark, _pending_path(warehouse, 0)):
        return
    pending = spark.read.schema(schema).parquet(f"{warehouse.root}/pending_products")
    last = pending.agg(F.max("epoch")).first()[0]
    if last is None:
        return
    rows = pending.where(F.col("epoch") == last).drop("epoch")
    log = _landing_log(spark, warehouse).where((F.col("kind") == "products") & (F.col("epoch") <= last))
    rows = rows.withColumn("publish_id", landing_publish_id(STREAM_TOKEN, "products")) \
        .join(log.select("publish_id"), "publish_id", "left_anti").drop("publish_id")
    claimed = _claim_landings(spark, warehouse, rows, "products", last + 1)
    _publish_products(spark, warehouse, rows.join(claimed, LANDING, "left_semi"), runs, endpoints, publish_time)
