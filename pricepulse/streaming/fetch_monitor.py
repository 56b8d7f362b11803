"""Hourly fetch-attempt and failure counts from the shipped fetch log, as a stream.

The log ships some rows twice and some rows late.  Each attempt id counts
once, in the UTC hour of its ``started_at``, however late it arrives, so the
deduplication state keeps every attempt id (RocksDB-backed at scale; one
small key per HTTP attempt).  No watermark drops late rows.

The aggregate runs in update mode; each micro-batch appends the changed
hour rows with its epoch id, and readers take the newest epoch per hour.
Appending never rewrites earlier output, and a batch replayed after a
restart appends identical rows, so the result is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricepulse.operators.fetch_log import is_failure
from pricepulse.sources.tables import FETCH_ATTEMPTS

STATE_PARTITIONS = 16  # each opens and commits its state in every micro-batch, however few rows arrive

HOURLY = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("attempts", T.LongType()),
    T.StructField("failures", T.LongType()),
    T.StructField("epoch", T.LongType()),
])


def hourly_counts(attempts: DataFrame) -> DataFrame:
    """Distinct attempts and failures per UTC hour (batch or stream)."""
    return (
        attempts.dropDuplicates(["attempt_id"])
        .groupBy(F.window("started_at", "1 hour").start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(is_failure()).alias("failures"))
    )


def start_hourly_failure_monitor(spark: SparkSession, log_dir: str, output_dir: str, checkpoint_dir: str,
                                 files_per_batch: int = 1, available_now: bool = True,
                                 state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Start the monitor over Parquet files landing in ``log_dir``.

    ``state_partitions`` counts from the first start on; a checkpoint keeps its number.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    stream = (spark.readStream.schema(FETCH_ATTEMPTS).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(log_dir))

    def append_changes(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("epoch", F.lit(epoch_id).cast("long")).write.mode("append").parquet(output_dir)

    writer = (hourly_counts(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(append_changes))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", state_partitions)
    try:
        return writer.start()  # the stream keeps a copy of the settings
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def read_hourly_failures(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current counts per hour: the newest epoch's row of each window."""
    rows = spark.read.schema(HOURLY).parquet(output_dir)
    latest = rows.groupBy("window_start").agg(F.max_by(F.struct("attempts", "failures"), "epoch").alias("v"))
    return latest.select(
        "window_start", F.col("v.attempts").alias("attempts"), F.col("v.failures").alias("failures"),
        (F.col("v.failures") / F.col("v.attempts")).alias("failure_rate"))
