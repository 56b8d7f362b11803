"""Streams resume from their checkpoint and never count a landing twice.

All landed rows are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pricepulse.sources.tables import FETCH_ATTEMPTS
from pricepulse.streaming.fetch_monitor import STATE_PARTITIONS, read_hourly_failures, start_hourly_failure_monitor
from tests.builders import products

H = dt.datetime(2026, 6, 2, 9, 0, 0)


def attempt(i, minute, status):
    return (i, f"run-{i}", 1, H + dt.timedelta(minutes=minute), 10, status, None if status == 200 else "e", 1)


def test_monitor_counts_late_and_repeated_rows_once_across_restarts(spark, scratch_dir):
    log, out, ckpt = f"{scratch_dir}/log", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    first = [attempt(1, 5, 200), attempt(2, 10, 500), attempt(3, 70, None)]
    spark.createDataFrame(first, FETCH_ATTEMPTS).coalesce(1).write.parquet(f"{log}/a")
    start_hourly_failure_monitor(spark, log, out, ckpt).awaitTermination()
    # A copy of attempt 2, and attempt 4 arriving late for the first hour.
    later = [attempt(2, 10, 500), attempt(4, 20, 0)]
    spark.createDataFrame(later, FETCH_ATTEMPTS).coalesce(1).write.parquet(f"{log}/b")
    start_hourly_failure_monitor(spark, log, out, ckpt).awaitTermination()
    got = {r["window_start"]: (r["attempts"], r["failures"]) for r in read_hourly_failures(spark, out).collect()}
    assert got == {H: (3, 2), H + dt.timedelta(hours=1): (1, 1)}


def test_monitor_keeps_few_state_partitions_and_leaves_the_session_as_it_was(spark, scratch_dir):
    """Each partition opens and commits its state in every micro-batch, so there are few of them."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        spark.createDataFrame([attempt(1, 5, 200)], FETCH_ATTEMPTS).write.parquet(f"{scratch_dir}/log/a")
        start_hourly_failure_monitor(spark, f"{scratch_dir}/log", f"{scratch_dir}/out", f"{scratch_dir}/ckpt").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for operator in (0, 1):
        assert len([d for d in os.listdir(f"{scratch_dir}/ckpt/state/{operator}") if d.isdigit()]) == STATE_PARTITIONS


def body(*items):
    return "[" + ",".join(
        f'{{"id": {i}, "title": "t{i}", "price": {p}, "category": "{c}"}}' for i, p, c in items) + "]"
