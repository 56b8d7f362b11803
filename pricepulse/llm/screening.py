"""Tell most rows that a join would drop, by binary fuse filters of the other side's keys."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepulse.llm import fuse_filter

KEYS_PER_FILTER = 500_000
SHIPPED_KEYS = 20_000_000  # keys whose filters are small enough to go along with every task


def in_buckets(rows: DataFrame, buckets: int) -> DataFrame:
    """Rows with the ``bucket`` of their ``key``."""
    return rows.withColumn("bucket", F.pmod("key", F.lit(buckets)).cast("int"))


def build_filters(rows: DataFrame) -> DataFrame:
    """The filters of all keys, one per bucket: (bucket, filter)."""
    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        keys = pdf["key"].to_numpy(np.int64).view(np.uint64)
        return pd.DataFrame({"bucket": pdf["bucket"].iloc[:1], "filter": [fuse_filter.build(keys)]})

    return rows.select("bucket", "key").groupBy("bucket").applyInPandas(build, "bucket int, filter binary")


def may_be_in(key: Column, keys: DataFrame) -> Column:
    """Whether the long ``key`` may be one of the column ``key`` of ``keys``; always true if these are very many."""
    many = keys.count()
    if many > SHIPPED_KEYS:
        return F.lit(True)
    buckets = max(1, -(-many // KEYS_PER_FILTER))
    filters = {r["bucket"]: r["filter"] for r in build_filters(in_buckets(keys, buckets)).collect()}

    @F.pandas_udf("boolean")
    def passes(column: pd.Series) -> pd.Series:
        values = column.to_numpy(np.int64)
        found = np.zeros(len(values), bool)
        for bucket, blob in filters.items():
            mine = values % buckets == bucket
            found[mine] = fuse_filter.contains(blob, values[mine].view(np.uint64))
        return pd.Series(found)

    return passes(key)
