"""Shard documents by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepulse.llm.numbering import with_group_index
from pricepulse.session import materialize


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key`` among ``shards``, without a table of ring positions.

    A key starts in shard 0 and jumps to ever higher shards; the shard it is in
    when the next jump leaves the range is its own.  Each jump is drawn from a
    hash of the key and the shard it leaves, so one more shard only moves the
    keys whose next jump lands exactly in it: a share of 1 / (shards + 1).
    """
    def jump(state: Column, _: Column) -> Column:
        at = state["next"]
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(float(1 << 53))
        moved = F.struct(at.alias("shard"), F.floor((at + 1) / draw).cast("long").alias("next"))
        return F.when(at < shards, moved).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(shards))
    return F.aggregate(steps, start, jump, lambda state: state["shard"].cast("int"))


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document with its shard and its place (``slot``) in it.

    ``doc_id`` and the number of shards alone decide the shard; ``grown_shard``
    is the shard after one more has been appended.  A document without an id is
    placed by its text's checksum.  A null text has no bytes and checksum 0;
    ``size`` is the text's UTF-8 length plus 1.  Rows that repeat an id share
    its shard and have slots of their own.  Other columns of ``docs`` are not
    read; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    key = F.coalesce(F.col("doc_id"), F.col("text_crc32"))
    placed = rows.select("*", F.lit("key").alias("law"), jump_shard(key, shards).alias("shard"),
                         jump_shard(key, shards + 1).alias("grown_shard"))
    numbered = with_group_index(materialize(placed, "shards"), "shard", ["doc_id", "text_crc32", "size"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, path: str, shards: int = 8) -> None:
    """Write ``docs`` as one folder per shard (``shard=0``, ``shard=1``, ...).

    If ``docs`` has a column ``shard``, it is kept and the folders are named ``_shard=0`` and so on.
    """
    name = "shard"
    while name in docs.columns:
        name = f"_{name}"
    key = F.coalesce(F.col("doc_id"), F.crc32(F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")))
    docs.withColumn(name, jump_shard(key, shards)).write.partitionBy(name).parquet(path)
