"""Gapless numbering inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 200_000


def with_group_index(df: DataFrame, group: str, order_by: list[str], index: str,
                     rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Add ``index``: 0, 1, 2, ... inside each value of ``group``.

    A group is dealt into blocks by a hash of ``order_by``, so a group with most
    of the rows is numbered by many tasks.  Block sizes (one small row per
    group and block) give each block its first number.  ``df`` is read twice
    and should be a stored table.  Rows that are equal in ``order_by`` are
    numbered in an arbitrary order, still without gaps.
    """
    blocks = max(1, -(-df.count() // rows_per_block))
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order_by), F.lit(blocks)))
    sizes = dealt.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(F.col(group).alias("_group"), F.col("_block").alias("_of"),
                          F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    rank = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order_by))
    numbered = dealt.withColumn("_rank", rank)
    same = numbered[group].eqNullSafe(firsts["_group"]) & (numbered["_block"] == firsts["_of"])
    return (numbered.join(firsts, same)
            .withColumn(index, F.col("_first") + F.col("_rank") - 1)
            .drop("_block", "_rank", "_group", "_of", "_first"))
