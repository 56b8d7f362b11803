"""Connected components of a graph given as links between ids or names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepulse.session import materialize


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of each node at the smallest id around it.

    With ``larger`` its larger neighbours, otherwise the node and its smaller ones.
    """
    if larger:
        links = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = links.groupBy("high").agg(F.min("low").alias("least")).select(
        F.col("high").alias("node"), F.least("high", "least").alias("least"))
    joined = links.join(smallest, links["high"] == smallest["node"])
    if larger:
        moved = joined.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            smallest.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return moved.where("high > low").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(high, low)`` for each linked id ``high`` but the smallest of its component, which is ``low``.

    ``links`` has the columns ``high`` and ``low`` with ``high > low``.  Each
    round turns the graph into flatter stars with the same components, until
    nothing changes: a number of rounds that grows with the logarithm of the
    longest path.  Rounds are written to the shared folder.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    links = materialize(links.distinct(), "links")
    before = state(links)
    while True:
        links = materialize(_star(_star(links, larger=True), larger=False), "links")
        after = state(links)
        if after == before:
            return links
        before = after
