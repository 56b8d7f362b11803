"""Find each query's nearest vectors by largest inner product.

All vectors are dealt to the leaves of a tree that a sample has grown.  A query
visits the leaves that a best-bin-first traversal opens first.  How many is
measured: some queries are answered over all vectors, and leaves are added
until those answers would have been found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepulse.llm.centre_tree import Tree, grow
from pricepulse.session import materialize

SAMPLE_ROWS = 20_000  # vectors that the tree is grown on at most
LEAF_ROWS = 2000  # vectors in a leaf that are aimed at; large tables have more
MEASURED_QUERIES = 200  # queries answered over all vectors
RECALL = 0.95  # share of their nearest vectors that the visited leaves must hold
CELL_VALUES = 4_000_000  # numbers that one task compares at a time, on each side
FOUND = "array<struct<away: double, vec_id: long>>"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that take part.

    Left out are rows without an id and vectors that are null, zero, hold a null
    or non-finite component, or have another length than most.
    """
    x = F.col("vector")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    rows = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    rows = rows.where(x.isNotNull() & finite & F.exists(x, lambda v: v != 0))
    sizes = rows.groupBy(F.size(x).alias("size")).count().orderBy(F.desc("count"), "size").head(1)
    return rows.where(F.size(x) == (sizes[0]["size"] if sizes else 0))


def distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Equal vectors as one row: ``vector``, their smallest ids ``ids``, at most k, and the first, ``key``.

    More copies than that can't be among any query's k nearest.
    """
    order = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = rows.distinct().withColumn("_order", order).where(F.col("_order") <= k)
    found = few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    return found.select(F.col("ids")[0].alias("key"), "vector", "ids")


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, one per row, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(query: np.ndarray, vectors: np.ndarray, rough: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose ``rough`` product reaches ``least``, and their exact products."""
    near = np.flatnonzero(rough >= least)
    return near, (vectors[near] * query).sum(axis=1)


def found_in(queries: np.ndarray, vectors: np.ndarray, ids: pa.ListArray, k: int) -> pa.ListArray:
    """For each query, its k nearest ids, nearest first; ``away`` is the negative product.

    A matrix product finds the candidates.  Their own products are then summed in
    one order, so equal vectors have equal ones.  Only queries with ties at the
    end, or copies among their candidates, are looked at one by one.
    """
    bounds, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
    sizes, width, found = np.diff(bounds), min(k, len(vectors)), []
    for begin in range(0, len(queries), 256):
        part = queries[begin:begin + 256]
        rough = part @ vectors.T
        near = np.argpartition(rough, len(vectors) - width, axis=1)[:, len(vectors) - width:]
        least = np.take_along_axis(rough, near, 1).min(axis=1) - 1e-9 * np.abs(rough).max(axis=1)
        away, vec_id = -(vectors[near] * part[:, None]).sum(axis=2), flat[bounds[near]]
        order = np.lexsort((vec_id, away), axis=1)
        rows = list(zip(np.take_along_axis(away, order, 1), np.take_along_axis(vec_id, order, 1)))
        several = ((rough >= least[:, None]).sum(axis=1) > width) | (sizes[near] > 1).any(axis=1)
        for i in np.flatnonzero(several):
            at, product = nearest(part[i], vectors, rough[i], least[i])
            of = np.repeat(np.arange(len(at)), sizes[at])
            copy = np.arange(len(of)) - np.repeat(np.cumsum(sizes[at]) - sizes[at], sizes[at])
            away, vec_id = -product[of], flat[bounds[at][of] + copy]
            order = np.lexsort((vec_id, away))[:k]
            rows[i] = away[order], vec_id[order]
        found += rows
    ends = np.cumsum([0, *(len(a) for a, _ in found)])
    away, vec_id = (pa.array(np.concatenate(column)) for column in zip(*found))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([away, vec_id], ["away", "vec_id"]))


def _merged(found: str, k: int) -> Column:
    """The k nearest of several answers."""
    return F.slice(F.sort_array(F.flatten(F.collect_list(found))), 1, k)


def plant(distinct: DataFrame, sample_rows: int = SAMPLE_ROWS, leaf_rows: int = LEAF_ROWS) -> Tree:
    """A tree grown on at most ``sample_rows`` of the vectors, always the same ones."""
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v.cast("double")))
    rows, longest = distinct.agg(F.count(F.lit(1)), F.max(size)).first()
    sample = as_matrix(distinct.orderBy(F.xxhash64("key"), "key").limit(sample_rows).select("vector").toArrow()["vector"])
    return grow(sample, longest, max(8, leaf_rows * len(sample) // rows))


def in_leaves(distinct: DataFrame, tree: Tree) -> DataFrame:
    """Distinct vectors with the ``leaf`` each belongs to."""
    schema = T.StructType([*distinct.schema, T.StructField("leaf", T.IntegerType())])

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            if batch.num_rows:
                leaf = tree.leaves_of(as_matrix(batch.column("vector")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int32())], schema.names)

    return distinct.mapInArrow(run, schema)


def calibrate(dealt: DataFrame, queries: DataFrame, tree: Tree, k: int, recall: float = RECALL) -> int:
    """The number of leaves to visit, from some queries' nearest vectors over the whole table."""
    some = queries.orderBy(F.xxhash64("key", F.lit(1)), "key").limit(MEASURED_QUERIES).select("vector").toArrow()
    if not len(some):
        return 1
    asked = as_matrix(some["vector"])

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            if batch.num_rows:
                leaf = pa.ListArray.from_arrays(pa.array(range(batch.num_rows + 1), pa.int32()),
                                                batch.column("leaf").cast(pa.int64()))
                found = found_in(asked, as_matrix(batch.column("vector")), leaf, k)
                yield pa.RecordBatch.from_arrays([pa.array(range(len(asked)), pa.int32()), found], ["query", "found"])

    truth = dealt.select("vector", "leaf").mapInArrow(run, f"query int, found {FOUND}").groupBy("query").agg(
        _merged("found", k).alias("found")).collect()
    order = tree.visits(asked, tree.leaves)
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(tree.leaves, dtype=order.dtype)[None, :], axis=1)
    needed = np.sort(np.concatenate([place[r["query"], [f["vec_id"] for f in r["found"]]] for r in truth]))
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)]) + 1


def route(queries: DataFrame, tree: Tree, leaves: int) -> DataFrame:
    """Query vectors with the ``leaves`` that each visits."""
    schema = T.StructType([*queries.schema, T.StructField("leaves", T.ArrayType(T.IntegerType()))])

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            if batch.num_rows:
                visits = tree.visits(as_matrix(batch.column("vector")), leaves)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(visits), pa.list_(pa.int32()))], schema.names)

    return queries.mapInArrow(run, schema)


def search_leaves(dealt: DataFrame, routed: DataFrame, k: int, cell_rows: int) -> DataFrame:
    """Each query vector's k nearest ids in the leaves it visits: ``key, found``.

    A leaf with many vectors or queries is cut into parts that are compared by
    different tasks, each with at most about ``cell_rows`` rows on both sides.
    """
    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / cell_rows).cast("int").alias(name))

    visits = routed.select("key", "vector", F.explode("leaves").alias("leaf"))
    cells = F.broadcast(materialize(  # one row per leaf of the tree
        parts(dealt, "blocks").join(parts(visits.select("leaf"), "shifts"), "leaf"), "leaf-parts"))
    CELL = ["leaf", "block", "shift"]
    share = lambda n: F.pmod(F.xxhash64("key"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    there = dealt.join(cells, "leaf").select("leaf", share("blocks").alias("block"), every("shifts").alias("shift"), "vector", "ids")
    asked = visits.join(cells, "leaf").select("leaf", every("blocks").alias("block"), share("shifts").alias("shift"), "key", "vector")

    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            kind = pa.list_(pa.struct([("away", pa.float64()), ("vec_id", pa.int64())]))
            return pa.table({"key": pa.array([], pa.int64()), "found": pa.array([], kind)})
        ids = pa.concat_arrays(vectors["ids"].chunks)
        return pa.table({"key": queries["key"], "found": found_in(as_matrix(queries["vector"]), as_matrix(vectors["vector"]), ids, k)})

    compared = asked.groupBy(*CELL).cogroup(there.groupBy(*CELL)).applyInArrow(compare, f"key long, found {FOUND}")
    return compared.groupBy("key").agg(_merged("found", k).alias("found"))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The k nearest rows of each query: ``query_id, rank, vec_id, score``, the nearest with rank 1.

    ``vectors`` has ``vec_id`` and ``embedding``; rows where ``is_query`` holds
    ask, and all others answer.  The score is the inner product in double
    precision, and ties go to the smaller ``vec_id``.  A few near rows may be
    missed; about the share ``recall`` is found.  With fewer than k other rows,
    all are returned.

    Rows without an id take no part, nor do vectors that are null, zero, hold a
    null or non-finite component, or have another length than most.  Repeated
    rows count once.  Other columns are not read; an empty table gives no rows.
    """
    rows = materialize(usable(vectors), "usable-vectors")
    distinct = materialize(distinct_vectors(rows, k + 1), "distinct-vectors")
    if distinct.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    asking = materialize(rows.where(is_query).distinct().join(distinct.select("key", "vector"), "vector"), "queries")
    queries = asking.select("key", "vector").distinct()
    tree = plant(distinct)
    dealt = materialize(in_leaves(distinct, tree), "vectors-in-leaves")
    leaves = calibrate(dealt, queries, tree, k + 1, recall)
    routed = materialize(route(queries, tree, leaves), "routed-queries")
    width = len(distinct.select("vector").first()[0])
    found = search_leaves(dealt, routed, k + 1, max(1, CELL_VALUES // width))
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    return asking.select(F.col("vec_id").alias("query_id"), "key").join(found, "key").select(
        "query_id", F.posexplode(others).alias("at", "near")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "near.vec_id", (-F.col("near.away")).alias("score"))
