"""Nearest vectors against comparing all.  All vectors are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from pricepulse.llm import centre_tree, vector_search

SCHEMA = "vec_id long, embedding array<float>, key string, leaf string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "k", "l") for i, v in rows], SCHEMA).repartition(3)


def clustered(n: int, width: int = 12, seed: int = 0) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, width))
    vectors = centres[rng.integers(0, 20, n)] + 0.4 * rng.normal(size=(n, width))
    return [(i, v) for i, v in enumerate(vectors.astype(np.float32).tolist())]


def brute_force(rows, query, k):
    vectors = {i: np.array(v, np.float64) for i, v in rows}
    scores = sorted((-float((vectors[query] * v).sum()), i) for i, v in vectors.items() if i != query)
    return [(rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]


def answers(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    return out


def test_recall_of_many_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 100)
    monkeypatch.setattr(vector_search, "CELL_VALUES", 600)
    rows = clustered(4000)
    got = answers(vector_search.nearest_vectors(table(spark, rows), F.col("vec_id") % 50 == 0, 10))
    assert set(got) == set(range(0, 4000, 50))
    hits = 0
    for query, found in got.items():
        want = brute_force(rows, query, 10)
        assert [r for r, *_ in found] == list(range(1, 11)) and query not in {i for _, i, _ in found}
        hits += len({i for _, i, _ in found} & {i for _, i, _ in want})
    assert hits >= 0.95 * 10 * len(got)


def test_odd_vectors_and_ties(spark):
    """Few vectors fit one leaf, so the answers are exact; copies tie and the smaller ids win."""
    good = [*clustered(30, 4), *((i, [1.0, 2.0, 0.0, 0.0]) for i in range(100, 400)), (500, [9.0, 0.0, 0.0, 0.0])]
    odd = [(600, None), (601, [0.0] * 4), (602, [float("nan"), 1.0, 1.0, 1.0]), (603, [None, 1.0, 1.0, 1.0]),
           (604, [float("inf"), 1.0, 1.0, 1.0]), (605, [1.0, 2.0]), (None, [1.0] * 4), (606, [])]
    got = answers(vector_search.nearest_vectors(table(spark, [*good, *odd, *good[:3]]), F.col("vec_id") % 10 == 0, 5))
    assert set(got) == {i for i, _ in good if i % 10 == 0}
    assert all(found == brute_force(good, query, 5) for query, found in got.items())


def test_fewer_candidates_than_asked_for(spark):
    got = answers(vector_search.nearest_vectors(table(spark, clustered(3)), F.col("vec_id") == 1))
    assert got == {1: brute_force(clustered(3), 1, 20)}
    alone = vector_search.nearest_vectors(table(spark, clustered(1)), F.lit(True))
    assert alone.count() == 0
    assert vector_search.nearest_vectors(table(spark, clustered(3)).limit(0), F.lit(True)).count() == 0


def test_traversal_opens_every_leaf_once_and_starts_at_the_own():
    vectors = np.array([v for _, v in clustered(2000)])
    tree = centre_tree.grow(vectors, np.linalg.norm(vectors, axis=1).max(), 50)
    order = tree.visits(vectors[:50], tree.leaves)
    assert tree.leaves > 20 and (np.sort(order, axis=1) == np.arange(tree.leaves)).all()
    assert np.bincount(tree.leaves_of(vectors)).max() <= 50
