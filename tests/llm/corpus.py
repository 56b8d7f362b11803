"""Small document tables for the corpus operators.  All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame

SCHEMA = "doc_id long, text string, lang string, source string, row string, _size string"
VOCABULARY = ["stone", "river", "éclair", "of", "the", "a", "günstig", "mañana", "7", "x\x1cy", "end.", "日本"]


def table(spark, texts: list[tuple]) -> DataFrame:
    """``(doc_id, text)`` rows in two partitions, with further columns whose names clash with internal ones."""
    rows = [(doc_id, text, None, f"host{i % 3}", "r", "s") for i, (doc_id, text) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(2)


def odd_texts(seed: int = 0) -> list[tuple]:
    """Copies, near copies, shared passages, ties, nulls, blanks and one long text."""
    rng = random.Random(seed)

    def words(n: int) -> list[str]:
        return [rng.choice(VOCABULARY) + str(rng.randrange(50)) for _ in range(n)]

    passage, body = words(30), words(60)
    texts = [" ".join(words(40) + passage + words(10)), " ".join(passage + words(5)), " ".join(body),
             "  ".join(body), " ".join(body[:-1] + ["other"]), " ".join(words(8)) + "\n\n", "aa " * 200, "aa " * 150,
             "ab" * 120, "", None, " \t\n", "one", "\n".join([" ".join(passage)] * 3), " ".join(words(3000) + body)]
    rows = [(i + 1, text) for i, text in enumerate(texts)]
    return [*rows, (3, " ".join(body)), (None, " ".join(body)), (None, None), (40, "")]


def by_id(df: DataFrame) -> dict[int, list[tuple]]:
    """The rows of a result without their ``doc_id``, by it."""
    found: dict[int, list[tuple]] = {}
    for row in df.collect():
        found.setdefault(row["doc_id"], []).append(tuple(row)[1:])
    return found
