"""How far the sources of a language differ in the terms they use.

Each term gives a row of counts, one for each source that has it.  Most rows
are short and many are equal, so rows are collapsed and put into a tree in
the order of their sources: terms whose rows begin alike share a path.  The
divergence of two sources is what all terms would give if neither had them,
corrected for the terms that one has, and, from the tree, for those that both
have: a node and an ancestor are corrected once for all terms below.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepulse.session import materialize

MIN_DOCUMENTS = 3  # documents of a language that a term must be in
TOP_TERMS = 200
SCALE = 1_000_000_000
HELD_TERMS = 400_000  # counted in a task before they are sent on

# Terms are runs of letters: a-z after lower-casing, and every byte of a character beyond ASCII.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def difference(p: Column, q: Column) -> Column:
    """(p - q)^2 / q, rounded down."""
    return _div((p - q) * (p - q), q)


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all terms, in billionths and at least 1."""
    return (F.lit(1) + _div((count + 1).cast("decimal(20,0)") * F.lit(SCALE), (total + terms).cast("decimal(20,0)"))).cast("long")


def _groups(docs: DataFrame) -> DataFrame:
    return docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")), "text")


def count_terms(docs: DataFrame) -> DataFrame:
    """Partial counts of each term of a language and source: ``n`` occurrences in ``docs`` documents."""
    def send(held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, documents) in held.items():
            size = len(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), pa.array(list(n), pa.binary()),
                 pa.array(list(n.values()), pa.int64()), pa.array([documents[t] for t in n], pa.int64())],
                ["lang", "source", "term", "n", "docs"])

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in stream:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
                n, documents = held[lang, source]
                terms = text.translate(LETTERS).split()
                size -= len(n)
                n.update(terms)
                documents.update(set(terms))
                size += len(n)
                if size > HELD_TERMS:
                    yield from send(held)
                    held.clear()
                    size = 0
        yield from send(held)

    rows = _groups(docs).where("text IS NOT NULL").withColumn("text", F.encode("text", "UTF-8"))
    return rows.mapInArrow(run, "lang string, source string, term binary, n long, docs long")


def kept_terms(docs: DataFrame) -> DataFrame:
    """Terms in enough documents of their language: ``lang, term, lang_n`` and the array ``counts`` of source and ``n``."""
    by_source = count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts")
    ).where(F.col("docs") >= MIN_DOCUMENTS).drop("docs")


def source_totals(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """One row per language and source of ``docs``: its number ``place``, its total and the language's, the kept
    ``terms``, and ``absent``, the share of a term that the source lacks."""
    by_lang = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    by_source = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    all_sources = _groups(docs).select("lang", "source").distinct()
    return all_sources.join(by_lang, "lang", "left").join(by_source, ["lang", "source"], "left").select(
        "lang", "source", F.row_number().over(Window.partitionBy("lang").orderBy("source")).alias("place"),
        F.coalesce("total", F.lit(0)).alias("total"), "lang_total", F.coalesce("terms", F.lit(0)).alias("terms"),
        share(F.lit(0), F.coalesce("total", F.lit(0)), F.col("terms")).alias("absent"))


def shared_corrections(rows: DataFrame) -> DataFrame:
    """Sums over the terms that two sources both have: ``lang, place, other, value``.

    ``rows`` has ``lang``, the array ``path`` of (place, p, absent), and the
    number of ``terms`` with it, sorted by both.  Equal beginnings of
    neighbouring rows are the shared paths of the tree, built a batch at a time.
    """
    def f(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    def correct(path: pa.ListArray, weight: np.ndarray, total: np.ndarray) -> None:
        sizes = np.diff(path.offsets.to_numpy())
        cells = path.flatten()
        inside = np.arange(sizes.max()) < sizes[:, None]
        place, p, absent = (np.ones(inside.shape, np.int64) for _ in range(3))
        for table, name in ((place, "place"), (p, "p"), (absent, "absent")):
            table[inside] = cells.field(name).to_numpy()
        place[~inside] = -1
        alike = np.zeros(len(sizes), np.int64)  # length of the path shared with the row before
        alike[1:] = np.cumprod((place[1:] == place[:-1]) & (p[1:] == p[:-1]), axis=1).sum(axis=1)
        alike[0] = -1
        before = np.append(0, np.cumsum(weight))
        for depth in range(1, inside.shape[1]):
            bounds = np.flatnonzero(alike <= depth)
            terms = before[np.append(bounds[1:], len(sizes))] - before[bounds]
            real = inside[bounds, depth]
            node, terms = bounds[real], terms[real, None]
            a, a0, b, b0 = p[node, :depth], absent[node, :depth], p[node, depth, None], absent[node, depth, None]
            up, down = place[node, :depth], np.broadcast_to(place[node, depth, None], a.shape)
            np.add.at(total, (up, down), terms * (f(a, b) - f(a, b0) - f(a0, b) + f(a0, b0)))
            np.add.at(total, (down, up), terms * (f(b, a) - f(b, a0) - f(b0, a) + f(b0, a0)))

    def send(lang: str, total: np.ndarray) -> pa.RecordBatch:
        place, other = np.nonzero(total)
        return pa.RecordBatch.from_pydict({
            "lang": pa.array([lang] * len(place), pa.string()), "place": place.astype(np.int32),
            "other": other.astype(np.int32), "value": total[place, other]})

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, np.zeros((0, 0), np.int64)
        for batch in stream:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            bounds = [0, *np.flatnonzero(langs[1:] != langs[:-1]) + 1, len(langs)] if len(langs) else [0]
            for begin, end in zip(bounds, bounds[1:]):
                if langs[begin] != current:
                    if current is not None:
                        yield send(current, total)
                    current, total = langs[begin], np.zeros((0, 0), np.int64)
                part = pa.concat_arrays([batch.column("path").slice(begin, end - begin)])
                size = int(part.flatten().field("place").to_numpy().max()) + 1
                if size > len(total):
                    total = np.pad(total, (0, size - len(total)))
                correct(part, batch.column("terms").to_numpy()[begin:end], total)
        if current is not None:
            yield send(current, total)

    return rows.select("lang", "path", "terms").mapInArrow(run, "lang string, place int, other int, value long")


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per language and source, its divergence from each other source and the terms it favours.

    Rows of part ``pair`` name another source of the language in ``item``, with
    the divergence from it over all terms.  Rows of part ``term`` name terms
    more frequent here than in the whole language, the first ``top_terms``.
    ``rank`` counts from 1, the largest ``value`` first.  Numbers are exact.

    A null text, ``lang`` or ``source`` is the empty string.  Repeated rows are
    documents of their own.  A source without terms has all others' rows but no
    terms of its own; a language without kept terms has divergence 0.  Other
    columns are not read; an empty table gives no rows.  A language's sources
    must be few enough for a table of their pairs in memory.
    """
    kept = materialize(kept_terms(docs), "kept-terms")
    sources = materialize(source_totals(docs, kept), "source-totals")
    entries = materialize(
        kept.select("lang", "term", "lang_n", F.inline("counts")).join(sources, ["lang", "source"]).select(
            "lang", "source", "place", "term", "absent", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
            share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q")), "term-shares")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item")))
    favoured = entries.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                             difference(F.col("p"), F.col("q")).alias("value"))
    favoured = favoured.withColumn("rank", rank).where(F.col("rank") <= top_terms).withColumn(
        "item", F.col("item").cast("string"))

    rows = entries.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("place", "p", "absent"))).alias("path"))
    rows = rows.where(F.size("path") > 1).groupBy("lang", "path").agg(F.count(F.lit(1)).alias("terms"))
    tree = materialize(rows, "term-rows").repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    exact = F.col("value").cast("decimal(38,0)")
    both = shared_corrections(tree).select("lang", "place", "other", exact.alias("value"))

    # Terms that one of two sources has, grouped by their share there.
    alone = entries.groupBy("lang", "place", "absent", "p").agg(F.count(F.lit(1)).alias("terms"))
    others = sources.select("lang", F.col("place").alias("other"), F.col("absent").alias("other_absent"))
    alone = alone.join(others, "lang").where("place <> other")
    p, own, there = F.col("p"), F.col("absent"), F.col("other_absent")
    here = alone.select("lang", "place", "other", (F.col("terms") * (difference(p, there) - difference(own, there))).alias("value"))
    back = alone.select("lang", F.col("other").alias("place"), F.col("place").alias("other"),
                        (F.col("terms") * (difference(there, p) - difference(there, own))).alias("value"))
    pairs = sources.join(others.join(sources.select("lang", F.col("place").alias("other"), F.col("source").alias("item")),
                                     ["lang", "other"]), "lang").where("place <> other")
    neither = pairs.select("lang", "place", "other", F.coalesce(F.col("terms") * difference(own, there), F.lit(0)).alias("value"))
    parts = neither.unionByName(here).unionByName(back).select("lang", "place", "other", exact.alias("value"))
    sums = parts.unionByName(both).groupBy("lang", "place", "other").agg(F.sum("value").cast("long").alias("value"))
    apart = pairs.select("lang", "place", "other", "source", "item").join(sums, ["lang", "place", "other"]).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", rank)
    return apart.unionByName(favoured)
