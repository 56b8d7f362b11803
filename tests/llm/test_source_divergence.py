"""Divergence of sources against exact arithmetic in plain Python.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from pricepulse.llm import source_divergence
from tests.llm.corpus import odd_texts

SCHEMA = "doc_id long, text string, lang string, source string, term string, place string"
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def documents(seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    words = ["Stone", "river", "éclair", "ÉCLAIR", "a", "b", "日本", "x1y", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "fr"]), rng.choice("stuv"))
            for i in range(150)]
    rows += [(i, text, "en", rng.choice("stu")) for i, text in odd_texts()]
    return [*rows, (900, None, "en", "silent"), (901, "stone", None, None), (902, "river " * 9000, "fr", None),
            (903, "one", "de", "t"), (903, "one", "de", "t"), (904, "", "de", "s"), *rows[:5]]


def brute_force(rows: list[tuple], top: int) -> set:
    counts, documents_of = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        documents_of[lang or ""].update(set(terms))
    out = set()
    for lang, documents in documents_of.items():
        kept = [t for t, n in documents.items() if n >= 3]
        groups = {source: c for (of, source), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        p = {source: shares(c) for source, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        for source in groups:
            pairs = [(-sum((p[source][t] - p[o][t])**2 // p[o][t] for t in kept), o) for o in groups if o != source]
            terms = [(-((p[source][t] - q[t])**2 // q[t]), t) for t in kept if groups[source][t] and p[source][t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda i: (i[0], i[1].encode()))[:top if part == "term" else None]
                out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


def test_values_match_exact_arithmetic(spark):
    rows = documents()
    docs = spark.createDataFrame([(*r, "t", "p") for r in rows], SCHEMA).repartition(3)
    for top in (200, 4):
        got = source_divergence.source_divergence(docs, top).collect()
        assert len(got) == len({tuple(r) for r in got})
        assert {tuple(r) for r in got} == brute_force(rows, top)


def test_counts_sent_in_parts_add_up(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 5)
    docs = spark.createDataFrame([(*r, "t", "p") for r in documents(2)], SCHEMA).repartition(2)
    got = source_divergence.source_divergence(docs).collect()
    assert {tuple(r) for r in got} == brute_force(documents(2), 200)


def test_empty_table(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
