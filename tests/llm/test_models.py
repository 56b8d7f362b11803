import random

import numpy as np
import pytest

from pricepulse.llm import language, language_crf, toxicity
from pricepulse.llm.words import Words
from pyspark.sql import functions as F
from tests.llm.corpus import by_id, odd_texts, table

# Made-up languages: words are built from different syllables.
SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ei", "ung", "ver"], "cc": ["ción", "ez", "que", "ll"]}


def sentence(rng, lang, words=25):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, lang), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    rows += [(1000, None, "aa"), (1001, "", None), (1002, "12 -- !", "bb"), (1003, sentence(rng, "bb", 20_000), None),
             (None, sentence(rng, "cc"), "cc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    field = language.fit(docs, F.col("doc_id") % 4 != 0)
    got = by_id(language.identify(docs, field))
    assert all(got[i][0][0] == lang for i, _, lang in rows[:180])
    assert [got[i] for i in (1000, 1001, 1002)] == [[("und", 0.0)]] * 3
    assert got[1003][0][0] == "bb" and got[None][0][0] == "cc"

    mixed = spark.createDataFrame([(1, sentence(rng, "aa") + " " + sentence(rng, "cc")), (2, None)],
                                  "doc_id long, text string")
    runs = by_id(language.label_words(mixed, field))
    assert [r["lang"] for r in runs[1][0][0]] == ["aa", "cc"] and runs[2] == [([],)]
    assert language.identify(docs.limit(0), field).count() == 0


def test_language_with_long_texts_only_is_learnt(spark):
    rng = random.Random(6)
    rows = [(i, sentence(rng, "bb", 2000 if i < 12 else 25), "bb") if i % 2 else
            (i, sentence(rng, "aa", 2000), "aa") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert all(len(text) > language.LEARNING_BYTES for _, text, lang in rows if lang == "aa")
    got = by_id(language.identify(docs, language.fit(docs, F.col("doc_id") % 4 < 2)))
    assert all(got[i][0][0] == lang for i, _, lang in rows)


def test_nothing_learnt_is_undetermined(spark):
    docs = table(spark, odd_texts())
    got = language.identify(docs, language.fit(docs, F.lit(True)))
    assert {(r["lang_pred"], r["score"]) for r in got.collect()} == {("und", 0.0)}


def test_messages_give_exact_marginals():
    """Marginals agree with the sum over all labellings of short texts."""
    rng = np.random.default_rng(0)
    texts = [b"uno dos tres", b"one", b"", b"eins zwei"]
    field = language_crf.Field(["a", "b"], rng.normal(size=(1 << language_crf.BITS, 2)), rng.normal(size=(2, 2)),
                               np.zeros(0, np.uint64))
    words = Words(texts)
    got, scores = language_crf.marginals(words, len(texts), field), language_crf.emissions(words, field)
    for text in range(len(texts)):
        at = np.flatnonzero(words.text_of == text)
        total = np.zeros((len(at), 2))
        for labelling in np.ndindex(*[2] * len(at)):
            weight = np.exp(sum(scores[w, k] for w, k in zip(at, labelling))
                            + sum(field.transitions[a, b] for a, b in zip(labelling, labelling[1:])))
            total[np.arange(len(at)), list(labelling)] += weight
        assert np.allclose(got[at], total / total.sum(axis=1, keepdims=True))


def test_toxicity_of_held_out_texts(spark):
    """One insult marks the toxic texts; it is made up for the test."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(400):
        toxic = i % 8 == 0
        words = sentence(rng, "aa", 40).split()
        if toxic:
            words[rng.randrange(40)] = "Blorp!"
        rows.append((i, " ".join(words)))
        if i % 2 == 0:
            labels.append((i, int(toxic)))
    docs = table(spark, [*rows, (900, None), (901, ""), (None, "blorp"), (902, "blorp")])
    marks = spark.createDataFrame([*labels, (None, 1), (5000, None)], "doc_id long, toxic int")
    classifier = toxicity.fit(docs, marks, F.col("doc_id") % 5 != 0)
    got = by_id(toxicity.score_documents(docs, classifier))
    assert all(got[i][0][1] == int(i % 8 == 0) for i in range(400))
    assert [got[i][0][1] for i in (900, 901, 902, None)] == [0, 0, 1, 1]
    assert toxicity.score_documents(docs.limit(0), classifier).count() == 0


def test_texts_are_not_joined_to_choose_what_to_learn(spark, monkeypatch):
    """Ids and sizes are enough for that."""
    joined = []

    def look(node):
        children = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Join":
            joined.append({c.output().apply(i).name() for c in children for i in range(c.output().size())})
        for child in children:
            look(child)

    def materialize(df, name):
        look(df._jdf.queryExecution().optimizedPlan())
        return df

    monkeypatch.setattr(toxicity, "materialize", materialize)
    docs = table(spark, [(i, f"word{i}") for i in range(20)])
    toxicity.fit(docs, spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int"), F.col("doc_id") > 3)
    assert joined and not any("text" in columns for columns in joined)


@pytest.mark.parametrize("clean_words", [40, 6000])
def test_long_toxic_texts_are_learnt(spark, clean_words):
    """All confirmed texts are long; the insult is made up for the test."""
    rng = random.Random(5)
    rows = []
    for i in range(300):
        words = sentence(rng, "aa", 6000 if i % 3 else clean_words).split()
        if i % 15 == 1:
            words[rng.randrange(len(words))] = "Blorp!"
        rows.append((i, " ".join(words)))
    docs = table(spark, rows)
    assert all(len(text) > toxicity.LEARNING_BYTES for i, text in rows if i % 15 == 1)
    marks = spark.createDataFrame([(i, int(i % 15 == 1)) for i in range(300)], "doc_id long, toxic int")
    got = by_id(toxicity.score_documents(docs, toxicity.fit(docs, marks, F.col("doc_id") % 7 != 0)))
    assert all(got[i][0][1] == int(i % 15 == 1) for i in range(300))


def test_no_confirmed_text_gives_low_scores(spark):
    docs = table(spark, odd_texts())
    none = spark.createDataFrame([], "doc_id long, toxic int")
    scores = toxicity.score_documents(docs, toxicity.fit(docs, none, F.lit(True))).collect()
    assert len(scores) == docs.count() and all(0 <= r["score"] < 0.5 for r in scores)


def test_risk_never_rewards_learning_by_heart():
    """With unlabelled texts far below zero, the step raises their scores again."""
    positive = np.array([True, False, False])
    assert (toxicity.risk_gradient(np.array([5.0, -9.0, -9.0]), positive, 0.5)[1][1:] < 0).all()
    assert (toxicity.risk_gradient(np.array([0.0, 1.0, 1.0]), positive, 0.1)[1][1:] > 0).all()
