"""Identify the languages of texts, word by word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepulse.llm.language_crf import Field, marginals, train
from pricepulse.llm.texts import map_texts
from pricepulse.llm.words import Words, chunks

UNKNOWN = "und"
LEARNING_ROWS = 400  # texts of each language that the field is fitted on at most
LEARNING_BYTES = 10_000  # of longer texts, only the beginning is learnt
PARTS = 64


def fit(docs: DataFrame, learn: Column, rows: int = LEARNING_ROWS) -> Field:
    """Train on texts with a ``lang`` whose ``doc_id`` satisfies ``learn``.

    Of each language the same ``rows`` texts are used each time.  Texts of more
    than 10,000 bytes are used only if there are too few others, and of these
    the first 10,000 characters.
    """
    usable = docs.where(learn & F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    ids = usable.select("doc_id", "lang", F.xxhash64("doc_id").alias("_hash"),
                        (F.octet_length("text") > LEARNING_BYTES).alias("_long"))
    for part in (F.pmod("_hash", F.lit(PARTS)), F.lit(0)):  # first in parts, as one language may have most rows
        first = Window.partitionBy("lang", part).orderBy("_long", "_hash", "doc_id")
        ids = ids.withColumn("_at", F.row_number().over(first)).where(F.col("_at") <= rows).drop("_at")
    chosen = usable.select("doc_id", "lang", F.substring("text", 1, LEARNING_BYTES).alias("text")).join(
        F.broadcast(ids.select("doc_id", "lang").distinct()), ["doc_id", "lang"])  # at most ``rows`` ids a language
    table = chosen.orderBy("lang", "doc_id", "text").toArrow()
    return train([t.encode() for t in table["text"].to_pylist()], table["lang"].to_pylist())


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


def label_words(docs: DataFrame, field: Field) -> DataFrame:
    """The runs of words of one language in each text: ``doc_id`` and ``runs``.

    A run has its ``lang``, its number of ``words`` and the mean probability of
    its labels.  A text without words has no runs.
    """
    def run(texts: list[bytes]) -> dict:
        out: list[list[dict]] = []
        for part in chunks(texts):
            words = Words(texts[part])
            chances = marginals(words, part.stop - part.start, field)
            best = chances.argmax(axis=1)
            bounds = np.searchsorted(words.text_of, np.arange(part.stop - part.start + 1))
            for a, b in zip(bounds, bounds[1:]):
                edges = np.flatnonzero(np.diff(best[a:b], prepend=-1)).tolist() + [int(b - a)]
                out.append([{"lang": field.labels[best[a + i]], "words": j - i,
                             "probability": float(chances[a + i:a + j, best[a + i]].mean())}
                            for i, j in zip(edges, edges[1:])])
        kind = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int32()), ("probability", pa.float64())]))
        return {"runs": pa.array(out, kind)}

    return map_texts(docs, run, "runs array<struct<lang:string,words:int,probability:double>>")


def identify(docs: DataFrame, field: Field) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of each whole text.

    The language is the one that most of the words' probability falls to, and
    ``score`` is its share.  A null text, one without a letter, and any text if
    no language was learnt, is ``und`` with score 0.  Repeated rows are labelled
    each; other columns are not read.
    """
    def run(texts: list[bytes]) -> dict:
        names, scores = [], []
        for part in chunks(texts):
            count = part.stop - part.start
            words = Words(texts[part])
            chances = marginals(words, count, field)
            total = np.stack([np.bincount(words.text_of, c, count) for c in chances.T], axis=1)
            share = total.max(axis=1) / np.maximum(total.sum(axis=1), 1e-9)
            known = [bool(field.labels) and has_letter(t) for t in texts[part]]
            names += [field.labels[b] if k else UNKNOWN for b, k in zip(total.argmax(axis=1), known)]
            scores += np.where(known, np.clip(share, 0, 1), 0.0).tolist()
        return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())}

    return map_texts(docs, run, "lang_pred string, score double")
