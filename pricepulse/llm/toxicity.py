"""Score texts for toxicity from confirmed examples and unlabelled text.

Only some toxic documents are known; the rest of the corpus is a mixture.  The
classifier is trained with the non-negative positive-unlabelled risk: the loss
on unlabelled text taken as clean, less the share of it that the class prior
puts down to hidden toxic documents, never below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepulse.llm.texts import map_texts
from pricepulse.llm.words import Words, bucket, chunks
from pricepulse.session import materialize

BITS = 22
PREFIXES = (4, 5, 6, 7)
LEARNING_ROWS = 4000  # confirmed examples, and unlabelled texts, that the classifier is fitted on at most
LEARNING_BYTES = 20_000  # longer texts are learnt from only if there are too few others
LONG_ROWS = 200  # longer texts of each kind that are learnt from at most, the shortest first
MIN_EXAMPLES, MIN_SHARE, MIN_LIFT = 3, 0.02, 6.0  # for a feature to get a weight


@dataclass(frozen=True)
class Classifier:
    """A linear classifier over the features that a text has; all others weigh nothing."""

    features: np.ndarray  # sorted
    weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        """For each feature, its place in ``weights`` plus 1, or 0."""
        places = np.zeros(1 << BITS, np.int32)
        places[self.features] = np.arange(len(self.features)) + 1
        return places


def word_features(words: Words) -> np.ndarray:
    """Features of each word, shape (kinds, words): the word and its beginnings."""
    return np.stack([bucket(words.whole(), 0, BITS), *(bucket(words.prefix(k), k, BITS) for k in PREFIXES)])


def text_features(texts: list[bytes]) -> list[np.ndarray]:
    """The distinct features of each text."""
    words = Words(texts)
    bounds = np.searchsorted(words.text_of, np.arange(len(texts) + 1))
    features = word_features(words)
    return [np.unique(features[:, a:b]) for a, b in zip(bounds, bounds[1:])]


def risk_gradient(scores: np.ndarray, positive: np.ndarray, prior: float) -> tuple[float, np.ndarray]:
    """The non-negative risk of scores under the logistic loss, and the step direction for each score.

    Where the clean part of the risk falls below zero, the classifier has
    started to learn the unlabelled texts by heart; the step then undoes that.
    """
    p = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    share = np.where(positive, prior / max(positive.sum(), 1), 0.0)
    clean = np.where(positive, -share, 1 / max((~positive).sum(), 1))
    found, missed = (share * -np.log(p)).sum(), (clean * -np.log1p(-p)).sum()
    if missed < 0:
        return found, -clean * p
    return found + missed, share * (p - 1) + clean * p


def train(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400,
          rate: float = 0.1, shrink: float = 1e-5) -> Classifier:
    """Fit a classifier to the features of confirmed and of unlabelled texts.

    Only features that are clearly more frequent in confirmed texts get a
    weight.  Without a confirmed text every score is the same, near 0.
    """
    rows = [*positive, *unlabelled]
    known = np.arange(len(rows)) < len(positive)
    counts = [np.bincount(np.concatenate(part or [np.zeros(0, np.int64)]), minlength=1 << BITS)
              for part in (positive, unlabelled)]
    lift = (counts[0] / max(len(positive), 1)) / ((counts[1] + 0.5) / (len(unlabelled) + 1))
    features = np.flatnonzero((counts[0] >= max(MIN_EXAMPLES, MIN_SHARE * len(positive))) & (lift >= MIN_LIFT))
    places = Classifier(features, features, 0.0).table()
    held = [places[r] for r in rows]
    row = np.repeat(np.arange(len(rows)), [np.count_nonzero(h) for h in held])
    column = np.concatenate([h[h > 0] for h in held] or [np.zeros(0, np.int64)]) - 1
    theta = np.zeros(len(features) + 1)
    theta[-1] = np.log(max(prior, 1e-3) / max(1 - prior, 1e-3))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1 if positive and unlabelled else 1):
        scores = np.bincount(row, theta[column], len(rows)) + theta[-1]
        slope = risk_gradient(scores, known, prior)[1]
        gradient = np.append(np.bincount(column, slope[row], len(features)), slope.sum()) + shrink * theta
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Classifier(features, theta[:-1], float(theta[-1]))


def score(texts: list[bytes], classifier: Classifier, places: np.ndarray) -> np.ndarray:
    """The probability of each text to be toxic."""
    out = np.zeros(len(texts))
    for part in chunks(texts):
        words = Words(texts[part])
        found = places[word_features(words)]
        kind, word = np.nonzero(found)
        width = len(classifier.features) + 1
        once = np.unique(words.text_of[word] * width + found[kind, word])
        out[part] = np.bincount(once // width, classifier.weights[once % width - 1], part.stop - part.start)
    return 1 / (1 + np.exp(-np.clip(out + classifier.bias, -30, 30)))


def _sample(sizes: DataFrame, rows: int, long_share: float | None = None) -> tuple[DataFrame, float]:
    """The ids of at most ``rows`` texts, always the same ones, and the share of long texts among them.

    ``sizes`` has each text's ``doc_id`` and ``bytes``; the texts themselves are not sent anywhere.
    Long texts fill up the sample, or make up the share ``long_share`` of it.
    """
    ids = materialize(sizes.groupBy("doc_id").agg(F.max("bytes").alias("bytes")), "text-sizes")
    is_long = F.col("bytes") > LEARNING_BYTES
    short = ids.where(~is_long).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = short.count()
    wanted = rows - found if long_share is None else round(rows * long_share)
    long = ids.where(is_long).orderBy("bytes", "doc_id").limit(min(wanted, LONG_ROWS))
    more = long.count()
    if long_share:
        short = short.limit(round(more * (1 - long_share) / long_share))
    return short.unionByName(long).select("doc_id"), more / max(found + more, 1)


def fit(docs: DataFrame, labels: DataFrame, learn: Column, rows: int = LEARNING_ROWS) -> Classifier:
    """Train on the texts whose ``doc_id`` satisfies ``learn``.

    The class prior is the toxic share of the labelled rows among them.  At
    most ``rows`` confirmed and ``rows`` unlabelled texts are used.  Texts of
    more than 20,000 bytes are used only where there are fewer confirmed ones.
    As long texts have more words of any kind, as large a share of the
    unlabelled texts is then long.
    """
    allowed = labels.where(learn & F.col("doc_id").isNotNull())
    toxic = F.col("toxic") == 1
    prior = allowed.agg(F.avg(toxic.cast("double"))).first()[0] or 0.0
    texts = docs.where(learn & F.col("doc_id").isNotNull() & F.col("text").isNotNull())

    def features(ids: DataFrame) -> list[np.ndarray]:
        chosen = texts.join(F.broadcast(ids), "doc_id")  # at most ``rows`` ids
        run = lambda batch: {"features": pa.array([f.astype(np.int32) for f in text_features(batch)], pa.list_(pa.int32()))}
        table = map_texts(chosen, run, "features array<int>").orderBy("doc_id").toArrow()
        return [np.array(f.values, np.int64) for f in table.column("features")]

    sizes = texts.select("doc_id", F.octet_length("text").alias("bytes"))
    confirmed, long_share = _sample(sizes.join(allowed.where(toxic).select("doc_id").distinct(), "doc_id", "left_semi"), rows)
    return train(features(confirmed), features(_sample(sizes, rows, long_share)[0]), prior)


def score_documents(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of each whole text.

    Null and empty texts get the score of a text without any known feature.
    Repeated rows are scored each; other columns are not read.
    """
    places: list[np.ndarray] = []

    def run(texts: list[bytes]) -> dict:
        if not places:
            places.append(classifier.table())
        scores = score(texts, classifier, places[0])
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return map_texts(docs, run, "score double, predicted int")
