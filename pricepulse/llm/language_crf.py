"""A linear-chain conditional random field over the words of a text.

The score of a labelling is the sum of each word's feature weights for its
label and of a transition weight for each pair of neighbouring labels.  Forward
and backward messages run through many texts at once, one word per step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pricepulse.llm.words import Words, bucket

BITS = 17


@dataclass
class Field:
    """A trained field: ``labels``, feature weights, transition weights and the known words."""

    labels: list[str]
    features: np.ndarray  # (1 << BITS, labels)
    transitions: np.ndarray  # (from, to)
    lexicon: np.ndarray  # sorted numbers of the words in it


def word_features(words: Words, lexicon: np.ndarray) -> np.ndarray:
    """Features of each word, shape (kinds, words): affixes and, for words of the lexicon, the word."""
    whole = words.whole()
    at = np.minimum(np.searchsorted(lexicon, whole), max(len(lexicon) - 1, 0))
    known = lexicon[at] == whole if len(lexicon) else np.zeros(len(whole), bool)
    rows = [bucket(np.where(known, whole, np.uint64(0)), 1, BITS)]
    for k in (1, 2, 3, 4):
        rows += [bucket(words.prefix(k), 10 + k, BITS), bucket(words.suffix(k), 20 + k, BITS)]
    return np.stack(rows)


def gram_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The three-byte grams of all words in order, and where each word's begin."""
    sizes = words.ends - words.starts
    begins = np.cumsum(sizes) - sizes
    places = np.repeat(words.starts - begins, sizes) + np.arange(sizes.sum())
    return bucket(words.eight[places] & np.uint64(0xFFFFFF), 2, BITS), begins


def emissions(words: Words, field: Field) -> np.ndarray:
    """Each word's score for each label, shape (words, labels)."""
    if not len(words.starts):
        return np.zeros((0, field.features.shape[1]))
    grams, begins = gram_features(words)
    scores = np.add.reduceat(field.features[grams], begins, axis=0) / np.sqrt(words.ends - words.starts)[:, None]
    for row in word_features(words, field.lexicon):
        scores += field.features[row]
    return scores


@dataclass
class Steps:
    """Words of texts by their place in the text: first words of all texts, then second words, ...

    Texts are sorted by length, so those that go on are always the first ones.
    """

    order: np.ndarray  # the word at each slot
    bounds: np.ndarray  # first slot of each step

    @classmethod
    def of(cls, lengths: np.ndarray) -> Steps:
        """``lengths``: the number of words of each text, texts following one another."""
        begins = np.cumsum(lengths) - lengths
        by_length = np.argsort(-lengths, kind="stable")
        rank = np.empty(len(lengths), np.int64)
        rank[by_length] = np.arange(len(lengths))
        place = np.arange(lengths.sum()) - np.repeat(begins, lengths)
        active = np.bincount(place, minlength=1)
        bounds = np.append(0, np.cumsum(active))
        order = np.empty(len(place), np.int64)
        order[bounds[place] + np.repeat(rank, lengths)] = np.arange(len(place))
        return cls(order, bounds)


def forward_backward(scores: np.ndarray, transitions: np.ndarray, steps: Steps) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages by slot, each scaled to sum to 1; ``scores`` by slot too."""
    weight = np.exp(scores - scores.max(axis=1, keepdims=True))
    moves = np.exp(transitions)
    alpha, beta = np.empty_like(weight), np.ones_like(weight)
    bounds = steps.bounds.tolist()
    for t in range(len(bounds) - 1):
        a, b = bounds[t], bounds[t + 1]
        message = weight[a:b] if not t else (alpha[bounds[t - 1]:bounds[t - 1] + b - a] @ moves) * weight[a:b]
        alpha[a:b] = message / message.sum(axis=1, keepdims=True)
    for t in range(len(bounds) - 2, 0, -1):
        a, b = bounds[t], bounds[t + 1]
        message = (weight[a:b] * beta[a:b]) @ moves.T
        beta[bounds[t - 1]:bounds[t - 1] + b - a] = message / message.sum(axis=1, keepdims=True)
    return alpha, beta


def marginals(words: Words, texts: int, field: Field) -> np.ndarray:
    """The probability of each label for each word, given its whole text."""
    steps = Steps.of(np.bincount(words.text_of, minlength=texts))
    alpha, beta = forward_backward(emissions(words, field)[steps.order], field.transitions, steps)
    by_slot = alpha * beta
    out = np.empty_like(by_slot)
    out[steps.order] = by_slot / by_slot.sum(axis=1, keepdims=True)
    return out


def mixed_sequences(texts: list[bytes], labels: np.ndarray, run_words: int, runs: int,
                    rng: np.random.Generator) -> list[tuple[bytes, np.ndarray]]:
    """Code-switched sequences for training: runs of words of several texts behind one another.

    Each has the label of every word, that of the text its run is from.
    """
    cut = []
    for text, label in zip(texts, labels):
        words = Words([text])
        data = words.data.tobytes()
        at = 0
        while at < len(words.starts):
            end = min(at + int(rng.integers(1, run_words)), len(words.starts))
            cut.append((data[words.starts[at]:words.ends[end - 1]], end - at, label))
            at = end
    order = rng.permutation(len(cut))
    out = []
    for at in range(0, len(cut), runs):
        chosen = [cut[i] for i in order[at:at + runs]]
        out.append((b" ".join(c[0] for c in chosen), np.repeat([c[2] for c in chosen], [c[1] for c in chosen])))
    return out


def train(texts: list[bytes], languages: list[str], epochs: int = 3, batch: int = 200, rate: float = 0.3,
          run_words: int = 40, runs: int = 4, lexicon_texts: int = 5) -> Field:
    """Fit a field to texts whose words all count as of the text's language.

    Its lexicon holds the words that occur in ``lexicon_texts`` of the texts or
    more.  Weights follow the gradient of the log-likelihood with steps that
    shrink where a weight has moved much.
    """
    rng = np.random.default_rng(0)
    labels = sorted(set(languages))
    seen = [np.unique(Words([t]).whole()) for t in texts]
    values, counts = np.unique(np.concatenate(seen or [np.zeros(0, np.uint64)]), return_counts=True)
    n, size = max(len(labels), 1), 1 << BITS
    field = Field(labels, np.zeros((size, n)), np.zeros((n, n)), values[counts >= lexicon_texts])
    squares, move_squares = np.full((size, n), 1e-2), np.full((n, n), 1e-2)
    sequences = mixed_sequences(texts, np.searchsorted(labels, languages), run_words, runs, rng)
    for _ in range(epochs if len(labels) > 1 else 0):
        order = rng.permutation(len(sequences))
        for at in range(0, len(order), batch):
            chosen = [sequences[i] for i in order[at:at + batch]]
            gradient, move_gradient = _gradient(chosen, field)
            squares += gradient**2
            move_squares += move_gradient**2
            field.features += rate * gradient / np.sqrt(squares)
            field.transitions += rate * move_gradient / np.sqrt(move_squares)
    return field


def _gradient(chosen: list[tuple[bytes, np.ndarray]], field: Field) -> tuple[np.ndarray, np.ndarray]:
    """Observed less expected features and transitions, per sequence."""
    words = Words([text for text, _ in chosen])
    truth = np.concatenate([labels for _, labels in chosen])
    n = len(field.labels)
    steps = Steps.of(np.bincount(words.text_of, minlength=len(chosen)))
    scores, truth = emissions(words, field)[steps.order], truth[steps.order]
    alpha, beta = forward_backward(scores, field.transitions, steps)
    expected = alpha * beta
    expected /= expected.sum(axis=1, keepdims=True)
    error = np.empty_like(expected)
    error[steps.order] = np.eye(n)[truth] - expected

    active = np.diff(steps.bounds)
    now = np.arange(steps.bounds[1], len(truth))
    before = now - np.repeat(active[:-1], active[1:])
    arrive = np.exp(scores[now] - scores[now].max(axis=1, keepdims=True)) * beta[now]
    pairs = alpha[before][:, :, None] * np.exp(field.transitions) * arrive[:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    observed = np.bincount(truth[before] * n + truth[now], minlength=n * n).reshape(n, n)

    rows = word_features(words, field.lexicon)
    grams, begins = gram_features(words)
    sizes = words.ends - words.starts
    index = np.concatenate([rows.ravel(), grams])
    gram_error = np.repeat(error / np.sqrt(sizes)[:, None], sizes, axis=0)
    gradient = np.stack([np.bincount(index, np.concatenate([np.tile(error[:, k], len(rows)), gram_error[:, k]]),
                                     1 << BITS) for k in range(n)], axis=1)
    return gradient / len(chosen), (observed - pairs.sum(axis=0)) / len(chosen)
