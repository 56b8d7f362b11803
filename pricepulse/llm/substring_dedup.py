"""Remove passages of words that an earlier document has too."""

from __future__ import annotations

import hashlib
import re
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepulse.llm.super_windows import Bucket, RangeHash, Windows, covered, map_spans, repeated_spans

WINDOW_WORDS = 13
UNIT = re.compile(rb"\s*\S+")  # a word with the white space before it


def mark_repeats(bucket: Bucket, windows: Windows) -> np.ndarray:
    """For each window, whether a document with a smaller id has the same words.

    Windows are sorted by hash and document, so each is compared with the first
    of its equals.  Those about to be marked are compared byte for byte.
    """
    if not len(bucket.counts):
        return np.zeros(0, bool)
    text = np.frombuffer(bucket.text, np.uint8)
    starts, ends = windows.units(text)
    units = bucket.counts + windows.length - 1
    first = np.repeat(np.cumsum(units) - units - np.cumsum(bucket.counts) + bucket.counts, bucket.counts)
    first += np.arange(len(first))
    docs = np.repeat(bucket.docs, bucket.counts)
    a, b = starts[first], ends[first + windows.length - 1]
    hashes = RangeHash(text).of(a, b)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    head = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = docs[order] > docs[head]
    at, of = order[later], head[later]
    whole = bucket.text
    same = np.fromiter((whole[i:j] == whole[k:m] for i, j, k, m in zip(
        a[at].tolist(), b[at].tolist(), a[of].tolist(), b[of].tolist())), bool, len(at))
    marks = np.zeros(len(docs), bool)
    marks[at[same]] = True
    if not same.all():  # different words with one hash: look at all windows with it
        smallest: dict[bytes, int] = {}
        for i in np.flatnonzero(np.isin(hashes, hashes[at[~same]])).tolist():
            marks[i] = docs[i] > smallest.setdefault(whole[a[i]:b[i]], docs[i])
    return marks


def clean(text: bytes, begins: np.ndarray, ends: np.ndarray) -> tuple[bytes, int, int]:
    """The text without the given runs of words; its numbers of words before and removed."""
    if not len(begins):
        return text, len(text.split()), 0
    words = UNIT.findall(text)
    gone = covered(begins, ends, len(words))
    return b"".join(compress(words, (~gone).tolist())), len(words), int(gone.sum())


def find_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Runs of words (doc_id, begin, end) that an earlier document has too."""
    return repeated_spans(docs, Windows(window_words, gram=2, words=True), mark_repeats)


def removal_digests(docs: DataFrame) -> DataFrame:
    """Per document: words, words removed, and a digest of the kept words joined by one space.

    A word goes if a window of 13 words over it also starts in a document with
    a smaller ``doc_id``; windows are judged on the input.  A null text has no
    words.  Rows without an id lose nothing and remove nothing.  Rows that
    repeat an id count as one document and lose the same places.  Other columns
    are not read; an empty table gives no rows.
    """
    def digest(text: bytes, begins: np.ndarray, ends: np.ndarray) -> tuple:
        kept, words, removed = clean(text, begins, ends)
        return words, removed, hashlib.sha256(b" ".join(kept.split())).hexdigest()

    slim = docs.select("doc_id", "text")
    return map_spans(slim, find_repeats(slim), digest, "n_words long, n_removed long, kept_sha256 string").select(
        "row.doc_id", "n_words", "n_removed", "kept_sha256")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with their texts cleaned; what stays keeps its white space, null texts become empty."""
    cleaned = map_spans(docs, find_repeats(docs), lambda *text: clean(*text)[:1], "cleaned binary")
    text = F.decode("cleaned", "UTF-8")
    return cleaned.select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
