"""Remove passages of bytes that an earlier document has too."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame

from pricepulse.llm import run_length_index
from pricepulse.llm.super_windows import Bucket, Windows, covered, map_spans, repeated_spans

MATCH_BYTES = 50
GRAM_BYTES = 10


def _occur_again(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order] = np.append(equal, False) | np.append(False, equal)
    return again


def may_repeat(text: np.ndarray, sizes: np.ndarray, windows: Windows) -> np.ndarray:
    """Which strings can share a window with another one; most others are left out.

    Equal windows have the string's smallest gram at the same place.  On one
    side of it, they have at least half of their other bytes, so these must
    occur again beside the same gram.
    """
    ends = np.cumsum(sizes)
    starts = ends - sizes
    grams = windows.grams(text, starts, ends)
    string = np.repeat(np.arange(len(sizes)), sizes)[:len(grams)]
    grams[ends[string] - np.arange(len(grams)) < windows.gram] = np.iinfo(np.uint64).max
    at = np.flatnonzero(grams == np.minimum.reduceat(grams, starts)[string])
    half = -(-(windows.length - windows.gram) // 2)
    eight = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    found = np.zeros(len(sizes), bool)
    for side, begin in enumerate((at - half, at + windows.gram)):
        inside = (begin >= starts[string[at]]) & (begin + half <= ends[string[at]])
        key = grams[at[inside]] + np.uint64(side)
        for offset in (*range(0, half - 8, 8), half - 8):
            key = (key ^ eight[begin[inside] + offset]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        found[string[at[inside]][_occur_again(key)]] = True
    return found


def mark_repeats(bucket: Bucket, windows: Windows) -> np.ndarray:
    """For each window of a bucket, whether a document with a smaller id has it too.

    Equal strings are indexed once, for the first and thus smallest document.
    """
    text, sizes = np.frombuffer(bucket.text, np.uint8), bucket.counts + windows.length - 1
    marks = np.zeros(bucket.counts.sum(), bool)
    if not len(text):
        return marks
    chosen = np.flatnonzero(may_repeat(text, sizes, windows))
    ends = np.cumsum(sizes)[chosen]
    number: dict[bytes, int] = {}
    same = np.array([number.setdefault(bucket.text[a:b], len(number))
                     for a, b in zip((ends - sizes[chosen]).tolist(), ends.tolist())], np.int64)
    once = chosen[np.unique(same, return_index=True)[1]]
    smallest = run_length_index.smallest_documents(
        np.frombuffer(b"".join(number), np.uint8), sizes[once], bucket.docs[once], windows.length)
    counts = bucket.counts[chosen]
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    first = np.repeat((np.cumsum(bucket.counts) - bucket.counts)[chosen], counts)
    found = np.repeat((np.cumsum(sizes[once]) - sizes[once])[same], counts)
    marks[first + place] = np.repeat(bucket.docs[chosen], counts) > smallest[found + place]
    return marks


def find_repeats(docs: DataFrame, match_bytes: int = MATCH_BYTES) -> DataFrame:
    """Runs of bytes (doc_id, begin, end) covered by ``match_bytes`` bytes that an earlier document has too."""
    return repeated_spans(docs, Windows(match_bytes, gram=GRAM_BYTES, words=False), mark_repeats)


def clean(text: bytes, begins: np.ndarray, ends: np.ndarray) -> tuple[bytes, int, int]:
    """The text without the given runs; the bytes removed and the number of gaps they leave."""
    if not len(begins):
        return text, 0, 0
    gone = covered(begins, ends, len(text))
    return (np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()),
            int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])))


def removal_digests(docs: DataFrame, match_bytes: int = MATCH_BYTES) -> DataFrame:
    """Per document: its bytes, the bytes and runs removed, and a digest of what is left.

    Texts count as UTF-8 and matches never cross documents.  A byte goes if
    ``match_bytes`` bytes over it also start in a document with a smaller
    ``doc_id``; matches are judged on the input.  A null text is empty.  Rows
    without an id lose nothing and remove nothing.  Rows that repeat an id count
    as one document and lose the same places.  Other columns are not read; an
    empty table gives no rows.
    """
    def digest(text: bytes, begins: np.ndarray, ends: np.ndarray) -> tuple:
        kept, removed, gaps = clean(text, begins, ends)
        return len(text), removed, gaps, hashlib.sha256(kept).hexdigest()

    slim = docs.select("doc_id", "text")
    return map_spans(slim, find_repeats(slim, match_bytes), digest,
                     "n_bytes long, n_removed long, n_spans long, kept_sha256 string").select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def remove_repeats(docs: DataFrame, match_bytes: int = MATCH_BYTES) -> DataFrame:
    """``doc_id`` and the bytes that are left of each text, ``kept``; a cut may fall inside a character."""
    slim = docs.select("doc_id", "text")
    return map_spans(slim, find_repeats(slim, match_bytes), lambda *text: clean(*text)[:1], "kept binary").select(
        "row.doc_id", "kept")
