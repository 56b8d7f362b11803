"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A 64-bit fingerprint is cut into three segments.  If two fingerprints differ in
at most four bits, some pair of segments differs in at most two.  Each segment
is decoded to the codeword next to it and to those next to its one-bit
neighbours.  Two fingerprints then share a key made of two codewords: where
one bit differs in either segment, each one's own codeword is among the
other's nearby ones; where two bits differ in one segment, both reach the
codeword of the word half-way.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepulse.llm import golay
from pricepulse.llm.texts import map_texts
from pricepulse.operators.components import smallest_reachable
from pricepulse.session import materialize

SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit and number of bits
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
KEYS_PER_BUCKET = 200_000


def fingerprint(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; 0 without any word."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= words_per_shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[words_per_shingle - 1:].tolist())],
                      "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        part = hashes[at:at + 100_000].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``simhash`` (64 bits as a signed long) of each whole text."""
    def run(texts: list[bytes]) -> dict:
        values = np.array([fingerprint(t, words_per_shingle) for t in texts], np.uint64)
        return {"simhash": pa.array(values.view(np.int64))}

    return map_texts(docs, run, "simhash long")


def codeword_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of uint64 fingerprints: (row, key), with each key of a row once."""
    near = []
    for first, bits in SEGMENTS:
        segment = (prints >> np.uint64(first)) & np.uint64((1 << bits) - 1)
        near.append(np.stack(golay.nearby(segment, bits)).astype(np.int64))
    keys = []
    for pair, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
        own_i, own_j = near[i][0], near[j][0]
        keys += [pair << 24 | own_i << 12 | near[j], pair << 24 | near[i][1:] << 12 | own_j]
    table = np.sort(np.concatenate(keys).T, axis=1)
    new = np.ones(table.shape, bool)
    new[:, 1:] = table[:, 1:] != table[:, :-1]
    return np.nonzero(new)[0], table[new]


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows a common label: the smallest row they reach."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        np.minimum.at(labels, high, low)
        while True:
            jumped = labels[labels]
            if np.array_equal(jumped, labels):
                break
            labels[:] = jumped
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]


def link_bucket(keys: np.ndarray, prints: np.ndarray, ids: np.ndarray, max_distance: int) -> tuple:
    """Verified links among the rows that share a key, as a spanning star per connected set.

    Rows sorted by key are compared with the 1st, 2nd, ... row after them as
    long as keys agree; pairs already connected are skipped.
    """
    distinct, node = np.unique(ids, return_inverse=True)  # a document has rows under several keys
    order = np.argsort(keys, kind="stable")
    keys, prints, node = keys[order], prints[order], node[order]
    run_end = np.searchsorted(keys, keys, side="right")
    labels, rows, step = np.arange(len(distinct)), np.arange(len(keys)), 1
    while True:
        rows = rows[rows + step < run_end[rows]]
        if not len(rows):
            break
        apart = rows[labels[node[rows]] != labels[node[rows + step]]]
        close = apart[np.bitwise_count(prints[apart] ^ prints[apart + step]) <= max_distance]
        _merge(labels, node[close], node[close + step])
        step += 1
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return distinct[linked], distinct[labels[linked]]


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(high, low)`` that connect all fingerprints within ``max_distance`` bits.

    ``prints`` has one row per distinct ``simhash`` with its smallest ``id``.
    """
    if max_distance > 4:
        raise ValueError("the keys find at most four differing bits")

    def emit(batches):
        for batch in batches:
            values, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("simhash", "id"))
            for at in range(0, len(ids), 20_000):
                part = values[at:at + 20_000]
                row, key = codeword_keys(part.view(np.uint64))
                yield pa.RecordBatch.from_pydict({"key": key, "simhash": part[row], "id": ids[at:at + 20_000][row]})

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        high, low = link_bucket(pdf["key"].to_numpy(), pdf["simhash"].to_numpy().view(np.uint64),
                                pdf["id"].to_numpy(), max_distance)
        return pd.DataFrame({"high": high, "low": low})

    buckets = max(1, -(-prints.count() * 30 // KEYS_PER_BUCKET))
    keyed = prints.mapInArrow(emit, "key long, simhash long, id long")
    return keyed.groupBy(F.pmod(F.xxhash64("key"), F.lit(buckets)).alias("bucket")).applyInPandas(
        link, "high long, low long")


def near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: ``fingerprint`` (hex) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints at most ``max_distance`` bits apart.  Copies share one
    fingerprint and are linked through it, never pair by pair.  Null and empty
    texts have fingerprint zero, which links like any other.  A row without an
    id takes the component of its fingerprint if a row with an id has the same,
    else null.  Other columns are not read; an empty table gives no rows.
    """
    rows = materialize(with_fingerprints(docs, words_per_shingle), "fingerprints")
    prints = materialize(rows.where("doc_id IS NOT NULL").groupBy("simhash").agg(F.min("doc_id").alias("id")),
                         "distinct-fingerprints")
    groups = smallest_reachable(near_links(prints, max_distance))
    named = prints.join(groups, prints["id"] == groups["high"], "left").select(
        F.col("simhash").alias("_simhash"), F.coalesce("low", "id").alias("component_id"))
    return rows.join(named, F.col("simhash") == F.col("_simhash"), "left").select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows without an id stay unless a row with an id has the same fingerprint.
    Rows that repeat an id stay or go together.
    """
    found = near_duplicates(docs)
    kept = found.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_kept_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    named = rows.join(kept, F.col("row.doc_id") == F.col("_kept_id"), "left_semi").select("row.*")

    claimed = found.where("doc_id IS NULL AND component_id IS NOT NULL").select("fingerprint").distinct()
    nameless = with_fingerprints(docs.where("doc_id IS NULL").select(F.struct("*").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row"), F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"))
    return named.unionByName(nameless.join(claimed, "fingerprint", "left_anti").select("row.*"))
