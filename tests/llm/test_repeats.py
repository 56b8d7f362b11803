import hashlib
import random

import numpy as np
import pytest
import zstandard

from pricepulse.llm import byte_dedup, run_length_index, substring_dedup, super_windows
from tests.llm.corpus import by_id, odd_texts, table


def removed(units, docs, length):
    """Brute force: for each text, which units lie in a window that a smaller id has too."""
    first = {}
    for text, doc in zip(units, docs):
        for i in range(len(text) - length + 1 if doc is not None else 0):
            key = tuple(text[i:i + length])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for text, doc in zip(units, docs):
        gone = [False] * len(text)
        for i in range(len(text) - length + 1 if doc is not None else 0):
            if first[tuple(text[i:i + length])] < doc:
                gone[i:i + length] = [True] * length
        out.append(gone)
    return out


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_bytes_match_brute_force(spark):
    rows = odd_texts()
    texts = [(text or "").encode() for _, text in rows]
    want = {}
    for (doc, _), text, gone in zip(rows, texts, removed(texts, [d for d, _ in rows], 50)):
        kept = bytes(b for b, g in zip(text, gone) if not g)
        gaps = sum(g and not before for g, before in zip(gone, [False, *gone]))
        want.setdefault(doc, []).append((len(text), sum(gone), gaps, sha(kept)))
    got = by_id(byte_dedup.removal_digests(table(spark, rows)))
    assert {d: sorted(r) for d, r in got.items()} == {d: sorted(r) for d, r in want.items()}
    assert sum(r[1] for rows in got.values() for r in rows) > 1000


def test_words_match_brute_force(spark):
    rows = odd_texts(1)
    words = [(text or "").encode().split() for _, text in rows]
    want = {}
    for (doc, _), units, gone in zip(rows, words, removed(words, [d for d, _ in rows], 13)):
        kept = b" ".join(u for u, g in zip(units, gone) if not g)
        want.setdefault(doc, []).append((len(units), sum(gone), sha(kept)))
    got = by_id(substring_dedup.removal_digests(table(spark, rows)))
    assert {d: sorted(r) for d, r in got.items()} == {d: sorted(r) for d, r in want.items()}


def few_grams(seed=2):
    """Made-up texts of three words: few grams, but many different windows, and a passage that many texts share."""
    rng = random.Random(seed)
    passage = rng.choices(["stone", "river", "cloud"], k=40)
    texts = [" ".join(rng.choices(["stone", "river", "cloud"], k=100) + passage * (i % 3)) for i in range(60)]
    return [*enumerate(texts), (70, "ab " * 300), (71, "ab " * 200), (72, "x y " * 200), (73, "x y " * 90), (5, texts[5])]


@pytest.mark.parametrize("operator, length, words", [(byte_dedup, 50, False), (substring_dedup, 13, True)])
def test_frequent_grams_are_spread(spark, monkeypatch, operator, length, words):
    """No bucket gets most windows, and the result is that of brute force."""
    monkeypatch.setattr(super_windows, "BUCKET_BYTES", 2000)
    rows = few_grams()
    docs = table(spark, rows)
    monkeypatch.setattr(super_windows, "SINGLE_WINDOWS", 100)
    windows = super_windows.Windows(length, 10 if not words else 2, words)
    windows, routes = super_windows.balance(docs, windows, super_windows.bucket_count(docs))
    assert routes.spread.any()
    sizes = {}
    for row in super_windows.send_windows(docs, windows, routes).collect():
        sizes[row["bucket_group"]] = sizes.get(row["bucket_group"], 0) + len(zstandard.decompress(row["text"]))
    assert max(sizes.values()) < 0.1 * sum(sizes.values())

    units = [text.encode().split() if words else text.encode() for _, text in rows]
    want = sorted((doc, len(text), sum(gone))
                  for (doc, _), text, gone in zip(rows, units, removed(units, [d for d, _ in rows], length)))
    got = operator.removal_digests(docs)
    assert sorted((r[0], r[1], r["n_removed"]) for r in got.collect()) == want


@pytest.mark.parametrize("length, gram, words", [(50, 10, False), (13, 2, True)])
def test_more_buckets_send_no_more(spark, sf01, length, gram, words):
    """Bytes sent hardly depend on the number of buckets, so they grow in proportion to the corpus."""
    docs = spark.read.parquet(f"{sf01}/documents.parquet").coalesce(1)
    sent = []
    for buckets in (256, 15_000):
        routes = super_windows.Routes(buckets, np.zeros(1, bool))
        rows = super_windows.send_windows(docs, super_windows.Windows(length, gram, words), routes)
        columns = ["buckets", "strings", "text", "copies"]
        sent.append(sum(len(row[c] or b"") for row in rows.select(*columns).collect() for c in columns))
    assert sent[1] < 1.1 * sent[0]


@pytest.mark.parametrize("length, gram, words", [(50, 10, False), (13, 2, True)])
def test_blocks_cut_the_same_windows(monkeypatch, length, gram, words):
    """Each window has the same minimiser and bytes however many units are cut at once."""
    windows = super_windows.Windows(length, gram, words)
    whole, counts, _ = super_windows._joined([(text or "").encode() for _, text in odd_texts()], windows)
    packed = np.frombuffer(whole, np.uint8)
    begins, ends = windows.units(packed)

    def cut():
        found = {}
        for key, text, first, count, start, end in zip(*super_windows.cut_strings(packed, counts, windows)):
            at = np.searchsorted(begins, start)
            assert ends[at + count + length - 2] == end
            found.update({(text, first + i): (key, begins[at + i]) for i in range(count)})
        return found

    want = cut()
    assert len(want) == np.maximum(counts - length + 1, 0).sum()
    for units in (1, 97):
        monkeypatch.setattr(super_windows, "UNITS_AT_ONCE", units)
        assert cut() == want


def test_cleaned_rows_keep_their_columns(spark):
    docs = table(spark, odd_texts())
    cleaned = substring_dedup.remove_repeats(docs)
    assert cleaned.columns == docs.columns
    assert cleaned.count() == docs.count()


@pytest.mark.parametrize("operator", [byte_dedup.removal_digests, substring_dedup.removal_digests,
                                      byte_dedup.remove_repeats, substring_dedup.remove_repeats])
def test_empty_table(spark, operator):
    assert operator(table(spark, odd_texts()).limit(0)).count() == 0


def test_transform_is_that_of_sorted_suffixes():
    """A repetitive text has few runs, and they spell the transform."""
    text = b"banana bandana " * 20
    cells, left = run_length_index.with_ends(np.frombuffer(text, np.uint8), np.array([len(text)]))
    index = run_length_index.build(cells, left)
    suffixes = sorted(range(len(text) + 1), key=lambda i: text[i:])
    assert np.repeat(index.symbols, index.sizes).tolist() == [text[i - 1] if i else 0 for i in suffixes]
    assert len(index.symbols) < 40


def test_matches_of_random_strings():
    rng = random.Random(5)
    for alphabet, length in ((b"ab", 3), (b"a", 8), (b"abc\0", 8), (b"abcdefgh", 3)):
        for _ in range(20):
            strings = [bytes(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(6)]
            strings += [strings[0][2:] or b"a", strings[1]]
            docs = [rng.randint(0, 5) for _ in strings]
            first = {}
            for s, d in zip(strings, docs):
                for i in range(len(s) - length + 1):
                    first[s[i:i + length]] = min(first.get(s[i:i + length], d), d)
            want = [first.get(s[i:i + length], d) for s, d in zip(strings, docs) for i in range(len(s))]
            got = run_length_index.smallest_documents(np.frombuffer(b"".join(strings), np.uint8),
                                                       np.array([len(s) for s in strings]), np.array(docs), length)
            assert got.tolist() == want
