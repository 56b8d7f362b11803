"""Operators on whole documents against brute-force versions over small odd tables."""

import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricepulse.llm import bpe, exact_dedup, packing, quality, queries, screening, sharding, simhash
from tests.llm.corpus import by_id, odd_texts, table

ROWS = odd_texts()


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def test_exact_copies(spark):
    groups = defaultdict(list)
    for doc, text in ROWS:
        groups["".join(words(text))].append((-len(text or ""), doc is None, doc or 0, doc))
    want = Counter((doc, min(group)[3], len(group)) for group in groups.values() for *_, doc in group)
    got = exact_dedup.deduplicate(table(spark, ROWS)).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in got) == want
    assert {r["doc_id"] for r in got if r["kept"]} == {min(group)[3] for group in groups.values()}
    assert exact_dedup.deduplicate(table(spark, ROWS).limit(0)).count() == 0


def test_only_one_of_repeated_rows_stays(spark):
    rows = [(1, "one two"), (1, "one two"), (2, "onetwo"), (None, "three"), (None, "three"), (3, None), (4, "")]
    docs = table(spark, rows)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, "three"), (1, "one two"), (3, None)]


def test_filter_of_repeated_digests_loses_none(spark, monkeypatch):
    """With many copies, or more than a filter is made for, the result is the same."""
    rows = [(i, f"text {i % 700} " * (i % 3 + 1)) for i in range(2000)]
    monkeypatch.setattr(screening, "KEYS_PER_FILTER", 100)
    want = sorted(map(tuple, exact_dedup.deduplicate(table(spark, rows)).collect()))
    monkeypatch.setattr(screening, "SHIPPED_KEYS", 10)
    assert sorted(map(tuple, exact_dedup.deduplicate(table(spark, rows)).collect())) == want


def test_near_copies(spark):
    def fingerprint(text):
        units = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(units[i:i + 4]) for i in range(max(len(units) - 3, 1))] if units else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(doc, fingerprint(text)) for doc, text in ROWS if doc is not None]
    component = {doc: doc for doc, _ in prints}
    for _ in prints:
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 4:
                    component[a] = component[b] = min(component[a], component[b])
    got = [r for r in simhash.near_duplicates(table(spark, ROWS)).collect() if r["doc_id"] is not None]
    assert Counter((r["doc_id"], int(r["fingerprint"], 16)) for r in got) == Counter(prints)
    assert {r["doc_id"]: r["component_id"] for r in got} == component


def test_near_copies_keep_rows_without_an_id(spark):
    rows = [(1, "one two three"), (2, "one two three"), (None, "one two three"), (None, "four five six"), (None, None)]
    docs = table(spark, rows)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {rows[0], *rows[3:]}


def test_tokens_round_trip(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    encoding: tiktoken.Encoding = bpe.rank_encoding(ranks)
    decoded = bpe.decode_documents(bpe.encode_documents(table(spark, ROWS), ranks), ranks).collect()
    assert Counter((r["doc_id"], tuple(r["ids"]), bytes(r["bytes"])) for r in decoded) == Counter(
        (doc, tuple(encoding.encode_ordinary(text or "")), (text or "").encode()) for doc, text in ROWS)
    for _, text in ROWS:
        parts = list(bpe.safe_parts(text or "", 20))
        assert "".join(parts) == (text or "")
        assert sum(map(encoding.encode_ordinary, parts), []) == encoding.encode_ordinary(text or "")


def test_shards_are_gapless_and_grow_in_place(spark):
    rows = [*ROWS, *((i, f"text {i}") for i in range(100, 1100))]
    got = sharding.assign_shards(table(spark, rows)).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 8)
    assert len(got) == len(rows) and set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 60 < sum(r["grown_shard"] == 8 for r in got) < 170


def test_quality_measures(spark):
    def measures(text):
        units = words(text)
        windows = [tuple(units[i:i + 5]) for i in range(len(units) - 4)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        return (len(units), sum(map(len, units)), sum(c in "#*$%&|<>" for c in text or ""),
                len(lines) - len(set(lines)), len(repeated), len(units) < 10 or 100 * len(repeated) > 20 * len(units))

    rows = [*ROWS, (50, "a # b\nx | y\na # b\n\n" * 9), (51, "one two three four five six " * 300)]
    got = quality.judge_documents(table(spark, rows)).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert Counter((r["doc_id"], *(r[n] for n in names)) for r in got) == Counter(
        (doc, *measures(text)) for doc, text in rows)
    assert not any(r["kept"] and r["base_failed"] for r in got)


def test_token_pieces_are_those_of_the_tokenizer(spark):
    """Ids, cuts and places of each piece, against the tokenizer's own library."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    odd = ["don't  stop\t\n now  ", "a\x1c b\x85c\u00a0 d\u2003e", "<|endoftext|> x", "字。\n" * 3000, "\r\n\r\n", "é" * 5000, "  7 8"]
    rows = [*ROWS, *enumerate(odd, 100)]
    want = Counter()
    for doc, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        first = len(ids) % 1024 or 1024
        for piece, start in enumerate([0, *range(first, len(ids), 1024)]):
            part = ids[start:start + 1024] if piece else ids[:first]
            want[doc, piece, start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))] += 1
    got = packing.pack(table(spark, rows), queries.token_ranks()).collect()
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= -(-sum(r["length"] for r in got) // 1024) + 1


def test_round_trip_digests(spark):
    ranks = queries.token_ranks()
    encoding = bpe.rank_encoding(ranks)
    got = bpe.round_trip_digests(table(spark, ROWS), ranks).collect()
    sha = lambda data: hashlib.sha256(data).hexdigest()
    ids = {text: encoding.encode_ordinary(text or "") for _, text in ROWS}
    assert Counter(map(tuple, got)) == Counter(
        (doc, len(ids[text]), sha(" ".join(map(str, ids[text])).encode()), sha((text or "").encode())) for doc, text in ROWS)


def test_any_visible_character_ends_a_part():
    encoding, text = bpe.rank_encoding(queries.token_ranks()), "字。\n" * 2000 + "é é"
    parts = list(bpe.safe_parts(text, 100))
    assert len(parts) > 50 and sum(map(encoding.encode_ordinary, parts), []) == encoding.encode_ordinary(text)


def test_shards_keep_sizes_checksums_and_columns(spark, tmp_path):
    got = sharding.assign_shards(table(spark, ROWS)).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter(
        (doc, len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for doc, text in ROWS)
    docs = table(spark, ROWS).withColumn("shard", F.lit("own"))
    sharding.write_shards(docs, f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(written.columns) == sorted([*docs.columns, "_shard"])
    assert written.where("shard = 'own'").count() == len(ROWS)


@pytest.mark.parametrize("operator", [
    simhash.near_duplicates, simhash.keep_one_of_each, exact_dedup.drop_copies, quality.judge_documents,
    quality.keep_good_documents, lambda docs: sharding.assign_shards(docs), lambda docs: packing.pack(docs, queries.token_ranks()),
    lambda docs: bpe.round_trip_digests(docs, queries.token_ranks())])
def test_empty_table(spark, operator):
    assert operator(table(spark, ROWS).limit(0)).count() == 0


def test_keys_of_near_fingerprints_meet(spark):
    """All pairs of fingerprints up to four bits apart are linked, as comparing all would."""
    rng = random.Random(8)
    values = [rng.getrandbits(64) for _ in range(300)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), i % 6 + 1)) for i, v in enumerate(values)]
    signed = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)]
    links = simhash.near_links(spark.createDataFrame(signed, "simhash long, id long"), 4).collect()
    group = {i: i for i in range(len(values))}
    for _ in range(3):
        for r in links:
            group[r["high"]] = group[r["low"]] = min(group[r["high"]], group[r["low"]])
    near = {(i, i + 300) for i in range(300) if (values[i] ^ values[i + 300]).bit_count() <= 4}
    assert {(i, i + 300) for i in range(300) if group[i] == group[i + 300]} == near
