"""Send the windows of texts to buckets so that equal windows meet.

A text is a row of units (words or bytes) and a window is ``length``
consecutive ones.  The smallest hash among a window's short grams, its
minimiser, depends on its content alone, so equal windows have equal
minimisers.  Neighbouring windows mostly share theirs and travel together, as
one packed string, to the bucket of the minimiser.

Some grams are so frequent that their bucket would grow with the corpus.
Windows are therefore counted first, in cells of minimisers.  Grams of full
cells become minimisers only where a window has no other gram.  Windows of
cells that are still full travel one by one, to a bucket chosen by their whole
content.

Buckets stay small however large the corpus is, so there are many.  They travel
in groups: a batch of documents sends one row to each group, and a task opens
its group bucket by bucket.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepulse.llm.screening import may_be_in
from pricepulse.session import materialize

KINDS = {T.LongType: pa.int64(), T.StringType: pa.string(), T.BinaryType: pa.binary()}
BASE = 0x9E3779B97F4A7C15
BATCH_BYTES = 4_000_000
ROWS_AT_ONCE = 500  # rows of an Arrow batch that are copied into Python together
UNITS_AT_ONCE = 1 << 18  # units whose windows are found together
BUCKET_BYTES = 500_000  # text of the documents whose windows one bucket gets, on average
SINGLE_WINDOWS = 40_000  # windows that travel one by one, in each of their buckets on average
FEWEST_GROUPS, GROUP_BUCKETS = 256, 80  # groups, where there are enough buckets, and buckets in each at most
CELL_BUCKETS, MOST_CELLS = 4, 1 << 20  # buckets for each cell in which windows are counted, and cells at most
AVOID, SPREAD = 1.5, 2.0  # a cell is full with so many times the average number of windows
LAST = np.uint64(1 << 63)  # added to the hashes of avoided grams


@dataclass(frozen=True)
class Windows:
    """How texts are cut into units and windows."""

    length: int  # units in a window
    gram: int  # units in a gram
    words: bool  # units are words, else bytes
    avoided: np.ndarray | None = None  # for each cell, whether its grams come after all others

    def units(self, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of each unit of a packed text; words are joined by one space."""
        if not self.words:
            places = np.arange(len(packed) + 1)
            return places[:-1], places[1:]
        spaces = np.flatnonzero(packed == 32)
        return np.append(0, spaces + 1), np.append(spaces, len(packed))

    def grams(self, packed: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each ``gram`` consecutive units, those of avoided grams being the largest."""
        h = self._hashes(packed, starts, ends)
        h >>= np.uint64(1)
        if self.avoided is not None:
            h[self.avoided[h % np.uint64(len(self.avoided))]] |= LAST
        return h

    def _hashes(self, packed: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Byte grams have 8 to 16 bytes."""
        if self.words:
            return RangeHash(packed).of(starts[:len(starts) - self.gram + 1], ends[self.gram - 1:])
        eight = np.ndarray(max(len(packed) - 7, 0), "<u8", packed, strides=(1,))
        h = eight[:len(packed) - self.gram + 1] * np.uint64(BASE)
        h ^= eight[self.gram - 8:]
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xFF51AFD7ED558CCD)
        return h

    def pack(self, text: bytes) -> bytes:
        return b" ".join(text.split()) if self.words else text

    def count(self, packed: bytes) -> int:
        return (packed.count(b" ") + 1 if packed else 0) if self.words else len(packed)

    @property
    def joint(self) -> bytes:
        return b" " if self.words else b""


BLOCK = 4096


@lru_cache(maxsize=4)
def _powers(factor: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``factor`` modulo 2^64: the first BLOCK, and those of each block's first place."""
    low = np.full(BLOCK, factor, np.uint64)
    high = np.full(blocks, pow(factor, BLOCK, 1 << 64), np.uint64)
    low[0] = high[0] = 1
    return np.cumprod(low), np.cumprod(high)


class RangeHash:
    """64-bit hashes of any byte ranges of a text, equal for equal bytes."""

    def __init__(self, text: np.ndarray):
        blocks = len(text) // BLOCK + 1
        low, high = _powers(BASE, 1 << blocks.bit_length())
        self.inverse = _powers(pow(BASE, -1, 1 << 64), 1 << blocks.bit_length())
        self.sums = np.zeros(len(text) + 1, np.uint64)
        terms = self.sums[1:]
        np.add(text, np.uint64(1), out=terms)
        for block, at in enumerate(range(0, len(text), BLOCK)):
            part = terms[at:at + BLOCK]
            part *= low[:len(part)] * high[block]
        np.cumsum(terms, out=terms)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        low, high = self.inverse
        h = self.sums[ends] - self.sums[starts]
        h *= low[starts % BLOCK]
        h *= high[starts // BLOCK]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def cut_strings(packed: np.ndarray, counts: np.ndarray, windows: Windows) -> tuple[np.ndarray, ...]:
    """The strings of joined texts with ``counts`` units each.

    Returns, per string: its minimiser, its text, the unit of the text it
    starts at, its number of windows, and its first byte and end.  Long inputs
    are cut block by block, so that memory stays small; a string that crosses
    the end of a block becomes two.
    """
    starts, ends = windows.units(packed)
    if len(starts) < windows.length:
        return (np.zeros(0, np.int64),) * 6
    blocks = [_cut_block(packed, starts, ends, first, counts, windows)
              for first in range(0, len(starts) - windows.length + 1, UNITS_AT_ONCE)]
    return tuple(map(np.concatenate, zip(*blocks)))


def _cut_block(packed: np.ndarray, starts: np.ndarray, ends: np.ndarray, begin: int, counts: np.ndarray,
               windows: Windows) -> tuple[np.ndarray, ...]:
    """The strings of the windows that start at the UNITS_AT_ONCE units from ``begin`` on."""
    end = min(begin + UNITS_AT_ONCE + windows.length - 1, len(starts))
    starts, ends = starts[begin:end], ends[begin:end]
    grams = windows.grams(packed[starts[0]:ends[-1]], starts - starts[0], ends - starts[0])
    smallest = sliding_minimum(grams, windows.length - windows.gram + 1)
    text_ends = np.cumsum(counts)
    text_begins = text_ends - counts
    here = np.minimum(text_ends, end) - np.maximum(text_begins, begin)
    text_of = np.repeat(np.arange(len(counts)), np.maximum(here, 0))
    inside = text_of[:len(smallest)] == text_of[windows.length - 1:]
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (smallest[1:] != smallest[:-1]) | (text_of[1:len(smallest)] != text_of[:len(smallest) - 1])
    at = np.flatnonzero(first)
    stops = np.flatnonzero(inside & np.append(first[1:] | ~inside[1:], True))
    return (smallest[at], text_of[at], begin + at - text_begins[text_of[at]], stops - at + 1, starts[at],
            ends[stops + windows.length - 1])


def bucket_count(docs: DataFrame) -> int:
    """Buckets for the windows of ``docs``, in proportion to its text."""
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(1, -(-total // BUCKET_BYTES))


def _squeeze(*columns: np.ndarray) -> bytes:
    """Three columns of numbers, the first one mostly ascending, in few bytes."""
    table = np.stack([np.diff(columns[0], prepend=0), *columns[1:]]).astype("<i8")
    return zstandard.compress(table.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _expand(blob: bytes) -> np.ndarray:
    """The columns given to ``_squeeze``, shape (3, n)."""
    table = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(8, -1).T.copy().view("<i8").reshape(3, -1)
    table[0] = np.cumsum(table[0])
    return table


def _batches(stream: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Texts and ids of some documents at a time, in the order of their ids."""
    def ordered() -> tuple[list[bytes], np.ndarray]:
        numbers = np.array(ids, np.int64)
        order = np.argsort(numbers, kind="stable")
        return [texts[i] for i in order], numbers[order]

    texts, ids, held = [], [], 0
    for rows in (batch.slice(at, ROWS_AT_ONCE) for batch in stream for at in range(0, len(batch), ROWS_AT_ONCE)):
        for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
            texts.append(text)
            ids.append(doc_id)
            held += len(text)
            if held > BATCH_BYTES:
                yield ordered()
                texts, ids, held = [], [], 0
    if texts:
        yield ordered()


def _joined(texts: list[bytes], windows: Windows) -> tuple[bytes, np.ndarray, list[int]]:
    """The packed texts as one, the units of each, and which texts have any."""
    packed = [windows.pack(t) for t in texts]
    filled = [i for i, p in enumerate(packed) if p]
    return (windows.joint.join([packed[i] for i in filled]),
            np.array([windows.count(packed[i]) for i in filled], np.int64), filled)


def _readable(docs: DataFrame) -> DataFrame:
    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    return rows.select("doc_id", F.encode("text", "UTF-8").alias("text"))


def window_counts(docs: DataFrame, windows: Windows, cells: int) -> np.ndarray:
    """The number of windows whose minimiser belongs to each cell."""
    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for texts, _ in _batches(stream):
            whole, counts, _ = _joined(texts, windows)
            keys, _, _, sizes, _, _ = cut_strings(np.frombuffer(whole, np.uint8), counts, windows)
            np.add.at(total, (keys % np.uint64(cells)).astype(np.int64), sizes)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": used.astype(np.int32), "windows": total[used]})

    found = _readable(docs).mapInArrow(run, "cell int, windows long").groupBy("cell").agg(
        F.sum("windows").alias("windows")).toArrow()
    total = np.zeros(cells, np.int64)
    total[found["cell"].to_numpy()] = found["windows"].to_numpy()
    return total


@dataclass(frozen=True)
class Routes:
    """Where windows go."""

    buckets: int
    spread: np.ndarray  # for each cell of minimisers, whether its windows travel one by one
    singles: int = 0  # further buckets, for those windows

    @property
    def groups(self) -> int:
        every = self.buckets + self.singles
        return min(every, max(FEWEST_GROUPS, -(-every // GROUP_BUCKETS)))


def balance(docs: DataFrame, windows: Windows, buckets: int) -> tuple[Windows, Routes]:
    """``windows`` with the grams to avoid, and the routes of all windows."""
    cells = min(-(-buckets // CELL_BUCKETS), MOST_CELLS)
    none = Routes(buckets, np.zeros(cells, bool))
    if cells <= AVOID:
        return windows, none
    counts = window_counts(docs, windows, cells)
    full = counts > AVOID * counts.mean()
    if not full.any():
        return windows, none
    windows = replace(windows, avoided=full)
    counts = window_counts(docs, windows, cells)
    spread = counts > SPREAD * counts.mean()
    return windows, Routes(buckets, spread, -(-int(counts[spread].sum()) // SINGLE_WINDOWS))


@dataclass(frozen=True)
class Strings:
    """Strings of some joined texts: document, first unit, number of windows, first byte, end, and bucket."""

    docs: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    buckets: np.ndarray

    def __getitem__(self, chosen: np.ndarray) -> Strings:
        return Strings(*(column[chosen] for column in vars(self).values()))

    def __add__(self, other: Strings) -> Strings:
        return Strings(*map(np.concatenate, zip(vars(self).values(), vars(other).values())))


def _one_by_one(strings: Strings, whole: bytes, windows: Windows, routes: Routes) -> Strings:
    """Each window of the given strings as a string of its own."""
    packed, sizes = np.frombuffer(whole, np.uint8), strings.counts
    begins, ends = windows.units(packed)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.repeat(np.searchsorted(begins, strings.starts), sizes) + place
    a, b = begins[at], ends[at + windows.length - 1]
    bucket = RangeHash(packed).of(a, b) % np.uint64(routes.singles)
    return Strings(np.repeat(strings.docs, sizes), np.repeat(strings.firsts, sizes) + place, np.ones_like(at), a, b,
                   routes.buckets + bucket.astype(np.int64))


SENT = "bucket_group int, buckets binary, strings binary, text binary, copies binary"


def send_windows(docs: DataFrame, windows: Windows, routes: Routes) -> DataFrame:
    """Packed strings: one row per batch of documents and group of buckets.

    If documents of a batch have the same string, only the one with the
    smallest id sends it; the others report the place as a copy, which needs no
    search.  A passage in very many documents thus reaches its bucket once per
    batch.
    """
    gap, groups = len(windows.joint), routes.groups

    def pack(texts: list[bytes], ids: np.ndarray) -> pa.RecordBatch:
        whole, counts, filled = _joined(texts, windows)
        keys, text_of, firsts, sizes, starts, ends = cut_strings(np.frombuffer(whole, np.uint8), counts, windows)
        owners = ids[filled][text_of] if len(text_of) else np.zeros(0, np.int64)
        found = Strings(owners, firsts, sizes, starts, ends, (keys % np.uint64(routes.buckets)).astype(np.int64))
        alone = routes.spread[(keys % np.uint64(len(routes.spread))).astype(np.int64)]
        if alone.any():
            found = found[~alone] + _one_by_one(found[alone], whole, windows, routes)
        seen: dict[bytes, int] = {}
        smallest = np.fromiter((seen.setdefault(whole[a:b], d) for a, b, d in zip(
            found.starts.tolist(), found.ends.tolist(), found.docs.tolist())), np.int64, len(found.docs))
        copy = found.docs > smallest
        del seen
        sent = found[~copy]
        sent = sent[np.lexsort((sent.buckets, sent.buckets % groups))]  # documents stay in the order of their ids
        rows = []
        for mine in np.split(np.arange(len(sent.docs)), np.flatnonzero(np.diff(sent.buckets % groups)) + 1):
            if len(mine):
                part = sent[mine]
                new = np.flatnonzero(np.append(True, np.diff(part.buckets) != 0))
                text = windows.joint.join([whole[a:b] for a, b in zip(part.starts.tolist(), part.ends.tolist())])
                rows.append([int(part.buckets[0] % groups),
                             _squeeze(part.buckets[new], np.diff(new, append=len(mine)),
                                      np.add.reduceat(part.ends - part.starts + gap, new)),
                             _squeeze(part.docs, part.firsts, part.counts), zstandard.compress(text, 3), None])
        if copy.any():
            rows[int(ids[0]) % len(rows)][-1] = _squeeze(*_runs(found[copy]))
        columns = list(zip(*rows)) or [[]] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(columns)],
            ["bucket_group", "buckets", "strings", "text", "copies"])

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, ids in _batches(stream):
            yield pack(texts, ids)

    return _readable(docs).mapInArrow(run, SENT)


def _runs(copies: Strings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first unit and number of windows of strings, neighbours joined."""
    copies = copies[np.lexsort((copies.firsts, copies.docs))]
    after = copies.firsts + copies.counts
    new = np.flatnonzero(np.append(True, (copies.docs[1:] != copies.docs[:-1]) | (copies.firsts[1:] != after[:-1])))
    return copies.docs[new], copies.firsts[new], np.add.reduceat(copies.counts, new)


@dataclass
class Bucket:
    """The strings that one bucket got, in the order of their documents' ids."""

    text: bytes
    docs: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray


def open_buckets(table: pa.Table, windows: Windows) -> Iterator[Bucket]:
    """The buckets of a group, one at a time."""
    parts, gap = defaultdict(list), len(windows.joint)
    for head, strings, text in zip(*(table.column(c).to_pylist() for c in ("buckets", "strings", "text"))):
        buckets, counts, sizes = _expand(head)
        strings, text = _expand(strings), memoryview(zstandard.decompress(text))
        for bucket, end, n, stop, size in zip(*(c.tolist() for c in (buckets, np.cumsum(counts), counts, np.cumsum(sizes), sizes))):
            parts[bucket].append((strings[:, end - n:end], text[stop - size:stop - gap]))
    for bucket in list(parts):
        columns, texts = zip(*parts.pop(bucket))
        docs, firsts, counts = np.concatenate(columns, axis=1)
        text, order = windows.joint.join(texts), np.argsort(docs, kind="stable")
        starts, ends = windows.units(np.frombuffer(text, np.uint8))
        last = np.cumsum(counts + windows.length - 1)
        a, b = starts[last - counts - windows.length + 1], ends[last - 1]
        yield Bucket(windows.joint.join([text[x:y] for x, y in zip(a[order].tolist(), b[order].tolist())]),
                     docs[order], firsts[order], counts[order])


SPANS = "doc_id long, begin int, end int"


def _table(docs: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Table:
    return pa.table({"doc_id": docs, "begin": begins.astype(np.int32), "end": ends.astype(np.int32)})


def spans(bucket: Bucket, repeated: np.ndarray, windows: Windows) -> pa.Table:
    """The runs of units covered by windows marked in ``repeated``."""
    string = np.repeat(np.arange(len(bucket.counts)), bucket.counts)
    place = np.arange(len(string)) - np.repeat(np.cumsum(bucket.counts) - bucket.counts, bucket.counts)
    fresh = np.append(True, string[1:] != string[:-1])
    begins = np.flatnonzero(repeated & (fresh | ~np.append(False, repeated[:-1])))
    stops = np.flatnonzero(repeated & np.append(fresh[1:] | ~repeated[1:], True))
    first = bucket.firsts[string[begins]]
    return _table(bucket.docs[string[begins]], first + place[begins], first + place[stops] + windows.length)


def copied_spans(table: pa.Table, windows: Windows) -> pa.Table:
    """The runs of units that were found to be copies before they were sent."""
    copies = [_expand(c) for c in table.column("copies").to_pylist() if c is not None]
    docs, firsts, counts = np.concatenate([np.zeros((3, 0), np.int64), *copies], axis=1)
    return _table(docs, firsts, firsts + counts + windows.length - 1)


def repeated_spans(docs: DataFrame, windows: Windows, mark: Callable[[Bucket, Windows], np.ndarray]) -> DataFrame:
    """Runs of units, per document, that repeat an earlier document: (doc_id, begin, end).

    ``mark`` tells, for each window of a bucket, whether a document with a
    smaller id has it too.
    """
    windows, routes = balance(docs, windows, bucket_count(docs))

    def search(table: pa.Table) -> pa.Table:
        found = [spans(bucket, mark(bucket, windows), windows) for bucket in open_buckets(table, windows)]
        return pa.concat_tables([copied_spans(table, windows), *found])

    return send_windows(docs, windows, routes).groupBy("bucket_group").applyInArrow(search, SPANS)


def with_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Texts as UTF-8 with the runs found in them (``begins``, ``ends``).

    The other columns of ``docs`` travel as the struct ``row``.  Most texts
    without a run are told by a filter and need not be sent anywhere.
    """
    by_doc = materialize(found.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans")), "found-runs")
    rows = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"),
                       F.encode("text", "UTF-8").alias("text"))
    has_runs = may_be_in(F.xxhash64("row.doc_id"), by_doc.select(F.xxhash64("doc_id").alias("key")))
    joined = rows.where(has_runs).join(by_doc, F.col("row.doc_id") == F.col("doc_id"), "left").select("row", "text", "spans")
    whole = rows.where(~has_runs).withColumn("spans", F.lit(None).cast(by_doc.schema["spans"].dataType))
    return joined.unionByName(whole).select("row", "text", F.col("spans.begin").alias("begins"), F.col("spans.end").alias("ends"))


def map_spans(docs: DataFrame, found: DataFrame, run: Callable[[bytes, np.ndarray, np.ndarray], tuple],
              schema: str) -> DataFrame:
    """``row`` and the columns of ``schema`` that ``run`` makes of each text and the runs found in it."""
    joined = with_spans(docs, found)
    fields = T.StructType.fromDDL(schema)
    kinds = [KINDS[type(f.dataType)] for f in fields]

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            results = [run(text or b"", np.array(b or [], np.int64), np.array(e or [], np.int64))
                       for text, b, e in zip(*(batch.column(c).to_pylist() for c in ("text", "begins", "ends")))]
            columns = list(zip(*results)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, columns, kinds)],
                                             ["row", *fields.names])

    return joined.mapInArrow(batches, T.StructType([joined.schema["row"], *fields.fields]))


def covered(begins: np.ndarray, ends: np.ndarray, units: int) -> np.ndarray:
    """Which units lie in any of the runs."""
    depth = np.zeros(units + 1, np.int64)
    np.add.at(depth, np.minimum(begins, units), 1)
    np.add.at(depth, np.minimum(ends, units), -1)
    return np.cumsum(depth[:-1]) > 0
