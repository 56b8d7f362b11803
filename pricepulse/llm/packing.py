"""Pack tokenised documents into few sequences of a fixed length."""

from __future__ import annotations

import sys
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepulse.llm import bpe
from pricepulse.llm.configuration_lp import Plan, plan_sequences
from pricepulse.llm.numbering import with_group_index
from pricepulse.session import materialize

SEQUENCE_LENGTH = 1024
END_OF_TEXT = 2


def _as_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit numbers."""
    cells = array("I", ids)
    if sys.byteorder == "big":
        cells.byteswap()
    return cells.tobytes()


def pieces(docs: DataFrame, ranks: bytes, length: int = SEQUENCE_LENGTH, end: int = END_OF_TEXT) -> DataFrame:
    """Documents as token pieces of at most ``length``: place, size and checksum of each.

    ``ranks`` is the contents of a rank file.  Each document ends with the id
    ``end``.  One that is too long is cut so that only its first piece may be
    shorter than ``length``.
    """
    fields = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "piece int, start long, length int, ids_crc32 long").fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = bpe.rank_encoding(ranks)
        for batch in batches:
            source, rows = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = _as_bytes([*bpe.encode(encoding, text or ""), end])
                size = len(ids) // 4
                bounds = [0, *range(size % length or length, size + 1, length)] if size > length else [0, size]
                for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    source.append(i)
                    rows.append((k, a, b - a, zlib.crc32(ids[4 * a:4 * b])))
            columns = zip(*rows) if rows else [[]] * 4
            kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(source, pa.int64())),
                 *(pa.array(c, k) for c, k in zip(columns, kinds))], fields.names)

    return docs.select("doc_id", "text").mapInArrow(cut, fields)


def place(numbered: DataFrame, plan: Plan) -> DataFrame:
    """Give each piece, by its length and its number among those, a sequence and an offset."""
    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.locate(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return numbered.withColumn("_at", find("length", "rank")).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
        "_at.sequence_id", "_at.offset")


def pack(docs: DataFrame, ranks: bytes, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece with its sequence and its offset there, gapless from 0.

    Only the number of pieces of each length, at most ``length`` numbers, goes
    to the planner; pieces find their places from their number within their
    length.  Null and empty texts are one closing id.  Repeated rows are packed
    each; other columns are not read; an empty table gives no rows.
    """
    cut = materialize(pieces(docs, ranks, length), "token-pieces")
    counts = np.zeros(length + 1, np.int64)
    for row in cut.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    numbered = with_group_index(cut, "length", ["doc_id", "piece", "ids_crc32"], "rank")
    return place(numbered, plan_sequences(counts))
