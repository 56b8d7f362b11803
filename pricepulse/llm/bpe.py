"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepulse.llm.texts import map_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No match of PATTERN reaches from a visible character into the white space
# after it, so a text may be cut there without changing its tokens.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")
LONG_TEXT = 100_000


@lru_cache(maxsize=4)
def rank_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's contents, without special tokens."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("rank-file", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def safe_parts(text: str, length: int = LONG_TEXT) -> Iterator[str]:
    """Cut a text into parts of about ``length`` characters whose tokens are those of the whole.

    A part is longer where the text offers no safe place to cut.
    """
    start = 0
    while len(text) - start > length:
        cut = SAFE_CUT.search(text, start + length)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    ids: list[int] = []
    for part in safe_parts(text):
        ids += encoding.encode_ordinary(part)
    return ids


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token ids of each whole text: ``doc_id`` and ``ids`` (array of int).

    A null text counts as empty and has no tokens.  Repeated rows are encoded
    each; other columns are not read.
    """
    def run(texts: list[bytes]) -> dict:
        encoding = rank_encoding(ranks)
        return {"ids": pa.array([encode(encoding, text.decode()) for text in texts], pa.list_(pa.int32()))}

    return map_texts(docs, run, "ids array<int>")


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """The bytes of each row's ``ids``, beside its other columns, as ``bytes``.

    Bytes, not text: the tokens of a cut document may end inside a character.
    """
    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        encoding = rank_encoding(ranks)
        return ids.map(lambda i: encoding.decode_bytes([] if i is None else i.tolist()))

    return encoded.withColumn("bytes", decode("ids"))


def round_trip_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode and decode each whole text in one pass and return the digests of both.

    ``ids_sha256`` is over the decimal ids joined by one space,
    ``decoded_sha256`` over the decoded bytes.  Null texts count as empty.
    """
    def run(texts: list[bytes]) -> dict:
        encoding = rank_encoding(ranks)
        decimal = _decimals(encoding.n_vocab)
        counts, of_ids, of_bytes = [], [], []
        for text in texts:
            ids = encode(encoding, text.decode())
            counts.append(len(ids))
            of_ids.append(hashlib.sha256(" ".join([decimal[i] for i in ids]).encode()).hexdigest())
            of_bytes.append(hashlib.sha256(encoding.decode_bytes(ids)).hexdigest())
        return {"n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(of_ids, pa.string()),
                "decoded_sha256": pa.array(of_bytes, pa.string())}

    return map_texts(docs, run, "n_tokens long, ids_sha256 string, decoded_sha256 string")


@lru_cache(maxsize=1)
def _decimals(n: int) -> list[str]:
    return [str(i) for i in range(n)]
