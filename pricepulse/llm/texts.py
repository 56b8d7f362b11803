"""Apply a function to whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def map_texts(docs: DataFrame, run: Callable[[list[bytes]], dict], schema: str) -> DataFrame:
    """One row per document: ``doc_id`` and the columns of ``schema`` that ``run`` returns.

    ``run`` gets the UTF-8 texts of a batch (null: empty) and returns one list
    or array per column.  ``doc_id`` passes through unchanged, nulls included.
    """
    fields = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(schema).fields])

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            columns = run(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c) for c in columns.values())], ["doc_id", *columns])

    return docs.select("doc_id", F.encode("text", "UTF-8").alias("text")).mapInArrow(batches, fields)
