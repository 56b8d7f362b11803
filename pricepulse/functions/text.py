"""Text helpers that reproduce the catalog job's string handling on the JVM."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that Python's str.strip() and str.split() treat as white space:
# the Unicode White_Space set plus the information separators U+001C..U+001F.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column | str) -> Column:
    """Trim Unicode white space at both ends, like Python's ``str.strip()``.

    Spark's plain ``trim`` only removes ASCII spaces; ``btrim`` with an explicit
    character set stays a JVM expression inside whole-stage codegen.
    """
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(PY_WHITESPACE))


def is_missing(col: Column | str) -> Column:
    """A required field is missing when it is null or the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(""))


def _fold(name: str | None) -> str | None:
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", name)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.casefold().split())


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Fold a label for grouping near-identical names.

    Compatibility decomposition, combining marks dropped, case folded, runs of
    white space collapsed to one space and the ends trimmed.  Spark has no
    Unicode normalisation built in, so this is an Arrow-batched pandas UDF; it
    is applied to distinct names only.
    """
    return names.map(_fold)
