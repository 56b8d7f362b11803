"""Exact deduplication of an incoming batch against an immutable snapshot."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepulse.llm import fuse_filter, screening
from pricepulse.llm.screening import build_filters, in_buckets
from pricepulse.session import materialize

SPACES = " \t\n\x0b\x0c\r"


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for space in SPACES:
        out = F.replace(out, F.lit(space), F.lit(""))
    return out


def text_groups(rows: DataFrame) -> DataFrame:
    """One row per digest: its number of rows and the row that stays among them."""
    return rows.groupBy("text_sha256").agg(
        F.min(F.struct((-F.col("n_chars")).alias("rank"), F.col("doc_id").isNull().alias("no_id"),
                       F.col("doc_id").alias("doc_id"))).alias("best"),
        F.count(F.lit(1)).alias("size"))


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    return in_buckets(groups.withColumn("key", F.xxhash64("text_sha256")), buckets)


def screen(incoming: DataFrame, filters: DataFrame) -> DataFrame:
    """Incoming digests with ``maybe_stored``: false for those surely not in the snapshot."""
    def test(batch: pd.DataFrame, of_bucket: pd.DataFrame) -> pd.DataFrame:
        keys = batch["key"].to_numpy(np.int64).view(np.uint64)
        found = fuse_filter.contains(of_bucket["filter"].iloc[0], keys) if len(of_bucket) else np.zeros(len(keys), bool)
        return pd.DataFrame({"text_sha256": batch["text_sha256"], "maybe_stored": found})

    return incoming.select("bucket", "key", "text_sha256").groupBy("bucket").cogroup(
        filters.groupBy("bucket")).applyInPandas(test, "text_sha256 string, maybe_stored boolean")


def merge_groups(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The groups of both sides, with those of equal texts joined into one.

    Only digests that pass the snapshot's filters are looked up in it.
    """
    buckets = max(1, -(-stored.count() // screening.KEYS_PER_FILTER))
    stored, incoming = _bucketed(stored, buckets), _bucketed(incoming, buckets)
    filters = materialize(build_filters(stored), "snapshot-filters")
    screened = materialize(incoming.join(screen(incoming, filters), "text_sha256"), "screened")
    positives = screened.where("maybe_stored").select(
        "text_sha256", F.col("best").alias("new_best"), F.col("size").alias("new_size"))
    joined = stored.join(positives, "text_sha256", "full_outer").select(
        "text_sha256", F.least("best", "new_best").alias("best"),
        (F.coalesce("size", F.lit(0)) + F.coalesce("new_size", F.lit(0))).alias("size"))
    return joined.unionByName(screened.where("NOT maybe_stored").select("text_sha256", "best", "size"))


def check_bytes(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Digests with ``same``: whether all their texts are equal byte for byte.

    A filter of the repeated digests leaves out nearly all other texts.  Each
    task then reduces the copies it holds, so a text with very many copies is
    not gathered in one place.
    """
    repeated = materialize(groups.where("size > 1").select(F.xxhash64("text_sha256").alias("key")), "repeated-digests")
    text = docs.select(normalised(F.col("text")).alias("text")).withColumn("text_sha256", F.sha2("text", 256))
    return text.where(screening.may_be_in(F.xxhash64("text_sha256"), repeated)).groupBy("text_sha256").agg(
        (F.min("text") == F.max("text")).alias("same"))


def deduplicate(docs: DataFrame, is_stored: Column | None = None) -> DataFrame:
    """One row per document with the row that stays of its group of equal texts.

    Texts are equal if they agree without white space; of them, the longest
    original text stays, then the smallest ``doc_id``.  ``is_stored`` marks the
    rows of the immutable snapshot; the others are the incoming batch.  By
    default a hash of the id decides, and any split gives the same result.

    Null texts are equal to empty ones.  Rows without an id stay only if no
    equal text of the same length has one.  Rows that repeat both id and text
    stay or go together.  Other columns are not read; an empty table gives no
    rows.
    """
    if is_stored is None:
        is_stored = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(docs.select("doc_id", F.char_length(text).alias("n_chars"),
                                   F.sha2(normalised(F.col("text")), 256).alias("text_sha256"),
                                   F.coalesce(is_stored, F.lit(False)).alias("stored")), "text-digests")
    groups = materialize(merge_groups(text_groups(rows.where("stored")), text_groups(rows.where("NOT stored"))),
                         "text-groups")
    checked = groups.join(check_bytes(docs, groups), "text_sha256", "left").select(
        "text_sha256", F.col("best.doc_id").alias("keep_id"), (-F.col("best.rank")).alias("keep_chars"),
        F.when(F.coalesce("same", F.lit(True)), F.col("size")).otherwise(
            F.raise_error(F.lit("two different texts share a digest"))).alias("group_size"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("keep_chars"))
    return rows.join(checked, "text_sha256").select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, see ``deduplicate``.

    Of rows that repeat both id and text, exactly one stays.
    """
    kept = materialize(deduplicate(docs).where("kept").groupBy("doc_id", "text_sha256").agg(
        F.count(F.lit(1)).alias("times")), "kept-texts").select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_sha"), "times")
    rows = docs.select(F.struct("*").alias("row"), F.sha2(normalised(F.col("text")), 256).alias("sha"))
    same = rows["row.doc_id"].eqNullSafe(kept["_kept_id"]) & (rows["sha"] == kept["_sha"])
    once = rows.join(kept.where("times = 1"), same, "left_semi")
    several = kept.where("times > 1")
    if not several.isEmpty():
        repeats = rows.join(several, same, "left_semi").groupBy("row.doc_id", "sha").agg(F.first("row").alias("row"))
        once = once.unionByName(repeats.select("row", "sha"))
    return once.select("row.*")
