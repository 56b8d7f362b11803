"""Which openings conversations share, as a trie of their turns.

A node is a sequence of first turns; its members are the conversations that
start with it.  Equal conversations are first collapsed into one weighted
sequence with a list of those that end there.  Sequences that others continue
are set aside by an anti-join; what is left are the leaves, and every node lies
on the way to one.  Nodes are then sums over weighted prefixes, so copies cost
no more than one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepulse.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "code", "check"]
BLOCK_BITS = 10  # ids that differ only in so many last bits are joined before they are sent on


def coded_turns(conversations: DataFrame) -> DataFrame:
    """Turns without their texts: ``conv_id, turn``, two hashes of role and text, and ``words``.

    A null role or text counts as empty.  Rows without ``conv_id`` belong to no
    conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    coded = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    return coded.select("conv_id", "turn", F.xxhash64(F.lit(1), "digest").alias("code"),
                        F.xxhash64(F.lit(2), "digest").alias("check"), "words")


def prefixes(coded: DataFrame, members: DataFrame) -> DataFrame:
    """Each conversation's prefixes, from the empty one on, with the words of their last turn.

    ``code`` and ``check`` name a prefix in 128 bits: they combine the hashes of
    its turns, each mixed with its place.  ``whole`` marks the last prefix.
    """
    start = members.select("conv_id", F.lit(0).alias("step"), F.lit(None).cast("long").alias("turn"),
                           F.lit(0).cast("long").alias("code"), F.lit(0).cast("long").alias("check"),
                           F.lit(0).cast("long").alias("words"))
    steps = start.unionByName(coded.withColumn("step", F.lit(1)))
    in_order = Window.partitionBy("conv_id").orderBy("step", F.asc_nulls_first("turn"), "code", "check")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = steps.withColumn("depth", F.row_number().over(in_order) - 1)

    def combined(hashed: str):
        mixed = F.when(F.col("step") == 0, F.lit(0).cast("long")).otherwise(F.xxhash64(hashed, "depth"))
        return F.bit_xor(mixed).over(so_far)

    return placed.select("conv_id", "depth", combined("code").alias("code"), combined("check").alias("check"), "words",
                         F.lead("depth").over(in_order).isNull().alias("whole"))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids, ascending and joined by commas, of the conversations that end at each node.

    Ids are joined in blocks first.  A node's blocks then pass through one task
    in order, without being held there, because the digest is a serial one.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    blocks = ends.groupBy(*NODE, F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.array_join(ids, ",").alias("ids"))
    schema = T.StructType([*(blocks.schema[c] for c in NODE), T.StructField("ends_sha256", T.StringType())])

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in stream:
            done = []
            for *node, ids in zip(*(batch.column(c).to_pylist() for c in [*NODE, "ids"])):
                if node == current:
                    digest.update(b"," + ids.encode())
                    continue
                if current is not None:
                    done.append((*current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(ids.encode())
            if done:
                yield _rows(done)
        if current is not None:
            yield _rows([(*current, digest.hexdigest())])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], schema.names)

    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").mapInArrow(run, schema)


def trie_nodes(coded: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``coded_turns``.

    ``members`` names the conversations (``conv_id``), those without turns
    included; by default, all that have a turn.  Columns: ``conv_id``, the
    smallest member; ``depth``; ``parent_conv_id``, the parent's ``conv_id``
    (null for the root); ``n_convs``, members; ``n_children``; ``n_leaves``,
    nodes without children at or below it; ``saved_tokens``, the words that need
    not be read again if each turn at or below the node is read once;
    ``ends_sha256``, a digest of the ids of the conversations that end there.

    Turns are ordered by ``turn``, nulls first, and equal turns by content.
    Repeated rows are turns of their own.  Without conversations there is no
    node, not even the root.
    """
    members = (coded if members is None else members).where("conv_id IS NOT NULL").select("conv_id").distinct()
    steps = materialize(prefixes(coded, members), "conversation-prefixes")
    ends = steps.where("whole")
    sequences = materialize(ends.groupBy(*NODE).agg(F.count(F.lit(1)).alias("weight"), F.min("conv_id").alias("conv_id")),
                            "whole-sequences")
    weighted = steps.join(sequences.select("conv_id", "weight"), "conv_id")
    continued = weighted.where("NOT whole").select(*NODE).distinct()
    leaves = sequences.join(continued, NODE, "left_anti").select("conv_id", F.lit(True).alias("leaf"))
    ways = materialize(weighted.join(leaves, "conv_id", "left"), "weighted-prefixes")

    # A node belongs to the first leaf below it, so each counts once in sums over leaves.
    nodes = ways.groupBy(*NODE).agg(
        F.sum("weight").alias("n_convs"), F.min("conv_id").alias("first"), F.max("words").alias("words"),
        F.min(F.when(F.col("leaf"), F.col("conv_id"))).alias("conv_id"))
    own = nodes.select("conv_id", "depth", "n_convs", "first", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    from_below = upwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_leaf = ways.where("leaf").select("conv_id", *NODE).join(own, ["conv_id", "depth"], "left").select(
        *NODE, "n_convs", "first",
        F.sum(F.coalesce("saved", F.lit(0))).over(from_below).alias("saved"),
        F.lag("first").over(upwards).isNotNull().cast("long").alias("child"),
        F.lead("code").over(upwards).alias("parent_code"), F.lead("check").over(upwards).alias("parent_check"))
    tree = materialize(to_leaf.groupBy(*NODE).agg(
        F.max("first").alias("conv_id"), F.max("n_convs").alias("n_convs"), F.sum("child").alias("n_children"),
        F.count(F.lit(1)).alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
        F.max("parent_code").alias("parent_code"), F.max("parent_check").alias("parent_check")), "trie-nodes")

    parents = tree.select((F.col("depth") + 1).alias("depth"), F.col("code").alias("parent_code"),
                          F.col("check").alias("parent_check"), F.col("conv_id").alias("parent_conv_id"))
    return (tree.join(parents, ["depth", "parent_code", "parent_check"], "left")
            .join(end_digests(ends.select(*NODE, "conv_id")), NODE, "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of ``conversations`` (``conv_id, turn, role, text``); see ``trie_nodes``."""
    return trie_nodes(materialize(coded_turns(conversations), "coded-turns"))
