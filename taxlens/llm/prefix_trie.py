"""The trie of conversation prefixes, with what sharing each prefix saves.

Conversations that branch off one another repeat their first turns.  Training
on the trie of all prefixes reads every shared turn once.  The trie is never
built node by node: identical conversations collapse into one weighted
sequence, each sequence lists its prefixes, and equal prefixes are added up.
Turns are told apart by 128 bits of hash, so their texts are read once and
never shuffled.

A subtree's sums come from its sequences.  Of all conversations through a node
the smallest id owns it, so a conversation owns the last part of its own path,
and the characters it owns below any node follow from two numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import shared_dir
from .common import read_table

#: Conversations in blocks of this many ids branch off the block's first one.
FAMILY = 100
#: Shared first turns are fewer than this.
MAX_SHARED = 6
#: Ids of a range that are joined into one text before a list of ends is hashed.
ENDS_BLOCK = 100_000

NODE = ["depth", "k1", "k2"]


def _hashes(*columns: Column) -> list[Column]:
    """Two independent 64-bit hashes."""
    return [F.xxhash64(F.lit(salt), *columns) for salt in (1, 2)]


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Every turn as ``conv_id``, its ``place`` from 1, hashes ``t1`` and ``t2`` and ``chars``.

    A null turn number comes first.  Turns with one number are ordered by role,
    then by the text's first characters.  A null role or text counts as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    t1, t2 = _hashes(role, text)
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "start", "t1")
    return (conversations.where("conv_id IS NOT NULL")
            .select("conv_id", "turn", role.alias("role"), F.left(text, F.lit(32)).alias("start"), t1.alias("t1"),
                    t2.alias("t2"), F.length(text).cast("long").alias("chars"))
            .select("conv_id", F.row_number().over(order).alias("place"), "t1", "t2", "chars"))


def branched(turns: DataFrame) -> DataFrame:
    """Rebuild conversations that share their first turns with the first one of their hundred.

    Conversation ``c`` takes the first ``h`` turns of ``c - c % 100``, then its
    own turns after its first ``h``, where ``h`` is the CRC-32 of its id modulo
    6.  Returns the columns of ``numbered_turns`` and one row per conversation
    with ``place`` 0 and null hashes, also for those without any turn left.
    """
    shared = (F.crc32(F.col("conv_id").cast("string")) % MAX_SHARED).alias("shared")
    ids = turns.where("place = 1").select("conv_id", shared, (F.col("conv_id") - F.col("conv_id") % FAMILY).alias("first"))
    own = turns.where(F.col("place") > shared)
    lent = (turns.where((F.col("place") < MAX_SHARED) & (F.col("conv_id") % FAMILY == 0))
            .withColumnRenamed("conv_id", "first").join(ids, "first").where("place <= shared"))
    top = ids.select("conv_id", F.lit(0).alias("place"), *[F.lit(None).cast("long").alias(c) for c in ("t1", "t2")],
                     F.lit(0).cast("long").alias("chars"))
    return own.unionByName(lent.select(own.columns)).unionByName(top)


def prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation: its key ``NODE``, the parent's hashes, and characters.

    ``turns`` has a row with ``place`` 0 per conversation, as ``branched``
    returns.  A prefix's hashes combine those of its turns and their places.
    ``rest`` counts the characters from the prefix's last turn to the end;
    ``ends`` tells that the conversation has no further turn.
    """
    order = Window.partitionBy("conv_id").orderBy("place")
    so_far, onward = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(0, Window.unboundedFollowing)
    placed = turns.withColumn("depth", F.row_number().over(order) - 1)
    for t in ("t1", "t2"):
        placed = placed.withColumn(t, F.when(F.col("depth") > 0, F.xxhash64(t, "depth")).otherwise(F.lit(0).cast("long")))
    return placed.select(
        "conv_id", "depth", F.bit_xor("t1").over(so_far).alias("k1"), F.bit_xor("t2").over(so_far).alias("k2"), "t1", "t2",
        F.sum("chars").over(onward).alias("rest"), F.lead("depth").over(order).isNull().alias("ends"))


def end_lists(ends: DataFrame) -> DataFrame:
    """Per node where conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    The ids are joined in ranges, and one task reads a node's ranges in turn, so
    a list may be of any length.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, sha = None, None
        for batch in batches:
            out = []
            for *key, ids in batch[[*NODE, "ids"]].itertuples(index=False):
                if key != node:
                    if sha:
                        out.append((*node, sha.hexdigest()))
                    node, sha = key, hashlib.sha256(ids.encode())
                else:
                    sha.update(f",{ids}".encode())
            yield pd.DataFrame(out, columns=[*NODE, "ends_sha256"])
        if sha:
            yield pd.DataFrame([(*node, sha.hexdigest())], columns=[*NODE, "ends_sha256"])

    block = F.floor(F.col("conv_id") / ENDS_BLOCK).alias("block")
    return (ends.groupBy(*NODE, block).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
            .repartition(*NODE).sortWithinPartitions(*NODE, "block")
            .mapInPandas(digest, "depth int, k1 bigint, k2 bigint, ends_sha256 string"))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct prefix of the conversations, the empty one included.

    ``turns`` is as ``branched`` returns it.  Columns: ``conv_id`` (the smallest
    conversation that starts with the prefix), ``depth``, ``parent_conv_id``
    (the parent's ``conv_id``, null at the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes below, or the node itself), ``saved_tokens``
    (characters that its subtree saves by keeping each shared turn once) and
    ``ends_sha256`` (the conversations that end here).  Without conversations
    there is no node, not even the root.
    """
    shared_dir(turns.sparkSession)
    rows = prefixes(turns).checkpoint()
    ends = rows.where("ends").select("conv_id", *NODE)
    sequences = ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    longer = rows.where("NOT ends").select(*NODE).distinct()
    leaves = sequences.join(longer, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    paths = (rows.join(sequences.select("conv_id", "weight"), "conv_id").join(leaves, "conv_id", "left")
             .select("conv_id", *NODE, "t1", "t2", "rest", "weight", F.coalesce("leaf", F.lit(0)).alias("leaf")).checkpoint())
    owned = (paths.groupBy(*NODE).agg(F.min(F.struct("conv_id", "rest")).alias("o"))
             .groupBy("o.conv_id").agg(F.max("o.rest").alias("owned")))
    nodes = (paths.join(owned, "conv_id", "left").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * F.col("rest") - F.least("rest", F.coalesce("owned", F.lit(0)))).alias("saved_tokens"),
        F.min("t1").alias("t1"), F.min("t2").alias("t2")).checkpoint())
    up = [(F.col("depth") - 1).alias("depth"), *[F.col(k).bitwiseXOR(F.col(t)).alias(k) for k, t in (("k1", "t1"), ("k2", "t2"))]]
    children = nodes.where("depth > 0").groupBy(*up).agg(F.count("*").alias("n_children"))
    parents = nodes.select(*NODE, F.col("conv_id").alias("parent_conv_id"))
    below = nodes.select("*", F.struct(*up).alias("up"))
    parent = [F.col(f"up.{c}") == F.col(f"p.{c}") for c in NODE]
    return (below.join(children, NODE, "left").join(end_lists(ends), NODE, "left").alias("n")
            .join(parents.alias("p"), parent, "left")
            .select("n.conv_id", F.col("n.depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def conversation_trie(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prefix trie of all conversations after they are rebuilt to share their first turns."""
    return prefix_trie(branched(numbered_turns(read_table(spark, source_dir, "conversations")).checkpoint()))
