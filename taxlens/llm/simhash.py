"""Near-duplicate documents by SimHash fingerprints and ball hashing.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles.  Two fingerprints that differ in at most ``2 r``
bits have a common variant at most ``r`` bits from both.  So each distinct
fingerprint emits every variant within ``r`` bits, the variants are shuffled,
and fingerprints that meet on one are linked.  A variant has at most as many
visitors as there are masks, so no group of copies makes a large bucket.
"""

from __future__ import annotations

from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import shared_dir
from .common import read_table, row_key

SHINGLE_WORDS = 3
MAX_BITS = 2


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of one text; 0 for a text without words.

    Words are separated by ASCII white space and A-Z is lower-cased.  A text
    with fewer words than a shingle is one shingle.
    """
    import numpy as np
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    hashes = np.fromiter((xxh64_intdigest(s, 42) for s in shingles), "<u8", len(words) - n + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs``: ``_id``, ``_text_hash`` and the signed ``fingerprint``."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        import numpy as np

        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select(*row_key(), of("text").alias("fingerprint"))


def ball_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)``, a < b, that connect all fingerprints ``max_bits`` or fewer bits apart.

    ``prints`` holds distinct fingerprints.  Visitors of one variant are all
    within ``max_bits`` of each other, so a chain through them is enough.
    ``max_bits`` is even.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: both fingerprints move half of the way")
    masks = [sum(1 << b for b in bits) for r in range(max_bits // 2 + 1) for bits in combinations(range(64), r)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks])
    met = Window.partitionBy("variant").orderBy("b")
    return (prints.select(F.col("fingerprint").alias("b"), F.explode(masks).alias("mask"))
            .select("b", F.col("b").bitwiseXOR(F.col("mask")).alias("variant"))
            .withColumn("a", F.lag("b").over(met))
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
            .select("a", "b").distinct())


def components(links: DataFrame) -> DataFrame:
    """Per linked node its component's smallest node: ``(node, root)``.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour, then its smaller neighbours are.
    Long chains shrink by a constant factor a step.  A node's neighbours are
    only ever reduced to their minimum, never gathered.
    """
    shared_dir(links.sparkSession)
    state, edges = None, links.select("a", "b").checkpoint()
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = (both.where("b > a").join(low, "a").select(F.col("m").alias("a"), "b")
                 .where("a < b").distinct())
        low = edges.groupBy("b").agg(F.min("a").alias("m"))
        edges = (edges.join(low, "b").select(F.col("m").alias("a"), F.explode(F.array("a", "b")).alias("b"))
                 .where("a < b").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
                edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
        state = now


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of ``docs``, the group of near-duplicates it belongs to.

    Returns ``_id``, ``_text_hash``, ``fingerprint``, ``component_id`` (the
    group's smallest ``doc_id``; null if none of its rows has one) and
    ``first`` (the key of the group's row that stands for it).  A null text
    counts as empty; texts without words are all alike.  Repeated rows share a
    group.  An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle_words).checkpoint()
    first = F.min(F.struct(F.col("_id").isNull().alias("no_id"), "_id", "_text_hash")).alias("first")
    prints = rows.groupBy("fingerprint").agg(first).checkpoint()
    linked = components(ball_links(prints.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    alone = prints.join(linked, "fingerprint", "left_anti")
    inside = prints.join(linked, "fingerprint")
    heads = inside.groupBy("root").agg(F.min("first").alias("first"))
    groups = alone.select("fingerprint", "first").union(
        linked.join(heads, "root").select("fingerprint", "first"))
    return (rows.join(groups, "fingerprint")
            .select("_id", "_text_hash", "fingerprint", F.col("first._id").alias("component_id"), "first"))


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row left of every group of near-duplicates, that of the smallest ``doc_id``."""
    heads = near_duplicates(docs, shingle_words, max_bits).select("first._id", "first._text_hash").distinct()
    keyed = docs.select(F.struct("*").alias("row"), *row_key()).alias("d")
    same = F.col("d._id").eqNullSafe(F.col("h._id")) & (F.col("d._text_hash") == F.col("h._text_hash"))
    repeats = Window.partitionBy("_id", "_text_hash").orderBy("_text_hash")
    return (keyed.join(heads.alias("h"), same, "left_semi")
            .withColumn("_repeat", F.row_number().over(repeats)).where("_repeat = 1")
            .select("row.*"))


def simhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group of near-duplicates."""
    found = near_duplicates(read_table(spark, source_dir, "documents"))
    return found.select(F.col("_id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
