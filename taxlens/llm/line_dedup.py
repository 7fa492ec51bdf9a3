"""Removing lines that recur across documents, by log-template trees.

Boilerplate such as "Page 12 of 90, updated 3 May" differs in its variable
fields only.  Every token that holds a digit is generalised to a wildcard.  Three
trees of fixed depth then sort the longer lines: by token count, then by their
leading, middle or trailing tokens, so that lines with fields in two of these
places still meet in a tree.  Lines in one leaf are compared position by position: a line's
template keeps the tokens that most lines of the leaf share, wherever they
stand, and at least three quarters of all.  A template found in several
documents stays in one and is dropped from the others, so a text that was
copied whole is never lost.
"""

from __future__ import annotations

import re
from collections import Counter
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir, shared_dir
from .common import read_table

#: Shorter lines, such as "Yes." or "Chapter 2", recur by chance and are kept.
MIN_TOKENS = 5
#: The same for lines in scripts without spaces, where each character is a token.
MIN_CHARACTERS = 10
#: Shorter lines have no tokens to spare and are generalised in their digits only.
MIN_TOKENS_TO_COMPARE = 8
#: Leading, middle or trailing tokens that choose a leaf.
DEPTH = 3
#: Share of a line's tokens that its template must hold as they are.
MIN_CONSTANT = 0.75
DIGIT = re.compile(r"\d")
FIELD = re.compile(r"\S*\d\S*")
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff"
CHARACTER = re.compile(f"[{UNSPACED}]")
CHARACTER_OR_WORD = re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")
#: Bits of the map that tells which leaves hold different lines; a power of two.
LEAF_BITS = 1 << 26
#: Tokens of lines in one leaf that are compared in one task.
LEAF_TOKENS = 1_000_000


def tokens_of(line: str) -> list[str]:
    """Tokens of a line, those with a digit generalised; none for a line too short to judge."""
    if line.isascii() or not CHARACTER.search(line):
        tokens, least = (FIELD.sub("*", line) if DIGIT.search(line) else line).split(), MIN_TOKENS
    else:
        tokens, least = [FIELD.sub("*", t) for t in CHARACTER_OR_WORD.findall(line)], MIN_CHARACTERS
        if len(line.split()) >= MIN_TOKENS:
            least = MIN_TOKENS
    return tokens if len(tokens) >= least else []


def _hash(text: str) -> int:
    from xxhash import xxh64_intdigest

    h = xxh64_intdigest(text.encode("utf-8", "replace"))
    return h - (1 << 64) if h >> 63 else h


def leaves(tokens: list[str]) -> list[int]:
    """Hashes of a line's leaves in the three trees; none for a line without tokens to spare."""
    n = len(tokens)
    if n < MIN_TOKENS_TO_COMPARE:
        return []
    return [_hash(f"{n} {at} {' '.join(tokens[at:at + DEPTH])}") for at in (0, (n - DEPTH) // 2, n - DEPTH)]


def _document() -> Column:
    return F.xxhash64("doc_id", "text").alias("doc")


def _lines_to_compare(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines that may share their leaf with another line: ``leaf``, ``line``, ``n`` and ``tokens``, each pair once.

    A bit map of fixed size keeps most lone lines out.  In a very large corpus
    it lets more of them pass, which costs time but changes no result.
    """
    slot = F.col("leaf").bitwiseAND(F.lit(LEAF_BITS - 1)) + 1
    mixed = (lines.select("line", F.explode("leaves").alias("leaf"))
             .groupBy("leaf").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b")
             .groupBy(F.bitmap_bucket_number(slot).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")))
    bits = bytearray(LEAF_BITS // 8)
    for part, some in mixed.toLocalIterator():
        bits[(part - 1) * len(some):part * len(some)] = some
    sent = docs.sparkSession.sparkContext.broadcast(bytes(bits))

    def compared(text: str | None) -> list[tuple[int, int, int, str]]:
        bits, out = sent.value, []
        for line in set((text or "").split("\n")):
            tokens = tokens_of(line)
            some = [x for x in leaves(tokens) if bits[(x & LEAF_BITS - 1) >> 3] >> (x & 7) & 1]
            if some:
                joined = " ".join(tokens)
                out += [(x, _hash(joined), len(tokens), joined) for x in some]
        return out

    @F.pandas_udf("array<struct<leaf:bigint,line:bigint,n:int,tokens:string>>")
    def parsed(texts: pd.Series) -> pd.Series:
        return texts.map(compared)

    return (docs.select(F.explode(parsed("text")).alias("p")).select("p.*").distinct()
            .withColumn("member", F.xxhash64("leaf", "line")).checkpoint())


def _shared_tokens(lines: DataFrame) -> DataFrame:
    """``member`` (a line in a leaf) and ``place`` of each token that other lines of the leaf have there too, with their number."""
    placed = (lines.select("member", "leaf", F.posexplode(F.split("tokens", " ")).alias("at", "token"))
              .select("member", F.xxhash64("leaf", "at", "token").alias("place")))
    return placed.join(placed.groupBy("place").agg(F.count("*").alias("lines")).where("lines > 1"), "place")


def crowded_templates(lines: DataFrame) -> DataFrame:
    """``line_templates`` for leaves of any size, with one row per token."""
    least = F.ceil(MIN_CONSTANT * F.col("n")).cast("int")
    shared = _shared_tokens(lines).groupBy("member").agg(F.count("*").alias("n_shared"))
    alike = lines.join(shared, "member").where(F.col("n_shared") >= least).drop("n_shared").checkpoint()
    places = (_shared_tokens(alike).groupBy("member")
              .agg(F.sort_array(F.collect_list(F.struct("lines", "place")), asc=False).alias("places")))
    constant = F.filter("places", lambda p: p["lines"] >= F.col("lines"))
    return (alike.select("member", "line", "n").join(places, "member").where(F.size("places") >= least)
            .withColumn("lines", F.col("places")[least - 1]["lines"])
            .select("line", F.xxhash64("n", F.array_sort(F.transform(constant, lambda p: p["place"]))).alias("template")))


def leaf_templates(lines: list[list[str]]) -> list[tuple[int, ...] | None]:
    """The places of each line's constant tokens, for different lines of one leaf; None for a line without a template.

    Ordinary sentences go first, so that their words don't count as a
    template's.  Of the rest, a line's template keeps the tokens that as many
    lines share as its last necessary one.
    """
    least = ceil(MIN_CONSTANT * len(lines[0]))

    def shared(some: list[int]) -> dict[int, list[int]]:
        counts = [Counter(column) for column in zip(*[lines[i] for i in some], strict=True)]
        return {i: [c[t] for c, t in zip(counts, lines[i], strict=True)] for i in some}

    alike = [i for i, counts in shared([*range(len(lines))]).items() if sum(c > 1 for c in counts) >= least]
    found: list[tuple[int, ...] | None] = [None] * len(lines)
    for i, counts in shared(alike).items():
        last = sorted(counts, reverse=True)[least - 1]
        if last > 1:
            found[i] = tuple(at for at, c in enumerate(counts) if c >= last)
    return found


def line_templates(lines: DataFrame) -> DataFrame:
    """``line`` and ``template`` of lines that differ from others of their leaf in variable fields only.

    A leaf's lines are compared in one task as long as they have at most
    ``LEAF_TOKENS`` tokens, as nearly all have; larger ones are dealt out by token.
    """
    sizes = lines.groupBy("leaf").agg(F.sum("n").alias("tokens_in_leaf")).checkpoint()
    crowded = sizes.where(F.col("tokens_in_leaf") > LEAF_TOKENS).select("leaf")
    groups = max(1, (sizes.agg(F.sum("tokens_in_leaf")).first()[0] or 0) // LEAF_TOKENS)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        for leaf, some in group.groupby("leaf"):
            tokens = [t.split(" ") for t in some["tokens"]]
            for line, own, places in zip(some["line"], tokens, leaf_templates(tokens), strict=True):
                if places is not None:
                    constant = " ".join([f"{at} {own[at]}" for at in places])
                    out.append((line, _hash(f"{leaf} {constant}")))
        return pd.DataFrame(out, columns=["line", "template"])

    small = (lines.join(crowded, "leaf", "left_anti")
             .select(F.pmod("leaf", F.lit(groups)).alias("group"), "leaf", "line", "tokens")
             .groupBy("group").applyInPandas(compare, "line bigint, template bigint"))
    return small.union(crowded_templates(lines.join(crowded, "leaf", "left_semi")))


def recurring_lines(docs: DataFrame) -> DataFrame:
    """Per document (``doc``, a hash of id and text) the hashes of its ``lines`` that another document keeps."""
    shared_dir(docs.sparkSession)

    def hashed(text: str | None) -> list[tuple[int, list[int]]]:
        found = {" ".join(tokens): tokens for line in set((text or "").split("\n")) if (tokens := tokens_of(line))}
        return [(_hash(joined), leaves(tokens)) for joined, tokens in found.items()]

    @F.pandas_udf("array<struct<line:bigint,leaves:array<bigint>>>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(hashed)

    lines = docs.select(_document(), F.explode(of("text")).alias("h")).select("doc", "h.*").checkpoint()
    templates = line_templates(_lines_to_compare(docs, lines))
    # A line is a template too: its own.
    found = (lines.select("doc", "line", F.col("line").alias("template"))
             .union(lines.select("doc", "line").join(templates, "line").select("doc", "line", "template")).checkpoint())
    shared = (found.groupBy("template").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
              .where("first <> last").select("template", "first"))
    return (found.join(shared, "template").where("doc <> first")
            .groupBy("doc").agg(F.collect_set("line").alias("lines")))


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``row`` (a struct of all columns of ``docs``), the cleaned ``text`` and ``n_dropped`` lines.

    Lines keep their order.  A null text stays null, an empty one empty.
    Repeated rows count as one document and keep the same lines.  An empty
    table gives an empty result.
    """

    @F.pandas_udf("text string, n_dropped int")
    def cleaned(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        out = []
        for text, drop in zip(texts, drops, strict=True):
            if text is None or drop is None:
                out.append((text, 0))
                continue
            drop, lines = set(drop), text.split("\n")
            kept = [x for x in lines if not (tokens := tokens_of(x)) or _hash(" ".join(tokens)) not in drop]
            out.append(("\n".join(kept), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_dropped"]).astype({"n_dropped": "int32"})

    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "recurring_lines")
    # Written first, so that Spark knows the size and sends a small list to the documents instead of moving them.
    recurring_lines(docs).write.parquet(path)
    drops = spark.read.schema("doc bigint, lines array<bigint>").parquet(path)
    return (docs.select(F.struct("*").alias("row"), _document()).join(drops, "doc", "left")
            .select("row", cleaned("row.text", "lines").alias("c")).select("row", "c.*"))


def documents_without_recurring_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without lines that another document already has, and how many went."""
    return drop_recurring_lines(read_table(spark, source_dir, "documents")).select("row.doc_id", "text", "n_dropped")
