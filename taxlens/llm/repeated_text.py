"""Removing every passage that an earlier text already has, with longest-previous-factor arrays.

In the order of all suffixes of a corpus, equal passages stand side by side.  A
passage has an earlier match if a smaller position stands before or after it
among the suffixes that share its first ``LENGTH`` bytes.  One suffix array of a
whole corpus would not fit any machine, so the corpus is first split into
stretches that can only match each other:

1. The smallest hash among the short strings of a ``LENGTH``-byte window is its
   anchor.  Equal windows have equal anchors, and neighbouring windows mostly
   share one; together they are a piece of about 140 bytes.
2. Pieces with equal bytes are collapsed to the first of them, already inside
   each batch of documents, so a passage that millions of documents share costs
   no more than a rare one.  Only hashes are shuffled for this.
3. The remaining different pieces of one anchor are brought together, and the
   longest-previous-factor array of their suffixes tells which windows of the
   first copies are found earlier in another piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import run_dir
from .common import read_table, row_key

#: Bytes of the shortest passage that counts as repeated.
LENGTH = 100
#: Bytes of the strings whose hashes choose anchors.
ANCHOR = 32
#: Bytes of a long text that are hashed together.
BLOCK = 1 << 20
#: Pieces whose suffixes are sorted together, on average.
SORTED_PIECES = 10_000
#: With more pieces at one anchor, their windows are dealt out one by one instead.
CROWDED = 20_000

PLACE = ["_id", "_text_hash", "start"]
SPANS = "_id bigint, _text_hash bigint, start bigint, length bigint"


@lru_cache(maxsize=1)
def _powers() -> tuple:
    """A random odd number for each byte, and powers of an odd base and of its inverse modulo 2**64."""
    import numpy as np

    def powers(base: int) -> np.ndarray:
        out = np.full(BLOCK + LENGTH, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    base = 0x9E3779B97F4A7C15
    return np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1), \
        powers(base), powers(pow(base, -1, 1 << 64))


def pieces_of(raw: bytes, length: int = LENGTH, anchor: int = ANCHOR) -> tuple:
    """The pieces of one text: hash of the anchor, hash of the piece, start and length.

    Each window of ``length`` bytes lies in exactly one piece.
    """
    import numpy as np

    table, up, down = _powers()
    found = [np.zeros((4, 0), np.int64)]
    for at in range(0, len(raw) - length + 1, BLOCK):
        part = np.frombuffer(raw, np.uint8, min(BLOCK + length - 1, len(raw) - at), at)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(table[part] * up[:len(part)], out=sums[1:])
        # Hashes of all short strings in the upper 40 bits, their places below, so that of equal ones the first wins.
        low = (sums[anchor:] - sums[:-anchor]) * down[:len(part) - anchor + 1] * np.uint64(0xD6E8FEB86659FD93)
        low = low >> np.uint64(24) << np.uint64(24) | np.arange(len(low), dtype=np.uint64)
        width, wanted = 1, length - anchor + 1
        while width < wanted:
            step = min(width, wanted - width)
            low, width = np.minimum(low[:-step], low[step:]), width + step
        start = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
        end = np.append(start[1:], len(low)) + length - 1
        chosen = (low[start] & np.uint64((1 << 24) - 1)).astype(np.int64)
        found.append(np.stack([((sums[chosen + anchor] - sums[chosen]) * down[chosen]).view(np.int64),
                               ((sums[end] - sums[start]) * down[start]).view(np.int64), start + at, end - start]))
    return np.concatenate(found, axis=1)


def joined_spans(doc, start, end) -> tuple:
    """Join spans that touch or overlap, of documents numbered ``doc``; all in ascending order.

    Returns the index of each joined span's first part, and its end.
    """
    import numpy as np

    if not len(start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])])
    first = np.flatnonzero(new)
    return first, np.maximum.reduceat(end, first)


def found_earlier(windows) -> list:
    """Which windows have an earlier match, from the longest-previous-factor array of their suffixes.

    ``windows`` holds the windows' bytes in the order of their positions,
    repeats included.  In suffix order, those with equal bytes form a run.
    """
    import numpy as np

    order = np.argsort(windows, kind="stable")
    run = np.cumsum(np.concatenate([[0], windows[order[1:]] != windows[order[:-1]]])) * len(order)
    previous_smaller = np.minimum.accumulate(order - run) < order - run
    next_smaller = np.minimum.accumulate((order + run)[::-1])[::-1] < order + run
    earlier = np.zeros(len(order), bool)
    earlier[order] = previous_smaller | next_smaller
    return earlier


def match_pieces(group: pd.DataFrame) -> pd.DataFrame:
    """Spans of the given pieces (``PLACE`` and ``bytes``) that occur at an earlier position."""
    import numpy as np

    group = group.drop_duplicates(PLACE).sort_values(PLACE, na_position="first")
    sizes = group["bytes"].map(len).to_numpy()
    text = np.frombuffer(b"".join(group["bytes"]), np.uint8)
    counts = sizes - LENGTH + 1
    piece = np.repeat(np.arange(len(group)), counts)
    inside = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(sizes) - sizes)[piece] + inside
    windows = np.lib.stride_tricks.sliding_window_view(text, LENGTH)[at].view(f"S{LENGTH}").ravel()
    earlier = found_earlier(windows)
    piece, start = piece[earlier], inside[earlier]
    first, end = joined_spans(piece, start, start + LENGTH)
    out = group.iloc[piece[first]][PLACE]
    return out.assign(start=out["start"] + start[first], length=end - start[first])


def _later(*same: str) -> Column:
    """Whether an equal row stands at an earlier position; repeats of one document's row do not count."""
    return F.rank().over(Window.partitionBy(*same).orderBy(*PLACE)) > 1


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans (``start`` and ``length`` in bytes) of texts that also occur at an earlier position.

    Positions are ordered by ``doc_id`` (null first), the text's hash and the
    place in the text.  Spans of one document may overlap.
    """
    path = run_dir(docs.sparkSession, "repeated_text")

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import numpy as np

        for batch in batches:
            batch = batch.drop_duplicates(["_id", "_text_hash"]).sort_values(["_id", "_text_hash"], na_position="first")
            found = [pieces_of((t or "").encode()) for t in batch["text"]]
            doc = np.repeat(np.arange(len(found)), [f.shape[1] for f in found])
            rows = pd.DataFrame(np.concatenate([np.zeros((4, 0), np.int64), *found], axis=1).T,
                                columns=["anchor", "piece", "start", "length"])
            for c in ("_id", "_text_hash"):
                rows[c] = batch[c].astype("Int64").array[doc]
            again = rows.duplicated(["anchor", "piece"]).to_numpy()
            yield rows[~again]
            # Copies inside the batch are settled; their spans only pass through.
            start = rows["start"].to_numpy()[again]
            first, end = joined_spans(doc[again], start, start + rows["length"].to_numpy()[again])
            copies = rows[again].iloc[first]
            yield copies.assign(anchor=copies["_text_hash"], piece=None, length=end - start[first])

    of_anchor = Window.partitionBy("anchor")
    (docs.select(*row_key(), "text").mapInPandas(pieces, "anchor bigint, piece bigint, " + SPANS)
     .repartition("anchor").sortWithinPartitions("anchor", "piece", *PLACE)
     .withColumn("mixed", F.min("piece").over(of_anchor) < F.max("piece").over(of_anchor))
     .withColumn("crowded", F.count("*").over(of_anchor) > CROWDED)
     .withColumn("settled", F.col("piece").isNull() | _later("anchor", "piece"))
     .where("settled OR mixed").select("settled", "anchor", "crowded", *PLACE, "length")
     .write.partitionBy("settled").parquet(f"{path}/pieces"))
    found = docs.sparkSession.read.schema("anchor bigint, crowded boolean, " + SPANS + ", settled boolean").parquet(f"{path}/pieces")
    settled, unsettled = found.where("settled").select(*PLACE, "length"), found.where("NOT settled")

    spots = (unsettled.groupBy("_id", "_text_hash").agg(F.collect_set(F.struct("anchor", "crowded", "start", "length")).alias("spots"))
             .alias("s"))
    texts = docs.select(*row_key(), F.col("text").cast("binary").alias("bytes")).alias("t")
    same = F.col("s._id").eqNullSafe(F.col("t._id")) & (F.col("s._text_hash") == F.col("t._text_hash"))
    cut = F.transform("spots", lambda s: F.struct(
        s["anchor"].alias("anchor"), s["crowded"].alias("crowded"), s["start"].alias("start"),
        F.substring("bytes", s["start"].cast("int") + 1, s["length"].cast("int")).alias("bytes")))
    unlike = spots.join(texts, same).select("s._id", "s._text_hash", F.explode(cut).alias("p")).select("_id", "_text_hash", "p.*")
    groups = max(1, unsettled.count() // SORTED_PIECES)
    matched = (unlike.where("NOT crowded").select(F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group"), *PLACE, "bytes")
               .groupBy("group").applyInPandas(match_pieces, SPANS))
    alone = (unlike.where("crowded")
             .select("*", F.explode(F.sequence(F.lit(0), F.length("bytes") - LENGTH)).alias("i"))
             .select("_id", "_text_hash", (F.col("start") + F.col("i")).alias("start"), F.lit(LENGTH).cast("long").alias("length"),
                     F.xxhash64(F.substring("bytes", F.col("i") + 1, F.lit(LENGTH))).alias("window"))
             .withColumn("later", _later("window")).where("later").select(*PLACE, "length"))
    return settled.unionByName(matched).unionByName(alone)


def drop_repeated_text(docs: DataFrame) -> DataFrame:
    """Remove every byte of a passage of ``LENGTH`` or more bytes that also starts earlier.

    Returns per row of ``docs``: ``row`` (a struct of its columns), ``kept`` (the
    remaining bytes) and ``removed`` (the spans taken out, as maximal runs of
    ``start`` and ``end``).  All passages are judged on the texts as given.  A null text counts
    as empty.  Repeated rows are one document and keep the same bytes; rows that
    share a ``doc_id`` but not their text are ordered by the text's hash.  An
    empty table gives an empty result.
    """
    spans = "array<struct<start:bigint,end:bigint>>"

    @F.pandas_udf(spans)
    def joined(found: pd.Series) -> pd.Series:
        import numpy as np

        def one(some: list[dict]) -> list[tuple[int, int]]:
            start, end = np.array(sorted((s["start"], s["end"]) for s in some)).T
            end = np.maximum.accumulate(end)
            first, last = joined_spans(np.zeros(len(start)), start, end)
            return [*zip(start[first].tolist(), last.tolist(), strict=True)]

        return found.map(one)

    @F.pandas_udf("binary")
    def without(texts: pd.Series, removed: pd.Series) -> pd.Series:
        def one(text: str | None, spans: list[dict] | None) -> bytes:
            raw, at, out = (text or "").encode(), 0, []
            for s in () if spans is None else spans:
                out.append(raw[at:s["start"]])
                at = s["end"]
            return b"".join([*out, raw[at:]])

        return pd.Series([one(*x) for x in zip(texts, removed, strict=True)])

    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "repeated_spans")
    (repeated_spans(docs).groupBy("_id", "_text_hash")
     .agg(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))).alias("found"))
     .select("_id", "_text_hash", joined("found").alias("removed")).write.parquet(path))
    found = spark.read.schema(f"_id bigint, _text_hash bigint, removed {spans}").parquet(path).alias("f")
    rows = docs.select(F.struct("*").alias("row"), *row_key()).alias("d")
    same = F.col("d._id").eqNullSafe(F.col("f._id")) & (F.col("d._text_hash") == F.col("f._text_hash"))
    return (rows.join(found, same, "left").select("row", "removed")
            .select("row", without("row.text", "removed").alias("kept"), F.coalesce("removed", F.array().cast(spans)).alias("removed")))


def documents_without_repeated_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones, as sizes and a digest."""
    found = drop_repeated_text(read_table(spark, source_dir, "documents"))
    n_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    return found.select("row.doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
