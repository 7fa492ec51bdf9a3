"""Packing documents into fixed-length sequences with little padding.

Documents longer than a sequence are cut into full sequences and a rest.  All
rests and short documents are packed first-fit decreasing: longest first, each
into the first sequence with room.  A tournament tree over the free space of
the sequences finds that one in logarithmic time.  Pieces are dealt to random
groups of bounded size that are packed independently, so groups grow in number
with the corpus, not in size, and equal documents spread over all of them.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WordEncoder, read_table, tokenizer_json

CAPACITY = 4096
END_ID = 2
#: Pieces a group has on average, where a token has four bytes of text.
GROUP_PIECES = 10_000
#: Sequence ids are a group's number times this plus the number in the group.
IDS_PER_GROUP = 1 << 32

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def first_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of each length when each goes to the first bin with room, in the given order.

    ``room`` is a tournament tree: a leaf is a bin's free space and a parent
    the larger of its children, so the first bin with room is found by walking
    down from the root, left where possible.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    placed = []
    for n in lengths:
        at = 1
        while at < leaves:
            at = 2 * at if room[2 * at] >= n else 2 * at + 1
        placed.append((at - leaves, capacity - room[at]))
        room[at] -= n
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
    return placed


def pieces(docs: DataFrame, tokenizer: str, groups: int, capacity: int = CAPACITY, end_id: int = END_ID,
           seed: int = 0) -> DataFrame:
    """Every document's pieces of at most ``capacity`` ids with a random ``group``.

    The group is a hash of the piece, so a task that runs again deals alike in
    whatever order it reads its rows.  Repeats of a row are told apart by number.
    """
    sent = docs.sparkSession.sparkContext.broadcast(WordEncoder(tokenizer))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh64_intdigest

        encoder, end = sent.value, end_id.to_bytes(4, "little")
        task, repeats = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows, dealt = [], []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode_all(batch["text"]), strict=True):
                ids += end
                total = len(ids) // 4
                row = xxh64_intdigest(f"{doc_id},{seed},{task},{zlib.crc32(ids)}")
                repeats[row] += 1
                for start in range(0, total, capacity):
                    part = ids[4 * start:4 * (start + capacity)]
                    rows.append((doc_id, start, len(part) // 4, zlib.crc32(part), total))
                    dealt.append(xxh64_intdigest(f"{row},{repeats[row]},{start}") % groups)
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
            yield out.assign(doc_id=out["doc_id"].astype("Int64"), group=pd.Series(dealt, dtype="int64"))

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES + ", group bigint")


def pack(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there."""

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        placed = first_fit(group["length"].tolist(), capacity)
        ids = group.pop("group") * IDS_PER_GROUP
        return group.assign(sequence_id=ids + [b for b, _ in placed], offset=[o for _, o in placed])

    return cut.groupBy("group").applyInPandas(fill, PIECES + ", sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize ``docs``, end each with ``end_id`` and place all ids into sequences of ``capacity``.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset``.  A null or empty text is a piece with the end id alone.
    Repeated rows are packed each on their own; an empty table gives no pieces.
    """
    size = docs.agg(F.sum(1 + F.coalesce(F.octet_length("text"), F.lit(0)) / (4 * capacity)).alias("pieces")).first()
    groups = max(1, round((size["pieces"] or 0) / GROUP_PIECES))
    return pack(pieces(docs, tokenizer, groups, capacity, end_id), capacity)


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every document's ids lie in sequences of 4096."""
    return pack_documents(read_table(spark, source_dir, "documents"), tokenizer_json(tokenizer_path))
