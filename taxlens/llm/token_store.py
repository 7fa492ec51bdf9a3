"""Token-id files with one compressed frame per document.

A store is a folder of two Parquet tables, so any storage that Spark writes to
can hold it.  ``blocks`` has rows of about a megabyte: the frames of
consecutive documents joined together, with the offset of each, so that one
short document is read without decompressing its neighbours.  Every frame is
compressed on its own with Zstandard and a shared dictionary, trained on
serialized id arrays; ``dictionary`` holds it, and each block names its hash.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from .common import WordEncoder, read_table, tokenizer_json

END_ID = 1
BLOCK_BYTES = 1 << 20
DICTIONARY_BYTES = 64 << 10
#: Documents whose ids train the dictionary, and the longest one used.
DICTIONARY_DOCUMENTS = 2_000
DICTIONARY_MAX_CHARS = 20_000
LEVEL = 3

BLOCKS = ("part int, block int, dictionary_hash string, doc_ids array<bigint>, n_tokens array<bigint>, "
          "first_token bigint, offsets array<bigint>, frames binary")


def _packed(ids: bytes, wide: bool) -> bytes:
    """Ids as stored: two bytes each if the whole vocabulary fits them, else four."""
    import numpy as np

    return ids if wide else np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def _wide(tokenizer: str) -> bool:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer).get_vocab_size() > 1 << 16


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> bytes:
    """A Zstandard dictionary from about ``DICTIONARY_DOCUMENTS`` documents spread over all of ``docs``.

    Empty if the sample is too small to learn from; frames are then compressed
    without one.
    """
    import zstandard

    key = F.xxhash64("doc_id", "text")
    every = max(1, docs.count() // DICTIONARY_DOCUMENTS)
    rows = (docs.where((F.pmod(key, F.lit(every)) == 0) & (F.length("text") <= DICTIONARY_MAX_CHARS))
            .select("text").limit(2 * DICTIONARY_DOCUMENTS).toPandas())
    encoder, end, wide = WordEncoder(tokenizer), end_id.to_bytes(4, "little"), _wide(tokenizer)
    samples = [_packed(ids + end, wide) for ids in encoder.encode_all(rows["text"])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``path`` in ascending ``doc_id`` order.

    A null text counts as empty and has only the end id.  Rows without a
    ``doc_id`` come first; rows that share one are ordered by their text's
    hash.  Other columns are not used.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    dictionary = train_dictionary(docs, tokenizer, end_id)
    digest = f"{zlib.crc32(dictionary):08x}"
    spark.createDataFrame([(digest, bytearray(dictionary))], "hash string, dictionary binary") \
        .write.parquet(f"{path}/dictionary")
    sent = spark.sparkContext.broadcast((WordEncoder(tokenizer), _wide(tokenizer), dictionary))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        (encoder, wide, trained), end = sent.value, end_id.to_bytes(4, "little")
        shared = zstandard.ZstdCompressionDict(trained) if trained else None
        if shared:
            shared.precompute_compress(level=LEVEL)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
        part, block, first = TaskContext.get().partitionId(), 0, 0
        doc_ids, counts, offsets, frames = [], [], [0], []

        def row() -> pd.DataFrame:
            return pd.DataFrame([(part, block, digest, doc_ids, counts, first, offsets, b"".join(frames))],
                                columns=[c.split()[0] for c in BLOCKS.split(", ")])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encoder.encode_all(batch["text"]), strict=True):
                ids += end
                frames.append(compressor.compress(_packed(ids, wide)))
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                counts.append(len(ids) // 4)
                offsets.append(offsets[-1] + len(frames[-1]))
                if offsets[-1] >= BLOCK_BYTES:
                    yield row()
                    block, first = block + 1, first + sum(counts)
                    doc_ids, counts, offsets, frames = [], [], [0], []
        if doc_ids:
            yield row()

    tie = F.xxhash64("text")
    (docs.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
     .mapInPandas(encode, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks"))


def _dictionary(spark: SparkSession, path: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    return row["hash"], bytes(row["dictionary"])


def read_store(spark: SparkSession, path: str, wide: bool = False) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids before it in the store) and its ids as ``ids`` (binary).

    ``ids`` are unsigned 32-bit little-endian.  ``wide`` tells that they were
    stored with four bytes each.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per written file part, as many as the writing job had tasks.
    sizes = (blocks.select("part", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
             .groupBy("part").agg(F.sum("n").alias("n")).toPandas().sort_values("part"))
    starts = dict(zip(sizes["part"], sizes["n"].cumsum() - sizes["n"], strict=True))
    sent = spark.sparkContext.broadcast((*_dictionary(spark, path), starts))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import numpy as np
        import zstandard

        digest, trained, starts = sent.value
        decompressor = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        for batch in batches:
            for b in batch.itertuples():
                if b.dictionary_hash != digest:
                    raise ValueError(f"block {b.part}/{b.block} needs dictionary {b.dictionary_hash}, not {digest}")
                ids = [decompressor.decompress(b.frames[i:j]) for i, j in zip(b.offsets, b.offsets[1:], strict=False)]
                if not wide:
                    ids = [np.frombuffer(x, "<u2").astype("<u4").tobytes() for x in ids]
                counts = np.asarray(b.n_tokens, np.int64)
                yield pd.DataFrame({"doc_id": pd.array([None if pd.isna(x) else int(x) for x in b.doc_ids], "Int64"),
                                    "start": starts[b.part] + b.first_token + counts.cumsum() - counts, "ids": ids})

    return blocks.mapInPandas(decode, "doc_id bigint, start bigint, ids binary")


def read_document(spark: SparkSession, path: str, doc_id: int, wide: bool = False) -> list[list[int]]:
    """The ids of one document (of each row that has this ``doc_id``), found by block and offset."""
    import numpy as np
    import zstandard

    _, trained = _dictionary(spark, path)
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
    at = F.explode(F.filter(F.sequence(F.lit(0), F.size("doc_ids") - 1), lambda i: F.col("doc_ids")[i] == doc_id))
    frames = (spark.read.parquet(f"{path}/blocks").where(F.array_contains("doc_ids", F.lit(doc_id).cast("long")))
              .select("frames", "offsets", at.alias("i"))
              .select(F.expr("substring(frames, offsets[i] + 1, offsets[i + 1] - offsets[i])").alias("frame")))
    return [np.frombuffer(decompressor.decompress(bytes(r["frame"])), "<u4" if wide else "<u2").tolist()
            for r in frames.collect()]


def token_file_digest(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write every document's token ids and describe them as read back: position, count and checksum."""
    tokenizer = tokenizer_json(tokenizer_path)
    path = run_dir(spark, "token_store")
    write_store(read_table(spark, source_dir, "documents"), path, tokenizer)
    return (read_store(spark, path, _wide(tokenizer))
            .select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                    F.crc32("ids").alias("ids_crc32")))
