"""From raw documents to packed training sequences, one stage after another.

Each stage takes what its predecessor kept, and its result is written before
the next one starts, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.llm import decontamination, line_dedup, packing, quality_classifier, simhash
from taxlens.llm.common import read_table, tokenizer_json
from taxlens.session import run_dir


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return quality_classifier.classify(docs, read_table(spark, sf_dir, "labels")).where("kept").select("row.*")


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that another document has too; ``n_chars`` follows the new text."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return line_dedup.drop_recurring_lines(docs).select(
        *[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where the remaining documents' token ids lie in training sequences."""
    return packing.pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality classifier", reject_low_quality),
    ("line dedup", drop_recurring_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's result."""
    docs, out = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{out}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
