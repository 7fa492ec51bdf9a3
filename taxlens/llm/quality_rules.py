"""Quality rules whose cut-offs follow each language and source.

Fixed cut-offs suit one kind of text.  Here every (language, source) keeps a
quantile sketch of each measure.  Sketches merge, so those of a language and
of the whole corpus come from the same ones, and a source with few documents
uses its language's cut-offs, or else the corpus's.  A document is rejected
if a measure lies far outside the range that most texts of its kind span.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from .common import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Measures with the distance that stands in for the range where a kind of text
#: has no spread, so that it does not reject every exception.
MEASURES = {
    "symbols_per_word": ("n_symbols / nullif(n_words, 0)", 0.02),
    "dup_lines_per_word": ("n_dup_lines / nullif(n_words, 0)", 0.01),
    "repeat_share": ("n_repeat_words / nullif(n_words, 0)", 0.02),
    "chars_per_word": ("word_chars / nullif(n_words, 0)", 0.1),
}
#: Quantiles between which most texts of a kind lie.
LOW, HIGH = 0.05, 0.95
#: Distances between these quantiles, beyond them, at which a value is far outside.
FENCE = 1.0
#: Documents a (language, source) or a language needs for cut-offs of its own.
MIN_DOCUMENTS = 100
SKETCH_K = 400


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated windows of one text."""
    text = text or ""
    words = WORD.findall(text)
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    seen = Counter(windows)
    repeated, covered = 0, 0
    if len(seen) < len(windows):
        for i, w in enumerate(windows):
            if seen[w] > 1:
                repeated += i + WINDOW - max(i, covered)
                covered = i + WINDOW
    return len(words), sum(map(len, words)), len(SYMBOL.findall(text)), lines.total() - len(lines), repeated


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of :func:`measure` per row of ``docs``."""

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], dtype="int64",
                            columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])

    return docs.select("doc_id", "lang", "source", of("text").alias("m")).select("doc_id", "lang", "source", "m.*")


def _quantile(sketch: Column, q: float) -> Column:
    return F.kll_sketch_get_quantile_double(sketch, F.lit(q))


def cutoffs(measured: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each measure per (language, source).

    Keys are null-safe: documents without a language or source are a kind of
    their own.
    """
    names = list(MEASURES)
    sketches = (measured.groupBy("lang", "source")
                .agg(F.count("*").alias("n"),
                     *[F.kll_sketch_agg_double(F.expr(MEASURES[m][0]), F.lit(SKETCH_K)).alias(m) for m in names])
                .checkpoint())
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in names]]

    def bounds(df: DataFrame, *keys: str) -> DataFrame:
        out = []
        for m in names:
            low, high = _quantile(F.col(m), LOW), _quantile(F.col(m), HIGH)
            far = F.when(high > low, FENCE * (high - low)).otherwise(MEASURES[m][1])
            out.append(F.struct((low - far).alias("low"), (high + far).alias("high")).alias(m))
        return df.select(*keys, "n", F.struct(*out).alias("limits"))

    own = bounds(sketches, "lang", "source").alias("s")
    by_lang = bounds(sketches.groupBy("lang").agg(*merged), "lang").alias("l")
    # Grouped, so that no documents give no row instead of an empty sketch.
    every = bounds(sketches.groupBy(F.lit("all")).agg(*merged)).first()
    corpus = F.struct(*[F.struct(*[F.lit(every["limits"][m][end] if every else None).cast("double").alias(end)
                                   for end in ("low", "high")]).alias(m) for m in names])
    return (own.join(by_lang, F.col("s.lang").eqNullSafe(F.col("l.lang")))
            .select("s.lang", "s.source",
                    F.when(F.col("s.n") >= MIN_DOCUMENTS, F.col("s.limits"))
                     .when(F.col("l.n") >= MIN_DOCUMENTS, F.col("l.limits"))
                     .otherwise(corpus).alias("limits")))


def judge(docs: DataFrame) -> DataFrame:
    """Counts and verdict per row of ``docs``.

    ``base_failed`` marks texts that are too short or repeat themselves;
    ``kept`` is false for them and for texts far outside their language and
    source.  Null and empty texts have no words and fail.  Repeated rows are
    judged alike; an empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    rows = measures(docs).checkpoint()
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    limits = cutoffs(rows.where("n_words > 0"))
    inside = F.lit(True)
    for m, (value, _) in MEASURES.items():
        inside = inside & F.expr(value).between(F.col(f"limits.{m}.low"), F.col(f"limits.{m}.high"))
    same = F.col("r.lang").eqNullSafe(F.col("c.lang")) & F.col("r.source").eqNullSafe(F.col("c.source"))
    return (rows.alias("r").join(limits.alias("c"), same, "left")
            .select("r.*", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept")))


def adaptive_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text counts and whether the adaptive rules keep it."""
    return judge(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "source")
