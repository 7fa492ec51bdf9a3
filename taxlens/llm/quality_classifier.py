"""Document quality by co-training a text view and a metadata view.

One classifier sees only the text, the other only what is known about the
page: language, source and stated length.  Over a few rounds each labels the
unlabelled documents that it is most sure of and hands them to the other.
Out-of-fold predictions on the labelled documents then calibrate and weigh the
two views, so a view that tells little has little say.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table

#: Most labelled documents, and about how many unlabelled ones, that training uses.
MAX_LABELLED = 20_000
UNLABELLED = 10_000
ROUNDS = 3
#: A view hands on documents of which it is at least so sure.
CONFIDENT = 0.97
FOLDS = 4
SOURCE_BUCKETS = 64
LANGUAGES = ("en", "de", "fr", "es")

WORD = re.compile(r"\S+")
SYMBOLS = re.compile(r"[#*$%&|<>{}\\^~=]")
CONTENT_FEATURES = 14


def content_features(text: str | None) -> list[float]:
    """Shape of a text: length, word and line lengths, and shares of symbols, capitals and repeats."""
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if x.strip()]
    n, w, m = max(1, len(text)), max(1, len(words)), max(1, len(lines))
    return [
        np.log1p(len(words)), len(text) / w, np.log1p(n / m), len(SYMBOLS.findall(text)) / w,
        text.count("|") / w, text.count("!") / w, sum(map(str.isupper, words)) / w,
        sum(map(str.isalpha, words)) / w, len(re.findall(r"\d", text)) / w, len(set(words)) / w,
        1 - len(set(lines)) / m, 1 - len(set(zip(words, words[1:], words[2:], strict=False))) / w,
        sum(text.count(c) for c in ".,;:") / w, float(not words),
    ]


def metadata_features(lang: str | None, source: str | None, n_chars: float | None) -> list[float]:
    """Language, bucketed source and stated length as numbers; unknown values have a place of their own."""
    out = [0.0] * (len(LANGUAGES) + 1 + SOURCE_BUCKETS + 2)
    out[LANGUAGES.index(lang) if lang in LANGUAGES else len(LANGUAGES)] = 1.0
    out[len(LANGUAGES) + 1 + zlib.crc32((source or "").encode()) % SOURCE_BUCKETS] = 1.0
    known = n_chars is not None and n_chars == n_chars
    out[-2:] = [np.log1p(max(0.0, n_chars)) if known else 0.0, float(not known)]
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, l2: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression, intercept last, by Newton's method on standardised columns."""
    mean, scale = x.mean(0), x.std(0) + 1e-6
    z = np.c_[(x - mean) / scale, np.ones(len(x))]
    w, penalty = np.zeros(z.shape[1]), np.r_[np.full(x.shape[1], l2), 1e-3]
    for _ in range(steps):
        p = sigmoid(z @ w)
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(penalty), z.T @ (p - y) + penalty * w)
        w -= np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return np.r_[w[:-1] / scale, w[-1] - (w[:-1] * mean / scale).sum()]


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


def co_train(views: list[np.ndarray], y: np.ndarray, pools: list[np.ndarray], rounds: int = ROUNDS) -> list[np.ndarray]:
    """Weights of both views after exchanging confident pseudo-labels of the unlabelled ``pools``."""
    taken, given = [np.full(len(pools[0]), -1.0) for _ in views], [fit_logistic(x, y) for x in views]
    for _ in range(rounds):
        for k in (0, 1):
            p = sigmoid(_logit(pools[k], given[k]))
            sure = np.maximum(p, 1 - p) >= CONFIDENT
            taken[1 - k][sure] = p[sure] > 0.5
        given = [fit_logistic(np.r_[x, pool[t >= 0]], np.r_[y, t[t >= 0]])
                 for x, pool, t in zip(views, pools, taken, strict=True)]
    return given


@dataclass
class QualityModel:
    """Weights of the two views and of their calibrated combination."""

    content: np.ndarray
    metadata: np.ndarray
    combine: np.ndarray

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Probability of good quality by text, by metadata and by both."""
        both = np.c_[_logit(content, self.content), _logit(metadata, self.metadata)]
        return np.c_[sigmoid(both), sigmoid(_logit(both, self.combine))]

    def score(self) -> Column:
        """``by_text``, ``by_metadata`` and ``score`` of the columns text, lang, source and n_chars."""

        @F.pandas_udf("by_text double, by_metadata double, score double")
        def of(text: pd.Series, lang: pd.Series, source: pd.Series, n_chars: pd.Series) -> pd.DataFrame:
            found = self.scores(np.array([content_features(t) for t in text]),
                                np.array([metadata_features(*m) for m in zip(lang, source, n_chars, strict=True)]))
            return pd.DataFrame(found, columns=["by_text", "by_metadata", "score"])

        return of("text", "lang", "source", F.col("n_chars").cast("double")).alias("quality")


def train(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Train on at most ``MAX_LABELLED`` labelled documents, chosen by a hash of their id.

    None if the labels do not hold both kinds of document.
    """
    chosen = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id")).limit(MAX_LABELLED))
    every = max(1, docs.count() // UNLABELLED)
    columns = ["text", "lang", "source", "n_chars"]

    @F.pandas_udf("array<double>")
    def content(text: pd.Series) -> pd.Series:
        return text.map(content_features)

    def features(rows: DataFrame, most: int, *more: str) -> pd.DataFrame:
        return rows.select(content("text").alias("c"), *columns[1:], *more).limit(most).toPandas()

    known = features(docs.select("doc_id", *columns).join(F.broadcast(chosen), "doc_id"), 2 * MAX_LABELLED, "quality")
    # Labelled documents stay out of the pool, or those held out below would take part in training.
    some = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(every)) == 0)
    pool = features(some.join(F.broadcast(chosen), "doc_id", "left_anti"), 2 * UNLABELLED)
    y = known["quality"].to_numpy(float)
    if len(set(y)) < 2:
        return None

    def views(rows: pd.DataFrame) -> list[np.ndarray]:
        return [np.array(rows["c"].tolist(), float).reshape(-1, CONTENT_FEATURES),
                np.array([metadata_features(*m) for m in zip(*(rows[c] for c in columns[1:]), strict=True)], float)
                .reshape(len(rows), -1)]

    seen, unseen = views(known), views(pool)
    fold, held = np.arange(len(y)) % FOLDS, np.zeros((len(y), 2))
    for k in range(FOLDS):
        if len(set(y[fold != k])) == 2:
            fitted = co_train([x[fold != k] for x in seen], y[fold != k], unseen)
            held[fold == k] = np.c_[tuple(_logit(x[fold == k], w) for x, w in zip(seen, fitted, strict=True))]
    return QualityModel(*co_train(seen, y, unseen), fit_logistic(held, y))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``row`` (a struct of all columns of ``docs``) with ``quality`` scores and ``kept``.

    A document is kept unless it is more likely bad than good.  Null texts
    count as empty, null metadata as unknown.  Without labels of both kinds
    nothing can be learnt: scores are null and everything is kept.
    """
    model = train(docs, labels)
    none = F.lit(None).cast("struct<by_text:double,by_metadata:double,score:double>").alias("quality")
    return (docs.select(F.struct("*").alias("row"), model.score() if model else none)
            .select("row", "quality", F.coalesce(F.col("quality.score") >= 0.5, F.lit(True)).alias("kept")))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality by text, by metadata and by both, and whether it is kept."""
    found = classify(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
    return found.select("row.doc_id", "quality.*", "kept")
