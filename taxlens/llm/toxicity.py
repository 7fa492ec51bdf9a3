"""Toxic documents and the sentences that make them so.

Labels say which documents are toxic, not which sentences.  A document is
taken to be toxic if any sentence is: with sentence probabilities p it is
1 - prod(1 - p), the noisy-or.  Training follows that formula from document
labels down to word weights, and the fitted sentence scores then point to the
offending sentences.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table

#: Most labelled documents that training uses.
MAX_LABELLED = 12_000
#: Words and beginnings of words the model may weigh, and documents each must occur in.
MAX_FEATURES = 20_000
MIN_DOCUMENTS = 4
PREFIX = 5
STEPS = 300
OFFENDING = 0.5

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")


def features(sentence: str) -> set[str]:
    """Lower-case words and, marked by a hyphen, the beginnings of long ones."""
    words = set(WORD.findall(sentence.lower()))
    return words | {w[:PREFIX] + "-" for w in words if len(w) > PREFIX}


@dataclass
class ToxicityModel:
    """Weights of features and the bias of a sentence."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -8.0

    def locate(self, text: str | None) -> tuple[float, list[dict]]:
        """The document's score and its offending sentences with their place and score."""
        clean, found, get = 0.0, [], self.weights.get
        for m in SENTENCE.finditer(text or ""):
            z = self.bias
            for w in set(WORD.findall(m[0].lower())):
                z += get(w, 0.0)
                if len(w) > PREFIX:
                    z += get(w[:PREFIX] + "-", 0.0)
            clean -= np.logaddexp(0, z) if z > -20 else 0.0
            if z > 0:
                found.append({"start": m.start(), "end": m.end(), "score": float(1 / (1 + np.exp(-z)))})
        return float(-np.expm1(clean)), found

    def score(self) -> Column:
        """``score`` and ``sentences`` (start, end and score of each offending one) of column ``text``."""

        @F.pandas_udf("score double, sentences array<struct<start:int,end:int,score:double>>")
        def of(text: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([self.locate(t) for t in text], columns=["score", "sentences"])

        return of("text").alias("toxicity")


def fit(texts: list[str], y: np.ndarray) -> ToxicityModel:
    """Fit sentence weights to document labels ``y`` by gradient steps on the noisy-or likelihood."""
    # Words are numbered, since a sample of long documents holds millions of them.
    number: dict[str, int] = {}
    doc, sentences, toxic, clean = [], [], Counter(), Counter()
    for d, t in enumerate(texts):
        present: set[int] = set()
        for m in SENTENCE.finditer(t):
            doc.append(d)
            sentences.append(array("I", [number.setdefault(w, len(number)) for w in features(m[0])]))
            present.update(sentences[-1])
        (toxic if y[d] else clean).update(present)
    words = list(number)
    n1, n0 = max(1.0, y.sum()), max(1.0, (1 - y).sum())
    odds = {w: np.log((toxic[w] + 0.5) / n1 / ((clean[w] + 0.5) / n0))
            for w in toxic.keys() | clean.keys() if toxic[w] + clean[w] >= MIN_DOCUMENTS}
    names = sorted(odds, key=lambda w: (-abs(odds[w]), words[w]))[:MAX_FEATURES]
    index = {w: i for i, w in enumerate(names)}
    at, col = array("q"), array("q")
    for k, s in enumerate(sentences):
        own = [index[w] for w in s if w in index]
        at.extend([k] * len(own))
        col.extend(own)
    at, col, doc = (np.array(x, np.int64) for x in (at, col, doc))
    # Start from what each word alone says, then descend with Adam.
    w = np.r_[np.array([max(0.0, odds[x]) for x in names]), -5.0]
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        z = np.bincount(at, w[col], len(sentences)) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        safe = np.exp(-np.bincount(doc, np.logaddexp(0, z), len(y)))
        pull = np.where(y > 0, -safe / np.maximum(1 - safe, 1e-9), 1.0)
        g = p * pull[doc]
        g = np.r_[np.bincount(col, g[at], len(names)), g.sum()] / len(y) + np.r_[1e-4 * w[:-1], 0]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel({words[x]: float(w[i]) for i, x in enumerate(names) if abs(w[i]) > 0.01}, float(w[-1]))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on at most ``MAX_LABELLED`` labelled documents, chosen by a hash of their id.

    Without toxic examples every score is nearly 0.
    """
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(MAX_LABELLED))
    rows = (docs.select("doc_id", "text").where("text IS NOT NULL")
            .join(F.broadcast(chosen), "doc_id").select("text", "toxic").limit(2 * MAX_LABELLED).toPandas())
    y = rows["toxic"].to_numpy(float)
    return fit(rows["text"].tolist(), y) if y.any() else ToxicityModel()


def held_out() -> Column:
    """True for the fifth of ``doc_id`` whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity and offending sentences, by a model that has not seen the held-out labels.

    A null or empty text has no sentence and scores 0.
    """
    docs, labels = (read_table(spark, source_dir, t) for t in ("documents", "labels"))
    model = train(docs, labels.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), model.score())
            .select("doc_id", "held_out", "toxicity.score", (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
                    "toxicity.sentences"))
