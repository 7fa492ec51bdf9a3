"""Finding benchmark items in documents, also edited ones.

An item counts as leaked if a stretch of the document is within a small edit
distance of it, in words.  The CGK random walk turns that into a Hamming
distance: it copies a word sequence letter by letter, and random bits shared
by both sides decide after each copy whether to move on, so that sequences
that differ by an insertion fall into step again.  Locality-sensitive hashing
then samples a few places of the walk, many times over.  Windows as long as an
item meet the items that share a sample, and each such pair is verified by
its exact edit distance.

After many edits two walks are rarely in step, so a long item is searched for
by its parts: one of them at least has no more than its share of the edits.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from .common import read_table

#: Share of an item's words that may be inserted, deleted or changed.
MAX_EDITS = 0.2
#: Longest part of an item that is searched for as a whole, in words.
MAX_WINDOW = 20
#: Places sampled at once, samples taken of each walk, and walks.  Of items at the greatest distance over 90 in 100 are met.
SAMPLED = 4
SAMPLES = 8
WALKS = 5
#: Benchmark words searched for in one pass over the documents; more are taken in several passes.
WORDS_PER_PASS = 2_000_000
GRAM = 3
TEXTS_AT_ONCE = 500

WORD = re.compile(r"\w+")


def words(text: str | None) -> list[str]:
    """Lower-case words; punctuation and spacing don't count."""
    return WORD.findall((text or "").lower())


def walk_samples(windows: np.ndarray, walk: int) -> np.ndarray:
    """``SAMPLES`` 64-bit keys per row of ``windows`` (word numbers): words at sampled places of its random walk.

    Rows of equal width share the random bits and places of each ``walk``.
    """
    n, width = windows.shape
    rng = np.random.default_rng((walk, width))
    places = np.stack([rng.choice(2 * width, min(SAMPLED, 2 * width), replace=False) for _ in range(SAMPLES)])
    at, rows, padded = np.zeros(n, np.int64), np.arange(n), np.c_[windows, np.full(n, -1)]
    keys = np.tile(np.arange(SAMPLES, dtype=np.uint64) + np.uint64(walk * SAMPLES), (n, 1))
    for place in range(places.max() + 1):
        word = padded[rows, np.minimum(at, width)].astype(np.uint64)
        here = (places == place).any(axis=1)
        if here.any():
            key = (keys[:, here] ^ word[:, None]) * np.uint64(0x9E3779B97F4A7C15)
            keys[:, here] = key ^ (key >> np.uint64(29))
        mixed = (word + np.uint64(rng.integers(1 << 62))) * np.uint64(0xBF58476D1CE4E5B9)
        at += (mixed >> np.uint64(63)).astype(np.int64)
    return keys


def best_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Least edit distance from ``item`` to any stretch of ``text``, and where that stretch ends."""
    steps = np.arange(len(text) + 1)
    row, new = np.zeros(len(text) + 1, np.int64), np.empty(len(text) + 1, np.int64)
    for i, w in enumerate(item.tolist(), 1):
        new[0] = i
        np.minimum(row[1:] + 1, row[:-1] + (text != w), out=new[1:])
        new -= steps
        np.minimum.accumulate(new, out=row)
        row += steps
    end = int(row.argmin())
    return int(row[end]), end


class Benchmark:
    """Items as word numbers, with the tables that find them in documents."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float = MAX_EDITS) -> None:
        self.max_edits = max_edits
        self.numbers: dict[str, int] = {}
        self.items = [(i, np.array([self.numbers.setdefault(w, len(self.numbers)) for w in ws], np.int64))
                      for i, t in items if (ws := words(t))]
        by_width = defaultdict(list)
        for k, (_, ws) in enumerate(self.items):
            n = -(-len(ws) // MAX_WINDOW)
            cuts = [i * len(ws) // n for i in range(n + 1)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                by_width[b - a].append((k, a))
        #: Per window length: word triples of the items' parts, and parts (item and place there) by sample key.
        self.found: dict[int, tuple[np.ndarray, dict[int, list[tuple[int, int]]]]] = {}
        for width, parts in by_width.items():
            table, own = defaultdict(list), np.stack([self.items[k][1][a:a + width] for k, a in parts])
            for walk in range(WALKS):
                for part, keys in zip(parts, walk_samples(own, walk).tolist(), strict=True):
                    for key in keys:
                        table[key].append(part)
            self.found[width] = np.unique(np.concatenate([self._grams(ws) for ws in own])), dict(table)
        self.grams = np.unique(np.concatenate([g for g, _ in self.found.values()] or [np.empty(0, np.uint64)]))

    @staticmethod
    def _grams(numbers: np.ndarray) -> np.ndarray:
        x = numbers.astype(np.uint64)
        if len(x) < GRAM:
            return np.empty(0, np.uint64)
        return (x[:-2] * np.uint64(0x9E3779B97F4A7C15) + x[1:-1]) * np.uint64(0xBF58476D1CE4E5B9) + x[2:]

    def search(self, texts: list[str | None]) -> list[list[dict]]:
        """Per text the items it holds: ``item_id``, ``word`` (where the stretch ends) and ``edits``.

        All texts are searched as one array.  The gap after each is as wide as
        the longest window, so none reaches the next text.  Windows
        with too few of the items' word triples for the allowed edits are
        passed over: each edit breaks at most three triples.
        """
        get, parts, ends = self.numbers.get, [], []
        gap = max([GRAM, *self.found])
        for t in texts:
            parts += map(get, words(t), repeat(-1))
            parts += [-2] * gap
            ends.append(len(parts))
        text, ends = np.array(parts, np.int64), np.array(ends, np.int64)
        out: list[list[dict]] = [[] for _ in texts]
        grams = self._grams(text)
        marked = np.flatnonzero(np.isin(grams, self.grams))
        pairs = set()
        for width, (own, table) in self.found.items():
            least = width - GRAM + 1 - GRAM * int(width * self.max_edits)
            if least > 0:
                at = marked[np.isin(grams[marked], own)]
                last = at[least - 1:]
                near = np.flatnonzero(last - at[:len(last)] <= width - GRAM)
                spans = [np.arange(max(0, b - width + GRAM), a + 1)
                         for a, b in zip(at[near].tolist(), last[near].tolist(), strict=True)]
                starts = np.unique(np.concatenate(spans)) if spans else near
            else:
                starts = np.flatnonzero(text >= 0)
            starts = starts[text[starts] != -2]
            keys_of_items = np.fromiter(table, np.uint64, len(table))
            for lo in range(0, len(starts), 1 << 14):
                some = starts[lo:lo + (1 << 14)]
                windows = text[some[:, None] + np.arange(width)]
                for walk in range(WALKS):
                    keys = walk_samples(windows, walk)
                    for i, j in np.argwhere(np.isin(keys, keys_of_items)).tolist():
                        pairs.update((k, int(some[i]) - a, int(some[i])) for k, a in table[int(keys[i, j])])
        # Places where an item may lie; those that overlap are verified at once.
        areas: dict[tuple[int, int], list[list[int]]] = defaultdict(list)
        for k, start, seen in sorted(pairs):
            size, d = len(self.items[k][1]), int(np.searchsorted(ends, seen, "right"))
            slack = 2 * int(size * self.max_edits)
            lo, hi = max(int(ends[d - 1]) if d else 0, start - slack), min(int(ends[d]) - gap, start + size + slack)
            known = areas[d, k]
            if known and lo <= known[-1][1]:
                known[-1][1] = max(known[-1][1], hi)
            else:
                known.append([lo, hi])
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for (d, k), places in areas.items():
            item, first = self.items[k][1], int(ends[d - 1]) if d else 0
            distance, end = min((distance, lo + end - first) for lo, hi in places
                                for distance, end in [best_match(item, text[lo:hi])])
            if distance <= int(len(item) * self.max_edits):
                best[d, k] = distance, end
        for (d, k), (distance, end) in sorted(best.items()):
            out[d].append({"item_id": self.items[k][0], "word": end, "edits": distance})
        return out


LEAKS = "array<struct<item_id:bigint,word:int,edits:int>>"


def _search(sent: Broadcast) -> Callable[..., Column]:
    @F.pandas_udf(LEAKS)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([found for i in range(0, len(texts), TEXTS_AT_ONCE)
                          for found in sent.value.search(texts[i:i + TEXTS_AT_ONCE].tolist())], dtype=object)

    return search


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in groups of about ``WORDS_PER_PASS`` words."""
    some: list[tuple[int, str]] = []
    size = 0
    for item in benchmark.where("text IS NOT NULL").select("item_id", "text").orderBy("item_id").toLocalIterator():
        some.append(tuple(item))
        size += len(words(item["text"]))
        if size >= WORDS_PER_PASS:
            yield some
            some, size = [], 0
    if some:
        yield some


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """``row`` (a struct of all columns of ``docs``) and ``leaks``: the benchmark items its text holds.

    Items are searched for in passes of bounded size, and each pass writes what
    it finds to the shared folder, so a large benchmark takes more passes, not
    more memory.  Null and empty texts and items without a word match nothing.
    Items with the same text are all reported.
    """
    spark, paths = docs.sparkSession, []
    out = run_dir(spark, "benchmark_leaks")
    document = F.xxhash64("doc_id", "text").alias("doc")
    for items in _passes(benchmark):
        sent = spark.sparkContext.broadcast(Benchmark(items, max_edits))
        paths.append(f"{out}/{len(paths)}")
        (docs.select(document, _search(sent)("text").alias("found")).where(F.size("found") > 0)
         .select("doc", F.explode("found").alias("leak")).write.parquet(paths[-1]))
        sent.destroy()
    rows = docs.select(F.struct("*").alias("row"), document)
    if not paths:
        return rows.select("row", F.array().cast(LEAKS).alias("leaks"))
    # Repeated rows of a document find the same items, which count once.
    found = spark.read.parquet(*paths).distinct().groupBy("doc").agg(F.sort_array(F.collect_list("leak")).alias("leaks"))
    return rows.join(found, "doc", "left").select("row", F.coalesce("leaks", F.array().cast(LEAKS)).alias("leaks"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items: one row per pair, with the edit distance in words."""
    found = find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select("row.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
