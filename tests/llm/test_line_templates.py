"""Line templates: both ways to find them, against each other and against a plain search."""

import random
from collections import Counter
from math import ceil

import pytest
from pyspark.sql import functions as F

from taxlens.llm import line_dedup
from taxlens.llm.line_dedup import crowded_templates, line_templates


def made_up_lines(seed):
    """Distinct lines of a few leaves: sentences invented here that share most of their words, and unrelated ones."""
    rng, out = random.Random(seed), set()
    for leaf in range(12):
        n = rng.choice([8, 9, 12, 20])
        stem = [rng.choice("abcdefgh") for _ in range(n)]
        for _ in range(rng.choice([1, 2, 3, 9, 30])):
            change = rng.choice([0, 1, 2, 3, n])
            own = list(stem)
            for at in rng.sample(range(n), change):
                own[at] = rng.choice("uvwxyz")
            out.add((leaf, n, " ".join(own)))
    return sorted(out)


def by_hand(lines):
    """Sets of lines with one template, from counting every place of every leaf."""
    groups = {}
    for leaf in {r[0] for r in lines}:
        some = [(i, r[2].split()) for i, r in enumerate(lines) if r[0] == leaf]
        for _ in range(2):
            seen = Counter((at, t) for _, ts in some for at, t in enumerate(ts))
            some = [(i, ts) for i, ts in some if sum(seen[p] > 1 for p in enumerate(ts)) >= ceil(0.75 * len(ts))]
            if _ == 0:
                kept = some
        seen = Counter((at, t) for _, ts in kept for at, t in enumerate(ts))
        for i, ts in some:
            last = sorted((seen[p] for p in enumerate(ts)), reverse=True)[ceil(0.75 * len(ts)) - 1]
            groups.setdefault((leaf, *[p for p in enumerate(ts) if seen[p] >= last]), set()).add(i)
    return sorted(map(sorted, groups.values()))


@pytest.mark.parametrize("seed", [1, 2])
def test_templates_equal_a_plain_search(spark, monkeypatch, seed):
    lines = made_up_lines(seed)
    df = (spark.createDataFrame([(i, *r) for i, r in enumerate(lines)], "line long, leaf long, n int, tokens string")
          .withColumn("member", F.xxhash64("leaf", "line")))

    def groups(found):
        out = {}
        for r in found.collect():
            out.setdefault(r["template"], set()).add(r["line"])
        return sorted(map(sorted, out.values()))

    expected = by_hand(lines)
    assert any(len(g) > 1 for g in expected)
    assert groups(crowded_templates(df)) == expected
    for most in (line_dedup.LEAF_TOKENS, 60):
        monkeypatch.setattr(line_dedup, "LEAF_TOKENS", most)
        assert groups(line_templates(df)) == expected
