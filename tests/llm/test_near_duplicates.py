"""SimHash groups against all pairs compared one by one."""

import random

from xxhash import xxh64_intdigest

from taxlens.llm import simhash


def groups(prints, max_bits):
    """Group number per fingerprint, by comparing every pair until nothing changes."""
    root, changed = list(range(len(prints))), True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits and root[i] < root[j]:
                    root[j], changed = root[i], True
    return root


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The quick\tBrown fox\njumps over the quick brown fox"
    words = text.lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("Two words") == xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_links_connect_what_comparing_all_pairs_connects(spark):
    rng = random.Random(1)
    prints = set()
    for _ in range(25):
        p = rng.getrandbits(64)
        for _ in range(8):
            prints.add(p)
            for _ in range(rng.choice([1, 2, 3])):
                p ^= 1 << rng.randrange(64)
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    expected = groups([p % (1 << 64) for p in prints], 2)
    found = simhash.components(simhash.ball_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")))
    root = {p: p for p in prints} | {r["node"]: r["root"] for r in found.collect()}
    assert {p: prints[g] for p, g in zip(prints, expected, strict=True)} == root


def test_groups_of_documents_with_odd_rows(spark, documents):
    rng = random.Random(2)
    base = " ".join(f"w{rng.randrange(500)}" for _ in range(3000))
    rows = [(5, base), (3, base), (3, base), (9, base + " end"), (7, None), (8, ""), (None, base), (2, "something else here")]
    prints = [simhash.fingerprint(t) for _, t in rows]
    root = groups(prints, 2)
    expected = sorted((i or 0, min(r[0] for r, g in zip(rows, root, strict=True) if g == own and r[0] is not None))
                      for (i, _), own in zip(rows, root, strict=True))
    found = simhash.near_duplicates(documents(rows)).collect()
    assert sorted((r["_id"] or 0, r["component_id"]) for r in found) == expected
    left = simhash.one_of_each(documents(rows))
    assert left.columns == documents(rows).columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted({c for _, c in expected})
    assert simhash.one_of_each(documents([])).count() == 0
