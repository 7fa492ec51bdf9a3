"""The prefix trie against one built node by node in memory."""

import hashlib
import random
import zlib

from taxlens.llm import prefix_trie
from taxlens.llm.prefix_trie import branched, numbered_turns

COLUMNS = "conv_id long, turn long, role string, text string, depth string, k1 string, place string"


def by_hand(rows):
    """All nodes of the trie of rebuilt conversations, from plain dictionaries."""
    turns = {}
    for c, turn, role, text in rows:
        turns.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    members, last = {}, {}
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 6
        whole = tuple(turns.get(c - c % 100, [])[:h] + own[h:])
        for d in range(len(whole) + 1):
            members.setdefault(whole[:d], []).append(c)
        last.setdefault(whole, []).append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) > len(n) and m[:len(n)] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, sorted(last.get(node, [])))).encode()).hexdigest()))
    return sorted(out, key=str)


def trie(spark, rows):
    table = spark.createDataFrame([(*r, "d", "k", "p") for r in rows], COLUMNS)
    return sorted(map(tuple, prefix_trie.prefix_trie(branched(numbered_turns(table.repartition(4)))).collect()), key=str)


def made_up_chats():
    """Short chats invented for this test, with nulls, repeated rows, gaps and copies."""
    rng = random.Random(11)
    rows = []
    for c in [*range(0, 60), *range(130, 160), 400, 401]:
        for turn in range(rng.choice([1, 2, 3, 5, 9])):
            rows.append((c, turn, rng.choice(["user", None]), rng.choice(["hi", "", None, "naïve"])))
    rows += rows[5:9] + [(7, None, "system", "be kind"), (7, None, "system", "be brief"), (401, 0, "user", "tie")]
    return rows + [(c, t, "user", f"turn {t}") for c in range(500, 600) for t in range(3)]


def test_trie_equals_one_built_in_memory(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "ENDS_BLOCK", 7)
    rows = made_up_chats()
    assert trie(spark, rows) == by_hand(rows)


def test_a_long_conversation_and_an_empty_table(spark):
    rows = [(c, t, "user", f"{t}" if t < 300 - c else "other") for c in (0, 1, 2) for t in range(300)]
    assert trie(spark, rows) == by_hand(rows)
    assert trie(spark, []) == []


def test_query_reads_the_table(spark, sf0001):
    found = prefix_trie.conversation_trie(spark, sf0001)
    table = spark.read.parquet(f"{sf0001}/conversations.parquet")
    assert sorted(map(tuple, found.collect()), key=str) == by_hand([tuple(r) for r in table.select(
        "conv_id", "turn", "role", "text").collect()])
