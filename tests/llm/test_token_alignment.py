"""Token alignment against whole texts encoded and compared byte by byte."""

import hashlib
import random
import sys
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from taxlens.llm import token_alignment
from taxlens.llm.token_alignment import align_documents, tokenizer_files

TEXTS = ["Plain words, and more. Plain WORDS!", "", "  two  spaces\n\nlines\tand tabs ", "naïve Ünïcode — 漢字 и кириллица 🙂",
         "x" * 3000, "3.14 1,000 e-mail@example.org (a/b)", "<s> </s><0x0A> <|endoftext|> <unk>", "a\r\nb \r c;\r", "\n\n x \n\n",
         "a\x00b\x1c \x85c", "no break　wide   \n end", "it's we'll  'd", "def f(x):\n\treturn {'a': 1}  # twice\n",
         "literal ▁ block", " ", "\n", "﻿mark", "é ﬁ"]


@pytest.fixture(scope="module")
def files():
    return tokenizer_files()


def by_hand(rows, files):
    """Every text's token ranges, from encoding it whole, and all pairs of ranges with one end."""
    a, b = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    letters = token_alignment._byte_letters()
    out, counts = [], Counter()
    for doc_id, text in rows:
        raw = (" " + (text or "")).encode()
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        pieces_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        pieces_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                    else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(pieces_a) != raw or b"".join(pieces_b) != raw:
            out.append((doc_id, 0, 0, [], []))
            continue
        ends_a = [len(b"".join(pieces_a[:i + 1])) for i in range(len(ids_a))]
        ends_b = [len(b"".join(pieces_b[:i + 1])) for i in range(len(ids_b))]
        links = [(x, y) for x, e in zip(ids_a, ends_a) for y, f in zip(ids_b, ends_b) if e == f]
        groups, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append(",".join(str(x) for x, e in zip(ids_a, ends_a) if start < e <= end) + "|"
                          + ",".join(str(y) for y, e in zip(ids_b, ends_b) if start < e <= end))
            start = end
        out.append((doc_id, len(ids_a), len(ids_b), groups, links))
        counts.update(links)
    top = {}
    for (_, y), n in counts.items():
        top[y] = max(n, top.get(y, 0))
    return sorted((i, a, b, len(g), len(x), sum(counts[p] == top[p[1]] for p in x), sum(counts[p] for p in x), ";".join(g))
                  for i, a, b, g, x in out)


def test_every_text_aligns_as_if_encoded_whole(documents, files, monkeypatch):
    rng = random.Random(5)
    mixed = ["".join(rng.choice(["word", "Other", " ", " ", "\n", "\t", "\r", " ", ".", "é", "7", "　", "'s", "漢"])
                     for _ in range(60)) for _ in range(60)]
    rows = [*enumerate(TEXTS + mixed + TEXTS[:3]), (900, None), (900, "a second row of nine hundred")]
    monkeypatch.setattr(token_alignment, "BLOCK", 20)
    found = align_documents(documents(rows).repartition(3), *files).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()
    assert sorted(map(tuple, found)) == by_hand(rows, files)


def test_digest_and_empty_table(spark, documents, files, scratch):
    documents([(1, "Some words"), (2, None)]).write.parquet(f"{scratch}/documents.parquet")
    rows = {r["doc_id"]: r for r in token_alignment.aligned_tokens(spark, scratch).collect()}
    groups = by_hand([(1, "Some words")], files)[0][-1]
    assert rows[1]["groups_sha256"] == hashlib.sha256(groups.encode()).hexdigest()
    assert rows[2]["groups_sha256"] == "" and rows[2]["n_a"] == 0
    assert align_documents(documents([]), *files).count() == 0


def test_a_long_text_in_blocks(documents, files):
    text = " ".join(f"word{i % 977} und Wörter" for i in range(120_000))
    row = align_documents(documents([(1, text)]), *files).first()
    a = Tokenizer.from_str(files[0]).encode(" " + text).ids
    assert row["n_a"] == len(a) and row["n_links"] == row["n_groups"] > 300_000


def test_what_a_worker_remembers_stays_small(files):
    aligner, rng = token_alignment.Aligner(*files), random.Random(1)
    while not aligner.full():
        # Made-up words that are never met again.
        aligner.aligned(" ".join("".join(rng.choices("aeioulmnrst", k=9)) for _ in range(5000)))
    held = sum(map(sys.getsizeof, aligner.known)) + sum(sys.getsizeof(x) + sum(map(sys.getsizeof, x)) for x in aligner.known.values())
    assert held < 50e6


def test_links_are_counted_without_copies_of_a_large_batch():
    links = np.random.default_rng(1).integers(0, 500, 8_000_000)
    row = links[:8000].nbytes
    batch = pa.RecordBatch.from_arrays([pa.array([links.data.cast("B")[i:i + row] for i in range(0, links.nbytes, row)])], ["links"])
    tracemalloc.start()
    found = Counter()
    for some in token_alignment.count_links(iter([batch]), "q"):
        found.update(dict(zip(*some.to_pydict().values())))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == Counter(links.tolist()) and peak < links.nbytes / 2
