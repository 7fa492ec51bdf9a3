"""Repeated passages against a search through all earlier positions."""

import hashlib
import random

import pytest

from taxlens.llm import repeated_text
from taxlens.llm.repeated_text import LENGTH, drop_repeated_text


def by_hand(rows):
    """Per distinct document the removed spans and the kept bytes, by remembering every earlier window."""
    seen, out = set(), {}
    for i, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - LENGTH + 1):
            if raw[at:at + LENGTH] in seen:
                gone[at:at + LENGTH] = b"\1" * LENGTH
            seen.add(raw[at:at + LENGTH])
        edges = [k for k in range(len(raw) + 1) if (gone[k - 1] if k else 0) != (gone[k] if k < len(raw) else 0)]
        out[i] = ([*zip(edges[::2], edges[1::2])], bytes(b for b, g in zip(raw, gone) if not g))
    return out


def found(df):
    out = {}
    for r in df.collect():
        spans = [(s["start"], s["end"]) for s in r["removed"]]
        assert out.setdefault(r["row"]["doc_id"], (spans, bytes(r["kept"]))) == (spans, bytes(r["kept"]))
    return out


def made_up_texts():
    """Texts put together from a few passages invented here, with edits, loops, copies and characters of several bytes."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdeéß漢") for _ in range(rng.randint(1, 8)))
    passages = [" ".join(word() for _ in range(rng.choice([15, 25, 60, 200]))) for _ in range(12)]
    texts = []
    for _ in range(150):
        text = " ".join(rng.choice([rng.choice(passages), word(), word()]) for _ in range(rng.randint(0, 6)))
        at = rng.randint(0, len(text))
        texts.append(rng.choice([text, text[:at] + "#" + text[at:], text[at:], text[:at]]))
    return [*texts, "a" * 350, "ab" * 180, "a" * 99, "a" * 100, "\0" * 130, "x" + "\0" * 120, "", *texts[:20]]


@pytest.mark.parametrize("crowded", [repeated_text.CROWDED, 3])
def test_spans_equal_a_search_through_all_positions(documents, monkeypatch, crowded):
    monkeypatch.setattr(repeated_text, "CROWDED", crowded)
    monkeypatch.setattr(repeated_text, "SORTED_PIECES", 50)
    rows = [(None, "no id " * 40), *enumerate(made_up_texts()), (999, None)]
    again = rows[3:9]
    assert found(drop_repeated_text(documents(rows + again).repartition(6))) == by_hand(rows)


def test_long_texts_are_hashed_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(repeated_text, "BLOCK", 150)
    rows = [*enumerate(made_up_texts()[::3])]
    assert found(drop_repeated_text(documents(rows))) == by_hand(rows)


def test_digest_and_empty_table(spark, documents, scratch):
    text = "A passage that both documents have. " * 4
    documents([(1, text), (2, "New. " + text)]).write.parquet(f"{scratch}/documents.parquet")
    rows = {r["doc_id"]: r for r in repeated_text.documents_without_repeated_text(spark, scratch).collect()}
    (spans, kept), whole = by_hand([(1, text), (2, "New. " + text)])[2], len(text) + 5
    assert tuple(rows[2])[1:] == (whole, whole - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
    assert drop_repeated_text(documents([])).count() == 0
