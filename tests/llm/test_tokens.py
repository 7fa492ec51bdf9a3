"""Token ids against the tokenizer itself, stores by round trip, packing by its own rules."""

import gc
import random
import zlib
from array import array
from types import SimpleNamespace

import pytest
from tokenizers import Tokenizer

from taxlens.llm import common, packing, token_store
from taxlens.llm.common import WordEncoder, tokenizer_json

TEXTS = ["Plain words, and more. Plain WORDS!", "", "  two  spaces\n\nlines\tand tabs ", "naïve Ünïcode — 漢字 и кириллица 🙂",
         "x" * 300, "3.14 1,000 e-mail@example.org (a/b)", "İstanbul ǅ ß é", "[UNK] <s> </s> <|endoftext|> <pad>", "a.b ,. ... ,a"]


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_json()


def encoded(tokenizer, text, end):
    return [*Tokenizer.from_str(tokenizer).encode(text or "", add_special_tokens=False).ids, end]


def test_word_encoder_equals_the_tokenizer(tokenizer):
    encoder = WordEncoder(tokenizer)
    for text in TEXTS + TEXTS:
        assert array("I", encoder.encode(text)).tolist() == encoded(tokenizer, text, 0)[:-1], text


def test_accented_words_and_marks_skip_the_normalizer(tokenizer):
    encoder = WordEncoder(tokenizer)
    text = "Änderung, größer!! Œuvre garçon) señor;"
    expected = encoded(tokenizer, text, 0)[:-1]
    # Only the vocabulary is left, so a word that needs the slow steps fails.
    encoder.tokenizer = SimpleNamespace(model=encoder.tokenizer.model)
    assert array("I", encoder.encode(text)).tolist() == expected


def test_texts_encoded_together_keep_their_own_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(common, "TOGETHER", 60)
    monkeypatch.setattr(common, "REMEMBERED_PIECES", 20)
    texts = [*TEXTS, None, " ", "\n", "(a) b) İ, ſ. K ŉ"] * 2
    found = [array("I", ids).tolist() for ids in WordEncoder(tokenizer).encode_all(texts)]
    assert found == [encoded(tokenizer, t, 0)[:-1] for t in texts]


def test_store_gives_back_every_document(spark, documents, tokenizer, scratch):
    rows = [*enumerate(TEXTS * 3), (100, None), (4, "a second text of document four"), (None, "no id")]
    path = f"{scratch}/store"
    token_store.write_store(documents(rows).repartition(5), path, tokenizer)
    found = sorted(token_store.read_store(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None, *sorted(i for i, _ in rows if i is not None)]
    at = 0
    for r in found:
        assert r["start"] == at
        at += len(r["ids"]) // 4
    key = [(-1 if r["doc_id"] is None else r["doc_id"], array("I", bytes(r["ids"])).tolist()) for r in found]
    assert sorted(key) == sorted((-1 if i is None else i, encoded(tokenizer, t, 1)) for i, t in rows)
    by_id = {}
    for i, t in rows:
        by_id.setdefault(i, []).append(encoded(tokenizer, t, 1))
    for i in (0, 4, 100):
        assert sorted(token_store.read_document(spark, path, i)) == sorted(by_id[i])


def test_empty_store(spark, documents, tokenizer, scratch):
    token_store.write_store(documents([]), f"{scratch}/store", tokenizer)
    assert token_store.read_store(spark, f"{scratch}/store").count() == 0


def test_tournament_tree_finds_the_first_bin_with_room():
    rng = random.Random(3)
    lengths = sorted((rng.randint(1, 50) for _ in range(300)), reverse=True)
    bins, expected = [], []
    for n in lengths:
        k = next((k for k, used in enumerate(bins) if used + n <= 50), len(bins))
        bins += [0] * (k == len(bins))
        expected.append((k, bins[k]))
        bins[k] += n
    assert packing.first_fit(lengths, 50) == expected


def test_each_id_lies_in_one_piece_and_sequences_have_no_gap(documents, tokenizer):
    rows = [*enumerate(TEXTS * 3), (100, None), (101, "long " * 500)]
    found = packing.pack_documents(documents(rows), tokenizer, capacity=64).collect()
    own, sequences = {}, {}
    for r in found:
        own.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in rows:
        ids, at = encoded(tokenizer, text, 2), 0
        for r in sorted(own.pop(i), key=lambda r: r["start"]):
            part = array("I", ids[at:at + r["length"]]).tobytes()
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(part))
            at += r["length"]
        assert at == len(ids)
    assert not own
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_documents(documents([]), tokenizer).count() == 0


def test_workers_free_their_words_when_they_turn_to_other_work(spark, documents, tokenizer):
    packing.pack_documents(documents([*enumerate(TEXTS)]), tokenizer).collect()

    def encoders(batches):
        for batch in batches:
            yield batch.assign(id=sum(type(x).__name__ == "WordEncoder" for x in gc.get_objects()))

    assert {r["id"] for r in spark.range(0, 16, 1, 16).mapInPandas(encoders, "id long").collect()} == {0}
