"""Classifiers by held-out accuracy, surrogates by their promises, and the whole pipeline."""

import random

import corpus_pipeline
from taxlens.llm import pii, quality_classifier, toxicity

CALM = "river garden table morning letter window music bread winter station paper mountain".split()
#: Made-up insults for the test.
RUDE = ["you are a grumblefish", "shut up you snotwaffle", "every grumblefish is a snotwaffle"]


def calm(rng):
    return " ".join(rng.choices(CALM, k=9)).capitalize() + "."


def test_toxic_sentences_are_learnt_from_document_labels(spark, documents):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(600):
        parts = [calm(rng) for _ in range(8)]
        if i % 3 == 0:
            parts[rng.randrange(8)] = rng.choice(RUDE).capitalize() + "."
        rows.append((i, " ".join(parts)))
        labels.append((i, int(i % 3 == 0)))
    model = toxicity.train(documents(rows), spark.createDataFrame(labels[:400], "doc_id long, toxic int"))
    for (_, text), (_, toxic) in zip(rows[400:], labels[400:], strict=True):
        score, found = model.locate(text)
        assert (score >= 0.5) == bool(toxic)
        assert all("grumblefish" in text[s["start"]:s["end"]].lower() or "snotwaffle" in text[s["start"]:s["end"]]
                   for s in found)
    assert model.locate(None) == model.locate("") == (0.0, [])


def test_quality_is_learnt_and_odd_rows_are_scored(spark, documents):
    rng = random.Random(2)
    good = [(i, " ".join(calm(rng) for _ in range(20))) for i in range(300)]
    bad = [(1000 + i, " ".join(rng.choices(["BUY!!!", "$$$", "click", "###", "1234", "http://x"], k=60))) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good[:200] + bad[:200]], "doc_id long, quality int")
    docs = documents([*good, *bad, (5000, None), (5001, ""), (None, "text")])
    found = {r["row"]["doc_id"]: r for r in quality_classifier.classify(docs, labels).collect()}
    right = sum(found[i]["kept"] == (i < 1000) for i, _ in good[200:] + bad[200:])
    assert right >= 190
    assert all(0 <= found[i]["quality"]["score"] <= 1 for i in (5000, 5001, None))
    assert quality_classifier.classify(docs, labels.limit(0)).where("kept").count() == docs.count()


def test_surrogates_are_consistent_distinct_and_of_the_same_form(documents):
    # Invented people and numbers.
    rows = [(1, "Maria Keller wrote to maria.k@mail.example from 10.1.2.3."), (2, "Call MARIA KELLER at +49 30 1234 5678!"),
            (3, "John Keller, john@mail.example, +49 30 1234-5679"), (4, None), (5, ""), (6, "Nothing private here."),
            (7, "Анна Белова и Maria Keller")]
    found = {r["row"]["doc_id"]: r for r in pii.pseudonymize(documents(rows), "key").collect()}
    assert {i: found[i]["n_replaced"] for i, _ in rows} == {1: 3, 2: 2, 3: 3, 4: 0, 5: 0, 6: 0, 7: 2}
    assert [found[i]["text"] for i in (4, 5, 6)] == [None, "", "Nothing private here."]
    name = " ".join(found[1]["text"].split()[:2])
    assert name != "Maria Keller" and name.split()[0].lower() in pii.GIVEN_NAMES["latin", "f"].split()
    assert name.upper() in found[2]["text"] and found[7]["text"].endswith(name)
    assert found[2]["text"].startswith("Call ") and found[2]["text"].endswith("!")
    phones = [found[2]["text"].split(" at ")[1].rstrip("!"), found[3]["text"].split(", ")[2]]
    assert [[c for c in p if not c.isdigit()] for p in phones] == [["+", " ", " ", " "], ["+", " ", " ", "-"]]
    assert len({"".join(filter(str.isdigit, p)) for p in phones} - {"493012345678", "493012345679"}) == 2
    assert pii.pseudonymize(documents([]), "key").count() == 0


def test_pipeline_packs_what_the_stages_keep(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = corpus_pipeline.run(spark, sf0001).toPandas()
    kept = set(found["doc_id"])
    assert 0.5 * docs.count() < len(kept) <= docs.count()
    assert found.groupby("sequence_id")["length"].sum().max() <= 4096
    assert (found.groupby("doc_id")["length"].sum() >= found.groupby("doc_id")["doc_tokens"].max()).all()


def test_names_numbers_and_keys_of_many_forms_are_replaced(documents):
    # People, numbers and the key are made up for this test.
    private = ["John McDonald", "Maria van der Berg", "John O'Brien", "José García", "John F. Kendrick", "Anna-Lena Schmidt",
               "Kevin Smith", "Mohammed Ali", "(555) 123-4567", "030 1234567", "555-123-4567", "AKIA" + "ABCDEFGH12345678"]
    rows = [(i, f"We asked {p} about it.") for i, p in enumerate(private)] + [(99, "In May 2020 Berlin had 030-12 of them.")]
    rows.append((100, "John McDonald left. McDonald's car stayed."))
    found = {r["row"]["doc_id"]: r for r in pii.pseudonymize(documents(rows), "k").collect()}
    for i, p in enumerate(private):
        text = found[i]["text"]
        assert found[i]["n_replaced"] == 1 and text.startswith("We asked ") and text.endswith(" about it.")
        # The given name of a surrogate may be the same by chance.
        assert p not in text and p.split()[-1] not in text
    assert found[99]["text"] == rows[-2][1]
    assert "McDonald" not in found[100]["text"] and found[100]["text"].endswith("'s car stayed.")
