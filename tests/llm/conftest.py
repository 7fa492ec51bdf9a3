"""Small document tables with columns whose names clash with those that operators make."""

import pytest

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
           "row string, doc string, templates string, _id string, fingerprint string")


@pytest.fixture(scope="session")
def documents(spark):
    def make(rows, lang="en", source="web"):
        return spark.createDataFrame(
            [(i, t, lang, source, None if t is None else len(t), "r", "d", "t", "i", "f") for i, t in rows], COLUMNS)

    return make
