import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, spans string, ids string, host string, fingerprint string, key long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, source), beside columns whose names operators use themselves."""

    def make(*rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", None if r[1] is None else len(r[1]), "x", "y", "z", "w", 7) for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made up for the tests: null, empty and blank texts, repeated rows, other scripts, one very long text."""
    long_text = " ".join(f"word{k % 977} und{k % 13}," for k in range(60_000))
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "two words"), (6, "same text here, twice"), (6, "same text here, twice"),
        (7, "same text here, twice"), (8, "Größe 東京 é ﬁ x İstanbul \U0001f600 don't U.S. 3.14\n\nlast line"), (9, long_text), (None, "no id"), (None, None),
    ]
