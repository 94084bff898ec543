"""Odd documents that every operator must take."""

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, label string, shard string, copy string, fingerprint string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows for the tests: NULLs everywhere, empty and very long texts, ties, repeated rows, clashing column names."""
    long = " ".join(f"w{k % 977} x{k % 31}" for k in range(60_000))
    texts = {0: "The quick brown fox jumps over the lazy dog near the old river bank today", 1: "", 2: None, 3: "one", 4: "\n\t ", 5: long,
             6: "The quick brown fox jumps over the lazy dog near the old river bank today", 7: "Ünï cödé 漢字 mix", 8: "the of and"}
    rows = [(k, t, "en", "a" if k % 2 else None, None, "x", "y", "z", "f") for k, t in texts.items()]
    rows += [(None, "a text without an id", None, None, None, None, None, None, None), (None,) * 9, rows[0], rows[0], rows[5]]
    return spark.createDataFrame(rows, DOCS).coalesce(2)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
