"""Spelling variants against a plain comparison of all words."""

import re
from collections import Counter
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gpsflow.llm import spelling
from odd_rows import no_docs, odd_docs

__all__ = ["no_docs", "odd_docs"]


def one_apart(u, v):
    if len(u) > len(v):
        u, v = v, u
    if len(u) == len(v):
        return sum(a != b for a, b in zip(u, v)) == 1
    return len(v) == len(u) + 1 and any(v[:k] + v[k + 1:] == u for k in range(len(v)))


@settings(max_examples=200, deadline=None)
@given(*[st.lists(st.text("abé", max_size=5), max_size=12)] * 2)
def test_composition_accepts_exactly_the_pairs_one_edit_apart(left, right):
    got = list(spelling.one_edit_apart(spelling.Acceptor(left), spelling.Acceptor(right)))
    assert sorted(got) == sorted({(u, v) for u in left for v in right if one_apart(u, v)})


def test_equal_endings_share_their_states():
    assert len(spelling.Acceptor(["tapping", "topping", "lapping", "lopping"]).arcs) == 8


@pytest.mark.parametrize("acceptor_words", [3, 20_000])
def test_near_words_match_all_pairs(spark, acceptor_words):
    words = ["a", "b", "ab", "abc", "abcdef", "abcdeg", "xbcdef", "abcde", "bcdef", "abccdef", "abcdefg", "éàüöñç", "éàüöñc", "aaaaaa", "aaaaaaa", "aaaaaaaa",
             *(f"common{a}{b}" for a in "pqrst" for b in "uvwxyz"), "x" * 40_000, "x" * 39_999]
    got = spelling.near_words(spark.createDataFrame([(w, len(w)) for w in words], "word string, n long"), acceptor_words).collect()
    assert sorted(map(tuple, got)) == sorted((u, v, len(v)) for u in words for v in words if u != v and one_apart(u, v))


def plain_counts(rows):
    counts = Counter()
    for number, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{number}:{run}".encode())
            if number is not None and h % 199 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += len(run) >= 6
    return +counts


def test_variants_of_all_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    counts = {w: n for w, n in plain_counts((r.doc_id, r.text) for r in docs.collect()).items() if n >= 5}
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_apart(w, v)] for w in counts}
    forms = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w] and max(counts[v] for v in near[w]) >= 5 * counts[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    want = {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}
    assert set(map(tuple, spelling.spelling_variants(spark, small_dir).collect())) == want and forms


def test_odd_documents(spark, odd_docs, no_docs):
    counts = spelling.word_counts(odd_docs)
    assert {r.word: r.n for r in counts.collect()} == plain_counts((r.doc_id, r.text) for r in odd_docs.collect())
    assert spelling.variants(spelling.word_counts(no_docs)).count() == 0
    # made-up counts: a chain of forms, and two forms of equal frequency
    chain = [("abcdefg", 2), ("abcdefgh", 10), ("abcdefghi", 50), ("abcdefghij", 250), ("abcdefghijk", 1250), ("zzzzzz", 1), ("zzzzzy", 9), ("zzzzzx", 9)]
    got = {r.word: (r.form, r.root) for r in spelling.variants(spark.createDataFrame(chain, "word string, n long")).select("word", "form", F.col("root")).collect()}
    assert all(got[w] == (v, "abcdefghijk") for (w, _), (v, _) in zip(chain[:4], chain[1:5]))
    assert got["abcdefghijk"] == (None, "abcdefghijk") and got["zzzzzz"] == ("zzzzzx", "zzzzzx")
