"""Operators on documents against plain versions, on the small tables and on odd rows."""

import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from gpsflow.llm import licenses, mixing, positional_index, pseudonyms, sharding, simhash, spot_signatures
from gpsflow.operators.components import components
from odd_rows import no_docs, odd_docs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


__all__ = ["no_docs", "odd_docs"]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def classes(n, linked):
    """The smallest member reachable from each of 0 .. n-1."""
    least = list(range(n))
    for _ in range(n):
        before = list(least)
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            return least
    return least


def plain_simhash(text):
    found = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    shingles = [b" ".join(found[k:k + 3]) for k in range(max(1, len(found) - 2))] if found else []
    bits = [sum(xxhash.xxh64_intdigest(s, 42) >> k & 1 for s in shingles) * 2 > len(shingles) for k in range(64)]
    return sum(b << k for k, b in enumerate(bits))


def test_components_of_a_chain_a_star_and_a_pair(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(201, 200), (200, 201), (300, 300)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)} | {200: 200, 201: 200}


def test_near_duplicates_match_all_pairs(spark, small_dir):
    docs = pd.read_parquet(os.path.join(small_dir, "documents.parquet"))
    prints = [plain_simhash(t) for t in docs.text]
    linked = [(a, b) for a in range(len(docs)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = {int(docs.doc_id[k]): (f"{prints[k]:016x}", int(docs.doc_id[c])) for k, c in enumerate(classes(len(docs), linked))}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.document_groups(spark, small_dir).collect()} == want


def test_every_pair_within_three_bits_is_found(spark):
    base = 0x0123456789ABCDEF
    flips = [0, 1, 1 << 31, 1 << 63, 0b111, 7 << 30, (1 << 5) | (1 << 40), (1 << 5) | (1 << 40) | (1 << 63), 0b1111, 0xFF << 20]
    prints = [int(np.array(base ^ f, np.uint64).view(np.int64)) for f in flips]
    got = {(r.a, r.b) for r in simhash.near_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()}
    assert got == {(min(a, b), max(a, b)) for a in prints for b in prints if a != b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = simhash.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    # empty texts are one group, the copies another; the row without an id has a text of its own
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([0, 1, 3, 5, 7, 8, None], key=str)
    assert simhash.one_of_each_group(no_docs).count() == 0


def test_benchmark_spans_match_a_plain_search(spark, odd_docs, no_docs):
    items = spark.createDataFrame([("i1", "THE QUICK, brown fox jumps over the lazy dog near the old"), ("i2", "one"), ("i3", None), ("i4", ""),
                                   (None, "old river bank"), ("i1", "mix")], "item_id string, text string")
    found = positional_index.search_index(positional_index.build_index(odd_docs, ["doc_id"]), items)
    exact = positional_index.exact_matches(F.col("matches"))
    got = Counter((r.doc_id, r.n_words, r.hit, tuple(r.items)) for r in found.select(
        "doc_id", "n_words", positional_index.words_hit(exact).alias("hit"), F.array_sort(F.transform(exact, lambda m: F.coalesce(m["item_id"], F.lit("-")))).alias("items")).collect())
    assert got[(0, 15, 14, ("-", "i1"))] == 3 and got[(6, 15, 14, ("-", "i1"))] == 1
    assert got[(3, 1, 1, ("i2",))] == 1 and got[(7, 4, 1, ("i1",))] == 1 and got[(5, 120_000, 0, ())] == 2
    assert sum(got.values()) == odd_docs.count()
    left = positional_index.without_benchmark(odd_docs, items)
    assert left.columns == odd_docs.columns and left.count() == odd_docs.count() - 6
    assert positional_index.without_benchmark(no_docs, items).count() == 0
    assert positional_index.without_benchmark(odd_docs, items.limit(0)).count() == odd_docs.count()


def test_blocks_of_items_give_one_result(spark, small_dir, monkeypatch):
    whole = sorted(positional_index.benchmark_leaks(spark, small_dir).collect())
    monkeypatch.setattr(positional_index, "BLOCK_WORDS", 300)
    assert sorted(positional_index.benchmark_leaks(spark, small_dir).collect()) == whole


def test_a_changed_word_is_a_near_match(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = spark.createDataFrame([(1, item.replace("zeta", "other")), (2, item.replace("zeta", "zeta or so")), (3, "alpha beta gamma")], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = positional_index.search_index(positional_index.build_index(docs, ["doc_id"]), items).collect()
    assert {r.doc_id: {m.kind for m in r.matches} for r in found} == {1: {"near"}, 2: {"near"}, 3: set()}


def test_license_phrases_match_a_plain_search(spark, small_dir, odd_docs, no_docs):
    texts = pd.read_parquet(os.path.join(small_dir, "documents.parquet")).set_index("doc_id").text
    for r in licenses.document_licenses(spark, small_dir).collect():
        found = words(texts[r.doc_id])
        places = [(k, label) for label, phrase in licenses.PHRASES.items() for k in range(len(found)) if found[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(found), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places})) and 0 <= r.score <= 1
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
    assert licenses.scan_licenses(odd_docs, ["doc_id", "label"]).where("n_base = 0").count() == odd_docs.count()
    assert licenses.scan_licenses(no_docs, ["doc_id"]).count() == 0


def test_notices_need_their_key_phrase(spark):
    docs = spark.createDataFrame([(1, "This work is licensed under the GNU General Public License, version 3."), (2, "This work is licensed under the gnu generous public license, version 3.")], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(docs, ["doc_id"]).collect()} == {1: "gpl-3", 2: ""}


def test_source_file_notices_name_their_gpl_version(spark):
    opening = "This program is free software: you can redistribute it and/or modify it under the terms of "
    gpl = "the GNU General Public License as published by\n * the Free Software Foundation"
    texts = [(10 * n + k, opening + rest) for n in (2, 3) for k, rest in enumerate([
        f"{gpl}, either version {n} of the License, or (at your option) any later version.", f"{gpl}; version {n} of the License.", f"{gpl}; version {n}.", f"version {n} of {gpl}."])]
    others = [(1, opening + gpl.replace("General", "Lesser General") + ", either version 3 of the License"), (2, opening + gpl + "."), (3, gpl), (4, "either version 3 of the License")]
    found = licenses.scan_licenses(spark.createDataFrame(texts + others, "doc_id long, text string").coalesce(1), ["doc_id"]).collect()
    assert {r.doc_id: r.labels for r in found} == {k: f"gpl-{k // 10}" for k, _ in texts} | {1: "lgpl", 2: "", 3: "", 4: ""}


def test_a_notice_is_found_without_its_rarest_words(spark):
    notice = "redistribution and use in source and binary forms with or without changes are allowed"
    texts = [(1, notice), (2, "forms in source and use"), (3, None), (4, "modification permitted without end")]
    found = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string"), ["doc_id"]).collect()
    assert {r.doc_id: r.labels for r in found} == {1: "bsd", 2: "", 3: "", 4: ""}
    assert 0.5 < next(r.score for r in found if r.doc_id == 1) < 1


def test_a_notice_counts_for_the_text_that_holds_it(spark):
    # the second text opens inside the notice; the first ends with the words that would come before
    texts = [(1, "All of this work is licensed under the"), (2, "GNU General Public License Version 3, 29 June 2007"), (3, "this work is under the")]
    scan = lambda rows: {r.doc_id: (r.labels, r.score) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), ["doc_id"]).collect()}
    found = scan(texts)
    assert found[1] == found[3] == ("", 0.0) and found[2][0] == "gpl-3" and 0.5 < found[2][1] < 1
    assert scan([texts[1], texts[0], texts[2]]) == found


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_permutations_hit_every_value_once(size):
    assert sorted(pseudonyms.permute(k, size, b"key", "card") for k in range(size)) == list(range(size))


def test_dates_and_security_numbers_stay_valid_and_apart():
    days = [f"{a:02d}/{b:02d}/{y}" for y in range(1980, 1986) for a in range(1, 29) for b in range(1, 29) if min(a, b) <= 12]
    new = {pseudonyms.pseudonym("date", day, b"key") for day in days}
    assert len(new) == len(days) and None not in new
    # made-up numbers
    numbers = [f"{k:03d}-{k % 99 + 1:02d}-{k:04d}" for k in range(1, 666)]
    masked = {pseudonyms.pseudonym("ssn", n, b"key") for n in numbers}
    assert len(masked) == len(numbers) and all(re.fullmatch(pseudonyms.PATTERNS["ssn"], n) for n in masked)


# made-up numbers
@pytest.mark.parametrize("number", [
    "+33 6 12 34 56 78", "+33612345678", "+33 (0)6 12 34 56 78", "0033 6 12 34 56 78", "+44 (0)20 7946 0958", "+49 (30) 1234567", "+49 30 1234567-0", "+1 312 555 3490", "(312) 555-3490",
    "06 12 34 56 78", "06.12.34.56.78", "0612345678", "612 345 678", "612 34 56 78", "91 234 56 78", "030 1234567", "030/1234567", "(030) 123 45 67", "0171 1234567", "020 7946 0958", "07700 900123"])
def test_phone_numbers_of_each_form_are_replaced(number):
    for text in (f"Tel. {number}, 3 rooms", f"({number})", f"{number} 2024"):
        new, found = pseudonyms.replace_values(text, b"key")
        assert [(f["kind"], text[f["start"]:f["end"]].strip("()")) for f in found] == [("phone", number.strip("()"))]
        assert number not in new and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", text)
        assert re.fullmatch(pseudonyms.PATTERNS["phone"], new[found[0]["start"]:found[0]["end"]])


def test_a_phone_number_keeps_its_digits_in_every_form():
    # a made-up number
    new = [pseudonyms.replace_values(t, b"key")[0] for t in ("+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "06 12 34 56 78", "0612345678")]
    assert len({re.sub(r"\D", "", n)[-9:] for n in new}) == 1
    assert len({pseudonyms.pseudonym("phone", f"{a}{b:02d} 55{c} 0000", b"key") for a in range(10) for b in range(0, 100, 9) for c in range(10)}) == 1200


@pytest.mark.parametrize("text", ["1985-03-12T00:00:00", "born 1985-03-12T00:00:00Z", "1985-03-12T08:30+01:00"])
def test_the_date_of_a_timestamp_is_replaced(text):
    new, found = pseudonyms.replace_values(text, b"key")
    assert [f["kind"] for f in found] == ["date"] and "1985-03-12" not in new and new.partition("T")[2] == text.partition("T")[2]


def test_other_numbers_are_no_phone_numbers():
    # made-up numbers
    for text, kinds in {"08-12-2020 10:30": ["date"], "01.02.2020": ["date"], "012-34-5678": ["ssn"], "10.0.0.1": ["ip"], "4111 1111 1111 1111": ["card"], "0.0612345678": [], "12 345 678": [], "2020-2024": []}.items():
        assert [f["kind"] for f in pseudonyms.replace_values(text, b"key")[1]] == kinds


def test_pseudonyms_keep_format_and_links(odd_docs, no_docs, spark):
    # made-up numbers of the formats that the operator looks for
    texts = ["card 4111 1111 1111 1111 or 4111111111111111", "4111111111111112 fails its check", "born 1984-02-29, 29.02.1984", "call +1 (312) 555-3490", "from 10.0.0.1", "GB82 WEST 1234 5698 7654 32"]
    new = [pseudonyms.replace_values(t, b"key")[0] for t in texts]
    assert new[1] == texts[1] and all(a != b for a, b in zip(new, texts) if b != texts[1])
    assert all(re.sub(r"\d+", "9", a) == re.sub(r"\d+", "9", b) for a, b in zip(new, texts))
    spaced, plain = re.fullmatch(r"card ([\d ]+) or (\d+)", new[0]).groups()
    assert spaced.replace(" ", "") == plain and pseudonyms.luhn(plain) == 0
    assert pseudonyms.iban_rest(new[5].replace(" ", "")) == 1
    y, m, d = re.search(r"born (\d+)-(\d+)-(\d+)", new[2]).groups()
    assert new[2].endswith(f"{d}.{m}.{y}")
    same = pseudonyms.pseudonymize(odd_docs, b"key")
    assert same.columns == [*odd_docs.columns, "pseudonyms"] and same.where("size(pseudonyms) > 0").count() == 0
    assert same.drop("pseudonyms").exceptAll(odd_docs).count() == 0 and pseudonyms.pseudonymize(no_docs, b"key").count() == 0


def test_shards_are_even_and_gapless(spark, small_dir, odd_docs, no_docs):
    rows = sharding.document_shards(spark, small_dir).toPandas()
    texts = pd.read_parquet(os.path.join(small_dir, "documents.parquet")).text.fillna("")
    sizes = rows.groupby("shard")["size"].sum()
    assert rows["size"].sum() == sum(len(t.encode()) + 8 for t in texts) and sizes.max() - sizes.min() <= 2 * rows["size"].max()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    dealt = sharding.shard(odd_docs, 3)
    assert dealt.count() == odd_docs.count() and dict(dealt.dtypes)["shard"] == "int" and sharding.shard(no_docs).count() == 0


def test_a_group_of_equal_rows_is_divided(spark):
    docs = spark.range(6000).select(F.when(F.col("id") < 4000, 1).otherwise(F.col("id")).alias("doc_id"), F.when(F.col("id") < 4000, "copy").otherwise(F.concat(F.lit("t"), "id")).alias("text"))
    sizes = [r.n for r in sharding.shard(docs, 8).groupBy("shard").agg(F.sum(F.length("text") + 8).alias("n")).collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) < 0.01 * sum(sizes)


def test_sources_reach_their_weights(spark, odd_docs, no_docs):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("ten bytes!").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    weights = spark.createDataFrame([("small", 0.5), ("large", 0.5)], "source string, weight double")
    mixed = mixing.mix(docs, mixing.repetition_rates(mixing.source_sizes(docs), weights)).cache()
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["small"] - 20_000) < 600 and abs(counts["large"] - 20_000) < 600
    assert mixed.select("doc_id", "copy").distinct().count() == mixed.count()
    zero = docs.where("source = 'large'").count() - mixed.where("source = 'large' AND copy = 1").count()
    assert abs(zero / 36_000 - np.exp(-20 / 36)) < 0.01
    sizes = mixing.source_sizes(odd_docs)
    assert mixing.mix(odd_docs, mixing.repetition_rates(sizes, mixing.tempered_weights(sizes), total=30.0)).where("copy = 1").count() >= 8
    assert mixing.mix(no_docs, mixing.repetition_rates(mixing.source_sizes(no_docs), weights)).count() == 0


def test_spot_signature_groups_match_all_pairs(spark, small_dir, odd_docs, no_docs):
    rows = sorted(spot_signatures.similar_documents(spark.read.parquet(os.path.join(small_dir, "documents.parquet"))).collect())
    sets = [{r.fingerprint[k:k + 8] for k in range(0, len(r.fingerprint), 8)} for r in rows]
    alike = lambda a, b: not (a | b) or len(a & b) >= 0.8 * len(a | b) - 1e-9
    want = classes(len(rows), [(a, b) for a in range(len(rows)) for b in range(a) if alike(sets[a], sets[b])])
    assert [r.component_id for r in rows] == [rows[k].doc_id for k in want]
    got = spot_signatures.similar_documents(odd_docs)
    assert got.count() == odd_docs.count() and got.where("doc_id IN (1, 2, 4, 8) AND component_id = 1").count() == 4
    assert spot_signatures.similar_documents(no_docs).count() == 0


def test_compared_versions_have_their_group(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    texts = docs.select("doc_id", "text", F.reverse("text").alias("edited"), (F.col("doc_id") + 1).alias("next_id"))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in spot_signatures.compare_versions(texts).collect()}
    assert got == {r.doc_id: (r.fingerprint, r.component_id) for r in spot_signatures.similar_documents(docs).collect()}
    assert len({group for _, group in got.values()}) < len(got) == docs.count()


@pytest.mark.parametrize("iban", ["ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "NO9386011117947", "FR1420041010050500013M02606"])
@pytest.mark.parametrize("after", ["", " BIC", " COBADEFF", " IST DAS KONTO", ", dann", " 12"])
def test_account_numbers_before_a_word_are_replaced_whole(iban, after):
    # published sample numbers, in made-up sentences
    new, found = pseudonyms.replace_values(f"Konto {iban}{after}", b"key")
    assert [f["kind"] for f in found] == ["iban"] and new.startswith("Konto ") and new.endswith(after) and len(new) == len(f"Konto {iban}{after}")
    assert iban not in new and pseudonyms.iban_rest(new[6:6 + len(iban)].replace(" ", "")) == 1


@pytest.mark.parametrize("name", ["m\u00fcller", "jos\u00e9.garc\u00eda", "\u0438\u0432\u0430\u043d", "\u00d8rsted", "anna_b"])
def test_mail_names_with_any_letters_are_replaced_whole(name):
    new, found = pseudonyms.replace_values(f"\u00ab{name}@web.de\u00bb", b"key")
    assert [(f["kind"], f["start"]) for f in found] == [("email", 1)] and new[0] == "\u00ab" and new.endswith("@web.de\u00bb")
    assert len(new) == len(name) + 9 and sum(a == b for a, b in zip(new[1:], name) if a.isalpha()) <= len(name) // 3
