"""Licence notices in documents, found by a positional index of rare licence words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpsflow.llm.words import hash_words, pieces, split_words
from gpsflow.sources.tracks import table_path

#: Phrases that name a licence on their own, by label.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
#: Notices as authors write them, by label: the wording, and the key phrases it must hold.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
     ["permission is hereby granted free of charge"]),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
     ["apache license version 2"]),
    ("gpl-3", "this work is licensed under the gnu general public license version 3", ["gnu general public license", "version 3"]),
    ("gpl-2", "licensed under the terms of the gnu general public license version 2", ["gnu general public license", "version 2"]),
    ("gpl-3", "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license",
     ["gnu general public license as published by the free software foundation", "version 3"]),
    ("gpl-3", "under the terms of the gnu general public license as published by the free software foundation version 3 of the license",
     ["gnu general public license as published by the free software foundation", "version 3"]),
    ("gpl-3", "under the terms of version 3 of the gnu general public license as published by the free software foundation",
     ["version 3 of the gnu general public license"]),
    ("gpl-2", "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license",
     ["gnu general public license as published by the free software foundation", "version 2"]),
    ("gpl-2", "under the terms of the gnu general public license as published by the free software foundation version 2 of the license",
     ["gnu general public license as published by the free software foundation", "version 2"]),
    ("gpl-2", "under the terms of version 2 of the gnu general public license as published by the free software foundation",
     ["version 2 of the gnu general public license"]),
    ("lgpl", "under the terms of the gnu lesser general public license", ["gnu lesser general public license"]),
    ("agpl", "under the terms of the gnu affero general public license", ["gnu affero general public license"]),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ["redistribution and use in source and binary forms"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", ["creative commons attribution noncommercial"]),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", ["creative commons attribution sharealike"]),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", ["creative commons attribution 4 0"]),
    ("unlicense", "this is free and unencumbered software released into the public domain", ["released into the public domain"]),
]
#: Through how many of a text's rarest licence words a notice is reached, and the share of its words (by rarity) that must be in place.
RARE_WORDS = 3
MIN_SCORE = 0.5


@dataclass
class Template:
    label: str
    words: np.ndarray
    keys: list[np.ndarray]
    base: bool


def templates() -> tuple[np.ndarray, list[Template]]:
    """The hashes of all licence words in order, and the notices and phrases as places in that list."""
    texts = [(label, text, [text], True) for label, text in PHRASES.items()] + [(*n, False) for n in NOTICES]
    vocabulary = np.unique(hash_words(" ".join(text for _, text, _, _ in texts).split()))
    codes = lambda text: np.searchsorted(vocabulary, hash_words(text.split()))
    return vocabulary, [Template(label, codes(text), [codes(k) for k in keys], base) for label, text, keys, base in texts]


def licence_words(column: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word its place in ``vocabulary`` or -1, with one -1 between texts; and where each text starts (total last)."""
    words = split_words(column)
    at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    firsts = words.firsts + np.arange(len(words.firsts))
    codes = np.full(firsts[-1], -1)
    codes[np.arange(len(at)) + words.rows] = np.where(vocabulary[at] == words.hashes, at, -1)
    return codes, firsts


def word_weights(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The inverse document frequency over all of ``docs`` of every licence word."""
    vocabulary, _ = templates()

    def run(batches):
        for batch in batches:
            seen = np.zeros(len(vocabulary) + 1, np.int64)
            for piece in pieces(batch, "text"):
                codes, firsts = licence_words(piece["text"], vocabulary)
                place = np.flatnonzero(codes >= 0)
                rows = np.searchsorted(firsts, place, "right") - 1
                seen[:-1] += np.bincount(np.unique(rows * len(vocabulary) + codes[place]) % len(vocabulary), minlength=len(vocabulary))
                seen[-1] += len(piece)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(seen))), pa.array(seen)], names=["word", "n"])

    counts = docs.select(F.col(text).alias("text")).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n")).collect()
    n = np.zeros(len(vocabulary) + 1)
    for word, count in counts:
        n[word] = count
    return np.log((1 + n[-1]) / (1 + n[:-1])) + 1


def holds(codes: np.ndarray, starts: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Which of ``starts`` have the whole ``phrase``."""
    found = (starts >= 0) & (starts + len(phrase) <= len(codes))
    if not found.any():
        return found
    for k, word in enumerate(phrase):
        found &= codes[np.clip(starts + k, 0, len(codes) - 1)] == word
    return found


def find_notices(codes: np.ndarray, firsts: np.ndarray, index: list[Template], weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For every template the texts that hold it, the places where it begins, and its score there (0 to 1).

    In each text that has all words of a template's key phrases, the rarest words
    that it shares with the template lead to the places where the template could
    begin.  There the template's other words are compared by position, and its key
    phrases must stand in full, at their place.  Only words of that text count: where
    it opens inside the wording, the template begins before the text.
    """
    order = np.argsort(codes, kind="stable")
    lists = np.searchsorted(codes[order], np.arange(len(weights) + 1))
    texts = np.searchsorted(firsts, order, "right") - 1
    has = np.zeros((len(weights), len(firsts)), bool)
    for word in range(len(weights)):
        has[word, texts[lists[word]:lists[word + 1]]] = True
    found = []
    for t in index:
        weight = weights[t.words]
        looks = np.where(has[np.concatenate(t.keys)].all(axis=0), 1 if t.base else RARE_WORDS, 0)
        reach = len(codes) + len(t.words)  # a text and a place from -len(t.words) on, as one number
        begins = [np.zeros(0, np.int64)]
        for word in sorted(set(t.words.tolist()), key=lambda word: (-weights[word], word)):
            if not looks.any():
                break
            places, of = order[lists[word]:lists[word + 1]], texts[lists[word]:lists[word + 1]]
            places, of = places[looks[of] > 0], of[looks[of] > 0]
            begins += [of * reach + places - k + len(t.words) for k in np.flatnonzero(t.words == word)]
            looks -= has[word] & (looks > 0)
        of, starts = np.divmod(np.unique(np.concatenate(begins)), reach)
        starts -= len(t.words)
        stands = lambda k, phrase: holds(codes, starts + k, phrase) & (starts + k >= firsts[of]) & (starts + k < firsts[of + 1])
        score = np.zeros(len(starts))
        for k, word in enumerate(t.words):
            score += weight[k] * stands(k, [word])
        score = np.minimum(score / weight.sum(), 1)
        good = score > (1 - 1e-9 if t.base else MIN_SCORE)
        for key in t.keys:
            offsets = [k for k in range(len(t.words) - len(key) + 1) if (t.words[k:k + len(key)] == key).all()]
            good &= np.logical_or.reduce([stands(k, key) for k in offsets])
        found.append((of[good], starts[good], score[good]))
    return found


def scan_licenses(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with its licence findings.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how often one of
    PHRASES stands in the text, and its smallest and largest first word (from 0,
    NULL without any); ``base_labels``: their labels; ``labels``: those and the
    labels of NOTICES, both sorted and joined by commas; ``score``: how much of
    the best notice is there, 0 without one.  A NULL text is empty.  Rarity is
    counted over all of ``docs``.
    """
    vocabulary, index = templates()
    weights = word_weights(docs, text)
    added = T.StructType.fromDDL("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    schema = T.StructType([*docs.select(*keep).schema, *added])

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, "__text"):
                codes, firsts = licence_words(piece["__text"], vocabulary)
                rows = [{"n_words": int(n) - 1, "n_base": 0, "base_labels": set(), "labels": set(), "score": 0.0} for n in np.diff(firsts)]
                for t, places in zip(index, find_notices(codes, firsts, index, weights)):
                    for doc, start, score in zip(*places):
                        row, word = rows[doc], int(start - firsts[doc])
                        row["labels"].add(t.label)
                        row["score"] = max(row["score"], float(score))
                        if t.base:
                            row["n_base"] += 1
                            row["base_labels"].add(t.label)
                            row["first_word"] = min(word, row.get("first_word", word))
                            row["last_word"] = max(word, row.get("last_word", word))
                for row in rows:
                    row |= {k: ",".join(sorted(row[k])) for k in ("base_labels", "labels")}
                found = [pa.array([row.get(f.name) for row in rows], {"string": pa.string(), "double": pa.float64()}.get(f.dataType.simpleString(), pa.int64())) for f in added]
                yield pa.RecordBatch.from_arrays([*piece.columns[:-1], *found], names=schema.names)

    return docs.select(*keep, F.col(text).alias("__text")).mapInArrow(run, schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence findings of every document."""
    return scan_licenses(spark.read.parquet(table_path(folder, "documents")), ["doc_id"])
