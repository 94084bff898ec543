"""Toxic documents by gradient-boosted trees over dense text features.

The abuse lexicon is a short list of insults and, for what that list cannot know,
the words that labelled toxic documents use far more often than others.
"""

from __future__ import annotations

from functools import partial, reduce
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpsflow.llm.learning import CALIBRATION, FOLDS, HELD_OUT, calibration, fold, probability, sampled, with_vector
from gpsflow.llm.words import BYTES, IS_UPPER, IS_WORD, LOWER, HASH_BASE, Words, hash_words, pieces, split_words, text_bytes
from gpsflow.sources.tracks import stored, table_path

TRAINING_ROWS = 50_000
#: Bytes of text looked at together: the features need about fifty times as much memory.
FEATURE_BYTES = 1 << 20
TREES, DEPTH = 20, 3
NEAR = 6
THRESHOLD = 0.5
#: A learned word is at least this many times as frequent in toxic documents as in others.
TIMES_AS_FREQUENT = 4
#: A learned word has been seen in so many different places.
LEAST_PLACES = 3
#: About so many learned words may owe their place to chance.
CHANCE_WORDS = 5
#: The most words that a lexicon learns: the ones that tell most.
LEARNED_WORDS = 5_000
#: Insults and abuse in English, German, French and Spanish, without words that are harmless in another of them.
ABUSE = """
    arsehole asshole bastard bitch bullshit clown coward creep crap cretin cunt degenerate dickhead dimwit dipshit
    disgusting dumb dumbass dummy dunce fool freak fuck fucker fucking garbage halfwit idiot idiotic idiots imbecile
    jackass jerk lame liar loser losers lunatic moron moronic morons motherfucker nitwit numbskull parasite pathetic
    pig prick psycho retard scum scumbag shit shithead skank slut stupid subhuman sucker swine thug trash twat twit
    ugly useless vermin wanker whore wimp worthless wretch
    abschaum arsch arschloch blödmann depp drecksau dreckig dummkopf erbärmlich fotze hurensohn idioten missgeburt
    schlampe schwachkopf schwein trottel verlierer versager wertlos wichser widerlich
    abruti connard connasse crétin débile dégoûtant enculé imbécile minable merde ordure pathétique pute racaille salaud
    salope stupide
    asqueroso basura cabrón escoria estúpido gilipollas idiota imbécil inútil maldito mierda patético payaso perdedor
    puta tonto
""".split()
#: Words that speak to the reader.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta tes vous votre vos tú ti usted ustedes tus vosotros".split()
#: Signs that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "l"}
UNMASK = LOWER.copy()
UNMASK[[ord(c) for c in DISGUISES]] = [ord(c) for c in DISGUISES.values()]
MASKED_WORD = IS_WORD | np.isin(BYTES, [ord(c) for c in DISGUISES])
LOUD = np.isin(BYTES, [ord(c) for c in "!?"])
SYMBOL = np.isin(BYTES, [ord(c) for c in "*#$%&@^~|<>=_+"])
FEATURES = ["learned", "learned_weight", "abuse", "abuse_count", "abuse_kinds", "abuse_at_reader", "second_person", "capitals", "shouted", "loud", "punctuation",
            "symbols", "disguised", "disguised_abuse", "log_words"]


def per_text(rows: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(rows, weights, minlength=n)


def near_any(places: np.ndarray, others: np.ndarray, rows: np.ndarray, distance: int) -> np.ndarray:
    """Which word ``places`` have one of ``others`` in the same text, at most ``distance`` words away."""
    if not len(others):
        return np.zeros(len(places), bool)
    after = np.searchsorted(others, places)
    found = np.zeros(len(places), bool)
    for k in (np.maximum(after - 1, 0), np.minimum(after, len(others) - 1)):
        found |= (np.abs(others[k] - places) <= distance) & (rows[others[k]] == rows[places])
    return found


class Lexicon(NamedTuple):
    """Hashes of learned words in order, and how much each one tells: the logarithm of its frequencies' ratio."""

    words: np.ndarray = np.zeros(0, np.uint64)
    weights: np.ndarray = np.zeros(0)


def first_contexts(texts: DataFrame) -> DataFrame:
    """For every word of each row of ``texts`` (text, fold, toxic): fold, toxic, ``word`` and the ``context`` of its first place.

    A context is the hash of the word with the ones before and after it.  Copies of
    a text share their contexts, so counting distinct ones counts them once.
    """
    def run(batches):
        for batch in batches:
            for piece in pieces(batch, "text", FEATURE_BYTES):
                words = split_words(piece["text"])
                rows, h = words.rows, words.hashes
                order = np.lexsort((h, rows))
                first = np.ones(len(order), bool)
                first[1:] = (h[order][1:] != h[order][:-1]) | (rows[order][1:] != rows[order][:-1])
                at = order[first]
                beside, text = np.pad(h, 1), np.pad(rows, 1, constant_values=-1)
                before, after = (np.where(text[at + k] == rows[at], beside[at + k], np.uint64(0)) for k in (0, 2))
                with np.errstate(over="ignore"):
                    context = (before * np.uint64(3) + h[at]) * np.uint64(HASH_BASE) + after
                folds, toxic = (piece[c].to_numpy(zero_copy_only=False)[rows[at]] for c in ("fold", "toxic"))
                yield pa.RecordBatch.from_arrays([pa.array(folds), pa.array(toxic), pa.array(h[at].view(np.int64)), pa.array(context.view(np.int64))],
                                                 names=["fold", "toxic", "word", "context"])

    return texts.select("text", F.col("fold").cast("long"), F.col("toxic").cast("long")).mapInArrow(
        run, "fold long, toxic long, word long, context long")


def learn_lexicons(texts: DataFrame, folds: list[int]) -> dict[int | None, Lexicon]:
    """The Lexicon of all rows of ``texts`` (text, fold, toxic) under None, and by fold the one learned without that fold.

    A word must be TIMES_AS_FREQUENT in toxic texts, and by more than chance would
    bring about for a few of all words seen in LEAST_PLACES or more.
    """
    sizes = {(r.fold, r.toxic): r["count"] for r in texts.groupBy("fold", "toxic").count().collect()}
    of = lambda fold, toxic: F.sum(((F.col("fold") == fold) & (F.col("toxic") == toxic)).cast("long"))
    once = first_contexts(texts).groupBy("word", "context", "toxic").agg(F.min("fold").alias("fold"))
    counts = stored(once.groupBy("word").agg(*(of(k, t).alias(f"n{t}_{k}") for k in folds for t in (0, 1))), "toxicity_words")
    seen = sum(F.col(c) for c in counts.columns[1:])
    counts = counts.where(seen >= LEAST_PLACES)
    chance, lexicons = log(max(1, counts.count() / CHANCE_WORDS)), {}
    for without in (None, *folds):
        used = [k for k in folds if k != without]
        clean, toxic = (sum((F.col(f"n{t}_{k}") for k in used), F.lit(0)) for t in (0, 1))
        texts_clean, texts_toxic = (sum(sizes.get((k, t), 0) for k in used) for t in (0, 1))
        share = (texts_toxic + 1) / (texts_clean + texts_toxic + 2)
        part = lambda n, expected: F.when(n > 0, n * F.log(n / ((clean + toxic) * expected))).otherwise(0.0)
        weight = F.log((toxic + 0.5) / (texts_toxic + 1)) - F.log((clean + 0.5) / (texts_clean + 1))
        found = (counts.where((part(toxic, share) + part(clean, 1 - share) > chance) & (weight > log(TIMES_AS_FREQUENT)))
                 .select("word", weight.alias("weight")).orderBy(F.desc("weight"), "word").limit(LEARNED_WORDS).toPandas())
        hashes = found.word.to_numpy(np.int64).view(np.uint64)
        order = np.argsort(hashes)
        lexicons[without] = Lexicon(hashes[order], found.weight.to_numpy(float)[order])
    return lexicons


def text_features(column: pa.Array, lexicon: Lexicon = Lexicon()) -> dict[str, np.ndarray]:
    """The FEATURES of every text; a NULL or empty text has 0 everywhere."""
    abuse, reader = np.unique(np.concatenate([hash_words(ABUSE), lexicon.words])), hash_words(SECOND_PERSON)
    words, n = split_words(column), len(column)
    raw, offsets = text_bytes(column)
    rows, count = words.rows, np.maximum(words.counts, 1)
    size = np.maximum(np.diff(offsets), 1)
    share = lambda table: np.diff(np.append(0, np.cumsum(table[raw]))[offsets]) / size
    hits = np.flatnonzero(np.isin(words.hashes, abuse))
    kinds = np.unique(np.stack([rows[hits], np.searchsorted(abuse, words.hashes[hits])]), axis=1)[0]
    aimed = np.flatnonzero(np.isin(words.hashes, reader))
    capital = np.append(0, np.cumsum(IS_UPPER[raw]))
    shouted = (capital[words.ends] - capital[words.starts] == words.ends - words.starts) & (words.ends - words.starts > 2)
    masked: Words = split_words(column, UNMASK, MASKED_WORD)
    unmasked_hits = per_text(masked.rows[np.isin(masked.hashes, abuse)], n)
    odd = np.append(0, np.cumsum(~IS_WORD[raw] | ((BYTES >= 48) & (BYTES <= 57))[raw]))
    inner = np.maximum(masked.ends - 1, masked.starts + 1)
    disguised = (odd[inner] - odd[masked.starts + 1] > 0) & (odd[masked.ends] - odd[masked.starts] < masked.ends - masked.starts)
    plain_hits = per_text(rows[hits], n)
    known = np.flatnonzero(np.isin(words.hashes, lexicon.words))
    learned = np.unique(np.stack([rows[known], np.searchsorted(lexicon.words, words.hashes[known])]), axis=1)
    return {
        "learned": per_text(rows[known], n) / count, "learned_weight": per_text(learned[0], n, lexicon.weights[learned[1]]),
        "abuse": plain_hits / count, "abuse_count": np.log1p(plain_hits), "abuse_kinds": per_text(kinds, n).astype(float),
        "abuse_at_reader": per_text(rows[hits[near_any(hits, aimed, rows, NEAR)]], n) / count,
        "second_person": per_text(rows[aimed], n) / count, "capitals": share(IS_UPPER),
        "shouted": per_text(rows[shouted], n) / count, "loud": share(LOUD), "punctuation": share(~IS_WORD & (BYTES > 32)),
        "symbols": share(SYMBOL), "disguised": per_text(masked.rows[disguised], n) / count,
        "disguised_abuse": np.maximum(unmasked_hits - plain_hits, 0) / count, "log_words": np.log1p(words.counts)}


def featured(docs: DataFrame, keep: list[str], features, names: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and the columns ``names`` that ``features`` makes of each text."""
    schema = T.StructType([*docs.select(*keep).schema, *(T.StructField(f, T.DoubleType()) for f in names)])

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, "__text", FEATURE_BYTES):
                found = features(piece["__text"])
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns[:-1], *(pa.array(np.asarray(found[f], np.float64)) for f in names)], names=schema.names)

    return docs.select(*keep, F.col(text).alias("__text")).mapInArrow(run, schema)


def score_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Every row's ``doc_id``, ``text_key``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from THRESHOLD).

    ``labels`` has doc_id and toxic (0 or 1; others are ignored).  The lexicon is
    learned and trees are grown on about ``training_rows`` labelled documents, a
    fold of which only calibrates the scores; a fifth of all ids is held out from both.  Without labels of
    both kinds every document gets the labels' mean, or 0.  Only the text decides
    a score: equal texts have equal ones, NULL and empty texts count as empty.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = known.withColumn("fold", fold("doc_id").cast("int")).where(F.col("fold") != HELD_OUT)
    # about training_rows small rows at most, so the texts need no shuffle to meet their labels
    learnt = stored(keyed.join(F.broadcast(sampled(known, training_rows)), "doc_id"), "toxicity_training")
    folds = [k for k in range(FOLDS) if k not in (HELD_OUT, CALIBRATION)]
    grown, tuned = learnt.where(F.col("fold").isin(folds)), learnt.where(F.col("fold") == CALIBRATION)
    features = lambda df, keep, lexicon: with_vector(featured(df, keep, partial(text_features, lexicon=lexicon), FEATURES), FEATURES)
    score, held_out = F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)), fold("doc_id") == HELD_OUT
    if grown.select("toxic").distinct().count() == 2:
        lexicons = learn_lexicons(grown, folds)
        # trees see each document as if its words had not been learned from it
        unseen = reduce(DataFrame.union, (features(grown.where(F.col("fold") == k), ["toxic"], lexicons[k]) for k in folds))
        trees = GBTClassifier(labelCol="toxic", maxIter=TREES, maxDepth=DEPTH, stepSize=0.2, seed=1, checkpointInterval=-1).fit(
            stored(unseen, "toxicity_features").coalesce(8))
        margin = lambda df, keep: trees.transform(features(df, keep, lexicons[None])).withColumn("margin", vector_to_array("rawPrediction")[1])
        steps = calibration(margin(tuned, ["toxic"]), "margin", "toxic", "score")
        scored = probability(margin(keyed, ["doc_id", "text_key"]), steps, "score", mean_label(learnt))
    else:
        scored = keyed.withColumn("score", F.lit(mean_label(learnt)))
    return scored.select("doc_id", "text_key", held_out.alias("held_out"), score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"))


def mean_label(learnt: DataFrame) -> float:
    return learnt.agg(F.avg("toxic")).first()[0] or 0.0


def without_toxic(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows whose text is predicted toxic; repeated rows stay or go together."""
    toxic = stored(score_toxicity(docs, labels, **options).where("predicted = 1").select(
        F.col("text_key").alias("__toxic_key")).distinct(), "toxic")
    return docs.join(toxic, F.xxhash64("text") == F.col("__toxic_key"), "left_anti")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    docs, labels = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "labels"))
    return score_toxicity(docs, labels).drop("text_key")
