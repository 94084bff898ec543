"""Document quality by co-training a text classifier and a metadata classifier."""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gpsflow.llm.learning import CALIBRATION, HELD_OUT, calibration, fold, probability, sampled, with_vector
from gpsflow.llm.toxicity import LOUD, SYMBOL, featured, per_text
from gpsflow.llm.words import BYTES, IS_UPPER, split_words, text_bytes
from gpsflow.sources.tracks import stored, table_path

LABELLED_ROWS = 40_000
ROUNDS = 3
#: The share of all unlabelled documents that a view labels for the other one in a round: those it is surest of.
PASSED_ON = 0.1
THRESHOLD = 0.5
DIGIT = (BYTES >= 48) & (BYTES <= 57)
TEXT_FEATURES = ["capitals", "digits", "loud", "symbols", "spaces", "word_length", "distinct_words", "repeated_next", "line_length", "log_words"]
VIEWS = ("text", "metadata")


def content_features(column: pa.Array) -> dict[str, np.ndarray]:
    """The TEXT_FEATURES of every text; a NULL or empty text has 0 everywhere."""
    words, n = split_words(column), len(column)
    raw, offsets = text_bytes(column)
    size, count, rows = np.maximum(np.diff(offsets), 1), np.maximum(words.counts, 1), words.rows
    share = lambda table: np.diff(np.append(0, np.cumsum(table[raw]))[offsets]) / size
    order = np.lexsort((words.hashes, rows))
    new = np.ones(len(order), bool)
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    same = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1]))
    return {
        "capitals": share(IS_UPPER), "digits": share(DIGIT), "loud": share(LOUD), "symbols": share(SYMBOL), "spaces": share(BYTES <= 32),
        "word_length": per_text(rows, n, words.ends - words.starts) / count / 10, "distinct_words": per_text(rows[order][new], n) / count,
        "repeated_next": per_text(rows[same], n) / count, "line_length": np.log1p(size / (1 + share(BYTES == 10) * size)) * (np.diff(offsets) > 0),
        "log_words": np.log1p(words.counts)}


def co_train(labelled: DataFrame, pool: DataFrame, rounds: int = ROUNDS, passed_on: float = PASSED_ON) -> tuple[dict, list[dict]]:
    """One classifier per view, each taught in ``rounds`` rounds by what the other is surest of in ``pool``.

    ``labelled`` has a vector per view and ``label``; a fold of it only calibrates.
    Of every round's pseudo-labels about as many are 1 as in ``labelled``.  Returns by
    view a function that adds the calibrated probability of label 1, and by round how
    many labels each view passed on.
    """
    tuned, own = labelled.where(F.col("fold") == CALIBRATION), labelled.where(F.col("fold") != CALIBRATION)
    taught = {view: own.select(view, "label") for view in VIEWS}
    views, counts, good = {}, [], own.agg(F.avg("label")).first()[0]
    for k in range(rounds + 1):
        for view in VIEWS:
            model = LogisticRegression(featuresCol=view, probabilityCol=f"{view}_p", rawPredictionCol=f"{view}_raw",
                                       predictionCol=f"{view}_label", regParam=1e-4, maxIter=30).fit(taught[view])
            margin = lambda df, model=model, view=view: model.transform(df).withColumn(
                f"{view}_margin", vector_to_array(f"{view}_raw")[1])
            steps = calibration(margin(tuned), f"{view}_margin", "label", f"{view}_sure")
            views[view] = lambda df, margin=margin, steps=steps, view=view: probability(margin(df), steps, f"{view}_sure", 0.5)
        if k < rounds:
            guessed = stored(views["metadata"](views["text"](pool)).select(*VIEWS, *(f"{v}_margin" for v in VIEWS)), "pseudo_labels")
            counts.append({})
            for view, other in (VIEWS, VIEWS[::-1]):
                margin = F.col(f"{other}_margin")
                cuts = guessed.approxQuantile(f"{other}_margin", [passed_on * (1 - good), 1 - passed_on * good], 0.001)
                if cuts:
                    sure = guessed.where((margin < cuts[0]) | (margin > cuts[1])).select(view, (margin > cuts[1]).cast("double").alias("label"))
                    counts[-1][other] = sure.count()
                    taught[view] = own.select(view, "label").union(sure)
    return views, counts


def score_quality(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Every row's ``doc_id``, ``held_out``, ``text_sure`` and ``metadata_sure``, ``score`` (0 to 1) and ``keep``.

    ``docs`` has doc_id, text, lang and source; ``labels`` doc_id and quality (1:
    good, 0: poor; others are ignored).  One view sees only the text, the other
    only language, source and length.  Both learn from about ``labelled_rows``
    labelled documents and exchange labels on all others; their calibrated probabilities are combined by a model of its own.  A fifth of all
    ids is held out from all of it.  Without labels of both kinds, or any
    to calibrate on, every document gets the labels' mean, or 1.  NULL texts count as empty, NULL languages and
    sources as values of their own.
    """
    known = labels.where("quality IN (0, 1)").select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("double").alias("label"))
    named = docs.select("doc_id", "text", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")),
                        F.log1p(F.coalesce(F.length("text"), F.lit(0)).cast("double")).alias("length"))
    rows = stored(featured(named, ["doc_id", "lang", "source", "length"], content_features, TEXT_FEATURES), "quality_features")
    hasher = FeatureHasher(inputCols=["lang", "source", "length"], outputCol="metadata", numFeatures=1 << 10)
    seen = rows.withColumn("fold", fold("doc_id"))
    joined = seen.where(F.col("fold") != HELD_OUT).join(known, F.col("doc_id") == F.col("labelled_id"), "left")
    vectors = lambda df: hasher.transform(with_vector(df, TEXT_FEATURES, "text"))
    kept = lambda df, name: stored(vectors(df).select("doc_id", "fold", "label", *VIEWS), name)
    labelled = kept(sampled(joined.where("label IS NOT NULL"), labelled_rows), "quality_labelled")
    held_out = (fold("doc_id") == HELD_OUT).alias("held_out")
    tuned = labelled.where(F.col("fold") == CALIBRATION)
    if labelled.where(F.col("fold") != CALIBRATION).select("label").distinct().count() < 2 or tuned.isEmpty():
        mean = labelled.agg(F.avg("label")).first()[0]
        score = F.lit(1.0 if mean is None else mean)
        return rows.select("doc_id", held_out, score.alias("text_sure"), score.alias("metadata_sure"), score.alias("score"),
                           (score >= THRESHOLD).alias("keep"))
    views, passed = co_train(labelled, kept(joined.where("label IS NULL"), "quality_pool"))
    logging.getLogger(__name__).info("labels passed on by each view, round by round: %s", passed)

    def both(df):
        odds = [F.log(F.greatest(F.lit(0.01), F.least(F.lit(0.99), F.col(f"{v}_sure")))
                      / (1 - F.greatest(F.lit(0.01), F.least(F.lit(0.99), F.col(f"{v}_sure"))))).alias(f"{v}_odds") for v in VIEWS]
        return with_vector(views["metadata"](views["text"](df)).select("*", *odds), [f"{v}_odds" for v in VIEWS], "odds")

    joint = LogisticRegression(featuresCol="odds", regParam=1e-4).fit(both(tuned).select("odds", "label"))
    score = vector_to_array("probability")[1]
    return joint.transform(both(vectors(rows))).select(
        "doc_id", held_out, "text_sure", "metadata_sure", score.alias("score"), (score >= THRESHOLD).alias("keep"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    docs, labels = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "labels"))
    return score_quality(docs, labels)
