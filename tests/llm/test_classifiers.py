"""Classifiers: accuracy on held-out documents, and odd inputs."""

import os

import pytest
from pyspark.sql import functions as F

from gpsflow.llm import quality, toxicity
from odd_rows import no_docs, odd_docs

__all__ = ["no_docs", "odd_docs"]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_toxicity_on_held_out_documents(spark, folder, odd_docs, no_docs):
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scored = toxicity.document_toxicity(spark, folder).join(labels, "doc_id").join(docs, "doc_id").where("held_out").toPandas()
    insulted = scored.text.str.lower().str.contains(r"\b(?:idiot|moron|loser|pathetic|worthless)\b")
    assert scored.score.between(0, 1).all() and (scored.predicted == (scored.score >= 0.5)).all()
    assert scored[insulted].predicted.mean() > 0.9 and scored[~insulted & (scored.toxic == 0)].predicted.mean() < 0.05
    assert toxicity.score_toxicity(odd_docs, labels.limit(0)).where("score = 0").count() == odd_docs.count()
    assert toxicity.without_toxic(no_docs, labels).columns == no_docs.columns


def test_toxicity_in_every_language(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = table(spark, folder, "documents").select("doc_id", "lang"), table(spark, folder, "labels")
    held_out = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").join(docs, "doc_id").toPandas()
    caught = held_out.groupby([held_out.lang == "en", "toxic"]).predicted.mean()
    assert caught[True, 1] > 0.85 and caught[False, 1] > 0.85 and caught[True, 0] < 0.03 and caught[False, 0] < 0.03


def test_copies_of_one_toxic_document_teach_no_words(spark):
    rows = [(f"these plain words stand in text {k} of many", 2 + k % 3, 0) for k in range(200)]
    # made-up abuse: one text in 60 copies, and 60 texts that share a single word
    rows += [("garden window", 2 + k % 3, 1) for k in range(60)] + [(f"x{k} grobnik y{k}", 2 + k % 3, 1) for k in range(60)]
    lexicons = toxicity.learn_lexicons(spark.createDataFrame(rows, "text string, fold int, toxic int"), [2, 3, 4])
    assert lexicons[None].words.tolist() == toxicity.hash_words(["grobnik"]).tolist() and set(lexicons) == {None, 2, 3, 4}


def test_quality_on_held_out_documents(spark, folder, odd_docs):
    labels = table(spark, folder, "labels")
    scored = quality.document_quality(spark, folder).join(labels, "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("keep") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.9
    # without a label in the calibration fold
    few = labels.where(quality.fold("doc_id") != quality.CALIBRATION)
    assert quality.score_quality(table(spark, folder, "documents"), few).select("score").distinct().count() == 1
    assert quality.score_quality(odd_docs, labels.limit(0)).where("keep AND score = 1").count() == odd_docs.count()


def test_both_views_teach_each_other(spark, folder, odd_docs, caplog):
    labels = table(spark, folder, "labels")
    with caplog.at_level("INFO", logger=quality.__name__):
        scored = quality.score_quality(table(spark, folder, "documents").unionByName(odd_docs.select("doc_id", "text", "lang", "source", "n_chars")), labels)
    rounds = caplog.records[0].args[0] if isinstance(caplog.records[0].args, tuple) else caplog.records[0].args
    assert len(rounds) == quality.ROUNDS and all(n > 10 for r in rounds for n in (r["text"], r["metadata"]))
    assert scored.where("score BETWEEN 0 AND 1").count() == 1000 + odd_docs.count()
