"""Steps that the document classifiers share: folds, bounded training samples and calibration."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
#: The fold that no model or calibration sees, and the one that only calibration sees.
HELD_OUT, CALIBRATION = 0, 1


def fold(doc_id: str | Column) -> Column:
    """A document's fold by its id alone; documents without an id are held out."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS, F.lit(HELD_OUT))


def sampled(rows: DataFrame, limit: int, doc_id: str = "doc_id") -> DataFrame:
    """About ``limit`` rows chosen by a hash of their id, or all of a smaller table."""
    share = limit / max(1, rows.count())
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64(doc_id), F.lit(1 << 20)) < int(share * (1 << 20)))


def with_vector(rows: DataFrame, names: list[str], column: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=names, outputCol=column, handleInvalid="keep").transform(rows)


def calibration(rows: DataFrame, score: str, label: str, result: str):
    """An isotonic model that turns ``score`` into the probability of label 1, fitted on ``rows``."""
    fitted = IsotonicRegression(featuresCol=score, labelCol=label, predictionCol=result).fit(rows)
    return fitted if len(fitted.boundaries) else None


def probability(rows: DataFrame, model, result: str, otherwise: float) -> DataFrame:
    """Add ``result`` by ``model``, or the constant ``otherwise`` where there was nothing to fit it on."""
    return model.transform(rows) if model else rows.withColumn(result, F.lit(otherwise))
