"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gpsflow.sources.tracks import stored, table_path

SEED = 17
#: Target weight of a source: its share of the text to this power, so that small sources are seen more often.
EXPONENT = 0.7


def source_sizes(docs: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """Bytes of text per source (columns source, bytes); documents without a source are one source."""
    return docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0))).cast("double").alias("bytes"))


def tempered_weights(sizes: DataFrame, exponent: float = EXPONENT) -> DataFrame:
    """Target weights (source, weight) that grow with a source's bytes to the power ``exponent``."""
    return sizes.select("source", F.pow("bytes", F.lit(exponent)).alias("weight"))


def poisson_steps(rate: Column) -> Column:
    """The distribution function of a Poisson variable of mean ``rate`` at 0, 1, 2, ... until it is 1 in double precision."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("steps"))
    return F.aggregate(F.sequence(F.lit(1), last), start, lambda s, k: F.struct(
        (s["log_p"] + F.log(rate / k)).alias("log_p"),
        F.concat(s["steps"], F.array(F.element_at(s["steps"], -1) + F.exp(s["log_p"] + F.log(rate / k)))).alias("steps")),
        lambda s: s["steps"])


def repetition_rates(sizes: DataFrame, weights: DataFrame, total: float = 1.0) -> DataFrame:
    """Mean repetitions per source: target bytes over the bytes there are.

    ``weights`` (source, weight) need not add up to 1; the mix has ``total``
    times the bytes of all documents.  A source without a weight, or with one of
    0, gets the rate 0; a source without any text the rate 1 if it has a weight.
    """
    given = weights.where("weight > 0").groupBy(F.col("source").alias("wanted")).agg(F.sum("weight").alias("weight"))
    matched = sizes.join(given, F.col("source").eqNullSafe(F.col("wanted")), "left").select(
        "source", "bytes", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    sums = matched.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weights"))
    share = F.try_divide(F.col("weight") * F.col("all_bytes"), F.col("all_weights")) * F.lit(total)
    rate = F.coalesce(F.try_divide(share, F.col("bytes")), F.signum("weight"))
    return matched.crossJoin(sums).select("source", rate.alias("rate"))


def mix(docs: DataFrame, rates: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
        seed: int = SEED) -> DataFrame:
    """Every document as often as its source's rate asks, in a random order over all partitions.

    A document's number of copies is a Poisson variable: a hash of its id, its
    text and ``seed`` is a uniform number, which the inverse distribution
    function turns into a count.  The same seed gives the same mix at any
    partitioning.  Repeated rows get the same count each.  Adds ``copy`` (from 1)
    and ``repetition_rate``, in place of input columns of these names.
    """
    steps = stored(rates.select(F.col("source").alias("__source"), F.col("rate").alias("repetition_rate"),
                                F.when(F.col("rate") > 0, poisson_steps(F.col("rate"))).alias("__steps")), "rates")
    docs = docs.drop("copy", "repetition_rate")
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 11) * F.lit(2.0 ** -53)
    counted = (docs.withColumn("__u", drawn).join(steps, F.col(source).eqNullSafe(F.col("__source")))
               .withColumn("__n", F.size(F.filter("__steps", lambda p: p <= F.col("__u")))).where("__n > 0"))
    copies = counted.select(*docs.columns, "repetition_rate", F.explode(F.sequence(F.lit(1), "__n")).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), doc_id, "copy", text)
    return copies.withColumn("__place", place).repartition("__place").sortWithinPartitions("__place").drop("__place")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated so that the sources' shares of text follow their tempered weights."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    sizes = stored(source_sizes(docs), "source_sizes")
    return mix(docs, repetition_rates(sizes, tempered_weights(sizes)))
