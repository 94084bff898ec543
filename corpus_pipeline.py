"""From raw documents to training shards.

Toxic documents go, then all but one of each group of near copies, then
documents that hold passages of the benchmark.  What is left is repeated so that
its sources have their target weights, and dealt out to shards of equal bytes.
"""

from pyspark.sql import DataFrame, SparkSession

from gpsflow.llm.mixing import mix, repetition_rates, source_sizes, tempered_weights
from gpsflow.llm.positional_index import without_benchmark
from gpsflow.llm.sharding import shard
from gpsflow.llm.simhash import one_of_each_group
from gpsflow.llm.toxicity import without_toxic
from gpsflow.sources.tracks import stored, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    sizes = stored(source_sizes(docs), "source_sizes")
    return mix(docs, repetition_rates(sizes, tempered_weights(sizes))).select(docs.columns)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return shard(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each stage's table is written before the next one reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
