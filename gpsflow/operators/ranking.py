"""Ranking without a single-task window.

``Window.orderBy(...)`` with no partition moves every row to one task.  A
global rank is instead built from a range-partitioned sort: each partition
numbers its own rows, partition sizes (one row per partition) give each
partition's offset, and the offsets are joined back.  Only the size table,
bounded by the number of partitions, is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gpsflow.session import shared_folder


def global_rank(df: DataFrame, order_cols, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: 1..n in the order of ``order_cols`` (which must be a total order).

    The sorted rows are checkpointed: sorting them again could draw other
    partition bounds, and the offsets would not fit.
    """
    shared_folder(df.sparkSession)
    ordered = (df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
               .withColumn("__part", F.spark_partition_id()).withColumn("__row", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    sizes = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first"))
    before = F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("__part", (F.coalesce(before, F.lit(0)) - F.col("__first")).alias("__offset"))
    return (ordered.join(F.broadcast(offsets), "__part")
            .withColumn(rank_col, (F.col("__offset") + F.col("__row") + 1).cast("long"))
            .drop("__part", "__row", "__offset"))


def top_n(df: DataFrame, order_cols, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order_cols`` order with their rank (a bounded top-k)."""
    head = df.orderBy(*order_cols).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)).cast("long"))
