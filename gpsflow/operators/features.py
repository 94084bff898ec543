"""Feature preparation for the demand model.

Scalers are SQL aggregates rather than MLlib transformers: the project's
z-score uses the population deviation and maps a constant feature to 0.0,
where MLlib's scaler uses the sample deviation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpsflow.operators.ranking import global_rank
from gpsflow.operators.trips import CELL
from gpsflow.sources.tracks import MEASURES

TEST_SHARE = 0.2
SEED = 42


def complete_cells(features: DataFrame) -> DataFrame:
    """Cells whose five feature means are all present."""
    cond = F.lit(True)
    for c in MEASURES:
        cond = cond & F.col(c).isNotNull()
    return features.where(cond)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column and no NaN in any double column."""
    cond = F.lit(True)
    for f in df.schema.fields:
        cond = cond & F.col(f.name).isNotNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(F.col(f.name))
    return df.where(cond)


def standardize(df: DataFrame, cols=MEASURES, keys=(CELL,)) -> DataFrame:
    """z = (x - mean) / population std per column; 0.0 where the std is 0."""
    stats = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(stats))
    zs = [
        F.when(F.col(f"_s_{c}") == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).alias(c)
        for c in cols
    ]
    return out.select(*keys, *zs)


def train_test_split(cells: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Exactly ceil(test_share * n) cells go to the test set, chosen by a seeded hash.

    Each cell's draw is xxhash64(seed, cell id): a deterministic, unbiased
    permutation that does not depend on partitioning or row order.
    """
    keyed = cells.select(CELL).withColumn("_draw", F.xxhash64(F.lit(seed), F.col(CELL)))
    ranked = global_rank(keyed, [F.asc("_draw"), F.asc(CELL)], "_rank")
    n = cells.agg(F.count(F.lit(1)).alias("_n"))
    return (ranked.crossJoin(F.broadcast(n))
            .select(CELL, (F.col("_rank") <= F.ceil(F.col("_n") * F.lit(test_share))).alias("is_test")))
