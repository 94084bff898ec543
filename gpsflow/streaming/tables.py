"""Durable tables that streams and incremental batches merge into, exactly once.

A ``Ledger`` lists the batch ids whose output is complete.  Output of a batch
is written first, under a folder named for the batch, and the ledger row is
appended last; readers take only folders the ledger names.  A batch that
stopped half way therefore leaves nothing visible, and a batch id already in
the ledger is skipped when it is replayed after a restart.

``VersionedTable`` keeps one folder per committed batch holding the whole
table as of that batch; its current value is the folder of the newest
committed batch.  ``AppendTable`` keeps each batch's new rows in a
``batch=`` partition.  Both live on the cluster's shared storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpsflow.session import path_exists

_LEDGER_SCHEMA = T.StructType([T.StructField("batch", T.StringType()), T.StructField("seq", T.LongType())])


class Ledger:
    """Committed batch ids of a group of tables, in commit order."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = os.path.join(root, "_ledger")

    def rows(self) -> list:
        if not path_exists(self.spark, self.path):
            return []
        return sorted(self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.path).collect(), key=lambda r: r.seq)

    def has(self, batch: str) -> bool:
        return any(r.batch == batch for r in self.rows())

    def batches(self) -> list[str]:
        return [r.batch for r in self.rows()]

    def commit(self, batch: str) -> None:
        seq = len(self.rows())
        self.spark.createDataFrame([(batch, seq)], _LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


class VersionedTable:
    """A table replaced as a whole by each committed batch."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType, ledger: Ledger):
        self.spark, self.schema, self.ledger = spark, schema, ledger
        self.path = os.path.join(root, name)

    def _version_path(self, batch: str) -> str:
        return os.path.join(self.path, f"v={batch}")

    def current(self) -> DataFrame:
        for batch in reversed(self.ledger.batches()):
            p = self._version_path(batch)
            if path_exists(self.spark, p):
                return self.spark.read.schema(self.schema).parquet(p)
        return self.spark.createDataFrame([], self.schema)

    def write(self, df: DataFrame, batch: str) -> None:
        """Write the table as of ``batch``; visible once the ledger commits the batch."""
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(self._version_path(batch))


class AppendTable:
    """A table that grows by each committed batch's rows."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType, ledger: Ledger):
        self.spark, self.schema, self.ledger = spark, schema, ledger
        self.path = os.path.join(root, name)

    def current(self) -> DataFrame:
        batches = self.ledger.batches()
        if not batches or not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(T.StructType(self.schema.fields + [T.StructField("batch", T.StringType())]))
        return df.parquet(self.path).where(F.col("batch").isin(batches)).drop("batch")

    def write(self, df: DataFrame, batch: str) -> None:
        """Write this batch's rows (replacing a half-written earlier attempt of the same batch)."""
        (df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite")
         .parquet(os.path.join(self.path, f"batch={batch}")))


_MANIFEST_SCHEMA = T.StructType([T.StructField("part", T.StringType()), T.StructField("version", T.StringType())])


class PartitionedVersionedTable:
    """A table split by a partition column whose partitions are replaced one by one.

    A batch writes new versions of only the partitions it changes, under a
    folder of its own, and lists them in a manifest.  The current table takes,
    for each partition, the version of the newest committed batch, so the cost
    of a batch follows the partitions it touches, not the whole table.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType, part_col: str,
                 ledger: Ledger):
        self.spark, self.schema, self.part_col, self.ledger = spark, schema, part_col, ledger
        self.path = os.path.join(root, name)
        self.manifest = AppendTable(spark, root, f"{name}_manifest", _MANIFEST_SCHEMA, ledger)

    def _versions(self) -> list[tuple[str, str]]:
        """(partition, batch) of the newest committed version of every partition."""
        order = {b: i for i, b in enumerate(self.ledger.batches())}
        newest: dict[str, str] = {}
        for r in self.manifest.current().collect():
            if r.part not in newest or order[r.version] > order[newest[r.part]]:
                newest[r.part] = r.version
        return sorted(newest.items())

    def current(self, parts: DataFrame | None = None) -> DataFrame:
        """The table, or only the partitions listed in ``parts`` (one column of partition values)."""
        versions = self._versions()
        if parts is not None:
            wanted = {str(r[0]) for r in parts.collect()}
            versions = [(p, b) for p, b in versions if p in wanted]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        paths = [os.path.join(self.path, f"v={b}", f"{self.part_col}={p}") for p, b in versions]
        df = self.spark.read.option("basePath", self.path).parquet(*paths)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def write(self, df: DataFrame, batch: str) -> None:
        """Write new versions of the partitions present in ``df``; visible once the batch commits."""
        df = df.select(*[f.name for f in self.schema.fields]).persist()
        try:
            df.write.mode("overwrite").partitionBy(self.part_col).parquet(os.path.join(self.path, f"v={batch}"))
            self.manifest.write(df.select(F.col(self.part_col).cast("string").alias("part"),
                                          F.lit(batch).alias("version")).distinct(), batch)
        finally:
            df.unpersist()
