"""Shards of equal bytes by histogram sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gpsflow.sources.tracks import stored, table_path

SHARDS = 24
TOLERANCE = 0.001
KEY_BITS = 63
#: Low bits of a sort key that tell equal texts apart, so that a large group of copies can be divided.
COPY_BITS = 20
#: Each round divides the part of the key range that holds a shard boundary into 2^PROBE_BITS parts.
PROBE_BITS = 9
ROW_BYTES = 8


def splitters(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Boundaries in ``keys.key`` between shards of nearly equal sums of ``keys.size``.

    Every round counts the exact bytes below evenly spaced candidates around each
    boundary and narrows it down to the part where its target lies.  A boundary is
    settled when that part holds at most ``tolerance`` of a shard.  The driver
    gets 2^PROBE_BITS sums for each boundary and round, whatever the table's size.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    targets = [total * k / shards for k in range(1, shards)]
    at = {k: (0, 0) for k in range(len(targets))}  # boundary: the part it lies in, the bytes below that part
    found, bits = {}, 0
    while at and total:
        step = min(PROBE_BITS, KEY_BITS - bits)
        parts = sorted({part for part, _ in at.values()})
        inside = keys.where(F.shiftright("key", KEY_BITS - bits).isin(parts)) if bits else keys
        bits += step
        sums = dict(inside.groupBy(F.shiftright("key", KEY_BITS - bits)).agg(F.sum("size")).collect())
        for k, (part, below) in list(at.items()):
            for probe in range(part << step, (part + 1) << step):
                size = sums.get(probe, 0)
                if below + size >= targets[k]:
                    break
                below += size
            if size <= tolerance * total / shards or bits == KEY_BITS:
                above = targets[k] - below > below + size - targets[k]
                found[k] = (probe + above) << (KEY_BITS - bits)
                del at[k]
            else:
                at[k] = (probe, below)
    return [found[k] for k in sorted(found)]


def shard(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text",
          tolerance: float = TOLERANCE) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (from 0, without gaps): shards of nearly equal bytes.

    A document's size is its text's UTF-8 bytes and ROW_BYTES.  Documents are
    sorted by a hash of their text, so copies lie side by side in one shard, and
    a group is divided only where a boundary needs it.  Boundaries come from a
    small table of keys and sizes; the documents themselves move once.  NULL texts
    count as one text, repeated rows as copies, and an empty table gives no rows.
    Each shard is sorted by one task, so choose ``shards`` for the size a reader
    wants.  ``docs`` should read stored files.  Input columns named shard or slot
    are replaced.
    """
    docs = docs.drop("shard", "slot")
    low = (1 << COPY_BITS) - 1
    copies = (F.rand(SHARDS) * (low + 1)).cast("long")
    key = F.shiftrightunsigned(F.xxhash64(text), 1).bitwiseAND(F.lit(((1 << KEY_BITS) - 1) ^ low)).bitwiseOR(copies)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES
    bounds = splitters(stored(docs.select(key.alias("key"), size.alias("size")), "shard_keys"), shards, tolerance)
    bounds = F.array(*[F.lit(b).cast("long") for b in bounds]) if bounds else F.array().cast("array<bigint>")
    placed = docs.withColumn("__key", key).withColumn("shard", F.size(F.filter(bounds, lambda b: b <= F.col("__key"))))
    order = F.row_number().over(Window.partitionBy("shard").orderBy("__key", doc_id))
    return placed.repartitionById(shards, "shard").withColumn("slot", order.cast("long") - 1).drop("__key")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with its size and checksum."""
    docs = shard(spark.read.parquet(table_path(folder, "documents")))
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text).cast("long") + ROW_BYTES).alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))
