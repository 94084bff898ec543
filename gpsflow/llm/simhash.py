"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpsflow.operators.components import components
from gpsflow.sources.tracks import stored, table_path

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BLOCK = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of one text's word shingles, repeats included.

    Words are parted by ASCII white space and lower-cased (A-Z).  A text of
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, total)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, BLOCK):
        part = hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns ``keep`` of every document and its ``fingerprint`` (BIGINT); a NULL text counts as empty."""
    schema = T.StructType([*docs.select(*keep).schema, T.StructField("fingerprint", T.LongType(), False)])

    def run(batches):
        for batch in batches:
            texts = batch["__text"].cast(pa.large_binary())
            found = [simhash(t.as_py() or b"", shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.int64())], names=schema.names)

    return docs.select(*keep, F.col(text).alias("__text")).mapInArrow(run, schema)


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = 2) -> DataFrame:
    """All pairs a < b of distinct values in ``prints.fingerprint`` that differ in at most ``max_bits`` bits.

    Of ``segments`` equal parts of two such fingerprints, one differs in at most
    ``max_bits // segments`` bits.  So each fingerprint looks up, in the table of
    each segment, all values within that small distance of its own, and the whole
    distance is checked on what it meets.  Of two segments that differ, only the
    smaller looks up the larger, which halves the look-ups.
    """
    width = 64 // segments
    flips = [sum(1 << bit for bit in bits) for n in range(max_bits // segments + 1) for bits in combinations(range(width), n)]
    low = (1 << width) - 1
    parts = F.posexplode(F.array(*[F.shiftrightunsigned("fingerprint", width * k).bitwiseAND(F.lit(low)) for k in range(segments)]))
    table = prints.select(F.col("fingerprint").alias("b"), parts.alias("segment", "value"))
    ball = F.filter(F.transform(F.lit(flips), lambda flip: F.col("value").bitwiseXOR(flip)), lambda x: x >= F.col("value"))
    asks = (table.withColumnRenamed("b", "a").select("a", "segment", F.col("value").alias("own"), F.explode(ball).alias("value")))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    same = F.col("own") != F.col("value")
    return (asks.join(table, ["segment", "value"])
            .where((apart <= max_bits) & (same | (F.col("a") < F.col("b"))))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row's ``doc_id``, ``text_key`` (hash of its text), ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
    and ``component_id`` is the smallest doc_id reachable over such links, the
    document's own included.  Equal fingerprints are one node however many
    documents share them, so large groups of copies cost no pairs.  Rows with a
    NULL id keep their row and take part in links; a component of such rows
    alone has a NULL component_id.  Repeated rows each keep their row.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    marks = stored(fingerprints(keyed, ["doc_id", "text_key"], "text", shingle_words), "fingerprints")
    nodes = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "nodes")
    roots = stored(components(near_fingerprints(nodes, max_bits)), "roots")
    placed = nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    names = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    return marks.join(placed.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Among rows that share that id, the one with the smallest text hash stays, and
    of repeated rows one.  A group whose ids are all NULL keeps one row.
    """
    groups = near_duplicates(docs, **options)
    whole = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    group = F.when(F.col("component_id").isNull(), F.struct(F.lit(None).cast("string").alias("id"), "fingerprint")).otherwise(
        F.struct(F.col("component_id").cast("string").alias("id"), F.lit(0).cast("long").alias("fingerprint")))
    kept = groups.groupBy(group.alias("group")).agg(F.min(whole).alias("first")).select(
        F.col("first.doc_id").alias("__id"), F.col("first.text_key").alias("__key")).distinct()
    keyed = docs.withColumn("__text_key", F.xxhash64(options.get("text", "text")))
    same = keyed[options.get("doc_id", "doc_id")].eqNullSafe(kept["__id"]) & (keyed["__text_key"] == kept["__key"])
    return keyed.join(kept, same).dropDuplicates(["__id", "__key"]).select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, fingerprint (16 hex digits) and component_id."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
