"""Which documents contain a benchmark: a stored positional index of all document words.

The index lies in segments of whole documents.  A segment holds, for every word
in it, the sorted positions at which the word stands, so a phrase is found by
moving its words' position lists by their place in the phrase and intersecting
them, the rarest word first.  Segments are searched where they lie: neither
texts nor posting lists are shuffled, and one common word or one busy source
makes no task larger.  A stored index serves any later benchmark.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from gpsflow.llm.words import pieces, split_words
from gpsflow.sources.tracks import stored, table_path

WINDOW_WORDS = 10
NEAR_WORDS = 8
NEAR_SLOP = 3
#: Free positions between two documents, so that no phrase reaches from one into the next.
GAP = 64
SEGMENTS_A_FILE = 8
LISTS = ("terms", "firsts", "positions")
BLOCK_WORDS = 200_000
MATCH = T.StructType([T.StructField("item_id", T.StringType()), T.StructField("kind", T.StringType(), False),
                      T.StructField("start", T.LongType(), False), T.StructField("end", T.LongType(), False)])


def build_index(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Write the positional index of every word of ``docs`` and return it, one row per segment.

    ``rows`` has the columns ``keep`` of each document and its word count;
    ``terms`` are the segment's distinct word hashes in order, ``firsts`` where
    each one's list begins in ``positions``.  A NULL text has no words.
    """
    row = T.StructType([*docs.select(*keep).schema, T.StructField("n_words", T.LongType())])
    schema = T.StructType([T.StructField("segment", T.StringType()), T.StructField("rows", T.ArrayType(row))] + [
        T.StructField(name, T.BinaryType()) for name in LISTS])

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, "__text"):
                words = split_words(piece["__text"])
                places = np.arange(len(words.hashes)) + GAP * (words.rows + 1)
                order = np.argsort(words.hashes, kind="stable")
                terms, firsts = np.unique(words.hashes[order], return_index=True)
                rows = pa.StructArray.from_arrays([*piece.columns[:-1], pa.array(words.counts)], names=row.names)
                lists = (terms, firsts.astype(np.uint32), places[order].astype(np.uint32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().hex]), pa.ListArray.from_arrays([0, len(rows)], rows),
                     *(pa.array([x.tobytes()], pa.binary()) for x in lists)], names=schema.names)

    return stored(docs.select(*keep, F.col(text).alias("__text")).mapInArrow(run, schema), "positional_index",
                  maxRecordsPerFile=SEGMENTS_A_FILE)


@dataclass
class Phrases:
    """Windows of one length: each one's item (its place in ``names``) and word hashes."""

    names: list[str | None]
    items: np.ndarray
    words: np.ndarray


def phrase_blocks(items: DataFrame, item_id: str, text: str, window: int) -> Iterator[list[Phrases]]:
    """The items' windows in blocks of about BLOCK_WORDS words, streamed through the driver one by one."""
    def block():
        names = list({name: None for name, _ in held})
        code = {name: k for k, name in enumerate(names)}
        for width in sorted({min(window, len(h)) for _, h in held}):
            views = [(code[name], np.lib.stride_tricks.sliding_window_view(h, width)) for name, h in held if min(window, len(h)) == width]
            yield Phrases(names, np.repeat([c for c, _ in views], [len(v) for _, v in views]), np.concatenate([v for _, v in views]))

    held = []
    for row in items.select(F.col(item_id).cast("string"), text).toLocalIterator():
        hashes = split_words(pa.array([row[1]], pa.string())).hashes
        held += [(row[0], hashes)] * bool(len(hashes))
        if sum(len(h) for _, h in held) >= BLOCK_WORDS:
            yield list(block())
            held = []
    if held:
        yield list(block())


class Segment:
    """One segment's posting lists."""

    def __init__(self, terms: bytes, firsts: bytes, positions: bytes):
        self.terms = np.frombuffer(terms, np.uint64)
        self.firsts = np.append(np.frombuffer(firsts, np.uint32).astype(np.int64), len(positions) // 4)
        self.positions = np.frombuffer(positions, np.uint32).astype(np.int64)
        term = np.repeat(np.arange(len(self.terms)), np.diff(self.firsts))
        self.postings = (term << 32) + self.positions

    def find(self, words: np.ndarray, need: int, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Phrases (rows of ``words``) and starts where ``need`` of the words stand within ``slop`` of their place.

        Where ``need`` of n words are present, so is one of the n - need + 1
        rarest: only these words' lists are walked through.
        """
        width = words.shape[1]
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        count = np.where(self.terms[term] == words, np.diff(self.firsts)[term], 0)
        phrases = np.flatnonzero((count > 0).sum(axis=1) >= need)
        term, count = term[phrases], count[phrases]
        rarest = np.argsort(np.where(count > 0, count, len(self.positions) + 1), axis=1, kind="stable")
        found = []
        for at in rarest.T[:width - need + 1]:
            n = count[np.arange(len(phrases)), at]
            which = np.repeat(np.arange(len(phrases)), n)
            posting = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + self.firsts[term[np.arange(len(phrases)), at]][which]
            found.append((which << 32) + self.positions[posting] - at[which])
        which, start = np.divmod(np.unique(np.concatenate(found)), 1 << 32)
        misses = np.zeros(len(which), np.int64)
        for k in range(width):  # rare words first: they drop most candidates
            at = rarest[which, k]
            place = (term[which, at] << 32) + start + at
            posting = self.postings[np.minimum(np.searchsorted(self.postings, place - slop), len(self.postings) - 1)]
            misses += (np.abs(posting - place) > slop) | (count[which, at] == 0)
            stay = misses <= width - need
            which, start, misses = which[stay], start[stay], misses[stay]
        return phrases[which], start


def _spans(items: np.ndarray, starts: np.ndarray, width: int) -> Iterator[tuple[int, int, int]]:
    """Each item's windows, joined to spans where they overlap or touch."""
    order = np.lexsort((starts, items))
    items, starts = items[order], starts[order]
    new = np.ones(len(items), bool)
    new[1:] = (items[1:] != items[:-1]) | (starts[1:] > starts[:-1] + width)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(items))[:len(first)] - 1
    return zip(items[first].tolist(), starts[first].tolist(), (starts[last] + width).tolist())


def search_index(index: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text",
                 window: int = WINDOW_WORDS, near_words: int = NEAR_WORDS, near_slop: int = NEAR_SLOP) -> DataFrame:
    """One row per indexed document: its kept columns, ``n_words`` and ``matches``.

    A match is a span of words (from 0, end excluded) covered by windows of
    ``window`` consecutive words of an item; an item of fewer words is one
    window, one without words matches nothing.  Its kind is ``exact``, or
    ``near`` where at least ``near_words`` words of a whole window stand within
    ``near_slop`` words of their place, seen from one of its rarest words; near
    spans cover the exact ones too.  Items of one id count as one item, a NULL id
    being an id of its own.  Items are taken in blocks, so they may be many: each
    block's matches are written before the next block is fetched.
    """
    if window + near_slop >= GAP:
        raise ValueError(f"a window and its slop must stay below {GAP} words")
    row = index.schema["rows"].dataType.elementType
    schema = T.StructType([T.StructField("segment", T.StringType()), T.StructField("row", T.LongType()), *row,
                           T.StructField("matches", T.ArrayType(MATCH))])

    def searching(block):
        def run(batches):
            for batch in batches:
                for k in range(len(batch)):
                    segment = Segment(*(batch[name][k].as_py() for name in LISTS))
                    rows = batch["rows"][k].values
                    counts = rows.field("n_words").to_numpy(zero_copy_only=False)
                    bases = np.cumsum(counts) - counts + GAP * np.arange(1, len(counts) + 1)
                    matches = [[] for _ in counts]
                    for phrases in block:
                        width = phrases.words.shape[1]
                        asked = [("exact", width, 0)] + [("near", near_words, near_slop)] * (width == window > near_words)
                        for kind, need, slop in asked:
                            which, starts = segment.find(phrases.words, need, slop)
                            for item, start, end in _spans(phrases.items[which], starts, width):
                                doc = int(np.searchsorted(bases, start + GAP // 2, "right")) - 1
                                inside = max(0, start - int(bases[doc])), min(int(counts[doc]), end - int(bases[doc]))
                                matches[doc].append((phrases.names[item], kind, *inside))
                    place = [pa.array([batch["segment"][k].as_py()] * len(rows), pa.string()), pa.array(range(len(rows)), pa.int64())]
                    yield pa.RecordBatch.from_arrays([*place, *rows.flatten(), pa.array(
                        [[dict(zip(MATCH.names, m)) for m in found] for found in matches], to_arrow_type(schema["matches"].dataType))],
                        names=schema.names)
        return run

    parts = [stored(index.mapInArrow(searching(b), schema), "block_matches") for b in phrase_blocks(items, item_id, text, window)]
    if len(parts) > 1:
        others = [F.first(c).alias(c) for c in row.names]
        found = reduce(DataFrame.union, parts).groupBy("segment", "row").agg(
            *others, F.flatten(F.collect_list("matches")).alias("matches"))
    else:
        found = parts[0] if parts else index.mapInArrow(searching([]), schema)
    return found.drop("segment", "row")


def words_hit(matches: Column) -> Column:
    """How many words the exact spans in ``matches`` cover."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(spans, zero, lambda seen, s: F.struct(
        (seen["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], seen["upto"]))).alias("n"),
        F.greatest(seen["upto"], s["end"]).alias("upto")), lambda seen: seen["n"])


def exact_matches(matches: Column) -> Column:
    return F.filter(matches, lambda m: m["kind"] == "exact")


def without_benchmark(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without the rows whose text holds an exact window of an item.

    Repeated rows stay or go together; rows with a NULL or empty text stay.
    """
    keyed = docs.withColumn("__key", F.xxhash64(text))
    index = build_index(keyed.select(F.col(doc_id).alias("__id"), "__key", F.col(text).alias("text")), ["__id", "__key"])
    found = search_index(index, items, **options).where(F.size(exact_matches(F.col("matches"))) > 0)
    leaks = stored(found.select(F.col("__id").alias("__leak"), F.col("__key").alias("__leak_key")).distinct(), "leaks")
    same = (F.col("__key") == F.col("__leak_key")) & F.col(doc_id).eqNullSafe(F.col("__leak"))
    return keyed.join(leaks, same, "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: n_words, words inside benchmark windows, the items they come from, and whether there are any."""
    docs, items = (spark.read.parquet(table_path(folder, name)) for name in ("documents", "benchmark"))
    found = search_index(build_index(docs, ["doc_id"]), items)
    exact = exact_matches(F.col("matches"))
    names = F.array_sort(F.array_distinct(F.transform(exact, lambda m: m["item_id"])))
    near = F.array_distinct(F.transform(F.col("matches"), lambda m: m["item_id"]))
    return found.select(
        "doc_id", "n_words", words_hit(exact).alias("n_hit"), F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size(exact) > 0).alias("contaminated"), F.size(near).cast("long").alias("n_near_items"))
