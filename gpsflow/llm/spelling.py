"""Groups of spelling variants: words of a corpus that differ by one code point.

The vocabulary is a finite-state acceptor.  Composed with a transducer that makes
one edit, and with the acceptor again, it accepts exactly the pairs of words one
edit apart.  Words are dealt out by the state that half a word leads to, so each
task composes and enumerates only the small acceptors behind its own states.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gpsflow.llm.words import pieces
from gpsflow.sources.tracks import stored, table_path

RUN = re.compile("[a-zÀ-ÿ]+")
LEAST_LENGTH = 6
LEAST_PLACES = 5
#: A word is another one's variant if that one is so many times as frequent.
TIMES_AS_FREQUENT = 5
#: Of one word in so many, a code point is left out, so that some variants are known to be slips.
SLIPS = 199
#: Marks an edit that says nothing about the next letter.
REPLACED = "any"
#: The most words in one acceptor; more of them behind one state are dealt out to several.
ACCEPTOR_WORDS = 20_000
#: The most different words that a task counts before it passes its counts on.
COUNTED_WORDS = 500_000


def with_slip(word: str, seed: int, slips: int = SLIPS) -> str:
    """``word``, without one of its code points if ``slips`` divides ``seed``."""
    at = seed % len(word)
    return word if seed % slips else word[:at] + word[at + 1:]


def word_counts(docs: DataFrame, slips: int = SLIPS, least_length: int = LEAST_LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (word, n) of the words in all texts, from ``least_length`` code points; a NULL text has none.

    A word is a run of Latin letters, A-Z read as a-z.  One in ``slips`` gets a slip,
    decided by a checksum of its document's id and the word, so every place in a
    document alike; rows without an id get none.
    """
    def run(batches):
        counts = Counter()
        for batch in batches:
            for piece in pieces(batch, "text"):
                for number, words in zip(piece["id"].to_pylist(), piece["text"].cast(pa.large_binary()).to_pylist()):
                    found = Counter(RUN.findall((words or b"").lower().decode()))
                    start = None if number is None else crc32(f"{number}:".encode())
                    for word, n in found.items():
                        if start is not None:
                            word = with_slip(word, crc32(word.encode(), start), slips)
                        if len(word) >= least_length:
                            counts[word] += n
                if len(counts) > COUNTED_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    return docs.select(F.col(doc_id).cast("string").alias("id"), F.col(text).alias("text")).mapInArrow(run, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


class Acceptor:
    """The smallest deterministic acceptor of a set of words: equal endings share their states.

    ``arcs[state]`` maps a letter to the next state, ``final`` holds the accepting ones.
    """

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: set[int] = set()
        known: dict[tuple, int] = {}

        def settled(node):
            ends, arcs = node
            key = (ends, *arcs.items())
            if key not in known:
                known[key] = len(self.arcs)
                self.arcs.append(arcs)
                if ends:
                    self.final.add(known[key])
            return known[key]

        # the states along the last word stay open, as the next word in order may still branch off them
        path, last = [[False, {}]], ""
        for word in [*sorted(set(words)), None]:
            shared = 0
            while word and shared < min(len(last), len(word)) and last[shared] == word[shared]:
                shared += 1
            while len(path) > shared + 1:
                node = path.pop()
                path[-1][1][last[len(path) - 1]] = settled(node)
            if word is None:
                break
            path += [[False, {}] for _ in word[shared:]]
            path[-1][0] = True
            last = word
        self.start = settled(path[0])


def one_edit_apart(left: Acceptor, right: Acceptor) -> Iterator[tuple[str, str]]:
    """All pairs (word of ``left``, word of ``right``) that differ by one inserted, deleted or replaced letter.

    These are the accepted pairs of left, the one-edit transducer and right in
    composition.  A state of it is a state of each acceptor and what the edit was, if
    it is behind.  Of equal letters in a row the last one counts as the inserted or
    deleted one, so no pair is accepted twice.
    """
    todo = [(left.start, right.start, None, "", "")]
    while todo:
        p, q, edit, u, v = todo.pop()
        here, there = left.arcs[p], right.arcs[q]
        if edit is not None and p in left.final and q in right.final:
            yield u, v
        for letter, after in here.items():
            if letter in there and letter != edit:
                todo.append((after, there[letter], edit and REPLACED, u + letter, v + letter))
        if edit is None:
            todo += [(after, q, letter, u + letter, v) for letter, after in here.items()]
            todo += [(p, after, letter, u, v + letter) for letter, after in there.items()]
            todo += [(after, other, REPLACED, u + a, v + b) for a, after in here.items() for b, other in there.items() if a != b]


def near_words(words: DataFrame, acceptor_words: int = ACCEPTOR_WORDS) -> DataFrame:
    """Rows (word, near, near_n) for all pairs of different words in ``words`` (word, n) one edit apart, in both directions.

    With h half the length of the shorter word, such a pair shares its first h
    letters, or else its last h.  So words meet by those letters and by h.  Where
    more than ``acceptor_words`` do, they are dealt out to several acceptors, and
    every two of these are composed.
    """
    length = F.length("word")
    keys = lambda half: F.array(*[F.struct(half.alias("half"), F.lit(at_end).alias("at_end"), key.alias("shared")) for at_end, key in (
        (False, F.substring("word", F.lit(1), half)), (True, F.substring("word", length - half + 1, half)))])
    half = F.floor(length / 2).cast("int")
    shorter = F.floor((length - 1) / 2).cast("int")
    meeting = ["half", "at_end", "shared"]
    met = words.where(length > 0).select("word", "n", F.explode(F.array_union(keys(half), keys(shorter))).alias("key")).select("word", "n", "key.*")
    sizes = met.groupBy(*meeting).agg(F.ceil(F.count("*") / acceptor_words).cast("int").alias("parts"), F.count("*").alias("words")).where("words > 1").drop("words")
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    dealt = met.join(sizes, meeting).withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        *meeting, F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"), "part", "word", "n")
    place = [*meeting, "left", "right"]

    def groups(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        return groupby(rows, key=lambda row: row[:5])

    def run(batches):
        found = []
        for (half, at_end, shared, left, right), rows in groups(batches):
            rows = list(rows)
            counts = {word: n for *_, word, n in rows}
            rest = lambda word: word[:len(word) - half][::-1] if at_end else word[half:]
            whole = lambda ending: ending[::-1] + shared if at_end else shared + ending
            acceptors = [Acceptor([rest(word) for *_, part, word, _ in rows if part == k]) for k in sorted({left, right})]
            for u, v in one_edit_apart(acceptors[0], acceptors[-1]):
                u, v = whole(u), whole(v)
                # words that also share their beginning have met by it
                if min(len(u), len(v)) // 2 == half and not (at_end and u[:half] == v[:half]):
                    found.append((u, v, counts[v]))
                    if left != right:
                        found.append((v, u, counts[u]))
            if len(found) > 100_000:
                yield pairs(found)
                found = []
        yield pairs(found)

    def pairs(found):
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.string(), pa.string(), pa.int64()))],
                                          names=["word", "near", "near_n"])

    return dealt.repartition(*place).sortWithinPartitions(*place).mapInArrow(run, "word string, near string, near_n long")


def variants(counts: DataFrame, times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """Every row of ``counts`` (word, n) with its ``form``, ``root``, ``n_near`` and ``form_n``.

    A word's form is the most frequent word one edit away (of equals the first in
    code-point order) if that is at least ``times`` as frequent, else NULL; its root
    is where the forms lead in the end, the word itself if it has none.
    """
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("below"), "near")).alias("best"))
    fits = -F.col("best.below") >= F.col("n") * times
    formed = stored(counts.join(near, "word", "left").select(
        "word", F.when(fits, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(fits, -F.col("best.below")).alias("form_n")), "variants")
    # each round doubles the way that a word's root has gone
    roots, moved = stored(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots"), True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "roots")
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The frequent words of all documents, each with the form it is a variant of."""
    counts = word_counts(spark.read.parquet(table_path(folder, "documents"))).where(F.col("n") >= LEAST_PLACES)
    return variants(stored(counts, "word_counts"))
