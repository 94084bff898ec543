"""Document fingerprints from word chains that follow common words.

The places right after articles and other very common words lie evenly in
running text, but hardly in menus or lists.  From each such place the next few
content words are one signature; a document's set of signatures is its
fingerprint, and two documents are as alike as their sets.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gpsflow.operators.components import components
from gpsflow.sources.tracks import stored

#: Words after which a chain starts, in English, German, French and Spanish.
ANCHORS = "a an the is was der die das ein ist le la un est el los una es".split()
#: Further common words, which never belong to a chain.
COMMON = """
    and are as at be by for from has have he in it not of on or she that they this to were which with you
    auf aus bei dem den des eine er für im in mit nicht sich sie sind und von war wie zu
    au avec ce dans de des du elle en et il les par pas pour que qui se sur une
    al como con de del en las lo más no para pero por que se su sus y
""".split()
CHAIN_WORDS = 3
THRESHOLD = 0.8
#: How often every set is compared with one set per meeting place before all remaining pairs are.
STARS = 2
BETWEEN_WORDS = r"[\x00-/:-`{-\x7F]+"


def with_signatures(rows: DataFrame, text: str, result: str, chain_words: int = CHAIN_WORDS) -> DataFrame:
    """Add ``result``: the sorted, distinct 32-bit signatures of the column ``text``.

    A chain is a content word right after an anchor and the next content words;
    the text's first content word starts one too, so every text that has one gets
    a signature.  A NULL text is empty and, like one of common words alone, gets
    an empty array.
    """
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS)
    content = lambda word, before: F.when(~word.isin("", *ANCHORS, *COMMON), F.struct(word.alias("word"), before.isin(ANCHORS).alias("starts")))
    chain = lambda c, i: F.when(c["starts"] | (i == 0), F.xxhash64(
        c["word"], *(F.get("__content", i + k)["word"] for k in range(1, chain_words))).bitwiseAND(F.lit(0xFFFFFFFF)))
    # one projection each: what a later one uses for every word must have been computed once
    return (rows.withColumn("__words", words)
            .withColumn("__content", F.filter(F.zip_with("__words", F.concat(F.array(F.lit("")), "__words"), content), lambda c: c.isNotNull()))
            .withColumn(result, F.array_sort(F.array_distinct(F.filter(F.transform("__content", chain), lambda s: s.isNotNull()))))
            .drop("__words", "__content"))


def fingerprint(signatures: Column) -> Column:
    """Signatures as text, eight hex digits each."""
    return F.array_join(F.transform(signatures, lambda s: F.lower(F.lpad(F.hex(s), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets: 1 if both are empty."""
    shared = F.size(F.array_intersect(a, b))
    return F.coalesce(F.try_divide(shared, F.size(a) + F.size(b) - shared), F.lit(1.0)).cast("double")


def meeting_places(sets: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Where similar sets of ``sets`` (set_id, signatures) must meet: rows (spot, part, set_id, length, rest, longer).

    Sets are partitioned by their length, so that only neighbouring partitions can
    hold similar ones.  There, two such sets share one of their rarest signatures:
    of n, the first n - ceil(threshold * n) + 1.  At each place the longer of the two
    is a row with ``longer``.  ``rest`` is how many of a set's signatures are as common
    as the place's or more so.  Signatures of a single set are no meeting place.
    """
    spots = sets.select("set_id", F.explode("signatures").alias("spot"))
    rarity = spots.groupBy("spot").agg(F.count("*").alias("n"))
    ranked = spots.join(rarity, "spot").groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("n", "spot"))).alias("ranked"))
    length = F.size("ranked")
    first = F.slice("ranked", F.lit(1), (length - F.ceil(length * threshold - 1e-9) + 1).cast("int"))
    part = F.floor(F.log(length.cast("double")) / F.lit(-log(threshold)) + 1e-9)
    keys = ranked.select("set_id", length.alias("length"), part.alias("own"), F.posexplode(first).alias("place", "key"))
    return keys.where("key.n > 1").select("set_id", "length", (F.col("length") - F.col("place")).alias("rest"), F.col("key.spot").alias("spot"), "own", F.explode(F.array("own", F.col("own") + 1)).alias("part")).select(
        "spot", "part", "set_id", "length", "rest", (F.col("own") == F.col("part")).alias("longer"))


def alike(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (a, b) of sets that are at least ``threshold`` alike."""
    a, b = (sets.select(F.col("set_id").alias(k), F.col("signatures").alias(f"of_{k}")) for k in "ab")
    return pairs.join(a, "a").join(b, "b").where(likeness(F.col("of_a"), F.col("of_b")) >= threshold - 1e-9).select("a", "b")


def similar_groups(sets: DataFrame, threshold: float = THRESHOLD, stars: int = STARS) -> DataFrame:
    """Rows (node, root): which of ``sets`` (set_id, signatures) are connected by pairs at least ``threshold`` alike.

    In a large group of near copies nearly all pairs are alike, and a few of them
    connect it as well as all.  So every set is first compared with one other per
    meeting place, ``stars`` times, each time with another one.  Only then are all
    pairs compared that meet and are still in different groups.
    """
    places = stored(meeting_places(sets, threshold), "meeting_places")
    at, roots, links = ["spot", "part"], None, None
    # where two similar sets first meet, the rest of both must still hold all that they need to share
    shared = (F.col("length") + F.col("other_length")) * (threshold / (1 + threshold))
    fits = F.least("rest", "other_rest") >= shared - 1e-9
    pair = [F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")]
    for star in range(stars + 1):
        if roots is None:
            open_places = places.withColumn("root", F.col("set_id"))
        else:
            placed = places.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
            divided = placed.groupBy(*at).agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most").select(*at)
            open_places = stored(placed.join(divided, at), "open_places")
        others = open_places.where("longer").select(*at, F.col("set_id").alias("other"), *(F.col(c).alias(f"other_{c}") for c in ("length", "rest", "root")))
        if star < stars:
            one = F.struct(F.xxhash64("other", F.lit(star)).alias("draw"), "other", "other_length", "other_rest", "other_root")
            others = others.groupBy(*at).agg(F.min(one).alias("one")).select(*at, "one.*").drop("draw")
        met = open_places.alias("p").join(others.alias("o"), [F.col(f"p.{c}") == F.col(f"o.{c}") for c in at] + [F.col("root") != F.col("other_root"), fits])
        found = stored(alike(met.select(*pair).distinct(), sets, threshold), "similar_sets")
        links = found if links is None else links.union(found)
        roots = stored(components(links), "spot_roots")
    return roots


def component_ids(marks: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """For every ``set_id`` in ``marks`` (doc_id, set_id, signatures) its ``component_id``: the smallest doc_id reachable over similar sets."""
    sets = marks.groupBy("set_id").agg(F.first("signatures").alias("signatures"), F.min("doc_id").alias("least"))
    sets = stored(sets, "spot_sets")
    roots = similar_groups(sets.select("set_id", "signatures"), threshold)
    placed = sets.join(roots, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "least", F.coalesce("root", "set_id").alias("root"))
    names = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    return placed.join(names, "root").select("set_id", "component_id")


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` and ``component_id``: the smallest id reachable over similar documents.

    Documents of equal fingerprints are one set, so copies cost no pairs.  Empty
    texts are alike; rows with a NULL id take part and never name a component.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    marks = stored(with_signatures(named, "text", "signatures").drop("text").withColumn("set_id", F.xxhash64("signatures")), "spots")
    return marks.join(component_ids(marks, threshold), "set_id").select(
        "doc_id", fingerprint(F.col("signatures")).alias("fingerprint"), "component_id")


def compare_versions(texts: DataFrame) -> DataFrame:
    """Fingerprints of documents, of their edited versions, and how alike they are.

    ``texts`` has doc_id, text, edited, and next_id, which names another row to
    compare the document with.  Adds ``fingerprint``, ``edited_fingerprint``,
    ``near_edited``, ``near_next`` (NULL if there is no such row) and, over all
    documents, the ``component_id`` of :func:`similar_documents`.
    """
    others = [c for c in texts.columns if c not in ("text", "edited")]
    spots = stored(with_signatures(with_signatures(texts, "text", "own"), "edited", "changed").drop("text", "edited").withColumn("set_id", F.xxhash64("own")), "versions")
    groups = component_ids(spots.select("doc_id", "set_id", F.col("own").alias("signatures")))
    other = spots.select(F.col("doc_id").alias("other_id"), F.col("own").alias("other"))
    return spots.join(other, F.col("next_id") == F.col("other_id"), "left").join(groups, "set_id").select(
        *others, fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        F.when(F.col("other_id").isNotNull(), likeness(F.col("own"), F.col("other"))).alias("near_next"), "component_id")
