"""Exact best matches of query vectors by inner product, in the three phases of the uniform threshold search.

The dimensions are dealt out to lists, and a pair's score is the sum of its parts
in the lists.  First every list names its best candidates for each query; their
whole scores give a cutoff that the true matches must reach.  A pair reaches it
only if one of its parts reaches an even share of it, so the lists then name all
such pairs, and last the whole scores of these are worked out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gpsflow.llm.vectors import integer_vectors, matrix
from gpsflow.sources.tracks import stored, table_path

SCALE = 256
MATCHES = 5
LISTS = 2
#: Vectors in a block: a task compares one block of queries with one of candidates, a strip of queries at a time.
BLOCK, STRIP = 8192, 256
PAIR = "query long, candidate long"


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two integer matrices, exactly."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return a @ b.T if largest >= 2 ** 53 else (a.astype(float) @ b.T.astype(float)).astype(np.int64)


def first_rows(rows: DataFrame, keys: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of every key; tasks drop all others before the shuffle."""
    return rows.withColumn("__place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("__place") <= n).drop("__place")


def facing_blocks(queries: DataFrame, candidates: DataFrame, columns: list[str]) -> DataFrame:
    """Every query beside every block of candidates and the reverse: ``queries_at``, ``candidates_at``, ``asks`` and ``columns``."""
    def blocks(rows):
        return max(1, -(-rows.count() // BLOCK))

    n_queries, n_candidates = blocks(queries), blocks(candidates)
    at = lambda n: F.pmod(F.col("node"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    return (queries.select(at(n_queries).alias("queries_at"), every(n_candidates).alias("candidates_at"), F.lit(True).alias("asks"), *columns)
            .union(candidates.select(every(n_queries).alias("queries_at"), at(n_candidates).alias("candidates_at"), F.lit(False), *columns)))


def per_list(facing: DataFrame, size: int, n_lists: int, choose) -> DataFrame:
    """Rows (list, query, candidate, part) that ``choose(parts, cutoffs)`` marks in each block of each list."""
    ends = [round(size * k / n_lists) for k in range(n_lists + 1)]
    slices = F.array(*[F.slice("x", a + 1, b - a) for a, b in zip(ends, ends[1:])])

    def run(key, table):
        at = key[0].as_py()
        asks = table["asks"].to_numpy()
        x, node, cutoffs = matrix(table["part"], ends[at + 1] - ends[at]), table["node"].to_numpy(), table["cutoff"].to_numpy()
        found = [np.zeros((3, 0), np.int64)]
        for k in range(0, int(asks.sum()), STRIP):
            strip = np.flatnonzero(asks)[k:k + STRIP]
            parts = products(x[strip], x[~asks])
            if parts.size:
                of, to = np.nonzero(choose(parts, cutoffs[strip][:, None]))
                found.append(np.stack([node[strip][of], node[~asks][to], parts[of, to]]))
        query, candidate, part = np.concatenate(found, axis=1)
        return pa.table({"list": pa.array(np.full(len(part), at, np.int32)), "query": query, "candidate": candidate, "part": part})

    return facing.select("queries_at", "candidates_at", "asks", "node", "cutoff", F.posexplode(slices).alias("list", "part")).groupBy(
        "list", "queries_at", "candidates_at").applyInArrow(run, f"list int, {PAIR}, part long")


def whole_scores(pairs: DataFrame, facing: DataFrame, size: int) -> DataFrame:
    """``pairs`` (query, candidate) with their ``score`` over all dimensions, worked out where the two blocks meet."""
    n_queries, n_candidates = (F.pmod(F.col(c), F.lit(n)).cast("int") for c, n in zip(
        ("query", "candidate"), facing.agg(F.max("queries_at") + 1, F.max("candidates_at") + 1).first()))

    def run(_, wanted, table):
        asks, node, x = table["asks"].to_numpy(), table["node"].to_numpy(), matrix(table["x"], size)
        query, candidate = wanted["query"].to_numpy(), wanted["candidate"].to_numpy()
        score = np.zeros(len(query), np.int64)
        own, other = (np.flatnonzero(side)[np.argsort(node[side])] for side in (asks, ~asks))
        for k in range(0, len(query), BLOCK):
            a = x[own[np.searchsorted(node[own], query[k:k + BLOCK])]]
            b = x[other[np.searchsorted(node[other], candidate[k:k + BLOCK])]]
            score[k:k + BLOCK] = np.einsum("ij,ij->i", a, b)
        return pa.table({"query": query, "candidate": candidate, "score": score})

    placed = pairs.select("query", "candidate", n_queries.alias("queries_at"), n_candidates.alias("candidates_at"))
    keys = ["queries_at", "candidates_at"]
    return placed.groupBy(*keys).cogroup(facing.groupBy(*keys)).applyInArrow(run, f"{PAIR}, score long")


def best_matches(vectors: DataFrame, asks: Column, size: int, n: int = MATCHES, n_lists: int = LISTS) -> DataFrame:
    """The ``n`` best candidates of every row of ``vectors`` (vec_id, x) for which ``asks`` holds: query_id, rank, vec_id, score.

    ``x`` holds ``size`` integers, and the score is the inner product.  Every row but the
    query's own is a candidate; equal scores go by smaller vec_id, and fewer
    candidates give fewer rows.  Equal vectors are compared once for all of them,
    so a vector with very many copies costs no pairs.  Repeated rows count once,
    rows that share the query's id are no candidates for it (an id with several
    vectors may so get fewer), and rows without an id take no part.
    """
    keyed = stored(vectors.where("vec_id IS NOT NULL").withColumn("ahead", F.xxhash64("x")).withColumn("back", F.xxhash64(F.reverse("x"))), "keyed_vectors")
    same = ["ahead", "back"]
    # one more than asked for, as a query's own row may be among them
    copies = first_rows(keyed.select("vec_id", *same).distinct(), same, [F.col("vec_id")], n + 1).groupBy(*same).agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    distinct = keyed.groupBy(*same).agg(F.first("x").alias("x"))
    nodes = stored(distinct.join(copies, same).withColumn("node", F.monotonically_increasing_id()), "distinct_vectors")
    queries = stored(keyed.where(asks).select("vec_id", *same).distinct().join(nodes.select(*same, "node"), same).select(F.col("vec_id").alias("query_id"), "node"), "queries")
    asking = nodes.join(queries.select("node").distinct(), "node", "left_semi")

    facing = stored(facing_blocks(asking, nodes, ["node", "x"]), "facing_blocks")
    none = F.lit(-2 ** 63).cast("long")

    def best_of_list(parts, _):
        if parts.shape[1] <= n + 1:
            return np.ones(parts.shape, bool)
        marks = np.zeros(parts.shape, bool)
        np.put_along_axis(marks, np.argpartition(-parts, n, axis=1)[:, :n + 1], True, axis=1)
        return marks

    named = first_rows(per_list(facing.withColumn("cutoff", none), size, n_lists, best_of_list), ["list", "query"], [F.desc("part"), F.col("candidate")], n + 1)
    known = whole_scores(named.select("query", "candidate").distinct(), facing, size)
    cutoffs = stored(first_rows(known, ["query"], [F.desc("score"), F.col("candidate")], n + 1).groupBy("query").agg(
        F.when(F.count("*") > n, F.min("score")).alias("cutoff")), "cutoffs")

    # without n + 1 different candidates there is no cutoff, and every part passes
    reaches = lambda parts, cutoffs: parts * n_lists >= cutoffs
    bounded = facing.join(cutoffs, (F.col("node") == F.col("query")) & F.col("asks"), "left").withColumn("cutoff", F.coalesce("cutoff", none))
    pairs = stored(per_list(bounded, size, n_lists, reaches).select("query", "candidate").distinct(), "sufficient_pairs")
    reached = whole_scores(pairs, facing, size).join(cutoffs, "query", "left").where(F.col("score") >= F.coalesce("cutoff", none))
    entries = reached.join(nodes.select(F.col("node").alias("candidate"), "ids"), "candidate").select(
        "query", "score", F.explode("ids").alias("vec_id"))
    best = first_rows(entries, ["query"], [F.desc("score"), F.col("vec_id")], n + 1).groupBy("query").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))).alias("best"))
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, n)
    return queries.join(best, F.col("node") == F.col("query")).select("query_id", F.posexplode(others).alias("place", "match")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("match.vec_id").alias("vec_id"), (-F.col("match.below")).alias("score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, among all embeddings, of every fiftieth one."""
    vectors, size = integer_vectors(spark.read.parquet(table_path(folder, "embeddings")), SCALE)
    return best_matches(vectors, F.col("vec_id") % 50 == 0, size)
