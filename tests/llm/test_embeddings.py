"""Whitened embeddings and best matches against plain NumPy versions, on the small tables and on odd rows."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gpsflow.llm import nearest, whitening
from gpsflow.llm.vectors import integer_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, component int, rank int"


@pytest.fixture(scope="module")
def odd_vectors(spark):
    """Made-up rows: missing and broken vectors, a vector of many copies, a repeated row, clashing column names."""
    random = np.random.default_rng(5)
    rows = [(k, random.standard_normal(6).tolist()) for k in range(60)] + [(k, [0.5, 1.0, -0.25, 0.0, 2.0, 1.0]) for k in range(60, 160)]
    rows += [(160, None), (161, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (162, [float("nan")] * 6), (163, [float("inf")] * 6), (164, [3.0, 1.0]), rows[0]]
    return spark.createDataFrame([(*r, 1, 2, 3) for r in rows], SCHEMA).repartition(3)


def whole(vectors):
    """The ids and vectors that take part, shorter ones filled up with zeros."""
    kept = [(r.vec_id, [*r.embedding, *[0.0] * (6 - len(r.embedding))]) for r in vectors.collect()
            if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)]
    return np.array([k for k, _ in kept]), np.array([v for _, v in kept])


def check_whitening(got, ids, vectors, wanted):
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov((x - total / n).T, bias=True))
    values, axes = values[::-1][:wanted], axes[:, ::-1][:, :wanted]
    got = got.sort_values(["vec_id", "component", "whitened"])
    assert len(got) == n * wanted and (got.n == n).all() and (got.identity_error < 1e-9).all()
    assert np.allclose(got.groupby("component").explained.first(), values / np.cov(x.T, bias=True).trace(), rtol=1e-9)
    assert got.groupby("vec_id").deviation.first().to_dict() == dict(zip(ids.tolist(), ((n * x - total) ** 2).sum(axis=1).tolist()))
    plain = (x - total / n) @ axes / np.sqrt(values)
    once = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").loc[ids].to_numpy()
    signs = np.sign((once * plain).sum(axis=0))
    assert np.allclose(once * signs, plain, atol=1e-7)


def test_whitening_matches_a_plain_decomposition(spark, small_dir, odd_vectors):
    table = pd.read_parquet(os.path.join(small_dir, "embeddings.parquet")).dropna()
    check_whitening(whitening.whitened_embeddings(spark, small_dir).toPandas(), table.vec_id.to_numpy(), np.stack(table.embedding).astype(float), 32)
    check_whitening(whitening.whiten(odd_vectors).toPandas(), *whole(odd_vectors), 6)


def test_whitening_without_any_spread(odd_vectors):
    assert whitening.whiten(odd_vectors.limit(0)).count() == 0
    assert whitening.whiten(odd_vectors.where("vec_id BETWEEN 60 AND 159")).count() == 0
    # two different vectors vary in a single direction
    line = whitening.whiten(odd_vectors.where("vec_id IN (1, 2)")).toPandas()
    assert line.component.tolist() == [1, 1] and np.allclose(abs(line.whitened), 1) and np.allclose(line.explained, 1)


@pytest.mark.parametrize("spectrum", [np.geomspace(1e3, 1e-3, 90), np.r_[400.0, 130.0, np.linspace(69, 46, 88)], np.r_[np.full(50, 2.0), np.full(40, 1.0)],
                                      np.r_[np.linspace(9, 5, 7), np.zeros(83)]])
def test_eigenvectors_of_hard_spectra(spectrum):
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((90, 90)))[0]
    matrix = (turn * spectrum) @ turn.T
    values, vectors = whitening.leading_eigenvectors(lambda q: matrix @ q, 90, 10, guard=6)
    assert np.allclose(values, spectrum[:10], atol=1e-10 * spectrum[0])
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11 * spectrum[0] and np.allclose(vectors.T @ vectors, np.eye(10), atol=1e-12)


def plain_matches(ids, vectors, scale, asks, n):
    x = np.floor(scale * vectors).astype(np.int64)
    rows = []
    for q, own in zip(ids[asks], x[asks]):
        best = sorted({(-int(own @ other), int(k)) for k, other in zip(ids, x) if k != q})[:n]
        rows += [(int(q), place + 1, k, -below) for place, (below, k) in enumerate(best)]
    return sorted(set(rows))


def test_best_matches_are_exact(spark, small_dir, odd_vectors, monkeypatch):
    table = pd.read_parquet(os.path.join(small_dir, "embeddings.parquet")).dropna()
    ids = table.vec_id.to_numpy()
    want = plain_matches(ids, np.stack(table.embedding).astype(float), 256, ids % 50 == 0, 5)
    assert sorted(map(tuple, nearest.nearest_embeddings(spark, small_dir).collect())) == want
    monkeypatch.setattr(nearest, "BLOCK", 17)
    ids, vectors = whole(odd_vectors)
    x, size = integer_vectors(odd_vectors, 4)
    for lists in (1, 3):
        got = nearest.best_matches(x, F.col("vec_id") % 7 == 0, size, n=4, n_lists=lists)
        assert sorted(map(tuple, got.collect())) == plain_matches(ids, vectors, 4, ids % 7 == 0, 4)


def test_best_matches_of_few_rows(odd_vectors):
    x, size = integer_vectors(odd_vectors.where("vec_id IN (0, 60, 61, 160)"), 4)
    got = nearest.best_matches(x, F.col("vec_id") == 60, size).collect()
    assert [(r["rank"], r.vec_id) for r in sorted(got)][0] == (1, 61) and len(got) == 2
    x, size = integer_vectors(odd_vectors.limit(0), 4)
    assert nearest.best_matches(x, F.col("vec_id") == 60, size).count() == 0


def test_products_stay_exact_beyond_doubles():
    a = np.array([[2 ** 30, 1], [2 ** 30, 3]], np.int64)
    assert nearest.products(a, a).tolist() == [[2 ** 60 + 1, 2 ** 60 + 3], [2 ** 60 + 3, 2 ** 60 + 9]]
