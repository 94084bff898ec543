"""The demand model: exact gradients, distributed fit equal to one-process Adam, resumable training."""

import os
import tempfile

import numpy as np
import pytest

from gpsflow.operators import model as M
from gpsflow.plans import model as queries


def _cells(spark, n=300, seed=3):
    # made-up cell features for the test, drawn around the service area
    rng = np.random.default_rng(seed)
    rows = [(f"c{i:04d}", float(rng.normal(51, 0.1)), float(rng.normal(71, 0.1)), float(rng.normal(350, 20)),
             float(rng.uniform(0, 90)), float(rng.uniform(0, 359)), int(rng.integers(1, 500))) for i in range(n)]
    return spark.createDataFrame(rows, "h3_index string, lat double, lng double, alt double, spd double, "
                                       "azm double, demand long"), rows


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    params = M.init_weights(1)
    x = rng.normal(size=(20, 5))
    y = rng.normal(size=20)
    _, grads = M.loss_and_gradient_sums(params, x, y)
    flat, g = M.flatten(params), M.flatten(grads)
    for i in rng.choice(len(flat), 25, replace=False):
        h = 1e-6
        up, dn = flat.copy(), flat.copy()
        up[i] += h
        dn[i] -= h
        fu = np.sum((M.forward(M.unflatten(up), x) - y) ** 2)
        fd = np.sum((M.forward(M.unflatten(dn), x) - y) ** 2)
        assert g[i] == pytest.approx((fu - fd) / (2 * h), rel=1e-4, abs=1e-6)


def _adam_in_one_process(x, y, seed, epochs):
    w = M.flatten(M.init_weights(seed))
    m = np.zeros_like(w)
    v = np.zeros_like(w)
    b1, b2 = M.BETAS
    for epoch in range(1, epochs + 1):
        _, g = M.loss_and_gradient_sums(M.unflatten(w), x, y)
        g = M.flatten(g) / len(y)
        m = b1 * m + (1 - b1) * g
        v = b2 * v + (1 - b2) * g ** 2
        w = w - M.LEARNING_RATE * (m / (1 - b1 ** epoch)) / (np.sqrt(v / (1 - b2 ** epoch)) + M.EPS)
    return w


@pytest.mark.parametrize("one_task_cells", [0, 500_000])
def test_distributed_fit_equals_one_process(spark, monkeypatch, one_task_cells):
    monkeypatch.setattr(M, "ONE_TASK_CELLS", one_task_cells)
    df, rows = _cells(spark)
    x = np.array([r[1:6] for r in rows])
    y = np.array([r[6] for r in rows], dtype=float)
    model = M.fit(spark, df, seed=42, epochs=5)
    assert np.allclose(model.weights, _adam_in_one_process(x, y, 42, 5), rtol=1e-9, atol=1e-12)


def test_fit_resumes_from_saved_state(spark):
    df, _ = _cells(spark)
    state = os.path.join(tempfile.mkdtemp(prefix="gpsflow-model-test-"), "state")
    M.fit(spark, df, seed=42, epochs=3, state_dir=state)
    resumed = M.fit(spark, df, seed=42, epochs=6, state_dir=state)
    straight = M.fit(spark, df, seed=42, epochs=6)
    assert np.allclose(resumed.weights, straight.weights, rtol=1e-12, atol=0)


def test_scoring_equals_forward(spark):
    df, rows = _cells(spark, n=50)
    model = M.DemandModel(M.flatten(M.init_weights(7)))
    got = {r.h3_index: r.predicted_demand for r in model.transform(df).collect()}
    x = np.array([r[1:6] for r in rows])
    want = M.forward(M.unflatten(model.weights), x)
    for r, p in zip(rows, want):
        assert got[r[0]] == pytest.approx(p, rel=1e-12)


def test_loss_history(spark):
    df, rows = _cells(spark, n=80)
    x, y = np.array([r[1:6] for r in rows]), np.array([r[6] for r in rows], dtype=float)
    losses = {r.epoch: r.loss for r in M.loss_history(spark, M.fit(spark, df, seed=1, epochs=20)).collect()}
    # the loss of an epoch is that of the weights it starts with
    want = {k: M.loss_and_gradient_sums(M.unflatten(_adam_in_one_process(x, y, 1, k - 1)), x, y)[0] / len(y) for k in (10, 20)}
    assert losses == pytest.approx(want, rel=1e-9)


def test_registered_model_queries(spark, small_dir):
    cells = queries.split_cells(spark, small_dir).toPandas()
    train = cells[~cells.is_test].sort_values("h3_index")
    weights = _adam_in_one_process(train[M.MEASURES].to_numpy(float), train.demand.to_numpy(float), queries.SEED, M.EPOCHS)
    shown = {r.name: np.array(r["values"]) for r in queries.train_demand_model(spark, small_dir).collect()}
    assert np.allclose(np.concatenate([shown[f"layer{k}.{part}"] for k in (1, 2, 3) for part in ("weight", "bias")]), weights, rtol=1e-6)
    assert [r.epoch for r in queries.training_loss(spark, small_dir).orderBy("epoch").collect()] == list(range(10, 101, 10))
    predicted = dict(zip(cells.h3_index, M.forward(M.unflatten(weights), cells[M.MEASURES].to_numpy(float))))
    got = {r.h3_index: r.predicted_demand for r in queries.predict_demand(spark, small_dir).collect() if r.predicted_demand is not None}
    assert got == pytest.approx(predicted, rel=1e-5)
    errors = (cells.h3_index.map(predicted) - cells.demand) ** 2
    held_out = queries.holdout_mse(spark, small_dir).first()
    assert (held_out.n_train, held_out.n_test) == ((~cells.is_test).sum(), cells.is_test.sum())
    assert (held_out.mse_train, held_out.mse_test) == pytest.approx((errors[~cells.is_test].mean(), errors[cells.is_test].mean()), rel=1e-4)
