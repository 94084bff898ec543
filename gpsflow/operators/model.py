"""The demand model: a 5-64-32-1 ReLU network fitted by full-batch Adam.

A full-batch gradient is a sum over rows, so training distributes without
changing the algorithm: every epoch, each partition of the (persisted) training
cells returns one row -- its row count, squared error and gradient sums -- and
the driver adds those rows and takes one Adam step.  Only the 2,497 weights
and the per-partition sums ever reach the driver.  Scoring is an Arrow-batched
pandas UDF over the broadcast weights.

Training state (weights, Adam moments, epoch, loss history) is written after
every epoch, so a restarted fit resumes from the last finished epoch.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpsflow.operators.trips import CELL
from gpsflow.session import path_exists, read_text, write_text
from gpsflow.sources.tracks import MEASURES

LAYERS = (5, 64, 32, 1)
LEARNING_RATE = 0.001
EPOCHS = 100
BETAS = (0.9, 0.999)
EPS = 1e-8
#: Cells that one task can train on (48 bytes each), and how many epochs it then runs between two saved states.
ONE_TASK_CELLS, EPOCHS_A_JOB = 500_000, 50
LOG_EVERY = 10


def init_weights(seed: int = 42, layers=LAYERS) -> list[np.ndarray]:
    """Uniform in +/- 1/sqrt(fan_in) for weights and biases (the usual dense-layer default)."""
    rng = np.random.default_rng(seed)
    params = []
    for fan_in, fan_out in zip(layers[:-1], layers[1:]):
        bound = 1.0 / np.sqrt(fan_in)
        params.append(rng.uniform(-bound, bound, size=(fan_out, fan_in)))
        params.append(rng.uniform(-bound, bound, size=(fan_out,)))
    return params


def flatten(params) -> np.ndarray:
    return np.concatenate([p.reshape(-1) for p in params])


def unflatten(vec: np.ndarray, layers=LAYERS) -> list[np.ndarray]:
    out, i = [], 0
    for fan_in, fan_out in zip(layers[:-1], layers[1:]):
        out.append(vec[i:i + fan_in * fan_out].reshape(fan_out, fan_in)); i += fan_in * fan_out
        out.append(vec[i:i + fan_out]); i += fan_out
    return out


def forward(params, x: np.ndarray) -> np.ndarray:
    h = x
    n = len(params) // 2
    for layer in range(n):
        w, b = params[2 * layer], params[2 * layer + 1]
        h = h @ w.T + b
        if layer < n - 1:
            h = np.maximum(h, 0.0)
    return h[:, 0]


def loss_and_gradient_sums(params, x: np.ndarray, y: np.ndarray):
    """Sum over rows of (pred - y)^2 and of its gradient with respect to every parameter."""
    n_layers = len(params) // 2
    acts = [x]
    pre = []
    h = x
    for layer in range(n_layers):
        w, b = params[2 * layer], params[2 * layer + 1]
        z = h @ w.T + b
        pre.append(z)
        h = np.maximum(z, 0.0) if layer < n_layers - 1 else z
        acts.append(h)
    err = acts[-1][:, 0] - y
    sse = float(np.sum(err ** 2))
    grads = [None] * len(params)
    delta = (2.0 * err)[:, None]
    for layer in range(n_layers - 1, -1, -1):
        grads[2 * layer] = delta.T @ acts[layer]
        grads[2 * layer + 1] = delta.sum(axis=0)
        if layer > 0:
            delta = (delta @ params[2 * layer]) * (pre[layer - 1] > 0)
    return sse, grads


GRAD_SCHEMA = T.StructType([
    T.StructField("n", T.LongType()),
    T.StructField("sse", T.DoubleType()),
    T.StructField("grad", T.ArrayType(T.DoubleType())),
])


def _partition_gradients(weights: np.ndarray):
    params = unflatten(weights)

    def run(batches):
        n, sse, grad = 0, 0.0, np.zeros_like(weights)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = pdf[MEASURES].to_numpy(dtype=float)
            y = pdf["demand"].to_numpy(dtype=float)
            s, g = loss_and_gradient_sums(params, x, y)
            n += len(pdf); sse += s; grad += flatten(g)
        yield pd.DataFrame({"n": [n], "sse": [sse], "grad": [grad.tolist()]})

    return run


class DemandModel:
    """Fitted weights with Spark scoring."""

    def __init__(self, weights: np.ndarray, history: list[tuple[int, float]] | None = None):
        self.weights = np.asarray(weights, dtype=float)
        self.history = history or []

    def transform(self, cells: DataFrame, out: str = "predicted_demand") -> DataFrame:
        """Add ``out``: network output on the unscaled means; NULL when any mean is NULL."""
        weights = self.weights

        @F.pandas_udf(T.DoubleType())
        def score(lat: pd.Series, lng: pd.Series, alt: pd.Series, spd: pd.Series, azm: pd.Series) -> pd.Series:
            params = unflatten(weights)
            x = np.column_stack([s.to_numpy(dtype=float, na_value=np.nan) for s in (lat, lng, alt, spd, azm)])
            ok = ~np.isnan(x).any(axis=1)
            pred = np.full(len(x), np.nan)
            if ok.any():
                pred[ok] = forward(params, x[ok])
            return pd.Series(pred).where(ok, None)

        return cells.withColumn(out, score(*[F.col(c) for c in MEASURES]))

    def save(self, spark: SparkSession, path: str) -> None:
        write_text(spark, path, json.dumps({"layers": list(LAYERS), "weights": self.weights.tolist(), "history": self.history}))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DemandModel":
        data = json.loads(read_text(spark, path))
        return cls(np.array(data["weights"]), [tuple(h) for h in data["history"]])


def first_state(seed: int) -> dict:
    """What training starts from; all later states hold the same, as plain lists and numbers."""
    w = flatten(init_weights(seed)).tolist()
    return {"epoch": 0, "w": w, "m": [0.0] * len(w), "v": [0.0] * len(w), "history": []}


def next_state(state: dict, n: int, sse: float, grad: np.ndarray, lr: float) -> dict:
    """One Adam step along the mean of ``n`` rows' gradients, whose sum is ``grad``."""
    (b1, b2), epoch, grad = BETAS, state["epoch"] + 1, grad / n
    m = b1 * np.array(state["m"]) + (1 - b1) * grad
    v = b2 * np.array(state["v"]) + (1 - b2) * grad ** 2
    w = np.array(state["w"]) - lr * (m / (1 - b1 ** epoch)) / (np.sqrt(v / (1 - b2 ** epoch)) + EPS)
    logged = [[epoch, sse / n]] if epoch % LOG_EVERY == 0 else []
    return {"epoch": epoch, "w": w.tolist(), "m": m.tolist(), "v": v.tolist(), "history": state["history"] + logged}


def epoch_over_all(data: DataFrame, state: dict, lr: float) -> dict:
    """One epoch with the gradient summed over all partitions of ``data``."""
    rows = [r for r in data.mapInPandas(_partition_gradients(np.array(state["w"])), GRAD_SCHEMA).collect() if r["n"]]
    return next_state(state, sum(r["n"] for r in rows), sum(r["sse"] for r in rows), np.sum([r["grad"] for r in rows], axis=0), lr)


def epochs_in_one_task(data: DataFrame, state: dict, epochs: int, lr: float) -> dict:
    """``epochs`` epochs in a single Spark job, for cells that fit into one task."""
    def run(batches):
        cells, now = pd.concat(batches).sort_values(CELL), state
        x, y = cells[MEASURES].to_numpy(float), cells["demand"].to_numpy(float)
        for _ in range(epochs):
            sse, grads = loss_and_gradient_sums(unflatten(np.array(now["w"])), x, y)
            now = next_state(now, len(y), sse, flatten(grads), lr)
        yield pd.DataFrame({"state": [json.dumps(now)]})

    return json.loads(data.coalesce(1).mapInPandas(run, "state string").first()[0])


def fit(spark: SparkSession, train: DataFrame, seed: int = 42, epochs: int = EPOCHS,
        lr: float = LEARNING_RATE, state_dir: str | None = None) -> DemandModel:
    """Fit on ``train`` (h3_index, five features, demand); full batch, Adam, MSE.

    Up to ONE_TASK_CELLS cells, one job runs EPOCHS_A_JOB epochs in one task; with
    more, every epoch is a job over all partitions.  With ``state_dir``, the state
    is saved after each job, and a later call with equal cells, seed and rate
    resumes from there.
    """
    data = (train.select(CELL, *[F.col(c).cast("double") for c in MEASURES], F.col("demand").cast("double"))
            .repartition(CELL).sortWithinPartitions(CELL).persist())
    try:
        n = data.count()
        if n == 0:
            raise ValueError("no training cells: every cell lacks a feature mean")
        if state_dir:
            same = data.agg(F.sum(F.xxhash64(*data.columns).cast("decimal(38,0)"))).first()[0]
            state_file = os.path.join(state_dir, f"{same}-{seed}-{lr}.json")
        state = json.loads(read_text(spark, state_file)) if state_dir and path_exists(spark, state_file) else first_state(seed)
        while state["epoch"] < epochs:
            if n <= ONE_TASK_CELLS:
                state = epochs_in_one_task(data, state, min(EPOCHS_A_JOB, epochs - state["epoch"]), lr)
            else:
                state = epoch_over_all(data, state, lr)
            if state_dir:
                write_text(spark, state_file, json.dumps(state))
        return DemandModel(np.array(state["w"]), [tuple(h) for h in state["history"]])
    finally:
        data.unpersist()


def loss_history(spark: SparkSession, model: DemandModel) -> DataFrame:
    return spark.createDataFrame(
        [(int(e), float(l)) for e, l in model.history], "epoch BIGINT, loss DOUBLE")
