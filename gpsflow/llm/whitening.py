"""Whitened embeddings: uncorrelated components of equal variance.

The leading eigenvectors of the covariance are found by Chebyshev-filtered
subspace iteration.  The covariance itself is never built: Spark only multiplies
it with a narrow block of vectors, in one pass over the centred rows each time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gpsflow.llm.vectors import integer_vectors, lists, matrix
from gpsflow.sources.tracks import stored, table_path

COMPONENTS = 32
#: Further vectors in the block.  The more there are, the faster the wanted ones settle.
GUARD = 24
#: Residual, as a share of the largest eigenvalue, at which an eigenvector is certified.
TOLERANCE = 1e-13
#: A filter strengthens no direction by more than this, or rounding would drown the others.
MOST_GROWTH = 1e10
MOST_DEGREE = 12
LOWER_END_PASSES = 5
SCALE, SHIFT = 64, 1_000_000


def summed(rows: DataFrame, size: int, product: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of ``product(block)`` over all blocks of the matrix in ``rows.centred``, each of the given ``shape``.

    Tasks add up their blocks and Spark adds up the tasks' sums; only one matrix
    of that shape reaches the driver, however many rows there are.
    """
    names = [f"c{k}" for k in range(shape[1])]

    def run(batches):
        total = np.zeros(shape)
        for batch in batches:
            total += product(matrix(batch["centred"], size))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(shape[0])), *(pa.array(c) for c in total.T.copy())], names=["row", *names])

    sums = rows.select("centred").mapInArrow(run, "row long, " + ", ".join(f"{c} double" for c in names))
    found, result = sums.groupBy("row").agg(*(F.sum(c).alias(c) for c in names)).toPandas(), np.zeros(shape)
    result[found["row"].to_numpy(np.int64)] = found[names].to_numpy(float)
    return result


def lower_end(times: Callable[[np.ndarray], np.ndarray], size: int, passes: int = LOWER_END_PASSES) -> float:
    """About the smallest eigenvalue, from below: the smallest one on a Krylov space, less its residual."""
    basis, images = np.zeros((size, 0)), np.zeros((size, 0))
    step = np.random.default_rng(1).standard_normal((size, 1))
    for _ in range(min(passes, size)):
        for _ in range(2):
            step = step - basis @ (basis.T @ step)
        if np.linalg.norm(step) < 1e-12:
            break
        basis = np.hstack([basis, step / np.linalg.norm(step)])
        step = times(basis[:, -1:])
        images = np.hstack([images, step])
        step = step / max(np.linalg.norm(step), 1e-300)
    values, turns = np.linalg.eigh(basis.T @ images)
    return max(0.0, values[0] - np.linalg.norm(images @ turns[:, 0] - values[0] * (basis @ turns[:, 0])))


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int,
                         guard: int = GUARD, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and unit eigenvectors of a covariance matrix, given as its product ``times``.

    A Chebyshev polynomial of the matrix, small on the unwanted part of the
    spectrum and growing fast beyond it, is applied to a block of vectors.  QR and
    a Rayleigh-Ritz step then turn the block towards the eigenvectors, until the
    residual of every wanted one is certified.  Where that stops getting better
    the block grows; a block of full size gives the answer at once.
    """
    random, width = np.random.default_rng(0), min(size, wanted + guard)
    block, low, before = np.linalg.qr(random.standard_normal((size, width)))[0], None, np.inf
    while True:
        image = times(block)
        inner = block.T @ image
        values, turns = np.linalg.eigh((inner + inner.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        block, image = block @ turns, image @ turns
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max(initial=0.0)
        if residual <= tolerance * values[0] or block.shape[1] == size:
            return values[:wanted], block[:, :wanted]
        if residual > before / 4:
            more = random.standard_normal((size, min(size, 2 * block.shape[1]) - block.shape[1]))
            block, before = np.linalg.qr(np.hstack([block, more]))[0], np.inf
            continue
        before = residual
        low = lower_end(times, size) if low is None else low
        half = max((values[-1] - low) / 2, 1e-6 * values[0])
        middle = values[-1] - half
        degree = int(np.clip(np.log(MOST_GROWTH) / np.arccosh(max((values[0] - middle) / half, 1 + 1e-9)), 1, MOST_DEGREE))
        last, now = block, (image - middle * block) / half
        for _ in range(degree - 1):
            last, now = now, 2 * (times(now) - middle * now) / half - last
        block = np.linalg.qr(now)[0]


def whiten(embeddings: DataFrame, components: int = COMPONENTS, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """Every vector's whitened ``components``, one row each: vec_id, component, n, deviation, whitened, explained, identity_error.

    Components are read as integers, floor(``scale`` * c) + ``shift``.  All vectors are
    fitted on, repeated ones as often as they occur; those that are NULL or hold a
    NULL or a value that is not finite are left out.  Components run from 1 by
    falling variance.  ``deviation`` is the exact sum of (n * x - S)^2 over a vector's
    dimensions (S: their sums), ``explained`` the component's share of all variance,
    ``identity_error`` how far the whitened covariance is from the identity at most.
    There are fewer components where fewer directions vary, none for an empty table
    or for equal vectors.
    """
    rows, size = integer_vectors(embeddings, scale, shift)
    rows = stored(rows, "integer_vectors")
    totals = rows.select(F.posexplode("x").alias("dimension", "x")).groupBy("dimension").agg(F.sum("x").alias("total")).collect()
    sums, n = [r.total for r in sorted(totals)], rows.count()
    apart = F.zip_with("x", F.lit(sums or [0]), lambda x, total: x * n - total)
    centred = stored(rows.select("vec_id", apart.alias("apart")).select(
        "vec_id", F.aggregate("apart", F.lit(0).cast("long"), lambda s, a: s + a * a).alias("deviation"),
        F.transform("apart", lambda a: a / F.lit(float(max(n, 1)))).alias("centred")), "centred_vectors")
    trace = float(centred.agg(F.sum(F.col("deviation").cast("double"))).first()[0] or 0.0) / max(n, 1) ** 3
    values, vectors = np.zeros(0), np.zeros((size, 0))
    if trace > 0:
        values, vectors = leading_eigenvectors(lambda q: summed(centred, size, lambda x: x.T @ (x @ q), q.shape) / n, size, min(components, size))
        varied = values > 1e-12 * values[0]
        values, vectors = values[varied], vectors[:, varied]
    whitener = vectors / np.sqrt(values)
    kept = len(values)
    spread = summed(centred, size, lambda x: (x @ whitener).T @ (x @ whitener), (kept, kept)) / n if kept else np.zeros((0, 0))
    error = float(np.abs(spread - np.eye(kept)).max(initial=0.0))

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["deviation"], lists(matrix(batch["centred"], size) @ whitener)],
                                             names=["vec_id", "deviation", "whitened"])

    projected = centred.mapInArrow(run, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, deviation long, whitened array<double>")
    shares = F.lit([float(v / trace) for v in values] or [0.0])
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings, whitened."""
    return whiten(spark.read.parquet(table_path(folder, "embeddings")))
