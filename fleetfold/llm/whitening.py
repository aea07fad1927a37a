"""Whitening of embeddings: uncorrelated components of unit variance.

The covariance is summed up over all rows in whole numbers, so it is exact
however the rows are spread. Its eigenvectors are first found in single
precision. Ogita and Aishima's iteration (2018) then corrects them by matrix
products in extended precision, which doubles the number of right digits each
time. Eigenvectors whose eigenvalues lie too close together for it are first
separated by a small eigenproblem of their own (2019).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfold.llm.common import store
from fleetfold.llm.vectors import matrix, usable_vectors

STEPS = 30  # each step doubles the right digits; clusters within clusters take a few more


def _clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Positions of values that are chained by distances of at most ``gap``, two at least."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > gap) + 1
    return [group for group in np.split(order, cuts) if len(group) > 1]


def refined_eigenvectors(covariance: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, eigenvectors) of a symmetric matrix, from approximate eigenvectors.

    Both arguments are used in the precision of ``covariance``.
    """
    x, one = vectors.astype(covariance.dtype), np.eye(len(covariance), dtype=covariance.dtype)
    precision = np.finfo(covariance.dtype).eps * len(covariance)
    size = np.abs(covariance).sum(axis=1).max()
    for _ in range(STEPS):
        skew = one - x.T @ x
        turned = x.T @ covariance @ x
        values = np.diag(turned) / (1 - np.diag(skew))
        off = turned - np.diag(values)
        gap = 2 * (np.linalg.norm(off.astype(float)) + size * np.linalg.norm(skew.astype(float)))
        distance = values[None, :] - values[:, None]
        apart = np.abs(distance) > gap
        change = np.where(apart, (turned + values * skew) / np.where(apart, distance, 1), skew / 2)
        x = x + x @ change
        for group in _clusters(values, gap):
            # Around its own mean, the cluster's differences are large enough to be told apart.
            part = x[:, group]
            inner = part.T @ (covariance - values[group].mean() * one) @ part
            scale = np.abs(inner).max() or 1
            x[:, group] = part @ np.linalg.eigh(((inner + inner.T) / (2 * scale)).astype(float))[1]
        if np.abs(change).max() <= precision and gap <= 4 * size * precision:
            break
    # Dividing by tiny distances leaves vectors of a cluster slightly off their right angles.
    x = x @ (1.5 * one - 0.5 * x.T @ x)
    x = x / np.sqrt((x * x).sum(axis=0))
    return (x * (covariance @ x)).sum(axis=0), x


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) in double precision, the largest first."""
    scale = np.abs(covariance).max() or 1
    start = np.linalg.eigh((covariance / scale).astype(np.float32))[1]
    values, vectors = refined_eigenvectors(covariance / scale, start)
    order = np.argsort(-values, kind="stable")
    return np.maximum(values[order] * scale, 0).astype(float), vectors[:, order].astype(float)


def _products(centre: np.ndarray):
    """Sums of the products of all pairs of dimensions, around ``centre``, per batch and exact."""
    a, b = np.triu_indices(len(centre))

    def run(batches):
        for pdf in batches:
            if len(pdf):
                x = matrix(pdf["x"], np.int64) - centre
                # Doubles hold whole numbers up to 2**53; larger sums are made of Python's own numbers.
                exact = float(np.abs(x).max()) ** 2 * len(x) < 2**53
                sums = (x.T.astype(float) @ x.astype(float)).astype(np.int64) if exact else x.T.astype(object) @ x
                yield pd.DataFrame({"a": a, "b": b, "product": [str(s) for s in sums[a, b]]})

    return run


def exact_covariance(vectors: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """(rows, sums per dimension, covariance with divisor rows) of the whole-number arrays ``x``."""
    sums = vectors.select(F.posexplode("x")).groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(20,0)")).alias("sum"), F.count("*").alias("n")
    )
    sums = sorted(sums.collect())
    n, total = sums[0].n, np.array([int(r["sum"]) for r in sums], object)
    centre = (total + n // 2) // n
    products = vectors.mapInPandas(_products(centre.astype(np.int64)), "a int, b int, product string")
    products = products.groupBy("a", "b").agg(F.sum(F.col("product").cast("decimal(38,0)")).alias("product"))
    squares = np.zeros((width, width), object)
    for a, b, product in products.collect():
        squares[a, b] = squares[b, a] = int(product)
    rest = total - n * centre
    scaled = n * squares - np.outer(rest, rest)  # n * n times the covariance
    whole = scaled // n**2
    fraction = ((scaled - whole * n**2) / n**2).astype(np.longdouble)
    return n, total, whole.astype(np.longdouble) + fraction


def _whitened(n: int, total: np.ndarray, weights: np.ndarray):
    def run(batches):
        for pdf in batches:
            if len(pdf):
                x = matrix(pdf["x"], np.int64)
                apart = x.astype(object) * n - total
                squares = (apart * apart).sum(axis=1)
                pdf["deviation"] = pd.Series([s if s < 2**63 else None for s in squares], dtype="Int64")
                pdf["whitened"] = list((apart / n).astype(float) @ weights)
                yield pdf[["id", "deviation", "whitened"]]

    return run


def whiten(
    rows: DataFrame,
    components: int = 8,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    scale: int = 1024,
    shift: int = 100_000,
) -> DataFrame:
    """The first principal components of every row, each with mean 0 and variance 1.

    Vectors are multiplied by ``scale``, rounded down and moved by ``shift`` first.
    One row per row and component: vec_id, component (from 1, by falling variance),
    n (rows), deviation (sum of squared distances from the mean, times n squared; null
    beyond 64 bits), whitened, explained (the component's share of the variance) and
    identity_error (how far the covariance of the result is from the identity, at
    most). Components without variance are 0 and explain nothing, which shows in
    identity_error. Rows whose vector is null, of unusual length or not finite take no
    part; rows without an id and repeated rows count like any other. Only sums per
    pair of dimensions reach the driver.
    """
    rows, width = usable_vectors(rows, vector)
    x = F.transform(vector, lambda v: F.floor(v.cast("double") * scale) + shift)
    vectors = store(rows.select(F.col(vec_id).alias("id"), x.alias("x")), "scaled_vectors")
    kind = vectors.schema["id"].dataType.simpleString()
    n, total, values, weights = 0, np.zeros(1, object), np.zeros(1), np.zeros((1, 1))
    if width:
        n, total, covariance = exact_covariance(vectors, width)
        values, weights = principal_components(covariance)
    count = min(components, max(1, width))
    used = values[:count] > len(values) * np.finfo(float).eps * values[0]
    weights = np.where(used, weights[:, :count] / np.sqrt(np.where(used, values[:count], 1)), 0)
    made = vectors.mapInPandas(
        _whitened(n, total, weights), f"id {kind}, deviation long, whitened array<double>"
    )
    made = store(made, "whitened")
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    spread = made.agg(
        F.greatest(
            F.lit(0.0),
            *[F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - int(i == j)) for i, j in pairs],
        )
    ).first()[0]
    explained = np.where(used, values[:count] / (values.sum() or 1), 0.0)
    return made.select("id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        F.col("id").alias("vec_id"),
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(F.array(*map(F.lit, explained.tolist())), F.col("place")).alias("explained"),
        F.lit(spread).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Eight whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding"))
