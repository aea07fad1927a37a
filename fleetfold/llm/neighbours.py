"""Approximate nearest neighbours with a permutation index.

A vector is known by the order in which it meets a fixed set of pivots, the
nearest one first. Vectors that lie close together see the pivots in a similar
order. The index keeps one inverted file per pivot, with the pivot's place in
the order of every vector. A query reads the files of its own nearest pivots,
adds up how far the places are apart (the footrule distance) and computes true
inner products only for the vectors with the smallest sums.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetfold.llm.common import store
from fleetfold.llm.vectors import best_of_each, matrix, search_in_blocks, usable_vectors

PIVOTS = 256  # a place fits in one byte
SAMPLE = 4096  # rows that the pivots are chosen from
READ = 48  # inverted files that a query reads
RERANKED = 1 / 8  # share of the rows whose inner product is computed
LEAST_RERANKED = 400
CHUNK = 1 << 18

INDEXED = "id long, vector array<double>, places binary"


def spread_pivots(sample: np.ndarray) -> np.ndarray:
    """Rows of the sample that lie far apart: each next one is the farthest from those before.

    So a group with a large share of all rows gets no more pivots than its extent calls for.
    """
    chosen = [0]
    nearest = sample @ sample[0]
    for _ in range(min(PIVOTS, len(sample)) - 1):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each pivot's place in the order of every vector, the nearest pivot being 0."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    place = np.empty(order.shape, np.uint8)
    np.put_along_axis(place, order, np.arange(len(pivots), dtype=np.uint8)[None], axis=1)
    return place


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more number that makes all of them equally long.

    Then the largest inner product with a query, which has 0 there, is the smallest angle.
    """
    squares = (vectors * vectors).sum(axis=1, keepdims=True)
    return np.hstack([vectors, np.sqrt(np.maximum(longest**2 - squares, 0))])


def _indexed(pivots: np.ndarray, longest: float):
    def run(batches):
        for pdf in batches:
            if len(pdf):
                pdf["places"] = [p.tobytes() for p in places(_lifted(matrix(pdf["vector"]), longest), pivots)]
                yield pdf

    return run


def _search(pivots: np.ndarray, count: int):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": [], "vec_id": []}, dtype="int64").assign(score=0.0)]
        if not len(queries) or not len(rows):
            return parts[0]
        ids, own, vectors = rows["id"].to_numpy(), queries["id"].to_numpy(), matrix(rows["vector"])
        files = np.frombuffer(b"".join(rows["places"]), np.uint8).reshape(len(rows), -1).T.copy()
        wanted = matrix(queries["vector"])
        seen = places(np.hstack([wanted, np.zeros((len(wanted), 1))]), pivots)
        nearest = np.argsort(seen, axis=1)[:, :READ]
        kept = min(len(rows), max(LEAST_RERANKED, int(len(rows) * RERANKED)))
        size = max(1, CHUNK // len(rows))
        for at in range(0, len(queries), size):
            some = slice(at, at + size)
            apart = np.zeros((len(wanted[some]), len(rows)), np.uint16)
            for place in range(nearest.shape[1]):
                file = files[nearest[some, place]]
                apart += np.maximum(file, place) - np.minimum(file, place)
            close = np.argpartition(apart, kept - 1, axis=1)[:, :kept]
            for i, candidates in enumerate(close, at):
                candidates = candidates[ids[candidates] != own[i]]
                score = vectors[candidates] @ wanted[i]
                if len(score) > count:
                    # Rounding may differ by a row's position in the product, so near ties stay in.
                    least = np.partition(score, -count)[-count]
                    candidates = candidates[score >= least - 1e-9 * np.abs(score).max()]
                score = (vectors[candidates] * wanted[i]).sum(axis=1)
                best = best_of_each(np.zeros(len(score), int), score, ids[candidates], count)
                parts.append(pd.DataFrame({"query_id": own[i], "vec_id": ids[candidates[best]], "score": score[best]}))
        return pd.concat(parts)

    return search


def nearest_neighbours(
    rows: DataFrame, query: Column, count: int = 20, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``count`` rows with the largest inner product for every row that ``query`` marks.

    Columns: query_id, rank (from 1), vec_id, score; equal scores go by smaller id. A
    query is compared with all rows but those of its own id. Scores are computed in
    double precision from the given vectors; which rows are found is approximate.
    The pivots come from ``SAMPLE`` rows, chosen by a hash of their id. Rows with a
    null id, or with a vector that is null, zero, of unusual length or not finite, take
    no part.
    """
    rows, width = usable_vectors(rows.where(F.col(vec_id).isNotNull()), vector)
    vectors = rows.where(F.exists(vector, lambda v: v != 0)).select(
        F.col(vec_id).cast("long").alias("id"),
        F.coalesce(query, F.lit(False)).alias("query"),
        F.transform(vector, lambda v: v.cast("double")).alias("vector"),
    )
    squares = F.aggregate("vector", F.lit(0.0), lambda sum, v: sum + v * v)
    longest = (vectors.agg(F.max(squares)).first()[0] or 0.0) ** 0.5
    sample = vectors.select("vector", F.xxhash64("id").alias("draw"), "id").orderBy("draw", "id").limit(SAMPLE)
    sample = np.array([r.vector for r in sample.collect()]).reshape(-1, max(1, width))
    pivots = spread_pivots(_lifted(sample, longest)) if len(sample) else np.zeros((1, 2))
    index = vectors.select("id", "vector").mapInPandas(_indexed(pivots, longest), INDEXED)
    index = store(index, "permutation_index")
    queries = store(vectors.where("query").select("id", "vector"), "queries")
    found = search_in_blocks(queries, index, _search(pivots, count), "query_id long, vec_id long, score double", width)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(rows, F.col("vec_id") % 20 == 0)
