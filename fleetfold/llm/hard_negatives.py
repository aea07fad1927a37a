"""Hard negatives for contrastive training: rows of another label that score close to a true match.

Scores are inner products of whole-number vectors, and the result is exact. Few
pairs need their score, because short codes tell what it can be at most. A
vector is rotated and written as one bit per dimension, its signs, with its
alignment to that vector of signs. What the signs leave over is coded the same
way, several times. Counting common bits then estimates the inner product with
a query, and the Cauchy-Schwarz inequality bounds the error by the length of
the rest. Only pairs whose interval reaches into the result are scored.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetfold.llm.common import store
from fleetfold.llm.vectors import best_of_each, matrix, search_in_blocks, usable_vectors

CODES = 6  # one-bit codes per vector; each leaves about 0.6 of the length of what it codes
QUERY_BITS = 7
CHUNK = 1 << 16  # pairs that are estimated at a time

CODED = "id long, label long, anchor boolean, x array<long>, bits array<long>, alignment array<double>, rest double"


def rotation(width: int) -> np.ndarray:
    """An orthogonal matrix that takes ``width`` numbers to a power of two, at least 64.

    Random signs and a Hadamard matrix, twice, so any two machines get the same one.
    """
    size = max(64, 1 << (width - 1).bit_length())
    hadamard = reduce(np.kron, [np.array([[1, 1], [1, -1]])] * (size.bit_length() - 1))
    signs = np.random.default_rng(7).choice([-1, 1], (2, size))
    return ((hadamard * signs[0]) @ (hadamard * signs[1]) / size)[:, :width].T


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bits, alignment with each code's signs, length of the rest) of rotated vectors."""
    rest, bits, alignment = vectors.copy(), [], []
    for _ in range(CODES):
        positive = rest >= 0
        bits.append(_packed(positive))
        alignment.append(np.abs(rest).mean(axis=1))
        rest -= np.where(positive, 1, -1) * alignment[-1][:, None]
    return np.hstack(bits), np.stack(alignment, axis=1), np.linalg.norm(rest, axis=1)


def score_intervals(queries: np.ndarray, bits: np.ndarray, alignment: np.ndarray, rest: np.ndarray):
    """(least, greatest) inner product of every rotated query with every coded vector."""
    low = queries.min(axis=1, keepdims=True)
    step = np.maximum(np.ptp(queries, axis=1, keepdims=True), 1e-9) / (2**QUERY_BITS - 1)
    levels = np.rint((queries - low) / step).astype(np.uint8)
    rounded = low + step * levels
    planes = [_packed(levels >> b & 1) for b in range(QUERY_BITS)]
    words = planes[0].shape[1]
    estimate = np.zeros((len(queries), len(bits)))
    for code in range(CODES):
        ones, weighted = np.zeros(len(bits), np.int64), np.zeros(estimate.shape, np.int32)
        for w in range(words):
            column = bits[:, code * words + w]
            ones += np.bitwise_count(column)
            for b, plane in enumerate(planes):
                weighted += np.bitwise_count(column & plane[:, w, None]).astype(np.int32) << b
        # Twice the sum where the signs are positive, less the whole sum.
        signed = 2 * (low * ones + step * weighted) - rounded.sum(axis=1, keepdims=True)
        estimate += alignment[:, code] * signed
    length = np.linalg.norm(queries, axis=1, keepdims=True)
    # Each rest is at right angles to the signs taken from it, so the lengths add up squared.
    coded = np.sqrt(queries.shape[1] * (alignment**2).sum(axis=1) + rest**2) + rest
    lost = np.linalg.norm(queries - rounded, axis=1, keepdims=True)
    error = length * rest + lost * coded
    error += 1e-9 * (length * (coded + rest) + 1)  # rounding of the sums above
    return estimate - error, estimate + error


def _coded_rows(width: int):
    turn = rotation(width)

    def run(batches):
        for pdf in batches:
            if len(pdf):
                bits, alignment, rest = one_bit_codes(matrix(pdf["x"]) @ turn)
                pdf["bits"], pdf["alignment"], pdf["rest"] = list(bits.view(np.int64)), list(alignment), rest
                yield pdf

    return run


class _Block:
    """Coded rows of one block, searched for the best scores of each query."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.x = matrix(rows["x"], np.int64)
        self.bits = matrix(rows["bits"], np.int64).view(np.uint64)
        self.alignment, self.rest = matrix(rows["alignment"]), rows["rest"].to_numpy()

    def best(self, queries, turn, among, allowed, bands, count):
        """(query, band, row, score) of each band's best ``count`` rows.

        ``among`` are the rows to look at; ``allowed`` takes query numbers and says
        which of these rows may count; ``bands`` holds the least and greatest score
        of every query's bands.
        """
        found = []
        size = max(1, CHUNK // max(1, len(among)))
        for at in range(0, len(queries), size):
            some = np.arange(at, min(at + size, len(queries)))
            least, most = score_intervals(
                queries[some] @ turn, self.bits[among], self.alignment[among], self.rest[among]
            )
            may = allowed(some)
            for band in range(bands.shape[1]):
                low, high = bands[some, band, 0, None], bands[some, band, 1, None]
                sure = np.where(may & (least >= low) & (most <= high), least, -np.inf)
                if len(among) > count:  # what these many rows reach for sure
                    low = np.maximum(low, -np.partition(-sure, count - 1, axis=1)[:, count - 1, None])
                q, r = np.nonzero(may & (most >= low) & (least <= high))
                score = np.einsum("ij,ij->i", queries[some[q]], self.x[among[r]])
                inside = (score >= bands[some[q], band, 0]) & (score <= bands[some[q], band, 1])
                q, r, score = some[q[inside]], among[r[inside]], score[inside]
                kept = best_of_each(q, score, self.ids[r], count)
                found.append(np.stack([q[kept], np.full(len(kept), band), r[kept], score[kept]], axis=1))
        return np.concatenate(found) if found else np.empty((0, 4), np.int64)


def _positives(width: int, count: int):
    turn = rotation(width)

    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []}, dtype="int64")]
        if len(anchors) and len(rows):
            block = _Block(rows)
            by_label = pd.Series(np.arange(len(rows))).groupby(block.labels).indices
            for label, some in anchors.groupby("label"):
                among = by_label.get(label)
                if among is None:
                    continue
                ids, open_band = some["id"].to_numpy(), np.tile([[[-np.inf, np.inf]]], (len(some), 1, 1))
                others = lambda q: ids[q, None] != block.ids[among]
                q, _, r, score = block.best(matrix(some["x"], np.int64), turn, among, others, open_band, count).T
                parts.append(pd.DataFrame({"anchor_id": ids[q], "positive_id": block.ids[r], "positive_score": score}))
        return pd.concat(parts)

    return search


def _negatives(width: int, count: int, share: tuple[int, int]):
    turn = rotation(width)

    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        columns = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        if not len(anchors) or not len(rows):
            return pd.DataFrame({c: [] for c in columns}, dtype="int64")
        block = _Block(rows)
        ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        known = np.zeros((len(anchors), max(map(len, anchors["positives"])), 2), np.int64)
        bands = np.tile([np.inf, -np.inf], (*known.shape[:2], 1))  # no score is in a band that is not filled
        for i, positives in enumerate(anchors["positives"]):
            for k, positive in enumerate(positives):
                known[i, k] = positive["positive_id"], positive["positive_score"]
                bands[i, k] = -(-share[0] * known[i, k, 1] // 100), share[1] * known[i, k, 1] // 100
        others = lambda q: labels[q, None] != block.labels
        everywhere = np.arange(len(rows))
        q, k, r, score = block.best(matrix(anchors["x"], np.int64), turn, everywhere, others, bands, count).T
        values = ids[q], known[q, k, 0], block.ids[r], known[q, k, 1], score
        return pd.DataFrame(dict(zip(columns, values)))

    return search


def mine_hard_negatives(
    rows: DataFrame,
    anchor: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    share: tuple[int, int] = (30, 90),
) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels.

    Vectors are multiplied by ``scale`` and rounded down; scaled numbers must stay
    below 2**26. ``anchor`` marks the rows to mine for. An anchor's positives are
    the ``positives`` best other rows of its label. The negatives of a positive are the
    ``negatives`` best rows of other labels whose score lies within ``share``
    percent of the positive's. Equal scores go by smaller id. Rows with a null id
    or label, or a vector that is null, of unusual length or not finite, take no
    part. Anchors without a positive, and positives without a negative, have no
    row. Columns: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score.
    """
    rows, width = usable_vectors(rows.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull()), vector)
    whole = F.transform(vector, lambda v: F.floor(v.cast("double") * scale))
    rows = rows.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
        whole.alias("x"),
    )
    coded = store(rows.mapInPandas(_coded_rows(max(1, width)), CODED), "coded_vectors")
    anchors = coded.where("anchor").select("id", "label", "x")
    found = search_in_blocks(
        anchors, coded, _positives(max(1, width), positives), "anchor_id long, positive_id long, positive_score long", width
    )
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    found = found.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    anchors = store(anchors.join(found, "id"), "anchors")
    found = search_in_blocks(
        anchors,
        coded,
        _negatives(max(1, width), negatives, share),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
        width,
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def mined_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    Every seventh label is moved on by one first, as noise that such data has.
    """
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)
