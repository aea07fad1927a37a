"""Hard negatives, whitening and nearest neighbours against brute-force versions on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetfold.llm import hard_negatives, neighbours, whitening

# Columns with the operators' own names are there to clash.
SCHEMA = "vec_id long, embedding array<float>, label int, id string, x int, rank int, score int, anchor int, places int"
WIDTH = 10


def _vectors(count, seed=3):
    """Vectors of several lengths and labels, with groups of equal and of near-equal ones."""
    rng = np.random.default_rng(seed)
    found = rng.normal(size=(count, WIDTH)) * rng.choice([0.2, 1, 2], (count, 1))
    found[: count // 3] = found[0] + rng.normal(size=(count // 3, WIDTH)) * 1e-3
    found[5:12] = found[4]
    return {10 * i: (v.astype(np.float32), int(rng.integers(3))) for i, v in enumerate(found)}


def _table(spark, vectors):
    rows = [(i, v.tolist(), label) for i, (v, label) in vectors.items()]
    odd = [[None] * WIDTH, [float("nan")] * WIDTH, [float("inf")] + [0.0] * (WIDTH - 1), [1.0], [], None]
    rows += [(10 * i + 5, v, 1) for i, v in enumerate(odd)]
    return spark.createDataFrame([(*r, "a", 1, 1, 1, 1, None) for r in rows], SCHEMA)


def test_hard_negatives_equal_brute_force(spark):
    vectors = _vectors(600)
    rows = _table(spark, vectors).union(_table(spark, {}).withColumn("label", F.lit(None).cast("int")))
    got = hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 50 == 0, positives=3, negatives=4, share=(20, 80))
    whole = {i: np.floor(256 * v.astype(float)).astype(int) for i, (v, _) in vectors.items()}
    want = []
    for a in [i for i in vectors if i % 50 == 0]:
        scored = sorted((-int(whole[a] @ whole[i]), i) for i in vectors if i != a)
        same = [(-s, i) for s, i in scored if vectors[i][1] == vectors[a][1]][:3]
        for p, i in same:
            others = [(-s, j) for s, j in scored if vectors[j][1] != vectors[a][1] and 20 * p <= -100 * s <= 80 * p]
            want += [(a, i, k, j, p, s) for k, (s, j) in enumerate(others[:4], 1)]
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


@pytest.mark.parametrize("width", [3, 64, 200])
def test_score_intervals_hold_the_score(width):
    rng = np.random.default_rng(width)
    turn = hard_negatives.rotation(width)
    assert np.allclose(turn @ turn.T, np.eye(width))
    queries, rows = rng.integers(-300, 300, (20, width)), rng.integers(-300, 300, (500, width))
    rows[:2], queries[0] = [[0], [1]], 0
    least, most = hard_negatives.score_intervals(queries @ turn, *hard_negatives.one_bit_codes(rows @ turn))
    score = queries @ rows.T
    assert (least <= score).all() and (score <= most).all()
    product = np.outer(np.linalg.norm(queries, axis=1), np.linalg.norm(rows, axis=1))
    # The estimate is off by less than a fifth of the greatest score that such lengths allow.
    assert np.median(most - least) / 2 < np.median(product) / 5


def test_neighbours_are_found_and_scored_exactly(spark):
    vectors = _vectors(3000)
    vectors[7] = np.zeros(WIDTH, np.float32), 0
    got = {}
    for r in neighbours.nearest_neighbours(_table(spark, vectors), F.col("vec_id") % 200 == 0, count=5).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id, r.score
    del vectors[7]
    found = 0
    for q in [i for i in vectors if i % 200 == 0]:
        score = lambda i: float((vectors[i][0].astype(float) * vectors[q][0].astype(float)).sum())
        want = sorted((-score(i), i) for i in vectors if i != q)[:5]
        mine = [got[q][k] for k in range(1, 6)]
        assert all(s == pytest.approx(score(i), rel=1e-12) for i, s in mine)
        assert mine == sorted(mine, key=lambda r: (-r[1], r[0]))
        found += len({i for _, i in want} & {i for i, _ in mine})
    assert found >= 0.95 * 5 * len(got)


def test_whitening_equals_an_eigensolver(spark):
    vectors = _vectors(400)
    got = whitening.whiten(_table(spark, vectors), components=4).toPandas()
    x = np.floor(1024 * np.stack([v for v, _ in vectors.values()]).astype(float)).astype(int) + 100_000
    apart = len(x) * x - x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    want = apart / len(x) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    mine = got.pivot(index="vec_id", columns="component", values="whitened").loc[list(vectors)].to_numpy()
    assert np.allclose(mine * np.sign((mine * want).sum(axis=0)), want, atol=1e-9)
    assert (got[got.component == 1].set_index("vec_id").deviation.loc[list(vectors)] == (apart**2).sum(axis=1)).all()
    assert np.allclose(got.groupby("component").explained.first(), values[:-5:-1] / values.sum())
    assert got.identity_error.max() < 1e-9 and (got.n == 400).all()


def test_eigenvectors_of_clustered_eigenvalues():
    rng = np.random.default_rng(1)
    axes = np.linalg.qr(rng.normal(size=(30, 30)))[0].astype(np.longdouble)
    for _ in range(3):
        axes = axes @ (1.5 * np.eye(30) - 0.5 * axes.T @ axes)
    values = np.r_[9, 9 - 1e-9, 9 - 2e-9, 4, 4, np.linspace(2, 0, 25)].astype(np.longdouble)
    found, vectors = whitening.principal_components((axes * values) @ axes.T)
    assert np.allclose(found.astype(float), values.astype(float), rtol=1e-14, atol=1e-14)
    # The three largest differ in the tenth digit; double precision alone mixes their vectors up.
    tolerance = 1e-14 if np.finfo(np.longdouble).eps < 1e-25 else 1e-9
    assert np.allclose(np.abs((vectors[:, :3] * axes[:, :3]).sum(axis=0)).astype(float), 1, atol=tolerance)
    assert np.allclose((vectors.T @ vectors).astype(float), np.eye(30), atol=1e-14)


def test_whitening_without_variance(spark):
    same = {i: (np.ones(WIDTH, np.float32), 0) for i in range(3)}
    rows = whitening.whiten(_table(spark, same), components=2).collect()
    assert {(r.whitened, r.explained, r.deviation, r.identity_error) for r in rows} == {(0.0, 0.0, 0, 1.0)}


@pytest.mark.parametrize(
    "operator",
    [
        lambda rows: hard_negatives.mine_hard_negatives(rows, F.col("vec_id") > 0),
        lambda rows: neighbours.nearest_neighbours(rows, F.col("vec_id") > 0),
        whitening.whiten,
    ],
)
def test_tables_without_a_usable_vector(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
    odd = _table(spark, {}).where("embedding IS NULL OR size(embedding) != 1")
    assert operator(odd).collect() == []
