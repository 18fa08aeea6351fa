"""Hard negatives and whitening against plain versions."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import negatives, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, id string, x int"


def odd_vectors(n, d, seed):
    """Made-up vectors with ties, copies, unusable rows and columns named like the operators' own."""
    r = random.Random(seed)
    centres = [[r.gauss(0, 1) for _ in range(d)] for _ in range(4)]
    rows = [(i, [round(c + r.gauss(0, 0.5), 1) for c in centres[i % 4]], i % 4, "a", 1) for i in range(n)]
    rows += [(n + i, rows[i % 3][1], 1, "a", 1) for i in range(20)]
    bad = [(5000, None, 1), (5001, [None] * d, 1), (5002, [float("nan")] * d, 1), (5003, [float("inf")] * d, 2),
           (5004, [1.0] * d, None), (None, [1.0] * d, 1), (5005, [0.0] * d, 1), (5005, [0.0] * d, 1)]
    return rows + [(*b, None, None) for b in bad]


def plain_negatives(rows, anchors, k, m):
    some = {}
    for key, vector, label, *_ in rows:
        if None not in (key, vector, label) and all(c is not None and np.isfinite(c) for c in vector):
            some.setdefault(key, (label, [int(np.floor(np.float64(np.float32(c)) * 256)) for c in vector]))
    out = set()
    for a in filter(anchors, some):
        scored = sorted((-sum(p * q for p, q in zip(some[a][1], v)), key, label) for key, (label, v) in some.items() if key != a)
        for s, positive, _ in [x for x in scored if x[2] == some[a][0]][:k]:
            inside = [(t, key) for t, key, label in scored if label != some[a][0] and 30 * -s <= 100 * -t <= 90 * -s]
            out |= {(a, positive, rank, key, -s, -t) for rank, (t, key) in enumerate(inside[:m], 1)}
    return out


@pytest.mark.parametrize("seed", range(3))
def test_negatives_against_all_pairs(spark, seed):
    rows = odd_vectors(400, 5, seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for limits in ({}, {"block_numbers": 60, "shard_numbers": 200}):
        got = {tuple(r) for r in negatives.hard_negatives(df, F.col("vec_id") % 5 == 0, **limits).collect()}
        assert got == plain_negatives(rows, lambda i: i % 5 == 0, 5, 10) and got


def test_lists_are_not_read_to_the_end():
    # one dimension decides: the best rows stand first in its list
    vectors = np.zeros((100_000, 3))
    vectors[:, 0] = np.arange(100_000)
    lists = negatives.SortedLists(np.arange(100_000), np.zeros(100_000), vectors)
    scored = []
    lists.vectors = type("Counting", (), {"__getitem__": lambda _, k: scored.append(len(k)) or vectors[k]})()
    ((top, scores),) = lists.best(np.array([2.0, 0, 0]), np.ones(100_000, dtype=bool), [(None, None)], 5)
    assert top.tolist() == [99_999, 99_998, 99_997, 99_996, 99_995] and sum(scored) < 100


def exact_covariance(vectors):
    n, d = len(vectors), len(vectors[0])
    mean = [Fraction(sum(v[i] for v in vectors), n) for i in range(d)]
    return np.array([[float(sum((v[i] - mean[i]) * (v[j] - mean[j]) for v in vectors) / n) for j in range(d)] for i in range(d)])


def test_whitening_against_a_direct_solve(spark):
    rows = [(k, [c + 100 for c in v] if v and None not in v else v, *rest) for k, v, *rest in odd_vectors(300, 6, 1)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3)).toPandas()
    usable = [(k, v) for k, v, *_ in rows if v and all(c is not None and np.isfinite(c) for c in v)]
    quantized = [tuple(int(np.floor(np.float64(np.float32(c)) * 256)) for c in v) for _, v in usable]
    fit = sorted(set(quantized))
    assert len(got) == 4 * len(usable) and (got.n == len(fit)).all() and got.identity_error.max() < 1e-12
    values, vectors = np.linalg.eigh(exact_covariance(fit))
    mean = np.mean(np.array(fit, dtype=np.longdouble), axis=0)
    sums = [sum(v[i] for v in fit) for i in range(6)]
    deviations = sorted(sum((len(fit) * c - s) ** 2 for c, s in zip(v, sums)) for v in quantized)
    for k in range(1, 5):
        own = got[got.component == k]
        expected = (np.array(quantized) - mean) @ vectors[:, -k] / np.sqrt(values[-k])
        one, other = np.sort(own.whitened), np.sort(expected.astype(float))
        assert np.allclose(one, other, atol=1e-9) or np.allclose(one, -other[::-1], atol=1e-9)
        assert np.isclose(own.explained.iloc[0], values[-k] / values.sum(), rtol=1e-9)
        assert sorted(map(int, own.deviation)) == deviations


@pytest.mark.parametrize("gap", [0.0, 1e-14, 1e-10, 1e-6, 1e-2])
def test_eigenvectors_of_clustered_eigenvalues(gap):
    q = np.linalg.qr(np.random.default_rng(3).normal(size=(20, 20)))[0].astype(np.longdouble)
    q = q @ (np.eye(20) * 1.5 - q.T @ q / 2)  # orthogonal beyond double precision
    own = np.array([3, 3 - gap, 3 - 2 * gap, *np.linspace(2, 0.1, 17)], dtype=np.longdouble)
    matrix = q * own @ q.T
    values, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(vectors.T @ vectors - np.eye(20)).max() < 1e-16
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-16 and np.abs(values - own).max() < 1e-16
    if gap >= 1e-10:
        assert np.abs(np.abs(q.T @ vectors) - np.eye(20)).max() < 1e-17 / gap + 1e-16


def test_no_variance_and_no_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(same).collect() == whitening.whiten(same.limit(0)).collect() == []
    assert negatives.hard_negatives(same.withColumn("label", F.lit(1)).limit(0), F.lit(True)).collect() == []
    uneven = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0]), (3, [])], "vec_id long, embedding array<double>")
    assert whitening.whiten(uneven).count() == 6
