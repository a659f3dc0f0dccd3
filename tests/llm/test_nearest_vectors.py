"""Nearest vectors against brute force over all pairs."""

import numpy as np
import pytest

from lophoc.llm.nearest_vectors import nearest_vectors

SCHEMA = "id bigint, vector array<float>, bucket int, score double"


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def brute(vectors, queries, k):
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids], np.float32).astype(float)
    out = {}
    for q in queries:
        scores = (matrix * matrix[ids == q][0]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(scores[i])) for i in order]
    return out


def test_few_vectors_with_ties_copies_and_odd_rows(spark):
    random = np.random.default_rng(3)
    vectors = {i: random.integers(-2, 3, 4).tolist() for i in range(90)}
    vectors |= {i: [1, 2, 0, -1] for i in range(90, 140)}  # more copies than an answer can hold
    vectors = {i: v for i, v in vectors.items() if any(v)}
    rows = [(i, [float(x) for x in v], 1, 0.5) for i, v in vectors.items()]
    odd = [(500, None), (501, [0.0] * 4), (502, [1.0, None, 0.0, 0.0]), (503, [float("nan"), 1.0, 1.0, 1.0]), (504, [float("inf"), 0.0, 0.0, 0.0]), (505, [1.0, 1.0]), (506, []), (None, [9.0] * 4)]
    df = spark.createDataFrame(rows + rows[:30] + [(i, v, 1, 0.5) for i, v in odd], SCHEMA).repartition(5)
    assert found(nearest_vectors(df, df.filter("id % 3 = 0"), 5)) == brute(vectors, [i for i in vectors if i % 3 == 0], 5)


def test_fewer_vectors_than_asked_for_and_none(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], 0, 0.0), (2, [0.0, 2.0], 0, 0.0), (3, [3.0, 1.0], 0, 0.0)], SCHEMA)
    assert found(nearest_vectors(df, df, 20)) == {1: [(3, 3.0), (2, 0.0)], 2: [(3, 2.0), (1, 0.0)], 3: [(1, 3.0), (2, 2.0)]}
    assert found(nearest_vectors(df.filter("id = 1"), df.filter("id = 1"))) == {}
    assert nearest_vectors(df.filter("id = 0"), df).count() == 0


@pytest.mark.parametrize("shape", ["random", "clusters", "lengths"])
def test_recall_among_many_vectors(spark, shape):
    random = np.random.default_rng(4)
    matrix = random.standard_normal((6000, 24))
    if shape == "clusters":  # a third of all in one narrow cluster
        centres = np.r_[np.zeros(2000, int), random.integers(1, 300, 4000)]
        matrix = 6 * random.standard_normal((300, 24))[centres] + matrix
    if shape == "lengths":
        matrix *= random.lognormal(0, 1, 6000)[:, None]
    vectors = dict(enumerate(matrix.tolist()))
    df = spark.createDataFrame([(i, v, 0, 0.0) for i, v in vectors.items()], SCHEMA).repartition(6)
    queries = range(0, 6000, 20)
    got, true = found(nearest_vectors(df, df.filter("id % 20 = 0"))), brute(vectors, queries, 20)
    assert all(len(got[q]) == 20 for q in queries)
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in true[q]}) / 20 for q in queries]) >= 0.9
    scores = {q: dict(brute(vectors, [q], 5999)[q]) for q in (0, 2020)}
    assert all(score == scores[q][i] for q in scores for i, score in got[q])
