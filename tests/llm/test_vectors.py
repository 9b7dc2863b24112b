"""Whitening and exact search against plain versions over small tables of vectors."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shoplens.llm import topk, vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, score string, rank string, n string"


def made_up(n: int, size: int, seed: int = 1) -> list[list[float]]:
    draw = np.random.default_rng(seed)
    mix = draw.normal(size=(size, size)) / size
    return (draw.normal(size=(n, size)) @ mix).astype(np.float32).tolist()


@pytest.fixture(scope="module")
def table(spark):
    """Nulls in every column, broken vectors, repeated rows, ties, and columns named like the operators' own."""
    good = made_up(400, 12)
    rows = [(i, v, "a", None, "b") for i, v in enumerate(good)]
    rows += [rows[7]] * 30 + [(500 + i, good[3], None, "r", None) for i in range(25)]
    rows += [(900, None, None, None, None), (901, [None, *good[0][1:]], "", "", ""), (902, [float("nan"), *good[0][1:]], "", "", ""),
             (903, [float("-inf"), *good[0][1:]], "", "", ""), (904, [], "", "", ""), (1000, [0.5, 0.5], "", "", "")]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def whole(table):
    """Ids and vectors that take part."""
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect() if r["embedding"] and len(r["embedding"]) == 12]
    return [(i, np.array(v, np.float64)) for i, v in rows if None not in v and np.isfinite(v).all()]


def test_whitening(spark, table, whole):
    x = np.array([np.floor(64 * v).astype(int) + 1_000_000 for _, v in whole])
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    got = {}
    for r in whitening.whitened_components(table, 5).collect():
        got.setdefault(r["vec_id"], {})[r["component"]] = r
    assert len(got) == len({i for i, _ in whole})
    white = (x - sums / n) @ axes[:, :5] / np.sqrt(values[:5])
    some = got[0]
    sign = np.sign([some[k + 1]["whitened"] * white[[i for i, _ in whole].index(0), k] for k in range(5)])
    for (vec_id, _), own, row in zip(whole, x, white, strict=True):
        rows = got[vec_id]
        assert sorted(rows) == [1, 2, 3, 4, 5]
        assert [rows[k + 1]["whitened"] for k in range(5)] == pytest.approx(list(sign * row), abs=1e-7)
        assert {r["deviation"] for r in rows.values()} == {sum(int(n * a - b) ** 2 for a, b in zip(own, sums, strict=True))}
        assert [rows[k + 1]["explained"] for k in range(5)] == pytest.approx(list(values[:5] / values.sum()))
    assert some[1]["n"] == n and 0 <= some[1]["identity_error"] < 1e-9


def test_whitening_without_variance(spark, table):
    alike = spark.createDataFrame([(i, [0.5, 1.0, -2.0]) for i in range(9)], "vec_id long, embedding array<float>")
    assert whitening.whitened_components(alike).count() == 0
    assert whitening.whitened_components(table.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 7.0]) for i in range(9)], "vec_id long, embedding array<float>")
    rows = whitening.whitened_components(line).collect()
    assert {r["component"] for r in rows} == {1} and rows[0]["explained"] == pytest.approx(1)
    assert sum(r["whitened"] ** 2 for r in rows) == pytest.approx(9)


def test_factor_and_rotation_of_a_singular_matrix():
    x = np.array(made_up(60, 9)) @ np.diag([1e3, 1, 1, 1e-2, 1, 1, 0, 0, 1])
    matrix = x.T @ x
    factor = whitening.pivoted_cholesky(matrix)
    assert factor.shape == (9, 7) and np.allclose(factor @ factor.T, matrix)
    turned = whitening.jacobi(factor)
    crossed = turned.T @ turned
    assert np.allclose(turned @ turned.T, matrix)
    assert np.allclose(np.sort(crossed.diagonal()), np.linalg.eigvalsh(matrix)[2:], rtol=1e-6)


@pytest.mark.parametrize("block,part,bits", [(8192, 4096, 7), (64, 2, 3)])
def test_nearest(table, whole, block, part, bits):
    """Also with many blocks, and slices so coarse that most rows are scored exactly."""
    rows = [(i, np.floor(1024 * v).astype(int)) for i, v in whole]
    want = []
    for own, query in rows:
        if own % 100 == 0 or own == 7:
            best = sorted((-int(query @ x), i) for i, x in rows if i != own)[:10]
            want += [(own, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    complete = vectors.complete_vectors(table)
    got = topk.nearest(complete, complete.filter("vec_id % 100 = 0 or vec_id = 7"), 10, block, part, bits)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_nearest_of_few(spark, table):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, -1.0]), (None, [9.0, 9.0])], "vec_id long, embedding array<float>")
    assert list(map(tuple, topk.nearest(few, few.filter("vec_id = 0")).collect())) == [(0, 1, 1, -(1 << 20))]
    assert topk.nearest(few.limit(0), few).count() == topk.nearest(few, few.limit(0)).count() == 0


def test_sums_over_slices():
    draw = np.random.default_rng(4)
    x, w = draw.integers(0, 128, (6, 200)), draw.integers(0, 1000, 6)
    slices = topk.packed((x[:, None] >> np.arange(7)[None, :, None] & 1).astype(bool))
    total = topk.weighted_sum(slices, w)
    bits = np.array([np.unpackbits(t.view(np.uint8), bitorder="little")[:200] for t in total]).astype(int)
    assert ((1 << np.arange(len(total))) @ bits == w @ x).all()
    rows = topk.packed(np.ones(200, bool))
    assert topk.kth_greatest(total, rows, 13) == sorted(w @ x)[-13]
