"""Whitened embeddings against a dense eigenvalue problem."""

from __future__ import annotations

import numpy as np
import pytest

from claimstar.llm.whitening import leading_components, whiten

FORM = "vec_id long, embedding array<float>, component int"


def dense(vectors):
    """n, x, S, eigenvalues and eigenvectors by falling eigenvalue."""
    x = np.floor(64 * np.asarray(vectors, np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    return x, fit, values[::-1], vectors[:, ::-1]


@pytest.mark.parametrize("size", [3, 90])
def test_coordinates_equal_a_dense_solution(spark, size):
    pick = np.random.default_rng(3)
    vectors = pick.standard_normal((700, size)) * np.linspace(3, 1, size)
    vectors[300:500] = vectors[0]  # one vector makes up a good part of the rows
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors.astype(np.float32))]
    odd = [(900, None, 1), (901, [None] * size, 1), (902, [float("nan")] * size, 1), (903, [float("inf")] * size, 1), (904, [1.0], 1), (905, [], 1)]
    found = whiten(spark.createDataFrame(rows + odd, FORM), guard=8).toPandas()
    x, fit, values, axes = dense(vectors)
    k = min(size, 16)
    assert len(found) == 700 * k and set(found["n"]) == {len(fit)}
    found = found.sort_values(["vec_id", "component"])
    assert found["identity_error"].max() < 1e-9
    assert found["explained"].to_numpy()[:k] == pytest.approx(values[:k] / values.sum(), rel=1e-9)
    deviation = ((len(fit) * x - fit.sum(0)) ** 2).sum(1)
    assert found["deviation"].to_numpy()[::k].tolist() == deviation.tolist()
    want = (x - fit.mean(0)) @ axes[:, :k] / np.sqrt(values[:k])
    got = found["whitened"].to_numpy().reshape(700, k)
    got = got * np.sign((got * want).sum(0))
    assert np.abs(got - want).max() < 1e-6


def test_small_gaps_need_several_filtered_blocks():
    values = np.concatenate([np.linspace(66, 65, 16), np.linspace(64.5, 50, 184)])
    axes = np.linalg.qr(np.random.default_rng(4).standard_normal((200, 200)))[0]
    matrix = axes * values @ axes.T
    found, vectors, _ = leading_components(lambda q: matrix @ q, 200, 16)
    assert found == pytest.approx(values[:16], rel=1e-12)
    assert np.abs(np.abs((vectors * axes[:, :16]).sum(0)) - 1).max() < 1e-10


def test_tables_without_variance_give_no_rows(spark):
    assert whiten(spark.createDataFrame([], FORM)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (2, None, 1)], FORM)).collect() == []
    # Two different vectors span one component.
    two = whiten(spark.createDataFrame([(1, [1.0, 2.0], 1), (2, [2.0, 2.0], 1)], FORM)).collect()
    assert [(r["vec_id"], r["component"], abs(r["whitened"])) for r in two] == [(1, 1, pytest.approx(1)), (2, 1, pytest.approx(1))]
