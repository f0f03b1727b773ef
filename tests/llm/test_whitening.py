"""Whitening against covariances computed directly."""

import numpy as np
import pytest

from peloton.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, x string"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "") for i, v in enumerate(vectors)], SCHEMA)


def _exact(vectors):
    x = np.array([[int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in v] for v in vectors], object)
    return x, len(x) * x - x.sum(0)


@pytest.mark.parametrize("size", [1, 1e7])  # the large one needs whole numbers beyond 64 bits
def test_equals_direct_computation(spark, size):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * size).tolist()
    odd = [None, [], [None] * 6, [float("nan")] + [0.0] * 5, [float("inf")] * 6, [1.0, 2.0]]
    x = whitening.fixed_point(_table(spark, vectors + odd))
    model = whitening.fit(x, k=4)
    got = {r.vec_id: r for r in whitening.whiten(x, model).collect()}
    assert sorted(got) == list(range(300)) and model.n == 300
    _, away = _exact(vectors)
    centred = np.array(away / 300, float)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    want = centred @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    for i, r in got.items():
        total = int((away[i] ** 2).sum())
        assert r.deviation == (total if total < 2**63 else None)
        assert np.allclose(abs(np.array(r.whitened)), abs(want[i]), atol=1e-8)
    assert np.allclose(model.explained, values[:-5:-1] / values.sum())
    assert whitening.identity_error(x, model) < 1e-9


def test_vectors_without_variance_and_empty_tables(spark):
    none = whitening.fixed_point(_table(spark, [None, []]))
    assert whitening.fit(none) is None and whitening.whiten(none, None).count() == 0
    same = whitening.fixed_point(_table(spark, [[1.0, 2.0]] * 3))
    model = whitening.fit(same)
    assert [(r.deviation, r.whitened) for r in whitening.whiten(same, model).collect()] == [(0, [])] * 3
    assert whitening.identity_error(same, model) == 0
    line = whitening.fixed_point(_table(spark, [[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]]))
    assert whitening.fit(line).components.shape == (2, 1)
