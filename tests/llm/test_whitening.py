"""Whitening against a direct computation, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def test_components_deviation_and_identity(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCKS_A_TASK", 1)
    monkeypatch.setattr(whitening, "BLOCK", 16)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(200, 20)) * np.linspace(0.05, 1, 20)).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [None] + [0.5] * 19, "x"), (902, [float("nan")] * 20, "x"), (903, [float("inf")] * 20, "x"), (904, [], "x"), (905, [0.1], "x")]
    got = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(7), 3).toPandas().sort_values(["component", "vec_id"])

    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 3 * n and set(got.n) == {n}
    assert got.deviation[got.component == 1].tolist() == ((n * x - total) ** 2).sum(axis=1).tolist()
    for component in (1, 2, 3):
        own = got[got.component == component]
        expected = centred @ directions[:, -component] / np.sqrt(values[-component])
        assert own.whitened.to_numpy() * np.sign(own.whitened.iloc[0] * expected[0]) == pytest.approx(expected)
        assert own.explained.iloc[0] == pytest.approx(values[-component] / values.sum())
    assert got.identity_error.max() < 1e-9


def test_vectors_without_variance(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None, None), (2, [], None)], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [0.5, 1.0], None)] * 3, SCHEMA)).count() == 0
    line = [(i, [float(i), 2.0], None) for i in (1, 2, 2, None)[:3]] + [(None, [4.0, 2.0], None)]
    got = whitening.whiten(spark.createDataFrame(line, SCHEMA)).collect()
    assert {r.component for r in got} == {1} and len(got) == 4 and got[0].explained == pytest.approx(1)


def test_deviation_beyond_64_bits_is_null(spark):
    got = whitening.whiten(spark.createDataFrame([(1, [3e12], None), (2, [1.0], None)], SCHEMA)).collect()
    assert [r.deviation for r in got] == [None, None]
