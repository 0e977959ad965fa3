"""Whitened embeddings, against plain matrix products."""

import numpy as np
import pytest

from cowrie.llm import whitening

VECTORS = "vec_id long, embedding array<float>, x int, n string"


def vectors(spark, rows):
    rows = [(i, v if v is None else [None if c is None else float(c) for c in v], 0, "") for i, v in rows]
    return spark.createDataFrame(rows, VECTORS)


@pytest.mark.parametrize("high", [1, 2, 300, 1 << 40])
def test_cross_products(high):
    x = np.random.default_rng(1).integers(-high, high, size=(131, 7)) + 1_000_000
    assert (whitening.cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitened_vectors_match_plain_products(spark):
    rng = np.random.default_rng(2)
    base = (rng.normal(size=(400, 20)) @ rng.normal(size=(20, 20)) * 0.1).astype(np.float32)
    rows = [*enumerate(base, 1), *((1000 + i, base[3]) for i in range(300)), (None, base[4])]
    odd = [(2000, None), (2001, [None] * 20), (2002, [float("nan")] * 20), (2003, [float("inf")] * 20), (2004, [])]
    got = whitening.whiten(vectors(spark, rows + odd)).toPandas()
    assert len(got) == len(rows) * 16 and not got.vec_id.isin([i for i, _ in odd]).any()
    x = np.floor(64 * base.astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    sums, n = fit.sum(axis=0), len(fit)
    variances, directions = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    variances, directions = variances[::-1], directions[:, ::-1]
    assert set(got.n) == {n}
    assert got.groupby("component").explained.first().to_numpy() == pytest.approx(variances[:16] / variances.sum())
    for place in (0, 3, 399):
        mine = got[got.vec_id == place + 1].sort_values("component")
        want = (x[place] - sums / n) @ directions[:, :16] / np.sqrt(variances[:16])
        assert np.abs(mine.whitened.to_numpy()) == pytest.approx(np.abs(want), rel=1e-6, abs=1e-7)
        assert set(mine.deviation) == {int(((n * x[place] - sums) ** 2).sum())}
    assert (got.identity_error < 1e-9).all() and got.identity_error.nunique() == 1


def test_lengths_and_directions_without_variance(spark):
    rows = [(1, [1, 0, 0]), (2, [0, 0, 0]), (3, [1, 1]), (4, [1e30, 1]), (5, [5])]
    got = whitening.whiten(vectors(spark, rows)).toPandas().set_index(["vec_id", "component"]).sort_index()
    assert len(got) == 3 + 3 + 2 + 2 + 1
    assert abs(got.whitened[1, 1]) == pytest.approx(1) and got.whitened[1, 2] == 0 and got.explained[1, 1] == 1
    assert got.whitened[5, 1] == 0 and got.deviation[5, 1] == 0 and np.isnan(got.deviation[4, 1])
    assert (got.identity_error < 1e-9).all()


def test_empty_table(spark):
    assert whitening.whiten(vectors(spark, [])).count() == 0
