import numpy as np
import pytest

from bramble.llm import vector_search, whitening


def test_directions_of_flat_and_steep_spectra():
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.normal(size=(80, 80)))[0]
    for values in (np.linspace(1.1, 1, 80), 2.0 ** -np.arange(80), np.r_[5.0, 3, 0 * np.arange(78)]):
        matrix = basis * values @ basis.T
        got, directions = whitening.leading_directions(lambda q: matrix @ q, 80, 4)
        assert np.allclose(got, values[:4], rtol=1e-12, atol=1e-13)
        real = values[:4] > 0
        assert np.allclose(np.abs((directions * basis[:, :4]).sum(0))[real], 1, atol=1e-12)


def vectors(spark, n=400, dims=40):
    """Made-up vectors with repeats, NULLs, infinite entries and another length."""
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=dims) * np.linspace(2, 0.1, dims) + 3).tolist()) for i in range(n)]
    rows += [(n + i, rows[i][1]) for i in range(50)] + [rows[3]]
    rows += [(900, None), (901, [None] * dims), (902, [float("nan")] * dims),
             (903, [float("inf")] * dims), (904, [1.0, 2.0]), (905, [])]
    return spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, n int")


def test_brute_force(spark):
    table = vectors(spark)
    got = whitening.whiten(vector_search.whole_components(table, 256), 4).collect()
    rows = [(r.vec_id, np.floor(256 * np.array(r.embedding)).astype(int))
            for r in table.where("vec_id < 900").collect()]
    fit = np.unique([x for _, x in rows], axis=0)
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    assert len(got) == 4 * len(rows) and {r.n for r in got} == {n}
    exact = dict(rows)
    signs = {}
    for r in sorted(got, key=lambda r: r.vec_id):
        x, c = exact[r.vec_id], r.component - 1
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
        want = (x - sums / n) @ directions[:, c] / np.sqrt(values[c])
        assert abs(r.whitened - want * signs.setdefault(c, np.sign(r.whitened * want))) < 1e-9
        assert r.explained == pytest.approx(values[c] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_too_few_vectors(spark):
    table = vector_search.whole_components(vectors(spark), 256)
    assert whitening.whiten(table.limit(0), 4).count() == 0
    assert whitening.whiten(table.where("vec_id = 3"), 4).count() == 0
    assert {r.component for r in whitening.whiten(table.where("vec_id in (1, 2)"), 4).collect()} == {1}


def test_deviation_beyond_64_bits(spark):
    table = spark.createDataFrame([(1, [10 ** 10, 0]), (2, [0, 5])], "vec_id long, vector array<long>")
    assert {r.deviation for r in whitening.whiten(table, 2).collect()} == {None}
