"""Whitening and short codes of embeddings against plain numpy."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tablewright.llm.vector_codes import encode, nearest
from tablewright.llm.whitening import eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n string"
NAN = float("nan")


@pytest.fixture(scope="module")
def made_vectors():
    """Made-up vectors with copies, repeated ids and unusable ones."""
    random = np.random.default_rng(4)
    rows = [(i, (random.normal(0, 0.2, 32) * np.linspace(0.2, 2, 32)).astype(np.float32).tolist(), int(i % 3) or None, "x")
            for i in range(300)]
    rows += [(1000 + i, rows[5][1], 1, "x") for i in range(150)] + [rows[7], rows[7]]
    bad = [None, [], [0.5] * 31 + [None], [0.5] * 31 + [NAN], [0.5] * 31 + [float("inf")], [1.0, 2.0]]
    return rows + [(2000 + i, v, 1, "x") for i, v in enumerate(bad)]


def usable(rows) -> tuple[list, np.ndarray]:
    kept = [r for r in rows if r[0] < 2000]
    return kept, np.floor(256 * np.array([r[1] for r in kept], np.float64)).astype(np.int64)


def test_whitened_components(spark, made_vectors):
    kept, x = usable(made_vectors)
    fitted = np.unique(x, axis=0)
    n, total = len(fitted), fitted.sum(axis=0)
    value, vector = np.linalg.eigh(np.cov(fitted.T, bias=True))
    value, vector = value[::-1], vector[:, ::-1]
    want = (x - total / n) @ vector[:, :4] / np.sqrt(value[:4])
    got = whiten(spark.createDataFrame(made_vectors, SCHEMA)).toPandas()
    assert len(got) == 4 * len(kept) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-10
    spread = ((n * x - total) ** 2).sum(axis=1)
    assert sorted(got["deviation"]) == sorted(np.repeat(spread, 4))
    for c in range(4):
        mine = got[got["component"] == c + 1].set_index("vec_id")["whitened"]
        sign = np.sign(mine[0] * want[0, c])
        assert np.allclose(sorted(sign * mine), sorted(want[:, c]), atol=1e-9)
        assert np.allclose(got["explained"][got["component"] == c + 1], value[c] / value.sum(), rtol=1e-10)


def test_few_vectors_have_components_without_variance(spark):
    two = spark.createDataFrame([(1, [0.5, 1.0, 0.0]), (2, [0.25, 0.0, 0.0]), (3, [0.25, 0.0, 0.0])], "vec_id long, embedding array<double>")
    got = whiten(two).orderBy("vec_id", "component").collect()
    assert [abs(r.whitened) if r.whitened is not None else None for r in got] == pytest.approx([1, None, None] * 3)
    assert whiten(two.where("vec_id > 2")).where("whitened is not null").count() == 0
    assert whiten(two.where("vec_id > 3")).count() == 0


@pytest.mark.parametrize("value", [np.linspace(1, 9, 24), np.r_[np.full(4, 5.0), 5 + 1e-9 * np.arange(4), np.linspace(0, 4, 16)],
                                   np.r_[9, 9 - 1e-13, np.zeros(22)], np.ones(24)])
def test_eigenvectors_of_clustered_eigenvalues(value):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(24, 24)))[0].astype(np.longdouble)
    a = (turn * value) @ turn.T
    a = (a + a.T) / 2
    found, x = eigenvectors(a)
    assert np.allclose(found, np.sort(value)[::-1], atol=1e-13)
    assert np.abs(a @ x - x * found).max() < 1e-14
    assert np.abs(x.T @ x - np.eye(24)).max() < 1e-14


@pytest.mark.parametrize(("count", "entries", "leaf"), [(1, 1, 16), (5, 3, 2), (700, 64, 16), (300, 7, 8)])
def test_tree_search_equals_brute_force(count, entries, leaf):
    random = np.random.default_rng(count)
    points = random.integers(-9, 9, (3, count, 4))  # so coarse that distances tie and entries repeat
    books = [p[random.integers(0, count, entries)] for p in points]
    codes, numbers, sums = nearest(points, books, leaf)
    want = ((points[:, :, None] - np.stack(books)[:, None]) ** 2).sum(-1).argmin(2)
    assert (codes == want).all()
    for p in range(3):
        assert (numbers[p] == np.bincount(want[p], minlength=entries)).all()
        assert (sums[p] == [points[p][want[p] == k].sum(axis=0) for k in range(entries)]).all()


def test_codes(spark, made_vectors):
    kept, x = usable(made_vectors)
    order = sorted(range(len(kept)), key=lambda i: kept[i][0])
    parts = x.reshape(len(x), 16, -1).transpose(1, 0, 2)
    books = parts[:, order[:64]].copy()

    def assign() -> np.ndarray:
        return ((parts[:, :, None] - books[:, None]) ** 2).sum(-1).argmin(2)

    for _ in range(2):
        codes = assign()
        for p in range(16):
            for k in set(codes[p]):
                mine = parts[p][codes[p] == k]
                books[p, k] = mine.sum(axis=0) // len(mine)
    codes = assign()
    error = ((parts - np.take_along_axis(books, codes[:, :, None], 1)) ** 2).sum(axis=(0, 2))
    per_label = {label: sum(e for e, r in zip(error, kept) if r[2] == label) for label in (None, 1, 2)}
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    want = sorted((r[0], "".join(f"{c:02x}" for c in codes[:, i]), error[i], per_label[r[2]], digest) for i, r in enumerate(kept))
    table = spark.createDataFrame(made_vectors, SCHEMA)
    assert sorted(map(tuple, encode(table.repartition(5)).collect())) == want
    assert encode(table.where("vec_id >= 2000 and vec_id < 2005")).count() == 0
