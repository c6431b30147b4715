"""Whitening and near-duplicate vectors against numpy, odd rows included."""

import numpy as np
import pytest

from rentscope.llm import cover_tree, spectrum, vector_dedup, whitening

VECTORS = "vec_id long, embedding array<double>, n int, ball int, row string"
NAN, INFINITE = float("nan"), float("inf")


def frame(spark, rows):
    """A table of vectors with further columns whose names clash with the operators' own."""
    return spark.createDataFrame([(*r, 1, 2, "x") for r in rows], VECTORS)


def clustered(seed: int, groups: list[int], width: int = 12, spread: float = 0.05) -> np.ndarray:
    random = np.random.default_rng(seed)
    return np.vstack([random.normal(size=width) + spread * random.normal(size=(n, width)) for n in groups])


@pytest.mark.parametrize(
    "matrix",
    [
        np.zeros((4, 4)),
        np.array([[2.0]]),
        np.diag([5, 5, 5, 3, 3, 1, 0, 0.0]),
        np.diag([1e6, 2, 2, 2, 1e-9]),
        np.cov(clustered(1, [40, 3, 9]).T),
        np.array([[0, 1, 0], [1, 0, 0], [0, 0, -1.0]]),
    ],
)
def test_eigenpairs_equal_those_of_numpy(matrix):
    values, vectors = spectrum.leading_eigenpairs(matrix, 8)
    scale = np.abs(matrix).max() + 1e-300
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:8], rtol=0, atol=1e-13 * scale)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, rtol=0, atol=1e-12 * scale)


def test_counts_number_the_eigenvalues():
    matrix = np.diag([4.0, 3, 3, 1])
    shape = spectrum.tridiagonal(matrix)
    assert [spectrum.count_above(*shape, x) for x in (5, 3.5, 2, 0)] == [0, 1, 3, 4]


def test_whitening_equals_plain_numpy(spark):
    vectors = clustered(2, [150, 50, 100], spread=0.3)
    odd = [(900, None), (901, [NAN] * 12), (902, [None] * 12), (903, [INFINITE] * 12)]
    rows = whitening.whiten(frame(spark, [*enumerate(vectors.tolist()), *odd]), 3).collect()
    assert len(rows) == 3 * len(vectors)

    x = np.floor(vectors * 1024).astype(int) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for r in rows:
        at = r["component"]
        assert abs(r["whitened"]) == pytest.approx(abs(centred[r["vec_id"]] @ axes[:, -at]) / values[-at] ** 0.5, abs=1e-9)
        assert r["explained"] == pytest.approx(values[-at] / values.sum())
        assert r["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r["vec_id"]], x.sum(axis=0)))
        assert r["n"] == n and r["identity_error"] < 1e-9


def test_vectors_that_do_not_differ_have_no_components(spark):
    for rows in ([], [(1, None)], [(1, []), (2, [])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(frame(spark, rows)).collect() == []


def linked(vectors: np.ndarray, cosine: float) -> np.ndarray:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= cosine
    np.fill_diagonal(close, False)
    return close


def test_cover_trees_find_all_links():
    unit = clustered(3, [300, 1, 40, 200, 1, 1], spread=0.1)
    unit = np.vstack([unit, unit[:30]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    order, tree = cover_tree.build(unit)
    assert sorted(order) == list(range(len(unit)))
    for a, b, centre, radius in zip(tree.start, tree.end, tree.centre, tree.radius):
        assert cover_tree.distances(tree.points[a:b], tree.points[centre]).max() <= radius + cover_tree.SLACK
    close = linked(tree.points, 0.97)
    counts, _ = cover_tree.links(tree, None, 0.97)
    assert (counts == close.sum(axis=1)).all()
    half = len(unit) // 2
    first, second = cover_tree.build(unit[:half])[1], cover_tree.build(unit[half:])[1]
    counts, _ = cover_tree.links(first, second, 0.97)
    close = first.points @ second.points.T >= 0.97
    assert (counts == np.concatenate([close.sum(axis=1), close.sum(axis=0)])).all()


def smallest_reachable(close: np.ndarray) -> list[int]:
    least = list(range(len(close)))
    for start in range(len(close)):
        waiting = [start] if least[start] == start else []
        while waiting:
            for other in np.flatnonzero(close[waiting.pop()]):
                if least[other] > start:
                    least[other] = start
                    waiting.append(other)
    return least


@pytest.mark.parametrize("page_numbers", [1 << 18, 1200])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, page_numbers):
    monkeypatch.setattr(vector_dedup, "PAGE_NUMBERS", page_numbers)  # the smaller one makes several pages a ball
    vectors = np.vstack([clustered(4, [400, 1, 1, 150, 20], spread=0.12), clustered(5, [1] * 300)])
    np.random.default_rng(6).shuffle(vectors)
    found = vector_dedup.near_duplicates(frame(spark, enumerate(vectors.tolist())), 0.95).collect()
    close = linked(vectors, 0.95)
    least = smallest_reachable(close)
    assert sorted(tuple(r) for r in found) == [(i, close[i].sum(), least[i], least[i] == i) for i in range(len(vectors))]


def test_odd_vectors(spark):
    assert vector_dedup.near_duplicates(frame(spark, [])).collect() == []
    unusable = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [NAN, 1.0]), (5, [None, 1.0]), (6, [INFINITE, 1.0])]
    alone = [(i, 0, i, True) for i, _ in unusable]
    assert sorted(tuple(r) for r in vector_dedup.near_duplicates(frame(spark, unusable)).collect()) == alone
    # A longer and a repeated copy, one of tiny size, and a shorter vector that gets a zero.
    rows = [*unusable, (10, [1.0, 2.0]), (11, [2.0, 4.0]), (11, [2.0, 4.0]), (12, [1e-200, 2e-200]), (13, [1.0]), (14, [3.0, 0.0])]
    found = vector_dedup.near_duplicates(frame(spark, [*rows, (None, [1.0, 2.0])])).where("vec_id is not null").collect()
    assert sorted(tuple(r) for r in found) == [
        *alone, (10, 3, 10, True), (11, 3, 10, False), (11, 3, 10, False), (12, 3, 10, False), (13, 1, 13, True), (14, 1, 13, False)
    ]
