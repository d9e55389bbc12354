"""Near-duplicate embeddings against all cosines of a label."""

from __future__ import annotations

import numpy as np
import pytest

from rinkflow.llm import embedding_dedup
from rinkflow.llm.embedding_dedup import near_duplicates

SCHEMA = "vec_id long, label int, vector array<double>, id string, copies string, least int"


def expected(rows: list[tuple]) -> list[tuple]:
    """Result rows by comparing every two vectors."""
    def good(r: tuple) -> bool:
        return None not in r[:3] and len(r[2]) > 0 and None not in r[2] and bool(np.isfinite(r[2]).all()) and any(r[2])

    n = len(rows)
    near = np.zeros((n, n), bool)
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if good(a) and good(b) and a[1] == b[1] and len(a[2]) == len(b[2]):
                near[i, j] = near[j, i] = np.dot(a[2], b[2]) / (np.linalg.norm(a[2]) * np.linalg.norm(b[2])) >= 0.93
    root = [r[0] for r in rows]
    while True:
        after = [min([root[i], *(root[j] for j in np.flatnonzero(near[i]))]) if near[i].any() else root[i] for i in range(n)]
        if after == root:
            break
        root = after
    return sorted(((r[0], int(near[i].sum()), root[i], root[i] == r[0]) for i, r in enumerate(rows)), key=repr)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    random = np.random.default_rng(4)
    centres = random.normal(size=(25, 20))
    found = []
    for i in range(700):
        vector = centres[i % 25] + random.normal(size=20) * random.choice([0.15, 0.3, 0.6])
        found.append((i, [1, 1, 2, None][i % 4], vector.tolist()))
    # A third are copies of one vector, once at another length.
    found += [(1_000 + i, 1, found[0][2]) for i in range(300)] + [(2_000, 1, [3 * x for x in found[0][2]]), (2_001, 2, found[0][2])]
    found += [(2_002, 1, None), (2_003, 1, []), (2_004, 1, [0.0] * 20), (2_005, 1, [float("nan")] * 20), (2_006, 1, [None] * 20), (2_007, 1, [float("inf")] * 20)]
    found += [(2_008, 1, [1.0, 0.0]), (2_009, 1, [-1.0, 0.0]), (2_010, 1, [2.0, -0.0]), (5, 1, found[5][2]), (5, 2, found[6][2]), (None, 1, found[0][2]), (2_011, 3, [5.0]), (2_012, 3, [7.0])]
    return [(*r, "x", None, 3) for r in found]


@pytest.mark.parametrize("tile_rows", [4_000, 37])
def test_classes_equal_all_cosines(spark, rows, monkeypatch, tile_rows):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(embedding_dedup, "STRIPE", 90)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id, r.kept) for r in found), key=repr) == [
        (v, n, c, k or v is None) for v, n, c, k in expected(rows)
    ]


def test_cosines_at_the_threshold_link(spark):
    # In whole numbers 93 : 100 is exact; the next vector falls just short.
    at, below = [93.0, (100**2 - 93**2) ** 0.5], [93.0 - 1e-9, (100**2 - 93**2) ** 0.5]
    rows = [(1, 1, [1.0, 0.0]), (2, 1, at), (3, 2, [1.0, 0.0]), (4, 2, below)]
    found = {r.vec_id: r.n_links for r in near_duplicates(spark.createDataFrame(rows, "vec_id long, label int, vector array<double>")).collect()}
    exact = int(np.dot([1.0, 0.0], at) / np.linalg.norm(at) >= 0.93)
    assert found == {1: exact, 2: exact, 3: 0, 4: 0}


def test_few_rows(spark):
    schema = "vec_id long, label int, vector array<float>"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    assert [tuple(r) for r in near_duplicates(spark.createDataFrame([(3, 1, [0.5, 0.5])], schema)).collect()] == [(3, 0, 3, True)]
