"""Vector searches against brute force, with copies, odd vectors and ties."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from rinkflow.llm import neighbour_graph, voronoi_join

ODD = [(9001, None), (9002, []), (9003, [0.0] * 8), (9004, [float("nan")] * 8), (9005, [None] * 8), (9006, [1.0] * 3), (None, [1.0] * 8)]


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(3)
    data = np.round(random.normal(size=(20, 8))[random.integers(0, 20, 900)] + 0.4 * random.normal(size=(900, 8)), 2)
    data[::3] = data[0]  # copies make up a third
    return data


def test_graph_search_finds_the_nearest(spark, vectors):
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + ODD, "vec_id long, vector array<double>")
    found: dict = {}
    for r in neighbour_graph.nearest(table, table.where("vec_id % 50 = 0"), 5).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = 0
    for q in range(0, 900, 50):
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        far[q] = np.inf
        best = np.lexsort((np.arange(900), far))[:5]
        hits += len({v for _, v, _ in found[q]} & set(best.tolist()))
        assert all(score == pytest.approx(far[v], abs=1e-12) for _, v, score in found[q])
    assert hits >= 0.9 * 5 * 18


def test_equally_near_vectors_are_taken_by_id(spark):
    around = [(i + 1, (np.eye(40)[i * 17 % 40] * 3).tolist()) for i in range(40)]
    table = spark.createDataFrame([(0, [1.0] * 40), *around], "vec_id long, vector array<double>")
    found = neighbour_graph.nearest(table, table.where("vec_id = 0"), 10).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1, 11))


def test_several_shards_keep_their_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "SHARD_ROWS", 300)
    data = np.random.default_rng(8).normal(size=(2_000, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, vector array<double>")
    found: dict = {}
    for r in neighbour_graph.nearest(table, table.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q in range(0, 2_000, 50):
        far = ((data - data[q]) ** 2).sum(1)
        far[q] = np.inf
        hits += len(found[q] & set(np.argsort(far)[:10].tolist()))
    assert hits >= 0.95 * 400


def test_large_shards_keep_their_recall(spark):
    data = np.random.default_rng(8).normal(size=(12_000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data[:, :2])], "vec_id long, vector array<double>")
    assert neighbour_graph.build_index(table, 10)[1] == 1
    queries = data[::100]
    found = neighbour_graph.beam_search(data, neighbour_graph.build_graph(data), queries, neighbour_graph.BEAM)[:, :10]
    best = np.argsort(((data[None] - queries[:, None]) ** 2).sum(2), 1)[:, :10]
    assert sum(len(set(f) & set(b)) for f, b in zip(found.tolist(), best.tolist(), strict=True)) >= 0.95 * best.size


def test_products_are_exact(spark, vectors):
    whole = (vectors * 100).astype(int)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(whole)] + [(9001, None), (9002, [])], "vec_id long, vector array<long>")
    rows = voronoi_join.top_products(table, table.where("vec_id % 50 = 0"), 5).collect()
    expected = set()
    for q in range(0, 900, 50):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(900), -score)) if i != q][:5]
        expected |= {(q, rank + 1, int(i), int(score[i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in rows} == expected


def test_empty_and_tiny_tables(spark):
    schema = "vec_id long, vector array<{}>"
    for rows, count in (([], 0), ([(0, [1, 2])], 0), ([(0, [1, 2]), (1, [2, 1])], 2)):
        whole = spark.createDataFrame(rows, schema.format("long"))
        real = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows], schema.format("double"))
        assert voronoi_join.top_products(whole, whole).count() == count
        assert neighbour_graph.nearest(real, real).count() == count


def test_vectors_leave_for_one_group_at_a_time():
    points = np.random.default_rng(5).integers(-2_000, 2_000, (500, 16))
    sent, ids = np.ones((40, 500), bool), pa.array([[i] for i in range(500)], pa.list_(pa.int64()))
    sent[7], sent[8, 3:] = False, False
    batches = list(voronoi_join.parcels(sent, np.arange(40), points, ids))
    assert [b["part"].to_pylist() for b in batches] == [[g] for g in range(40) if g != 7]
    assert max(b.nbytes for b in batches) < 500 * (16 * 2 + 16)
    few = batches[7].to_pylist()[0]
    assert few["copies"] == [[0], [1], [2]] and np.array_equal(np.frombuffer(few["data"], np.int16).reshape(3, 16), points[:3])
