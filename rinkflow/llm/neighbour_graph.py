"""Approximate nearest neighbours by robust-pruned directed graphs.

Distinct vectors are dealt into shards. In each shard, a vector's nearest ones and
some random ones are proposed as its neighbours; pruning keeps the nearest one, drops
those that are closer to it than to the vector by a factor, and goes on with
the next. That leaves few edges, some of them long. A query walks each shard's graph
with a beam, and the shards' finds are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.llm.vectors import distinct_vectors, matrix, query_blocks, ranked, usable
from rinkflow.session import configure

#: A walk takes little longer in a large shard than in a small one, so fewer shards mean less work for each query.
SHARD_ROWS = 16_000
DEGREE = 32
BEAM = 128
#: Vectors from which a walk may start, and how many of its beam it follows at a time.
STARTS, STRIDE = 256, 16
RELAX = 1.2
#: Nearest and random vectors among which a vector's neighbours are chosen.
NEAR, RANDOM = 64, 16
BATCH = 256

SHARD_SCHEMA = "dims int, shard long, copies array<array<long>>, data binary, graph binary"
FOUND_SCHEMA = "query_id long, vec_id long, score double"


def squared(data: np.ndarray, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distance from each row of points to its own row of ids; -1 is infinitely far."""
    gap = data[ids] - points[:, None, :]
    return np.where(ids >= 0, np.einsum("ijk,ijk->ij", gap, gap), np.inf)


def beam_search(data: np.ndarray, graph: np.ndarray, queries: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` nearest ids that greedy searches for all queries reach, nearest first; -1 where there are fewer.

    Searches start from the nearest of STARTS vectors spread over the shard, so
    that clusters without edges between them are all in reach.
    """
    starts = np.unique(np.linspace(0, len(data) - 1, STARTS).astype(int))
    return np.concatenate([_walk(data, graph, queries[at : at + BATCH], width, starts) for at in range(0, len(queries), BATCH)])


def _walk(data: np.ndarray, graph: np.ndarray, queries: np.ndarray, width: int, starts: np.ndarray) -> np.ndarray:
    n = len(queries)
    beam = np.full((n, max(width, len(starts))), -1)
    beam[:, : len(starts)] = starts
    far = squared(data, beam, queries)
    order = np.argsort(far, 1)[:, :width]
    beam, far = np.take_along_axis(beam, order, 1), np.take_along_axis(far, order, 1)
    done = beam < 0
    # The place at which a vector was met first, from 1.
    met = np.zeros((n, len(data)), np.int16)
    met[:, starts] = -1
    while True:
        rows = np.flatnonzero(~done.all(1))
        if not len(rows):
            return beam
        place = np.argsort(done[rows], 1, kind="stable")[:, :STRIDE]
        near = graph[beam[rows[:, None], place]]
        near[done[rows[:, None], place]] = -1
        done[rows[:, None], place] = True
        near = near.reshape(len(rows), -1)
        row, column = np.nonzero((near >= 0) & (met[rows[:, None], near] == 0))
        ids = near[row, column]
        met[rows[row], ids] = column + 1
        first = met[rows[row], ids] == column + 1
        row, ids = row[first], ids[first]
        gap = data[ids] - queries[rows[row]]
        counts = np.bincount(row, minlength=len(rows))
        column = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        found, gaps = np.full((len(rows), counts.max()), -1), np.full((len(rows), counts.max()), np.inf, far.dtype)
        found[row, column], gaps[row, column] = ids, np.einsum("ij,ij->i", gap, gap)
        ids, gaps = np.concatenate([beam[rows], found], 1), np.concatenate([far[rows], gaps], 1)
        flags = np.concatenate([done[rows], found < 0], 1)
        order = np.argsort(gaps, 1, kind="stable")[:, :width]
        beam[rows], far[rows], done[rows] = (np.take_along_axis(x, order, 1) for x in (ids, gaps, flags))


def nearest_others(data: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The NEAR nearest other vectors of each point, in no order; all, if there are fewer."""
    gaps = np.einsum("ij,ij->i", data, data) - 2 * (data[points] @ data.T)
    gaps[np.arange(len(points)), points] = np.inf
    few = min(NEAR, len(data) - 1)
    return np.argpartition(gaps, few - 1, 1)[:, :few]


def prune(data: np.ndarray, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to DEGREE diverse neighbours for each point out of its row of candidates."""
    far = squared(data, np.where(candidates == points[:, None], -1, candidates), data[points])
    near = data[candidates] - data[points][:, None]
    norms = np.einsum("ijk,ijk->ij", near, near)
    between = RELAX**2 * (norms[:, :, None] + norms[:, None, :] - 2 * (near @ near.transpose(0, 2, 1)))
    kept, every = np.full((len(points), DEGREE), -1), np.arange(len(points))
    for i in range(DEGREE):
        nearest = far.argmin(1)
        some = np.isfinite(far[every, nearest])
        if not some.any():
            break
        kept[:, i] = np.where(some, candidates[every, nearest], -1)
        far[between[every, nearest] <= far] = np.inf
        far[every, nearest] = np.inf
    return kept


def build_graph(data: np.ndarray) -> np.ndarray:
    """Up to DEGREE neighbours of each vector; -1 where there are fewer."""
    n, random = len(data), np.random.default_rng(7)
    graph = np.full((n, DEGREE), -1, np.int32)
    if n == 1:
        return graph
    # Distances are summed from products, which needs small numbers around zero.
    data = data - data.mean(0)
    data = (data / (np.abs(data).max() or 1)).astype(np.float32)
    for at in range(0, n, BATCH):
        points = np.arange(at, min(at + BATCH, n))
        candidates = np.concatenate([nearest_others(data, points), random.integers(0, n, (len(points), RANDOM))], 1)
        graph[points] = prune(data, points, candidates)
    # Edges are walked both ways where there is room: a vector that is nobody's neighbour could not be found.
    source, target = np.repeat(np.arange(n), DEGREE), graph.ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.lexsort((random.random(len(target)), target))
    source, target = source[order], target[order]
    counts = np.bincount(target, minlength=n)
    column = np.arange(len(target)) - np.repeat(np.cumsum(counts) - counts, counts)
    back = np.full((n, 2 * DEGREE), -1, np.int32)
    back[target[column < 2 * DEGREE], column[column < 2 * DEGREE]] = source[column < 2 * DEGREE]
    for at in range(0, n, BATCH):
        points = np.arange(at, min(at + BATCH, n))
        graph[points] = prune(data, points, np.concatenate([graph[points], back[points]], 1))
    return graph


def build_index(vectors: DataFrame, k: int) -> tuple[DataFrame, int]:
    """Shards of (vec_id, vector) rows, each with its vectors, the ids of their copies, and a graph; and how many shards each length has at most."""
    def build(key: tuple, table: pa.Table) -> pa.Table:
        data = matrix(table["vector"], np.float64)
        graph = build_graph(data)
        return pa.table({
            "dims": pa.array([data.shape[1]], pa.int32()), "shard": pa.array([key[1].as_py()], pa.int64()),
            "copies": pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
            "data": pa.array([data.tobytes()], pa.binary()), "graph": pa.array([graph.tobytes()], pa.binary()),
        })

    distinct = distinct_vectors(vectors, k)
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    shard = F.pmod(F.xxhash64("vector"), F.lit(shards))
    return distinct.withColumn("dims", F.size("vector")).withColumn("shard", shard).groupBy("dims", "shard").applyInArrow(build, SHARD_SCHEMA), shards


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest vectors found for each query, by Euclidean distance.

    Both tables have vec_id and vector. Rows with a NULL or empty vector, one
    that is all zeros or holds a NULL or non-finite component take no part.
    Only vectors of a query's length are compared. Returns query_id, rank
    (from 1), vec_id and score (the distance in double precision), ties to
    smaller ids, without the query's own id; repeated rows count once.
    """
    configure(vectors.sparkSession)
    good = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    vectors, queries = vectors.where(good & F.col("vec_id").isNotNull()).distinct(), queries.where(good & F.col("vec_id").isNotNull()).distinct()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = np.frombuffer(row["data"]).reshape(-1, row["dims"])
                graph = np.frombuffer(row["graph"], np.int32).reshape(len(data), -1)
                ids = np.frombuffer(row["ids"], np.int64)
                points = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                beam = beam_search(data.astype(np.float32), graph, points.astype(np.float32), max(BEAM, 2 * k))
                far = np.sqrt(squared(data, beam, points))
                # Equally far vectors are cut by the least id of their copies.
                first = np.array([copies[0] for copies in row["copies"]], np.int64)
                order = np.lexsort((first[beam], far), 1)[:, : k + 1]
                found = [
                    (query, copy, score)
                    for query, near, scores in zip(ids.tolist(), np.take_along_axis(beam, order, 1).tolist(), np.take_along_axis(far, order, 1).tolist(), strict=True)
                    for at, score in zip(near, scores, strict=True) if at >= 0 for copy in row["copies"][at] if copy != query
                ]
                columns = list(zip(*found, strict=True)) or [[]] * 3
                yield pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

    blocks = query_blocks(queries.withColumn("group", F.lit(0).cast("long")), np.float64)
    index, shards = build_index(vectors, k)
    # Each block of queries goes to every shard, so the join spreads over the shards.
    asked = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    found = index.join(asked, ["dims", "shard"]).mapInArrow(search, FOUND_SCHEMA)
    return ranked(found, k, F.asc("score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings found for each hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
