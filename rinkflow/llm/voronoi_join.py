"""Exact top-k search by inner product, as a Voronoi join.

Queries and data are grouped by their nearest pivot. A group of queries is
summed up by its largest length, its best product with each pivot, and a score
that each of its queries reaches k + 1 times among the pivots themselves. Data
whose product can't reach that score, judged by its distance from its own
pivot, isn't sent to the group. What is sent is compared there in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.llm.vectors import distinct_vectors, matrix, query_blocks, ranked, usable
from rinkflow.session import configure

#: Queries for each pivot, and the range of pivots; all pivots together stay under a few MB.
PIVOT_QUERIES = 64
FEWEST_PIVOTS, MOST_PIVOTS = 16, 512

SUMMARY_SCHEMA = "pivot long, length double, reached double, products array<double>"
SENT_SCHEMA = "dims int, part long, copies array<array<long>>, data binary"
FOUND_SCHEMA = "query_id long, vec_id long, score long"


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of integer rows, exactly: by floating point only where no sum can be rounded."""
    if not a.size or not b.size or float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def nearest_pivot(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return ((pivots.astype(float) ** 2).sum(1) - 2.0 * points.astype(float) @ pivots.T.astype(float)).argmin(1)


def rows_as_lists(table: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column of lists."""
    ends = np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(table.ravel()))


def narrowed(points: np.ndarray) -> np.ndarray:
    """The same integers in the narrowest signed type that holds them all."""
    low, high = int(points.min(initial=0)), int(points.max(initial=0))
    return points.astype(next(t for t in (np.int8, np.int16, np.int32, np.int64) if np.iinfo(t).min <= low and high <= np.iinfo(t).max))


def parcels(sent: np.ndarray, groups: np.ndarray, points: np.ndarray, ids: pa.Array) -> Iterator[pa.RecordBatch]:
    """The vectors marked in each group's row of ``sent``, one group at a time.

    A vector can go to hundreds of groups. So that a task holds the copies for
    one of them only, each group's vectors are a batch of their own.
    """
    points = narrowed(points)
    for group, marks in zip(groups.tolist(), sent, strict=True):
        rows = np.flatnonzero(marks)
        if len(rows):
            copies = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), ids.take(pa.array(rows)))
            yield pa.record_batch(
                [pa.array([points.shape[1]], pa.int32()), pa.array([group], pa.int64()), copies, pa.array([points[rows].tobytes()], pa.binary())],
                ["dims", "part", "copies", "data"],
            )


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k highest inner products of each query with integer vectors.

    Both tables have vec_id and vector (array<long>, products within 64 bits).
    Rows with a NULL or empty vector or a NULL component take no part; only
    vectors of the queries' length are compared. Returns query_id, rank (from
    1), vec_id and score, ties to smaller ids, without the query's own id;
    repeated rows count once. No queries give no rows.
    """
    configure(vectors.sparkSession)
    good = usable(F.col("vector")) & F.col("vec_id").isNotNull()
    queries, data = queries.where(good).distinct(), distinct_vectors(vectors.where(good).distinct(), k)
    lengths = [r[0] for r in queries.select(F.size("vector")).distinct().collect()]
    results = [_of_length(data.where(F.size("vector") == d), queries.where(F.size("vector") == d), k) for d in lengths]
    if not results:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = results[0]
    for other in results[1:]:
        found = found.union(other)
    return ranked(found, k, F.desc("score"))


def _of_length(data: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    wanted = max(k + 1, FEWEST_PIVOTS, min(MOST_PIVOTS, queries.count() // PIVOT_QUERIES))
    drawn = data.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(wanted).collect()
    pivots = np.array([r.vector for r in drawn], np.int64).reshape(len(drawn), -1)
    if not len(pivots):
        return data.sparkSession.createDataFrame([], FOUND_SCHEMA)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = matrix(batch["vector"], np.int64)
                scores = products(points, pivots)
                # With fewer than k + 1 pivots nothing is left out.
                reached = np.sort(scores, 1)[:, -k - 1].astype(float) if len(pivots) > k else np.full(len(points), -np.inf)
                yield pa.record_batch(
                    [pa.array(nearest_pivot(points, pivots)), pa.array(np.sqrt((points.astype(float) ** 2).sum(1))), pa.array(reached), rows_as_lists(scores.astype(float))],
                    [c.split()[0] for c in SUMMARY_SCHEMA.split(", ")],
                )

    best = [F.max(F.col("products")[i]).alias(f"p{i}") for i in range(len(pivots))]
    groups = (
        queries.select("vector").mapInArrow(summarise, SUMMARY_SCHEMA).groupBy("pivot")
        .agg(F.max("length").alias("length"), F.min("reached").alias("reached"), *best).toPandas()
    )
    group, length, reached = (groups[c].to_numpy() for c in ("pivot", "length", "reached"))
    most = groups[[f"p{i}" for i in range(len(pivots))]].to_numpy()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = matrix(batch["vector"], np.int64)
            own = nearest_pivot(points, pivots)
            radius = np.sqrt(((points - pivots[own]).astype(float) ** 2).sum(1))
            bound = most[:, own] + length[:, None] * radius[None, :]
            sent = bound * (1 + 1e-9 * np.sign(bound)) + 1 >= reached[:, None]
            yield from parcels(sent, group, points, batch["ids"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = np.frombuffer(row["ids"], np.int64)
                points = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)
                width = len(row["data"]) // (len(row["copies"]) * row["dims"])
                rows = np.frombuffer(row["data"], f"i{width}").reshape(-1, row["dims"]).astype(np.int64)
                scores = products(points, rows)
                first = np.array([c[0] for c in row["copies"]], np.int64)
                found = []
                for query, score in zip(ids.tolist(), scores, strict=True):
                    for near in np.lexsort((first, -score))[: k + 1].tolist():
                        found += [(query, copy, int(score[near])) for copy in row["copies"][near] if copy != query]
                columns = list(zip(*found, strict=True)) or [[]] * 3
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("group", pa.array(nearest_pivot(matrix(batch["vector"], np.int64), pivots), pa.int64()))

    blocks = query_blocks(queries.select("vec_id", "vector").mapInArrow(grouped, "vec_id long, vector array<long>, group long"), np.int64)
    return data.mapInArrow(send, SENT_SCHEMA).join(blocks, ["dims", "part"]).mapInArrow(solve, FOUND_SCHEMA)


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 highest inner products of each hundredth embedding, with components in 1024ths."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = rows.where(usable(F.col("embedding"))).select("vec_id", whole.alias("vector"))
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))
