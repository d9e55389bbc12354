"""Shared steps of the vector searches: clean rows, one row per distinct vector, packed blocks, ranks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_SCHEMA = "dims int, part long, ids binary, vectors binary"


def usable(vector: Column) -> Column:
    """Whether a vector has components, and none of them is NULL or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """(vector, ids) with the k + 1 least ids of each distinct vector.

    As ties go to smaller ids, no other copy can be among the k nearest of any
    query. Copies are cut down before they are shuffled.
    """
    order = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return rows.withColumn("copy", order).where(F.col("copy") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))


def matrix(vectors: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """Vectors of one length as rows."""
    flat = (vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors).flatten()
    return flat.to_numpy(zero_copy_only=False).astype(kind).reshape(len(vectors), -1)


def query_blocks(queries: DataFrame, kind: type, rows: int = 1_000) -> DataFrame:
    """Queries (vec_id, vector, group) packed into blocks of about ``rows``: (dims, part = group, ids, vectors)."""
    def pack_queries(key: tuple, table: pa.Table) -> pa.Table:
        data = matrix(table["vector"], kind)
        ids = table["vec_id"].to_numpy().astype(np.int64)
        return pa.table({
            "dims": pa.array([data.shape[1]], pa.int32()), "part": pa.array([key[1].as_py()], pa.int64()),
            "ids": pa.array([ids.tobytes()], pa.binary()), "vectors": pa.array([data.tobytes()], pa.binary()),
        })

    count = max(1, queries.count() // rows)
    keyed = queries.withColumn("dims", F.size("vector")).withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(count)))
    return keyed.groupBy("dims", "group", "slice").applyInArrow(pack_queries, BLOCK_SCHEMA)


def ranked(found: DataFrame, k: int, best: Column) -> DataFrame:
    """The k best of each query's rows (query_id, vec_id, score), ranked from 1, ties to smaller ids."""
    order = Window.partitionBy("query_id").orderBy(best, "vec_id")
    ranks = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranks.select("query_id", "rank", "vec_id", "score")
