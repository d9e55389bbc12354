"""Near-duplicate embeddings of one label, by tiles compared along their principal axes.

Equal vectors are joined first. The distinct ones of each label are sorted by
their leading coordinate and cut into tiles. Two tiles are compared unless their
leading coordinates keep all their vectors apart. A comparison adds up the
leading coordinates first. What the others can add is at most the product of the
lengths that remain; pairs that can't reach the threshold any more are given up.

Each comparison returns a row for each linked vector: how many it is linked
with, and the least vector that its links reach. So a group of copies gives as
many rows as it has members, not as many as it has pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.llm.blocks import stored
from rinkflow.llm.near_dedup import components
from rinkflow.llm.vectors import matrix, usable
from rinkflow.session import configure

#: Cosine of linked vectors.
SIMILAR = 0.93
#: Most vectors, and most components, in a tile.
TILE_ROWS, TILE_VALUES = 4_000, 256_000
#: Leading coordinates whose ranges may keep two tiles apart.
BOX = 8
#: Rows of a tile compared with another one at once.
STRIPE = 500
#: Allows for rounding in bounds; cosines this close to the threshold are computed once more from the vectors as given.
SLACK = 1e-9

TILE_SCHEMA = "label long, dims int, tile long, low array<double>, high array<double>, ids binary, copies binary, vectors binary"
LINK_SCHEMA = "id long, root long, links long"


def length(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x * x))


def leading_axes(vectors: DataFrame) -> np.ndarray:
    """Orthogonal axes, as columns, by how much of the vectors' squared length lies along them.

    Fitted on all vectors of the most common length; results don't depend on it.
    """
    dims = vectors.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if dims is None or dims.dims < 2:
        return np.eye(1)
    unit = F.transform("vector", lambda x: x / length(F.col("vector")))
    # With each vector's opposite their mean is zero, so variance is squared length.
    both = vectors.where(F.size("vector") == dims.dims).select(unit.alias("unit")).select(F.explode(F.array("unit", F.transform("unit", lambda x: -x))).alias("unit"))
    fitted = PCA(k=dims.dims, inputCol="point", outputCol="turned").fit(both.select(array_to_vector("unit").alias("point")))
    return np.linalg.qr(fitted.pc.toArray())[0]


def turned(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Vectors at length 1, along ``axes`` if these have their length."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit @ axes if len(axes) == unit.shape[1] else unit


def similar(one: np.ndarray, other: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of two sets of turned vectors whose cosine may reach SIMILAR, stripe by stripe, with that cosine."""
    dims = one.shape[1]
    ends = [e for e in (8, 16, 32, 64, 128, 256, 512) if e < dims] + [dims]
    left = [[np.sqrt(np.maximum(0, 1 - (x[:, :e] ** 2).sum(1))) for e in ends] for x in (one, other)]
    for start in range(0, len(one), STRIPE):
        rows, columns = np.arange(start, min(start + STRIPE, len(one))), np.arange(len(other))
        total, begin = np.zeros((len(rows), len(columns))), 0
        for step, end in enumerate(ends):
            total += one[rows, begin:end] @ other[columns, begin:end].T
            able = total + left[0][step][rows, None] * left[1][step][columns] >= SIMILAR - SLACK
            some_rows, some_columns = able.any(1), able.any(0)
            if end == dims:
                able = total >= SIMILAR - SLACK
                row, column = np.nonzero(able)
                yield rows[row], columns[column], total[row, column]
            elif not some_rows.any():
                break
            else:
                rows, columns, total = rows[some_rows], columns[some_columns], total[np.ix_(some_rows, some_columns)]
            begin = end


def join_classes(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the classes of linked items; every item's root is the least item of its class."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def _tiles(batches: Iterator[pa.RecordBatch], axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sorted vectors cut into tiles of one label and length, with the ranges of their leading coordinates."""
    names = [f.split()[0] for f in TILE_SCHEMA.split(", ")]

    def tile(rows: pa.Table) -> pa.RecordBatch:
        data, ids = matrix(rows["vector"], np.float64), rows["id"].to_numpy()
        box = turned(data, axes)[:, :BOX]
        values = [rows["label"][0].as_py(), data.shape[1], int(ids.min()), box.min(0).tolist(), box.max(0).tolist(),
                  ids.tobytes(), rows["copies"].to_numpy().tobytes(), data.tobytes()]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64()), *[pa.binary()] * 3]
        return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        kind = np.stack([held["label"].to_numpy(), held["dims"].to_numpy()])
        starts = [0, *(np.flatnonzero((kind[:, 1:] != kind[:, :-1]).any(0)) + 1).tolist()]
        for begin, end in zip(starts, [*starts[1:], None], strict=True):
            size = min(TILE_ROWS, max(1, TILE_VALUES // held["dims"][begin].as_py()))
            # The last run may go on in the next batch.
            while end is None and len(held) - begin > size or end is not None and begin < end:
                stop = min(begin + size, end or len(held))
                yield tile(held.slice(begin, stop - begin))
                begin = stop
        held = held.slice(begin)
    if held is not None:
        yield tile(held)


def _compare(table: pa.Table, axes: np.ndarray) -> pa.Table:
    """Links within one tile, or between two: for each linked vector, the copies it is linked with and the least id of its class."""
    tiles = []
    for row in table.to_pylist():
        ids, copies = (np.frombuffer(row[c], np.int64) for c in ("ids", "copies"))
        tiles.append((ids, copies, np.frombuffer(row["vectors"]).reshape(len(ids), -1)))
    one, other = tiles[0], tiles[-1]
    shift = len(one[0]) if len(tiles) == 2 else 0
    ids, copies = (np.concatenate([t[i] for t in tiles]) for i in (0, 1))
    root, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    for a, b, cosine in similar(turned(one[2], axes), turned(other[2], axes)):
        close = np.flatnonzero(np.abs(cosine - SIMILAR) <= SLACK)
        x, y = one[2][a[close]], other[2][b[close]]
        cosine[close] = (x * y).sum(1) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1))
        linked = (cosine >= SIMILAR) & (a != b + shift)
        a, b = a[linked], b[linked] + shift
        links += np.bincount(a, copies[b], len(ids)).astype(np.int64)
        if shift:
            links += np.bincount(b, copies[a], len(ids)).astype(np.int64)
        join_classes(root, a, b)
    some = np.flatnonzero(links)
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, root, ids)
    return pa.table({"id": ids[some], "root": least[root[some]], "links": links[some]})


def _links(tiles: DataFrame, axes: np.ndarray) -> DataFrame:
    """(id, root, links) of the linked vectors in each pair of tiles whose vectors may be near enough."""
    boxes = tiles.select("label", "dims", "tile", "low", "high")
    a, b = boxes.alias("a"), boxes.alias("b")
    over = lambda high, low: F.transform(F.arrays_zip(F.col(high).alias("h"), F.col(low).alias("l")), lambda x: F.greatest(x.l - x.h, F.lit(0.0)))
    squares = lambda gaps: F.aggregate(gaps, F.lit(0.0), lambda s, x: s + x * x)
    # Vectors of length 1 with this cosine are so far apart.
    near = squares(over("a.high", "b.low")) + squares(over("b.high", "a.low")) <= 2 * (1 - SIMILAR) + SLACK
    same = (F.col("a.label") == F.col("b.label")) & (F.col("a.dims") == F.col("b.dims"))
    pairs = a.join(b, same & (F.col("a.tile") <= F.col("b.tile")) & near).select(F.col("a.tile").alias("one"), F.col("b.tile").alias("other"))
    asked = pairs.select("one", "other", F.explode(F.array_distinct(F.array("one", "other"))).alias("tile"))
    sent = asked.join(tiles.select("tile", "ids", "copies", "vectors"), "tile")
    return sent.groupBy("one", "other").applyInArrow(lambda t: _compare(t, axes), LINK_SCHEMA)


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """Classes of vectors of one label whose cosine, in double precision, is SIMILAR or more.

    ``vectors`` has vec_id, label and vector. Returns one row per input row:
    vec_id, n_links (other vectors linked directly), component_id (the least
    vec_id that links reach, its own included) and kept (whether that is its
    own). Rows without a vec_id or label, and vectors that are NULL, empty, all
    zeros or hold a NULL or non-finite component are linked with nothing; only
    vectors of one length are compared. Each repeated row counts as a vector of
    its own. An empty table gives no rows; other columns are not read.
    """
    configure(vectors.sparkSession)
    # Adding zero turns -0.0 into 0.0.
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.transform("vector", lambda x: x.cast("double") + 0.0).alias("vector"))
    good = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0), F.lit(False))
    used = rows.where(good)
    distinct = used.groupBy("label", "vector").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
    distinct = stored(distinct.select("*", F.size("vector").alias("dims"), F.monotonically_increasing_id().alias("id")), "distinct-vectors")

    axes = leading_axes(distinct)
    first = F.array(*map(F.lit, axes[:, 0].tolist()))
    along = F.aggregate(F.zip_with("vector", first, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x) / length(F.col("vector"))
    order = ["label", "dims", "lead", "id"]
    ordered = distinct.withColumn("lead", F.when(F.col("dims") == len(axes), along).otherwise(0.0)).repartitionByRange(*order).sortWithinPartitions(*order)
    tiles = stored(ordered.select("label", "dims", "id", "copies", "vector").mapInArrow(lambda b: _tiles(b, axes), TILE_SCHEMA), "tiles")

    links = stored(_links(tiles, axes), "vector-links")
    roots = components(links.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    placed = distinct.join(roots, "id", "left").join(counts, "id", "left").withColumn("root", F.coalesce("root", "id"))
    classes = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    facts = placed.join(classes, "root").select("label", "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = used.join(facts, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    rest = rows.where(~good).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.union(rest).withColumn("kept", F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)))


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet").withColumnRenamed("embedding", "vector"))
