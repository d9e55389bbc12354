"""Documents dealt into blocks, and questions that blocks put to the corpus.

Several text operators need a fact about every word or byte window of every
document, such as its count in the whole corpus. Sending each occurrence
through a shuffle would move many times the input. Instead, documents are
dealt into blocks of bounded size. Each block lists its *distinct* keys once,
the lists meet the other blocks' lists in parts split by key, and one packed
answer per list returns to the block, where the documents are waiting.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.session import scratch_path

#: Text bytes a block holds on average; one task handles a few blocks in turn.
BLOCK_BYTES = 8_000_000
#: Most parts that a block's keys are split over.
MOST_PARTS = 65_536
#: Makes Spark delete a query's shuffle files as soon as it ends.
DROPS_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Rows (doc_id, text as UTF-8 bytes, block) and the number of blocks.

    A NULL text counts as empty. The block follows from the row's values
    alone, so a task that runs again makes the same blocks.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))
    return docs.select("doc_id", text.alias("text"), block.alias("block")), blocks


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, computed once and read back from shared storage.

    The shuffle files behind them go at once: nothing reads them again.
    """
    spark = df.sparkSession
    path, before = scratch_path(spark, name), spark.conf.get(DROPS_SHUFFLES, "false")
    spark.conf.set(DROPS_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(DROPS_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def chunks(texts: pa.ChunkedArray, most: int = 1_500_000):
    """Runs of consecutive texts of about ``most`` bytes: (first row, texts)."""
    start, size, run = 0, 0, []
    for i, value in enumerate(texts):
        text = value.as_py()
        run.append(text)
        size += len(text)
        if size >= most:
            yield start, run
            start, size, run = i + 1, 0, []
    if run:
        yield start, run


def pack(*arrays) -> bytes:
    """Arrays of one length (NumPy or Arrow) as compressed Arrow IPC bytes."""
    batch = pa.record_batch([pa.array(a) for a in arrays], names=[str(i) for i in range(len(arrays))])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> list[pa.Array]:
    """The arrays that ``pack`` was given, as Arrow arrays."""
    return pa.ipc.open_stream(data).read_next_batch().columns


def pack_runs(lengths: np.ndarray, values: np.ndarray) -> bytes:
    """Runs of unsigned numbers laid end to end, and their lengths, each in as few bytes as the greatest one needs."""
    columns = [a.astype(np.min_scalar_type(int(a.max(initial=0)))) for a in (lengths, values)]
    head = b"".join(len(c).to_bytes(7, "little") + bytes([c.itemsize]) for c in columns)
    return head + pa.compress(b"".join(c.tobytes() for c in columns), "zstd", asbytes=True)


def unpack_runs(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each run begins, with the end of the last one, and the values."""
    (n, width), (m, size) = ((int.from_bytes(data[i : i + 7], "little"), data[i + 7]) for i in (0, 8))
    plain = pa.decompress(data[16:], n * width + m * size, "zstd", asbytes=True)
    lengths, values = np.frombuffer(plain, f"<u{width}", n), np.frombuffer(plain, f"<u{size}", m, n * width)
    return np.append(0, np.cumsum(lengths, dtype=np.int64)), values


def pack_keys(keys: np.ndarray, *others: np.ndarray) -> bytes:
    """Sorted unsigned keys as their steps, which compress well, and arrays beside them."""
    return pack(np.diff(keys, prepend=np.uint64(0)), *others)


def unpack_keys(data: bytes) -> list[np.ndarray]:
    steps, *others = (a.to_numpy() for a in unpack(data))
    return [np.cumsum(steps, dtype=np.uint64), *others]


def pack_strings(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """One or more sorted byte strings, held as numbers, and counts below 2**32: all first bytes, then all second ones, and so on.

    Neighbours share their high bytes, and the low ones are plain text, so
    this takes less room than steps do.
    """
    planes = [np.ascontiguousarray(a.view(np.uint8).reshape(-1, a.itemsize).T).ravel() for a in (keys, counts.astype(np.uint32))]
    data = np.concatenate(planes).tobytes()
    return len(keys).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack_strings(data: bytes) -> list[np.ndarray]:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 12 * n, "zstd", asbytes=True), np.uint8)
    keys, counts = (np.ascontiguousarray(p.reshape(-1, n).T).ravel() for p in (planes[: 8 * n], planes[8 * n :]))
    return [keys.view(np.uint64), counts.view(np.uint32).astype(np.int64)]


def slices(part: np.ndarray):
    """(part, start, end) of each run of equal values."""
    if len(part):
        starts = np.flatnonzero(np.diff(part, prepend=part[0] - 1 if part[0] else part[0] + 1))
        yield from zip(part[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(part)], strict=True)
