"""Removes every passage of THRESHOLD bytes that the corpus holds twice.

This sorts the suffixes of all texts as a depth-limited radix sort does: by
one digit after the other, most significant first, only as deep as THRESHOLD
bytes, leaving a group once it holds a single suffix. A digit is the hash of a
long piece of the window, so two passes settle all of it:

1. The first digit is the window's anchor: of its ANCHOR-byte pieces, the one
   with the least hash. Neighbouring windows mostly share an anchor, so a run
   of windows is one row. Windows whose anchor occurs once are unique. Runs
   that occur elsewhere with all their bytes are repeated as a whole.
2. Windows of the remaining runs, at the edges of repeated passages, are
   compared by the hash of all their bytes. Equal groups are the repeated
   windows.

Hashes have 64 bits. Keys are pre-counted in each block of documents, so a
passage that a third of all documents share weighs no more than a rare one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.llm.blocks import MOST_PARTS, chunks, in_blocks, pack_keys, slices, unpack_keys
from rinkflow.llm.text import mix
from rinkflow.session import configure

THRESHOLD = 400
#: Length of the piece that the first pass sorts by.
ANCHOR = 200
ANCHORS, RUNS, WINDOWS = 0, 1, 2
#: What the first pass says of a run: it is the only one, others hold it, or others do and this block sends its windows.
ALONE, REPEATED, SENDS = 0, 1, 2
BASE = 0x9E3779B97F4A7C15
LOW = np.uint64(2**32 - 1)

ASKED_SCHEMA = "block long, kind int, part long, keys binary"
RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"

_powers: dict[str, np.ndarray] = {}


def _bases(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse modulo 2^64 to the powers 0 to n - 1."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


class Windows:
    """Hashes of the pieces of some texts laid end to end, and the runs of their windows."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        n = len(self.data)
        up, self.down = _bases(n + 1)
        self.sums = np.append(np.uint64(0), np.cumsum((self.data + np.uint64(1)) * up[:n]))
        self.first = self.last = self.anchor = np.array([], np.int64)
        if n < THRESHOLD:
            return
        least = mix(self.pieces(np.arange(n - ANCHOR + 1), ANCHOR)) & ~LOW
        least |= np.arange(len(least), dtype=np.uint64)
        width, span = 1, THRESHOLD - ANCHOR + 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            least = np.minimum(least[: width - span], least[span - width :])
        anchor = (least & LOW).astype(np.int64)
        starts = np.append(0, self.ends[:-1])
        whole = np.zeros(n + 1, np.int64)
        long = self.ends - starts >= THRESHOLD
        np.add.at(whole, starts[long], 1)
        np.add.at(whole, self.ends[long] - THRESHOLD + 1, -1)
        at = np.flatnonzero(np.cumsum(whole[: len(anchor)]) > 0)
        new = np.append(True, (anchor[at[1:]] != anchor[at[:-1]]) | (at[1:] != at[:-1] + 1)) if len(at) else np.array([], bool)
        self.first = at[new]
        self.last = at[np.append(new[1:], True)] if len(at) else self.first
        self.anchor = anchor[self.first]

    def pieces(self, at: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """A hash of ``length`` bytes from each place, the same wherever they stand."""
        return (self.sums[at + length] - self.sums[at]) * self.down[at]

    def run_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """The key of each run's anchor, and of all bytes of its windows with the anchor's place in them."""
        size = self.last - self.first + THRESHOLD
        place = (size * 2 * THRESHOLD + self.anchor - self.first).astype(np.uint64)
        return mix(self.pieces(self.anchor, ANCHOR), 1), mix(mix(self.pieces(self.first, size), 2) + place, 3)

    def starts(self, runs: np.ndarray) -> np.ndarray:
        """Where the windows of the chosen runs start."""
        first, sizes = self.first[runs], self.last[runs] - self.first[runs] + 1
        return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())

    def window_keys(self, at: np.ndarray) -> np.ndarray:
        return mix(self.pieces(at, THRESHOLD), 4)


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorting order, where each distinct key starts in it, and the distinct keys."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.array([], np.int64)
    return order, starts, keys[starts]


def _rows(block: int, parts: int, lists: list[tuple]) -> pa.Table:
    """Rows for the parts that own the keys, from (kind, distinct keys, values...)."""
    rows = []
    for kind, keys, *values in lists:
        part = (keys % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((keys, part))
        for p, a, b in slices(part[order]):
            rows.append((block, kind, p, pack_keys(keys[order[a:b]], *(v[order[a:b]] for v in values))))
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    types = [pa.int64(), pa.int32(), pa.int64(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["block", "kind", "part", "keys"])


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, starts, found = _grouped(keys)
    return found, np.diff(np.append(starts, len(keys)))


def _answer(key: tuple, table: pa.Table) -> pa.Table:
    """For each block's keys: whether an anchor has several runs; what to do with a run; whether a window is repeated."""
    kind = key[0].as_py()
    lists = [unpack_keys(x) for x in table["keys"].to_pylist()]
    blocks = np.repeat(table["block"].to_numpy(), [len(k) for k, *_ in lists])
    keys, *values = (np.concatenate(c) for c in zip(*lists, strict=True))
    order, starts, found = _grouped(keys)
    ends = [len(k) for k, *_ in lists]
    group = np.empty(len(keys), np.int64)
    group[order] = np.repeat(np.arange(len(found)), np.diff(np.append(starts, len(keys))))
    if kind == ANCHORS:
        least, most = np.minimum.reduceat(values[0][order], starts), np.maximum.reduceat(values[0][order] + values[1][order], starts)
        said = (least != most)[group].astype(np.uint8)
    else:
        said = (np.add.reduceat(values[0][order], starts) > 1)[group].astype(np.uint8)
        if kind == RUNS:
            said[(said == REPEATED) & (np.minimum.reduceat(blocks[order], starts)[group] == blocks)] = SENDS
    packed = [pack_keys(k, s) for (k, *_), s in zip(lists, np.split(said, np.cumsum(ends)[:-1]), strict=True)]
    return table.set_column(table.column_names.index("keys"), "keys", pa.array(packed, pa.binary()))


def _read(answers: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The answers of each kind: sorted keys and what was said of them."""
    held: dict = {k: [] for k in (ANCHORS, RUNS, WINDOWS)}
    for kind, packed in zip(answers["kind"].to_pylist(), answers["keys"].to_pylist(), strict=True):
        held[kind].append(unpack_keys(packed))
    joined = {}
    for kind, lists in held.items():
        keys = np.concatenate([k for k, _ in lists]) if lists else np.array([], np.uint64)
        said = np.concatenate([s for _, s in lists]) if lists else np.array([], np.uint8)
        order = np.argsort(keys)
        joined[kind] = keys[order], said[order]
    return joined


def _said(keys: np.ndarray, answer: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    return answer[1][np.searchsorted(answer[0], keys)] if len(keys) else np.array([], np.uint8)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cuts each byte that a THRESHOLD-byte string found elsewhere too covers.

    Texts are UTF-8 bytes; matches stay within a document, and every copy is
    judged on the input, the first one included. Returns one row per input
    row: doc_id, n_bytes, spans (the maximal removed runs as byte offsets) and
    kept (the remaining bytes, which can break a character). NULL counts as
    empty; texts under THRESHOLD bytes stay whole. Repeated rows are repeats of
    one another; other columns are not read. An empty table gives no rows.
    """
    configure(docs.sparkSession)
    blocks, n = in_blocks(docs)
    parts = min(n, MOST_PARTS)

    def ask_runs(key: tuple, table: pa.Table) -> pa.Table:
        found = [Windows(texts).run_keys() for _, texts in chunks(table["text"])]
        anchors, runs = (np.concatenate(c) for c in zip(*found, strict=True))
        order, starts, distinct = _grouped(anchors)
        least, most = (f.reduceat(runs[order], starts) if len(starts) else runs for f in (np.minimum, np.maximum))
        return _rows(key[0].as_py(), parts, [(ANCHORS, distinct, least, most - least), (RUNS, *_counted(runs))])

    def ask_windows(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        said, found = _read(answers), []
        for _, texts in chunks(table["text"]):
            windows = Windows(texts)
            anchors, runs = windows.run_keys()
            state = _said(runs, said[RUNS])
            state[state == SENDS] = np.where(np.isin(np.arange(len(runs)), np.unique(runs, return_index=True)[1]), SENDS, REPEATED)[state == SENDS]
            open_ = np.flatnonzero((_said(anchors, said[ANCHORS]) == 1) & (state != REPEATED))
            found.append(windows.window_keys(windows.starts(open_)))
        return _rows(key[0].as_py(), parts, [(WINDOWS, *_counted(np.concatenate(found)))])

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        said, sizes, spans, kept = _read(answers), [], [], []
        for _, texts in chunks(table["text"]):
            windows = Windows(texts)
            anchors, runs = windows.run_keys()
            state = _said(runs, said[RUNS])
            asked = windows.starts(np.flatnonzero((_said(anchors, said[ANCHORS]) == 1) & (state == ALONE)))
            repeated = asked[_said(windows.window_keys(asked), said[WINDOWS]) == 1]
            whole = state != ALONE
            depth = np.zeros(len(windows.data) + 1, np.int32)
            np.add.at(depth, np.append(windows.first[whole], repeated), 1)
            np.add.at(depth, np.append(windows.last[whole], repeated) + THRESHOLD, -1)
            gone = np.cumsum(depth[:-1]) > 0
            for text, end in zip(texts, windows.ends.tolist(), strict=True):
                own = gone[end - len(text) : end]
                edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
                sizes.append(len(text))
                spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
                kept.append(windows.data[end - len(text) : end][~own].tobytes() if edges else text)
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"doc_id": table["doc_id"], "n_bytes": pa.array(sizes, pa.int64()), "spans": pa.array(spans, span), "kept": pa.array(kept, pa.binary())})

    by_block = blocks.groupBy("block")
    runs = by_block.applyInArrow(ask_runs, ASKED_SCHEMA).groupBy("kind", "part").applyInArrow(_answer, ASKED_SCHEMA)
    windows = by_block.cogroup(runs.groupBy("block")).applyInArrow(ask_windows, ASKED_SCHEMA)
    answers = runs.union(windows.groupBy("kind", "part").applyInArrow(_answer, ASKED_SCHEMA))
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(cut, RESULT_SCHEMA)


def repeat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and the SHA-256 of what is left without repeated passages."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
