"""Context-tree weighting: how probable a text is under the corpus's own model.

Each byte is eight binary decisions. A decision's context is the bits decided
so far and the last 0 to DEPTH bytes. Every context keeps a Krichevsky-Trofimov
estimate from the training texts, and the contexts of all depths are mixed by
how well each explained the training texts (the weighting of a context tree).

Counts follow the corpus, so they stay distributed: blocks of documents send
their distinct byte strings to the part that owns the two latest context
bytes, a part weights its subtree, and log-probabilities return to the block.
The driver holds only the contexts of depth 0 and 1: at most 256 x 255 rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.llm.blocks import (
    MOST_PARTS,
    chunks,
    in_blocks,
    pack,
    pack_keys,
    pack_strings,
    slices,
    stored,
    unpack,
    unpack_keys,
    unpack_strings,
)
from rinkflow.llm.text import WordHashes, hash_words, mix, words_of
from rinkflow.session import configure

DEPTH = 6
#: Stands before each text and ends it; UTF-8 never holds this byte.
EDGE = b"\xff"
STRINGS, WORDS = 0, 1
PACKS, UNPACKS = (pack_strings, pack_keys), (unpack_strings, unpack_keys)
HALF = np.log(0.5)
#: Counts as a word that ends each text.
END_WORD = np.uint64(0)

ASKED_SCHEMA = "block long, kind int, part long, keys binary"
TOP_SCHEMA = "latest int, node int, zeros double, ones double, weighted double, tokens long, words long"
ANSWER_SCHEMA = "block long, kind int, part long, answer binary"
SCORED_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def is_held_out(doc_id: int | None, folds: int) -> bool:
    """Whether a document is kept out of training; a NULL doc_id counts as an empty text."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % folds == 0


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural log of the gamma function for x > 0, by Stirling's series from x + 7."""
    y = x + 7
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4)) + np.log((x + 5) * (x + 6))
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that the Krichevsky-Trofimov estimator gives such a sequence."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def byte_strings(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with its DEPTH predecessors as one number, and how many each text has.

    The latest context byte is the highest, the byte itself the lowest, so
    sorted numbers keep a context's subtree together. A text is its words
    with single spaces, then the end.
    """
    joined = [b" ".join(words) for words in texts]
    data = np.frombuffer(b"".join(EDGE * DEPTH + t + EDGE for t in joined), np.uint8).astype(np.uint64)
    counts = np.fromiter(map(len, joined), np.int64, len(joined)) + 1
    n = len(data) - DEPTH
    keys = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        keys |= data[DEPTH - back : DEPTH - back + n] << np.uint64(8 * (DEPTH + 1 - back))
    own = np.ones(len(data), bool)
    starts = np.cumsum(counts + DEPTH) - counts - DEPTH
    for i in range(DEPTH):
        own[starts + i] = False
    return keys[own[DEPTH:]], counts


def text_words(texts: list[list[bytes]], known: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and how many each text has."""
    flat = [np.append(hash_words(words, known), END_WORD) for words in texts]
    return np.concatenate(flat), np.fromiter(map(len, flat), np.int64, len(flat))


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the counts of each."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.array([], np.int64)
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def tally(keys: np.ndarray, trains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs where ``trains`` is true."""
    (counted, counts), others = np.unique(keys[trains], return_counts=True), np.unique(keys[~trains])
    return merged(np.append(counted, others), np.append(counts, np.zeros(len(others), np.int64)))


def by_part(kind: int, keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts sorted keys by the part that owns them, and the part of each in that order."""
    owner = keys >> np.uint64(8 * (DEPTH - 1)) if kind == STRINGS else keys
    # Numbers of 16 bits, which MOST_PARTS allows, are sorted in one pass.
    part = (mix(owner) % np.uint64(parts)).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    return order, part[order].astype(np.int64)


def block_keys(texts: pa.ChunkedArray, trains: np.ndarray, parts: int) -> dict[int, tuple[np.ndarray, ...]]:
    """For byte strings and words: a block's distinct keys by part, their training counts, and the parts."""
    found, known = {STRINGS: [], WORDS: []}, WordHashes()
    for first, some in chunks(texts):
        words = [words_of(t) for t in some]
        for kind, (keys, sizes) in ((STRINGS, byte_strings(words)), (WORDS, text_words(words, known))):
            found[kind].append(tally(keys, np.repeat(trains[first : first + len(some)], sizes)))
    sorted_ = {}
    for kind, lists in found.items():
        keys, counts = merged(np.concatenate([k for k, _ in lists]), np.concatenate([c for _, c in lists]))
        order, part = by_part(kind, keys, parts)
        sorted_[kind] = keys[order], counts[order], part
    return sorted_


def spread(kind: int, coded: list[pa.DictionaryArray], answers: np.ndarray, parts: int) -> Iterator[np.ndarray]:
    """The answer to each key of each array, from those to a block's distinct keys in the order of ``block_keys``."""
    keys = np.concatenate([c.dictionary.to_numpy() for c in coded])
    order = np.argsort(keys)
    keys = keys[order]
    first = np.append(True, keys[1:] != keys[:-1])
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(first) - 1
    values = np.empty_like(answers)
    values[by_part(kind, keys[first], parts)[0]] = answers
    start = 0
    for c in coded:
        yield values[place[start : start + len(c.dictionary)]][c.indices.to_numpy()]
        start += len(c.dictionary)


class Subtree:
    """The context tree from depth 2 on, over distinct byte strings grouped by their two latest bytes."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, self.counts, self.byte = keys, counts.astype(float), keys & np.uint64(255)
        self.latest = (keys >> np.uint64(8 * DEPTH)).astype(np.int64)
        self.orders = {}
        for depth in range(DEPTH, 1, -1):
            events = (keys >> np.uint64(8 * (DEPTH + 1 - depth))) << np.uint64(8) | self.byte
            self.orders[depth] = (order := np.argsort(events, kind="stable")), events[order]

    def nodes(self, level: int) -> np.ndarray:
        """The decision that each key takes at a level: a leading 1, then the bits before it."""
        return (1 << level) | (self.byte >> np.uint64(8 - level)).astype(np.int64)

    def bit(self, level: int):
        """One of the eight decisions.

        Returns (latest byte, node, zeros, ones, weighted) of its depth-2
        contexts, then for each key the bit it takes there, the probability of that bit below
        depth 1, and whether training has seen the depth-2 node.
        """
        taken = (self.byte >> np.uint64(7 - level)) & np.uint64(1) == 1
        below, steps = None, []
        for depth in range(DEPTH, 1, -1):
            order, events = self.orders[depth]
            prefix = events >> np.uint64(8 - level)
            starts = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1]))
            group = np.empty(len(order), np.int64)
            group[order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(order))))
            all_, ones = (np.add.reduceat(x[order], starts) for x in (self.counts, self.counts * taken))
            own = log_kt(all_ - ones, ones)
            if below is None:
                weighted, share = own, np.ones(len(own))
            else:
                child_first, child_weighted = below
                split = HALF + np.bincount(group[child_first], weights=child_weighted, minlength=len(starts))
                weighted = np.logaddexp(HALF + own, split)
                share = np.exp(HALF + own - weighted)
            below = order[starts], weighted
            hits = np.where(taken, ones[group], (all_ - ones)[group])
            steps.append(((hits + 0.5) / (all_[group] + 1), share[group], all_[group] > 0))
        chance, _, seen = steps[0]
        for own_chance, share, own_seen in steps[1:]:
            chance = np.where(seen, share * own_chance + (1 - share) * chance, own_chance)
            seen = own_seen
        latest, node = self.latest[below[0]], self.nodes(level)[below[0]]
        return (latest, node, all_ - ones, ones, weighted), taken, chance, seen


class Top:
    """Estimates and weights of the contexts of depth 0 and 1, from summed depth-2 rows."""

    def __init__(self, latest, node, zeros, ones, weighted):
        z, o, w = (np.zeros((256, 256)) for _ in range(3))
        z[latest, node], o[latest, node], w[latest, node] = zeros, ones, weighted
        own = log_kt(z, o)
        sums = np.logaddexp(HALF + own, HALF + w)
        self.share1, self.zeros1, self.ones1 = np.exp(HALF + own - sums), z, o
        self.zeros0, self.ones0 = z.sum(0), o.sum(0)
        own0 = log_kt(self.zeros0, self.ones0)
        self.share0 = np.exp(HALF + own0 - np.logaddexp(HALF + own0, HALF + sums.sum(0)))

    def chance(self, latest: np.ndarray, node: np.ndarray, taken: np.ndarray, below: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Probability of the taken bits at these nodes, mixed over all depths."""
        z, o = self.zeros1[latest, node], self.ones1[latest, node]
        own = (np.where(taken, o, z) + 0.5) / (z + o + 1)
        share = self.share1[latest, node]
        chance, seen = np.where(seen, share * own + (1 - share) * below, own), z + o > 0
        z, o = self.zeros0[node], self.ones0[node]
        own = (np.where(taken, o, z) + 0.5) / (z + o + 1)
        share = self.share0[node]
        return np.where(seen, share * own + (1 - share) * chance, own)


def log10_chances(keys: np.ndarray, counts: np.ndarray, top: Top) -> np.ndarray:
    """Log10 probability of each byte string's last byte after the others."""
    tree, total = Subtree(keys, counts), np.zeros(len(keys))
    for level in range(8):
        _, taken, below, seen = tree.bit(level)
        total += np.log10(top.chance(tree.latest, tree.nodes(level), taken, below, seen))
    return total


def _gathered(kind: int, table: pa.Table) -> tuple[list, np.ndarray, np.ndarray]:
    """A part's lists as sent, and their distinct keys with summed counts."""
    lists = [UNPACKS[kind](x) for x in table["keys"].to_pylist()]
    return lists, *merged(np.concatenate([k for k, _ in lists]), np.concatenate([c for _, c in lists]))


def _summed(key: tuple, table: pa.Table) -> pa.Table:
    _, keys, counts = _gathered(key[0].as_py(), table)
    if key[0].as_py() == WORDS:
        rows = [(-1, -1, 0.0, 0.0, 0.0, int(counts.sum()), int((counts > 0).sum()))]
    else:
        tree, rows = Subtree(keys, counts), []
        for level in range(8):
            nodes = tree.bit(level)[0]
            rows += [(*x, 0, 0) for x in zip(*(v.tolist() for v in nodes), strict=True)]
    names = ["latest", "node", "zeros", "ones", "weighted", "tokens", "words"]
    types = [pa.int32(), pa.int32(), pa.float64(), pa.float64(), pa.float64(), pa.int64(), pa.int64()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def score(docs: DataFrame, folds: int = 10) -> DataFrame:
    """Log10 probability of every whole text, learned from nine tenths of them.

    Documents whose crc32(doc_id as text) is divisible by ``folds`` are held
    out of all counts. A text is its words (A-Z lower-cased, cut at ASCII
    white space) and an end. Returns one row per input row: doc_id, held_out,
    n_tokens (words and the end), n_known (those that training texts hold),
    train_tokens, base_score (log10 probability under smoothed word counts)
    and score (under the context tree). NULL and empty texts are just an end.
    Repeated rows are scored, and counted, as often as they occur; other
    columns are not read. An empty table gives no rows.
    """
    configure(docs.sparkSession)
    blocks, n = in_blocks(docs)
    parts = min(4 * n, MOST_PARTS)  # there are no more pairs of latest bytes

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        trains = np.array([not is_held_out(d, folds) for d in table["doc_id"].to_pylist()])
        rows = [
            (key[0].as_py(), kind, p, PACKS[kind](keys[a:b], counts[a:b]))
            for kind, (keys, counts, part) in block_keys(table["text"], trains, parts).items() for p, a, b in slices(part)
        ]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["block", "kind", "part", "keys"])

    asked = stored(blocks.groupBy("block").applyInArrow(ask, ASKED_SCHEMA), "context-tree")
    summed = asked.groupBy("kind", "part").applyInArrow(_summed, TOP_SCHEMA)
    columns = [F.sum(c).alias(c) for c in ("zeros", "ones", "weighted", "tokens", "words")]
    sums = stored(summed.groupBy("latest", "node").agg(*columns), "context-tree-top").toPandas()
    tokens, words = (int(sums[c].sum()) for c in ("tokens", "words"))
    nodes = sums[sums.node >= 0]
    top = Top(*(nodes[c].to_numpy() for c in ("latest", "node", "zeros", "ones", "weighted")))

    def answer(key: tuple, table: pa.Table) -> pa.Table:
        lists, keys, counts = _gathered(key[0].as_py(), table)
        values = counts if key[0].as_py() == WORDS else log10_chances(keys, counts, top).astype(np.float32)
        packed = [pack(values[np.searchsorted(keys, own)]) for own, _ in lists]
        return table.drop_columns("keys").append_column("answer", pa.array(packed, pa.binary()))

    def score_block(table: pa.Table, answers: pa.Table) -> pa.Table:
        values: dict = {STRINGS: [], WORDS: []}
        for kind, _, packed in sorted(zip(*(answers[c].to_pylist() for c in ("kind", "part", "answer")), strict=True)):
            values[kind].append(unpack(packed)[0].to_numpy())
        coded, sizes, known = {STRINGS: [], WORDS: []}, {STRINGS: [], WORDS: []}, WordHashes()
        for _, texts in chunks(table["text"]):
            split = [words_of(t) for t in texts]
            for kind, (keys, counts) in ((STRINGS, byte_strings(split)), (WORDS, text_words(split, known))):
                coded[kind].append(pa.array(keys).dictionary_encode())
                sizes[kind].append(counts)
        chances, seen_counts = (spread(kind, coded[kind], np.concatenate(values[kind]), parts) for kind in (STRINGS, WORDS))
        out = []
        for chance, length, seen, n in zip(chances, sizes[STRINGS], seen_counts, sizes[WORDS], strict=True):
            scores = np.add.reduceat(chance.astype(float), np.cumsum(length) - length)
            starts = np.cumsum(n) - n
            base = np.add.reduceat(np.log10((seen + 0.1) / (tokens + 0.1 * (words + 1))), starts)
            out.append((n, np.add.reduceat((seen > 0).astype(np.int64), starts), base, scores))
        n_tokens, n_known, base, scores = (np.concatenate(c) for c in zip(*out, strict=True))
        ids = table["doc_id"]
        held = pa.array([is_held_out(d, folds) for d in ids.to_pylist()])
        columns = [ids, held, n_tokens, n_known, np.full(len(ids), tokens), base, scores]
        return pa.table(columns, names=[c.split()[0] for c in SCORED_SCHEMA.split(", ")])

    return blocks.groupBy("block").cogroup(
        asked.groupBy("kind", "part").applyInArrow(answer, ANSWER_SCHEMA).groupBy("block")
    ).applyInArrow(score_block, SCORED_SCHEMA)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a context tree and under word counts."""
    return score(spark.read.parquet(f"{data_dir}/documents.parquet"))
