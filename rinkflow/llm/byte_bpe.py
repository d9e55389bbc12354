"""Byte-level BPE over a corpus, encoding each distinct word once.

Text is cut into pre-tokens (a word with the space before it, a number, a run
of signs, white space). A corpus repeats them endlessly, so documents are
dealt into blocks, each block sends its distinct pre-tokens to the part that
owns them, a part encodes each distinct pre-token once, and the ids join back
to the block, where they are put together by position. Decoding joins the ids
with the table of token bytes.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.llm.blocks import MOST_PARTS, chunks, in_blocks, pack_runs, slices, unpack_runs
from rinkflow.session import configure

#: Text bytes a block holds on average. The larger, the fewer words are sent more than once.
BLOCK_BYTES = 16_000_000
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LETTER, NUMBER, SPACE, SIGN = 1, 2, 3, 0
WORDS_SCHEMA = "block long, part long, words binary"
IDS_SCHEMA = "block long, part long, ids binary"
ENCODED_SCHEMA = "doc_id long, ids binary, n_tokens long"

_state: dict = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def character_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or SIGN of every code point."""
    if "classes" not in _state:
        every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "\0" for c in range(0x110000))
        classes = np.zeros(0x110000, np.uint8)
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
            for run in regex.finditer(pattern, every):
                classes[run.start() : run.end()] = kind
        _state["classes"] = classes
    return _state["classes"]


def word_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where PATTERN's matches begin in texts laid end to end.

    ``points`` are the texts' code points and ``text_starts`` the offsets of
    the texts that aren't empty. Matches cover every character, so the starts
    tell all. The rules, read off the pattern: a run of one class is a match;
    of white space before other characters, the last character stands alone,
    and joins what follows if it is a plain space; an apostrophe that begins a
    match takes s, t, m, d, re, ve or ll with it.
    """
    n = len(points)
    kind = character_classes()[points]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first[n] = True
    begins = first.copy()
    begins[1:n] |= kind[1:] != kind[:-1]
    space = kind == SPACE
    before_other = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:n])
    begins[before_other] = True
    begins[before_other[points[before_other] == 32] + 1] = False
    quote = np.flatnonzero((points == 39) & begins[:n])
    quote = quote[(quote + 1 < n)]
    quote = quote[~first[quote + 1] & (kind[quote + 1] == LETTER)]
    one = points[quote + 1]
    two = np.where((quote + 2 < n) & ~first[np.minimum(quote + 2, n)], points[np.minimum(quote + 2, n - 1)], 0)
    short = quote[np.isin(one, [ord(c) for c in "stmd"])]
    pair = (two == ord("e")) & ((one == ord("r")) | (one == ord("v"))) | (two == ord("l")) & (one == ord("l"))
    long = quote[pair]
    begins[short + 1] = False
    begins[short + 2] = True
    begins[long + 1] = False
    begins[long + 3] = True
    return np.flatnonzero(begins[:n])


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All pre-tokens of some texts in order, and how many each text has."""
    clean = [t.decode("utf-8", "replace") for t in texts]
    joined = "".join(clean)
    data = np.frombuffer(joined.encode(), np.uint8)
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, clean), np.int64, len(clean))
    ends = np.cumsum(lengths)
    if not len(points):
        return pa.array([], pa.binary()), np.zeros(len(texts), np.int64)
    starts = word_starts(points, (ends - lengths)[lengths > 0])
    at = np.flatnonzero((data & 0xC0) != 0x80)[starts]
    offsets = np.append(at, len(data)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return words, np.searchsorted(starts, ends) - np.searchsorted(starts, ends - lengths)


def _distinct(words: list[pa.Array], parts: int) -> tuple[pa.Array, np.ndarray]:
    """Distinct words ordered by part, then bytes, and the part of each."""
    found = pc.unique(pa.chunked_array(words, pa.binary()))
    found = found.take(pc.sort_indices(found))
    part = np.fromiter(map(zlib.crc32, found.to_pylist()), np.int64, len(found)) % parts
    order = np.argsort(part, kind="stable")
    return found.take(pa.array(order)), part[order]


def _pack_words(words: pa.Array) -> bytes:
    return pack_runs(pc.binary_length(words).to_numpy(), np.frombuffer(b"".join(words.to_pylist()), np.uint8))


def _id_lists(packed: bytes) -> pa.Array:
    bounds, ids = unpack_runs(packed)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.uint32()))


def _encoder(ranks: dict[bytes, int]):
    if "encoder" not in _state:
        import tiktoken

        _state["encoder"] = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _state["encoder"]


def encode(docs: DataFrame, ranks_path: str, decoded: bool = False) -> DataFrame:
    """Token ids of every whole text; with ``decoded``, also the bytes that they decode to, as from ``decode``.

    Returns one row per input row: doc_id, ids (little-endian unsigned 32-bit
    integers laid end to end) and n_tokens. A NULL or empty text has no ids.
    Repeated rows and repeated or NULL doc_ids each keep their own row; other
    columns are not read. Special tokens in a text are ordinary text.
    """
    spark = configure(docs.sparkSession)
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))  # a vocabulary file, under 1 MB
    docs, blocks = in_blocks(docs, BLOCK_BYTES)
    parts = min(blocks, MOST_PARTS)

    def list_words(key: tuple, table: pa.Table) -> pa.Table:
        seen = [pc.unique(split_words(texts)[0]) for _, texts in chunks(table["text"])]
        words, part = _distinct(seen, parts)
        runs = list(slices(part))
        return pa.table({
            "block": pa.array([key[0].as_py()] * len(runs), pa.int64()),
            "part": pa.array([p for p, _, _ in runs], pa.int64()),
            "words": pa.array([_pack_words(words[a:b]) for _, a, b in runs], pa.binary()),
        })

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        known: dict[bytes, list[int]] = {}
        last = None
        for batch in batches:
            answers = []
            for part, packed in zip(batch["part"].to_pylist(), batch["words"], strict=True):
                if part != last:
                    last, known = part, {}
                bounds, letters = unpack_runs(packed.as_py())
                text, bounds = letters.tobytes(), bounds.tolist()
                ids = []
                for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                    word = text[begin:end]
                    if word not in known:
                        known[word] = encoder.encode_ordinary(word.decode())
                    ids.append(known[word])
                answers.append(pack_runs(np.array([len(i) for i in ids]), np.array(list(chain.from_iterable(ids)), np.uint32)))
            yield pa.record_batch([batch["block"], batch["part"], pa.array(answers, pa.binary())], ["block", "part", "ids"])

    def put_together(table: pa.Table, answers: pa.Table) -> pa.Table:
        ids = {p: _id_lists(a) for p, a in zip(answers["part"].to_pylist(), answers["ids"].to_pylist(), strict=True)}
        # One run of texts at a time: only places in its list of distinct words are kept.
        coded = [(words.dictionary_encode(), counts) for words, counts in (split_words(texts) for _, texts in chunks(table["text"]))]
        words, _ = _distinct([c.dictionary for c, _ in coded], parts)
        of_word = pa.concat_arrays([ids[p] for p in sorted(ids)]) if ids else pa.array([], pa.list_(pa.uint32()))
        texts, decodes, sizes = [], [], []
        for codes, counts in coded:
            own = of_word.take(pc.index_in(codes.dictionary, value_set=words)).take(codes.indices)
            flat, ends = own.flatten().to_numpy(), np.append(0, own.offsets.to_numpy()[1:] - own.offsets[0].as_py())
            bounds = ends[np.append(0, np.cumsum(counts))]
            data = flat.astype("<u4").tobytes()
            some = [data[4 * a : 4 * b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            texts.append(pa.array(some, pa.binary()))
            sizes.append(pa.array(np.diff(bounds), pa.int64()))
            if decoded:
                # Here rather than in a step of its own, which would take a second process for each task.
                decodes.append(pa.array([decoded_text(t, ranks.value) for t in some], pa.binary()))
        columns = {"doc_id": table["doc_id"], "ids": pa.chunked_array(texts, pa.binary()), "n_tokens": pa.chunked_array(sizes, pa.int64())}
        if decoded:
            columns["decoded"] = pa.chunked_array(decodes, pa.binary())
        return pa.table(columns)

    words = docs.groupBy("block").applyInArrow(list_words, WORDS_SCHEMA)
    ids = words.repartition("part").sortWithinPartitions("part").mapInArrow(encode_words, IDS_SCHEMA)
    return docs.groupBy("block").cogroup(ids.groupBy("block")).applyInArrow(put_together, ENCODED_SCHEMA + ", decoded binary" * decoded)


def decoded_text(ids: bytes, ranks: dict[bytes, int]) -> bytes:
    """Bytes of the tokens whose ids are laid end to end."""
    if "bytes" not in _state:
        table = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        _state["bytes"] = pa.array(table, pa.large_binary())
    tokens = _state["bytes"].take(pa.array(np.frombuffer(ids, "<u4")))
    return tokens.buffers()[2].to_pybytes()[: pc.sum(pc.binary_length(tokens)).as_py() or 0] if len(tokens) else b""


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The encoded rows with ``decoded``: the bytes of each row's ids, joined from the token table."""
    spark = configure(encoded.sparkSession)
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    text_of = F.pandas_udf(lambda ids: ids.map(lambda x: decoded_text(x, ranks.value)), "binary")
    return encoded.withColumn("decoded", text_of("ids"))


def round_trip_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document: their number, the SHA-256 of the ids and of the bytes they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode(docs, path, decoded=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
