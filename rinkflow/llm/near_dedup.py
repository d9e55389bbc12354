"""Near-duplicate documents by fast similarity sketching.

A document is its set of five-word shingles. Its sketch throws every shingle
into one of SIZE bins, round after round, until no bin is empty; a bin keeps
the least hash of the first round that reached it. Two sketches agree in each bin
with a probability equal to the sets' similarity, however small the sets.

Documents that agree in a whole band of bins are candidates. Equal sets are
joined first. In each band's group every document is then compared with one
leader: the member that agrees with most others over all its bands, so the one
that copies were made from, if it is there. After linked documents have been
joined, what is still apart in a group is compared there too, unless shingles
that occur in no other open document already rule a link out. So a group of
copies costs one comparison for each member rather than for each two. Each
link is verified on the full sets.

A pair of 75 % similarity shares no band with a probability of 5 in a million,
and is lost to the comparison of sampled bits with less than one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.llm.blocks import chunks, stored
from rinkflow.llm.text import WordHashes, hash_words, mix, words_of
from rinkflow.session import configure

WORDS = 5
#: Similarity of linked documents, in hundredths.
SIMILAR = 75
BANDS, ROWS = 32, 4
SIZE = BANDS * ROWS
#: Of 128 one-bit samples, unlike ones at which a pair isn't verified: 6.5 deviations from a similar pair's 16.
MOST_UNLIKE = 40

SKETCH_SCHEMA = "doc_id long, text binary, n_shingles long, set long, bits_a long, bits_b long, bands array<long>"


def shingles(words: np.ndarray) -> np.ndarray:
    """The distinct hashes of each WORDS consecutive words; of fewer words, one hash of all."""
    if not len(words):
        return words
    size = min(WORDS, len(words))
    value = mix(words[: len(words) - size + 1], size)
    for i in range(1, size):
        value = mix(value + words[i : len(words) - size + 1 + i])
    return np.unique(value)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of SIZE values for each non-empty set."""
    values = np.full(len(sets) * SIZE, np.iinfo(np.uint64).max)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.array([], np.uint64)
    for turn in range(2 * SIZE):
        if not len(items):
            break
        hashed = mix(items, turn)
        bins = (hashed % np.uint64(SIZE)).astype(np.int64) if turn < SIZE else turn - SIZE
        np.minimum.at(values, owner * SIZE + bins, np.uint64(turn) << np.uint64(48) | hashed >> np.uint64(16))
        empty = (values.reshape(-1, SIZE) == np.iinfo(np.uint64).max).any(1)
        going = empty[owner]
        items, owner = items[going], owner[going]
    return values.reshape(-1, SIZE)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = WordHashes()
    for batch in batches:
        for first, texts in chunks(batch["text"]):
            sets = [shingles(hash_words(words_of(t), known)) for t in texts]
            some = [i for i, s in enumerate(sets) if len(s)]
            found = sketches([sets[i] for i in some])
            bits = np.packbits((mix(found) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
            bands = found.reshape(len(some), BANDS, ROWS)
            keys = mix(np.arange(BANDS, dtype=np.uint64))[None, :]
            for i in range(ROWS):
                keys = mix(keys + bands[:, :, i])
            # The sum and the exclusive or of mixed hashes name a set, whatever its order.
            names = [int(mix(mix(s, 5).sum(keepdims=True) + np.bitwise_xor.reduce(s))[0].view(np.int64)) for s in (sets[i] for i in some)]
            columns = [[None] * len(texts) for _ in range(4)]
            for row, i in enumerate(some):
                for column, value in zip(columns, (names[row], int(bits[row, 0]), int(bits[row, 1]), keys[row].view(np.int64)), strict=True):
                    column[i] = value
            yield pa.record_batch(
                [batch["doc_id"].slice(first, len(texts)), pa.array(texts, pa.binary()), pa.array([len(s) for s in sets], pa.int64()),
                 *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.list_(pa.int64()))],
                [c.split()[0] for c in SKETCH_SCHEMA.split(", ")],
            )


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets whose similarity reaches SIMILAR, from the words of their texts."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, last, own = WordHashes(), None, None
        for batch in batches:
            good = []
            for a, b in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist(), strict=True):
                if a != last:
                    last, own = a, shingles(hash_words(words_of(a), known))
                other = shingles(hash_words(words_of(b), known))
                shared = len(np.intersect1d(own, other, assume_unique=True))
                good.append(100 * shared >= SIMILAR * (len(own) + len(other) - shared))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(good))

    texts = texts.select("set", "text")
    with_texts = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return with_texts.mapInArrow(check, "a long, b long")


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = WordHashes()
    for batch in batches:
        names = batch["set"].to_numpy()
        for first, texts in chunks(batch["text"]):
            sets = [shingles(hash_words(words_of(t), known)) for t in texts]
            owners = np.repeat(names[first : first + len(sets)], [len(s) for s in sets])
            yield pa.record_batch([pa.array(np.concatenate(sets).view(np.int64)), pa.array(owners)], ["shingle", "set"])


def _overlaps(texts: DataFrame) -> DataFrame:
    """(set, size, common): the shingles of each set, and how many of them another set holds too."""
    owners = texts.select("set", "text").mapInArrow(_listed, "shingle long, set long").groupBy("shingle")
    # A shingle of one set alone has that set as its owner; the others count for nobody here.
    alone = owners.agg(F.count("*").alias("n"), F.min("set").alias("set")).where("n = 1").groupBy("set").agg(F.count("*").alias("alone"))
    common = F.col("n_shingles") - F.coalesce("alone", F.lit(0))
    return texts.join(alone, "set", "left").select("set", F.col("n_shingles").alias("size"), common.alias("common"))


def components(links: DataFrame) -> DataFrame:
    """(node, root): each linked node and the least node that it reaches.

    Alternates between linking larger neighbours and smaller neighbours of a
    node to its least neighbour, until only stars are left.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(lower, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(lower.select("a", F.col("root").alias("b")))
        after = stored(small.where("a != b").distinct(), "links")
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            return after.toDF("node", "root")
        edges = after


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Classes of documents that share at least 75 % of their five-word shingles.

    Words are lower-cased in A-Z and cut at ASCII white space. Returns one row
    per input row: doc_id, n_shingles, component_id (the least doc_id that
    links reach, its own included) and kept (whether that is its own). Texts
    that are NULL or have no words are linked with nothing, nor are rows without
    a doc_id; those are kept. Of repeated rows, all carry the same values.
    """
    configure(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    rows = stored(rows.mapInArrow(_sketch, SKETCH_SCHEMA), "sketches")
    sets = rows.where("set is not null and doc_id is not null").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), *(F.any_value(c).alias(c) for c in ("bits_a", "bits_b", "bands"))
    )
    members = sets.select("set", "bits_a", "bits_b", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    grouped = stored(members.join(sizes, "band"), "bands")
    central = grouped.groupBy("set").agg(F.sum("n").alias("agreeing"))
    leader = F.min(F.struct(-F.col("agreeing"), F.xxhash64("set"), "set", "bits_a", "bits_b"))
    leaders = grouped.join(central, "set").groupBy("band").agg(leader.alias("leader"))
    shared = stored(grouped.drop("n").join(leaders, "band"), "led-bands")

    def like(a: str, b: str):
        unlike = [F.bit_count(F.col(f"{a}bits_{x}").bitwiseXOR(F.col(f"{b}bits_{x}"))) for x in "ab"]
        return unlike[0] + unlike[1] <= MOST_UNLIKE

    pairs = shared.where((F.col("set") != F.col("leader.set")) & like("", "leader.")).select(F.col("leader.set").alias("a"), F.col("set").alias("b")).distinct()
    texts = stored(
        rows.select("set", "n_shingles", "text").join(shared.select("set").distinct(), "set", "left_semi").dropDuplicates(["set"]), "texts"
    )
    links = stored(_verified(pairs, texts), "first-links")
    roots = components(links)

    rooted = shared.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    led = roots.select(F.col("node").alias("led"), F.col("root").alias("led_root"))
    placed = rooted.withColumn("led", F.col("leader.set")).join(led, "led", "left").withColumn("led_root", F.coalesce("led_root", "led"))
    placed = stored(placed.select("band", "set", "bits_a", "bits_b", "root", (F.col("root") != F.col("led_root")).alias("apart")), "placed")
    undecided = placed.join(placed.where("apart").select("band").distinct(), "band", "left_semi")
    overlaps = _overlaps(texts.join(undecided.select("set").distinct(), "set", "left_semi"))
    undecided = stored(undecided.join(overlaps.where(100 * F.col("common") >= SIMILAR * F.col("size")), "set"), "undecided")
    one, other = undecided.where("apart").alias("one"), undecided.alias("other")
    most = F.least("one.common", "other.common")
    may_link = 100 * most >= SIMILAR * (F.col("one.size") + F.col("other.size") - most)
    rest = one.join(other, (F.col("one.band") == F.col("other.band")) & (F.col("one.root") != F.col("other.root")) & may_link & like("one.", "other."))
    rest = rest.select(F.least("one.set", "other.set").alias("a"), F.greatest("one.set", "other.set").alias("b")).distinct().join(pairs, ["a", "b"], "left_anti")
    more = _verified(rest, texts)

    least = sets.select("set", F.col("doc_id").alias("least"))
    by_doc = links.union(more).join(least.toDF("a", "doc_a"), "a").join(least.toDF("b", "doc_b"), "b").select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"))
    # Rows of one doc_id with several texts tie the classes of those texts together.
    own = rows.where("set is not null and doc_id is not null").select("doc_id", "set").join(least, "set").where("doc_id != least")
    found = components(by_doc.union(own.select("doc_id", "least")))
    component = F.coalesce("root", "doc_id")
    return (
        rows.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
