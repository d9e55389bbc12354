"""How differently the sources of a language use its words.

Terms are counted per language and source, and terms in too few documents of
their language are left out. The rest are numbered and cut into slices. For each
pair of a language's sources and each slice, one task merges the two sorted
arrays of (term id, count): the shorter one is searched for in the longer one,
which prices shared terms, those of either side, and those that both lack. So
no task holds more than two sources' counts of one slice.

All shares are whole billionths and all sums are whole numbers, so the result
does not depend on the order in which rows arrive.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rinkflow.llm.blocks import pack, stored, unpack
from rinkflow.session import configure

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: Terms a slice holds on average.
SLICE_TERMS = 20_000
#: Term bytes a task counts before it passes its counts on.
COUNTED_BYTES = 8_000_000
#: Keeps a-z and all bytes beyond ASCII; whatever else stands between terms.
LETTERS = bytes(b if b >= 0x80 or chr(b).islower() else 0x20 for b in range(256))

COUNTS_SCHEMA = "lang string, source string, term string, n long, docs long"
ENTRIES_SCHEMA = "lang string, source string, slice long, entries binary"
PRICE_SCHEMA = "lang string, source string, item string, value long"


def terms_of(text: bytes) -> list[bytes]:
    """Runs of letters and characters beyond ASCII, with A-Z lower-cased."""
    return text.lower().translate(LETTERS).split()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, and a row without a term for each source."""
    counts: dict = defaultdict(lambda: (Counter(), Counter()))
    held = 0

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in counts.items():
            n = len(occurrences) + 1
            terms = [None, *(t.decode("utf-8", "replace") for t in occurrences)]
            yield pa.record_batch(
                [pa.array([lang] * n), pa.array([source] * n), pa.array(terms, pa.string()),
                 pa.array([0, *occurrences.values()], pa.int64()), pa.array([0, *(documents[t] for t in occurrences)], pa.int64())],
                ["lang", "source", "term", "n", "docs"],
            )
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text")), strict=True):
            occurrences, documents = counts[lang, source]
            terms = terms_of(text)
            distinct = set(terms)
            held += sum(len(t) + 100 for t in distinct if t not in occurrences)
            occurrences.update(terms)
            documents.update(distinct)
            if held >= COUNTED_BYTES:
                yield from rows()
                held = 0
    yield from rows()


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) of every term, and a row with a NULL term for each source."""
    rows = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(_count, COUNTS_SCHEMA).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column) -> Column:
    """Smoothed share of a term in billionths: 1 + floor(10^9 (count + 2) / total)."""
    return F.call_function("div", (count + 2).cast("decimal(19,0)") * F.lit(1_000_000_000), total) + 1


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """``share`` for arrays: three digits at a time, so that no step leaves 64 bits."""
    rest = counts.astype(np.int64) + 2
    value, rest = np.divmod(rest, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1_000, total)
        value = value * 1_000 + digits
    return value + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The part of two shares' divergence: floor((p - q)^2 / (p + q))."""
    return (p - q) * (p - q) // (p + q)


def merged_price(ids: list[np.ndarray], counts: list[np.ndarray], totals: list[int], terms: int) -> int:
    """Summed gaps of two sources over a slice of ``terms`` terms, from their sorted ids and counts."""
    few, many = (0, 1) if len(ids[0]) <= len(ids[1]) else (1, 0)
    own, other = shares(counts[few], totals[few]), shares(counts[many], totals[many])
    none = [shares(np.zeros(1, np.int64), totals[side])[0] for side in (few, many)]
    at = np.searchsorted(ids[many], ids[few])
    shared = np.zeros(len(at), bool)
    inside = at < len(other)
    shared[inside] = ids[many][at[inside]] == ids[few][inside]
    alone = np.ones(len(other), bool)
    alone[at[shared]] = False
    absent = terms - len(own) - len(other) + int(shared.sum())
    return int(
        gap(own[shared], other[at[shared]]).sum() + gap(own[~shared], none[1]).sum()
        + gap(other[alone], none[0]).sum() + absent * gap(none[0], none[1])
    )


def _price_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nothing = np.array([], np.int64)
    for batch in batches:
        values = []
        for row in batch.select(["entries_a", "entries_b", "total_a", "total_b", "terms"]).to_pylist():
            sides = [[a.to_numpy() for a in unpack(e)] if e else [nothing, nothing] for e in (row["entries_a"], row["entries_b"])]
            ids, counts = [np.cumsum(steps) for steps, _ in sides], [n for _, n in sides]
            values.append(merged_price(ids, counts, [row["total_a"], row["total_b"]], row["terms"]) if row["terms"] else 0)
        yield pa.record_batch([batch["lang"], batch["source_a"], batch["source_b"], pa.array(values, pa.int64())], ["lang", "source", "item", "value"])


def _pack_entries(key: tuple, table: pa.Table) -> pa.Table:
    table = table.sort_by("id")
    steps = np.diff(table["id"].to_numpy(), prepend=0)
    entries = pack(steps, table["n"].to_numpy())
    return pa.table({**{c: pa.array([k.as_py()], t) for c, k, t in zip(("lang", "source", "slice"), key, (pa.string(), pa.string(), pa.int64()), strict=True)},
                     "entries": pa.array([entries], pa.binary())})


def divergence(docs: DataFrame) -> DataFrame:
    """How far each source is from the others of its language, and which terms set it apart.

    Reads lang, source and text; NULLs count as ''. Returns lang, source, part,
    item, value and rank (from 1 in each source and part, highest value first,
    ties by the item's bytes). In part ``pair`` the item is another source of the
    language and the value their divergence over all kept terms. In part ``term``
    the item is one of the TOP_TERMS terms whose share in the source most
    exceeds that in the language. Kept terms are those in LEAST_DOCUMENTS or more
    of the language's documents. Empty texts add a source without terms,
    repeated rows count each time, long texts count whole, an empty table gives
    no rows, and other columns are not read.
    """
    configure(docs.sparkSession)
    counts = stored(term_counts(docs), "term-counts")
    terms = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    terms = stored(terms.where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs"), "kept-terms")
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    langs = counts.select("lang").distinct().join(langs, "lang", "left").na.fill(0, ["kept", "lang_total"])
    langs = langs.withColumn("slices", F.greatest(F.lit(1), F.ceil(F.col("kept") / SLICE_TERMS)))

    cut = terms.join(langs, "lang").withColumn("slice", F.pmod(F.xxhash64("term"), "slices"))
    numbered = cut.withColumn("id", F.row_number().over(Window.partitionBy("lang", "slice").orderBy("term")).cast("long"))
    used = stored(counts.where("term is not null").select("lang", "source", "term", "n").join(numbered.select("lang", "term", "lang_n", "slice", "id"), ["lang", "term"]), "source-terms")

    # Smoothing adds two occurrences of each kept term to every source and language.
    own = used.groupBy("lang", "source").agg(F.sum("n").alias("own_total"))
    sources = counts.select("lang", "source").distinct().join(own, ["lang", "source"], "left").na.fill(0, ["own_total"]).join(langs, "lang")
    sources = stored(sources.select(
        "lang", "source", "slices", (F.col("own_total") + 2 * F.col("kept")).alias("total"), (F.col("lang_total") + 2 * F.col("kept")).alias("lang_total")
    ), "sources")
    found = _distances(used, sources, numbered).union(_marks(used, sources))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where("part = 'pair' or rank <= " + str(TOP_TERMS))


def _distances(used: DataFrame, sources: DataFrame, numbered: DataFrame) -> DataFrame:
    """Part ``pair``: the divergence of every two sources of a language, listed for both."""
    entries = used.select("lang", "source", "slice", "id", "n").groupBy("lang", "source", "slice").applyInArrow(_pack_entries, ENTRIES_SCHEMA)
    sizes = numbered.groupBy("lang", "slice").agg(F.count("*").alias("terms"))
    every = sources.select("lang", "source", "total", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"))
    sides = stored(every.join(entries, ["lang", "source", "slice"], "left"), "slices")
    one, other = (sides.select("lang", "slice", *(F.col(c).alias(f"{c}_{side}") for c in ("source", "total", "entries"))) for side in "ab")
    pairs = one.join(other, ["lang", "slice"]).where("source_a < source_b").join(sizes, ["lang", "slice"], "left").na.fill(0, ["terms"])
    prices = pairs.mapInArrow(_price_pairs, PRICE_SCHEMA).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    ways = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return prices.select("lang", "value", F.inline(ways)).select("lang", "source", F.lit("pair").alias("part"), "item", "value")


def _marks(used: DataFrame, sources: DataFrame) -> DataFrame:
    """Part ``term``: terms with a larger share in the source than in its language."""
    both = used.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("n"), F.col("total")).alias("p"), share(F.col("lang_n"), F.col("lang_total")).alias("q")
    )
    value = F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("p") + F.col("q"))
    return both.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
