"""Mixes sources by temperature: small sources are read more often, within a limit.

Each source's share of all tokens is raised to a power between 0 (all sources
alike) and 1 (as they are). The power is bisected to meet a limit on how often
a source repeats, or a target entropy of the mix. The weights then become
token budgets, and each source is read in whole passes and one partial pass
over its blocks in random order until its budget is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rinkflow.llm.blocks import stored
from rinkflow.session import configure

#: Rows in a block, on average over all sources.
BLOCK_ROWS = 2_000
MOST_BLOCKS = 65_536
#: Powers tried at once; each step narrows the range by as much.
TRIES = 32


def temperature(sources: DataFrame, most_repeats: float, entropy: float | None) -> float:
    """The power for the token counts in ``sources`` (source, tokens).

    The least power at which no source is read more than ``most_repeats`` times
    as often as the largest; or, given ``entropy`` in bits, the power at which
    the mix has it, or the nearest it can have. Only one row per tried power
    reaches the driver.
    """
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        powers = F.array(*(F.lit(low + (high - low) * i / TRIES) for i in range(TRIES + 1)))
        weight = F.pow("tokens", "power")
        tried = (
            sources.select("tokens", F.explode(powers).alias("power")).groupBy("power")
            .agg(
                (F.max(weight / F.col("tokens")) / F.min(weight / F.col("tokens"))).alias("repeats"),
                (F.log2(F.sum(weight)) - F.sum(weight * F.log2(weight)) / F.sum(weight)).alias("entropy"),
            )
            .orderBy("power").collect()
        )
        meets = [r.power for r in tried if (r.repeats <= most_repeats if entropy is None else r.entropy <= entropy)]
        if not meets:
            return 1.0
        if meets[0] == low:
            return low
        low, high = max(r.power for r in tried if r.power < meets[0]), meets[0]
    return high


def mix_sources(docs: DataFrame, tokens: Column, most_repeats: float = 1.5, entropy: float | None = None, seed: int = 7) -> DataFrame:
    """Rows (doc, pass, block): each document as often as its source's weight asks.

    ``doc`` holds the row's own columns, ``tokens`` its length. The total
    budget is the least that reads every source whole, so no document is lost:
    the most frequent source is read once and the others up to
    ``most_repeats`` times. Sorting by pass, then block, gives the training
    order. A NULL source is a source of its own. Texts without tokens appear
    in every pass. An empty table gives no rows.
    """
    configure(docs.sparkSession)
    blocks = min(MOST_BLOCKS, max(1, math.ceil(docs.count() / BLOCK_ROWS)))
    rows = docs.select(
        F.struct("*").alias("doc"), F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"),
        F.struct("source").alias("source"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("order"),
    ).withColumn("block", F.pmod("order", F.lit(blocks)))
    sums = rows.groupBy("source", "block").agg(F.sum("tokens").alias("tokens"))
    sources = stored(sums.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), "source-tokens")
    power = temperature(sources, most_repeats, entropy)
    largest = F.lit(sources.agg(F.max("tokens")).first()[0])
    passes = sources.select("source", "tokens", F.pow(largest / F.col("tokens"), F.lit(1 - power)).alias("passes"))
    shuffled = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "block"), "block")
    budgets = sums.select("source", "block", (F.sum("tokens").over(shuffled) - F.col("tokens")).alias("before")).join(
        passes.select("source", F.floor("passes").alias("whole"), ((F.col("passes") % 1) * F.col("tokens")).alias("extra")), "source", "left"
    )
    inside = Window.partitionBy("source", "block").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    spent = F.col("before") + F.sum("tokens").over(inside)
    copies = F.coalesce(F.col("whole") + (spent <= F.col("extra")).cast("long"), F.lit(1))
    return (
        rows.join(budgets, ["source", "block"])
        .withColumn("copies", copies)
        .select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("pass"), "block")
    )


def word_count() -> Column:
    """Words between white space in ``text``."""
    return F.regexp_count("text", F.lit(r"\S+"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training order of all documents, with small sources read up to 1.5 times."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs, word_count()).select("doc.doc_id", "doc.source", "pass", "block")
