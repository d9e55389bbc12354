"""Reading the two HTTP feeds: usable responses, schedule listings and the
latest document per game.

A response is *usable* when its status is 200 and its body is one JSON
object (repeated keys allowed, the last one wins); a schedule must also hold
a ``gameWeek`` array. Every "latest response" choice orders by
``fetched_at`` and breaks ties by the greatest body text, which makes the
choice deterministic when one fetch was logged twice.

Latest-per-key choices are aggregates (``max`` of a struct, ``max_by``), not
window ranks: the partial aggregate runs before the shuffle, so a game polled
thousands of times (one long playoff game can hold a tenth of the feed)
reaches the exchange as one row per map task instead of all its bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rinkflow.functions import json as J


def with_document(feed: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed body or NULL) and ``usable`` (200 and a JSON object)."""
    parsed = J.select_parsed(feed, *[F.col(c) for c in feed.columns], J.parse_document("body").alias("doc"))
    usable = (F.col("status") == 200) & F.coalesce(J.is_json_object("body", "doc"), F.lit(False))
    return parsed.withColumn("usable", usable)


def usable_schedules(schedule_feed: DataFrame) -> DataFrame:
    """Schedule responses with status 200 and a ``gameWeek`` array.

    Output: request_date (DATE), request_date_text, fetched_at, body and
    game_week (``array<variant>``).
    """
    df = with_document(schedule_feed)
    week = J.try_array("doc", "$.gameWeek")
    return df.select(
        F.col("request_date").try_cast("date").alias("request_date"),
        F.col("request_date").alias("request_date_text"),
        "fetched_at",
        "body",
        F.when(F.col("usable"), week).alias("game_week"),
    ).filter(F.col("game_week").isNotNull())


def schedule_listings(schedule_feed: DataFrame) -> DataFrame:
    """Every game entry under every ``gameWeek`` day of every usable schedule.

    Columns: request_date (DATE), request_date_text, fetched_at, body_rank,
    game_day_text, game_day (DATE), game_id (BIGINT), entry (VARIANT).
    Entries without an integer ``id`` are dropped.

    A response lists many games, so its body would be copied to each of them.
    ``body_rank``, the place of the body among those fetched at the same
    moment, stands for it where listings are ordered.
    """
    among = Window.partitionBy("fetched_at").orderBy("body")
    df = with_document(schedule_feed.withColumn("body_rank", F.dense_rank().over(among)))
    # Unusable responses give a NULL week, which explodes into no rows; a
    # filter here would be pushed below the parse and parse bodies twice.
    week = F.when(F.col("usable"), J.try_array("doc", "$.gameWeek"))
    days = df.select(
        F.col("request_date").try_cast("date").alias("request_date"),
        F.col("request_date").alias("request_date_text"),
        "fetched_at",
        "body_rank",
        F.explode(week).alias("day"),
    )
    entries = days.select(
        "request_date", "request_date_text", "fetched_at", "body_rank",
        J.text("day", "$.date").alias("game_day_text"),
        F.explode(J.try_array("day", "$.games")).alias("entry"),
    )
    return (
        entries.withColumn("game_day", F.col("game_day_text").try_cast("date"))
        .withColumn("game_id", J.text("entry", "$.id").try_cast("bigint"))
        .filter(F.col("game_id").isNotNull())
    )


def response_order() -> Column:
    """Ordering of responses: latest fetch first, ties to the greatest body."""
    return F.struct("fetched_at", "body")


def listing_order() -> Column:
    """The order of the responses that schedule listings come from."""
    return F.struct("fetched_at", "body_rank")


def latest_entries(listings: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the entry of the latest listing, plus how many listings.

    Output: ``keys`` + fetched_at, entry (VARIANT), listings.
    """
    best = F.max_by(F.struct("fetched_at", "entry"), listing_order())
    return (
        listings.groupBy(*keys)
        .agg(best.alias("_best"), F.count(F.lit(1)).alias("listings"))
        .select(*keys, "_best.fetched_at", "_best.entry", "listings")
    )


def too_large_to_broadcast(documents: DataFrame) -> DataFrame:
    """``documents``, which joins then shuffle instead of gathering them on the driver.

    Spark estimates a table's size from its compressed files, and JSON documents
    can be a hundred times as large as those.
    """
    return documents.hint("merge")


def usable_documents(pbp_feed: DataFrame) -> DataFrame:
    """Play-by-play rows with ``doc`` and ``usable`` columns."""
    return with_document(pbp_feed)


def _usable_only(c: Column) -> Column:
    return F.when(F.col("usable"), c)


def latest_documents(pbp_feed: DataFrame, counts: bool = False) -> DataFrame:
    """One row per game with a usable response: the latest one.

    Output: game_id, fetched_at, body, doc; with ``counts``, also responses
    (all rows of the game) and usable_responses.
    """
    # No filter on ``usable`` before the aggregate: it would be pushed below
    # the parse and parse every body twice. Unusable rows carry a NULL
    # ordering, which ``max_by`` skips.
    # The parsed document stays out of the aggregation buffer (which sorts
    # its rows); only the chosen body is parsed again afterwards.
    df = usable_documents(pbp_feed)
    best = F.max(_usable_only(response_order()))
    aggs = [best.alias("_best")]
    if counts:
        aggs += [
            F.count(F.lit(1)).alias("responses"),
            F.count(_usable_only(F.lit(1))).alias("usable_responses"),
        ]
    out = df.groupBy("game_id").agg(*aggs).filter(F.col("_best").isNotNull())
    extra = ["responses", "usable_responses"] if counts else []
    chosen = out.select("game_id", "_best.fetched_at", "_best.body", *extra)
    return J.select_parsed(
        chosen, *[F.col(c) for c in chosen.columns], J.parse_checked("body").alias("doc")
    )
