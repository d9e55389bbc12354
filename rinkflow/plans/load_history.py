"""What the raw table held at any moment: the daily loads replayed as they ran.

A run knows only responses fetched before it. Instead of repeating the load run
by run, all runs are joined at once with the responses they could know, and each
takes the latest. Only keys and fetch times take part in that choice; a document
joins the games that chose it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rinkflow.functions import json as J
from rinkflow.functions.dates import RAW_TABLE_LAG_DAYS, target_date
from rinkflow.operators.ingest import enriched_object
from rinkflow.sources import feeds


def known_games(runs: DataFrame, schedule_feed: DataFrame) -> DataFrame:
    """Games listed for each run's dates at its time: run_at, target_date, game_id, entry."""
    on_day = feeds.schedule_listings(schedule_feed).where("game_day_text = request_date_text").withColumnRenamed("request_date", "target_date")
    known = runs.join(on_day, "target_date").where("fetched_at <= run_at")
    latest = F.max_by("entry", feeds.listing_order())
    return known.groupBy("run_at", "target_date", "game_id").agg(latest.alias("entry"))


def known_documents(games: DataFrame, pbp_feed: DataFrame) -> DataFrame:
    """``games`` (run_at, target_date, game_id, entry) with the latest document known at the run, or NULL."""
    usable = feeds.with_document(pbp_feed.join(games.select("game_id").distinct(), "game_id", "left_semi")).where("usable")
    # Of documents fetched at one moment the greatest counts.
    documents = usable.groupBy("game_id", "fetched_at").agg(F.max("body").alias("body"))
    chosen = games.select("run_at", "game_id").distinct().join(documents.select("game_id", "fetched_at"), "game_id").where("fetched_at <= run_at")
    chosen = chosen.groupBy("run_at", "game_id").agg(F.max("fetched_at").alias("fetched_at"))
    chosen = chosen.join(feeds.too_large_to_broadcast(documents), ["game_id", "fetched_at"]).select("run_at", "game_id", J.parse_checked("body").alias("document"))
    return games.join(feeds.too_large_to_broadcast(chosen), ["run_at", "game_id"], "left")


def load_history(trigger_log: DataFrame, schedule_feed: DataFrame, pbp_feed: DataFrame, lag_days: int = RAW_TABLE_LAG_DAYS) -> DataFrame:
    """One row per version of a game's row, with the time from and to which the raw table held it.

    Every trigger row is a run at its arrival; runs that arrive together count as
    one. A date is written only if each of its listed games has a document by
    then. A run that writes what is already there starts no version.
    """
    runs = trigger_log.select(F.col("arrived_at").alias("run_at"), target_date(F.col("time"), lag_days).alias("target_date")).distinct()
    games = known_documents(known_games(runs, schedule_feed), pbp_feed)
    complete = F.min(F.col("document").isNotNull()).over(Window.partitionBy("run_at", "target_date"))
    written = games.withColumn("complete", complete).where("complete").select(
        "run_at", J.text("entry", "$.id").alias("game_id"), F.col("target_date").alias("partition_date"),
        J.text("document", "$.gameState").alias("game_state"), F.to_json(enriched_object("entry", "target_date", "document")).alias("event"),
    )
    row = F.struct("partition_date", "game_state", "event")
    by_run = written.groupBy("run_at", "game_id").agg(F.max_by(row, "partition_date").alias("row")).select("run_at", "game_id", "row.*")
    order = Window.partitionBy("game_id").orderBy("run_at")
    # Variants are written with sorted keys, so equal text is equal JSON.
    content = F.struct("partition_date", F.sha2("event", 256))
    versions = by_run.withColumn("before", F.lag(content).over(order)).where(~content.eqNullSafe(F.col("before")))
    return versions.select(
        "game_id", F.col("run_at").alias("valid_from"), F.lead("run_at").over(order).alias("valid_to"), "partition_date", "game_state", "event"
    )
