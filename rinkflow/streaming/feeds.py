"""Structured Streaming jobs over the trigger log and the play-by-play feed.

Sources are file streams over a landing folder (new Parquet files are new
rows). Every sink is idempotent per micro-batch, so a restart from the
checkpoint that replays the last batch writes the same result:

* ``incremental_ingest`` runs the raw-table load for each batch of
  triggers and upserts ``game_data`` (a later target date wins for a game,
  whatever order the triggers arrive in);
* ``live_score_stream`` upserts a scoreboard from the latest usable response
  per game;
* ``goal_alerts_stream`` keeps the earliest response that reports each goal,
  so a response that arrives late but was fetched earlier still replaces it;
* ``fetch_dedup_stream`` drops repeated responses with streaming
  deduplication and appends each batch to its own folder (exactly once);
* ``hourly_fetch_counts_stream`` counts responses per game and UTC hour
  without a watermark (late rows still count) and upserts the counts.

The tables live in a ``TableStore``, which records beside them what it published.
So a new process that resumes a checkpoint over the same store goes on with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rinkflow.functions import json as J
from rinkflow.functions.dates import RAW_TABLE_LAG_DAYS
from rinkflow.operators import ingest
from rinkflow.jobs import fetch_feeds, upsert_raw_table
from rinkflow.plans.goal_reports import goal_reports
from rinkflow.sinks.files import SharedFolder
from rinkflow.sinks.tables import TableStore
from rinkflow.sources import feeds
from rinkflow.sources.tables import SCHEMAS

RAW_TABLE = "game_data"
LOAD_LOG = "stream_load_log"
#: How long readers may hold on to a replaced version of a stream's table.
GRACE_SECONDS = 3_600


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream of one raw table's Parquet files in ``folder``.

    ``file_pattern`` restricts the files read (default ``<name>.parquet`` and
    any ``<name>-*.parquet`` pieces landed later).
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "pathGlobFilter", file_pattern or f"{name}*.parquet"
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(writer, available_now: bool = True):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


# Continuous raw-table load.

def upsert_batch(
    store: TableStore,
    triggers: DataFrame,
    schedule_feed: DataFrame | None,
    pbp_feed: DataFrame | None,
    seed: DataFrame | None,
    lag_days: int = RAW_TABLE_LAG_DAYS,
    base: str | None = None,
) -> None:
    """Load the target dates of one batch of triggers into the raw table.

    A log of (game_id, partition_date) written by this job keeps the latest
    target date per game; a row from an older date than the one already
    written is not applied, so the final table does not depend on the order
    in which triggers arrive. Replaying a batch rewrites the same rows.
    """
    dates = ingest.trigger_target_dates(triggers, lag_days)
    if base is not None:
        # Fetch this batch's schedules and documents from the feed itself.
        dates = store.read_staged(store.stage("stream_dates", dates))
        schedule_feed, pbp_feed = fetch_feeds(store, dates, base)
    new_rows = ingest.DailyLoad(dates, schedule_feed, pbp_feed).raw_rows()
    if store.exists(LOAD_LOG):
        written = store.read(LOAD_LOG)
        latest = new_rows.join(written.withColumnRenamed("partition_date", "_done"), "game_id", "left")
        new_rows = latest.filter(
            F.col("_done").isNull() | (F.col("partition_date") >= F.col("_done"))
        ).select("game_id", "partition_date", "event")
    else:
        written = None
    new_rows = store.read_staged(store.stage("stream_batch", new_rows))
    upsert_raw_table(store, seed, new_rows)
    applied = new_rows.select("game_id", "partition_date")
    log = applied if written is None else ingest.upsert(written, applied)
    store.write(LOAD_LOG, log)


def incremental_ingest(
    store: TableStore,
    triggers: DataFrame,
    schedule_feed: DataFrame | None,
    pbp_feed: DataFrame | None,
    seed: DataFrame | None,
    checkpoint: str,
    available_now: bool = True,
    base: str | None = None,
):
    """Stream triggers into the raw table; returns the streaming query.

    The games and documents come from the feed tables, or, with ``base``
    (a feed URL or a folder of recorded responses), are fetched per batch.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(store, batch, schedule_feed, pbp_feed, seed, base=base)

    writer = triggers.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


# Play-by-play streams.

def _upsert_by(store: TableStore, table: str, keys: list[str], updates: DataFrame) -> None:
    updates = store.read_staged(store.stage(f"{table}_batch", updates))
    if store.exists(table):
        current = store.read(table)
        kept = current.join(updates.select(*keys), keys, "left_anti")
        store.write(table, kept.unionByName(updates))
    else:
        store.write(table, updates)
    for name in (table, f"{table}_batch"):
        store.remove_old_versions(name, GRACE_SECONDS)


def _moment() -> Column:
    """When a response was fetched for which game."""
    return F.struct("game_id", "fetched_at")


def _with_same_moments(store: TableStore, name: str, batch: DataFrame) -> DataFrame:
    """The batch's responses, and earlier ones fetched for the same games at the same moments.

    Which of the responses of one moment counts depends on their whole texts, so
    each batch is stored for the later ones. A replayed batch is stored twice,
    which changes no choice.
    """
    folder = f"{store.root}/{name}"
    stored = [f"{folder}/{v}" for v in SharedFolder(store.spark, folder).names()]
    arrived = store.read_staged(store.stage(name, batch.where("status = 200")))
    if not stored:
        return arrived
    first, last = arrived.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    earlier = store.spark.read.schema(arrived.schema).parquet(*stored).where(F.col("fetched_at").between(first, last))
    moments = arrived.select(_moment().alias("moment")).distinct().hint("shuffle_hash")
    same = earlier.withColumn("moment", _moment()).join(moments, "moment", "left_semi").drop("moment")
    return arrived.unionByName(same)


def _with_body_rank(reports: DataFrame, responses: DataFrame) -> DataFrame:
    """Replace ``body_id`` by ``body_rank``, the place of the text among those of its moment.

    Texts are only moved and compared where a moment has several; elsewhere the rank is NULL.
    """
    texts = responses.select(_moment().alias("moment"), F.sha1("body").alias("body_id"), "body")
    several = texts.select("moment", "body_id").distinct().groupBy("moment").count().where("count > 1").select("moment")
    # The hash table holds the moments, so that texts pass by it without being sorted.
    compared = texts.join(several.hint("shuffle_hash"), "moment", "left_semi")
    rank = F.dense_rank().over(Window.partitionBy("moment").orderBy("body"))
    ranks = compared.select("moment", "body_id", rank.alias("body_rank")).distinct()
    return reports.withColumn("moment", _moment()).join(ranks, ["moment", "body_id"], "left").drop("moment", "body_id")


def live_score(responses: DataFrame) -> DataFrame:
    """Per game, the latest usable response's scoreboard."""
    boards = feeds.with_document(responses).filter("usable").select(
        "game_id",
        "fetched_at",
        F.sha1("body").alias("body_id"),
        J.text("doc", "$.gameState").alias("game_state"),
        J.text("doc", "$.periodDescriptor.number").try_cast("int").alias("period"),
        J.text("doc", "$.awayTeam.score").try_cast("int").alias("away_score"),
        J.text("doc", "$.homeTeam.score").try_cast("int").alias("home_score"),
    )
    fields = ["game_state", "period", "away_score", "home_score"]
    latest = F.max(F.struct("fetched_at", "body_rank", *fields)).alias("_b")
    return _with_body_rank(boards, responses).groupBy("game_id").agg(latest).select(
        "game_id", "_b.fetched_at", *(f"_b.{c}" for c in fields)
    )


def live_score_stream(store: TableStore, feed: DataFrame, checkpoint: str, available_now: bool = True):
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        boards = live_score(_with_same_moments(store, "scoreboard_responses", batch))
        if store.exists("scoreboard"):
            shown = store.read("scoreboard").select("game_id", F.col("fetched_at").alias("_shown"))
            boards = boards.join(shown, "game_id", "left").where("_shown IS NULL OR fetched_at >= _shown").drop("_shown")
        _upsert_by(store, "scoreboard", ["game_id"], boards)

    writer = feed.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def goal_alerts(responses: DataFrame) -> DataFrame:
    """Each goal as the earliest response that has it reports it.

    Of responses fetched at one moment the one with the greatest body counts.
    """
    goals = goal_reports(responses).select("game_id", "fetched_at", F.sha1("body").alias("body_id"), F.explode("goals").alias("goal"))
    # The greatest of these is the earliest fetch, then the greatest body.
    first = F.struct((-F.unix_micros("fetched_at")).alias("earliest"), "body_rank", "fetched_at", "goal")
    fields = ["period", "time_in_period", "team_id", "scorer_id", "away_score", "home_score"]
    return _with_body_rank(goals, responses).groupBy("game_id", F.col("goal.event_id").alias("event_id")).agg(F.max(first).alias("_f")).select(
        "game_id", "event_id", F.col("_f.fetched_at").alias("first_seen"), *(F.col(f"_f.goal.{c}").alias(c) for c in fields)
    )


def goal_alerts_stream(store: TableStore, feed: DataFrame, checkpoint: str, available_now: bool = True):
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        alerts = goal_alerts(_with_same_moments(store, "goal_alerts_responses", batch))
        if store.exists("goal_alerts"):
            known = store.read("goal_alerts").select("game_id", "event_id", F.col("first_seen").alias("_known"))
            alerts = alerts.join(known, ["game_id", "event_id"], "left").where("_known IS NULL OR first_seen <= _known").drop("_known")
        _upsert_by(store, "goal_alerts", ["game_id", "event_id"], alerts)

    writer = feed.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def fetch_fingerprints(feed: DataFrame) -> DataFrame:
    """Distinct responses: (game_id, fetched_at, status, body_md5)."""
    return feed.select(
        "game_id", "fetched_at", "status", F.md5(F.col("body")).alias("body_md5")
    ).dropDuplicates(["game_id", "fetched_at", "status", "body_md5"])


def fetch_dedup_stream(output: str, feed: DataFrame, checkpoint: str, available_now: bool = True):
    """Append each batch of first-seen responses to its own folder under
    ``output`` (``batch=<id>``); a replayed batch overwrites its own folder."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch={batch_id}")

    writer = fetch_fingerprints(feed).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def hourly_counts(feed: DataFrame) -> DataFrame:
    """Streaming aggregate of responses per game and UTC hour."""
    df = feeds.with_document(feed)
    return df.groupBy("game_id", F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("usable"), 1)).alias("usable"),
    ).select("game_id", F.col("w.start").alias("window_start"), "responses", "usable")


def hourly_fetch_counts_stream(store: TableStore, feed: DataFrame, checkpoint: str, available_now: bool = True):
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _upsert_by(store, "hourly_fetch_counts", ["game_id", "window_start"], batch)

    writer = hourly_counts(feed).writeStream.outputMode("update").foreachBatch(each_batch).option(
        "checkpointLocation", checkpoint
    )
    return _run(writer, available_now)
