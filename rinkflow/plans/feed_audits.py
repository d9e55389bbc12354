"""Audits and summaries of the two feeds.

Every function takes feed frames (``schedule_feed``, ``pbp_feed``) and
returns a DataFrame. Per-game reductions of the play-by-play feed are
aggregates with a partial step before the shuffle, never windows over raw
responses, because one game can hold a large share of all responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rinkflow.functions import json as J
from rinkflow.operators import ingest
from rinkflow.plans.models import game_document
from rinkflow.sources import feeds


def _lenient_int(doc: Column | str, path: str) -> Column:
    return J.text(doc, path).try_cast("int")


def schedule_games(schedule_feed: DataFrame) -> DataFrame:
    """One row per (request_date, game_day, game_id) listed in a usable
    schedule, with the fields of the latest listing."""
    best = feeds.latest_entries(
        feeds.schedule_listings(schedule_feed), ["request_date", "game_day", "game_id"]
    )
    e = F.col("entry")
    return best.select(
        "request_date",
        "game_day",
        "game_id",
        _lenient_int(e, "$.gameType").alias("game_type_id"),
        J.text(e, "$.startTimeUTC").try_cast("timestamp_ntz").alias("start_time_utc"),
        _lenient_int(e, "$.awayTeam.id").alias("away_team_id"),
        _lenient_int(e, "$.homeTeam.id").alias("home_team_id"),
        J.text(e, "$.gameState").alias("game_state"),
        J.text(e, "$.gameScheduleState").alias("game_schedule_state"),
        "fetched_at",
        F.col("listings").cast("bigint").alias("listings"),
    )


def game_enrichment(load: ingest.DailyLoad) -> DataFrame:
    """Every listed game of each target date with its latest document."""
    has_doc = F.col("document").isNotNull()
    return load.enriched.select(
        "target_date",
        "game_id",
        has_doc.alias("has_document"),
        F.col("document_fetched_at").alias("fetched_at"),
        F.when(has_doc, J.array_length("document", "$.plays")).alias("plays_count"),
        J.text("document", "$.gameState").alias("game_state"),
        F.when(has_doc, F.to_json(ingest.enriched_object("entry", "target_date", "document"))).alias("enriched"),
    )


def lake_readback(objects: DataFrame) -> DataFrame:
    """Lake objects with a few body fields; date and game id from the path."""
    doc = J.parse_document("body")
    parsed = objects.select("partition_date", "game_id", "body", doc.alias("doc"))
    ok = J.is_json_object("body", "doc")
    return parsed.select(
        "partition_date",
        "game_id",
        F.when(ok, J.text("doc", "$.event.season")).alias("season_id"),
        F.when(ok, J.text("doc", "$.event.gameState")).alias("game_state"),
        F.when(ok, J.array_length("doc", "$.event.plays")).alias("plays_count"),
        F.coalesce(ok, F.lit(False)).alias("body_ok"),
    )


def _blank(body: Column) -> Column:
    return body.isNull() | body.rlike(r"^\s*$")


def _numeric(v: Column) -> Column:
    return F.schema_of_variant(v).rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL.*|FLOAT|DOUBLE)$")


def classify_schedule(schedule_feed: DataFrame) -> DataFrame:
    """Schedule rows with ``reason`` (NULL for usable responses)."""
    df = feeds.with_document(schedule_feed)
    reason = (
        F.when(F.col("status") != 200, "http_status")
        .when(_blank(F.col("body")), "no_body")
        .when(~F.coalesce(J.is_json_object("body", "doc"), F.lit(False)), "bad_json")
        .when(J.try_array("doc", "$.gameWeek").isNull(), "missing_key")
    )
    return df.withColumn("reason", reason)


def classify_pbp(pbp_feed: DataFrame) -> DataFrame:
    """Play-by-play rows with ``reason`` (NULL for usable responses)."""
    df = feeds.with_document(pbp_feed)
    id_var = J.sub("doc", "$.id")
    id_ok = _numeric(id_var) & (J.text(id_var, "$").try_cast("bigint") == F.col("game_id"))
    reason = (
        F.when(F.col("status") != 200, "http_status")
        .when(_blank(F.col("body")), "no_body")
        .when(~F.coalesce(J.is_json_object("body", "doc"), F.lit(False)), "bad_json")
        .when(~F.coalesce(id_ok, F.lit(False)), "missing_key")
    )
    return df.withColumn("reason", reason)


def quarantine(schedule_feed: DataFrame, pbp_feed: DataFrame) -> DataFrame:
    """Unusable rows of both feeds, one reason each."""
    cols = ["feed", "request_key", "fetched_at", "status", "reason", "body_chars"]
    s = classify_schedule(schedule_feed).filter(F.col("reason").isNotNull()).select(
        F.lit("schedule").alias("feed"),
        F.col("request_date").alias("request_key"),
        "fetched_at", "status", "reason",
        F.char_length("body").cast("int").alias("body_chars"),
    )
    p = classify_pbp(pbp_feed).filter(F.col("reason").isNotNull()).select(
        F.lit("pbp").alias("feed"),
        F.col("game_id").cast("string").alias("request_key"),
        "fetched_at", "status", "reason",
        F.char_length("body").cast("int").alias("body_chars"),
    )
    return s.select(*cols).unionByName(p.select(*cols))


def latest_game_documents(pbp_feed: DataFrame) -> DataFrame:
    """One current document per game with response counts."""
    latest = feeds.latest_documents(pbp_feed, counts=True)
    return latest.select(
        "game_id",
        "fetched_at",
        J.text("doc", "$.gameState").alias("game_state"),
        J.array_length("doc", "$.plays").alias("plays_count"),
        F.col("responses").cast("bigint").alias("responses"),
        F.col("usable_responses").cast("bigint").alias("usable_responses"),
        "body",
    )


def pbp_game_counts(pbp_feed: DataFrame) -> DataFrame:
    """Per game: all responses, usable ones, first and last usable fetch."""
    df = feeds.with_document(pbp_feed)
    u = F.col("usable")
    return df.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(u, 1)).alias("usable"),
        F.min(F.when(u, F.col("fetched_at"))).alias("first_usable"),
        F.max(F.when(u, F.col("fetched_at"))).alias("last_usable"),
    )


def missing_play_by_play(schedule_feed: DataFrame, pbp_feed: DataFrame) -> DataFrame:
    """Listed (game, day) pairs whose game has no usable play-by-play."""
    best = feeds.latest_entries(feeds.schedule_listings(schedule_feed), ["game_id", "game_day"])
    counts = pbp_game_counts(pbp_feed)
    joined = best.join(counts, "game_id", "left").filter(F.coalesce(F.col("usable"), F.lit(0)) == 0)
    return joined.select(
        "game_id",
        "game_day",
        _lenient_int("entry", "$.awayTeam.id").alias("away_team_id"),
        _lenient_int("entry", "$.homeTeam.id").alias("home_team_id"),
        F.coalesce(F.col("responses"), F.lit(0)).cast("bigint").alias("failed_fetches"),
    )


def orphan_documents(schedule_feed: DataFrame, pbp_feed: DataFrame) -> DataFrame:
    """Games with usable play-by-play that no usable schedule ever lists."""
    listed = feeds.schedule_listings(schedule_feed).select("game_id").distinct()
    counts = pbp_game_counts(pbp_feed).filter(F.col("usable") > 0)
    return counts.join(listed, "game_id", "left_anti").select(
        "game_id",
        F.col("usable").cast("bigint").alias("responses"),
        F.col("first_usable").alias("first_fetched_at"),
        F.col("last_usable").alias("last_fetched_at"),
    )


# Schedule fields whose changes are tracked, with how each is read as text.
_TRACKED = ["game_day", "start_time_utc", "game_state", "game_schedule_state"]


def schedule_changes(schedule_feed: DataFrame) -> DataFrame:
    """Field changes between a game's successive schedule listings."""
    l = feeds.schedule_listings(schedule_feed).select(
        "game_id",
        "fetched_at",
        "request_date",
        "body_rank",
        F.col("game_day_text").alias("game_day"),
        J.text("entry", "$.startTimeUTC").alias("start_time_utc"),
        J.text("entry", "$.gameState").alias("game_state"),
        J.text("entry", "$.gameScheduleState").alias("game_schedule_state"),
    )
    w = Window.partitionBy("game_id").orderBy(
        "fetched_at", "request_date", "game_day", "body_rank", *_TRACKED[1:]
    )
    prev = l.select(
        "game_id", "fetched_at", "request_date",
        F.row_number().over(w).alias("_n"),
        *[F.col(f) for f in _TRACKED],
        *[F.lag(f).over(w).alias(f"_prev_{f}") for f in _TRACKED],
    ).filter(F.col("_n") > 1)
    changes = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"_prev_{f}").alias("old_value"),
                F.col(f).alias("new_value"),
                (~F.col(f).eqNullSafe(F.col(f"_prev_{f}"))).alias("changed"),
            )
            for f in _TRACKED
        ]
    )
    return (
        prev.select("game_id", "fetched_at", "request_date", F.inline(changes))
        .filter("changed")
        .drop("changed")
    )


# DuckDB SQL for the per-date feed health, stated directly over both feeds.
DAILY_FEED_HEALTH_SQL = """
WITH s AS (
  SELECT request_date, body,
         status = 200 AND CASE WHEN coalesce(json_valid(body), false)
                               THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.gameWeek') = 'ARRAY', false)
                               ELSE false END AS usable
  FROM schedule_feed
), per_date AS (
  SELECT TRY_CAST(request_date AS DATE) AS request_date, count(*) AS schedule_responses,
         count(*) FILTER (WHERE usable) AS schedule_usable
  FROM s GROUP BY 1
), days AS (
  SELECT request_date, unnest(json_extract(body, '$.gameWeek[*]')) AS day FROM s WHERE usable
), entries AS (
  SELECT request_date, unnest(json_extract(day, '$.games[*]')) AS entry
  FROM days
  WHERE json_extract_string(day, '$.date') = request_date AND json_type(day, '$.games') = 'ARRAY'
), listed AS (
  SELECT DISTINCT TRY_CAST(request_date AS DATE) AS request_date,
         TRY_CAST(json_extract_string(entry, '$.id') AS BIGINT) AS game_id
  FROM entries
  WHERE TRY_CAST(json_extract_string(entry, '$.id') AS BIGINT) IS NOT NULL
), pbp AS (
  SELECT game_id, count(*) AS responses,
         count(*) FILTER (WHERE NOT (status = 200 AND CASE WHEN coalesce(json_valid(body), false)
                                                         THEN json_type(body) = 'OBJECT' ELSE false END)) AS unusable
  FROM pbp_feed GROUP BY game_id
), coverage AS (
  SELECT l.request_date, count(*) AS games_listed,
         count(*) FILTER (WHERE p.responses - p.unusable > 0) AS games_with_document,
         coalesce(sum(p.responses), 0) AS pbp_responses,
         coalesce(sum(p.unusable), 0) AS pbp_unusable
  FROM listed l LEFT JOIN pbp p USING (game_id)
  GROUP BY l.request_date
)
SELECT d.request_date, d.schedule_responses, d.schedule_usable,
       coalesce(c.games_listed, 0) AS games_listed,
       coalesce(c.games_with_document, 0) AS games_with_document,
       coalesce(c.pbp_responses, 0) AS pbp_responses,
       coalesce(c.pbp_unusable, 0) AS pbp_unusable
FROM per_date d LEFT JOIN coverage c USING (request_date)
"""


def daily_feed_health(schedule_feed: DataFrame, pbp_feed: DataFrame) -> DataFrame:
    """Per requested schedule date: responses, listings and document coverage."""
    sched = classify_schedule(schedule_feed).select(
        F.col("request_date").try_cast("date").alias("request_date"), "reason"
    )
    per_date = sched.groupBy("request_date").agg(
        F.count(F.lit(1)).alias("schedule_responses"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("schedule_usable"),
    )
    listed = (
        feeds.schedule_listings(schedule_feed)
        .filter(F.col("game_day_text") == F.col("request_date_text"))
        .select("request_date", "game_id")
        .distinct()
    )
    counts = pbp_game_counts(pbp_feed)
    coverage = (
        listed.join(counts, "game_id", "left")
        .groupBy("request_date")
        .agg(
            F.count(F.lit(1)).alias("games_listed"),
            F.count(F.when(F.col("usable") > 0, 1)).alias("games_with_document"),
            F.sum(F.coalesce(F.col("responses"), F.lit(0))).alias("pbp_responses"),
            F.sum(F.coalesce(F.col("responses") - F.col("usable"), F.lit(0))).alias("pbp_unusable"),
        )
    )
    out = per_date.join(coverage, "request_date", "left")
    return out.select(
        "request_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["schedule_responses", "schedule_usable", "games_listed",
                            "games_with_document", "pbp_responses", "pbp_unusable"]],
    )


def late_fetches(pbp_feed: DataFrame, hours: float = 48.0) -> DataFrame:
    """Usable responses fetched more than ``hours`` after the game's start."""
    df = feeds.with_document(pbp_feed).filter("usable")
    start = J.text("doc", "$.startTimeUTC").try_cast("timestamp_ntz")
    df = df.select("game_id", "fetched_at", start.alias("start_time_utc")).filter(
        F.col("start_time_utc").isNotNull()
    )
    start_utc = F.to_utc_timestamp(F.col("start_time_utc").cast("timestamp"), F.current_timezone())
    late = (F.unix_micros("fetched_at") - F.unix_micros(start_utc)) / F.lit(3_600_000_000.0)
    return df.select("game_id", "fetched_at", "start_time_utc", late.alias("hours_late")).filter(
        F.col("hours_late") > hours
    )


def _plays_fingerprint(plays: Column) -> Column:
    """SHA-256 of a plays value as canonical JSON; missing and null as []."""
    canonical = F.when(plays.isNull() | F.is_variant_null(plays), F.lit("[]")).otherwise(F.to_json(plays))
    return F.sha2(canonical, 256)


def stale_raw_documents(game_data: DataFrame, pbp_feed: DataFrame) -> DataFrame:
    """Raw rows whose stored plays differ from the latest usable response.

    Both sides are reduced to a fingerprint, a count and a state before the
    join, so the shuffle never carries whole documents.
    """
    documents = J.select_parsed(game_data, F.col("game_id"), J.parse_document("event").alias("doc"))
    documents = J.select_parsed(documents, F.col("game_id"), game_document(F.col("doc")).alias("g"))
    stored = documents.select(
        "game_id",
        _plays_fingerprint(J.sub("g", "$.plays")).alias("stored_fp"),
        J.text("g", "$.gameState").alias("stored_state"),
        J.array_length("g", "$.plays").alias("stored_plays"),
    )
    latest = feeds.latest_documents(pbp_feed).select(
        F.col("game_id").cast("string").alias("game_id"),
        _plays_fingerprint(J.sub("doc", "$.plays")).alias("feed_fp"),
        J.text("doc", "$.gameState").alias("feed_state"),
        J.array_length("doc", "$.plays").alias("feed_plays"),
        F.col("fetched_at").alias("feed_fetched_at"),
    )
    return (
        stored.join(latest, "game_id")
        .filter(F.col("stored_fp") != F.col("feed_fp"))
        .select("game_id", "stored_state", "feed_state", "stored_plays", "feed_plays", "feed_fetched_at")
    )
