"""Ready-to-run queries over a folder of raw tables.

Each function takes a Spark session and the folder holding the raw Parquet
tables (``trigger_log``, ``schedule_feed``, ``pbp_feed``, ``game_data``) and
returns the query's result as a DataFrame. Jobs that write (table loads,
lake loads, model builds, streams) write into a fresh folder under the
session's ``spark.checkpoint.dir`` and return what they published.

In production the analytics read the published model tables; here each
query derives the models it needs from the raw ``game_data`` table so that
it can run on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow import jobs, upkeep
from rinkflow.functions import json as J
from rinkflow.functions.dates import RAW_TABLE_LAG_DAYS
from rinkflow.operators import ingest, quality
from rinkflow.plans import analytics as AN
from rinkflow.plans import feed_audits as FA
from rinkflow.plans import goal_reports as GO
from rinkflow.plans import graph as GR
from rinkflow.plans import learning as ML
from rinkflow.plans import load_history as LH
from rinkflow.plans import penalties as PN
from rinkflow.plans import play_values as PV
from rinkflow.plans import models as M
from rinkflow.plans import ratings as RT
from rinkflow.plans import raw_audits as RA
from rinkflow.plans import shifts as SH
from rinkflow.plans.columns import MODELS, PRIMARY_KEYS
from rinkflow.session import configure, scratch_path
from rinkflow.sinks.tables import TableStore
from rinkflow.sources import feeds
from rinkflow.sources import tables as T
from rinkflow.streaming import feeds as ST

# Default range of the backfill: the whole 2024-25 season.
BACKFILL_START = "2024-09-21"
BACKFILL_END = "2025-06-20"


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return T.read_table(spark, data_dir, name)


def _stg(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.stg_games(_raw(spark, data_dir, "game_data"))


def fresh_store(spark: SparkSession, name: str) -> TableStore:
    """A new table store (folder and catalog database) for one run."""
    configure(spark)
    return TableStore(spark, scratch_path(spark, name), f"rinkflow_{uuid.uuid4().hex[:10]}")


# The five models and the team-object union.

def stg_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stg(spark, data_dir)


def games(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.games(_stg(spark, data_dir))


def teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.teams(_stg(spark, data_dir))


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roster(_stg(spark, data_dir))


def plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.plays(_stg(spark, data_dir))


def team_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.team_union(_stg(spark, data_dir))


# Quality checks and the model build.

def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, "models")
    return jobs.build_models(store, _raw(spark, data_dir, "game_data"))


def contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compares the frames that a build would write; nothing is read or written for it."""
    built = M.build_all(_raw(spark, data_dir, "game_data"))
    rows = [p for name in jobs.MODEL_ORDER for p in quality.contract_problems(name, built[name].schema, MODELS[name])]
    return spark.createDataFrame(rows, quality.CONTRACT_PROBLEMS)


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    built = M.build_all(_raw(spark, data_dir, "game_data"))
    out = None
    for name, keys in PRIMARY_KEYS.items():
        v = quality.key_violations(built[name], keys, name)
        out = v if out is None else out.unionByName(v)
    return out


def accepted_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    g = M.games(_stg(spark, data_dir))
    return quality.accepted_values(g, "game_type_id", quality.ACCEPTED_GAME_TYPES, "games")


def table_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, "models")
    jobs.build_models(store, _raw(spark, data_dir, "game_data")).collect()
    jobs.store_descriptions(store)
    return jobs.table_docs(store)


# Loads.

def ingest_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, "raw")
    return jobs.ingest_to_table(
        store,
        _raw(spark, data_dir, "trigger_log"),
        _raw(spark, data_dir, "schedule_feed"),
        _raw(spark, data_dir, "pbp_feed"),
        seed=_raw(spark, data_dir, "game_data"),
    )


def backfill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, "raw")
    return jobs.backfill_dates(
        store,
        BACKFILL_START,
        BACKFILL_END,
        _raw(spark, data_dir, "schedule_feed"),
        _raw(spark, data_dir, "pbp_feed"),
        seed=_raw(spark, data_dir, "game_data"),
    )


def ingest_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return jobs.ingest_to_lake(
        scratch_path(spark, "lake"),
        _raw(spark, data_dir, "trigger_log"),
        _raw(spark, data_dir, "schedule_feed"),
        _raw(spark, data_dir, "pbp_feed"),
    )


# Upkeep of stored tables. Each starts from a store that holds the tables as they were.

def _stored_raw_table(spark: SparkSession, data_dir: str, name: str) -> TableStore:
    store = fresh_store(spark, name)
    jobs.raw_table(store).create(_raw(spark, data_dir, "game_data"))
    return store


def refresh_changed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The models of the raw table, then the loads of all triggers, then a refresh of the changed games."""
    store = _stored_raw_table(spark, data_dir, "refresh")
    for name, path in jobs.stage_models(store, jobs.raw_table(store).read()).items():
        jobs.publish_model(store, name, path)
    dates = ingest.trigger_target_dates(_raw(spark, data_dir, "trigger_log"), RAW_TABLE_LAG_DAYS)
    upkeep.load_changes(store, dates, *_feeds(spark, data_dir))
    return upkeep.refresh_models(store)


def reload_stale_games(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _stored_raw_table(spark, data_dir, "reload")
    return upkeep.reload_stale_games(store, _raw(spark, data_dir, "pbp_feed"))


def restore_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the lake for all triggers, then rebuilds a raw table from it."""
    root = scratch_path(spark, "lake")
    jobs.ingest_to_lake(root, _raw(spark, data_dir, "trigger_log"), *_feeds(spark, data_dir))
    return upkeep.restore_from_lake(fresh_store(spark, "restored"), root, _raw(spark, data_dir, "game_data"))


def remove_old_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds games, roster and plays three times, the last time without publishing, then cleans up
    with a grace period of a day and with none."""
    store, tables = fresh_store(spark, "versions"), ["games", "roster", "plays"]
    game_data = _raw(spark, data_dir, "game_data")
    dates = ingest.trigger_target_dates(_raw(spark, data_dir, "trigger_log"), RAW_TABLE_LAG_DAYS)
    loaded = ingest.upsert(game_data, ingest.DailyLoad(dates, *_feeds(spark, data_dir)).raw_rows())
    loaded = store.read_staged(store.stage("loaded", loaded))
    for source, publishes in ((game_data, True), (loaded, True), (loaded, False)):
        paths = jobs.stage_models(store, source)
        for name in tables if publishes else ():
            jobs.publish_model(store, name, paths[name])
    rows = [
        (name, grace, *store.remove_old_versions(name, grace), store.read(name).count())
        for grace in (86_400, 0) for name in tables
    ]
    return spark.createDataFrame(rows, "table_name string, grace_seconds int, removed int, kept int, row_count bigint")


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return LH.load_history(_raw(spark, data_dir, "trigger_log"), *_feeds(spark, data_dir))


# Feed summaries and audits.

def _feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _raw(spark, data_dir, "schedule_feed"), _raw(spark, data_dir, "pbp_feed")


def schedule_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.schedule_games(_raw(spark, data_dir, "schedule_feed"))


def _load(spark: SparkSession, data_dir: str, lag_days: int) -> ingest.DailyLoad:
    dates = ingest.trigger_target_dates(_raw(spark, data_dir, "trigger_log"), lag_days)
    return ingest.DailyLoad(dates, *_feeds(spark, data_dir))


def game_enrichment(spark: SparkSession, data_dir: str, lag_days: int = RAW_TABLE_LAG_DAYS) -> DataFrame:
    return FA.game_enrichment(_load(spark, data_dir, lag_days))


def ingest_counts(spark: SparkSession, data_dir: str, lag_days: int = RAW_TABLE_LAG_DAYS) -> DataFrame:
    return _load(spark, data_dir, lag_days).status


def lake_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.lake_readback(ingest_to_lake(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, "feeds")
    return jobs.split_feeds(store, *_feeds(spark, data_dir))


def latest_game_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.latest_game_documents(_raw(spark, data_dir, "pbp_feed"))


def missing_play_by_play(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.missing_play_by_play(*_feeds(spark, data_dir))


def orphan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.orphan_documents(*_feeds(spark, data_dir))


def schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.schedule_changes(_raw(spark, data_dir, "schedule_feed"))


def daily_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.daily_feed_health(*_feeds(spark, data_dir))


def late_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.late_fetches(_raw(spark, data_dir, "pbp_feed"))


def scoring_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return GO.scoring_corrections(_raw(spark, data_dir, "pbp_feed"))


def stale_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.stale_raw_documents(_raw(spark, data_dir, "game_data"), _raw(spark, data_dir, "pbp_feed"))


# Raw-table audits.

def game_date_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return RA.game_date_moves(_raw(spark, data_dir, "game_data"))


def layout_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return RA.layout_census(_raw(spark, data_dir, "game_data"))


def document_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return RA.document_key_inventory(_raw(spark, data_dir, "game_data"))


# Game, team and player analytics.

def _models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return M.build_all(_raw(spark, data_dir, "game_data"))


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.game_results(_raw(spark, data_dir, "game_data"))


def _player_log(m: dict[str, DataFrame]) -> DataFrame:
    return AN.player_game_log(m["roster"], m["plays"])


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return _results(spark, data_dir)


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.team_standings(_results(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.head_to_head(_results(spark, data_dir))


def team_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return AN.team_game_stats(m["games"], m["plays"])


def player_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _player_log(_models(spark, data_dir))


def player_scoring_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return AN.player_scoring_leaders(_player_log(m), m["games"], m["roster"])


def goalie_save_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.goalie_save_pct(_models(spark, data_dir)["plays"])


def faceoff_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.faceoff_win_rates(_models(spark, data_dir)["plays"])


def penalty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.penalty_summary(_models(spark, data_dir)["plays"])


def strength_state_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return AN.strength_state_goals(m["games"], m["plays"])


def season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return AN.season_rollup(m["games"], m["plays"])


def venue_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.venue_usage(_stg(spark, data_dir))


def score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return AN.score_audit(m["games"], m["plays"])


def comeback_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.comeback_wins(_results(spark, data_dir), score_audit(spark, data_dir))


def season_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return AN.season_total_audit(m["games"], m["plays"])


def shot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return AN.shot_gaps(m["games"], m["plays"])


def point_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return AN.point_streaks(_player_log(m), m["games"])


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return AN.player_directory(m["roster"], m["games"])


def player_team_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return AN.player_team_moves(m["roster"], m["games"])


def team_rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.team_rest_days(_models(spark, data_dir)["games"])


def roster_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return AN.roster_integrity(m["roster"], m["plays"])


def sweater_number_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.sweater_number_conflicts(_models(spark, data_dir)["roster"])


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.approx_distinct_players(_models(spark, data_dir)["roster"])


def shot_location_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.shot_location_grid(_models(spark, data_dir)["plays"])


def shot_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.shot_distance_quantiles(_models(spark, data_dir)["plays"])


def power_play_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return AN.power_play_conversion(m["games"], m["plays"])


# Sequential ratings, networks and learned models.

def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.team_elo_ratings(_results(spark, data_dir))


def assist_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return GR.assist_network_rank(_models(spark, data_dir)["plays"])


def assist_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return GR.assist_components(_models(spark, data_dir)["plays"])


def expected_goals_model(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return ML.expected_goals_model(m["games"], m["plays"])


def game_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return ML.game_outcome_model(_results(spark, data_dir), AN.team_game_stats(m["games"], m["plays"]))


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return ML.player_style_clusters(_player_log(m), m["roster"])


# Streams. Each reads its raw table from data_dir as a file stream and runs
# until the available files are consumed.

def _stream_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    path = T.table_path(data_dir, name)
    if spark.read.schema(T.SCHEMAS[name]).parquet(path).inputFiles()[0].endswith(f"/{name}.parquet"):
        return ST.read_stream(spark, data_dir, name, f"{name}.parquet")
    return ST.read_stream(spark, path, name, "*.parquet")


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, "stream-ingest")
    ST.incremental_ingest(
        store,
        _stream_source(spark, data_dir, "trigger_log"),
        *_feeds(spark, data_dir),
        seed=_raw(spark, data_dir, "game_data"),
        checkpoint=f"{store.root}/_checkpoint",
    )
    return jobs.raw_table(store).read()


def live_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, "stream-scores")
    ST.live_score_stream(store, _stream_source(spark, data_dir, "pbp_feed"), f"{store.root}/_checkpoint")
    return store.read("scoreboard")


def goal_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, "stream-goals")
    ST.goal_alerts_stream(store, _stream_source(spark, data_dir, "pbp_feed"), f"{store.root}/_checkpoint")
    return store.read("goal_alerts")


def fetch_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream-dedup")
    ST.fetch_dedup_stream(f"{out}/table", _stream_source(spark, data_dir, "pbp_feed"), f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/table").select("game_id", "fetched_at", "status", "body_md5")


def hourly_fetch_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, "stream-hourly")
    ST.hourly_fetch_counts_stream(store, _stream_source(spark, data_dir, "pbp_feed"), f"{store.root}/_checkpoint")
    return store.read("hourly_fetch_counts")


def team_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the history and replaces the stored history table in full."""
    store = fresh_store(spark, "history")
    return store.write("team_attribute_history", AN.team_attribute_history(_stg(spark, data_dir)))


# Intermediate operators, exposed for inspection of a load or a model build.

def raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table as stored, read with its declared schema."""
    return _raw(spark, data_dir, "game_data")


def model_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table read back through the catalog after a build."""
    store = fresh_store(spark, "models")
    jobs.build_models(store, _raw(spark, data_dir, "game_data")).collect()
    return store.read("stg_games")


def schedule_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every game entry of every usable schedule response, with its day."""
    listings = feeds.schedule_listings(_raw(spark, data_dir, "schedule_feed"))
    return listings.select(
        "request_date", "fetched_at", "game_day", "game_id", F.to_json("entry").alias("entry")
    )


def raw_envelope(spark: SparkSession, data_dir: str, lag_days: int = RAW_TABLE_LAG_DAYS) -> DataFrame:
    """The raw-table rows the daily loads of all triggers would upsert."""
    return _load(spark, data_dir, lag_days).raw_rows()


def plays_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of each staged game's plays, as JSON text."""
    return M.unnest_plays(_stg(spark, data_dir)).select("game_id", F.to_json("_play").alias("play"))


def roster_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of each staged game's roster spots, as JSON text."""
    spots = _stg(spark, data_dir).select("game_id", F.explode(J.array("roster_spots")).alias("_spot"))
    return spots.select("game_id", F.to_json("_spot").alias("spot"))


def team_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven team attributes of both sides of every staged game, before
    the distinct that makes the teams table."""
    sides = M.team_sides(_stg(spark, data_dir), "game_id")
    return sides.select("game_id", "home", *M.team_columns(F.col("team")))


def team_shot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return AN.team_shot_share(m["games"], m["plays"])


def goalie_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return AN.goalie_game_log(m["plays"], m["roster"])


def scoring_first_results(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return AN.scoring_first_results(_results(spark, data_dir), m["games"], m["plays"])


def penalty_box_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return PN.penalty_box_timeline(m["games"], m["plays"])


# Shift charts.

def shift_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.shift_pairs(_raw(spark, data_dir, "shift_charts"))


def on_ice_goal_differential(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.on_ice_goal_differential(_raw(spark, data_dir, "shift_charts"), _models(spark, data_dir)["plays"])


def adjusted_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return SH.adjusted_plus_minus(_raw(spark, data_dir, "shift_charts"), m["plays"], m["games"])


def play_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return PV.play_values(_models(spark, data_dir)["plays"])
