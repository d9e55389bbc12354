"""End-to-end jobs: the daily loads, the backfill and the model build.

Each job reads its inputs as DataFrames, computes its result lazily and
writes it to new version folders or to named lake objects before anything is
published, so a failure part-way publishes nothing and a rerun with the same
inputs gives the same tables.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.functions.dates import LAKE_LAG_DAYS, RAW_TABLE_LAG_DAYS, lake_object_path
from rinkflow.operators import ingest, quality
from rinkflow.plans import feed_audits, models
from rinkflow.plans.columns import MODEL_DOCS, MODELS, PRIMARY_KEYS, schema_of
from rinkflow.sinks import lake
from rinkflow.sinks.partitioned import PartitionedTable
from rinkflow.sinks.tables import TableStore
from rinkflow.sources import http

log = logging.getLogger("rinkflow")

RAW_TABLE = "game_data"
RAW_COLUMNS = ["game_id", "partition_date", "event"]
MODEL_ORDER = ["stg_games", "games", "teams", "roster", "plays"]
BUILD_SUMMARY = "table_name string, row_count bigint, contract_ok boolean, key_ok boolean, published boolean"


def log_date_status(status: DataFrame, load_name: str) -> list:
    """Log games listed and written per date; returns the (small) rows.

    The status frame has one row per target date, so it is bounded by the
    number of dates loaded, not by the data volume.
    """
    rows = status.orderBy("target_date").collect()
    for r in rows:
        log.info(
            "%s %s: %s listed, %s written, %s missing documents (%s)",
            load_name, r.target_date, r.games_listed, r.games_written, r.missing_documents, r.status,
        )
    failed = [str(r.target_date) for r in rows if r.status == "failed"]
    if failed:
        log.warning("%s skipped %d dates with a missing schedule or document: %s",
                    load_name, len(failed), ", ".join(failed))
    return rows


def upsert_raw_table(store: TableStore, seed: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Upsert ``new_rows`` into the store's raw table by game_id.

    ``seed`` is the current raw table when the store holds none yet; the
    first load writes it merged with the new rows. Later upserts rewrite
    only the date partitions that gain or lose rows, so a replay of the same
    rows rewrites the same partitions.
    """
    raw = raw_table(store)
    if raw.exists():
        return raw.upsert(new_rows.select(*RAW_COLUMNS))
    if seed is None:
        raise ValueError("no raw table to upsert into")
    # First load into this store: merge with the seed and write once.
    return raw.create(ingest.upsert(seed.select(*RAW_COLUMNS), new_rows.select(*RAW_COLUMNS)))


def raw_table(store: TableStore) -> PartitionedTable:
    """The raw table of a store: keyed by game_id, partitioned by date."""
    return PartitionedTable(store, RAW_TABLE, "game_id", "partition_date", RAW_COLUMNS)


def load_dates_into_table(
    store: TableStore,
    dates: DataFrame,
    schedule_feed: DataFrame,
    pbp_feed: DataFrame,
    seed: DataFrame | None = None,
    name: str = "raw-table load",
) -> tuple[DataFrame, DataFrame]:
    """Load the given target dates into the raw table.

    Returns (published raw table, per-date status).
    """
    with ingest.DailyLoad(dates, schedule_feed, pbp_feed) as load:
        log_date_status(load.status, name)
        table = upsert_raw_table(store, seed, load.raw_rows())
    return table, load.status


def ingest_to_table(
    store: TableStore,
    trigger_log: DataFrame,
    schedule_feed: DataFrame,
    pbp_feed: DataFrame,
    seed: DataFrame | None = None,
    lag_days: int = RAW_TABLE_LAG_DAYS,
) -> DataFrame:
    """Daily raw-table load for every trigger; returns the whole raw table."""
    dates = ingest.trigger_target_dates(trigger_log, lag_days)
    table, _ = load_dates_into_table(store, dates, schedule_feed, pbp_feed, seed)
    return table


def backfill_dates(
    store: TableStore,
    start_date: str,
    end_date: str,
    schedule_feed: DataFrame,
    pbp_feed: DataFrame,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Load every date of an inclusive range at once; returns the raw table."""
    dates = ingest.date_range(store.spark, start_date, end_date)
    table, _ = load_dates_into_table(store, dates, schedule_feed, pbp_feed, seed, "backfill")
    return table


def ingest_to_lake(
    lake_root: str,
    trigger_log: DataFrame,
    schedule_feed: DataFrame,
    pbp_feed: DataFrame,
    lag_days: int = LAKE_LAG_DAYS,
) -> DataFrame:
    """Daily lake load for every trigger: one JSON object per (date, game).

    Returns the lake's objects after the run (object_path, partition_date,
    game_id, body).
    """
    dates = ingest.trigger_target_dates(trigger_log, lag_days)
    with ingest.DailyLoad(dates, schedule_feed, pbp_feed) as load:
        log_date_status(load.status, "lake load")
        objects = load.written().select(
            lake_object_path(F.col("partition_date"), F.col("game_id")).alias("object_path"),
            F.col("event").alias("body"),
        )
        written = lake.write_objects(objects, lake_root).agg(F.count(F.lit(1)).alias("n")).collect()[0]["n"]
    log.info("lake load wrote %d objects", written)
    return lake.read_objects(pbp_feed.sparkSession, lake_root)


# Models keyed by game are bucketed by game_id so that game-level joins and
# aggregates over the published tables need no shuffle.
GAME_BUCKETED = {"stg_games", "games", "roster", "plays"}


def model_buckets(store: TableStore, name: str) -> int:
    """Bucket count of a game-keyed model: that of the published table, which
    every later version must keep, or the session's shuffle width at first."""
    return store.bucket_count(name) or int(store.spark.conf.get("spark.sql.shuffle.partitions"))


def stage_models(store: TableStore, game_data: DataFrame) -> dict[str, str]:
    """Write staging once (bucketed by game_id), then the four base tables
    read from the written staging; returns each model's unpublished folder.

    The base tables are row-wise functions of staging, so reading staging
    as bucketed files keeps its partitioning and the bucketed writes of
    games, roster and plays need no further shuffle.
    """
    n = model_buckets(store, "stg_games")
    staged_path = store.stage("stg_games", models.stg_games(game_data), ["game_id"], n)
    staged, entry = store.read_bucketed(staged_path, "stg_games", ["game_id"], n)
    paths = {"stg_games": staged_path}
    builders = {"games": models.games, "teams": models.teams, "roster": models.roster, "plays": models.plays}
    def stage(name: str) -> str:
        bucket_by = ["game_id"] if name in GAME_BUCKETED else None
        return store.stage(name, builders[name](staged), bucket_by, model_buckets(store, name))

    try:
        # The four writes are independent jobs; submitting them together lets
        # the scheduler fill idle executors while one job waits on another.
        with ThreadPoolExecutor(max_workers=len(builders)) as pool:
            staged_paths = dict(zip(MODEL_ORDER[1:], pool.map(stage, MODEL_ORDER[1:])))
    finally:
        store.forget(entry)
    paths.update(staged_paths)
    return paths


def publish_model(store: TableStore, name: str, path: str) -> None:
    """Point readers of a model at a staged version of it."""
    bucket_by = ["game_id"] if name in GAME_BUCKETED else None
    store.publish(name, path, MODELS[name], MODEL_DOCS[name], bucket_by, model_buckets(store, name))


def build_models(store: TableStore, game_data: DataFrame) -> DataFrame:
    """Rebuild the five models and publish each one that passes its checks.

    Staging is written once and the four base tables read the written copy.
    All five are written before any is published, so a value that cannot be
    cast fails the run with nothing published. A table whose contract or key
    check fails keeps its previous version.
    """
    paths = stage_models(store, game_data)

    def check(name: str) -> tuple[bool, int, bool]:
        built = store.read_staged(paths[name])
        contract_ok = not quality.contract_problems(name, built.schema, MODELS[name])
        rows, key_ok = quality.key_summary(built, PRIMARY_KEYS.get(name))
        return contract_ok, rows, key_ok

    with ThreadPoolExecutor(max_workers=len(MODEL_ORDER)) as pool:
        checks = dict(zip(MODEL_ORDER, pool.map(check, MODEL_ORDER)))
    results = []
    for name in MODEL_ORDER:
        contract_ok, rows, key_ok = checks[name]
        published = contract_ok and key_ok
        if published:
            publish_model(store, name, paths[name])
        else:
            log.warning("model %s not published (contract_ok=%s, key_ok=%s)", name, contract_ok, key_ok)
        results.append((name, rows, contract_ok, key_ok, published))
    return store.spark.createDataFrame(results, BUILD_SUMMARY)


#: Ends the name of a catalog entry that only describes a model.
DESCRIBED = "__described"


def described_name(store: TableStore, name: str) -> str:
    """Catalog entry that carries a model's descriptions: its table, once it was published."""
    return name if store.exists(name) else name + DESCRIBED


def store_descriptions(store: TableStore) -> None:
    """Make the catalog describe all models.

    Published tables carry their descriptions. A model that was never published
    gets an entry under a name of its own, so that no reader takes it for an
    empty table.
    """
    for name in MODEL_ORDER:
        entry = described_name(store, name)
        if not store.exists(entry):
            empty = store.spark.createDataFrame([], schema_of(MODELS[name]))
            store.publish(entry, store.stage(entry, empty), MODELS[name], MODEL_DOCS[name])


def table_docs(store: TableStore) -> DataFrame:
    """Descriptions stored in the catalog for the five models and their columns."""
    rows = []
    for name in MODEL_ORDER:
        entry = described_name(store, name)
        table = store.spark.catalog.getTable(f"{store.database}.{entry}")
        rows.append((name, 0, None, None, table.description))
        fields = {f.name: f for f in store.read(entry).schema.fields}
        for pos, col in enumerate(store.spark.catalog.listColumns(f"{store.database}.{entry}"), start=1):
            rows.append((name, pos, col.name, quality.type_name(fields[col.name].dataType), col.description))
    schema = "table_name string, position int, column_name string, data_type string, description string"
    return store.spark.createDataFrame(rows, schema)


def split_feeds(store: TableStore, schedule_feed: DataFrame, pbp_feed: DataFrame) -> DataFrame:
    """Write usable responses of both feeds to their own tables and the rest
    to a quarantine table with one reason each; returns the quarantine."""
    sched = feed_audits.classify_schedule(schedule_feed)
    pbp = feed_audits.classify_pbp(pbp_feed)
    raw_cols = ["fetched_at", "status", "body"]
    store.write("usable_schedule_feed", sched.filter(F.col("reason").isNull()).select("request_date", *raw_cols))
    store.write("usable_pbp_feed", pbp.filter(F.col("reason").isNull()).select("game_id", *raw_cols))
    return store.write("feed_quarantine", feed_audits.quarantine(schedule_feed, pbp_feed))


def fetch_feeds(store: TableStore, dates: DataFrame, base: str) -> tuple[DataFrame, DataFrame]:
    """Fetch the schedules of ``dates`` and the play-by-play of every game
    they list, and stage both as feed tables before anything reads them, so
    a second action never fetches again and a failed fetch writes nothing."""
    sched = store.read_staged(store.stage("fetched_schedule_feed", http.fetch_schedules(dates, base)))
    games = ingest.scheduled_games(dates, sched).select("game_id")
    pbp = store.read_staged(store.stage("fetched_pbp_feed", http.fetch_play_by_play(games, base)))
    return sched, pbp


def fetch_and_load(
    store: TableStore,
    dates: DataFrame,
    base: str,
    seed: DataFrame | None = None,
) -> DataFrame:
    """The daily raw-table load against the live feeds (or a folder of
    recorded responses): fetch, stage, then load as from the feed tables."""
    sched, pbp = fetch_feeds(store, dates, base)
    table, _ = load_dates_into_table(store, dates, sched, pbp, seed, "fetched load")
    return table
