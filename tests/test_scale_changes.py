"""Results stay whole when a table's shape or the session's width changes."""

from __future__ import annotations

import datetime as dt
import json
import tracemalloc

import pyarrow as pa
import pytest

from rinkflow import jobs, runs
from rinkflow.plans import graph, raw_audits
from rinkflow.session import configure
from rinkflow.sources import feeds, tables


def test_models_keep_every_row_when_the_shuffle_width_changes(spark, small_dir):
    store, width = runs.fresh_store(spark, "width"), spark.conf.get("spark.sql.shuffle.partitions")
    raw = tables.game_data(spark, small_dir)
    try:
        for partitions in ("4", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            jobs.build_models(store, raw)
            plays = store.read("plays")
            assert plays.groupBy("game_id").count().agg({"count": "sum"}).first()[0] == plays.count() > 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", width)


def test_streams_read_a_table_of_several_files(spark, small_dir, tmp_path):
    tables.pbp_feed(spark, small_dir).repartition(3).write.parquet(str(tmp_path / "pbp_feed.parquet"))
    rows = lambda folder: sorted(map(str, runs.live_score_stream(spark, folder).collect()))
    assert rows(str(tmp_path)) == rows(small_dir) != []


def test_an_unfinished_ranking_is_an_error(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 2.0), (3, 2, 1.0)], "src int, dst int, w double")
    with pytest.raises(RuntimeError, match="converge"):
        graph.pagerank(edges, steps_per_round=1, max_rounds=1)


def test_schedule_listings_do_not_repeat_the_response(spark):
    # Made-up responses: two of one moment, of which the greater text counts, and an earlier one.
    def response(state: str, hour: int) -> tuple:
        games = [{"id": i, "gameState": state} for i in range(200)]
        return "2024-10-01", dt.datetime(2024, 10, 2, hour), 200, json.dumps({"gameWeek": [{"date": "2024-10-01", "games": games}]})

    feed = spark.createDataFrame([response("FUT", 9), response("LIVE", 9), response("OFF", 8)], tables.SCHEDULE_FEED)
    listings = feeds.schedule_listings(feed)
    assert listings.count() == 600
    assert max(len(str(r)) for r in listings.drop("entry").collect()) < 400
    latest = feeds.latest_entries(listings, ["game_id"]).selectExpr("variant_get(entry, '$.gameState', 'string') AS state", "listings")
    assert {tuple(r) for r in latest.collect()} == {("LIVE", 3)}


def test_the_path_inventory_holds_one_document_at_a_time():
    batch = pa.record_batch([pa.array([json.dumps({"id": i, "note": "x" * 100_000}) for i in range(100)])], ["event"])
    tracemalloc.start()
    try:
        found = [r for b in raw_audits._inventory_partition(iter([batch])) for r in b.to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert {(r["path"], r["json_type"], r["occurrences"], r["documents"]) for r in found} == {
        ("$", "object", 100, 100), ("$.id", "number", 100, 100), ("$.note", "string", 100, 100)
    }
    assert peak < batch.nbytes / 4


def test_a_task_reads_few_documents_at_a_time(spark):
    settings = [f"spark.sql.{s}" for s in ("parquet.columnarReaderBatchSize", "files.maxPartitionBytes", "adaptive.advisoryPartitionSizeInBytes")]
    fresh = configure(spark.newSession())
    batch, read, shuffled = (int(fresh.conf.get(s).removesuffix("m")) for s in settings)
    assert batch <= 512 and read <= 32 and shuffled <= 16
