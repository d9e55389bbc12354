"""Play-by-play streams fed in reverse fetch order, in several files, with a
restart from the checkpoint between files; the final tables must equal the
batch answers over the whole feed."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import shutil
import uuid
from collections import Counter

import pytest

from helpers import collect, loads, rows
from rinkflow import runs
from rinkflow.session import scratch_path
from rinkflow.sources import tables as T
from rinkflow.streaming import feeds as ST


def land_in_pieces(spark, data_dir, tmp_path, pieces=3):
    """Write the feed's rows, latest fetches first, as separate files."""
    feed = T.pbp_feed(spark, data_dir).orderBy("fetched_at", ascending=False).collect()
    size = -(-len(feed) // pieces)
    landing = tmp_path / "landing"
    landing.mkdir()
    files = []
    for i in range(pieces):
        part = feed[i * size:(i + 1) * size]
        out = tmp_path / f"piece-{i}"
        spark.createDataFrame(part, T.PBP_FEED).coalesce(1).write.parquet(str(out))
        src = next(p for p in os.listdir(out) if p.endswith(".parquet"))
        files.append((out / src, f"pbp_feed-{i}-{uuid.uuid4().hex}.parquet"))
    return landing, files


def run_with_restarts(spark, landing, files, start):
    for src, name in files:
        shutil.copy(src, landing / name)
        start()


def test_streams_in_reverse_order_with_restarts(spark, medium_dir, tmp_path):
    landing, files = land_in_pieces(spark, medium_dir, tmp_path)
    store = runs.fresh_store(spark, "streams")
    out = scratch_path(spark, "dedup")

    def start():
        ST.live_score_stream(store, ST.read_stream(spark, str(landing), "pbp_feed"), f"{store.root}/_ck_scores")
        ST.hourly_fetch_counts_stream(store, ST.read_stream(spark, str(landing), "pbp_feed"), f"{store.root}/_ck_hourly")
        ST.fetch_dedup_stream(f"{out}/table", ST.read_stream(spark, str(landing), "pbp_feed"), f"{out}/_ck")

    run_with_restarts(spark, landing, files, start)
    # A copy of every row of the first file arrives again, last.
    src, _ = files[0]
    shutil.copy(src, landing / f"pbp_feed-copy-{uuid.uuid4().hex}.parquet")
    start()

    pbp = rows(medium_dir, "pbp_feed")
    best = {}
    for p in pbp:
        if p["status"] == 200 and isinstance(loads(p["body"]), dict):
            key = (p["fetched_at"], p["body"])
            if p["game_id"] not in best or key > best[p["game_id"]]:
                best[p["game_id"]] = key
    board = {r["game_id"]: r["fetched_at"] for r in collect(store.read("scoreboard"))}
    assert board == {g: k[0] for g, k in best.items()}

    hourly = Counter((p["game_id"], p["fetched_at"].replace(minute=0, second=0, microsecond=0)) for p in pbp)
    first_file = {(r.game_id, r.fetched_at.replace(minute=0, second=0, microsecond=0))
                  for r in spark.read.parquet(str(src)).collect()}
    got = {(r["game_id"], r["window_start"]): r["responses"] for r in collect(store.read("hourly_fetch_counts"))}
    # Late rows count, so the copied file's rows count twice.
    copies = Counter((r.game_id, r.fetched_at.replace(minute=0, second=0, microsecond=0))
                     for r in spark.read.parquet(str(src)).collect())
    assert got == {k: hourly[k] + copies.get(k, 0) for k in hourly}
    assert first_file <= set(got)

    dedup = spark.read.parquet(f"{out}/table").collect()
    assert len(dedup) == len({(p["game_id"], p["fetched_at"], p["status"], p["body"]) for p in pbp})


def made_up_response(seconds, away_score, padding="", player=7):
    """A made-up response with four goals; the padding comes first in its text, so it decides which text is greater."""
    goals = [
        {"eventId": i, "typeDescKey": "goal", "details": {"scoringPlayerId": player, "awayScore": i}} for i in range(1, 5)
    ]
    body = json.dumps({"a": padding, "gameState": "LIVE", "awayTeam": {"score": away_score}, "plays": goals})
    return 1, dt.datetime(2025, 1, 1, 0, 0, seconds), 200, body


STREAMS = {"scoreboard": ST.live_score_stream, "goal_alerts": ST.goal_alerts_stream}


@pytest.mark.parametrize("table", STREAMS)
def test_responses_of_one_moment_are_settled_by_their_text(spark, tmp_path, table):
    store = runs.fresh_store(spark, "moments")
    batches = [
        [made_up_response(5, 1, "b", 11), made_up_response(5, 2, "c", 12), made_up_response(5, 1, "b", 11)],
        [made_up_response(5, 3, "a", 13)],
        [made_up_response(5, 4, "d", 14)],
    ]
    seen = []
    for batch in batches:
        spark.createDataFrame(batch, T.PBP_FEED).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        STREAMS[table](store, ST.read_stream(spark, str(tmp_path / "landing"), "pbp_feed", "*.parquet"), str(tmp_path / "checkpoint"))
        column = "away_score" if table == "scoreboard" else "scorer_id"
        seen.append({r[column] for r in store.read(table).collect()})
    assert seen == ([{2}, {2}, {4}] if table == "scoreboard" else [{12}, {12}, {14}])


@pytest.mark.parametrize("table", STREAMS)
def test_streams_hold_no_response_texts_in_their_state(spark, tmp_path, table):
    noise = random.Random(1)
    batch = [made_up_response(s, s, f"{noise.getrandbits(400_000):x}") for s in range(10)]
    spark.createDataFrame(batch, T.PBP_FEED).write.parquet(str(tmp_path / "landing"))
    STREAMS[table](
        runs.fresh_store(spark, "state"), ST.read_stream(spark, str(tmp_path / "landing"), "pbp_feed", "*.parquet"), str(tmp_path / "checkpoint")
    )
    assert sum(p.stat().st_size for p in (tmp_path / "checkpoint").rglob("*") if p.is_file()) < 40_000
