"""The fetch sources against a folder of recorded responses, built from the
raw feed tables: fetching then loading gives the same raw table as loading
from the feed tables."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from helpers import rows
from python_loads import latest_documents, load_dates, raw_table_after, trigger_dates
from rinkflow import jobs, runs
from rinkflow.sources import http
from rinkflow.sources import tables as T


def recorded_folder(tmp_path, data_dir, dates):
    """One schedule file per date listing that date's chosen entries, and
    one play-by-play file per game holding its latest usable document."""
    schedule, pbp = rows(data_dir, "schedule_feed"), rows(data_dir, "pbp_feed")
    per_date = load_dates(dates, schedule, pbp)
    root = tmp_path / "feed"
    (root / "schedule").mkdir(parents=True)
    entries = {}
    for d in dates:
        listed = [e for s in schedule if s["request_date"] == d.isoformat() and s["status"] == 200
                  for e in _day_entries(s["body"], d.isoformat())]
        best = {}
        for fetched, body, e in sorted(listed, key=lambda x: (x[0], x[1])):
            best[int(str(e["id"]))] = e
        if per_date[d][0] != "failed" or best:
            week = {"gameWeek": [{"date": d.isoformat(), "games": list(best.values())}]}
            (root / "schedule" / f"{d.isoformat()}.json").write_text(json.dumps(week))
        entries.update(best)
    for gid, doc in latest_documents(pbp).items():
        folder = root / "gamecenter" / str(gid)
        folder.mkdir(parents=True, exist_ok=True)
        (folder / "play-by-play.json").write_text(json.dumps(doc))
    return str(root)


def _day_entries(body, day):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return []
    if not isinstance(doc, dict) or not isinstance(doc.get("gameWeek"), list):
        return []
    out = []
    for d in doc["gameWeek"]:
        if isinstance(d, dict) and d.get("date") == day and isinstance(d.get("games"), list):
            out += [("", body, e) for e in d["games"] if isinstance(e, dict) and e.get("id") is not None]
    return out


def test_missing_responses_are_recorded_not_raised(spark, tmp_path):
    dates = spark.createDataFrame([("2024-10-01",)], "d string").select(F.to_date("d").alias("target_date"))
    got = http.fetch_schedules(dates, str(tmp_path)).collect()
    assert [(r.request_date, r.status, r.body) for r in got] == [("2024-10-01", 404, None)]


def test_stream_of_triggers_fetching_its_own_feeds(spark, small_dir, tmp_path):
    from rinkflow.streaming import feeds as ST

    dates = trigger_dates(rows(small_dir, "trigger_log"), 1)
    base = recorded_folder(tmp_path, small_dir, dates)
    store = runs.fresh_store(spark, "fetch-stream")
    triggers = ST.read_stream(spark, small_dir, "trigger_log", "trigger_log.parquet")
    ST.incremental_ingest(store, triggers, None, None, T.game_data(spark, small_dir),
                          f"{store.root}/_checkpoint", base=base)
    expected, _ = raw_table_after(dates, small_dir)
    got = jobs.raw_table(store).read()
    assert {r.game_id: (r.partition_date, json.loads(r.event)) for r in got.collect()} == expected
