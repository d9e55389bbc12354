"""Upkeep of stored tables against a plain-Python rebuild and reload."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from helpers import collect, loads, rows
from python_loads import load_dates, raw_table_after, trigger_dates
from rinkflow import jobs, runs
from rinkflow.plans import models
from rinkflow.plans.columns import PRIMARY_KEYS
from rinkflow.sources import tables as T


@pytest.fixture(scope="module", params=["medium", "odd"])
def data_dir(request, medium_dir, odd_dir):
    return medium_dir if request.param == "medium" else odd_dir


def as_rows(df) -> Counter:
    return Counter(map(repr, df.select(sorted(df.columns)).collect()))


def test_refresh_equals_two_whole_builds(spark, data_dir):
    raw = T.game_data(spark, data_dir)
    old = {n: as_rows(models.build_all(raw)[n]) for n in PRIMARY_KEYS}
    loaded = runs.ingest_to_table(spark, data_dir)
    new = {n: as_rows(models.build_all(loaded)[n]) for n in PRIMARY_KEYS}
    got = {r["table_name"]: r for r in collect(runs.refresh_changed_games(spark, data_dir))}
    assert set(got) == set(PRIMARY_KEYS)
    for name, keys in PRIMARY_KEYS.items():
        counts = Counter(tuple(r) for r in models.build_all(loaded)[name].select(*keys).collect())
        assert got[name] == {
            "table_name": name, "rows_before": old[name].total(), "rows_removed": (old[name] - new[name]).total(),
            "rows_added": (new[name] - old[name]).total(), "rows_after": new[name].total(),
            "key_ok": all(n == 1 and None not in k for k, n in counts.items()),
        }


def test_reload_stale_games(spark, data_dir):
    latest = {}
    for p in rows(data_dir, "pbp_feed"):
        doc = loads(p["body"])
        if p["status"] == 200 and isinstance(doc, dict):
            latest[str(p["game_id"])] = max(latest.get(str(p["game_id"]), (dt.datetime.min, "")), (p["fetched_at"], p["body"]))
    expected = {}
    for r in rows(data_dir, "game_data"):
        root = loads(r["event"])
        wrapped = isinstance(root, dict) and isinstance(root.get("event"), dict)
        stored = root["event"] if wrapped else root if isinstance(root, dict) else {}
        reloaded = False
        if r["game_id"] in latest:
            feed = loads(latest[r["game_id"]][1])
            done = lambda d: d.get("gameState") in ("OFF", "FINAL")
            reloaded = (stored.get("plays") or []) != (feed.get("plays") or []) and not (done(stored) and not done(feed))
            if reloaded:
                root = {**root, "event": feed} if wrapped else feed
        expected[r["game_id"]] = (r["partition_date"], root, reloaded)
    got = collect(runs.reload_stale_games(spark, data_dir))
    assert len(got) == len(expected) and any(r["reloaded"] for r in got)
    assert {r["game_id"]: (r["partition_date"], loads(r["event"]), r["reloaded"]) for r in got} == expected


def test_old_versions_go_after_their_grace_period(spark, medium_dir):
    got = {(r["table_name"], r["grace_seconds"]): (r["removed"], r["kept"], r["row_count"]) for r in collect(runs.remove_old_versions(spark, medium_dir))}
    table, _ = raw_table_after(trigger_dates(rows(medium_dir, "trigger_log"), 1), medium_dir)
    for name in ("games", "roster", "plays"):
        count = got[name, 0][2]
        assert got[name, 86_400] == (0, 3, count) and got[name, 0] == (2, 1, count)
    assert got["games", 0][2] == len(table)


def test_versions_of_other_stores_stay(spark):
    store = runs.fresh_store(spark, "owners")
    store.write("t", spark.range(3))
    other = type(store)(spark, store.root, store.database)
    other.write("t", spark.range(4))
    assert other.remove_old_versions("t", 0) == (0, 2) and store.remove_old_versions("t", 0) == (0, 2)
    assert store.read("t").count() == 4


def test_restore_from_lake(spark, data_dir):
    """The lake holds the dates that loaded whole, each game once per date."""
    per_date = load_dates(trigger_dates(rows(data_dir, "trigger_log"), 2), rows(data_dir, "schedule_feed"), rows(data_dir, "pbp_feed"))
    lake = {}
    for date in sorted(per_date):
        lake |= {game: (date, event) for game, event in per_date[date][3]}
    stored = {r["game_id"]: r["partition_date"] for r in rows(data_dir, "game_data")}
    expected = {g: (*lake[g], "restored" if g in stored else "new") for g in lake} | {g: (d, None, "lost") for g, d in stored.items() if g not in lake}
    got = collect(runs.restore_from_lake(spark, data_dir))
    assert len(got) == len(expected)
    assert {r["game_id"]: (r["partition_date"], loads(r["event"]), r["status"]) for r in got} == expected


@pytest.mark.parametrize("which", ["small", "medium"])
def test_load_history(spark, which, small_dir, medium_dir):
    """Replays every run on the responses that it could know."""
    data_dir = small_dir if which == "small" else medium_dir
    schedule, pbp = rows(data_dir, "schedule_feed"), rows(data_dir, "pbp_feed")
    runs_at = {}
    for t in rows(data_dir, "trigger_log"):
        runs_at.setdefault(t["arrived_at"], []).append(t)
    versions = {}
    for at in sorted(runs_at):
        dates = trigger_dates(runs_at[at], 1)
        wanted = [s for s in schedule if s["fetched_at"] <= at and s["request_date"] in {d.isoformat() for d in dates}]
        if not wanted:
            continue
        per_date = load_dates(dates, wanted, [p for p in pbp if p["fetched_at"] <= at])
        for date in sorted(per_date):
            for game, event in per_date[date][3]:
                found = versions.setdefault(game, [])
                if found and found[-1][0] == at:
                    found.pop()
                if not found or found[-1][1:] != (date, event):
                    found.append((at, date, event))
    expected = {
        (game, at): (found[i + 1][0] if i + 1 < len(found) else None, date, event["event"].get("gameState"), event)
        for game, found in versions.items() for i, (at, date, event) in enumerate(found)
    }
    got = collect(runs.load_history(spark, data_dir))
    assert len(got) == len(expected)
    assert {(r["game_id"], r["valid_from"]): (r["valid_to"], r["partition_date"], r["game_state"], loads(r["event"])) for r in got} == expected


def test_undescribed_tables_are_not_taken_for_empty_ones(spark, medium_dir):
    # A team's logo changes during the season, so teams fails its key check and isn't published.
    store = runs.fresh_store(spark, "docs")
    built = {r.table_name: r.published for r in jobs.build_models(store, T.game_data(spark, medium_dir)).collect()}
    jobs.store_descriptions(store)
    docs = jobs.table_docs(store).collect()
    assert {n: store.exists(n) for n in built} == built
    assert len(docs) == 105 and all(r.description for r in docs)
