"""Feed and raw-table audits against plain-Python readings of the tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from helpers import collect, loads, rows
from python_loads import latest_documents, usable_schedules
from rinkflow import runs


def usable_pbp(p):
    return p["status"] == 200 and isinstance(loads(p["body"]), dict)


def listings(data_dir):
    out = []
    for s, doc in usable_schedules(rows(data_dir, "schedule_feed")):
        for day in doc["gameWeek"]:
            games = day.get("games") if isinstance(day, dict) else None
            for e in games if isinstance(games, list) else []:
                if not isinstance(e, dict) or e.get("id") is None:
                    continue
                out.append((s, day.get("date"), int(str(e["id"])), e))
    return out


@pytest.fixture(params=["medium", "odd"])
def data_dir(request, medium_dir, odd_dir):
    return medium_dir if request.param == "medium" else odd_dir


def test_latest_game_documents(spark, data_dir):
    pbp = rows(data_dir, "pbp_feed")
    docs = latest_documents(pbp)
    got = {r["game_id"]: r for r in collect(runs.latest_game_documents(spark, data_dir))}
    assert set(got) == set(docs)
    for gid, doc in docs.items():
        r = got[gid]
        assert loads(r["body"]) == doc
        assert r["responses"] == sum(p["game_id"] == gid for p in pbp)
        assert r["usable_responses"] == sum(p["game_id"] == gid and usable_pbp(p) for p in pbp)
        plays = doc.get("plays")
        assert r["plays_count"] == (len(plays) if isinstance(plays, list) else 0)


def test_schedule_games(spark, data_dir):
    best, count = {}, Counter()
    for s, day, gid, e in listings(data_dir):
        key = (s["request_date"], day, gid)
        count[key] += 1
        if key not in best or (s["fetched_at"], s["body"]) > best[key][0]:
            best[key] = ((s["fetched_at"], s["body"]), e)
    got = collect(runs.schedule_games(spark, data_dir))
    assert len(got) == len(best)
    for r in got:
        key = (r["request_date"].isoformat(), r["game_day"].isoformat(), r["game_id"])
        (fetched, _), e = best[key]
        assert r["fetched_at"] == fetched and r["listings"] == count[key]
        assert r["game_state"] == e.get("gameState")
        assert r["home_team_id"] == (e.get("homeTeam") or {}).get("id")


def quarantine_reason(feed, row):
    if row["status"] != 200:
        return "http_status"
    if row["body"] is None or not row["body"].strip():
        return "no_body"
    doc = loads(row["body"])
    if not isinstance(doc, dict):
        return "bad_json"
    if feed == "schedule":
        return None if isinstance(doc.get("gameWeek"), list) else "missing_key"
    v = doc.get("id")
    ok = isinstance(v, int) and not isinstance(v, bool) and v == row["game_id"]
    return None if ok else "missing_key"


def test_feed_quarantine(spark, data_dir):
    expected = Counter()
    for feed, name, key in [("schedule", "schedule_feed", "request_date"), ("pbp", "pbp_feed", "game_id")]:
        for r in rows(data_dir, name):
            reason = quarantine_reason(feed, r)
            if reason:
                body = r["body"]
                expected[(feed, str(r[key]), r["status"], reason, None if body is None else len(body))] += 1
    got = Counter(
        (r["feed"], r["request_key"], r["status"], r["reason"], r["body_chars"])
        for r in collect(runs.feed_quarantine(spark, data_dir))
    )
    assert got == expected


def test_missing_and_orphan_documents(spark, data_dir):
    pbp = rows(data_dir, "pbp_feed")
    have = {p["game_id"] for p in pbp if usable_pbp(p)}
    pairs = {(gid, day) for _, day, gid, _ in listings(data_dir) if gid not in have}
    got = {(r["game_id"], r["game_day"].isoformat() if r["game_day"] else None): r
           for r in collect(runs.missing_play_by_play(spark, data_dir))}
    assert set(got) == pairs
    for (gid, _), r in got.items():
        assert r["failed_fetches"] == sum(p["game_id"] == gid for p in pbp)
    listed = {gid for _, _, gid, _ in listings(data_dir)}
    orphans = {p["game_id"] for p in pbp if usable_pbp(p) and p["game_id"] not in listed}
    assert {r["game_id"] for r in collect(runs.orphan_documents(spark, data_dir))} == orphans


def test_schedule_changes(spark, data_dir):
    per_game = defaultdict(list)
    for s, day, gid, e in listings(data_dir):
        per_game[gid].append((s["fetched_at"], s["request_date"], day, s["body"],
                              (day, e.get("startTimeUTC"), e.get("gameState"), e.get("gameScheduleState"))))
    expected = Counter()
    fields = ["game_day", "start_time_utc", "game_state", "game_schedule_state"]
    for gid, ls in per_game.items():
        ls.sort(key=lambda x: tuple((v is None, str(v)) for v in x[:4] + x[4][1:]))
        for prev, cur in zip(ls, ls[1:]):
            for f, a, b in zip(fields, prev[4], cur[4]):
                if a != b:
                    expected[(gid, cur[0], cur[1], f, a, b)] += 1
    got = Counter(
        (r["game_id"], r["fetched_at"], r["request_date"].isoformat(), r["field"], r["old_value"], r["new_value"])
        for r in collect(runs.schedule_changes(spark, data_dir))
    )
    assert got == expected


def test_daily_feed_health(spark, data_dir):
    sched, pbp = rows(data_dir, "schedule_feed"), rows(data_dir, "pbp_feed")
    got = {r["request_date"].isoformat(): r for r in collect(runs.daily_feed_health(spark, data_dir))}
    assert set(got) == {s["request_date"] for s in sched}
    for d, r in got.items():
        assert r["schedule_responses"] == sum(s["request_date"] == d for s in sched)
        listed = {gid for s, day, gid, _ in listings(data_dir) if s["request_date"] == d and day == d}
        assert r["games_listed"] == len(listed)
        assert r["games_with_document"] == len({p["game_id"] for p in pbp if p["game_id"] in listed and usable_pbp(p)})
        assert r["pbp_responses"] == sum(p["game_id"] in listed for p in pbp)


def test_late_fetches(spark, data_dir):
    expected = Counter()
    for p in rows(data_dir, "pbp_feed"):
        doc = loads(p["body"])
        if p["status"] != 200 or not isinstance(doc, dict) or not isinstance(doc.get("startTimeUTC"), str):
            continue
        text = re.sub(r"(Z|[+-]\d\d:\d\d)$", "", doc["startTimeUTC"])
        start = dt.datetime.fromisoformat(text)
        hours = (p["fetched_at"] - start).total_seconds() / 3600
        if hours > 48:
            expected[(p["game_id"], p["fetched_at"], round(hours, 6))] += 1
    got = Counter((r["game_id"], r["fetched_at"], round(r["hours_late"], 6))
                  for r in runs.late_fetches(spark, data_dir).collect())
    assert got == expected


def game_document(doc):
    if isinstance(doc, dict) and isinstance(doc.get("event"), dict):
        return doc["event"]
    return doc


def test_stale_raw_documents(spark, data_dir):
    latest = latest_documents(rows(data_dir, "pbp_feed"))
    expected = {}
    for r in rows(data_dir, "game_data"):
        g = game_document(loads(r["event"]))
        feed = latest.get(int(r["game_id"])) if r["game_id"].isdigit() else None
        if feed is None or not isinstance(g, dict):
            continue
        stored, new = g.get("plays") or [], feed.get("plays") or []
        if stored != new:
            expected[r["game_id"]] = (len(stored), len(new))
    got = {r["game_id"]: (r["stored_plays"], r["feed_plays"]) for r in collect(runs.stale_raw_documents(spark, data_dir))}
    assert got == expected


def test_layout_census_and_date_moves(spark, data_dir):
    raw = rows(data_dir, "game_data")
    census = {r["partition_date"]: r for r in collect(runs.layout_census(spark, data_dir))}
    assert sum(r["rows"] for r in census.values()) == len(raw)
    for d, r in census.items():
        mine = [loads(x["event"]) for x in raw if x["partition_date"] == d]
        wrapped = sum(isinstance(m, dict) and isinstance(m.get("event"), dict) for m in mine)
        unreadable = sum(not isinstance(m, dict) for m in mine)
        assert (r["wrapped"], r["unreadable"], r["root_layout"]) == (wrapped, unreadable, len(mine) - wrapped - unreadable)
    moves = {r["game_id"]: r["days_moved"] for r in collect(runs.game_date_moves(spark, data_dir))}
    for x in raw:
        doc = loads(x["event"])
        gd = None
        if isinstance(doc, dict):
            gd = doc.get("gameDate", (doc.get("event") or {}).get("gameDate") if isinstance(doc.get("event"), dict) else None)
        if isinstance(gd, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", gd) and x["partition_date"]:
            days = (dt.date.fromisoformat(gd) - x["partition_date"]).days
            assert moves.get(x["game_id"], 0) == days


def walk(value, path, found):
    kind = ("object" if isinstance(value, dict) else "array" if isinstance(value, list)
            else "null" if value is None else "boolean" if isinstance(value, bool)
            else "string" if isinstance(value, str) else "number")
    found.append((path, kind))
    if isinstance(value, dict):
        for k, v in value.items():
            walk(v, f"{path}.{k}", found)
    elif isinstance(value, list):
        for v in value:
            walk(v, f"{path}[*]", found)


def test_document_key_inventory(spark, small_dir):
    occurrences, documents = Counter(), Counter()
    for r in rows(small_dir, "game_data"):
        doc = loads(r["event"])
        if not isinstance(doc, dict):
            continue
        found = []
        walk(game_document(doc), "$", found)
        occurrences.update(found)
        documents.update(set(found))
    got = {(r["path"], r["json_type"]): (r["occurrences"], r["documents"])
           for r in collect(runs.document_key_inventory(spark, small_dir))}
    assert got == {k: (occurrences[k], documents[k]) for k in occurrences}
