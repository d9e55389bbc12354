"""A plain-Python daily load over the raw tables, written independently of
the Spark code, used as the expected result of the Spark jobs."""

from __future__ import annotations

import datetime as dt

from helpers import loads, rows


def trigger_dates(triggers, lag):
    out = set()
    for t in triggers:
        moment = dt.datetime.fromisoformat(t["time"].replace("Z", "+00:00"))
        out.add(moment.date() - dt.timedelta(days=lag))
    return out


def usable_schedules(schedule):
    out = []
    for s in schedule:
        doc = loads(s["body"])
        if s["status"] == 200 and isinstance(doc, dict) and isinstance(doc.get("gameWeek"), list):
            out.append((s, doc))
    return out


def latest_documents(pbp):
    best = {}
    for p in pbp:
        doc = loads(p["body"])
        if p["status"] != 200 or not isinstance(doc, dict):
            continue
        key = (p["fetched_at"], p["body"])
        if p["game_id"] not in best or key > best[p["game_id"]][0]:
            best[p["game_id"]] = (key, doc)
    return {g: v[1] for g, v in best.items()}


def id_text(entry):
    v = entry.get("id")
    return v if isinstance(v, str) else str(v)


def load_dates(dates, schedule, pbp):
    """Per date: status and the (game_id, object) rows written."""
    scheds = usable_schedules(schedule)
    docs = latest_documents(pbp)
    result = {}
    for d in dates:
        text = d.isoformat()
        mine = [(s, doc) for s, doc in scheds if s["request_date"] == text]
        entries = {}
        for s, doc in mine:
            for day in doc["gameWeek"]:
                if not isinstance(day, dict) or day.get("date") != text:
                    continue
                games = day.get("games")
                for entry in games if isinstance(games, list) else []:
                    if not isinstance(entry, dict) or entry.get("id") is None:
                        continue
                    try:
                        gid = int(str(entry["id"]))
                    except ValueError:
                        continue
                    key = (s["fetched_at"], s["body"])
                    if gid not in entries or key > entries[gid][0]:
                        entries[gid] = (key, entry)
        missing = [g for g in entries if g not in docs]
        if not mine or missing:
            status = "failed"
        elif not entries:
            status = "empty"
        else:
            status = "written"
        written = []
        if status == "written":
            for gid, (_, entry) in entries.items():
                obj = dict(entry)
                obj["partition_date"] = text
                obj["event"] = docs[gid]
                written.append((id_text(entry), obj))
        result[d] = (status, len(entries), len(missing), written)
    return result


def raw_table_after(dates, data_dir):
    schedule, pbp = rows(data_dir, "schedule_feed"), rows(data_dir, "pbp_feed")
    per_date = load_dates(dates, schedule, pbp)
    new = {}
    for d, (_, _, _, written) in per_date.items():
        for gid, obj in written:
            if gid not in new or d > new[gid][0]:
                new[gid] = (d, obj)
    table = {}
    for r in rows(data_dir, "game_data"):
        table[r["game_id"]] = (r["partition_date"], loads(r["event"]))
    table.update(new)
    return table, per_date
