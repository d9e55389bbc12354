"""A plain-Python reading of the raw game documents into the five models,
written independently of the Spark code."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

from helpers import loads, rows
from rinkflow.functions.json import SURROGATE_KEY_NULL
from rinkflow.plans.columns import PLAYS, ROSTER, STG_GAMES, TEAMS

TRUE = {"true", "t", "yes", "on", "1"}
FALSE = {"false", "f", "no", "off", "0"}


def text_of(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, sort_keys=True, separators=(",", ":"))
    return str(v)


def int_of(t):
    return None if t is None else int(t.strip())


def path(obj, dotted):
    for part in dotted.split("."):
        if not isinstance(obj, dict) or part not in obj:
            return None
        obj = obj[part]
    return obj


def doc_key(doc, key):
    if not isinstance(doc, dict):
        return None
    if key in doc:
        return doc[key]
    ev = doc.get("event")
    return ev.get(key) if isinstance(ev, dict) else None


def typed(v, dtype):
    t = text_of(v)
    if dtype == "int":
        return int_of(t)
    if dtype == "boolean":
        if t is None:
            return None
        s = t.strip().lower()
        return True if s in TRUE else False if s in FALSE else "bad"
    return t


def expected_models(data_dir):
    stg, games, teams, roster, plays = [], [], set(), [], []
    for r in rows(data_dir, "game_data"):
        doc = loads(r["event"])
        s = {"game_id": r["game_id"], "partition_date": r["partition_date"]}
        for c in STG_GAMES:
            if c.source is None or c.dtype in ("variant", "timestamp_ntz"):
                continue
            head, _, rest = c.source.partition(".")
            v = doc_key(doc, head)
            s[c.name] = typed(path(v, rest) if rest else v, c.dtype)
        s["game_type"] = {1: "Preseason", 2: "Regular Season", 3: "Playoffs"}.get(s["game_type_id"], "Unknown")
        stg.append(s)
        away, home = doc_key(doc, "awayTeam"), doc_key(doc, "homeTeam")
        start = doc_key(doc, "startTimeUTC")
        start = None if start is None else dt.datetime.fromisoformat(re.sub(r"(Z|[+-]\d\d:\d\d)$", "", start))
        games.append({"game_id": r["game_id"], "season_id": s["season_id"], "game_type_id": s["game_type_id"],
                      "game_type": s["game_type"], "start_time_utc": start,
                      "away_team_id": int_of(text_of(path(away, "id"))),
                      "home_team_id": int_of(text_of(path(home, "id")))})
        for team in (away, home):
            teams.add(tuple(typed(path(team, c.source), c.dtype) for c in TEAMS))
        for spot in doc_key(doc, "rosterSpots") or []:
            roster.append({"game_id": r["game_id"], **{c.name: typed(path(spot, c.source), c.dtype)
                                                        for c in ROSTER if c.source}})
        for play in doc_key(doc, "plays") or []:
            p = {"game_id": r["game_id"]}
            for c in PLAYS:
                if c.source:
                    p[c.name] = typed(path(play, c.source), c.dtype)
            eid = text_of(path(play, "eventId"))
            key = f"{r['game_id']}-{eid if eid is not None else SURROGATE_KEY_NULL}"
            p["game_play_id"] = hashlib.md5(key.encode()).hexdigest()
            plays.append(p)
    return stg, games, teams, roster, plays


