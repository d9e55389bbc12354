"""Scoring corrections and goal alerts against a plain-Python reading of every response."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from helpers import collect, loads, rows
from rinkflow import runs
from rinkflow.sources import tables as T


def goals_of(doc):
    found = {}
    for p in doc.get("plays") or []:
        if p.get("typeDescKey") == "goal" and p.get("eventId") is not None:
            found[int(p["eventId"])] = p
    return found


def usable(data_dir):
    for p in rows(data_dir, "pbp_feed"):
        doc = loads(p["body"])
        if p["status"] == 200 and isinstance(doc, dict):
            yield p["game_id"], p["fetched_at"], p["body"], doc


def number(value):
    return None if value is None else int(value)


def credits(play):
    details = play.get("details") or {}
    return [number(details.get(k)) for k in ("scoringPlayerId", "assist1PlayerId", "assist2PlayerId")]


@pytest.fixture(params=["medium", "odd"])
def data_dir(request, medium_dir, odd_dir):
    return medium_dir if request.param == "medium" else odd_dir


def corrections(responses):
    greatest = defaultdict(dict)
    for game, at, body, doc in responses:
        if doc.get("gameState") in ("OFF", "FINAL"):
            greatest[game][at] = max(greatest[game].get(at, ("",)), (body, ), key=lambda x: x[0])
    out = []
    for game, found in greatest.items():
        moments = sorted(found)
        for earlier, later in zip(moments, moments[1:]):
            old, new = (goals_of(loads(found[m][0])) for m in (earlier, later))
            for event in old.keys() | new.keys():
                a, b = (credits(side[event]) if event in side else None for side in (old, new))
                if a != b:
                    change = "added" if a is None else "removed" if b is None else "changed"
                    out.append((game, event, later, change, *(x for pair in zip(a or [None] * 3, b or [None] * 3) for x in pair)))
    return sorted(map(repr, out))


def test_scoring_corrections(spark, data_dir):
    got = sorted(repr(tuple(r.values())) for r in collect(runs.scoring_corrections(spark, data_dir)))
    assert got == corrections(usable(data_dir)) != []


def alerts(responses):
    first = {}
    for game, at, body, doc in responses:
        for event, play in goals_of(doc).items():
            kept = first.get((game, event))
            if kept is None or at < kept[0] or (at == kept[0] and body > kept[1]):
                first[game, event] = (at, body, play)
    out = {}
    for key, (at, _, play) in first.items():
        details = play.get("details") or {}
        numbers = [number(details.get(k)) for k in ("eventOwnerTeamId", "scoringPlayerId", "awayScore", "homeScore")]
        out[key] = (at, number((play.get("periodDescriptor") or {}).get("number")), play.get("timeInPeriod"), *numbers)
    return out


def test_goal_alerts(spark, data_dir):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in runs.goal_alerts_stream(spark, data_dir).collect()}
    assert got == alerts(usable(data_dir)) != {}
