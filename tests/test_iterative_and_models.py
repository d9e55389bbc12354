"""Ratings, network ranks and groups against direct computations; learned
models on held-out data; quality checks and publishing."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import collect, loads, rows
from python_models import expected_models
from rinkflow import jobs, runs
from rinkflow.plans import models as M
from rinkflow.sources import tables as T


def assist_pairs(plays):
    directed, undirected = Counter(), set()
    for p in plays:
        if p["type_desc_key"] != "goal":
            continue
        s, a1, a2 = p["scoring_player_id"], p["assist1_player_id"], p["assist2_player_id"]
        for a in (a1, a2):
            if a is not None and s is not None and a != s:
                directed[(a, s)] += 1
        for x, y in ((s, a1), (s, a2), (a1, a2)):
            if x is not None and y is not None and x != y:
                undirected.add((x, y))
    return directed, undirected


def test_pagerank_matches_power_iteration(spark, medium_dir):
    plays = expected_models(medium_dir)[4]
    edges, _ = assist_pairs(plays)
    nodes = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for (u, _), w in edges.items():
        out[u] += w
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, 0.15 / n) + 0.85 * sum(r[idx[u]] for u in nodes if out[u] == 0) / n
        for (u, v), w in edges.items():
            new[idx[v]] += 0.85 * r[idx[u]] * w / out[u]
        done = np.abs(new - r).sum() < 1e-14
        r = new
        if done:
            break
    got = {x["player_id"]: x["rank"] for x in collect(runs.assist_network_rank(spark, medium_dir))}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-8
    for node in nodes:
        assert abs(got[node] - r[idx[node]]) < 1e-9


def test_components_match_union_find(spark, medium_dir):
    plays = expected_models(medium_dir)[4]
    _, pairs = assist_pairs(plays)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {node: (min(ms), len(ms)) for ms in members.values() for node in ms}
    got = {r["player_id"]: (r["component_id"], r["component_size"]) for r in collect(runs.assist_components(spark, medium_dir))}
    assert got == expected


def test_elo_matches_sequential_updates(spark, medium_dir):
    results = [r for r in collect(runs.game_results(spark, medium_dir))
               if r["winner_team_id"] is not None and r["home_team_id"] is not None
               and r["away_team_id"] is not None and r["start_time_utc"] is not None]
    results.sort(key=lambda r: (r["start_time_utc"], r["game_id"]))
    rating, games = defaultdict(lambda: 1500.0), Counter()
    for r in results:
        h, a = r["home_team_id"], r["away_team_id"]
        e = 1 / (1 + 10 ** ((rating[a] - rating[h]) / 400))
        d = 20 * ((1.0 if r["winner_team_id"] == h else 0.0) - e)
        rating[h] += d
        rating[a] -= d
        games[h] += 1
        games[a] += 1
    got = {r["team_id"]: (r["rating"], r["games"]) for r in collect(runs.team_elo_ratings(spark, medium_dir))}
    assert set(got) == set(games)
    for t in games:
        assert abs(got[t][0] - rating[t]) < 1e-9 and got[t][1] == games[t]


def test_outcome_and_style_models_score_every_row(spark, medium_dir):
    out = collect(runs.game_outcome_model(spark, medium_dir))
    results = [r for r in collect(runs.game_results(spark, medium_dir)) if r["home_team_id"] is not None and r["away_team_id"] is not None]
    assert len(out) == len(results)
    assert all(0.0 <= r["p_home_win"] <= 1.0 for r in out)
    first = [r for r in out if r["home_prior_games"] == 0]
    assert all(r["home_win_pct"] == 0.5 for r in first)
    styles = collect(runs.player_style_clusters(spark, medium_dir))
    assert styles and all(0 <= r["style"] < 4 for r in styles)
    assert len({r["player_id"] for r in styles}) == len(styles)


def test_build_publishes_passing_tables_and_keeps_old_ones(spark, small_dir):
    store = runs.fresh_store(spark, "build-test")
    raw = T.game_data(spark, small_dir)
    first = {r.table_name: r for r in jobs.build_models(store, raw).collect()}
    assert all(r.contract_ok for r in first.values())
    published = {n for n, r in first.items() if r.published}
    before = {n: store.location(n) for n in published}
    # A second build over input whose plays repeat every event fails the plays key.
    doubled = raw.withColumn(
        "event", F.regexp_replace("event", r'"plays": \[', '"plays": [{"eventId": 1}, {"eventId": 1}, ')
    )
    second = {r.table_name: r for r in jobs.build_models(store, doubled).collect()}
    assert not second["plays"].key_ok and not second["plays"].published
    if "plays" in before:
        assert store.location("plays") == before["plays"]
    assert store.location("games") != before.get("games")
    docs = collect(jobs.table_docs(store))
    assert len(docs) == 105 and all(d["description"] for d in docs)


def test_bad_cast_publishes_nothing(spark, small_dir):
    store = runs.fresh_store(spark, "build-fail")
    raw = T.game_data(spark, small_dir).withColumn("event", F.regexp_replace("event", r'"gameType": 2', '"gameType": "two"'))
    with pytest.raises(Exception):
        jobs.build_models(store, raw).collect()
    assert not any(store.exists(n) for n in jobs.MODEL_ORDER)


def test_play_by_play_streams(spark, medium_dir):
    pbp = rows(medium_dir, "pbp_feed")
    best = {}
    for p in pbp:
        doc = loads(p["body"])
        if p["status"] == 200 and isinstance(doc, dict):
            if p["game_id"] not in best or (p["fetched_at"], p["body"]) > best[p["game_id"]][0]:
                best[p["game_id"]] = ((p["fetched_at"], p["body"]), doc)
    board = {r["game_id"]: r for r in collect(runs.live_score_stream(spark, medium_dir))}
    assert set(board) == set(best)
    for gid, (key, doc) in best.items():
        assert board[gid]["fetched_at"] == key[0]
        assert board[gid]["game_state"] == doc.get("gameState")
    dedup = collect(runs.fetch_dedup_stream(spark, medium_dir))
    assert len(dedup) == len({(p["game_id"], p["fetched_at"], p["status"], p["body"]) for p in pbp})
    hourly = Counter()
    for p in pbp:
        hourly[(p["game_id"], p["fetched_at"].replace(minute=0, second=0, microsecond=0))] += 1
    got = {(r["game_id"], r["window_start"]): r["responses"] for r in collect(runs.hourly_fetch_counts_stream(spark, medium_dir))}
    assert got == dict(hourly)


def test_team_attribute_history(spark, medium_dir):
    from python_models import path, typed
    from rinkflow.plans.columns import TEAMS

    stg, games, *_ = expected_models(medium_dir)
    raw = {r["game_id"]: loads(r["event"]) for r in rows(medium_dir, "game_data")}
    apps = defaultdict(list)
    for g in games:
        doc = raw[g["game_id"]]
        for home, key in ((False, "awayTeam"), (True, "homeTeam")):
            team = doc.get(key) if key in doc else (doc.get("event") or {}).get(key)
            attrs = tuple(typed(path(team, c.source), c.dtype) for c in TEAMS)
            if attrs[0] is not None and g["start_time_utc"] is not None:
                apps[attrs[0]].append((g["start_time_utc"], g["game_id"], home, attrs[1:]))
    expected = set()
    for tid, ls in apps.items():
        ls.sort()
        runs_ = []
        for a in ls:
            if runs_ and runs_[-1][0] == a[3]:
                runs_[-1][2] += 1
            else:
                runs_.append([a[3], a[0], 1])
        for i, (attrs, start, n) in enumerate(runs_):
            nxt = runs_[i + 1][1] if i + 1 < len(runs_) else None
            expected.add((tid, attrs, start, nxt, n))
    got = {(r["team_id"], tuple(r[c.name] for c in TEAMS[1:]), r["valid_from"], r["valid_to"], r["games"])
           for r in collect(runs.team_attribute_history(spark, medium_dir))}
    assert got == expected


def test_published_game_tables_join_without_shuffle(spark, small_dir):
    store = runs.fresh_store(spark, "bucketed")
    jobs.build_models(store, T.game_data(spark, small_dir)).collect()
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = store.read("plays").join(store.read("roster"), "game_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Bucketed: true" in plan and "Exchange hashpartitioning" not in plan
        expected = T.game_data(spark, small_dir).transform(M.stg_games)
        assert joined.count() == M.plays(expected).join(M.roster(expected), "game_id").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
