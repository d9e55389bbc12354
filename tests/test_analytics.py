"""Analytics against plain-Python computations over the Python reading of
the same raw documents."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from helpers import collect, loads, rows
from python_models import expected_models, int_of, text_of
from rinkflow import runs


@pytest.fixture(scope="module", params=["medium", "odd"])
def case(request, medium_dir, odd_dir):
    data_dir = medium_dir if request.param == "medium" else odd_dir
    stg, games, teams, roster, plays = expected_models(data_dir)
    return data_dir, {g["game_id"]: g for g in games}, roster, plays


def nl(v):
    """Sort key placing NULLs last."""
    return (v is None, v if v is not None else 0)


def ordered_plays(plays, game_id):
    mine = [p for p in plays if p["game_id"] == game_id]
    return sorted(mine, key=lambda p: (nl(p["sort_order"]), nl(p["event_id"])))


def test_team_game_stats(spark, case):
    data_dir, games, _, plays = case
    got = {(r["game_id"], r["team_id"]): r for r in collect(runs.team_game_stats(spark, data_dir))}
    expected = set()
    for g in games.values():
        for team in (g["away_team_id"], g["home_team_id"]):
            if team is None:
                continue
            expected.add((g["game_id"], team))
            mine = [p for p in plays if p["game_id"] == g["game_id"] and p["event_owner_team_id"] == team]
            t = Counter(p["type_desc_key"] for p in mine)
            r = got[(g["game_id"], team)]
            assert r["goals"] == t["goal"] and r["shots_on_goal"] == t["goal"] + t["shot-on-goal"]
            assert r["hits"] == t["hit"] and r["faceoff_wins"] == t["faceoff"] and r["blocks"] == t["blocked-shot"]
            assert r["penalty_minutes"] == sum(p["duration"] or 0 for p in mine if p["type_desc_key"] == "penalty")
    assert set(got) == expected


def python_player_log(roster, plays):
    listed = defaultdict(list)
    for r in roster:
        if r["player_id"] is not None:
            listed[(r["game_id"], r["player_id"])].append(r["team_id"])
    out = {}
    for (gid, pid), teams in listed.items():
        out[(gid, pid)] = Counter(team=min([t for t in teams if t is not None], default=None))
    for p in plays:
        def credit(role, pid, amount=1):
            if pid is not None and (p["game_id"], pid) in out:
                out[(p["game_id"], pid)][role] += amount
        credit("goals", p["scoring_player_id"])
        credit("assists", p["assist1_player_id"])
        if p["assist2_player_id"] != p["assist1_player_id"]:
            credit("assists", p["assist2_player_id"])
        if p["type_desc_key"] == "shot-on-goal":
            credit("shots", p["shooting_player_id"])
        if p["type_desc_key"] == "goal":
            credit("shots", p["scoring_player_id"])
        credit("hits", p["hitting_player_id"])
        credit("blocks", p["blocking_player_id"])
        credit("penalty_minutes", p["committed_by_player_id"], p["duration"] or 0)
        credit("faceoff_wins", p["winning_player_id"])
        credit("faceoff_losses", p["losing_player_id"])
    return out


def test_player_game_log(spark, case):
    data_dir, _, roster, plays = case
    ref = python_player_log(roster, plays)
    got = {(r["game_id"], r["player_id"]): r for r in collect(runs.player_game_log(spark, data_dir))}
    assert set(got) == set(ref)
    for k, c in ref.items():
        r = got[k]
        assert r["team_id"] == c["team"]
        for col in ["goals", "assists", "shots", "hits", "blocks", "penalty_minutes", "faceoff_wins", "faceoff_losses"]:
            assert r[col] == c[col], (k, col)
        assert r["points"] == c["goals"] + c["assists"]


def test_score_audit_and_comebacks(spark, case):
    data_dir, games, _, plays = case
    expected = Counter()
    for gid, g in games.items():
        h = a = 0
        for p in ordered_plays(plays, gid):
            if p["type_desc_key"] != "goal":
                continue
            h += p["event_owner_team_id"] is not None and p["event_owner_team_id"] == g["home_team_id"]
            a += p["event_owner_team_id"] is not None and p["event_owner_team_id"] == g["away_team_id"]
            ok = p["home_score"] == h and p["away_score"] == a
            expected[(gid, p["event_id"], p["event_owner_team_id"], h, a, ok)] += 1
    got = Counter((r["game_id"], r["event_id"], r["team_id"], r["home_count"], r["away_count"], r["consistent"])
                  for r in collect(runs.score_audit(spark, data_dir)))
    assert got == expected
    results = {r["game_id"]: r for r in collect(runs.game_results(spark, data_dir))}
    audit = collect(runs.score_audit(spark, data_dir))
    comebacks = {}
    for r in results.values():
        if r["winner_team_id"] is None:
            continue
        home_won = r["winner_team_id"] == r["home_team_id"]
        deficits = [(x["away_count"] - x["home_count"]) if home_won else (x["home_count"] - x["away_count"])
                    for x in audit if x["game_id"] == r["game_id"]]
        if deficits and max(deficits) >= 2:
            comebacks[r["game_id"]] = max(deficits)
    assert {r["game_id"]: r["max_deficit"] for r in collect(runs.comeback_wins(spark, data_dir))} == comebacks


def test_game_results_and_standings(spark, case):
    data_dir = case[0]
    expected = {}
    for raw in rows(data_dir, "game_data"):
        doc = loads(raw["event"])
        g = doc["event"] if isinstance(doc, dict) and isinstance(doc.get("event"), dict) else doc
        if not isinstance(g, dict) or g.get("gameState") not in ("OFF", "FINAL"):
            continue
        ag, hg = int_of(text_of((g.get("awayTeam") or {}).get("score"))), int_of(text_of((g.get("homeTeam") or {}).get("score")))
        aid, hid = (g.get("awayTeam") or {}).get("id"), (g.get("homeTeam") or {}).get("id")
        win = None if ag is None or hg is None or ag == hg else (aid if ag > hg else hid)
        expected[raw["game_id"]] = (ag, hg, win, (g.get("gameOutcome") or {}).get("lastPeriodType"), g.get("gameType"), aid, hid, text_of(g.get("season")))
    got = {r["game_id"]: r for r in collect(runs.game_results(spark, data_dir))}
    assert {k: (r["away_goals"], r["home_goals"], r["winner_team_id"], r["last_period_type"], r["game_type_id"],
                r["away_team_id"], r["home_team_id"], r["season_id"]) for k, r in got.items()} == expected
    table = defaultdict(Counter)
    for ag, hg, win, lpt, gt, aid, hid, season in expected.values():
        if gt != 2 or aid is None or hid is None:
            continue
        for team, opp, gf, ga in ((hid, aid, hg, ag), (aid, hid, ag, hg)):
            c = table[(season, team)]
            c["gp"] += 1
            c["w"] += win == team
            c["l"] += win == opp and lpt in (None, "REG")
            c["otl"] += win == opp and lpt in ("OT", "SO")
            c["gf"] += gf or 0
            c["ga"] += ga or 0
    got = {(r["season_id"], r["team_id"]): r for r in collect(runs.team_standings(spark, data_dir))}
    assert set(got) == set(table)
    for k, c in table.items():
        r = got[k]
        assert (r["games_played"], r["wins"], r["losses"], r["ot_losses"], r["points"], r["goals_for"], r["goals_against"]) == (
            c["gp"], c["w"], c["l"], c["otl"], 2 * c["w"] + c["otl"], c["gf"], c["ga"])


def test_shot_gaps(spark, case):
    data_dir, games, _, plays = case
    expected = Counter()
    kinds = {"shot-on-goal", "missed-shot", "blocked-shot", "goal"}
    for gid in {p["game_id"] for p in plays}:
        g = games.get(gid, {})
        last = {}
        for p in ordered_plays(plays, gid):
            if p["type_desc_key"] not in kinds or p["event_owner_team_id"] is None or p["period_number"] is None:
                continue
            team = p["event_owner_team_id"]
            if p["type_desc_key"] == "blocked-shot":
                team = g.get("away_team_id") if team == g.get("home_team_id") else g.get("home_team_id") if team == g.get("away_team_id") else None
            m = re.fullmatch(r"(\d+):([0-5]\d)", p["time_in_period"] or "")
            secs = int(m.group(1)) * 60 + int(m.group(2)) if m else None
            key = (p["period_number"], team)
            prev = last.get(key, "none")
            gap = None if prev == "none" or prev is None or secs is None else secs - prev
            last[key] = secs
            expected[(gid, p["event_id"], p["period_number"], team, secs, gap)] += 1
    got = Counter((r["game_id"], r["event_id"], r["period_number"], r["team_id"], r["elapsed_seconds"], r["gap_seconds"])
                  for r in collect(runs.shot_gaps(spark, data_dir)))
    assert got == expected


def test_point_streaks_and_directory(spark, case):
    data_dir, games, roster, plays = case
    log = python_player_log(roster, plays)
    per_player = defaultdict(list)
    for (gid, pid), c in log.items():
        start = games[gid]["start_time_utc"]
        if start is not None:
            per_player[pid].append((start, gid, c["goals"] + c["assists"]))
    expected = set()
    for pid, gl in per_player.items():
        gl.sort()
        run = []
        for start, gid, pts in gl + [(None, None, 0)]:
            if pts >= 1:
                run.append((start, pts))
            elif run:
                expected.add((pid, run[0][0], run[-1][0], len(run), sum(x[1] for x in run)))
                run = []
    got = {(r["player_id"], r["streak_start"], r["streak_end"], r["games"], r["points"])
           for r in collect(runs.point_streaks(spark, data_dir))}
    assert got == expected
    directory = {r["player_id"]: r for r in collect(runs.player_directory(spark, data_dir))}
    spots = defaultdict(list)
    for r in roster:
        if r["player_id"] is not None:
            spots[r["player_id"]].append((games[r["game_id"]]["start_time_utc"], r["game_id"], r))
    assert set(directory) == set(spots)
    for pid, ls in spots.items():
        top = max((s, g) for s, g, _ in ls if s is not None) if any(s is not None for s, _, _ in ls) else (None, max(g for _, g, _ in ls))
        cands = [r for s, g, r in ls if (s, g) == top]
        best = min(cands, key=lambda r: tuple(nl(r[c]) for c in ["team_id", "sweater_number", "last_name", "first_name", "position_code"]))
        d = directory[pid]
        assert (d["team_id"], d["sweater_number"], d["last_name"]) == (best["team_id"], best["sweater_number"], best["last_name"])
        assert d["games"] == len({g for _, g, _ in ls})


def test_team_rest_days(spark, case):
    data_dir, games, _, _ = case
    apps = defaultdict(list)
    for g in games.values():
        if g["start_time_utc"] is None:
            continue
        for team, home in ((g["away_team_id"], False), (g["home_team_id"], True)):
            if team is not None:
                apps[team].append((g["start_time_utc"], g["game_id"], home))
    expected = set()
    for team, ls in apps.items():
        ls.sort()
        for prev, cur in zip([None] + ls, ls):
            rest = None if prev is None else (cur[0].date() - prev[0].date()).days - 1
            expected.add((team, cur[1], cur[2], rest))
    got = {(r["team_id"], r["game_id"], r["home"], r["rest_days"]) for r in collect(runs.team_rest_days(spark, data_dir))}
    assert got == expected


def test_season_rollup(spark, case):
    data_dir, games, _, plays = case
    groups = defaultdict(lambda: [0, 0, set()])
    for p in plays:
        g = games[p["game_id"]]
        keys = [(0, g["season_id"], g["game_type"], p["period_type"]), (1, g["season_id"], g["game_type"], None),
                (2, g["season_id"], None, None), (3, None, None, None)]
        for k in keys:
            groups[k][0] += 1
            groups[k][1] += p["type_desc_key"] == "goal"
            groups[k][2].add(p["game_id"])
    got = {(r["level"], r["season_id"], r["game_type"], r["period_type"]): (r["plays"], r["goals"], r["games"])
           for r in collect(runs.season_rollup(spark, data_dir))}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in groups.items()}


def test_integrity_and_conflicts(spark, case):
    data_dir, _, roster, plays = case
    on_roster = {(r["game_id"], r["player_id"]) for r in roster if r["player_id"] is not None}
    from rinkflow.plans.analytics import ROSTER_REFERENCE_COLUMNS

    expected = Counter((p["game_id"], p["event_id"], c, p[c]) for p in plays for c in ROSTER_REFERENCE_COLUMNS
                       if p[c] is not None and (p["game_id"], p[c]) not in on_roster)
    got = Counter((r["game_id"], r["event_id"], r["field"], r["player_id"]) for r in collect(runs.roster_integrity(spark, data_dir)))
    assert got == expected
    numbers = defaultdict(set)
    for r in roster:
        if None not in (r["team_id"], r["player_id"], r["sweater_number"]):
            numbers[(r["game_id"], r["team_id"], r["sweater_number"])].add(r["player_id"])
    conflicts = {k: len(v) for k, v in numbers.items() if len(v) >= 2}
    got = {(r["game_id"], r["team_id"], r["sweater_number"]): r["players"] for r in collect(runs.sweater_number_conflicts(spark, data_dir))}
    assert got == conflicts


def test_player_counts_and_shots(spark, case):
    data_dir, games, roster, plays = case
    goalies = defaultdict(Counter)
    for p in plays:
        if p["type_desc_key"] in ("shot-on-goal", "goal") and p["goalie_in_net_id"] is not None:
            goalies[p["goalie_in_net_id"]]["s"] += 1
            goalies[p["goalie_in_net_id"]]["g"] += p["type_desc_key"] == "goal"
    got = {r["goalie_id"]: (r["shots_against"], r["goals_against"]) for r in collect(runs.goalie_save_pct(spark, data_dir))}
    assert got == {k: (v["s"], v["g"]) for k, v in goalies.items()}
    fo = defaultdict(Counter)
    for p in plays:
        if p["type_desc_key"] == "faceoff":
            if p["winning_player_id"] is not None:
                fo[p["winning_player_id"]]["w"] += 1
            if p["losing_player_id"] is not None:
                fo[p["losing_player_id"]]["l"] += 1
    got = {r["player_id"]: (r["wins"], r["losses"]) for r in collect(runs.faceoff_win_rates(spark, data_dir))}
    assert got == {k: (v["w"], v["l"]) for k, v in fo.items()}
    cells, dists = Counter(), defaultdict(list)
    for p in plays:
        if p["type_desc_key"] in ("shot-on-goal", "missed-shot", "goal") and p["x_coord"] is not None and p["y_coord"] is not None:
            x, y = (p["x_coord"], p["y_coord"]) if p["x_coord"] >= 0 else (-p["x_coord"], -p["y_coord"])
            cells[(math.floor(x / 10), math.floor(y / 10))] += 1
            dists[p["shot_type"]].append(math.sqrt((89 - x) ** 2 + y ** 2))
    got = {(r["cell_x"], r["cell_y"]): r["attempts"] for r in collect(runs.shot_location_grid(spark, data_dir))}
    assert got == dict(cells)
    for r in collect(runs.shot_distance_quantiles(spark, data_dir)):
        d = sorted(dists[r["shot_type"]])
        assert r["shots"] == len(d)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact = d[max(0, math.ceil(q * len(d)) - 1)]
            assert abs(r[col] - exact) <= 0.05 * exact + 1e-9
    listings = defaultdict(list)
    for r in roster:
        if r["team_id"] is not None:
            listings[r["team_id"]].append(r["player_id"])
    for r in collect(runs.approx_distinct_players(spark, data_dir)):
        exact = len({p for p in listings[r["team_id"]] if p is not None})
        assert r["listings"] == len(listings[r["team_id"]])
        assert abs(r["players_approx"] - exact) <= math.ceil(0.05 * exact)


def test_added_team_and_goalie_queries(spark, case):
    data_dir, games, roster, plays = case
    expected = {}
    for g in games.values():
        cf = Counter()
        ff = Counter()
        for p in plays:
            if p["game_id"] != g["game_id"] or p["type_desc_key"] not in ("shot-on-goal", "missed-shot", "blocked-shot", "goal"):
                continue
            code = p["situation_code"] or ""
            if not (re.fullmatch(r"\d{4}", code) and code[0] == "1" and code[3] == "1" and code[1] == code[2]):
                continue
            owner = p["event_owner_team_id"]
            shooter = owner
            if p["type_desc_key"] == "blocked-shot":
                shooter = g["away_team_id"] if owner == g["home_team_id"] else g["home_team_id"] if owner == g["away_team_id"] else None
            if shooter is None or shooter not in (g["home_team_id"], g["away_team_id"]):
                continue
            side = "home" if shooter == g["home_team_id"] else "away"
            cf[side] += 1
            ff[side] += p["type_desc_key"] != "blocked-shot"
        for team, side, other in ((g["away_team_id"], "away", "home"), (g["home_team_id"], "home", "away")):
            if team is not None:
                expected[(g["game_id"], team)] = (cf[side], cf[other], ff[side], ff[other])
    got = {(r["game_id"], r["team_id"]): (r["corsi_for"], r["corsi_against"], r["fenwick_for"], r["fenwick_against"])
           for r in collect(runs.team_shot_share(spark, data_dir))}
    assert got == expected
    faced = Counter()
    for p in plays:
        if p["type_desc_key"] in ("shot-on-goal", "goal") and p["goalie_in_net_id"] is not None:
            faced[(p["game_id"], p["goalie_in_net_id"], p["type_desc_key"] == "goal")] += 1
    got = {(r["game_id"], r["goalie_id"]): (r["shots_against"], r["goals_against"])
           for r in collect(runs.goalie_game_log(spark, data_dir))}
    keys = {(g, k) for g, k, _ in faced}
    assert got == {k: (faced[(*k, False)] + faced[(*k, True)], faced[(*k, True)]) for k in keys}


def test_scoring_first_results(spark, case):
    data_dir, games, _, plays = case
    results = {r["game_id"]: r for r in collect(runs.game_results(spark, data_dir))}
    tally = defaultdict(Counter)
    for gid, r in results.items():
        if r["winner_team_id"] is None or gid not in games:
            continue
        g = games[gid]
        goals = [p for p in ordered_plays(plays, gid) if p["type_desc_key"] == "goal"
                 and p["event_owner_team_id"] is not None and p["event_owner_team_id"] in (g["home_team_id"], g["away_team_id"])]
        if not goals:
            continue
        first = goals[0]["event_owner_team_id"]
        other = r["away_team_id"] if first == r["home_team_id"] else r["home_team_id"]
        tally[first]["sf"] += 1
        tally[first]["wsf"] += r["winner_team_id"] == first
        if other is not None:
            tally[other]["cf"] += 1
            tally[other]["wcf"] += r["winner_team_id"] == other
    got = {r["team_id"]: (r["games_scored_first"], r["wins_scoring_first"], r["games_conceded_first"], r["wins_conceding_first"])
           for r in collect(runs.scoring_first_results(spark, data_dir))}
    assert got == {t: (c["sf"], c["wsf"], c["cf"], c["wcf"]) for t, c in tally.items()}
