"""Shift charts second by second: each skater's seconds on the ice as a set."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pytest

from helpers import collect, rows
from python_models import expected_models
from rinkflow import runs
from rinkflow.plans.shifts import SHIFT_PAIRS_SQL, lineup_sums, on_ice_goal_differential


def clock(text):
    return int(text[:-3]) * 60 + int(text[-2:]) if text and re.fullmatch(r"\d+:[0-5]\d", text) else None


def seconds_on_ice(shifts):
    """(season, game, team, period) -> player -> seconds; second n runs from n - 1 to n."""
    present = defaultdict(lambda: defaultdict(set))
    for s in shifts:
        start, end = clock(s["start_time"]), clock(s["end_time"])
        if s["position_code"] != "G" and start is not None and end is not None and end > start:
            present[s["season"], s["game_id"], s["team_id"], s["period"]][s["player_id"]] |= set(range(start + 1, end + 1))
    return present


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_shift_pairs(spark, which, medium_dir, odd_dir):
    data_dir = medium_dir if which == "medium" else odd_dir
    seconds = Counter()
    for (season, game, team, _), players in seconds_on_ice(rows(data_dir, "shift_charts")).items():
        for a, b in combinations(sorted(players), 2):
            if shared := len(players[a] & players[b]):
                seconds[season, game, team, a, b] += shared
    total, games = Counter(), Counter()
    for (season, _, team, a, b), n in seconds.items():
        total[season, None, team, a, b] += n
        games[season, None, team, a, b] += 1
    expected = {k: (n, 1) for k, n in seconds.items()} | {k: (n, games[k]) for k, n in total.items()}
    groups = defaultdict(list)
    for key, (n, _) in expected.items():
        groups[key[:3]].append(n)
    got = collect(runs.shift_pairs(spark, data_dir))
    assert len(got) == len(expected)
    ranks = {g: {n: 1 + sum(m > n for m in found) for n in set(found)} for g, found in groups.items()}
    for r in got:
        key = r["season"], r["game_id"], r["team_id"], r["player_a"], r["player_b"]
        assert (r["seconds"], r["games"]) == expected[key]
        assert r["pair_rank"] == ranks[key[:3]][r["seconds"]]


def test_shift_pairs_match_reference_sql(spark, medium_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW shift_charts AS SELECT * FROM read_parquet('{medium_dir}/shift_charts.parquet')")
    columns = ["season", "game_id", "team_id", "player_a", "player_b", "seconds", "games", "pair_rank"]
    expected = con.execute(f"SELECT {', '.join(columns)} FROM ({SHIFT_PAIRS_SQL})").fetchall()
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in runs.shift_pairs(spark, medium_dir).select(*columns).collect())


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_on_ice_goal_differential(spark, which, medium_dir, odd_dir):
    data_dir = medium_dir if which == "medium" else odd_dir
    plays = expected_models(data_dir)[4]
    played = {p["game_id"] for p in plays}
    goals = defaultdict(list)
    for p in plays:
        if p["type_desc_key"] == "goal" and None not in (p["event_owner_team_id"], p["period_number"], clock(p["time_in_period"])):
            goals[p["game_id"], p["period_number"]].append((clock(p["time_in_period"]), p["event_owner_team_id"]))
    games, sums = defaultdict(set), defaultdict(lambda: [0, 0, 0])
    for (_, game, team, period), players in seconds_on_ice(rows(data_dir, "shift_charts")).items():
        for player, present in players.items() if str(game) in played else ():
            games[player, team].add(game)
            own = sums[player, team]
            own[0] += len(present)
            for at, scorer in goals[str(game), period]:
                own[1 if scorer == team else 2] += at in present
    expected = {(*k, len(games[k]), n, f, a, f - a) for k, (n, f, a) in sums.items()}
    got = [tuple(r) for r in runs.on_ice_goal_differential(spark, data_dir).collect()]
    assert len(got) == len(expected) and set(got) == expected and any(g[4] for g in got)


def test_goals_count_from_the_second_after_a_start(spark):
    shifts = [(1, 9, 5, 7, "C", 1, "00:10", "00:20"), (1, 9, 5, 7, "C", 1, "00:20", "00:30"), (1, 9, 5, 8, "G", 1, "00:00", "20:00"), (1, 9, 5, 7, "C", 1, "00:25", None)]
    plays = [("1", "goal", 5, 1, "00:10"), ("1", "goal", 5, 1, "00:20"), ("1", "goal", 6, 1, "00:30"), ("1", "goal", 6, 2, "00:15"), ("1", "goal", None, 1, "00:15")]
    found = on_ice_goal_differential(
        spark.createDataFrame(shifts, "game_id long, season int, team_id long, player_id long, position_code string, period int, start_time string, end_time string"),
        spark.createDataFrame(plays, "game_id string, type_desc_key string, event_owner_team_id int, period_number int, time_in_period string"),
    )
    assert [tuple(r) for r in found.collect()] == [(7, 5, 1, 20, 1, 1, 0)]


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_adjusted_plus_minus(spark, which, medium_dir, odd_dir):
    data_dir = medium_dir if which == "medium" else odd_dir
    _, games, _, _, plays = expected_models(data_dir)
    teams = {g["game_id"]: (g["home_team_id"], g["away_team_id"]) for g in games}
    played = {p["game_id"] for p in plays}
    sides = defaultdict(lambda: defaultdict(dict))  # (game, period) -> second -> player -> side
    seconds = Counter()
    for (_, game, team, period), players in seconds_on_ice(rows(data_dir, "shift_charts")).items():
        home, away = teams.get(str(game), (None, None))
        if str(game) in played and team in (home, away):
            for player, present in players.items():
                seconds[player] += len(present)
                for at in present:
                    sides[str(game), period][at][player] = 1 if team == home else -1
    goals = defaultdict(int)
    for p in plays:
        home, away = teams[p["game_id"]]
        if p["type_desc_key"] == "goal" and p["event_owner_team_id"] in (home, away):
            goals[p["game_id"], p["period_number"], clock(p["time_in_period"])] += 1 if p["event_owner_team_id"] == home else -1
    stints = []  # [seconds, home goals less away goals, players]
    for key, by_second in sides.items():
        last = None
        for at in sorted(by_second):
            if last is None or at != last + 1 or by_second[at] != by_second[last]:
                stints.append([0, 0, by_second[at]])
            stints[-1][0] += 1
            last = at
            stints[-1][1] += goals[(*key, at)]
    names = sorted(seconds)
    x = np.array([[1, *(s[2].get(n, 0) for n in names)] for s in stints], float)
    hours = np.array([s[0] / 3600 for s in stints])
    y = np.array([s[1] for s in stints]) / hours
    penalty = np.diag([0.0] + [20.0] * len(names))
    solved = np.linalg.solve(x.T @ (hours[:, None] * x) + penalty, x.T @ (hours * y))[1:]
    got = {r.player_id: (r.seconds_on_ice, r.rating) for r in runs.adjusted_plus_minus(spark, data_dir).collect()}
    assert {p: s for p, (s, _) in got.items()} == seconds
    assert max(abs(got[n][1] - b) for n, b in zip(names, solved)) < 1e-6 < max(abs(solved))


def test_lineups_are_summed_by_pair_whatever_the_number_of_stints(spark):
    # Made-up game, many times over: home skaters 1 and 2, away skater 3, and a home goal when only 1 and 3 are on the ice.
    goals = [(1, 15, 5)]
    spells = [(g, p, 1, s, e, h, 5, goals) for g in range(30) for p, s, e, h in ((1, 0, 20, True), (2, 0, 10, True), (3, 5, 30, False))]
    on_ice = spark.createDataFrame(spells, "game_id long, player_id long, period int, started int, ended int, home boolean, home_team_id int, goals array<struct<period int, second int, team int>>")
    found = {(r.player_a, r.player_b): (r.seconds / 30, r.goals / 30) for r in lineup_sums(on_ice).collect()}
    assert found == {
        (1, 1): (20, 1), (2, 2): (10, 0), (3, 3): (25, -1), (1, 2): (10, 0), (1, 3): (-15, 0), (2, 3): (-5, 0),
        (1, None): (20, 0), (2, None): (10, 0), (3, None): (-25, 0), (None, None): (30, 1),
    }
