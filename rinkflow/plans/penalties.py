"""Short-handed time: the intervals each team played a man down.

Penalty lengths of 2, 4 and 5 minutes put the penalised team (the penalty's
event owner) short-handed from the penalty's time. A goal scored against a
short-handed team while it has fewer skaters (a power-play goal, from the
situation code) ends its earliest-expiring minor; during a double minor it
ends the running two-minute half. Majors run their full length. Equal
penalties that both teams take at the same moment cancel each other.
Overlapping penalties of one team merge into one short-handed span, and every
span ends with the game.

Times are game seconds on a 20-minute grid per period
(``(period - 1) * 1200 + elapsed``). The goal rules need the game's events
in order, so each game is one ``applyInPandas`` group; a game has a few
dozen penalties and goals, whatever the size of the season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.plans import analytics as AN

PERIOD_SECONDS = 1200
REGULAR_PERIODS = 3

SPANS = (
    "game_id string, team_id int, span_start int, span_end int, seconds int, "
    "penalties int, ended_by_goal boolean"
)


def timeline_events(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Penalties that leave a team short-handed and power-play goals, with
    game seconds: game_id, kind, team_id (penalised or scored against), at,
    minutes, game_end (end of the last regular period, or the last play of
    overtime; a shootout is not playing time)."""
    g = games.select("game_id", "home_team_id", "away_team_id")
    p = plays.join(g, "game_id")
    owner = F.col("event_owner_team_id")
    other = F.when(owner == F.col("home_team_id"), F.col("away_team_id")).when(
        owner == F.col("away_team_id"), F.col("home_team_id")
    )
    at = (F.col("period_number") - 1) * PERIOD_SECONDS + AN.elapsed_seconds(F.col("time_in_period"))
    side = AN.scoring_side(owner, F.col("home_team_id"), F.col("away_team_id"))
    scored = (F.col("type_desc_key") == "goal") & AN.is_power_play_goal(side, F.col("situation_code"))
    penalties = AN.uncancelled_penalties(p).select(
        "game_id", F.lit("penalty").alias("kind"), owner.alias("team_id"), at.alias("at"), F.col("duration").alias("minutes")
    )
    goals = p.filter(scored).select(
        "game_id", F.lit("goal").alias("kind"), other.alias("team_id"), at.alias("at"), F.lit(None).cast("int").alias("minutes")
    )
    events = penalties.unionByName(goals).filter(F.col("team_id").isNotNull() & F.col("at").isNotNull())
    period = F.col("period_number")
    ends = F.when(period <= REGULAR_PERIODS, period * PERIOD_SECONDS).otherwise(at)
    played = p.filter(~F.col("period_type").eqNullSafe("SO")).groupBy("game_id").agg(F.max(ends).alias("game_end"))
    return events.join(played, "game_id")


def _game_spans(pdf):
    """Short-handed spans of one game's events (a pandas frame)."""
    import pandas as pd

    out = []
    game_id, game_end = pdf["game_id"].iloc[0], int(pdf["game_end"].iloc[0])
    for team, events in pdf.groupby("team_id"):
        events = events.sort_values(["at", "kind"], ascending=[True, False], kind="mergesort")
        active = []  # [start, end, minutes, ended_by_goal]
        for kind, at, minutes in zip(events["kind"], events["at"], events["minutes"]):
            at = int(at)
            if kind == "penalty":
                active.append([at, at + int(minutes) * 60, int(minutes), False])
                continue
            running = [a for a in active if a[0] <= at < a[1] and a[2] in (2, 4)]
            if running:
                first = min(running, key=lambda a: a[1])
                if first[2] == 4 and at < first[0] + 120:
                    first[1] = at + 120
                else:
                    first[1] = at
                first[3] = True
        spans = []
        for start, end, _, by_goal in sorted(active):
            end = min(end, game_end)
            if end <= start:
                continue
            if spans and start <= spans[-1][1]:
                last = spans[-1]
                last[1] = max(last[1], end)
                last[2] += 1
                last[3] = last[3] or by_goal
            else:
                spans.append([start, end, 1, by_goal])
        for start, end, count, by_goal in spans:
            out.append((game_id, int(team), start, end, end - start, count, by_goal))
    columns = ["game_id", "team_id", "span_start", "span_end", "seconds", "penalties", "ended_by_goal"]
    return pd.DataFrame(out, columns=columns)


def penalty_box_timeline(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Per game and team, each span of short-handed play."""
    return timeline_events(games, plays).groupBy("game_id").applyInPandas(_game_spans, SPANS)
