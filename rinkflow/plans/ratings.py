"""Elo team ratings updated game by game in start-time order.

The update is a sequential recurrence over every game (each result moves
two ratings, and the next game reads them), so it cannot be split by team.
It is split by time instead: games are cut into calendar-month slices that
are processed in order, each slice in one task through ``applyInPandas``,
starting from the ratings the previous slice ended with. The driver only
carries the ratings (one number per team) between slices; a slice holds one
small row per game of that month, which the league schedule bounds.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.session import checkpoint_root

START_RATING = 1500.0
K_FACTOR = 20.0

_SLICE_RESULT = "team_id int, rating double, games long"


def elo_inputs(results: DataFrame) -> DataFrame:
    """Decided games with both teams and a start time, with their month slice."""
    r = results.filter(
        F.col("winner_team_id").isNotNull()
        & F.col("home_team_id").isNotNull()
        & F.col("away_team_id").isNotNull()
        & F.col("start_time_utc").isNotNull()
    )
    return r.select(
        F.date_format("start_time_utc", "yyyy-MM").alias("slice"),
        "start_time_utc",
        "game_id",
        "home_team_id",
        "away_team_id",
        (F.col("winner_team_id") == F.col("home_team_id")).alias("home_won"),
    )


def _slice_updater(ratings_json: str, k: float, start: float):
    def update(pdf):
        import pandas as pd

        state = {int(t): (r, g) for t, (r, g) in json.loads(ratings_json).items()}
        touched = set()
        pdf = pdf.sort_values(["start_time_utc", "game_id"], kind="mergesort")
        for home, away, home_won in zip(pdf["home_team_id"], pdf["away_team_id"], pdf["home_won"]):
            home, away = int(home), int(away)
            rh, gh = state.get(home, (start, 0))
            ra, ga = state.get(away, (start, 0))
            expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
            delta = k * ((1.0 if home_won else 0.0) - expected)
            state[home] = (rh + delta, gh + 1)
            state[away] = (ra - delta, ga + 1)
            touched.update((home, away))
        rows = [(t, state[t][0], state[t][1]) for t in sorted(touched)]
        return pd.DataFrame(rows, columns=["team_id", "rating", "games"])

    return update


def team_elo_ratings(results: DataFrame, k: float = K_FACTOR, start: float = START_RATING) -> DataFrame:
    """Final rating and processed games of every team that played."""
    spark = results.sparkSession
    checkpoint_root(spark)
    games = elo_inputs(results).checkpoint(eager=True)
    slices = sorted(r["slice"] for r in games.select("slice").distinct().collect())
    state: dict[int, tuple[float, int]] = {}
    for name in slices:
        part = games.filter(F.col("slice") == name)
        updater = _slice_updater(json.dumps({str(t): v for t, v in state.items()}), k, start)
        for row in part.groupBy("slice").applyInPandas(updater, _SLICE_RESULT).collect():
            state[row["team_id"]] = (row["rating"], row["games"])
    rows = [(t, r, g) for t, (r, g) in sorted(state.items())]
    return spark.createDataFrame(rows, "team_id int, rating double, games bigint")
