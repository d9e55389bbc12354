"""Who is on the ice with whom, and what happens meanwhile.

A skater's shifts can be logged twice or overlap, so they are first merged
into spells: stretches without a gap. Everything else works on spells within
one game and period, where a team has a few dozen of them. Goals join as one
short list per game, so a spell is compared with its own game's goals only and
no range join is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rinkflow.plans.analytics import elapsed_seconds
from rinkflow.session import checkpoint_root

#: Weight of the penalty on squared ratings; the higher, the closer to zero are those of players with little ice time.
RATING_PENALTY = 20.0
SPELL_KEYS = ["season", "game_id", "period", "team_id", "player_id"]

# DuckDB SQL for the time that linemates share: every second of every shift,
# counted one by one.
SHIFT_PAIRS_SQL = """
WITH shifts AS (
  SELECT season, game_id, team_id, player_id, period,
         CASE WHEN regexp_full_match(start_time, '[0-9]+:[0-5][0-9]')
              THEN CAST(split_part(start_time, ':', 1) AS INTEGER) * 60 + CAST(split_part(start_time, ':', 2) AS INTEGER) END AS started,
         CASE WHEN regexp_full_match(end_time, '[0-9]+:[0-5][0-9]')
              THEN CAST(split_part(end_time, ':', 1) AS INTEGER) * 60 + CAST(split_part(end_time, ':', 2) AS INTEGER) END AS ended
  FROM shift_charts
  WHERE position_code <> 'G'
), present AS (
  SELECT DISTINCT season, game_id, team_id, player_id, period, unnest(range(started, ended)) AS at
  FROM shifts WHERE ended > started
), shared AS (
  SELECT a.season, a.game_id, a.team_id, a.player_id AS player_a, b.player_id AS player_b, count(*) AS seconds, 1 AS games
  FROM present a JOIN present b
    ON a.season = b.season AND a.game_id = b.game_id AND a.team_id = b.team_id AND a.period = b.period AND a.at = b.at AND a.player_id < b.player_id
  GROUP BY ALL
), every AS (
  SELECT * FROM shared
  UNION ALL
  SELECT season, NULL, team_id, player_a, player_b, sum(seconds), count(*) FROM shared GROUP BY ALL
)
SELECT season, game_id, team_id, player_a, player_b, seconds::BIGINT AS seconds, games::BIGINT AS games,
       (rank() OVER (PARTITION BY season, game_id, team_id ORDER BY seconds DESC))::INTEGER AS pair_rank
FROM every
"""


def spells(shift_charts: DataFrame) -> DataFrame:
    """Stretches in which a skater is on the ice: SPELL_KEYS, started and ended (seconds of the period).

    Goalies' shifts and those whose times are missing, malformed or not in
    order are left out. Overlapping and adjoining shifts of a skater are one spell.
    """
    shifts = shift_charts.where("position_code != 'G'").select(
        *SPELL_KEYS, elapsed_seconds(F.col("start_time")).alias("started"), elapsed_seconds(F.col("end_time")).alias("ended")
    ).where("ended > started")
    order = Window.partitionBy(*SPELL_KEYS).orderBy("started", "ended")
    before = F.max("ended").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(before >= F.col("started"), 0).otherwise(1)
    numbered = shifts.withColumn("begins", begins).withColumn("spell", F.sum("begins").over(order))
    return numbered.groupBy(*SPELL_KEYS, "spell").agg(F.min("started").alias("started"), F.max("ended").alias("ended")).drop("spell")


def shift_pairs(shift_charts: DataFrame) -> DataFrame:
    """Seconds that two skaters of a team share, per game and (with game_id NULL) per season, ranked within the team."""
    group = ["season", "game_id", "period", "team_id"]
    on_ice = spells(shift_charts)
    one, other = (on_ice.select(*group, *(F.col(c).alias(f"{c}_{side}") for c in ("player_id", "started", "ended"))) for side in "ab")
    shared = F.least("ended_a", "ended_b") - F.greatest("started_a", "started_b")
    together = one.join(other, group).where(F.col("player_id_a") < F.col("player_id_b")).where(shared > 0)
    pair = ["team_id", F.col("player_id_a").alias("player_a"), F.col("player_id_b").alias("player_b")]
    by_game = together.groupBy("season", "game_id", *pair).agg(F.sum(shared).cast("long").alias("seconds")).withColumn("games", F.lit(1).cast("long"))
    by_season = by_game.groupBy("season", "team_id", "player_a", "player_b").agg(F.sum("seconds").alias("seconds"), F.count("*").alias("games"))
    every = by_game.unionByName(by_season.withColumn("game_id", F.lit(None).cast("long")))
    order = Window.partitionBy("season", "game_id", "team_id").orderBy(F.desc("seconds"))
    return every.withColumn("pair_rank", F.rank().over(order))


def game_goals(plays: DataFrame) -> DataFrame:
    """Each game with plays and its list of goals (period, second, team)."""
    at = elapsed_seconds(F.col("time_in_period"))
    goal = F.struct(F.col("period_number").alias("period"), at.alias("second"), F.col("event_owner_team_id").alias("team"))
    complete = (F.col("type_desc_key") == "goal") & F.col("event_owner_team_id").isNotNull() & F.col("period_number").isNotNull() & at.isNotNull()
    return plays.groupBy(F.col("game_id").alias("game_text")).agg(F.collect_list(F.when(complete, goal)).alias("goals"))


def goals_during(spell_team: Column | None = None, own: bool = True) -> Column:
    """Number of the game's goals in a spell: after its first second and up to its last."""
    def counts(goal: Column) -> Column:
        inside = (goal.period == F.col("period")) & (goal.second > F.col("started")) & (goal.second <= F.col("ended"))
        return inside if spell_team is None else inside & ((goal.team == spell_team) if own else (goal.team != spell_team))

    return F.size(F.filter("goals", counts))


def with_goals(on_ice: DataFrame, plays: DataFrame) -> DataFrame:
    """Spells of games that have plays, each with its game's list of goals."""
    return on_ice.withColumn("game_text", F.col("game_id").cast("string")).join(game_goals(plays), "game_text")


def on_ice_goal_differential(shift_charts: DataFrame, plays: DataFrame) -> DataFrame:
    """Per skater and team: games, ice time, and goals for and against while on the ice."""
    team = F.col("team_id")
    counted = with_goals(spells(shift_charts), plays).select(
        "player_id", "team_id", "game_id", (F.col("ended") - F.col("started")).alias("seconds"),
        goals_during(team).alias("goals_for"), goals_during(team, own=False).alias("goals_against"),
    )
    # A skater's games are summed first, so that no count of distinct values is needed.
    sums = lambda *names: [F.sum(c).cast("long").alias(c) for c in names]
    by_game = counted.groupBy("player_id", "team_id", "game_id").agg(*sums("seconds", "goals_for", "goals_against"))
    totals = by_game.groupBy("player_id", "team_id").agg(F.count("*").alias("games"), *sums("seconds", "goals_for", "goals_against"))
    return totals.select(
        "player_id", "team_id", "games", F.col("seconds").alias("seconds_on_ice"), "goals_for", "goals_against",
        (F.col("goals_for") - F.col("goals_against")).alias("differential"),
    )


def lineup_sums(on_ice: DataFrame) -> DataFrame:
    """What a regression over stints needs to know of them, summed over all games.

    A stint is a stretch of a period in which the same skaters are on the ice.
    ``on_ice`` has spells with ``home`` (whether the skater plays for the home
    team), home_team_id and the game's goals. Returns for each two skaters
    (player_a, player_b) their shared seconds, negative for opponents. The row of
    a skater and itself has all its seconds, and in ``goals`` its team's goals
    less the other's meanwhile. NULL stands for the home team as a whole, which
    is on the ice whenever anybody is.
    """
    def of_game(table: pa.Table) -> pa.Table:
        player, period, started, ended, home = (table[c].to_numpy() for c in ("player_id", "period", "started", "ended", "home"))
        goals, home_team = table["goals"][0].as_py(), table["home_team_id"][0].as_py()
        players, row = np.unique(player, return_inverse=True)
        seconds, difference = np.zeros((len(players) + 1,) * 2), np.zeros(len(players) + 1)
        for number in np.unique(period):
            now = period == number
            changes = np.unique([started[now], ended[now]])
            side = np.zeros((len(players) + 1, len(changes) - 1))
            ends = (np.searchsorted(changes, x[now]).tolist() for x in (started, ended))
            for who, first, last, at_home in zip(row[now].tolist(), *ends, home[now].tolist(), strict=True):
                side[who, first:last] = 1 if at_home else -1
            side[-1] = side.any(0)
            seconds += side * np.diff(changes) @ side.T
            for goal in goals:
                stint = np.searchsorted(changes, goal["second"]) - 1
                if goal["period"] == number and 0 <= stint < side.shape[1]:
                    difference += side[:, stint] * (1 if goal["team"] == home_team else -1)
        a, b = np.nonzero(np.triu(seconds))
        names = pa.array([*players.tolist(), None], pa.int64())
        return pa.table({
            "player_a": names.take(pa.array(a)), "player_b": names.take(pa.array(b)),
            "seconds": seconds[a, b].astype(np.int64), "goals": np.where(a == b, difference[a], 0).astype(np.int64),
        })

    period = F.coalesce("period", F.lit(-1)).alias("period")
    columns = on_ice.select("game_id", "player_id", period, "started", "ended", "home", "home_team_id", "goals")
    by_game = columns.groupBy("game_id").applyInArrow(of_game, "player_a long, player_b long, seconds long, goals long")
    return by_game.groupBy("player_a", "player_b").agg(F.sum("seconds").alias("seconds"), F.sum("goals").alias("goals"))


def ridge_ratings(sums: pa.Table) -> list[tuple[int, float]]:
    """Each skater's rating, in goals per hour, from all rows of ``lineup_sums``.

    Solves the regression's normal equations by conjugate gradients, so memory
    grows with the pairs of skaters who met, whatever the number of games.
    """
    if not len(sums):
        return []
    pairs = [sums[c] for c in ("player_a", "player_b")]
    names = np.unique(np.concatenate([c.drop_null().to_numpy() for c in pairs]))
    # The home team has the last place.
    a, b = (np.where(c.is_valid().to_numpy(), np.searchsorted(names, c.fill_null(0).to_numpy()), len(names)) for c in pairs)
    hours, same, n = sums["seconds"].to_numpy() / 3600, a == b, len(names) + 1
    penalty = np.append(np.full(len(names), RATING_PENALTY), 0)
    diagonal = np.bincount(a[same], hours[same], n) + penalty
    apart_a, apart_b, apart = a[~same], b[~same], hours[~same]
    times = lambda v: diagonal * v + np.bincount(apart_a, apart * v[apart_b], n) + np.bincount(apart_b, apart * v[apart_a], n)
    rest = np.bincount(a, sums["goals"].to_numpy().astype(float), n)
    ratings, enough = np.zeros(n), 1e-12 * np.linalg.norm(rest)
    step = scaled = rest / diagonal
    for _ in range(10 * n):
        if np.linalg.norm(rest) <= enough:
            break
        moved, size = times(step), rest @ scaled
        ratings, rest = ratings + size / (step @ moved) * step, rest - size / (step @ moved) * moved
        scaled = rest / diagonal
        step = scaled + rest @ scaled / size * step
    return [(int(name), float(r)) for name, r in zip(names, ratings[:-1], strict=True)]


def adjusted_plus_minus(shift_charts: DataFrame, plays: DataFrame, games: DataFrame) -> DataFrame:
    """Each skater's effect on the goal difference per hour, apart from that of all others on the ice.

    A ridge regression over stints, weighted by their time: the difference is a
    home advantage, plus the ratings of the home skaters, less those of the away
    skaters. Spells and goals of a team that doesn't play in the game don't count.
    """
    sides = games.select(F.col("game_id").alias("game_text"), "home_team_id", "away_team_id")
    on_ice = with_goals(spells(shift_charts), plays).join(sides, "game_text")
    on_ice = on_ice.where("team_id = home_team_id or team_id = away_team_id").withColumn("home", F.col("team_id") == F.col("home_team_id"))
    on_ice = on_ice.withColumn("goals", F.filter("goals", lambda g: (g.team == F.col("home_team_id")) | (g.team == F.col("away_team_id"))))
    # Read twice, so documents are parsed and shifts merged once.
    checkpoint_root(on_ice.sparkSession)
    on_ice = on_ice.checkpoint()
    played = on_ice.groupBy("player_id").agg(F.sum(F.col("ended") - F.col("started")).cast("long").alias("seconds_on_ice"))
    ratings = ridge_ratings(lineup_sums(on_ice).toArrow())
    return played.join(on_ice.sparkSession.createDataFrame(ratings, "player_id long, rating double"), "player_id")
