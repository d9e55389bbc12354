"""Game, team and player analytics over the model tables.

Functions take the model frames (``games``, ``plays``, ``roster`` as the
model builders define them, or ``game_results``) and return DataFrames.
Window functions are only partitioned by bounded keys (one game, one team
or one player-season), never by a feed key that can be hot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rinkflow.functions import json as J
from rinkflow.plans.models import game_document, team_columns, team_sides

# Play types by role.
SHOT_ATTEMPT_TYPES = ["shot-on-goal", "missed-shot", "blocked-shot", "goal"]
UNBLOCKED_SHOT_TYPES = ["shot-on-goal", "missed-shot", "goal"]
FINAL_STATES = ["OFF", "FINAL"]
# x coordinate of the net attacked after mirroring, in feet.
NET_X = 89


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def play_order(*extra: Column) -> list[Column]:
    """Play order inside a game: sort_order, then event_id, NULLs last."""
    return [F.col("sort_order").asc_nulls_last(), F.col("event_id").asc_nulls_last(), *extra]


# Results and standings.

# DuckDB SQL stating finished games' results straight from the raw rows: the
# game document is the object under `event` when present, else the root.
GAME_RESULTS_SQL = """
WITH d AS (
  SELECT game_id,
         CASE WHEN json_type(event, '$.event') = 'OBJECT' THEN json_extract(event, '$.event') ELSE json(event) END AS g
  FROM game_data
  WHERE coalesce(json_valid(event), false)
), r AS (
  SELECT game_id,
         json_extract_string(g, '$.season') AS season_id,
         CAST(trim(json_extract_string(g, '$.gameType')) AS INTEGER) AS game_type_id,
         CAST(regexp_replace(json_extract_string(g, '$.startTimeUTC'), '(Z|[+-][0-9][0-9]:[0-9][0-9])$', '') AS TIMESTAMP)
           AS start_time_utc,
         CAST(trim(json_extract_string(g, '$.awayTeam.id')) AS INTEGER) AS away_team_id,
         CAST(trim(json_extract_string(g, '$.homeTeam.id')) AS INTEGER) AS home_team_id,
         CAST(trim(json_extract_string(g, '$.awayTeam.score')) AS INTEGER) AS away_goals,
         CAST(trim(json_extract_string(g, '$.homeTeam.score')) AS INTEGER) AS home_goals,
         json_extract_string(g, '$.gameOutcome.lastPeriodType') AS last_period_type
  FROM d
  WHERE json_extract_string(g, '$.gameState') IN ('OFF', 'FINAL')
)
SELECT *, CASE WHEN away_goals > home_goals THEN away_team_id
               WHEN home_goals > away_goals THEN home_team_id END AS winner_team_id
FROM r
"""

# DuckDB SQL for regular-season standings over those results.
TEAM_STANDINGS_SQL = """
WITH results AS (
""" + GAME_RESULTS_SQL + """
), sides AS (
  SELECT season_id, home_team_id AS team_id, away_team_id AS opponent_id, home_goals AS gf, away_goals AS ga,
         winner_team_id, last_period_type
  FROM results WHERE game_type_id = 2 AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL
  UNION ALL
  SELECT season_id, away_team_id, home_team_id, away_goals, home_goals, winner_team_id, last_period_type
  FROM results WHERE game_type_id = 2 AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL
)
SELECT season_id, team_id,
       count(*) AS games_played,
       count(*) FILTER (WHERE winner_team_id = team_id) AS wins,
       count(*) FILTER (WHERE winner_team_id = opponent_id AND (last_period_type IS NULL OR last_period_type = 'REG')) AS losses,
       count(*) FILTER (WHERE winner_team_id = opponent_id AND last_period_type IN ('OT', 'SO')) AS ot_losses,
       2 * count(*) FILTER (WHERE winner_team_id = team_id)
         + count(*) FILTER (WHERE winner_team_id = opponent_id AND last_period_type IN ('OT', 'SO')) AS points,
       sum(coalesce(gf, 0)) AS goals_for,
       sum(coalesce(ga, 0)) AS goals_against
FROM sides
GROUP BY season_id, team_id
"""

def game_results(game_data: DataFrame) -> DataFrame:
    """Final score, deciding period and winner of every finished raw game."""
    parsed = J.select_parsed(game_data, F.col("game_id"), J.parse_document("event").alias("_doc"))
    docs = parsed.select("game_id", game_document(F.col("_doc")).alias("g"))
    away, home = J.int_at("g", "$.awayTeam.score"), J.int_at("g", "$.homeTeam.score")
    out = docs.filter(J.text("g", "$.gameState").isin(FINAL_STATES)).select(
        "game_id",
        J.text("g", "$.season").alias("season_id"),
        J.int_at("g", "$.gameType").alias("game_type_id"),
        J.to_timestamp_ntz(J.text("g", "$.startTimeUTC")).alias("start_time_utc"),
        J.int_at("g", "$.awayTeam.id").alias("away_team_id"),
        J.int_at("g", "$.homeTeam.id").alias("home_team_id"),
        away.alias("away_goals"),
        home.alias("home_goals"),
        J.text("g", "$.gameOutcome.lastPeriodType").alias("last_period_type"),
    )
    winner = (
        F.when(F.col("away_goals") > F.col("home_goals"), F.col("away_team_id"))
        .when(F.col("home_goals") > F.col("away_goals"), F.col("home_team_id"))
    )
    return out.withColumn("winner_team_id", winner.cast("int"))


def result_sides(results: DataFrame) -> DataFrame:
    """Each result as two team appearances with own and opposing goals."""
    sides = F.array(
        F.struct(
            F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("opponent_id"),
            F.col("home_goals").alias("goals_for"), F.col("away_goals").alias("goals_against"),
            F.lit(True).alias("home"),
        ),
        F.struct(
            F.col("away_team_id").alias("team_id"), F.col("home_team_id").alias("opponent_id"),
            F.col("away_goals").alias("goals_for"), F.col("home_goals").alias("goals_against"),
            F.lit(False).alias("home"),
        ),
    )
    return results.select("game_id", "season_id", "winner_team_id", "last_period_type", F.inline(sides))


def team_standings(results: DataFrame) -> DataFrame:
    """Regular-season standings per season and team."""
    regular = results.filter(
        (F.col("game_type_id") == 2) & F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
    )
    s = result_sides(regular)
    won = F.col("winner_team_id") == F.col("team_id")
    lost = F.col("winner_team_id") == F.col("opponent_id")
    reg = F.col("last_period_type").isNull() | (F.col("last_period_type") == "REG")
    extra = F.col("last_period_type").isin("OT", "SO")
    out = s.groupBy("season_id", "team_id").agg(
        F.count(F.lit(1)).alias("games_played"),
        F.count(F.when(won, 1)).alias("wins"),
        F.count(F.when(lost & reg, 1)).alias("losses"),
        F.count(F.when(lost & extra, 1)).alias("ot_losses"),
        F.sum(F.coalesce(F.col("goals_for"), F.lit(0))).alias("goals_for"),
        F.sum(F.coalesce(F.col("goals_against"), F.lit(0))).alias("goals_against"),
    )
    return out.select(
        "season_id", "team_id", "games_played", "wins", "losses", "ot_losses",
        (2 * F.col("wins") + F.col("ot_losses")).cast("bigint").alias("points"),
        F.col("goals_for").cast("bigint"), F.col("goals_against").cast("bigint"),
    )


def head_to_head(results: DataFrame) -> DataFrame:
    """Record of every unordered pair of teams over finished games."""
    r = results.filter(
        F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
        & (F.col("home_team_id") != F.col("away_team_id"))
    )
    a = F.least("home_team_id", "away_team_id")
    b = F.greatest("home_team_id", "away_team_id")
    goals_a = F.when(F.col("home_team_id") == a, F.col("home_goals")).otherwise(F.col("away_goals"))
    goals_b = F.when(F.col("home_team_id") == b, F.col("home_goals")).otherwise(F.col("away_goals"))
    r = r.select(
        a.alias("team_a"), b.alias("team_b"), "winner_team_id",
        goals_a.alias("ga"), goals_b.alias("gb"),
    )
    return r.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("winner_team_id") == F.col("team_a"), 1)).alias("team_a_wins"),
        F.count(F.when(F.col("winner_team_id") == F.col("team_b"), 1)).alias("team_b_wins"),
        F.sum(F.coalesce(F.col("ga"), F.lit(0))).cast("bigint").alias("goals_a"),
        F.sum(F.coalesce(F.col("gb"), F.lit(0))).cast("bigint").alias("goals_b"),
    )


# Box scores.

def game_sides(games: DataFrame) -> DataFrame:
    """One row per game and non-NULL side: game_id, team_id, home, start."""
    sides = F.array(
        F.struct(F.col("away_team_id").alias("team_id"), F.lit(False).alias("home")),
        F.struct(F.col("home_team_id").alias("team_id"), F.lit(True).alias("home")),
    )
    return games.select("game_id", "start_time_utc", F.inline(sides)).filter(F.col("team_id").isNotNull())


# DuckDB SQL for box scores straight from the raw rows: each top-level key
# at the root first, then under the wrapped game document.
TEAM_GAME_STATS_SQL = """
WITH d AS (
  SELECT game_id, event, coalesce(json_type(event, '$.event') = 'OBJECT', false) AS wrapped
  FROM game_data WHERE coalesce(json_valid(event), false)
), g AS (
  SELECT game_id,
    CASE WHEN json_extract(event, '$.plays') IS NOT NULL THEN json_extract(event, '$.plays')
         WHEN wrapped THEN json_extract(event, '$.event.plays') END AS plays,
    CAST(trim(CASE WHEN json_extract(event, '$.awayTeam') IS NOT NULL THEN json_extract_string(event, '$.awayTeam.id')
                   WHEN wrapped THEN json_extract_string(event, '$.event.awayTeam.id') END) AS INTEGER) AS away_team_id,
    CAST(trim(CASE WHEN json_extract(event, '$.homeTeam') IS NOT NULL THEN json_extract_string(event, '$.homeTeam.id')
                   WHEN wrapped THEN json_extract_string(event, '$.event.homeTeam.id') END) AS INTEGER) AS home_team_id
  FROM d
), p AS (
  SELECT game_id, unnest(json_extract(plays, '$[*]')) AS play
  FROM g WHERE json_type(plays) = 'ARRAY'
), e AS (
  SELECT game_id,
         CAST(trim(json_extract_string(play, '$.details.eventOwnerTeamId')) AS INTEGER) AS team_id,
         json_extract_string(play, '$.typeDescKey') AS kind,
         CAST(trim(json_extract_string(play, '$.details.duration')) AS INTEGER) AS duration
  FROM p
), per AS (
  SELECT game_id, team_id,
         count(*) FILTER (WHERE kind = 'goal') AS goals,
         count(*) FILTER (WHERE kind IN ('shot-on-goal', 'goal')) AS shots_on_goal,
         count(*) FILTER (WHERE kind = 'missed-shot') AS missed_shots,
         count(*) FILTER (WHERE kind = 'blocked-shot') AS blocks,
         count(*) FILTER (WHERE kind = 'hit') AS hits,
         count(*) FILTER (WHERE kind = 'giveaway') AS giveaways,
         count(*) FILTER (WHERE kind = 'takeaway') AS takeaways,
         count(*) FILTER (WHERE kind = 'faceoff') AS faceoff_wins,
         coalesce(sum(coalesce(duration, 0)) FILTER (WHERE kind = 'penalty'), 0) AS penalty_minutes
  FROM e WHERE team_id IS NOT NULL GROUP BY game_id, team_id
), sides AS (
  SELECT game_id, away_team_id AS team_id FROM g WHERE away_team_id IS NOT NULL
  UNION ALL
  SELECT game_id, home_team_id FROM g WHERE home_team_id IS NOT NULL
)
SELECT s.game_id, s.team_id,
       coalesce(goals, 0) AS goals, coalesce(shots_on_goal, 0) AS shots_on_goal,
       coalesce(missed_shots, 0) AS missed_shots, coalesce(blocks, 0) AS blocks, coalesce(hits, 0) AS hits,
       coalesce(giveaways, 0) AS giveaways, coalesce(takeaways, 0) AS takeaways,
       coalesce(faceoff_wins, 0) AS faceoff_wins, coalesce(penalty_minutes, 0) AS penalty_minutes
FROM sides s LEFT JOIN per USING (game_id, team_id)
"""


def team_game_stats(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Box-score counts per game and team, zero counts included."""
    t = F.col("type_desc_key")

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    per_team = plays.groupBy("game_id", F.col("event_owner_team_id").alias("team_id")).agg(
        n(t == "goal").alias("goals"),
        n(t.isin("shot-on-goal", "goal")).alias("shots_on_goal"),
        n(t == "missed-shot").alias("missed_shots"),
        n(t == "blocked-shot").alias("blocks"),
        n(t == "hit").alias("hits"),
        n(t == "giveaway").alias("giveaways"),
        n(t == "takeaway").alias("takeaways"),
        n(t == "faceoff").alias("faceoff_wins"),
        F.sum(F.when(t == "penalty", F.coalesce(F.col("duration"), F.lit(0)))).alias("penalty_minutes"),
    )
    counts = ["goals", "shots_on_goal", "missed_shots", "blocks", "hits", "giveaways",
              "takeaways", "faceoff_wins", "penalty_minutes"]
    sides = game_sides(games).select("game_id", "team_id")
    return sides.join(per_team, ["game_id", "team_id"], "left").select(
        "game_id", "team_id", *[_zero(c) for c in counts]
    )


# Player roles credited by a play, with the minutes each carries.
_PLAYER_ROLES = [
    ("goals", "scoring_player_id", None),
    ("assists", "assist1_player_id", None),
    ("assists", "assist2_player_id", None),
    ("shots", "shooting_player_id", "shot-on-goal"),
    ("shots", "scoring_player_id", "goal"),
    ("hits", "hitting_player_id", None),
    ("blocks", "blocking_player_id", None),
    ("penalty_minutes", "committed_by_player_id", None),
    ("faceoff_wins", "winning_player_id", None),
    ("faceoff_losses", "losing_player_id", None),
]
PLAYER_LOG_COUNTS = ["goals", "assists", "points", "shots", "hits", "blocks",
                     "penalty_minutes", "faceoff_wins", "faceoff_losses"]


def player_credits(plays: DataFrame) -> DataFrame:
    """One row per (play, credited role): game_id, role, player_id, amount.

    A play names a player once per role: the secondary assist is dropped
    when it repeats the primary assister.
    """
    entries = []
    for role, column, only_type in _PLAYER_ROLES:
        pid = F.col(column)
        if column == "assist2_player_id":
            pid = F.when(~pid.eqNullSafe(F.col("assist1_player_id")), pid)
        if only_type is not None:
            pid = F.when(F.col("type_desc_key") == only_type, pid)
        amount = F.coalesce(F.col("duration"), F.lit(0)) if role == "penalty_minutes" else F.lit(1)
        entries.append(F.struct(F.lit(role).alias("role"), pid.alias("player_id"), amount.alias("amount")))
    return plays.select("game_id", F.inline(F.array(*entries))).filter(F.col("player_id").isNotNull())


def player_game_log(roster: DataFrame, plays: DataFrame) -> DataFrame:
    """Per game and rostered player: scoring and event counts."""
    listed = roster.filter(F.col("player_id").isNotNull()).groupBy("game_id", "player_id").agg(
        F.min("team_id").alias("team_id")
    )
    roles = [r for r in PLAYER_LOG_COUNTS if r != "points"]
    credits = (
        player_credits(plays)
        .groupBy("game_id", "player_id")
        .pivot("role", roles)
        .agg(F.sum("amount"))
    )
    out = listed.join(credits, ["game_id", "player_id"], "left")
    return out.select(
        "game_id", "player_id", "team_id",
        _zero("goals"), _zero("assists"),
        (F.coalesce(F.col("goals"), F.lit(0)) + F.coalesce(F.col("assists"), F.lit(0))).cast("bigint").alias("points"),
        *[_zero(c) for c in ["shots", "hits", "blocks", "penalty_minutes", "faceoff_wins", "faceoff_losses"]],
    )


def player_scoring_leaders(
    log: DataFrame,
    games: DataFrame,
    roster: DataFrame,
    k: int = 20,
    season_id: str = "20242025",
    game_type_id: int = 2,
) -> DataFrame:
    """Top ``k`` point scorers of one season and game type.

    Ranking uses a bounded top-k (``orderBy().limit()`` plans as a per
    partition top-k and one merge of k rows per partition); names are then
    looked up only for those k players.
    """
    chosen = games.filter((F.col("season_id") == season_id) & (F.col("game_type_id") == game_type_id)).select(
        "game_id", "start_time_utc"
    )
    totals = log.join(chosen, "game_id", "left_semi").groupBy("player_id").agg(
        F.sum("goals").alias("goals"),
        F.sum("assists").alias("assists"),
        F.sum("points").alias("points"),
        F.countDistinct("game_id").alias("games_played"),
    )
    top = totals.orderBy(F.desc("points"), F.desc("goals"), F.asc("player_id")).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("points"), F.desc("goals"), F.asc("player_id"))).cast("int"),
    )
    spots = roster.join(ranked.select("player_id"), "player_id", "left_semi").join(chosen, "game_id")
    latest = spots.groupBy("player_id").agg(F.max(F.struct("start_time_utc", "game_id")).alias("_g"))
    names = (
        spots.join(latest, "player_id")
        .filter((F.col("start_time_utc").eqNullSafe(F.col("_g.start_time_utc"))) & (F.col("game_id") == F.col("_g.game_id")))
        .groupBy("player_id")
        .agg(F.min(F.struct("last_name", "first_name")).alias("_n"))
    )
    return ranked.join(names, "player_id", "left").select(
        "rank", "player_id", F.col("_n.first_name").alias("first_name"), F.col("_n.last_name").alias("last_name"),
        F.col("games_played").cast("bigint"), F.col("goals").cast("bigint"),
        F.col("assists").cast("bigint"), F.col("points").cast("bigint"),
    )


def goalie_save_pct(plays: DataFrame) -> DataFrame:
    """Shots faced, goals allowed and save percentage per goalie in net."""
    shots = plays.filter(F.col("type_desc_key").isin("shot-on-goal", "goal") & F.col("goalie_in_net_id").isNotNull())
    out = shots.groupBy(F.col("goalie_in_net_id").alias("goalie_id")).agg(
        F.count(F.lit(1)).alias("shots_against"),
        F.count(F.when(F.col("type_desc_key") == "goal", 1)).alias("goals_against"),
    )
    saves = F.col("shots_against") - F.col("goals_against")
    return out.select(
        "goalie_id", "shots_against", "goals_against", saves.alias("saves"),
        (saves / F.col("shots_against")).alias("save_pct"),
    )


def faceoff_win_rates(plays: DataFrame) -> DataFrame:
    """Faceoffs won, lost and win share per player."""
    fo = plays.filter(F.col("type_desc_key") == "faceoff")
    sides = F.array(
        F.struct(F.col("winning_player_id").alias("player_id"), F.lit(1).alias("w"), F.lit(0).alias("l")),
        F.struct(F.col("losing_player_id").alias("player_id"), F.lit(0).alias("w"), F.lit(1).alias("l")),
    )
    out = fo.select(F.inline(sides)).filter(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.sum("w").cast("bigint").alias("wins"), F.sum("l").cast("bigint").alias("losses")
    )
    return out.withColumn("win_pct", F.col("wins") / (F.col("wins") + F.col("losses")))


def penalty_summary(plays: DataFrame) -> DataFrame:
    """Penalties and minutes per team, infraction and penalty class."""
    p = plays.filter(F.col("type_desc_key") == "penalty")
    return p.groupBy(F.col("event_owner_team_id").alias("team_id"), "desc_key", "details_type_code").agg(
        F.count(F.lit(1)).alias("penalties"),
        F.sum(F.coalesce(F.col("duration"), F.lit(0))).cast("bigint").alias("minutes"),
    )


def scoring_side(owner: Column, home_id: Column, away_id: Column) -> Column:
    return F.when(owner == home_id, "home").when(owner == away_id, "away")


def strength_columns(side: Column, code: Column) -> tuple[Column, Column]:
    """(strength, empty_net) of a goal from the scoring side and situation code."""
    valid = code.rlike(r"^\d{4}$")
    d = [F.substring(code, i, 1).cast("int") for i in (1, 2, 3, 4)]
    away_goalie, away_sk, home_sk, home_goalie = d
    own_sk = F.when(side == "home", home_sk).otherwise(away_sk)
    opp_sk = F.when(side == "home", away_sk).otherwise(home_sk)
    opp_goalie = F.when(side == "home", away_goalie).otherwise(home_goalie)
    known = side.isNotNull() & F.coalesce(valid, F.lit(False))
    strength = (
        F.when(~known, "unknown")
        .when(own_sk > opp_sk, "power_play")
        .when(own_sk < opp_sk, "short_handed")
        .otherwise("even")
    )
    return strength, F.when(known, opp_goalie == 0)


# DuckDB SQL for goals by strength and empty net straight from the raw rows.
STRENGTH_STATE_GOALS_SQL = """
WITH d AS (
  SELECT game_id, event, coalesce(json_type(event, '$.event') = 'OBJECT', false) AS wrapped
  FROM game_data WHERE coalesce(json_valid(event), false)
), g AS (
  SELECT game_id,
    CASE WHEN json_extract(event, '$.plays') IS NOT NULL THEN json_extract(event, '$.plays')
         WHEN wrapped THEN json_extract(event, '$.event.plays') END AS plays,
    CAST(trim(CASE WHEN json_extract(event, '$.awayTeam') IS NOT NULL THEN json_extract_string(event, '$.awayTeam.id')
                   WHEN wrapped THEN json_extract_string(event, '$.event.awayTeam.id') END) AS INTEGER) AS away_team_id,
    CAST(trim(CASE WHEN json_extract(event, '$.homeTeam') IS NOT NULL THEN json_extract_string(event, '$.homeTeam.id')
                   WHEN wrapped THEN json_extract_string(event, '$.event.homeTeam.id') END) AS INTEGER) AS home_team_id
  FROM d
), p AS (
  SELECT game_id, away_team_id, home_team_id, unnest(json_extract(plays, '$[*]')) AS play
  FROM g WHERE json_type(plays) = 'ARRAY'
), x AS (
  SELECT CAST(trim(json_extract_string(play, '$.details.eventOwnerTeamId')) AS INTEGER) AS team_id,
         json_extract_string(play, '$.situationCode') AS code,
         away_team_id, home_team_id
  FROM p WHERE json_extract_string(play, '$.typeDescKey') = 'goal'
), y AS (
  SELECT team_id, code,
         CASE WHEN team_id = home_team_id THEN 'home' WHEN team_id = away_team_id THEN 'away' END AS side,
         coalesce(regexp_full_match(code, '[0-9]{4}'), false) AS valid
  FROM x
), z AS (
  SELECT team_id,
         CASE WHEN side IS NULL OR NOT valid THEN 'unknown'
              WHEN (CASE side WHEN 'home' THEN substr(code, 3, 1) ELSE substr(code, 2, 1) END)::INTEGER
                 > (CASE side WHEN 'home' THEN substr(code, 2, 1) ELSE substr(code, 3, 1) END)::INTEGER THEN 'power_play'
              WHEN (CASE side WHEN 'home' THEN substr(code, 3, 1) ELSE substr(code, 2, 1) END)::INTEGER
                 < (CASE side WHEN 'home' THEN substr(code, 2, 1) ELSE substr(code, 3, 1) END)::INTEGER THEN 'short_handed'
              ELSE 'even' END AS strength,
         CASE WHEN side IS NULL OR NOT valid THEN NULL
              ELSE (CASE side WHEN 'home' THEN substr(code, 1, 1) ELSE substr(code, 4, 1) END) = '0' END AS empty_net
  FROM y
)
SELECT team_id, strength, empty_net, count(*) AS goals
FROM z
GROUP BY team_id, strength, empty_net
"""


def strength_state_goals(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Goals per team by strength when scored and by empty net."""
    goals = plays.filter(F.col("type_desc_key") == "goal").join(
        games.select("game_id", "home_team_id", "away_team_id"), "game_id"
    )
    side = scoring_side(F.col("event_owner_team_id"), F.col("home_team_id"), F.col("away_team_id"))
    strength, empty_net = strength_columns(side, F.col("situation_code"))
    return goals.groupBy(
        F.col("event_owner_team_id").alias("team_id"), strength.alias("strength"), empty_net.alias("empty_net")
    ).agg(F.count(F.lit(1)).alias("goals"))


# DuckDB SQL for the season rollup straight from the raw rows.
SEASON_ROLLUP_SQL = """
WITH d AS (
  SELECT game_id, event, coalesce(json_type(event, '$.event') = 'OBJECT', false) AS wrapped
  FROM game_data WHERE coalesce(json_valid(event), false)
), g AS (
  SELECT game_id,
    CASE WHEN json_extract(event, '$.plays') IS NOT NULL THEN json_extract(event, '$.plays')
         WHEN wrapped THEN json_extract(event, '$.event.plays') END AS plays,
    CASE WHEN json_extract(event, '$.season') IS NOT NULL THEN json_extract_string(event, '$.season')
         WHEN wrapped THEN json_extract_string(event, '$.event.season') END AS season_id,
    CAST(trim(CASE WHEN json_extract(event, '$.gameType') IS NOT NULL THEN json_extract_string(event, '$.gameType')
                   WHEN wrapped THEN json_extract_string(event, '$.event.gameType') END) AS INTEGER) AS game_type_id
  FROM d
), p AS (
  SELECT game_id, season_id,
         CASE game_type_id WHEN 3 THEN 'Playoffs' WHEN 2 THEN 'Regular Season' WHEN 1 THEN 'Preseason'
              ELSE 'Unknown' END AS game_type,
         unnest(json_extract(plays, '$[*]')) AS play
  FROM g WHERE json_type(plays) = 'ARRAY'
), x AS (
  SELECT game_id, season_id, game_type,
         json_extract_string(play, '$.periodDescriptor.periodType') AS period_type,
         json_extract_string(play, '$.typeDescKey') AS kind
  FROM p
)
SELECT CASE GROUPING(season_id, game_type, period_type) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS level,
       season_id, game_type, period_type,
       count(*) AS plays, count(*) FILTER (WHERE kind = 'goal') AS goals, count(DISTINCT game_id) AS games
FROM x
GROUP BY ROLLUP (season_id, game_type, period_type)
"""


def season_rollup(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Plays, goals and games per season, game type and period type, with
    subtotals per (season, game type), per season and overall."""
    p = plays.select("game_id", "period_type", "type_desc_key").join(
        games.select("game_id", "season_id", "game_type"), "game_id"
    )
    r = p.rollup("season_id", "game_type", "period_type").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(F.col("type_desc_key") == "goal", 1)).alias("goals"),
        F.countDistinct("game_id").alias("games"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return r.select(
        level.cast("int").alias("level"), "season_id", "game_type", "period_type",
        F.col("plays").cast("bigint"), F.col("goals").cast("bigint"), F.col("games").cast("bigint"),
    )


# Reference SQL (DuckDB) for venue usage over the raw documents: each
# top-level key at the root first, then under the wrapped game document.
VENUE_USAGE_SQL = """
WITH d AS (
  SELECT event, json_type(event, '$.event') = 'OBJECT' AS wrapped FROM game_data
), t AS (
  SELECT
    CASE WHEN json_extract(event, '$.venue') IS NOT NULL THEN json_extract_string(event, '$.venue.default')
         WHEN wrapped THEN json_extract_string(event, '$.event.venue.default') END AS venue_name,
    CAST(regexp_replace(
      CASE WHEN json_extract(event, '$.startTimeUTC') IS NOT NULL THEN json_extract_string(event, '$.startTimeUTC')
           WHEN wrapped THEN json_extract_string(event, '$.event.startTimeUTC') END,
      '(Z|[+-][0-9][0-9]:[0-9][0-9])$', '') AS TIMESTAMP) AS start_time_utc,
    CAST(trim(CASE WHEN json_extract(event, '$.homeTeam') IS NOT NULL THEN json_extract_string(event, '$.homeTeam.id')
                   WHEN wrapped THEN json_extract_string(event, '$.event.homeTeam.id') END) AS INTEGER) AS home_team_id
  FROM d
)
SELECT venue_name, count(*) AS games, min(start_time_utc) AS first_start, max(start_time_utc) AS last_start,
       count(DISTINCT home_team_id) AS home_teams
FROM t
GROUP BY venue_name
"""


def venue_usage(stg: DataFrame) -> DataFrame:
    """Games, date range and distinct home teams per venue."""
    v = stg.select("venue_name", "start_time_utc", J.int_at("home_team", "$.id").alias("home_team_id"))
    return v.groupBy("venue_name").agg(
        F.count(F.lit(1)).alias("games"),
        F.min("start_time_utc").alias("first_start"),
        F.max("start_time_utc").alias("last_start"),
        F.countDistinct("home_team_id").alias("home_teams"),
    )


# Running-score audits.

def score_audit(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Running score at every goal in play order against the copied score."""
    goals = plays.filter(F.col("type_desc_key") == "goal").join(
        games.select("game_id", "home_team_id", "away_team_id"), "game_id"
    )
    w = Window.partitionBy("game_id").orderBy(
        *play_order(F.col("event_owner_team_id").asc_nulls_last(), F.col("game_play_id"),
                    F.col("home_score").asc_nulls_last(), F.col("away_score").asc_nulls_last())
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    home = F.sum(F.when(F.col("event_owner_team_id") == F.col("home_team_id"), 1).otherwise(0)).over(w)
    away = F.sum(F.when(F.col("event_owner_team_id") == F.col("away_team_id"), 1).otherwise(0)).over(w)
    out = goals.select(
        "game_id", "event_id", "sort_order", F.col("event_owner_team_id").alias("team_id"),
        home.cast("int").alias("home_count"), away.cast("int").alias("away_count"),
        F.col("home_score").alias("copied_home"), F.col("away_score").alias("copied_away"),
    )
    consistent = F.coalesce(
        (F.col("copied_home") == F.col("home_count")) & (F.col("copied_away") == F.col("away_count")), F.lit(False)
    )
    return out.withColumn("consistent", consistent)


def comeback_wins(results: DataFrame, audit: DataFrame) -> DataFrame:
    """Finished games won by a team that trailed by two or more goals."""
    won = results.filter(F.col("winner_team_id").isNotNull()).select(
        "game_id", "winner_team_id", (F.col("winner_team_id") == F.col("home_team_id")).alias("home_won")
    )
    a = audit.join(won, "game_id")
    deficit = F.when(F.col("home_won"), F.col("away_count") - F.col("home_count")).otherwise(
        F.col("home_count") - F.col("away_count")
    )
    return (
        a.groupBy("game_id", "winner_team_id")
        .agg(F.max(deficit).cast("int").alias("max_deficit"))
        .filter(F.col("max_deficit") >= 2)
    )


def season_total_audit(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Each scorer's season goal count at every goal against the copied total."""
    goals = plays.filter((F.col("type_desc_key") == "goal") & F.col("scoring_player_id").isNotNull()).join(
        games.select("game_id", "season_id", "start_time_utc"), "game_id"
    ).filter(F.col("start_time_utc").isNotNull())
    w = Window.partitionBy("scoring_player_id", "season_id").orderBy(
        "start_time_utc", "game_id", *play_order(F.col("scoring_player_total").asc_nulls_last())
    )
    return goals.select(
        "game_id", "event_id", F.col("scoring_player_id").alias("player_id"), "season_id",
        F.row_number().over(w).cast("int").alias("recount"),
        F.col("scoring_player_total").alias("copied"),
    ).withColumn("consistent", F.coalesce(F.col("copied") == F.col("recount"), F.lit(False)))


def elapsed_seconds(clock: Column) -> Column:
    """Seconds of an ``MM:SS`` clock text; NULL when malformed."""
    m = F.regexp_extract(clock, r"^(\d+):([0-5]\d)$", 1)
    s = F.regexp_extract(clock, r"^(\d+):([0-5]\d)$", 2)
    return F.when(m != "", m.cast("int") * 60 + s.cast("int"))


def shot_gaps(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Seconds since the same team's previous shot attempt in the period."""
    shots = plays.filter(
        F.col("type_desc_key").isin(SHOT_ATTEMPT_TYPES)
        & F.col("event_owner_team_id").isNotNull()
        & F.col("period_number").isNotNull()
    ).join(games.select("game_id", "home_team_id", "away_team_id"), "game_id", "left")
    owner = F.col("event_owner_team_id")
    other = F.when(owner == F.col("home_team_id"), F.col("away_team_id")).when(
        owner == F.col("away_team_id"), F.col("home_team_id")
    )
    team = F.when(F.col("type_desc_key") == "blocked-shot", other).otherwise(owner)
    s = shots.select(
        "game_id", "event_id", "sort_order", "period_number", "game_play_id",
        team.alias("team_id"), elapsed_seconds(F.col("time_in_period")).alias("elapsed_seconds"),
    )
    w = Window.partitionBy("game_id", "period_number", "team_id").orderBy(
        *play_order(F.col("elapsed_seconds").asc_nulls_last(), F.col("game_play_id"))
    )
    return s.select(
        "game_id", "event_id", "period_number", "team_id", "elapsed_seconds",
        (F.col("elapsed_seconds") - F.lag("elapsed_seconds").over(w)).cast("int").alias("gap_seconds"),
    )


# Player histories.

def player_games(log: DataFrame, games: DataFrame) -> DataFrame:
    return log.join(games.select("game_id", "start_time_utc"), "game_id").filter(
        F.col("start_time_utc").isNotNull()
    )


def point_streaks(log: DataFrame, games: DataFrame) -> DataFrame:
    """Runs of consecutive games with at least one point, per player."""
    g = player_games(log, games)
    order = Window.partitionBy("player_id").orderBy("start_time_utc", "game_id")
    scored = F.col("points") >= 1
    # Gaps and islands: the count of pointless games so far names the run.
    run = F.sum(F.when(scored, 0).otherwise(1)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    g = g.select("player_id", "start_time_utc", "points", scored.alias("scored"), run.alias("run"))
    return (
        g.filter("scored")
        .groupBy("player_id", "run")
        .agg(
            F.min("start_time_utc").alias("streak_start"),
            F.max("start_time_utc").alias("streak_end"),
            F.count(F.lit(1)).cast("int").alias("games"),
            F.sum("points").cast("bigint").alias("points"),
        )
        .drop("run")
    )


def player_directory(roster: DataFrame, games: DataFrame) -> DataFrame:
    """One row per player with their latest listing and span of games."""
    r = roster.filter(F.col("player_id").isNotNull()).join(games.select("game_id", "start_time_utc"), "game_id", "left")
    span = r.groupBy("player_id").agg(
        F.countDistinct("game_id").alias("games"),
        F.min("start_time_utc").alias("first_game_time"),
        F.max("start_time_utc").alias("last_game_time"),
        F.max(F.struct("start_time_utc", "game_id")).alias("_latest"),
    )
    latest = (
        r.join(span.select("player_id", "_latest"), "player_id")
        .filter(F.col("start_time_utc").eqNullSafe(F.col("_latest.start_time_utc")) & (F.col("game_id") == F.col("_latest.game_id")))
        .groupBy("player_id")
        .agg(F.min(F.struct("team_id", "sweater_number", "last_name", "first_name", "position_code")).alias("_l"))
    )
    return span.join(latest, "player_id").select(
        "player_id",
        F.col("_l.first_name").alias("first_name"),
        F.col("_l.last_name").alias("last_name"),
        F.col("_l.sweater_number").alias("sweater_number"),
        F.col("_l.position_code").alias("position_code"),
        F.col("_l.team_id").alias("team_id"),
        F.col("games").cast("bigint"),
        "first_game_time",
        "last_game_time",
    )


def player_team_moves(roster: DataFrame, games: DataFrame) -> DataFrame:
    """Each listing of a player for another team than in the previous one."""
    r = (
        roster.filter(F.col("player_id").isNotNull() & F.col("team_id").isNotNull())
        .select("game_id", "player_id", "team_id")
        .distinct()
        .join(games.select("game_id", "start_time_utc"), "game_id")
        .filter(F.col("start_time_utc").isNotNull())
    )
    w = Window.partitionBy("player_id").orderBy("start_time_utc", "game_id", "team_id")
    moves = r.select(
        "player_id", "team_id", "start_time_utc",
        F.lag("team_id").over(w).alias("from_team_id"),
        F.lag("start_time_utc").over(w).alias("last_game_before"),
    )
    return moves.filter(F.col("from_team_id").isNotNull() & (F.col("from_team_id") != F.col("team_id"))).select(
        "player_id", "from_team_id", F.col("team_id").alias("to_team_id"), "last_game_before",
        F.col("start_time_utc").alias("first_game_after"),
    )


def team_rest_days(games: DataFrame) -> DataFrame:
    """Each team's games in time order with rest days and back-to-backs."""
    s = game_sides(games.filter(F.col("start_time_utc").isNotNull()))
    w = Window.partitionBy("team_id").orderBy("start_time_utc", "game_id", "home")
    rest = F.datediff(F.to_date("start_time_utc"), F.to_date(F.lag("start_time_utc").over(w))) - 1
    return s.select("team_id", "game_id", "start_time_utc", "home", rest.cast("int").alias("rest_days")).withColumn(
        "back_to_back", F.col("rest_days") == 0
    )


# Roster and play integrity.

ROSTER_REFERENCE_COLUMNS = [
    "losing_player_id", "winning_player_id", "hitting_player_id", "hittee_player_id",
    "shooting_player_id", "goalie_in_net_id", "scoring_player_id", "assist1_player_id",
    "assist2_player_id", "blocking_player_id", "committed_by_player_id", "drawn_by_player_id",
    "served_by_player_id", "player_id",
]


def roster_integrity(roster: DataFrame, plays: DataFrame) -> DataFrame:
    """Play references to players missing from the game's roster."""
    refs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("ref")) for c in ROSTER_REFERENCE_COLUMNS])
    r = plays.select("game_id", "event_id", F.inline(refs)).filter(F.col("ref").isNotNull())
    listed = roster.filter(F.col("player_id").isNotNull()).select("game_id", F.col("player_id").alias("ref")).distinct()
    return r.join(listed, ["game_id", "ref"], "left_anti").select(
        "game_id", "event_id", "field", F.col("ref").alias("player_id")
    )


# DuckDB SQL for sweater-number conflicts straight from the raw rows.
SWEATER_NUMBER_CONFLICTS_SQL = """
WITH d AS (
  SELECT game_id, event, coalesce(json_type(event, '$.event') = 'OBJECT', false) AS wrapped
  FROM game_data WHERE coalesce(json_valid(event), false)
), g AS (
  SELECT game_id,
    CASE WHEN json_extract(event, '$.rosterSpots') IS NOT NULL THEN json_extract(event, '$.rosterSpots')
         WHEN wrapped THEN json_extract(event, '$.event.rosterSpots') END AS spots
  FROM d
), r AS (
  SELECT game_id, unnest(json_extract(spots, '$[*]')) AS spot FROM g WHERE json_type(spots) = 'ARRAY'
), x AS (
  SELECT game_id,
         CAST(trim(json_extract_string(spot, '$.teamId')) AS INTEGER) AS team_id,
         CAST(trim(json_extract_string(spot, '$.playerId')) AS INTEGER) AS player_id,
         CAST(trim(json_extract_string(spot, '$.sweaterNumber')) AS INTEGER) AS sweater_number
  FROM r
)
SELECT game_id, team_id, sweater_number, count(DISTINCT player_id) AS players
FROM x
WHERE team_id IS NOT NULL AND player_id IS NOT NULL AND sweater_number IS NOT NULL
GROUP BY game_id, team_id, sweater_number
HAVING count(DISTINCT player_id) >= 2
"""


def sweater_number_conflicts(roster: DataFrame) -> DataFrame:
    """Numbers worn by two or more players of one team in one game."""
    r = roster.filter(F.col("team_id").isNotNull() & F.col("player_id").isNotNull() & F.col("sweater_number").isNotNull())
    return (
        r.groupBy("game_id", "team_id", "sweater_number")
        .agg(F.countDistinct("player_id").alias("players"))
        .filter(F.col("players") >= 2)
    )


def approx_distinct_players(roster: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per team: exact roster listings and an approximate distinct player
    count (HyperLogLog++, relative standard deviation ``rsd``)."""
    r = roster.filter(F.col("team_id").isNotNull())
    return r.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.approx_count_distinct("player_id", rsd).cast("bigint").alias("players_approx"),
    )


# Shot locations.

def unblocked_shots(plays: DataFrame, located: bool = True) -> DataFrame:
    """Unblocked attempts, mirrored to attack +x; without ``located`` also those that lack coordinates."""
    s = plays.filter(F.col("type_desc_key").isin(UNBLOCKED_SHOT_TYPES))
    if located:
        s = s.filter(F.col("x_coord").isNotNull() & F.col("y_coord").isNotNull())
    flip = F.col("x_coord") < 0
    return s.withColumn("mx", F.when(flip, -F.col("x_coord")).otherwise(F.col("x_coord"))).withColumn(
        "my", F.when(flip, -F.col("y_coord")).otherwise(F.col("y_coord"))
    )


def shot_distance(mx: Column, my: Column) -> Column:
    return F.sqrt((F.lit(NET_X) - mx) ** 2 + my**2)


def shot_location_grid(plays: DataFrame) -> DataFrame:
    """Attempts, goals and goal rate per 10-by-10 cell."""
    s = unblocked_shots(plays)
    out = s.groupBy(
        F.floor(F.col("mx") / 10).cast("int").alias("cell_x"), F.floor(F.col("my") / 10).cast("int").alias("cell_y")
    ).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("type_desc_key") == "goal", 1)).alias("goals"),
    )
    return out.withColumn("goal_rate", F.col("goals") / F.col("attempts"))


def shot_distance_quantiles(plays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of shot distance per shot type."""
    s = unblocked_shots(plays).withColumn("distance", shot_distance(F.col("mx"), F.col("my")))
    q = F.percentile_approx("distance", [0.5, 0.9], accuracy)
    out = s.groupBy("shot_type").agg(F.count(F.lit(1)).alias("shots"), q.alias("_q"))
    return out.select("shot_type", "shots", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# Penalty lengths, in minutes, that put the other team on a power play.
POWER_PLAY_PENALTY_MINUTES = [2, 4, 5]


def is_power_play_goal(side: Column, code: Column) -> Column:
    """Whether the scoring side had more skaters, not counting one who replaced its goalie."""
    away_goalie, away, home, home_goalie = (F.substring(code, i, 1).try_cast("int") for i in (1, 2, 3, 4))
    away, home = away - (1 - away_goalie), home - (1 - home_goalie)
    more = F.when(side == "home", home > away).when(side == "away", away > home)
    return F.coalesce(code.rlike(r"^\d{4}$") & more, F.lit(False))


def uncancelled_penalties(plays: DataFrame) -> DataFrame:
    """Penalties that leave a team short-handed.

    Penalties of one length that both teams take at the same moment cancel
    each other, one for one.
    """
    taken = plays.filter(
        (F.col("type_desc_key") == "penalty") & F.col("duration").isin(POWER_PLAY_PENALTY_MINUTES)
        & F.col("event_owner_team_id").isNotNull()
    )
    moment = ["game_id", "period_number", "time_in_period", "duration"]
    together, team = Window.partitionBy(*moment), Window.partitionBy(*moment, "event_owner_team_id")
    others = F.count(F.lit(1)).over(together) - F.count(F.lit(1)).over(team)
    return taken.withColumn("_nth", F.row_number().over(team.orderBy("duration"))).withColumn("_others", others).filter(
        "_nth > _others"
    ).drop("_nth", "_others")


def power_play_conversion(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Power-play opportunities, goals and conversion per team, with the
    matching penalty-kill record.

    An opportunity is a minor, double-minor or major penalty taken by the
    opponent (the penalty's event owner), unless a penalty of the same length
    that the team itself took at the same moment cancels it; a power-play goal
    is a goal scored with more skaters on the ice (situation code), not
    counting one who replaced the goalie.
    """
    g = games.select("game_id", "home_team_id", "away_team_id")
    p = plays.join(g, "game_id")
    owner = F.col("event_owner_team_id")
    opponent = F.when(owner == F.col("home_team_id"), F.col("away_team_id")).when(
        owner == F.col("away_team_id"), F.col("home_team_id")
    )
    penalties = uncancelled_penalties(p).select(owner.alias("penalized"), opponent.alias("advantaged"))
    side = scoring_side(owner, F.col("home_team_id"), F.col("away_team_id"))
    pp_goals = p.filter((F.col("type_desc_key") == "goal") & is_power_play_goal(side, F.col("situation_code"))).select(
        owner.alias("scorer"), opponent.alias("conceder")
    )
    opp = penalties.groupBy(F.col("advantaged").alias("team_id")).agg(F.count(F.lit(1)).alias("pp_opportunities"))
    short = penalties.groupBy(F.col("penalized").alias("team_id")).agg(F.count(F.lit(1)).alias("times_shorthanded"))
    scored = pp_goals.groupBy(F.col("scorer").alias("team_id")).agg(F.count(F.lit(1)).alias("pp_goals"))
    allowed = pp_goals.groupBy(F.col("conceder").alias("team_id")).agg(F.count(F.lit(1)).alias("pk_goals_against"))
    teams = game_sides(games).groupBy("team_id").agg(F.countDistinct("game_id").alias("games"))
    out = teams
    for part in (opp, scored, short, allowed):
        out = out.join(part, "team_id", "left")
    out = out.select(
        "team_id", F.col("games").cast("bigint"),
        *[_zero(c) for c in ["pp_opportunities", "pp_goals", "times_shorthanded", "pk_goals_against"]],
    )
    return out.select(
        "team_id", "games", "pp_opportunities", "pp_goals",
        F.try_divide(F.col("pp_goals"), F.col("pp_opportunities")).alias("pp_pct"),
        "times_shorthanded", "pk_goals_against",
        (1 - F.try_divide(F.col("pk_goals_against"), F.col("times_shorthanded"))).alias("pk_pct"),
    )


TEAM_ATTRIBUTES = ["common_name", "abbrev", "logo", "dark_logo", "place_name", "place_name_with_preposition"]


def team_attribute_history(stg: DataFrame) -> DataFrame:
    """Versions of each team's attributes: one row per maximal run of
    consecutive appearances (in start-time order) with equal attributes."""
    a = team_sides(stg, "game_id", "start_time_utc").select(
        "game_id", "start_time_utc", "home", *team_columns(F.col("team"))
    ).filter(F.col("team_id").isNotNull() & F.col("start_time_utc").isNotNull())
    order = Window.partitionBy("team_id").orderBy("start_time_utc", "game_id", "home")
    same = reduce(
        lambda x, y: x & y, [F.col(c).eqNullSafe(F.lag(c).over(order)) for c in TEAM_ATTRIBUTES]
    )
    first = F.row_number().over(order) == 1
    changed = F.when(first | ~same, 1).otherwise(0)
    a = a.withColumn("_new", changed).withColumn(
        "_version", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    versions = a.groupBy("team_id", "_version").agg(
        *[F.first(c, ignorenulls=False).alias(c) for c in TEAM_ATTRIBUTES],
        F.min("start_time_utc").alias("valid_from"),
        F.count(F.lit(1)).alias("games"),
    )
    nxt = Window.partitionBy("team_id").orderBy("_version")
    return versions.select(
        "team_id", *TEAM_ATTRIBUTES, "valid_from",
        F.lead("valid_from").over(nxt).alias("valid_to"),
        F.col("games").cast("bigint"),
    )


def even_strength(code: Column) -> Column:
    """True for a four-digit situation code with both goalies in net and
    equal skaters on each side."""
    valid = F.coalesce(code.rlike(r"^\d{4}$"), F.lit(False))
    d = [F.substring(code, i, 1) for i in (1, 2, 3, 4)]
    return valid & (d[0] == "1") & (d[3] == "1") & (d[1] == d[2])


def team_shot_share(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Even-strength shot attempts for and against per game and team.

    Corsi counts every attempt (shots on goal, misses, blocked shots and
    goals); Fenwick leaves out blocked shots. A blocked shot is credited to
    the shooting side, the opponent of the blocking team that owns the event.
    """
    g = games.select("game_id", "home_team_id", "away_team_id")
    p = plays.filter(F.col("type_desc_key").isin(SHOT_ATTEMPT_TYPES) & even_strength(F.col("situation_code")))
    p = p.join(g, "game_id")
    owner = F.col("event_owner_team_id")
    other = F.when(owner == F.col("home_team_id"), F.col("away_team_id")).when(
        owner == F.col("away_team_id"), F.col("home_team_id")
    )
    blocked = F.col("type_desc_key") == "blocked-shot"
    shooter = F.when(blocked, other).otherwise(owner)
    home = shooter == F.col("home_team_id")
    away = shooter == F.col("away_team_id")
    per_game = p.groupBy("game_id").agg(
        F.count(F.when(home, 1)).alias("home_cf"), F.count(F.when(away, 1)).alias("away_cf"),
        F.count(F.when(home & ~blocked, 1)).alias("home_ff"), F.count(F.when(away & ~blocked, 1)).alias("away_ff"),
    )
    sides = game_sides(games).select("game_id", "team_id", "home").join(per_game, "game_id", "left")

    def side(mine: str, theirs: str, own: bool) -> Column:
        c = F.when(F.col("home"), F.col(mine if own else theirs)).otherwise(F.col(theirs if own else mine))
        return F.coalesce(c, F.lit(0)).cast("bigint")

    cf, ca = side("home_cf", "away_cf", True), side("home_cf", "away_cf", False)
    ff, fa = side("home_ff", "away_ff", True), side("home_ff", "away_ff", False)
    return sides.select(
        "game_id", "team_id",
        cf.alias("corsi_for"), ca.alias("corsi_against"), F.try_divide(cf, cf + ca).alias("corsi_pct"),
        ff.alias("fenwick_for"), fa.alias("fenwick_against"), F.try_divide(ff, ff + fa).alias("fenwick_pct"),
    )


def goalie_game_log(plays: DataFrame, roster: DataFrame) -> DataFrame:
    """Per game and goalie named in net: shots faced, goals, saves and save
    share, with the team the goalie is listed for in that game."""
    shots = plays.filter(F.col("type_desc_key").isin("shot-on-goal", "goal") & F.col("goalie_in_net_id").isNotNull())
    per = shots.groupBy("game_id", F.col("goalie_in_net_id").alias("goalie_id")).agg(
        F.count(F.lit(1)).alias("shots_against"),
        F.count(F.when(F.col("type_desc_key") == "goal", 1)).alias("goals_against"),
    )
    listed = roster.filter(F.col("player_id").isNotNull()).groupBy(
        "game_id", F.col("player_id").alias("goalie_id")
    ).agg(F.min("team_id").alias("team_id"))
    saves = F.col("shots_against") - F.col("goals_against")
    return per.join(listed, ["game_id", "goalie_id"], "left").select(
        "game_id", "goalie_id", "team_id", "shots_against", "goals_against",
        saves.alias("saves"), (saves / F.col("shots_against")).alias("save_pct"),
    )


def scoring_first_results(results: DataFrame, games: DataFrame, plays: DataFrame) -> DataFrame:
    """Per team: finished games in which it scored first or conceded first,
    and how many of those it won."""
    g = games.select("game_id", "home_team_id", "away_team_id")
    goals = plays.filter(F.col("type_desc_key") == "goal").join(g, "game_id").filter(
        (F.col("event_owner_team_id") == F.col("home_team_id")) | (F.col("event_owner_team_id") == F.col("away_team_id"))
    )
    w = Window.partitionBy("game_id").orderBy(*play_order(F.col("game_play_id")))
    first = goals.select("game_id", "event_owner_team_id", F.row_number().over(w).alias("_n")).filter("_n = 1")
    decided = results.filter(F.col("winner_team_id").isNotNull()).select(
        "game_id", "winner_team_id", "home_team_id", "away_team_id"
    )
    f = decided.join(first.select("game_id", F.col("event_owner_team_id").alias("first_team")), "game_id")
    conceder = F.when(F.col("first_team") == F.col("home_team_id"), F.col("away_team_id")).otherwise(
        F.col("home_team_id")
    )
    sides = F.array(
        F.struct(F.col("first_team").alias("team_id"), F.lit(True).alias("scored_first")),
        F.struct(conceder.alias("team_id"), F.lit(False).alias("scored_first")),
    )
    s = f.select("winner_team_id", F.inline(sides)).filter(F.col("team_id").isNotNull())
    won = F.col("winner_team_id") == F.col("team_id")
    out = s.groupBy("team_id").agg(
        F.count(F.when(F.col("scored_first"), 1)).alias("games_scored_first"),
        F.count(F.when(F.col("scored_first") & won, 1)).alias("wins_scoring_first"),
        F.count(F.when(~F.col("scored_first"), 1)).alias("games_conceded_first"),
        F.count(F.when(~F.col("scored_first") & won, 1)).alias("wins_conceding_first"),
    )
    return out.select(
        "team_id", "games_scored_first", "wins_scoring_first",
        F.try_divide(F.col("wins_scoring_first"), F.col("games_scored_first")).alias("win_pct_scoring_first"),
        "games_conceded_first", "wins_conceding_first",
        F.try_divide(F.col("wins_conceding_first"), F.col("games_conceded_first")).alias("win_pct_conceding_first"),
    )


# DuckDB SQL over the raw rows: the plays of every game document (each
# top-level key at the root first, then under the wrapped game document) with
# the typed play fields the statements below use. Followed by more CTEs.
RAW_PLAYS_SQL = """
WITH d AS (
  SELECT game_id, event, coalesce(json_type(event, '$.event') = 'OBJECT', false) AS wrapped
  FROM game_data WHERE coalesce(json_valid(event), false)
), g AS (
  SELECT game_id,
    CASE WHEN json_extract(event, '$.plays') IS NOT NULL THEN json_extract(event, '$.plays')
         WHEN wrapped THEN json_extract(event, '$.event.plays') END AS plays
  FROM d
), p AS (
  SELECT game_id, unnest(json_extract(plays, '$[*]')) AS play FROM g WHERE json_type(plays) = 'ARRAY'
), plays AS (
  SELECT game_id,
         json_extract_string(play, '$.typeDescKey') AS kind,
         CAST(trim(json_extract_string(play, '$.details.eventOwnerTeamId')) AS INTEGER) AS owner,
         CAST(trim(json_extract_string(play, '$.details.goalieInNetId')) AS INTEGER) AS goalie,
         CAST(trim(json_extract_string(play, '$.details.winningPlayerId')) AS INTEGER) AS winner,
         CAST(trim(json_extract_string(play, '$.details.losingPlayerId')) AS INTEGER) AS loser,
         CAST(trim(json_extract_string(play, '$.details.xCoord')) AS INTEGER) AS x,
         CAST(trim(json_extract_string(play, '$.details.yCoord')) AS INTEGER) AS y,
         CAST(trim(json_extract_string(play, '$.details.duration')) AS INTEGER) AS duration,
         json_extract_string(play, '$.details.descKey') AS desc_key,
         json_extract_string(play, '$.details.typeCode') AS details_type_code
  FROM p
)
"""

GOALIE_SAVE_PCT_SQL = RAW_PLAYS_SQL + """
SELECT goalie AS goalie_id, count(*) AS shots_against, count(*) FILTER (WHERE kind = 'goal') AS goals_against,
       count(*) - count(*) FILTER (WHERE kind = 'goal') AS saves,
       (count(*) - count(*) FILTER (WHERE kind = 'goal')) / count(*) AS save_pct
FROM plays WHERE kind IN ('shot-on-goal', 'goal') AND goalie IS NOT NULL
GROUP BY goalie
"""

FACEOFF_WIN_RATES_SQL = RAW_PLAYS_SQL + """
, sides AS (
  SELECT winner AS player_id, 1 AS w, 0 AS l FROM plays WHERE kind = 'faceoff' AND winner IS NOT NULL
  UNION ALL
  SELECT loser, 0, 1 FROM plays WHERE kind = 'faceoff' AND loser IS NOT NULL
)
SELECT player_id, sum(w) AS wins, sum(l) AS losses, sum(w) / (sum(w) + sum(l)) AS win_pct
FROM sides GROUP BY player_id
"""

PENALTY_SUMMARY_SQL = RAW_PLAYS_SQL + """
SELECT owner AS team_id, desc_key, details_type_code, count(*) AS penalties,
       sum(coalesce(duration, 0)) AS minutes
FROM plays WHERE kind = 'penalty'
GROUP BY owner, desc_key, details_type_code
"""

SHOT_LOCATION_GRID_SQL = RAW_PLAYS_SQL + """
, m AS (
  SELECT CASE WHEN x < 0 THEN -x ELSE x END AS mx, CASE WHEN x < 0 THEN -y ELSE y END AS my, kind
  FROM plays WHERE kind IN ('shot-on-goal', 'missed-shot', 'goal') AND x IS NOT NULL AND y IS NOT NULL
)
SELECT CAST(floor(mx / 10) AS INTEGER) AS cell_x, CAST(floor(my / 10) AS INTEGER) AS cell_y,
       count(*) AS attempts, count(*) FILTER (WHERE kind = 'goal') AS goals,
       count(*) FILTER (WHERE kind = 'goal') / count(*) AS goal_rate
FROM m GROUP BY 1, 2
"""

HEAD_TO_HEAD_SQL = "WITH results AS (" + GAME_RESULTS_SQL + """
), r AS (
  SELECT least(home_team_id, away_team_id) AS team_a, greatest(home_team_id, away_team_id) AS team_b,
         winner_team_id,
         CASE WHEN home_team_id < away_team_id THEN home_goals ELSE away_goals END AS ga,
         CASE WHEN home_team_id < away_team_id THEN away_goals ELSE home_goals END AS gb
  FROM results
  WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL AND home_team_id <> away_team_id
)
SELECT team_a, team_b, count(*) AS games,
       count(*) FILTER (WHERE winner_team_id = team_a) AS team_a_wins,
       count(*) FILTER (WHERE winner_team_id = team_b) AS team_b_wins,
       sum(coalesce(ga, 0)) AS goals_a, sum(coalesce(gb, 0)) AS goals_b
FROM r GROUP BY team_a, team_b
"""


# DuckDB SQL over the raw rows: games (team ids, start time), roster spots
# and plays with their player references. Followed by more CTEs.
RAW_GAME_TABLES_SQL = """
WITH d AS (
  SELECT game_id, event, coalesce(json_type(event, '$.event') = 'OBJECT', false) AS wrapped
  FROM game_data WHERE coalesce(json_valid(event), false)
), k AS (
  SELECT game_id,
    CASE WHEN json_extract(event, '$.plays') IS NOT NULL THEN json_extract(event, '$.plays')
         WHEN wrapped THEN json_extract(event, '$.event.plays') END AS plays,
    CASE WHEN json_extract(event, '$.rosterSpots') IS NOT NULL THEN json_extract(event, '$.rosterSpots')
         WHEN wrapped THEN json_extract(event, '$.event.rosterSpots') END AS spots,
    CASE WHEN json_extract(event, '$.awayTeam') IS NOT NULL THEN json_extract_string(event, '$.awayTeam.id')
         WHEN wrapped THEN json_extract_string(event, '$.event.awayTeam.id') END AS away_text,
    CASE WHEN json_extract(event, '$.homeTeam') IS NOT NULL THEN json_extract_string(event, '$.homeTeam.id')
         WHEN wrapped THEN json_extract_string(event, '$.event.homeTeam.id') END AS home_text,
    CASE WHEN json_extract(event, '$.startTimeUTC') IS NOT NULL THEN json_extract_string(event, '$.startTimeUTC')
         WHEN wrapped THEN json_extract_string(event, '$.event.startTimeUTC') END AS start_text,
    CASE WHEN json_extract(event, '$.season') IS NOT NULL THEN json_extract_string(event, '$.season')
         WHEN wrapped THEN json_extract_string(event, '$.event.season') END AS season_id
  FROM d
), games AS (
  SELECT game_id, CAST(trim(away_text) AS INTEGER) AS away_team_id, CAST(trim(home_text) AS INTEGER) AS home_team_id,
         CAST(regexp_replace(start_text, '(Z|[+-][0-9][0-9]:[0-9][0-9])$', '') AS TIMESTAMP) AS start_time_utc,
         season_id
  FROM k
), rs AS (
  SELECT game_id, unnest(json_extract(spots, '$[*]')) AS spot FROM k WHERE json_type(spots) = 'ARRAY'
), roster AS (
  SELECT game_id,
         CAST(trim(json_extract_string(spot, '$.teamId')) AS INTEGER) AS team_id,
         CAST(trim(json_extract_string(spot, '$.playerId')) AS INTEGER) AS player_id
  FROM rs
), ps AS (
  SELECT game_id, unnest(json_extract(plays, '$[*]')) AS play FROM k WHERE json_type(plays) = 'ARRAY'
), plays AS (
  SELECT game_id,
         CAST(trim(json_extract_string(play, '$.eventId')) AS INTEGER) AS event_id,
         CAST(trim(json_extract_string(play, '$.sortOrder')) AS INTEGER) AS sort_order,
         CAST(trim(json_extract_string(play, '$.periodDescriptor.number')) AS INTEGER) AS period_number,
         json_extract_string(play, '$.timeInPeriod') AS time_in_period,
         json_extract_string(play, '$.typeDescKey') AS kind,
         CAST(trim(json_extract_string(play, '$.details.eventOwnerTeamId')) AS INTEGER) AS owner,
         CAST(trim(json_extract_string(play, '$.details.homeScore')) AS INTEGER) AS home_score,
         CAST(trim(json_extract_string(play, '$.details.awayScore')) AS INTEGER) AS away_score,
         CAST(trim(json_extract_string(play, '$.details.scoringPlayerTotal')) AS INTEGER) AS scoring_player_total,
         CAST(trim(json_extract_string(play, '$.details.duration')) AS INTEGER) AS duration,
         CAST(trim(json_extract_string(play, '$.details.losingPlayerId')) AS INTEGER) AS losing_player_id,
         CAST(trim(json_extract_string(play, '$.details.winningPlayerId')) AS INTEGER) AS winning_player_id,
         CAST(trim(json_extract_string(play, '$.details.hittingPlayerId')) AS INTEGER) AS hitting_player_id,
         CAST(trim(json_extract_string(play, '$.details.hitteePlayerId')) AS INTEGER) AS hittee_player_id,
         CAST(trim(json_extract_string(play, '$.details.shootingPlayerId')) AS INTEGER) AS shooting_player_id,
         CAST(trim(json_extract_string(play, '$.details.goalieInNetId')) AS INTEGER) AS goalie_in_net_id,
         CAST(trim(json_extract_string(play, '$.details.scoringPlayerId')) AS INTEGER) AS scoring_player_id,
         CAST(trim(json_extract_string(play, '$.details.assist1PlayerId')) AS INTEGER) AS assist1_player_id,
         CAST(trim(json_extract_string(play, '$.details.assist2PlayerId')) AS INTEGER) AS assist2_player_id,
         CAST(trim(json_extract_string(play, '$.details.blockingPlayerId')) AS INTEGER) AS blocking_player_id,
         CAST(trim(json_extract_string(play, '$.details.committedByPlayerId')) AS INTEGER) AS committed_by_player_id,
         CAST(trim(json_extract_string(play, '$.details.drawnByPlayerId')) AS INTEGER) AS drawn_by_player_id,
         CAST(trim(json_extract_string(play, '$.details.servedByPlayerId')) AS INTEGER) AS served_by_player_id,
         CAST(trim(json_extract_string(play, '$.details.playerId')) AS INTEGER) AS player_id
  FROM ps
)
"""

ROSTER_INTEGRITY_SQL = RAW_GAME_TABLES_SQL + """
, refs AS (
  UNPIVOT (SELECT game_id, event_id, losing_player_id, winning_player_id, hitting_player_id, hittee_player_id,
                  shooting_player_id, goalie_in_net_id, scoring_player_id, assist1_player_id, assist2_player_id,
                  blocking_player_id, committed_by_player_id, drawn_by_player_id, served_by_player_id, player_id
           FROM plays) ON losing_player_id, winning_player_id, hitting_player_id, hittee_player_id, shooting_player_id,
                   goalie_in_net_id, scoring_player_id, assist1_player_id, assist2_player_id, blocking_player_id,
                   committed_by_player_id, drawn_by_player_id, served_by_player_id, player_id
  INTO NAME field VALUE ref
)
SELECT r.game_id, r.event_id, r.field, r.ref AS player_id
FROM refs r
WHERE r.ref IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM roster o WHERE o.game_id = r.game_id AND o.player_id = r.ref)
"""

TEAM_REST_DAYS_SQL = RAW_GAME_TABLES_SQL + """
, apps AS (
  SELECT away_team_id AS team_id, game_id, start_time_utc, false AS home FROM games
  WHERE start_time_utc IS NOT NULL AND away_team_id IS NOT NULL
  UNION ALL
  SELECT home_team_id, game_id, start_time_utc, true FROM games
  WHERE start_time_utc IS NOT NULL AND home_team_id IS NOT NULL
), o AS (
  SELECT *, lag(start_time_utc) OVER (PARTITION BY team_id ORDER BY start_time_utc, game_id, home) AS prev
  FROM apps
)
SELECT team_id, game_id, start_time_utc, home,
       CAST(date_diff('day', CAST(prev AS DATE), CAST(start_time_utc AS DATE)) - 1 AS INTEGER) AS rest_days,
       date_diff('day', CAST(prev AS DATE), CAST(start_time_utc AS DATE)) - 1 = 0 AS back_to_back
FROM o
"""

PLAYER_GAME_LOG_SQL = RAW_GAME_TABLES_SQL + """
, listed AS (
  SELECT game_id, player_id, min(team_id) AS team_id FROM roster WHERE player_id IS NOT NULL GROUP BY 1, 2
), credits AS (
  SELECT game_id, scoring_player_id AS player_id, 'goals' AS role, 1 AS amount FROM plays
  UNION ALL SELECT game_id, assist1_player_id, 'assists', 1 FROM plays
  UNION ALL SELECT game_id, assist2_player_id, 'assists', 1 FROM plays
    WHERE assist1_player_id IS NULL OR assist2_player_id <> assist1_player_id
  UNION ALL SELECT game_id, shooting_player_id, 'shots', 1 FROM plays WHERE kind = 'shot-on-goal'
  UNION ALL SELECT game_id, scoring_player_id, 'shots', 1 FROM plays WHERE kind = 'goal'
  UNION ALL SELECT game_id, hitting_player_id, 'hits', 1 FROM plays
  UNION ALL SELECT game_id, blocking_player_id, 'blocks', 1 FROM plays
  UNION ALL SELECT game_id, committed_by_player_id, 'penalty_minutes', coalesce(duration, 0) FROM plays
  UNION ALL SELECT game_id, winning_player_id, 'faceoff_wins', 1 FROM plays
  UNION ALL SELECT game_id, losing_player_id, 'faceoff_losses', 1 FROM plays
), per AS (
  SELECT game_id, player_id,
         sum(amount) FILTER (WHERE role = 'goals') AS goals,
         sum(amount) FILTER (WHERE role = 'assists') AS assists,
         sum(amount) FILTER (WHERE role = 'shots') AS shots,
         sum(amount) FILTER (WHERE role = 'hits') AS hits,
         sum(amount) FILTER (WHERE role = 'blocks') AS blocks,
         sum(amount) FILTER (WHERE role = 'penalty_minutes') AS penalty_minutes,
         sum(amount) FILTER (WHERE role = 'faceoff_wins') AS faceoff_wins,
         sum(amount) FILTER (WHERE role = 'faceoff_losses') AS faceoff_losses
  FROM credits WHERE player_id IS NOT NULL GROUP BY 1, 2
)
SELECT l.game_id, l.player_id, l.team_id,
       coalesce(goals, 0) AS goals, coalesce(assists, 0) AS assists,
       coalesce(goals, 0) + coalesce(assists, 0) AS points,
       coalesce(shots, 0) AS shots, coalesce(hits, 0) AS hits, coalesce(blocks, 0) AS blocks,
       coalesce(penalty_minutes, 0) AS penalty_minutes,
       coalesce(faceoff_wins, 0) AS faceoff_wins, coalesce(faceoff_losses, 0) AS faceoff_losses
FROM listed l LEFT JOIN per p USING (game_id, player_id)
"""

SCORE_AUDIT_SQL = RAW_GAME_TABLES_SQL + """
, goals AS (
  SELECT p.*, g.home_team_id, g.away_team_id FROM plays p JOIN games g USING (game_id) WHERE kind = 'goal'
), counted AS (
  SELECT game_id, event_id, sort_order, owner AS team_id, home_score, away_score,
         CAST(sum(CASE WHEN owner = home_team_id THEN 1 ELSE 0 END) OVER w AS INTEGER) AS home_count,
         CAST(sum(CASE WHEN owner = away_team_id THEN 1 ELSE 0 END) OVER w AS INTEGER) AS away_count
  FROM goals
  WINDOW w AS (PARTITION BY game_id ORDER BY sort_order NULLS LAST, event_id NULLS LAST, owner NULLS LAST,
               home_score NULLS LAST, away_score NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT game_id, event_id, sort_order, team_id, home_count, away_count,
       home_score AS copied_home, away_score AS copied_away,
       coalesce(home_score = home_count AND away_score = away_count, false) AS consistent
FROM counted
"""

SEASON_TOTAL_AUDIT_SQL = RAW_GAME_TABLES_SQL + """
, goals AS (
  SELECT p.game_id, p.event_id, p.sort_order, p.scoring_player_id, p.scoring_player_total, g.season_id, g.start_time_utc
  FROM plays p JOIN games g USING (game_id)
  WHERE p.kind = 'goal' AND p.scoring_player_id IS NOT NULL AND g.start_time_utc IS NOT NULL
)
SELECT game_id, event_id, scoring_player_id AS player_id, season_id,
       CAST(row_number() OVER (PARTITION BY scoring_player_id, season_id
                               ORDER BY start_time_utc, game_id, sort_order NULLS LAST, event_id NULLS LAST,
                                        scoring_player_total NULLS LAST) AS INTEGER) AS recount,
       scoring_player_total AS copied,
       coalesce(scoring_player_total = row_number() OVER (PARTITION BY scoring_player_id, season_id
                               ORDER BY start_time_utc, game_id, sort_order NULLS LAST, event_id NULLS LAST,
                                        scoring_player_total NULLS LAST), false) AS consistent
FROM goals
"""

PLAYER_TEAM_MOVES_SQL = RAW_GAME_TABLES_SQL + """
, listed AS (
  SELECT DISTINCT r.player_id, r.team_id, r.game_id, g.start_time_utc
  FROM roster r JOIN games g USING (game_id)
  WHERE r.player_id IS NOT NULL AND r.team_id IS NOT NULL AND g.start_time_utc IS NOT NULL
), o AS (
  SELECT *, lag(team_id) OVER w AS from_team_id, lag(start_time_utc) OVER w AS last_game_before
  FROM listed WINDOW w AS (PARTITION BY player_id ORDER BY start_time_utc, game_id, team_id)
)
SELECT player_id, from_team_id, team_id AS to_team_id, last_game_before, start_time_utc AS first_game_after
FROM o WHERE from_team_id IS NOT NULL AND from_team_id <> team_id
"""

SHOT_GAPS_SQL = RAW_GAME_TABLES_SQL + """
, shots AS (
  SELECT p.game_id, p.event_id, p.sort_order, p.period_number,
         CASE WHEN p.kind = 'blocked-shot' THEN
              CASE WHEN p.owner = g.home_team_id THEN g.away_team_id WHEN p.owner = g.away_team_id THEN g.home_team_id END
              ELSE p.owner END AS team_id,
         CASE WHEN regexp_full_match(p.time_in_period, '[0-9]+:[0-5][0-9]')
              THEN CAST(split_part(p.time_in_period, ':', 1) AS INTEGER) * 60 + CAST(split_part(p.time_in_period, ':', 2) AS INTEGER)
         END AS elapsed_seconds
  FROM plays p LEFT JOIN games g USING (game_id)
  WHERE p.kind IN ('shot-on-goal', 'missed-shot', 'blocked-shot', 'goal') AND p.owner IS NOT NULL AND p.period_number IS NOT NULL
)
SELECT game_id, event_id, period_number, team_id, elapsed_seconds,
       CAST(elapsed_seconds - lag(elapsed_seconds) OVER (
         PARTITION BY game_id, period_number, team_id
         ORDER BY sort_order NULLS LAST, event_id NULLS LAST, elapsed_seconds NULLS LAST) AS INTEGER) AS gap_seconds
FROM shots
"""

POINT_STREAKS_SQL = PLAYER_GAME_LOG_SQL.replace(
    "SELECT l.game_id, l.player_id, l.team_id,", ", log AS (SELECT l.game_id, l.player_id, l.team_id,", 1
) + """
), g AS (
  SELECT l.player_id, l.points, s.start_time_utc, l.game_id,
         sum(CASE WHEN l.points >= 1 THEN 0 ELSE 1 END) OVER (
           PARTITION BY l.player_id ORDER BY s.start_time_utc, l.game_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM log l JOIN games s USING (game_id)
  WHERE s.start_time_utc IS NOT NULL
)
SELECT player_id, min(start_time_utc) AS streak_start, max(start_time_utc) AS streak_end,
       CAST(count(*) AS INTEGER) AS games, sum(points) AS points
FROM g WHERE points >= 1
GROUP BY player_id, run
"""
