"""The five model tables as DataFrame transformations.

``stg_games`` parses each raw document once and projects 27 columns; the
base tables read that staged frame. None of these models shuffles except
``teams`` and ``team_union`` (a distinct); plays and roster are unnested
row by row, so they scale with the input partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkflow.functions import json as J
from rinkflow.plans.columns import PLAYS, ROSTER, STG_GAMES, TEAMS, Col


def document_key(doc: Column, key: str) -> Column:
    """Top-level ``key`` of a raw document: at the root, or, when the root
    lacks it, under the wrapped ``event`` object."""
    return F.coalesce(J.sub(doc, f"$.{key}"), J.sub(doc, f"$.event.{key}"))


def game_document(doc: Column) -> Column:
    """The game document: the object under ``event`` when the root has one,
    else the root itself."""
    return F.when(J.is_object_at(doc, "$.event"), J.sub(doc, "$.event")).otherwise(doc)


def _field(doc: Column, col: Col) -> Column:
    head, _, rest = col.source.partition(".")
    value = document_key(doc, head)
    if col.dtype == "variant":
        return value
    t = J.text(value, "$." + rest if rest else "$")
    if col.dtype == "int":
        return J.to_int(t)
    if col.dtype == "boolean":
        return J.to_bool(t)
    if col.dtype == "timestamp_ntz":
        return J.to_timestamp_ntz(t)
    return t


def stg_games(game_data: DataFrame) -> DataFrame:
    """Stage raw rows: one row out per row in, 27 typed columns."""
    parsed = J.select_parsed(
        game_data, F.col("game_id"), F.col("partition_date"), J.parse_document("event").alias("_doc")
    )
    doc = F.col("_doc")
    fields = [
        F.col(c.name) if c.source is None else _field(doc, c).alias(c.name)
        for c in STG_GAMES
        if c.name != "game_type"
    ]
    # The label reads the cast code, so it is added in a second projection.
    label = J.game_type_label(F.col("game_type_id")).alias("game_type")
    staged = parsed.select(*fields)
    return staged.select(*[label if c.name == "game_type" else F.col(c.name) for c in STG_GAMES])


def games(stg: DataFrame) -> DataFrame:
    """One row per staged game with the two team ids."""
    return stg.select(
        "game_id",
        "season_id",
        "game_type_id",
        "game_type",
        "start_time_utc",
        J.int_at("away_team", "$.id").alias("away_team_id"),
        J.int_at("home_team", "$.id").alias("home_team_id"),
    )


def team_columns(team: Column) -> list[Column]:
    """The seven team attributes of a team object."""
    cols = []
    for c in TEAMS:
        t = J.text(team, "$." + c.source)
        cols.append((J.to_int(t) if c.dtype == "int" else t).alias(c.name))
    return cols


def team_sides(stg: DataFrame, *keep: str) -> DataFrame:
    """One row per game side: the away and home team objects, unpivoted."""
    sides = F.array(
        F.struct(F.lit(False).alias("home"), F.col("away_team").alias("team")),
        F.struct(F.lit(True).alias("home"), F.col("home_team").alias("team")),
    )
    return stg.select(*keep, F.inline(sides))


def teams(stg: DataFrame) -> DataFrame:
    """Distinct team attribute rows over both sides of every game.

    Attributes are projected before deduplication so the shuffle carries
    seven short columns, and the partial aggregate removes most repeats
    before the exchange.
    """
    return team_sides(stg).select(*team_columns(F.col("team"))).distinct()


def team_union(stg: DataFrame) -> DataFrame:
    """Distinct whole team objects compared as JSON values.

    ``to_json`` of a VARIANT writes keys in sorted order without spaces, so
    equal JSON values give equal text.
    """
    return (
        team_sides(stg)
        .select(J.int_at("team", "$.id").alias("team_id"), F.to_json("team").alias("team_json"))
        .distinct()
    )


def _element_columns(element: Column, specs: list[Col]) -> list[Column]:
    cols = []
    for c in specs:
        if c.source is None:
            continue
        t = J.text(element, "$." + c.source)
        cols.append((J.to_int(t) if c.dtype == "int" else t).alias(c.name))
    return cols


def roster(stg: DataFrame) -> DataFrame:
    """One row per roster spot, no deduplication."""
    spots = stg.select("game_id", F.explode(J.array("roster_spots")).alias("_spot"))
    return spots.select("game_id", *_element_columns(F.col("_spot"), ROSTER))


def unnest_plays(stg: DataFrame, *keep: str) -> DataFrame:
    """One row per element of each game's plays array, plus ``keep`` columns."""
    return stg.select("game_id", *keep, F.explode(J.array("plays")).alias("_play"))


def play_columns(play: Column, game_id: Column) -> list[Column]:
    """The 51 play columns of one play element, in contract order."""
    typed = dict(zip([c.name for c in PLAYS if c.source], _element_columns(play, PLAYS)))
    out = []
    for c in PLAYS:
        if c.name == "game_id":
            out.append(game_id.alias("game_id"))
        elif c.name == "game_play_id":
            out.append(J.surrogate_key(game_id, J.text(play, "$.eventId")).alias(c.name))
        else:
            out.append(typed[c.name])
    return out


def plays(stg: DataFrame) -> DataFrame:
    """One wide typed row per play event."""
    return unnest_plays(stg).select(*play_columns(F.col("_play"), F.col("game_id")))


def build_all(game_data: DataFrame) -> dict[str, DataFrame]:
    """All five models over one raw frame (each base table reads staging)."""
    stg = stg_games(game_data)
    return {
        "stg_games": stg,
        "games": games(stg),
        "teams": teams(stg),
        "roster": roster(stg),
        "plays": plays(stg),
    }


# DuckDB SQL stating three models straight from the raw rows (each top-level
# key at the root first, then under the wrapped game document).
_RAW_KEYS_SQL = """
WITH v AS (
  -- Unreadable documents stay as rows with NULL fields, as in staging.
  SELECT game_id, CASE WHEN coalesce(json_valid(event), false) THEN event END AS event FROM game_data
), d AS (
  SELECT game_id, event, coalesce(json_type(event, '$.event') = 'OBJECT', false) AS wrapped FROM v
), k AS (
  SELECT game_id,
    CASE WHEN json_extract(event, '$.season') IS NOT NULL THEN json_extract_string(event, '$.season')
         WHEN wrapped THEN json_extract_string(event, '$.event.season') END AS season_id,
    CASE WHEN json_extract(event, '$.gameType') IS NOT NULL THEN json_extract_string(event, '$.gameType')
         WHEN wrapped THEN json_extract_string(event, '$.event.gameType') END AS game_type_text,
    CASE WHEN json_extract(event, '$.startTimeUTC') IS NOT NULL THEN json_extract_string(event, '$.startTimeUTC')
         WHEN wrapped THEN json_extract_string(event, '$.event.startTimeUTC') END AS start_text,
    CASE WHEN json_extract(event, '$.awayTeam') IS NOT NULL THEN json_extract(event, '$.awayTeam')
         WHEN wrapped THEN json_extract(event, '$.event.awayTeam') END AS away_team,
    CASE WHEN json_extract(event, '$.homeTeam') IS NOT NULL THEN json_extract(event, '$.homeTeam')
         WHEN wrapped THEN json_extract(event, '$.event.homeTeam') END AS home_team,
    CASE WHEN json_extract(event, '$.rosterSpots') IS NOT NULL THEN json_extract(event, '$.rosterSpots')
         WHEN wrapped THEN json_extract(event, '$.event.rosterSpots') END AS spots,
    CASE WHEN json_extract(event, '$.plays') IS NOT NULL THEN json_extract(event, '$.plays')
         WHEN wrapped THEN json_extract(event, '$.event.plays') END AS plays
  FROM d
)
"""

GAMES_SQL = _RAW_KEYS_SQL + """
SELECT game_id, season_id,
       CAST(trim(game_type_text) AS INTEGER) AS game_type_id,
       CASE CAST(trim(game_type_text) AS INTEGER) WHEN 3 THEN 'Playoffs' WHEN 2 THEN 'Regular Season'
            WHEN 1 THEN 'Preseason' ELSE 'Unknown' END AS game_type,
       CAST(regexp_replace(start_text, '(Z|[+-][0-9][0-9]:[0-9][0-9])$', '') AS TIMESTAMP) AS start_time_utc,
       CAST(trim(json_extract_string(away_team, '$.id')) AS INTEGER) AS away_team_id,
       CAST(trim(json_extract_string(home_team, '$.id')) AS INTEGER) AS home_team_id
FROM k
"""

ROSTER_SQL = _RAW_KEYS_SQL + """
, r AS (SELECT game_id, unnest(json_extract(spots, '$[*]')) AS spot FROM k WHERE json_type(spots) = 'ARRAY')
SELECT game_id,
       CAST(trim(json_extract_string(spot, '$.teamId')) AS INTEGER) AS team_id,
       CAST(trim(json_extract_string(spot, '$.playerId')) AS INTEGER) AS player_id,
       json_extract_string(spot, '$.firstName.default') AS first_name,
       json_extract_string(spot, '$.lastName.default') AS last_name,
       CAST(trim(json_extract_string(spot, '$.sweaterNumber')) AS INTEGER) AS sweater_number,
       json_extract_string(spot, '$.positionCode') AS position_code,
       json_extract_string(spot, '$.headshot') AS headshot_url
FROM r
"""

TEAMS_SQL = _RAW_KEYS_SQL + """
, sides AS (SELECT away_team AS team FROM k UNION ALL SELECT home_team FROM k)
SELECT DISTINCT
       CAST(trim(json_extract_string(team, '$.id')) AS INTEGER) AS team_id,
       json_extract_string(team, '$.commonName.default') AS common_name,
       json_extract_string(team, '$.abbrev') AS abbrev,
       json_extract_string(team, '$.logo') AS logo,
       json_extract_string(team, '$.darkLogo') AS dark_logo,
       json_extract_string(team, '$.placeName.default') AS place_name,
       json_extract_string(team, '$.placeNameWithPreposition.default') AS place_name_with_preposition
FROM sides
"""


def _play_column_sql(c: Col) -> str:
    if c.name == "game_id":
        return "game_id"
    if c.name == "game_play_id":
        return (
            "md5(game_id || '-' || coalesce(json_extract_string(play, '$.eventId'), "
            f"'{J.SURROGATE_KEY_NULL}')) AS game_play_id"
        )
    text = f"json_extract_string(play, '$.{c.source}')"
    if c.dtype == "int":
        return f"CAST(trim({text}) AS INTEGER) AS {c.name}"
    return f"{text} AS {c.name}"


PLAYS_SQL = _RAW_KEYS_SQL + """
, p AS (SELECT game_id, unnest(json_extract(plays, '$[*]')) AS play FROM k WHERE json_type(plays) = 'ARRAY')
SELECT """ + ",\n       ".join(_play_column_sql(c) for c in PLAYS) + """
FROM p
"""
