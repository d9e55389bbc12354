"""Column specifications of the five model tables.

One spec per column drives three things: the projection that builds it, the
declared contract it is checked against, and the description stored in the
catalog. ``source`` is the JSON path (relative to the document, the team
object, the roster spot or the play) or ``None`` for columns computed or
copied by the model itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructField, StructType, _parse_datatype_string


@dataclass(frozen=True)
class Col:
    name: str
    dtype: str
    source: str | None
    doc: str


def schema_of(cols: list[Col]) -> StructType:
    return StructType(
        [StructField(c.name, _parse_datatype_string(c.dtype), True, {"comment": c.doc}) for c in cols]
    )


def ddl_of(cols: list[Col]) -> str:
    def quote(s: str) -> str:
        return s.replace("\\", "\\\\").replace("'", "\\'")

    return ", ".join(f"`{c.name}` {c.dtype.upper()} COMMENT '{quote(c.doc)}'" for c in cols)


# stg_games: document keys are top-level keys read at the root first, then
# under the wrapped ``event`` object.
STG_GAMES = [
    Col("game_id", "string", None, "Game id as stored in the raw table key"),
    Col("partition_date", "date", None, "Day the raw row was loaded for"),
    Col("event_id", "string", "id", "Game id as written in the document"),
    Col("season_id", "string", "season", "Season code such as 20242025"),
    Col("game_type_id", "int", "gameType", "Game type code: 1 preseason, 2 regular season, 3 playoffs"),
    Col("game_type", "string", None, "Label of the game type code, Unknown for other codes"),
    Col("limited_scoring_flag", "boolean", "limitedScoring", "True when only limited scoring data is published"),
    Col("game_date", "string", "gameDate", "Local game date as written"),
    Col("venue_name", "string", "venue.default", "Arena name"),
    Col("venue_location", "string", "venueLocation.default", "Arena city"),
    Col("start_time_utc", "timestamp_ntz", "startTimeUTC", "Scheduled start in UTC, written offset dropped"),
    Col("eastern_utc_offset", "string", "easternUTCOffset", "UTC offset of US Eastern time on game day"),
    Col("venue_utc_offset", "string", "venueUTCOffset", "UTC offset of the arena on game day"),
    Col("tv_broadcasts", "variant", "tvBroadcasts", "Broadcasters list as JSON"),
    Col("game_state", "string", "gameState", "Feed state of the game such as FUT, LIVE or OFF"),
    Col("game_schedule_state", "string", "gameScheduleState", "Schedule state such as OK or PPD"),
    Col("period_descriptor", "variant", "periodDescriptor", "Current or last period as JSON"),
    Col("away_team", "variant", "awayTeam", "Away team object as JSON"),
    Col("home_team", "variant", "homeTeam", "Home team object as JSON"),
    Col("shootout_in_use", "boolean", "shootoutInUse", "True when a shootout may decide the game"),
    Col("ot_in_use", "boolean", "otInUse", "True when overtime may be played"),
    Col("clock", "variant", "clock", "Game clock as JSON"),
    Col("display_period", "string", "displayPeriod", "Period number shown to viewers"),
    Col("max_periods", "int", "maxPeriods", "Most periods the game may have"),
    Col("game_outcome", "variant", "gameOutcome", "Outcome object as JSON, JSON null until final"),
    Col("plays", "variant", "plays", "Play events array as JSON"),
    Col("roster_spots", "variant", "rosterSpots", "Players listed for the game as JSON"),
]

GAMES = [
    Col("game_id", "string", None, "Game id; primary key"),
    Col("season_id", "string", None, "Season code"),
    Col("game_type_id", "int", None, "Game type code; documented values are 1, 2 and 3"),
    Col("game_type", "string", None, "Label of the game type code"),
    Col("start_time_utc", "timestamp_ntz", None, "Scheduled start in UTC"),
    Col("away_team_id", "int", "id", "Id of the away team"),
    Col("home_team_id", "int", "id", "Id of the home team"),
]

TEAMS = [
    Col("team_id", "int", "id", "Team id; primary key"),
    Col("common_name", "string", "commonName.default", "Team nickname"),
    Col("abbrev", "string", "abbrev", "Three-letter team code"),
    Col("logo", "string", "logo", "Light logo URL"),
    Col("dark_logo", "string", "darkLogo", "Dark logo URL"),
    Col("place_name", "string", "placeName.default", "City or region of the team"),
    Col("place_name_with_preposition", "string", "placeNameWithPreposition.default", "Place name with its preposition"),
]

ROSTER = [
    Col("game_id", "string", None, "Game id"),
    Col("team_id", "int", "teamId", "Team the player is listed for"),
    Col("player_id", "int", "playerId", "Player id"),
    Col("first_name", "string", "firstName.default", "Given name"),
    Col("last_name", "string", "lastName.default", "Family name"),
    Col("sweater_number", "int", "sweaterNumber", "Jersey number"),
    Col("position_code", "string", "positionCode", "Position: C, L, R, D or G"),
    Col("headshot_url", "string", "headshot", "Player photo URL"),
]

# Play columns: paths relative to one element of the plays array.
PLAYS = [
    Col("game_id", "string", None, "Game id"),
    Col("event_id", "int", "eventId", "Event id within the game"),
    Col("game_play_id", "string", None, "Surrogate key: MD5 of game id and event id; primary key"),
    Col("period_number", "int", "periodDescriptor.number", "Period number"),
    Col("period_type", "string", "periodDescriptor.periodType", "Period type: REG, OT or SO"),
    Col("max_regulation_periods", "int", "periodDescriptor.maxRegulationPeriods", "Regulation periods of the game"),
    Col("time_in_period", "string", "timeInPeriod", "Elapsed time in the period, MM:SS"),
    Col("time_remaining", "string", "timeRemaining", "Time left in the period, MM:SS"),
    Col("situation_code", "string", "situationCode", "Four digits: away goalie, away skaters, home skaters, home goalie"),
    Col("home_team_defending_side", "string", "homeTeamDefendingSide", "Side the home team defends"),
    Col("type_code", "int", "typeCode", "Numeric event type"),
    Col("type_desc_key", "string", "typeDescKey", "Event type such as faceoff, shot-on-goal or goal"),
    Col("sort_order", "int", "sortOrder", "Position of the event in the game"),
    Col("ppt_replay_url", "string", "pptReplayUrl", "Replay link"),
    Col("event_owner_team_id", "int", "details.eventOwnerTeamId", "Team credited with the event"),
    Col("losing_player_id", "int", "details.losingPlayerId", "Faceoff loser"),
    Col("winning_player_id", "int", "details.winningPlayerId", "Faceoff winner"),
    Col("x_coord", "int", "details.xCoord", "Rink x coordinate in feet"),
    Col("y_coord", "int", "details.yCoord", "Rink y coordinate in feet"),
    Col("zone_code", "string", "details.zoneCode", "Zone: O, D or N"),
    Col("hitting_player_id", "int", "details.hittingPlayerId", "Player who hit"),
    Col("hittee_player_id", "int", "details.hitteePlayerId", "Player who was hit"),
    Col("shot_type", "string", "details.shotType", "Shot type such as wrist or slap"),
    Col("shooting_player_id", "int", "details.shootingPlayerId", "Shooter of a shot that did not score"),
    Col("goalie_in_net_id", "int", "details.goalieInNetId", "Goalie in net for the shot"),
    Col("away_sog", "int", "details.awaySOG", "Away shots on goal so far, as sent"),
    Col("home_sog", "int", "details.homeSOG", "Home shots on goal so far, as sent"),
    Col("reason", "string", "details.reason", "Reason of a miss or stoppage"),
    Col("scoring_player_id", "int", "details.scoringPlayerId", "Goal scorer"),
    Col("scoring_player_total", "int", "details.scoringPlayerTotal", "Scorer's season goals, as sent"),
    Col("assist1_player_id", "int", "details.assist1PlayerId", "Primary assist"),
    Col("assist1_player_total", "int", "details.assist1PlayerTotal", "Primary assister's season assists, as sent"),
    Col("assist2_player_id", "int", "details.assist2PlayerId", "Secondary assist"),
    Col("assist2_player_total", "int", "details.assist2PlayerTotal", "Secondary assister's season assists, as sent"),
    Col("away_score", "int", "details.awayScore", "Away score after the goal, as sent"),
    Col("home_score", "int", "details.homeScore", "Home score after the goal, as sent"),
    Col("highlight_clip_sharing_url", "string", "details.highlightClipSharingUrl", "Highlight sharing link"),
    Col("highlight_clip", "string", "details.highlightClip", "Highlight clip id"),
    Col("discrete_clip", "string", "details.discreteClip", "Discrete clip id"),
    Col("discrete_clip_fr", "string", "details.discreteClipFr", "French discrete clip id"),
    Col("player_id", "int", "details.playerId", "Player named by the event"),
    Col("blocking_player_id", "int", "details.blockingPlayerId", "Player who blocked the shot"),
    Col("details_type_code", "string", "details.typeCode", "Penalty class code"),
    Col("desc_key", "string", "details.descKey", "Infraction name"),
    Col("duration", "int", "details.duration", "Penalty minutes"),
    Col("committed_by_player_id", "int", "details.committedByPlayerId", "Player who took the penalty"),
    Col("drawn_by_player_id", "int", "details.drawnByPlayerId", "Player who drew the penalty"),
    Col("secondary_reason", "string", "details.secondaryReason", "Secondary stoppage reason"),
    Col("served_by_player_id", "int", "details.servedByPlayerId", "Player serving the penalty"),
    Col("highlight_clip_sharing_url_fr", "string", "details.highlightClipSharingUrlFr", "French highlight sharing link"),
    Col("highlight_clip_fr", "string", "details.highlightClipFr", "French highlight clip id"),
]

MODELS = {
    "stg_games": STG_GAMES,
    "games": GAMES,
    "teams": TEAMS,
    "roster": ROSTER,
    "plays": PLAYS,
}

MODEL_DOCS = {
    "stg_games": "One typed row per raw game row, with the JSON sub-documents the base tables unnest",
    "games": "One row per game: season, type, start time and the two team ids",
    "teams": "Distinct team attribute rows from the away and home sides of every game",
    "roster": "One row per player listed on a game's roster",
    "plays": "One wide row per play event, keyed by game and event",
}

# Primary keys checked before a model is published; stg_games has none.
PRIMARY_KEYS = {
    "games": ["game_id"],
    "teams": ["team_id"],
    "roster": ["game_id", "player_id"],
    "plays": ["game_play_id"],
}
