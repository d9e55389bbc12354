"""Short-handed spans from hand-built penalties and goals (made up for the
test): a minor ended by a power-play goal, a double minor whose first half
is ended early, a major that a goal does not end, overlapping penalties
merging, and a misconduct that leaves nobody short-handed."""

from __future__ import annotations

from rinkflow.plans.analytics import power_play_conversion
from rinkflow.plans.penalties import penalty_box_timeline

PLAY_SCHEMA = (
    "game_id string, type_desc_key string, event_owner_team_id int, period_number int, "
    "time_in_period string, situation_code string, duration int, period_type string"
)


def play_rows(spark, plays):
    return spark.createDataFrame([(*p, "SO" if p[3] == 5 else "REG") for p in plays], PLAY_SCHEMA)


def test_spans(spark):
    games = spark.createDataFrame([("g", 1, 2)], "game_id string, home_team_id int, away_team_id int")
    plays = play_rows(
        spark,
        [
            ("g", "penalty", 2, 1, "05:00", "1551", 2),
            ("g", "goal", 1, 1, "06:00", "1451", None),
            ("g", "penalty", 1, 2, "00:00", "1551", 4),
            ("g", "goal", 2, 2, "01:00", "1541", None),
            ("g", "penalty", 1, 3, "10:00", "1551", 5),
            ("g", "goal", 2, 3, "11:00", "1541", None),
            ("g", "penalty", 1, 3, "12:00", "1541", 2),
            ("g", "penalty", 2, 3, "15:00", "1551", 10),
            ("g", "goal", 1, 3, "16:00", "1551", None),
        ],
    )
    got = {tuple(r) for r in penalty_box_timeline(games, plays).collect()}
    assert got == {
        ("g", 2, 300, 360, 60, 1, True),
        ("g", 1, 1200, 1380, 180, 1, True),
        ("g", 1, 3000, 3300, 300, 2, False),
    }


def test_spans_end_with_the_game(spark):
    games = spark.createDataFrame([("a", 1, 2), ("b", 1, 2)], "game_id string, home_team_id int, away_team_id int")
    plays = play_rows(
        spark,
        [
            ("a", "penalty", 1, 3, "19:30", "1551", 2),
            ("b", "penalty", 2, 3, "19:30", "1551", 2),
            ("b", "penalty", 1, 4, "04:30", "1331", 2),
            ("b", "period-end", None, 4, "05:00", None, None),
            ("b", "goal", 2, 5, "00:00", "1010", None),
        ],
    )
    got = {tuple(r)[:5] for r in penalty_box_timeline(games, plays).collect()}
    assert got == {("a", 1, 3570, 3600, 30), ("b", 2, 3570, 3690, 120), ("b", 1, 3870, 3900, 30)}


def test_equal_penalties_cancel_and_extra_attackers_are_no_power_play(spark):
    games = spark.createDataFrame([("g", 1, 2, None)], "game_id string, home_team_id int, away_team_id int, start_time_utc timestamp_ntz")
    plays = play_rows(
        spark,
        [
            # Both teams at once: of three minors, one of team 1 stays.
            ("g", "penalty", 1, 1, "05:00", "1551", 2),
            ("g", "penalty", 1, 1, "05:00", "1551", 2),
            ("g", "penalty", 2, 1, "05:00", "1551", 2),
            ("g", "goal", 2, 1, "06:00", "1541", None),
            # Six skaters against five, the scorer's net empty.
            ("g", "goal", 1, 3, "19:00", "1560", None),
            ("g", "goal", 2, 3, "19:30", "0651", None),
            # Four skaters and one in the goalie's stead against five.
            ("g", "goal", 2, 3, "19:40", "1550", None),
        ],
    )
    got = {r.team_id: r for r in power_play_conversion(games, plays).collect()}
    assert (got[2].pp_opportunities, got[2].pp_goals, got[2].times_shorthanded) == (1, 2, 0)
    assert (got[1].pp_opportunities, got[1].pp_goals, got[1].times_shorthanded) == (0, 0, 1)
    spans = [tuple(r)[:5] for r in penalty_box_timeline(games, plays).collect()]
    assert spans == [("g", 1, 300, 360, 60)]
