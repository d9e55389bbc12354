"""The five models against a plain-Python reading of the same documents,
plus a hand-written document in both raw layouts (made up for the test)."""

from __future__ import annotations

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from helpers import as_multiset, collect
from python_models import expected_models
from rinkflow.functions.json import SURROGATE_KEY_NULL
from rinkflow.plans import models as M
from rinkflow.plans.raw_audits import layout_census
from rinkflow.plans.columns import GAMES, PLAYS, ROSTER, STG_GAMES, TEAMS
from rinkflow.sources import tables as T

@pytest.mark.parametrize("which", ["medium", "odd"])
def test_models_match_python_reading(spark, which, medium_dir, odd_dir):
    data_dir = medium_dir if which == "medium" else odd_dir
    stg, games, teams, roster, plays = expected_models(data_dir)
    built = M.build_all(T.game_data(spark, data_dir))

    scalar = [c.name for c in STG_GAMES if c.dtype not in ("variant", "timestamp_ntz")]
    assert as_multiset(collect(built["stg_games"].select(*scalar)), scalar) == as_multiset(stg, scalar)

    gcols = ["game_id", "season_id", "game_type_id", "away_team_id", "home_team_id"]
    assert as_multiset(collect(built["games"].select(*gcols)), gcols) == as_multiset(games, gcols)

    got_teams = {tuple(r) for r in built["teams"].collect()}
    assert got_teams == teams

    rcols = [c.name for c in ROSTER]
    assert as_multiset(collect(built["roster"]), rcols) == as_multiset(roster, rcols)

    pcols = [c.name for c in PLAYS]
    assert as_multiset(collect(built["plays"]), pcols) == as_multiset(plays, pcols)


def test_model_schemas_follow_contracts(spark, small_dir):
    built = M.build_all(T.game_data(spark, small_dir))
    for name, cols in [("stg_games", STG_GAMES), ("games", GAMES), ("teams", TEAMS), ("roster", ROSTER), ("plays", PLAYS)]:
        assert [(f.name, f.dataType.simpleString()) for f in built[name].schema] == [(c.name, c.dtype) for c in cols]


# A game document written by hand: every model path is filled once.
GOLDEN = {
    "id": 2024020999, "season": 20242025, "gameType": 2, "limitedScoring": "off",
    "gameDate": "2024-12-01", "venue": {"default": "Test Arena"}, "venueLocation": {"default": "Testville"},
    "startTimeUTC": "2024-12-02T01:00:00-05:00", "easternUTCOffset": "-05:00", "venueUTCOffset": "-06:00",
    "tvBroadcasts": [{"id": 1}], "gameState": "OFF", "gameScheduleState": "OK",
    "periodDescriptor": {"number": 3}, "shootoutInUse": True, "otInUse": "yes",
    "awayTeam": {"id": 7, "commonName": {"default": "Owls"}, "abbrev": "OWL", "score": 2},
    "homeTeam": {"id": 8, "commonName": {"default": "Élans"}, "abbrev": "ELN", "score": 3},
    "clock": {"running": False}, "displayPeriod": 3, "maxPeriods": 5, "gameOutcome": None,
    "rosterSpots": [{"teamId": 7, "playerId": 100, "firstName": {"default": "Zoë"},
                     "lastName": {"default": "O'Brien"}, "sweaterNumber": " 9 ", "positionCode": "C"}, None],
    "plays": [{"eventId": "17", "sortOrder": 5, "typeDescKey": "goal", "situationCode": "0651",
               "periodDescriptor": {"number": 1, "periodType": "REG", "maxRegulationPeriods": 3},
               "details": {"xCoord": 80, "yCoord": -4, "scoringPlayerId": 100, "typeCode": "MIN",
                           "highlightClip": 6300000000001}},
              None],
}


def golden_rows(spark):
    root = json.dumps(GOLDEN)
    wrapped = json.dumps({"id": 2024020998, "season": 20242025, "partition_date": "2024-12-01",
                          "event": dict(GOLDEN, id=2024020998)})
    return spark.createDataFrame(
        [("2024020999", "2024-12-01", root), ("2024020998", "2024-12-01", wrapped)],
        "game_id string, partition_date string, event string",
    ).withColumn("partition_date", F.to_date("partition_date"))


def test_golden_document_in_both_layouts(spark):
    built = M.build_all(golden_rows(spark))
    stg = {r.game_id: r for r in built["stg_games"].collect()}
    for gid in ("2024020999", "2024020998"):
        r = stg[gid]
        assert r.limited_scoring_flag is False and r.ot_in_use is True and r.shootout_in_use is True
        assert str(r.start_time_utc) == "2024-12-02 01:00:00"
        assert r.game_type == "Regular Season" and r.venue_name == "Test Arena"
        assert r.event_id == gid
    p = sorted(collect(built["plays"]), key=lambda r: (r["game_id"], r["event_id"] is None))
    assert len(p) == 4
    assert p[0]["event_id"] == 17 and p[0]["details_type_code"] == "MIN"
    assert p[0]["highlight_clip"] == "6300000000001"
    assert p[1]["event_id"] is None
    assert p[1]["game_play_id"] == hashlib.md5(f"2024020998-{SURROGATE_KEY_NULL}".encode()).hexdigest()
    ro = collect(built["roster"])
    assert len(ro) == 4 and sum(r["sweater_number"] == 9 for r in ro) == 2
    assert {r["last_name"] for r in ro} == {"O'Brien", None}
    teams = collect(built["teams"])
    assert {(t["team_id"], t["common_name"]) for t in teams} == {(7, "Owls"), (8, "Élans")}
    union = collect(built["stg_games"].transform(M.team_union))
    assert len(union) == 2


def test_plays_that_are_not_an_array_fail(spark):
    bad = json.dumps(dict(GOLDEN, plays={"not": "a list"}))
    df = spark.createDataFrame([("1", None, bad)], "game_id string, partition_date date, event string")
    with pytest.raises(Exception):
        M.plays(M.stg_games(df)).collect()


def test_null_or_missing_plays_give_no_rows(spark):
    docs = [json.dumps(dict(GOLDEN, plays=None)), json.dumps({k: v for k, v in GOLDEN.items() if k != "plays"})]
    df = spark.createDataFrame([(str(i), None, d) for i, d in enumerate(docs)],
                               "game_id string, partition_date date, event string")
    assert M.plays(M.stg_games(df)).count() == 0
    assert M.games(M.stg_games(df)).count() == 2


def test_bad_integer_fails_the_job(spark):
    bad = json.dumps(dict(GOLDEN, gameType="two"))
    df = spark.createDataFrame([("1", None, bad)], "game_id string, partition_date date, event string")
    with pytest.raises(Exception):
        M.stg_games(df).collect()


def test_intermediate_operators_agree_with_models(spark, medium_dir):
    from rinkflow import runs

    assert runs.plays_unnest(spark, medium_dir).count() == runs.plays(spark, medium_dir).count()
    assert runs.roster_unnest(spark, medium_dir).count() == runs.roster(spark, medium_dir).count()
    sides = runs.team_attributes(spark, medium_dir).drop("game_id", "home").distinct()
    assert sorted(map(tuple, sides.collect()), key=repr) == sorted(map(tuple, runs.teams(spark, medium_dir).collect()), key=repr)
    assert runs.raw_scan(spark, medium_dir).count() == runs.stg_games(spark, medium_dir).count()


def test_json_null_sub_document_and_text_codes(spark):
    built = M.build_all(golden_rows(spark))
    stg = built["stg_games"].select(
        "game_id", F.to_json("game_outcome").alias("outcome"), F.col("game_outcome").isNull().alias("sql_null"),
        F.to_json("clock").alias("clock"),
    ).collect()
    for r in stg:
        assert r.outcome == "null" and r.sql_null is False
        assert r.clock == '{"running":false}'
    codes = {r.situation_code for r in built["plays"].collect() if r.situation_code}
    assert codes == {"0651"}


def test_number_text_is_normalised(spark):
    # Made-up document: a clip id written with a trailing zero decimal.
    doc = json.dumps({"id": 1, "plays": [{"eventId": 1, "details": {"highlightClip": 1.50}}]})
    df = spark.createDataFrame([("1", None, doc)], "game_id string, partition_date date, event string")
    assert M.plays(M.stg_games(df)).collect()[0].highlight_clip == "1.5"


def test_text_after_a_document_makes_it_unreadable(spark):
    # Made-up documents: one whole, three with something after it, one cut off.
    docs = ['{"gameType":2}', '{"gameType":2} trailing', '{"gameType":2},"end of document"', '{"gameType":2},"end of document",null', '{"gameType":2']
    df = spark.createDataFrame([(str(i), None, d) for i, d in enumerate(docs)], "game_id string, partition_date date, event string")
    assert [r.game_type_id for r in M.stg_games(df).orderBy("game_id").collect()] == [2, None, None, None, None]
    assert layout_census(df).first().unreadable == 4


def test_team_union_rows(spark):
    """Equal values once, whatever their key order; a missing side and a JSON null are two rows."""
    docs = ['{"awayTeam":{"id":1,"score":2},"homeTeam":{"score":2, "id":1}}', '{"awayTeam":{"id":1,"score":3}}', '{"awayTeam":null,"homeTeam":{"id":"4"}}']
    df = spark.createDataFrame([(str(i), None, d) for i, d in enumerate(docs)], "game_id string, partition_date date, event string")
    assert sorted(map(tuple, M.team_union(M.stg_games(df)).collect()), key=repr) == sorted(
        [(1, '{"id":1,"score":2}'), (1, '{"id":1,"score":3}'), (4, '{"id":"4"}'), (None, "null"), (None, None)], key=repr
    )
