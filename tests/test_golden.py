"""Golden rows from small hand-written match documents (made up for the test)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from matchlake.operators import documents, marts, staging

FINISHED = {
    "general": {"matchId": "101", "matchRound": "3", "leagueId": 1, "leagueName": "Test League",
                "countryCode": "TST", "matchTimeUTCDate": "2024-08-18T19:30:00.000Z",
                "homeTeam": {"id": 10, "name": "North"}, "awayTeam": {"id": 20, "name": "South"}},
    "header": {"teams": [{"score": 2}, {"score": 1}], "status": {"started": True, "finished": True}},
    "content": {
        "matchFacts": {"infoBox": {"Stadium": {"name": "North Park"}, "Attendance": {"number": 41000}}},
        "lineup": {
            "homeTeam": {"id": 10, "name": "North", "formation": "4-3-3",
                         "starters": [{"id": 1, "positionId": 11, "performance": {
                             "rating": 7.5, "substitutionEvents": [{"time": 60, "type": "subOut"}]}}],
                         "subs": [{"id": 2, "positionId": 34, "performance": {
                             "rating": 6.5, "substitutionEvents": [{"time": 60, "type": "subIn"},
                                                                   {"time": 85, "type": "subOut"}]}}],
                         "unavailable": [{"id": 3, "unavailability": {"type": "injury",
                                                                      "expectedReturn": "Late May"}}]},
            "awayTeam": {"id": 20, "name": "South", "starters": [{"id": 4, "performance": {"rating": 5.5}}]}},
        "stats": {"Periods": {"All": {"stats": [{"title": "Top", "stats": [
            {"key": "heading", "type": "title", "stats": [None, None]},
            {"key": "possession", "type": "graph", "stats": [58, 42], "highlighted": "home"},
            {"key": "xg", "stats": ["0.80", "1.25"], "highlighted": "away"},
            {"key": "passes", "type": "text", "stats": ["410 (88%)", "290 (79%)"]}]}]}}}}}

ABANDONED = {
    "general": {"matchId": 102, "matchRound": "Final", "leagueId": 1, "leagueName": "Renamed League",
                "countryCode": "TST", "matchTimeUTCDate": "2024-08-25T17:00:00.000Z",
                "homeTeam": {"id": 20, "name": "South"}, "awayTeam": {"id": 10, "name": "North"}},
    "header": {"teams": [{}], "status": {"started": True, "cancelled": True}},
    "content": {
        "matchFacts": {"infoBox": {"Stadium": "South Ground", "Attendance": 900}},
        "lineup": {"homeTeam": {"id": 20, "name": "South", "starters": [{"id": 4}]}},
        "stats": {"Periods": {"All": {"stats": [{"title": "Top", "stats": [{"key": "shots", "stats": [3, None]}]}]}}}}}


@pytest.fixture(scope="module")
def landed(spark):
    t0 = dt.datetime(2024, 8, 26, 6, 0, 0)
    rows = [
        ("raw/json/North/2024_2025/101.json", t0, json.dumps(FINISHED)),
        ("raw/json/South/2024_2025/102.json", t0, json.dumps(ABANDONED)),
        ("raw/json/South/2024_2025/103.json", t0, json.dumps({"header": {}})),
        ("raw/json/South/2024_2025/104.json", t0, '{"general":'),
        ("raw/json/South/2024_2025/101.json", t0 - dt.timedelta(hours=1), json.dumps(FINISHED)),
        ("raw/json/South/2024_2025/105.json", t0, None),
        ("raw/json/South/2024_2025/106.json", t0, "[]"),
    ]
    return spark.createDataFrame(rows, "source_file string, loaded_at timestamp, body string")


def test_parse_statuses(landed):
    got = {r["source_file"].split("/")[-1]: r["parse_status"]
           for r in documents.parse_match_document(landed).collect()}
    assert got == {"101.json": "ok", "102.json": "ok", "103.json": "no_general", "104.json": "corrupt",
                   "105.json": "empty", "106.json": "not_object"}


def test_copy_under_second_folder_collapses(landed):
    current = {r["match_id"]: r for r in documents.current_documents(landed).collect()}
    assert set(current) == {101, 102}
    assert current[101]["source_file"] == "raw/json/North/2024_2025/101.json"
    assert (current[101]["n_rows"], current[101]["n_files"]) == (2, 2)


def test_match_rows(landed):
    rows = {r["match_id"]: r for r in staging.fact_matches(landed).collect()}
    assert (rows[101]["match_round"], rows[101]["match_status"], rows[101]["home_lineup"],
            rows[101]["away_lineup"]) == (3, "finished", [1], [4])
    assert (rows[102]["match_round"], rows[102]["match_status"], rows[102]["home_lineup"],
            rows[102]["away_lineup"], rows[102]["home_score"]) == (None, "started", [4], [], None)
    details = {r["match_id"]: r for r in marts.mart_match_details(landed).collect()}
    assert (details[101]["result"], details[101]["stadium_name"]) == ("home_win", "North Park")
    assert (details[102]["result"], details[102]["stadium_name"]) == (None, "South Ground")
    teams = {(r["match_id"], r["team_side"]): r["stadium_capacity"] for r in staging.dim_teams(landed).collect()}
    assert teams == {(101, "home"): 41000, (101, "away"): None, (102, "home"): 900, (102, "away"): None}


def test_renamed_league_keeps_one_row(landed):
    leagues = staging.dim_leagues(landed).collect()
    assert [(r["league_id"], r["league_name"]) for r in leagues] == [(1, "Renamed League")]


def test_player_rows(landed):
    players = {(r["match_id"], r["player_id"]): (r["sub_in_time"], r["sub_out_time"])
               for r in staging.dim_players(landed).collect()}
    got = [(r["match_id"], r["player_id"], r["role"], r["position_id"]) + players[(r["match_id"], r["player_id"])]
           + (r["performance_category"], r["match_result"])
           for r in marts.mart_player_performance(landed).collect()]
    by_player = {(r[0], r[1]): r for r in got}
    assert by_player[(101, 1)][2:] == ("starter", 11, None, 60, "excellent", "win")
    assert by_player[(101, 2)][2:] == ("sub", None, 60, None, "good", "win")
    assert by_player[(101, 3)][2:] == ("unavailable", None, None, None, "poor", "win")
    assert by_player[(101, 4)][2:] == ("starter", None, None, None, "average", "loss")
    assert by_player[(102, 4)][2:] == ("starter", None, None, None, "poor", "loss")


def test_team_statistics_rows(landed):
    got = {(r["match_id"], r["stat_key"]): (r["home_stat_value"], r["away_stat_value"], r["stat_advantage"],
                                            r["match_result"])
           for r in marts.mart_team_statistics(landed).collect()}
    assert got == {(101, "possession"): (58.0, 42.0, "home_advantage", "home_win"),
                   (101, "xg"): (0.8, 1.25, "away_advantage", "home_win"),
                   (101, "passes"): (None, None, "tied", "home_win"),
                   (102, "shots"): (3.0, None, "tied", "draw")}


def test_stat_values_keep_text(landed):
    got = {r["stat_key"]: (r["home_value"], r["away_value"])
           for r in staging.fact_stats(landed).where(F.col("match_id") == 101).collect()}
    assert got == {"possession": ("58", "42"), "xg": ("0.80", "1.25"), "passes": ("410 (88%)", "290 (79%)")}
