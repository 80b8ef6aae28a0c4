from pyspark.sql import functions as F

from matchlake.operators import documents, staging
from matchlake.sources import tables
from tests import brute_force as bf
from tests.helpers import assert_same


def test_parse_status_matches_brute_force(spark, tables_dir):
    md = tables.match_documents(spark, tables_dir)
    want = [dict(zip(["source_file", "loaded_at", "parse_status", "match_id", "path_match_id"], r))
            for r in bf.parse_status_rows(bf.read(tables_dir, "match_documents"))]
    assert_same(documents.parse_match_document(md), want,
                ["source_file", "loaded_at", "parse_status", "match_id", "path_match_id"])


def test_current_documents_keep_newest_copy(spark, tables_dir):
    md = tables.match_documents(spark, tables_dir)
    current = bf.current_documents(bf.read(tables_dir, "match_documents"))
    want = [dict(match_id=k, source_file=v["source_file"], loaded_at=v["loaded_at"], n_rows=v["n_rows"],
                 n_files=v["n_files"], body=v["body"]) for k, v in current.items()]
    assert_same(documents.current_documents(md), want,
                ["match_id", "source_file", "loaded_at", "n_rows", "n_files", "body"])


def test_fact_matches(spark, tables_dir):
    md = tables.match_documents(spark, tables_dir)
    current = bf.current_documents(bf.read(tables_dir, "match_documents"))
    want = [bf.fact_match(k, v["doc"]) for k, v in current.items()]
    cols = ["match_id", "match_name", "match_round", "match_time_utc", "league_id", "home_team_id",
            "away_team_id", "home_score", "away_score", "home_formation", "away_formation", "home_lineup",
            "away_lineup", "country_code", "match_status"]
    assert_same(staging.fact_matches(md), want, cols)


def test_dim_teams_two_rows_per_match(spark, tables_dir):
    md = tables.match_documents(spark, tables_dir)
    current = bf.current_documents(bf.read(tables_dir, "match_documents"))
    cols = ["match_id", "team_id", "team_name", "country_code", "stadium_name", "stadium_city",
            "stadium_capacity", "stadium_lat", "stadium_lon", "team_side"]
    teams = staging.dim_teams(md)
    assert_same(teams, bf.dim_teams(current), cols)
    assert teams.groupBy("match_id").count().where("count != 2").count() == 0


def test_dim_leagues_latest_name(spark, tables_dir):
    md = tables.match_documents(spark, tables_dir)
    current = bf.current_documents(bf.read(tables_dir, "match_documents"))
    cols = ["league_id", "league_name", "country_code", "parent_league_id", "parent_league_name"]
    assert_same(staging.dim_leagues(md), bf.dim_leagues(current), cols)


def test_dim_players(spark, tables_dir):
    md = tables.match_documents(spark, tables_dir)
    current = bf.current_documents(bf.read(tables_dir, "match_documents"))
    cols = ["match_id", "team_id", "team_name", "side", "role", "player_id", "player_name", "first_name",
            "last_name", "age", "country_name", "country_code", "position_id", "usual_position_id",
            "shirt_number", "rating", "sub_in_time", "sub_out_time", "unavailability_type", "expected_return"]
    assert_same(staging.dim_players(md), bf.dim_players(current), cols)


def test_fact_stats_all_periods(spark, tables_dir):
    md = tables.match_documents(spark, tables_dir)
    current = bf.current_documents(bf.read(tables_dir, "match_documents"))
    cols = ["match_id", "home_team_id", "away_team_id", "period", "stat_category", "stat_key", "stat_name",
            "home_value", "away_value", "is_highlighted"]
    for period in ("All", "FirstHalf", "NoSuchPeriod"):
        assert_same(staging.fact_stats(md, period), bf.fact_stats(current, period), cols)


def test_mart_match_details(spark, tables_dir):
    md = tables.match_documents(spark, tables_dir)
    from matchlake.operators import marts
    current = bf.current_documents(bf.read(tables_dir, "match_documents"))
    cols = ["match_id", "match_datetime", "league_name", "parent_league_name", "home_team_name",
            "away_team_name", "stadium_name", "result", "home_score", "away_score", "match_status"]
    out = marts.mart_match_details(md)
    assert_same(out, bf.mart_match_details(current), cols)
    assert out.count() == out.select("match_id").distinct().count()


def test_audit_columns_take_the_run_timestamp(spark, tables_dir):
    md = tables.match_documents(spark, tables_dir)
    run_ts = "2030-01-02 03:04:05"
    out = staging.fact_matches(md, run_ts).select("inserted_at", "updated_at").distinct().collect()
    assert len(out) <= 1
    if out:
        assert str(out[0]["inserted_at"]) == run_ts and out[0]["inserted_at"] == out[0]["updated_at"]


def test_raw_matches_keep_every_landed_object(spark, tables_dir):
    md = tables.match_documents(spark, tables_dir)
    statuses = documents.parse_match_document(md)
    assert staging.raw_matches(md).count() == statuses.where(F.col("parse_status") == "ok").count()


def test_text_after_a_document_makes_it_corrupt(spark):
    # bodies made up for this test
    bodies = {'{"general": {"matchId": 1}}': "ok", ' {"general": {"matchId": "1"}} \n': "ok",
              '{"general": {"matchId": 1}} trailing': "corrupt", '{"general": {"matchId": 1}}}': "corrupt",
              '{"general": {"matchId": 1}}, {"general": {"matchId": 1}}': "corrupt",
              '{"general": {"matchId": 1}': "corrupt", "[]": "not_object", "null": "not_object", "5": "not_object",
              '{"general": null}': "no_general", " ": "empty"}
    rows = spark.createDataFrame([(body, body) for body in bodies], "source_file string, body string")
    landed = rows.withColumn("loaded_at", F.lit("2024-08-18").cast("timestamp"))
    found = {r["source_file"]: r["parse_status"] for r in documents.parse_match_document(landed).collect()}
    assert found == bodies
    assert {r["source_file"] for r in documents.quarantined_documents(landed).collect()} == \
        {body for body, status in bodies.items() if status != "ok"}
    assert documents.current_documents(landed).first()["n_rows"] == 2


def test_raw_matches_take_text_fields_from_text_only(spark):
    """Made-up documents with values of other types where names belong."""
    bodies = ['{"general": {"matchId": "7", "matchName": 5, "leagueName": "5", "homeTeam": {"id": "3", "name": ["A"]}, "countryCode": null,'
              ' "teamColors": {"darkMode": {"home": "#fff", "away": 0}}, "matchRound": 4}}',
              '{"general": {"matchId": 8, "matchName": "A - B", "awayTeam": {"name": {"short": "B"}}, "coverageLevel": true}}']
    rows = spark.createDataFrame([(f"{i}.json", body) for i, body in enumerate(bodies)], "source_file string, body string")
    first, second = staging.raw_matches(rows.withColumn("loaded_at", F.lit("2024-01-01").cast("timestamp"))).orderBy("source_file").collect()
    assert (first.match_name, first.league_name, first.home_team_name, first.home_team_id, first.match_round) == (None, "5", None, 3, 4)
    assert (first.team_color_dark_home, first.team_color_dark_away, first.country_code) == ("#fff", None, None)
    assert (second.match_name, second.away_team_name, second.coverage_level) == ("A - B", None, None)
