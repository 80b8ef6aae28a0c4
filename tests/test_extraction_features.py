from pyspark.sql import functions as F

from matchlake.operators import extraction, features
from matchlake.sources import tables
from tests import brute_force as bf
from tests.helpers import assert_same


def test_worklist(spark, tables_dir):
    got = extraction.team_season_worklist(tables.team_configs(spark, tables_dir))
    want = bf.team_season_worklist(bf.read(tables_dir, "team_configs"))
    assert_same(got, want, ["team_id", "season", "team_name", "league_id", "season_folder"])


def test_league_fixtures_newest_fetch_wins(spark, tables_dir):
    got = extraction.league_fixtures(tables.fixture_payloads(spark, tables_dir))
    want = bf.league_fixtures(bf.read(tables_dir, "fixture_payloads"))
    assert_same(got, want, extraction.LEAGUE_FIXTURE_COLUMNS)


def test_team_fixtures_equi_join(spark, tables_dir):
    got = extraction.team_fixtures(tables.team_configs(spark, tables_dir), tables.fixture_payloads(spark, tables_dir))
    want = bf.team_fixtures(bf.read(tables_dir, "team_configs"), bf.read(tables_dir, "fixture_payloads"))
    assert_same(got, want, ["team_id", "season", "fixture_id", "side", "opponent_id", "kickoff", "finished"])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_ingest_summary_counts_add_up(spark, tables_dir):
    out = extraction.ingest_summary(tables.team_configs(spark, tables_dir),
                                    tables.fixture_payloads(spark, tables_dir),
                                    tables.match_documents(spark, tables_dir))
    worklist = bf.team_season_worklist(bf.read(tables_dir, "team_configs"))
    assert out.count() == len(worklist)
    assert out.where((F.col("missing") != F.col("completed") - F.col("landed"))
                     | (F.col("completed") > F.col("fixtures")) | F.col("fixtures").isNull()).count() == 0


def _results(tables_dir):
    return bf.team_match_results(bf.current_documents(bf.read(tables_dir, "match_documents")))


def test_team_match_results(spark, tables_dir):
    got = features.team_match_results(tables.match_documents(spark, tables_dir))
    cols = ["team_id", "match_id", "opponent_id", "kickoff", "season", "league_id", "is_home", "goals_for",
            "goals_against", "result", "points"]
    assert_same(got, _results(tables_dir), cols)


def test_rolling_form_excludes_the_match_itself(spark, tables_dir):
    got = features.rolling_form(tables.match_documents(spark, tables_dir))
    cols = ["team_id", "match_id", "form_matches", "form_goals_for", "form_goals_against", "form_points"]
    assert_same(got, bf.rolling_form(_results(tables_dir)), cols)


def test_opponent_strength(spark, tables_dir):
    got = features.opponent_strength(tables.match_documents(spark, tables_dir))
    cols = ["team_id", "match_id", "opponent_id", "opp_matches", "opp_ppg"]
    assert_same(got, bf.opponent_strength(_results(tables_dir)), cols)


def test_league_table_positions(spark, tables_dir):
    got = features.league_table(tables.match_documents(spark, tables_dir))
    cols = ["league_id", "season", "team_id", "played", "won", "drawn", "lost", "goals_for", "goals_against",
            "goal_difference", "points", "position"]
    assert_same(got, bf.league_table(_results(tables_dir)), cols)


def test_features_ignore_the_match_own_score(spark):
    # Made-up matches for the test: team 1 plays three times; only the last score changes.
    rows = [(1, 10, 2, "2024-01-01 12:00:00", 2, 0), (1, 11, 3, "2024-01-08 12:00:00", 1, 1),
            (1, 12, 4, "2024-01-15 12:00:00", 0, 3)]
    base = spark.createDataFrame(rows, "team_id int, match_id long, opponent_id int, kickoff string, "
                                       "goals_for int, goals_against int") \
        .withColumn("kickoff", F.col("kickoff").cast("timestamp"))

    def with_labels(df):
        return (df.withColumn("season", F.lit("2023/2024")).withColumn("league_id", F.lit(1))
                .withColumn("is_home", F.lit(True))
                .withColumn("result", F.when(F.col("goals_for") > F.col("goals_against"), "win")
                            .when(F.col("goals_for") == F.col("goals_against"), "draw").otherwise("loss"))
                .withColumn("points", F.when(F.col("result") == "win", 3)
                            .when(F.col("result") == "draw", 1).otherwise(0)))

    changed = base.withColumn("goals_for", F.when(F.col("match_id") == 12, 9).otherwise(F.col("goals_for")))
    a = features.rolling_form_from(with_labels(base)).where("match_id = 12").collect()
    b = features.rolling_form_from(with_labels(changed)).where("match_id = 12").collect()
    assert a == b
    assert a[0]["form_matches"] == 2 and a[0]["form_points"] == 2.0


def test_features_of_a_match_with_one_team_on_both_sides(spark):
    # Made-up matches for the test: in match 11, team 1 is home and away; each side gets the same history.
    rows = [(1, 10, 2, "2024-01-01 12:00:00", 2, 0, 3), (2, 10, 1, "2024-01-01 12:00:00", 0, 2, 0),
            (1, 11, 1, "2024-01-08 12:00:00", 4, 1, 3), (1, 11, 1, "2024-01-08 12:00:00", 1, 4, 0)]
    results = spark.createDataFrame(rows, "team_id int, match_id long, opponent_id int, kickoff string, goals_for int, "
                                          "goals_against int, points int").withColumn("kickoff", F.col("kickoff").cast("timestamp"))
    own = F.col("match_id") == 11
    form = features.rolling_form_from(results).where(own).drop("team_id", "match_id").collect()
    assert [tuple(r) for r in form] == [(1, 2.0, 0.0, 3.0)] * 2
    rest = features.rest_days_from(results).where(own).select("previous_match_id", "rest_days").collect()
    assert [tuple(r) for r in rest] == [(10, 7)] * 2
    opponent = features.opponent_strength_from(results).where(own).select("opp_matches", "opp_ppg").collect()
    assert [tuple(r) for r in opponent] == [(1, 3.0)] * 2


def test_elo_matches_sequential_brute_force(spark, tables_dir):
    from matchlake.operators import strength
    got = strength.elo_ratings(tables.match_documents(spark, tables_dir))
    assert_same(got, bf.elo(_results(tables_dir)), ["team_id", "rating", "matches", "peak_rating"])


def test_elo_folds_teams_that_never_meet_apart(spark):
    from matchlake.operators import strength
    # made-up results: teams 1 to 3 are connected, 7 and 8 meet only each other
    rows = [(3, 1, 2, "2024-01-03", "win"), (1, 2, 3, "2024-01-01", "loss"), (2, 7, 8, "2024-01-02", "draw"), (4, 8, 7, "2024-01-04", "win")]
    results = spark.createDataFrame(rows, "match_id long, team_id int, opponent_id int, kickoff string, result string").select(
        "match_id", "team_id", "opponent_id", F.col("kickoff").cast("timestamp").alias("kickoff"), "result", F.lit(True).alias("is_home"))
    got = strength.elo_ratings_from(results.repartition(4))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInPandas" in plan and "Coalesce" not in plan and "SinglePartition" not in plan
    rating = {r.team_id: r.rating for r in got.collect()}
    assert rating[3] == 1510 and rating[7] == 1490 and rating[8] == 1510
    assert abs(rating[1] - 1500 - 20 * (1 - 1 / (1 + 10 ** (-10 / 400)))) < 1e-9


def test_strength_fit_means_are_one_per_season(spark, tables_dir):
    from matchlake.operators import strength
    results = features.team_match_results(tables.match_documents(spark, tables_dir))
    fit = strength.team_strength_fit_from(results, rounds=10).collect()
    assert fit and all(r["attack"] >= 0 and r["defence"] >= 0 for r in fit)
    by_season = {}
    for r in fit:
        by_season.setdefault(r["season"], []).append(r["attack"])
    for values in by_season.values():
        assert abs(sum(values) / len(values) - 1.0) < 1e-6


def test_match_features_equal_the_joined_parts(spark, tables_dir):
    md = tables.match_documents(spark, tables_dir)
    keys = ["team_id", "match_id"]
    joined = (features.rolling_form(md).join(features.rest_days(md), keys)
              .join(features.opponent_strength(md), keys).join(features.xg_features(md), keys))
    cols = ["team_id", "match_id", "form_goals_for", "form_goals_against", "form_points", "rest_days",
            "opp_ppg", "roll_xg_for", "roll_xg_against"]
    from tests.helpers import spark_rows
    assert spark_rows(features.match_features(md), cols) == spark_rows(joined, cols)


def test_rest_days_use_utc_dates_in_any_session_zone(spark):
    # Made-up kickoffs: 23:30 UTC and 00:30 UTC the next day are one calendar day apart in UTC.
    rows = [(1, 10, 2, "2024-01-01 23:30:00", 1, 0), (1, 11, 3, "2024-01-02 00:30:00", 0, 0)]
    df = spark.createDataFrame(rows, "team_id int, match_id long, opponent_id int, kickoff string, "
                                     "goals_for int, goals_against int").withColumn("kickoff", F.to_utc_timestamp("kickoff", "UTC"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = {r["match_id"]: r["rest_days"] for r in features.rest_days_from(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {10: None, 11: 1}
