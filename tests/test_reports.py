import math

from pyspark.sql import functions as F

from matchlake.operators import analytics, collections, features, model
from matchlake.sources import tables
from tests import brute_force as bf
from tests.helpers import assert_same


def _current(root):
    return bf.current_documents(bf.read(root, "match_documents"))


def test_fact_goals(spark, tables_dir):
    cols = ["match_id", "event_id", "side", "scorer_key", "player_id", "minute", "is_own_goal",
            "home_score_after", "away_score_after", "assist_player_id"]
    assert_same(collections.fact_goals(tables.match_documents(spark, tables_dir)), bf.fact_goals(_current(tables_dir)), cols)


def test_fact_shots(spark, tables_dir):
    cols = ["match_id", "shot_id", "team_id", "player_id", "event_type", "minute", "x", "y", "expected_goals",
            "expected_goals_on_target", "is_on_target", "is_own_goal"]
    assert_same(collections.fact_shots(tables.match_documents(spark, tables_dir)), bf.fact_shots(_current(tables_dir)), cols)


def test_match_context(spark, tables_dir):
    cols = ["match_id", "referee_name", "referee_country", "tournament_id", "tournament_round", "attendance",
            "home_coach_id", "home_coach_name", "away_coach_id", "away_coach_name", "home_red_cards", "away_red_cards"]
    assert_same(collections.match_context(tables.match_documents(spark, tables_dir)),
                bf.match_context(_current(tables_dir)), cols)


def test_head_to_head_scores(spark, tables_dir):
    cols = ["match_id", "seq", "meeting_time", "home_team_id", "away_team_id", "score_str", "home_goals", "away_goals"]
    assert_same(collections.head_to_head(tables.match_documents(spark, tables_dir)),
                bf.head_to_head(_current(tables_dir)), cols)


def test_top_scorers_keep_ties(spark, tables_dir):
    cols = ["league_id", "season", "player_id", "goals", "scorer_rank"]
    assert_same(analytics.top_scorers(tables.match_documents(spark, tables_dir)), bf.top_scorers(_current(tables_dir)), cols)


def test_goal_timing(spark, tables_dir):
    cols = ["league_id", "season", "bucket", "goals", "share"]
    assert_same(analytics.goal_timing_distribution(tables.match_documents(spark, tables_dir)),
                bf.goal_timing(_current(tables_dir)), cols)


def test_player_xg(spark, tables_dir):
    cols = ["player_id", "shots", "on_target", "goals", "xg", "xgot", "goals_minus_xg"]
    assert_same(analytics.player_xg_summary(tables.match_documents(spark, tables_dir)),
                bf.player_xg(_current(tables_dir)), cols)


def test_comebacks(spark, tables_dir):
    cols = ["match_id", "winner_side", "max_deficit", "final_margin"]
    assert_same(analytics.comeback_matches(tables.match_documents(spark, tables_dir)),
                bf.comebacks(_current(tables_dir)), cols)


def test_team_discipline(spark, tables_dir):
    cols = ["team_id", "season", "matches", "yellow_cards", "red_cards"]
    assert_same(analytics.team_discipline(tables.match_documents(spark, tables_dir)),
                bf.team_discipline(_current(tables_dir)), cols)


def test_player_directory_names(spark, tables_dir):
    cols = ["player_id", "player_name", "first_seen", "last_seen", "entries", "teams", "name_variants", "normal_names"]
    assert_same(analytics.player_directory(tables.match_documents(spark, tables_dir)),
                bf.player_directory(_current(tables_dir)), cols)


def test_distinct_counts_of_players_copy_spellings_only(spark, tables_dir, capsys):
    analytics.player_directory(tables.match_documents(spark, tables_dir)).explain()
    assert "Aggregate(key" in capsys.readouterr().out.split("Expand", 1)[1].split("from_json")[0]


def test_player_season_stats(spark, tables_dir):
    cols = ["player_id", "season", "appearances", "starts", "sub_appearances", "unavailable", "avg_rating",
            "goals", "assists"]
    assert_same(analytics.player_season_stats(tables.match_documents(spark, tables_dir)),
                bf.player_season_stats(_current(tables_dir)), cols)


def test_approximate_answers_within_bounds(spark, tables_dir):
    md = tables.match_documents(spark, tables_dir)
    from matchlake.operators import marts, staging
    stats = marts.mart_team_statistics(md)
    values = {}
    for r in stats.select("stat_key", "home_stat_value", "away_stat_value").collect():
        for v in (r["home_stat_value"], r["away_stat_value"]):
            if v is not None:
                values.setdefault(r["stat_key"], []).append(v)
    for r in analytics.approx_stat_percentiles(md).collect():
        ordered = sorted(values[r["stat_key"]])
        n = len(ordered)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks and min(abs(rank - exact_rank) for rank in ranks) <= 0.01 * n + 1
    players = staging.dim_players(md).where(F.col("player_id").isNotNull() & F.col("role").isin("starter", "sub"))
    exact = {}
    current = _current(tables_dir)
    for p in players.collect():
        g = current[p["match_id"]]["doc"]["general"]
        exact.setdefault((bf.as_int(g.get("leagueId")), g.get("parentLeagueSeason")), set()).add(p["player_id"])
    for r in analytics.approx_distinct_players(md).collect():
        n = len(exact[(r["league_id"], r["season"])])
        assert abs(r["distinct_players"] - n) <= 0.05 * n


def test_predictions_are_distributions_and_beat_the_bar(spark):
    from tests.conftest import data_dir
    md = tables.match_documents(spark, data_dir("sf0.01"))
    feats = features.match_features(md)
    preds = model.predict_outcome_from(feats).collect()
    assert preds
    for r in preds:
        assert abs(r["p_win"] + r["p_draw"] + r["p_loss"] - 1) < 1e-6
        assert r["predicted"] == max(("win", r["p_win"]), ("draw", r["p_draw"]), ("loss", r["p_loss"]),
                                     key=lambda x: x[1])[0]
    rows = feats.collect()
    train = [r["label"] for r in rows if r["season"] is not None and r["season"] < "2024/2025"]
    test = {(r["team_id"], r["match_id"]): r["label"] for r in rows
            if r["season"] is not None and r["season"] >= "2024/2025"}
    freq = {k: train.count(k) / len(train) for k in ("win", "draw", "loss")}
    base = sum(-math.log(max(freq[lbl], 1e-15)) for lbl in test.values()) / len(test)
    ours = sum(-math.log(max(r["p_" + test[(r["team_id"], r["match_id"])]], 1e-15)) for r in preds) / len(preds)
    assert len(preds) == len(test)
    assert ours <= base + 0.02
    report = {r["actual"]: r for r in model.validate_predictions(spark.createDataFrame(preds), feats).collect()}
    assert sum(r["n"] for r in report.values()) == len(test)


def test_quality_rules(spark, tables_dir):
    import datetime as dt
    from matchlake.operators import quality
    rows = bf.read(tables_dir, "match_documents")
    latest = max(r["loaded_at"] for r in rows)
    run = latest + dt.timedelta(days=5)
    got = {(r["rule"], r["match_id"]) for r in quality.quality_report(
        tables.match_documents(spark, tables_dir),
        F.lit(run.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")).collect()}
    assert got == bf.quality_rules(bf.current_documents(rows), latest, run)
