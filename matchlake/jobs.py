"""Runnable jobs: each takes a session and the folder holding the landed tables.

These are the entry points a scheduler or notebook calls. Each reads the
tables it needs from ``root`` and returns a lazy DataFrame; nothing is
collected. The audit timestamp of a run (``run_ts``) is the session setting
``matchlake.run_ts`` when present, else the newest ``loaded_at`` of the
landed documents, so a rebuild over the same landings is reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators import (
    analytics, collections, documents, extraction, features, fields, forecast, marts, model, players, quality, staging, strength,
)
from matchlake import session
from matchlake.plans import daily, history, storage, warehouse
from matchlake.sources import files, tables
from matchlake.streaming import ingest


def run_ts_of(spark: SparkSession, root: str) -> Column:
    """The run timestamp: ``matchlake.run_ts`` if set, else the newest landing time."""
    fixed = spark.conf.get("matchlake.run_ts", None)
    if fixed:
        return F.lit(fixed).cast("timestamp")
    return tables.match_documents(spark, root).select(F.max("loaded_at")).scalar()


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return tables.match_documents(spark, root)


# documents and staging

def current_documents(spark: SparkSession, root: str) -> DataFrame:
    return documents.current_documents(_docs(spark, root))


def parse_match_document(spark: SparkSession, root: str) -> DataFrame:
    """Parse status of every landed row; rows that are no document are stored with their text."""
    bad = documents.quarantined_documents(_docs(spark, root))
    bad.write.parquet(session.work_root(spark, "quarantined-documents"))
    return documents.parse_match_document(_docs(spark, root))


def raw_matches(spark: SparkSession, root: str) -> DataFrame:
    return staging.raw_matches(_docs(spark, root))


def fact_matches(spark: SparkSession, root: str) -> DataFrame:
    return staging.fact_matches(_docs(spark, root), run_ts_of(spark, root))


def dim_teams(spark: SparkSession, root: str) -> DataFrame:
    return staging.dim_teams(_docs(spark, root), run_ts_of(spark, root))


def dim_leagues(spark: SparkSession, root: str) -> DataFrame:
    return staging.dim_leagues(_docs(spark, root), run_ts_of(spark, root))


def dim_players(spark: SparkSession, root: str) -> DataFrame:
    return staging.dim_players(_docs(spark, root), run_ts_of(spark, root))


def fact_stats(spark: SparkSession, root: str) -> DataFrame:
    return staging.fact_stats(_docs(spark, root), "All", run_ts_of(spark, root))


def fact_stat_values(spark: SparkSession, root: str) -> DataFrame:
    return staging.fact_stat_values(_docs(spark, root))


# marts and reports

def mart_match_details(spark: SparkSession, root: str) -> DataFrame:
    return marts.mart_match_details(_docs(spark, root), run_ts_of(spark, root))


def mart_player_performance(spark: SparkSession, root: str) -> DataFrame:
    return marts.mart_player_performance(_docs(spark, root), run_ts_of(spark, root))


def mart_team_statistics(spark: SparkSession, root: str) -> DataFrame:
    return marts.mart_team_statistics(_docs(spark, root), run_ts_of(spark, root))


def match_results_feed(spark: SparkSession, root: str) -> DataFrame:
    return marts.match_results_feed(_docs(spark, root), run_ts_of(spark, root))


def player_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.player_rating_summary(_docs(spark, root))


def stat_comparison(spark: SparkSession, root: str) -> DataFrame:
    return marts.stat_comparison(_docs(spark, root))


def player_history_sorted(spark: SparkSession, root: str) -> DataFrame:
    return marts.player_history_sorted(_docs(spark, root))


# collections inside the documents

def fact_shots(spark: SparkSession, root: str) -> DataFrame:
    return collections.fact_shots(_docs(spark, root))


def fact_player_stats(spark: SparkSession, root: str) -> DataFrame:
    return collections.fact_player_stats(_docs(spark, root))


def fact_goals(spark: SparkSession, root: str) -> DataFrame:
    return collections.fact_goals(_docs(spark, root))


def fact_red_cards(spark: SparkSession, root: str) -> DataFrame:
    return collections.fact_red_cards(_docs(spark, root))


def match_timeline(spark: SparkSession, root: str) -> DataFrame:
    return collections.match_timeline(_docs(spark, root))


def team_form_history(spark: SparkSession, root: str) -> DataFrame:
    return collections.team_form_history(_docs(spark, root))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return collections.head_to_head(_docs(spark, root))


def round_fixtures(spark: SparkSession, root: str) -> DataFrame:
    return collections.round_fixtures(_docs(spark, root))


def match_context(spark: SparkSession, root: str) -> DataFrame:
    return collections.match_context(_docs(spark, root))


# extraction

def team_season_worklist(spark: SparkSession, root: str) -> DataFrame:
    return extraction.team_season_worklist(tables.team_configs(spark, root))


def league_fixtures(spark: SparkSession, root: str) -> DataFrame:
    return extraction.league_fixtures(tables.fixture_payloads(spark, root))


def team_fixtures(spark: SparkSession, root: str) -> DataFrame:
    return extraction.team_fixtures(tables.team_configs(spark, root), tables.fixture_payloads(spark, root))


def completed_matches(spark: SparkSession, root: str) -> DataFrame:
    return extraction.completed_matches(tables.team_configs(spark, root), tables.fixture_payloads(spark, root))


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    return extraction.ingest_summary(tables.team_configs(spark, root), tables.fixture_payloads(spark, root),
                                     _docs(spark, root))


def late_reprocess_window(spark: SparkSession, root: str) -> DataFrame:
    return extraction.late_reprocess_window(tables.team_configs(spark, root),
                                            tables.fixture_payloads(spark, root), _docs(spark, root),
                                            run_ts_of(spark, root))


def fixture_coverage(spark: SparkSession, root: str) -> DataFrame:
    return extraction.fixture_coverage(tables.fixture_payloads(spark, root), _docs(spark, root))


# results and features

def team_match_results(spark: SparkSession, root: str) -> DataFrame:
    return features.team_match_results(_docs(spark, root))


def home_away_performance(spark: SparkSession, root: str) -> DataFrame:
    return features.home_away_performance(_docs(spark, root))


def rolling_form(spark: SparkSession, root: str) -> DataFrame:
    return features.rolling_form(_docs(spark, root))


def rest_days(spark: SparkSession, root: str) -> DataFrame:
    return features.rest_days(_docs(spark, root))


def opponent_strength(spark: SparkSession, root: str) -> DataFrame:
    return features.opponent_strength(_docs(spark, root))


def xg_features(spark: SparkSession, root: str) -> DataFrame:
    return features.xg_features(_docs(spark, root))


def match_features(spark: SparkSession, root: str) -> DataFrame:
    return features.match_features(_docs(spark, root))


def league_table(spark: SparkSession, root: str) -> DataFrame:
    return features.league_table(_docs(spark, root))


def standings_by_matchday(spark: SparkSession, root: str) -> DataFrame:
    return features.standings_by_matchday(_docs(spark, root))


def clean_sheets(spark: SparkSession, root: str) -> DataFrame:
    return features.clean_sheets(_docs(spark, root))


def head_to_head_summary(spark: SparkSession, root: str) -> DataFrame:
    return features.head_to_head_summary(_docs(spark, root))


def _stored_outcome(spark: SparkSession, root: str) -> str:
    """Store the features, the fitted model and its predictions; returns their folder."""
    out = session.work_root(spark, "outcome")
    features.match_features(_docs(spark, root)).write.parquet(f"{out}/features")
    predictions = model.predict_outcome_from(spark.read.parquet(f"{out}/features"), model_path=f"{out}/model")
    predictions.write.parquet(f"{out}/predictions")
    return out


def predict_outcome(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{_stored_outcome(spark, root)}/predictions")


def validate_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Stored predictions against the results of their matches."""
    out = _stored_outcome(spark, root)
    return model.validate_predictions(spark.read.parquet(f"{out}/predictions"), spark.read.parquet(f"{out}/features"))


def fixture_forecast(spark: SparkSession, root: str, run_ts: str = "2025-07-01") -> DataFrame:
    """Chances of every fixture due from ``run_ts`` on; the model and the forecasts are stored with that time."""
    out = session.work_root(spark, "forecast")
    fixtures = extraction.league_fixtures(tables.fixture_payloads(spark, root))
    features.team_match_results(_docs(spark, root)).write.parquet(f"{out}/results")
    found = forecast.forecast(fixtures, spark.read.parquet(f"{out}/results"), run_ts, f"{out}/model")
    found.withColumn("run_ts", F.lit(run_ts).cast("timestamp")).write.parquet(f"{out}/forecasts")
    return spark.read.parquet(f"{out}/forecasts").drop("run_ts")


def quarantine_triage(spark: SparkSession, root: str) -> DataFrame:
    """Unusable landings and what to do about each; their texts and the matches to fetch again are stored."""
    out = session.work_root(spark, "quarantine")
    documents.bad_landings(_docs(spark, root)).write.parquet(f"{out}/landings")
    fixtures = extraction.league_fixtures(tables.fixture_payloads(spark, root))
    quality.quarantine_triage(spark.read.parquet(f"{out}/landings"), extraction.current_match_ids(_docs(spark, root)),
                              fixtures).write.parquet(f"{out}/triage")
    found = spark.read.parquet(f"{out}/triage")
    (found.where("action = 'refetch'").select(F.col("path_match_id").alias("match_id")).distinct().write.parquet(f"{out}/refetch"))
    return found


# players and fields

def lineup_strength(spark: SparkSession, root: str) -> DataFrame:
    return players.lineup_strength(_docs(spark, root))


def player_on_pitch_record(spark: SparkSession, root: str) -> DataFrame:
    return players.player_on_pitch_record(_docs(spark, root))


def document_field_catalog(spark: SparkSession, root: str) -> DataFrame:
    return fields.document_field_catalog(_docs(spark, root))


# reports

def league_season_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.league_season_summary(_docs(spark, root))


def referee_cards(spark: SparkSession, root: str) -> DataFrame:
    return analytics.referee_cards(_docs(spark, root))


def player_match_xg(spark: SparkSession, root: str) -> DataFrame:
    return analytics.player_match_xg(_docs(spark, root))


def player_directory(spark: SparkSession, root: str) -> DataFrame:
    return analytics.player_directory(_docs(spark, root))


def team_directory(spark: SparkSession, root: str) -> DataFrame:
    return analytics.team_directory(_docs(spark, root))


def substitution_timing(spark: SparkSession, root: str) -> DataFrame:
    return analytics.substitution_timing(_docs(spark, root))


def player_season_stats(spark: SparkSession, root: str) -> DataFrame:
    return analytics.player_season_stats(_docs(spark, root))


def top_scorers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_scorers(_docs(spark, root))


def player_xg_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.player_xg_summary(_docs(spark, root))


def goal_timing_distribution(spark: SparkSession, root: str) -> DataFrame:
    return analytics.goal_timing_distribution(_docs(spark, root))


def formation_matchups(spark: SparkSession, root: str) -> DataFrame:
    return analytics.formation_matchups(_docs(spark, root))


def attendance_by_stadium(spark: SparkSession, root: str) -> DataFrame:
    return analytics.attendance_by_stadium(_docs(spark, root))


def referee_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.referee_summary(_docs(spark, root))


def comeback_matches(spark: SparkSession, root: str) -> DataFrame:
    return analytics.comeback_matches(_docs(spark, root))


def shot_zone_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.shot_zone_summary(_docs(spark, root))


def player_unavailability_report(spark: SparkSession, root: str) -> DataFrame:
    return analytics.player_unavailability_report(_docs(spark, root))


def team_discipline(spark: SparkSession, root: str) -> DataFrame:
    return analytics.team_discipline(_docs(spark, root))


def approx_stat_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_stat_percentiles(_docs(spark, root))


def approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_players(_docs(spark, root))


# quality

def warehouse_tests(spark: SparkSession, root: str) -> DataFrame:
    run_ts = run_ts_of(spark, root)
    docs = _docs(spark, root)
    return quality.warehouse_tests_from({
        "fact_matches": staging.fact_matches(docs, run_ts),
        "mart_match_details": marts.mart_match_details(docs, run_ts)})


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rule failures, stored as the quarantine table below the session's checkpoint folder."""
    report = quality.quality_report(_docs(spark, root), run_ts_of(spark, root))
    return quality.write_quarantine(report, session.work_root(spark, "quarantine"))


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return quality.schema_drift(_docs(spark, root), tables.stat_catalog(spark, root))


def duplicate_landings(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_landings(_docs(spark, root))


def path_id_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.path_id_mismatch(_docs(spark, root))


# stored outputs and plans

def scan_landing_area(spark: SparkSession, landing_root: str) -> DataFrame:
    """Scan landed JSON files below a landing area (not a tables folder)."""
    return files.scan_match_json(spark, landing_root)


def write_partitioned_parquet(spark: SparkSession, root: str) -> DataFrame:
    out = session.work_root(spark, "season-datasets")
    return storage.write_partitioned_parquet(_docs(spark, root), out, run_ts_of(spark, root))


def reprocess_season(spark: SparkSession, root: str, season: str = "2024/2025") -> DataFrame:
    out = session.work_root(spark, "season-datasets")
    docs = _docs(spark, root)
    storage.write_partitioned_parquet(docs, out, run_ts_of(spark, root))
    return storage.reprocess_season(docs, out, season, run_ts_of(spark, root))


def land_match_documents(spark: SparkSession, root: str) -> DataFrame:
    out = session.work_root(spark, "landing")
    configs, payloads, docs = tables.team_configs(spark, root), tables.fixture_payloads(spark, root), \
        _docs(spark, root)
    landed = storage.landed_documents(configs, payloads, docs)
    storage.land(landed, out)
    extraction.ingest_summary(configs, payloads, docs).write.mode("overwrite").parquet(f"{out}/ingest_summary")
    return landed.select("team_id", "season", "match_id", "landing_key", "loaded_from")


def upsert_matches(spark: SparkSession, root: str) -> DataFrame:
    """Merge the daily landing batches into a stored match table; return the final table.

    All batches are stored in one pass, each in its own partition. A daily run gives
    ``storage.upsert_into`` the landings of its day.
    """
    out = session.work_root(spark, "matches-upsert")
    storage.upsert_into(out, _docs(spark, root))
    return storage.stored_matches(spark, out)


def match_result_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state of each match's result with its validity period, stored and extended by the last days' landings."""
    stored = history.build_history(spark, session.work_root(spark, "result-history"), _docs(spark, root))
    return stored.select(*history.COLUMNS)


def late_data_profile(spark: SparkSession, root: str) -> DataFrame:
    """How late documents land and settle per season, from the stored history of results."""
    stored = history.build_history(spark, session.work_root(spark, "result-history"), _docs(spark, root))
    return history.late_data_profile(stored)


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    out = session.work_root(spark, "warehouse")
    return warehouse.build_warehouse(_docs(spark, root), out, run_ts_of(spark, root))


def incremental_mart_refresh(spark: SparkSession, root: str, days_before_end: int = 60) -> DataFrame:
    """Marts built from landings up to ``days_before_end`` days before the newest, then refreshed."""
    out = session.work_root(spark, "marts-refresh")
    docs = _docs(spark, root)
    cut = docs.select(F.max("loaded_at") - F.make_dt_interval(days=F.lit(days_before_end))).scalar()
    return warehouse.incremental_mart_refresh(docs, out, cut, run_ts_of(spark, root))


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    out = session.work_root(spark, "daily")
    return daily.daily_refresh(spark, root, out, run_ts_of(spark, root))


def stream_match_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ingest.stream_match_ingest(spark, root, "match_documents.parquet",
                                      session.work_root(spark, "stream-ingest"))


def stream_league_table(spark: SparkSession, root: str) -> DataFrame:
    return ingest.stream_league_table(spark, root, "match_documents.parquet",
                                      session.work_root(spark, "stream-league-table"))


def stream_fixture_status(spark: SparkSession, root: str) -> DataFrame:
    return ingest.stream_fixture_status(spark, root, "fixture_payloads.parquet",
                                        session.work_root(spark, "stream-fixtures"))


# team strength

def elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    session.prepare_checkpoints(spark)
    return strength.elo_ratings(_docs(spark, root))


def team_strength_fit(spark: SparkSession, root: str) -> DataFrame:
    session.work_root(spark, "strength-fit")
    return strength.team_strength_fit(_docs(spark, root))
