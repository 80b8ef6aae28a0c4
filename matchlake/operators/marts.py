"""The three marts and the reports read from them.

A mart row needs the match, its teams, its squad or statistics and its
league. All but the league come from the same current document, so each mart
is one pass over the parsed documents (a projection plus a generator), and
only the league lookup is a join. ``dim_leagues`` holds one row per league;
adaptive execution turns that join into a broadcast once the built side is
measured small, and keeps a shuffle join (with skew splitting for a hot
league) when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions import labels
from matchlake.functions.values import to_double
from matchlake.operators.documents import current_parsed
from matchlake.operators.ordering import global_rank
from matchlake.operators.staging import (
    dim_leagues_from, match_columns, period_items, run_timestamp, squad_rows, stadium_columns,
    stat_values,
)


DETAIL_PARTS = ("general", "header.teams", "header.status", "content.lineup.homeTeam.formation",
                "content.lineup.awayTeam.formation", "content.matchFacts.infoBox", "seo")


def _league_names(docs: DataFrame, leagues: DataFrame | None = None) -> DataFrame:
    """League names to join: a stored dim_leagues when given, else built from ``docs``."""
    source = leagues if leagues is not None else dim_leagues_from(docs)
    return source.select("league_id", "league_name", "parent_league_name")


def mart_match_details_from(docs: DataFrame, run_ts=None, leagues: DataFrame | None = None) -> DataFrame:
    doc = F.col("doc")
    m = match_columns(doc, run_timestamp(run_ts))
    stadium = stadium_columns(doc)
    matches = docs.select(
        "match_id", m["match_name"].alias("match_name"), m["match_round"].alias("match_round"),
        m["match_time_utc"].alias("match_datetime"), m["league_id"].alias("league_id"),
        m["home_team_id"].alias("home_team_id"),
        doc["general"]["homeTeam"]["name"].alias("home_team_name"),
        m["away_team_id"].alias("away_team_id"),
        doc["general"]["awayTeam"]["name"].alias("away_team_name"),
        m["home_score"].alias("home_score"), m["away_score"].alias("away_score"),
        m["home_formation"].alias("home_formation"), m["away_formation"].alias("away_formation"),
        stadium["stadium_name"].alias("stadium_name"), stadium["stadium_city"].alias("stadium_city"),
        m["match_status"].alias("match_status"), m["inserted_at"].alias("inserted_at"),
        m["updated_at"].alias("updated_at"))
    joined = matches.join(_league_names(docs, leagues), "league_id", "left")
    return joined.select(
        "match_id", "match_name", "match_round", "match_datetime", "league_id", "league_name",
        "parent_league_name", "home_team_id", "home_team_name", "away_team_id", "away_team_name",
        "home_score", "away_score",
        labels.match_result(F.col("home_score"), F.col("away_score")).alias("result"),
        "home_formation", "away_formation", "stadium_name", "stadium_city", "match_status",
        "inserted_at", "updated_at")


def mart_match_details(match_documents: DataFrame, run_ts=None) -> DataFrame:
    """One row per match with teams, league, score, result, formations, stadium, status."""
    docs = current_parsed(match_documents, *DETAIL_PARTS)
    return mart_match_details_from(docs, run_ts)


def mart_player_performance_from(docs: DataFrame, run_ts=None, leagues: DataFrame | None = None) -> DataFrame:
    doc = F.col("doc")
    m = match_columns(doc, run_timestamp(run_ts))
    squads = docs.select(
        "match_id", m["match_name"].alias("match_name"), m["match_time_utc"].alias("match_date"),
        m["league_id"].alias("league_id"), m["home_score"].alias("home_score"),
        m["away_score"].alias("away_score"), F.inline(squad_rows(doc)))
    joined = squads.join(_league_names(docs, leagues).drop("parent_league_name"), "league_id", "left")
    return joined.select(
        "player_id", "player_name", "first_name", "last_name", "position_id", "usual_position_id",
        "country_code", "team_id", "team_name", "match_id", "match_name", "match_date",
        "league_id", "league_name", "side", "role", "shirt_number", "rating",
        labels.rating_band(F.col("rating")).alias("performance_category"),
        "home_score", "away_score",
        labels.side_result(F.col("side"), F.col("home_score"), F.col("away_score")).alias("match_result"),
        run_timestamp(run_ts).alias("inserted_at"))


def mart_player_performance(match_documents: DataFrame, run_ts=None) -> DataFrame:
    """Every squad entry with its match, league, rating band and team result."""
    docs = current_parsed(match_documents, "general", "header.teams", "content.lineup")
    return mart_player_performance_from(docs, run_ts)


def mart_team_statistics_from(docs: DataFrame, run_ts=None, leagues: DataFrame | None = None) -> DataFrame:
    doc = F.col("doc")
    m = match_columns(doc, run_timestamp(run_ts))
    g = doc["general"]
    categories = docs.select(
        "match_id", m["match_time_utc"].alias("match_date"), m["league_id"].alias("league_id"),
        m["home_team_id"].alias("home_team_id"), g["homeTeam"]["name"].alias("home_team"),
        m["away_team_id"].alias("away_team_id"), g["awayTeam"]["name"].alias("away_team"),
        m["home_score"].alias("home_score"), m["away_score"].alias("away_score"),
        F.explode(period_items(doc, "All")).alias("category"))
    items = (categories.select("*", F.explode("category.stats").alias("item")).drop("category")
             .where(~F.col("item.type").eqNullSafe("title")))
    values = stat_values(F.col("item.stats"))
    home_value = to_double(F.get(values, 0))
    away_value = to_double(F.get(values, 1))
    rows = items.select(
        "match_id", "match_date", "league_id", "home_team_id", "home_team", "away_team_id",
        "away_team", F.col("item.key").alias("stat_key"), F.col("item.title").alias("stat_name"),
        home_value.alias("home_stat_value"), away_value.alias("away_stat_value"),
        F.col("item.highlighted").alias("is_highlighted"), "home_score", "away_score")
    joined = rows.join(_league_names(docs, leagues).drop("parent_league_name"), "league_id", "left")
    return joined.select(
        "match_id", "match_date", "league_id", "league_name", "home_team_id", "home_team",
        "away_team_id", "away_team", "stat_key", "stat_name", "home_stat_value",
        "away_stat_value", "is_highlighted",
        labels.stat_advantage(F.col("home_stat_value"), F.col("away_stat_value")).alias("stat_advantage"),
        "home_score", "away_score",
        labels.match_result_or_draw(F.col("home_score"), F.col("away_score")).alias("match_result"),
        run_timestamp(run_ts).alias("inserted_at"))


def mart_team_statistics(match_documents: DataFrame, run_ts=None) -> DataFrame:
    """Team statistics of period All with teams, league, numeric values and advantage."""
    docs = current_parsed(match_documents, "general", "header.teams", "content.stats")
    return mart_team_statistics_from(docs, run_ts)


# ------------------------------------------------------------ reports on marts

def match_results_feed_from(details: DataFrame) -> DataFrame:
    feed = details.select(
        "match_id", "match_datetime", "league_name",
        labels.matchup_label(F.col("home_team_name"), F.col("away_team_name")).alias("matchup"),
        labels.score_label(F.col("home_score"), F.col("away_score")).alias("score"),
        "result")
    return global_rank(feed, [("match_datetime", False, False), ("match_id", False, False)], "feed_rank")


def match_results_feed(match_documents: DataFrame, run_ts=None) -> DataFrame:
    """All matches with kickoff, league, matchup and score labels and result; ranked newest first."""
    return match_results_feed_from(mart_match_details(match_documents, run_ts))


def player_rating_summary_from(performance: DataFrame) -> DataFrame:
    """Average ratings are summed in decimal arithmetic, so equal averages tie exactly.

    A floating-point mean depends on summation order (6.6 and 7.4 may average to
    6.999...), which would make ranks and bands depend on how rows were partitioned.
    A rating too large for a decimal can't be one, and counts as missing.
    Players without a rating are many and tie, so the distinct averages are ranked.
    """
    groups = performance.groupBy("team_name", "player_name").agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.avg(F.col("rating").try_cast("decimal(24,10)")).alias("_avg_exact"))
    groups = groups.select(
        "team_name", "player_name", "matches_played", F.col("_avg_exact").cast("double").alias("avg_rating"),
        labels.rating_band(F.col("_avg_exact")).alias("performance_category"), "_avg_exact")
    averages = groups.groupBy(F.col("_avg_exact").alias("_average")).agg(F.count(F.lit(1)).alias("_players"))
    ranks = global_rank(averages, [("_average", False, False)], "rating_rank", weight="_players")
    return (groups.join(ranks, F.col("_avg_exact").eqNullSafe(F.col("_average")))
            .drop("_avg_exact", "_average", "_players"))


def player_rating_summary(match_documents: DataFrame) -> DataFrame:
    """Per team and player name: entries listed, average rating and its band, ranked best first."""
    return player_rating_summary_from(mart_player_performance(match_documents))


DEFAULT_STAT_KEYS = ("BallPossesion", "expected_goals", "total_shots")


def stat_comparison_from(team_stats: DataFrame, stat_keys: Sequence[str] = DEFAULT_STAT_KEYS) -> DataFrame:
    chosen = team_stats.where(F.col("stat_key").isin(list(stat_keys))).select(
        "match_id", "match_date", "home_team", "away_team", "stat_key", "home_stat_value",
        "away_stat_value", "stat_advantage")
    return global_rank(chosen, [("match_date", False, False), ("match_id", False, False),
                                ("stat_key", True, True)], "sort_rank")


def stat_comparison(match_documents: DataFrame, stat_keys: Sequence[str] = DEFAULT_STAT_KEYS) -> DataFrame:
    """Team statistics for chosen keys, ranked newest match first."""
    return stat_comparison_from(mart_team_statistics(match_documents), stat_keys)


def player_history_sorted_from(performance: DataFrame) -> DataFrame:
    w = Window.partitionBy("player_id").orderBy(F.col("match_date").desc_nulls_last(),
                                               F.col("match_id").desc_nulls_last())
    return (performance.where(F.col("player_id").isNotNull())
            .select("player_id", "match_id", "match_date", "role", "rating",
                    F.rank().over(w).cast("bigint").alias("history_rank")))


def player_history_sorted(match_documents: DataFrame) -> DataFrame:
    """Each player's matches, newest first, as a per-player rank."""
    return player_history_sorted_from(mart_player_performance(match_documents))


__all__ = ["mart_match_details", "mart_player_performance", "mart_team_statistics",
           "match_results_feed", "player_rating_summary", "stat_comparison",
           "player_history_sorted"]
