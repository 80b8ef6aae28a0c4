"""Labels the marts and feeds derive from scores, ratings and statistics.

The null rules differ on purpose: the match mart leaves an unknown result
null, the team statistics mart calls it a draw, and the player mart calls it a
loss. They are separate functions so no caller tidies them into one rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_status(status: Column) -> Column:
    """First true flag among finished, started, cancelled; else ``scheduled``."""
    return (F.when(status["finished"], "finished")
            .when(status["started"], "started")
            .when(status["cancelled"], "cancelled")
            .otherwise("scheduled"))


def match_result(home: Column, away: Column) -> Column:
    """``home_win`` / ``away_win`` / ``draw``; null when either score is null."""
    return (F.when(home > away, "home_win")
            .when(home < away, "away_win")
            .when(home == away, "draw"))


def match_result_or_draw(home: Column, away: Column) -> Column:
    """As :func:`match_result`, but an unknown score counts as ``draw``."""
    return F.coalesce(match_result(home, away), F.lit("draw"))


def side_result(side: Column, home: Column, away: Column) -> Column:
    """Result for one side (``home``/``away``): win, draw, else loss (null scores too)."""
    own = F.when(side == "home", home).otherwise(away)
    other = F.when(side == "home", away).otherwise(home)
    return (F.when(own > other, "win")
            .when(own == other, "draw")
            .otherwise("loss"))


def rating_band(rating: Column) -> Column:
    """excellent from 7.5, good from 6.5, average from 5.5, else poor (null too)."""
    return (F.when(rating >= 7.5, "excellent")
            .when(rating >= 6.5, "good")
            .when(rating >= 5.5, "average")
            .otherwise("poor"))


def stat_advantage(home: Column, away: Column) -> Column:
    """The larger numeric value wins; a null on either side is ``tied``."""
    return (F.when(home.isNotNull() & away.isNotNull() & (home > away), "home_advantage")
            .when(home.isNotNull() & away.isNotNull() & (home < away), "away_advantage")
            .otherwise("tied"))


def matchup_label(home_name: Column, away_name: Column) -> Column:
    """``Home vs Away``; null when either name is null (``concat`` semantics)."""
    return F.concat(home_name, F.lit(" vs "), away_name)


def score_label(home: Column, away: Column) -> Column:
    """``2-1``; null when either score is null."""
    return F.concat(home.cast("string"), F.lit("-"), away.cast("string"))


def points(goals_for: Column, goals_against: Column) -> Column:
    return (F.when(goals_for > goals_against, 3)
            .when(goals_for == goals_against, 1)
            .otherwise(0))


def team_result(goals_for: Column, goals_against: Column) -> Column:
    return (F.when(goals_for > goals_against, "win")
            .when(goals_for == goals_against, "draw")
            .otherwise("loss"))


def season_folder(season: Column) -> Column:
    """``2024/2025`` becomes ``2024_2025``, the landing folder of a season."""
    return F.replace(season, F.lit("/"), F.lit("_"))


def landing_key(team_folder: Column, season: Column, match_id: Column) -> Column:
    """``raw/json/{team}/{season_folder}/{match_id}.json``."""
    return F.concat(F.lit("raw/json/"), team_folder, F.lit("/"), season_folder(season),
                    F.lit("/"), match_id.cast("string"), F.lit(".json"))
