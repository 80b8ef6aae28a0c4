"""Team-by-match results and the pre-match features built on them.

``team_match_results`` reshapes each finished match into two rows, one per
team. Every feature is a window over a team's rows in ``(kickoff, match_id)``
order; ``match_id`` breaks ties because a team can have two matches at one
kickoff. Frames end before the match's own rows, so its score never enters
its own features, even with one team on both sides. The opponent's form is read from the same match's other
row through a window over ``match_id`` (two rows), not a self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions import labels
from matchlake.operators.collections import fact_shots_from
from matchlake.operators.documents import current_parsed
from matchlake.operators.staging import MATCH_PARTS, match_columns, run_timestamp, season

RESULT_PARTS = MATCH_PARTS + ("general.parentLeagueSeason",)


def team_window() -> Window:
    return Window.partitionBy("team_id").orderBy("kickoff", "match_id")


def team_match_results_from(docs: DataFrame) -> DataFrame:
    doc = F.col("doc")
    m = match_columns(doc, run_timestamp(None))
    matches = docs.select(
        "match_id", m["match_time_utc"].alias("kickoff"), season(doc).alias("season"),
        m["league_id"].alias("league_id"), m["home_team_id"].alias("home_team_id"),
        m["away_team_id"].alias("away_team_id"), m["home_score"].alias("home_score"),
        m["away_score"].alias("away_score"), m["match_status"].alias("match_status"))
    eligible = matches.where(
        (F.col("match_status") == "finished") & F.col("home_score").isNotNull()
        & F.col("away_score").isNotNull() & F.col("home_team_id").isNotNull()
        & F.col("away_team_id").isNotNull() & F.col("kickoff").isNotNull())
    sides = eligible.select(
        "match_id", "kickoff", "season", "league_id",
        F.inline(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("opponent_id"),
                     F.lit(True).alias("is_home"), F.col("home_score").alias("goals_for"),
                     F.col("away_score").alias("goals_against")),
            F.struct(F.col("away_team_id").alias("team_id"), F.col("home_team_id").alias("opponent_id"),
                     F.lit(False).alias("is_home"), F.col("away_score").alias("goals_for"),
                     F.col("home_score").alias("goals_against")))))
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return sides.select(
        "team_id", "match_id", "opponent_id", "kickoff", "season", "league_id", "is_home",
        "goals_for", "goals_against", labels.team_result(gf, ga).alias("result"),
        labels.points(gf, ga).alias("points"))


def team_match_results(match_documents: DataFrame) -> DataFrame:
    """Two rows per finished, fully scored match: one per team, from its view."""
    return team_match_results_from(current_parsed(match_documents, *RESULT_PARTS))


def home_away_performance_from(results: DataFrame) -> DataFrame:
    agg = results.groupBy("team_id", "season", "is_home").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("result") == "win").alias("wins"),
        F.count_if(F.col("result") == "draw").alias("draws"),
        F.count_if(F.col("result") == "loss").alias("losses"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
        F.sum("points").cast("bigint").alias("points"))
    return agg.withColumn("points_per_match", F.col("points") / F.col("matches"))


def home_away_performance(match_documents: DataFrame) -> DataFrame:
    """Home and away records per team and season."""
    return home_away_performance_from(team_match_results(match_documents))


def _second_side() -> Column:
    """Whether this is the second row of a match that has the same team on both sides."""
    return F.coalesce(F.lag("match_id").over(team_window()) == F.col("match_id"), F.lit(False))


def _before(aggregate: Column, n: int | None = None) -> Column:
    """An aggregate over the team's last ``n`` rows (or all) before this match, whose own rows stay out."""
    def ending(end: int) -> Column:
        start = Window.unboundedPreceding if n is None else end + 1 - n
        return aggregate.over(team_window().rowsBetween(start, end))

    return F.when(_second_side(), ending(-2)).otherwise(ending(-1))


def _last(name: str) -> Column:
    """A value of the team's match before this one."""
    w = team_window()
    return F.when(_second_side(), F.lag(name, 2).over(w)).otherwise(F.lag(name).over(w))


def rolling_form_from(results: DataFrame, n: int = 5) -> DataFrame:
    return results.select(
        "team_id", "match_id",
        _before(F.count("goals_for"), n).cast("int").alias("form_matches"),
        _before(F.avg("goals_for"), n).alias("form_goals_for"),
        _before(F.avg("goals_against"), n).alias("form_goals_against"),
        _before(F.avg("points"), n).alias("form_points"))


def rolling_form(match_documents: DataFrame, n: int = 5) -> DataFrame:
    """Means over the team's previous ``n`` matches, this one excluded."""
    return rolling_form_from(team_match_results(match_documents), n)


def utc_day(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC date of a timestamp, whatever the session time zone."""
    return F.floor(F.unix_seconds(ts) / 86400)


def rest_days_from(results: DataFrame) -> DataFrame:
    return results.select(
        "team_id", "match_id", _last("match_id").alias("previous_match_id"),
        (utc_day(F.col("kickoff")) - utc_day(_last("kickoff"))).cast("int").alias("rest_days"))


def rest_days(match_documents: DataFrame) -> DataFrame:
    """Calendar days since the team's previous match; null for its first."""
    return rest_days_from(team_match_results(match_documents))


def _other_row(value: Column) -> Column:
    """The value on the other team's row of the same match (two rows per match)."""
    by_match = Window.partitionBy("match_id")
    return F.sum(value).over(by_match) - value


def opponent_strength_from(results: DataFrame) -> DataFrame:
    prior = results.select(
        "team_id", "match_id", "opponent_id",
        _before(F.count(F.lit(1))).alias("_n"),
        F.coalesce(_before(F.sum("points")), F.lit(0)).alias("_pts"))
    opp_n = _other_row(F.col("_n"))
    opp_pts = _other_row(F.col("_pts"))
    return prior.select(
        "team_id", "match_id", "opponent_id", opp_n.cast("int").alias("opp_matches"),
        F.when(opp_n > 0, opp_pts / opp_n).alias("opp_ppg"))


def opponent_strength(match_documents: DataFrame) -> DataFrame:
    """The opponent's points per game before this match; null without history."""
    return opponent_strength_from(team_match_results(match_documents))


def match_xg(shots: DataFrame) -> DataFrame:
    """Summed expected goals per match and shooting team."""
    return shots.groupBy("match_id", "team_id").agg(F.sum("expected_goals").alias("xg"))


def xg_features_from(results: DataFrame, shots: DataFrame, n: int = 5) -> DataFrame:
    return with_match_xg(results, shots).select(
        "team_id", "match_id", "xg_for", "xg_against",
        (F.col("goals_for") - F.col("xg_for")).alias("goal_diff_vs_xg"),
        _before(F.avg("xg_for"), n).alias("roll_xg_for"),
        _before(F.avg("xg_against"), n).alias("roll_xg_against"))


def xg_features(match_documents: DataFrame, n: int = 5) -> DataFrame:
    """Expected goals for and against per team and match, and their rolling means."""
    results = team_match_results(match_documents)
    shots = fact_shots_from(current_parsed(match_documents, "content.shotmap"))
    return xg_features_from(results, shots, n)


def with_match_xg(results: DataFrame, shots: DataFrame) -> DataFrame:
    """Team result rows with the summed expected goals for and against (0 when none)."""
    xg = match_xg(shots)
    xg_for = xg.select("match_id", "team_id", F.col("xg").alias("_xg_for"))
    xg_against = xg.select("match_id", F.col("team_id").alias("opponent_id"), F.col("xg").alias("_xg_against"))
    return (results.join(xg_for, ["match_id", "team_id"], "left")
            .join(xg_against, ["match_id", "opponent_id"], "left")
            .withColumn("xg_for", F.coalesce("_xg_for", F.lit(0.0)))
            .withColumn("xg_against", F.coalesce("_xg_against", F.lit(0.0)))
            .drop("_xg_for", "_xg_against"))


def match_features_from(results: DataFrame, shots: DataFrame, n: int = 5) -> DataFrame:
    """All pre-match features in one pass over each team's ordered rows.

    The rolling means, rest days and the team's own prior record share one
    window sort by team; the opponent's prior record is then read from the
    other row of the same match. Same-match goals and xG never enter a frame.
    """
    per_team = with_match_xg(results, shots).select(
        "team_id", "match_id", "kickoff", "season", "is_home", F.col("result").alias("label"),
        _before(F.avg("goals_for"), n).alias("form_goals_for"),
        _before(F.avg("goals_against"), n).alias("form_goals_against"),
        _before(F.avg("points"), n).alias("form_points"),
        (utc_day(F.col("kickoff")) - utc_day(_last("kickoff"))).cast("int").alias("rest_days"),
        _before(F.count(F.lit(1))).alias("_n"),
        F.coalesce(_before(F.sum("points")), F.lit(0)).alias("_pts"),
        _before(F.avg("xg_for"), n).alias("roll_xg_for"),
        _before(F.avg("xg_against"), n).alias("roll_xg_against"))
    opp_n, opp_pts = _other_row(F.col("_n")), _other_row(F.col("_pts"))
    return per_team.select(
        "team_id", "match_id", "kickoff", "season", "is_home", "form_goals_for", "form_goals_against",
        "form_points", "rest_days", F.when(opp_n > 0, opp_pts / opp_n).alias("opp_ppg"),
        "roll_xg_for", "roll_xg_against", "label")


def match_features(match_documents: DataFrame, n: int = 5) -> DataFrame:
    """One pre-match feature row per team and finished match, with its label."""
    results = team_match_results(match_documents)
    shots = fact_shots_from(current_parsed(match_documents, "content.shotmap"))
    return match_features_from(results, shots, n)


# ------------------------------------------------------------------ standings

def league_table_from(results: DataFrame) -> DataFrame:
    agg = results.groupBy("league_id", "season", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("result") == "win").alias("won"),
        F.count_if(F.col("result") == "draw").alias("drawn"),
        F.count_if(F.col("result") == "loss").alias("lost"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
        F.sum("points").cast("bigint").alias("points"))
    agg = agg.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
    w = Window.partitionBy("league_id", "season").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc())
    return agg.select("league_id", "season", "team_id", "played", "won", "drawn", "lost",
                      "goals_for", "goals_against", "goal_difference", "points",
                      F.rank().over(w).cast("int").alias("position"))


def league_table(match_documents: DataFrame) -> DataFrame:
    """Final standings per league and season with shared positions for full ties."""
    return league_table_from(team_match_results(match_documents))


def standings_by_matchday(match_documents: DataFrame) -> DataFrame:
    """Each team's cumulative points and goal difference after every match of a season."""
    results = team_match_results(match_documents)
    w = (Window.partitionBy("team_id", "league_id", "season").orderBy("kickoff", "match_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return results.select(
        "league_id", "season", "team_id", "match_id", "kickoff",
        F.count(F.lit(1)).over(w).cast("int").alias("matches_played"),
        F.sum("points").over(w).cast("int").alias("cum_points"),
        F.sum("goals_for").over(w).cast("int").alias("cum_goals_for"),
        F.sum(F.col("goals_for") - F.col("goals_against")).over(w).cast("int").alias("cum_goal_difference"))


def clean_sheets(match_documents: DataFrame) -> DataFrame:
    """Per team and season: matches, clean sheets and matches without scoring."""
    agg = team_match_results(match_documents).groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("goals_against") == 0).alias("clean_sheets"),
        F.count_if(F.col("goals_for") == 0).alias("failed_to_score"))
    return agg.withColumn("clean_sheet_rate", F.col("clean_sheets") / F.col("matches"))


def head_to_head_summary(match_documents: DataFrame) -> DataFrame:
    """All-time record of every pair of teams that met in finished matches."""
    home = team_match_results(match_documents).where(F.col("is_home"))
    a_is_home = F.col("team_id") <= F.col("opponent_id")
    pairs = home.select(
        F.least("team_id", "opponent_id").alias("team_a"),
        F.greatest("team_id", "opponent_id").alias("team_b"), "kickoff",
        F.when(a_is_home, F.col("goals_for")).otherwise(F.col("goals_against")).alias("a_goals"),
        F.when(a_is_home, F.col("goals_against")).otherwise(F.col("goals_for")).alias("b_goals"))
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("a_goals") > F.col("b_goals")).alias("a_wins"),
        F.count_if(F.col("a_goals") < F.col("b_goals")).alias("b_wins"),
        F.count_if(F.col("a_goals") == F.col("b_goals")).alias("draws"),
        F.sum("a_goals").cast("bigint").alias("a_goals"),
        F.sum("b_goals").cast("bigint").alias("b_goals"),
        F.max("kickoff").alias("last_meeting"))
