"""Team strength: Elo ratings and fitted attack and defence strengths.

Elo is a sequential recurrence: a match's update needs both teams' ratings
after all their earlier matches. Teams that never meet, not even by way of
others, don't depend on each other. So matches are grouped by connected teams,
and each group is folded in order of ``(kickoff, match_id)`` by one task, over
five numbers a match. Where most teams are connected, most matches are in one
group, and more machines don't shorten its fold.

The attack/defence fit is a Poisson model per season,
``goals ~ mu * attack[team] * defence[opponent] * home^is_home``, fitted by
iterative proportional scaling: each round is a join of the team rows with the
current strengths (one row per team and season) and a grouped sum, and the
strengths are checkpointed each round to cut the lineage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.components import components
from matchlake.operators.features import team_match_results

ELO_SCHEMA = T.StructType([
    T.StructField("team_id", T.IntegerType()), T.StructField("rating", T.DoubleType()),
    T.StructField("matches", T.LongType()), T.StructField("peak_rating", T.DoubleType()),
])


def elo_ratings_from(results: DataFrame, k: float = 20.0, start: float = 1500.0) -> DataFrame:
    """Elo after every eligible match, processed in (kickoff, match_id) order."""
    matches = results.where(F.col("is_home")).select(
        F.unix_micros("kickoff").alias("kickoff"), "match_id", F.col("team_id").alias("home"), F.col("opponent_id").alias("away"),
        (F.when(F.col("result") == "win", 1.0).when(F.col("result") == "draw", 0.5)
         .otherwise(0.0)).alias("home_score"))
    connected = components(matches.select(F.col("home").alias("a"), F.col("away").alias("b")).distinct())
    grouped = matches.join(connected, F.col("home") == F.col("node"), "left").select(
        *matches.columns, F.coalesce("label", "home").alias("group"))

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["kickoff", "match_id"], na_position="first")
        rating: dict[int, float] = {}
        peak: dict[int, float] = {}
        count: dict[int, int] = {}
        for home, away, sh in zip(pdf["home"].to_numpy(), pdf["away"].to_numpy(), pdf["home_score"].to_numpy()):
            home, away = int(home), int(away)
            rh, ra = rating.get(home, start), rating.get(away, start)
            expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
            delta = k * (float(sh) - expected)
            rating[home], rating[away] = rh + delta, ra - delta
            for team in (home, away):
                count[team] = count.get(team, 0) + 1
                peak[team] = max(peak.get(team, -np.inf), rating[team])
        teams = list(rating)
        return pd.DataFrame({"team_id": np.array(teams, dtype=np.int32),
                             "rating": [rating[t] for t in teams],
                             "matches": np.array([count[t] for t in teams], dtype=np.int64),
                             "peak_rating": [peak[t] for t in teams]})

    return grouped.groupBy("group").applyInPandas(fold, ELO_SCHEMA)


def elo_ratings(match_documents: DataFrame, k: float = 20.0, start: float = 1500.0) -> DataFrame:
    """Elo rating per team after its last match, its match count and peak rating."""
    return elo_ratings_from(team_match_results(match_documents), k, start)


def _cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint to the checkpoint folder without computing ``df`` twice.

    A reliable checkpoint writes what it has just computed only if the input
    is cached; the cache is released once the checkpoint exists.
    """
    cached = df.persist()
    out = cached.checkpoint()
    cached.unpersist()
    return out


def team_strength_fit_from(results: DataFrame, rounds: int = 10) -> DataFrame:
    """Attack and defence multipliers per team and season (mean 1 within a season).

    ``attack`` above 1 scores more than an average team against the same
    opponents; ``defence`` above 1 concedes more. ``home_advantage`` is the
    season's home scoring multiplier and ``expected_goals_per_match`` the
    model's goals for the team against an average opponent on neutral ground.
    """
    rows = results.select("team_id", "opponent_id", "season", "is_home", "goals_for", "goals_against")
    season_key = F.coalesce(F.col("season"), F.lit("\u0000"))
    rows = _cut_lineage(rows.withColumn("_season", season_key))
    mu = rows.groupBy("_season").agg(F.avg("goals_for").alias("mu"))
    teams = rows.groupBy("team_id", "_season").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("goals_for").alias("gf"), F.sum("goals_against").alias("ga"))
    strength = teams.select("team_id", "_season", F.lit(1.0).alias("attack"), F.lit(1.0).alias("defence"))
    home = mu.select("_season", F.lit(1.0).alias("home_adv"))
    teams = _cut_lineage(teams)
    base = _cut_lineage(rows.join(mu, "_season"))
    for _ in range(rounds):
        opp = strength.select(F.col("team_id").alias("opponent_id"), "_season",
                              F.col("attack").alias("opp_attack"), F.col("defence").alias("opp_defence"))
        joined = base.join(strength, ["team_id", "_season"]).join(opp, ["opponent_id", "_season"]) \
            .join(home, "_season")
        h_for = F.when(F.col("is_home"), F.col("home_adv")).otherwise(F.lit(1.0))
        h_against = F.when(F.col("is_home"), F.lit(1.0)).otherwise(F.col("home_adv"))
        sums = joined.groupBy("team_id", "_season").agg(
            F.sum(F.col("mu") * F.col("opp_defence") * h_for).alias("_exp_for"),
            F.sum(F.col("mu") * F.col("opp_attack") * h_against).alias("_exp_against"))
        raw = teams.join(sums, ["team_id", "_season"]).select(
            "team_id", "_season",
            F.when(F.col("_exp_for") > 0, F.col("gf") / F.col("_exp_for")).otherwise(F.lit(1.0)).alias("attack"),
            F.when(F.col("_exp_against") > 0, F.col("ga") / F.col("_exp_against")).otherwise(F.lit(1.0))
            .alias("defence"))
        means = raw.groupBy("_season").agg(F.avg("attack").alias("_ma"), F.avg("defence").alias("_md"))
        strength = raw.join(means, "_season").select(
            "team_id", "_season",
            F.when(F.col("_ma") > 0, F.col("attack") / F.col("_ma")).otherwise(F.lit(1.0)).alias("attack"),
            F.when(F.col("_md") > 0, F.col("defence") / F.col("_md")).otherwise(F.lit(1.0)).alias("defence"),
        )
        strength = _cut_lineage(strength)
        fitted = base.where(F.col("is_home")).join(strength, ["team_id", "_season"]).join(
            strength.select(F.col("team_id").alias("opponent_id"), "_season",
                            F.col("defence").alias("opp_defence")), ["opponent_id", "_season"])
        home = fitted.groupBy("_season").agg(
            F.try_divide(F.sum("goals_for"), F.sum(F.col("mu") * F.col("attack") * F.col("opp_defence")))
            .alias("home_adv"))
        home = _cut_lineage(home.select("_season", F.coalesce(F.col("home_adv"), F.lit(1.0)).alias("home_adv")))
    out = teams.join(strength, ["team_id", "_season"]).join(home, "_season").join(mu, "_season")
    return out.select(
        "team_id", F.when(F.col("_season") == "\u0000", F.lit(None).cast("string"))
        .otherwise(F.col("_season")).alias("season"),
        "matches", F.col("gf").cast("bigint").alias("goals_for"), F.col("ga").cast("bigint").alias("goals_against"),
        "attack", "defence", F.col("home_adv").alias("home_advantage"),
        (F.col("mu") * F.col("attack")).alias("expected_goals_per_match"))


def team_strength_fit(match_documents: DataFrame, rounds: int = 10) -> DataFrame:
    """Fitted attack and defence strength per team and season."""
    return team_strength_fit_from(team_match_results(match_documents), rounds)
