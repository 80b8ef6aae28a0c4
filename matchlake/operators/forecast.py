"""Chances of home win, draw and away win for fixtures still to be played.

One model per match: both teams' form and rest before kickoff, learned from the
matches played before the run time. No later match enters the model or a feature, so
an earlier run time gives an honest backtest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OUTCOMES = ["home_win", "draw", "away_win"]
#: Matches that make up a team's form.
FORM = 5
#: Longer breaks tell no more than one of this many days.
_LONGEST_REST = 30
_INPUTS = ["home_form", "away_form", "home_rest", "away_rest", "home_known", "away_known"]


def _inputs(side: str, matches: Column, form: Column, rest: Column, usual: float) -> list[Column]:
    """Model inputs of one side; a team without earlier matches counts as an average one after a long break."""
    return [F.coalesce(form, F.lit(usual)).alias(f"{side}_form"),
            F.least(F.coalesce(rest, F.lit(_LONGEST_REST)), F.lit(_LONGEST_REST)).cast("double").alias(f"{side}_rest"),
            (matches > 0).cast("double").alias(f"{side}_known")]


def training_rows(known: DataFrame, usual: float) -> DataFrame:
    """Inputs and outcome of every match in ``known`` (two team rows each), from the teams' matches before it."""
    of_team = Window.partitionBy("team_id").orderBy("kickoff", "match_id")
    before = of_team.rowsBetween(-FORM, -1)
    rest = F.datediff("kickoff", F.lag("kickoff").over(of_team))
    seen = known.select("match_id", "is_home", "result", F.count("*").over(of_team.rowsBetween(Window.unboundedPreceding, -1)).alias("matches"),
                        F.avg("points").over(before).alias("form"), rest.alias("rest"))
    side = lambda home, name: F.first(F.when(F.col("is_home") == home, F.struct("matches", "form", "rest", "result")), ignorenulls=True).alias(name)
    both = seen.groupBy("match_id").agg(side(True, "home"), side(False, "away"))
    inputs = [c for name in ("home", "away") for c in _inputs(name, *(F.col(f"{name}.{part}") for part in ("matches", "form", "rest")), usual)]
    label = F.when(F.col("home.result") == "win", 0.0).when(F.col("home.result") == "draw", 1.0).otherwise(2.0)
    return both.select(*inputs, label.alias("label"))


def fit(rows: DataFrame, regularisation: float = 0.1) -> PipelineModel:
    """A multinomial regression, held close to the mean outcome by ``regularisation``."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=_INPUTS, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(family="multinomial", regParam=regularisation, maxIter=50)]).fit(rows)


def forecast(fixtures: DataFrame, results: DataFrame, run_ts: str, model_path: str) -> DataFrame:
    """One row per fixture not cancelled and due from ``run_ts`` on, with both teams' form and the three chances.

    ``fixtures`` are current fixtures, ``results`` the team rows of all matches. The
    model is stored at ``model_path``. Without any match to learn from, all outcomes are equally likely.
    """
    now = F.lit(run_ts).cast("timestamp")
    known = results.where(F.col("kickoff") < now)
    seen = known.agg(F.count("*").alias("rows"), F.avg("points").alias("points")).first()

    last = Window.partitionBy("team_id").orderBy(F.desc("kickoff"), F.desc("match_id"))
    teams = known.withColumn("place", F.row_number().over(last)).groupBy("team_id").agg(
        F.count_distinct("match_id").alias("matches"), F.avg(F.when(F.col("place") <= FORM, F.col("points"))).alias("form"),
        F.max("kickoff").alias("last_kickoff"))
    due = fixtures.where(~F.col("cancelled") & (F.col("kickoff") >= now)).select("fixture_id", "kickoff", "home_team_id", "away_team_id")
    for side in ("home", "away"):
        state = teams.select(F.col("team_id").cast("long").alias(f"{side}_team_id"), F.col("matches").alias(f"{side}_matches"),
                             F.col("form").alias(f"{side}_form_points"), F.col("last_kickoff").alias("last"))
        due = (due.join(state, f"{side}_team_id", "left").withColumn(f"{side}_matches", F.coalesce(f"{side}_matches", F.lit(0).cast("long")))
               .withColumn(f"{side}_rest_days", F.datediff("kickoff", "last")).drop("last"))

    if not seen["rows"]:
        chances = F.array(*[F.lit(1 / 3)] * 3)
        scored = due
    else:
        model = fit(training_rows(known, seen["points"]))
        model.write().overwrite().save(model_path)
        inputs = [c for side in ("home", "away")
                  for c in _inputs(side, *(F.col(f"{side}_{part}") for part in ("matches", "form_points", "rest_days")), seen["points"])]
        scored = model.transform(due.select("*", *inputs))
        chances = vector_to_array("probability")
    # outcomes never seen have no place in the vector
    scored = scored.withColumn("chances", chances).select("*", *[
        F.coalesce(F.get("chances", place), F.lit(0.0)).alias(f"p_{outcome}") for place, outcome in enumerate(OUTCOMES)])
    best = F.greatest(*[F.col(f"p_{outcome}") for outcome in OUTCOMES])
    predicted = F.coalesce(*[F.when(F.col(f"p_{outcome}") == best, outcome) for outcome in OUTCOMES])
    return scored.select("fixture_id", "kickoff", "home_team_id", "away_team_id", "home_matches", "away_matches", "home_form_points",
                         "away_form_points", "home_rest_days", "away_rest_days", *[f"p_{outcome}" for outcome in OUTCOMES],
                         predicted.alias("predicted"))
