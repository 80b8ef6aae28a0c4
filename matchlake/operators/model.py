"""Win/draw/loss model on the pre-match features, and its validation.

Training uses only seasons before a cutoff (text order) and predicts every
row from the cutoff on, so no test-season row reaches the imputer, the
scaler or the classifier. Missing features are imputed with training means;
no row is dropped. The model is MLlib multinomial logistic regression, which
trains distributed over the feature rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["is_home_num", "form_goals_for", "form_goals_against", "form_points", "rest_days_num",
            "opp_ppg", "roll_xg_for", "roll_xg_against"]
LABELS = ["win", "draw", "loss"]


def _prepared(features: DataFrame) -> DataFrame:
    return features.select(
        "*", F.col("is_home").cast("double").alias("is_home_num"),
        F.col("rest_days").cast("double").alias("rest_days_num"),
        (F.when(F.col("label") == "win", 0.0).when(F.col("label") == "draw", 1.0)
         .when(F.col("label") == "loss", 2.0)).alias("label_index"))


REG_GRID = (0.01, 0.1, 1.0, 10.0, 100.0)


def _pipeline(reg_param: float) -> Pipeline:
    imputed = [f"{c}_imp" for c in FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label_index", family="multinomial",
                           regParam=reg_param, elasticNetParam=0.0, maxIter=50),
    ])
    return pipeline


def _mean_log_loss(model: PipelineModel, rows: DataFrame) -> float:
    scored = model.transform(rows).withColumn("_p", vector_to_array("probability"))
    p_actual = F.col("_p")[F.col("label_index").cast("int")]
    value = scored.agg(F.avg(-F.log(F.greatest(p_actual, F.lit(1e-15))))).first()[0]
    return float("inf") if value is None else value


def fit_outcome_model(features: DataFrame, cutoff: str = "2024/2025",
                      reg_grid: tuple[float, ...] = REG_GRID, default_reg: float = 1.0) -> PipelineModel:
    """Fit imputer, scaler and multinomial logistic regression on seasons before ``cutoff``.

    The regularisation strength is chosen by log loss on the latest training
    season with the model fitted on the seasons before it (a time-ordered
    split, so later seasons never inform earlier ones); the chosen setting is
    then refitted on all training seasons. Strong settings shrink towards the
    training label frequencies, so a noisy feed falls back to that prior.
    With a single training season there is nothing to choose by, and
    ``default_reg`` is used.
    """
    train = (_prepared(features).where((F.col("season") < cutoff) & F.col("label_index").isNotNull())
             .persist(StorageLevel.MEMORY_AND_DISK))
    seasons = [r["season"] for r in train.select("season").distinct().orderBy("season").collect()]
    best = default_reg
    if len(seasons) >= 2:
        fit_part = train.where(F.col("season") < seasons[-1])
        check_part = train.where(F.col("season") == seasons[-1])
        # Independent fits run as concurrent Spark jobs, as MLlib's tuning classes do.
        from concurrent.futures import ThreadPoolExecutor
        with ThreadPoolExecutor(max_workers=len(reg_grid)) as pool:
            scores = pool.map(lambda reg: _mean_log_loss(_pipeline(reg).fit(fit_part), check_part), reg_grid)
            losses = dict(zip(reg_grid, scores))
        best = min(losses, key=lambda reg: (losses[reg], -reg))
    model = _pipeline(best).fit(train)
    train.unpersist()
    return model


def predict_with(model: PipelineModel, features: DataFrame, cutoff: str = "2024/2025") -> DataFrame:
    """Probabilities for every row of seasons from ``cutoff`` on."""
    test = _prepared(features).where(F.col("season") >= cutoff)
    scored = model.transform(test).withColumn("_p", vector_to_array("probability"))
    probs = [F.col("_p")[i].alias(f"p_{name}") for i, name in enumerate(LABELS)]
    out = scored.select("team_id", "match_id", *probs)
    best = (F.when((F.col("p_win") >= F.col("p_draw")) & (F.col("p_win") >= F.col("p_loss")), "win")
            .when(F.col("p_draw") >= F.col("p_loss"), "draw").otherwise("loss"))
    return out.withColumn("predicted", best)


def predict_outcome_from(features: DataFrame, cutoff: str = "2024/2025",
                         model_path: str | None = None) -> DataFrame:
    """Fit on earlier seasons, predict the test seasons; optionally store the model."""
    model = fit_outcome_model(features, cutoff)
    if model_path:
        model.write().overwrite().save(model_path)
    return predict_with(model, features, cutoff)


def validate_predictions(predictions: DataFrame, features: DataFrame) -> DataFrame:
    """Confusion counts, accuracy and mean log loss per actual label."""
    labelled = predictions.join(features.select("team_id", "match_id", F.col("label").alias("actual")),
                                ["team_id", "match_id"], "inner").where(F.col("actual").isNotNull())
    p_actual = (F.when(F.col("actual") == "win", F.col("p_win"))
                .when(F.col("actual") == "draw", F.col("p_draw")).otherwise(F.col("p_loss")))
    loss = -F.log(F.greatest(p_actual, F.lit(1e-15)))
    agg = labelled.groupBy("actual").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("predicted") == "win").alias("as_win"),
        F.count_if(F.col("predicted") == "draw").alias("as_draw"),
        F.count_if(F.col("predicted") == "loss").alias("as_loss"),
        F.count_if(F.col("predicted") == F.col("actual")).alias("_right"),
        F.avg(loss).alias("mean_log_loss"))
    return agg.select("actual", "n", "as_win", "as_draw", "as_loss",
                      (F.col("_right") / F.col("n")).alias("accuracy"), "mean_log_loss")
