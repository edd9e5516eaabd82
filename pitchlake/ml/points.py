"""Next-gameweek points: labelled training set, model, error report, shortlists.

Fitting uses ``pyspark.ml``: the imputer and the linear model are fitted on
the training split only (the normal-equation solver aggregates the
sufficient statistics over all partitions in one pass), and scoring is a
row-local projection.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.operators import latest_per_key

FEATURES = [
    "was_home", "value", "opponent_defence_strength", "team_attack_strength",
    "three_week_players_roll_avg_points", "five_week_players_roll_avg_points", "total_games_played",
    "team_position_difference",
]
REG_PARAM = 0.1
TRAINING_COLUMNS = ["player_id", "gameweek_id", *FEATURES, "label", "label_gameweek_id", "split"]


def training_set(fct_ml_player_features: DataFrame, fct_players_gameweek: DataFrame, stg_gameweeks: DataFrame,
                 cutoff: int = 24) -> DataFrame:
    """Feature rows labelled with the same player's points in the next gameweek.

    Copies of a row from double gameweeks collapse to one. A row is kept
    only when the next gameweek is finished and the player has a row in it.
    Rows whose label gameweek is at most ``cutoff`` are 'train', later ones
    'test', so the test split lies strictly after the training data in time.
    """
    rows = fct_ml_player_features.select("player_id", "gameweek_id", *FEATURES).distinct()
    finished = stg_gameweeks.where(F.col("is_finished")).select(F.col("gameweek_id").alias("label_gameweek_id"))
    labels = fct_players_gameweek.select("player_id", F.col("gameweek_id").alias("label_gameweek_id"),
                                         F.col("total_points").alias("label")) \
        .join(finished, "label_gameweek_id", "left_semi")
    labelled = rows.withColumn("label_gameweek_id", F.col("gameweek_id") + 1) \
        .join(labels, ["player_id", "label_gameweek_id"], "inner")
    return labelled.withColumn("split", F.when(F.col("label_gameweek_id") <= cutoff, "train").otherwise("test")) \
        .select(*TRAINING_COLUMNS)


def _numeric(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in FEATURES})


def fit_points_model(training: DataFrame, reg_param: float = REG_PARAM) -> PipelineModel:
    """Mean-impute the features and fit a ridge regression, on the 'train' split only.

    Rows without a label carry nothing to learn from and are left out of the fit.
    """
    labelled = training.where((F.col("split") == "train") & F.col("label").isNotNull())
    train = _numeric(labelled).withColumn("label", F.col("label").cast("double"))
    imputed = [f"{c}_filled" for c in FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", predictionCol="predicted_points",
                         regParam=reg_param, elasticNetParam=0.0, solver="normal", standardization=True),
    ])
    return pipeline.fit(train)


def score_points(model: PipelineModel, training: DataFrame) -> DataFrame:
    """Predictions for the 'test' split."""
    test = _numeric(training.where(F.col("split") == "test"))
    return model.transform(test).select("player_id", "gameweek_id", "label", "predicted_points")


def next_gameweek_rows(fct_ml_player_features: DataFrame, players: DataFrame, stg_fixtures: DataFrame,
                       stg_gameweeks: DataFrame) -> DataFrame:
    """What is known about every player whose team plays in the coming gameweek.

    The coming gameweek follows the last finished one. Each player comes with the
    features of their newest row up to then; players without one are left out.
    Without a finished gameweek, or without fixtures in the coming one, there are
    no rows.
    """
    last = stg_gameweeks.where("is_finished").agg(F.max("gameweek_id")).scalar()
    playing = stg_fixtures.where(F.col("gameweek_id") == last + 1) \
        .select(F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")).distinct()
    known = fct_ml_player_features.where(F.col("gameweek_id") <= last).select("player_id", "gameweek_id", *FEATURES)
    newest = latest_per_key(known, ["player_id"], [("gameweek_id", False)])
    return players.select("player_id", "team_id").join(playing, "team_id", "left_semi").join(newest, "player_id").select(
        "player_id", (last + 1).alias("gameweek_id"), F.col("gameweek_id").alias("features_gameweek_id"), *FEATURES)


def predict_next_gameweek(rows: DataFrame, model_location: str) -> DataFrame:
    """Score the rows of :func:`next_gameweek_rows` with the model kept at ``model_location``."""
    return PipelineModel.load(model_location).transform(_numeric(rows)).select(
        "player_id", "gameweek_id", "features_gameweek_id", "predicted_points")


def predict_points(training: DataFrame, model_location: str | None = None) -> DataFrame:
    """Fit on the train split, keep the model (when a location is given) and score the test split."""
    model = fit_points_model(training)
    if model_location:
        model.write().overwrite().save(model_location)
    return score_points(model, training)


def prediction_error_report(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """RMSE and MAE of the predictions beside the RMSE of always predicting the mean train label."""
    mean_label = training.where(F.col("split") == "train").agg(F.avg("label")).scalar()
    err = F.col("predicted_points") - F.col("label")
    base = mean_label - F.col("label")
    return predictions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
    )


def squad_candidates(predictions: DataFrame, training: DataFrame, players: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` predicted players per gameweek and position (then cheaper, then lower id).

    A ranking only: no budget or club limit is applied. Spark keeps the top
    ``k`` per gameweek and position inside each task before the shuffle.
    """
    values = training.where(F.col("split") == "test").select("player_id", "gameweek_id", "value")
    rows = predictions.join(values, ["player_id", "gameweek_id"], "left") \
        .join(players.select("player_id", "position_id"), "player_id", "left")
    w = Window.partitionBy("gameweek_id", "position_id").orderBy(
        F.col("predicted_points").desc_nulls_last(), F.col("value").asc_nulls_last(), F.col("player_id").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("gameweek_id", "position_id", F.col("rank").cast("bigint"), "player_id",
                         "predicted_points", "value")
