"""Training set, model and shortlist behave as documented."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from season_tables import data_dir
from pitchlake import jobs
from pitchlake.ml import points


def test_labels_are_next_gameweeks_points(spark):
    columns = ", ".join(f"{c} double" for c in points.FEATURES)
    values = [1.0] * len(points.FEATURES)
    features = spark.createDataFrame([(1, 5, *values), (1, 5, *values), (1, 6, *values), (1, 7, *values), (2, 5, *values)],
                                     f"player_id long, gameweek_id long, {columns}")
    facts = spark.createDataFrame([(1, 5, 2), (1, 6, 9), (1, 7, 4), (1, 8, 1), (2, 7, 3)],
                                  "player_id long, gameweek_id long, total_points long")
    calendar = spark.createDataFrame([(g, g < 8) for g in range(1, 10)], "gameweek_id long, is_finished boolean")
    rows = points.training_set(features, facts, calendar, cutoff=6).select("player_id", "gameweek_id", "label", "split")
    # The copy of gameweek 5 counts once; gameweek 8 is not finished; player 2 has no row in gameweek 6.
    assert sorted(map(tuple, rows.collect())) == [(1, 5, 9, "train"), (1, 6, 4, "test")]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def trained(spark, request):
    _, training = jobs._training(spark, data_dir(request.param))
    return training


def test_model_beats_mean_baseline(spark, trained):
    report = points.prediction_error_report(points.predict_points(trained), trained).collect()[0]
    test_rows = trained.where(F.col("split") == "test").count()
    assert report.rows == test_rows
    assert report.rmse <= report.baseline_rmse


def test_predictions_repeat_and_cover_test_split(spark, trained):
    first = {(r.player_id, r.gameweek_id): r.predicted_points for r in points.predict_points(trained).collect()}
    second = {(r.player_id, r.gameweek_id): r.predicted_points for r in points.predict_points(trained).collect()}
    keys = {(r.player_id, r.gameweek_id) for r in trained.where(F.col("split") == "test").collect()}
    assert set(first) == keys
    assert all(abs(first[k] - second[k]) < 1e-9 for k in keys)


def test_imputer_uses_train_statistics_only(spark, trained):
    model = points.fit_points_model(trained)
    surrogates = model.stages[0].surrogateDF.collect()[0].asDict()
    train = trained.where((F.col("split") == "train") & F.col("label").isNotNull())
    for col in points.FEATURES:
        expected = train.agg(F.avg(F.col(col).cast("double"))).collect()[0][0]
        assert surrogates[col] == pytest.approx(expected)


def test_squad_candidates_rank_order(spark, trained, tmp_path):
    preds = points.predict_points(trained)
    players = jobs.read_sources(spark, data_dir("sf0.01")).players
    rows = points.squad_candidates(preds, trained, players, k=3).collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault((r.gameweek_id, r.position_id), []).append(r)
    for members in groups.values():
        members.sort(key=lambda r: r.rank)
        assert [r.rank for r in members] == list(range(1, len(members) + 1))
        keys = [(-r.predicted_points, r.value, r.player_id) for r in members]
        assert keys == sorted(keys)
