"""Predicting the coming gameweek, and past ones from what was known at their deadlines."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pitchlake import jobs
from pitchlake.ml import backtest, points
from pitchlake.plans.modelset import ModelSet
from pitchlake.schemas import RAW_ELEMENT_SUMMARY
from pitchlake.sources import Sources
from season_tables import data_dir


def _with(sources: Sources, **tables) -> Sources:
    return Sources(**{name: tables.get(name, df) for name, df in sources.items()})


def _rows_for(sources: Sources):
    ms = ModelSet(sources)
    return points.next_gameweek_rows(ms["fct_ml_player_features"], sources.players, ms["stg_fixtures"], ms["stg_gameweeks"])


def test_next_gameweek(spark, scratch_dir):
    source = data_dir("sf0.001")
    sources = jobs.read_sources(spark, source)
    got = jobs.predict_next_gameweek(spark, source).collect()
    last = max(g.gameweek_id for g in sources.gameweeks.collect() if g.finished)
    playing = {t for f in sources.fixtures.where(F.col("gameweek_id") == last + 1).collect() for t in (f.team_h, f.team_a)}
    newest = {}
    for r in jobs.fct_ml_player_features(spark, source).where(F.col("gameweek_id") <= last).collect():
        newest[r.player_id] = max(newest.get(r.player_id, 0), r.gameweek_id)
    eligible = {p.player_id for p in sources.players.collect() if p.team_id in playing}
    assert {r.player_id: r.features_gameweek_id for r in got} == {p: g for p, g in newest.items() if p in eligible}
    assert len(got) == len({r.player_id for r in got}) > 0
    assert all(r.gameweek_id == last + 1 and r.predicted_points is not None for r in got)


def test_kept_model_gives_the_same_rows_again(spark, scratch_dir):
    source, kept = data_dir("sf0.001"), f"{scratch_dir}/model"
    training = jobs.training_set(spark, source)
    points.predict_points(training, kept)
    once, again = (sorted(map(tuple, jobs.predict_next_gameweek(spark, source, kept).collect())) for _ in range(2))
    assert once == again
    rows = _rows_for(jobs.read_sources(spark, source))
    twin = rows.limit(1).withColumn("player_id", F.lit(-1).cast("long")).unionByName(rows.limit(1))
    assert len({r.predicted_points for r in points.predict_next_gameweek(twin, kept).collect()}) == 1


def test_no_finished_gameweek_or_no_fixtures_gives_no_rows(spark):
    sources = jobs.read_sources(spark, data_dir("sf0.001"))
    unplayed = sources.gameweeks.withColumn("finished", F.lit(False))
    assert _rows_for(_with(sources, gameweeks=unplayed)).isEmpty()
    assert _rows_for(_with(sources, fixtures=sources.fixtures.where("finished"))).where("gameweek_id > 30").isEmpty()


def _one_gameweek(sources: Sources, target: int) -> dict:
    """Predictions of one gameweek by building, fitting and scoring from what its deadline saw."""
    deadline = sources.gameweeks.where(F.col("gameweek_id") == target).first().deadline_time
    then = _with(sources, gameweeks=sources.gameweeks.withColumn("finished", F.col("gameweek_id") < target),
                 raw_element_summary=sources.raw_element_summary.where(F.col("ingestion_timestamp") <= F.lit(deadline)))
    ms = ModelSet(then)
    training = points.training_set(ms["fct_ml_player_features"], ms["fct_players_gameweek"], ms["stg_gameweeks"], cutoff=99).checkpoint()
    labels = [r.label for r in training.where("label is not null").collect()]
    if not labels:
        return {}
    scored = points.fit_points_model(training).transform(points._numeric(_rows_for(then)))
    return {r.player_id: (pytest.approx(r.predicted_points, abs=1e-6), pytest.approx(sum(labels) / len(labels)), len(labels))
            for r in scored.collect()}


@pytest.mark.parametrize("folder, targets", [("sf0.001", [1, 4, 17, 29]), ("odd", [5, 25])])
def test_backtest_equals_one_model_at_a_time(spark, folder, targets):
    sources = jobs.read_sources(spark, data_dir(folder))
    rows = backtest.prediction_backtest(sources).where(F.col("gameweek_id").isin(targets)).collect()
    actual = {(r.player_id, r.gameweek_id): r.total_points for r in ModelSet(sources)["stg_player_history"].collect()}
    for target in targets:
        got = {r.player_id: (r.predicted_points, r.baseline_points, r.training_rows) for r in rows if r.gameweek_id == target}
        assert got == _one_gameweek(sources, target)
    assert all(r.actual_points == actual.get((r.player_id, r.gameweek_id)) for r in rows)


def test_later_payloads_change_no_earlier_prediction(spark):
    sources = jobs.read_sources(spark, data_dir("sf0.001"))
    deadline = sources.gameweeks.where("gameweek_id = 20").first().deadline_time
    early = sources.with_payloads(sources.raw_element_summary.where(F.col("ingestion_timestamp") < F.lit(deadline + timedelta(seconds=1))))
    columns = ["player_id", "gameweek_id", "predicted_points", "baseline_points", "training_rows"]
    all_rows, known = (sorted(map(tuple, backtest.prediction_backtest(s).where("gameweek_id <= 20").select(*columns).collect()))
                       for s in (sources, early))
    assert all_rows == [tuple(pytest.approx(v) for v in r) for r in known]


def test_payloads_without_a_fetch_time_give_the_newest_points(spark):
    first, second = datetime(2024, 8, 18), datetime(2024, 8, 20)
    versions = spark.createDataFrame(
        [(1, 1, 5, first, second), (1, 1, 6, second, None), (2, 1, 3, first, None), (3, 1, 4, first, None)],
        "player_id long, gameweek_id long, total_points long, valid_from timestamp_ntz, valid_to timestamp_ntz")
    # Made-up payload: one player's points are given, the other's are missing.
    body = json.dumps({"history": [{"element": 2, "round": 1, "total_points": 8}, {"element": 3, "round": 1}]})
    raw = spark.createDataFrame([(2, None, body, "u", "element-summary"), (1, second, "not read again", "u", "element-summary")],
                                RAW_ELEMENT_SUMMARY)
    got = backtest.points_by_now(versions, Sources(raw_element_summary=raw)).collect()
    assert {r.player_id: r.actual_points for r in got} == {1: 6, 2: 8, 3: None}


def test_backtest_beats_its_baseline(spark):
    rows = backtest.prediction_backtest(jobs.read_sources(spark, data_dir("sf0.01"))).where("training_rows >= 1000 and actual_points is not null")
    error = rows.agg(F.sum(F.pow(F.col("predicted_points") - F.col("actual_points"), 2)).alias("model"),
                     F.sum(F.pow(F.col("baseline_points") - F.col("actual_points"), 2)).alias("mean")).first()
    assert error.model <= error["mean"]
