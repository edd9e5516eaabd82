"""Plan shape of the models, and the no-leakage property of rolling form."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pitchlake.operators import flatten_json_array
from pitchlake.plans import staging
from pitchlake.plans.modelset import MODEL_ORDER, ModelSet
from pitchlake.schemas import RAW_ELEMENT_SUMMARY
from test_golden_season import PLAYERS, START, _element, season

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MODEL_ORDER)
def test_models_run_without_python(spark, name):
    plan = _plan(ModelSet(season(spark))[name])
    assert not any(node in plan for node in PYTHON_NODES)


def test_payloads_of_one_large_file_are_spread_before_they_are_parsed(spark):
    plan = _plan(ModelSet(season(spark))["stg_player_history"])
    assert "REBALANCE_PARTITIONS_BY_COL" in plan[plan.index("Generate explode"):]


def test_whole_numbers_are_read_without_text(spark):
    # Made-up minutes, written in every way that a payload may hold them.
    written = {"90": 90, '"90"': 90, "90.0": 90, "9e1": 90, "null": None, "9007199254740993": 9007199254740993}
    bodies = [(i, None, f'{{"history": [{{"element": {i}, "round": 1, "minutes": {text}}}]}}', "u", "e") for i, text in enumerate(written)]
    raw = spark.createDataFrame(bodies, RAW_ELEMENT_SUMMARY)
    elements = flatten_json_array(raw, "data", keep=["id"], columns=["player_id", "gameweek_id", "minutes_played"])
    assert elements.schema["element"].dataType["minutes"].dataType == LongType()
    assert [row.element.minutes for row in elements.orderBy("id").collect()] == list(written.values())
    assert [row.minutes_played for row in staging.history_elements(raw).orderBy("payload_id").collect()] == list(written.values())
    bad = spark.createDataFrame([(1, None, '{"history": [{"element": 1, "minutes": 90.5}]}', "u", "e")], RAW_ELEMENT_SUMMARY)
    with pytest.raises(Exception, match="90.5"):
        staging.history_elements(bad).collect()


def test_payloads_of_a_frequent_player_are_split(spark):
    # Made-up payloads: one player was fetched 8000 times, all in one partition.
    raw = spark.range(8000, numPartitions=1).selectExpr(
        "1L as id", "timestamp_ntz'2024-08-17' + make_dt_interval(0, 0, 0, id) as ingestion_timestamp",
        "array_join(transform(sequence(1, 8), x -> sha2(string(8 * id + x), 512)), '') as data")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        tasks = staging.spread_payloads(raw).groupBy(F.spark_partition_id()).agg(F.count("*").alias("payloads"), F.max("data"))
        sizes = [r.payloads for r in tasks.collect()]
    finally:
        spark.conf.set(size, before)
    assert sum(sizes) == 8000 and max(sizes) < 5000


@pytest.mark.parametrize("name", ["int_player_rolling_stats", "int_team_rolling_stats"])
def test_one_partitioned_window_per_rolling_model(spark, name):
    plan = _plan(ModelSet(season(spark))[name])
    windows = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Window [")]
    assert len(windows) == 1
    assert "SinglePartition" not in plan


def _form(spark, late_points: dict[int, int]) -> dict:
    team, gws, pts, mins, xg, xgc, cs = PLAYERS[10]
    changed = [late_points.get(g, p) for g, p in zip(gws, pts)]
    history = [_element(10, team, g, *vals) for g, *vals in zip(gws, changed, mins, xg, xgc, cs)]
    later = [(10, START + timedelta(days=70), json.dumps({"history": history}), "u", "element-summary")]
    ms = ModelSet(season(spark, later))
    player = {(r.player_id, r.gameweek_id): tuple(r)[3:] for r in ms["int_player_rolling_stats"].collect()}
    team_form = {(r.team_id, r.gameweek_id): tuple(r)[3:] for r in ms["int_team_rolling_stats"].collect()}
    return player, team_form


@pytest.mark.parametrize("g", [3, 5, 7])
def test_results_from_gameweek_g_on_never_change_form_up_to_g(spark, g):
    base_player, base_team = _form(spark, {})
    later_player, _ = _form(spark, {w: 15 for w in range(g, 9)})
    for (pid, gw), values in base_player.items():
        # The row for g itself carries g's own points in total_points; its form is from earlier rows.
        if gw < g:
            assert later_player[(pid, gw)] == values
        elif gw == g:
            assert later_player[(pid, gw)][1:] == values[1:]
