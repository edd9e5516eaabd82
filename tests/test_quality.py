"""The quality report flags injected violations, and freshness grades load ages."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from season_tables import data_dir
from pitchlake import jobs
from pitchlake.plans.modelset import MODEL_ORDER, ModelSet
from pitchlake.quality import checks, report, reports
from pitchlake.quality.rules import ALL_RULES
from pitchlake.sources import Sources


def _report(sources: Sources) -> dict:
    ms = ModelSet(sources)
    tables = dict(sources.items())
    tables.update({name: ms[name] for name in MODEL_ORDER})
    return {(r.table_name, r.test_type, r.column_name): r.failures for r in report.quality_report(tables).collect()}


@pytest.fixture(scope="module")
def clean(spark):
    sources = jobs.read_sources(spark, data_dir("sf0.01"))
    return sources, _report(sources)


def test_every_rule_reported_once(clean):
    _, base = clean
    assert len(base) == len(ALL_RULES) == 240


def test_injected_violations_are_flagged(spark, clean):
    sources, base = clean
    players = sources.players
    bad_player = players.limit(1).withColumns({"now_cost": F.lit(-10).cast("bigint"),
                                               "team_id": F.lit(9999).cast("bigint")})
    # A repeated player id, a negative price and an unknown team, all made up for the test.
    dirty_players = players.unionByName(bad_player)
    dirty_teams = sources.teams.withColumn(
        "position", F.when(F.col("team_id") == 1, F.lit(21)).otherwise(F.col("position")).cast("bigint"))
    dirty_gameweeks = sources.gameweeks.withColumn(
        "gameweek_id", F.when(F.col("gameweek_id") == 38, F.lit(None)).otherwise(F.col("gameweek_id")))
    dirty = Sources(sources.fixtures, dirty_gameweeks, dirty_players, dirty_teams, sources.raw_element_summary)
    got = _report(dirty)
    increased = {k for k, v in got.items() if v > base[k]}
    assert ("players", "unique", "player_id") in increased
    assert ("stg_players", "expression", "now_cost >= 0") in increased
    assert ("dim_players", "expression", "current_value >= 0") in increased
    assert ("stg_players", "relationships", "team_id") in increased
    assert ("dim_players", "relationships", "team_id") in increased
    assert ("gameweeks", "not_null", "gameweek_id") in increased
    assert ("fct_ml_player_features", "accepted_range", "team_position") in increased
    untouched = {k for k in base if k[0] in ("fixtures", "stg_fixtures", "dim_fixtures")}
    assert not (increased & untouched)


def test_key_rules_equal_their_own_checks(spark):
    """One grouping for all keys gives what each check gives by itself."""
    sources = jobs.read_sources(spark, data_dir("odd"))
    ms = ModelSet(sources, share_history=True)
    tables = dict(sources.items()) | {name: ms[name] for name in MODEL_ORDER}
    rules = [r for r in ALL_RULES if r.kind not in report.ROW_KINDS]
    single = {"unique": lambda r: checks.check_unique(tables[r.table], r.columns[0]),
              "unique_combination": lambda r: checks.check_unique_combination(tables[r.table], r.columns),
              "relationships": lambda r: checks.check_relationships(tables[r.table], r.columns[0], tables[r.args["parent"]], r.args["field"])}
    got = {r.test_id: r.failures for r in report.quality_report(tables, rules).collect()}
    assert got == {i: single[r.kind](r).count() for i, r in enumerate(rules, 1)}
    assert len(set(got.values())) > 2


def test_generic_checks_on_small_rows(spark):
    # Made-up rows with NULLs, repeats and out-of-range values.
    df = spark.createDataFrame([(1, "a", 5), (1, "b", None), (None, "x", 40), (2, None, -1)],
                               "k bigint, v string, n bigint")
    assert checks.check_not_null(df, "k").count() == 1
    assert [tuple(r) for r in checks.check_unique(df, "k").collect()] == [(1, 2)]
    assert checks.check_unique_combination(df, ["k"]).count() == 1
    assert {r.value for r in checks.check_accepted_values(df, "v", ["a", "b"]).collect()} == {"x"}
    assert checks.check_accepted_range(df, "n", 0, 38).count() == 2
    assert checks.check_expression(df, "n >= 0").count() == 1
    parent = spark.createDataFrame([(1,)], "id bigint")
    assert [r.k for r in checks.check_relationships(df, "k", parent, "id").collect()] == [2]


@pytest.mark.parametrize("age,status", [(timedelta(hours=12), "pass"), (timedelta(days=2), "warn"),
                                        (timedelta(days=4), "error")])
def test_freshness_grades(spark, age, status):
    loaded = datetime(2025, 3, 9, 6, 0)
    df = spark.createDataFrame([(loaded,), (None,)], "ingestion_timestamp timestamp_ntz")
    row = checks.source_freshness(df, "ingestion_timestamp", timedelta(days=1), timedelta(days=3),
                                  loaded + age, "players").collect()[0]
    assert (row.status, row.age_seconds, row.newest_load) == (status, int(age.total_seconds()), loaded)


def test_freshness_report_covers_all_sources(spark):
    sources = jobs.read_sources(spark, data_dir("sf0.01"))
    rows = {r.source_name: r for r in reports.source_freshness_report(sources, datetime(2025, 3, 9, 12)).collect()}
    assert set(rows) == {"fixtures", "gameweeks", "players", "teams", "raw_element_summary"}
    assert rows["fixtures"].status == "error" and rows["fixtures"].newest_load is None
    assert rows["players"].status == "pass"
    assert (rows["raw_element_summary"].warn_after_seconds, rows["raw_element_summary"].error_after_seconds) == \
        (7 * 86400, 14 * 86400)
