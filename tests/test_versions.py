"""History versions: hand-worked periods, and the history of any moment."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from compare import assert_matches_reference, normalised, spark_rows
from pitchlake import jobs, schemas
from pitchlake.plans import staging, versions
from season_tables import data_dir

DAY = datetime(2024, 8, 20, 9)


def _fetch(day: float, *history: dict, data: str | None = None) -> tuple:
    body = json.dumps({"history": [{"element": 3, "round": 1, "fixture": 11, **h} for h in history]})
    return 3, None if day is None else DAY + timedelta(days=day), data or body, "u", "element-summary"


def test_versions_of_made_up_fetches(spark):
    """Provisional points, a correction taken back, a second match, and a fetch that shows nothing."""
    first, final = {"total_points": 2, "influence": "0.50"}, {"total_points": 5, "influence": "0.50"}
    second = {"total_points": 1, "fixture": 12, "kickoff_time": "2024-08-25T14:00:00Z"}
    fetches = [_fetch(0, first), _fetch(0.1, first | {"influence": 0.5}), _fetch(1, final), _fetch(2), _fetch(2, data='{"detail": "Not found."}'),
               _fetch(3, final), _fetch(4, first), _fetch(4, first), _fetch(9, first, second), _fetch(None, {"total_points": 99})]
    for rows in (fetches, fetches[::-1] + fetches[:3]):
        got = versions.player_history_versions(spark.createDataFrame(rows, schemas.RAW_ELEMENT_SUMMARY))
        periods = sorted((r.valid_from, r.valid_to, r.fixture_id, r.total_points) for r in got.collect())
        at = [DAY + timedelta(days=d) for d in (0, 1, 4, 9)]
        assert periods == [(at[0], at[1], 11, 2), (at[1], at[2], 11, 5), (at[2], at[3], 11, 2), (at[3], None, 12, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_of_any_moment(spark, folder):
    raw = jobs.read_sources(spark, data_dir(folder)).raw_element_summary
    known = versions.player_history_versions(raw).checkpoint()
    for moment in (datetime(2024, 8, 1), datetime(2024, 9, 22, 12), datetime(2025, 1, 5), datetime(2025, 2, 14, 3), datetime(2030, 1, 1)):
        then = staging.stg_player_history(raw.where(raw.ingestion_timestamp <= moment)).drop("ingestion_at")
        now = versions.history_at(known, moment).select(*then.columns)
        assert normalised(spark_rows(now)[1]) == normalised(spark_rows(then)[1])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_match_reference(spark, folder):
    source = data_dir(folder)
    assert_matches_reference(jobs.player_history_versions(spark, source), "player_history_versions", source)
