"""Every model and core query equals its reference SQL on whole tables."""

from __future__ import annotations

import pytest

from compare import assert_matches_reference
from season_tables import data_dir
from pitchlake import jobs

CORE = [
    "stg_fixtures", "stg_gameweeks", "stg_players", "stg_teams", "history_elements_all", "stg_player_history",
    "latest_payload_per_player", "dim_teams", "dim_players", "dim_fixtures", "fixture_sides",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CORE)
def test_model_matches_reference(spark, name, folder):
    source = data_dir(folder)
    assert_matches_reference(getattr(jobs, name)(spark, source), name, source)
