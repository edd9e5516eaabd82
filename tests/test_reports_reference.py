"""Quality checks and season analytics equal their reference SQL on whole tables."""

from __future__ import annotations

import pytest

from compare import assert_matches_reference
from season_tables import data_dir
from pitchlake import jobs

CHECKED = [
    "source_not_null_report", "source_unique_report", "team_fixture_grain_check", "double_gameweek_losses",
    "gameweek_flag_values", "player_reference_orphans", "fixture_team_orphans", "history_gameweek_orphans",
    "player_cost_check", "gameweek_top_scorers", "transfer_trends",
    "player_season_summary", "expected_vs_actual", "home_away_split", "player_points_reconciliation",
    "fixture_score_reconciliation", "results_table", "schedule_anomalies", "upcoming_fixture_difficulty",
    "player_price_changes", "payload_duplicates_report", "payload_corrections", "player_gameweek_gaps",
    "transferred_player_rows", "payload_scan", "player_positions", "staging_view",
    "position_form_report", "unscheduled_fixtures",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_report_matches_reference(spark, name, folder):
    source = data_dir(folder)
    assert_matches_reference(getattr(jobs, name)(spark, source), name, source)
