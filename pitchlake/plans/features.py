"""The player-gameweek feature table for points prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchlake.functions import rank_difference
from pitchlake.operators import extend_columns, join_left_composite, join_role_features, join_role_lookup
from pitchlake.plans.marts import PLAYER_GAMEWEEK_COLUMNS

FEATURE_COLUMNS = [
    *PLAYER_GAMEWEEK_COLUMNS,
    "three_week_players_roll_avg_points", "five_week_players_roll_avg_points", "total_games_played",
    "team_roll_avg_goals_scored", "team_roll_avg_xg", "team_roll_avg_clean_sheets", "team_roll_avg_wins_pct",
    "opponent_roll_avg_goals_conceded", "opponent_roll_avg_xg",
    "team_position", "opponent_team_position", "team_position_difference",
]


def fct_ml_player_features(fct_players_gameweek: DataFrame, int_player_rolling_stats: DataFrame,
                           int_team_rolling_stats: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Player facts with own form, own team's and opponent's form, and league positions.

    Form comes from the same gameweek's rolling rows, which only cover
    earlier matches; an unfinished gameweek has none, so its form is NULL. A
    team with two rolling rows in one gameweek multiplies the player row, as
    an exact equi-join does.
    """
    player_form = int_player_rolling_stats.select(
        "player_id", "gameweek_id", "three_week_players_roll_avg_points",
        "five_week_players_roll_avg_points", "total_games_played")
    out = join_left_composite(fct_players_gameweek, player_form, ["player_id", "gameweek_id"])
    out = join_role_features(out, int_team_rolling_stats, "team_id", "gameweek_id", {
        "team_id": {
            "three_week_team_roll_avg_goals_scored": "team_roll_avg_goals_scored",
            "three_week_team_roll_avg_expected_goals": "team_roll_avg_xg",
            "three_week_team_roll_avg_clean_sheets": "team_roll_avg_clean_sheets",
            "three_week_team_roll_avg_wins": "team_roll_avg_wins_pct",
        },
        "opponent_team_id": {
            "three_week_team_roll_avg_opponent_score": "opponent_roll_avg_goals_conceded",
            "three_week_team_roll_avg_expected_goals_conceded": "opponent_roll_avg_xg",
        },
    })
    out = join_role_lookup(out, dim_teams, "team_id", {
        "team_id": {"team_position": "team_position"},
        "opponent_team_id": {"team_position": "opponent_team_position"},
    })
    out = extend_columns(out, {"team_position_difference": rank_difference("team_position", "opponent_team_position")})
    return out.select(*FEATURE_COLUMNS)
