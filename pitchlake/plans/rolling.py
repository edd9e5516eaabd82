"""Rolling form of players and teams, from earlier rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions import fill_defaults, round_metrics, surrogate_key
from pitchlake.operators import filter_finished, join_filter, prior_count, trailing_avg, trailing_rate

TEAM_ROLLING_COLUMNS = [
    "three_week_team_roll_avg_goals_scored", "three_week_team_roll_avg_expected_goals",
    "three_week_team_roll_avg_opponent_score", "three_week_team_roll_avg_expected_goals_conceded",
    "three_week_team_roll_avg_clean_sheets", "three_week_team_roll_avg_wins",
]


def int_player_rolling_stats(fct_players_gameweek: DataFrame, stg_gameweeks: DataFrame) -> DataFrame:
    """Each player's form going into each finished gameweek.

    Frames count rows, not calendar weeks, so blank gameweeks are skipped.
    All three statistics share one window specification, so Spark sorts each
    player's rows once. A player has at most one row per gameweek, so a
    window partition is bounded by the length of the season.
    """
    calendar = stg_gameweeks.select("gameweek_id", "is_finished")
    base = join_filter(fct_players_gameweek.select("player_id", "gameweek_id", "total_points", "minutes_played"),
                       calendar, "gameweek_id", "is_finished")
    base = fill_defaults(base, {"total_points": 0, "minutes_played": 0})
    entity, order = "player_id", "gameweek_id"
    return base.select(
        surrogate_key("player_id", "gameweek_id").alias("player_gameweek_key"),
        "player_id", "gameweek_id", "total_points",
        trailing_avg("total_points", entity, order, 3).alias("three_week_players_roll_avg_points"),
        trailing_avg("total_points", entity, order, 5).alias("five_week_players_roll_avg_points"),
        prior_count(F.col("minutes_played") > 0, entity, order).alias("total_games_played"),
    )


def int_team_rolling_stats(fct_team_fixtures: DataFrame) -> DataFrame:
    """Each team's three-match form before each finished fixture, rounded to 3 places.

    Rows are ordered by gameweek, then fixture, so a double gameweek's first
    match is inside the second one's frame. A finished match without a
    gameweek sorts last, as the newest.
    """
    base = filter_finished(fct_team_fixtures, "is_finished").select(
        "team_id", "gameweek_id", "fixture_id", "team_score", "opponent_score",
        "expected_goals", "expected_goals_conceded", "clean_sheets")
    entity = "team_id"
    order = [F.col("gameweek_id").asc_nulls_last(), F.col("fixture_id").asc_nulls_last()]
    rolled = base.select(
        surrogate_key("team_id", "gameweek_id").alias("team_gameweek_key"),
        "team_id", "gameweek_id",
        trailing_avg("team_score", entity, order, 3).alias(TEAM_ROLLING_COLUMNS[0]),
        trailing_avg("expected_goals", entity, order, 3).alias(TEAM_ROLLING_COLUMNS[1]),
        trailing_avg("opponent_score", entity, order, 3).alias(TEAM_ROLLING_COLUMNS[2]),
        trailing_avg("expected_goals_conceded", entity, order, 3).alias(TEAM_ROLLING_COLUMNS[3]),
        trailing_rate(F.col("clean_sheets") > 0, entity, order, 3).alias(TEAM_ROLLING_COLUMNS[4]),
        trailing_rate(F.col("team_score") > F.col("opponent_score"), entity, order, 3).alias(TEAM_ROLLING_COLUMNS[5]),
    )
    return round_metrics(rolled, TEAM_ROLLING_COLUMNS, 3)
